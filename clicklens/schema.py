"""Declared schemas of the click tables and the value ranges they must obey."""

from pyspark.sql import types as T

# Unsigned 32-bit ip and unsigned 16-bit category ids, widened to Spark's signed types.
IP_MAX = 4294967295
CATEGORY_MAX = 65535

CATEGORY_COLUMNS = ("app", "device", "os", "channel")

CLICK_LOG_SCHEMA = T.StructType(
    [
        T.StructField("click_seq", T.LongType()),
        T.StructField("ip", T.LongType()),
        T.StructField("app", T.IntegerType()),
        T.StructField("device", T.IntegerType()),
        T.StructField("os", T.IntegerType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("click_time", T.TimestampType()),
        T.StructField("attributed_time", T.TimestampType()),
        T.StructField("is_attributed", T.IntegerType()),
    ]
)

SCORING_LOG_SCHEMA = T.StructType(
    [
        T.StructField("click_id", T.LongType()),
        T.StructField("ip", T.LongType()),
        T.StructField("app", T.IntegerType()),
        T.StructField("device", T.IntegerType()),
        T.StructField("os", T.IntegerType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("click_time", T.TimestampType()),
    ]
)

SCORE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("click_seq", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)

CLICK_COLUMNS = [f.name for f in CLICK_LOG_SCHEMA.fields]
SCORING_COLUMNS = [f.name for f in SCORING_LOG_SCHEMA.fields]

# Largest number of distinct values a key column can take; used to prove that
# an aggregate keyed on these columns is small enough to broadcast.
KEY_DOMAIN = {
    "app": CATEGORY_MAX + 1,
    "device": CATEGORY_MAX + 1,
    "os": CATEGORY_MAX + 1,
    "channel": CATEGORY_MAX + 1,
    "hour": 24,
    "day": 31,
    "wday": 7,
    "week": 5,
}

# Aggregates keyed on columns whose domain product stays below this many rows
# are broadcast; larger ones are left to adaptive execution.
BROADCAST_ROW_BOUND = 1 << 17
