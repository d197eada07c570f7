"""Steps that hold little in memory, however large the log."""

from pyspark.sql import functions as F

from clicklens.operators.profiling import hourly_volume
from clicklens.operators.sequence import PART_ROWS_CONF
from clicklens.operators.windows import add_log_gaps
from clicklens.schema import CLICK_LOG_SCHEMA
from clicklens.sources.clicks import once_per_click
from clicklens.streaming.floods import flooding_moments


def test_copies_are_looked_for_after_the_shuffle_only(spark):
    ids = spark.range(1000).select((F.col("id") % 900).alias("click_seq"))
    clicks = ids.select("click_seq", *[F.lit(1).cast(f.dataType).alias(f.name) for f in CLICK_LOG_SCHEMA[1:]])
    once = once_per_click(clicks)
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Aggregate") < plan.index("Exchange")
    assert sorted(r.click_seq for r in once.collect()) == list(range(900))


def test_features_of_long_keys_read_the_clicks_once(spark):
    clicks = spark.range(600).select(F.col("id").alias("click_seq"), (F.col("id") % 2).alias("ip"), (F.col("id") % 3).alias("app"), F.timestamp_seconds("id").alias("click_time"))
    spark.conf.set(PART_ROWS_CONF, "100")
    try:
        found = add_log_gaps(clicks, {"a": ["ip"], "b": ["ip", "app"]})
        # once for the short keys; the rows of the long ones are stored
        assert found._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
        assert found.count() == 600
    finally:
        spark.conf.unset(PART_ROWS_CONF)


def grouped_before_the_shuffle(found) -> bool:
    plan = found._jdf.queryExecution().executedPlan().toString()
    return "Aggregate" in plan[plan.rindex("Exchange"):]


def test_hourly_volume_groups_clicks_after_the_shuffle_only(spark):
    ids = spark.range(1000)
    clicks = ids.select(F.timestamp_seconds(F.col("id") * 8).alias("click_time"), (F.col("id") % 10).alias("ip"), (F.col("id") % 2).alias("is_attributed"))
    found = hourly_volume(clicks)
    assert not grouped_before_the_shuffle(found)
    assert sorted((r.clicks, r.installs, r.ips) for r in found.collect()) == [(100, 50, 10), (450, 225, 10), (450, 225, 10)]


def test_flood_watch_groups_clicks_after_the_shuffle_only(spark):
    ids = spark.range(1000)
    clicks = ids.select((F.col("id") % 500).alias("click_seq"), (F.col("id") % 5).alias("ip"), F.timestamp_seconds(F.col("id") % 500).alias("click_time"))
    found = flooding_moments(clicks, 1000, [0], 100)
    assert not grouped_before_the_shuffle(found)
    assert sorted((r.ip, r.clicks) for r in found.collect()) == [(ip, 100) for ip in range(5)]
