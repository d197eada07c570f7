"""Jobs that cut, split, stack, encode and order the click log before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import utc_day, utc_hour, utc_wday
from clicklens.operators.encoders import label_codes, vocabulary_sizes as vocab_sizes
from clicklens.operators.profiling import time_ordered_head as ordered_head
from clicklens.operators.splits import (
    add_batch_id,
    filter_day as filter_day_op,
    random_split as random_split_op,
    separate_splits as separate_op,
    slice_positions,
    stratified_split as stratified_op,
    union_splits as union_op,
)
from clicklens.plans.sql import VALID_CLICKS_SQL, VALID_SCORING_SQL, with_clicks
from clicklens.schema import CATEGORY_COLUMNS, CLICK_COLUMNS, SCORING_COLUMNS
from clicklens.sources.clicks import load_valid_clicks, load_valid_scoring, table_path
from clicklens.sources.store import committed_attempt, input_fingerprint, work_dir, write_parquet_once


def slice_rows(spark: SparkSession, data_dir: str, a: int = 1001, b: int = 2001, n: int = 1000) -> DataFrame:
    """Debug slice: skip positions a..b-1 of the valid clicks (by click_seq rank from 1), keep the next n."""
    return slice_positions(load_valid_clicks(spark, data_dir), a, b, n).select(*CLICK_COLUMNS)


SLICE_ROWS_SQL = with_clicks("""
, p AS (SELECT *, row_number() OVER (ORDER BY click_seq) AS pos FROM clicks),
r AS (SELECT *, CASE WHEN pos < 1001 THEN pos ELSE pos - 1000 END AS rpos FROM p
      WHERE NOT (pos >= 1001 AND pos < 2001))
SELECT click_seq, ip, app, device, os, channel, click_time, attributed_time, is_attributed
FROM r WHERE rpos <= 1000""")


def stored_batches(spark: SparkSession, data_dir: str, n: int, max_batches: int | None = None) -> DataFrame:
    """Valid clicks with batch_id = (click_seq rank) div n, stored by batch once per input and n.

    Jobs that work batch by batch read this table, so the ranking runs once
    and each batch is a partition-pruned scan.
    """
    key = input_fingerprint(spark, [table_path(data_dir, "click_log")], n, max_batches)
    base = work_dir(spark, "batches", key)
    path = committed_attempt(spark, base)
    if not path:
        clicks = add_batch_id(load_valid_clicks(spark, data_dir), n, max_batches=max_batches)
        path = write_parquet_once(spark, base, clicks, partition_by=["batch_id"])
    stored = spark.read.parquet(path)
    return stored.select(*CLICK_COLUMNS, F.col("batch_id").cast("long"))


def assign_batches(
    spark: SparkSession, data_dir: str, n: int = 10_000_000, max_batches: int | None = 13
) -> DataFrame:
    """Cut valid clicks into consecutive batches of n by click_seq rank and store them by batch."""
    return stored_batches(spark, data_dir, n, max_batches).select("click_seq", "batch_id")


ASSIGN_BATCHES_SQL = with_clicks("""
, b AS (SELECT click_seq, CAST((row_number() OVER (ORDER BY click_seq) - 1) // 10000000 AS BIGINT) AS batch_id
        FROM clicks)
SELECT * FROM b WHERE batch_id < 13""")


def filter_day(spark: SparkSession, data_dir: str, d: int = 13) -> DataFrame:
    """Valid clicks on day of month d (UTC)."""
    return filter_day_op(load_valid_clicks(spark, data_dir), d).select("click_seq")


FILTER_DAY_SQL = with_clicks("SELECT click_seq FROM clicks WHERE day(t_utc) = 13")


def random_split(spark: SparkSession, data_dir: str, ratio: float = 0.1, seed: int = 42) -> DataFrame:
    """Seeded train / valid split of valid clicks; membership depends on click_seq and seed only."""
    return random_split_op(load_valid_clicks(spark, data_dir).select("click_seq"), ratio, seed)


def stratified_split(spark: SparkSession, data_dir: str, ratio: float = 0.1, seed: int = 29) -> DataFrame:
    """Seeded split sending exactly ceil(ratio x c) clicks of each label to valid."""
    df = load_valid_clicks(spark, data_dir).select("click_seq", "is_attributed")
    return stratified_op(df, ratio, seed)


def _stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    train = load_valid_clicks(spark, data_dir).select(
        "click_seq", "ip", "app", "device", "os", "channel", "click_time", "is_attributed"
    )
    return union_op(train, load_valid_scoring(spark, data_dir))


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and scoring clicks in one log, tagged by split, keyed by (split, id)."""
    return _stacked(spark, data_dir).select(
        "split", "id", "ip", "app", "device", "os", "channel", "click_time", "is_attributed"
    )


UNION_SPLITS_SQL = f"""WITH {VALID_CLICKS_SQL.strip()},
{VALID_SCORING_SQL.strip()}
SELECT 'train' AS split, click_seq AS id, ip, app, device, os, channel, click_time, is_attributed FROM clicks
UNION ALL
SELECT 'test', click_id, ip, app, device, os, channel, click_time, CAST(NULL AS INT) FROM scoring"""


def separate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring clicks recovered from the stacked log by tag."""
    return separate_op(_stacked(spark, data_dir), "test", "click_id").select(*SCORING_COLUMNS)


SEPARATE_SPLITS_SQL = f"""WITH {VALID_SCORING_SQL.strip()}
SELECT click_id, ip, app, device, os, channel, click_time FROM scoring"""


def time_ordered_head(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n earliest valid clicks in (click_time, click_seq) order with their place."""
    return ordered_head(load_valid_clicks(spark, data_dir).select("click_seq", "click_time"), n)


TIME_ORDERED_HEAD_SQL = with_clicks("""
SELECT row_number() OVER (ORDER BY click_time, click_seq) AS pos, click_seq, click_time
FROM clicks ORDER BY click_time, click_seq LIMIT 10""")


def _both_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["ip", *CATEGORY_COLUMNS, "click_time"]
    return load_valid_clicks(spark, data_dir).select(*cols).unionByName(load_valid_scoring(spark, data_dir).select(*cols))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense codes 0..k-1, in numeric order, of app, device, os and channel over both logs."""
    return label_codes(_both_logs(spark, data_dir), CATEGORY_COLUMNS)


LABEL_ENCODE_SQL = f"""WITH {VALID_CLICKS_SQL.strip()},
{VALID_SCORING_SQL.strip()},
u AS (SELECT app, device, os, channel FROM clicks UNION ALL SELECT app, device, os, channel FROM scoring),
v AS (
  SELECT DISTINCT 'app' AS "column", CAST(app AS BIGINT) AS value FROM u
  UNION SELECT DISTINCT 'device', device FROM u
  UNION SELECT DISTINCT 'os', os FROM u
  UNION SELECT DISTINCT 'channel', channel FROM u
)
SELECT "column", value, dense_rank() OVER (PARTITION BY "column" ORDER BY value) - 1 AS code FROM v"""

VOCABULARY_COLUMNS = ["app", "device", "os", "channel", "hour", "day", "wday"]


def vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest value plus one of each categorical input over training and scoring clicks."""
    both = _both_logs(spark, data_dir).select(
        *CATEGORY_COLUMNS,
        utc_hour("click_time").alias("hour"),
        utc_day("click_time").alias("day"),
        utc_wday("click_time").alias("wday"),
    )
    return vocab_sizes(both, VOCABULARY_COLUMNS)


VOCABULARY_SIZES_SQL = f"""WITH {VALID_CLICKS_SQL.strip()},
{VALID_SCORING_SQL.strip()},
u AS (SELECT app, device, os, channel, t_utc FROM clicks UNION ALL SELECT app, device, os, channel, t_utc FROM scoring)
SELECT 'app' AS "column", max(app) + 1 AS size FROM u
UNION ALL SELECT 'device', max(device) + 1 FROM u
UNION ALL SELECT 'os', max(os) + 1 FROM u
UNION ALL SELECT 'channel', max(channel) + 1 FROM u
UNION ALL SELECT 'hour', max(hour(t_utc)) + 1 FROM u
UNION ALL SELECT 'day', max(day(t_utc)) + 1 FROM u
UNION ALL SELECT 'wday', max(isodow(t_utc) - 1) + 1 FROM u"""

