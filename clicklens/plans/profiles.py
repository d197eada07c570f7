"""Profiling and fraud-screening jobs over the click logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators.profiling import clicks_per_day as per_day
from clicklens.operators.profiling import hourly_volume, profile_table as profile, value_counts
from clicklens.operators.splits import union_splits
from clicklens.plans.sql import RAW_CLICKS_ONCE_SQL, VALID_CLICKS_SQL, VALID_SCORING_SQL, with_clicks
from clicklens.schema import SCORING_COLUMNS
from clicklens.sources.clicks import (
    load_raw_clicks_once,
    load_valid_clicks,
    load_valid_scoring,
    read_click_log,
    read_scoring_log,
)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and share per label value, raw clicks once each, odd labels kept."""
    return value_counts(load_raw_clicks_once(spark, data_dir), "is_attributed")


LABEL_BALANCE_SQL = f"""WITH {RAW_CLICKS_ONCE_SQL}
SELECT is_attributed, count(*) AS clicks, count(*) / sum(count(*)) OVER () AS share
FROM raw GROUP BY is_attributed"""


def clicks_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per UTC day in the training log (once per click_seq) and the scoring log."""
    train = load_raw_clicks_once(spark, data_dir).select("click_seq", "click_time")
    test = read_scoring_log(spark, data_dir).select("click_id", "click_time")
    stacked = union_splits(train, test).filter(F.col("click_time").isNotNull())
    return per_day(stacked)


CLICKS_PER_DAY_SQL = f"""WITH {RAW_CLICKS_ONCE_SQL}
SELECT split, day, count(*) AS clicks FROM (
  SELECT 'train' AS split, CAST(t_utc AS DATE) AS day FROM raw WHERE click_time IS NOT NULL
  UNION ALL
  SELECT 'test', CAST(click_time AT TIME ZONE 'UTC' AS DATE) FROM scoring_log WHERE click_time IS NOT NULL
) GROUP BY split, day"""


def hourly_click_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, installs and distinct ips per whole UTC hour of the training log."""
    return hourly_volume(load_valid_clicks(spark, data_dir))


HOURLY_CLICK_VOLUME_SQL = with_clicks("""
SELECT date_trunc('hour', t_utc) AT TIME ZONE 'UTC' AS hour_start, count(*) AS clicks,
       count(*) FILTER (WHERE is_attributed = 1) AS installs, count(DISTINCT ip) AS ips
FROM clicks GROUP BY 1""")


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and each column's type, maximum and null count of the raw training log."""
    return profile(read_click_log(spark, data_dir))


PROFILE_TABLE_SQL = """
WITH s AS (
  SELECT count(*) AS n,
    max(click_seq) AS m0, count(*) - count(click_seq) AS z0,
    max(ip) AS m1, count(*) - count(ip) AS z1,
    max(app) AS m2, count(*) - count(app) AS z2,
    max(device) AS m3, count(*) - count(device) AS z3,
    max(os) AS m4, count(*) - count(os) AS z4,
    max(channel) AS m5, count(*) - count(channel) AS z5,
    strftime(max(click_time) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS m6, count(*) - count(click_time) AS z6,
    strftime(max(attributed_time) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS m7,
    count(*) - count(attributed_time) AS z7,
    max(is_attributed) AS m8, count(*) - count(is_attributed) AS z8
  FROM click_log
)
SELECT 'click_seq' AS "column", 'bigint' AS type, CAST(m0 AS VARCHAR) AS max_value, z0 AS nulls, n AS rows FROM s
UNION ALL SELECT 'ip', 'bigint', CAST(m1 AS VARCHAR), z1, n FROM s
UNION ALL SELECT 'app', 'int', CAST(m2 AS VARCHAR), z2, n FROM s
UNION ALL SELECT 'device', 'int', CAST(m3 AS VARCHAR), z3, n FROM s
UNION ALL SELECT 'os', 'int', CAST(m4 AS VARCHAR), z4, n FROM s
UNION ALL SELECT 'channel', 'int', CAST(m5 AS VARCHAR), z5, n FROM s
UNION ALL SELECT 'click_time', 'timestamp', m6, z6, n FROM s
UNION ALL SELECT 'attributed_time', 'timestamp', m7, z7, n FROM s
UNION ALL SELECT 'is_attributed', 'int', CAST(m8 AS VARCHAR), z8, n FROM s"""


def find_blacklist(clicks: DataFrame, min_clicks: int = 1000, key: str = "ip", label: str = "is_attributed") -> DataFrame:
    """Keys with at least ``min_clicks`` clicks and no install, with their click count."""
    per_key = clicks.groupBy(key).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(F.col(label) == 1).alias("_installs")
    )
    return per_key.filter((F.col("clicks") >= min_clicks) & (F.col("_installs") == 0)).select(key, "clicks")


def blacklist_ips(spark: SparkSession, data_dir: str, min_clicks: int = 1000) -> DataFrame:
    """Ips that click a lot and never lead to an install."""
    return find_blacklist(load_valid_clicks(spark, data_dir), min_clicks)


BLACKLIST_IPS_SQL = with_clicks("""
SELECT ip, count(*) AS clicks FROM clicks GROUP BY ip
HAVING count(*) >= 1000 AND count(*) FILTER (WHERE is_attributed = 1) = 0""")


def blacklist_filtered_scoring(spark: SparkSession, data_dir: str, min_clicks: int = 1000) -> DataFrame:
    """Clicks to score whose ip is not blacklisted, unchanged.

    The blacklist is applied with a left anti join; adaptive execution
    broadcasts it when it is small and otherwise shuffles both sides.
    """
    black = find_blacklist(load_valid_clicks(spark, data_dir), min_clicks).select("ip")
    return load_valid_scoring(spark, data_dir).join(black, "ip", "left_anti").select(*SCORING_COLUMNS)


BLACKLIST_FILTERED_SCORING_SQL = f"""WITH {VALID_SCORING_SQL.strip()},
{VALID_CLICKS_SQL.strip()},
black AS (SELECT ip FROM clicks GROUP BY ip
          HAVING count(*) >= 1000 AND count(*) FILTER (WHERE is_attributed = 1) = 0)
SELECT click_id, ip, app, device, os, channel, click_time FROM scoring WHERE ip NOT IN (SELECT ip FROM black)"""
