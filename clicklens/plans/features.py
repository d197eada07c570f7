"""Per-click feature jobs: time parts, weights, hashes and per-key group features.

Each job reads the click tables under ``data_dir`` and returns one row per
click keyed by click_seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.scalars import hash_bucket as hash_bucket_col
from clicklens.functions.time import add_time_category, add_time_parts, utc_day, utc_hour
from clicklens.operators.groups import GroupFeature, add_clicks_per_distinct, add_features_by_key, add_group_features, add_group_log_counts
from clicklens.plans.sql import RAW_CLICKS_ONCE_SQL, with_clicks
from clicklens.sources.clicks import load_raw_clicks_once, load_valid_clicks

PICK_HOURS = (4, 5, 10, 13, 14)
"""Hours of day whose clicks keep full weight in training."""


def with_day_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_day("click_time")).withColumn("hour", utc_hour("click_time"))


def sample_weight(label: str = "is_attributed", hour: str = "hour") -> F.Column:
    """(1.0 if positive else 0.2) x (1.0 if the hour is a picked hour else 0.5); null label gives null."""
    cls = F.when(F.col(label) == 1, 1.0).when(F.col(label).isNotNull(), 0.2)
    hrs = F.when(F.col(hour).isin(*PICK_HOURS), 1.0).otherwise(0.5)
    return cls * hrs


# --- time parts -------------------------------------------------------------


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day of month, weekday (Monday = 0) and epoch seconds of every raw click."""
    df = add_time_parts(load_raw_clicks_once(spark, data_dir).select("click_seq", "click_time"))
    return df.select("click_seq", "hour", "day", "wday", "epoch")


TIME_PARTS_SQL = f"""WITH {RAW_CLICKS_ONCE_SQL}
SELECT click_seq, CAST(hour(t_utc) AS INT) AS hour, CAST(day(t_utc) AS INT) AS day,
       CAST(isodow(t_utc) - 1 AS INT) AS wday, CAST(epoch(click_time) AS BIGINT) AS epoch
FROM raw"""


def time_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week of month, weekday, day and hour as categorical time features."""
    df = add_time_category(load_raw_clicks_once(spark, data_dir).select("click_seq", "click_time"))
    return df.select("click_seq", "week", "wday", "day", "hour")


TIME_CATEGORY_SQL = f"""WITH {RAW_CLICKS_ONCE_SQL}
SELECT click_seq, CAST((day(t_utc) - 1) // 7 + 1 AS INT) AS week, CAST(isodow(t_utc) - 1 AS INT) AS wday,
       CAST(day(t_utc) AS INT) AS day, CAST(hour(t_utc) AS INT) AS hour
FROM raw"""


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weight of each valid click by class and hour of day."""
    df = load_valid_clicks(spark, data_dir).withColumn("hour", utc_hour("click_time"))
    return df.select("click_seq", sample_weight().alias("weight"))


SAMPLE_WEIGHTS_SQL = with_clicks("""
SELECT click_seq,
       CAST((CASE WHEN is_attributed = 1 THEN 1.0 ELSE 0.2 END)
       * (CASE WHEN hour(t_utc) IN (4, 5, 10, 13, 14) THEN 1.0 ELSE 0.5 END) AS DOUBLE) AS weight
FROM clicks""")


def hash_bucket(spark: SparkSession, data_dir: str, width: int = 1 << 26) -> DataFrame:
    """Stable bucket in [0, 2^26) of each click's ip_app_device_os text."""
    df = load_valid_clicks(spark, data_dir)
    return df.select("click_seq", hash_bucket_col(["ip", "app", "device", "os"], width).alias("bucket"))


HASH_BUCKET_SQL = with_clicks("""
SELECT click_seq,
       ('0x' || substr(md5(CAST(ip AS VARCHAR) || '_' || CAST(app AS VARCHAR) || '_' || CAST(device AS VARCHAR)
                            || '_' || CAST(os AS VARCHAR)), 1, 8))::BIGINT % 67108864 AS bucket
FROM clicks""")


# --- group features ---------------------------------------------------------

BEHAVIOUR_COUNTS = [
    GroupFeature(("ip", "app"), "channel", "count", "ip_app_count_channel"),
    GroupFeature(("ip", "day", "hour"), "channel", "count", "ip_day_hour_count_channel"),
    GroupFeature(("ip", "app", "os"), "channel", "count", "ip_app_os_count_channel"),
]
"""Counts of the behaviour model: channel rows per key."""

BEHAVIOUR_NUNIQUES = [
    GroupFeature(("ip",), "channel", "nunique", "ip_nunique_channel"),
    GroupFeature(("ip",), "app", "nunique", "ip_nunique_app"),
    GroupFeature(("ip", "day"), "hour", "nunique", "ip_day_nunique_hour"),
    GroupFeature(("ip", "app"), "os", "nunique", "ip_app_nunique_os"),
    GroupFeature(("ip",), "device", "nunique", "ip_nunique_device"),
    GroupFeature(("app",), "channel", "nunique", "app_nunique_channel"),
    GroupFeature(("ip", "device", "os"), "app", "nunique", "ip_device_os_nunique_app"),
]
"""Distinct counts of the behaviour model."""

BEHAVIOUR_GROUPS = BEHAVIOUR_COUNTS + BEHAVIOUR_NUNIQUES


def behaviour_group_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten per-key counts and distinct counts of the behaviour model, per click."""
    df = with_day_hour(load_valid_clicks(spark, data_dir))
    res = add_features_by_key(df, BEHAVIOUR_GROUPS)
    return res.select("click_seq", *[s.out for s in BEHAVIOUR_GROUPS])


BEHAVIOUR_GROUP_FEATURES_SQL = with_clicks("""
, c AS (SELECT *, day(t_utc) AS day, hour(t_utc) AS hour FROM clicks)
SELECT click_seq,
  count(channel) OVER (PARTITION BY ip, app) AS ip_app_count_channel,
  count(channel) OVER (PARTITION BY ip, day, hour) AS ip_day_hour_count_channel,
  count(channel) OVER (PARTITION BY ip, app, os) AS ip_app_os_count_channel,
  count(DISTINCT channel) OVER (PARTITION BY ip) AS ip_nunique_channel,
  count(DISTINCT app) OVER (PARTITION BY ip) AS ip_nunique_app,
  count(DISTINCT hour) OVER (PARTITION BY ip, day) AS ip_day_nunique_hour,
  count(DISTINCT os) OVER (PARTITION BY ip, app) AS ip_app_nunique_os,
  count(DISTINCT device) OVER (PARTITION BY ip) AS ip_nunique_device,
  count(DISTINCT channel) OVER (PARTITION BY app) AS app_nunique_channel,
  count(DISTINCT app) OVER (PARTITION BY ip, device, os) AS ip_device_os_nunique_app
FROM c""")

SPARE_COUNTS = [
    GroupFeature(("ip", "app", "day", "hour"), "channel", "count", "ip_app_day_hour_count_channel"),
    GroupFeature(("app",), "channel", "count", "app_count_channel"),
    GroupFeature(("channel",), "app", "count", "channel_count_app"),
]
"""Count presets kept beside the behaviour model."""


def hourly_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per (ip, app, day, hour), per app and per channel, on raw clicks once each."""
    df = with_day_hour(load_raw_clicks_once(spark, data_dir))
    # values of raw clicks have no range, so no table is sure to be small
    res = add_group_features(df, SPARE_COUNTS, bound=0)
    return res.select("click_seq", *[s.out for s in SPARE_COUNTS])


HOURLY_GROUP_COUNTS_SQL = f"""WITH {RAW_CLICKS_ONCE_SQL},
c AS (SELECT *, day(t_utc) AS day, hour(t_utc) AS hour FROM raw),
by_channel AS (SELECT channel, count(app) AS n FROM c WHERE channel IS NOT NULL GROUP BY channel)
SELECT c.click_seq,
  count(c.channel) OVER (PARTITION BY c.ip, c.app, c.day, c.hour) AS ip_app_day_hour_count_channel,
  count(c.channel) OVER (PARTITION BY c.app) AS app_count_channel,
  by_channel.n AS channel_count_app
FROM c LEFT JOIN by_channel ON c.channel = by_channel.channel"""

HOURLY_NUNIQUES = [
    GroupFeature(("ip", "day", "hour"), c, "nunique", f"ip_day_hour_nunique_{c}") for c in ("app", "channel", "os", "device")
]
"""Distinct values seen from an ip within the click's hour."""


def hourly_nunique_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct apps, channels, os versions and devices per (ip, day, hour)."""
    df = with_day_hour(load_valid_clicks(spark, data_dir))
    res = add_features_by_key(df, HOURLY_NUNIQUES)
    return res.select("click_seq", *[s.out for s in HOURLY_NUNIQUES])


HOURLY_NUNIQUE_FEATURES_SQL = with_clicks("""
, c AS (SELECT *, day(t_utc) AS day, hour(t_utc) AS hour FROM clicks)
SELECT click_seq,
  count(DISTINCT app) OVER (PARTITION BY ip, day, hour) AS ip_day_hour_nunique_app,
  count(DISTINCT channel) OVER (PARTITION BY ip, day, hour) AS ip_day_hour_nunique_channel,
  count(DISTINCT os) OVER (PARTITION BY ip, day, hour) AS ip_day_hour_nunique_os,
  count(DISTINCT device) OVER (PARTITION BY ip, day, hour) AS ip_day_hour_nunique_device
FROM c""")

SIZE_KEYS = [
    ("ip", "day", "hour"),
    ("ip", "app"),
    ("ip", "app", "os"),
    ("ip", "device"),
    ("app", "channel"),
    ("ip", "channel"),
]
"""Key sets whose sizes the gap-and-size feature set uses (the online model uses the first five)."""


def add_log_sizes(df: DataFrame, key_sets=SIZE_KEYS) -> DataFrame:
    specs = [GroupFeature(tuple(k), None, "size", f"sample_{'_'.join(k)}_size") for k in key_sets]
    res = add_features_by_key(df, specs)
    return res.select(*df.columns, *[F.log1p(F.col(s.out)).alias(s.out) for s in specs])


def group_log_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + clicks per key) for the six size key sets."""
    df = with_day_hour(load_valid_clicks(spark, data_dir))
    res = add_log_sizes(df)
    return res.select("click_seq", *[f"sample_{'_'.join(k)}_size" for k in SIZE_KEYS])


GROUP_LOG_SIZE_SQL = with_clicks("""
, c AS (SELECT *, day(t_utc) AS day, hour(t_utc) AS hour FROM clicks)
SELECT click_seq,
  ln(1 + count(*) OVER (PARTITION BY ip, day, hour)) AS sample_ip_day_hour_size,
  ln(1 + count(*) OVER (PARTITION BY ip, app)) AS sample_ip_app_size,
  ln(1 + count(*) OVER (PARTITION BY ip, app, os)) AS sample_ip_app_os_size,
  ln(1 + count(*) OVER (PARTITION BY ip, device)) AS sample_ip_device_size,
  ln(1 + count(*) OVER (PARTITION BY app, channel)) AS sample_app_channel_size,
  ln(1 + count(*) OVER (PARTITION BY ip, channel)) AS sample_ip_channel_size
FROM c""")


def group_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """floor(ln(1 + non-null count)) of os and channel per ip, on raw clicks once each."""
    df = load_raw_clicks_once(spark, data_dir)
    res = add_group_log_counts(df, ["ip"], ["os", "channel"])
    return res.select("click_seq", "ip_count_os", "ip_count_channel")


GROUP_LOG_COUNTS_SQL = f"""WITH {RAW_CLICKS_ONCE_SQL}
SELECT click_seq,
  CAST(floor(ln(1 + count(os) OVER (PARTITION BY ip))) AS BIGINT) AS ip_count_os,
  CAST(floor(ln(1 + count(channel) OVER (PARTITION BY ip))) AS BIGINT) AS ip_count_channel
FROM raw"""

MOMENTS = [
    GroupFeature(("ip", "app", "channel"), "day", "var", "ip_app_channel_var_day"),
    GroupFeature(("ip", "app", "os"), "hour", "var", "ip_app_os_var_hour"),
    GroupFeature(("ip", "day", "channel"), "hour", "var", "ip_day_channel_var_hour"),
    GroupFeature(("ip", "app", "channel"), "hour", "mean", "ip_app_channel_mean_hour"),
]
"""Mean and sample-variance presets of hour and day."""


def group_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample variances of day and hour and the mean hour per key group."""
    df = with_day_hour(load_valid_clicks(spark, data_dir))
    res = add_features_by_key(df, MOMENTS)
    return res.select("click_seq", *[s.out for s in MOMENTS])


GROUP_MOMENTS_SQL = with_clicks("""
, c AS (SELECT *, day(t_utc) AS day, hour(t_utc) AS hour FROM clicks)
SELECT click_seq,
  var_samp(day) OVER (PARTITION BY ip, app, channel) AS ip_app_channel_var_day,
  var_samp(hour) OVER (PARTITION BY ip, app, os) AS ip_app_os_var_hour,
  var_samp(hour) OVER (PARTITION BY ip, day, channel) AS ip_day_channel_var_hour,
  avg(hour) OVER (PARTITION BY ip, app, channel) AS ip_app_channel_mean_hour
FROM c""")


def clicks_per_distinct_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per distinct ip of each click's app."""
    df = load_valid_clicks(spark, data_dir)
    res = add_clicks_per_distinct(df, ["app"], "ip")
    return res.select("click_seq", "app_AvgViewPerDistinct_ip")


CLICKS_PER_DISTINCT_IP_SQL = with_clicks("""
, a AS (SELECT app, count(*) / count(DISTINCT ip) AS v FROM clicks GROUP BY app)
SELECT click_seq, a.v AS app_AvgViewPerDistinct_ip FROM clicks JOIN a USING (app)""")


def approx_ip_channel_nunique(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct channels per ip from mergeable HLL sketches.

    Each task builds one sketch per ip and sketches merge in the final
    aggregate, so memory per ip is bounded (2^lg_k registers at most) however
    hot the ip.  Small sets are kept as exact coupon lists, so counts below a
    few hundred are exact; lg_k = 14 gives a relative standard error near 0.8%.
    """
    df = load_valid_clicks(spark, data_dir)
    return df.groupBy("ip").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("channel", lg_k)).cast("long").alias("approx_channels")
    )


def group_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller-style aggregate per key: the median hour of each (ip, app) attached to its clicks.

    Any ``Column -> Column`` aggregate can stand in ``GroupFeature.agg``; this
    job uses the exact median.
    """
    df = with_day_hour(load_valid_clicks(spark, data_dir))

    def median_hour(c):
        return F.median(c)

    spec = GroupFeature(("ip", "app"), "hour", median_hour, "ip_app_median_hour")
    return add_group_features(df, [spec]).select("click_seq", "ip_app_median_hour")


GROUP_APPLY_SQL = with_clicks("""
, c AS (SELECT *, hour(t_utc) AS hour FROM clicks)
SELECT click_seq, median(hour) OVER (PARTITION BY ip, app) AS ip_app_median_hour FROM c""")
