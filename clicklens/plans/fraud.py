"""Fraud-screening reports beside the ip blacklist.

Every report is an aggregate of the clean click table keyed on a few columns,
so Spark combines partial aggregates in each task before the shuffle; a hot
ip or device adds one partial row per task, not its clicks, to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.time import epoch_seconds, utc_date, utc_hour
from clicklens.plans.sql import with_clicks
from clicklens.sources.clicks import load_valid_clicks


def find_key_blacklist(clicks: DataFrame, keys, min_clicks: int = 1000, label: str = "is_attributed") -> DataFrame:
    """Key combinations with at least ``min_clicks`` clicks and no install, with their click count."""
    per_key = clicks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(F.col(label) == 1).alias("_installs")
    )
    return per_key.filter((F.col("clicks") >= min_clicks) & (F.col("_installs") == 0)).select(*keys, "clicks")


def device_blacklist(spark: SparkSession, data_dir: str, min_clicks: int = 1000) -> DataFrame:
    """(device, os) pairs that click a lot and never install: the device-side fraud screen."""
    return find_key_blacklist(load_valid_clicks(spark, data_dir), ["device", "os"], min_clicks)


DEVICE_BLACKLIST_SQL = with_clicks("""
SELECT device, os, count(*) AS clicks FROM clicks GROUP BY device, os
HAVING count(*) >= 1000 AND count(*) FILTER (WHERE is_attributed = 1) = 0""")


def blacklist_drift(clicks: DataFrame, min_clicks: int = 1000, key: str = "ip") -> DataFrame:
    """Keys entering or leaving the daily blacklist between consecutive days of the log.

    The blacklist of a UTC day holds the keys with at least ``min_clicks``
    clicks that day and no install that day.  For every day of the log whose
    previous day is also in the log, a key *enters* when it is on that day's list and not on
    the previous day's, and *leaves* in the opposite case (a key with no
    clicks on a day is not on its list).  ``clicks_before`` and
    ``clicks_after`` are its clicks on the previous day and on the day.

    Plan: one aggregate to (key, day); the table is joined with itself shifted
    by a day (a full outer join on (key, day), both sides already hashed on
    those columns by the aggregate), so a hot key adds one row per day.
    """
    daily = (
        clicks.groupBy(key, utc_date("click_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("is_attributed") == 1).alias("installs"))
        .withColumn("listed", (F.col("clicks") >= min_clicks) & (F.col("installs") == 0))
    )
    today = daily.select(key, "day", F.col("clicks").alias("clicks_after"), F.col("listed").alias("listed_after"))
    yesterday = daily.select(
        key, F.date_add("day", 1).alias("day"), F.col("clicks").alias("clicks_before"), F.col("listed").alias("listed_before")
    )
    # One row per calendar day of the log: a few thousand rows even for years of clicks.
    days = F.broadcast(clicks.select(utc_date("click_time").alias("day")).distinct())
    prev_days = days.select(F.date_add("day", 1).alias("day"))
    both = today.join(yesterday, [key, "day"], "full_outer")
    after = F.coalesce(F.col("listed_after"), F.lit(False))
    before = F.coalesce(F.col("listed_before"), F.lit(False))
    changed = both.filter(after != before).join(days, "day", "left_semi").join(prev_days, "day", "left_semi")
    return changed.select(
        "day",
        key,
        F.when(after, F.lit("enter")).otherwise(F.lit("leave")).alias("change"),
        F.coalesce(F.col("clicks_before"), F.lit(0)).cast("long").alias("clicks_before"),
        F.coalesce(F.col("clicks_after"), F.lit(0)).cast("long").alias("clicks_after"),
    )


def ip_blacklist_drift(spark: SparkSession, data_dir: str, min_clicks: int = 1000) -> DataFrame:
    """Ips entering or leaving the daily ip blacklist from one day of clicks to the next."""
    return blacklist_drift(load_valid_clicks(spark, data_dir), min_clicks)


IP_BLACKLIST_DRIFT_SQL = with_clicks("""
, daily AS (
  SELECT ip, CAST(t_utc AS DATE) AS day, count(*) AS clicks,
         count(*) >= 1000 AND count(*) FILTER (WHERE is_attributed = 1) = 0 AS listed
  FROM clicks GROUP BY ip, CAST(t_utc AS DATE)
), days AS (SELECT DISTINCT CAST(t_utc AS DATE) AS day FROM clicks),
pairs AS (
  SELECT coalesce(a.ip, b.ip) AS ip, coalesce(a.day, CAST(b.day + 1 AS DATE)) AS day,
         coalesce(a.listed, false) AS after, coalesce(b.listed, false) AS before,
         coalesce(b.clicks, 0) AS clicks_before, coalesce(a.clicks, 0) AS clicks_after
  FROM daily a FULL OUTER JOIN daily b ON a.ip = b.ip AND a.day = CAST(b.day + 1 AS DATE)
)
SELECT day, ip, CASE WHEN after THEN 'enter' ELSE 'leave' END AS change, clicks_before, clicks_after
FROM pairs WHERE after <> before AND day IN (SELECT day FROM days)
  AND CAST(day - 1 AS DATE) IN (SELECT day FROM days)""")

DELAY_BINS = [("under_1m", 0, 60), ("m1_to_10m", 60, 600), ("m10_to_1h", 600, 3600), ("h1_to_6h", 3600, 21600),
              ("h6_to_24h", 21600, 86400), ("over_24h", 86400, None)]
"""Install-delay bins in seconds: name, inclusive lower bound, exclusive upper bound."""


def install_delays(clicks: DataFrame, key: str = "app") -> DataFrame:
    """Per key: how long after the click installs came, over the installed clicks.

    ``installs`` counts clicks labelled 1; ``unknown_time`` those of them with
    no attributed_time and ``before_click`` those attributed before the click,
    which attribution quality checks flag.  The delay statistics and the bin
    counts cover the remaining installs, in whole seconds.  All outputs are
    sums, minima and maxima, so partial aggregates merge exactly.
    """
    pos = clicks.filter(F.col("is_attributed") == 1)
    delay = epoch_seconds("attributed_time") - epoch_seconds("click_time")
    usable = F.col("attributed_time").isNotNull() & (delay >= 0)
    d = F.when(usable, delay)
    bins = []
    for name, low, high in DELAY_BINS:
        cond = (d >= low) if high is None else ((d >= low) & (d < high))
        bins.append(F.count_if(cond).cast("long").alias(name))
    return pos.groupBy(key).agg(
        F.count(F.lit(1)).alias("installs"),
        F.count_if(F.col("attributed_time").isNull()).cast("long").alias("unknown_time"),
        F.count_if(F.col("attributed_time").isNotNull() & (delay < 0)).cast("long").alias("before_click"),
        F.min(d).cast("long").alias("min_delay_s"),
        F.avg(d).alias("mean_delay_s"),
        F.max(d).cast("long").alias("max_delay_s"),
        *bins,
    )


def install_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app: distribution of attributed_time minus click_time, to check attribution quality."""
    return install_delays(load_valid_clicks(spark, data_dir))


def _delay_bin_sql(name: str, low: int, high: int | None) -> str:
    cond = f"d >= {low}" if high is None else f"d >= {low} AND d < {high}"
    return f"count(*) FILTER (WHERE {cond}) AS {name}"


INSTALL_DELAY_PROFILE_SQL = with_clicks(
    """
, pos AS (
  SELECT app, attributed_time,
         CAST(epoch(attributed_time) AS BIGINT) - t_s AS raw_d,
         CASE WHEN attributed_time IS NOT NULL AND CAST(epoch(attributed_time) AS BIGINT) - t_s >= 0
              THEN CAST(epoch(attributed_time) AS BIGINT) - t_s END AS d
  FROM clicks WHERE is_attributed = 1
)
SELECT app, count(*) AS installs,
  count(*) FILTER (WHERE attributed_time IS NULL) AS unknown_time,
  count(*) FILTER (WHERE raw_d < 0) AS before_click,
  min(d) AS min_delay_s, avg(d) AS mean_delay_s, max(d) AS max_delay_s,
  """
    + ",\n  ".join(_delay_bin_sql(*b) for b in DELAY_BINS)
    + "\nFROM pos GROUP BY app"
)


def install_rates(clicks: DataFrame, min_clicks: int = 100, key: str = "channel") -> DataFrame:
    """Installs per click for each (key, UTC hour of day) with at least ``min_clicks`` clicks.

    ``rank_in_hour`` orders the keys of one hour by install rate, lowest
    first (ties by more clicks first, then key), so the likeliest fraud
    sources of each hour come first.  The ranking window runs over the
    aggregate, at most one row per (key, hour).
    """
    per = clicks.groupBy(key, utc_hour("click_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("is_attributed") == 1).cast("long").alias("installs")
    )
    kept = per.filter(F.col("clicks") >= min_clicks).withColumn("install_rate", F.col("installs") / F.col("clicks"))
    w = Window.partitionBy("hour").orderBy(F.col("install_rate"), F.col("clicks").desc(), F.col(key))
    return kept.select(key, "hour", "clicks", "installs", "install_rate", F.row_number().over(w).alias("rank_in_hour"))


def channel_install_rate(spark: SparkSession, data_dir: str, min_clicks: int = 100) -> DataFrame:
    """Install rate per publisher channel and hour of day, ranked within the hour, for channels with enough clicks."""
    return install_rates(load_valid_clicks(spark, data_dir), min_clicks)


CHANNEL_INSTALL_RATE_SQL = with_clicks("""
, per AS (
  SELECT channel, CAST(floor((t_s % 86400) / 3600) AS INTEGER) AS hour, count(*) AS clicks,
         count(*) FILTER (WHERE is_attributed = 1) AS installs
  FROM clicks GROUP BY 1, 2 HAVING count(*) >= 100
)
SELECT channel, hour, clicks, installs, installs / clicks AS install_rate,
       row_number() OVER (PARTITION BY hour ORDER BY installs / clicks, clicks DESC, channel) AS rank_in_hour
FROM per""")


def replay_blacklist(clicks: DataFrame, keys, thresholds, label: str = "is_attributed") -> DataFrame:
    """Per day and threshold: what a blacklist made from all earlier days would have stopped.

    A key is on the list of a day if at least ``min_clicks`` of its clicks lie before the day
    and no install of them was known by then.  So it enters once, on the day after it reaches
    the threshold, and leaves for good on the day after its first install is known.  The size
    of each day's list is the running sum of these entries and exits.

    Plan: one aggregate to (key, day) and one window over a key's days; the last window runs
    over one row per day and threshold.
    """
    day = utc_date("click_time")
    known = F.when(F.col(label) == 1, F.greatest(day, utc_date("attributed_time"))).alias("_known")
    known = F.when(F.col("attributed_time").isNotNull(), known)
    daily = clicks.groupBy(*keys, day.alias("day")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(F.col(label) == 1).alias("installs"), F.min(known).alias("_known")
    )
    per_key = Window.partitionBy(*keys)
    daily = daily.select(
        "day", "clicks", "installs",
        F.min("_known").over(per_key).alias("_known"),
        (F.sum("clicks").over(per_key.orderBy("day")) - F.col("clicks")).alias("_before"),
    )
    # only now, as the windows must see each day once
    daily = daily.select("*", F.explode(F.array(*[F.lit(t).cast("long") for t in thresholds])).alias("min_clicks"))
    reached = F.col("_before") >= F.col("min_clicks")
    blocked = reached & F.coalesce(F.col("_known") >= F.col("day"), F.lit(True))
    enters = ~reached & (F.col("_before") + F.col("clicks") >= F.col("min_clicks")) & F.coalesce(F.col("_known") > F.col("day"), F.lit(True))
    zero = F.lit(0).cast("long")

    def change(day, clicks, installs, stopped, change):
        return F.struct(
            day.alias("day"), clicks.alias("clicks"), installs.alias("installs"),
            F.when(stopped, clicks).otherwise(zero).alias("blocked_clicks"),
            F.when(stopped, installs).otherwise(zero).alias("blocked_installs"),
            change.cast("long").alias("_change"),
        )

    here = change(F.col("day"), F.col("clicks"), F.col("installs"), blocked, enters.cast("int"))
    exit_ = change(F.col("_known"), zero, zero, F.lit(False), F.lit(-1))
    both = F.when(enters & F.col("_known").isNotNull(), F.array(here, exit_)).otherwise(F.array(here))
    changes = daily.select("min_clicks", F.inline(both))
    names = ["clicks", "installs", "blocked_clicks", "blocked_installs", "_change"]
    days = changes.groupBy("min_clicks", "day").agg(*[F.sum(name).alias(name) for name in names])
    earlier = Window.partitionBy("min_clicks").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("listed", F.coalesce(F.sum("_change").over(earlier), zero))
    return days.where("clicks > 0").select("day", "min_clicks", "listed", *names[:-1])


BLACKLISTS = {"ip": ["ip"], "device": ["device", "os"]}
"""Names of the blacklists and the columns of their keys."""


def blacklist_backtest(spark: SparkSession, data_dir: str, thresholds=(10, 100, 1000)) -> DataFrame:
    """Clicks that the ip and device blacklists would have stopped each day, and the installs lost with them."""
    clicks = load_valid_clicks(spark, data_dir)
    reports = [replay_blacklist(clicks, keys, thresholds).withColumn("list", F.lit(name)) for name, keys in BLACKLISTS.items()]
    return reports[0].unionByName(reports[1]).select(
        "day", "list", "min_clicks", "listed", "clicks", "installs", "blocked_clicks", "blocked_installs"
    )


BLACKLIST_BACKTEST_SQL = with_clicks("""
, keyed AS (
  SELECT 'ip' AS list, CAST(ip AS VARCHAR) AS key, * FROM clicks
  UNION ALL SELECT 'device', device || ':' || os, * FROM clicks
), days AS (SELECT DISTINCT CAST(t_utc AS DATE) AS day FROM clicks),
limits AS (SELECT unnest([10, 100, 1000]) AS min_clicks),
listed AS (
  SELECT day, list, min_clicks, key
  FROM days JOIN keyed ON CAST(t_utc AS DATE) < day CROSS JOIN limits
  GROUP BY day, list, min_clicks, key
  HAVING count(*) >= min_clicks
     AND count(*) FILTER (WHERE is_attributed = 1 AND attributed_time AT TIME ZONE 'UTC' < day) = 0
), sizes AS (SELECT day, list, min_clicks, count(*) AS listed FROM listed GROUP BY ALL),
traffic AS (
  SELECT CAST(t_utc AS DATE) AS day, list, key, count(*) AS clicks, count(*) FILTER (WHERE is_attributed = 1) AS installs
  FROM keyed GROUP BY ALL
)
SELECT t.day, t.list, m.min_clicks, coalesce(any_value(s.listed), 0) AS listed, sum(t.clicks), sum(t.installs),
       coalesce(sum(t.clicks) FILTER (WHERE l.key IS NOT NULL), 0), coalesce(sum(t.installs) FILTER (WHERE l.key IS NOT NULL), 0)
FROM traffic t CROSS JOIN limits m
LEFT JOIN listed l ON (l.day, l.list, l.min_clicks, l.key) = (t.day, t.list, m.min_clicks, t.key)
LEFT JOIN sizes s ON (s.day, s.list, s.min_clicks) = (t.day, t.list, m.min_clicks)
GROUP BY t.day, t.list, m.min_clicks""")


def shared_users(clicks: DataFrame, user=("ip", "device", "os"), channel: str = "channel") -> DataFrame:
    """Pairs of channels with the users that clicked through both.

    Users with the same set of channels are counted together before any pair is made, so the
    many users of a few popular sets cost one row per set.  A set holds at most one entry per
    channel id (65,536), and so does the table of users per channel.
    """
    sets = clicks.groupBy(*user).agg(F.sort_array(F.collect_set(channel)).alias("_set"))
    sets = sets.groupBy("_set").agg(F.count(F.lit(1)).alias("_users"))
    users = sets.select(F.explode("_set").alias("_channel"), "_users").groupBy("_channel").agg(F.sum("_users").alias("_users"))
    first = sets.where(F.size("_set") > 1).select("_set", "_users", F.posexplode("_set").alias("_at", "channel_a"))
    after = F.slice("_set", F.col("_at") + 2, F.size("_set"))
    pairs = first.select("channel_a", F.explode(after).alias("channel_b"), "_users")
    pairs = pairs.groupBy("channel_a", "channel_b").agg(F.sum("_users").alias("shared_users"))
    for side in "ab":
        pairs = pairs.join(users.toDF(f"channel_{side}", f"users_{side}"), f"channel_{side}")
    overlap = F.col("shared_users") / F.least("users_a", "users_b")
    return pairs.select("channel_a", "channel_b", "users_a", "users_b", "shared_users", overlap.alias("overlap"))


def channel_user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels that bring the same users, a sign of one source that sells its traffic under several names."""
    return shared_users(load_valid_clicks(spark, data_dir))


CHANNEL_USER_OVERLAP_SQL = with_clicks("""
, reach AS (SELECT DISTINCT ip, device, os, channel FROM clicks),
users AS (SELECT channel, count(*) AS n FROM reach GROUP BY channel)
SELECT a.channel, b.channel, any_value(u.n), any_value(v.n), count(*), count(*) / least(any_value(u.n), any_value(v.n))
FROM reach a JOIN reach b ON a.ip = b.ip AND a.device = b.device AND a.os = b.os AND a.channel < b.channel
JOIN users u ON u.channel = a.channel JOIN users v ON v.channel = b.channel
GROUP BY a.channel, b.channel""")
