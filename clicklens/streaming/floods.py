"""Alerts for ips that flood, from the click log as a stream of arriving files.

An ip floods when many of its clicks lie within an hour and none of them is known to have led
to an install. Each micro-batch is stored by hour of click time, and only the hours that it
touches are looked at again, for the ips that it holds. So a click may come however late, and
nothing is kept in memory between micro-batches.

What is found is only ever sharpened by more clicks: the first flooding moment of an ip can
become earlier, its clicks more, and its first known install earlier. The smallest of each
over all micro-batches is therefore the same for any cut and order of the files, and for a
micro-batch that runs again after a stop.

``alerts`` below the output folder gets rows while input still arrives: for every ip of a
micro-batch whose alert is new or has changed, the alert as it is now, with a null
``alert_time`` where a late install has withdrawn it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.plans.sql import with_clicks
from clicklens.sources.clicks import click_row_problem, spread, table_path
from clicklens.sources.store import committed_attempt, list_children, new_attempt_name, work_dir
from clicklens.streaming.ingest import read_click_stream, source_key

MIN_CLICKS = 100
HOUR_US = 3_600_000_000

CLICKS = "click_seq long, ip long, click_time timestamp, known timestamp"
FLOODS = "ip long, alert_time timestamp, clicks long"
INSTALLS = "ip long, known timestamp"


def click_hour() -> Column:
    return F.floor(F.unix_micros("click_time") / HOUR_US).cast("long")


def flooding_moments(clicks: DataFrame, rows: int, hours: list[int], min_clicks: int) -> DataFrame:
    """(ip, alert_time, clicks): each ip's first moment in one of ``hours`` with enough clicks in the hour up to it.

    ``clicks`` has (click_seq, ip, click_time) in about ``rows`` rows, copies included, and must
    hold the hour before each of ``hours`` too. They are shuffled before they are grouped, as few repeat. Clicks are added up per moment first, and an hour sees
    those of the hour before, so no window holds more than the moments of two hours.
    """
    placed = spread(clicks.select("click_seq", "ip", "click_time", click_hour().alias("hour")), rows, "ip", "hour")
    moments = placed.dropDuplicates(["ip", "hour", "click_seq"]).groupBy("ip", "hour", "click_time").agg(F.count("*").alias("n"))
    seen = moments.withColumn("seen_in", F.explode(F.array("hour", F.col("hour") + 1)))
    past_hour = Window.partitionBy("ip", "seen_in").orderBy(F.unix_micros("click_time")).rangeBetween(1 - HOUR_US, 0)
    counted = seen.select("ip", "hour", "seen_in", F.col("click_time").alias("alert_time"), F.sum("n").over(past_hour).alias("clicks"))
    own = counted.where((F.col("hour") == F.col("seen_in")) & F.col("hour").isin(hours))
    return first_moments(own.where(F.col("clicks") >= min_clicks))


def first_moments(floods: DataFrame) -> DataFrame:
    """Each ip's earliest flooding moment, with the most clicks counted there."""
    first = floods.groupBy("ip").agg(F.min(F.struct("alert_time", (-F.col("clicks")).alias("fewer"))).alias("first"))
    return first.select("ip", "first.alert_time", (-F.col("first.fewer")).alias("clicks"))


def install_known() -> Column:
    """When a click is known to have led to an install; null if it never is."""
    installed = (F.col("is_attributed") == 1) & F.col("attributed_time").isNotNull()
    return F.when(installed, F.greatest("click_time", "attributed_time"))


class FloodWatch:
    """Takes micro-batches of valid clicks and keeps the alerts below ``out`` current."""

    def __init__(self, spark: SparkSession, out: str, min_clicks: int = MIN_CLICKS):
        self.spark, self.out, self.min_clicks = spark, out, min_clicks

    def _finished(self, table: str) -> list[str]:
        names = list_children(self.spark, f"{self.out}/{table}")
        return [done for name in names if (done := committed_attempt(self.spark, f"{self.out}/{table}/{name}"))]

    def _read(self, table: str, schema: str) -> DataFrame:
        paths = self._finished(table)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _clicks_of(self, hours: set[int]) -> DataFrame:
        """The stored clicks of some hours, copies included; no other files are read."""
        wanted = {f"hour={hour}" for hour in hours}
        paths = [f"{done}/{name}" for done in self._finished("clicks") for name in list_children(self.spark, done) if name in wanted]
        return self.spark.read.schema(CLICKS).parquet(*paths)

    def _write_once(self, table: str, epoch_id: int, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Store a micro-batch's rows of ``table``, unless an earlier try at the same micro-batch has."""
        folder = f"{self.out}/{table}/epoch={epoch_id:012d}"
        if not (done := committed_attempt(self.spark, folder)):
            done = f"{folder}/{new_attempt_name()}"
            rows.write.partitionBy(*partition_by).parquet(done)
        return self.spark.read.schema(rows.schema).parquet(done)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select("click_seq", "ip", "click_time", install_known().alias("known"), click_hour().alias("hour"))
        new = self._write_once("clicks", epoch_id, rows, "hour")
        touched = [row.hour for row in new.select("hour").distinct().collect()]
        if not touched:
            return
        # a click counts in its own hour and in the next one
        hours = sorted({h + k for h in touched for k in (0, 1)})
        ips = spread(new.select("ip"), new.count(), "ip").distinct()
        stored = self._clicks_of({h + k for h in hours for k in (-1, 0)})
        near = stored.join(ips, "ip", "left_semi")
        self._write_once("floods", epoch_id, flooding_moments(near, stored.count(), hours, self.min_clicks))
        self._write_once("installs", epoch_id, new.where("known IS NOT NULL").groupBy("ip").agg(F.min("known").alias("known")))
        # alerts that stand already are not written again
        now = self.flooding_ips().join(ips, "ip", "left_semi")
        before = self.latest_alerts().select("ip", F.struct("alert_time", "clicks").alias("before"))
        known = F.coalesce(F.col("before"), F.struct(F.lit(None).cast("timestamp").alias("alert_time"), F.lit(None).cast("long").alias("clicks")))
        changed = now.join(before, "ip", "left").where(~F.struct("alert_time", "clicks").eqNullSafe(known))
        self._write_once("alerts", epoch_id, changed.select("ip", "alert_time", "clicks", F.lit(epoch_id).cast("long").alias("epoch")))

    def flooding_ips(self) -> DataFrame:
        """Every ip that reached the number of clicks; alert_time and clicks are null if an install was known by then."""
        floods = first_moments(self._read("floods", FLOODS))
        installs = self._read("installs", INSTALLS).join(floods.select("ip"), "ip", "left_semi").groupBy("ip").agg(F.min("known").alias("known"))
        stands = F.col("known").isNull() | (F.col("known") > F.col("alert_time"))
        return floods.join(installs, "ip", "left").select(
            "ip", F.when(stands, F.col("alert_time")).alias("alert_time"), F.when(stands, F.col("clicks")).alias("clicks")
        )

    def latest_alerts(self) -> DataFrame:
        """(ip, alert_time, clicks) as last written for each ip, withdrawn alerts with nulls."""
        written = self._read("alerts", f"{FLOODS}, epoch long")
        last = written.groupBy("ip").agg(F.max_by(F.struct("alert_time", "clicks"), "epoch").alias("last"))
        return last.select("ip", "last.*")


def run_flood_watch(
    spark: SparkSession, source: str, out: str, min_clicks: int = MIN_CLICKS, files_per_trigger: int | None = None
) -> FloodWatch:
    """Process everything available at ``source``; call again after new files arrive, or after a stop."""
    watch = FloodWatch(spark, out, min_clicks)
    clicks = read_click_stream(spark, source, files_per_trigger).where(click_row_problem().isNull())
    query = (
        clicks.writeStream.foreachBatch(watch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return watch


def click_flood_alerts(spark: SparkSession, data_dir: str, min_clicks: int = MIN_CLICKS) -> DataFrame:
    """Every ip that flooded before an install of it was known: when first, and its clicks in the hour up to then."""
    source = table_path(data_dir, "click_log")
    out = work_dir(spark, "flood-alerts", source_key(source), str(min_clicks))
    return run_flood_watch(spark, source, out, min_clicks).latest_alerts().where("alert_time IS NOT NULL")


CLICK_FLOOD_ALERTS_SQL = with_clicks(
    """
, counted AS (
  SELECT ip, click_time, count(*) OVER (
    PARTITION BY ip ORDER BY click_time RANGE BETWEEN INTERVAL '3599.999999 seconds' PRECEDING AND CURRENT ROW
  ) AS n
  FROM clicks
),
installs AS (
  SELECT ip, min(greatest(click_time, attributed_time)) AS known
  FROM clicks WHERE is_attributed = 1 AND attributed_time IS NOT NULL GROUP BY ip
)
SELECT ip, click_time AS alert_time, CAST(max(n) AS BIGINT) AS clicks
FROM counted LEFT JOIN installs USING (ip)
WHERE n >= 100 AND (known IS NULL OR known > click_time)
GROUP BY ip, click_time
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY click_time) = 1"""
)
