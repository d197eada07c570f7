"""Whether clicks to score still fit a trained model, and dense codes for its categorical inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.time import add_time_parts, utc_hour
from clicklens.operators.encoders import apply_codes, label_codes
from clicklens.plans.sql import VALID_CLICKS_SQL, VALID_SCORING_SQL
from clicklens.schema import CATEGORY_COLUMNS
from clicklens.sources.clicks import load_valid_clicks, load_valid_scoring, table_path
from clicklens.sources.store import input_fingerprint, work_dir, write_parquet_once

ENCODED_COLUMNS = [*CATEGORY_COLUMNS, "hour", "day", "wday"]
COMPARED_COLUMNS = ["ip", *CATEGORY_COLUMNS, "hour"]


def encoded_click_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of both logs with dense codes in place of their categories; stores the codes and the clicks."""
    columns = ["id", *CATEGORY_COLUMNS, "click_time", "is_attributed"]
    train = load_valid_clicks(spark, data_dir).withColumnRenamed("click_seq", "id").select(F.lit("train").alias("split"), *columns)
    test = load_valid_scoring(spark, data_dir).withColumnRenamed("click_id", "id").withColumn("is_attributed", F.lit(None).cast("int"))
    clicks = add_time_parts(train.unionByName(test.select(F.lit("test").alias("split"), *columns)))
    sources = [table_path(data_dir, "click_log"), table_path(data_dir, "scoring_log")]
    base = work_dir(spark, "encoded-clicks", input_fingerprint(spark, sources))
    codes = spark.read.parquet(write_parquet_once(spark, f"{base}/codes", label_codes(clicks, ENCODED_COLUMNS)))
    encoded = apply_codes(clicks, codes, ENCODED_COLUMNS).select("split", "id", *ENCODED_COLUMNS, "is_attributed")
    return spark.read.parquet(write_parquet_once(spark, f"{base}/clicks", encoded))


_BOTH_SQL = f"""WITH {VALID_CLICKS_SQL.strip()},
{VALID_SCORING_SQL.strip()},
u AS (
  SELECT 'train' AS split, click_seq AS id, ip, app, device, os, channel, t_utc, is_attributed FROM clicks
  UNION ALL SELECT 'test', click_id, ip, app, device, os, channel, t_utc, NULL FROM scoring
)"""

ENCODED_CLICK_BUILD_SQL = _BOTH_SQL + """
SELECT split, id, """ + ", ".join(
    f"dense_rank() OVER (ORDER BY {value}) - 1 AS {name}"
    for name, value in [*((c, c) for c in CATEGORY_COLUMNS), ("hour", "hour(t_utc)"), ("day", "day(t_utc)"), ("wday", "isodow(t_utc)")]
) + ", is_attributed FROM u"


def value_drift(train: DataFrame, test: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: values new to ``test`` or lost from ``train``, and the distance between both distributions."""
    def values(df: DataFrame, is_test: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("value")) for c in columns])
        return df.select(F.inline(pairs)).select("column", "value", F.lit(1 - is_test).alias("a"), F.lit(is_test).alias("b"))

    counts = values(train, 0).unionByName(values(test, 1)).groupBy("column", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    # one row per compared column, also for empty logs
    names = train.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column"))
    totals = counts.groupBy("column").agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"))
    shares = F.abs(F.try_divide("a", "all_a") - F.try_divide("b", "all_b"))
    per_column = counts.join(F.broadcast(totals), "column").groupBy("column").agg(
        F.count_if(F.col("a") == 0).alias("new_values"),
        F.sum(F.when(F.col("a") == 0, F.col("b")).otherwise(0)).alias("new_clicks"),
        F.count_if(F.col("b") == 0).alias("lost_values"),
        (F.sum(shares) / 2).alias("distance"),
    )
    return names.join(per_column, "column", "left").na.fill(0, ["new_values", "new_clicks", "lost_values"])


def scoring_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the clicks to score have moved away from the training clicks, column by column."""
    with_hour = lambda df: df.withColumn("hour", utc_hour("click_time"))
    return value_drift(with_hour(load_valid_clicks(spark, data_dir)), with_hour(load_valid_scoring(spark, data_dir)), COMPARED_COLUMNS)


SCORING_DRIFT_REPORT_SQL = _BOTH_SQL + """
, v AS (""" + " UNION ALL ".join(
    f"SELECT '{name}' AS \"column\", CAST({value} AS BIGINT) AS value, split FROM u"
    for name, value in [*((c, c) for c in COMPARED_COLUMNS[:-1]), ("hour", "hour(t_utc)")]
) + """),
n AS (
  SELECT "column", value, count(*) FILTER (WHERE split = 'train') AS a, count(*) FILTER (WHERE split = 'test') AS b
  FROM v GROUP BY 1, 2
)
SELECT "column", count(*) FILTER (WHERE a = 0) AS new_values,
       CAST(coalesce(sum(b) FILTER (WHERE a = 0), 0) AS BIGINT) AS new_clicks, count(*) FILTER (WHERE b = 0) AS lost_values,
       sum(abs(a / (SELECT count(*) FROM clicks) - b / (SELECT count(*) FROM scoring))) / 2 AS distance
FROM n GROUP BY "column\""""
