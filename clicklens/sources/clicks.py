"""Typed readers for the click tables, row validation and redelivery removal."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.schema import (
    CATEGORY_COLUMNS,
    CATEGORY_MAX,
    CLICK_LOG_SCHEMA,
    IP_MAX,
    SCORE_LOG_SCHEMA,
    SCORING_LOG_SCHEMA,
)

DEDUP_ROWS = 500_000
"""Clicks that a task groups, or looks for copies among, in memory."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled click log, read with its declared schema (no inference)."""
    return spark.read.schema(CLICK_LOG_SCHEMA).parquet(table_path(data_dir, "click_log"))


def read_scoring_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled clicks to score, read with their declared schema."""
    return spark.read.schema(SCORING_LOG_SCHEMA).parquet(table_path(data_dir, "scoring_log"))


def read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores that training runs gave to labelled clicks."""
    return spark.read.schema(SCORE_LOG_SCHEMA).parquet(table_path(data_dir, "score_log"))


def _range_problem(name: str, low: int, high: int) -> tuple[Column, str, Column, str]:
    col = F.col(name)
    return (col.isNull(), f"{name} is null", (col < low) | (col > high), f"{name} out of range")


def scoring_row_problem() -> Column:
    """Reason a click row is invalid, or null when it is valid.

    A row is valid when ip is 0..2^32-1, app, device, os and channel are
    non-null and 0..65535 and click_time is non-null.  The first failed rule
    names the reason.
    """
    checks: list[tuple[Column, str]] = []
    for name, high in [("ip", IP_MAX)] + [(c, CATEGORY_MAX) for c in CATEGORY_COLUMNS]:
        null_cond, null_reason, range_cond, range_reason = _range_problem(name, 0, high)
        checks.append((null_cond, null_reason))
        checks.append((range_cond, range_reason))
    checks.append((F.col("click_time").isNull(), "click_time is null"))
    return _first_reason(checks)


def click_row_problem() -> Column:
    """As :func:`scoring_row_problem`, plus is_attributed must be 0 or 1."""
    label = F.col("is_attributed")
    return F.coalesce(
        scoring_row_problem(),
        F.when(label.isNull(), F.lit("is_attributed is null")).when(
            ~label.isin(0, 1), F.lit("is_attributed not 0 or 1")
        ),
    )


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def spread(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """``df``, of about ``rows`` rows, shuffled so that each task can group its rows by ``by`` in memory."""
    return df.repartition(max(math.ceil(rows / DEDUP_ROWS), df.sparkSession.sparkContext.defaultParallelism), *by)


def once_per_click(df: DataFrame, id_col: str = "click_seq") -> DataFrame:
    """Keep one row per click id.

    Redelivered records repeat every column, so any copy will do. Nearly all
    clicks come once, so clicks are shuffled by id first: looking for copies before
    that would hold all clicks of a file in memory, and spill them, to drop a few.
    """
    return spread(df, df.count(), id_col).dropDuplicates([id_col])


def valid_clicks(raw: DataFrame) -> DataFrame:
    """Valid click_log rows, one per click_seq, values unchanged."""
    return once_per_click(raw.filter(click_row_problem().isNull()))


def valid_scoring_clicks(raw: DataFrame) -> DataFrame:
    """Valid scoring_log rows.  Each click_id is its own click, so none is merged."""
    return raw.filter(scoring_row_problem().isNull())


def load_valid_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks, one per click_seq, read from the clean table written once per input."""
    from clicklens.sources.clean import clean_clicks

    return clean_clicks(spark, data_dir)


def load_valid_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_scoring_clicks(read_scoring_log(spark, data_dir))


def load_raw_clicks_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw click_log rows, invalid values kept, one per click_seq."""
    return once_per_click(read_click_log(spark, data_dir))


def quarantine(raw: DataFrame, problem: Column) -> DataFrame:
    """Invalid rows with the reason they were set aside."""
    return raw.withColumn("reason", problem).filter(F.col("reason").isNotNull())
