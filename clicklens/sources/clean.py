"""The clean click tables: validated, quarantined and deduplicated once per input.

The clean click table is written below the session's checkpoint folder, in a
folder named by a fingerprint of the input files.  The quarantine is written
first and the clean table last, so the clean table's ``_SUCCESS`` marks a
finished run; a rerun or a restart after a stop reuses a finished run or
writes a fresh attempt, and never mixes rows of two attempts.  Feature jobs
read this table, so the redelivery shuffle runs once per input rather than
once per job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clicklens.schema import CLICK_COLUMNS, CLICK_LOG_SCHEMA, SCORING_COLUMNS
from clicklens.sources.clicks import (
    click_row_problem,
    once_per_click,
    quarantine,
    read_click_log,
    read_scoring_log,
    scoring_row_problem,
    table_path,
)
from clicklens.sources.store import committed_attempt, input_fingerprint, new_attempt_name, work_dir


def _ingest(spark: SparkSession, name: str, source: str, raw: DataFrame, problem, clean: Callable[[], DataFrame]) -> str:
    base = work_dir(spark, "ingest", name, input_fingerprint(spark, [source]))
    done = committed_attempt(spark, base, "clean/_SUCCESS")
    if done:
        return done
    target = f"{base}/{new_attempt_name()}"
    quarantine(raw, problem).write.mode("errorifexists").parquet(f"{target}/quarantine")
    clean().write.mode("errorifexists").parquet(f"{target}/clean")
    return target


def ingest_click_log(spark: SparkSession, data_dir: str) -> str:
    """Write the clean click table and its quarantine; returns the run folder."""
    raw = read_click_log(spark, data_dir)
    clean = lambda: once_per_click(raw.filter(click_row_problem().isNull()))
    return _ingest(spark, "click_log", table_path(data_dir, "click_log"), raw, click_row_problem(), clean)


def ingest_scoring_log(spark: SparkSession, data_dir: str) -> str:
    """Write the clean scoring table and its quarantine; returns the run folder."""
    raw = read_scoring_log(spark, data_dir)
    clean = lambda: raw.filter(scoring_row_problem().isNull())
    return _ingest(spark, "scoring_log", table_path(data_dir, "scoring_log"), raw, scoring_row_problem(), clean)


def clean_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid click_log rows, one per click_seq, from the stored clean table."""
    run = ingest_click_log(spark, data_dir)
    return spark.read.schema(CLICK_LOG_SCHEMA).parquet(f"{run}/clean").select(*CLICK_COLUMNS)


def clean_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    run = ingest_scoring_log(spark, data_dir)
    return spark.read.parquet(f"{run}/clean").select(*SCORING_COLUMNS)
