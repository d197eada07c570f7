"""Batch ingest jobs: typed read, validation with quarantine, redelivery removal, clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.plans.sql import VALID_CLICKS_SQL, VALID_SCORING_SQL
from clicklens.sources.clean import clean_clicks, clean_scoring, ingest_click_log, ingest_scoring_log

__all__ = ["click_log_ingest", "scoring_log_ingest", "ingest_click_log", "ingest_scoring_log"]


def click_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean click table: one row per click_seq with a valid row, values unchanged."""
    return clean_clicks(spark, data_dir)


CLICK_LOG_INGEST_SQL = f"""WITH {VALID_CLICKS_SQL.strip()}
SELECT click_seq, ip, app, device, os, channel, click_time, attributed_time, is_attributed FROM clicks"""


def scoring_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean scoring table: every valid row, one per click_id."""
    return clean_scoring(spark, data_dir)


SCORING_LOG_INGEST_SQL = f"""WITH {VALID_SCORING_SQL.strip()}
SELECT click_id, ip, app, device, os, channel, click_time FROM scoring"""
