"""What the corpus operators share: reading tables, storing steps, the definition of a word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.sources import store

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it back.

    This cuts the lineage: later steps, and tasks that run again after an
    executor was lost, read the files instead of computing ``df`` again.
    """
    spark = df.sparkSession
    path = store.work_dir(spark, "corpus", name, store.new_attempt_name())
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: str = "text") -> Column:
    """Number of words in a text; 0 for null."""
    return F.size(F.regexp_extract_all(text_or_empty(text), F.lit(WORD), F.lit(0))).cast("long")
