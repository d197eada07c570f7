"""Table profiles and simple summaries of a click log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.functions.time import utc_date, utc_hour_start, utc_text
from clicklens.sources.clicks import spread


def value_counts(df: DataFrame, column: str, count_name: str = "clicks", share_name: str = "share") -> DataFrame:
    """Count and share of each value of ``column``.

    The grouped table holds one row per distinct value, so the total is taken
    over that small table.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy(F.lit(0)))
    return counts.select(column, count_name, (F.col(count_name) / total).alias(share_name))


def _max_text(df: DataFrame, field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        return utc_text(F.max(c))
    return F.max(c).cast("string")


def profile_table(df: DataFrame) -> DataFrame:
    """(column, type, max_value, nulls, rows) for every column, in one pass.

    Types use Spark's short names (bigint, int, timestamp); maxima are text,
    timestamps as ``yyyy-MM-dd HH:mm:ss`` in UTC.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(_max_text(df, f).alias(f"_max{i}"))
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_nul{i}"))
    row = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.col(f"_max{i}").alias("max_value"),
                F.col(f"_nul{i}").cast("long").alias("nulls"),
                F.col("_rows").cast("long").alias("rows"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return row.select(F.inline(entries))


def clicks_per_day(stacked: DataFrame, ts: str = "click_time") -> DataFrame:
    """Clicks per (split, UTC calendar day)."""
    return stacked.groupBy("split", utc_date(ts).alias("day")).agg(F.count(F.lit(1)).alias("clicks"))


def hourly_volume(df: DataFrame, ts: str = "click_time", label: str = "is_attributed", ip: str = "ip") -> DataFrame:
    """Clicks, installs and distinct ips per whole UTC hour.

    Most ips come once in an hour, so clicks are shuffled before they are grouped: a task
    that grouped a whole file first would hold nearly all of its clicks in memory.
    """
    rows = df.select(utc_hour_start(ts).alias("hour_start"), F.col(ip).alias("ip"), (F.col(label) == 1).alias("installed"))
    per_ip = spread(rows, df.count(), "hour_start", "ip").groupBy("hour_start", "ip").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if("installed").alias("installs")
    )
    return per_ip.groupBy("hour_start").agg(F.sum("clicks").alias("clicks"), F.sum("installs").alias("installs"), F.count("ip").alias("ips"))


def time_ordered_head(df: DataFrame, n: int = 10, order: Sequence[str] = ("click_time", "click_seq")) -> DataFrame:
    """The first n rows in ``order`` with pos from 1.

    Spark plans ``orderBy().limit(n)`` as a top-k per partition, so only n rows
    per task meet in the final step; the position is numbered over those n.
    """
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast("long").alias("pos"), *head.columns)
