"""Calendar parts of a click time, computed in UTC whatever the session zone.

All parts come from whole epoch seconds, so they do not depend on
``spark.sql.session.timeZone`` and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 UTC."""
    return F.unix_seconds(_col(ts))


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    return F.floor(F.pmod(epoch_seconds(ts), F.lit(86400)) / 3600).cast("int")


def utc_day(ts: str | Column) -> Column:
    """Day of month, 1..31."""
    return F.dayofmonth(utc_date(ts))


def utc_wday(ts: str | Column) -> Column:
    """Weekday with Monday = 0 (Spark's ``weekday`` convention)."""
    return F.weekday(utc_date(ts))


def utc_week_of_month(ts: str | Column) -> Column:
    """(day - 1) div 7 + 1, so 1..5."""
    return (F.floor((utc_day(ts) - 1) / 7) + 1).cast("int")


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the whole UTC hour holding the instant."""
    return F.timestamp_seconds(F.floor(epoch_seconds(ts) / 3600) * 3600)


def utc_text(ts: str | Column) -> Column:
    """The instant as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    secs = epoch_seconds(ts)
    rem = F.pmod(secs, F.lit(86400))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        utc_date(ts).cast("string"),
        F.lit(" "),
        two(F.floor(rem / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(rem, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(rem, F.lit(60))),
    )


def add_time_parts(df: DataFrame, ts: str = "click_time") -> DataFrame:
    """Attach hour, day of month, weekday (Monday = 0) and epoch seconds."""
    return df.select(
        "*",
        utc_hour(ts).alias("hour"),
        utc_day(ts).alias("day"),
        utc_wday(ts).alias("wday"),
        epoch_seconds(ts).alias("epoch"),
    )


def add_time_category(df: DataFrame, ts: str = "click_time") -> DataFrame:
    """Attach week of month, weekday, day of month and hour as categories."""
    return df.select(
        "*",
        utc_week_of_month(ts).alias("week"),
        utc_wday(ts).alias("wday"),
        utc_day(ts).alias("day"),
        utc_hour(ts).alias("hour"),
    )
