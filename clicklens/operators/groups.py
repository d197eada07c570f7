"""Per-key group features attached to every click.

Each feature is an aggregate of one column over the clicks sharing a key:
count, size, distinct count, mean, sample variance, or any aggregate Column a
caller supplies.  Features with the same key set share one ``groupBy``; the
per-key table is then joined back onto the clicks.  The aggregate runs partial
aggregation before its shuffle, so a hot key costs one row per map task, and
the join is either a broadcast -- only when the key columns' value domains
prove the per-key table small -- or left to adaptive execution, which
broadcasts small tables at run time and splits skewed join partitions.

Key sets that share a column, such as the ip, need no join: :func:`add_features_by_key`
shuffles the clicks by that column once and finds all their features in the same tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.time import epoch_micros
from clicklens.operators.sequence import TimeParts, time_parts
from clicklens.schema import BROADCAST_ROW_BOUND, KEY_DOMAIN
from clicklens.sources.store import new_attempt_name, work_dir


@dataclass(frozen=True)
class GroupFeature:
    """One aggregate of ``column`` per ``keys``, attached as ``name``.

    ``agg`` is one of ``count`` (non-null values), ``size`` (rows),
    ``nunique`` (exact distinct values), ``approx_nunique``, ``mean``,
    ``var`` (sample variance, null for one row), or a callable
    ``Column -> Column`` returning an aggregate expression.
    """

    keys: tuple[str, ...]
    column: str | None
    agg: str | Callable[[Column], Column]
    name: str | None = None

    @property
    def out(self) -> str:
        if self.name:
            return self.name
        if self.agg == "size":
            return "_".join(self.keys) + "_size"
        label = self.agg if isinstance(self.agg, str) else getattr(self.agg, "__name__", "apply")
        return f"{'_'.join(self.keys)}_{label}_{self.column}"


def _agg_expr(spec: GroupFeature) -> Column:
    col = F.col(spec.column) if spec.column else None
    if callable(spec.agg):
        return spec.agg(col)
    if spec.agg == "size":
        return F.count(F.lit(1))
    if spec.agg == "count":
        return F.count(col)
    if spec.agg == "nunique":
        return F.count_distinct(col)
    if spec.agg == "approx_nunique":
        return F.approx_count_distinct(col, 0.01)
    if spec.agg == "mean":
        return F.avg(col)
    if spec.agg == "var":
        return F.var_samp(col)
    raise ValueError(f"unknown aggregate {spec.agg!r}")


def domain_rows(keys: Sequence[str]) -> float:
    """Upper bound on distinct key combinations, or inf when unbounded."""
    bound = 1.0
    for k in keys:
        if k not in KEY_DOMAIN:
            return math.inf
        bound *= KEY_DOMAIN[k]
    return bound


def attach(df: DataFrame, table: DataFrame, keys: Sequence[str], bound: int = BROADCAST_ROW_BOUND) -> DataFrame:
    """Left-join a per-key table onto every row; null keys get null features.

    A table with at most ``bound`` possible keys is broadcast. That holds for validated
    clicks only; with a ``bound`` of 0, Spark decides by the table's size.
    """
    right = F.broadcast(table) if domain_rows(keys) <= bound else table
    return df.join(right, list(keys), "left")


def _by_keys(specs: Sequence[GroupFeature]) -> dict[tuple[str, ...], list[GroupFeature]]:
    found: dict[tuple[str, ...], list[GroupFeature]] = {}
    for spec in specs:
        found.setdefault(tuple(spec.keys), []).append(spec)
    return found


def add_group_features(df: DataFrame, specs: Sequence[GroupFeature], onto: DataFrame | None = None, bound: int = BROADCAST_ROW_BOUND) -> DataFrame:
    """Attach every feature of ``specs``; the row count is unchanged.

    The features are attached to ``onto``, by default ``df`` itself; give the
    same rows with more columns there, and they are not computed for the groups.
    """
    out = df if onto is None else onto
    for keys, group in _by_keys(specs).items():
        table = df.groupBy(*keys).agg(*[_agg_expr(s).alias(s.out) for s in group])
        out = attach(out, table, keys, bound)
    return out


def _add_stored_groups(df: DataFrame, specs: Sequence[GroupFeature], onto: DataFrame) -> DataFrame:
    """:func:`add_group_features` with stored per-key tables: Spark knows their size and shuffles no clicks for small ones."""
    spark = df.sparkSession
    for keys, group in _by_keys(specs).items():
        path = work_dir(spark, "group-tables", new_attempt_name())
        df.groupBy(*keys).agg(*[_agg_expr(s).alias(s.out) for s in group]).write.parquet(path)
        onto = attach(onto, spark.read.parquet(path), keys)
    return onto


def _add_group_windows(df: DataFrame, specs: Sequence[GroupFeature]) -> DataFrame:
    """The features of rows that are shuffled by a column of all keys; null keys get null features."""
    by_keys = _by_keys(specs)
    # in this order, key sets that begin alike share a sort
    for keys in sorted(by_keys, reverse=True):
        w = Window.partitionBy(*keys)
        known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        columns, values = df.columns, []
        for s in sorted(by_keys[keys], key=lambda s: s.column or ""):
            value = None if s.agg == "nunique" else _agg_expr(s).over(w)
            if value is None:
                # equal values follow each other, so the last one's rank is their number; a null ranks too
                df = df.withColumn(f"_rank_{s.out}", F.dense_rank().over(w.orderBy(s.column)))
                value = (F.max(f"_rank_{s.out}").over(w) - F.max(F.col(s.column).isNull().cast("int")).over(w)).cast("long")
            values.append(F.when(known, value).alias(s.out))
        df = df.select(*columns, *values)
    return df


def add_features_by_key(
    df: DataFrame,
    specs: Sequence[GroupFeature],
    build: Callable[[DataFrame, TimeParts], DataFrame] = lambda rows, parts: rows,
    by: str = "ip",
    time_col: str = "click_time",
) -> DataFrame:
    """Attach ``specs`` and what ``build(rows, parts)`` adds to the rows, with one shuffle by ``by`` for all of it.

    Only keys too long for a task, and features whose keys lack ``by``, get theirs
    by a join with a per-key table.
    """
    parts = time_parts(df.select(by, epoch_micros(time_col).alias("_t")), [by], "_t")
    shared = [s for s in specs if by in s.keys]

    def features(rows: DataFrame, parts: TimeParts) -> DataFrame:
        built = build(rows, parts)
        return _add_stored_groups(rows, shared, built) if parts.only_long else _add_group_windows(built, shared)

    return _add_stored_groups(df, [s for s in specs if by not in s.keys], parts.each(df, features))


def add_group_size(df: DataFrame, keys: Sequence[str], name: str | None = None, log: bool = False) -> DataFrame:
    """Rows per key as ``{keys}_count``; with ``log``, ln(1 + n) instead."""
    out_name = name or ("_".join(keys) + "_count")
    res = add_group_features(df, [GroupFeature(tuple(keys), None, "size", out_name)])
    return res.withColumn(out_name, F.log1p(F.col(out_name))) if log else res


def add_group_log_counts(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """floor(ln(1 + non-null count)) of each column per key, one name per column."""
    prefix = "_".join(keys)
    specs = [GroupFeature(tuple(keys), c, "count", f"{prefix}_count_{c}") for c in columns]
    res = add_group_features(df, specs)
    return res.select(
        *[c for c in df.columns],
        *[F.floor(F.log1p(F.col(s.out))).cast("long").alias(s.out) for s in specs],
    )


def add_clicks_per_distinct(df: DataFrame, keys: Sequence[str], column: str, name: str | None = None) -> DataFrame:
    """Rows divided by distinct values of ``column``, per key."""
    out_name = name or f"{'_'.join(keys)}_AvgViewPerDistinct_{column}"
    table = df.groupBy(*keys).agg(
        F.try_divide(F.count(F.lit(1)).cast("double"), F.count_distinct(column)).alias(out_name)
    )
    return attach(df, table, keys)
