"""Ordered statistics within a key that survive a hot key.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, and a
fraudulent ip is a hot key by definition.  Here each key is split further by a
coarse *bucket* of the sort order (an hour of click time, a slice of the score
range).  Windows run inside each (key, bucket) partition, and a small summary
per (key, bucket) -- row count, first and last row, bucket totals -- is combined
over the buckets of a key and joined back, which turns the local results into
exact key-wide ones:

* earlier rows of the key      = local row number - 1 + rows in earlier buckets
* key size                     = sum of the bucket counts
* previous / next row's value  = local lag / lead, or the neighbouring bucket's
  last / first row at the bucket edges
* running sum of a column      = local running sum + totals of earlier buckets

The summary has at most one row per (key, bucket), and a key's summary rows --
one per non-empty bucket -- are all that meet in one task.

Most keys of a click log are short, and for them the summary would be about as
large as the data.  :func:`time_parts` therefore counts the rows of each key and
cuts only the long ones, at times that leave about as many rows in each part.
:func:`with_time_sequence` then runs every other key as one plain window
partition.  On a log without long keys the whole plan is that one window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.sources.store import new_attempt_name, work_dir

HOUR_US = 3_600_000_000

_B = "_sq_bucket"


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_sq_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = [F.col(c).eqNullSafe(F.col(f"_sq_r_{c}")) for c in cols]
    return left.join(renamed, cond, "inner").drop(*[f"_sq_r_{c}" for c in cols])


def with_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    *,
    rank: str | None = None,
    size: str | None = None,
    prev: Mapping[str, str] | None = None,
    next: Mapping[str, str] | None = None,
    cumsum: Mapping[str, str] | None = None,
    null_safe: bool = False,
    whole_keys_when_null: bool = False,
) -> DataFrame:
    """Attach ordered statistics within ``keys``, sorted by ``order``.

    ``bucket`` must not decrease along ``order`` within a key (for example the
    hour of the time that leads ``order``).  Outputs, each optional:

    * ``rank``: number of rows of the key that come earlier (0 for the first)
    * ``size``: rows of the key
    * ``prev`` / ``next``: {output name: column}, the column's value on the
      previous / next row of the key, null at the key's first / last row
    * ``cumsum``: {output name: column}, the running sum up to and including
      the row

    Set ``null_safe`` when key columns can be null; null keys then form one
    group each, as a window would treat them.

    With ``whole_keys_when_null``, rows whose bucket is null belong to keys
    that are not split (all rows of such a key must have a null bucket): their
    window partition is the whole key, so their results come from it alone,
    and only the bucketed rows build and join the summary.
    """
    prev = dict(prev or {})
    next = dict(next or {})
    cumsum = dict(cumsum or {})
    keys = list(keys)
    part = keys + [_B]
    ordering = [F.col(c) for c in order]
    w = Window.partitionBy(*part).orderBy(*ordering)
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    local = df.withColumn(_B, bucket).select(
        "*",
        F.row_number().over(w).alias("_sq_lrn"),
        *[F.lag(F.col(c)).over(w).alias(f"_sq_lp_{o}") for o, c in prev.items()],
        *[F.lead(F.col(c)).over(w).alias(f"_sq_ln_{o}") for o, c in next.items()],
        *[F.sum(F.col(c)).over(w_run).alias(f"_sq_lc_{o}") for o, c in cumsum.items()],
        *[F.count(F.col(c)).over(w_run).alias(f"_sq_lk_{o}") for o, c in cumsum.items()],
    )
    if whole_keys_when_null:
        whole = local.filter(F.col(_B).isNull())
        whole_out = whole.select(
            *[F.col(c) for c in df.columns],
            *_whole_key_outputs(part, rank, size, prev, next, cumsum),
        )
        local = local.filter(F.col(_B).isNotNull())

    order_key = F.struct(*ordering)
    summary = local.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_sq_n"),
        *[F.max_by(F.col(c), order_key).alias(f"_sq_last_{o}") for o, c in prev.items()],
        *[F.min_by(F.col(c), order_key).alias(f"_sq_first_{o}") for o, c in next.items()],
        *[F.sum(F.col(c)).alias(f"_sq_tot_{o}") for o, c in cumsum.items()],
        *[F.count(F.col(c)).alias(f"_sq_totn_{o}") for o, c in cumsum.items()],
    )
    wk = Window.partitionBy(*keys).orderBy(_B)
    w_before = wk.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *part,
        "_sq_n",
        F.coalesce(F.sum("_sq_n").over(w_before), F.lit(0)).alias("_sq_off"),
        F.sum("_sq_n").over(Window.partitionBy(*keys)).alias("_sq_size"),
        *[F.lag(f"_sq_last_{o}").over(wk).alias(f"_sq_pb_{o}") for o in prev],
        *[F.lead(f"_sq_first_{o}").over(wk).alias(f"_sq_nb_{o}") for o in next],
        *[F.coalesce(F.sum(f"_sq_tot_{o}").over(w_before), F.lit(0)).alias(f"_sq_co_{o}") for o in cumsum],
        *[F.coalesce(F.sum(f"_sq_totn_{o}").over(w_before), F.lit(0)).alias(f"_sq_con_{o}") for o in cumsum],
    )

    joined = _null_safe_join(local, summary, part) if null_safe else local.join(summary, part, "inner")

    outputs: list[Column] = []
    if rank:
        outputs.append((F.col("_sq_lrn") - 1 + F.col("_sq_off")).cast("long").alias(rank))
    if size:
        outputs.append(F.col("_sq_size").cast("long").alias(size))
    for o in prev:
        outputs.append(
            F.when(F.col("_sq_lrn") == 1, F.col(f"_sq_pb_{o}")).otherwise(F.col(f"_sq_lp_{o}")).alias(o)
        )
    for o in next:
        outputs.append(
            F.when(F.col("_sq_lrn") == F.col("_sq_n"), F.col(f"_sq_nb_{o}")).otherwise(F.col(f"_sq_ln_{o}")).alias(o)
        )
    for o in cumsum:
        # Null values are skipped, as a window sum skips them: the sum stays null
        # only until the key's first non-null value, in whichever bucket it is.
        seen = F.col(f"_sq_lk_{o}") + F.col(f"_sq_con_{o}") > 0
        total = F.coalesce(F.col(f"_sq_lc_{o}"), F.lit(0)) + F.col(f"_sq_co_{o}")
        outputs.append(F.when(seen, total).alias(o))

    split_out = joined.select(*[F.col(c) for c in df.columns], *outputs)
    return whole_out.unionByName(split_out) if whole_keys_when_null else split_out


def _whole_key_outputs(part, rank, size, prev, next, cumsum) -> list[Column]:
    """Outputs of rows whose window partition holds their whole key."""
    outputs: list[Column] = []
    if rank:
        outputs.append((F.col("_sq_lrn") - 1).cast("long").alias(rank))
    if size:
        outputs.append(F.count(F.lit(1)).over(Window.partitionBy(*part)).cast("long").alias(size))
    outputs += [F.col(f"_sq_lp_{o}").alias(o) for o in prev]
    outputs += [F.col(f"_sq_ln_{o}").alias(o) for o in next]
    outputs += [F.col(f"_sq_lc_{o}").alias(o) for o in cumsum]
    return outputs


def short_key_columns(
    keys: Sequence[str],
    order: Sequence[str],
    *,
    rank: str | None = None,
    size: str | None = None,
    prev: Mapping[str, str] | None = None,
    next: Mapping[str, str] | None = None,
    cumsum: Mapping[str, str] | None = None,
) -> list[Column]:
    """The outputs of :func:`with_sequence` as plain window columns, for keys that fit into one task."""
    w = Window.partitionBy(*keys).orderBy(*order)
    outputs: list[Column] = []
    if rank:
        outputs.append((F.row_number().over(w) - 1).cast("long").alias(rank))
    if size:
        outputs.append(F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("long").alias(size))
    outputs += [F.lag(c).over(w).alias(o) for o, c in (prev or {}).items()]
    outputs += [F.lead(c).over(w).alias(o) for o, c in (next or {}).items()]
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outputs += [F.sum(c).over(so_far).alias(o) for o, c in (cumsum or {}).items()]
    return outputs


PART_ROWS_CONF = "clicklens.sequence.partRows"
"""Session setting: keys with more rows are cut into parts of about this many."""

DEFAULT_PART_ROWS = 100_000

TASK_ROWS = 200_000
"""Rows that a task sorts, several times and with all their features, without running out of memory."""

PART = "_sq_part"


def started(starts: Column, now: Column, most: int = (1 << 25) - 1) -> Column:
    """How many of the ascending ``starts``, ``most`` at most, are at most ``now``, by a binary search."""
    steps = F.array(*[F.lit(1 << k) for k in range(max(most, 1).bit_length() - 1, -1, -1)])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(starts, at + step - 1) <= now, at + step).otherwise(at))


@dataclass(frozen=True)
class TimeParts:
    """The keys over ``by`` that are too long for one task, and when their parts start.

    ``starts`` has (by..., ``_sq_starts``), the ascending start times of each long
    key's parts.  It holds one time for each ``partRows`` rows at most.  It is
    None if no key is long.  ``tasks`` is how many tasks the rows are dealt to, so
    that each can sort its own in memory.  ``placed`` says that the rows at hand are shuffled by
    ``by``, ``only_long`` that they hold long keys only.
    """

    by: tuple[str, ...]
    starts: DataFrame | None = None
    tasks: int = 1
    placed: bool = False
    only_long: bool = False

    @property
    def none(self) -> TimeParts:
        """For rows that hold no long key and are shuffled by ``by`` already."""
        return TimeParts(self.by, placed=True)

    def short(self, df: DataFrame) -> DataFrame:
        """The rows of all other keys, shuffled by ``by``."""
        if self.placed:
            return df
        rows = df if self.starts is None else df.join(self.starts, list(self.by), "left_anti")
        return rows.repartition(self.tasks, *self.by) if self.tasks > 1 else rows.repartition(*self.by)

    def each(self, df: DataFrame, build: Callable[[DataFrame, TimeParts], DataFrame]) -> DataFrame:
        """``build(rows, parts)`` for the short keys, whose rows are shuffled once for all it does, and for the long ones."""
        out = build(self.short(df), self.none)
        if self.starts is None:
            return out
        return out.unionByName(build(df.join(self.starts, list(self.by), "left_semi"), replace(self, only_long=True)))

    def long(self, df: DataFrame, time_us: str) -> DataFrame:
        """The rows of the long keys with their part's number in ``_sq_part``."""
        return self._numbered(df.join(self.starts, list(self.by)), time_us)

    def numbered(self, df: DataFrame, time_us: str) -> DataFrame:
        """All rows; ``_sq_part`` is null for those of other keys."""
        return self._numbered(df.join(self.starts, list(self.by), "left"), time_us)

    def with_earlier(self, rows: DataFrame, columns: Sequence[str], time_us: str, span_us: int, own: str) -> DataFrame:
        """Numbered ``rows`` of long keys, and what earlier parts leave in reach of each part, in one shuffle by part.

        For each combination of ``columns``, a part also gets the last time before it that
        is less than ``span_us`` old at its start. So whatever depends on the last row of a
        combination within the span can be found in each part alone. ``own`` tells the rows
        themselves from these.
        """
        columns = [*dict.fromkeys([*self.by, *columns])]
        last = rows.groupBy(*columns, PART).agg(F.max(time_us).alias(time_us))
        again = F.lead(PART).over(Window.partitionBy(*columns).orderBy(PART))
        last = last.withColumn("_sq_again", again).join(self.starts, list(self.by))
        in_reach = started(F.col("_sq_starts"), F.col(time_us) + F.lit(int(span_us) - 1)).cast("long")
        last = last.withColumn("_sq_until", F.least("_sq_again", in_reach)).where(F.col("_sq_until") > F.col(PART))
        earlier = last.select(*columns, time_us, F.explode(F.sequence(F.col(PART) + 1, "_sq_until")).alias(PART), F.lit(False).alias(own))
        both = rows.withColumn(own, F.lit(True)).unionByName(earlier, allowMissingColumns=True)
        return both.repartition(self.tasks, *self.by, PART) if self.tasks > 1 else both.repartition(*self.by, PART)

    @staticmethod
    def _numbered(joined: DataFrame, time_us: str) -> DataFrame:
        number = F.when(F.col("_sq_starts").isNotNull(), started(F.col("_sq_starts"), F.col(time_us)))
        return joined.withColumn(PART, number.cast("long")).drop("_sq_starts")


def stored_rows(df: DataFrame) -> DataFrame:
    """``df`` written once, for rows of long keys that every feature reads again."""
    path = work_dir(df.sparkSession, "long-keys", new_attempt_name())
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def time_parts(df: DataFrame, by: Sequence[str], time_us: str) -> TimeParts:
    """Find the keys of ``df`` with more than ``partRows`` rows and cut them by time.

    All rows are counted, so no long key is missed.  Rows of one second stay
    together.  What is found is stored, so that Spark knows its size.
    """
    spark, by = df.sparkSession, list(by)
    rows = int(spark.conf.get(PART_ROWS_CONF, str(DEFAULT_PART_ROWS)))
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_sq_n"))
    total, too_long = counts.agg(F.sum("_sq_n"), F.count_if(F.col("_sq_n") > rows)).first()
    tasks = math.ceil((total or 0) / TASK_ROWS)
    if not too_long:
        return TimeParts(tuple(by), tasks=tasks)
    long = counts.where(F.col("_sq_n") > rows).select(*by)
    second = (F.floor(F.col(time_us) / 1_000_000) * 1_000_000).alias("_sq_s")
    seconds = df.join(long, by, "left_semi").groupBy(*by, second).agg(F.count(F.lit(1)).alias("_sq_n"))
    before = F.sum("_sq_n").over(Window.partitionBy(*by).orderBy("_sq_s")) - F.col("_sq_n")
    parts = seconds.select(*by, "_sq_s", F.floor(before / rows).alias(PART)).groupBy(*by, PART).agg(F.min("_sq_s").alias("_sq_s"))
    starts = parts.groupBy(*by).agg(F.sort_array(F.collect_list("_sq_s")).alias("_sq_starts"))
    path = work_dir(spark, "time-parts", new_attempt_name())
    starts.write.parquet(path)
    return TimeParts(tuple(by), spark.read.parquet(path), tasks)


def with_time_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time_us: str,
    *,
    parts: TimeParts | None = None,
    null_safe: bool = False,
    **outputs,
) -> DataFrame:
    """:func:`with_sequence` over keys ordered by a microsecond time, cutting only long keys.

    ``order`` must lead with ``time_us``.  ``parts`` may come from a cheaper or
    wider table with the same keys, and serves every key set that holds its
    columns; by default the first of ``keys`` is looked at in ``df``.
    ``outputs`` are those of :func:`with_sequence`.
    """
    keys = list(keys)
    parts = parts or time_parts(df, keys[:1], time_us)
    if parts.starts is None:
        return df.select("*", *short_key_columns(keys, order, **outputs))
    placed = parts.numbered(df, time_us)
    return with_sequence(placed, keys, order, F.col(PART), null_safe=null_safe, whole_keys_when_null=True, **outputs).drop(PART)
