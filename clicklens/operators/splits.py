"""Positions, batches, day filters, seeded splits and the train/test stack."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.time import utc_day
from clicklens.operators.sequence import started, with_sequence

SEQ_BUCKET = 1 << 20
"""Ids per bucket when ranking ids over the whole table."""

HASH_SPACE = 1 << 53


def add_position(df: DataFrame, id_col: str = "click_seq", name: str = "position", bucket: int = SEQ_BUCKET) -> DataFrame:
    """Rank of ``id_col`` over the whole table, from 0, without one-task windows.

    Ids are cut into ranges of ``bucket`` ids; ranks are counted within each
    range and offset by the rows of all earlier ranges (one summary row per
    range).
    """
    return with_sequence(
        df,
        [],
        [id_col],
        F.floor(F.col(id_col) / F.lit(bucket)).cast("long"),
        rank=name,
    )


def slice_positions(df: DataFrame, a: int, b: int, n: int, id_col: str = "click_seq") -> DataFrame:
    """Skip positions a..b-1 (1-based rank of ``id_col``), then keep the first n.

    Equivalent to a reader's skip-range-then-take, expressed as a filter on
    the position so it needs no ordered scan.
    """
    if b < a:
        raise ValueError("b must not be below a")
    ranked = add_position(df, id_col, "_sl_pos")
    pos = F.col("_sl_pos") + 1
    skipped = (pos >= a) & (pos < b)
    remaining = F.when(pos < a, pos).otherwise(pos - (b - a))
    return ranked.filter(~skipped & (remaining <= n)).drop("_sl_pos")


def batch_starts(df: DataFrame, n: int, id_col: str = "click_seq", bucket: int = SEQ_BUCKET) -> list[int]:
    """The id that each batch of n rows starts with, one number per batch.

    Only ids are read, and only the ranges of ``bucket`` ids that a batch starts in are sorted.
    """
    ids = df.select(F.col(id_col).alias("id"), F.floor(F.col(id_col) / F.lit(bucket)).cast("long").alias("range"))
    sizes = ids.where("id IS NOT NULL").groupBy("range").agg(F.count(F.lit(1)).alias("rows"))
    # one row per range of ids
    before = sizes.select("range", "rows", (F.sum("rows").over(Window.orderBy("range")) - F.col("rows")).alias("before"))
    cut = before.where(F.ceil(F.col("before") / n) * n < F.col("before") + F.col("rows")).drop("rows")
    rank = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy("id")) - 1
    starts = ids.join(cut, "range").select("id", rank.alias("rank")).where(F.col("rank") % n == 0)
    return sorted(row.id for row in starts.select("id").collect())


def add_batch_id(df: DataFrame, n: int, id_col: str = "click_seq", name: str = "batch_id", max_batches: int | None = None) -> DataFrame:
    """batch_id = (rank of ``id_col`` from 0) div n; batches past ``max_batches`` are dropped.

    Rows are not moved: each is compared with the ids that the batches start with.
    """
    if n <= 0:
        raise ValueError("batch size must be positive")
    found = batch_starts(df, n, id_col)
    starts = F.lit(found).cast("array<bigint>")
    out = df.where(F.col(id_col).isNotNull()).withColumn(name, (started(starts, F.col(id_col), len(found)) - 1).cast("long"))
    if max_batches is not None:
        out = out.filter(F.col(name) < max_batches)
    return out


def filter_day(df: DataFrame, d: int, ts: str = "click_time", batch: tuple[str, int] | None = None) -> DataFrame:
    """Keep clicks on day of month ``d`` (UTC).

    With ``batch=(column, id)`` only that batch is filtered and the others pass.
    """
    on_day = utc_day(ts) == d
    if batch is None:
        return df.filter(on_day)
    col, bid = batch
    return df.filter((F.col(col) != bid) | on_day)


def seeded_uniform(id_col: str, seed: int) -> Column:
    """A uniform draw in [0, 1) that depends only on the id and the seed."""
    h = F.xxhash64(F.lit(int(seed)), F.col(id_col))
    return F.pmod(h, F.lit(HASH_SPACE)).cast("double") / float(HASH_SPACE)


def random_split(df: DataFrame, ratio: float = 0.1, seed: int = 42, id_col: str = "click_seq", name: str = "split") -> DataFrame:
    """split = valid for a seeded ``ratio`` share of ids, else train; no shuffle."""
    return df.withColumn(name, F.when(seeded_uniform(id_col, seed) < ratio, "valid").otherwise("train"))


def stratified_split(
    df: DataFrame,
    ratio: float = 0.1,
    seed: int = 29,
    label: str = "is_attributed",
    id_col: str = "click_seq",
    name: str = "split",
) -> DataFrame:
    """Exactly ceil(ratio x c) clicks of each label value with c clicks go to valid.

    Clicks are ranked within their label by a seeded hash of the id; the rank
    runs over hash ranges, so the large negative class is spread over many
    tasks.
    """
    h = F.pmod(F.xxhash64(F.lit(int(seed)), F.col(id_col)), F.lit(HASH_SPACE))
    keyed = df.withColumn("_st_h", h)
    ranked = with_sequence(
        keyed,
        [label],
        ["_st_h", id_col],
        F.floor(F.col("_st_h") / F.lit(HASH_SPACE >> 12)).cast("long"),
        rank="_st_rank",
        size="_st_size",
    )
    quota = F.ceil(F.col("_st_size") * F.lit(float(ratio)) - F.lit(1e-9))
    return ranked.select(
        *df.columns, F.when(F.col("_st_rank") < quota, "valid").otherwise("train").alias(name)
    )


def union_splits(train: DataFrame, test: DataFrame, train_id: str = "click_seq", test_id: str = "click_id") -> DataFrame:
    """Stack training and scoring clicks, tagged split = train / test with a shared ``id``.

    Columns missing from one side are null there; the test side has a null label.
    """
    left = train.withColumnRenamed(train_id, "id").withColumn("split", F.lit("train"))
    right = test.withColumnRenamed(test_id, "id").withColumn("split", F.lit("test"))
    return left.unionByName(right, allowMissingColumns=True)


def separate_splits(stacked: DataFrame, split: str, id_name: str) -> DataFrame:
    """Rows of one origin, by tag, with ``id`` renamed back."""
    return stacked.filter(F.col("split") == split).drop("split").withColumnRenamed("id", id_name)


def ceil_share(ratio: float, count: int) -> int:
    """ceil(ratio x count), the size of a split side for ``count`` rows."""
    return int(math.ceil(ratio * count - 1e-9))
