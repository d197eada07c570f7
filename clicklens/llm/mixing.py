"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the words in proportion to its weight, but at most
``max_epochs`` times what it holds. What a capped source cannot give is shared among the
rest by weight until no source is above its cap. A source is then taken in whole
repetitions, and the fraction that is left takes its documents in a seeded hash order up to
the cut that comes nearest to the target.

Defined results: a null text has size 0 and gives nothing; a null source is a source of its
own; rows with equal ids and sizes are taken alike; an empty table gives an empty result;
other columns, whatever their names, play no part in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.tables import read_table, stored, word_count

MAX_EPOCHS = 3
CYCLE = (5.0, 2.0, 1.0)

#: The seeded order of a source is cut in two steps: first by slices of it, then within one slice.
SLICES = 4096


def source_sizes(sizes: DataFrame) -> DataFrame:
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = CYCLE) -> DataFrame:
    """Weights that repeat over the sources in code point order, null last. One row per source."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.get(weights, rank % len(cycle)))


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS, total: Column | None = None) -> DataFrame:
    """Add ``target`` to (source, source_size, weight), a table with one row per source.

    Sources are filled in the order in which they reach their caps, so what the capped
    ones leave is a running sum. ``total`` defaults to the sum of all sizes.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    every = Window.partitionBy()
    order = Window.orderBy(F.col("_full_at"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    df = sources.withColumns({"_cap": cap, "_full_at": cap / F.col("weight")})
    df = df.withColumn("_total", total if total is not None else F.sum("source_size").over(every).cast("double"))
    left = F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    df = df.withColumn("_level", left / weight_left)
    df = df.withColumn("_capped", F.col("_level") >= F.col("_full_at"))
    level = F.min(F.when(~F.col("_capped"), F.struct("_full_at", "_level"))).over(every)["_level"]
    df = df.withColumn("target", F.when(F.col("_capped"), F.col("_cap")).otherwise(F.col("weight") * level))
    return df.drop("_cap", "_full_at", "_total", "_level", "_capped")


def _place(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")


def _slice() -> Column:
    return F.shiftrightunsigned("_place", 64 - SLICES.bit_length() + 1).cast("int")


def repetition_plan(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Per source: whole repetitions, and the last place of its seeded order that is taken once more.

    ``sizes`` has (doc_id, source, size). Running sums are taken over slices of each
    source first and then within the one slice that holds the cut, so a source with a
    large share of all documents never passes through one task.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("whole", F.floor(ratio + 1e-9))
    plan = plan.withColumn("_extra", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    placed = sizes.where(F.col("size") > 0).withColumn("_place", _place(seed)).withColumn("_slice", _slice())
    slices = placed.groupBy("source", "_slice").agg(F.sum("size").alias("_size"))
    so_far = Window.partitionBy("source").orderBy("_slice")
    slices = slices.withColumn("_before", F.sum("_size").over(so_far) - F.col("_size"))
    key = plan.select(F.col("source").alias("_source"), "_extra")
    cut = slices.join(key, F.col("source").eqNullSafe(F.col("_source"))).where(
        (F.col("_before") <= F.col("_extra")) & (F.col("_extra") < F.col("_before") + F.col("_size"))
    ).select("_source", F.col("_slice").alias("_cut"), "_before", "_extra")
    inside = placed.join(cut, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_cut")))
    order = Window.partitionBy("_source").orderBy(F.col("_place") + F.lit(0))
    inside = inside.withColumn("_reach", F.col("_before") + F.sum("size").over(order))
    start = cut.select("_source", F.lit(None).cast("long").alias("_last"), F.col("_before").alias("_reach"), "_extra", "_cut")
    ends = start.unionByName(inside.select("_source", F.col("_place").alias("_last"), "_reach", "_extra", "_cut"))
    nearest = ends.groupBy("_source").agg(
        F.min_by(F.struct("_cut", "_last"), F.struct(F.abs(F.col("_reach") - F.col("_extra")), "_reach")).alias("_end")
    )
    return plan.join(nearest, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "_extra")


def repetitions(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with the plan's columns and ``_copies``, how often the mix takes each row.

    Only the small per-source plan is joined; the documents themselves don't move.
    """
    plan = plan.withColumnRenamed("source", "_source")
    df = docs.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    df = df.withColumn("_place", _place(seed)).withColumn("_slice", _slice())
    in_cut = (F.col("_slice") == F.col("_end._cut")) & F.coalesce(F.col("_place") <= F.col("_end._last"), F.lit(False))
    more = F.coalesce((F.col("_slice") < F.col("_end._cut")) | in_cut, F.lit(False)).cast("long")
    return df.withColumn("_copies", F.coalesce("whole", F.lit(0)) + more).drop("_place", "_slice", "_end", "whole")


def plan_mix(docs: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """(sizes, plan): the size of each document, and what the mix takes of each source."""
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    targets = water_fill(cycled_weights(source_sizes(sizes)), max_epochs)
    return sizes, stored(repetition_plan(sizes, targets, seed), "mix-plan")


def mix(docs: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as many times as the mix takes it."""
    _, plan = plan_mix(docs, max_epochs, seed)
    keep = docs.select(F.struct("*").alias("_row"), "doc_id", "source")
    taken = repetitions(keep, plan, seed).where("_copies > 0")
    return taken.select(F.explode(F.array_repeat("_row", F.col("_copies").cast("int"))).alias("_row")).select("_row.*")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and how many of its words the mix takes."""
    sizes, plan = plan_mix(read_table(spark, data_dir, "documents"))
    return repetitions(sizes, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("_copies") * F.col("size")).alias("taken"), "source"
    )
