"""Isotonic calibration: the rising step function of a score that fits the labels best.

Neighbouring scores are pooled as long as the install rate does not rise. Pooling gives the
same steps in any order, so each task first pools one range of scores, however large a group
is, and only the steps that are left meet in one task per group. Their install rates rise and
are fractions of row counts, so they are far fewer than the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.operators.metrics import scored

RUNS = ("run_id", "epoch")


def pool_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pool steps (group..., from_score, to_score, rows, installs), which come by group and rising score."""
    steps: list[tuple] = []
    schema = None
    for batch in batches:
        schema = batch.schema
        done = 0  # steps of earlier groups, which no longer change
        for *group, low, high, rows, installs in zip(*(column.to_pylist() for column in batch.columns)):
            if steps and list(steps[-1][:-4]) != group:
                done = len(steps)
            while len(steps) > done and steps[-1][-1] * rows >= installs * steps[-1][-2]:
                *_, low, _, rows_before, installs_before = steps.pop()
                rows, installs = rows + rows_before, installs + installs_before
            steps.append((*group, low, high, rows, installs))
        if done:
            yield _batch(steps[:done], schema)
            steps = steps[done:]
    if steps:
        yield _batch(steps, schema)


def _batch(steps: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*steps), schema)], schema.names)


def isotonic_steps(df: DataFrame, group: Sequence[str] = RUNS, label: str = "label", score: str = "score") -> DataFrame:
    """(group..., step, from_score, to_score, rows, installs, probability) of each group's best rising fit.

    Rows without a score are left out. Equal scores share a step, and the probability, the
    share of label 1 in a step, strictly rises from one step to the next.
    """
    each = scored(df, score).groupBy(*group, F.col(score).alias("from_score")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("installs")
    )
    steps = each.select(*group, "from_score", F.col("from_score").alias("to_score"), "rows", "installs")
    order = [*group, "from_score"]
    for dealt in (lambda df: df.repartitionByRange(*order), lambda df: df.repartition(*group)):
        steps = dealt(steps).sortWithinPartitions(*order).mapInArrow(pool_steps, steps.schema)
    number = F.row_number().over(Window.partitionBy(*group).orderBy("from_score")).cast("long")
    return steps.select(
        *group, number.alias("step"), "from_score", "to_score", "rows", "installs", (F.col("installs") / F.col("rows")).alias("probability")
    )
