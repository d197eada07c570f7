"""Connected components of a graph given as a table of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.tables import stored


def connect(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); ``root`` is the smallest node that it reaches.

    Every step takes the smallest root among a node's neighbours and then follows that
    root's own root, so long chains shrink quickly. Each step is stored, and only the
    number of changed roots comes back to the driver.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")), "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, F.col("node") == F.col("a")).select("node", F.least("root", "near").alias("next"), "root")
        above = roots.select(F.col("node").alias("_node"), F.col("root").alias("_above"))
        step = lower.join(above, F.col("next") == F.col("_node")).select(
            "node", F.least("next", "_above").alias("root"), (F.least("next", "_above") != F.col("root")).alias("changed")
        )
        step = stored(step, "roots")
        roots = step.select("node", "root")
        if step.where("changed").isEmpty():
            return roots
