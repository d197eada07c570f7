"""Sharding by extendible hashing.

A directory maps hash prefixes to shards. It starts with one bucket for everything, and
only buckets over the byte limit split on one more bit, so shards stay within the limit
while small ones are left whole.

Defined results: a null text counts as 0 bytes; a document over the limit gets a shard of
its own; rows equal in id and text spread over shards by their position in the input; an
empty table gives an empty result; other columns play no part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.tables import read_table, stored, text_or_empty

SHARD_BYTES = 64 * 2**20

#: The last bits of a key come from a row's position and tell apart rows that are equal otherwise.
BITS, ROW_BITS = 64, 16


def _prefix(depth: int | Column) -> Column:
    """The first ``depth`` bits of the key as text; the name of the bucket that holds it."""
    return F.substring(F.lpad(F.bin("key"), BITS, "0"), F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, key) of every document."""
    mask = -(1 << ROW_BITS)
    row = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND((1 << ROW_BITS) - 1)
    key = F.xxhash64("doc_id", text_or_empty()).bitwiseAND(mask).bitwiseOR(row)
    return docs.select("doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), key.alias("key"))


def split_buckets(cells: DataFrame, start: int, depth: int, max_bytes: int) -> DataFrame:
    """Buckets of ``cells`` (cell, n_bytes, n_docs) that no longer split, and how the rest stand at ``depth``.

    A cell's bucket is its shortest prefix that fits the limit. Returns (cell, shard,
    shard_bytes), with a null shard where even the whole cell is over the limit.
    """
    levels = F.explode(F.sequence(F.lit(start), F.lit(depth))).alias("level")
    prefixes = cells.select("*", levels).withColumn("bucket", F.substring("cell", F.lit(1), F.col("level")))
    buckets = prefixes.groupBy("bucket").agg(F.sum("n_bytes").alias("bytes"), F.sum("n_docs").alias("docs"))
    fits = buckets.where((F.col("bytes") <= max_bytes) | (F.col("docs") == 1)).select("bucket", "bytes")
    first = prefixes.select("cell", "bucket", "level").join(fits, "bucket").groupBy("cell").agg(
        F.min(F.struct("level", "bucket", "bytes")).alias("first")
    )
    return cells.select("cell").join(first, "cell", "left").select(
        "cell", F.col("first.bucket").alias("shard"), F.col("first.bytes").alias("shard_bytes")
    )


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, n_bytes, shard, shard_bytes) with every shard of two documents or more within ``max_bytes``.

    The directory is worked out on sums per hash prefix, a few for each shard. Prefixes
    that are still too large go one round deeper, with only their own documents.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    rest = stored(keyed(docs), "shard-keys")
    total = rest.agg(F.sum("n_bytes")).first()[0] or 0
    start, depth, done = 0, min(BITS, max(1, (total // max_bytes).bit_length() + 3)), []
    while True:
        cells = rest.groupBy(_prefix(depth).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_docs"))
        directory = stored(split_buckets(cells, start, depth, max_bytes), "shard-directory")
        found = rest.withColumn("cell", _prefix(depth)).join(directory, "cell")
        if depth == BITS:
            whole = F.coalesce("shard", "cell")
            return reduce(DataFrame.unionByName, [*done, found.withColumn("shard", whole).drop("cell", "key")])
        done.append(found.where(F.col("shard").isNotNull()).drop("cell", "key"))
        if directory.where(F.col("shard").isNull()).isEmpty():
            return reduce(DataFrame.unionByName, done)
        rest = found.where(F.col("shard").isNull()).select("doc_id", "n_bytes", "key")
        start, depth = depth + 1, min(BITS, depth + 8)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, named by its hash prefix, and the bytes that the shard holds."""
    return assign_shards(read_table(spark, data_dir, "documents"))
