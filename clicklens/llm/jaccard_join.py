"""Exact Jaccard join of word-shingle sets by grouped prefixes.

Two documents link when their sets of 5-word shingles have a Jaccard similarity of 0.75 or
more. The join is exact for these sets and emits no pairs within groups of copies:

1. Shingles are ordered by hash. Two sets that link share several of the first shingles of
   that order (the prefix), so a document whose prefix holds too few shingles seen
   elsewhere links with nothing. This clears most documents with one count.
2. Documents of the same size and the same prefix form one group. A group joins as one
   member until it is expanded, and documents with equal sets stay one class throughout.
3. The whole sets of what is left are ordered anew, rare shingles first. Sets that hold too
   few shared shingles go; of the others only a prefix of rare ones counts, and whoever
   links shares one of them.
4. Members of a group are compared with its first member, and every document with the pivot
   that it has most in common with. Only those that are left in different components are
   then compared with all they share a rare shingle with.

Defined results: a null or empty text, or one without words, has an empty set and links
with nothing; repeated rows link by their equal sets; rows with a null id link but never
name a component; an empty table gives an empty result; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.components import connect
from clicklens.llm.shingles import WordHashes, shingle_set
from clicklens.llm.tables import read_table, stored

#: Sets link when 100 * intersection >= PERCENT * union.
PERCENT = 75

#: Linked sets share at least one shingle of their prefixes for every so many shingles they have, and one more.
STEP = 16


def common_needed(n):
    """Smallest intersection with which a set of ``n`` shingles can link (numbers or columns)."""
    return -(-n * PERCENT // 100)


def prefix_length(n: int) -> int:
    """Shingles of the hash order in which linked sets share ``1 + n // STEP`` at least."""
    return min(n, n - common_needed(n) + 1 + n // STEP)


def shared_needed(n: Column) -> Column:
    """Prefix shingles that a set of ``n`` has in common with any set it links to, which may be smaller."""
    return 1 + F.floor(F.ceil(n * PERCENT / 100) / STEP)


def _sets(docs: DataFrame, columns: str, row) -> DataFrame:
    """Apply ``row(set) -> tuple`` to the shingle set of each document; ``columns`` are the types it gives."""
    schema = f"doc_id long, {columns}"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        types = None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows = [row(shingle_set(text.as_py(), words)) for text in part.column(1)]
                types = types or [pa.list_(pa.int64()) if isinstance(v, np.ndarray) else None for v in rows[0]]
                values = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([part.column(0), *values], [c.split()[0] for c in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, schema)


def _signature(shingles: np.ndarray) -> tuple:
    n = len(shingles)
    return n, xxhash.xxh3_128_digest(shingles.tobytes()), xxhash.xxh3_64_digest(shingles[: prefix_length(n)].tobytes())


def _prefix(shingles: np.ndarray) -> tuple:
    return len(shingles), shingles[: prefix_length(len(shingles))].view(np.int64)


def _whole(shingles: np.ndarray) -> tuple:
    return (shingles.view(np.int64),)


def may_link(docs: DataFrame) -> DataFrame:
    """Ids of the documents whose prefixes share enough shingles with others."""
    prefixes = _sets(docs, "n long, prefix array<long>", _prefix)
    rows = prefixes.select("doc_id", "n", F.explode("prefix").alias("shingle"))
    often = rows.groupBy("shingle").count().where("count > 1").select("shingle")
    return enough_shared(rows.join(often.hint("shuffle_hash"), "shingle"))


def enough_shared(rows: DataFrame) -> DataFrame:
    """Drop documents that have fewer shingles here than any link needs."""
    per_doc = rows.groupBy("doc_id").agg(F.count("*").alias("m"), F.first("n").alias("n"))
    return per_doc.where(F.col("m") >= shared_needed(F.col("n"))).select("doc_id")


def rare_prefixes(sets: DataFrame) -> DataFrame:
    """(doc_id, n, shingle, ahead): of each whole set, the rare shared shingles of which any link shares one.

    Linked sets have three quarters of their shingles in common, so a set with fewer shared
    ones drops out, and the most frequent ones beyond its prefix are not needed. ``ahead``
    counts the shared shingles from this one on: two sets that meet here for the first time
    have no more than that in common.
    """
    n = F.size("shingles").alias("n")
    rows = sets.select("doc_id", n, F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    shared = rows.join(counts, "shingle").groupBy("doc_id").agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("s")
    )
    spare = F.size("s") - F.ceil(F.col("n") * PERCENT / 100).cast("int") + 1
    kept = shared.where(spare > 0).select("doc_id", "n", F.size("s").alias("m"), F.posexplode(F.slice("s", F.lit(1), spare)).alias("at", "s"))
    return kept.select("doc_id", "n", "s.shingle", (F.col("m") - F.col("at")).alias("ahead"))


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole sets link."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b"))
    both = F.size(F.array_intersect("_a", "_b"))
    return pairs.join(one, "a").join(two, "b").where(
        100 * both >= PERCENT * (F.size("_a") + F.size("_b") - both)
    ).select("a", "b")


def _comparable(n: str, m: str) -> Column:
    return (F.col(n) * 100 >= F.col(m) * PERCENT) & (F.col(m) * 100 >= F.col(n) * PERCENT)


def pivot_pairs(lists: DataFrame) -> DataFrame:
    """Each document with the pivot that it shares the most rare shingles with.

    The pivot of a shingle is the document with the smallest id that holds it.
    """
    pivots = lists.groupBy("shingle").agg(F.min(F.struct("doc_id", "n")).alias("p"))
    met = lists.join(pivots, "shingle").where(F.col("doc_id") != F.col("p.doc_id")).select(
        F.col("doc_id").alias("a"), F.col("p.doc_id").alias("b"), "n", F.col("p.n").alias("m")
    )
    met = met.where(_comparable("n", "m")).groupBy("a", "b").count()
    return met.groupBy("a").agg(F.max(F.struct("count", "b")).alias("best")).select("a", F.col("best.b").alias("b"))


def enough_ahead(ahead: Column, sizes: Column) -> Column:
    """Whether sets with ``sizes`` shingles in all can link if they have ``ahead`` in common."""
    return (100 + PERCENT) * ahead >= PERCENT * sizes


def remaining_pairs(lists: DataFrame) -> DataFrame:
    """All pairs that can link, share a shingle and lie in different components.

    In each shingle's list, the members of its largest component are only compared with
    members of others, so a list within one component costs nothing. The smaller set of a
    pair needs more of itself in common than the larger one, so it only counts where it has
    that much ahead; sets that merely share a frequent passage hardly ever do.
    """
    by_root = lists.groupBy("shingle", "root").count()
    largest = by_root.groupBy("shingle").agg(F.max(F.struct("count", "root"))["root"].alias("_root"), F.count("*").alias("_roots"))
    mixed = lists.join(largest.where("_roots > 1"), "shingle")
    can_be_smaller = enough_ahead(F.col("ahead"), 2 * F.col("n"))
    # "a" is the smaller set of a pair or the larger one, "b" the other
    roles = lambda always, smaller: F.explode(F.when(can_be_smaller, F.array(F.lit(always), F.lit(smaller))).otherwise(F.array(F.lit(always))))
    few = mixed.where(F.col("root") != F.col("_root")).select(
        "shingle", roles("a larger", "a smaller").alias("role"), F.col("doc_id").alias("a"), "n", F.col("ahead").alias("_ahead"), F.col("root").alias("_from")
    )
    every = mixed.select("shingle", roles("a smaller", "a larger").alias("role"), F.col("doc_id").alias("b"), F.col("n").alias("m"), "ahead", "root")
    in_role = F.when(F.col("role") == "a smaller", F.col("n") <= F.col("m")).otherwise(F.col("n") >= F.col("m"))
    pairs = few.join(every, ["shingle", "role"]).where(
        (F.col("_from") != F.col("root")) & in_role & enough_ahead(F.least("_ahead", "ahead"), F.col("n") + F.col("m"))
    )
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def find_links(docs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Links (a, b) between documents with different sets, enough to connect all that link."""
    # one document stands for each class of equal sets
    classes = signatures.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.min("group").alias("group"))
    classes = stored(classes, "jaccard-classes")
    members = stored(may_link(docs).join(classes, "doc_id", "left_semi"), "jaccard-members")
    sets = stored(_sets(docs.join(members, "doc_id", "left_semi"), "shingles array<long>", _whole), "jaccard-sets")
    lists = stored(rare_prefixes(sets), "jaccard-lists")
    members = lists.select("doc_id").distinct()
    # members of a group are compared with its first member, not with each other
    groups = classes.join(members, "doc_id", "left_semi")
    first = groups.groupBy("group").agg(F.min("doc_id").alias("b"))
    hung = groups.join(first, "group").where("doc_id != b").select(F.col("doc_id").alias("a"), "b")
    links = stored(linked(hung.unionByName(pivot_pairs(lists)).distinct(), sets), "jaccard-links")
    roots = connect(links)
    placed = lists.join(roots, F.col("doc_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "doc_id"))
    placed = stored(placed.drop("node"), "jaccard-placed")
    return links.unionByName(linked(remaining_pairs(placed), sets))


def join_similar(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document; linked documents share a component."""
    signatures = stored(_sets(docs, "n long, class binary, group binary", _signature), "jaccard-signatures")
    classes = signatures.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("first"))
    roots = connect(find_links(docs, signatures))
    classes = classes.join(roots, F.col("first") == F.col("node"), "left").select("class", F.coalesce("root", "first").alias("component"))
    alone = signatures.where("n = 0").select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    placed = signatures.where("n > 0").join(classes, "class")
    return placed.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.col("component").alias("component_id")).unionByName(alone)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of shingles and the component of near copies it belongs to."""
    return join_similar(read_table(spark, data_dir, "documents"))
