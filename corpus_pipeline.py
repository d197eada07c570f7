"""From raw documents to token ids, stage by stage.

Quality rules drop junk, repeated passages are cut, one document of each group of near
copies stays, the sources are mixed to their target weights, and the mix is encoded.

Defined results: documents with a null or empty text, or one without words, are junk. Rows
with null or repeated ids are treated one by one, but a row with a null id loses no repeated
passage, and such a row or one of several with equal ids is never the earlier place of one.
Texts are processed whole, however long. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import byte_pairs, jaccard_join, line_dedup, mixing, quality
from clicklens.llm.tables import read_table, stored
from clicklens.llm.wordpiece import read_vocabulary, vocabulary_path


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages seen before; those of which no word is left go."""
    left = line_dedup.dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return left.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the first as stored, and all others."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("row")), "numbered")
    first = jaccard_join.join_similar(rows.select("doc_id", "row.text")).where("doc_id = component_id")
    return rows.join(first, "doc_id", "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return byte_pairs.encode_ids(docs, read_vocabulary(vocabulary_path()))


STAGES = [
    ("quality rules", drop_junk),
    ("line dedup", cut_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
