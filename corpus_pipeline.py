"""Prepare a corpus for training: filter, deduplicate, mix and tokenize its documents.

Each stage takes the documents that the one before kept and writes its result
to the shared work folder.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_bpe, mixing, near_duplicates, quality, toxicity
from ledgerlens.llm.tables import DOCUMENT_COLUMNS, read_table, stored

BROADCAST_ROWS = 1 << 20


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    good = quality.score_documents(docs, read_table(spark, sf_dir, "labels")).where("predicted = 1")
    return docs.join(good.select("doc_id").distinct(), "doc_id", "left_semi").select(*DOCUMENT_COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the rows that are predicted to be toxic."""
    return toxicity.without_toxic(docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "labels"))


def keep_first_of_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id.

    Rows may be repeated, and an id may carry several texts; each text is then
    grouped by itself.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = (near_duplicates.near_duplicate_groups(keyed.select(F.col("row_key").alias("doc_id"), "text"))
              .select(F.col("doc_id").alias("row_key"), "component_id").distinct())
    first = (keyed.select("doc_id", "row_key").distinct().join(groups, "row_key")
             .groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first")).select("first.row_key"))
    return (keyed.join(first, "row_key", "left_semi").groupBy("row_key").agg(F.min(F.struct(*DOCUMENT_COLUMNS)).alias("row"))
            .select("row.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes its words, to the nearest whole copy.

    Texts without words, null ones included, are not in the mix.  The copies
    are counted for each row by itself, whatever its id.  Unless there are very
    many rows, the counts are brought to the texts and no text is moved.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    sized = mixing.sized(keyed.select(F.col("row_key").alias("doc_id"), "source", "text")).where("size > 0")
    copies = stored(mixing.mix(sized).groupBy("doc_id").agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies"))
                    .select(F.col("doc_id").alias("row_key"), "copies").where("copies > 0"), "copies")
    few = copies.count() <= BROADCAST_ROWS
    return keyed.join(F.broadcast(copies) if few else copies, "row_key").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their count and digests."""
    return byte_bpe.encode_documents(docs, byte_bpe.vocabulary(), with_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_first_of_group),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenized corpus made from the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
