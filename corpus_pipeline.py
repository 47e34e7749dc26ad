"""From raw documents to training tokens: judge, remove copies, mix the sources, encode.

Every stage takes the session, the documents that the stage before it kept, and the folder of the source
tables.  All but the last return documents with the columns they came with; an empty table passes through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.llm.bpe_reuse import encode_texts
from sheetsmith.llm.exact_dedup import exact_duplicates
from sheetsmith.llm.mixing import mix_sources
from sheetsmith.llm.near_duplicates import near_duplicates
from sheetsmith.llm.quality_rules import good_documents
from sheetsmith.llm.tables import saved, saved_alone


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with an id that also tells apart rows of one id and different texts; it sorts like the id."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")


def _only(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], keep: str) -> DataFrame:
    """One row of ``docs`` for every id of ``_keyed`` for which ``judge`` gives a row that meets ``keep``.

    ``judge`` gives a row for every row of ``docs``, which tells the repeated rows; only those are shuffled.
    """
    def kept() -> DataFrame:
        keys = judge(_keyed(docs)).groupBy("doc_id").agg(F.max(F.expr(keep)).alias("keep"), F.count("*").alias("n_rows")).filter("keep")
        return keys.select(F.col("doc_id.doc_id").alias("kept_id"), F.col("doc_id.text_hash").alias("kept_hash"), "n_rows")

    keys = saved_alone(kept, "kept")
    text_hash = F.xxhash64("text")

    def rows(of: DataFrame) -> DataFrame:
        return docs.join(of, docs["doc_id"].eqNullSafe(of["kept_id"]) & (text_hash == of["kept_hash"]), "left_semi")

    repeated = rows(keys.filter("n_rows > 1")).withColumn("text_hash", text_hash).dropDuplicates(["doc_id", "text_hash"])
    return rows(keys.filter("n_rows = 1")).unionByName(repeated.select(docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base test and every rule learned from the labelled ones."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside: the one with the smallest id."""
    return _only(docs, exact_duplicates, "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the one with the smallest id."""
    return _only(docs, near_duplicates, "doc_id <=> component_id")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it, from never to three times."""
    key = F.xxhash64("doc_id", "source", "text")

    def taken_copies() -> DataFrame:
        mixed = mix_sources(docs.select(key.alias("doc_id"), "source", "text"))
        # Of rows that agree in all three, one is taken as often as all of them together.
        return (mixed.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.sum("copies").alias("copies"), F.count("*").alias("n_rows"))
                .filter("copies > 0"))

    copies = saved_alone(taken_copies, "copies")
    taken = docs.join(copies, key == copies["mixed_id"])
    once = taken.filter("n_rows = 1")
    repeated = taken.filter("n_rows > 1").dropDuplicates(["mixed_id"])
    return (once.unionByName(repeated).withColumn("copy_number", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return encode_texts(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mix", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
