"""Exact duplicates by chunk recipes.

A text, its white space squeezed, is cut into content-defined chunks and becomes the ordered list of
their identifiers.  Identifiers are verified to name one content each, and then equal lists are equal
texts.  Only lists and digests are moved between machines, a few hundredths of the text; the texts
themselves are read once, where they lie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.llm.chunks import chunk_bounds
from sheetsmith.llm.tables import saved
from sheetsmith.llm.text_bytes import slices

MEAN_CHUNK_BYTES = 1024


def _recipes(mean_bytes: int, id_bits: int, seed: int):
    """Arrow batches of (doc_id, text) to (doc_id, text_sha256, ids, digests)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1), seed):
                texts = texts.squeezed()
                starts, ends, first = chunk_bounds(texts, mean_bytes)
                ids = (texts.hashes(starts, ends) >> np.uint64(64 - id_bits)).view(np.int64)
                view = memoryview(np.ascontiguousarray(texts.data))
                digests = [hashlib.blake2b(view[a:b], digest_size=16).digest() for a, b in zip(starts.tolist(), ends.tolist())]
                shas = [hashlib.sha256(view[a:b]).hexdigest()
                        for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())]
                lists = pa.array(first, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(shas, pa.string()),
                     pa.ListArray.from_arrays(lists, pa.array(ids)),
                     pa.ListArray.from_arrays(lists, pa.array(digests, pa.binary()))],
                    ["doc_id", "text_sha256", "ids", "digests"])

    return run


def chunk_recipes(docs: DataFrame, mean_bytes: int = MEAN_CHUNK_BYTES, id_bits: int = 64) -> DataFrame:
    """``doc_id, text_sha256, ids, row``: each text's verified chunk identifiers in order.

    If two contents ever share an identifier, all are dealt again from another seed, and if that happens twice the
    contents' digests serve instead, so that equal lists always mean equal texts.  ``row`` tells repeated rows apart.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_sha256 string, ids array<bigint>, digests array<binary>"
    for seed in (1, 2):
        recipes = saved(docs.select("doc_id", "text").mapInArrow(_recipes(mean_bytes, id_bits, seed), schema)
                        .withColumn("row", F.monotonically_increasing_id()), "recipes")
        chunks = recipes.select(F.explode(F.arrays_zip("ids", "digests")).alias("chunk")).select("chunk.*")
        shared = chunks.groupBy("ids").agg(F.min("digests").alias("low"), F.max("digests").alias("high"))
        if shared.filter("low != high").isEmpty():
            return recipes.drop("digests")
    return recipes.drop("ids").withColumnRenamed("digests", "ids")


def exact_duplicates(docs: DataFrame, mean_bytes: int = MEAN_CHUNK_BYTES, id_bits: int = 64) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they agree after every run of white space is replaced by one blank; a null text
    counts as empty.  Of equal texts the row with the smallest ``doc_id`` stays (a null id sorts first;
    of rows that repeat an id, one stays).  Other columns of ``docs`` are ignored; an empty table gives
    an empty result.
    """
    recipes = chunk_recipes(docs, mean_bytes, id_bits)
    first = F.min(F.struct("doc_id", "row"))
    # Written first, so that the join below can split the rows of one very common text.
    groups = saved(recipes.groupBy("ids").agg(first.alias("keeper"), F.count("*").alias("size")).filter("size > 1"), "groups")
    keeper = F.coalesce("keeper", F.struct("doc_id", "row"))
    return (recipes.join(groups, "ids", "left")
            .select("doc_id", keeper["doc_id"].alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                    (keeper["row"] == F.col("row")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
