"""Remove every byte of long strings that occur more than once, by refining buckets of positions.

As in suffix sorting by bucket pointers, positions start out in buckets of equal short strings, and a bucket is
refined by the bucket identifiers found at a later offset: two positions share a 200-byte string when they share
the 100-byte bucket and so do the positions 100 bytes on.  Identifiers of each length come from those of half
the length, so every refinement reuses the last one.

Only buckets with company are worth refining.  Every 200-byte string is therefore represented by one 100-byte
string inside it, the one with the smallest identifier, and neighbouring strings mostly share theirs.  A first
pass counts these; a second one names whole runs of strings that share a representative, and only where runs with
the same representative differ, the single strings.  Names that occur twice are repeated text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetsmith.llm.tables import saved
from sheetsmith.llm.text_bytes import Texts, mixed, slices

LENGTH = 200
#: Bits of the two filters that tell tasks which buckets have company: 16 MiB each, whatever the input.  When many
#: buckets fall on a bit, more names are compared than needed, with the same result.
FILTER_BITS = 1 << 27
_PLACE = np.uint64((1 << 28) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _refined(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Buckets of strings twice as long: by the bucket at each position and the one ``offset`` bytes later."""
    return mixed(buckets[:-offset] * _STEP + buckets[offset:]) if len(buckets) > offset else buckets[:0]


def _runs(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with the same representative: its bucket, the first string and the one after
    the last; and the bucket of the string of ``length`` bytes at every position."""
    part = length // 8
    at = np.arange(max(0, len(texts.data) - part + 1))
    buckets = texts.hashes(at, at + part)
    for offset in (part, 2 * part):
        buckets = _refined(buckets, offset)
    whole = _refined(buckets, 4 * part)
    if not len(whole):
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none, whole
    smallest = (buckets & ~_PLACE) | np.arange(len(buckets), dtype=np.uint64)
    span, choices = 1, length // 2 + 1
    while 2 * span <= choices:
        smallest, span = np.minimum(smallest[:-span], smallest[span:]), 2 * span
    if span < choices:
        smallest = np.minimum(smallest[: len(whole)], smallest[choices - span :])
    inside = np.zeros(len(texts.data) + 1, np.int64)
    sizes = np.diff(texts.offsets)
    np.add.at(inside, texts.offsets[:-1][sizes >= length], 1)
    np.add.at(inside, texts.offsets[1:][sizes >= length] - length + 1, -1)
    inside = np.cumsum(inside)[: len(whole)] > 0
    chosen = (smallest & _PLACE).astype(np.int64)
    change = np.ones(len(whole) + 1, bool)
    change[1:-1] = (chosen[1:] != chosen[:-1]) | (inside[1:] != inside[:-1])
    change[texts.offsets[texts.offsets < len(whole)]] = True
    bounds = np.flatnonzero(change)
    kept = inside[bounds[:-1]]
    starts, ends = bounds[:-1][kept], bounds[1:][kept]
    return buckets[chosen[starts]], starts, ends, whole


def _read_runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                bucket, starts, ends, _ = _runs(texts, length)
                content = texts.hashes(starts, ends + length - 1)
                yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), pa.array(content.view(np.int64))], ["bucket", "content"])

    return run


def _filter(buckets: DataFrame, bits: int) -> np.ndarray:
    """A bit for each bucket, as bytes; no more than ``bits`` bits reach the driver."""
    bit = F.pmod("bucket", F.lit(bits)) + 1
    rows = buckets.groupBy(F.bitmap_bucket_number(bit).alias("number")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bitmap"))
    filled = np.zeros(-(-bits // 32768) * 4096 + 4096, np.uint8)
    for row in rows.toLocalIterator():
        at = (row["number"] - 1) * 4096
        filled[at : at + 4096] = np.frombuffer(row["bitmap"], np.uint8)
    return filled


def _passes(buckets: np.ndarray, filled: np.ndarray, bits: int) -> np.ndarray:
    bit = buckets.view(np.int64) % bits
    return (filled[bit >> 3] >> (bit & 7).astype(np.uint8) & 1) == 1


def _read_names(length: int, shared: np.ndarray, mixed_runs: np.ndarray, bits: int):
    """Rows of (name, text key, place) for runs with company, and for single strings where runs differ.

    The place is the first string's start times ``length`` plus the number of strings, which is less than that.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for row, texts in slices(batch.column(1)):
                bucket, starts, ends, whole = _runs(texts, length)
                near = _passes(bucket, shared, bits)
                bucket, starts, ends = bucket[near], starts[near], ends[near]
                content = texts.hashes(starts, ends + length - 1)
                single = np.flatnonzero(_passes(bucket, mixed_runs, bits))
                new = [i for i, name in zip(single.tolist(), content[single].tolist()) if name not in seen and not seen.add(name)]
                counts = ends[new] - starts[new]
                each = np.repeat(starts[new] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                names = np.concatenate([mixed(content + _STEP), whole[each]])
                place = np.concatenate([starts, each])
                text = np.searchsorted(texts.offsets, place, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.view(np.int64)), pa.array(keys[row + text]),
                     pa.array((place - texts.offsets[text]) * length + np.concatenate([ends - starts, np.ones(len(each), np.int64)]))],
                    ["name", "key", "place"])

    return run


def _cut(length: int, digests: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                repeats = batch.column(2).slice(row, len(texts))
                counts = repeats.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                starts, strings = np.divmod(repeats.flatten().to_numpy(zero_copy_only=False).astype(np.int64), length)
                starts += np.repeat(texts.offsets[:-1], counts)
                ends = starts + strings + length - 1
                change = np.zeros(len(texts.data) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, ends, -1)
                gone = np.cumsum(change)[:-1] > 0
                opening = gone.copy()
                opening[1:] &= ~gone[:-1]
                filled = texts.offsets[:-1][np.diff(texts.offsets) > 0]
                opening[filled] = gone[filled]
                bounds = np.concatenate([[0], np.cumsum(~gone)])[texts.offsets].tolist()
                left = texts.data[~gone].tobytes()
                kept = [left[a:b] for a, b in zip(bounds, bounds[1:])]
                result = pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()) if digests else pa.array(kept, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(np.diff(texts.offsets)), pa.array(texts.per_text(gone)),
                     pa.array(texts.per_text(opening)), result], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256" if digests else "kept"])

    return run


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, digests: bool = False, filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_bytes, n_removed, n_spans`` and the bytes ``kept``.

    A byte goes if a string of ``length`` bytes (a multiple of 8) that covers it starts anywhere else too, in the
    same text or another; all occurrences go, and overlapping ones count.  ``n_spans`` counts the gaps.  What is
    kept may begin or end within a character, so it is binary; with ``digests`` its SHA-256 takes its place.  A
    null text counts as empty.  Further columns of ``docs`` are ignored.
    """
    texts = docs.select(F.xxhash64("text").alias("key"), "text")
    runs = texts.select("text").mapInArrow(_read_runs(length), "bucket bigint, content bigint")
    company = saved(runs.groupBy("bucket").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
                    .filter("n > 1").select("bucket", F.expr("low != high").alias("differ")), "company")
    shared, differing = _filter(company, filter_bits), _filter(company.filter("differ"), filter_bits)
    names = texts.mapInArrow(_read_names(length, shared, differing, filter_bits), "name bigint, key bigint, place bigint")
    repeats = saved(names.withColumn("n", F.count("*").over(Window.partitionBy("name"))).filter("n > 1")
                    .groupBy("key").agg(F.collect_set("place").alias("repeats")), "repeats")
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = "kept_sha256 string" if digests else "kept binary"
    return (docs.select("doc_id", "text", F.xxhash64("text").alias("key")).join(repeats, "key", "left").select("doc_id", "text", "repeats")
            .mapInArrow(_cut(length, digests), f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, {result}"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated 200-byte strings, as counts and a digest."""
    return remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"), digests=True)
