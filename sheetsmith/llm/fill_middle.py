"""Fill-in-middle examples: texts cut twice at random and put together in another order.

A text is a row of units, each a run of ASCII letters or any other single character.  To find the end of the k-th
unit, texts are read eight bytes at a time as one integer: a few additions and shifts mark the bytes that end a
unit, counting the marked bits per integer gives running totals, a search in these finds the integer, and a
multiplication that adds up the marks within it finds the byte.  No Python loop runs over units or characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.llm.text_bytes import Texts, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ANY_MARKER = "<[PSM]>"

_EACH = 0x0101010101010101
_HIGH = np.uint64(0x80 * _EACH)
_ONE, _SEVEN, _EIGHT, _TOP = np.uint64(1), np.uint64(7), np.uint64(8), np.uint64(56)


def _letters(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is an ASCII letter."""
    lower = words & ~_HIGH | np.uint64(0x20 * _EACH)
    from_a, past_z = lower + np.uint64((0x80 - ord("a")) * _EACH), lower + np.uint64((0x80 - ord("z") - 1) * _EACH)
    return from_a & ~past_z & ~words & _HIGH


def _next_bytes(marks: np.ndarray) -> np.ndarray:
    """The marks moved to the byte before."""
    moved = marks >> _EIGHT
    moved[:-1] |= marks[1:] << _TOP
    return moved


class Marks:
    """Marked bytes (the high bits of 64-bit integers), counted and found by number."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.before = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.bitwise_count(words), out=self.before[1:])

    def count(self, places: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each place."""
        word, bits = places >> 3, (places & 7).astype(np.uint64) * _EIGHT
        below = np.append(self.words, np.uint64(0))[word] & ((_ONE << bits) - _ONE)
        return self.before[word] + np.bitwise_count(below)

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """The places just after the marked bytes of these numbers, counted from 1."""
        word = np.searchsorted(self.before, numbers) - 1
        within = (numbers - self.before[word]).astype(np.uint64)
        # Byte i of the product is the number of marks up to there; those that reach ``within`` keep their high bit.
        up_to = (self.words[word] >> _SEVEN) * np.uint64(_EACH)
        reached = (up_to | _HIGH) - within * np.uint64(_EACH) & _HIGH
        return word * 8 + 9 - np.bitwise_count(reached)


def unit_marks(texts: Texts) -> tuple[Marks, Marks]:
    """The bytes that end a unit and those that end a character."""
    words = np.zeros((len(texts.data) + 7) // 8 * 8, np.uint8)
    words[: len(texts.data)] = texts.data
    words = words.view("<u8")
    letters, inner = _letters(words), words & ~(words << _ONE) & _HIGH
    last = texts.offsets[1:][np.diff(texts.offsets) > 0] - 1
    inside = np.zeros(len(words) * 8, np.uint8)
    inside[: len(texts.data)] = 0x80
    characters = inside.view("<u8") & ~_next_bytes(inner)
    units = characters & ~(letters & _next_bytes(letters))
    np.bitwise_or.at(units, last >> 3, np.uint64(0x80) << (last & 7).astype(np.uint64) * _EIGHT)
    return Marks(units), Marks(characters)


def cut_texts(texts: Texts, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, the places of its two cuts, and the characters before the first cut and between both.

    ``low`` and ``high`` are random numbers; the cuts fall after their remainders modulo the number of units and one.
    """
    units, characters = unit_marks(texts)
    start = texts.offsets[:-1]
    before = units.count(start)
    n = units.count(texts.offsets[1:]) - before
    after = np.sort(np.stack([low % (n + 1), high % (n + 1)]), axis=0)
    cuts = np.repeat(start[None], 2, axis=0)
    inside = after > 0
    cuts[inside] = units.find((before + after)[inside])
    reached = characters.count(np.concatenate([start, *cuts])).reshape(3, -1)
    return n, cuts, reached[1] - reached[0], reached[2] - reached[1]


def _parts(texts: Texts, cuts: np.ndarray) -> list[pa.Array]:
    bounds = np.stack([texts.offsets[:-1], *cuts], axis=1).ravel()
    data = pa.py_buffer(np.ascontiguousarray(texts.data))
    pieces = pa.LargeStringArray.from_buffers(len(bounds), pa.py_buffer(np.append(bounds, len(texts.data))), data)
    return [pieces.take(pa.array(np.arange(i, len(bounds), 3))) for i in range(3)]


def _joined(*parts: pa.Array | str) -> pa.Array:
    kind = pa.large_string()
    return pc.binary_join_element_wise(*(pa.scalar(p, kind) if isinstance(p, str) else p for p in parts), pa.scalar("", kind))


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in slices(batch.column(1)):
            doc_id, _, form, low, high = batch.slice(row, len(texts)).columns
            n, cuts, *lengths = cut_texts(texts, low.to_numpy(), high.to_numpy())
            prefix, middle, suffix = _parts(texts, cuts)
            plain = pc.equal(form, "plain")
            psm, spm = _joined(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle), _joined(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
            output = pc.if_else(plain, _joined(prefix, middle, suffix), pc.if_else(pc.equal(form, "spm"), spm, psm))
            yield pa.RecordBatch.from_arrays(
                [doc_id, pa.array(n), form, *(pc.if_else(plain, None, pa.array(x.astype(np.int64))) for x in lengths),
                 output.cast(pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` is the number of units.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) for
    ``suffix_first_percent`` of the cut texts, or ``plain`` for texts left as they are: ``plain_percent`` of all,
    empty and null ones, and those that hold a marker already.  Lengths are in characters, null for plain texts.

    Cuts and forms follow from ``seed`` and ``doc_id`` alone (a null id counts as empty text), so reruns agree and
    rows that repeat an id and its text come out alike.  Further columns are ignored; an empty table gives none.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    low, high, left_plain, order = (F.conv(F.substring(drawn, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4))
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | text.rlike(_ANY_MARKER) | (left_plain % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", text.alias("text"), form.alias("form"), low.alias("low"), high.alias("high"))
            .mapInArrow(_rearrange, f"doc_id {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, _ANY_MARKER, -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def document_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut, with digests of the example and of the text restored from it."""
    examples = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
