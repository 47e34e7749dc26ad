"""Token ids of a corpus as compressed files with random access.

Documents are dealt to files in order of their id.  A file holds blocks of about a million ids; each is compressed
by a pair grammar of its own and knows how many ids of its file come before it.  A reader can therefore work on any
block alone, and finds any range of the corpus from the lengths that the rules expand to.
The files are Parquet tables, so they can lie wherever Spark reads and writes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.llm.pair_grammar import Grammar, compressed
from sheetsmith.llm.piece_encoder import PieceEncoder, piece_encoder
from sheetsmith.llm.text_bytes import slices
from sheetsmith.session import new_work_dir

VOCABULARY = "byte_bpe_50k.json"
BLOCK_IDS = 1 << 20
#: Texts encoded at a time: the more, the more often a piece is met again.
SLICE_BYTES = 1 << 22
#: Symbols below the number of ``tokens`` stand for these, the others for the rules in turn.
_GRAMMAR = ["tokens", "rules", "lengths", "symbols"]
_BLOCK = f"part int, start_in_part bigint, n_ids bigint, doc_ids array<{{id}}>, n_tokens array<bigint>, {' binary, '.join(_GRAMMAR)} binary"


def _with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text, and how many each text has then."""
    return np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1


def _packed(ids: np.ndarray, counts: np.ndarray, n_tokens: int) -> list[bytes]:
    """The grammar of a block as integers of 32 bits, its symbols of 16 if they fit."""
    used = np.bincount(ids, minlength=n_tokens) > 0
    tokens = np.flatnonzero(used)
    grammar = compressed((np.cumsum(used) - 1)[ids], np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)]), len(tokens))
    symbols = grammar.symbols.astype("<u2" if len(tokens) + len(grammar.rules) <= 1 << 16 else "<u4")
    return [a.tobytes() for a in (tokens.astype("<u4"), grammar.rules.astype("<u4"), grammar.lengths.astype("<u4"), symbols)]


def _unpacked(block: dict) -> tuple[np.ndarray, Grammar]:
    tokens, rules, lengths = (np.frombuffer(block[name], "<u4") for name in _GRAMMAR[:3])
    symbols = np.frombuffer(block["symbols"], "<u2" if len(tokens) + len(lengths) <= 1 << 16 else "<u4").astype(np.uint32)
    return tokens, Grammar(symbols, np.zeros(0, np.int64), len(tokens), rules.reshape(-1, 2), lengths.astype(np.int64))


def _write_blocks(vocabulary: str, end_id: int, block_ids: int):
    def encoded(batches: Iterator[pa.RecordBatch], encoder: PieceEncoder):
        for batch in batches:
            for row, texts in slices(batch.column(1), size=SLICE_BYTES):
                yield batch.column(0).slice(row, len(texts)), *_with_end(*encoder.encode_texts(texts), end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary)
        part, written, held, waiting = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            doc_ids, ids, counts = zip(*held)
            ids, counts = np.concatenate(ids), np.concatenate(counts)
            whole = pa.array([0, len(counts)], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([written]), pa.array([len(ids)]),
                 pa.ListArray.from_arrays(whole, pa.concat_arrays(doc_ids)), pa.ListArray.from_arrays(whole, pa.array(counts)),
                 *(pa.array([binary]) for binary in _packed(ids, counts, encoder.size))],
                ["part", "start_in_part", "n_ids", "doc_ids", "n_tokens", *_GRAMMAR])

        for item in encoded(batches, encoder):
            held.append(item)
            waiting += len(item[1])
            if waiting >= block_ids:
                yield block()
                written, held, waiting = written + waiting, [], 0
        if held:
            yield block()

    return run


def write_token_files(docs: DataFrame, path: str, vocabulary_file: str | None = None, end_id: int = 0, block_ids: int = BLOCK_IDS) -> None:
    """Write the token ids of every row of ``docs`` (``doc_id, text``) to a new folder, in ascending order of ``doc_id``.

    Each document ends with ``end_id``, so a null or empty text has that id alone.  A null ``doc_id`` comes first;
    rows that repeat an id are all written, next to each other.  An empty table gives files without documents.
    Further columns are ignored.  ``vocabulary_file`` is a byte-level BPE file of the tokenizers library; it
    defaults to byte_bpe_50k.json in TOKENIZER_DIR.  A text is encoded whole in one task, whose memory it must fit.
    """
    with open(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    order = ["doc_id", F.xxhash64("text")]
    blocks = (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(_write_blocks(vocabulary, end_id, block_ids), _BLOCK.format(id=docs.schema["doc_id"].dataType.simpleString())))
    blocks.write.parquet(path)


def _read_documents(digests: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1)
                columns = dict(zip(block.schema.names, block.columns))
                counts = columns["n_tokens"].flatten().to_numpy()
                bounds = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])
                tokens, grammar = _unpacked({name: columns[name][0].as_py() for name in _GRAMMAR})
                ids = tokens[grammar.expanded()]
                if digests:
                    raw, at = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B"), (bounds * 4).tolist()
                    last = pa.array([zlib.crc32(raw[a:b]) for a, b in zip(at, at[1:])], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [columns["doc_ids"].flatten(), pa.array(columns["start"][0].as_py() + bounds[:-1]), pa.array(counts), last],
                    ["doc_id", "start", "n_tokens", "ids_crc32" if digests else "ids"])

    return run


def _part_starts(blocks: DataFrame) -> list[tuple[int, int]]:
    """The files' numbers, each with the ids of all files before it."""
    sizes = sorted(tuple(r) for r in blocks.groupBy("part").agg(F.sum("n_ids")).collect())
    return list(zip([part for part, _ in sizes], accumulate((n for _, n in sizes), initial=0)))


def _located(blocks: DataFrame, starts: list[tuple[int, int]]) -> DataFrame:
    """``blocks`` with ``start``, the ids of the corpus before each."""
    before = blocks.sparkSession.createDataFrame(starts, "part int, part_start bigint")
    return blocks.join(F.broadcast(before), "part").withColumn("start", F.col("part_start") + F.col("start_in_part"))


def read_token_files(spark: SparkSession, path: str, digests: bool = False) -> DataFrame:
    """One row per document in the files: ``doc_id, start, n_tokens, ids``, ``start`` being the ids of all documents before it.

    With ``digests`` the last column is ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    last = "ids_crc32 bigint" if digests else "ids array<int>"
    return _located(blocks, _part_starts(blocks)).mapInArrow(_read_documents(digests), f"doc_id {id_type}, start bigint, n_tokens bigint, {last}")


def _read_range(start: int, stop: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                low = max(0, start - block["start"])
                tokens, grammar = _unpacked(block)
                ids = tokens[grammar.between(low, min(block["n_ids"], stop - block["start"]))]
                yield pa.RecordBatch.from_pydict({"start": [block["start"] + low], "ids": [ids.astype(np.int32)]})

    return run


def tokens_between(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Ids ``start`` up to ``stop`` of the whole corpus, one row for each block that holds some: ``start, ids``.

    Only files that reach into the range are read, and only the symbols that hold it are expanded.
    """
    blocks = spark.read.parquet(path)
    starts = _part_starts(blocks)
    ends = [begin for _, begin in starts[1:]] + [stop]
    wanted = [(part, begin) for (part, begin), end in zip(starts, ends) if begin < stop and end > start]
    blocks = _located(blocks.filter(F.col("part").isin([part for part, _ in wanted])), wanted)
    return (blocks.filter((F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start))
            .select("start", "n_ids", *_GRAMMAR).mapInArrow(_read_range(start, stop), "start bigint, ids array<int>"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, token count and checksum of every document, as read back from its token files."""
    path = f"{new_work_dir(spark, 'token-files')}/tokens"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_token_files(spark, path, digests=True)
