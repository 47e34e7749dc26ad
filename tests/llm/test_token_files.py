"""Token files: every document comes back as the tokenizers library encodes it, in order of its id."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sheetsmith.llm import piece_encoder as module
from sheetsmith.llm.pair_grammar import compressed
from sheetsmith.llm.piece_encoder import piece_encoder
from sheetsmith.llm.text_bytes import slices
from sheetsmith.llm.token_files import read_token_files, tokens_between, write_token_files

import pyarrow as pa

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "b", "'s", "don't", " ", "  ", "\n", "\t", " ", "　", " ", "\u0085", "\x1c", "é", "für", "ж", "中", "1", "22", "!", "%",
         "×", "😀", "​", "<|", "|>", "er,"]


def random_texts(rng, n):
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(30))) for _ in range(n)]


def encoded(texts):
    return [e.ids for e in Tokenizer.from_file(VOCABULARY).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("added_token", ["", " <|endoftext|>  x"])
def test_pieces_encode_like_whole_texts(added_token):
    texts = [t + added_token * (i % 3 == 0) for i, t in enumerate(random_texts(random.Random(1), 4000))]
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = piece_encoder(file.read())
    found = []
    for _, part in slices(pa.array(texts)):
        ids, bounds = encoder.encode_texts(part)
        found += [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert found == encoded(texts)


def test_encoder_stays_small_and_right_when_it_forgets(monkeypatch):
    monkeypatch.setattr(module, "REMEMBERED_PIECES", 50)
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("aeinrstü", k=rng.randrange(1, 5))) for _ in range(60)) + " " + "long" * 40 for _ in range(40)]
    with open(VOCABULARY, encoding="utf-8") as file:
        encoder = module.PieceEncoder(file.read())
    found = []
    for _, part in slices(pa.array(texts), size=1):
        found.append(encoder.encode_texts(part)[0].tolist())
        assert 0 < len(encoder.pieces) <= 100 and len(encoder.ids) == encoder.counts.sum()
    assert found == encoded(texts)


@pytest.mark.parametrize("seed", range(40))
def test_grammar_restores_ids_and_any_range_of_them(seed):
    rng = np.random.default_rng(seed)
    ids = np.tile(rng.integers(0, rng.integers(1, 7), rng.integers(0, 400)), seed % 9).astype(np.uint32)
    bounds = np.sort(np.concatenate([[0, len(ids)], rng.integers(0, len(ids) + 1, 5)]))
    grammar = compressed(ids, bounds, 7)
    assert (grammar.expanded() == ids).all()
    reached = np.concatenate([[0], np.cumsum(grammar.spans(grammar.symbols))])
    assert (reached[grammar.bounds] == bounds).all()
    for _ in range(5):
        start, stop = sorted(rng.integers(0, len(ids) + 1, 2).tolist())
        assert (grammar.between(start, stop) == ids[start:stop]).all()
    if len(ids) > 1000:
        assert len(grammar.symbols) < len(ids) // 2


def test_files_hold_every_document_in_order(spark, scratch):
    rng = random.Random(2)
    texts = [None, "", " ", "same text", "same text", "long " * 30_000, *random_texts(rng, 600)]
    rows = [(i * 7 - 500, t, "x") for i, t in enumerate(texts)]
    expected = dict(zip([r[0] for r in rows], encoded([t or "" for t in texts])))
    rng.shuffle(rows)
    write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string, part string").repartition(5), f"{scratch}/t", end_id=0, block_ids=2000)
    documents = read_token_files(spark, f"{scratch}/t").orderBy("doc_id").collect()
    assert [(d.doc_id, d.ids, d.n_tokens) for d in documents] == [(i, [*ids, 0], len(ids) + 1) for i, ids in sorted(expected.items())]
    stream = [t for d in documents for t in d.ids]
    assert all(stream[d.start:d.start + d.n_tokens] == d.ids for d in documents)
    sums = {r.doc_id: r.ids_crc32 for r in read_token_files(spark, f"{scratch}/t", digests=True).collect()}
    assert sums == {d.doc_id: zlib.crc32(np.array(d.ids, "<u4").tobytes()) for d in documents}
    for start, stop in ((0, 5), (1990, 4100), (len(stream) - 3, len(stream) + 9), (700, 700)):
        found = [t for r in tokens_between(spark, f"{scratch}/t", start, stop).orderBy("start").collect() for t in r.ids]
        assert found == stream[start:stop]


def test_repeated_rows_null_ids_and_an_empty_table(spark, scratch):
    rows = [(None, "a"), (3, "b"), (3, "b"), (3, "c d"), (None, None)]
    write_token_files(spark.createDataFrame(rows, "doc_id int, text string"), f"{scratch}/odd")
    found = read_token_files(spark, f"{scratch}/odd").orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 3, 3, 3] and sorted(r.n_tokens for r in found) == [1, 2, 2, 2, 3]
    write_token_files(spark.createDataFrame([], "doc_id int, text string"), f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0
    assert tokens_between(spark, f"{scratch}/none", 0, 9).count() == 0
