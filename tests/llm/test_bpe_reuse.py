"""Token ids and decoded text against the tokenizers library on whole texts."""

import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from sheetsmith.llm.bpe_reuse import VOCABULARY, encode_texts

PASSAGE = "The quick brown fox; it's 42 years old, isn't it? " * 40
ODD = [None, "", "   ", "\n", "Hello <|endoftext|> world<|startoftext|>x", "é ́a", "a b c", "ΑΣ ΟΔΟΣ σ",
       "日本語 テキスト", "x" * 5000, PASSAGE, "Before. " + PASSAGE + "after", "😀😀 👩‍👩‍👧", "İstanbul DON'T we'LL", PASSAGE[7:], "\x00 \x1f"]


@pytest.mark.parametrize("mean_bytes", [20, 512])
def test_equals_the_library(spark, mean_bytes, sf001):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    library.no_truncation()
    library.no_padding()
    docs = (spark.createDataFrame(list(enumerate(ODD)), "doc_id bigint, text string")
            .unionByName(spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id + 1000 as doc_id", "text")))
    texts = dict(docs.collect())
    ids = {r.doc_id: r for r in encode_texts(docs, mean_bytes=mean_bytes).collect()}
    digests = {r.doc_id: r for r in encode_texts(docs, digests=True, mean_bytes=mean_bytes).collect()}
    assert len(ids) == len(digests) == len(texts)
    for doc_id, text in texts.items():
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids[doc_id].ids == expected and ids[doc_id].n_tokens == len(expected), text
        assert digests[doc_id].ids_sha256 == hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest()
        decoded = library.decode(expected, skip_special_tokens=False)
        assert digests[doc_id].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest(), text


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id bigint, text string, ids int")).count() == 0
