"""Repeated spans against a plain loop over all sentences."""

import random
import re

from sheetsmith.llm.sentence_spans import remove_repeated_spans


def plain(rows, length=2, least=12):
    first, result = {}, {}
    for doc_id, text in sorted(rows):
        pieces = re.findall(r"\S[^\n]*?(?:[.!?](?=\s|$)|(?=\s*\n)|(?=\s*$))\s*", text or "")
        assert "".join(pieces) == (text or "").lstrip()
        gone, words = set(), [len(p.split()) for p in pieces]
        enough = lambda i, j: j - i >= length and sum(words[i:j]) >= least
        for i in range(len(pieces)):
            for j in range(i + 1, len(pieces) + 1):
                alone = j == i + 1 and words[i] >= (least if len(pieces) < length else 2 * least)
                if alone or enough(i, j) and not (enough(i + 1, j) and enough(i, j - 1)):
                    key = tuple(tuple(w.strip(".,!?").lower() for w in p.split()) for p in pieces[i:j])
                    if first.setdefault(key, (doc_id, i)) != (doc_id, i):
                        gone |= set(range(i, j))
        lead = (text or "")[:len(text or "") - len((text or "").lstrip())]
        result[doc_id] = (len(pieces), len(gone), lead + "".join(p for i, p in enumerate(pieces) if i not in gone))
    return result


def test_equals_plain_loop(spark):
    rng = random.Random(5)
    say = lambda: " ".join(f"w{rng.randrange(900)}é" for _ in range(rng.randrange(1, 14))) + rng.choice([".", "!", ",\n", "? "])
    shared = [[say() for _ in range(5)] for _ in range(4)]
    rows = [(0, None), (1, ""), (2, "  \n"), (3, "No end"), (4, " lead. " + " ".join(shared[0]))]
    for i in range(5, 60):
        parts = [say() for _ in range(rng.randrange(0, 12))]
        for passage in rng.sample(shared, rng.randrange(0, 3)):
            at = rng.randrange(len(parts) + 1)
            parts[at:at] = passage
        rows.append((i, " ".join(parts)))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id bigint, text string, known string").repartition(3)
    result = {r.doc_id: (r.n_sentences, r.n_removed, r.text) for r in remove_repeated_spans(docs).collect()}
    assert result == plain(rows)
    assert remove_repeated_spans(docs.limit(0)).count() == 0


def test_short_lines_single_sentences_and_other_scripts(spark):
    verse = "".join(f"line {i} here\n" for i in range(9))
    sentence = " ".join(f"word{i}" for i in range(40)) + "."
    chinese = "今天天气很好我们去公园散步。明天可能会下雨所以要带伞！"
    hindi = "आज मौसम बहुत अच्छा है और हम चलेंगे। कल शायद बारिश होगी इसलिए छाता लाना।"
    rows = [(1, verse), (2, "An opening.\n" + verse + "The end."), (3, "Before it. " + sentence), (4, sentence),
            (5, chinese), (6, "你好。" + chinese + "再见。"), (7, hindi), (8, "नमस्ते। " + hindi)]
    left = {r.doc_id: r.text for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert left == dict(rows) | {2: "An opening.\nThe end.", 4: "", 6: "你好。再见。", 8: "नमस्ते। "}
