"""Quality rules learned as a decision list over text statistics.

Sequential covering: each rule is a conjunction of thresholds grown on labelled statistics, pruned on
labelled rows that it has not seen, and kept while it is precise; the rows that it covers are set aside
and the next rule is learned from the rest.  The list becomes one ordered Spark conditional.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.llm.tables import saved
from sheetsmith.llm.text_bytes import IS_GAP, Texts, mixed, slices, windows

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclaims")
#: What rules look at: per-word rates, so that a threshold means the same for long and short texts.
FEATURES = {
    "n_words": "double(n_words)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "exclaims_per_word": "n_exclaims / greatest(n_words, 1)",
}
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
BASE_FAILED = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
#: Labelled rows that rules are learned from at most, the same ones each time.
LABELLED_ROWS = 20_000


def _byte_set(characters: str) -> np.ndarray:
    chosen = np.zeros(256, bool)
    chosen[list(characters.encode())] = True
    return chosen


_SYMBOLS = _byte_set("#*$%&|<>")
_CAPITALS = _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_EXCLAIMS = _byte_set("!")


def _repeated_words(texts: Texts, hashes: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a run of eight words found at least twice in that text."""
    first = texts.words[2]
    runs, at = windows(hashes, first, WINDOW_WORDS)
    owner = np.searchsorted(first, at, "right").astype(np.uint64)
    keys = mixed(runs + mixed(owner))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    change = np.zeros(len(hashes) + 1, np.int64)
    change[at[repeated]] += 1
    change[at[repeated] + WINDOW_WORDS] -= 1
    return np.diff(np.searchsorted(np.flatnonzero(np.cumsum(change)[:-1]), first))


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Lines that hold a word, and those of them that equal an earlier line, per text."""
    breaks = np.flatnonzero(texts.data == 10)
    filled = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    starts = np.union1d(breaks + 1, filled)
    starts = starts[starts < len(texts.data)]
    ends = np.append(starts[1:], len(texts.data))[: len(starts)]
    ends = ends - (texts.data[ends - 1] == 10)
    words = texts.words[0]
    lines = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    starts, ends = starts[lines], ends[lines]
    bounds = np.searchsorted(starts, texts.offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    keys = np.unique(np.stack([owner.astype(np.uint64), texts.hashes(starts, ends)]), axis=1)[0].astype(np.int64)
    total = np.diff(bounds)
    return total, total - np.bincount(keys, minlength=len(texts))


def _statistics(column: pa.Array) -> pa.Array:
    parts = []
    for _, texts in slices(column):
        starts, ends, first = texts.words
        lines, repeats = _lines(texts)
        code_points = (texts.data & 0xC0) != 0x80
        gaps = IS_GAP[texts.data]
        parts.append(np.stack([
            np.diff(first), texts.per_text(code_points & ~gaps), texts.per_text(_SYMBOLS[texts.data]), repeats,
            _repeated_words(texts, texts.hashes(starts, ends)), lines, texts.per_text(_CAPITALS[texts.data]),
            texts.per_text(_EXCLAIMS[texts.data])]))
    values = np.concatenate(parts, axis=1) if parts else np.zeros((len(STATISTICS), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in values], STATISTICS)


def text_statistics(text: str | Column) -> Column:
    """A struct of counts over a whole text (all 0 for a null or empty one).

    ``n_words`` runs without white space, ``word_chars`` their characters, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_lines`` lines with a word, ``n_dup_lines`` those equal to an earlier one,
    ``n_repeat_words`` words in any eight-word run found twice or more, ``n_capitals`` A-Z, ``n_exclaims`` ``!``.
    """
    return F.arrow_udf(_statistics, "struct<" + ",".join(f"{x}:bigint" for x in STATISTICS) + ">")(text)


@dataclass(frozen=True)
class Rule:
    """Reject where every condition (feature, "<=" or ">", threshold) holds."""

    conditions: tuple[tuple[str, str, float], ...]

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        hit = np.ones(len(rows), bool)
        for name, side, bound in self.conditions:
            hit &= (rows[name] <= bound).to_numpy() if side == "<=" else (rows[name] > bound).to_numpy()
        return hit

    def sql(self) -> str:
        return " and ".join(f"({FEATURES[name]}) {side} {bound!r}D" for name, side, bound in self.conditions)


def _grown(rows: pd.DataFrame, bad: np.ndarray, most_conditions: int) -> Rule:
    """Add the threshold with the largest information gain over the bad rows until all covered rows are bad."""
    rule, covered = Rule(()), np.ones(len(rows), bool)
    while len(rule.conditions) < most_conditions and (covered & ~bad).any():
        share = np.log2(bad[covered].mean())
        best = (0.0, None)
        for name in FEATURES:
            values = rows[name].to_numpy()
            for bound in np.unique(np.quantile(values[covered], np.linspace(0.01, 0.99, 50), method="lower")).tolist():
                for side in ("<=", ">"):
                    hit = covered & ((values <= bound) if side == "<=" else (values > bound))
                    caught = int((hit & bad).sum())
                    if caught and (gain := caught * (np.log2(caught / hit.sum()) - share)) > best[0]:
                        best = (gain, (name, side, bound))
        if best[1] is None:
            break
        rule = Rule((*rule.conditions, best[1]))
        covered = rule.covers(rows)
    return rule


def _pruned(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> tuple[Rule, float, int]:
    """The prefix of the rule that does best on rows it was not grown on, with its precision and bad rows there."""
    best = (-1.0, rule, 0.0, 0)
    for n in range(len(rule.conditions), 0, -1):
        shorter = Rule(rule.conditions[:n])
        hit = shorter.covers(rows)
        caught = int((hit & bad).sum())
        worth = (caught - (hit & ~bad).sum()) / max(1, hit.sum()) if caught else -1.0
        if worth > best[0]:
            best = (worth, shorter, caught / hit.sum(), caught)
    return best[1:]


def learn_rules(labelled: pd.DataFrame, most_rules: int = 12, most_conditions: int = 4,
                least_precision: float = 0.9, least_caught: int = 3) -> list[Rule]:
    """An ordered list of rejecting rules from rows of FEATURES and ``quality`` (0 bad, 1 good).

    Each turn grows a rule on two thirds of the rows and prunes it on the rest, another third each time.
    Without bad rows, or when nothing precise can be said, the list is empty.
    """
    rules, rows = [], labelled.reset_index(drop=True)
    for turn in range(most_rules):
        bad = (rows["quality"] == 0).to_numpy()
        held = np.arange(len(rows)) % 3 == turn % 3
        if bad[~held].sum() < least_caught:
            break
        rule = _grown(rows[~held], bad[~held], most_conditions)
        if not rule.conditions:
            break
        rule, precision, caught = _pruned(rule, rows[held], bad[held])
        if precision < least_precision or caught < least_caught:
            continue
        rules.append(rule)
        rows = rows[~rule.covers(rows)].reset_index(drop=True)
    return rules


def rules_from_labels(statistics: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> list[Rule]:
    """Learn from labelled documents that pass the base test, at most ``most_rows`` of them in hash order.

    Where there are many more, the hash thins them out first, so that tasks send few rows to be ranked.
    """
    known = labels.select("doc_id", "quality").filter("quality is not null")
    few = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) * float(known.count()) <= (4.0 * most_rows + 100) * (1 << 40)
    sample = (statistics.filter(f"not ({BASE_FAILED})").join(known.filter(few), "doc_id")
              .orderBy(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)), "doc_id").limit(most_rows)
              .selectExpr("quality", *(f"{sql} as {name}" for name, sql in FEATURES.items())))
    return learn_rules(sample.toPandas())


def first_rule(rules: list[Rule]) -> Column:
    """The number of the first rule that a row of statistics meets, from 1; null if it meets none."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        verdict = F.when(F.expr(rule.sql()), number).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its statistics, ``base_failed``, ``kept`` and ``rule``.

    A text of fewer than 20 words (so also a null or empty one), or with over 30 % of its words in repeated
    runs, fails the base test; any other is kept unless a learned rule rejects it.  Without labels only the
    base test counts.  Further columns of ``docs`` are ignored.
    """
    statistics = saved(docs.select("doc_id", text_statistics("text").alias("s")).select("doc_id", "s.*"), "statistics")
    rule = first_rule(rules_from_labels(statistics, labels))
    failed = F.expr(BASE_FAILED)
    return statistics.select("doc_id", *STATISTICS, failed.alias("base_failed"),
                             (~failed & rule.isNull()).alias("kept"), rule.alias("rule"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns and without moving their texts."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    judged = docs.select(F.struct(*columns).alias("document"), text_statistics("text").alias("s"))
    rules = rules_from_labels(judged.select("document.doc_id", "s.*"), labels)
    kept = judged.select("document", "s.*").filter(~F.expr(BASE_FAILED) & first_rule(rules).isNull())
    return kept.select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document, with rules learned from the labelled ones."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
