"""Words that are spelt almost like a much more frequent one, grouped under it.

Every word is a path in a trie, and read backwards a path in a second one.  Leaving out one character splits it in a
prefix and a suffix, each named by the number of its node.  Words that differ by a replaced character have a pair
of numbers in common where each leaves that character out; a word with one character more has it in common with a
cut between two characters of the shorter word.  So all close words are found by equality of integer pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetsmith.llm.tables import saved
from sheetsmith.llm.tries import trie_nodes

#: Latin letters, accented ones included.
WORD = "[A-Za-z\\u00C0-\\u00FF]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of Latin letters in ``text``, A-Z in lower case; a null text has none."""
    words = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"({WORD})"))).alias("word"))
    ascii_only = F.octet_length("word") == F.char_length("word")
    return words.withColumn("word", F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", _UPPER, _LOWER)))


def _gaps(words: DataFrame) -> DataFrame:
    """``prefix, suffix, skipped, leads, word`` for every character left out of a word and every cut between two.

    ``leads`` marks the first of a run of equal characters: leaving out another one of them gives the same word.
    """
    paths = (words.join(trie_nodes(words.select("id", F.col("word").alias("key"))).withColumnRenamed("nodes", "before"), "id")
             .join(trie_nodes(words.select("id", F.reverse("word").alias("key"))).withColumnRenamed("nodes", "after"), "id")
             .selectExpr("struct(n, -id as minus_id) as word", "split(word, '') as letters", "concat(array(0L), before) as before",
                         "concat(array(0L), after) as after", "char_length(word) as size"))
    skips = ("transform(sequence(0, size - 1), i -> struct(before[i] as prefix, after[size - 1 - i] as suffix, true as skipped,"
             " i = 0 or letters[i] != letters[greatest(i, 1) - 1] as leads))")
    cuts = "transform(sequence(0, size), i -> struct(before[i] as prefix, after[size - i] as suffix, false as skipped, false as leads))"
    return paths.selectExpr("word", f"inline(concat({skips}, {cuts}))")


def near_words(words: DataFrame) -> DataFrame:
    """``id, n_near, best`` for every row of ``words`` (``id, word, n``) that has near words.

    ``best`` is the most frequent near word as ``(n, minus_id)``.  All words of one pair of numbers differ in one
    character, so they are at most as many as the alphabet has, and each needs only the best two of them.
    """
    together = (_gaps(words).groupBy("prefix", "suffix")
                .agg(F.sort_array(F.collect_list(F.expr("if(skipped, struct(word, leads), null)")), asc=False).alias("skips"),
                     F.max(F.expr("if(skipped, null, word)")).alias("whole"))
                .filter("size(skips) + if(whole is null, 0, 1) > 1"))
    shorter = "x.leads and whole is not null"
    found = together.selectExpr(f"""inline(concat(
        transform(skips, (x, i) -> struct(x.word as word, size(skips) - 1 + if({shorter}, 1, 0) as n_near,
            greatest(if(i > 0, skips[0].word, get(skips, 1).word), if({shorter}, whole, null)) as best)),
        array(struct(whole as word, size(filter(skips, x -> x.leads)) as n_near, get(filter(skips, x -> x.leads), 0).word as best))))""")
    return (found.filter("word is not null and n_near > 0").groupBy(F.expr("-word.minus_id").alias("id"))
            .agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """``id, root`` for every row of ``forms`` (``id, form_id``): where following forms ends.

    Every turn doubles the distance; a form is at least twice as frequent as its word, so a few turns reach the end.
    """
    roots = saved(forms.selectExpr("id", "form_id as root", "true as moved"), "roots")
    while not roots.filter("moved").isEmpty():
        ahead = roots.selectExpr("id as root", "root as further")
        roots = saved(roots.join(ahead, "root", "left").selectExpr("id", "coalesce(further, root) as root", "further is not null as moved"), "roots")
    return roots.select("id", "root")


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, times_rarer: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every distinct word long and frequent enough.

    ``words`` has a row for each occurrence, in ``word``; null ones and further columns are ignored.  Two words are
    near when one replaced, inserted or deleted character turns one into the other.  ``form`` is the most frequent
    near word (of equally frequent ones the first in code-point order) if it occurs ``times_rarer`` times as often
    as the word or more (2 at least), else null; ``root`` is where following forms leads, the word itself without one.
    """
    if times_rarer < 2:
        raise ValueError("forms must be at least twice as frequent as their variants")
    counts = words.groupBy("word").agg(F.count("*").alias("n")).filter((F.char_length("word") >= max(1, least_length)) & (F.col("n") >= least_count))
    # Numbered in code-point order, so that ids stand for the words from here on.
    known = saved(counts.repartitionByRange("word").sortWithinPartitions("word").withColumn("id", F.monotonically_increasing_id()), "words")
    near = saved(known.join(near_words(known), "id", "left"), "near")
    forms = near.filter(F.col("best.n") >= times_rarer * F.col("n")).selectExpr("id", "-best.minus_id as form_id", "best.n as form_n")
    spelled = known.select("id", "word")
    named = (forms.join(_roots(forms), "id").join(spelled.toDF("form_id", "form"), "form_id").join(spelled.toDF("root", "root_word"), "root")
             .select("id", "form", "form_n", "root_word"))
    return near.join(named, "id", "left").select("word", "form", F.coalesce("root_word", "word").alias("root"), "n",
                                                 F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")
