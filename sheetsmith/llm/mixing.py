"""Mix sources to target weights by balanced sampling.

Every source gets a target number of words.  Documents are taken the whole number of times that all of
their source is needed, and once more with the remaining probability.  That last draw is made by the
cube method: the vector of probabilities walks inside the null space of the balancing equations (total
words and number of documents), rounding at least one document per step, until only as many documents
as there are equations are left over.  Blocks of a source walk side by side, their leftovers walk
together, and the last one or two are rounded.  Those are the longest ones, so other documents of the
source are then flipped, block by block, until no document is short enough to bring it nearer its target.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetsmith.llm.tables import saved

#: No document is taken more often than this.
MOST_COPIES = 3
#: Documents that walk in one task.
BLOCK_ROWS = 20_000
#: Weights of the sources in order of their names, over and over.
WEIGHTS = (1, 2, 3)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, n_docs, target``: all words shared out by weight, each source within its cap.

    A target stops at ``most_copies`` times the source's size and the excess is shared again by weight.
    So a target is ``min(cap, level * weight)``; sorted by cap per weight, the level follows from running
    sums.  The windows see one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    ranked = by_source.withColumn("weight", weight).withColumn("cap", most_copies * F.col("source_size"))
    whole = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    total, weight_sum = F.sum("source_size").over(whole), F.sum("weight").over(whole)
    left = total - F.coalesce(F.sum("cap").over(before), F.lit(0))
    level = left / (weight_sum - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    fits = F.when(level * F.col("weight") <= F.col("cap"), level)
    levelled = ranked.withColumn("level", fits).withColumn("level", F.max("level").over(whole))
    target = F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight"))
    return levelled.select("source", "source_size", "n_docs", target.alias("target"))


def cube_walk(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round all but two or fewer chances to 0 or 1, keeping their sum and the expected size as they are."""
    chances = chances.astype(float).copy()
    waiting = np.flatnonzero((chances > 0) & (chances < 1)).tolist()[::-1]
    draws = iter(rng.random(len(waiting) + 1).tolist())
    size, chance = sizes.astype(float).tolist(), chances.tolist()
    active: list[int] = []
    while len(active) + len(waiting) > 2:
        while len(active) < 3:
            active.append(waiting.pop())
        a, b, c = active
        move = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        up = min((1 - chance[i]) / m if m > 0 else -chance[i] / m for i, m in zip(active, move) if m)
        down = min(chance[i] / m if m > 0 else (chance[i] - 1) / m for i, m in zip(active, move) if m)
        step = up if next(draws) * (up + down) < down else -down
        left = []
        for i, m in zip(active, move):
            x = chance[i] + step * m
            chance[i] = 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x
            if 0 < chance[i] < 1:
                left.append(i)
        if len(left) == 3:  # rounding error kept the nearest one open
            nearest = min(left, key=lambda i: min(chance[i], 1 - chance[i]))
            chance[nearest] = float(round(chance[nearest]))
            left.remove(nearest)
        active = left
    return np.array(chance)


def _walk(seed: int, last: bool):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["doc_id", "size"], kind="stable").reset_index(drop=True)
        rng = np.random.default_rng([seed, int(block["block"].iloc[0]), len(block), int(block["size"].sum())])
        order = rng.permutation(len(block))
        chance = np.empty(len(block))
        chance[order] = cube_walk(block["size"].to_numpy()[order], block["chance"].to_numpy()[order], rng)
        if last:
            chance = np.where((chance > 0) & (chance < 1), rng.random(len(chance)) < chance, chance)
        return block.assign(chance=chance)

    return run


def _flip(block: pd.DataFrame) -> pd.DataFrame:
    """Flip documents, longest first, as long as they fit into the block's share of the excess."""
    block = block.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable").reset_index(drop=True)
    left, chance = float(block["share"].iloc[0]), block["chance"].to_numpy().copy()
    for i, size in enumerate(block["size"].tolist()):
        if size <= left:
            left -= size
            chance[i] = 1 - chance[i]
    return block.assign(chance=chance)


def _landed(mix: DataFrame, block_rows: int, seed: int) -> DataFrame:
    """Bring the words of every source to its target, as near as its shortest documents allow.

    Blocks of documents that can be flipped take up the excess one after the other, so mostly one block a source
    is touched.  What a block cannot make up for is left to the shorter documents of all blocks in the next round.
    """
    columns = mix.columns
    while True:
        mix = saved(mix, "mix")
        words = F.sum((F.col("whole") + F.col("chance")) * F.col("size"))
        excess = mix.groupBy(F.col("source").alias("of_source"), "target").agg(words.alias("words"))
        excess = saved(excess.select("of_source", (F.col("words") - F.col("target")).alias("excess")), "excess")
        rows = mix.join(excess, F.col("source").eqNullSafe(F.col("of_source")))
        fits = (F.col("chance") == (F.col("excess") > 0).cast("double")) & F.col("size").between(1, F.abs("excess"))
        counts = saved(rows.filter(fits).groupBy("of_source", "excess").agg(F.count("*").alias("n_fitting")), "fitting")
        if counts.isEmpty():
            return mix
        rows = mix.join(counts, F.col("source").eqNullSafe(F.col("of_source")), "left").withColumn("fits", F.coalesce(fits, F.lit(False)))
        block = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.ceil(F.col("n_fitting") / block_rows))
        rows = rows.withColumn("block", F.when(F.col("fits"), block))
        before = Window.partitionBy("of_source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        shares = (rows.filter("fits").groupBy("of_source", "excess", "block").agg(F.sum("size").alias("words"))
                  .withColumn("share", F.least("words", F.abs("excess") - F.coalesce(F.sum("words").over(before), F.lit(0))))
                  .filter("share > 0").select(F.col("of_source").alias("share_source"), F.col("block").alias("share_block"), "share"))
        same = F.col("source").eqNullSafe(F.col("share_source")) & (F.col("block") == F.col("share_block"))
        rows = rows.join(saved(shares, "shares"), same, "left").select(*columns, "block", "share")
        flipped = rows.filter("share is not null").groupBy("source", "block").applyInPandas(_flip, rows.schema)
        mix, seed = rows.filter("share is null").unionByName(flipped).select(columns), seed + 1


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES,
                block_rows: int = BLOCK_ROWS, seed: int = 1) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, size, source_size, target, taken, copies, source``.

    ``size`` counts words (0 for a null or empty text), ``copies`` says how often the mix takes the row and
    ``taken`` the words that gives.  Sources weigh 1, 2, 3 and so on in order of name; rows without a source
    form the last source.  The same rows give the same mix again.  An empty table gives an empty result.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = saved(docs.select("doc_id", "source", words.alias("size")), "sizes")
    targets = saved(source_targets(sizes, weights, most_copies), "targets").withColumnRenamed("source", "of_source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("whole", F.floor(ratio)).withColumn("chance", ratio - F.floor(ratio)))
    columns = ["doc_id", "source", "size", "source_size", "target", "whole", "chance"]
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    result, level = None, 0
    count = F.col("n_docs")
    while True:
        blocks = F.greatest(F.lit(1), F.ceil(count / block_rows))
        block = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed + level)), blocks)
        last = ceil(largest / block_rows) <= 1
        walking = rows.select(*columns, "n_docs", block.alias("block"))
        walked = walking.groupBy("source", "block").applyInPandas(_walk(seed + level, last), walking.schema)
        if last:
            result = walked.select(columns) if result is None else result.unionByName(walked.select(columns))
            break
        walked = saved(walked, "walk")
        done = walked.filter("chance in (0, 1)").select(columns)
        result = done if result is None else result.unionByName(done)
        rows = walked.filter("chance not in (0, 1)").withColumn("n_docs", 2 * F.ceil(F.col("n_docs") / block_rows))
        largest, level = 2 * ceil(largest / block_rows), level + 1
    copies = (F.col("whole") + F.col("chance")).cast("long")
    return _landed(result, block_rows, seed).select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"),
                         copies.alias("copies"), "source")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix of all sources at their target weights."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
