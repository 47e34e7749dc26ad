"""Targets against a plain sharing-out loop; the balanced sample against its targets."""

import numpy as np
import pytest

from sheetsmith.llm.mixing import cube_walk, mix_sources


def plain_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {n: 1 + i % 3 for i, n in enumerate(names)}
    capped: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[n] for n in capped)
        free = sum(weight[n] for n in names if n not in capped)
        target = {n: 3.0 * sizes[n] if n in capped else left * weight[n] / free for n in names}
        over = {n for n in names if n not in capped and target[n] > 3 * sizes[n]}
        if not over:
            return target
        capped |= over


@pytest.mark.parametrize("block_rows", [20_000, 50])
def test_words_come_near_the_targets(spark, block_rows):
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(rng.integers(0, 60)), None if i % 7 == 0 else f"s{min(i % 23, 9)}") for i in range(3000)]
    rows += [(9000, None, "s1"), (9001, "", "tiny"), (9002, "a b", "small")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, source string, size int")
    mix = mix_sources(docs, block_rows=block_rows).toPandas()
    again = mix_sources(docs.repartition(5), block_rows=block_rows).toPandas()
    assert len(mix) == len(rows)
    assert mix.set_index("doc_id").taken.to_dict() == again.set_index("doc_id").taken.to_dict()
    assert mix["size"].to_dict() is not None and (mix.taken <= 3 * mix["size"]).all()
    mix["source"] = mix.source.astype(object).where(mix.source.notna(), None)
    sizes = {r[2]: 0 for r in rows}
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    expected = plain_targets(sizes)
    for source, target in expected.items():
        mine = mix[mix.source.isna()] if source is None else mix[mix.source == source]
        assert np.allclose(mine.target, target)
        assert abs(mine.taken.sum() - target) <= (60 if len(mine) > 5 else 2)


@pytest.mark.parametrize("block_rows", [20_000, 200])
def test_very_long_documents_do_not_move_a_source_off_its_target(spark, block_rows):
    rng = np.random.default_rng(4)
    rows = [(i, "w " * int(rng.integers(5, 50)), f"s{i % 3}") for i in range(6000)]
    rows += [(9000 + i, "w " * 20_000, f"s{i}") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    for seed in (1, 2):
        mix = mix_sources(docs, block_rows=block_rows, seed=seed).groupBy("source", "target").agg({"taken": "sum"}).collect()
        assert len(mix) == 3 and all(abs(taken - target) < 50 for _, target, taken in mix)


def test_walk_keeps_totals():
    rng = np.random.default_rng(1)
    sizes, chances = rng.integers(1, 1000, 500), rng.random(500)
    walked = cube_walk(sizes, chances, rng)
    assert ((walked > 0) & (walked < 1)).sum() <= 2
    assert walked.sum() == pytest.approx(chances.sum(), abs=1e-3)
    assert walked @ sizes == pytest.approx(chances @ sizes, rel=1e-4)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id bigint, text string, source string")).count() == 0
