"""Numbers for the nodes of a trie over many strings, given out by tasks that each see a sorted stretch of them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetsmith.llm.tables import saved


def common_length(a: str, b: str) -> int:
    """How many characters two strings have in common from their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


@dataclass
class Stretch:
    """The strings of one task, from ``first`` to ``last``, and the nodes that it shares with its neighbours.

    ``head`` numbers the nodes on the way to ``first`` that the stretch before has too; ``tail`` those on the way to
    ``last`` that the next one has too.
    """

    first: str
    last: str
    head: list[int] = field(default_factory=list)
    tail: list[int] = field(default_factory=list)


def share_nodes(stretches: list[Stretch]) -> None:
    """Number the nodes that neighbouring stretches share, downwards from -1."""
    given = 0
    for before, after in zip(stretches, stretches[1:]):
        shared = common_length(before.last, after.first)
        # What the first and the last string of a stretch share, the stretch before it may have as well.
        known = before.head[: min(shared, common_length(before.first, before.last))]
        before.tail = known + list(range(-given - 1, -given - 1 - shared + len(known), -1))
        given += shared - len(known)
        after.head = before.tail


def _number(stretches: dict[int, Stretch]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, stretch, before, path, given = None, None, "", [], 0
        for batch in batches:
            nodes = []
            for now, key in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if now != part:
                    part, stretch, given = now, stretches[now], now << 40
                    before, path = stretch.first[: len(stretch.head)], stretch.head
                kept, edge = common_length(before, key), common_length(stretch.last[: len(stretch.tail)], key)
                path = path[:kept] + stretch.tail[kept:edge]
                new = len(key) - len(path)
                path += range(given + 1, given + 1 + new)
                given += new
                before = key
                nodes.append(path)
            bounds = np.cumsum([0, *map(len, nodes)])
            values = pa.array(np.concatenate([np.zeros(0, np.int64), *map(np.array, nodes)]).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)], ["id", "nodes"])

    return run


def trie_nodes(keys: DataFrame) -> DataFrame:
    """``id, nodes`` for every row of ``keys`` (``id bigint, key string``): the numbers of the nodes on the way to its key.

    Two keys have the same number at a depth when they agree up to there, and only then; 0 is left for the root.
    The driver sees the first and last key of every task's stretch, no others.
    """
    dealt = saved(keys.select("id", "key").repartitionByRange("key").withColumn("part", F.spark_partition_id()), "keys")
    edges = sorted(tuple(r) for r in dealt.groupBy("part").agg(F.min("key"), F.max("key")).collect())
    stretches = {part: Stretch(first, last) for part, first, last in edges}
    share_nodes(list(stretches.values()))
    return (dealt.select("part", "id", "key").repartition("part").sortWithinPartitions("part", "key")
            .mapInArrow(_number(stretches), "id bigint, nodes array<bigint>"))
