"""Keep one current row per key, the latest version winning.

The winner of a key is the row with the greatest ``(version columns..., remaining columns...)`` tuple,
computed with ``max(struct(...))`` in an aggregate (sort-based, as the buffer is a struct).  The choice
is commutative, associative and idempotent, so merging batches in any order, or one batch twice, gives
the same table, and Spark combines partial winners in each task before the shuffle (a key repeated
many times costs one row per task).  Null version fields sort lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, version: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per ``key``: the row whose ``version`` values, then other columns, are greatest.

    ``version`` is a list of ``(name, expression)`` used only for ordering; they are not returned.
    """
    rest = [c for c in df.columns if c != key]
    order = [expr.alias(f"__v{i}") for i, (_, expr) in enumerate(version)]
    packed = F.struct(*order, *[F.col(f"`{c}`") for c in rest]).alias("__row")
    best = df.select(F.col(f"`{key}`"), packed).groupBy(f"`{key}`").agg(F.max("__row").alias("__row"))
    return best.select(F.col(f"`{key}`"), *[F.col("__row").getField(c).alias(c) for c in rest])
