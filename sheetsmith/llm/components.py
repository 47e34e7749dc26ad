"""Connected components of links between ids, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetsmith.llm.tables import saved


def _starred(links: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours on the smallest id around each id: the larger ones, or the smaller ones and itself."""
    both = links if not larger else links.unionByName(links.selectExpr("low as high", "high as low"))
    smallest = both.groupBy("high").agg(F.min("low").alias("root")).select(F.col("high").alias("id"), F.least("root", "high").alias("root"))
    around = both.join(smallest, F.col("high") == F.col("id"))
    if larger:
        moved = around.filter("low > id").selectExpr("low as high", "root as low")
    else:
        moved = around.selectExpr("low as high", "root as low").unionByName(smallest.selectExpr("id as high", "root as low"))
    return moved.filter("high != low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id, component``: for every id in ``links`` (two columns of ids) the smallest id reachable from it.

    Large and small stars alternate until every id hangs on its component's smallest one, which takes about
    as many rounds as the logarithm of the longest path.  No links give an empty result.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high != low").distinct()
    pairs, before = saved(pairs, "links"), None
    while True:
        now = pairs.agg(F.count("*"), F.expr("sum(cast(xxhash64(high, low) as decimal(38, 0)))")).first()
        if now == before or not now[0]:
            break
        before = now
        pairs = saved(_starred(_starred(pairs, larger=True), larger=False), "links")
    return pairs.selectExpr("high as id", "low as component").unionByName(
        pairs.selectExpr("low as id", "low as component").distinct())
