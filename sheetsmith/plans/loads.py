"""Incremental loads: append new workbooks to the cleaned tables, batch by batch, exactly once.

Each batch of whole workbooks is cleaned by the sheet recipes and written to its own partition
``load_batch=<first workbook>`` of every table (replacing that partition, so a retried batch never
doubles rows).  Only after all tables hold the batch is a marker written listing its workbooks;
workbooks named in a marker are never loaded again, and readers see only batches with a marker.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sheetsmith.plans.cleaning import run_time_now
from sheetsmith.plans.concurrent import run_all
from sheetsmith.plans.recipes import RECIPES
from sheetsmith.session import new_work_dir
from sheetsmith.sources.markers import list_markers, read_marker, write_marker
from sheetsmith.sources.sheets import SHEET_NAMES, read_sheet_tables

BATCH = "load_batch"


def _log(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/_loaded"


def loaded_batches(spark: SparkSession, out_dir: str) -> dict[str, list[str]]:
    """Committed batches: ``{batch id: [workbook, ...]}``."""
    out = {}
    for m in list_markers(spark, _log(out_dir)):
        if m.endswith(".json"):
            out[m[: -len(".json")]] = json.loads(read_marker(spark, _log(out_dir), m) or "[]")
    return out


def read_loaded(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The rows of ``table`` from committed batches only."""
    committed = list(loaded_batches(spark, out_dir))
    df = spark.read.option("basePath", f"{out_dir}/{table}").parquet(f"{out_dir}/{table}")
    return df.where(F.col(BATCH).isin(committed)).drop(BATCH)


def incremental_load(spark: SparkSession, sheets: Mapping[str, DataFrame], out_dir: str,
                     workbooks_per_batch: int = 12) -> list[str]:
    """Load the workbooks not loaded yet, in name order, ``workbooks_per_batch`` at a time.

    Returns the ids of the batches loaded by this call.
    """
    done = {w for ws in loaded_batches(spark, out_dir).values() for w in ws}
    names = set()
    for raw in sheets.values():
        names.update(r[0] for r in raw.select("workbook").distinct().collect())
    pending = sorted(n for n in names if n is not None and n not in done)
    loaded = []
    for i in range(0, len(pending), workbooks_per_batch):
        group = pending[i: i + workbooks_per_batch]
        batch_id = group[0]
        run_time = run_time_now()

        def write(name: str, raw: DataFrame, group=group, batch_id=batch_id, run_time=run_time) -> None:
            part = RECIPES[name](raw.where(F.col("workbook").isin(group)), run_time, None)
            part.write.mode("overwrite").parquet(f"{out_dir}/{name}/{BATCH}={batch_id}")

        run_all([lambda n=n, r=r: write(n, r) for n, r in sheets.items()])
        write_marker(spark, _log(out_dir), f"{batch_id}.json", json.dumps(group))
        loaded.append(batch_id)
    return loaded


LOAD_REPORT = StructType([StructField("table_name", StringType()), StructField("source_file", StringType()),
                          StructField("n_rows", LongType())])


def loaded_rows_by_source(spark: SparkSession, out_dir: str, tables=SHEET_NAMES) -> DataFrame:
    """Rows per table and source workbook in the loaded tables."""
    parts = [read_loaded(spark, out_dir, t).groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(t).alias("table_name"), "source_file", "n_rows") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incremental_load_job(spark: SparkSession, store_dir: str, out_dir: str | None = None,
                         workbooks_per_batch: int = 12) -> DataFrame:
    """Load every workbook of a sheet store into the five cleaned tables; report rows per workbook."""
    out = out_dir or new_work_dir(spark, "loaded")
    incremental_load(spark, read_sheet_tables(spark, store_dir, SHEET_NAMES), out, workbooks_per_batch)
    return loaded_rows_by_source(spark, out)
