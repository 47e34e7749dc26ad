"""Merge batches into a table that keeps one current row per key (an upsert).

The table lives in range buckets of its key (``bucket = key div bucket_width``), so ids that arrive together
(ids grow over time) land in few buckets.  Merging a batch reads only the buckets it touches, picks the current
row per key over stored rows plus the batch (see :mod:`sheetsmith.operators.current`) and writes those buckets to
a folder of their own.  A marker then publishes the batch: it names the folders of every bucket.  Readers follow
the latest marker, so a merge that stops at any point leaves the table as it was, and a rerun merges the batch
again and skips the published ones.  Several waiting batches can be merged in one pass, as the order of merging does
not matter; each is published under its own id.  Folders that no marker names any more may be deleted at any time.

While more batches wait, a merge leaves folders alone that hold much more than the batch does, so that the table is
not written anew for each one; a bucket then has several folders, and readers pick the current rows among them.  The
last merge of a run brings every bucket back to one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.plans.analytics import current_rows
from sheetsmith.plans.cleaning import run_time_now
from sheetsmith.plans.recipes import RECIPES
from sheetsmith.session import new_work_dir
from sheetsmith.sources.files import write_aside
from sheetsmith.sources.markers import list_markers, publish_marker, read_marker
from sheetsmith.sources.sheets import read_sheet_table

BUCKET = "key_bucket"
_NUMBER_WIDTH = 8


def _data(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/data"


def _log(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/_merged"


#: The folders of each bucket, oldest first, with the rows that went into each.
Folders = dict[str, list[tuple[str, int]]]


def _published(spark: SparkSession, table_dir: str) -> tuple[int, list[str], Folders, str | None]:
    """How many merges were published, the ids of all merged batches in order, the folders, and the key if readers need it."""
    names = [m for m in list_markers(spark, _log(table_dir)) if m.endswith(".json") and not m.startswith(".")]
    last = json.loads(read_marker(spark, _log(table_dir), names[-1])) if names else {"folders": {}}
    # Markers without a list of batches published one batch each, named in the file name; some name one folder per bucket.
    batches = last.get("batches", [m[_NUMBER_WIDTH + 1 : -len(".json")] for m in names])
    folders = {b: [(f, 0)] if isinstance(f, str) else [tuple(x) for x in f] for b, f in last["folders"].items()}
    return len(names), batches, folders, last.get("key")


def merged_batches(spark: SparkSession, table_dir: str) -> set[str]:
    """Ids of the batches already merged into the table."""
    return set(_published(spark, table_dir)[1])


def _read_folders(spark: SparkSession, table_dir: str, places: Sequence[tuple[str, str]]) -> DataFrame:
    return spark.read.parquet(*(f"{_data(table_dir)}/{folder}/{BUCKET}={bucket}" for bucket, folder in places))


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged table."""
    _, _, folders, key = _published(spark, table_dir)
    stored = _read_folders(spark, table_dir, [(bucket, folder) for bucket, parts in folders.items() for folder, _ in parts])
    return current_rows(stored, key) if any(len(parts) > 1 for parts in folders.values()) else stored


def merge_batch(spark: SparkSession, table_dir: str, batch: DataFrame, key: str, batch_id: str,
                bucket_width: int = 1_000_000) -> bool:
    """Merge one batch of rows (already in the table's columns) into the table by ``key``.

    Returns False when the batch was merged before and nothing was done.
    """
    return merge_batches(spark, table_dir, batch, key, [batch_id], bucket_width)


def merge_batches(spark: SparkSession, table_dir: str, rows: DataFrame, key: str, batch_ids: Sequence[str],
                  bucket_width: int = 1_000_000, more_to_come: bool = False) -> bool:
    """Merge the rows of several batches in one pass and publish them together.

    With ``more_to_come`` only stored folders of up to twice the size of what is merged are written anew, so over many
    merges a row is rewritten about as often as the logarithm of their number.  Otherwise every bucket ends in one folder.
    Returns False when all of them were merged before and nothing was done.
    """
    number, merged, folders, _ = _published(spark, table_dir)
    new = [b for b in batch_ids if b not in set(merged)]
    if not new:
        return False
    bucket = F.coalesce(F.floor(F.col(key) / F.lit(bucket_width)).cast("bigint"), F.lit(-1))
    sizes = {str(r[0]): r[1] for r in rows.groupBy(bucket).count().collect()}
    if not more_to_come:
        sizes = {b: 0 for b, parts in folders.items() if len(parts) > 1} | sizes
    folder = f"{number:0{_NUMBER_WIDTH}d}-{uuid.uuid4().hex[:12]}"
    stored = []
    for b, size in sizes.items():
        parts = list(folders.get(b, []))
        while parts and (not more_to_come or parts[-1][1] <= 2 * size):
            part, part_size = parts.pop()
            stored.append((b, part))
            size += part_size
        folders[b] = [*parts, (folder, size)]
    if stored:
        rows = _read_folders(spark, table_dir, stored).unionByName(rows)
    # Rebalanced, so that a bucket gets few files however many tasks hold its keys.
    (current_rows(rows, key).withColumn(BUCKET, bucket).hint("rebalance", BUCKET)
     .write.partitionBy(BUCKET).parquet(f"{_data(table_dir)}/{folder}"))
    text = json.dumps({"batches": merged + new, "folders": folders, "key": key})
    publish_marker(spark, _log(table_dir), f"{number:0{_NUMBER_WIDTH}d}-{new[0]}.json", text)
    return True


# Columns of the merged tables: the cleaned sheet's columns and the row's source workbook.
RENTAL_COLUMNS = ("rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id",
                  "last_update", "source_file")
CUSTOMER_COLUMNS = ("customer_id", "store_id", "first_name", "last_name", "email", "address_id", "active",
                    "create_date", "last_update", "customer_id_old", "segment", "source_file")


# Up to this many waiting workbooks are merged one by one, a longer backlog in a few passes: each pass may rewrite the
# whole table, so their number must not grow with the workbooks.
_ONE_BY_ONE = 36
_BACKLOG_PASSES = 6


def workbooks_per_pass(waiting: int) -> int:
    """How many of the waiting workbooks to merge at a time."""
    return 1 if waiting <= _ONE_BY_ONE else -(-waiting // _BACKLOG_PASSES)


def upsert_workbooks(spark: SparkSession, store_dir: str, sheet: str, key: str, columns: Sequence[str],
                     table_dir: str, workbooks_per_batch: int | None = None) -> DataFrame:
    """Merge a sheet of a store into a current-row table, in order of the workbooks' names.

    Every workbook is a batch of its own: those already merged (also by an earlier, interrupted run) are skipped.
    ``workbooks_per_batch`` says how many are merged in one pass; by default :func:`workbooks_per_pass` does.
    """
    raw = read_sheet_table(spark, store_dir, sheet)
    names = sorted(r[0] for r in raw.select("workbook").distinct().collect())
    merged = merged_batches(spark, table_dir)
    waiting = [name for name in names if name not in merged]
    if not waiting:
        return read_current(spark, table_dir)
    source = F.col("source_file")
    rows = RECIPES[sheet](raw, run_time_now(), None).select(*columns).where(source.between(waiting[0], waiting[-1]))
    between = [name for name in names if waiting[0] <= name <= waiting[-1] and name in merged]
    rows = rows.where(~source.isin(between)) if between else rows
    # Cleaned once and laid out by workbook, so that each batch reads little besides its own rows.
    rows = write_aside(rows.repartitionByRange("source_file").sortWithinPartitions("source_file"), f"{sheet}-waiting")
    step = workbooks_per_batch or workbooks_per_pass(len(waiting))
    for i in range(0, len(waiting), step):
        group = waiting[i: i + step]
        merge_batches(spark, table_dir, rows.where(source.between(group[0], group[-1])), key, group,
                      more_to_come=i + step < len(waiting))
    return read_current(spark, table_dir)


def upsert_rentals(spark: SparkSession, store_dir: str, table_dir: str | None = None) -> DataFrame:
    """One current row per rental, merged workbook by workbook."""
    out = table_dir or new_work_dir(spark, "rentals-current")
    return upsert_workbooks(spark, store_dir, "rental", "rental_id", RENTAL_COLUMNS, out)


def upsert_customers(spark: SparkSession, store_dir: str, table_dir: str | None = None) -> DataFrame:
    """One current row per customer, merged workbook by workbook."""
    out = table_dir or new_work_dir(spark, "customers-current")
    return upsert_workbooks(spark, store_dir, "customer", "customer_id", CUSTOMER_COLUMNS, out)
