"""File readers and writers: Parquet, headed CSV, JSON Lines, and dispatch by extension."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from sheetsmith.session import new_work_dir
from sheetsmith.sources.markers import local_path, write_marker

_log = logging.getLogger(__name__)

#: Bytes that a task copies at a time when files are joined.
_PIECE_BYTES = 64 << 20


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table (file or folder)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output; any Hadoop URI works.

    The earlier table is deleted before the new one is committed, so readers should wait for the end; a rerun
    after a failure leaves the same table.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` (replacing earlier output) and return the written table, which also cuts lineage."""
    write_parquet(df, path, partition_by)
    return spark.read.parquet(path)


def write_aside(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written to a new folder under the session's shared folder, for jobs that read it several times."""
    path = f"{new_work_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             sampling_ratio: float = 1.0, line_breaks_in_values: bool = False) -> DataFrame:
    """Read headed CSV files into one table, columns named exactly as the header (padding kept).

    With no ``schema`` only numbers are inferred (one extra pass, or a sample of ``sampling_ratio``):
    whole-number columns become integers, other numeric columns doubles, everything else stays text,
    dates included.  Leading and trailing spaces of values are kept; an empty field reads as null.
    A quoted value may hold commas, and quotes written twice; a backslash is an ordinary character.  With
    ``line_breaks_in_values`` quoted values may run over several lines; such files cannot be split between tasks.
    """
    reader = (spark.read.option("header", True)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("escape", '"')
              .option("multiLine", line_breaks_in_values))
    if schema is None:
        inferred = (reader.option("inferSchema", True).option("samplingRatio", sampling_ratio)
                    .option("preferDate", False).csv(path).schema)
        schema = StructType([StructField(f.name, f.dataType if isinstance(f.dataType, NumericType) else StringType(),
                                         True) for f in inferred.fields])
    return reader.schema(schema).csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | None = None,
              sampling_ratio: float = 1.0) -> DataFrame:
    """Read JSON Lines files into one table; the columns are the union of keys, absent keys null."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("samplingRatio", sampling_ratio)
    return reader.json(path)


def write_csv_single(df: DataFrame, path: str, header: bool = True, n_files: int = 1) -> None:
    """Write ``df`` as ``n_files`` headed CSV part files at ``path``, replacing earlier output.

    The writer's defaults apply, which strip leading and trailing whitespace of values.  Failures propagate.  One file
    on a file system that executors have mounted is written by many tasks, each at its place in the file; any other
    file is written by one task.
    """
    spark = df.sparkSession
    parts = f"{new_work_dir(spark, 'csv-parts')}/parts"
    folder, staged = local_path(spark, path), local_path(spark, parts)
    if n_files != 1 or folder is None or staged is None:
        df.repartition(n_files).write.mode("overwrite").option("header", header).csv(path)
        return
    df.write.csv(parts)
    # Spark's writer replaces the earlier output, by a file without rows; it counts as complete once they are in.
    (df.limit(0).coalesce(1).write.mode("overwrite").option("header", header)
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").csv(path))
    empty = next(name for name in os.listdir(folder) if name.startswith("part-"))
    filled = f"{folder}/.{empty}.filling"
    _join_files(spark, [f"{folder}/{empty}", *_part_files(staged)], filled)
    checksum = f"{folder}/.{empty}.crc"
    if os.path.exists(checksum):
        os.remove(checksum)
    os.replace(filled, f"{folder}/{empty}")
    write_marker(spark, path, "_SUCCESS")


def _part_files(folder: str) -> list[str]:
    return sorted(f"{folder}/{name}" for name in os.listdir(folder) if name.startswith("part-"))


def _join_files(spark: SparkSession, sources: Sequence[str], target: str) -> None:
    """Make ``target`` of the sources end to end; tasks copy pieces to their places in it, side by side."""
    pieces, end = [], 0
    for source in sources:
        size = os.path.getsize(source)
        pieces += [(source, start, min(_PIECE_BYTES, size - start), end + start) for start in range(0, size, _PIECE_BYTES)]
        end += size
    with open(target, "wb") as file:
        file.truncate(end)

    def copy(batches):
        for batch in batches:
            for piece in batch.to_pylist():
                with open(piece["source"], "rb") as file, open(target, "r+b") as out:
                    file.seek(piece["start"])
                    out.seek(piece["place"])
                    left = piece["size"]
                    while left and (data := file.read(min(left, 1 << 20))):
                        out.write(data)
                        left -= len(data)
                if left:
                    raise OSError(f"{piece['source']} is shorter than it was")
                yield pa.RecordBatch.from_pydict({"size": [piece["size"]]})

    if pieces:
        rows = spark.createDataFrame(pieces, "source string, start bigint, size bigint, place bigint").repartition(len(pieces))
        rows.mapInArrow(copy, "size bigint").collect()


def extension_of(path: str) -> str:
    """Text after the last dot of the file name, case kept (``x.CSV`` gives ``CSV``)."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[-1] if "." in name else ""


def reader_for(spark: SparkSession, path: str) -> Callable[[str], dict[str, DataFrame]]:
    """The reader of a file by its extension: ``csv``, ``json`` or ``xlsx``; anything else raises.

    Every reader returns ``{table_name: DataFrame}``: CSV and JSON files give one table named by the
    file stem, a workbook one table per sheet after the first.
    """
    from sheetsmith.sources.workbook import read_workbook

    ext = extension_of(path)
    stem = path.rstrip("/").rsplit("/", 1)[-1].rsplit(".", 1)[0]
    if ext == "csv":
        return lambda p: {stem: read_csv(spark, p)}
    if ext == "json":
        return lambda p: {stem: read_json(spark, p)}
    if ext == "xlsx":
        return lambda p: read_workbook(spark, p)
    raise ValueError(f"unsupported file type {ext!r} of {path}")


def read_by_extension(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read one file with the reader its extension selects."""
    return reader_for(spark, path)(path)


def read_folder_by_extension(spark: SparkSession, folder: str, with_errors: bool = False) -> DataFrame:
    """Read every entry of ``folder`` with the reader its extension selects, rejecting other extensions.

    A rejected entry does not stop the others; its error names the file and is logged, and returned
    in an ``error`` column when ``with_errors`` is set.  Returns one row per entry: ``path`` (name
    only), ``extension``, ``status`` (``read`` or ``rejected``), ``n_tables`` and ``n_rows``.
    """
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from sheetsmith.sources.markers import list_entries

    report = []
    for name in list_entries(spark, folder):
        path = f"{folder.rstrip('/')}/{name}"
        ext = extension_of(name)
        try:
            tables = read_by_extension(spark, path)
            n_rows = sum(df.count() for df in tables.values())
            report.append((name, ext, "read", len(tables), n_rows, None))
        except ValueError as err:
            _log.warning("rejected %s: %s", path, err)
            report.append((name, ext, "rejected", None, None, str(err)))
    schema = StructType([StructField("path", StringType()), StructField("extension", StringType()),
                         StructField("status", StringType()), StructField("n_tables", LongType()),
                         StructField("n_rows", LongType()), StructField("error", StringType())])
    out = spark.createDataFrame(report, schema)
    return out if with_errors else out.drop("error")
