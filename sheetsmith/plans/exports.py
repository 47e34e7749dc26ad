"""Exports of cleaned tables to other formats."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sheetsmith.plans.cleaning import cleaned_sheet
from sheetsmith.session import new_work_dir
from sheetsmith.sources.files import write_csv_single


def rentals_to_csv(spark: SparkSession, store_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned rental sheet as one headed CSV file and return the file read back as text.

    The writer's defaults strip leading and trailing whitespace of values; the read keeps what was
    written (every column as text, no further trimming).  Many tasks read the file, unless a value holds
    a line break: then it cannot be split at line ends.
    """
    folder = out_dir or new_work_dir(spark, "rental-csv")
    rentals = cleaned_sheet(spark, store_dir, "rental")
    write_csv_single(rentals, folder)
    texts = [f.name for f in rentals.schema.fields if isinstance(f.dataType, StringType)]
    broken = not rentals.where(reduce(or_, [F.col(c).rlike("[\r\n]") for c in texts])).isEmpty()
    return spark.read.option("header", True).option("inferSchema", False).option("multiLine", broken).csv(folder)
