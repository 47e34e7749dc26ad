"""Rental jobs on Structured Streaming: rows arrive as workbook files land in a folder.

Both jobs keep their progress in a checkpoint folder (offsets, commits and operator state), so a job
stopped at any point restarts where it stopped, without losing or repeating rows.  Use a shared folder
(``spark.checkpoint.dir`` or an explicit path) that survives the loss of any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.functions import parse_timestamp
from sheetsmith.plans.recipes import clean_rental
from sheetsmith.sources.markers import path_exists
from sheetsmith.sources.sheets import SHEET_SCHEMAS

def rental_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw rental rows from Parquet files landing in ``landing_dir``, oldest file first."""
    return (spark.readStream.schema(SHEET_SCHEMAS["rental"])
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing_dir))


def stream_clean_rentals(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                         files_per_trigger: int = 1, available_now: bool = True):
    """Clean arriving rental rows as in the batch recipe and append them to the table at ``table_dir``.

    Each micro-batch stamps its own processing time.  The Parquet file sink commits each micro-batch
    in its log, so readers of ``table_dir`` see whole batches only, exactly once.  With
    ``available_now`` the query processes what has landed and stops; otherwise it keeps running.
    Returns the started query.
    """
    cleaned = clean_rental(rental_stream(spark, landing_dir, files_per_trigger), None)
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_dir)


def _write_new_rentals(pairs_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        """Keep the micro-batch's (month, rental) pairs that no other micro-batch has stored, under its own id.

        A replay after a restart replaces its earlier attempt, which it does not count as stored.
        """
        spark = batch.sparkSession
        batch = batch.distinct().persist()
        folders = [f"{pairs_dir}/month={r.month}" for r in batch.select("month").distinct().collect()]
        known = [folder for folder in folders if path_exists(spark, folder)]
        new = batch
        if known:
            stored = (spark.read.schema(_PAIRS).option("basePath", pairs_dir).parquet(*known)
                      .where(F.col("batch_id") != batch_id).select("month", "rental_id"))
            new = batch.join(stored, ["month", "rental_id"], "left_anti")
        (new.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch_id").parquet(pairs_dir))
        batch.unpersist()
    return write


_PAIRS = "rental_id bigint, month string, batch_id bigint"


def stream_monthly_rentals(spark: SparkSession, landing_dir: str, counts_dir: str, checkpoint_dir: str,
                           files_per_trigger: int = 1, available_now: bool = True):
    """Running count of distinct rentals per rental month while workbooks stream in.

    Rows whose rental date fails the timestamp rule are left out.  A rental id counts once per month, however
    late or often it arrives: each micro-batch stores the ``(month, rental_id)`` pairs that are new, and lists and
    reads only the folders of the months that it touches to find out.  :func:`monthly_rental_counts` counts the stored pairs.
    Returns the started query.
    """
    rows = clean_rental(rental_stream(spark, landing_dir, files_per_trigger), None)
    start = parse_timestamp("rental_date")
    pairs = rows.select(F.date_format(start, "yyyy-MM").alias("month"), "rental_id").where(F.col("month").isNotNull())
    writer = (pairs.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_write_new_rentals(counts_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_rental_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The running result of :func:`stream_monthly_rentals`: ``(month, n_rentals)``."""
    return (spark.read.schema(_PAIRS).parquet(counts_dir).groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_rentals")))
