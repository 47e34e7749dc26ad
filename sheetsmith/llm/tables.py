"""Intermediate results written once to the shared folder of the session and read back."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetsmith.session import new_work_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows sent to Python at a time.  Executors keep the room for a batch of texts, several times its size.
MOST_BATCH_ROWS = 1000

#: Folders that ``saved`` made on the way to a result of ``saved_alone``.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a written table: computed once, and still there when an executor is lost.

    Executors delete the shuffle files of this one write when it ends; otherwise they would keep them until the
    driver collects garbage, and a job of many steps would hold the files of all of them.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, name)
    if (made := _on_the_way.get()) is not None:
        made.append(folder)
    schema = df.schema
    before = {_FREE_SHUFFLES: spark.conf.get(_FREE_SHUFFLES, "false"), _BATCH_ROWS: spark.conf.get(_BATCH_ROWS)}
    spark.conf.set(_FREE_SHUFFLES, "true")
    if not 0 < int(before[_BATCH_ROWS]) < MOST_BATCH_ROWS:
        spark.conf.set(_BATCH_ROWS, str(MOST_BATCH_ROWS))
    try:
        df.write.parquet(f"{folder}/table")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(schema).parquet(f"{folder}/table")


def saved_alone(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``build`` returns as a written table; tables that ``saved`` wrote during the call are removed after it.

    So a job of many steps takes the room of one step at a time.  Nothing else may read those tables later.
    """
    made: list[str] = []
    outside = _on_the_way.set(made)
    try:
        result = saved(build(), name)
    finally:
        _on_the_way.reset(outside)
    *steps, kept = made
    context = result.sparkSession.sparkContext
    for folder in steps:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    if (outer := _on_the_way.get()) is not None:
        outer.append(kept)
    return result


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, fold: str, most_rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most_rows`` labelled documents that meet ``fold``, the same ones each time.

    The rows are chosen by hash among the ids alone, so only their texts are moved.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & F.expr(fold)).select(F.col("doc_id").alias("labelled_id"), F.col(label).alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", F.col("label").alias(label))


def sample_per_label(docs: DataFrame, label: str, fold: str, most_rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most_rows`` documents of every label that meet ``fold``, the same ones each time.

    Rows of frequent labels are first thinned by hash to about twice as many, so that ranking moves few of them.
    """
    labelled = docs.filter(F.col(label).isNotNull() & F.expr(fold)).select(F.col("doc_id").alias("labelled_id"), F.col(label).alias("label"))
    counts = labelled.groupBy(F.col("label").alias("of_label")).agg(F.count("*").alias("n_rows"))
    order = F.xxhash64("labelled_id")
    few = F.pmod(order, F.lit(1 << 40)) * F.col("n_rows").cast("double") <= (2.0 * most_rows + 100) * (1 << 40)
    rank = F.row_number().over(Window.partitionBy("label").orderBy(order, "labelled_id"))
    chosen = (labelled.join(F.broadcast(counts), F.col("label") == F.col("of_label")).filter(few)
              .withColumn("rank", rank).filter(F.col("rank") <= most_rows).select("labelled_id", "label"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", F.col("label").alias(label))
