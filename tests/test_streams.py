"""Streaming jobs: restart after a stop, exactly-once output, late rows counted in their month."""

import os

from pyspark.sql import functions as F

from sheetsmith.plans.recipes import clean_rental
from sheetsmith.sources.sheets import SHEET_SCHEMAS
from sheetsmith.streaming import rentals


def land(spark, folder, batches):
    """Write each batch of rental rows as one file, oldest first (file times in order)."""
    schema = SHEET_SCHEMAS["rental"]
    for i, rows in enumerate(batches):
        dest = f"{folder}/files/{i:03d}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(dest)
        for f in os.listdir(dest):
            os.utime(f"{dest}/{f}", (1_000_000 + i, 1_000_000 + i))


def row(rid, date, wb, ret=" 2005-01-03 10:00:00"):
    return (rid, date, 10, 1, ret, 1, date, wb)


def test_clean_stream_restarts_without_loss_or_repeats(spark, scratch):
    batches = [[row(1, " 2005-01-02 10:00:00", "w1.xlsx", "NULL"), row(2, " 2005-01-05 10:00:00", "w1.xlsx")],
               [row(3, " 2005-02-02 10:00:00", "w2.xlsx"), row(3, " 2005-02-02 10:00:00", "w2.xlsx")],
               [row(4, " 2005-03-02 10:00:00", "w3.xlsx", "")]]
    land(spark, scratch, batches[:2])
    q = rentals.stream_clean_rentals(spark, f"{scratch}/files/*", f"{scratch}/table", f"{scratch}/ckpt")
    q.awaitTermination()
    dest = f"{scratch}/files/002"
    spark.createDataFrame(batches[2], SHEET_SCHEMAS["rental"]).coalesce(1).write.parquet(dest)
    q = rentals.stream_clean_rentals(spark, f"{scratch}/files/*", f"{scratch}/table", f"{scratch}/ckpt")
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/table").drop("processed_timestamp")
    all_rows = spark.createDataFrame([r for b in batches for r in b], SHEET_SCHEMAS["rental"])
    expect = clean_rental(all_rows, None).drop("processed_timestamp")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expect.collect()), key=str)
    assert got.where(F.col("return_date").isNull()).count() == 2


def test_monthly_counts_take_late_and_repeated_rows(spark, scratch):
    batches = [
        [row(1, " 2005-01-02 10:00:00", "e200501.xlsx"), row(2, " 2005-01-30 10:00:00", "e200501.xlsx")],
        [row(3, " 2005-02-02 10:00:00", "e200502.xlsx"), row(2, " 2005-01-30 10:00:00", "e200502.xlsx")],
        [row(4, " 2005-05-02 10:00:00", "e200505.xlsx")],
        # late by six months, plus a row whose date fails the timestamp rule
        [row(5, " 2005-07-09 10:00:00", "e200507.xlsx"), row(6, " 2005-01-12 08:00:00", "e200507.xlsx"),
         row(7, " 2005-02-30 08:00:00", "e200507.xlsx")],
        [row(1, " 2005-01-02 10:00:00", "e200508.xlsx")],
    ]
    land(spark, scratch, batches)
    q = rentals.stream_monthly_rentals(spark, f"{scratch}/files/*", f"{scratch}/counts", f"{scratch}/ckpt")
    q.awaitTermination()
    got = {r.month: r.n_rentals for r in rentals.monthly_rental_counts(spark, f"{scratch}/counts").collect()}
    assert got == {"2005-01": 3, "2005-02": 1, "2005-05": 1, "2005-07": 1}
    q = rentals.stream_monthly_rentals(spark, f"{scratch}/files/*", f"{scratch}/counts", f"{scratch}/ckpt")
    q.awaitTermination()
    again = {r.month: r.n_rentals for r in rentals.monthly_rental_counts(spark, f"{scratch}/counts").collect()}
    assert again == got


def test_a_date_far_ahead_does_not_stop_later_rows_from_counting(spark, scratch):
    land(spark, scratch, [[row(1, " 2055-01-02 10:00:00", "w1.xlsx")], [row(2, " 2005-03-02 10:00:00", "w2.xlsx")],
                          [row(2, " 2005-03-02 10:00:00", "w3.xlsx"), row(3, " 2005-03-09 10:00:00", "w3.xlsx")]])
    rentals.stream_monthly_rentals(spark, f"{scratch}/files/*", f"{scratch}/counts", f"{scratch}/ckpt").awaitTermination()
    got = {r.month: r.n_rentals for r in rentals.monthly_rental_counts(spark, f"{scratch}/counts").collect()}
    assert got == {"2055-01": 1, "2005-03": 2}
