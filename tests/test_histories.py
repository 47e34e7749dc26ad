"""Histories, retention, overlaps and the rental table against small rows made up for the tests."""

import collections
import datetime as dt

from sheetsmith.plans import cleaning, histories, merge

RENTAL = "rental_id bigint, inventory_id bigint, customer_id bigint, rental_date string, return_date string, last_update string, source_file string"


def _rentals(spark, *rows):
    return spark.createDataFrame([(*r, "2005-09-01 00:00:00", "a.xlsx") for r in rows], RENTAL)


def test_versions_continue_until_a_value_changes(spark):
    columns = ", ".join(f"{c} {'bigint' if c in ('customer_id', 'store_id', 'address_id', 'active') else 'string'}" for c in merge.CUSTOMER_COLUMNS)

    def row(customer, email, updated, book):
        return (customer, 1, "ANN", None, email, 5, 1, "2004-01-01 00:00:00", updated, None, "NULL", book)

    rows = [row(1, "a@x.org", "2005-01-01 00:00:00", "b1"), row(1, "a@x.org", "2005-01-01 00:00:00", "b1"),
            row(1, "a@x.org", "2005-02-01 00:00:00", "b2"), row(1, "old@x.org", "2005-03-01 00:00:00", "b3"),
            row(1, "b@x.org", "2005-03-02 00:00:00", "b3"), row(1, "a@x.org", "bad", "b4"), row(2, None, None, "b2")]
    found = histories.customer_versions(spark.createDataFrame(rows, columns)).select("customer_id", "valid_from", "valid_to", "is_current", "email").collect()
    assert sorted(map(tuple, found)) == [(1, "b1", "b3", False, "a@x.org"), (1, "b3", "b4", False, "b@x.org"), (1, "b4", None, True, "a@x.org"), (2, "b2", None, True, None)]


def test_retention_counts_each_customer_once_a_month(spark):
    rentals = _rentals(
        spark, (1, 1, 1, "2005-11-05 10:00:00", None), (2, 1, 1, "2005-11-06 10:00:00", None), (3, 1, 1, "2006-01-01 10:00:00", None),
        (4, 1, 2, "2005-11-30 23:59:59", None), (5, 1, 3, "2006-01-01 00:00:00", None), (6, 1, None, "2005-01-01 00:00:00", None),
        (7, 1, 2, "2005-12-32 00:00:00", None))
    assert sorted(map(tuple, histories.retention(rentals).collect())) == [("2005-11", 0, 2, 2), ("2005-11", 2, 2, 1), ("2006-01", 0, 1, 1)]


def test_overlaps_count_the_rentals_that_keep_a_copy_out(spark):
    rentals = _rentals(
        spark, (1, 7, 1, "2005-05-01 10:00:00", "2005-05-04 10:00:00"), (2, 7, 1, "2005-05-03 09:00:00", "2005-05-03 12:00:00"),
        (3, 7, 1, "2005-05-03 09:00:00", None), (4, 7, 1, "2005-05-04 10:00:00", "2005-05-05 10:00:00"), (5, 8, 1, "2005-05-03 09:00:00", None),
        (6, 7, 1, "2005-05-04 11:00:00", "2005-05-04 11:00:00"), (7, None, 1, "2005-05-03 09:00:00", None))
    assert sorted((r.rental_id, r.n_overlaps) for r in histories.overlaps(rentals).collect()) == [(2, 1), (3, 2), (6, 1)]


def test_rental_table_keeps_every_rental_once(spark, odd, scratch):
    mart = histories.rental_mart(spark, odd, scratch).collect()
    ids = {r.rental_id for r in cleaning.cleaned_sheet(spark, odd, "rental").select("rental_id").distinct().collect()}
    assert len(mart) == len(ids) and {r.rental_id for r in mart} == ids
    assert any(r.title and r.segment and r.rental_rate for r in mart)
    assert all(r.rented_at is None or isinstance(r.rented_at, dt.datetime) for r in mart)


def test_last_version_agrees_with_the_merged_table(spark, odd, scratch):
    history = histories.customer_history(spark, odd, scratch).where("is_current")
    columns = [c for c in history.columns if c not in ("valid_from", "valid_to", "is_current")]
    current = merge.current_rows(cleaning.cleaned_sheet(spark, odd, "customer").select(*merge.CUSTOMER_COLUMNS), "customer_id").select(columns)
    assert sorted(map(repr, history.select(columns).collect())) == sorted(map(repr, current.collect()))
