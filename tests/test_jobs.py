"""Jobs over whole sheet stores, checked against brute-force Python versions of the same questions."""

import collections
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sheetsmith.plans import analytics, checks, cleaning, etl, loads, merge, profiles
from sheetsmith.sources import markers
from sheetsmith.sources.sheets import SHEET_SCHEMAS


def pdf(df):
    return df.toPandas()


def raw(spark, folder, sheet):
    from sheetsmith.sources.sheets import read_sheet_table
    return read_sheet_table(spark, folder, sheet).toPandas()


def none_if_nan(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@pytest.fixture(scope="module")
def cleaned(spark):
    from tests.conftest import data_root
    folder = f"{data_root()}/odd"
    return folder, {s: pdf(cleaning.cleaned_sheet(spark, folder, s).drop("processed_timestamp"))
                    for s in ("film", "inventory", "rental", "customer", "store")}


def test_recipes_keep_rows_and_types(spark, cleaned):
    folder, tables = cleaned
    assert len(tables["rental"]) == len(raw(spark, folder, "rental"))
    assert len(tables["customer"]) == len(raw(spark, folder, "customer"))
    assert len(tables["inventory"]) == len(raw(spark, folder, "inventory"))
    film_raw = raw(spark, folder, "film")
    assert len(tables["film"]) <= len(film_raw)
    assert not tables["film"].duplicated().any()
    assert "original_language_id" not in tables["film"].columns
    assert set(tables["rental"]["return_date"].dropna()).isdisjoint({"NULL", "null", ""})
    assert tables["customer"]["email"].map(lambda e: e.count("@") == 1).all()


def _as_int(text):
    if text is None or (isinstance(text, float) and math.isnan(text)) or text == "":
        return None
    try:
        v = int(text)
    except ValueError:
        return None
    return v if -2**63 <= v < 2**63 else None


def test_orphan_references_match_brute_force(spark, cleaned):
    folder, t = cleaned
    targets = {
        "inventory": {int(v) for v in t["inventory"]["inventory_id"].dropna()},
        "customer": {int(v) for v in t["customer"]["customer_id"].dropna()},
        "film": {k for k in (_as_int(v) for v in t["film"]["film_id"]) if k is not None},
        "store": {int(v) for v in t["store"]["store_id"].dropna()},
    }
    got = {r["relation"]: r for r in analytics.orphan_references_job(spark, folder).collect()}
    for label, src, col, dst, _ in analytics.RELATIONS:
        n_rows = n_null = n_orph = 0
        for v in t[src][col]:
            n_rows += 1
            v = none_if_nan(v)
            if v is None or v == "":
                n_null += 1
                continue
            k = _as_int(v) if isinstance(v, str) else int(v)
            if k not in targets[dst]:
                n_orph += 1
        assert (got[label]["n_rows"], got[label]["n_null"], got[label]["n_orphans"]) == (n_rows, n_null, n_orph), label


def test_word_frequencies_match_brute_force(spark, odd):
    films = raw(spark, odd, "film")
    cols = [c for c in films.columns if films[c].dtype == object and c != "workbook"]
    got = profiles.film_word_frequencies(spark, odd).toPandas()
    word = re.compile(r"[^\W][\w']*")
    for c in cols:
        counts = collections.Counter()
        for v in films[c].dropna():
            counts.update(w for w in word.findall(v.lower()) if not w.isdigit())
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:200]
        mine = got[got.column_name == c].sort_values("word_rank")
        assert list(zip(mine.word, mine.n)) == top, c
        assert list(mine.word_rank) == list(range(1, len(top) + 1))


def test_validation_counts_agree_with_rows_and_quarantine(spark, odd, scratch):
    report = {(r.table_name, r.column_name, r.rule): r for r in checks.validate_tables_job(spark, odd, scratch + "/etl").collect()}
    assert len(report) == 19
    bad = checks.violating_customers(spark, odd)
    per_rule = collections.Counter(x for row in bad.select("broken").collect() for x in row[0])
    for (table, column, rule), r in report.items():
        if table == "customer":
            assert per_rule.get(f"{column}:{rule}", 0) == r.n_violations
    split = {r.table_name: r for r in checks.quarantine_job(spark, odd, scratch + "/q").collect()}
    for table in ("film", "inventory", "rental", "customer", "store"):
        written = spark.read.parquet(f"{scratch}/q/{table}")
        n = cleaning.cleaned_sheet(spark, odd, table).count()
        assert split[table].n_valid + split[table].n_quarantined == n == written.count()
        rules = written.where(F.col("status") == "quarantined").select(F.explode("broken").alias("b")).groupBy("b").count()
        counts = {r.b: r["count"] for r in rules.collect()}
        for (t, column, rule), r in report.items():
            if t == table:
                assert counts.get(f"{column}:{rule}", 0) == r.n_violations


def test_etl_rerun_replaces_tables(spark, sf001, scratch):
    first = {r.table_name: r.n_rows for r in etl.run_etl_job(spark, sf001, scratch).collect()}
    second = {r.table_name: r.n_rows for r in etl.run_etl_job(spark, sf001, scratch).collect()}
    assert first == second
    for t, n in first.items():
        assert spark.read.parquet(f"{scratch}/{t}").count() == n
    report = etl.run_etl(spark, {"notes": spark.range(3)}, scratch).collect()
    assert [tuple(r) for r in report] == [("notes", "skipped", None)]
    checked = etl.check_output(spark, scratch).collect()
    assert all(r.passed for r in checked) and len(checked) == 15
    missing = etl.check_output(spark, scratch + "/nothing-here").collect()
    assert not any(r.passed for r in missing)


def _order(row):
    return tuple((x is None, str(x)) for x in row)


def test_incremental_load_resumes_without_repeats(spark, sf001, scratch):
    from sheetsmith.sources.sheets import SHEET_NAMES, read_sheet_tables
    sheets = read_sheet_tables(spark, sf001, SHEET_NAMES)
    names = sorted(r[0] for r in sheets["rental"].select("workbook").distinct().collect())
    partial = {k: v.where(F.col("workbook").isin(names[:5])) for k, v in sheets.items()}
    loads.incremental_load(spark, partial, scratch, workbooks_per_batch=2)
    # a stop after data but before the marker: the batch folder exists, its marker does not
    nxt = {k: v.where(F.col("workbook").isin(names[5:7])) for k, v in sheets.items()}
    from sheetsmith.plans.recipes import RECIPES
    for name, df in nxt.items():
        RECIPES[name](df, None, None).write.mode("overwrite").parquet(f"{scratch}/{name}/load_batch={names[5]}")
    assert loads.incremental_load(spark, sheets, scratch, workbooks_per_batch=2)[0] == names[5]
    assert loads.incremental_load(spark, sheets, scratch, workbooks_per_batch=2) == []
    final = loads.loaded_rows_by_source(spark, scratch)
    etl_dir = scratch + "/etl"
    etl.run_etl_job(spark, sf001, etl_dir)
    for t in SHEET_NAMES:
        order = [c for c in spark.read.parquet(f"{etl_dir}/{t}").columns if c != "processed_timestamp"]
        a = sorted((tuple(r) for r in loads.read_loaded(spark, scratch, t).select(*order).collect()), key=_order)
        b = sorted((tuple(r) for r in spark.read.parquet(f"{etl_dir}/{t}").select(*order).collect()), key=_order)
        assert a == b, t
    assert final.where(F.col("n_rows") <= 0).count() == 0


@pytest.mark.parametrize("step", ["publish_marker", "write_marker"])
def test_merge_stopped_while_publishing_loses_no_rows(spark, scratch, monkeypatch, step):
    def batch(low, high, seen):
        return spark.range(low, high).selectExpr("id as customer_id", f"'2005-01-0{seen} 10:00:00' as last_update", f"'w{seen}.xlsx' as source_file")

    def stop(*_):
        raise RuntimeError("stopped for this test")

    merge.merge_batch(spark, scratch, batch(0, 10, 1), "customer_id", "w1", bucket_width=4)
    with monkeypatch.context() as patch:
        patch.setattr(merge if step == "publish_marker" else markers, step, stop)
        with pytest.raises(RuntimeError):
            merge.merge_batch(spark, scratch, batch(6, 12, 2), "customer_id", "w2", bucket_width=4)
    assert merge.read_current(spark, scratch).count() == 10
    assert merge.merge_batch(spark, scratch, batch(6, 12, 2), "customer_id", "w2", bucket_width=4)
    rows = {r.customer_id: r.source_file for r in merge.read_current(spark, scratch).collect()}
    assert rows == {i: "w2.xlsx" if i >= 6 else "w1.xlsx" for i in range(12)}


def test_batches_merged_in_one_pass_are_published_one_by_one(spark, scratch):
    rows = spark.createDataFrame([(1, "2005-01-01 10:00:00", "w1"), (1, "2005-01-01 09:00:00", "w2"), (2, "2005-01-01 10:00:00", "w1")],
                                 "rental_id bigint, last_update string, source_file string")
    assert merge.merge_batches(spark, scratch, rows, "rental_id", ["w1", "w2"])
    assert merge.merged_batches(spark, scratch) == {"w1", "w2"}
    assert not merge.merge_batch(spark, scratch, rows.where("source_file = 'w2'"), "rental_id", "w2")
    assert {r.rental_id: r.source_file for r in merge.read_current(spark, scratch).collect()} == {1: "w2", 2: "w1"}


def test_a_long_backlog_of_customer_workbooks_takes_few_merges(spark, scratch):
    store = f"{scratch}/store"
    (spark.range(80).selectExpr("id % 40 as customer_id", "'2005-01-01 10:00:00' as last_update", "format_string('w%03d', id) as workbook",
                                *[f"cast(null as bigint) as {c}" for c in ("store_id", "address_id", "active")],
                                *[f"cast(null as string) as {c}" for c in ("first_name", "last_name", "email", "create_date", "customer_id_old", "segment")])
     .write.parquet(f"{store}/customer_sheet.parquet"))
    current = merge.upsert_customers(spark, store, f"{scratch}/table")
    assert {r.customer_id: r.source_file for r in current.collect()} == {i: f"w{i + 40:03d}" for i in range(40)}
    assert len(merge.merged_batches(spark, f"{scratch}/table")) == 80
    assert len(markers.list_markers(spark, f"{scratch}/table/_merged")) <= 6


def test_merging_many_batches_rewrites_few_rows(spark, scratch):
    def batch(n):
        return spark.range(100 * n - 5, 100 * n + 100).selectExpr("id as customer_id", "'2005-01-01 10:00:00' as last_update", f"'w{n:02d}' as source_file")

    for n in range(16):
        merge.merge_batches(spark, scratch, batch(n), "customer_id", [f"w{n}"], more_to_come=n < 15)
        if n in (1, 6, 15):
            rows = {r.customer_id: r.source_file for r in merge.read_current(spark, scratch).collect()}
            assert rows == {i: f"w{min(n, (i + 5) // 100):02d}" for i in range(-5, 100 * n + 100)}
    assert merge.read_current(spark, scratch).count() == 1605
    # Writing the whole table for each batch would take 13,600 rows.
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/data").count() < 8000


def test_staff_monthly_rentals_count_current_rows(spark, scratch):
    rows = [(1, "2005-01-02 10:00:00", 1, 1, None, 1, "2005-01-02 10:00:00", "a"), (1, "2005-02-02 10:00:00", 1, 1, None, 2, "2005-02-03 10:00:00", "b"),
            (2, " 2005-02-07 10:00:00", 1, 1, None, 2, "2005-02-07 10:00:00", "b"), (3, "2005-02-30 10:00:00", 1, 1, None, 2, "2005-02-07 10:00:00", "b"),
            (4, "2005-02-07 10:00:00", None, None, None, None, "2005-02-07 10:00:00", "b")]
    spark.createDataFrame(rows, SHEET_SCHEMAS["rental"]).write.parquet(f"{scratch}/rental_sheet.parquet")
    found = {(r.staff_id, r.month, r.n_rentals) for r in analytics.staff_monthly_rentals(spark, scratch).collect()}
    assert found == {(2, "2005-02", 2), (None, "2005-02", 1)}


def test_quarantine_reports_an_empty_sheet(spark, odd, scratch):
    from sheetsmith.plans.checks import quarantine_bad_rows
    from sheetsmith.sources.sheets import read_sheet_tables
    sheets = read_sheet_tables(spark, odd, ["store", "customer"])
    rows = quarantine_bad_rows(spark, {"store": sheets["store"].limit(0), "customer": sheets["customer"]}, scratch).collect()
    counts = {r.table_name: (r.n_valid, r.n_quarantined) for r in rows}
    assert counts["store"] == (0, 0) and sum(counts["customer"]) > 0


def test_film_rate_beyond_a_price_counts_as_none(spark):
    from sheetsmith.plans.analytics import film_rates
    films = spark.createDataFrame([("1", 1e30), ("1", 2.99), ("2", 1e30)], "film_id string, rental_rate double")
    assert {r.film_id: r.rate and float(r.rate) for r in film_rates(films).collect()} == {1: 2.99, 2: None}
