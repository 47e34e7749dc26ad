"""The stages in order over small tables, odd rows included."""

import pathlib

import corpus_pipeline
from sheetsmith.session import shared_dir


def test_every_stage_takes_what_the_last_one_kept(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.saved(stage(spark, docs, odd), "stage")
        kept = {r.doc_id for r in docs.collect()}
        assert docs.columns == columns and kept < ids and len(kept) > 500
        ids = kept
    mixed = corpus_pipeline.saved(corpus_pipeline.mix(spark, docs, odd), "stage")
    assert mixed.columns == columns and mixed.groupBy("doc_id").count().agg({"count": "max"}).first()[0] <= 3
    assert corpus_pipeline.encode(spark, mixed, odd).count() == mixed.count()


def test_stages_leave_no_intermediate_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(300)
    work = pathlib.Path(shared_dir(spark), "sheetsmith")
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix):
        before = set(work.glob("*"))
        assert stage(spark, docs, odd).count() > 0
        assert len(set(work.glob("*")) - before) == 1


def test_repeated_rows_stay_once(spark):
    words = [f"w{i}" for i in range(200)]
    long, near, other = " ".join(words), " ".join(words[:-1]), " ".join(reversed(words))
    # Invented rows: one loaded three times, ids with two texts, and rows without an id.
    rows = [(1, long), (1, long), (1, long), (2, "a b c"), (3, "a b c"), (3, other), (4, near), (4, "d e f"), (None, "g h"), (None, "g h"), (None, "i")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id bigint, text string, source string")
    docs = corpus_pipeline.saved(corpus_pipeline.drop_copies(spark, docs, ""), "stage")
    left = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    assert left == sorted(set(rows) - {(3, "a b c")}, key=str)
    near_dropped = corpus_pipeline.drop_near_copies(spark, docs.unionByName(docs), "")
    left = sorted(((r.doc_id, r.text) for r in near_dropped.collect()), key=str)
    assert left == sorted(set(rows) - {(3, "a b c"), (4, near)}, key=str)


def test_mix_of_repeated_rows_keeps_to_the_targets(spark):
    rows = [(i // 4, f"{'w ' * (i // 8 % 9 + 1)}", f"s{i // 4 % 2}") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken = {s: 0 for s in ("s0", "s1")}
    for row in corpus_pipeline.mix(spark, docs, "").collect():
        taken[row.source] += len(row.text.split())
    total = sum(len(t.split()) for _, t, _ in rows)
    assert abs(taken["s0"] - total / 3) < 9 and abs(taken["s1"] - 2 * total / 3) < 9


def test_empty_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0
