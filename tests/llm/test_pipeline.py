import datetime as dt
import os
import random

import pytest

import corpus_pipeline
from churnwise.llm import jobs

# Columns whose names the operators use themselves.
EXTRA = ("id", "key", "row", "size", "copies", "piece", "length", "quality_statistics", "first_of_group", "_cell", "_rank")


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def invented(spark, n):
    """Invented documents, with empty, missing, repeated, tied and very long ones."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choices(["ka", "lo", "mi", "re", "su"], k=3))
    text = lambda k: " ".join(word() for _ in range(k))
    rows = [(i, text(60 + i), "aa", f"s{i % 3}") for i in range(n)]
    if n:
        rows += [rows[3], (101, rows[5][1], "aa", None), (102, None, None, None), (None, text(90), None, "s1"), (103, "", "aa", "s1"),
                 (104, "12 !", "aa", "s2"), (105, text(150_000), "aa", "s0"), (106, "ok " * 80, None, "s0")]
    when = dt.datetime(2024, 1, 1)
    schema = "doc_id long, text string, lang string, source string, n_chars long, seen timestamp, " + ", ".join(
        f"{c} int" for c in EXTRA)
    return spark.createDataFrame([(*r, None, when, *range(len(EXTRA))) for r in rows], schema)


@pytest.mark.parametrize("n", [0, 40])
def test_stages_take_odd_rows(spark, root, n):
    docs = invented(spark, n)
    whole = {tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns, name
        rows = [tuple(r) for r in kept.collect()]
        assert set(rows) <= whole and bool(rows) == bool(n), name
        if name == "language" and n:
            assert whole - set(rows) == {r for r in whole if r[0] in (102, 103, 104)}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_whole_pipeline_keeps_good_documents(spark, root):
    found = {r.doc_id for r in corpus_pipeline.run(spark, root).select("doc_id").distinct().collect()}
    docs = {r.doc_id for r in jobs.read_table(spark, root, "documents").collect()}
    assert found <= docs and len(found) > len(docs) / 3


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_every_job_returns_every_row(spark, data_dir, table):
    root = os.path.join(data_dir, table)
    docs, pages, turns = (jobs.read_table(spark, root, t) for t in ("documents", "pages", "conversations"))
    n = docs.count()
    for job in (jobs.document_fingerprints, jobs.document_languages, jobs.document_shards, jobs.document_licences,
                jobs.mixed_documents, jobs.document_quality, jobs.near_duplicate_documents):
        assert job(spark, root).count() == n, job.__name__
    assert jobs.packed_documents(spark, root).where("piece = 0").count() == n
    assert jobs.archived_pages(spark, root).count() == pages.count()
    assert jobs.formatted_chats(spark, root).count() == turns.count()
