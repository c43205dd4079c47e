"""The pipeline's stages on small made-up rows with null ids, repeated ids and clashing column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_operators import prose

COLUMNS = "doc_id long, text string, n_chars long, base string, row string, n_words string"


@pytest.fixture(scope="module")
def folder(spark, scratch):
    """Labels that call shouted texts bad, and a benchmark of one item."""
    path = f"{scratch}/pipeline-tables"
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(77, 40))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def table(spark, rows):
    return spark.createDataFrame([(i, t, len(t or ""), "b", "r", "w") for i, t in rows], COLUMNS)


def test_quality_judges_each_row_by_its_own_text(spark, folder):
    bad = lambda i: prose(i, 60).upper().replace(" ", "!! ")
    rows = [(i, prose(i, 60) if i % 3 else bad(i)) for i in range(150)]
    rows += [(None, prose(500, 60)), (None, bad(501)), (200, prose(502, 60)), (200, bad(503))]
    kept = corpus_pipeline.keep_good(spark, table(spark, rows), folder)
    assert kept.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == sorted((i or -1, t) for i, t in rows if t == t.lower())


def test_one_row_of_each_group_of_copies_stays(spark, folder):
    one, two = prose(1, 50), prose(2, 50)
    rows = [(5, one), (3, one), (3, one), (None, one), (None, two), (None, two), (3, prose(3, 50))]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, table(spark, rows), folder)
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == sorted([(3, one), (-1, two), (3, prose(3, 50))])


def test_leaks_go_and_rows_with_their_id_stay(spark, folder):
    leak = f"{prose(8, 30)} {prose(77, 40)}"
    rows = [(1, leak), (1, prose(9, 30)), (None, leak), (None, None), (2, "")]
    kept = corpus_pipeline.drop_leaks(spark, table(spark, rows), folder)
    assert sorted((r.doc_id or -1, r.text or "") for r in kept.collect()) == sorted([(1, prose(9, 30)), (-1, ""), (2, "")])


def test_redaction_keeps_other_columns(spark, folder):
    # A made-up address.
    kept = corpus_pipeline.redact(spark, table(spark, [(1, "to a.b@c.org now"), (None, None)]), folder)
    assert sorted(tuple(r)[1:] for r in kept.where("text is not null").collect()) == [("to [email] now", 14, "b", "r", "w")]
    assert kept.where("text is null").count() == 1


def test_redaction_learns_from_every_text(spark, folder):
    # Made-up numbers: all but one stand in one text among many empty ones.
    text = " ".join(f"{prose(i, 12)} +1 ({200 + i}) 555-{1000 + 7 * i}" for i in range(400)) + " end"
    docs = spark.range(300_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 7, text).when(
        F.col("id") == 8, "toka (202) 555-0143 mito").otherwise("").alias("text"), F.lit(0).cast("long").alias("n_chars"))
    assert corpus_pipeline.redact(spark, docs, folder).where("doc_id = 8").first().text == "toka [phone] mito"


def test_stages_take_an_empty_table(spark, folder):
    docs = table(spark, [(1, "x")]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
