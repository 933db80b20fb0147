"""The pipeline's stages on made-up documents with repeated and missing ids and columns of clashing names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


@pytest.fixture()
def folder(spark, scratch):
    rows = [(i, i % 2, 0) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def prose(seed, n=120):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 9))) for _ in range(n))


def documents(spark):
    bad = "too short"
    rows = [(1, prose(1), 5), (1, bad, 6), (None, prose(2), 7), (None, bad, 8), (3, prose(1), 9), (2, prose(4), 10), (2, prose(4), 11), (4, None, 12)]
    return spark.createDataFrame([(*r, -1, "g") for r in rows], "doc_id long, text string, row int, n_chars long, given string")


def test_a_row_is_judged_by_its_own_text(spark, folder):
    docs = documents(spark)
    kept = corpus_pipeline.keep_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r.row for r in kept.collect()) == [5, 7, 9, 10, 11]


def test_one_row_of_each_group_stays_as_it_was(spark, folder):
    docs = documents(spark)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, folder).collect()
    given = {tuple(r) for r in docs.collect()}
    assert {tuple(r) for r in kept} <= given
    texts = [r.text for r in kept]
    assert len(texts) == len(set(texts)) == 5 and {r.row for r in kept} >= {5, 7, 12}


def test_line_and_passage_stages_keep_columns_and_rows(spark, folder):
    docs = documents(spark)
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.cut_repeated_passages):
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        rows = {r.row: r for r in out.collect()}
        assert len(rows) == docs.count() and rows[12].text is None
        assert rows[5].text == prose(1) and rows[9].text.strip() == ""
        assert all(r.n_chars == len(r.text) for r in rows.values() if r.text is not None)


def test_packing_places_every_document(spark, folder):
    out = corpus_pipeline.pack_sequences(spark, documents(spark).where("doc_id IS NOT NULL"), folder).collect()
    assert {r.doc_id for r in out} == {1, 2, 3, 4}
    assert corpus_pipeline.pack_sequences(spark, documents(spark).where("false"), folder).count() == 0
