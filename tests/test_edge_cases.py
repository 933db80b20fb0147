"""Hand-built cases for the semantic traps of the catalogue jobs.

All titles, ids and documents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions import add_tags, normalize_tags, prefixed, prefixed_if_present, profit, strict_date, whole_number
from reelhouse.operators import documents, paging
from reelhouse.operators.merge import DuplicateSourceKeys, insert_missing, tag_registry, upsert
from reelhouse.operators.relational import duplicate_keys, missing_keys
from reelhouse.plans import lists, popular, refine
from reelhouse.plans.details import merge_changed

D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)
T1, T2, T3 = (dt.datetime(2026, 1, d, 12) for d in (1, 2, 3))


def snaps(spark, rows):
    return spark.createDataFrame(rows, schemas.LIST_SNAPSHOTS)


def test_rated_silver_keeps_newest_first_appearance(spark):
    rows = [(1, "rated", d, 10, "O", "T", r) for d, r in ((D1, 8.0), (D2, 6.0), (D3, 8.0))]
    got = lists.rated_history(snaps(spark, rows)).collect()
    assert [(r.rating, r.rated_date) for r in got] == [(6.0, D2)]
    latest = lists.latest_ratings(snaps(spark, rows)).collect()
    assert [(r.rating, r.last_date) for r in latest] == [(8.0, D3)]


def test_favorites_rename_gives_two_rows(spark):
    rows = [(1, "favorites", D1, 1, "O", "A", None), (1, "favorites", D2, 1, "O", "A", None),
            (1, "favorites", D3, 1, "O", "B", None), (1, "favorites", D3, 1, "O", "B", None)]
    got = sorted((r.title, r.add_date, r.last_date) for r in lists.favorites_history(snaps(spark, rows)).collect())
    assert got == [("A", D1, D2), ("B", D3, D3)]


def test_watchlist_keeps_removed_titles(spark):
    rows = [(1, "watchlist", D1, 1, "O", "A", None), (1, "watchlist", D1, 2, "O", "B", None),
            (1, "watchlist", D3, 2, "O", "B", None)]
    got = sorted((r.id, r.last_date) for r in lists.watchlist_history(snaps(spark, rows)).collect())
    assert got == [(1, D1), (2, D3)]
    removed = [(r.id, r.last_date) for r in lists.removed_members(snaps(spark, rows)).collect()]
    assert removed == [(1, D1)]


def test_missing_keys_null_aware(spark):
    universe = spark.createDataFrame([(1,), (2,), (None,)], "id BIGINT")
    loaded = spark.createDataFrame([(1,), (None,)], "id BIGINT")
    assert [r.id for r in missing_keys(universe, loaded, "id").collect()] == [2]
    assert missing_keys(universe, loaded, "id", null_aware=True).collect() == []


def docs(spark, bodies, status=200):
    rows = [(i, 100 + i, T1, 1, status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.DETAIL_RESPONSES)


def test_document_validation_reasons(spark):
    bodies = ["{}", json.dumps({"title": "x"}), json.dumps({"id": None}), json.dumps({"id": 5, "adult": True}),
              json.dumps({"id": 6, "adult": None}), "<html>", json.dumps({"id": 7, "genres": [{"id": 1}]}),
              '{"id": 8, "budget": 1', json.dumps({"id": 9})]
    got = {r.request_id: r.reason for r in documents.classify(docs(spark, bodies)).collect()}
    assert got == {0: "empty", 1: "no_id", 2: "null_id", 3: "adult", 4: None, 5: "unparsable",
                   6: "nameless_genre", 7: "unparsable", 8: None}


def test_lookup_outcomes(spark):
    rows = [
        (1, 1, T1, 1, 200, json.dumps({"id": 1})),
        (2, 2, T1, 1, 404, "{}"),
        (3, 3, T1, 1, 429, "{}"), (4, 3, T2, 2, 200, json.dumps({"id": 3})),
        (5, 4, T1, 1, 429, "{}"), (6, 4, T2, 2, 429, "{}"),
        (7, 5, T1, 1, 500, "<html>"),
        (8, 6, T1, 1, 200, json.dumps({"id": 6, "adult": True})),
        (9, 7, T1, 1, None, None),
    ]
    df = spark.createDataFrame(rows, schemas.DETAIL_RESPONSES)
    from reelhouse.plans.lookups import lookup_outcomes, retry_queue

    got = {r.movie_id: r.outcome for r in lookup_outcomes(df).collect()}
    assert got == {1: "ok", 2: "not_found", 3: "ok", 4: "failed", 5: "failed", 6: "skipped", 7: "failed"}
    queue = {r.movie_id: (r.last_status, r.failures) for r in retry_queue(df).collect()}
    assert queue == {4: (429, 2), 5: (500, 1), 7: (None, 1)}


def test_numeric_defaults_and_genres(spark):
    bodies = [json.dumps({"id": 1}), json.dumps({"id": 2, "budget": None, "genres": []}),
              json.dumps({"id": 3, "budget": 5, "genres": [{"name": "Drama"}, {"name": "Ação"}]}),
              json.dumps({"id": 4, "budget": 12.0, "revenue": 12.5, "release_date": "2025-02-30"}),
              json.dumps({"id": 5, "release_date": "2025/03/04", "popularity": "7.5"}),
              json.dumps({"id": 6, "release_date": "2025-04-22", "title": "  spaced  "})]
    flat = {r.id: r for r in documents.flatten(docs(spark, bodies)).collect()}
    assert (flat[1].budget, flat[2].budget, flat[3].budget, flat[4].budget) == (0, None, 5, 12)
    assert flat[4].revenue is None and flat[1].popularity == 0.0 and flat[5].popularity == 7.5
    assert (flat[1].genres_name, flat[2].genres_name, flat[3].genres_name) == (None, None, "Drama, Ação")
    assert flat[4].release_date is None and flat[5].release_date is None
    assert flat[6].release_date == dt.date(2025, 4, 22) and flat[6].title == "  spaced  "


def test_lenient_conversions_and_links(spark):
    row = spark.range(1).select(
        whole_number(F.lit("12")).alias("a"), whole_number(F.lit("12.0")).alias("b"), whole_number(F.lit("x")).alias("c"),
        strict_date(F.lit("")).alias("d"), strict_date(F.lit("2025-02-30")).alias("e"),
        strict_date(F.lit("2025-04-22")).alias("f"),
        prefixed_if_present("P/", F.lit("")).alias("g"), prefixed("P", F.lit("")).alias("h"),
        prefixed("P", F.lit(None).cast("string")).alias("i"),
    ).first()
    assert (row.a, row.b, row.c) == (12, 12, None)
    assert (row.d, row.e, row.f) == (None, None, dt.date(2025, 4, 22))
    assert (row.g, row.h, row.i) == (None, "P", None)


def test_profit(spark):
    df = spark.createDataFrame([(10, 0), (0, 4), (None, 4)], "receita BIGINT, orcamento BIGINT")
    assert [r.p for r in df.select(profit("receita", "orcamento").alias("p")).collect()] == [10, -4, None]


def test_tag_text(spark):
    df = spark.createDataFrame([("rated",), ("",), (None,), ("b, a,a,,",)], "t STRING")
    added = [r.x for r in df.select(add_tags("t", F.array(F.lit("favorites"))).alias("x")).collect()]
    assert added == ["favorites,rated", ",favorites", "favorites", ", a,a,b,favorites"]
    cleaned = [r.x for r in df.select(normalize_tags("t").alias("x")).collect()]
    assert cleaned == ["rated", None, None, "a,b"]


def test_incremental_silver_mark(spark):
    base = [None] * 21
    def bronze_row(i, ts):
        row = list(base)
        return (i, *row, T1, ts)
    bronze = spark.createDataFrame([bronze_row(1, T1), bronze_row(2, T2), bronze_row(3, T3), bronze_row(4, None)],
                                   schemas.MOVIE_DETAILS)
    silver = spark.createDataFrame([(9, *([None] * 21), T1, T2)], schemas.DETAILS_SILVER)
    got = sorted(r.id for r in refine.refresh_silver(silver, bronze, T2).collect())
    assert got == [2, 3, 9]
    empty = spark.createDataFrame([], schemas.DETAILS_SILVER)
    assert sorted(r.id for r in refine.refresh_silver(empty, bronze, None).collect()) == [1, 2, 3]


def test_insert_missing_keeps_first_stamp(spark):
    target = spark.createDataFrame([(1, "daily_dump", T1)], schemas.ID_HISTORY)
    source = spark.createDataFrame([(1, "daily_dump", T2), (2, "daily_dump", T2)], schemas.ID_HISTORY)
    got = sorted((r.id, r.data_processamento) for r in insert_missing(target, source, ["id"]).collect())
    assert got == [(1, T1), (2, T2)]


def test_changed_merge_keeps_first_load(spark):
    cols = schemas.MOVIE_DETAILS.fieldNames()
    def row(i, title, job, upd):
        values = dict.fromkeys(cols)
        values.update(id=i, title=title, job_date=job, updated_date=upd)
        return tuple(values[c] for c in cols)
    bronze = spark.createDataFrame([row(1, "A", T1, T1), row(1, "A", T1, T1), row(5, "E", T1, T1)], schemas.MOVIE_DETAILS)
    source = spark.createDataFrame([row(1, None, None, None)[:22], row(2, "B", None, None)[:22]], schemas.DETAIL_COLUMNS)
    got = sorted((r.id, r.title, r.job_date, r.updated_date) for r in merge_changed(bronze, source, T2).collect())
    assert got == [(1, None, T1, T2), (1, None, T1, T2), (2, "B", T2, T2), (5, "E", T1, T1)]


def test_upsert_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, "A")], "id BIGINT, t STRING")
    source = spark.createDataFrame([(1, "B"), (1, "C")], "id BIGINT, t STRING")
    with pytest.raises(DuplicateSourceKeys):
        upsert(target, source, ["id"])


def test_registry_merge_example(spark):
    registry = spark.createDataFrame([("movie", 1, D1, "rated"), ("movie", 2, None, "upcoming")], schemas.SOURCE_REGISTRY)
    seen = spark.createDataFrame([("movie", i, "favorites") for i in (1, 2, 3)], "kind STRING, id BIGINT, tag STRING")
    got = sorted(tuple(r) for r in tag_registry(registry, seen, F.lit(D2)).collect())
    assert got == [("movie", 1, D1, "favorites,rated"), ("movie", 2, None, "favorites,upcoming"),
                   ("movie", 3, D2, "favorites")]


def test_popular_gold_takes_most_popular_row(spark):
    silver = spark.createDataFrame(
        [(1, "a", 3.0, dt.datetime(2026, 1, 2, 0, 0)), (1, "b", 5.0, dt.datetime(2026, 1, 2, 23, 59, 59)),
         (2, "c", 9.0, dt.datetime(2026, 1, 1, 23, 59, 59))], schemas.POPULAR_SILVER)
    got = [tuple(r) for r in popular.best_of_day(silver, D2).collect()]
    assert got == [(1, "b", 5.0, D2)]


def pages(spark, bodies, endpoint="favorite_movies"):
    rows = [(i, 7, endpoint, None, D1, T1, i, 200, b) for i, b in enumerate(bodies, start=1)]
    return spark.createDataFrame(rows, schemas.PAGE_RESPONSES)


def page(ids, total):
    return json.dumps({"page": 1, "results": [{"id": i} for i in ids], "total_pages": total})


def test_paging_rules(spark):
    df = pages(spark, [page([1, 2], 3), page([], 3), page([5], 3)])
    counted = sorted((r.page, r.position) for r in paging.read_counted(df, "favorite_movies", D1).items.collect())
    assert counted == [(1, 1), (1, 2), (3, 1)]
    until = sorted((r.page, r.position) for r in paging.read_until_empty(df, "favorite_movies", D1).items.collect())
    assert until == [(1, 1), (1, 2)]


def test_bad_page_rejects_run(spark):
    df = pages(spark, [page([1], 2), json.dumps({"success": False, "status_code": 34})])
    read = paging.read_counted(df, "favorite_movies", D1)
    assert read.items.collect() == []
    with pytest.raises(paging.BadRunError):
        read.require_good()


def test_duplicate_audit(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "id BIGINT")
    assert [tuple(r) for r in duplicate_keys(df, ["id"]).collect()] == [(1, 2)]


def test_fact_snapshot_rerun_replaces_own_rows(spark, scratch):
    silver = spark.createDataFrame([(i, *([None] * 21), T1, T1) for i in (1, 2, 3)], schemas.DETAILS_SILVER)
    silver_dir = f"{scratch}/landed"
    silver.write.parquet(f"{silver_dir}/details_silver.parquet")
    spark.createDataFrame([], schemas.MOVIE_FACTS).write.parquet(f"{silver_dir}/movie_facts.parquet")
    warehouse = f"{scratch}/wh"
    refine.movie_fact_snapshot(spark, silver_dir, as_of=T1, warehouse=warehouse)
    refine.movie_fact_snapshot(spark, silver_dir, as_of=T2, warehouse=warehouse)
    facts = refine.movie_fact_snapshot(spark, silver_dir, as_of=T2, warehouse=warehouse)
    assert facts.count() == 6
