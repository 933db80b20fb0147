"""What jobs keep between runs: nothing is lost by a stop, a bad run or an unchanged input.

Rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators.history import day_sets, first_and_last, replace_days
from reelhouse.plans import lists, popular, refine
from reelhouse.plans.catalogue import Catalogue
from reelhouse.sources import files, tables
from reelhouse.streaming import sink
from tests.compare import data_dir, diff

D = [dt.date(2026, 12, d) for d in range(1, 9)]


def landed(spark, folder, **rows):
    """Write small landed tables; those not given are empty."""
    for name in ("page_responses", "list_snapshots", "source_registry"):
        spark.createDataFrame(rows.get(name, []), schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def page(n, account, endpoint, day, ids, status=200, hour=1):
    body = json.dumps({"page": 1, "total_pages": 1, "results": [{"id": i, "title": f"t{i}", "rating": 5} for i in ids]})
    return (n, account, endpoint, None, day, dt.datetime.combine(day, dt.time(hour)), 1, status, body)


def test_a_bad_run_leaves_the_accounts_stored_rows(spark, scratch):
    stored = [(a, "watchlist", D[1], a * 10, None, f"old{a}", None) for a in (1, 2, 3)]
    pages = [page(1, 1, "watchlist_movies", D[1], [11]), page(2, 2, "watchlist_movies", D[1], [22], status=502),
             page(3, 3, "watchlist_movies", D[1], [])]
    folder = landed(spark, f"{scratch}/in", page_responses=pages, list_snapshots=stored)
    at = dt.datetime.combine(D[1], dt.time(12))

    def watched():
        rows = lists.lists_publish_run(spark, folder, at, f"{scratch}/out")
        return sorted((r.account_id, r.id, r.title) for r in rows.where("list_name = 'watchlist'").collect())

    assert watched() == watched() == [(1, 11, "t11"), (2, 20, "old2")]
    cat = Catalogue(spark, folder, f"{scratch}/out")
    bad = tables.read_table(spark, f"{cat.path('paged_bad_runs')}/lists/{D[1]}", schemas.ddl("account_id BIGINT, endpoint STRING"))
    assert [tuple(r) for r in bad.collect()] == [(2, "watchlist_movies")]
    assert sorted((r.account_id, r.id) for r in lists.watchlist_gold(spark, folder, f"{scratch}/out").collect()) == [(1, 11), (2, 20)]
    # The accounts' answers swap: the good one fails when the day runs again, the bad one works.
    more = [page(4, 1, "watchlist_movies", D[1], [], hour=2)[:8] + ("{}",), page(5, 2, "watchlist_movies", D[1], [23], hour=2)]
    spark.createDataFrame(more, schemas.PAGE_RESPONSES).write.mode("append").parquet(f"{folder}/page_responses.parquet")
    assert watched() == [(1, 11, "t11"), (2, 23, "t23")]


def test_blank_tags_survive_storage(spark, scratch):
    registry = [("movie", 1, D[0], ""), ("movie", 2, D[0], None), ("movie", 3, None, "rated")]
    folder = landed(spark, f"{scratch}/in", source_registry=registry, page_responses=[page(1, 1, "favorite_movies", D[1], [3])])
    for _ in range(2):
        out = lists.favorites_bronze_snapshot(spark, folder, warehouse=f"{scratch}/out")
    again = lists.registry_merge(spark, folder, "favorites", D[1], f"{scratch}/out")
    assert {r.id: r.source_types for r in again.collect()} == {1: "", 2: None, 3: "favorites,rated"} and out.count() == 1


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [4, 2, 0, 3, 1]])
def test_day_sets_follow_days_in_any_order(spark, order):
    columns, schema = ["list", "account", "id", "title"], "list string, account long, id long, title string, day date"
    days = [[("w", a, i, "t" if i != 2 or d < 3 else None, D[d]) for a in (1, 2) for i in (1, 2, None) if (d + a + (i or 0)) % 3] for d in range(5)]
    state = day_sets(spark.createDataFrame([("w", 1, 99, "wrong", D[order[0]])], schema), columns, "day")
    for d in order:
        stated = spark.createDataFrame([("w", a, D[d]) for a in (1, 2)], "list string, account long, day date")
        state = replace_days(state, spark.createDataFrame(days[d], schema), stated, columns, columns[:2], "day")
    ends = "min(day) first", "max(day) last"
    whole = spark.createDataFrame(sum(days, []), schema)
    got, want = (t.groupBy(*columns).agg(*map(F.expr, ends)).collect() for t in (first_and_last(state, columns, "day"), whole))
    assert not diff(got, want)


def test_a_stop_during_compaction_keeps_every_row(spark, scratch, monkeypatch):
    write, path, schema = sink.changelog_writer(f"{scratch}/log"), f"{scratch}/log", spark.range(1).schema
    for n in range(3):
        write(spark.range(n, n + 2), n)
    move, calls = files.move_aside, []

    def stop(session, folder):
        calls.append(folder)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return move(session, folder)

    monkeypatch.setattr(files, "move_aside", stop)
    with pytest.raises(KeyboardInterrupt):
        sink.compact(spark, path, schema, ["id"])
    assert sink.current(spark, path, schema, ["id"]).count() == 4
    assert sink.compact(spark, path, schema, ["id"]).count() == 4
    assert len(files.list_dirs(spark, path)) == 1


def test_an_unchanged_silver_table_rewrites_nothing(spark, scratch):
    folder = data_dir("sf0.001")
    first = refine.movie_dim_upsert(spark, folder, scratch)
    before = sorted(first.inputFiles())
    again = refine.movie_dim_upsert(spark, folder, scratch)
    assert sorted(again.inputFiles()) == before
    cat = Catalogue(spark, folder, scratch)
    silver = cat.read("details_silver").withColumn("titulo", F.when(F.col("id") == first.agg(F.max("id")).first()[0], "new").otherwise(F.col("titulo")))
    tables.replace_table(spark, silver, cat.path("details_silver"), schemas.DETAILS_SILVER)
    changed = refine.movie_dim_upsert(spark, folder, scratch)
    assert not diff(changed.collect(), refine.upsert_dimension(tables.landed(spark, folder, "movie_dim"), silver).collect())
    assert 0 < len(set(before) - set(changed.inputFiles())) < len(before)


def test_bad_popular_runs_are_reported(spark, scratch):
    folder = data_dir("sf0.1")
    popular.popular_bronze_load(spark, folder, warehouse=scratch)
    day = tables.landed(spark, folder, "page_responses").where("endpoint = 'popular_movies'").agg(F.max("run_date")).first()[0]
    cat = Catalogue(spark, folder, scratch)
    assert files.exists(spark, f"{cat.path('paged_bad_runs')}/popular_movies/{day}")
