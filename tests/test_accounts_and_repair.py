"""News, shows and recommendations for accounts, repair of merged movies, and profiles of answers; all rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import math
import statistics

from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.plans import accounts, profiles, repair, runs
from reelhouse.plans.catalogue import Catalogue
from tests.compare import data_dir, normalise


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, 12, day, hour, tzinfo=dt.timezone.utc)


def lookups(spark, answers):
    """Answers as (asked id, time, document)."""
    rows = [(n, asked, when, 1, 200, json.dumps(body)) for n, (asked, when, body) in enumerate(answers)]
    return spark.createDataFrame(rows, schemas.DETAIL_RESPONSES)


def test_changes_reach_the_accounts_that_watch(spark, scratch):
    def movie(**values):
        return {"id": 7, "title": "Made up", "status": "Planned", "release_date": "", **values}

    lookups(spark, [
        (7, at(1), movie()),
        (7, at(3), movie(release_date="2027-01-05", title=" Made up ")),
        (7, at(5), movie(title="", status="Released", release_date="2027-01-05")),
        (7, at(5, 13), movie(title="Made up", status="Planned", release_date="2025-02-30")),
        (7, at(9), movie(title="Renamed", release_date="2027-01-05")),
    ]).write.parquet(f"{scratch}/detail_responses.parquet")
    watched = [(1, 2, 7), (1, 4, 7), (1, 8, 8), (2, 6, 7)]
    rows = [(account, "watchlist", at(day).date(), movie_id, None, None, None) for account, day, movie_id in watched]
    spark.createDataFrame(rows, schemas.LIST_SNAPSHOTS).write.parquet(f"{scratch}/list_snapshots.parquet")
    got = {(r.account_id, r.changed_at.day, r.field, r.old_value, r.new_value) for r in accounts.watchlist_movie_changes(spark, scratch).collect()}
    assert got == {
        (1, 3, "release_date", None, "2027-01-05"), (1, 5, "status", "Planned", "Released"), (1, 5, "status", "Released", "Planned"),
        (2, 9, "title", "Made up", "Renamed"),
    }


def test_recommendations_look_past_rated_movies(spark):
    """Every movie of the best genre but one has been rated, so the next genre follows."""
    silver = spark.createDataFrame(
        [(i, "A" if i < 6 else "A, B" if i < 9 else "C", "Released", float(i), f"movie {i}") for i in range(12)],
        "id long, generos string, status_lancamento string, media_votos double, titulo string")
    ratings = spark.createDataFrame([(1, i, 9.0) for i in range(1, 6)] + [(1, 8, 3.0), (1, 9, None)], "account_id long, id long, rating double")
    got = [(r["rank"], r.id, r.fit) for r in accounts.recommend(ratings, silver, 2).orderBy("rank").collect()]
    assert got == [(1, 0, 8.0), (2, 7, round(51 / 7, 6))]


def test_merges_are_followed_through_chains_and_cycles(spark):
    chain = [(i, i + 1) for i in range(100, 120)]
    cycle = [(30, 31), (31, 32), (32, 30), (9, 31), (8, 9)]
    merges = spark.createDataFrame(chain + cycle, repair.MERGES)
    got = {r.id: r.merged_into for r in repair.chain_ends(merges, lambda rows: rows.checkpoint()).collect()}
    assert got == {**{i: 120 for i, _ in chain}, 31: 30, 32: 30, 9: 30, 8: 30}


def test_repair_keeps_removed_rows_and_runs_twice(spark, scratch):
    lookups(spark, [(1, at(1), {"id": 2, "title": "made up"}), (2, at(1), {"id": 2})]).write.parquet(f"{scratch}/detail_responses.parquet")
    for name in ("movie_details", "details_silver", "movie_dim"):
        schema = schemas.TABLES[name]
        rows = [(1, at(3), at(1)), (2, at(2), at(2)), (2, at(2), at(2)), (5, None, at(4))]
        named = [{"id": i, "updated_date": updated, "job_date": made} for i, updated, made in rows]
        spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in named], schema).write.parquet(f"{scratch}/{name}.parquet")
    first = repair.catalogue_id_repair(spark, scratch, f"{scratch}/w").where("layer = 'silver'").orderBy("id").collect()
    assert [(r.id, r.job_date.day, r.updated_date and r.updated_date.day, r.merged_rows) for r in first] == [(2, 1, 3, 3), (5, 4, None, 1)]
    removed = Catalogue(spark, scratch, f"{scratch}/w").path("removed_details_silver")
    assert [r.old_id for r in spark.read.parquet(removed).collect()] == [2, 2]
    again = repair.catalogue_id_repair(spark, scratch, f"{scratch}/w").where("layer = 'silver'").orderBy("id").collect()
    assert [r[:-1] for r in again] == [r[:-1] for r in first] and spark.read.parquet(removed).count() == 2


def test_field_profile_finds_every_depth(spark):
    bodies = ['{"a": {"b": [1, {"c\\u0064": null}, []]}, "x": "t"}', '{"a": true, "x": "u"}', "[1]", "<html>", '{"a": NaN}', "{}", '{"n": ' + "9" * 5000 + "}"]
    answers = spark.createDataFrame([("s", b, at(n + 1)) for n, b in enumerate(bodies)], "source string, body string, requested_at timestamp")
    got = {(r.field, r.type): (r.bodies, r.first_seen.day, r.last_seen.day) for r in profiles.profile_fields(answers).collect()}
    assert got == {
        ("a", "object"): (1, 1, 1), ("a", "boolean"): (1, 2, 2), ("a.b", "array"): (1, 1, 1), ("a.b[]", "number"): (1, 1, 1),
        ("a.b[]", "object"): (1, 1, 1), ("a.b[]", "array"): (1, 1, 1), ("a.b[].cd", "null"): (1, 1, 1), ("x", "string"): (2, 1, 2),
        ("n", "number"): (1, 7, 7),
    }


def test_revenue_estimates_beat_the_median(spark):
    rows = profiles.revenue_estimate(spark, data_dir("sf0.1")).collect()
    known = [r for r in rows if r.receita and r.receita > 0]
    middle = statistics.median(r.receita for r in known)
    ours = statistics.median(abs(math.log(r.receita_estimada / r.receita)) for r in known)
    assert len(known) >= 100 and ours <= 0.8 * statistics.median(abs(math.log(middle / r.receita)) for r in known)


def test_a_movies_own_revenue_does_not_enter_its_estimate(spark):
    def estimate(own):
        rows = [(1, 100, own), (2, 200, 300), (3, 400, 900), (4, 50, None)]
        movies = spark.createDataFrame(rows, "id long, orcamento long, receita long")
        return {r.id: r.receita_estimada for r in profiles.estimate_revenue(movies).collect()}

    assert math.isclose(estimate(10)[1], estimate(10**9)[1], rel_tol=1e-6) and math.isclose(estimate(None)[1], estimate(10)[1], rel_tol=1e-6)
    alone = spark.createDataFrame([(1, 100, 50), (2, 10, 0)], "id long, orcamento long, receita long")
    assert {r.id: r.receita_estimada and round(r.receita_estimada) for r in profiles.estimate_revenue(alone).collect()} == {1: None, 2: 50}


def test_dashboard_run_finishes_the_other_chains(spark, scratch):
    """Silver of the odd tables holds an id twice, which stops the catalogue's chain."""
    first = normalise(runs.dashboard_daily_run(spark, data_dir("odd"), warehouse=scratch).collect())
    cat = Catalogue(spark, data_dir("odd"), scratch)
    failed = spark.read.parquet(cat.path("chain_failures")).collect()
    assert [r.chain for r in failed] == ["catalogue"] and "movie_dim_upsert" in failed[0].step
    assert cat.published("watchlist_gold") and cat.published("popular_gold")
    assert len(first) == cat.read("movie_dim").count() and spark.read.parquet(cat.path("movie_report")).where(F.col("popular_hoje")).count() >= 0
