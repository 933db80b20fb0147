"""Jobs that ask a service and land its answers: paging rules, stops and restarts, and what they load.

All answers below are made up for the tests, or replayed from the landed tables.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import documents, fetch, paging
from reelhouse.operators.paging import first_gaps, run_report
from reelhouse.plans import landing, lookups, paged
from reelhouse.plans.catalogue import Catalogue, ts
from reelhouse.sources import tables
from tests.compare import data_dir, diff

DAY = dt.date(2026, 12, 1)
NOON = dt.datetime(2026, 12, 1, 12)


def body(page, ids, total):
    return json.dumps({"page": page, "results": [{"id": i} for i in ids], "total_pages": total})


def a_page(account, endpoint, day, page):
    """Made-up lists: 70 popular pages claimed, an upcoming list that ends before its claim, a broken list."""
    if endpoint == "upcoming_movies":
        return 200, body(page, [page] if page <= 11 else [], 40)
    if endpoint == "rated_movies" and page == 3:
        return 502, "<html>"
    if endpoint == "rated_tv" and page == 2:
        raise TimeoutError
    return 200, body(page, [page, page + 1000], 70 if endpoint == "popular_movies" else 5)


def lists_of(spark, *endpoints):
    return spark.createDataFrame([(7, e) for e in endpoints], "account_id BIGINT, endpoint STRING")


def test_every_list_is_asked_for_up_to_its_end(spark, scratch):
    wanted = lists_of(spark, "upcoming_movies", "rated_movies", "rated_tv", "popular_movies", "favorite_tv")
    ask = fetch.page_calls(a_page, partitions=3)
    folder = data_dir("sf0.001")
    out = landing.pages_fetch_run(spark, folder, NOON, scratch, ask, wanted)
    rows = out.collect()
    pages = {e: sorted(r.page for r in rows if r.endpoint == e) for e in {r.endpoint for r in rows}}
    ends = {"upcoming_movies": 12, "rated_movies": 3, "rated_tv": 2, "popular_movies": 54, "favorite_tv": 5}
    assert pages == {e: list(range(1, n + 1)) for e, n in ends.items()}
    assert {r.region for r in rows if r.endpoint in landing.REGIONAL} == {"BR"} and not any(r.region for r in rows if r.endpoint == "rated_tv")
    cat = Catalogue(spark, folder, scratch)
    landed = cat.read("page_responses")
    assert landed.count() == landed.select("response_id").distinct().count() == len(rows) + tables.landed(spark, folder, "page_responses").count()
    assert sorted(r.endpoint for r in spark.read.parquet(f"{cat.path('page_fetch_failures')}/*").collect()) == ["rated_movies", "rated_tv"]
    items = paging.read_until_empty(landed, "upcoming_movies", DAY).items
    assert items.where("account_id = 7").count() == 11


def test_a_stopped_page_run_goes_on_after_its_last_wave(spark, scratch):
    wanted, asked = lists_of(spark, "favorite_tv", "upcoming_movies"), []
    live = fetch.page_calls(a_page, partitions=2)

    def ask(calls):
        asked.append({(r.endpoint, r.page) for r in calls.collect()})
        if len(asked) == 3:
            raise ConnectionError("the job stops here")
        return live(calls)

    with pytest.raises(ConnectionError):
        landing.pages_fetch_run(spark, data_dir("sf0.001"), NOON, scratch, ask, wanted)
    done = asked[0] | asked[1]
    out = landing.pages_fetch_run(spark, data_dir("sf0.001"), NOON, scratch, ask, wanted)
    assert not done & set().union(*asked[3:])
    assert out.count() == 5 + 12
    calls = len(asked)
    assert landing.pages_fetch_run(spark, data_dir("sf0.001"), NOON, scratch, ask, wanted).count() == 17 and len(asked) == calls


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_replayed_pages_give_the_same_items(spark, scale):
    folder = data_dir(scale)
    out = landing.pages_fetch_run(spark, folder)
    own = tables.landed(spark, folder, "page_responses")
    day = own.agg(F.max("run_date")).first()[0]
    again = out.withColumn("run_date", F.lit(day)).withColumn("requested_at", ts(NOON)).select(*schemas.PAGE_RESPONSES.fieldNames())
    columns = ["endpoint", "account_id", "good", "items"]
    reports = [run_report(p.where(F.col("run_date") == F.lit(day)), paged.paging_rule()).select(*columns).collect() for p in (own, again)]
    assert not diff(*reports)
    keys = ["endpoint", "account_id", "page"]
    assert out.count() == out.select(*keys).distinct().count()


def test_gaps_are_found_in_any_block(spark, monkeypatch):
    monkeypatch.setattr(paging, "PAGE_BLOCK", 4)
    runs = {1: range(1, 13), 2: [*range(1, 8), 9, 10], 3: [2, 3], 4: [*range(1, 5), *range(9, 13)], 5: [*range(1, 5), 6, 7, 8]}
    pages = spark.createDataFrame([(a, "e", DAY, p) for a, ps in runs.items() for p in ps], "account_id BIGINT, endpoint STRING, run_date DATE, page INT")
    assert {r.account_id: r.first_gap for r in first_gaps(pages).collect()} == {1: 13, 2: 8, 3: 1, 4: 5, 5: 5}


def test_run_report_names_the_page_and_the_reason(spark):
    """Made-up runs: a retried page, a page that never came, an error body and a failing page."""
    good, rows = body(1, [1, 2], 3), []

    def land(account, page, status, text, hour):
        rows.append((len(rows), account, "rated_tv", None, DAY, dt.datetime(2026, 12, 1, hour), page, status, text))

    for account in (1, 2, 3, 4):
        land(account, 1, 200, good, 1)
        land(account, 3, 200, good, 1)
    land(1, 2, 502, "<html>", 1)
    land(1, 2, 200, good, 2)
    land(1, 2, 200, good, 2)
    land(3, 2, 200, '{"status_message": "no"}', 2)
    land(4, 2, 502, "<html>", 2)
    report = run_report(spark.createDataFrame(rows, schemas.PAGE_RESPONSES), paged.paging_rule()).collect()
    found = {r.account_id: (r.good, r.first_bad_page, r.reason, r["items"]) for r in report}
    assert found == {1: (True, None, None, 6), 2: (False, 2, "missing", 0), 3: (False, 2, "error_body", 0), 4: (False, 2, "http_error", 0)}


def test_a_stopped_lookup_run_asks_only_for_open_ids(spark, scratch):
    folder, asked = data_dir("sf0.01"), []
    replay = fetch.replayed_documents(tables.landed(spark, folder, "detail_responses"))

    def lookup(keys):
        asked.append({r.id for r in keys.collect()})
        if len(asked) == 3:
            raise ConnectionError("the job stops here")
        return replay(keys)

    with pytest.raises(ConnectionError):
        landing.details_fetch_run(spark, folder, warehouse=scratch, lookup=lookup, batch_size=8)
    out = landing.details_fetch_run(spark, folder, warehouse=scratch, lookup=lookup, batch_size=8)
    assert not (asked[0] | asked[1]) & set().union(*asked[3:])
    whole = landing.details_fetch_run(spark, folder)
    columns = ["movie_id", "attempt", "status", "body"]
    assert not diff(out.select(*columns).collect(), whole.select(*columns).collect())
    assert out.select("request_id").distinct().count() == out.count()
    first = out.where("attempt = 1 AND status = 429").select("movie_id").collect()
    assert sorted(first) == sorted(out.where("attempt = 2").select("movie_id").collect())


def test_lookups_are_loaded_and_keep_first_load_stamps(spark, scratch):
    folder = data_dir("sf0.01")
    out = landing.details_fetch_run(spark, folder, NOON, scratch)
    cat = Catalogue(spark, folder, scratch)
    before = {r.id: r.job_date for r in tables.landed(spark, folder, "movie_details").collect()}
    after = {r.id: r for r in cat.read("movie_details").collect()}
    landed = out.withColumn("requested_at", F.col("attempt").cast("timestamp"))
    outcomes = lookups.lookup_outcomes(landed).collect()
    stored = spark.read.parquet(cat.path("lookup_outcomes"))
    assert not diff(stored.select("id", "outcome", "status", "request_id").collect(), outcomes)
    loaded = {i for i, r in after.items() if r.updated_date == after_time(spark)}
    last = documents.latest_responses(landed)
    assert loaded == {r.id for r in documents.flatten(last).collect()} and loaded
    assert all(after[i].job_date == before.get(i, after_time(spark)) for i in loaded)
    assert set(before) | loaded == set(after)


def after_time(spark):
    return spark.range(1).select(ts(NOON)).first()[0]
