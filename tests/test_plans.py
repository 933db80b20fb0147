"""Physical-plan checks: limits before shuffles, filters at the scan, no Python stages."""

from __future__ import annotations

import datetime as dt

import pytest

from reelhouse.operators import documents
from reelhouse.plans import exports, lists, lookups, paged, popular, refine, reports
from reelhouse.plans.catalogue import Catalogue
from tests.compare import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_limits_before_the_shuffle(spark):
    p = plan(documents.latest_responses(Catalogue(spark, data_dir("sf0.01")).read("detail_responses")))
    lines = p.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    assert partial > exchange


def test_high_water_mark_reaches_the_scan(spark):
    cat = Catalogue(spark, data_dir("sf0.01"))
    p = plan(refine.newest_versions(cat.read("movie_details"), dt.datetime(2026, 12, 1)))
    assert "GreaterThanOrEqual(updated_date" in p


def test_day_filter_reaches_the_scan(spark):
    history = Catalogue(spark, data_dir("sf0.01")).read("popular_history")
    p = plan(popular.best_of_day(popular.to_silver(history), dt.date(2026, 12, 10)))
    assert "GreaterThanOrEqual(job_date" in p and "LessThan(job_date" in p


def test_run_day_and_endpoint_reach_the_scan(spark):
    p = plan(paged.paged_counted(spark, data_dir("sf0.01")))
    assert "EqualTo(endpoint,favorite_movies)" in p and "EqualTo(run_date" in p


READ_ONLY = [
    lookups.keyed_lookup_outcomes, lookups.flatten_movie_documents, lookups.lookup_retry_queue,
    lookups.lookup_status_daily, reports.fact_latest_measures, reports.fact_vote_growth,
    reports.collection_profit, reports.genre_movie_counts, reports.catalogue_language_summary,
    reports.dimension_drift, reports.profit_report, lists.rated_latest_rating, lists.list_membership_spells,
    lists.rating_change_log, lists.registry_rebuild_from_snapshots, lists.watchlist_now_playing,
    lists.upcoming_with_details, popular.popular_top_daily, popular.popular_presence_days,
    exports.export_daily_delta, refine.silver_incremental_replay, paged.paged_until_empty, paged.change_feed_ids,
]


@pytest.mark.parametrize("job", READ_ONLY, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, job):
    p = plan(job(spark, data_dir("sf0.01")))
    assert "Python" not in p and "ArrowEval" not in p
