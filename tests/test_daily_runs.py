"""Several daily runs through one warehouse, with a same-day rerun."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.plans import lists, popular
from reelhouse.plans.catalogue import Catalogue, latest_request
from reelhouse.sources import csv, tables
from tests.compare import data_dir, diff


def run_days(spark, folder, endpoint, count):
    pages = Catalogue(spark, folder).read("page_responses")
    days = sorted(r.run_date for r in pages.where(F.col("endpoint") == endpoint).select("run_date").distinct().collect())
    return [(d, latest_request(pages, endpoint, d)) for d in days[-count:]]


def test_three_days_of_list_snapshots(spark, scratch):
    folder = data_dir("sf0.1")
    runs = run_days(spark, folder, "watchlist_movies", 3)
    expected = []
    for day, as_of in runs:
        expected += lists.watchlist_bronze_snapshot(spark, folder, as_of=as_of, warehouse=scratch).collect()
    day, as_of = runs[1]
    lists.watchlist_bronze_snapshot(spark, folder, as_of=as_of, warehouse=scratch)
    root = Catalogue(spark, folder, scratch).snapshots_root()
    back = csv.read_snapshots(spark, root, schemas.MOVIE_LIST_SNAPSHOT).drop("list_name").collect()
    blank = [tuple(None if v == "" else v for v in r) for r in expected]
    assert not diff(back, blank)
    assert {r.job_date for r in back} == {d for d, _ in runs}


def test_three_days_of_popular_loads(spark, scratch):
    folder = data_dir("sf0.1")
    runs = run_days(spark, folder, "popular_movies", 3)
    appended = 0
    for day, as_of in runs:
        appended += popular.popular_bronze_load(spark, folder, as_of=as_of, warehouse=scratch).count()
    day, as_of = runs[0]
    popular.popular_bronze_load(spark, folder, as_of=as_of, warehouse=scratch)
    cat = Catalogue(spark, folder, scratch)
    bronze = tables.read_table(spark, cat.path("popular_history"), schemas.POPULAR_HISTORY)
    landed = Catalogue(spark, folder).read("popular_history")
    stamps = [F.lit(a) for _, a in runs]
    kept = landed.where(~F.col("job_date").isin(*stamps) | F.col("job_date").isNull()).count()
    assert bronze.count() == kept + appended
