"""The fetch step lands lookups and pages from a caller-supplied fetch function.

The fetch functions and their answers below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from reelhouse.operators import fetch, paging
from reelhouse import schemas
from pyspark.sql import functions as F


def fake_document(movie_id: int):
    """Made-up API answers: 1 ok, 2 missing, 3 rate-limited twice, 4 raises."""
    if movie_id == 1:
        return 200, json.dumps({"id": 1, "title": "Um"})
    if movie_id == 2:
        return 404, json.dumps({"status_code": 34})
    if movie_id == 3:
        return 429, json.dumps({"status_code": 25})
    raise TimeoutError("no answer")


def test_document_lookups_retry_rate_limits(spark):
    keys = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "id BIGINT")
    rows = fetch.fetch_documents(keys, fake_document, partitions=3).collect()
    got = sorted((r.movie_id, r.attempt, r.status) for r in rows)
    assert got == [(1, 1, 200), (2, 1, 404), (3, 1, 429), (3, 2, 429), (4, 1, None)]


def fake_page(account_id, endpoint, run_date, page):
    """Made-up paged list: three pages of two ids, page 2 empty for account 8."""
    if account_id == 8 and page == 2:
        return 200, json.dumps({"page": 2, "results": [], "total_pages": 3})
    ids = [page * 10 + 1, page * 10 + 2]
    return 200, json.dumps({"page": page, "results": [{"id": i} for i in ids], "total_pages": 3})


def landed(spark, df):
    return df.select(F.monotonically_increasing_id().alias("response_id"), "account_id", "endpoint",
                     F.lit(None).cast("string").alias("region"), "run_date", "requested_at", "page", "status", "body")


def test_counted_and_until_empty_paging(spark, scratch):
    day = dt.date(2026, 12, 1)
    runs = spark.createDataFrame([(7, "favorite_movies", day), (8, "favorite_movies", day)],
                                 "account_id BIGINT, endpoint STRING, run_date DATE")
    counted = fetch.fetch_pages(runs, fake_page, partitions=2, landing_dir=f"{scratch}/land")
    pages = sorted((r.account_id, r.page) for r in counted.collect())
    assert pages == [(7, 1), (7, 2), (7, 3), (8, 1), (8, 2), (8, 3)]
    items = paging.read_counted(landed(spark, counted), "favorite_movies", day).items
    assert items.where("account_id = 7").count() == 6 and items.where("account_id = 8").count() == 4
    until = fetch.fetch_pages(runs, fake_page, partitions=2, rule="until_empty")
    assert sorted((r.account_id, r.page) for r in until.collect()) == [(7, 1), (7, 2), (7, 3), (8, 1), (8, 2)]
    one_run = spark.createDataFrame([(7, "popular_movies", day)], "account_id BIGINT, endpoint STRING, run_date DATE")
    fixed = fetch.fetch_pages(one_run, fake_page, partitions=2, rule="fixed", max_pages=4)
    assert sorted(r.page for r in fixed.collect()) == [1, 2, 3, 4]
    assert set(landed(spark, counted).columns) == set(schemas.PAGE_RESPONSES.fieldNames())
