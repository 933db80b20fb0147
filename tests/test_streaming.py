"""Streaming jobs give the same end state whatever the arrival order, batching or restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelhouse.plans.reference_sql import all_queries
from reelhouse.streaming import jobs
from reelhouse.streaming import lists as streamed_lists
from tests.compare import data_dir, diff, duckdb_rows

CASES = [
    ("popular_stream_today", "popular_history", "requested_none"),
    ("details_stream_upsert", "detail_responses", "requested_at"),
    ("registry_stream_from_snapshots", "list_snapshots", "job_date"),
    ("change_feed_stream_ids", "page_responses", "requested_at"),
]


def split_table(source: str, name: str, folder: str, parts: int, newest_first_col: str) -> list[str]:
    """Write a table as several files, newest rows first, so late rows arrive last."""
    table = pq.read_table(f"{source}/{name}.parquet")
    if newest_first_col in table.column_names:
        table = table.sort_by([(newest_first_col, "descending")])
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"{name}-part{i}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("name,table,order_col", CASES)
def test_batches_and_order_do_not_matter(spark, scratch, name, table, order_col):
    source = data_dir("sf0.01")
    split_table(source, table, scratch, 4, order_col)
    job = getattr(jobs, name)
    got = job(spark, scratch, state_dir=f"{scratch}/state", max_files_per_trigger=1).collect()
    want = duckdb_rows(source, all_queries()[name])
    assert not diff(got, want), diff(got, want)


@pytest.mark.parametrize("name,table,order_col", CASES)
def test_restart_resumes_from_saved_progress(spark, scratch, name, table, order_col):
    source = data_dir("sf0.01")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    paths = split_table(source, table, staged, 3, order_col)
    job = getattr(jobs, name)
    state = f"{scratch}/state"
    os.link(paths[0], os.path.join(landing, os.path.basename(paths[0])))
    job(spark, landing, state_dir=state).collect()
    for path in paths[1:]:
        os.link(path, os.path.join(landing, os.path.basename(path)))
    got = job(spark, landing, state_dir=state).collect()
    want = duckdb_rows(source, all_queries()[name])
    assert not diff(got, want), diff(got, want)


def test_compacted_changelog_keeps_the_current_rows(spark, scratch):
    from reelhouse.streaming.sink import compact, current

    source = data_dir("sf0.01")
    split_table(source, "popular_history", scratch, 3, "job_date")
    state = f"{scratch}/state"
    before = jobs.popular_stream_today(spark, scratch, state_dir=state, max_files_per_trigger=1).collect()
    table = f"{state}/table"
    compact(spark, table, jobs.POPULAR_TODAY, ["day", "id"])
    assert len([d for d in os.listdir(table) if d.startswith("batch_id=")]) == 1
    after = current(spark, table, jobs.POPULAR_TODAY, ["day", "id"]).collect()
    assert not diff(after, before)
    want = duckdb_rows(source, all_queries()["popular_stream_today"])
    assert not diff(after, want)


def test_list_pages_in_any_order_give_the_same_silver_rows(spark, scratch):
    """Pages land in shuffled files, one a batch, with a restart between; a page is then spoiled."""
    pages = spark.read.parquet(f"{data_dir('sf0.1')}/page_responses.parquet").where("endpoint IN ('rated_movies', 'watchlist_movies')")
    days = [r.run_date for r in pages.select("run_date").distinct().orderBy(F.desc("run_date")).limit(4).collect()]
    pages = pages.where(F.col("run_date").isin(days)).withColumn("part", F.pmod(F.xxhash64("response_id"), F.lit(3)))
    out = None
    for part in range(3):
        pages.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{scratch}/in/page_responses{part}.parquet")
        out = streamed_lists.lists_stream_silver(spark, f"{scratch}/in", f"{scratch}/state")
    pages.drop("part").write.parquet(f"{scratch}/whole/page_responses.parquet")
    whole = streamed_lists.lists_stream_silver(spark, f"{scratch}/whole").collect()
    assert not diff(out.collect(), whole) and whole
    last = pages.drop("part").where(F.col("run_date") == F.lit(days[0])).withColumn("body", F.lit("{}")).withColumn("status", F.lit(200))
    last = last.selectExpr("response_id + 1000000000 response_id", *[c for c in last.columns if c not in ("response_id", "requested_at")], "requested_at + interval 1 day requested_at")
    last.select(*pages.drop("part").columns).write.parquet(f"{scratch}/in/page_responses3.parquet")
    spoiled = streamed_lists.lists_stream_silver(spark, f"{scratch}/in", f"{scratch}/state")
    assert spoiled.agg(F.max("last_date")).first()[0] == days[1]
