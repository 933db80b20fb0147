"""Jobs run one after another in one warehouse, from nothing, and with bad input."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions.expressions import lenient_double
from reelhouse.operators import fetch
from reelhouse.plans import details, lists, popular, refine
from reelhouse.plans.catalogue import Catalogue
from reelhouse.sources import csv
from reelhouse.streaming import sink
from tests.compare import data_dir


def _inputs(spark, scratch, *names):
    """A folder with only the landed inputs of that name."""
    for name in names:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{scratch}/in/{name}.parquet")
    return f"{scratch}/in"


def test_silver_lists_include_the_stored_days(spark, scratch):
    folder = data_dir("sf0.001")
    day = spark.read.parquet(f"{folder}/page_responses.parquet").agg(F.max("run_date")).first()[0]
    lists.lists_daily_run(spark, folder, warehouse=scratch)
    history = lists.stored_snapshots(Catalogue(spark, folder, scratch))
    assert history.where((F.col("job_date") == day) & (F.col("list_name") == "rated_tv") & F.col("title").isNotNull()).count()
    for job in (lists.favorites_silver, lists.now_playing_silver, lists.rated_silver, lists.watchlist_silver, lists.watchlist_gold):
        assert job(spark, folder, warehouse=scratch).count()


def test_first_run_needs_only_the_inputs(spark, scratch):
    root = _inputs(spark, scratch, "id_exports", "detail_responses", "page_responses")
    house = f"{scratch}/house"
    assert details.ids_history_load(spark, root, warehouse=house).count()
    assert details.details_new_load(spark, root, warehouse=house).count()
    assert refine.details_silver_refresh(spark, root, warehouse=house).count()
    assert refine.movie_dim_upsert(spark, root, warehouse=house).count()
    assert refine.movie_fact_snapshot(spark, root, warehouse=house).count()
    assert popular.popular_bronze_load(spark, root, warehouse=house).count()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        Catalogue(spark, f"{scratch}/absent").read("id_exports").count()


def test_facts_of_a_zoned_run_time_are_replaced(spark, scratch):
    zone = dt.timezone(dt.timedelta(hours=-3))
    late = dt.datetime(2026, 12, 30, 23, 30, tzinfo=zone)  # the next day in UTC
    counts = [refine.movie_fact_snapshot(spark, data_dir("sf0.001"), as_of=late, warehouse=scratch).count() for _ in range(3)]
    assert len(set(counts)) == 1


def test_an_empty_rerun_replaces_the_day(spark, scratch):
    day = dt.date(2026, 12, 30)
    rows = spark.createDataFrame([(1, 2, "a", "b", day, "watchlist")], schemas.ddl("account_id BIGINT, id BIGINT, original_title STRING, title STRING, job_date DATE, list_name STRING"))
    for part in (rows, rows.where("false")):
        csv.write_snapshots(spark, part, f"{scratch}/lists", replaces=("watchlist", day))
    assert csv.read_snapshots(spark, f"{scratch}/lists", schemas.MOVIE_LIST_SNAPSHOT).count() == 0


def test_a_long_list_is_fetched_to_its_end(spark):
    def page(account, endpoint, day, number):
        return 200, json.dumps({"page": number, "results": [{"id": number}], "total_pages": 60})

    runs = spark.createDataFrame([(1, "upcoming_movies", dt.date(2026, 12, 30))], "account_id BIGINT, endpoint STRING, run_date DATE")
    assert fetch.fetch_pages(runs, page, rule="until_empty", partitions=1).count() == 60


def test_a_table_in_a_folder_streams_like_a_file(spark, scratch):
    rows = spark.range(100).repartition(4)
    rows.write.parquet(f"{scratch}/numbers.parquet")
    sink.run_to_completion(sink.file_stream(spark, scratch, "numbers", rows.schema), sink.changelog_writer(f"{scratch}/out"), f"{scratch}/state", "append")
    assert sink.current(spark, f"{scratch}/out", rows.schema, ["id"]).count() == 100


def test_a_batch_replayed_after_compaction_loses_nothing(spark, scratch):
    write, path = sink.changelog_writer(f"{scratch}/log"), f"{scratch}/log"
    write(spark.range(0, 5), 0)
    write(spark.range(5, 6), 1)
    schema = spark.range(1).schema
    sink.compact(spark, path, schema, ["id"])
    write(spark.range(5, 6), 1)
    assert sink.current(spark, path, schema, ["id"]).count() == 6


def test_only_decimal_text_is_a_number(spark):
    texts = ["7.5", "7.5d", "NaN", "Infinity", "1e3", "-.5", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_double("t")).collect()
    assert [r[0] for r in rows] == [7.5, None, None, None, 1000.0, -0.5, None, None]


def test_only_wanted_documents_are_ranked(spark):
    cat = Catalogue(spark, data_dir("sf0.001"))
    looked = details.candidate_lookups(cat.read("id_history"), cat.read("movie_details"), cat.read("detail_responses"))
    plan = looked._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("row_number") :]
