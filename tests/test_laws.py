"""Laws of the jobs, checked against brute-force versions over the test tables."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators.merge import tag_registry
from reelhouse.plans import details, exports, lists, lookups, popular, refine
from reelhouse.plans.catalogue import Catalogue
from reelhouse.sources import tables
from tests.compare import data_dir, diff

SF = "sf0.01"


def test_replay_equals_day_by_day_refresh(spark):
    bronze = Catalogue(spark, data_dir(SF)).read("movie_details")
    days = sorted(r.d for r in bronze.where("updated_date IS NOT NULL").select(F.to_date("updated_date").alias("d")).distinct().collect())
    silver = spark.createDataFrame([], schemas.DETAILS_SILVER)
    for day in days:
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        upto = bronze.where(F.col("updated_date") < F.lit(end))
        mark = silver.agg(F.max("updated_date")).first()[0]
        silver = tables.checkpointed(refine.refresh_silver(silver, upto, mark))
    cols = ["id", "titulo", "imdb_url", "url_poster", "votos", "job_date", "updated_date"]
    replayed = refine.silver_incremental_replay(spark, data_dir(SF))
    assert not diff(replayed.collect(), silver.select(*cols).collect())


def test_registry_rebuild_equals_sequential_merges(spark):
    snaps = Catalogue(spark, data_dir(SF)).read("list_snapshots").where(F.col("list_name").isin(*lists.TAGGED))
    pairs = sorted({(r.list_name, r.job_date) for r in snaps.select("list_name", "job_date").distinct().collect()},
                   key=lambda p: (p[1], p[0]), reverse=True)
    registry = spark.createDataFrame([], schemas.SOURCE_REGISTRY)
    for name, day in pairs:
        seen = snaps.where((F.col("list_name") == name) & (F.col("job_date") == day)).select(
            F.lit(lists.kind_of(name)).alias("kind"), "id", F.lit(name).alias("tag"))
        registry = tables.checkpointed(tag_registry(registry, seen, F.lit(day)))
    rebuilt = lists.registry_rebuild_from_snapshots(spark, data_dir(SF))
    assert not diff(rebuilt.collect(), registry.collect())


def test_daily_run_equals_single_tag_updates(spark, scratch):
    folder = data_dir(SF)
    lists.lists_daily_run(spark, folder, warehouse=f"{scratch}/a")
    wh = f"{scratch}/b"
    for name in ("watchlist_tv", "favorites", "rated_tv", "upcoming", "now_playing", "favorites_tv", "rated"):
        lists.list_snapshot(spark, folder, name, as_of=None, warehouse=wh)
    together, one_by_one = Catalogue(spark, folder, f"{scratch}/a"), Catalogue(spark, folder, wh)
    for kind in ("movie", "tv"):
        a = lists._registry(together, kind).collect()
        b = lists._registry(one_by_one, kind).collect()
        assert a and not diff(a, b), diff(a, b)


def test_dimension_upsert_is_idempotent(spark, scratch):
    folder = data_dir(SF)
    first = refine.movie_dim_upsert(spark, folder, warehouse=scratch).collect()
    second = refine.movie_dim_upsert(spark, folder, warehouse=scratch).collect()
    assert not diff(first, second)


def test_ids_history_second_run_adds_nothing(spark, scratch):
    folder = data_dir(SF)
    first = details.ids_history_load(spark, folder, warehouse=scratch).count()
    again = details.ids_history_load(spark, folder, as_of=dt.datetime(2030, 1, 1), warehouse=scratch).count()
    assert first == again


def test_restart_after_partial_append(spark, scratch):
    folder = data_dir(SF)
    whole = details.details_load_restart(spark, folder, warehouse=f"{scratch}/whole").collect()
    cat = Catalogue(spark, folder, f"{scratch}/stopped")
    as_of = dt.datetime(2026, 12, 31)
    looked = details.candidate_lookups(cat.read("id_history"), cat.read("movie_details"), cat.read("detail_responses"))
    ok_rows = details.new_detail_rows(looked, as_of)
    half = ok_rows.where(F.pmod(F.col("id"), F.lit(2)) == 0)
    details._seed_bronze(cat)
    tables.append_table(half, cat.path("movie_details"), details.DETAILS_LAYOUT)
    resumed = details.details_load_restart(spark, folder, warehouse=f"{scratch}/stopped").collect()
    assert sorted(r.id for r in resumed) == sorted(r.id for r in whole)
    base = Catalogue(spark, folder).read("movie_details").select("id").distinct().count()
    new_ids = [r.id for r in resumed]
    assert len(new_ids) - len(set(new_ids)) == Catalogue(spark, folder).read("movie_details").count() - base


def test_new_load_rerun_appends_nothing_new(spark, scratch):
    folder = data_dir(SF)
    rows = details.details_new_load(spark, folder, warehouse=scratch).collect()
    again = details.details_new_load(spark, folder, warehouse=scratch).collect()
    assert rows and not {r.id for r in again} & {r.id for r in rows}


def exact_distinct(df, day_col, id_col):
    return {r[0]: r[1] for r in df.groupBy(day_col).agg(F.count_distinct(id_col)).collect()}


def test_distinct_id_estimates_within_bounds(spark):
    for scale in ("sf0.01", "sf0.1"):
        folder = data_dir(scale)
        cat = Catalogue(spark, folder)
        est = {r.day: r.ids for r in exports.export_distinct_ids_approx(spark, folder).collect()}
        exact = exact_distinct(cat.read("id_exports"), "export_date", "id")
        assert est.keys() == exact.keys()
        assert all(abs(est[d] - exact[d]) <= 0.03 * exact[d] for d in exact)
        hist = cat.read("popular_history").where("job_date IS NOT NULL").withColumn("day", F.to_date("job_date"))
        est = {r.day: r.ids for r in popular.popular_distinct_ids_approx(spark, folder).collect()}
        exact = exact_distinct(hist, "day", "id")
        assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_rank_bound(spark):
    folder = data_dir("sf0.1")
    hist = Catalogue(spark, folder).read("popular_history").where("job_date IS NOT NULL AND popularity IS NOT NULL")
    values = {}
    for r in hist.select(F.to_date("job_date").alias("d"), "popularity").collect():
        values.setdefault(r.d, []).append(r.popularity)
    for r in popular.popularity_quantiles_approx(spark, folder).collect():
        vals = sorted(values[r.day])
        n = len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_hot_ids_report_every_heavy_id(spark):
    folder = data_dir("sf0.1")
    responses = Catalogue(spark, folder).read("detail_responses")
    n = responses.count()
    counts = {r.movie_id: r["count"] for r in responses.groupBy("movie_id").count().collect()}
    got = {r.movie_id: r.share for r in lookups.detail_hot_ids_approx(spark, folder).collect()}
    heavy = {m for m, c in counts.items() if c >= 0.01 * n}
    assert heavy <= set(got)
    assert all(counts[m] >= 0.005 * n and abs(s - counts[m] / n) <= 0.1 * counts[m] / n for m, s in got.items())


def test_popular_load_rerun_replaces_its_own_rows(spark, scratch):
    folder = data_dir(SF)
    first = popular.popular_bronze_load(spark, folder, warehouse=scratch).count()
    again = popular.popular_bronze_load(spark, folder, warehouse=scratch).count()
    assert first == again and first > 0
    cat = Catalogue(spark, folder, scratch)
    before = tables.read_table(spark, cat.path("popular_history"), schemas.POPULAR_HISTORY).count()
    from reelhouse.plans.catalogue import latest_request, latest_run_day

    pages = cat.read("page_responses")
    day = latest_run_day(pages, "popular_movies")
    later = latest_request(pages, "popular_movies", day) + dt.timedelta(minutes=5)
    popular.popular_bronze_load(spark, folder, as_of=later, warehouse=scratch)
    after = tables.read_table(spark, cat.path("popular_history"), schemas.POPULAR_HISTORY).count()
    assert after == before + first
