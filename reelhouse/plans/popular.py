"""Popularity: daily loads of the popular pages, the silver history and today's gold table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions import utc_day
from reelhouse.operators.relational import latest_per_key, top_k_per_group
from reelhouse.plans.catalogue import Catalogue, day_of, latest_request, latest_run_day, max_time, ts
from reelhouse.plans.paged import landing, popular_items, popular_pages, report_bad_runs
from reelhouse.sources import tables

BRONZE_LAYOUT = tables.by_day("job_date")
SILVER_LAYOUT = tables.by_day("job_date")
GOLD_LAYOUT = tables.Layout("job_date_part", lambda: F.col("job_date"))


def _day_range(column: str, day: dt.date):
    """Rows whose timestamp falls on a UTC day, as a range the Parquet scan can use."""
    start = dt.datetime.combine(day, dt.time())
    return (F.col(column) >= ts(start)) & (F.col(column) < ts(start + dt.timedelta(days=1)))


def loaded_rows(items: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Distinct (id, title, popularity) within each run, stamped with the run time."""
    return items.select("account_id", "id", "title", "popularity").distinct().select(
        "id", "title", "popularity", ts(as_of).alias("job_date")
    )


def _popular_run(cat: Catalogue, as_of: dt.datetime | None) -> tuple[dt.date, dt.datetime]:
    pages = cat.read("page_responses")
    if as_of is not None:
        return day_of(as_of), as_of
    day = latest_run_day(pages, "popular_movies")
    if day is None:
        raise ValueError("no popular pages landed")
    return day, latest_request(pages, "popular_movies", day)


def load_popular(cat: Catalogue, day: dt.date, as_of: dt.datetime, strict: bool = False) -> DataFrame:
    """Append today's distinct popular rows to the bronze history, replacing a same-time load.

    Only the run day's partition is rewritten. With ``strict`` a bad run fails the load.
    """
    spark = cat.spark
    read = popular_pages(cat.read("page_responses"), day, landing(cat))
    report_bad_runs(cat, read, "popular_movies", day)
    if strict:
        read.require_good()
    new_rows = loaded_rows(popular_items(read), as_of)
    path = cat.path("popular_history")
    history = cat.read("popular_history")
    if not cat.published("popular_history"):
        kept = history.where(~F.col("job_date").eqNullSafe(ts(as_of)))
        tables.replace_table(spark, kept.unionByName(new_rows), path, schemas.POPULAR_HISTORY, BRONZE_LAYOUT)
    else:
        same_day = history.where(_day_range("job_date", day) & ~F.col("job_date").eqNullSafe(ts(as_of)))
        tables.replace_partition(spark, same_day.unionByName(new_rows), path, schemas.POPULAR_HISTORY,
                                 BRONZE_LAYOUT, day.isoformat())
    cat.drop_intermediate()
    return tables.read_table(spark, path, schemas.POPULAR_HISTORY)


def popular_bronze_load(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                        warehouse: str | None = None, lenient: bool = True) -> DataFrame:
    """Append the distinct rows of the day's 54 popular pages, stamped with the run time.

    The run time defaults to the last popular request of the newest run day. Returns the
    rows appended by this run. A bad run adds no rows; unless ``lenient``, it fails the job
    before anything is appended.
    """
    cat = Catalogue(spark, root, warehouse, "popular_bronze_load")
    day, run_time = _popular_run(cat, as_of)
    bronze = load_popular(cat, day, run_time, strict=not lenient)
    return bronze.where(F.col("job_date") == ts(run_time))


def to_silver(history: DataFrame) -> DataFrame:
    """Bronze popular rows with a run time, renamed."""
    return history.where(F.col("job_date").isNotNull()).select(
        "id", F.col("title").alias("titulo"), F.col("popularity").alias("popularidade"), "job_date"
    )


def popular_silver_rebuild(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the silver popularity history (partitioned by day of ``job_date``)."""
    cat = Catalogue(spark, root, warehouse, "popular_silver_rebuild")
    silver = to_silver(cat.read("popular_history"))
    return tables.replace_table(spark, silver, cat.path("popular_silver"), schemas.POPULAR_SILVER, SILVER_LAYOUT)


def best_of_day(silver: DataFrame, day: dt.date) -> DataFrame:
    """One row per id loaded on the day: its most popular row (ties: greatest title)."""
    rows = silver.where(_day_range("job_date", day))
    best = latest_per_key(rows, ["id"], [F.col("popularidade").desc_nulls_last(), F.col("titulo").desc_nulls_last()])
    return best.select("id", "titulo", "popularidade", F.lit(day).alias("job_date"))


def run_day(cat: Catalogue, as_of: dt.datetime | None) -> dt.date:
    if as_of is not None:
        return day_of(as_of)
    newest = max_time(cat.read("popular_history"), "job_date")
    return (newest or dt.datetime(1970, 1, 1)).date()


def publish_gold(cat: Catalogue, silver: DataFrame, day: dt.date) -> DataFrame:
    gold = best_of_day(silver, day)
    return tables.replace_table(cat.spark, gold, cat.path("popular_gold"), schemas.POPULAR_GOLD, GOLD_LAYOUT)


def popular_gold_today(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                       warehouse: str | None = None) -> DataFrame:
    """Today's popular movies, one most-popular row per id (today = newest load by default)."""
    cat = Catalogue(spark, root, warehouse, "popular_gold_today")
    return publish_gold(cat, to_silver(cat.read("popular_history")), run_day(cat, as_of))


def popularity_daily_run(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                         warehouse: str | None = None, lenient: bool = True) -> DataFrame:
    """Load today's popular pages, rebuild silver and publish today's gold, in that order.

    Unless ``lenient``, a bad run stops the job before any of the three tables changes.
    """
    cat = Catalogue(spark, root, warehouse, "popularity_daily_run")
    day, run_time = _popular_run(cat, as_of)
    bronze = load_popular(cat, day, run_time, strict=not lenient)
    silver = tables.replace_table(spark, to_silver(bronze), cat.path("popular_silver"), schemas.POPULAR_SILVER,
                                  SILVER_LAYOUT)
    return publish_gold(cat, silver, day)


def arrival_order(items: DataFrame) -> DataFrame:
    """Distinct popular rows of each run numbered by their first (page, position)."""
    firsts = items.groupBy("account_id", "run_date", "id", "title", "popularity").agg(
        F.min(F.struct("page", "position")).alias("first")
    )
    w = Window.partitionBy("account_id", "run_date").orderBy("first")
    return firsts.select(
        "account_id", "id", "title", "popularity", F.row_number().over(w).cast("int").alias("ordinal")
    )


def popular_arrival_order(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Arrival order of the distinct popular rows of each run on a day (newest by default)."""
    pages = Catalogue(spark, root).read("page_responses")
    day = day or latest_run_day(pages, "popular_movies")
    read = popular_pages(pages, day)
    items = popular_items(read).withColumn("run_date", F.lit(day))
    return arrival_order(items)


def presence_days(history: DataFrame) -> DataFrame:
    """First and last load day, number of load days and best popularity of every id."""
    rows = history.where(F.col("job_date").isNotNull()).withColumn("day", utc_day("job_date"))
    return rows.groupBy("id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").cast("long").alias("days"),
        F.max("popularity").alias("best_popularity"),
    )


def popular_presence_days(spark: SparkSession, root: str) -> DataFrame:
    """For every id in the popularity history: first and last day loaded, and on how many days."""
    return presence_days(Catalogue(spark, root).read("popular_history"))


def top_daily(history: DataFrame, k: int) -> DataFrame:
    """Top ``k`` ids per UTC day by their best popularity that day, ties by id."""
    scored = (
        history.where(F.col("job_date").isNotNull() & F.col("popularity").isNotNull())
        .groupBy(utc_day("job_date").alias("day"), "id")
        .agg(F.max("popularity").alias("popularity"))
    )
    ranked = top_k_per_group(scored, ["day"], [F.col("popularity").desc(), F.col("id").asc()], k)
    return ranked.select("day", F.col("rank").cast("int"), "id", "popularity")


def popular_top_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` most popular movies of each day in the popularity history."""
    return top_daily(Catalogue(spark, root).read("popular_history"), k)


# Relative standard deviation of the distinct-count sketch: small enough that the error
# stays far below a 3% bound.
DISTINCT_RSD = 0.005
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def popular_distinct_ids_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct ids loaded per UTC day (HyperLogLog++ sketch)."""
    history = Catalogue(spark, root).read("popular_history")
    return (
        history.where(F.col("job_date").isNotNull())
        .groupBy(utc_day("job_date").alias("day"))
        .agg(F.approx_count_distinct("id", DISTINCT_RSD).cast("long").alias("ids"))
    )


def popularity_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of popularity per UTC day."""
    history = Catalogue(spark, root).read("popular_history")
    q = F.percentile_approx("popularity", [0.5, 0.9], QUANTILE_ACCURACY)
    per_day = (
        history.where(F.col("job_date").isNotNull() & F.col("popularity").isNotNull())
        .groupBy(utc_day("job_date").alias("day"))
        .agg(q.alias("q"))
    )
    return per_day.select("day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def missing_details(history: DataFrame, bronze: DataFrame, day: dt.date) -> DataFrame:
    """Ids loaded as popular on a day that have no bronze details row yet."""
    rows = history.where(_day_range("job_date", day) & F.col("id").isNotNull())
    best = rows.groupBy("id").agg(F.max("popularity").alias("best_popularity"))
    return best.join(bronze.select("id"), "id", "left_anti")


def popular_missing_details(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Popular movies of the day (newest load day by default) still lacking details."""
    cat = Catalogue(spark, root)
    return missing_details(cat.read("popular_history"), cat.read("movie_details"), run_day(cat, as_of))


def newest_day_popularity(history: DataFrame) -> DataFrame:
    """Each id's best popularity on the newest load day (id, popularity)."""
    newest = max_time(history, "job_date")
    if newest is None:
        return history.select("id", "popularity").limit(0)
    rows = history.where(_day_range("job_date", newest.date()) & F.col("id").isNotNull())
    return rows.groupBy("id").agg(F.max("popularity").alias("popularity"))
