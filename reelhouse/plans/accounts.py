"""What the catalogue tells each account: news on its watchlist, its TV shows, and what to watch next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import lenient_double, utc_day, whole_number
from reelhouse.operators import documents, paging
from reelhouse.operators.history import joined_runs, membership_spells
from reelhouse.operators.paging import item_field
from reelhouse.operators.relational import latest_per_key, scalar, top_k_per_group
from reelhouse.plans.catalogue import Catalogue
from reelhouse.plans.lists import LISTS, latest_ratings, stored_snapshots
from reelhouse.sources import tables

ANNOUNCED = ("title", "status", "release_date")


def announced_changes(responses: DataFrame) -> DataFrame:
    """Each change of a movie's title, status or release date: id, changed_at, field, old_value, new_value.

    A missing or blank value tells nothing, so the last known one stays. A movie's first answer
    changes nothing. Equal neighbours are joined day by day first, which keeps a movie with very
    many answers from meeting in one task.
    """
    seen = documents.flatten(responses, carry=("requested_at", "request_id")).select("id", *ANNOUNCED, "requested_at", "request_id")
    once = latest_per_key(seen, ["id", "requested_at"], [F.col("request_id").desc_nulls_last()])
    text = {name: F.trim(F.col(name).cast("string")) for name in ANNOUNCED}
    values = F.array(*[F.struct(F.lit(name).alias("field"), F.when(t != "", t).alias("value")) for name, t in text.items()])
    rows = once.select("id", "requested_at", F.explode(values).alias("v")).select(
        "id", "v.*", "requested_at", utc_day("requested_at").alias("day"), F.lit(1).alias("answers")
    )
    runs = joined_runs(rows, ["id", "field"], "requested_at", ["value"], "answers", within=["day"])
    w = Window.partitionBy("id", "field").orderBy("requested_at")
    known = F.last("value", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    ordered = runs.withColumn("old_value", known).withColumn("number", F.row_number().over(w))
    changed = ordered.where("number > 1 AND value IS NOT NULL AND NOT value <=> old_value")
    return changed.select("id", F.col("requested_at").alias("changed_at"), "field", "old_value", F.col("value").alias("new_value"))


def watched_spans(snapshots: DataFrame) -> DataFrame:
    """From which day until which (exclusive) an account's newest watchlist snapshot holds a movie."""
    rows = snapshots.where("list_name = 'watchlist'")
    spells = membership_spells(rows, ["account_id"], "id", "job_date").select("account_id", "id", "spell_start", F.col("spell_end").alias("job_date"))
    following = F.lead("job_date").over(Window.partitionBy("account_id").orderBy("job_date"))
    days = rows.select("account_id", "job_date").distinct().withColumn("until", following)
    return spells.join(days, ["account_id", "job_date"]).select("account_id", "id", "spell_start", "until")


def watchlist_movie_changes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Tell each account when a movie on its watchlist got a new title, release status or release date."""
    cat = Catalogue(spark, root, warehouse)
    changes = announced_changes(cat.read("detail_responses")).withColumn("day", utc_day("changed_at"))
    watching = (F.col("day") >= F.col("spell_start")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    return changes.join(watched_spans(stored_snapshots(cat)), "id").where(watching).select(
        "account_id", "id", "changed_at", "field", "old_value", "new_value"
    )


def listed_shows(snapshots: DataFrame) -> DataFrame:
    """Each account's shows with name, own rating, and whether its newest favorites and watchlist hold them."""
    rows = snapshots.where(F.col("list_name").isin("favorites_tv", "rated_tv", "watchlist_tv"))

    def last_day(name: str):
        return F.max(F.when(F.col("list_name") == name, F.col("job_date")))

    newest = rows.groupBy("account_id").agg(last_day("favorites_tv").alias("favorites"), last_day("watchlist_tv").alias("watching"))
    shows = rows.groupBy("account_id", "id").agg(
        F.max(F.when(F.col("title").isNotNull(), F.struct("job_date", "title")))["title"].alias("name"),
        last_day("favorites_tv").alias("favorite"), last_day("watchlist_tv").alias("watchlist"),
        F.max(F.when(F.col("list_name") == "rated_tv", F.struct("job_date", "rating")))["rating"].alias("rating"),
    )
    return shows.join(newest, "account_id").select(
        "account_id", "id", "name", F.coalesce(F.col("favorite") == F.col("favorites"), F.lit(False)).alias("favorite"),
        F.coalesce(F.col("watchlist") == F.col("watching"), F.lit(False)).alias("watchlist"), "rating",
    )


def rated_episodes(responses: DataFrame) -> DataFrame:
    """Number of rated episodes and their mean newest rating per account and show."""
    items = paging.read_counted(responses, LISTS["episodes"].endpoint, None).items
    rows = items.select(
        "account_id", whole_number(item_field("show_id")).alias("id"), whole_number(item_field("id")).alias("episode"),
        F.struct("run_date", lenient_double(item_field("rating")).alias("rating")).alias("given"),
    ).where("id IS NOT NULL AND episode IS NOT NULL")
    newest = rows.groupBy("account_id", "id", "episode").agg(F.max("given")["rating"].alias("rating"))
    return newest.groupBy("account_id", "id").agg(F.count(F.lit(1)).alias("episodes"), F.avg("rating").alias("episode_avg"))


def tv_show_report(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish what each account recorded about each TV show: lists, own rating and rated episodes."""
    cat = Catalogue(spark, root, warehouse, "tv_show_report")
    shows = listed_shows(stored_snapshots(cat)).join(rated_episodes(cat.read("page_responses")), ["account_id", "id"], "full")
    report = shows.select(
        "account_id", "id", "name", F.coalesce("favorite", F.lit(False)).alias("favorite"),
        F.coalesce("watchlist", F.lit(False)).alias("watchlist"), "rating",
        F.coalesce("episodes", F.lit(0)).cast("long").alias("episodes"), "episode_avg",
    )
    return tables.replace_table(spark, report, cat.path("tv_shows"), report.schema)


def recommend(ratings: DataFrame, silver: DataFrame, k: int) -> DataFrame:
    """The ``k`` released movies that best fit an account's ratings (account_id, id, rating), for each account.

    A movie's fit depends on its genres only, so accounts are compared with combinations of
    genres. Of these, the best are opened until ``k`` movies are sure to remain after those that
    the account has rated; no account meets every movie.
    """
    split = F.split(F.col("generos"), ", ", -1)
    movies = silver.groupBy("id").agg(
        F.array_sort(F.array_remove(F.array_distinct(F.flatten(F.collect_set(split))), "")).alias("genres"),
        F.max(F.col("status_lancamento") == "Released").alias("released"),
        F.max("media_votos").alias("votes"), F.max("titulo").alias("titulo"),
    )
    rated = ratings.join(movies, "id")
    taste = rated.where("rating IS NOT NULL").select("account_id", "rating", F.explode("genres").alias("genre")).groupBy(
        "account_id", "genre").agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n"))
    open_movies = movies.where("released AND size(genres) > 0")
    sizes = open_movies.groupBy("genres").agg(F.count(F.lit(1)).alias("size"))
    fits = sizes.select("genres", "size", F.explode("genres").alias("genre")).join(taste, "genre").groupBy(
        "account_id", "genres", "size").agg(F.round(F.sum("total") / F.sum("n"), 6).alias("fit"))
    known = rated.where("released AND size(genres) > 0").groupBy("account_id", "genres").agg(F.count(F.lit(1)).alias("known"))
    left = fits.join(known, ["account_id", "genres"], "left").withColumn("known", F.coalesce("known", F.lit(0)))
    free, by_account = F.sum(F.col("size") - F.col("known")), Window.partitionBy("account_id")
    better = free.over(by_account.orderBy(F.col("fit").desc())) - free.over(Window.partitionBy("account_id", "fit"))
    chosen = left.withColumn("better", better).where(F.col("better") < k)
    order = [F.col("votes").desc_nulls_last(), F.col("id").asc()]
    most = scalar(known, F.coalesce(F.max("known"), F.lit(0)))
    leading = top_k_per_group(open_movies, ["genres"], order, k + most, "place").drop("released")
    offered = chosen.join(leading, "genres").where(F.col("place") <= k + F.col("known"))
    new = offered.join(ratings.select("account_id", "id"), ["account_id", "id"], "left_anti")
    ranked = top_k_per_group(new, ["account_id"], [F.col("fit").desc(), *order], k)
    return ranked.select("account_id", F.col("rank").cast("int"), "id", "titulo", "fit")


def account_recommendations(spark: SparkSession, root: str, k: int = 10, warehouse: str | None = None) -> DataFrame:
    """Recommend to each account the released movies it hasn't rated whose genres it rates highest."""
    cat = Catalogue(spark, root, warehouse)
    ratings = latest_ratings(stored_snapshots(cat)).where("list_name = 'rated'").select("account_id", "id", "rating")
    return recommend(ratings, cat.read("details_silver"), k)
