"""Gold reports over the movie dimension, silver details and the fact table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import profit
from reelhouse.operators.relational import latest_per_key, top_k, top_k_per_group
from reelhouse.plans.catalogue import Catalogue, max_time, ts
from reelhouse.plans.lists import latest_ratings, stored_snapshots, watchlist_history
from reelhouse.plans.popular import best_of_day, run_day
from reelhouse.plans.popular import to_silver as popular_silver


def latest_measures(facts: DataFrame) -> DataFrame:
    """Each movie's measures from its newest snapshot (ties: greatest votos, NULL lowest)."""
    return latest_per_key(
        facts, ["id"],
        [F.col("job_date").desc_nulls_last(), F.col("votos").desc_nulls_last(),
         F.col("media_votos").desc_nulls_last(), F.col("popularidade").desc_nulls_last()],
    ).select("id", "votos", "media_votos", "popularidade", "job_date")


def fact_latest_measures(spark: SparkSession, root: str) -> DataFrame:
    """Current votes, vote average and popularity of each movie."""
    return latest_measures(Catalogue(spark, root).read("movie_facts"))


def vote_growth(facts: DataFrame) -> DataFrame:
    """Votes at each movie's first and last snapshot (rows without votes ignored).

    Several rows at one snapshot time count with their greatest votes. One aggregation per
    id: the first and last snapshots are the min and max of (time, votes) pairs.
    """
    voted = facts.where(F.col("votos").isNotNull())
    per_id = voted.groupBy("id").agg(
        F.min(F.struct(F.col("job_date"), (-F.col("votos")).alias("neg"))).alias("first"),
        F.max(F.struct("job_date", "votos")).alias("last"),
        F.count_distinct("job_date").alias("snapshots"),
    )
    first = (-F.col("first.neg")).cast("long")
    last = F.col("last.votos").cast("long")
    return per_id.select(
        "id",
        first.alias("first_votos"),
        last.alias("last_votos"),
        (last - first).alias("growth"),
        F.col("snapshots").cast("long").alias("snapshots"),
    )


def fact_vote_growth(spark: SparkSession, root: str) -> DataFrame:
    """Vote growth of each movie between its first and last fact snapshot."""
    return vote_growth(Catalogue(spark, root).read("movie_facts"))


def profit_by_collection(dim: DataFrame) -> DataFrame:
    """Members, budget, revenue and profit totals and the most profitable member per collection."""
    rows = dim.where(F.col("id_colecao").isNotNull()).withColumn("lucro", profit("receita", "orcamento"))
    best = F.max(F.when(F.col("lucro").isNotNull(), F.struct(F.col("lucro"), (-F.col("id")).alias("neg_id"))))
    per = rows.groupBy("id_colecao").agg(
        F.max("nome_colecao").alias("nome_colecao"),
        F.count(F.lit(1)).alias("movies"),
        F.coalesce(F.sum("orcamento"), F.lit(0)).alias("budget_total"),
        F.coalesce(F.sum("receita"), F.lit(0)).alias("revenue_total"),
        F.sum("lucro").alias("lucro_total"),
        best.alias("best"),
    )
    return per.select(
        "id_colecao",
        "nome_colecao",
        F.col("movies").cast("long"),
        F.col("budget_total").cast("long"),
        F.col("revenue_total").cast("long"),
        F.col("lucro_total").cast("long"),
        (-F.col("best.neg_id")).cast("long").alias("best_id"),
    )


def collection_profit(spark: SparkSession, root: str) -> DataFrame:
    """Profit of each collection in the movie dimension."""
    return profit_by_collection(Catalogue(spark, root).read("movie_dim"))


def movies_per_genre(silver: DataFrame) -> DataFrame:
    """Distinct movie ids per genre name, splitting the ``', '``-joined genre text."""
    genres = silver.select("id", F.explode(F.split(F.col("generos"), ", ", -1)).alias("genre")).where(
        F.col("genre") != ""
    )
    return genres.groupBy("genre").agg(F.count_distinct("id").cast("long").alias("movies"))


def genre_movie_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of movies per genre in silver details."""
    return movies_per_genre(Catalogue(spark, root).read("details_silver"))


def language_summary(silver: DataFrame) -> DataFrame:
    """Movies, released movies and mean known runtime per original language."""
    current = latest_per_key(
        silver, ["id"],
        [F.col("updated_date").desc_nulls_last(), F.col("status_lancamento").desc_nulls_last(),
         F.col("duracao").desc_nulls_last()],
    )
    return current.groupBy(F.col("idioma_original").alias("language")).agg(
        F.count(F.lit(1)).cast("long").alias("movies"),
        F.count(F.when(F.col("status_lancamento") == "Released", 1)).cast("long").alias("released"),
        F.avg(F.when(F.col("duracao") > 0, F.col("duracao"))).alias("avg_runtime"),
    )


def catalogue_language_summary(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue composition by original language."""
    return language_summary(Catalogue(spark, root).read("details_silver"))


DRIFT_COLUMNS = ("titulo", "data_lancamento", "orcamento", "receita")


def drift(dim: DataFrame, silver: DataFrame) -> DataFrame:
    """Dimension and silver rows of the same id that differ in a tracked column.

    The join is an equi-join on id; only the tracked columns travel through it.
    """
    d = dim.select("id", *DRIFT_COLUMNS, F.col("updated_date").alias("dim_updated")).alias("d")
    s = silver.select("id", *DRIFT_COLUMNS, F.col("updated_date").alias("silver_updated")).alias("s")
    pairs = d.join(s, F.col("d.id") == F.col("s.id"))
    differs = [F.when(~F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}")), F.lit(c)) for c in DRIFT_COLUMNS]
    changed = F.concat_ws(",", *differs)
    return pairs.select(F.col("d.id").alias("id"), changed.alias("changed"), "dim_updated", "silver_updated").where(
        F.col("changed") != ""
    )


def dimension_drift(spark: SparkSession, root: str) -> DataFrame:
    """Movies whose dimension row differs from silver in title, release date, budget or revenue."""
    cat = Catalogue(spark, root)
    return drift(cat.read("movie_dim"), cat.read("details_silver"))


def profit_ranking(dim: DataFrame, from_date: dt.date | None = None, to_date: dt.date | None = None,
                   collections: Iterable[int] | None = None, movies: Iterable[int] | None = None,
                   k: int = 10) -> DataFrame:
    """The dashboard's table: filtered movies with profit, ranked by profit then id."""
    cond = F.col("data_lancamento").isNotNull()
    if from_date is not None:
        cond = cond & (F.col("data_lancamento") >= F.lit(from_date))
    if to_date is not None:
        cond = cond & (F.col("data_lancamento") <= F.lit(to_date))
    if collections is not None:
        cond = cond & F.col("id_colecao").isin(list(collections))
    if movies is not None:
        cond = cond & F.col("id").isin(list(movies))
    rows = dim.where(cond).select(
        "id", "titulo", "nome_colecao", "data_lancamento", "orcamento", "receita",
        profit("receita", "orcamento").alias("lucro"),
    ).where(F.col("lucro").isNotNull())
    ranked = top_k(rows, [F.col("lucro").desc(), F.col("id").asc()], k)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def profit_report(spark: SparkSession, root: str, from_date: dt.date | None = None,
                  to_date: dt.date | None = None, collections: Iterable[int] | None = None,
                  movies: Iterable[int] | None = None, k: int = 10) -> DataFrame:
    """Most profitable movies of the dimension within the dashboard's filters."""
    return profit_ranking(Catalogue(spark, root).read("movie_dim"), from_date, to_date, collections, movies, k)


def profit_by_genre(dim: DataFrame) -> DataFrame:
    """Movies, total profit and the most profitable movie per genre of the dimension."""
    rows = dim.select(
        "id", profit("receita", "orcamento").alias("lucro"),
        F.explode(F.split(F.col("generos"), ", ", -1)).alias("genre"),
    ).where(F.col("genre") != "").groupBy("genre", "id").agg(F.max("lucro").alias("lucro"))
    best = F.max(F.when(F.col("lucro").isNotNull(), F.struct(F.col("lucro"), (-F.col("id")).alias("neg_id"))))
    per = rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"), F.sum("lucro").alias("lucro_total"), best.alias("best")
    )
    return per.select(
        "genre", F.col("movies").cast("long"), F.col("lucro_total").cast("long"),
        (-F.col("best.neg_id")).cast("long").alias("best_id"),
    )


def genre_profit(spark: SparkSession, root: str) -> DataFrame:
    """Profit of each genre in the movie dimension; a repeated movie counts once, with its greatest profit."""
    return profit_by_genre(Catalogue(spark, root).read("movie_dim"))


def snapshot_rollup(facts: DataFrame) -> DataFrame:
    """Per fact snapshot: movies, total votes, mean vote average and popularity, votes added.

    The per-snapshot aggregation is partial (map-side); the change since the previous
    snapshot is a window over one row per snapshot.
    """
    per = facts.where(F.col("job_date").isNotNull()).groupBy("job_date").agg(
        F.count_distinct("id").cast("long").alias("movies"),
        F.sum("votos").cast("long").alias("votes_total"),
        F.avg("media_votos").alias("media_votos_avg"),
        F.avg("popularidade").alias("popularidade_avg"),
    )
    prev = F.lag("votes_total").over(Window.orderBy("job_date"))
    return per.withColumn("votes_added", (F.col("votes_total") - prev).cast("long"))


def fact_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Totals of each fact snapshot and the votes added since the previous one."""
    return snapshot_rollup(Catalogue(spark, root).read("movie_facts"))


def vote_movers(facts: DataFrame, k: int) -> DataFrame:
    """Per fact snapshot, the ``k`` movies whose votes grew most since their previous snapshot.

    A movie's votes at a snapshot are its greatest non-null votes there. Ranking keeps
    only ``k`` rows per snapshot in each task before the shuffle, so a snapshot holding
    every movie never gathers in one task whole.
    """
    per = facts.where(F.col("votos").isNotNull() & F.col("job_date").isNotNull()).groupBy("id", "job_date").agg(
        F.max("votos").alias("votos")
    )
    prev = F.lag("votos").over(Window.partitionBy("id").orderBy("job_date"))
    grown = per.withColumn("prev_votos", prev).where(F.col("prev_votos").isNotNull()).withColumn(
        "growth", F.col("votos") - F.col("prev_votos")
    )
    ranked = top_k_per_group(grown, ["job_date"], [F.col("growth").desc(), F.col("id").asc()], k)
    return ranked.select("job_date", F.col("rank").cast("int"), "id", "votos", "prev_votos", "growth")


def fact_movers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Movies with the largest vote growth at each fact snapshot."""
    return vote_movers(Catalogue(spark, root).read("movie_facts"), k)


def genre_taste(ratings: DataFrame, silver: DataFrame) -> DataFrame:
    """Rated movies and mean rating per account and genre, with the account's overall mean."""
    genres = silver.select("id", F.explode(F.split(F.col("generos"), ", ", -1)).alias("genre")).where("genre != ''").distinct()
    overall = ratings.groupBy(F.col("account_id").alias("account")).agg(F.avg("rating").alias("account_avg"))
    per = ratings.join(genres, "id").groupBy("account_id", "genre").agg(
        F.count(F.lit(1)).alias("movies"), F.avg("rating").alias("avg_rating")
    )
    return per.join(overall, F.col("account_id").eqNullSafe(F.col("account"))).drop("account")


def account_genre_taste(spark: SparkSession, root: str) -> DataFrame:
    """Which genres each account likes, by its current movie ratings."""
    cat = Catalogue(spark, root)
    ratings = latest_ratings(cat.read("list_snapshots")).where("list_name = 'rated' AND rating IS NOT NULL")
    return genre_taste(ratings, cat.read("details_silver"))


#: The catalogue's steps as (source, target), and the tables that say when a row was updated.
LAYER_STEPS = (("id_history", "movie_details"), ("movie_details", "details_silver"), ("details_silver", "movie_dim"),
               ("details_silver", "movie_facts"))
DATED_TABLES = ("movie_details", "details_silver", "movie_dim")


def reconcile(layers: dict[str, DataFrame]) -> DataFrame:
    """Distinct ids matched, missing, extra and stale for each step; all tables meet in one shuffle."""
    rows = None
    for name, table in layers.items():
        updated = F.col("updated_date") if name in DATED_TABLES else F.lit(None).cast("timestamp")
        part = table.where("id IS NOT NULL").select("id", F.lit(name).alias("layer"), updated.alias("updated"))
        rows = part if rows is None else rows.unionByName(part)
    per_id = rows.groupBy("id").agg(
        *[F.max(F.col("layer") == name).alias(name) for name in layers],
        *[F.max(F.when(F.col("layer") == name, F.col("updated"))).alias(f"{name}_updated") for name in DATED_TABLES],
    )
    steps = []
    for source, target in LAYER_STEPS:
        dated = source in DATED_TABLES and target in DATED_TABLES
        stale = F.count_if(F.col(f"{source}_updated") > F.col(f"{target}_updated")) if dated else F.lit(None).cast("long")
        steps.append(F.struct(
            F.lit(source).alias("source"), F.lit(target).alias("target"),
            F.count_if(F.col(source) & F.col(target)).alias("matched"), F.count_if(F.col(source) & ~F.col(target)).alias("missing"),
            F.count_if(~F.col(source) & F.col(target)).alias("extra"), stale.alias("stale"),
        ))
    return per_id.agg(F.array(*steps).alias("steps")).select(F.explode("steps").alias("s")).select("s.*")


def layer_reconciliation(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Check that no movie gets lost between the catalogue's tables."""
    cat = Catalogue(spark, root, warehouse)
    layers = {name: cat.read(name) for name in ("id_history", "movie_details", "details_silver", "movie_dim", "movie_facts")}
    newest = max_time(layers["movie_facts"], "job_date")
    layers["movie_facts"] = layers["movie_facts"].where(F.lit(False) if newest is None else F.col("job_date") == ts(newest))
    return reconcile(layers)


def movie_report_table(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                       warehouse: str | None = None) -> DataFrame:
    """The dashboard's dataset: each movie with profit, current votes, popularity today and watchlists.

    Today is the newest popular load's day unless ``as_of`` says otherwise.
    """
    cat = Catalogue(spark, root, warehouse)
    popular = best_of_day(popular_silver(cat.read("popular_history")), run_day(cat, as_of)).select("id", F.lit(True).alias("popular"))
    watched = watchlist_history(stored_snapshots(cat)).groupBy("id").agg(F.count("account_id").alias("accounts"))
    measures = latest_measures(cat.read("movie_facts")).drop("job_date")
    rows = cat.read("movie_dim").join(measures, "id", "left").join(popular, "id", "left").join(watched, "id", "left")
    return rows.select(
        "id", "titulo", "generos", "nome_colecao", "data_lancamento", "orcamento", "receita", "duracao",
        profit("receita", "orcamento").alias("lucro"), "votos", "media_votos", "popularidade",
        F.coalesce("popular", F.lit(False)).alias("popular_hoje"), F.coalesce("accounts", F.lit(0)).alias("contas_assistir"),
    )
