"""Per-movie detail lookups: outcomes, flattened documents, quarantine and monitoring.

``detail_responses`` holds every landed lookup (retries included). Most jobs look at each
movie's latest response; monitoring jobs look at all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import utc_day
from reelhouse.operators import documents
from reelhouse.operators.history import joined_runs
from reelhouse.operators.relational import latest_per_key
from reelhouse.plans.catalogue import Catalogue
from reelhouse.sources import tables


def lookup_outcomes(responses: DataFrame) -> DataFrame:
    """Outcome of each movie id's latest response: movie_id, outcome, status, request_id."""
    latest = documents.latest_responses(responses)
    return documents.classify(latest).select("movie_id", "outcome", "status", "request_id")


def keyed_lookup_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Classify the latest landed lookup of every requested movie id.

    ``ok`` when the document is accepted, ``not_found`` for 404, ``skipped`` for a 200
    body with nothing to load (empty, no id, null id, adult) and ``failed`` otherwise; a
    429 followed by a successful retry is decided by the retry.
    """
    return lookup_outcomes(Catalogue(spark, root).read("detail_responses"))


def flatten_movie_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted status-200 document flattened into the bronze descriptive columns."""
    return documents.flatten(Catalogue(spark, root).read("detail_responses"))


def rejected_documents(responses: DataFrame) -> DataFrame:
    """Status-200 responses that fail validation with the first reason, and their body."""
    classified = documents.classify(responses.where(F.col("status") == 200)).select(
        "request_id", "movie_id", "reason", "requested_at", "body"
    )
    return documents.rows_where(classified, lambda r: r.getField("reason").isNotNull())


def document_quarantine(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Set aside rejected status-200 documents in a quarantine table (raw body kept)."""
    cat = Catalogue(spark, root, warehouse, "document_quarantine")
    rejected = rejected_documents(cat.read("detail_responses"))
    stored = tables.replace_table(spark, rejected, cat.path("quarantine"), rejected.schema)
    return stored.select("request_id", "movie_id", "reason")


def retry_queue(responses: DataFrame) -> DataFrame:
    """Movie ids whose latest response failed, with the number of failed responses.

    One aggregation per movie id computes both the latest response and the failure count;
    its partial (map-side) step keeps a movie id with many lookups from piling onto one
    task.
    """
    classified = documents.classify(responses)
    per_movie = classified.groupBy("movie_id").agg(
        F.max(F.struct("requested_at", "request_id", "outcome", "status")).alias("latest"),
        F.count(F.when(F.col("outcome") == "failed", 1)).alias("failures"),
    )
    return per_movie.where(F.col("latest.outcome") == "failed").select(
        "movie_id",
        F.col("latest.status").alias("last_status"),
        F.col("latest.requested_at").alias("last_requested_at"),
        F.col("failures").cast("long").alias("failures"),
    )


def lookup_retry_queue(spark: SparkSession, root: str) -> DataFrame:
    """Movie ids to fetch again on the next run because their latest lookup failed."""
    return retry_queue(Catalogue(spark, root).read("detail_responses"))


def status_class(status) -> F.Column:
    """Answer class of an HTTP status for monitoring."""
    s = F.col(status) if isinstance(status, str) else status
    return (
        F.when(s.isNull(), "no_answer")
        .when(s == 200, "ok")
        .when(s == 404, "not_found")
        .when(s == 429, "throttled")
        .when((s >= 500) & (s <= 599), "server_error")
        .otherwise("other")
    )


def lookup_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of detail lookups by answer class (retries count separately)."""
    responses = Catalogue(spark, root).read("detail_responses")
    return (
        responses.select(utc_day("requested_at").alias("day"), status_class("status").alias("class"))
        .groupBy("day", "class")
        .agg(F.count(F.lit(1)).cast("long").alias("requests"))
    )


def hot_ids(responses: DataFrame, share: float) -> DataFrame:
    """Movie ids holding at least ``share`` of all lookups, with their exact share.

    Counting per id is one partially aggregated pass; the total is a single number.
    """
    counts = responses.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    total = responses.count()
    if total == 0:
        return counts.select("movie_id", F.lit(None).cast("double").alias("share")).limit(0)
    return counts.where(F.col("n") >= F.lit(share * total)).select(
        "movie_id", (F.col("n") / F.lit(float(total))).alias("share")
    )


def detail_hot_ids_approx(spark: SparkSession, root: str, s: float = 0.01) -> DataFrame:
    """Movie ids taking at least a share ``s`` of all detail lookups (exact shares)."""
    return hot_ids(Catalogue(spark, root).read("detail_responses"), s)


VERSIONED = ("title", "status", "release_date", "budget", "revenue")


def version_history(responses: DataFrame) -> DataFrame:
    """One row per version of each document id: its values, from when to when, and observations."""
    seen = documents.flatten(responses, carry=("requested_at", "request_id")).select(
        "id", *VERSIONED, "requested_at", "request_id", F.lit(1).cast("long").alias("observations")
    )
    once = latest_per_key(seen, ["id", "requested_at"], [F.col("request_id").desc_nulls_last()])
    daily = joined_runs(once.withColumn("day", utc_day("requested_at")), ["id"], "requested_at", VERSIONED,
                        "observations", within=["day"])
    whole = joined_runs(daily, ["id"], "requested_at", VERSIONED, "observations")
    until = F.lead("requested_at").over(Window.partitionBy("id").orderBy("requested_at"))
    return whole.select("id", *VERSIONED, F.col("requested_at").alias("valid_from"), until.alias("valid_to"), "observations")


def movie_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a movie's title, status, release date, budget and revenue."""
    return version_history(Catalogue(spark, root).read("detail_responses"))
