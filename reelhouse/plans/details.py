"""Bronze movie details: the key universe, new-id loads, restarts and change-feed merges.

The key universe (``id_history``) lists every movie id ever exported. Ids without a bronze
details row are *candidates*; each candidate's latest landed lookup decides whether its
document is appended. The daily change feed refreshes ids already loaded.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import documents, paging
from reelhouse.functions import utc_day
from reelhouse.operators.merge import merge_partitions, upsert
from reelhouse.operators.relational import latest_per_key, missing_keys, scalar
from reelhouse.plans.catalogue import (
    Catalogue,
    day_of,
    latest_request,
    latest_run_day,
    max_time,
    ts,
)
from reelhouse.plans.lookups import retry_queue
from reelhouse.plans.paged import changed_ids, changed_items, landing, report_bad_runs
from reelhouse.plans.popular import newest_day_popularity
from reelhouse.sources import files, tables
from reelhouse.sources.exports import read_export

DETAILS_LAYOUT = tables.by_day("job_date", cluster_by=("updated_date",))
DESCRIPTIVE = [f.name for f in schemas.DETAIL_COLUMNS.fields]


class MissingExport(RuntimeError):
    """Raised when the requested day has no export lines."""


# --- key universe -----------------------------------------------------------------------

def ids_history_load(spark: SparkSession, root: str, export_day: dt.date | None = None,
                     as_of: dt.datetime | None = None, warehouse: str | None = None,
                     export_folder: str | None = None) -> DataFrame:
    """Insert the distinct ids of one day's export that the key universe lacks.

    The export lines come from the landed ``id_exports`` table, or, with
    ``export_folder``, from that day's gzipped JSON-lines file (``export_day`` required).
    The day defaults to the newest export and the run time to midnight UTC of that day.
    New ids are stamped ``daily_dump`` with the run time; ids already present keep their
    first row. A day without export lines fails the run and changes nothing.
    """
    cat = Catalogue(spark, root, warehouse, "ids_history_load")
    if export_folder is not None:
        if export_day is None:
            raise ValueError("export_day is required when reading an export file")
        exports = read_export(spark, export_folder, export_day)
    else:
        exports = cat.read("id_exports")
    day = export_day or scalar(exports, F.max("export_date"))
    if day is None:
        raise MissingExport("no export has been landed")
    day_ids = exports.where(F.col("export_date") == F.lit(day)).select("id").where(F.col("id").isNotNull())
    if day_ids.limit(1).isEmpty():
        raise MissingExport(f"no export lines for {day}")
    run_time = as_of or dt.datetime.combine(day, dt.time())

    path = cat.path("id_history")
    history = cat.read("id_history")
    if not cat.published("id_history"):
        tables.replace_table(spark, history, path, schemas.ID_HISTORY)
        history = tables.read_table(spark, path, schemas.ID_HISTORY)

    staging = f"{cat.warehouse}/_staging/export_ids-{uuid.uuid4().hex[:12]}"
    day_ids.distinct().write.mode("error").parquet(staging)
    staged = spark.read.schema("id BIGINT").parquet(staging)
    new_rows = staged.join(history.select("id"), "id", "left_anti").select(
        "id", F.lit("daily_dump").alias("source_type"), ts(run_time).alias("data_processamento")
    )
    tables.append_table(new_rows, path)
    files.delete_own(spark, staging)
    return tables.read_table(spark, path, schemas.ID_HISTORY)


def details_backlog(spark: SparkSession, root: str, null_aware: bool = False) -> DataFrame:
    """Universe ids that still have no bronze details row.

    With ``null_aware`` the SQL ``NOT IN`` behaviour is kept: any NULL id among the loaded
    rows empties the result.
    """
    cat = Catalogue(spark, root)
    return missing_keys(cat.read("id_history"), cat.read("movie_details"), "id", null_aware)


# --- new-id loads -----------------------------------------------------------------------

def candidate_lookups(history: DataFrame, bronze: DataFrame, responses: DataFrame) -> DataFrame:
    """Each candidate id with its latest response classified (no response means failed).

    Columns: id, request_id, requested_at, status, doc, reason, outcome.
    """
    candidates = missing_keys(history, bronze, "id")
    asked = responses.join(candidates.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
    latest = documents.latest_responses(asked).withColumnRenamed("movie_id", "id")
    looked = candidates.join(latest, "id", "left")
    classified = documents.classify(looked)
    return classified.withColumn("outcome", F.coalesce(F.col("outcome"), F.lit("failed")))


def new_detail_rows(looked: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Flattened rows of the ok candidates, both stamps set to the run time."""
    ok = documents.accepted(looked.select("doc", "outcome"))
    return ok.select(documents.flattened(F.col("doc")).alias("__flat")).select(
        "__flat.*",
        ts(as_of).alias("job_date"),
        ts(as_of).alias("updated_date"),
    )


def _seed_bronze(cat: Catalogue) -> str:
    """Make sure the bronze details table exists in the warehouse and return its path."""
    path = cat.path("movie_details")
    if not cat.published("movie_details"):
        tables.replace_table(cat.spark, cat.read("movie_details"), path, schemas.MOVIE_DETAILS, DETAILS_LAYOUT)
    return path


def load_new_details(cat: Catalogue, as_of: dt.datetime, batches: int = 1) -> DataFrame:
    """Look up candidates, record every outcome and append the ok rows in batches.

    Candidates are recomputed from the bronze table, so a rerun after a stop skips every
    id a finished batch already appended. An answer may hold another movie's document, which
    leaves its candidate without a row; the stored outcomes keep such an answer from being
    loaded again. Batches split candidates by a hash of the id; each is appended, with its
    outcomes, before the next, so a stop keeps the finished ones. Returns the rows this run
    appended.
    """
    spark = cat.spark
    bronze_path = _seed_bronze(cat)
    bronze = tables.read_table(spark, bronze_path, schemas.MOVIE_DETAILS)
    run_dir = cat.new_folder("details_load")
    looked = tables.land(candidate_lookups(cat.read("id_history"), bronze, cat.read("detail_responses")), run_dir)
    outcomes = looked.select("id", "outcome", "status", "request_id", "reason", ts(as_of).alias("run_time"))
    outcomes_path = cat.path("lookup_outcomes")
    loaded = tables.read_table(spark, outcomes_path, outcomes.schema).where("outcome = 'ok'").select("request_id")
    fresh = tables.land(looked.join(loaded, "request_id", "left_anti"), run_dir)
    bucket = F.pmod(F.xxhash64("id"), F.lit(batches))
    for b in range(batches):
        batch = tables.land(new_detail_rows(fresh.where(bucket == b), as_of), f"{run_dir}/rows/batch={b}")
        tables.append_table(batch, bronze_path, DETAILS_LAYOUT)
        tables.append_table(outcomes.where(bucket == b), outcomes_path)
    return spark.read.schema(schemas.MOVIE_DETAILS).parquet(f"{run_dir}/rows/batch=*/*")


def _run_time(cat: Catalogue, as_of: dt.datetime | None) -> dt.datetime:
    if as_of is not None:
        return as_of
    newest = max_time(cat.read("detail_responses"), "requested_at")
    return newest or dt.datetime(1970, 1, 1)


def details_new_load(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                     warehouse: str | None = None) -> DataFrame:
    """Append flattened documents of universe ids not yet in bronze details.

    The run time defaults to the newest landed lookup. Every candidate's outcome is stored
    as a side table; the appended rows are returned.
    """
    cat = Catalogue(spark, root, warehouse, "details_new_load")
    return load_new_details(cat, _run_time(cat, as_of))


def details_load_restart(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                         warehouse: str | None = None, batches: int = 4) -> DataFrame:
    """Finish a detail load that stopped part way, without duplicating or refetching.

    The bronze table may already hold rows appended by the stopped run; only ids still
    missing are looked up and appended (in batches). Returns id, title and both stamps
    of every bronze row after the rerun.
    """
    cat = Catalogue(spark, root, warehouse, "details_load_restart")
    load_new_details(cat, _run_time(cat, as_of), batches)
    bronze = tables.read_table(spark, cat.path("movie_details"), schemas.MOVIE_DETAILS)
    return bronze.select("id", "title", "job_date", "updated_date")


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of one detail-load run as a table (name, rows).

    ``universe`` distinct ids, ``loaded`` distinct bronze ids, ``candidates``, one count per
    outcome, and ``appended`` (equal to ok). All counts come from one lazily planned union
    of aggregates; nothing is logged.
    """
    cat = Catalogue(spark, root)
    history, bronze = cat.read("id_history"), cat.read("movie_details")
    looked = candidate_lookups(history, bronze, cat.read("detail_responses"))
    per_outcome = looked.groupBy().agg(
        F.count(F.lit(1)).alias("candidates"),
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in documents.OUTCOMES],
    )
    outcome_rows = per_outcome.select(
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("name"), F.col(name).cast("long").alias("rows"))
            for name in ("candidates", *documents.OUTCOMES)
        ])).alias("r")
    ).select("r.*")
    appended = per_outcome.select(F.lit("appended").alias("name"), F.col("ok").cast("long").alias("rows"))
    universe = history.where(F.col("id").isNotNull()).agg(F.count_distinct("id").cast("long").alias("rows")).select(
        F.lit("universe").alias("name"), "rows"
    )
    loaded = bronze.agg(F.count_distinct("id").cast("long").alias("rows")).select(F.lit("loaded").alias("name"), "rows")
    return universe.unionByName(loaded).unionByName(outcome_rows).unionByName(appended)


# --- change-feed merge ------------------------------------------------------------------

def changed_detail_rows(changes: DataFrame, responses: DataFrame) -> DataFrame:
    """Flattened ok documents of the changed ids, one per document id (latest response wins)."""
    ids = changes.select(F.col("id").alias("movie_id")).distinct()
    latest = documents.latest_responses(responses.join(ids, "movie_id", "left_semi"))
    flat = documents.flatten(latest, carry=("requested_at", "request_id"))
    newest = latest_per_key(flat, ["id"], [F.col("requested_at").desc_nulls_last(), F.col("request_id").desc_nulls_last()])
    return newest.select(*DESCRIPTIVE)


def merge_changed(bronze: DataFrame, source: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Upsert refreshed documents: matched rows keep ``job_date``; new ids get the run time."""
    run_time = ts(as_of)
    return upsert(
        bronze,
        source,
        ["id"],
        keep=["job_date"],
        on_update={"updated_date": run_time},
        on_insert={"job_date": run_time, "updated_date": run_time},
        check_unique=False,
    )


def details_changed_merge(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                          warehouse: str | None = None) -> DataFrame:
    """Refetch the ids of the day's change feed and upsert them into bronze details.

    The run time defaults to the last change-feed request of the newest run day. Adult
    changes are dropped before any lookup; bad runs of the feed are stored as a side table. The merged table replaces the old one safely.
    """
    cat = Catalogue(spark, root, warehouse, "details_changed_merge")
    pages = cat.read("page_responses")
    if as_of is None:
        day = latest_run_day(pages, "movie_changes")
        as_of = latest_request(pages, "movie_changes", day) if day else dt.datetime(1970, 1, 1)
    day = day_of(as_of)
    feed = paging.read_counted(pages, "movie_changes", day, landing(cat))
    report_bad_runs(cat, feed, "movie_changes", day)
    stored = store_changed(cat, changed_detail_rows(changed_items(feed), cat.read("detail_responses")), as_of)
    cat.drop_intermediate()
    return stored


def store_changed(cat: Catalogue, source: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Merge refreshed documents into the stored bronze table and return it."""
    spark, path = cat.spark, cat.path("movie_details")
    if not cat.published("movie_details"):
        merged = merge_changed(cat.read("movie_details"), source, as_of)
        return tables.replace_table(spark, merged, path, schemas.MOVIE_DETAILS, DETAILS_LAYOUT)
    # Matched rows keep job_date, so only the days holding changed ids and the run day
    # (new ids) are rewritten.
    part = DETAILS_LAYOUT.partition_name
    target = tables.read_table(spark, path, schemas.MOVIE_DETAILS, keep_partition=part)
    content, days = merge_partitions(
        target, cat.land(source, "changed_rows"), ["id"], utc_day("job_date"), lambda hit, src: merge_changed(hit, src, as_of),
        schemas.MOVIE_DETAILS.fieldNames(), F.col(part),
    )
    return tables.rewrite_partitions(spark, content, path, schemas.MOVIE_DETAILS, DETAILS_LAYOUT, days)


# --- fetch planning ---------------------------------------------------------------------

def fetch_plan(history: DataFrame, bronze: DataFrame, responses: DataFrame, pages: DataFrame,
               popular: DataFrame, change_day: dt.date | None) -> DataFrame:
    """Ids a fetch step should look up next, why, and how popular they are now.

    Reasons: ``new`` (universe id without a bronze row), ``retry`` (latest lookup failed)
    and ``changed`` (in the change feed of ``change_day``). Popularity is the id's best
    popularity on the newest popular load day, so a fetcher can take popular ids first.
    All inputs are combined with joins and one aggregation per id.
    """
    reasons = (
        missing_keys(history, bronze, "id").select("id", F.lit("new").alias("reason"))
        .unionByName(retry_queue(responses).select(F.col("movie_id").alias("id"), F.lit("retry").alias("reason")))
        .unionByName(changed_ids(pages, change_day).select("id", F.lit("changed").alias("reason")))
        .where(F.col("id").isNotNull())
    )
    per_id = reasons.groupBy("id").agg(F.array_join(F.array_sort(F.collect_set("reason")), ",").alias("reasons"))
    return per_id.join(newest_day_popularity(popular), "id", "left").select("id", "reasons", "popularity")


def details_fetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Ids to look up next (new, failed last time, or changed on the newest feed day)."""
    cat = Catalogue(spark, root)
    pages = cat.read("page_responses")
    return fetch_plan(cat.read("id_history"), cat.read("movie_details"), cat.read("detail_responses"), pages,
                      cat.read("popular_history"), latest_run_day(pages, "movie_changes"))
