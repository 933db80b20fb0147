"""Streaming jobs: current popular rows, current bronze details, change-feed ids, registry.

Each job reads a landed table as a file stream, keeps its state in Spark's state store
(``groupBy`` aggregations in update mode), writes changed keys per micro-batch and returns
the current table once everything available has been processed. Results do not depend on
arrival order or batch boundaries because every aggregate used is order-insensitive
(max of an ordered struct, min, set union).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.functions import utc_day
from reelhouse.operators import documents
from reelhouse.plans.lists import snapshot_tags
from reelhouse.plans.paged import changed_ids
from reelhouse.session import apply_settings, new_run_dir
from reelhouse.sources import files
from reelhouse.streaming.sink import changelog_writer, current, file_stream, run_to_completion


def _folders(spark: SparkSession, name: str, state_dir: str | None) -> tuple[str, str]:
    base = state_dir.rstrip("/") if state_dir else new_run_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


# --- popular ----------------------------------------------------------------------------

POPULAR_TODAY = schemas.ddl("day DATE, id BIGINT, titulo STRING, popularidade DOUBLE")


def best_popular(stream: DataFrame) -> DataFrame:
    """Running best row per (day, id): greatest popularity, then greatest title."""
    rows = stream.where(F.col("job_date").isNotNull()).select(
        utc_day("job_date").alias("day"), "id", F.col("title").alias("titulo"), F.col("popularity").alias("popularidade")
    )
    best = rows.groupBy("day", "id").agg(F.max(F.struct("popularidade", "titulo")).alias("best"))
    return best.select("day", "id", F.col("best.titulo").alias("titulo"), F.col("best.popularidade").alias("popularidade"))


def popular_stream_today(spark: SparkSession, root: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Popularity loads as an append stream, kept as the current best row per id and day."""
    apply_settings(spark)
    table, checkpoint = _folders(spark, "popular_stream_today", state_dir)
    stream = file_stream(spark, root, "popular_history", schemas.POPULAR_HISTORY, max_files_per_trigger)
    run_to_completion(best_popular(stream), changelog_writer(table), checkpoint)
    return current(spark, table, POPULAR_TODAY, ["day", "id"])


# --- bronze details ---------------------------------------------------------------------

CURRENT_DETAILS = schemas.ddl(
    "id BIGINT, request_id BIGINT, title STRING, release_date DATE, budget BIGINT, popularity DOUBLE, "
    "vote_count BIGINT, job_date TIMESTAMP, updated_date TIMESTAMP"
)
_KEPT = ("title", "release_date", "budget", "popularity", "vote_count")


def current_details(stream: DataFrame) -> DataFrame:
    """Running current row per document id from accepted responses.

    The newest accepted response (greatest requested_at, then request_id) wins; a late
    older response never replaces it. ``job_date`` is the first accepted response time.
    """
    flat = documents.flatten(stream, carry=("request_id", "requested_at"))
    latest = F.max(F.struct("requested_at", "request_id", *_KEPT)).alias("latest")
    agg = flat.groupBy("id").agg(latest, F.min("requested_at").alias("job_date"))
    return agg.select(
        "id", F.col("latest.request_id").alias("request_id"), *[F.col(f"latest.{c}").alias(c) for c in _KEPT],
        "job_date", F.col("latest.requested_at").alias("updated_date"),
    )


def details_stream_upsert(spark: SparkSession, root: str, state_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed detail responses as a stream, upserted into one current row per movie."""
    apply_settings(spark)
    table, checkpoint = _folders(spark, "details_stream_upsert", state_dir)
    stream = file_stream(spark, root, "detail_responses", schemas.DETAIL_RESPONSES, max_files_per_trigger)
    run_to_completion(current_details(stream), changelog_writer(table), checkpoint)
    return current(spark, table, CURRENT_DETAILS, ["id"])


# --- change feed ------------------------------------------------------------------------

CHANGED = schemas.ddl("run_date DATE, id BIGINT")


def change_feed_stream_ids(spark: SparkSession, root: str, state_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct changed, non-adult ids per run day from page responses read as a stream.

    A run counts only once all its pages are good, and a page may land late, so each
    micro-batch stores its change-feed responses and then recomputes the run days it
    touched from everything stored so far. The newest recomputation of a day is current.
    """
    apply_settings(spark)
    base_table, checkpoint = _folders(spark, "change_feed_stream_ids", state_dir)
    landed, table = f"{base_table}/responses", f"{base_table}/ids"
    stream = file_stream(spark, root, "page_responses", schemas.PAGE_RESPONSES, max_files_per_trigger)
    changes = stream.where(F.col("endpoint") == "movie_changes")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("run_date").parquet(f"{landed}/batch_id={batch_id}")
        # The run days of one batch: a short list, used to prune the stored responses.
        days = [r.run_date for r in batch.select("run_date").distinct().collect() if r.run_date is not None]
        stored = (
            spark.read.schema(schemas.PAGE_RESPONSES).option("basePath", landed).parquet(landed)
            .where(F.col("run_date").isin(days))
            .dropDuplicates(["response_id"])
        )
        ids = changed_ids(stored, None).select("run_date", "id").distinct()
        marker = spark.createDataFrame([(d, None) for d in days], CHANGED)
        ids.unionByName(marker).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    run_to_completion(changes, process, checkpoint, output_mode="append")
    if not files.exists(spark, table):
        return spark.createDataFrame([], CHANGED)
    log = spark.read.schema(T.StructType(CHANGED.fields + [T.StructField("batch_id", T.LongType())])).parquet(table)
    newest = log.groupBy("run_date").agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, ["run_date", "batch_id"], "left_semi").where(F.col("id").isNotNull()).select("run_date", "id")


# --- registry ---------------------------------------------------------------------------

REGISTRY = schemas.SOURCE_REGISTRY


def registry_state(stream: DataFrame) -> DataFrame:
    """Running first-seen day and tag set per (kind, id) of tagged list snapshots."""
    tags = snapshot_tags(stream)
    return tags.groupBy("kind", "id").agg(
        F.min("job_date").alias("insertion_date"), F.collect_set("tag").alias("tags")
    ).select("kind", "id", "insertion_date", F.array_join(F.array_sort("tags"), ",").alias("source_types"))


def registry_stream_from_snapshots(spark: SparkSession, root: str, state_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored list snapshots as a stream, keeping each id's first-seen day and tag set."""
    apply_settings(spark)
    table, checkpoint = _folders(spark, "registry_stream", state_dir)
    stream = file_stream(spark, root, "list_snapshots", schemas.LIST_SNAPSHOTS, max_files_per_trigger)
    run_to_completion(registry_state(stream), changelog_writer(table), checkpoint)
    return current(spark, table, REGISTRY, ["kind", "id"])
