"""Repair of the catalogue after the service has merged movies under one id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import documents
from reelhouse.plans import details, refine
from reelhouse.plans.catalogue import Catalogue
from reelhouse.sources import tables

#: The repaired tables: layer name, table, its layout and its title column.
REPAIRED = (
    ("bronze", "movie_details", details.DETAILS_LAYOUT, "title"),
    ("silver", "details_silver", refine.SILVER_LAYOUT, "titulo"),
    ("dimension", "movie_dim", refine.DIM_LAYOUT, "titulo"),
)
MERGES = schemas.ddl("id BIGINT, merged_into BIGINT")


def merged_ids(responses: DataFrame) -> DataFrame:
    """``id, merged_into``: ids whose latest accepted answer holds the document of another id."""
    found = documents.flatten(responses, carry=("movie_id", "requested_at", "request_id")).select("movie_id", "id", "requested_at", "request_id")
    latest = documents.latest_responses(found)
    return latest.where("movie_id <> id").select(F.col("movie_id").alias("id"), F.col("id").alias("merged_into"))


def chain_ends(merges: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Follow merges to the last id; ids on or before a cycle end at the cycle's smallest id.

    Each pass doubles the distance that an id looks ahead, so a chain of n merges takes about
    log2(n) joins. ``keep`` stores the result of a pass, which the next one reads.
    """
    steps = keep(merges.select("id", F.col("merged_into").alias("to"), F.col("merged_into").alias("least")))
    total, ahead = steps.count(), 1

    def next_steps(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("id").alias("to"), F.col("to").alias("next_to"), F.col("least").alias("next_least"))

    while ahead <= total and not steps.join(steps.select(F.col("id").alias("to")), "to", "left_semi").isEmpty():
        steps = keep(steps.join(next_steps(steps), "to", "left").select(
            "id", F.coalesce("next_to", "to").alias("to"), F.least("least", "next_least").alias("least")
        ))
        ahead *= 2
    # What still leads on after that lies on a cycle, all of whose ids have been passed.
    ends = steps.join(next_steps(steps), "to", "left").select("id", F.coalesce("next_least", "to").alias("merged_into"))
    return ends.where("id <> merged_into")


def repair_table(table: DataFrame, merges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per final id with ``merged_rows``, and the old rows (``old_id`` first) that it replaces.

    The newest row stays, ties going to the greatest other columns; its job_date becomes the
    earliest of all.
    """
    others = [c for c in table.columns if c not in ("id", "updated_date")]
    moved = table.join(merges, "id", "left").select(F.col("id").alias("old_id"), F.coalesce("merged_into", "id").alias("id"), "updated_date", *others)
    first = [F.min("job_date").alias("first_date")] if "job_date" in others else []
    best = moved.groupBy("id").agg(
        F.max(F.struct("updated_date", *others, "old_id")).alias("best"), F.count(F.lit(1)).alias("merged_rows"), *first
    )
    stays = best.select(F.col("best.old_id").alias("old_id"), "id", "best.updated_date", *[f"best.{c}" for c in others])
    values = [F.col("first_date").alias(c) if c == "job_date" else F.col("id") if c == "id" else F.col(f"best.{c}") for c in table.columns]
    return best.select(*values, "merged_rows"), moved.exceptAll(stays)


def catalogue_id_repair(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Leave one row per movie in bronze, silver and dimension, under the id that it now answers with.

    Which id was merged into which is stored in ``id_merges``, removed rows in
    ``removed_<table>``. All three tables are computed before the first is replaced. A second
    run changes nothing. Returns one row per layer and id.
    """
    cat = Catalogue(spark, root, warehouse, "catalogue_id_repair")
    merges = cat.land(chain_ends(merged_ids(cat.read("detail_responses")), lambda rows: cat.land(rows, "merges")), "merges")
    work = []
    for layer, name, layout, title in REPAIRED:
        kept, removed = repair_table(cat.read(name), merges)
        work.append((layer, name, layout, title, cat.land(kept, name), cat.land(removed, f"removed_{name}")))
    tables.replace_table(spark, merges, cat.path("id_merges"), MERGES)
    report = None
    for layer, name, layout, title, kept, removed in work:
        tables.append_table(removed, cat.path(f"removed_{name}"))
        tables.replace_table(spark, kept, cat.path(name), schemas.TABLES[name], layout)
        first = F.col("job_date") if "job_date" in kept.columns else F.lit(None).cast("timestamp").alias("job_date")
        rows = kept.select(F.lit(layer).alias("layer"), "id", F.col(title).alias("title"), first, "updated_date", "merged_rows")
        report = rows if report is None else report.unionByName(rows)
    return report
