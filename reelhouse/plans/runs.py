"""Whole days in one job: from the landed inputs to the dimension, the facts and the dashboard."""

from __future__ import annotations

import datetime as dt
import os
import traceback
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.plans import details, lists, popular, refine, reports
from reelhouse.plans.catalogue import Catalogue, max_time, ts
from reelhouse.sources import tables

#: Tables that the catalogue run keeps from day to day, with their layouts.
KEPT = {
    "id_history": tables.UNPARTITIONED,
    "movie_details": details.DETAILS_LAYOUT,
    "details_silver": refine.SILVER_LAYOUT,
    "movie_dim": refine.DIM_LAYOUT,
    "movie_facts": refine.FACT_LAYOUT,
}


def _after_export(cat: Catalogue, as_of: dt.datetime, title_prefix: str, image_prefix: str) -> DataFrame:
    """The steps that follow the key universe; each stores its table before the next reads it."""
    spark, root, warehouse = cat.spark, cat.root, cat.warehouse
    details.load_new_details(cat, as_of)
    cat.drop_intermediate()
    details.details_changed_merge(spark, root, as_of, warehouse)
    refine.details_silver_refresh(spark, root, title_prefix, image_prefix, warehouse)
    dim = refine.movie_dim_upsert(spark, root, warehouse)
    refine.movie_fact_snapshot(spark, root, as_of, warehouse)
    return dim


def _run_time(cat: Catalogue, as_of: dt.datetime | None) -> dt.datetime:
    as_of = as_of or max_time(cat.read("detail_responses"), "requested_at")
    if as_of is None:
        raise ValueError("no lookups landed: give the run time")
    return as_of


def catalogue_daily_run(spark: SparkSession, root: str, as_of: dt.datetime | None = None, export_day: dt.date | None = None,
                        title_prefix: str = refine.TITLE_PREFIX, image_prefix: str = refine.IMAGE_PREFIX,
                        warehouse: str | None = None) -> DataFrame:
    """Take a day's export, lookups and change feed through all layers; returns the dimension.

    The run time defaults to the newest landed lookup, the export day to the newest export. A
    failed step stops the later ones and leaves their tables as they were. A second run with
    the same parameters gives the same rows.
    """
    cat = Catalogue(spark, root, warehouse, "catalogue_daily_run")
    as_of = _run_time(cat, as_of)
    details.ids_history_load(spark, root, export_day, as_of, cat.warehouse)
    return _after_export(cat, as_of, title_prefix, image_prefix)


def catalogue_first_run(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                        title_prefix: str = refine.TITLE_PREFIX, image_prefix: str = refine.IMAGE_PREFIX,
                        warehouse: str | None = None) -> DataFrame:
    """Set a catalogue up from the landed inputs alone; returns its movies with their measures.

    All landed exports are loaded, oldest first. Copies of the kept tables under ``root`` are
    not read. A warehouse that already has one of these tables is refused.
    """
    cat = Catalogue(spark, root, warehouse, "catalogue_first_run")
    present = [name for name in KEPT if cat.published(name)]
    if present:
        raise ValueError(f"the warehouse already has {', '.join(present)}")
    as_of = _run_time(cat, as_of)
    days = cat.read("id_exports").select("export_date").where("export_date IS NOT NULL").distinct().collect()
    if not days:
        raise details.MissingExport("no export has been landed")
    cat.read("page_responses")
    for name, layout in KEPT.items():
        tables.ensure_table(spark, cat.path(name), schemas.TABLES[name], layout)
    for day in sorted(r.export_date for r in days):
        details.ids_history_load(spark, root, day, as_of, cat.warehouse)
    dim = _after_export(cat, as_of, title_prefix, image_prefix)
    facts = cat.read("movie_facts").where(F.col("job_date") == ts(as_of)).drop("job_date")
    columns = ["id", "titulo", "generos", "data_lancamento", "orcamento", "receita", "imdb_url", "updated_date"]
    return dim.select(*columns).join(facts, "id").select(*columns, *refine.FACT_MEASURES)


FAILURES = schemas.ddl("chain STRING, step STRING, error STRING")


def _failed_step(error: Exception) -> str:
    """The jobs' functions that were running, from the chain down to the step that failed."""
    here = os.path.dirname(__file__)
    return " > ".join(f.name for f in traceback.extract_tb(error.__traceback__)[1:] if os.path.dirname(f.filename) == here)


def run_chains(chains: dict[str, Callable[[], DataFrame]]) -> list[tuple[str, str, str]]:
    """Run independent chains one after another; returns chain, step and error of those that failed."""
    failed = []
    for name, chain in chains.items():
        try:
            chain()
        except Exception as error:  # whatever stops one chain, the others still finish
            failed.append((name, _failed_step(error), f"{type(error).__name__}: {error}"))
    return failed


def dashboard_daily_run(spark: SparkSession, root: str, as_of: dt.datetime | None = None, export_day: dt.date | None = None,
                        title_prefix: str = refine.TITLE_PREFIX, image_prefix: str = refine.IMAGE_PREFIX,
                        warehouse: str | None = None) -> DataFrame:
    """Run a whole day: lists, popular titles and catalogue, then replace the dashboard's dataset.

    A failed chain leaves its tables as its own job does and is listed in ``chain_failures``
    with the step that failed; the others finish and the dataset is made from what is stored.
    Without ``as_of`` each chain takes its newest landed day.
    """
    cat = Catalogue(spark, root, warehouse, "dashboard_daily_run")
    failed = run_chains({
        "lists": lambda: lists.lists_publish_run(spark, root, as_of, cat.warehouse),
        "popular": lambda: popular.popularity_daily_run(spark, root, as_of, cat.warehouse),
        "catalogue": lambda: catalogue_daily_run(spark, root, as_of, export_day, title_prefix, image_prefix, cat.warehouse),
    })
    tables.replace_table(spark, spark.createDataFrame(failed, FAILURES), cat.path("chain_failures"), FAILURES)
    report = reports.movie_report_table(spark, root, as_of, cat.warehouse)
    return tables.replace_table(spark, report, cat.path("movie_report"), report.schema)
