"""Paged list reads and the movie change feed as queryable tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import lenient_double, whole_number
from reelhouse.operators import paging
from reelhouse.operators.paging import item_field
from reelhouse.plans.catalogue import Catalogue, latest_run_day
from reelhouse.sources import tables

# The popular endpoint is always read through exactly this many pages.
POPULAR_PAGES = 54


def _day(responses: DataFrame, endpoint: str, day: dt.date | None) -> dt.date | None:
    return day if day is not None else latest_run_day(responses, endpoint)


def bad_runs(runs: DataFrame) -> DataFrame:
    """The bad ones of a paged read's runs: run keys, pages needed (if known) and good pages."""
    return runs.where(~F.col("good")).select(*paging.RUN_KEYS, F.col("need").cast("int").alias("pages_needed"), "good_pages")


def report_bad_runs(cat: Catalogue, read: paging.PagedRead, endpoint: str, day: dt.date | None) -> DataFrame:
    """Store the bad runs of a paged read (run keys, pages needed, good pages) as a side table.

    Each endpoint and day has a table of its own, which a rerun replaces.
    """
    bad = bad_runs(read.runs)
    return tables.replace_table(cat.spark, bad, f"{cat.path('paged_bad_runs')}/{endpoint}/{day}", bad.schema)


def landing(cat: Catalogue) -> paging.Keep:
    """Store parsed pages in the run's folder, so that a report and a result share one parse."""
    return lambda pages: cat.land(pages, "pages")


def counted_items(read: paging.PagedRead) -> DataFrame:
    return read.items.select(
        "account_id", "page", "position", whole_number(item_field("id")).alias("id")
    )


def paged_counted(spark: SparkSession, root: str, endpoint: str = "favorite_movies",
                  day: dt.date | None = None, lenient: bool = True, warehouse: str | None = None) -> DataFrame:
    """Items of every good run of a counted paged list on a run day (latest day by default).

    Pages 1..N are read where N is page 1's ``total_pages``; items keep page and position
    order. Bad runs are stored as a side table; with ``lenient`` false a bad run fails the
    job instead of being left out.
    """
    cat = Catalogue(spark, root, warehouse, "paged_counted")
    responses = cat.read("page_responses")
    day = _day(responses, endpoint, day)
    read = paging.read_counted(responses, endpoint, day, landing(cat))
    report_bad_runs(cat, read, endpoint, day)
    if not lenient:
        read.require_good()
    return counted_items(read)


def popular_pages(responses: DataFrame, day: dt.date | None, keep: paging.Keep | None = None) -> paging.PagedRead:
    """The fixed 54-page read of the popular endpoint for a run day."""
    return paging.read_fixed(responses, "popular_movies", day, POPULAR_PAGES, keep)


def popular_items(read: paging.PagedRead) -> DataFrame:
    return read.items.select(
        "account_id",
        "page",
        "position",
        whole_number(item_field("id")).alias("id"),
        item_field("title").alias("title"),
        lenient_double(item_field("popularity")).alias("popularity"),
    )


def paged_fixed(spark: SparkSession, root: str, day: dt.date | None = None, warehouse: str | None = None) -> DataFrame:
    """Items of pages 1..54 of every good popular run on a run day (latest by default).

    Bad runs are stored as a side table.
    """
    cat = Catalogue(spark, root, warehouse, "paged_fixed")
    responses = cat.read("page_responses")
    day = _day(responses, "popular_movies", day)
    read = popular_pages(responses, day, landing(cat))
    report_bad_runs(cat, read, "popular_movies", day)
    return popular_items(read)


def paged_until_empty(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Items of the upcoming list read until an empty page or the last counted page."""
    responses = Catalogue(spark, root).read("page_responses")
    read = paging.read_until_empty(responses, "upcoming_movies", _day(responses, "upcoming_movies", day))
    return counted_items(read)


def changed_ids(responses: DataFrame, day: dt.date | None) -> DataFrame:
    """Ids reported by the change feed on a run day (all days when None), adult ones removed."""
    return changed_items(paging.read_counted(responses, "movie_changes", day))


def changed_items(read: paging.PagedRead) -> DataFrame:
    """``run_date, id`` of the non-adult items of a read change feed.

    Duplicates are kept; items without a whole-number id are dropped.
    """
    adult = F.coalesce(F.lower(item_field("adult")) == "true", F.lit(False))
    return (
        read.items.where(~adult)
        .select("run_date", whole_number(item_field("id")).alias("id"))
        .where(F.col("id").isNotNull())
    )


def change_feed_ids(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Ids changed on a run day (latest day by default), adult-flagged ones removed."""
    responses = Catalogue(spark, root).read("page_responses")
    return changed_ids(responses, _day(responses, "movie_changes", day)).select("id")


def paging_rule() -> Column:
    """How the pages of a row's endpoint are read: ``fixed``, ``until_empty`` or ``counted``."""
    endpoint = F.col("endpoint")
    return F.when(endpoint == "popular_movies", "fixed").when(endpoint == "upcoming_movies", "until_empty").otherwise("counted")


def page_run_report(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """For every landed page run of every endpoint: whether it can be used, else which page broke it and why.

    Columns: endpoint, account_id, run_date, good, first_bad_page, reason (``missing``,
    ``http_error`` or ``error_body``) and items. A page that failed before a good retry is good.
    """
    cat = Catalogue(spark, root, warehouse, "page_run_report")
    report = paging.run_report(cat.read("page_responses"), paging_rule(), POPULAR_PAGES, landing(cat))
    return report.select("endpoint", "account_id", "run_date", "good", "first_bad_page", "reason", "items")
