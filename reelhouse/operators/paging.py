"""Reading paged list endpoints from landed page responses.

A *run* is one account's read of one endpoint on one day. For every page number the
latest status-200 response is chosen (greatest ``requested_at``, then ``response_id``); a
page is *good* when that body is a JSON object with a ``results`` array. Three paging
rules decide which pages a run needs:

* counted: pages 1..N where N is page 1's ``total_pages`` (1 when absent or null);
* fixed: exactly pages 1..``max_pages`` whatever ``total_pages`` says;
* until empty: from page 1 upward, stopping at the first empty page (excluded) or after
  the first page that reaches its own ``total_pages`` (included).

A run whose needed pages are not all good is *bad* and yields no items; the run table
reports every run with its status so a job can fail or carry on. All steps are joins and
aggregations keyed by run, so runs are processed in parallel and no run is ever
collected; page metadata is tiny, so the run statuses never carry page bodies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions import whole_number
from reelhouse.operators.relational import latest_per_key

RUN_KEYS = ["account_id", "endpoint", "run_date"]

# Every item field any list endpoint returns, kept as text so that numbers written as
# text or with a fraction can be converted leniently afterwards.
ITEM = T.StructType([
    T.StructField(name, T.StringType())
    for name in (
        "id", "adult", "original_title", "title", "popularity", "rating", "original_name", "name",
        "show_id", "overview", "runtime", "episode_number", "episode_type", "season_number",
        "vote_average", "vote_count", "still_path", "air_date",
    )
])
ENVELOPE = T.StructType([
    T.StructField("total_pages", T.StringType()),
    T.StructField("results", T.ArrayType(ITEM)),
])


#: Pages of a run whose order is looked at in one go; longer runs are cut into such blocks.
PAGE_BLOCK = 4096

Keep = Callable[[DataFrame], DataFrame]


class BadRunError(RuntimeError):
    """Raised when a paged read meets a run with a missing or bad page."""


@dataclass
class PagedRead:
    """Items of the good runs, and one status row per run."""

    items: DataFrame
    runs: DataFrame

    def require_good(self) -> DataFrame:
        """Return the items, failing if any run is bad."""
        bad = self.runs.where(~F.col("good")).limit(1).collect()
        if bad:
            raise BadRunError(f"bad paged run: {bad[0].asDict()}")
        return self.items


Endpoints = str | Sequence[str]


def select_runs(responses: DataFrame, endpoint: Endpoints, day: dt.date | None = None) -> DataFrame:
    """Landed responses of one or several endpoints (and one run day when given).

    Reading several endpoints that share a paging rule in one pass costs one scan and
    one set of shuffles instead of one per endpoint; runs stay apart by their keys.
    """
    names = [endpoint] if isinstance(endpoint, str) else list(endpoint)
    cond = F.col("endpoint").isin(*names)
    if day is not None:
        cond = cond & (F.col("run_date") == F.lit(day))
    return responses.where(cond)


def chosen_pages(responses: DataFrame) -> DataFrame:
    """The latest status-200 response of every page, parsed.

    Columns: run keys, ``page``, ``results`` (array of item structs), ``total_pages``,
    ``good`` and ``empty``.
    """
    ok = responses.where(F.col("status") == 200).select(*RUN_KEYS, "page", "requested_at", "response_id", "body")
    latest = latest_per_key(
        ok, [*RUN_KEYS, "page"], [F.col("requested_at").desc_nulls_last(), F.col("response_id").desc_nulls_last()]
    )
    doc = F.from_json(F.col("body"), ENVELOPE)
    parsed = latest.select(*RUN_KEYS, "page", doc.alias("doc"))
    return parsed.select(
        *RUN_KEYS,
        "page",
        F.col("doc.results").alias("results"),
        whole_number(F.col("doc.total_pages")).alias("total_pages"),
        F.col("doc.results").isNotNull().alias("good"),
        (F.size(F.col("doc.results")) == 0).alias("empty"),
    )


def _run_status(all_runs: DataFrame, needed: DataFrame, meta: DataFrame) -> DataFrame:
    """Join each run's needed page range with its good-page count.

    ``needed`` has run keys, ``need`` (pages 1..need must all be good) and ``last_page``
    (items are taken up to it). Runs missing from ``needed`` are bad.
    """
    counts = (
        meta.join(needed, RUN_KEYS)
        .where(F.col("good") & (F.col("page") >= 1) & (F.col("page") <= F.col("need")))
        .groupBy(*RUN_KEYS)
        .agg(F.count_distinct("page").alias("good_pages"))
    )
    status = (
        all_runs.join(needed, RUN_KEYS, "left")
        .join(counts, RUN_KEYS, "left")
        .withColumn("good_pages", F.coalesce(F.col("good_pages"), F.lit(0)).cast("long"))
    )
    good = F.col("need").isNotNull() & (F.col("good_pages") == F.greatest(F.col("need"), F.lit(0)))
    return status.withColumn("good", F.coalesce(good, F.lit(False)))


def _items(pages: DataFrame, runs: DataFrame) -> DataFrame:
    taken = pages.join(runs.where("good").select(*RUN_KEYS, "last_page"), RUN_KEYS).where(
        (F.col("page") >= 1) & (F.col("page") <= F.col("last_page"))
    )
    exploded = taken.select(*RUN_KEYS, "page", F.posexplode("results").alias("pos", "item"))
    return exploded.select(
        *RUN_KEYS, "page", (F.col("pos") + 1).cast("int").alias("position"), "item"
    )


def _all_runs(responses: DataFrame) -> DataFrame:
    return responses.select(*RUN_KEYS).distinct()


def _parsed(responses: DataFrame, keep: Keep | None) -> DataFrame:
    pages = chosen_pages(responses)
    return pages if keep is None else keep(pages)


def read_counted(responses: DataFrame, endpoint: Endpoints, day: dt.date | None = None,
                 keep: Keep | None = None) -> PagedRead:
    """Pages 1..N of each run, N taken from page 1's ``total_pages``.

    ``keep`` may store the parsed pages, so that a job that needs both the items and the run
    statuses parses every page once. The other paging rules take it too.
    """
    rs = select_runs(responses, endpoint, day)
    pages = _parsed(rs, keep)
    meta = pages.drop("results")
    needed = meta.where((F.col("page") == 1) & F.col("good")).select(
        *RUN_KEYS, F.coalesce(F.col("total_pages"), F.lit(1)).alias("need")
    ).withColumn("last_page", F.col("need"))
    runs = _run_status(_all_runs(rs), needed, meta)
    return PagedRead(_items(pages, runs), runs)


def read_fixed(responses: DataFrame, endpoint: Endpoints, day: dt.date | None = None, max_pages: int = 54,
               keep: Keep | None = None) -> PagedRead:
    """Exactly pages 1..``max_pages`` of each run."""
    rs = select_runs(responses, endpoint, day)
    pages = _parsed(rs, keep)
    meta = pages.drop("results")
    needed = _all_runs(rs).select(*RUN_KEYS, F.lit(max_pages).alias("need"), F.lit(max_pages).alias("last_page"))
    runs = _run_status(_all_runs(rs), needed, meta)
    return PagedRead(_items(pages, runs), runs)


def read_until_empty(responses: DataFrame, endpoint: Endpoints, day: dt.date | None = None,
                     keep: Keep | None = None) -> PagedRead:
    """Pages from 1 upward until the first empty page or the page reaching ``total_pages``."""
    rs = select_runs(responses, endpoint, day)
    pages = _parsed(rs, keep)
    meta = pages.drop("results")
    is_stop = F.col("good") & (F.col("empty") | (F.col("page") >= F.coalesce(F.col("total_pages"), F.lit(1))))
    stops = meta.where(is_stop & (F.col("page") >= 1)).groupBy(*RUN_KEYS).agg(
        F.min(F.struct(F.col("page"), F.col("empty"))).alias("stop")
    )
    # Pages before the stop must all be good; the stop page itself is good by definition.
    needed = stops.select(
        *RUN_KEYS,
        (F.col("stop.page") - 1).alias("need"),
        F.col("stop.page").alias("last_page"),
    )
    runs = _run_status(_all_runs(rs), needed, meta)
    return PagedRead(_items(pages, runs), runs)


def answer_facts(status: Column, body: Column) -> Column:
    """What paging needs to know about an answer: ``answered, good, items, total_pages``."""
    doc = F.when(status == 200, F.from_json(body, ENVELOPE))
    return F.struct(
        F.coalesce(status == 200, F.lit(False)).alias("answered"),
        doc.getField("results").isNotNull().alias("good"),
        F.coalesce(F.size(doc.getField("results")), F.lit(0)).alias("items"),
        whole_number(doc.getField("total_pages")).alias("total_pages"),
    )


def landed_pages(responses: DataFrame) -> DataFrame:
    """One row for each landed page of each run, without its body.

    The latest status-200 answer counts; a page without one has ``answered`` false.
    """
    facts = responses.where(F.col("page") >= 1).select(
        *RUN_KEYS, "page", "requested_at", "response_id", answer_facts(F.col("status"), F.col("body")).alias("facts")
    )
    order = [F.col("facts.answered").desc(), F.col("requested_at").desc_nulls_last(), F.col("response_id").desc_nulls_last()]
    return latest_per_key(facts, [*RUN_KEYS, "page"], order).select(*RUN_KEYS, "page", "facts.*")


def first_gaps(pages: DataFrame) -> DataFrame:
    """``first_gap``: the lowest page number, from 1 upward, that a run lacks.

    ``pages`` holds each page once. A page is in an unbroken row from the start of its block
    as long as its number equals its place there; a block counts if all blocks before it are
    full. Runs of any length are thus dealt over tasks, and missing pages are never listed.
    """
    block = F.floor((F.col("page") - 1) / PAGE_BLOCK)
    placed = pages.select(*RUN_KEYS, "page", block.alias("block")).withColumn(
        "place", F.row_number().over(Window.partitionBy(*RUN_KEYS, "block").orderBy("page"))
    )
    in_row = F.col("page") == F.col("place") + F.col("block") * PAGE_BLOCK
    blocks = placed.groupBy(*RUN_KEYS, "block").agg(F.count(F.when(in_row, 1)).alias("unbroken"))
    before = Window.partitionBy(*RUN_KEYS).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("unbroken").over(before), F.lit(0)) == F.col("block") * PAGE_BLOCK
    return blocks.withColumn("full", full).groupBy(*RUN_KEYS).agg(
        (F.coalesce(F.sum(F.when(F.col("full"), F.col("unbroken"))), F.lit(0)) + 1).alias("first_gap")
    )


def run_report(responses: DataFrame, rule: Column, max_pages: int = 54, keep: Keep = lambda df: df) -> DataFrame:
    """Whether each run can be used, its first bad page and why, and its number of items.

    ``rule`` gives each run's paging rule (``counted``, ``fixed`` or ``until_empty``) from its
    endpoint. Reasons: ``missing`` (the page never landed), ``http_error`` (never with status
    200) and ``error_body`` (no JSON object with results). ``keep`` may store the page facts,
    which are read several times.
    """
    pages = keep(landed_pages(responses))
    last = F.coalesce(F.col("total_pages"), F.lit(1))
    stops = F.col("good") & ((F.col("items") == 0) | (F.col("page") >= last))
    known = pages.groupBy(*RUN_KEYS).agg(
        F.max(F.when((F.col("page") == 1) & F.col("good"), last)).alias("counted"), F.min(F.when(stops, F.col("page"))).alias("stop")
    )
    runs = _all_runs(responses).join(known, RUN_KEYS, "left").join(first_gaps(pages.where("good")), RUN_KEYS, "left")
    need = F.when(rule == "fixed", F.lit(max_pages)).when(rule == "until_empty", F.col("stop")).otherwise(F.col("counted"))
    runs = runs.withColumn("need", need).withColumn("first_gap", F.coalesce("first_gap", F.lit(1)))
    runs = runs.withColumn("good", F.coalesce(F.col("first_gap") > F.col("need"), F.lit(False)))
    taken = pages.join(runs.where("good").select(*RUN_KEYS, "need"), RUN_KEYS).where(F.col("page") <= F.col("need"))
    items = taken.groupBy(*RUN_KEYS).agg(F.sum("items").alias("items"))
    broken = runs.withColumn("page", F.when(~F.col("good"), F.col("first_gap")))
    found = pages.select(*RUN_KEYS, "page", "answered")
    why = F.when(F.col("answered"), "error_body").when(~F.col("answered"), "http_error").otherwise("missing")
    return broken.join(found, [*RUN_KEYS, "page"], "left").join(items, RUN_KEYS, "left").select(
        *RUN_KEYS, "good", F.col("page").cast("int").alias("first_bad_page"), F.when(~F.col("good"), why).alias("reason"),
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
    )


def item_field(name: str) -> Column:
    """A text field of a paged item (verbatim; absent gives NULL)."""
    return F.col("item").getField(name)
