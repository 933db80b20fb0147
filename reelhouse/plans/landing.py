"""Asking the service for a day's pages and documents, landing every answer.

Answers are added to the landed tables in folders of their own, each moved into place only
when it is whole. A run that was stopped is started again with the same run time: it finds
the folders of that time and asks only for what is still open.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import documents, fetch
from reelhouse.operators.paging import RUN_KEYS, answer_facts
from reelhouse.operators.relational import latest_per_key, missing_keys, scalar
from reelhouse.plans.catalogue import Catalogue, day_of, latest_request, latest_run_day, naive_utc, ts
from reelhouse.plans.details import DESCRIPTIVE, store_changed
from reelhouse.plans.paged import POPULAR_PAGES, changed_ids, paging_rule
from reelhouse.sources import files, tables

#: Lists that are asked for in one region only, and that region.
REGIONAL, REGION = ("popular_movies", "upcoming_movies", "now_playing_movies"), "BR"


class Answers:
    """The answers that one run adds to a landed table, in numbered parts."""

    def __init__(self, cat: Catalogue, name: str, as_of: dt.datetime):
        self.cat, self.name, self.schema = cat, name, schemas.TABLES[name]
        self.key = self.schema.fieldNames()[0]
        self.label = f"{naive_utc(as_of):%Y%m%dT%H%M%S%f}"
        self.last_key = scalar(cat.read(name), F.max(self.key)) or 0

    def _path(self, n: int) -> str:
        return f"{self.cat.path(self.name)}/landed={self.label}-{n:06d}"

    def part(self, n: int) -> DataFrame | None:
        """Part n, if it has landed."""
        path = self._path(n)
        return self.cat.spark.read.schema(self.schema).parquet(path) if files.exists(self.cat.spark, path) else None

    def parts(self) -> list[DataFrame]:
        """All parts that have landed."""
        found: list[DataFrame] = []
        while (part := self.part(len(found))) is not None:
            found.append(part)
        return found

    def add(self, rows: DataFrame, n: int) -> DataFrame:
        """Land ``rows`` as part n, each with a new key above all keys in use."""
        key = (F.lit(self.last_key + 1) + F.monotonically_increasing_id()).alias(self.key)
        staged = files.staging_path(self._path(n))
        rows.select(key, *self.schema.fieldNames()[1:]).write.mode("error").parquet(staged)
        files.swap_in(self.cat.spark, staged, self._path(n))
        part = self.part(n)
        self.last_key = max(self.last_key, scalar(part, F.max(self.key)) or 0)
        return part


def _union(parts: list[DataFrame], like: Answers) -> DataFrame:
    return reduce(DataFrame.unionByName, parts) if parts else tables.empty(like.cat.spark, like.schema)


# --- pages --------------------------------------------------------------------------------

def pages_fetch_run(spark: SparkSession, root: str, as_of: dt.datetime | None = None, warehouse: str | None = None,
                    ask: fetch.PageCalls | None = None, lists: DataFrame | None = None) -> DataFrame:
    """Request every page of the day's lists, popular titles and change feed and land each answer.

    ``lists`` (``account_id, endpoint``) defaults to the lists with landed pages of the run day,
    ``ask`` to those landed answers (see ``operators.fetch``), and the run time to the last landed
    request. Every list is read by its paging rule and ends with its first page that is not good;
    lists that ended so are stored as a side table. Returns the landed answers of this run time.
    """
    cat = Catalogue(spark, root, warehouse, "pages_fetch_run")
    landed = tables.landed(spark, root, "page_responses")
    if as_of is None:
        as_of = last_request(landed)
    day = day_of(as_of)
    if lists is None:
        lists = landed.where(F.col("run_date") == F.lit(day))
    answers = Answers(cat, "page_responses", as_of)
    region = F.when(F.col("endpoint").isin(*REGIONAL), REGION)

    def land(rows: DataFrame, n: int) -> DataFrame:
        raw = f"{cat.warehouse}/_staging/pages-{uuid.uuid4().hex[:12]}"
        rows.write.mode("error").parquet(raw)
        kept = fetch.kept_answers(spark.read.schema(fetch.PAGE).parquet(raw), paging_rule())
        part = answers.add(kept.withColumn("region", region), n)
        files.delete_own(spark, raw)
        return part

    runs = lists.select("account_id", "endpoint", F.lit(day).alias("run_date"))
    waves = fetch.read_in_waves(runs, ask or fetch.replayed_pages(landed), paging_rule(), POPULAR_PAGES, answers.part, land)
    out = _union(waves, answers)
    broken = out.where(~answer_facts(F.col("status"), F.col("body")).getField("good")).select(*RUN_KEYS, "page", "status")
    tables.replace_table(spark, broken, f"{cat.path('page_fetch_failures')}/{answers.label}", broken.schema)
    return out.select("response_id", "endpoint", "account_id", "page", "region", "status", "body")


def last_request(pages: DataFrame) -> dt.datetime:
    """The last request of the newest run day, as the run time of a job that is given none."""
    day = latest_run_day(pages)
    if day is None:
        raise ValueError("no landed pages: give the run time")
    last = latest_request(pages, None, day)
    return last if day_of(last) == day else dt.datetime.combine(day, dt.time())


# --- documents ----------------------------------------------------------------------------

def _planned(cat: Catalogue, as_of: dt.datetime, label: str) -> DataFrame:
    """The ids of a run, stored once so that a second start asks for the same ones."""
    path = f"{cat.warehouse}/runs/details_fetch/{label}"
    if not files.exists(cat.spark, path):
        backlog = missing_keys(cat.read("id_history"), cat.read("movie_details"), "id")
        changed = changed_ids(cat.read("page_responses"), day_of(as_of)).select("id")
        staged = files.staging_path(path)
        backlog.unionByName(changed).distinct().write.mode("error").parquet(staged)
        files.swap_in(cat.spark, staged, path)
    return cat.spark.read.schema("id BIGINT").parquet(path)


def _load(cat: Catalogue, answers: DataFrame, as_of: dt.datetime) -> None:
    """Store each id's outcome, decided by its last call, and merge the accepted documents."""
    last = latest_per_key(answers, ["movie_id"], [F.col("attempt").desc()])
    judged = documents.classify(last)
    path = cat.path("lookup_outcomes")
    outcomes = judged.select(F.col("movie_id").alias("id"), "outcome", "status", "request_id", "reason", ts(as_of).alias("run_time"))
    stored = tables.read_table(cat.spark, path, outcomes.schema).select("request_id")
    open_ones = outcomes.join(stored, "request_id", "left_anti").select(*outcomes.columns)
    if open_ones.isEmpty():
        return
    # Several ids may be answered with the same movie; the answer to its own id comes first.
    flat = documents.flatten(last, carry=("movie_id",))
    own = [(F.col("movie_id") == F.col("id")).desc(), F.col("movie_id").desc()]
    store_changed(cat, latest_per_key(flat, ["id"], own).select(*DESCRIPTIVE), as_of)
    tables.append_table(open_ones, path)


def details_fetch_run(spark: SparkSession, root: str, as_of: dt.datetime | None = None, warehouse: str | None = None,
                      lookup: fetch.Lookup | None = None, batch_size: int = 100_000) -> DataFrame:
    """Look up every new or changed movie, land each answer and load the good ones into bronze.

    Asked for are the ids of the key universe without details and those in the run day's change
    feed. ``lookup`` defaults to the landed answers (see ``operators.fetch``), the run time to the
    newest day's last change-feed request. Ids are asked for in batches, each landed before the
    next; started again with the same run time, the job calls no id whose answers have landed.
    Known movies keep their first load stamp. Returns the landed answers of this run time.
    """
    cat = Catalogue(spark, root, warehouse, "details_fetch_run")
    if as_of is None:
        pages = cat.read("page_responses")
        day = latest_run_day(pages, "movie_changes")
        as_of = latest_request(pages, "movie_changes", day) if day else dt.datetime(1970, 1, 1)
    answers = Answers(cat, "detail_responses", as_of)
    lookup = lookup or fetch.replayed_documents(tables.landed(spark, root, "detail_responses"))
    parts = answers.parts()
    answered = _union(parts, answers).select(F.col("movie_id").alias("id"))
    waiting = _planned(cat, as_of, answers.label).join(answered, "id", "left_anti")
    batches = -(-waiting.count() // batch_size)
    for n in range(batches):
        batch = waiting.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == n)
        parts.append(answers.add(lookup(batch), len(parts)))
    out = _union(parts, answers)
    _load(cat, out, as_of)
    return out.select("request_id", "movie_id", "attempt", "status", "body")
