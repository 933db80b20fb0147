"""Asking a service for documents and pages, and deciding which pages to ask for next.

The library has no HTTP client of its own. A job takes a *lookup* or a *page call*: a function
from a DataFrame of what to ask for to a DataFrame of answers. ``document_calls`` and
``page_calls`` make one from a function that asks for a single document or page (for example
one wrapping an authenticated session); ``replayed_documents`` and ``replayed_pages`` answer
from landed responses, to repeat a day without the service.

Asking has side effects, so a job writes the answers before it uses them; everything
downstream reads landed rows. Answers pass through the tasks in small batches, however many a
task asks for.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.paging import RUN_KEYS, answer_facts
from reelhouse.operators.relational import latest_per_key, newest_first
from reelhouse.session import new_run_dir

DocumentFetch = Callable[[int], tuple[int | None, str | None]]
PageFetch = Callable[[int, str, dt.date, int], tuple[int | None, str | None]]
#: Ids (``id``) to ask for, and the answers in the columns of ``LOOKUP``.
Lookup = Callable[[DataFrame], DataFrame]
#: Pages (``RUN_KEYS, page``) to ask for, and the answers in the columns of ``PAGE``.
PageCalls = Callable[[DataFrame], DataFrame]

LOOKUP = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
PAGE = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
# HTTP status meaning "too many requests": retried once after ``backoff`` seconds.
RATE_LIMITED = 429
#: Answers that a task holds before it passes them on.
HELD = 64


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _batches(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == HELD:
            yield pd.DataFrame(held, columns=columns)
            held = []
    if held:
        yield pd.DataFrame(held, columns=columns)


def fetch_documents(keys: DataFrame, fetch: DocumentFetch, partitions: int, pause: float = 0.0,
                    backoff: float = 0.0) -> DataFrame:
    """One row per request for each id in ``keys`` (column ``id``).

    A rate-limited answer is retried once; both attempts are returned (attempt 1 and 2).
    A fetch that raises gives a NULL status and body. The request rate is the number of
    partitions times the rate of a task, which waits ``pause`` seconds between requests.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            for movie_id in batch["id"].tolist():
                for attempt in (1, 2):
                    try:
                        status, body = fetch(int(movie_id))
                    except Exception:
                        status, body = None, None
                    yield movie_id, _now(), attempt, status, body
                    if pause:
                        time.sleep(pause)
                    if status != RATE_LIMITED:
                        break
                    if backoff:
                        time.sleep(backoff)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _batches(ask(batches), LOOKUP.fieldNames())

    return keys.select("id").where(F.col("id").isNotNull()).repartition(partitions).mapInPandas(run, LOOKUP)


def document_calls(fetch: DocumentFetch, partitions: int, pause: float = 0.0, backoff: float = 0.0) -> Lookup:
    """A lookup that asks ``fetch`` for each id."""
    return lambda keys: fetch_documents(keys, fetch, partitions, pause, backoff)


def page_calls(fetch_page: PageFetch, partitions: int, pause: float = 0.0) -> PageCalls:
    """Page calls that ask ``fetch_page`` for each page; one that raises gives a NULL status and body."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                try:
                    status, body = fetch_page(int(r.account_id), r.endpoint, r.run_date, int(r.page))
                except Exception:
                    status, body = None, None
                yield r.account_id, r.endpoint, r.run_date, _now(), int(r.page), status, body
                if pause:
                    time.sleep(pause)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _batches(ask(batches), PAGE.fieldNames())

    return lambda calls: calls.select(*RUN_KEYS, "page").repartition(partitions).mapInPandas(run, PAGE)


def replayed_documents(responses: DataFrame) -> Lookup:
    """A lookup that answers from landed responses.

    Call n for an id gets the newest landed answer to an n-th attempt, or none. As with a live
    service, only a rate-limited first answer leads to a second call.
    """

    def ask(keys: DataFrame) -> DataFrame:
        ids = keys.select(F.col("id").alias("movie_id")).where(F.col("movie_id").isNotNull())
        landed = responses.where(F.col("attempt").isin(1, 2)).join(ids, "movie_id", "left_semi")
        newest = latest_per_key(landed, ["movie_id", "attempt"], newest_first("requested_at", "request_id"))
        newest = newest.select("movie_id", "attempt", "status", "body")
        first = ids.withColumn("attempt", F.lit(1)).join(newest, ["movie_id", "attempt"], "left")
        limited = first.where(F.col("status") == RATE_LIMITED).select("movie_id", F.lit(2).alias("attempt"))
        answers = first.unionByName(limited.join(newest, ["movie_id", "attempt"], "left"))
        return answers.select("movie_id", F.current_timestamp().alias("requested_at"), "attempt", "status", "body")

    return ask


def replayed_pages(responses: DataFrame) -> PageCalls:
    """Page calls that answer from landed responses.

    A page gets its latest status-200 answer, else its latest one, else none.
    """

    def ask(calls: DataFrame) -> DataFrame:
        keys = [*RUN_KEYS, "page"]
        wanted = responses.join(calls.select(*keys), keys, "left_semi")
        order = [F.coalesce(F.col("status") == 200, F.lit(False)).desc(), *newest_first("requested_at", "response_id")]
        best = latest_per_key(wanted, keys, order).select(*keys, "status", "body")
        answers = calls.select(*keys).join(best, keys, "left")
        return answers.select(*RUN_KEYS, F.current_timestamp().alias("requested_at"), "page", "status", "body")

    return ask


def first_pages(runs: DataFrame, rule: Column, max_pages: int) -> DataFrame:
    """What to ask for first: all pages of a fixed list, page 1 of any other."""
    last = F.when(rule == "fixed", F.lit(max_pages)).otherwise(F.lit(1))
    return runs.select(*RUN_KEYS).distinct().withColumn("page", F.explode(F.sequence(F.lit(1), last)))


def kept_answers(wave: DataFrame, rule: Column) -> DataFrame:
    """The answers of a wave up to the one that ends each list.

    A list ends with its first page that is not good. A list read until empty also ends with
    its first empty page or the page that reaches its own ``total_pages``.
    """
    facts = answer_facts(F.col("status"), F.col("body"))
    judged = wave.select(*RUN_KEYS, "page", facts.alias("f"))
    stops = (F.col("f.items") == 0) | (F.col("page") >= F.coalesce("f.total_pages", F.lit(1)))
    ends = judged.where(~F.col("f.good") | ((rule == "until_empty") & stops))
    end = ends.groupBy(*RUN_KEYS).agg(F.min("page").alias("end"))
    return wave.join(end, RUN_KEYS, "left").where(F.col("end").isNull() | (F.col("page") <= F.col("end"))).drop("end")


def next_pages(wave: DataFrame, rule: Column) -> DataFrame:
    """What to ask for after a wave of kept answers; no rows when all lists have ended.

    Page 1 of a counted list tells all its other pages. A list read until empty may end before
    the page it claims to end with, so each wave at most doubles the pages read so far.
    """
    facts = answer_facts(F.col("status"), F.col("body"))
    last = wave.select(*RUN_KEYS, "page", facts.alias("f")).groupBy(*RUN_KEYS).agg(F.max_by(F.struct("page", "f"), "page").alias("last"))
    page, total = F.col("last.page"), F.coalesce("last.f.total_pages", F.lit(1))
    upto = F.when(rule == "until_empty", F.when(F.col("last.f.items") > 0, F.least(total, page * 2)))
    upto = upto.when((rule == "counted") & (page == 1), total)
    going = last.where(F.col("last.f.good")).select(*RUN_KEYS, (page + 1).alias("first"), upto.cast("int").alias("upto"))
    return going.where(F.col("first") <= F.col("upto")).select(*RUN_KEYS, F.explode(F.sequence("first", "upto")).alias("page"))


def read_in_waves(runs: DataFrame, ask: PageCalls, rule: Column, max_pages: int, wave_of: Callable[[int], DataFrame | None],
                  land: Callable[[DataFrame, int], DataFrame]) -> list[DataFrame]:
    """Ask for the pages of all lists, wave by wave; each landed wave decides the next one.

    ``land`` stores the answers of wave n and returns the kept ones, ``wave_of`` returns a wave
    that has landed before, so a run that was stopped goes on after its last whole wave.
    """
    waves: list[DataFrame] = []
    calls = first_pages(runs, rule, max_pages)
    while True:
        wave = wave_of(len(waves))
        if wave is None:
            if calls.isEmpty():
                return waves
            wave = land(ask(calls), len(waves))
        waves.append(wave)
        calls = next_pages(wave, rule)


def fetch_pages(runs: DataFrame, fetch_page: PageFetch, partitions: int, rule: str = "counted",
                max_pages: int = 54, pause: float = 0.0, landing_dir: str | None = None) -> DataFrame:
    """The pages of each run (``account_id, endpoint, run_date``) under one paging rule.

    ``counted``: page 1 tells how many pages follow; ``fixed``: pages 1..``max_pages``;
    ``until_empty``: up to an empty page or the page reaching its ``total_pages``. A run ends
    with its first page that is not good. Waves are stored in a new folder under
    ``landing_dir`` (the shared run folder when it is omitted).
    """
    spark = runs.sparkSession
    folder = f"{landing_dir.rstrip('/')}/pages-{uuid.uuid4().hex[:12]}" if landing_dir else new_run_dir(spark, "pages")

    def land(answers: DataFrame, n: int) -> DataFrame:
        answers.write.mode("error").parquet(f"{folder}/wave-{n}")
        return kept_answers(spark.read.schema(PAGE).parquet(f"{folder}/wave-{n}"), F.lit(rule))

    waves = read_in_waves(runs, page_calls(fetch_page, partitions, pause), F.lit(rule), max_pages, lambda n: None, land)
    return reduce(DataFrame.unionByName, waves) if waves else spark.createDataFrame([], PAGE)
