"""Account lists: daily bronze snapshots, provenance registry, silver and gold tables.

Each list endpoint is read page by page into a daily snapshot (one CSV folder per list
and day). Four movie lists and three TV lists tag the ids they contain in a provenance
registry (kind, id, first-seen day, sorted tag set). Silver tables reduce the stored
snapshot history: first and last seen, latest values, first appearance of a rating.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.functions import lenient_double, normalize_tags, strict_date, whole_number
from reelhouse.operators import paging
from reelhouse.operators.history import (
    day_sets, first_and_last, latest_new_value, membership_spells, replace_days, seen_range, value_changes,
)
from reelhouse.operators.merge import tag_registry
from reelhouse.operators.paging import item_field
from reelhouse.operators.relational import latest_per_key, scalar
from reelhouse.plans.catalogue import Catalogue, day_of, latest_run_day
from reelhouse.plans.paged import bad_runs, landing
from reelhouse.sources import csv, files, tables


@dataclass(frozen=True)
class ListSpec:
    """How one list endpoint becomes a daily snapshot."""

    name: str
    endpoint: str
    kind: str
    columns: tuple[str, ...]
    tagged: bool = True
    paging_rule: str = "counted"
    distinct_rows: bool = False
    day_column: str = "job_date"


MOVIE_COLUMNS = ("original_title", "title")
TV_COLUMNS = ("original_name", "name")
EPISODE_COLUMNS = (
    "show_id", "name", "overview", "runtime", "episode_number", "episode_type", "season_number",
    "vote_average", "vote_count", "rating", "still_path", "air_date",
)

# The nine list snapshots: list name, endpoint, registry kind, item columns and rules.
LISTS = {
    spec.name: spec
    for spec in (
        ListSpec("favorites", "favorite_movies", "movie", MOVIE_COLUMNS),
        ListSpec("now_playing", "now_playing_movies", "movie", MOVIE_COLUMNS),
        ListSpec("rated", "rated_movies", "movie", (*MOVIE_COLUMNS, "rating")),
        ListSpec("upcoming", "upcoming_movies", "movie", MOVIE_COLUMNS, paging_rule="until_empty", distinct_rows=True),
        ListSpec("watchlist", "watchlist_movies", "movie", MOVIE_COLUMNS, tagged=False),
        ListSpec("favorites_tv", "favorite_tv", "tv", TV_COLUMNS),
        ListSpec("rated_tv", "rated_tv", "tv", (*TV_COLUMNS, "rating")),
        ListSpec("watchlist_tv", "watchlist_tv", "tv", TV_COLUMNS),
        ListSpec("episodes", "rated_tv_episodes", "tv", EPISODE_COLUMNS, tagged=False, day_column="data_hora_execucao"),
    )
}
TAGGED = [s.name for s in LISTS.values() if s.tagged]
WHOLE_ITEM_FIELDS = {"show_id", "runtime", "episode_number", "season_number", "vote_count"}
DOUBLE_ITEM_FIELDS = {"rating", "vote_average"}


def kind_of(list_name: str) -> str:
    """Registry kind of a list: ``tv`` for names ending ``_tv``, else ``movie``."""
    return "tv" if list_name.endswith("_tv") else "movie"


def _typed(name: str):
    if name in WHOLE_ITEM_FIELDS:
        return whole_number(item_field(name)).alias(name)
    if name in DOUBLE_ITEM_FIELDS:
        return lenient_double(item_field(name)).alias(name)
    if name == "air_date":
        return strict_date(item_field(name)).alias(name)
    return item_field(name).alias(name)


def _read(responses: DataFrame, rule: str, endpoints, day: dt.date, keep: paging.Keep | None = None) -> paging.PagedRead:
    if rule == "until_empty":
        return paging.read_until_empty(responses, endpoints, day, keep)
    return paging.read_counted(responses, endpoints, day, keep)


def snapshot_from_items(items: DataFrame, spec: ListSpec, day: dt.date) -> DataFrame:
    """One snapshot row per item of a list's good runs on a day."""
    rows = items.where(F.col("endpoint") == spec.endpoint).select(
        "account_id", whole_number(item_field("id")).alias("id"), *[_typed(c) for c in spec.columns],
        F.lit(day).alias(spec.day_column),
    )
    return rows.distinct() if spec.distinct_rows else rows


def snapshot_rows(responses: DataFrame, spec: ListSpec, day: dt.date) -> DataFrame:
    """One snapshot row per item of each good run of a list on a day."""
    return snapshot_from_items(_read(responses, spec.paging_rule, spec.endpoint, day).items, spec, day)


def seen_tags(snapshot: DataFrame, spec: ListSpec) -> DataFrame:
    """The (kind, id, tag) rows a tagged list's snapshot adds to the registry."""
    return snapshot.where(F.col("id").isNotNull()).select(
        F.lit(spec.kind).alias("kind"), "id", F.lit(spec.name).alias("tag")
    ).distinct()


def file_schema(spec: ListSpec) -> T.StructType:
    """The columns of a list's files, which hold neither the list nor the day."""
    def kind(name: str) -> str:
        return "BIGINT" if name in WHOLE_ITEM_FIELDS else "DOUBLE" if name in DOUBLE_ITEM_FIELDS else "DATE" if name == "air_date" else "STRING"

    return schemas.ddl(", ".join(["account_id BIGINT", "id BIGINT", *[f"{c} {kind(c)}" for c in spec.columns]]))


def stored_lists(cat: Catalogue, days: list[dt.date] | None = None) -> DataFrame:
    """What the list jobs have stored (on some days), in the columns of the membership history.

    Episodes have a table of their own and aren't part of it.
    """
    out, root = tables.empty(cat.spark, schemas.LIST_SNAPSHOTS), cat.snapshots_root()
    for spec in (s for s in LISTS.values() if s.day_column == "job_date"):
        if not files.list_dirs(cat.spark, f"{root}/list_name={spec.name}"):
            continue
        schema = T.StructType([*file_schema(spec).fields, T.StructField("job_date", T.DateType())])
        rows = csv.read_snapshots(cat.spark, root, schema, list_name=spec.name, days=days)
        rating = F.col("rating") if "rating" in spec.columns else F.lit(None).cast("double")
        out = out.unionByName(rows.select(
            "account_id", "list_name", "job_date", "id", F.col(spec.columns[0]).alias("original_title"),
            F.col(spec.columns[1]).alias("title"), rating.alias("rating"),
        ))
    return out


#: The snapshots that list jobs have stored: whose, of which day, and by which run.
LIST_RUNS = schemas.ddl("list_name STRING, account_id BIGINT, job_date DATE, stored_by STRING")
RUN_KEY = ["list_name", "account_id", "job_date"]


def list_runs(cat: Catalogue) -> DataFrame:
    """The good runs whose snapshots are stored; an empty list has a run, too."""
    return tables.read_table(cat.spark, cat.path("list_runs"), LIST_RUNS)


def stored_snapshots(cat: Catalogue) -> DataFrame:
    """The membership history with the days that the list jobs have stored since.

    An account's stored run replaces its rows of that list and day, even by an empty list; an
    account whose run was bad keeps them.
    """
    history = cat.read("list_snapshots")
    if not cat.has_warehouse or not files.exists(cat.spark, cat.snapshots_root()):
        return history
    return history.join(list_runs(cat).select(*RUN_KEY), RUN_KEY, "left_anti").select(*history.columns).unionByName(stored_lists(cat))


def _store_snapshot(cat: Catalogue, spec: ListSpec, snapshot: DataFrame, good: DataFrame, day: dt.date) -> None:
    """Write a list's snapshot of a day; accounts without a good run keep what the day held before."""
    folder = f"{cat.snapshots_root()}/list_name={spec.name}/day={day:%Y%m%d}"
    if files.exists(cat.spark, folder):
        earlier = csv.read_csv(cat.spark, folder, file_schema(spec)).join(good.select("account_id"), "account_id", "left_anti")
        snapshot = snapshot.unionByName(earlier.withColumn(spec.day_column, F.lit(day)))
    csv.write_snapshots(cat.spark, snapshot.withColumn("list_name", F.lit(spec.name)), cat.snapshots_root(),
                        day_col=spec.day_column, replaces=(spec.name, day))


def _store_runs(cat: Catalogue, specs: list[ListSpec], runs: DataFrame, day: dt.date) -> None:
    """Note the good runs of a day, and report its bad ones in a side table."""
    names = F.create_map(*[F.lit(x) for s in specs for x in (s.endpoint, s.name)])
    good = runs.where("good").select(
        names[F.col("endpoint")].alias("list_name"), "account_id", F.lit(day).alias("job_date"), F.lit(uuid.uuid4().hex).alias("stored_by")
    )
    layout = tables.Layout("day", lambda: F.col("job_date"))
    earlier = list_runs(cat).where(F.col("job_date") == F.lit(day)).join(good, RUN_KEY, "left_anti").select(*good.columns)
    tables.rewrite_partitions(cat.spark, earlier.unionByName(good), cat.path("list_runs"), LIST_RUNS, layout, [day])
    bad = bad_runs(runs)
    by_endpoint = tables.Layout("list_endpoint", lambda: F.col("endpoint"))
    tables.rewrite_partitions(cat.spark, bad, f"{cat.path('paged_bad_runs')}/lists/{day}", bad.schema, by_endpoint, [s.endpoint for s in specs])


def _registry(cat: Catalogue, kind: str) -> DataFrame:
    """The stored registry of a kind; the landed registry seeds a warehouse without one.

    The typed copy is read where there is one, as CSV does not tell blank text from NULL.
    """
    path = cat.registry_path(kind)
    if cat.has_warehouse and files.exists(cat.spark, f"{path}_typed"):
        return tables.read_table(cat.spark, f"{path}_typed", schemas.SOURCE_REGISTRY)
    if cat.has_warehouse and files.exists(cat.spark, path):
        return csv.read_state_or_empty(cat.spark, path, schemas.SOURCE_REGISTRY)
    return cat.read("source_registry").where(F.col("kind") == kind)


def _store_registry(cat: Catalogue, rows: DataFrame, kind: str) -> None:
    """Replace the stored registry of a kind: its CSV state and the typed copy beside it."""
    csv.write_state(cat.spark, rows, cat.registry_path(kind))
    tables.replace_table(cat.spark, rows, f"{cat.registry_path(kind)}_typed", schemas.SOURCE_REGISTRY)


def _run_day(cat: Catalogue, responses: DataFrame, endpoint: str | None, as_of: dt.datetime | None) -> dt.date:
    if as_of is not None:
        return day_of(as_of)
    day = latest_run_day(responses, endpoint)
    if day is None:
        raise ValueError("no landed pages")
    return day


def run_lists(cat: Catalogue, specs: list[ListSpec], day: dt.date) -> tuple[dict[str, DataFrame], DataFrame]:
    """Snapshot the given lists for a day, write them, and apply their tags to the registries.

    Lists sharing a paging rule are read in one pass and their items landed once; each
    snapshot is cut from those items. Good runs are noted and bad ones reported. Returns the
    snapshots by list name and the updated registries (both kinds touched), as computed. All
    tags of a kind are applied in one join and each registry is rewritten once.
    """
    responses = cat.read("page_responses")
    items, runs = {}, None
    for rule in sorted({s.paging_rule for s in specs}):
        endpoints = [s.endpoint for s in specs if s.paging_rule == rule]
        read = _read(responses, rule, endpoints, day, landing(cat))
        items[rule] = cat.land(read.items, f"items_{rule}")
        runs = read.runs if runs is None else runs.unionByName(read.runs)
    runs = cat.land(runs, "list_runs")
    snaps = {s.name: snapshot_from_items(items[s.paging_rule], s, day) for s in specs}
    for spec in specs:
        _store_snapshot(cat, spec, snaps[spec.name], runs.where(F.col("good") & (F.col("endpoint") == spec.endpoint)), day)
    _store_runs(cat, specs, runs, day)
    registries = []
    for kind in sorted({s.kind for s in specs if s.tagged}):
        tagged = [seen_tags(snaps[s.name], s) for s in specs if s.tagged and s.kind == kind]
        seen = tagged[0]
        for more in tagged[1:]:
            seen = seen.unionByName(more)
        updated = cat.land(tag_registry(_registry(cat, kind), seen, F.lit(day)), f"registry_{kind}")
        _store_registry(cat, updated, kind)
        registries.append(updated)
    registry = registries[0] if registries else None
    for more in registries[1:]:
        registry = registry.unionByName(more)
    return snaps, registry


def list_snapshot(spark: SparkSession, root: str, list_name: str, as_of: dt.datetime | None = None,
                  warehouse: str | None = None) -> DataFrame:
    """Snapshot one list for the run day, write it and tag the registry (tagged lists only)."""
    spec = LISTS[list_name]
    cat = Catalogue(spark, root, warehouse, f"{list_name}_snapshot")
    day = _run_day(cat, cat.read("page_responses"), spec.endpoint, as_of)
    snaps, _ = run_lists(cat, [spec], day)
    return snaps[list_name]


def favorites_bronze_snapshot(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                              warehouse: str | None = None) -> DataFrame:
    """Favorite movies of each account on the run day; tags ids ``favorites``."""
    return list_snapshot(spark, root, "favorites", as_of, warehouse)


def now_playing_bronze_snapshot(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                                warehouse: str | None = None) -> DataFrame:
    """Now-playing movies (region BR) on the run day; tags ids ``now_playing``."""
    return list_snapshot(spark, root, "now_playing", as_of, warehouse)


def rated_bronze_snapshot(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                          warehouse: str | None = None) -> DataFrame:
    """Rated movies with ratings on the run day; tags ids ``rated``."""
    return list_snapshot(spark, root, "rated", as_of, warehouse)


def upcoming_bronze_snapshot(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                             warehouse: str | None = None) -> DataFrame:
    """Upcoming movies read until an empty page, without repeated rows; tags ``upcoming``."""
    return list_snapshot(spark, root, "upcoming", as_of, warehouse)


def watchlist_bronze_snapshot(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                              warehouse: str | None = None) -> DataFrame:
    """Movie watchlist of each account on the run day; the registry is not touched."""
    return list_snapshot(spark, root, "watchlist", as_of, warehouse)


def tv_favorites_bronze_snapshot(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                                 warehouse: str | None = None) -> DataFrame:
    """Favorite TV shows on the run day; tags ``favorites_tv`` in the TV registry."""
    return list_snapshot(spark, root, "favorites_tv", as_of, warehouse)


def tv_rated_bronze_snapshot(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                             warehouse: str | None = None) -> DataFrame:
    """Rated TV shows with ratings on the run day; tags ``rated_tv``."""
    return list_snapshot(spark, root, "rated_tv", as_of, warehouse)


def tv_watchlist_bronze_snapshot(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                                 warehouse: str | None = None) -> DataFrame:
    """TV watchlist on the run day; tags ``watchlist_tv``."""
    return list_snapshot(spark, root, "watchlist_tv", as_of, warehouse)


def tv_episodes_bronze_snapshot(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                                warehouse: str | None = None) -> DataFrame:
    """Rated TV episodes with typed fields and a parsed air date; no registry update."""
    return list_snapshot(spark, root, "episodes", as_of, warehouse)


def lists_daily_run(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                    warehouse: str | None = None) -> DataFrame:
    """Run all nine list snapshots of a day and apply every registry tag in one pass.

    Returns both updated registries. The run day defaults to the newest landed run day.
    """
    cat = Catalogue(spark, root, warehouse, "lists_daily_run")
    day = _run_day(cat, cat.read("page_responses"), None, as_of)
    _, registry = run_lists(cat, list(LISTS.values()), day)
    return registry


# --- silver and gold from the stored snapshot history ------------------------------------

SILVER_LAYOUTS = {
    "favorites_silver": tables.by_month("last_date"),
    "now_playing_silver": tables.by_month("last_date"),
    "rated_silver": tables.by_month("rated_date"),
    "watchlist_silver": tables.by_month("last_date"),
}


def _list_rows(snapshots: DataFrame, *names: str) -> DataFrame:
    return snapshots.where(F.col("list_name").isin(*names))


def favorites_history(snapshots: DataFrame) -> DataFrame:
    """First and last snapshot day of each favorite title per account."""
    return seen_range(_list_rows(snapshots, "favorites"), ["account_id", "id", "title"], "job_date",
                      "add_date", "last_date")


def now_playing_history(snapshots: DataFrame) -> DataFrame:
    """Latest titles and last snapshot day of every movie seen now playing, per account."""
    rows = _list_rows(snapshots, "now_playing")
    latest = latest_per_key(rows, ["account_id", "id"], [
        F.col("job_date").desc_nulls_last(), F.col("title").desc_nulls_last(), F.col("original_title").desc_nulls_last()
    ])
    return latest.select("account_id", "id", "original_title", "title", F.col("job_date").alias("last_date"))


def rated_history(snapshots: DataFrame) -> DataFrame:
    """Per account and movie, the rating whose first appearance is newest."""
    rows = _list_rows(snapshots, "rated")
    chosen = latest_new_value(
        rows, ["account_id", "id"], ["original_title", "title", "rating"], "job_date", "rated_date",
        [F.col("rating").desc_nulls_last(), F.col("title").desc_nulls_last(), F.col("original_title").desc_nulls_last()],
    )
    return chosen.select("account_id", "id", "original_title", "title", "rating", "rated_date")


def watchlist_history(snapshots: DataFrame) -> DataFrame:
    """Latest title and last snapshot day of every movie ever on an account's watchlist."""
    rows = _list_rows(snapshots, "watchlist")
    latest = latest_per_key(rows, ["account_id", "id"], [F.col("job_date").desc_nulls_last(), F.col("title").desc_nulls_last()])
    return latest.select("account_id", "id", "title", F.col("job_date").alias("last_date"))


def _publish(cat: Catalogue, df: DataFrame, name: str, layout: tables.Layout) -> DataFrame:
    return tables.replace_table(cat.spark, df, cat.path(name), df.schema, layout)


def favorites_silver(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace the favorites silver table (partitioned by month of ``last_date``)."""
    cat = Catalogue(spark, root, warehouse, "favorites_silver")
    return _publish(cat, favorites_history(stored_snapshots(cat)), "favorites_silver", SILVER_LAYOUTS["favorites_silver"])


def now_playing_silver(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace the now-playing silver table."""
    cat = Catalogue(spark, root, warehouse, "now_playing_silver")
    return _publish(cat, now_playing_history(stored_snapshots(cat)), "now_playing_silver",
                    SILVER_LAYOUTS["now_playing_silver"])


def rated_silver(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace the rated silver table (partitioned by month of ``rated_date``)."""
    cat = Catalogue(spark, root, warehouse, "rated_silver")
    return _publish(cat, rated_history(stored_snapshots(cat)), "rated_silver", SILVER_LAYOUTS["rated_silver"])


def watchlist_silver(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace the watchlist silver table."""
    cat = Catalogue(spark, root, warehouse, "watchlist_silver")
    return _publish(cat, watchlist_history(stored_snapshots(cat)), "watchlist_silver",
                    SILVER_LAYOUTS["watchlist_silver"])


def watchlist_gold(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish the watchlist dimension (Portuguese names, unpartitioned)."""
    cat = Catalogue(spark, root, warehouse, "watchlist_gold")
    return _publish(cat, watchlist_dimension(watchlist_history(stored_snapshots(cat))), "watchlist_gold", tables.UNPARTITIONED)


def watchlist_dimension(silver: DataFrame) -> DataFrame:
    """The watchlist dimension, with Portuguese names."""
    return silver.select("account_id", "id", F.col("title").alias("titulo"), "last_date")


#: What tells one state of a list's member from another.
MEMBER = ["list_name", "account_id", "id", "original_title", "title", "rating"]
LIST_STATE = T.StructType([
    *[f for name in MEMBER for f in schemas.LIST_SNAPSHOTS.fields if f.name == name], T.StructField("days", T.ArrayType(T.DateType()))
])


def list_state(cat: Catalogue) -> DataFrame:
    """Each member's states with the days of each, brought up to date with the stored snapshots.

    The state is kept between runs, together with the list runs that it already holds. Only runs
    stored since then are read; a day that arrives late or is stored again replaces just itself.
    """
    spark, path = cat.spark, cat.path("list_state")
    runs = list_runs(cat)
    if files.exists(spark, path):
        state = spark.read.schema(LIST_STATE).parquet(f"{path}/members")
        runs_held = spark.read.schema(LIST_RUNS).parquet(f"{path}/runs")
        open_runs = runs.join(runs_held, [*RUN_KEY, "stored_by"], "left_anti")
    else:
        state, open_runs = day_sets(cat.read("list_snapshots"), MEMBER, "job_date"), runs
    open_runs = cat.land(open_runs.select(*RUN_KEY), "open_lists")
    days = [r.job_date for r in open_runs.select("job_date").distinct().collect()]
    new = stored_lists(cat, days).join(open_runs, RUN_KEY, "left_semi")
    staged = files.staging_path(path)
    replace_days(state, new, open_runs, MEMBER, RUN_KEY[:2], "job_date").write.parquet(f"{staged}/members")
    runs.write.parquet(f"{staged}/runs")
    files.swap_in(spark, staged, path)
    return spark.read.schema(LIST_STATE).parquet(f"{path}/members")


def silver_lists(snapshots: DataFrame) -> dict[str, DataFrame]:
    """The four silver tables of a membership history, by name."""
    return {
        "favorites_silver": favorites_history(snapshots),
        "now_playing_silver": now_playing_history(snapshots),
        "rated_silver": rated_history(snapshots),
        "watchlist_silver": watchlist_history(snapshots),
    }


def one_list_view(silver: dict[str, DataFrame]) -> DataFrame:
    """All silver tables as one: list_name, account_id, id, title, rating, first_date, last_date."""
    out = None
    for name, table in silver.items():
        first = next((c for c in ("add_date", "rated_date") if c in table.columns), None)
        rows = table.select(
            F.lit(name.removesuffix("_silver")).alias("list_name"), "account_id", "id", "title",
            (F.col("rating") if "rating" in table.columns else F.lit(None)).cast("double").alias("rating"),
            (F.col(first) if first else F.lit(None)).cast("date").alias("first_date"),
            (F.col("last_date") if "last_date" in table.columns else F.lit(None)).cast("date").alias("last_date"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def lists_publish_run(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                      warehouse: str | None = None) -> DataFrame:
    """Land the day's lists and publish the silver list tables and the watchlist dimension.

    All nine lists are stored and both registries updated; then the silver tables are made from
    the whole history, the day included. An account's bad or missing run leaves its stored rows.
    Returns the rows of the four silver tables. The run day defaults to the newest landed one.
    """
    cat = Catalogue(spark, root, warehouse, "lists_publish_run")
    run_lists(cat, list(LISTS.values()), _run_day(cat, cat.read("page_responses"), None, as_of))
    history = first_and_last(list_state(cat), MEMBER, "job_date")
    silver = {name: _publish(cat, rows, name, SILVER_LAYOUTS[name]) for name, rows in silver_lists(history).items()}
    _publish(cat, watchlist_dimension(silver["watchlist_silver"]), "watchlist_gold", tables.UNPARTITIONED)
    cat.drop_intermediate()
    return one_list_view(silver)


# --- list analytics ----------------------------------------------------------------------

def latest_ratings(snapshots: DataFrame) -> DataFrame:
    """The truly latest rating of each rated movie or show per account."""
    rows = _list_rows(snapshots, "rated", "rated_tv")
    latest = latest_per_key(rows, ["account_id", "list_name", "id"],
                            [F.col("job_date").desc_nulls_last(), F.col("rating").desc_nulls_last()])
    return latest.select("account_id", "list_name", "id", "rating", F.col("job_date").alias("last_date"))


def rated_latest_rating(spark: SparkSession, root: str) -> DataFrame:
    """Latest rating per account, list and id (unlike the first-appearance silver rule)."""
    return latest_ratings(Catalogue(spark, root).read("list_snapshots"))


def removed_members(snapshots: DataFrame) -> DataFrame:
    """Members last seen before their list's newest snapshot."""
    keys = ["account_id", "list_name"]
    newest = snapshots.groupBy(*keys).agg(F.max("job_date").alias("newest"))
    last = snapshots.groupBy(*keys, "id").agg(F.max("job_date").alias("last_date"))
    return last.join(newest, keys).where(F.col("last_date") < F.col("newest")).select(*keys, "id", "last_date")


def list_removed_titles(spark: SparkSession, root: str) -> DataFrame:
    """Members that have left a list."""
    return removed_members(Catalogue(spark, root).read("list_snapshots"))


def list_membership_spells(spark: SparkSession, root: str) -> DataFrame:
    """Continuous stays of each id on each list over the list's own snapshot days."""
    spells = membership_spells(Catalogue(spark, root).read("list_snapshots"), ["account_id", "list_name"], "id", "job_date")
    return spells.select("account_id", "list_name", "id", "spell_start", "spell_end",
                         F.col("snapshots").cast("long").alias("snapshots"))


def rating_changes(snapshots: DataFrame) -> DataFrame:
    """Every change of a rating on the rated lists, with the previous and new value."""
    keys = ["account_id", "list_name", "id"]
    daily = _list_rows(snapshots, "rated", "rated_tv").groupBy(*keys, "job_date").agg(F.max("rating").alias("rating"))
    return value_changes(daily, keys, "job_date", "rating", "old_rating", "new_rating")


def rating_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Rating change log of the rated lists."""
    return rating_changes(Catalogue(spark, root).read("list_snapshots"))


def newest_snapshot(snapshots: DataFrame, list_name: str) -> DataFrame:
    """Rows of each account's newest snapshot of a list."""
    rows = _list_rows(snapshots, list_name)
    newest = rows.groupBy("account_id").agg(F.max("job_date").alias("job_date"))
    return rows.join(newest, ["account_id", "job_date"], "left_semi")


def watchlist_playing(snapshots: DataFrame) -> DataFrame:
    """Movies on an account's current watchlist that are in its latest now-playing snapshot."""
    watch = newest_snapshot(snapshots, "watchlist").select("account_id", "id", F.col("job_date").alias("watchlist_date")).distinct()
    playing = newest_snapshot(snapshots, "now_playing").groupBy("account_id", "id").agg(
        F.max("title").alias("title"), F.max("job_date").alias("playing_date")
    )
    return watch.join(playing, ["account_id", "id"]).select("account_id", "id", "title", "watchlist_date", "playing_date")


def watchlist_now_playing(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist movies now playing, per account."""
    return watchlist_playing(Catalogue(spark, root).read("list_snapshots"))


def upcoming_details(snapshots: DataFrame, bronze: DataFrame) -> DataFrame:
    """Upcoming movies of each account's newest upcoming snapshot with bronze details."""
    upcoming = newest_snapshot(snapshots, "upcoming").groupBy("account_id", "id").agg(F.max("title").alias("title"))
    current = latest_per_key(
        bronze.where(F.col("id").isNotNull()), ["id"],
        [F.col("updated_date").desc_nulls_last(), F.col("job_date").desc_nulls_last(),
         F.col("release_date").desc_nulls_last(), F.col("runtime").desc_nulls_last(),
         F.col("genres_name").desc_nulls_last()],
    ).select("id", "release_date", "runtime", "genres_name", F.lit(True).alias("found"))
    joined = upcoming.join(current, "id", "left")
    return joined.select(
        "account_id", "id", "title", "release_date", "runtime", "genres_name",
        F.coalesce(F.col("found"), F.lit(False)).alias("has_details"),
    )


def upcoming_with_details(spark: SparkSession, root: str) -> DataFrame:
    """Latest upcoming snapshot enriched with release date, runtime and genres."""
    cat = Catalogue(spark, root)
    return upcoming_details(cat.read("list_snapshots"), cat.read("movie_details"))


# --- provenance registry -----------------------------------------------------------------

def snapshot_tags(snapshots: DataFrame) -> DataFrame:
    """(kind, id, tag, job_date) for every row of a tagged list."""
    rows = snapshots.where(F.col("list_name").isin(*TAGGED) & F.col("id").isNotNull())
    kind = F.when(F.col("list_name").endswith("_tv"), F.lit("tv")).otherwise(F.lit("movie"))
    return rows.select(kind.alias("kind"), "id", F.col("list_name").alias("tag"), "job_date")


def registry_merge(spark: SparkSession, root: str, list_name: str = "favorites", day: dt.date | None = None,
                   warehouse: str | None = None) -> DataFrame:
    """Add one list's tag and day to the registry rows of the ids it held on a day.

    The day defaults to the list's newest snapshot day. The registry of each kind is read
    from the stored state (the landed registry when there is none yet), updated, and
    rewritten safely. Returns the whole registry as computed.
    """
    cat = Catalogue(spark, root, warehouse, "registry_merge")
    rows = stored_snapshots(cat).where(F.col("list_name") == list_name)
    if day is None:
        day = scalar(rows, F.max("job_date"))
    seen = rows.where((F.col("job_date") == F.lit(day)) & F.col("id").isNotNull()).select(
        F.lit(kind_of(list_name)).alias("kind"), "id", F.lit(list_name).alias("tag")
    )
    registry = _registry(cat, "movie").unionByName(_registry(cat, "tv"))
    updated = cat.land(tag_registry(registry, seen, F.lit(day).cast("date")), "registry")
    for kind in ("movie", "tv"):
        _store_registry(cat, updated.where(F.col("kind") == kind), kind)
    return updated


def rebuild_registry(snapshots: DataFrame) -> DataFrame:
    """The registry replayed from every stored snapshot day, from empty.

    Replaying days in order only ever lowers the first-seen day and adds tags, so the end
    state is the earliest day and the sorted set of tags of each (kind, id): one
    aggregation, independent of day order, and a replayed day changes nothing.
    """
    return snapshot_tags(snapshots).groupBy("kind", "id").agg(
        F.min("job_date").alias("insertion_date"),
        F.array_join(F.array_sort(F.collect_set("tag")), ",").alias("source_types"),
    )


def registry_rebuild_from_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the provenance registry from the stored snapshot history."""
    return rebuild_registry(Catalogue(spark, root).read("list_snapshots"))


def registry_tag_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Registry with tag text cleaned to a canonical sorted comma list."""
    reg = Catalogue(spark, root).read("source_registry")
    return reg.select("kind", "id", "insertion_date", normalize_tags("source_types").alias("source_types"))


def tag_counts(registry: DataFrame) -> DataFrame:
    """Distinct ids and earliest first-seen day per kind and normalized tag."""
    pieces = F.array_distinct(F.filter(F.transform(F.split(F.col("source_types"), ",", -1), lambda x: F.trim(x)),
                                       lambda x: x != ""))
    tags = registry.select("kind", "id", "insertion_date", F.explode(pieces).alias("tag"))
    return tags.groupBy("kind", "tag").agg(
        F.count_distinct("id").cast("long").alias("ids"), F.min("insertion_date").alias("first_seen")
    )


def registry_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many registry ids carry each list tag, per kind."""
    return tag_counts(Catalogue(spark, root).read("source_registry"))


def registry_state_roundtrip(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the registry as semicolon CSV state and load it back."""
    cat = Catalogue(spark, root, warehouse, "registry_state")
    path = cat.registry_path("all")
    csv.write_state(spark, cat.read("source_registry"), path)
    return csv.read_state_or_empty(spark, path, schemas.SOURCE_REGISTRY)


def snapshot_csv_roundtrip(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write stored list snapshots as daily CSV folders and read them all back typed."""
    cat = Catalogue(spark, root, warehouse, "snapshot_csv")
    snaps = cat.read("list_snapshots")
    csv.write_snapshots(spark, snaps, cat.snapshots_root())
    file_schema = T.StructType([f for f in schemas.LIST_SNAPSHOTS.fields if f.name != "list_name"])
    back = csv.read_snapshots(spark, cat.snapshots_root(), file_schema)
    return back.select(*schemas.LIST_SNAPSHOTS.fieldNames())


def episode_ratings(responses: DataFrame) -> DataFrame:
    """Per account and rated episode, over every landed run day of the rated-episodes list.

    The latest rating (newest run day; ties: greatest rating), its show and name, the
    first and last day it was on the list, and on how many run days. Items without a
    whole-number id are left out.
    """
    read = paging.read_counted(responses, LISTS["episodes"].endpoint, None)
    rows = read.items.select(
        "account_id", "run_date", whole_number(item_field("id")).alias("id"),
        whole_number(item_field("show_id")).alias("show_id"), item_field("name").alias("name"),
        lenient_double(item_field("rating")).alias("rating"),
    ).where(F.col("id").isNotNull())
    latest = latest_per_key(rows, ["account_id", "id"], [
        F.col("run_date").desc_nulls_last(), F.col("rating").desc_nulls_last(),
        F.col("show_id").desc_nulls_last(), F.col("name").desc_nulls_last(),
    ]).select("account_id", "id", "show_id", "name", "rating")
    spans = rows.groupBy("account_id", "id").agg(
        F.min("run_date").alias("first_rated"), F.max("run_date").alias("last_rated"),
        F.count_distinct("run_date").cast("long").alias("snapshots"),
    )
    return latest.join(spans, ["account_id", "id"])


def tv_episode_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rated-episode history per account, built from the landed episode pages of all days."""
    return episode_ratings(Catalogue(spark, root).read("page_responses"))
