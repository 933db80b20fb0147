"""Where a job finds its tables and where it writes them."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators.relational import scalar
from reelhouse.session import apply_settings, new_run_dir
from reelhouse.sources import files, tables

# Layer of each table that jobs publish.
LAYERS = {
    "id_history": "bronze",
    "movie_details": "bronze",
    "popular_history": "bronze",
    "lookup_outcomes": "bronze",
    "quarantine": "bronze",
    "details_silver": "silver",
    "duplicate_audit": "silver",
    "popular_silver": "silver",
    "favorites_silver": "silver",
    "now_playing_silver": "silver",
    "rated_silver": "silver",
    "watchlist_silver": "silver",
    "movie_dim": "gold",
    "movie_facts": "gold",
    "popular_gold": "gold",
    "watchlist_gold": "gold",
    "tv_shows": "gold",
    "movie_report": "gold",
}


#: Tables that the jobs keep themselves, so that a first run finds none.
STATE_TABLES = frozenset({
    "id_history", "movie_details", "details_silver", "movie_dim", "movie_facts", "popular_history", "source_registry", "list_snapshots",
})


#: Landed answers of the service: those under ``root``, and those that jobs have asked for since.
ANSWERS = frozenset({"detail_responses", "page_responses"})


class Catalogue:
    """Landed tables under ``root`` and published tables under ``warehouse``."""

    def __init__(self, spark: SparkSession, root: str, warehouse: str | None = None, run_name: str = "run"):
        apply_settings(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self._warehouse = warehouse.rstrip("/") if warehouse else None
        self._run_name = run_name
        self._made: list[str] = []

    @property
    def warehouse(self) -> str:
        if self._warehouse is None:
            self._warehouse = new_run_dir(self.spark, self._run_name)
        return self._warehouse

    @property
    def has_warehouse(self) -> bool:
        """Whether a warehouse folder was given or already created for this run."""
        return self._warehouse is not None

    def path(self, name: str) -> str:
        """Folder of a published table."""
        return f"{self.warehouse}/{LAYERS.get(name, 'bronze')}/{name}"

    def published(self, name: str) -> bool:
        return self.has_warehouse and files.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """The published table when there is one, else the landed copy.

        A state table that exists in neither place starts empty; an absent input fails. Landed
        answers are read from both places, as jobs only add to them.
        """
        if name in ANSWERS:
            rows = tables.landed(self.spark, self.root, name)
            more = tables.read_table(self.spark, self.path(name), schemas.TABLES[name]) if self.published(name) else None
            return rows if more is None else rows.unionByName(more)
        if self.published(name):
            return tables.read_table(self.spark, self.path(name), schemas.TABLES[name])
        if name in STATE_TABLES and not files.exists(self.spark, f"{self.root}/{name}.parquet"):
            return tables.empty(self.spark, schemas.TABLES[name])
        return tables.landed(self.spark, self.root, name)

    def new_folder(self, name: str) -> str:
        """A fresh folder for intermediate results of this run."""
        path = f"{self.warehouse}/runs/{name}-{uuid.uuid4().hex[:12]}"
        self._made.append(path)
        return path

    def land(self, df: DataFrame, name: str) -> DataFrame:
        """Store an intermediate result once, so that later steps don't compute it again."""
        return tables.land(df, self.new_folder(name))

    def drop_intermediate(self) -> None:
        """Delete what this run made with ``new_folder`` and ``land``, once no result reads it any more."""
        while self._made:
            files.delete_own(self.spark, self._made.pop())

    def snapshots_root(self) -> str:
        return f"{self.warehouse}/bronze/list_snapshots_csv"

    def registry_path(self, kind: str) -> str:
        return f"{self.warehouse}/bronze/registry_{kind}"


def latest_run_day(responses: DataFrame, endpoint: str | None = None) -> dt.date | None:
    """The newest run day landed for an endpoint (any endpoint when None)."""
    rows = responses if endpoint is None else responses.where(F.col("endpoint") == endpoint)
    return scalar(rows, F.max("run_date"))


_EPOCH = dt.datetime(1970, 1, 1)


def latest_request(responses: DataFrame, endpoint: str | None, day: dt.date) -> dt.datetime | None:
    """The time (naive UTC) of the last landed request of an endpoint's run day (any endpoint when None)."""
    rows = responses.where(F.col("run_date") == F.lit(day))
    if endpoint is not None:
        rows = rows.where(F.col("endpoint") == endpoint)
    return max_time(rows, "requested_at")


def max_time(df: DataFrame, column: str) -> dt.datetime | None:
    """The greatest value of a timestamp column as a naive UTC datetime.

    Read as epoch microseconds so the value does not depend on the Python process's zone.
    """
    micros = scalar(df, F.unix_micros(F.max(column)))
    return None if micros is None else _EPOCH + dt.timedelta(microseconds=micros)


def naive_utc(value: dt.datetime) -> dt.datetime:
    """A run time as naive UTC."""
    return value if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def ts(value: dt.datetime) -> Column:
    """A timestamp literal from a naive UTC (or zone-aware) datetime."""
    micros = (naive_utc(value) - _EPOCH) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def day_of(value: dt.datetime) -> dt.date:
    """UTC calendar day of a run time."""
    return naive_utc(value).date()
