"""Profiles of the landed answers: which fields they hold, and estimates for figures they lack."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.relational import latest_per_key, newest_first
from reelhouse.plans.catalogue import Catalogue

JSON_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def field_types(body: str) -> set[tuple[str, str]]:
    """Path and type of every value below the root of a JSON object; none if the text isn't one."""
    try:
        root = json.loads(body, parse_int=float, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return set()
    found: set[tuple[str, str]] = set()
    open_values = [("", root)] if isinstance(root, dict) else []
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((name, JSON_TYPES[type(v)]) for name, v in inner)
        open_values += [(name, v) for name, v in inner if isinstance(v, (dict, list))]
    return found


def profile_fields(answers: DataFrame) -> DataFrame:
    """Bodies, first and last time for each source, field and type; ``answers`` has source, body, requested_at.

    Fields are counted within each Arrow batch, so only their counts are shuffled. A key repeated
    within one object counts with its last value. Bodies nested deeper than Python's JSON parser
    can read (about a thousand levels) are left out like broken ones.
    """
    schema = "source string, field string, type string, bodies long, first_seen long, last_seen long"
    names = ["source", "field", "type", "bodies", "first_seen", "last_seen"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str, str], tuple[int, int, int]] = {}
            for source, body, at in zip(*[column.to_pylist() for column in batch.columns]):
                for field, kind in field_types(body):
                    key = (source, field.encode("utf-8", "replace").decode(), kind)
                    n, first, last = seen.get(key, (0, at, at))
                    seen[key] = (n + 1, min(first, at), max(last, at))
            rows = [(*key, *value) for key, value in seen.items()]
            columns = zip(*rows) if rows else [[]] * len(names)
            types = [pa.string()] * 3 + [pa.int64()] * 3
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    parts = answers.select("source", "body", F.unix_micros("requested_at")).mapInArrow(run, schema)
    return parts.groupBy("source", "field", "type").agg(
        F.sum("bodies").alias("bodies"), F.timestamp_micros(F.min("first_seen")).alias("first_seen"),
        F.timestamp_micros(F.max("last_seen")).alias("last_seen"),
    )


def landed_field_profile(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Which fields and value types the service's answers hold, and since when."""
    cat = Catalogue(spark, root, warehouse)
    found = "status = 200 AND body IS NOT NULL"
    lookups = cat.read("detail_responses").where(found).select(F.lit("details").alias("source"), "body", "requested_at")
    pages = cat.read("page_responses").where(found).select(F.col("endpoint").alias("source"), "body", "requested_at")
    return profile_fields(lookups.unionByName(pages))


def estimate_revenue(movies: DataFrame) -> DataFrame:
    """Estimated revenue and profit of each movie; ``movies`` has id, orcamento (above 0) and receita.

    Revenue grows with the budget as a power of it. The line through the logarithms of all known
    pairs follows from five sums; a movie's own pair is taken out of them before its estimate.
    """
    known = F.coalesce(F.col("receita") > 0, F.lit(False))
    x, y = F.log(F.col("orcamento").cast("double")), F.log(F.when(known, F.col("receita")).cast("double"))
    terms = {"n": F.lit(1.0), "x": x, "y": y, "xx": x * x, "xy": x * y}
    totals = movies.where(known).agg(*[F.coalesce(F.sum(t), F.lit(0.0)).alias(name) for name, t in terms.items()]).first()
    n, sx, sy, sxx, sxy = [F.lit(totals[name]) - F.when(known, t).otherwise(0.0) for name, t in terms.items()]
    spread = sxx - sx * sx / n
    slope = F.when((n > 1.5) & (spread > 1e-9 * sxx), (sxy - sx * sy / n) / spread).otherwise(0.0)
    estimate = F.when(n > 0.5, F.exp(sy / n + slope * (x - sx / n)))
    return movies.select("id", "orcamento", "receita", estimate.alias("receita_estimada")).withColumn(
        "lucro", F.when(known, F.col("receita").cast("double")).otherwise(F.col("receita_estimada")) - F.col("orcamento")
    )


def revenue_estimate(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Estimate the revenue of released movies with a budget, for which the service may report none."""
    silver = Catalogue(spark, root, warehouse).read("details_silver")
    current = latest_per_key(silver, ["id"], newest_first("updated_date", *[c for c in silver.columns if c not in ("id", "updated_date")]))
    return estimate_revenue(current.where("status_lancamento = 'Released' AND orcamento > 0").select("id", "orcamento", "receita"))
