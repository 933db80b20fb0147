"""Landed movie documents: validation, flattening and lookup outcomes.

A body is parsed once into a ``map<string, string>`` of its top-level keys. That keeps
an *absent* key apart from an explicit JSON ``null`` (numeric fields default to 0 only
when absent), and any non-object or cut-off body parses to NULL. Nested parts
(collection, genres) are parsed from their own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions import join_names, lenient_double, strict_date, whole_number
from reelhouse.operators.relational import latest_per_key

DOC_MAP = T.MapType(T.StringType(), T.StringType())
COLLECTION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("poster_path", T.StringType()),
    T.StructField("backdrop_path", T.StringType()),
])
GENRES = T.ArrayType(T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]))

# Reasons a status-200 document is rejected, in the order they are tested.
REASONS = ("unparsable", "empty", "no_id", "null_id", "adult", "nameless_genre")
# Answer classes of a lookup.
OUTCOMES = ("ok", "not_found", "skipped", "failed")
# Rejections that mean "nothing to load" rather than a broken answer.
SKIP_REASONS = ("empty", "no_id", "null_id", "adult")

WHOLE_FIELDS = ("budget", "revenue", "runtime", "vote_count")
DOUBLE_FIELDS = ("popularity", "vote_average")


def parse(body: Column) -> Column:
    """Top-level keys of a JSON object as text; NULL when the body is not an object."""
    return F.from_json(body, DOC_MAP)


def rejection(doc: Column) -> Column:
    """The first reason a parsed document is rejected, NULL when it is accepted."""
    genres = F.from_json(doc.getItem("genres"), GENRES)
    nameless = F.coalesce(F.exists(genres, lambda g: g.isNull() | g.getField("name").isNull()), F.lit(False))
    return (
        F.when(doc.isNull(), F.lit("unparsable"))
        .when(F.size(doc) == 0, F.lit("empty"))
        .when(~F.map_contains_key(doc, "id"), F.lit("no_id"))
        .when(whole_number(doc.getItem("id")).isNull(), F.lit("null_id"))
        .when(F.coalesce(F.lower(doc.getItem("adult")) == "true", F.lit(False)), F.lit("adult"))
        .when(nameless, F.lit("nameless_genre"))
    )


def outcome(status: Column, reason: Column) -> Column:
    """Answer class of one response: ok, not_found, skipped or failed."""
    return (
        F.when((status == 200) & reason.isNull(), F.lit("ok"))
        .when(status == 404, F.lit("not_found"))
        .when((status == 200) & reason.isin(*SKIP_REASONS), F.lit("skipped"))
        .otherwise(F.lit("failed"))
    )


def bind(value: Column, fn) -> Column:
    """Evaluate ``value`` once per row and pass it to ``fn`` as a lambda variable.

    A parsed document is used by many expressions; binding it keeps Catalyst from
    copying the parse into each of them (or into a filter pushed below the parse).
    """
    return F.transform(F.array(value), fn)[0]


def rows_where(df: DataFrame, predicate) -> DataFrame:
    """Rows of ``df`` for which ``predicate(row struct)`` holds.

    Written as an explode over a filtered one-element array so that the predicate is
    evaluated on the already computed columns instead of being pushed below the
    projection that computes them (which would re-run an expensive parse).
    """
    packed = F.filter(F.array(F.struct(*[F.col(c) for c in df.columns])), predicate)
    return df.select(F.explode(packed).alias("__row")).select("__row.*")


def _with_default(doc: Column, key: str, value: Column, default) -> Column:
    return F.when(F.map_contains_key(doc, key), value).otherwise(F.lit(default))


def _flat_struct(parts: Column) -> Column:
    doc, coll, genres = parts.getField("m"), parts.getField("c"), parts.getField("g")
    get = doc.getItem
    whole = {k: _with_default(doc, k, whole_number(get(k)), 0).cast("bigint") for k in WHOLE_FIELDS}
    double = {k: _with_default(doc, k, lenient_double(get(k)), 0.0).cast("double") for k in DOUBLE_FIELDS}
    return F.struct(
        whole_number(get("id")).alias("id"),
        get("backdrop_path").alias("backdrop_path"),
        whole_number(coll.getField("id")).alias("id_collection"),
        coll.getField("name").alias("name_collection"),
        coll.getField("poster_path").alias("poster_path_collection"),
        coll.getField("backdrop_path").alias("backdrop_path_collection"),
        whole["budget"].alias("budget"),
        join_names(genres).alias("genres_name"),
        get("homepage").alias("homepage"),
        get("imdb_id").alias("imdb_id"),
        get("original_language").alias("original_language"),
        get("original_title").alias("original_title"),
        get("overview").alias("overview"),
        double["popularity"].alias("popularity"),
        get("poster_path").alias("poster_path"),
        strict_date(get("release_date")).alias("release_date"),
        whole["revenue"].alias("revenue"),
        whole["runtime"].alias("runtime"),
        get("status").alias("status"),
        get("title").alias("title"),
        double["vote_average"].alias("vote_average"),
        whole["vote_count"].alias("vote_count"),
    )


FLAT_NAMES = (
    "id", "backdrop_path", "id_collection", "name_collection", "poster_path_collection",
    "backdrop_path_collection", "budget", "genres_name", "homepage", "imdb_id", "original_language",
    "original_title", "overview", "popularity", "poster_path", "release_date", "revenue", "runtime",
    "status", "title", "vote_average", "vote_count",
)


def flattened(doc: Column) -> Column:
    """The 22 bronze descriptive columns of an accepted document as one struct.

    The collection and genre parts are parsed once each.
    """
    parts = F.struct(
        doc.alias("m"),
        F.from_json(doc.getItem("belongs_to_collection"), COLLECTION).alias("c"),
        F.from_json(doc.getItem("genres"), GENRES).alias("g"),
    )
    return bind(parts, _flat_struct)


def classify(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body), ``reason`` (rejection of a 200 body) and ``outcome``.

    The body is parsed once per row.
    """
    status = F.col("status")
    checked = bind(
        parse(F.col("body")),
        lambda d: F.struct(d.alias("doc"), F.when(status == 200, rejection(d)).alias("reason")),
    )
    out = responses.withColumn("__checked", checked)
    out = out.select(*responses.columns, F.col("__checked.doc").alias("doc"), F.col("__checked.reason").alias("reason"))
    return out.withColumn("outcome", outcome(status, F.col("reason")))


def accepted(classified: DataFrame) -> DataFrame:
    """Classified rows whose outcome is ok."""
    return rows_where(classified, lambda r: r.getField("outcome") == "ok")


def flatten(responses: DataFrame, carry: tuple[str, ...] = ("request_id", "movie_id")) -> DataFrame:
    """Accepted documents (status 200, valid) flattened to the bronze descriptive columns."""
    ok = accepted(documents_only(classify(responses), carry))
    return ok.select(*carry, flattened(F.col("doc")).alias("__flat")).select(*carry, "__flat.*")


def documents_only(classified: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    """Keep the carried columns with the parsed document and its outcome."""
    return classified.select(*carry, "doc", "outcome")


def latest_responses(responses: DataFrame) -> DataFrame:
    """The latest landed response of each movie id (greatest requested_at, then request_id).

    Ranking by key lets Spark keep only each map task's top row per id before the shuffle,
    so a movie id holding a large share of all lookups does not overload one task.
    """
    return latest_per_key(
        responses, ["movie_id"], [F.col("requested_at").desc_nulls_last(), F.col("request_id").desc_nulls_last()]
    )
