"""Silver details and the gold movie dimension and fact tables.

Silver is refreshed incrementally from bronze: only bronze rows at or after silver's
newest ``updated_date`` (its high-water mark) are read, the newest version of each id is
mapped to the Portuguese-named silver columns with full links, and matching silver rows
are replaced. The dimension is upserted from all of silver; the fact table gets one
measure snapshot per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions import prefixed, prefixed_if_present, utc_day
from reelhouse.operators import documents
from reelhouse.operators.merge import merge_partitions, replace_matching, require_unique, upsert
from reelhouse.operators.relational import duplicate_keys, latest_per_key
from reelhouse.plans.catalogue import Catalogue, day_of, max_time, ts
from reelhouse.sources import tables

# Link prefixes of the published catalogue: title pages and full-size images.
TITLE_PREFIX = "https://titles.cinedata.example/pt/title/"
IMAGE_PREFIX = "https://img.cinedata.example/t/p/original"

SILVER_LAYOUT = tables.by_day("job_date", cluster_by=("updated_date",))
DIM_LAYOUT = tables.by_day("updated_date", cluster_by=("id",))
FACT_LAYOUT = tables.by_day("job_date", cluster_by=("id",))
EPOCH = dt.datetime(1970, 1, 1)

DIM_COLUMNS = schemas.MOVIE_DIM.fieldNames()
FACT_MEASURES = ["votos", "media_votos", "popularidade"]


def newest_versions(bronze: DataFrame, mark: dt.datetime) -> DataFrame:
    """Bronze rows updated at or after ``mark``, newest per id.

    Ties on ``updated_date`` go to the row greatest in the remaining columns in table
    order, NULL lowest. ``mark`` is a literal, so the filter reaches the Parquet scan
    and row groups sorted by ``updated_date`` are skipped.
    """
    fresh = bronze.where(F.col("updated_date") >= ts(mark))
    others = [c for c in bronze.columns if c not in ("id", "updated_date")]
    order = [F.col("updated_date").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in others]
    return latest_per_key(fresh, ["id"], order)


def to_silver(rows: DataFrame, title_prefix: str = TITLE_PREFIX, image_prefix: str = IMAGE_PREFIX) -> DataFrame:
    """Map bronze columns to silver names, with full title and image links."""
    c = F.col
    return rows.select(
        c("id"),
        c("id_collection").alias("id_colecao"),
        prefixed_if_present(title_prefix, "imdb_id").alias("imdb_url"),
        c("original_title").alias("titulo_original"),
        c("title").alias("titulo"),
        c("name_collection").alias("nome_colecao"),
        c("genres_name").alias("generos"),
        c("overview").alias("sinopse"),
        c("runtime").alias("duracao"),
        c("budget").alias("orcamento"),
        c("revenue").alias("receita"),
        c("status").alias("status_lancamento"),
        c("release_date").alias("data_lancamento"),
        c("original_language").alias("idioma_original"),
        c("vote_count").alias("votos"),
        c("vote_average").alias("media_votos"),
        c("popularity").alias("popularidade"),
        prefixed(image_prefix, "backdrop_path").alias("url_backdrop"),
        prefixed(image_prefix, "backdrop_path_collection").alias("url_backdrop_colecao"),
        prefixed(image_prefix, "poster_path").alias("url_poster"),
        prefixed(image_prefix, "poster_path_collection").alias("url_poster_colecao"),
        c("homepage"),
        c("job_date"),
        c("updated_date"),
    )


def refresh_silver(silver: DataFrame, bronze: DataFrame, mark: dt.datetime | None,
                   title_prefix: str = TITLE_PREFIX, image_prefix: str = IMAGE_PREFIX) -> DataFrame:
    """New silver: rows of ids with a fresh bronze version replaced (every copy), new ids added."""
    source = to_silver(newest_versions(bronze, mark or EPOCH), title_prefix, image_prefix)
    return upsert(silver, source, ["id"], check_unique=False)


def details_silver_refresh(spark: SparkSession, root: str, title_prefix: str = TITLE_PREFIX,
                           image_prefix: str = IMAGE_PREFIX, warehouse: str | None = None) -> DataFrame:
    """Incrementally merge fresh bronze details into silver, then audit duplicate ids.

    The audit is written as a side table and never fails the run.
    """
    cat = Catalogue(spark, root, warehouse, "details_silver_refresh")
    silver = cat.read("details_silver")
    mark = max_time(silver, "updated_date")
    path = cat.path("details_silver")
    if not cat.published("details_silver"):
        new_silver = refresh_silver(silver, cat.read("movie_details"), mark, title_prefix, image_prefix)
        stored = tables.replace_table(spark, new_silver, path, schemas.DETAILS_SILVER, SILVER_LAYOUT)
    else:
        # Only the days of replaced rows and of their new versions are rewritten.
        part = SILVER_LAYOUT.partition_name
        source = to_silver(newest_versions(cat.read("movie_details"), mark or EPOCH), title_prefix, image_prefix)
        target = tables.read_table(spark, path, schemas.DETAILS_SILVER, keep_partition=part)
        content, days = merge_partitions(
            target, cat.land(source, "fresh_rows"), ["id"], utc_day("job_date"), lambda hit, src: upsert(hit, src, ["id"], check_unique=False),
            schemas.DETAILS_SILVER.fieldNames(), F.col(part),
        )
        stored = tables.rewrite_partitions(spark, content, path, schemas.DETAILS_SILVER, SILVER_LAYOUT, days)
        cat.drop_intermediate()
    audit = duplicate_keys(stored, ["id"])
    tables.replace_table(spark, audit, cat.path("duplicate_audit"), audit.schema)
    return stored


def details_duplicate_audit(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    """Movie ids occurring more than once in silver details, with their count ``qtd``.

    The audit only reports; with ``fail`` it raises when a duplicate exists.
    """
    audit = duplicate_keys(Catalogue(spark, root).read("details_silver"), ["id"])
    if fail and not audit.limit(1).isEmpty():
        raise ValueError("silver details hold repeated movie ids")
    return audit


def upsert_dimension(dim: DataFrame, silver: DataFrame) -> DataFrame:
    """The movie dimension after upserting every silver row (source ids must be unique)."""
    source = silver.select(*DIM_COLUMNS)
    require_unique(source, ["id"])
    return replace_matching(dim, source, ["id"])


def changed_rows(dim: DataFrame, source: DataFrame) -> DataFrame:
    """Source rows that the dimension lacks, or holds with another value in any column."""
    new = source.select("id", F.struct(*DIM_COLUMNS).alias("new"))
    old = dim.select("id", F.struct(*DIM_COLUMNS).alias("old"))
    differs = F.col("old").isNull() | ~F.col("new").eqNullSafe(F.col("old"))
    return new.join(old, "id", "left").where(differs).select("new.*").distinct()


def movie_dim_upsert(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Upsert all silver details into the movie dimension and replace the table.

    Fails without changing anything when silver holds an id twice. Running it twice gives
    the same table. A published dimension is compared with silver first: only the days of
    changed rows are rewritten, and none if nothing changed.
    """
    cat = Catalogue(spark, root, warehouse, "movie_dim_upsert")
    silver, path = cat.read("details_silver"), cat.path("movie_dim")
    if not cat.published("movie_dim"):
        return tables.replace_table(spark, upsert_dimension(cat.read("movie_dim"), silver), path, schemas.MOVIE_DIM, DIM_LAYOUT)
    source = silver.select(*DIM_COLUMNS)
    require_unique(source, ["id"])
    part = DIM_LAYOUT.partition_name
    target = tables.read_table(spark, path, schemas.MOVIE_DIM, keep_partition=part)
    changed = cat.land(changed_rows(target, source), "changed_movies")
    if changed.isEmpty():
        return tables.read_table(spark, path, schemas.MOVIE_DIM)
    content, days = merge_partitions(
        target, changed, ["id"], utc_day("updated_date"), lambda hit, src: replace_matching(hit, src, ["id"]), DIM_COLUMNS, F.col(part)
    )
    stored = tables.rewrite_partitions(spark, content, path, schemas.MOVIE_DIM, DIM_LAYOUT, days)
    cat.drop_intermediate()
    return stored


def fact_snapshot(silver: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One measure row per silver row stamped with the run time."""
    return silver.select("id", *FACT_MEASURES, ts(as_of).alias("job_date"))


def movie_fact_snapshot(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                        warehouse: str | None = None) -> DataFrame:
    """Append the measures of every silver movie under one run time.

    The run time defaults to silver's newest ``updated_date``. Rows already stamped with
    the same run time are replaced, so a rerun is idempotent; only the run day's partition
    is rewritten.
    """
    cat = Catalogue(spark, root, warehouse, "movie_fact_snapshot")
    silver = cat.read("details_silver")
    run_time = as_of or max_time(silver, "updated_date") or EPOCH
    facts = cat.read("movie_facts")
    path = cat.path("movie_facts")
    if not cat.published("movie_facts"):
        kept = facts.where(~F.col("job_date").eqNullSafe(ts(run_time)))
        return tables.replace_table(
            spark, kept.unionByName(fact_snapshot(silver, run_time)), path, schemas.MOVIE_FACTS, FACT_LAYOUT
        )
    day = day_of(run_time)
    same_day = facts.where((F.to_date("job_date") == F.lit(day)) & ~F.col("job_date").eqNullSafe(ts(run_time)))
    return tables.replace_partition(
        spark, same_day.unionByName(fact_snapshot(silver, run_time)), path, schemas.MOVIE_FACTS,
        FACT_LAYOUT, day.isoformat(),
    )


def backfilled_facts(seen: DataFrame, days: list[dt.date]) -> DataFrame:
    """Each id's last known measures at the end of each of ``days``.

    ``seen`` has ``id, requested_at, request_id`` and the measures. An observation holds from its
    day until the next day with one, so it fills the given days between the two.
    """
    dated = seen.where("requested_at IS NOT NULL").withColumn("day", utc_day("requested_at"))
    last = latest_per_key(dated, ["id", "day"], [F.col("requested_at").desc(), F.col("request_id").desc_nulls_last()])
    until = F.lead("day").over(Window.partitionBy("id").orderBy("day"))
    missing = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    held = F.filter(missing, lambda d: (d >= F.col("day")) & (F.col("until").isNull() | (d < F.col("until"))))
    filled = last.withColumn("until", until).select("id", *FACT_MEASURES, F.explode(held).alias("day"))
    return filled.select("id", *FACT_MEASURES, (F.col("day").cast("timestamp") + F.expr("INTERVAL 86399 SECONDS")).alias("job_date"))


def fact_backfill(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Add a fact snapshot for each day with lookups but without one; returns the added rows.

    A snapshot holds what the landed answers said by the end of its day.
    """
    cat = Catalogue(spark, root, warehouse, "fact_backfill")
    flat = documents.flatten(cat.read("detail_responses"), carry=("requested_at", "request_id"))
    seen = tables.land(flat.select(
        "id", "requested_at", "request_id", F.col("vote_count").alias("votos"), F.col("vote_average").alias("media_votos"),
        F.col("popularity").alias("popularidade"),
    ), f"{cat.warehouse}/runs")
    facts, path = cat.read("movie_facts"), cat.path("movie_facts")
    looked = seen.where("requested_at IS NOT NULL").select(utc_day("requested_at").alias("day")).distinct()
    days = looked.join(facts.select(utc_day("job_date").alias("day")).distinct(), "day", "left_anti").collect()
    rows = tables.land(backfilled_facts(seen, sorted(r.day for r in days)), f"{cat.warehouse}/runs")
    if cat.published("movie_facts"):
        tables.append_table(rows, path, FACT_LAYOUT)
    else:
        tables.replace_table(spark, facts.unionByName(rows), path, schemas.MOVIE_FACTS, FACT_LAYOUT)
    return rows


def replayed_silver(bronze: DataFrame, title_prefix: str = TITLE_PREFIX, image_prefix: str = IMAGE_PREFIX) -> DataFrame:
    """Silver rebuilt by replaying the incremental merge day by day from an empty table.

    Each day's merge reads the rows updated since the previous day's mark, and a later
    day's version of an id replaces the earlier one. So the replay ends with every id at
    its overall newest version (ties as in the refresh), and rows with a NULL
    ``updated_date`` never load. That end state is computed here in one pass instead of
    one merge per day.
    """
    dated = bronze.where(F.col("updated_date").isNotNull())
    return to_silver(newest_versions(dated, EPOCH), title_prefix, image_prefix)


def silver_incremental_replay(spark: SparkSession, root: str, title_prefix: str = TITLE_PREFIX,
                              image_prefix: str = IMAGE_PREFIX) -> DataFrame:
    """Backfill silver from bronze as if refreshed once per day of bronze updates."""
    silver = replayed_silver(Catalogue(spark, root).read("movie_details"), title_prefix, image_prefix)
    return silver.select("id", "titulo", "imdb_url", "url_poster", "votos", "job_date", "updated_date")
