"""Declared schemas of the landed inputs and of every stored table.

Tables are always read with these schemas so an empty or partitioned folder still has
the right columns and types.
"""

from __future__ import annotations

from pyspark.sql import types as T


# Column types used by the catalogue's flat schemas.
_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
}


def ddl(text: str) -> T.StructType:
    """A flat ``name TYPE, ...`` column list as a StructType (no session needed)."""
    fields = []
    for part in text.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()]))
    return T.StructType(fields)


DETAIL_RESPONSES = ddl(
    "request_id BIGINT, movie_id BIGINT, requested_at TIMESTAMP, attempt INT, status INT, body STRING"
)
PAGE_RESPONSES = ddl(
    "response_id BIGINT, account_id BIGINT, endpoint STRING, region STRING, run_date DATE, "
    "requested_at TIMESTAMP, page INT, status INT, body STRING"
)
LIST_SNAPSHOTS = ddl(
    "account_id BIGINT, list_name STRING, job_date DATE, id BIGINT, original_title STRING, "
    "title STRING, rating DOUBLE"
)
SOURCE_REGISTRY = ddl("kind STRING, id BIGINT, insertion_date DATE, source_types STRING")
ID_EXPORTS = ddl(
    "export_date DATE, id BIGINT, original_title STRING, popularity DOUBLE, adult BOOLEAN, video BOOLEAN"
)
ID_HISTORY = ddl("id BIGINT, source_type STRING, data_processamento TIMESTAMP")

DETAIL_COLUMNS = ddl(
    "id BIGINT, backdrop_path STRING, id_collection BIGINT, name_collection STRING, "
    "poster_path_collection STRING, backdrop_path_collection STRING, budget BIGINT, "
    "genres_name STRING, homepage STRING, imdb_id STRING, original_language STRING, "
    "original_title STRING, overview STRING, popularity DOUBLE, poster_path STRING, "
    "release_date DATE, revenue BIGINT, runtime BIGINT, status STRING, title STRING, "
    "vote_average DOUBLE, vote_count BIGINT"
)
MOVIE_DETAILS = T.StructType(
    DETAIL_COLUMNS.fields
    + [T.StructField("job_date", T.TimestampType()), T.StructField("updated_date", T.TimestampType())]
)
DETAILS_SILVER = ddl(
    "id BIGINT, id_colecao BIGINT, imdb_url STRING, titulo_original STRING, titulo STRING, "
    "nome_colecao STRING, generos STRING, sinopse STRING, duracao BIGINT, orcamento BIGINT, "
    "receita BIGINT, status_lancamento STRING, data_lancamento DATE, idioma_original STRING, "
    "votos BIGINT, media_votos DOUBLE, popularidade DOUBLE, url_backdrop STRING, "
    "url_backdrop_colecao STRING, url_poster STRING, url_poster_colecao STRING, homepage STRING, "
    "job_date TIMESTAMP, updated_date TIMESTAMP"
)
MOVIE_DIM = ddl(
    "id BIGINT, id_colecao BIGINT, titulo STRING, titulo_original STRING, status_lancamento STRING, "
    "nome_colecao STRING, data_lancamento DATE, idioma_original STRING, generos STRING, "
    "sinopse STRING, homepage STRING, orcamento BIGINT, receita BIGINT, duracao BIGINT, "
    "imdb_url STRING, url_poster STRING, url_backdrop STRING, url_backdrop_colecao STRING, "
    "url_poster_colecao STRING, updated_date TIMESTAMP"
)
MOVIE_FACTS = ddl("id BIGINT, votos BIGINT, media_votos DOUBLE, popularidade DOUBLE, job_date TIMESTAMP")
POPULAR_HISTORY = ddl("id BIGINT, title STRING, popularity DOUBLE, job_date TIMESTAMP")
POPULAR_SILVER = ddl("id BIGINT, titulo STRING, popularidade DOUBLE, job_date TIMESTAMP")
POPULAR_GOLD = ddl("id BIGINT, titulo STRING, popularidade DOUBLE, job_date DATE")

# Landed inputs and the tables a warehouse starts from, by table name.
TABLES = {
    "detail_responses": DETAIL_RESPONSES,
    "page_responses": PAGE_RESPONSES,
    "list_snapshots": LIST_SNAPSHOTS,
    "source_registry": SOURCE_REGISTRY,
    "id_exports": ID_EXPORTS,
    "id_history": ID_HISTORY,
    "movie_details": MOVIE_DETAILS,
    "details_silver": DETAILS_SILVER,
    "movie_dim": MOVIE_DIM,
    "movie_facts": MOVIE_FACTS,
    "popular_history": POPULAR_HISTORY,
}

# Daily list snapshots as written by the bronze list jobs (one CSV folder per day).
MOVIE_LIST_SNAPSHOT = ddl("account_id BIGINT, id BIGINT, original_title STRING, title STRING, job_date DATE")
RATED_LIST_SNAPSHOT = ddl(
    "account_id BIGINT, id BIGINT, original_title STRING, title STRING, rating DOUBLE, job_date DATE"
)
TV_LIST_SNAPSHOT = ddl("account_id BIGINT, id BIGINT, original_name STRING, name STRING, job_date DATE")
TV_RATED_SNAPSHOT = ddl(
    "account_id BIGINT, id BIGINT, original_name STRING, name STRING, rating DOUBLE, job_date DATE"
)
EPISODE_SNAPSHOT = ddl(
    "account_id BIGINT, id BIGINT, show_id BIGINT, name STRING, overview STRING, runtime BIGINT, "
    "episode_number BIGINT, episode_type STRING, season_number BIGINT, vote_average DOUBLE, "
    "vote_count BIGINT, rating DOUBLE, still_path STRING, air_date DATE, data_hora_execucao DATE"
)
