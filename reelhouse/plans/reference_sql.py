"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the jobs.

Each constant is one SELECT over the landed tables registered as views under their
table names. Defaults of the jobs (the run day, the run time) are computed the same way
here. Small text helpers keep the lenient conversions identical everywhere.
"""

from __future__ import annotations

import re

from reelhouse import schemas


def _whole(t: str) -> str:
    """Whole number from text, else NULL (``12.0`` gives 12)."""
    d = f"TRY_CAST({t} AS DECIMAL(38,9))"
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END)"


def _double(t: str) -> str:
    return f"TRY_CAST({t} AS DOUBLE)"


def _strict_date(t: str) -> str:
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)")


def _day(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def _object(body: str) -> str:
    """The body as JSON when it is a JSON object, else NULL."""
    return f"(CASE WHEN json_valid({body}) THEN CASE WHEN json_type({body}::JSON) = 'OBJECT' THEN {body}::JSON END END)"


def _get(doc: str, key: str) -> str:
    return f"json_extract_string({doc}, '$.{key}')"


def _has(doc: str, key: str) -> str:
    return f"list_contains(json_keys({doc}), '{key}')"


# --- documents ----------------------------------------------------------------------------

_REASON = f"""CASE
      WHEN doc IS NULL THEN 'unparsable'
      WHEN len(json_keys(doc)) = 0 THEN 'empty'
      WHEN NOT {_has('doc', 'id')} THEN 'no_id'
      WHEN {_whole(_get('doc', 'id'))} IS NULL THEN 'null_id'
      WHEN coalesce(lower({_get('doc', 'adult')}) = 'true', false) THEN 'adult'
      WHEN coalesce(list_bool_or(list_transform(json_extract(doc, '$.genres[*]'),
                                  lambda g: json_extract_string(g, '$.name') IS NULL)), false) THEN 'nameless_genre'
    END"""

_OUTCOME = """CASE
      WHEN status = 200 AND reason IS NULL THEN 'ok'
      WHEN status = 404 THEN 'not_found'
      WHEN status = 200 AND reason IN ('empty', 'no_id', 'null_id', 'adult') THEN 'skipped'
      ELSE 'failed'
    END"""

CLASSIFIED_RESPONSES = f"""
  parsed AS (SELECT *, {_object('body')} AS doc FROM detail_responses),
  reasoned AS (SELECT *, CASE WHEN status = 200 THEN {_REASON} END AS reason FROM parsed),
  classified AS (SELECT *, {_OUTCOME} AS outcome FROM reasoned)"""


def _with_default(key: str, value: str, default: str) -> str:
    return f"CASE WHEN {_has('doc', key)} THEN {value} ELSE {default} END"


FLAT_COLUMNS = f"""
    {_whole(_get('doc', 'id'))} AS id,
    {_get('doc', 'backdrop_path')} AS backdrop_path,
    {_whole(_get('doc', 'belongs_to_collection.id'))} AS id_collection,
    {_get('doc', 'belongs_to_collection.name')} AS name_collection,
    {_get('doc', 'belongs_to_collection.poster_path')} AS poster_path_collection,
    {_get('doc', 'belongs_to_collection.backdrop_path')} AS backdrop_path_collection,
    {_with_default('budget', _whole(_get('doc', 'budget')), '0')} AS budget,
    CASE WHEN len(json_extract_string(doc, '$.genres[*].name')) > 0
         THEN array_to_string(json_extract_string(doc, '$.genres[*].name'), ', ') END AS genres_name,
    {_get('doc', 'homepage')} AS homepage,
    {_get('doc', 'imdb_id')} AS imdb_id,
    {_get('doc', 'original_language')} AS original_language,
    {_get('doc', 'original_title')} AS original_title,
    {_get('doc', 'overview')} AS overview,
    {_with_default('popularity', _double(_get('doc', 'popularity')), '0.0')} AS popularity,
    {_get('doc', 'poster_path')} AS poster_path,
    {_strict_date(_get('doc', 'release_date'))} AS release_date,
    {_with_default('revenue', _whole(_get('doc', 'revenue')), '0')} AS revenue,
    {_with_default('runtime', _whole(_get('doc', 'runtime')), '0')} AS runtime,
    {_get('doc', 'status')} AS status,
    {_get('doc', 'title')} AS title,
    {_with_default('vote_average', _double(_get('doc', 'vote_average')), '0.0')} AS vote_average,
    {_with_default('vote_count', _whole(_get('doc', 'vote_count')), '0')} AS vote_count"""

LATEST_RESPONSES = """
  latest AS (SELECT * FROM classified
             QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY requested_at DESC NULLS LAST,
                                        request_id DESC NULLS LAST) = 1)"""

FLATTEN_MOVIE_DOCUMENTS = f"""
WITH {CLASSIFIED_RESPONSES}
SELECT request_id, movie_id, {FLAT_COLUMNS}
FROM classified WHERE outcome = 'ok'
"""

KEYED_LOOKUP_OUTCOMES = f"""
WITH {CLASSIFIED_RESPONSES}, {LATEST_RESPONSES}
SELECT movie_id, outcome, status, request_id FROM latest
"""

DOCUMENT_QUARANTINE = f"""
WITH {CLASSIFIED_RESPONSES}
SELECT request_id, movie_id, reason FROM classified WHERE status = 200 AND reason IS NOT NULL
"""

LOOKUP_RETRY_QUEUE = f"""
WITH {CLASSIFIED_RESPONSES}, {LATEST_RESPONSES},
  fails AS (SELECT movie_id, count(*) FILTER (WHERE outcome = 'failed') AS failures FROM classified GROUP BY movie_id)
SELECT l.movie_id, l.status AS last_status, l.requested_at AS last_requested_at, f.failures
FROM latest l JOIN fails f USING (movie_id) WHERE l.outcome = 'failed'
"""

LOOKUP_STATUS_DAILY = f"""
SELECT {_day('requested_at')} AS day,
       CASE WHEN status IS NULL THEN 'no_answer' WHEN status = 200 THEN 'ok' WHEN status = 404 THEN 'not_found'
            WHEN status = 429 THEN 'throttled' WHEN status BETWEEN 500 AND 599 THEN 'server_error'
            ELSE 'other' END AS class,
       count(*) AS requests
FROM detail_responses GROUP BY ALL
"""

# --- key universe and bronze details ------------------------------------------------------

DETAILS_BACKLOG = """
SELECT DISTINCT id FROM id_history h
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movie_details d WHERE d.id = h.id)
"""

_CANDIDATES = f"""
  candidates AS (SELECT DISTINCT id FROM id_history h
                 WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movie_details d WHERE d.id = h.id)),
  {CLASSIFIED_RESPONSES}, {LATEST_RESPONSES},
  looked AS (SELECT c.id AS candidate, coalesce(l.outcome, 'failed') AS outcome, l.doc
             FROM candidates c LEFT JOIN latest l ON l.movie_id = c.id),
  run_time AS (SELECT max(requested_at) AS as_of FROM detail_responses)"""

DETAILS_NEW_LOAD = f"""
WITH {_CANDIDATES}
SELECT {FLAT_COLUMNS}, (SELECT as_of FROM run_time) AS job_date, (SELECT as_of FROM run_time) AS updated_date
FROM looked WHERE outcome = 'ok'
"""

DETAILS_LOAD_RESTART = f"""
WITH {_CANDIDATES},
  appended AS (SELECT {FLAT_COLUMNS}, (SELECT as_of FROM run_time) AS job_date,
                      (SELECT as_of FROM run_time) AS updated_date FROM looked WHERE outcome = 'ok')
SELECT id, title, job_date, updated_date FROM movie_details
UNION ALL
SELECT id, title, job_date, updated_date FROM appended
"""

RUN_COUNTS = f"""
WITH {_CANDIDATES}
SELECT 'universe' AS name, (SELECT count(DISTINCT id) FROM id_history) AS rows
UNION ALL SELECT 'loaded', (SELECT count(DISTINCT id) FROM movie_details)
UNION ALL SELECT 'candidates', (SELECT count(*) FROM looked)
UNION ALL SELECT 'ok', (SELECT count(*) FROM looked WHERE outcome = 'ok')
UNION ALL SELECT 'not_found', (SELECT count(*) FROM looked WHERE outcome = 'not_found')
UNION ALL SELECT 'skipped', (SELECT count(*) FROM looked WHERE outcome = 'skipped')
UNION ALL SELECT 'failed', (SELECT count(*) FROM looked WHERE outcome = 'failed')
UNION ALL SELECT 'appended', (SELECT count(*) FROM looked WHERE outcome = 'ok')
"""

IDS_HISTORY_LOAD = """
WITH d AS (SELECT max(export_date) AS day FROM id_exports),
  fresh AS (SELECT DISTINCT e.id FROM id_exports e, d WHERE e.export_date = d.day AND e.id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM id_history h WHERE h.id = e.id))
SELECT id, source_type, data_processamento FROM id_history
UNION ALL
SELECT id, 'daily_dump', CAST((SELECT day FROM d) AS TIMESTAMP) AT TIME ZONE 'UTC' FROM fresh
"""

# --- silver, dimension, facts --------------------------------------------------------------

TITLE_PREFIX = "https://titles.cinedata.example/pt/title/"
IMAGE_PREFIX = "https://img.cinedata.example/t/p/original"

_BRONZE_ORDER = (
    "updated_date DESC NULLS LAST, backdrop_path DESC NULLS LAST, id_collection DESC NULLS LAST, "
    "name_collection DESC NULLS LAST, poster_path_collection DESC NULLS LAST, "
    "backdrop_path_collection DESC NULLS LAST, budget DESC NULLS LAST, genres_name DESC NULLS LAST, "
    "homepage DESC NULLS LAST, imdb_id DESC NULLS LAST, original_language DESC NULLS LAST, "
    "original_title DESC NULLS LAST, overview DESC NULLS LAST, popularity DESC NULLS LAST, "
    "poster_path DESC NULLS LAST, release_date DESC NULLS LAST, revenue DESC NULLS LAST, "
    "runtime DESC NULLS LAST, status DESC NULLS LAST, title DESC NULLS LAST, vote_average DESC NULLS LAST, "
    "vote_count DESC NULLS LAST, job_date DESC NULLS LAST"
)

_TO_SILVER = f"""
    id, id_collection AS id_colecao,
    CASE WHEN imdb_id IS NULL OR imdb_id = '' THEN NULL ELSE '{TITLE_PREFIX}' || imdb_id END AS imdb_url,
    original_title AS titulo_original, title AS titulo, name_collection AS nome_colecao, genres_name AS generos,
    overview AS sinopse, runtime AS duracao, budget AS orcamento, revenue AS receita,
    status AS status_lancamento, release_date AS data_lancamento, original_language AS idioma_original,
    vote_count AS votos, vote_average AS media_votos, popularity AS popularidade,
    '{IMAGE_PREFIX}' || backdrop_path AS url_backdrop,
    '{IMAGE_PREFIX}' || backdrop_path_collection AS url_backdrop_colecao,
    '{IMAGE_PREFIX}' || poster_path AS url_poster,
    '{IMAGE_PREFIX}' || poster_path_collection AS url_poster_colecao,
    homepage, job_date, updated_date"""

DETAILS_SILVER_REFRESH = f"""
WITH mark AS (SELECT coalesce(max(updated_date), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS m FROM details_silver),
  fresh AS (SELECT * FROM movie_details, mark WHERE updated_date >= mark.m
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_BRONZE_ORDER}) = 1),
  source AS (SELECT {_TO_SILVER} FROM fresh)
SELECT s.* FROM details_silver s WHERE s.id IS NULL OR s.id NOT IN (SELECT id FROM source WHERE id IS NOT NULL)
UNION ALL
SELECT src.* FROM source src
  LEFT JOIN (SELECT id, count(*) AS n FROM details_silver WHERE id IS NOT NULL GROUP BY id) t ON t.id = src.id
  CROSS JOIN range(coalesce(t.n, 1))
"""

SILVER_INCREMENTAL_REPLAY = f"""
WITH fresh AS (SELECT * FROM movie_details WHERE updated_date IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_BRONZE_ORDER}) = 1),
  s AS (SELECT {_TO_SILVER} FROM fresh)
SELECT id, titulo, imdb_url, url_poster, votos, job_date, updated_date FROM s
"""

DETAILS_DUPLICATE_AUDIT = """
SELECT id, count(*) AS qtd FROM details_silver GROUP BY id HAVING count(*) > 1
"""

_DIM_COLUMNS = (
    "id, id_colecao, titulo, titulo_original, status_lancamento, nome_colecao, data_lancamento, "
    "idioma_original, generos, sinopse, homepage, orcamento, receita, duracao, imdb_url, url_poster, "
    "url_backdrop, url_backdrop_colecao, url_poster_colecao, updated_date"
)

MOVIE_DIM_UPSERT = f"""
WITH source AS (SELECT {_DIM_COLUMNS} FROM details_silver)
SELECT d.* FROM movie_dim d WHERE d.id IS NULL OR d.id NOT IN (SELECT id FROM source WHERE id IS NOT NULL)
UNION ALL
SELECT src.* FROM source src
  LEFT JOIN (SELECT id, count(*) AS n FROM movie_dim WHERE id IS NOT NULL GROUP BY id) t ON t.id = src.id
  CROSS JOIN range(coalesce(t.n, 1))
"""

MOVIE_FACT_SNAPSHOT = """
WITH run AS (SELECT max(updated_date) AS as_of FROM details_silver)
SELECT f.* FROM movie_facts f, run WHERE f.job_date IS DISTINCT FROM run.as_of
UNION ALL
SELECT id, votos, media_votos, popularidade, run.as_of FROM details_silver, run
"""

FACT_LATEST_MEASURES = """
SELECT id, votos, media_votos, popularidade, job_date FROM movie_facts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY job_date DESC NULLS LAST, votos DESC NULLS LAST,
                           media_votos DESC NULLS LAST, popularidade DESC NULLS LAST) = 1
"""

FACT_VOTE_GROWTH = """
WITH v AS (SELECT * FROM movie_facts WHERE votos IS NOT NULL),
  firsts AS (SELECT id, votos AS first_votos FROM v
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY job_date ASC NULLS FIRST, votos DESC) = 1),
  lasts AS (SELECT id, votos AS last_votos FROM v
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY job_date DESC NULLS LAST, votos DESC) = 1),
  n AS (SELECT id, count(DISTINCT job_date) AS snapshots FROM v GROUP BY id)
SELECT id, first_votos, last_votos, last_votos - first_votos AS growth, snapshots
FROM firsts JOIN lasts USING (id) JOIN n USING (id)
"""

COLLECTION_PROFIT = """
WITH r AS (SELECT *, receita - orcamento AS lucro FROM movie_dim WHERE id_colecao IS NOT NULL),
  best AS (SELECT id_colecao, id AS best_id FROM r WHERE lucro IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id_colecao ORDER BY lucro DESC, id ASC) = 1)
SELECT id_colecao, max(nome_colecao) AS nome_colecao, count(*) AS movies,
       CAST(coalesce(sum(orcamento), 0) AS BIGINT) AS budget_total,
       CAST(coalesce(sum(receita), 0) AS BIGINT) AS revenue_total,
       CAST(sum(lucro) AS BIGINT) AS lucro_total,
       any_value(best.best_id) AS best_id
FROM r LEFT JOIN best USING (id_colecao) GROUP BY id_colecao
"""

GENRE_MOVIE_COUNTS = """
WITH g AS (SELECT id, unnest(string_split(generos, ', ')) AS genre FROM details_silver WHERE generos IS NOT NULL)
SELECT genre, count(DISTINCT id) AS movies FROM g WHERE genre <> '' GROUP BY genre
"""

CATALOGUE_LANGUAGE_SUMMARY = """
WITH cur AS (SELECT * FROM details_silver
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST,
                                        status_lancamento DESC NULLS LAST, duracao DESC NULLS LAST) = 1)
SELECT idioma_original AS language, count(*) AS movies,
       count(*) FILTER (WHERE status_lancamento = 'Released') AS released,
       avg(duracao) FILTER (WHERE duracao > 0) AS avg_runtime
FROM cur GROUP BY idioma_original
"""

DIMENSION_DRIFT = """
WITH p AS (
  SELECT d.id,
         concat_ws(',',
           CASE WHEN d.titulo IS DISTINCT FROM s.titulo THEN 'titulo' END,
           CASE WHEN d.data_lancamento IS DISTINCT FROM s.data_lancamento THEN 'data_lancamento' END,
           CASE WHEN d.orcamento IS DISTINCT FROM s.orcamento THEN 'orcamento' END,
           CASE WHEN d.receita IS DISTINCT FROM s.receita THEN 'receita' END) AS changed,
         d.updated_date AS dim_updated, s.updated_date AS silver_updated
  FROM movie_dim d JOIN details_silver s ON d.id = s.id)
SELECT * FROM p WHERE changed <> ''
"""

PROFIT_REPORT = """
WITH r AS (SELECT id, titulo, nome_colecao, data_lancamento, orcamento, receita, receita - orcamento AS lucro
           FROM movie_dim WHERE data_lancamento IS NOT NULL),
  ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY lucro DESC, id ASC) AS INTEGER) AS rank
             FROM r WHERE lucro IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 10
"""

# --- list snapshots, silver and analytics ----------------------------------------------------

FAVORITES_SILVER = """
SELECT account_id, id, title, min(job_date) AS add_date, max(job_date) AS last_date
FROM list_snapshots WHERE list_name = 'favorites' GROUP BY account_id, id, title
"""

NOW_PLAYING_SILVER = """
SELECT account_id, id, original_title, title, job_date AS last_date FROM list_snapshots
WHERE list_name = 'now_playing'
QUALIFY row_number() OVER (PARTITION BY account_id, id ORDER BY job_date DESC, title DESC NULLS LAST,
                           original_title DESC NULLS LAST) = 1
"""

RATED_SILVER = """
WITH g AS (SELECT account_id, id, original_title, title, rating, min(job_date) AS rated_date
           FROM list_snapshots WHERE list_name = 'rated' GROUP BY ALL)
SELECT account_id, id, original_title, title, rating, rated_date FROM g
QUALIFY row_number() OVER (PARTITION BY account_id, id ORDER BY rated_date DESC NULLS LAST, rating DESC NULLS LAST,
                           title DESC NULLS LAST, original_title DESC NULLS LAST) = 1
"""

WATCHLIST_SILVER = """
SELECT account_id, id, title, job_date AS last_date FROM list_snapshots WHERE list_name = 'watchlist'
QUALIFY row_number() OVER (PARTITION BY account_id, id ORDER BY job_date DESC, title DESC NULLS LAST) = 1
"""

WATCHLIST_GOLD = f"""
SELECT account_id, id, title AS titulo, last_date FROM ({WATCHLIST_SILVER})
"""

RATED_LATEST_RATING = """
SELECT account_id, list_name, id, rating, job_date AS last_date FROM list_snapshots
WHERE list_name IN ('rated', 'rated_tv')
QUALIFY row_number() OVER (PARTITION BY account_id, list_name, id ORDER BY job_date DESC, rating DESC NULLS LAST) = 1
"""

LIST_REMOVED_TITLES = """
WITH newest AS (SELECT account_id, list_name, max(job_date) AS l FROM list_snapshots GROUP BY ALL),
  last AS (SELECT account_id, list_name, id, max(job_date) AS last_date FROM list_snapshots GROUP BY ALL)
SELECT account_id, list_name, id, last_date FROM last JOIN newest USING (account_id, list_name)
WHERE last_date < l
"""

LIST_MEMBERSHIP_SPELLS = """
WITH present AS (SELECT DISTINCT account_id, list_name, id, job_date FROM list_snapshots),
  days AS (SELECT DISTINCT account_id, list_name, job_date FROM list_snapshots),
  idx AS (SELECT *, row_number() OVER (PARTITION BY account_id, list_name ORDER BY job_date) AS day_no FROM days),
  isl AS (SELECT p.*, i.day_no - row_number() OVER (PARTITION BY p.account_id, p.list_name, p.id
                                                     ORDER BY i.day_no) AS island
          FROM present p JOIN idx i USING (account_id, list_name, job_date))
SELECT account_id, list_name, id, min(job_date) AS spell_start, max(job_date) AS spell_end,
       count(*) AS snapshots
FROM isl GROUP BY account_id, list_name, id, island
"""

RATING_CHANGE_LOG = """
WITH daily AS (SELECT account_id, list_name, id, job_date, max(rating) AS rating FROM list_snapshots
               WHERE list_name IN ('rated', 'rated_tv') GROUP BY ALL),
  o AS (SELECT *, lag(rating) OVER w AS prev, row_number() OVER w AS n FROM daily
        WINDOW w AS (PARTITION BY account_id, list_name, id ORDER BY job_date))
SELECT account_id, list_name, id, job_date, prev AS old_rating, rating AS new_rating FROM o
WHERE n = 1 OR rating IS DISTINCT FROM prev
"""

WATCHLIST_NOW_PLAYING = """
WITH w_day AS (SELECT account_id, max(job_date) AS d FROM list_snapshots WHERE list_name = 'watchlist' GROUP BY ALL),
  p_day AS (SELECT account_id, max(job_date) AS d FROM list_snapshots WHERE list_name = 'now_playing' GROUP BY ALL),
  w AS (SELECT DISTINCT s.account_id, s.id, s.job_date AS watchlist_date FROM list_snapshots s
        JOIN w_day USING (account_id) WHERE s.list_name = 'watchlist' AND s.job_date = w_day.d),
  p AS (SELECT s.account_id, s.id, max(s.title) AS title, max(s.job_date) AS playing_date FROM list_snapshots s
        JOIN p_day USING (account_id) WHERE s.list_name = 'now_playing' AND s.job_date = p_day.d GROUP BY ALL)
SELECT account_id, id, title, watchlist_date, playing_date FROM w JOIN p USING (account_id, id)
"""

UPCOMING_WITH_DETAILS = """
WITH u_day AS (SELECT account_id, max(job_date) AS d FROM list_snapshots WHERE list_name = 'upcoming' GROUP BY ALL),
  u AS (SELECT s.account_id, s.id, max(s.title) AS title FROM list_snapshots s JOIN u_day USING (account_id)
        WHERE s.list_name = 'upcoming' AND s.job_date = u_day.d GROUP BY ALL),
  cur AS (SELECT id, release_date, runtime, genres_name FROM movie_details WHERE id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST, job_date DESC NULLS LAST,
                                     release_date DESC NULLS LAST, runtime DESC NULLS LAST,
                                     genres_name DESC NULLS LAST) = 1)
SELECT u.account_id, u.id, u.title, c.release_date, c.runtime, c.genres_name, c.id IS NOT NULL AS has_details
FROM u LEFT JOIN cur c USING (id)
"""

# --- registry ------------------------------------------------------------------------------

_TAGGED = "('favorites', 'now_playing', 'rated', 'upcoming', 'favorites_tv', 'rated_tv', 'watchlist_tv')"

REGISTRY_REBUILD_FROM_SNAPSHOTS = f"""
SELECT CASE WHEN list_name LIKE '%\\_tv' ESCAPE '\\' THEN 'tv' ELSE 'movie' END AS kind, id,
       min(job_date) AS insertion_date,
       array_to_string(list_sort(list_distinct(list(list_name))), ',') AS source_types
FROM list_snapshots WHERE list_name IN {_TAGGED} AND id IS NOT NULL GROUP BY ALL
"""

STREAM_REGISTRY_FROM_SNAPSHOTS = REGISTRY_REBUILD_FROM_SNAPSHOTS

REGISTRY_MERGE = """
WITH d AS (SELECT max(job_date) AS day FROM list_snapshots WHERE list_name = 'favorites'),
  seen AS (SELECT DISTINCT 'movie' AS kind, id FROM list_snapshots, d
           WHERE list_name = 'favorites' AND job_date = d.day AND id IS NOT NULL)
SELECT r.kind, r.id,
       CASE WHEN s.id IS NULL THEN r.insertion_date
            WHEN r.insertion_date IS NULL THEN NULL ELSE least(r.insertion_date, (SELECT day FROM d)) END
         AS insertion_date,
       CASE WHEN s.id IS NULL THEN r.source_types
            ELSE array_to_string(list_sort(list_distinct(
                   list_concat(coalesce(string_split(r.source_types, ','), []), ['favorites']))), ',') END
         AS source_types
FROM source_registry r LEFT JOIN seen s ON s.kind = r.kind AND s.id = r.id
UNION ALL
SELECT s.kind, s.id, (SELECT day FROM d), 'favorites' FROM seen s
WHERE NOT EXISTS (SELECT 1 FROM source_registry r WHERE r.kind = s.kind AND r.id = s.id)
"""

REGISTRY_TAG_NORMALIZE = """
WITH t AS (SELECT kind, id, insertion_date,
                  list_sort(list_distinct(list_filter(list_transform(string_split(source_types, ','), lambda x: trim(x)),
                                                      lambda x: x <> ''))) AS tags
           FROM source_registry)
SELECT kind, id, insertion_date, CASE WHEN len(tags) > 0 THEN array_to_string(tags, ',') END AS source_types FROM t
"""

REGISTRY_TAG_COUNTS = """
WITH t AS (SELECT kind, id, insertion_date,
                  unnest(list_distinct(list_filter(list_transform(string_split(source_types, ','), lambda x: trim(x)),
                                                   lambda x: x <> ''))) AS tag
           FROM source_registry WHERE source_types IS NOT NULL)
SELECT kind, tag, count(DISTINCT id) AS ids, min(insertion_date) AS first_seen FROM t GROUP BY kind, tag
"""

REGISTRY_STATE_ROUNDTRIP = """
SELECT kind, id, insertion_date, nullif(source_types, '') AS source_types FROM source_registry
"""

SNAPSHOT_CSV_ROUNDTRIP = """
SELECT account_id, list_name, job_date, id, nullif(original_title, '') AS original_title,
       nullif(title, '') AS title, rating FROM list_snapshots
"""

# --- popularity ----------------------------------------------------------------------------

POPULAR_SILVER_REBUILD = """
SELECT id, title AS titulo, popularity AS popularidade, job_date FROM popular_history WHERE job_date IS NOT NULL
"""

POPULAR_GOLD_TODAY = f"""
WITH d AS (SELECT {_day('max(job_date)')} AS day FROM popular_history)
SELECT id, title AS titulo, popularity AS popularidade, d.day AS job_date FROM popular_history, d
WHERE job_date IS NOT NULL AND {_day('job_date')} = d.day
QUALIFY row_number() OVER (PARTITION BY id ORDER BY popularity DESC NULLS LAST, title DESC NULLS LAST) = 1
"""

POPULAR_STREAM_TODAY = f"""
SELECT {_day('job_date')} AS day, id, title AS titulo, popularity AS popularidade FROM popular_history
WHERE job_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_day('job_date')}, id
                           ORDER BY popularity DESC NULLS LAST, title DESC NULLS LAST) = 1
"""

POPULAR_PRESENCE_DAYS = f"""
SELECT id, min({_day('job_date')}) AS first_day, max({_day('job_date')}) AS last_day,
       count(DISTINCT {_day('job_date')}) AS days, max(popularity) AS best_popularity
FROM popular_history WHERE job_date IS NOT NULL GROUP BY id
"""

POPULAR_TOP_DAILY = f"""
WITH s AS (SELECT {_day('job_date')} AS day, id, max(popularity) AS popularity FROM popular_history
           WHERE job_date IS NOT NULL AND popularity IS NOT NULL GROUP BY ALL),
  r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY popularity DESC, id ASC) AS INTEGER) AS rank,
               id, popularity FROM s)
SELECT * FROM r WHERE rank <= 10
"""

POPULAR_MISSING_DETAILS = f"""
WITH d AS (SELECT {_day('max(job_date)')} AS day FROM popular_history)
SELECT id, max(popularity) AS best_popularity FROM popular_history, d
WHERE {_day('job_date')} = d.day AND id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM movie_details m WHERE m.id = popular_history.id)
GROUP BY id
"""

# --- exports -------------------------------------------------------------------------------

EXPORT_DAILY_DELTA = """
WITH pairs AS (SELECT DISTINCT export_date, id FROM id_exports),
  days AS (SELECT export_date, lag(export_date) OVER (ORDER BY export_date) AS prev
           FROM (SELECT DISTINCT export_date FROM id_exports)),
  stats AS (SELECT export_date, count(*) AS lines, count(DISTINCT id) AS ids FROM id_exports GROUP BY ALL)
SELECT s.export_date, s.ids, s.lines, s.lines - s.ids AS repeated,
       (SELECT count(*) FROM pairs p WHERE p.export_date = s.export_date
          AND NOT EXISTS (SELECT 1 FROM pairs q WHERE q.export_date = d.prev AND q.id = p.id)) AS added,
       (SELECT count(*) FROM pairs p WHERE p.export_date = d.prev
          AND NOT EXISTS (SELECT 1 FROM pairs q WHERE q.export_date = s.export_date AND q.id = p.id)) AS removed
FROM stats s JOIN days d USING (export_date)
"""

EXPORT_VANISHED_IDS = """
SELECT id, max(export_date) AS last_export FROM id_exports GROUP BY id
HAVING max(export_date) < (SELECT max(export_date) FROM id_exports)
"""

# --- paged lists ---------------------------------------------------------------------------


def _latest_day(endpoint: str | None) -> str:
    where = f" WHERE endpoint = '{endpoint}'" if endpoint else ""
    return f"(SELECT max(run_date) FROM page_responses{where})"


def _paged(endpoint: str, rule: str, day: str | None) -> str:
    """CTEs ending in ``items(account_id, run_date, page, position, item)`` of the good runs."""
    day_filter = f"AND run_date = {day}" if day else ""
    head = f"""
  ok_pages AS (SELECT * FROM page_responses WHERE endpoint = '{endpoint}' {day_filter} AND status = 200
               QUALIFY row_number() OVER (PARTITION BY account_id, endpoint, run_date, page
                                          ORDER BY requested_at DESC NULLS LAST, response_id DESC NULLS LAST) = 1),
  runs AS (SELECT DISTINCT account_id, endpoint, run_date FROM page_responses
           WHERE endpoint = '{endpoint}' {day_filter}),
  pages AS (SELECT account_id, endpoint, run_date, page, doc,
                   coalesce(json_type(doc, '$.results') = 'ARRAY', false) AS good,
                   {_whole(_get('doc', 'total_pages'))} AS tp,
                   json_array_length(doc, '$.results') AS n
            FROM (SELECT *, {_object('body')} AS doc FROM ok_pages)),"""
    if rule == "counted":
        need = """
  need AS (SELECT account_id, endpoint, run_date, coalesce(tp, 1) AS must, coalesce(tp, 1) AS last_page
           FROM pages WHERE page = 1 AND good),"""
    elif rule == "fixed":
        need = """
  need AS (SELECT account_id, endpoint, run_date, 54 AS must, 54 AS last_page FROM runs),"""
    else:
        need = """
  stops AS (SELECT account_id, endpoint, run_date, min(page) AS stop FROM pages
            WHERE good AND page >= 1 AND (n = 0 OR page >= coalesce(tp, 1)) GROUP BY ALL),
  need AS (SELECT account_id, endpoint, run_date, stop - 1 AS must, stop AS last_page FROM stops),"""
    tail = """
  cnt AS (SELECT p.account_id, p.endpoint, p.run_date, count(DISTINCT p.page) AS g
          FROM pages p JOIN need USING (account_id, endpoint, run_date)
          WHERE p.good AND p.page >= 1 AND p.page <= need.must GROUP BY ALL),
  good_runs AS (SELECT need.* FROM need LEFT JOIN cnt USING (account_id, endpoint, run_date)
                WHERE coalesce(cnt.g, 0) = greatest(need.must, 0)),
  items AS (SELECT p.account_id, p.run_date, p.page,
                   unnest(json_extract(p.doc, '$.results[*]')) AS item,
                   CAST(generate_subscripts(json_extract(p.doc, '$.results[*]'), 1) AS INTEGER) AS position
            FROM pages p JOIN good_runs g USING (account_id, endpoint, run_date)
            WHERE p.page >= 1 AND p.page <= g.last_page)"""
    return head + need + tail


def _item(key: str) -> str:
    return f"json_extract_string(item, '$.{key}')"


PAGED_COUNTED = f"""
WITH {_paged('favorite_movies', 'counted', _latest_day('favorite_movies'))}
SELECT account_id, page, position, {_whole(_item('id'))} AS id FROM items
"""

PAGED_FIXED = f"""
WITH {_paged('popular_movies', 'fixed', _latest_day('popular_movies'))}
SELECT account_id, page, position, {_whole(_item('id'))} AS id, {_item('title')} AS title,
       {_double(_item('popularity'))} AS popularity FROM items
"""

PAGED_UNTIL_EMPTY = f"""
WITH {_paged('upcoming_movies', 'until_empty', _latest_day('upcoming_movies'))}
SELECT account_id, page, position, {_whole(_item('id'))} AS id FROM items
"""

PAGE_RUN_REPORT = f"""
WITH picked AS (SELECT *, coalesce(status = 200, false) AS answered, {_object('body')} AS doc FROM page_responses WHERE page >= 1
                QUALIFY row_number() OVER (PARTITION BY account_id, endpoint, run_date, page
                  ORDER BY coalesce(status = 200, false) DESC, requested_at DESC NULLS LAST, response_id DESC NULLS LAST) = 1),
  pages AS (SELECT account_id, endpoint, run_date, page, answered, json_array_length(doc, '$.results') AS n,
                   answered AND coalesce(json_type(doc, '$.results') = 'ARRAY', false) AS good,
                   coalesce({_whole(_get('doc', 'total_pages'))}, 1) AS tp FROM picked),
  runs AS (SELECT account_id, endpoint, run_date, max(page) AS last_page FROM page_responses GROUP BY ALL),
  numbers AS (SELECT *, unnest(range(1, greatest(last_page, 0) + 2)) AS page FROM runs),
  gaps AS (SELECT account_id, endpoint, run_date, min(page) AS gap FROM numbers
           ANTI JOIN (SELECT * FROM pages WHERE good) p USING (account_id, endpoint, run_date, page) GROUP BY ALL),
  needs AS (SELECT account_id, endpoint, run_date, gap,
                   CASE endpoint WHEN 'popular_movies' THEN 54
                        WHEN 'upcoming_movies' THEN min(page) FILTER (good AND (n = 0 OR page >= tp))
                        ELSE max(tp) FILTER (good AND page = 1) END AS need
            FROM gaps LEFT JOIN pages USING (account_id, endpoint, run_date) GROUP BY account_id, endpoint, run_date, gap),
  judged AS (SELECT *, coalesce(gap > need, false) AS usable FROM needs)
SELECT j.endpoint, j.account_id, j.run_date, usable AS good, CASE WHEN NOT usable THEN CAST(gap AS INTEGER) END AS first_bad_page,
       CASE WHEN usable THEN NULL WHEN b.page IS NULL THEN 'missing' WHEN b.answered THEN 'error_body' ELSE 'http_error' END AS reason,
       CASE WHEN usable THEN coalesce((SELECT sum(n) FROM pages p WHERE p.endpoint = j.endpoint AND p.account_id = j.account_id
                                       AND p.run_date = j.run_date AND p.page <= j.need), 0) ELSE 0 END::BIGINT AS items
FROM judged j LEFT JOIN pages b
  ON b.endpoint = j.endpoint AND b.account_id = j.account_id AND b.run_date = j.run_date AND b.page = j.gap
"""

_CHANGES = f"""
  changes AS (SELECT run_date, {_whole(_item('id'))} AS id FROM items
              WHERE NOT coalesce(lower({_item('adult')}) = 'true', false))"""

CHANGE_FEED_IDS = f"""
WITH {_paged('movie_changes', 'counted', _latest_day('movie_changes'))}, {_CHANGES}
SELECT id FROM changes WHERE id IS NOT NULL
"""

CHANGE_FEED_STREAM_IDS = f"""
WITH {_paged('movie_changes', 'counted', None)}, {_CHANGES}
SELECT DISTINCT run_date, id FROM changes WHERE id IS NOT NULL
"""

POPULAR_ARRIVAL_ORDER = f"""
WITH {_paged('popular_movies', 'fixed', _latest_day('popular_movies'))},
  rows AS (SELECT account_id, {_whole(_item('id'))} AS id, {_item('title')} AS title,
                  {_double(_item('popularity'))} AS popularity, page, position FROM items),
  firsts AS (SELECT account_id, id, title, popularity, min(page * 1000000 + position) AS first
             FROM rows GROUP BY ALL)
SELECT account_id, id, title, popularity,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY first) AS INTEGER) AS ordinal FROM firsts
"""

_POPULAR_RUN = """
  run AS (SELECT max(requested_at) AS as_of FROM page_responses
          WHERE endpoint = 'popular_movies'
            AND run_date = (SELECT max(run_date) FROM page_responses WHERE endpoint = 'popular_movies'))"""

_POPULAR_NEW = f"""
  new_rows AS (SELECT DISTINCT account_id, {_whole(_item('id'))} AS id, {_item('title')} AS title,
                      {_double(_item('popularity'))} AS popularity FROM items)"""

POPULAR_BRONZE_LOAD = f"""
WITH {_paged('popular_movies', 'fixed', _latest_day('popular_movies'))}, {_POPULAR_RUN}, {_POPULAR_NEW}
SELECT id, title, popularity, (SELECT as_of FROM run) AS job_date FROM new_rows
"""

POPULARITY_DAILY_RUN = f"""
WITH {_paged('popular_movies', 'fixed', _latest_day('popular_movies'))}, {_POPULAR_RUN}, {_POPULAR_NEW},
  bronze AS (SELECT id, title, popularity, job_date FROM popular_history
             WHERE job_date IS DISTINCT FROM (SELECT as_of FROM run)
             UNION ALL SELECT id, title, popularity, (SELECT as_of FROM run) FROM new_rows),
  d AS (SELECT {_day('as_of')} AS day FROM run)
SELECT id, title AS titulo, popularity AS popularidade, d.day AS job_date FROM bronze, d
WHERE job_date IS NOT NULL AND {_day('job_date')} = d.day
QUALIFY row_number() OVER (PARTITION BY id ORDER BY popularity DESC NULLS LAST, title DESC NULLS LAST) = 1
"""


def _snapshot(endpoint: str, rule: str, columns: str, distinct: bool = False, day_col: str = "job_date") -> str:
    select = "SELECT DISTINCT" if distinct else "SELECT"
    return f"""
WITH {_paged(endpoint, rule, _latest_day(endpoint))}
{select} account_id, {_whole(_item('id'))} AS id, {columns}, run_date AS {day_col} FROM items
"""


_MOVIE = f"{_item('original_title')} AS original_title, {_item('title')} AS title"
_TV = f"{_item('original_name')} AS original_name, {_item('name')} AS name"
_RATING = f"{_double(_item('rating'))} AS rating"

FAVORITES_BRONZE_SNAPSHOT = _snapshot("favorite_movies", "counted", _MOVIE)
NOW_PLAYING_BRONZE_SNAPSHOT = _snapshot("now_playing_movies", "counted", _MOVIE)
RATED_BRONZE_SNAPSHOT = _snapshot("rated_movies", "counted", f"{_MOVIE}, {_RATING}")
UPCOMING_BRONZE_SNAPSHOT = _snapshot("upcoming_movies", "until_empty", _MOVIE, distinct=True)
WATCHLIST_BRONZE_SNAPSHOT = _snapshot("watchlist_movies", "counted", _MOVIE)
TV_FAVORITES_BRONZE_SNAPSHOT = _snapshot("favorite_tv", "counted", _TV)
TV_RATED_BRONZE_SNAPSHOT = _snapshot("rated_tv", "counted", f"{_TV}, {_RATING}")
TV_WATCHLIST_BRONZE_SNAPSHOT = _snapshot("watchlist_tv", "counted", _TV)
TV_EPISODES_BRONZE_SNAPSHOT = _snapshot(
    "rated_tv_episodes", "counted",
    ", ".join([
        f"{_whole(_item('show_id'))} AS show_id", f"{_item('name')} AS name", f"{_item('overview')} AS overview",
        f"{_whole(_item('runtime'))} AS runtime", f"{_whole(_item('episode_number'))} AS episode_number",
        f"{_item('episode_type')} AS episode_type", f"{_whole(_item('season_number'))} AS season_number",
        f"{_double(_item('vote_average'))} AS vote_average", f"{_whole(_item('vote_count'))} AS vote_count",
        _RATING, f"{_item('still_path')} AS still_path", f"{_strict_date(_item('air_date'))} AS air_date",
    ]),
    day_col="data_hora_execucao",
)

# Tagged lists of the daily run: (tag, endpoint, paging rule, kind).
_TAGGED_LISTS = (
    ("favorites", "favorite_movies", "counted", "movie"),
    ("now_playing", "now_playing_movies", "counted", "movie"),
    ("rated", "rated_movies", "counted", "movie"),
    ("upcoming", "upcoming_movies", "until_empty", "movie"),
    ("favorites_tv", "favorite_tv", "counted", "tv"),
    ("rated_tv", "rated_tv", "counted", "tv"),
    ("watchlist_tv", "watchlist_tv", "counted", "tv"),
)


def _renamed_paged(tag: str, endpoint: str, rule: str, day: str) -> str:
    text = _paged(endpoint, rule, day)
    for cte in ("ok_pages", "runs", "pages", "need", "stops", "cnt", "good_runs", "items"):
        text = re.sub(rf"(?<![\w.]){cte}(?=( AS \(|\.|\s|\)|,|$))", f"{cte}_{tag}", text)
    return text


def _lists_daily_run() -> str:
    day = _latest_day(None)
    ctes = ",".join(_renamed_paged(tag, ep, rule, day) for tag, ep, rule, _ in _TAGGED_LISTS)
    seen = " UNION ALL ".join(
        f"SELECT '{kind}' AS kind, {_whole(_item('id'))} AS id, '{tag}' AS tag FROM items_{tag}"
        for tag, _, _, kind in _TAGGED_LISTS
    )
    return f"""
WITH {ctes},
  seen AS (SELECT kind, id, list_sort(list_distinct(list(tag))) AS tags FROM ({seen}) WHERE id IS NOT NULL
           GROUP BY kind, id),
  d AS (SELECT {day} AS day)
SELECT r.kind, r.id,
       CASE WHEN s.id IS NULL THEN r.insertion_date
            WHEN r.insertion_date IS NULL THEN NULL ELSE least(r.insertion_date, (SELECT day FROM d)) END
         AS insertion_date,
       CASE WHEN s.id IS NULL THEN r.source_types
            ELSE array_to_string(list_sort(list_distinct(
                   list_concat(coalesce(string_split(r.source_types, ','), []), s.tags))), ',') END AS source_types
FROM source_registry r LEFT JOIN seen s ON s.kind = r.kind AND s.id = r.id
UNION ALL
SELECT s.kind, s.id, (SELECT day FROM d), array_to_string(s.tags, ',') FROM seen s
WHERE NOT EXISTS (SELECT 1 FROM source_registry r WHERE r.kind = s.kind AND r.id = s.id)
"""


LISTS_DAILY_RUN = _lists_daily_run()

# Lists that silver tables are made of: (list name, endpoint, item columns).
_SILVER_LISTS = (
    ("favorites", "favorite_movies"), ("now_playing", "now_playing_movies"), ("rated", "rated_movies"), ("watchlist", "watchlist_movies"),
)


def _one_list_view(day: str | None, stored: str) -> str:
    """The silver list tables over the snapshots of ``day`` (every day when None) and the stored ones."""
    ctes = ",".join(_renamed_paged(tag, endpoint, "counted", day) for tag, endpoint in _SILVER_LISTS)
    new = " UNION ALL ".join(
        f"SELECT account_id, '{tag}' AS list_name, run_date AS job_date, {_whole(_item('id'))} AS id, {_MOVIE}, "
        f"{_double(_item('rating')) if tag == 'rated' else 'CAST(NULL AS DOUBLE)'} AS rating FROM items_{tag}" for tag, _ in _SILVER_LISTS
    )
    good = " UNION ALL ".join(f"SELECT account_id, '{tag}' AS list_name, run_date AS job_date FROM good_runs_{tag}" for tag, _ in _SILVER_LISTS)
    silver = {
        name: text.replace("FROM list_snapshots", "FROM history")
        for name, text in (("f", FAVORITES_SILVER), ("n", NOW_PLAYING_SILVER), ("r", RATED_SILVER), ("w", WATCHLIST_SILVER))
    }
    return f"""
WITH {ctes}, good AS ({good}),
  history AS ({stored} {new})
SELECT 'favorites' AS list_name, account_id, id, title, NULL::DOUBLE AS rating, add_date AS first_date, last_date FROM ({silver["f"]})
UNION ALL SELECT 'now_playing', account_id, id, title, NULL, NULL, last_date FROM ({silver["n"]})
UNION ALL SELECT 'rated', account_id, id, title, rating, rated_date, NULL FROM ({silver["r"]})
UNION ALL SELECT 'watchlist', account_id, id, title, NULL, NULL, last_date FROM ({silver["w"]})
"""


LISTS_PUBLISH_RUN = _one_list_view(_latest_day(None), """
  SELECT account_id, list_name, job_date, id, original_title, title, rating FROM list_snapshots
  ANTI JOIN good USING (account_id, list_name, job_date) UNION ALL""")

LISTS_STREAM_SILVER = _one_list_view(None, "")

# --- change-feed merge and streamed details -------------------------------------------------

DETAILS_CHANGED_MERGE = f"""
WITH {_paged('movie_changes', 'counted', _latest_day('movie_changes'))}, {_CHANGES},
  run AS (SELECT max(requested_at) AS as_of FROM page_responses
          WHERE endpoint = 'movie_changes' AND run_date = {_latest_day('movie_changes')}),
  {CLASSIFIED_RESPONSES}, {LATEST_RESPONSES},
  src_raw AS (SELECT l.requested_at, l.request_id, {FLAT_COLUMNS} FROM latest l
              WHERE l.outcome = 'ok' AND l.movie_id IN (SELECT id FROM changes WHERE id IS NOT NULL)),
  src AS (SELECT * EXCLUDE (requested_at, request_id) FROM src_raw
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT m.* FROM movie_details m WHERE m.id IS NULL OR m.id NOT IN (SELECT id FROM src)
UNION ALL
SELECT s.*, m.job_date, (SELECT as_of FROM run) FROM src s JOIN movie_details m ON m.id = s.id
UNION ALL
SELECT s.*, (SELECT as_of FROM run), (SELECT as_of FROM run) FROM src s
WHERE NOT EXISTS (SELECT 1 FROM movie_details m WHERE m.id = s.id)
"""

DETAILS_STREAM_UPSERT = f"""
WITH {CLASSIFIED_RESPONSES},
  flat AS (SELECT request_id, requested_at, {FLAT_COLUMNS} FROM classified WHERE outcome = 'ok'),
  firsts AS (SELECT id, min(requested_at) AS job_date FROM flat GROUP BY id)
SELECT f.id, f.request_id, f.title, f.release_date, f.budget, f.popularity, f.vote_count, firsts.job_date,
       f.requested_at AS updated_date
FROM flat f JOIN firsts USING (id)
QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY f.requested_at DESC NULLS LAST, f.request_id DESC,
                           f.title DESC NULLS LAST, f.release_date DESC NULLS LAST, f.budget DESC NULLS LAST,
                           f.popularity DESC NULLS LAST, f.vote_count DESC NULLS LAST) = 1
"""


MOVIE_VERSION_HISTORY = f"""
WITH {CLASSIFIED_RESPONSES},
  seen AS (SELECT requested_at, request_id, {FLAT_COLUMNS} FROM classified WHERE outcome = 'ok'),
  once AS (SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY id, requested_at ORDER BY request_id DESC NULLS LAST) = 1),
  valued AS (SELECT *, row(title, status, release_date, budget, revenue)::VARCHAR AS state,
                    concat_ws('|', title IS NULL, status IS NULL) AS absent FROM once),
  marked AS (SELECT *, CASE WHEN state = lag(state) OVER w AND absent = lag(absent) OVER w THEN 0 ELSE 1 END AS new
             FROM valued WINDOW w AS (PARTITION BY id ORDER BY requested_at)),
  numbered AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY requested_at) AS version FROM marked),
  joined AS (SELECT id, first(title) AS title, first(status) AS status, first(release_date) AS release_date,
                    first(budget) AS budget, first(revenue) AS revenue, min(requested_at) AS valid_from, count(*) AS observations
             FROM numbered GROUP BY id, version)
SELECT id, title, status, release_date, budget, revenue, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, observations FROM joined
"""

FACT_BACKFILL = f"""
WITH {CLASSIFIED_RESPONSES},
  seen AS (SELECT requested_at, request_id, {FLAT_COLUMNS} FROM classified WHERE outcome = 'ok'),
  days AS (SELECT DISTINCT {_day('requested_at')} AS day FROM seen
           WHERE {_day('requested_at')} NOT IN (SELECT {_day('job_date')} FROM movie_facts WHERE job_date IS NOT NULL))
SELECT id, vote_count AS votos, vote_average AS media_votos, popularity AS popularidade,
       timezone('UTC', day + INTERVAL 86399 SECOND) AS job_date
FROM days JOIN seen ON {_day('requested_at')} <= day
QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY requested_at DESC, request_id DESC) = 1
"""

ACCOUNT_GENRE_TASTE = """
WITH latest AS (SELECT account_id, id, rating FROM list_snapshots WHERE list_name = 'rated'
                QUALIFY row_number() OVER (PARTITION BY account_id, id ORDER BY job_date DESC NULLS LAST, rating DESC NULLS LAST) = 1),
  rated AS (SELECT *, avg(rating) OVER (PARTITION BY account_id) AS account_avg FROM latest WHERE rating IS NOT NULL),
  genres AS (SELECT DISTINCT id, unnest(string_split(generos, ', ')) AS genre FROM details_silver)
SELECT account_id, genre, count(*) AS movies, avg(rating) AS avg_rating, any_value(account_avg) AS account_avg
FROM rated JOIN genres USING (id) WHERE genre <> '' GROUP BY account_id, genre
"""


def _reconciled(source: str, target: str, source_updated: str, target_updated: str) -> str:
    return f"""
SELECT '{source}' AS source, '{target}' AS target, count(*) FILTER (s.id = t.id) AS matched,
       count(*) FILTER (t.id IS NULL) AS missing, count(*) FILTER (s.id IS NULL) AS extra,
       {'NULL' if 'NULL' in (source_updated, target_updated) else 'count(*) FILTER (s.updated > t.updated)'} AS stale
FROM (SELECT id, max({source_updated}) AS updated FROM {source} WHERE id IS NOT NULL GROUP BY id) s
FULL JOIN (SELECT id, max({target_updated}) AS updated FROM {target} WHERE id IS NOT NULL
           {'AND job_date = (SELECT max(job_date) FROM movie_facts)' if target == 'movie_facts' else ''} GROUP BY id) t
ON s.id = t.id"""


LAYER_RECONCILIATION = " UNION ALL ".join([
    _reconciled("id_history", "movie_details", "NULL", "updated_date"),
    _reconciled("movie_details", "details_silver", "updated_date", "updated_date"),
    _reconciled("details_silver", "movie_dim", "updated_date", "updated_date"),
    _reconciled("details_silver", "movie_facts", "updated_date", "NULL"),
])

MOVIE_REPORT_TABLE = """
WITH facts AS (SELECT * FROM movie_facts QUALIFY row_number() OVER (PARTITION BY id ORDER BY job_date DESC NULLS LAST,
                 votos DESC NULLS LAST, media_votos DESC NULLS LAST, popularidade DESC NULLS LAST) = 1),
  today AS (SELECT DISTINCT id FROM popular_history
            WHERE job_date >= (SELECT date_trunc('day', max(job_date)) FROM popular_history)),
  watched AS (SELECT id, count(DISTINCT account_id) AS accounts FROM list_snapshots WHERE list_name = 'watchlist' GROUP BY id)
SELECT d.id, d.titulo, d.generos, d.nome_colecao, d.data_lancamento, d.orcamento, d.receita, d.duracao,
       d.receita - d.orcamento AS lucro, f.votos, f.media_votos, f.popularidade, t.id IS NOT NULL AS popular_hoje,
       coalesce(w.accounts, 0) AS contas_assistir
FROM movie_dim d LEFT JOIN facts f ON f.id = d.id LEFT JOIN today t ON t.id = d.id LEFT JOIN watched w ON w.id = d.id
"""


def all_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    names = [
        "movie_version_history", "fact_backfill", "account_genre_taste", "layer_reconciliation", "movie_report_table",
        "flatten_movie_documents", "keyed_lookup_outcomes", "document_quarantine", "lookup_retry_queue",
        "lookup_status_daily", "details_backlog", "details_new_load", "details_load_restart", "run_counts",
        "ids_history_load", "details_silver_refresh", "silver_incremental_replay", "details_duplicate_audit",
        "movie_dim_upsert", "movie_fact_snapshot", "fact_latest_measures", "fact_vote_growth",
        "collection_profit", "genre_movie_counts", "catalogue_language_summary", "dimension_drift",
        "profit_report", "favorites_silver", "now_playing_silver", "rated_silver", "watchlist_silver",
        "watchlist_gold", "rated_latest_rating", "list_removed_titles", "list_membership_spells",
        "rating_change_log", "watchlist_now_playing", "upcoming_with_details",
        "registry_rebuild_from_snapshots", "registry_merge", "registry_tag_normalize", "registry_tag_counts",
        "registry_state_roundtrip", "snapshot_csv_roundtrip", "popular_silver_rebuild", "popular_gold_today",
        "popular_presence_days", "popular_top_daily", "popular_missing_details", "export_daily_delta",
        "export_vanished_ids", "paged_counted", "paged_fixed", "paged_until_empty", "change_feed_ids",
        "popular_arrival_order", "popular_bronze_load", "popularity_daily_run", "favorites_bronze_snapshot",
        "now_playing_bronze_snapshot", "rated_bronze_snapshot", "upcoming_bronze_snapshot",
        "watchlist_bronze_snapshot", "tv_favorites_bronze_snapshot", "tv_rated_bronze_snapshot",
        "tv_watchlist_bronze_snapshot", "tv_episodes_bronze_snapshot", "lists_daily_run",
        "details_changed_merge", "details_stream_upsert", "change_feed_stream_ids", "popular_stream_today",
    ]
    names += ["details_fetch_plan", "genre_profit", "fact_daily_rollup", "fact_movers", "tv_episode_ratings", "page_run_report", "lists_publish_run", "lists_stream_silver"]
    names += ["watchlist_movie_changes", "tv_show_report", "account_recommendations", "catalogue_id_repair"]
    out = {name: globals()[name.upper()] for name in names}
    out["registry_stream_from_snapshots"] = STREAM_REGISTRY_FROM_SNAPSHOTS
    return out

# --- queries of this catalogue beyond the daily jobs -----------------------------------------

DETAILS_FETCH_PLAN = f"""
WITH {CLASSIFIED_RESPONSES}, {LATEST_RESPONSES},
  {_paged('movie_changes', 'counted', _latest_day('movie_changes'))}, {_CHANGES},
  fails AS (SELECT movie_id FROM latest WHERE outcome = 'failed'),
  reasons AS (
    SELECT DISTINCT id, 'new' AS reason FROM id_history h
      WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movie_details d WHERE d.id = h.id)
    UNION ALL SELECT movie_id, 'retry' FROM fails
    UNION ALL SELECT id, 'changed' FROM changes WHERE id IS NOT NULL),
  pop_day AS (SELECT {_day('max(job_date)')} AS day FROM popular_history),
  pop AS (SELECT id, max(popularity) AS popularity FROM popular_history, pop_day
          WHERE {_day('job_date')} = pop_day.day AND id IS NOT NULL GROUP BY id)
SELECT r.id, array_to_string(list_sort(list_distinct(list(r.reason))), ',') AS reasons,
       any_value(p.popularity) AS popularity
FROM reasons r LEFT JOIN pop p USING (id) WHERE r.id IS NOT NULL GROUP BY r.id
"""

GENRE_PROFIT = """
WITH g AS (SELECT id, receita - orcamento AS lucro, unnest(string_split(generos, ', ')) AS genre
           FROM movie_dim WHERE generos IS NOT NULL),
  r AS (SELECT id, genre, max(lucro) AS lucro FROM g WHERE genre <> '' GROUP BY id, genre),
  best AS (SELECT genre, id AS best_id FROM r WHERE lucro IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY genre ORDER BY lucro DESC, id ASC) = 1)
SELECT genre, count(DISTINCT id) AS movies, CAST(sum(lucro) AS BIGINT) AS lucro_total,
       any_value(best.best_id) AS best_id
FROM r LEFT JOIN best USING (genre) GROUP BY genre
"""

FACT_DAILY_ROLLUP = """
WITH per AS (SELECT job_date, count(DISTINCT id) AS movies, CAST(sum(votos) AS BIGINT) AS votes_total,
                    avg(media_votos) AS media_votos_avg, avg(popularidade) AS popularidade_avg
             FROM movie_facts WHERE job_date IS NOT NULL GROUP BY job_date)
SELECT *, votes_total - lag(votes_total) OVER (ORDER BY job_date) AS votes_added FROM per
"""

FACT_MOVERS = """
WITH per AS (SELECT id, job_date, max(votos) AS votos FROM movie_facts
             WHERE votos IS NOT NULL AND job_date IS NOT NULL GROUP BY id, job_date),
  grown AS (SELECT *, lag(votos) OVER (PARTITION BY id ORDER BY job_date) AS prev_votos FROM per),
  ranked AS (SELECT job_date, CAST(row_number() OVER (PARTITION BY job_date ORDER BY votos - prev_votos DESC, id)
                                   AS INTEGER) AS rank,
                    id, votos, prev_votos, votos - prev_votos AS growth
             FROM grown WHERE prev_votos IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 10
"""

TV_EPISODE_RATINGS = f"""
WITH {_paged('rated_tv_episodes', 'counted', None)},
  rows AS (SELECT account_id, run_date, {_whole(_item('id'))} AS id, {_whole(_item('show_id'))} AS show_id,
                  {_item('name')} AS name, {_double(_item('rating'))} AS rating FROM items
           WHERE {_whole(_item('id'))} IS NOT NULL),
  latest AS (SELECT account_id, id, show_id, name, rating FROM rows
             QUALIFY row_number() OVER (PARTITION BY account_id, id ORDER BY run_date DESC NULLS LAST,
                                        rating DESC NULLS LAST, show_id DESC NULLS LAST, name DESC NULLS LAST) = 1),
  spans AS (SELECT account_id, id, min(run_date) AS first_rated, max(run_date) AS last_rated,
                   count(DISTINCT run_date) AS snapshots FROM rows GROUP BY account_id, id)
SELECT l.*, s.first_rated, s.last_rated, s.snapshots FROM latest l
JOIN spans s ON s.account_id = l.account_id AND s.id = l.id
"""

WATCHLIST_MOVIE_CHANGES = f"""
WITH {CLASSIFIED_RESPONSES},
  seen AS (SELECT requested_at, request_id, {FLAT_COLUMNS} FROM classified WHERE outcome = 'ok'),
  once AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY requested_at) AS number
           FROM (SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY id, requested_at ORDER BY request_id DESC NULLS LAST) = 1)),
  told AS (SELECT id, requested_at, number, 'title' AS field, nullif(trim(title), '') AS value FROM once
           UNION ALL SELECT id, requested_at, number, 'status', nullif(trim(status), '') FROM once
           UNION ALL SELECT id, requested_at, number, 'release_date', CAST(release_date AS VARCHAR) FROM once),
  changes AS (SELECT *, lag(value) OVER (PARTITION BY id, field ORDER BY requested_at) AS old_value FROM told WHERE value IS NOT NULL
              QUALIFY number > 1 AND value IS DISTINCT FROM old_value),
  days AS (SELECT DISTINCT account_id, job_date FROM list_snapshots WHERE list_name = 'watchlist'),
  asked AS (SELECT a.account_id, c.*, (SELECT max(job_date) FROM days d
                   WHERE d.account_id = a.account_id AND d.job_date <= {_day('c.requested_at')}) AS job_date
            FROM changes c, (SELECT DISTINCT account_id FROM days) a)
SELECT account_id, id, requested_at AS changed_at, field, old_value, value AS new_value FROM asked q
WHERE EXISTS (SELECT 1 FROM list_snapshots s WHERE s.list_name = 'watchlist' AND s.account_id = q.account_id
              AND s.job_date = q.job_date AND s.id = q.id)
"""

TV_SHOW_REPORT = f"""
WITH {_paged('rated_tv_episodes', 'counted', None)},
  tv AS (SELECT * FROM list_snapshots WHERE list_name IN ('favorites_tv', 'rated_tv', 'watchlist_tv')),
  current AS (SELECT DISTINCT account_id, id, list_name FROM tv
              WHERE job_date = (SELECT max(job_date) FROM tv t WHERE t.account_id = tv.account_id AND t.list_name = tv.list_name)),
  names AS (SELECT account_id, id, title FROM tv WHERE title IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY account_id, id ORDER BY job_date DESC, title DESC) = 1),
  ratings AS (SELECT account_id, id, rating FROM tv WHERE list_name = 'rated_tv'
              QUALIFY row_number() OVER (PARTITION BY account_id, id ORDER BY job_date DESC, rating DESC NULLS LAST) = 1),
  given AS (SELECT account_id, {_whole(_item('show_id'))} AS id, {_whole(_item('id'))} AS episode,
                   {_double(_item('rating'))} AS rating, run_date FROM items),
  newest AS (SELECT * FROM given WHERE id IS NOT NULL AND episode IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY account_id, id, episode ORDER BY run_date DESC, rating DESC NULLS LAST) = 1),
  episodes AS (SELECT account_id, id, count(*) AS episodes, avg(rating) AS episode_avg FROM newest GROUP BY account_id, id),
  shows AS (SELECT account_id, id FROM tv UNION SELECT account_id, id FROM episodes)
SELECT s.account_id, s.id, n.title AS name, f.id IS NOT NULL AS favorite, w.id IS NOT NULL AS watchlist, r.rating,
       coalesce(e.episodes, 0) AS episodes, e.episode_avg
FROM shows s LEFT JOIN names n USING (account_id, id) LEFT JOIN ratings r USING (account_id, id) LEFT JOIN episodes e USING (account_id, id)
LEFT JOIN current f ON f.account_id = s.account_id AND f.id = s.id AND f.list_name = 'favorites_tv'
LEFT JOIN current w ON w.account_id = s.account_id AND w.id = s.id AND w.list_name = 'watchlist_tv'
"""

ACCOUNT_RECOMMENDATIONS = """
WITH rated AS (SELECT account_id, id, rating FROM list_snapshots WHERE list_name = 'rated'
               QUALIFY row_number() OVER (PARTITION BY account_id, id ORDER BY job_date DESC NULLS LAST, rating DESC NULLS LAST) = 1),
  genres AS (SELECT DISTINCT id, genre FROM (SELECT id, unnest(string_split(generos, ', ')) AS genre FROM details_silver) WHERE genre <> ''),
  movies AS (SELECT id, max(media_votos) AS votes, max(titulo) AS titulo FROM details_silver GROUP BY id
             HAVING bool_or(coalesce(status_lancamento = 'Released', false))),
  fits AS (SELECT r.account_id, c.id, round(sum(r.rating) / count(*), 6) AS fit
           FROM rated r JOIN genres g ON g.id = r.id JOIN genres c ON c.genre = g.genre
           WHERE r.rating IS NOT NULL GROUP BY r.account_id, c.id)
SELECT f.account_id, CAST(row_number() OVER (PARTITION BY f.account_id ORDER BY fit DESC, votes DESC NULLS LAST, f.id) AS INTEGER) AS rank,
       f.id, titulo, fit
FROM fits f JOIN movies USING (id)
WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.account_id = f.account_id AND r.id = f.id) QUALIFY rank <= 10
"""


def _repaired(layer: str, table: str, title: str, order: str, job_date: str) -> str:
    return f"""
SELECT '{layer}' AS layer, now AS id, {title} AS title, {job_date} AS job_date, updated_date, merged_rows
FROM (SELECT t.*, coalesce(e.now, t.id) AS now, count(*) OVER (PARTITION BY coalesce(e.now, t.id)) AS merged_rows
      FROM {table} t LEFT JOIN ends e USING (id)) x
QUALIFY row_number() OVER (PARTITION BY now ORDER BY updated_date DESC NULLS LAST, {order}) = 1"""


def _newest_by(schema) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in schema.fieldNames() if c not in ("id", "updated_date"))


CATALOGUE_ID_REPAIR = f"""
WITH RECURSIVE {CLASSIFIED_RESPONSES},
  found AS (SELECT movie_id, requested_at, request_id, {_whole(_get('doc', 'id'))} AS answered FROM classified WHERE outcome = 'ok'),
  merges AS (SELECT movie_id, answered FROM (SELECT * FROM found QUALIFY row_number() OVER
               (PARTITION BY movie_id ORDER BY requested_at DESC, request_id DESC) = 1) WHERE answered <> movie_id),
  reached(id, other) AS (SELECT movie_id, answered FROM merges
                         UNION SELECT r.id, m.answered FROM reached r JOIN merges m ON m.movie_id = r.other),
  ends AS (SELECT id, min(other) AS now FROM reached
           WHERE other NOT IN (SELECT movie_id FROM merges) OR other IN (SELECT id FROM reached WHERE id = other) GROUP BY id)
{_repaired('bronze', 'movie_details', 'title', _newest_by(schemas.MOVIE_DETAILS), 'min(job_date) OVER (PARTITION BY now)')} UNION ALL
{_repaired('silver', 'details_silver', 'titulo', _newest_by(schemas.DETAILS_SILVER), 'min(job_date) OVER (PARTITION BY now)')} UNION ALL
{_repaired('dimension', 'movie_dim', 'titulo', _newest_by(schemas.MOVIE_DIM), 'CAST(NULL AS TIMESTAMPTZ)')}
"""
