"""DuckDB SQL equivalents of the queries in `lookups`."""

from reelmart.queries.cleaning_sql import RESPONSES_CTE
from reelmart.queries.common_sql import MATCHES_CTE, listings, query, resolved, status

PROBE_CACHE = query(
    listings(),
    select=f"""
SELECT k.lookup_key, num_movies, c.lookup_key IS NOT NULL AS cached, if(cached, {status("payload")}, NULL) AS status
FROM (SELECT lookup_key, count(DISTINCT movie_id) AS num_movies FROM listings GROUP BY 1) k
LEFT JOIN lookup_cache c ON c.lookup_key = k.lookup_key""",
)

MATCH_BY_TITLE = query(listings(), MATCHES_CTE, select="FROM by_title")

MATCH_BY_SEARCH = query(listings(), MATCHES_CTE, select="FROM by_search")

RESOLVE_LOOKUPS = query(
    listings(),
    MATCHES_CTE,
    resolved(),
    select="SELECT lookup_key, * EXCLUDE (lookup_key) FROM resolved",
)

RETRY_FAILED_LOOKUPS = query(
    rf"""
failures AS (
    SELECT lookup_key, {status("payload")} AS old_status,
           regexp_extract(lookup_key, '(?s)^(.*)\|\|(None|[0-9]{{1,9}})$', ['title', 'year']) AS parts
    FROM lookup_cache WHERE old_status NOT IN ('ok', 'not_found')),
lookups AS (
    SELECT lookup_key, parts.title AS title, TRY_CAST(parts.year AS INT) AS title_year
    FROM failures WHERE parts.year <> '')""",
    MATCHES_CTE,
    select="""
SELECT lookup_key, old_status, if(imdb_id IS NULL, 'not_found', 'ok') AS new_status,
       coalesce(source, 'none') AS source, imdb_id
FROM failures LEFT JOIN matched USING (lookup_key)""",
)

MERGE_LOOKUP_CACHE = query(
    RESPONSES_CTE,
    """
first_runs AS (SELECT lookup_key, min(run_id) AS run_id FROM replies WHERE call_kind = 'title' GROUP BY 1),
used AS (
    FROM replies JOIN first_runs USING (lookup_key, run_id)
    QUALIFY row_number() OVER (PARTITION BY lookup_key, call_kind ORDER BY response_id) = 1),
chains AS (
    SELECT t.*, d.body AS detail_body,
           t.status <> 'ok' AND NOT t.halts_load AND s.status = 'ok' AND s.first_hit_id <> '' AND d.status = 'ok'
               AS by_detail
    FROM used t
    LEFT JOIN used s ON s.lookup_key = t.lookup_key AND s.call_kind = 'search'
    LEFT JOIN used d ON d.lookup_key = t.lookup_key AND d.call_kind = 'detail'
    WHERE t.call_kind = 'title')""",
    select="""
SELECT *, 'cache' AS origin FROM lookup_cache
UNION ALL
SELECT lookup_key,
       CASE WHEN by_detail THEN detail_body WHEN decoded THEN body
            ELSE '{"Response":"False","Error":"undecodable"}' END,
       if(by_detail, 'detail', 'title')
FROM chains ANTI JOIN lookup_cache USING (lookup_key)""",
)

PROVIDER_RUN_HEALTH = query(
    RESPONSES_CTE,
    select="""
SELECT run_id, count(*) AS num_calls, count(DISTINCT lookup_key) AS num_keys,
       count(DISTINCT lookup_key) FILTER (status = 'ok' AND call_kind IN ('title', 'detail')) AS keys_resolved,
       count(*) FILTER (status = 'error') AS error_calls, min(halt_id) AS first_halt_id,
       count(*) FILTER (response_id > halt_id) AS calls_after_halt,
       min(called_at) AS started_at, max(called_at) AS ended_at
FROM (SELECT *, min(response_id) FILTER (halts_load) OVER (PARTITION BY run_id) AS halt_id FROM replies)
GROUP BY run_id""",
)

FETCH_UNTIL_HALT = query(
    RESPONSES_CTE,
    """
queued AS (
    FROM replies WHERE call_kind = 'title'
    QUALIFY row_number() OVER (PARTITION BY run_id, lookup_key ORDER BY response_id) = 1),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY response_id) AS place,
           coalesce(response_id <= min(response_id) FILTER (halts_load) OVER (PARTITION BY run_id), true) AS fetched
    FROM queued)""",
    select="""
SELECT run_id, lookup_key, place, fetched, if(fetched, status, 'skipped') AS status, if(fetched, body, NULL) AS payload
FROM placed""",
)
