"""DuckDB SQL reference queries for `jobs`."""

from reelmart.queries.cleaning_sql import CSV_ROWS_CTE, FILE_CACHE_CTE
from reelmart.queries.common_sql import (
    GENRE_LIST,
    KNOWN_MOVIE_IDS,
    MATCHES_CTE,
    NAMED_LINKS_CTE,
    LOOKUP_KEY_EXPR,
    added_ratings_cte,
    clean_payloads_sql,
    clean_records_sql,
    format_each,
    listings,
    query,
    resolved,
    status,
    title_matches,
)
from reelmart.queries.merges_sql import UPSERTED_FROM_CACHE_CTE, upserted
from reelmart.queries.reports_sql import RUN_REPORTS
from reelmart.schemas import DETAIL_COLUMNS, METADATA_COLUMNS

_INCOMPLETE_CONDITION = "(director IS NULL OR imdb_id IS NULL)"
_NEW_LINKS_CTE = (
    "new_links AS (SELECT movie_id, genre FROM mentions EXCEPT FROM named_links)"
)
_NEW_GENRE_COUNT = (
    "(SELECT count(DISTINCT genre) FROM mentions ANTI JOIN genres USING (genre))"
)
_POST_UPSERT_CTES = (
    NAMED_LINKS_CTE,
    _NEW_LINKS_CTE,
    added_ratings_cte(KNOWN_MOVIE_IDS),
)
LOAD_CTES = (
    listings(),
    MATCHES_CTE,
    resolved(),
    upserted("resolved"),
    *_POST_UPSERT_CTES,
)


def _backfill_ctes(
    prefix: str,
    movies: str,
    cached_metadata: str,
    batch_size: int,
    ratings: str = "ratings",
    eligible: str = "true",
) -> str:
    """Build the `{prefix}_log` and `{prefix}_movies` CTEs. `cached_metadata` names a table of parsed responses."""
    return f"""
{prefix}_candidates AS MATERIALIZED (
    SELECT movie_id, title, title_year, {LOOKUP_KEY_EXPR} AS lookup_key,
           CAST(row_number() OVER (ORDER BY count(*) DESC, movie_id) AS INT) AS place
    FROM {movies} JOIN {ratings} USING (movie_id) WHERE {_INCOMPLETE_CONDITION} AND {eligible}
    GROUP BY movie_id, title, title_year QUALIFY place <= {batch_size}),
{prefix}_answers AS MATERIALIZED (
    SELECT lookup_key, true AS was_cached, {format_each("{0}", METADATA_COLUMNS)} FROM {cached_metadata}
    UNION ALL
    SELECT lookup_key, false, {format_each("p.{0}", METADATA_COLUMNS)}
    FROM {title_matches(f"(FROM {prefix}_candidates ANTI JOIN {cached_metadata} USING (lookup_key))")}
    LEFT JOIN records p USING (imdb_id)),
{prefix}_patches AS MATERIALIZED (
    SELECT c.movie_id, place, lookup_key, was_cached, {format_each("a.{0}", DETAIL_COLUMNS)}, nullif(a.imdb_id, '') AS claimed_id,
           if(c.movie_id = coalesce(holder.movie_id, first(c.movie_id) OVER (PARTITION BY a.imdb_id ORDER BY place)),
              claimed_id, NULL) AS imdb_id
    FROM {prefix}_candidates c JOIN {prefix}_answers a USING (lookup_key)
    LEFT JOIN {movies} holder ON holder.imdb_id = a.imdb_id),
{prefix}_movies AS MATERIALIZED (
    SELECT m.* REPLACE ({format_each("coalesce(p.{0}, m.{0}) AS {0}", METADATA_COLUMNS)})
    FROM {movies} m LEFT JOIN {prefix}_patches p ON p.movie_id = m.movie_id),
{prefix}_log AS MATERIALIZED (
    SELECT movie_id, place,
           if(list_bool_or([{format_each("p.{0} IS NOT NULL", METADATA_COLUMNS)}]), 'enriched', 'skipped') AS outcome,
           {format_each("m.{0}", METADATA_COLUMNS)}, lookup_key, was_cached,
           claimed_id IS NOT NULL AND p.imdb_id IS NULL AS id_conflict
    FROM {prefix}_patches p JOIN {prefix}_movies m USING (movie_id))"""


def _metadata_ctes(cache_table: str = "lookup_cache") -> str:
    return f"records AS {clean_records_sql('provider_catalog')}, cached AS {clean_payloads_sql(cache_table)}"


def _doubling_batch_ctes(num_batches: int) -> str:
    """Build CTEs up to `tried_{num_batches}`, the movies attempted so far. Batch size starts at 500 and doubles."""
    ctes = [
        "batch_0_movies AS (FROM movies)",
        "tried_0 AS (SELECT movie_id FROM movies LIMIT 0)",
    ]
    for i in range(num_batches):
        unattempted_condition = f"movie_id NOT IN (SELECT movie_id FROM tried_{i})"
        ctes += [
            _backfill_ctes(
                f"batch_{i + 1}",
                f"batch_{i}_movies",
                "cached",
                500 * 2**i,
                eligible=unattempted_condition,
            ),
            f"""tried_{i + 1} AS MATERIALIZED (
                FROM tried_{i} UNION ALL BY NAME SELECT *, {i + 1} AS round_no FROM batch_{i + 1}_log)""",
        ]
    return ",\n".join(ctes)


_ORDERED_ROWS_TEMPLATE = "(SELECT *, row_number() OVER (ORDER BY file_name, row_no) AS src_pos FROM {} WHERE problem IS NULL)"

LOAD_FROM_FILES = query(
    CSV_ROWS_CTE,
    FILE_CACHE_CTE,
    listings(_ORDERED_ROWS_TEMPLATE.format("movie_rows")),
    MATCHES_CTE,
    resolved("file_cache"),
    upserted("resolved", stored="(FROM movies LIMIT 0)"),
    added_ratings_cte(
        "SELECT movie_id FROM listings",
        _ORDERED_ROWS_TEMPLATE.format("rating_rows"),
        "(FROM ratings LIMIT 0)",
    ),
    select=f"""
SELECT u.* EXCLUDE (created_at),
       (SELECT {GENRE_LIST} FROM mentions WHERE movie_id = u.movie_id) AS genre_list,
       (SELECT count(*) FROM added WHERE movie_id = u.movie_id) AS num_ratings,
       (SELECT coalesce(sum(rating), 0) FROM added WHERE movie_id = u.movie_id) AS rating_sum
FROM upserted u""",
)

LOAD_INCREMENTAL = query(
    *LOAD_CTES,
    "all_links AS (SELECT movie_id FROM movie_genres UNION ALL SELECT movie_id FROM new_links)",
    "all_ratings AS (SELECT movie_id FROM ratings UNION ALL SELECT movie_id FROM added)",
    select="""
SELECT *, (SELECT count(*) FROM all_links WHERE movie_id = u.movie_id) AS num_links,
       (SELECT count(*) FROM all_ratings WHERE movie_id = u.movie_id) AS num_ratings
FROM upserted u""",
)

LOAD_OFFLINE = query(
    listings(),
    UPSERTED_FROM_CACHE_CTE,
    *_POST_UPSERT_CTES,
    select=f"""
SELECT (SELECT count(*) FROM movies_raw) AS movies_read,
       (SELECT count(*) FROM movies_raw WHERE movie_id IS NULL OR title IS NULL) AS movies_rejected,
       (SELECT count(*) FROM incoming ANTI JOIN movies USING (movie_id)) AS movies_inserted,
       (SELECT count(*) FROM incoming SEMI JOIN movies USING (movie_id)) AS movies_updated,
       (SELECT count(*) FROM lookups SEMI JOIN lookup_cache USING (lookup_key)) AS keys_cached,
       (SELECT count(*) FROM lookups ANTI JOIN lookup_cache USING (lookup_key)) AS keys_skipped,
       {_NEW_GENRE_COUNT} AS genres_added,
       (SELECT count(*) FROM new_links) AS links_added,
       (SELECT count(*) FROM upserted WHERE NOT {_INCOMPLETE_CONDITION}) AS movies_complete,
       (SELECT count(*) FROM ratings_raw) AS ratings_read,
       (SELECT count(*) FROM ratings_raw ANTI JOIN upserted USING (movie_id)) AS ratings_dropped,
       (SELECT count(*) FROM ratings_raw SEMI JOIN upserted USING (movie_id)) AS ratings_attempted,
       (SELECT count(*) FROM added) AS ratings_inserted""",
)

LOAD_FIRST_MOVIES = query(
    listings("(FROM movies_raw ORDER BY src_pos LIMIT 50)"),
    added_ratings_cte(KNOWN_MOVIE_IDS),
    select="""
SELECT movie_id,
       CASE WHEN movie_id IN (SELECT movie_id FROM listings) THEN 'loaded'
            WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'stored' ELSE 'unknown' END AS state,
       count(*) AS ratings_read, count(*) FILTER (src_pos IN (SELECT src_pos FROM added)) AS ratings_inserted
FROM ratings_raw GROUP BY movie_id""",
)

LOAD_RESTART = query(
    *LOAD_CTES,
    f"""
growth (table_name, rows_before, rows_added, nulls_after) AS (
    SELECT 'movies', count(*), (SELECT count(*) FROM incoming ANTI JOIN movies USING (movie_id)),
           (SELECT count(*) FROM upserted WHERE imdb_id IS NULL) FROM movies
    UNION ALL SELECT 'genres', count(*), {_NEW_GENRE_COUNT}, 0 FROM genres
    UNION ALL SELECT 'movie_genres', count(*), (SELECT count(*) FROM new_links), 0 FROM movie_genres
    UNION ALL SELECT 'ratings', count(*), (SELECT count(*) FROM added),
           count(*) FILTER (rating_ts IS NULL) + (SELECT count(*) FROM added WHERE rating_ts IS NULL) FROM ratings
    UNION ALL SELECT 'lookup_cache', count(*), (SELECT count(*) FROM resolved WHERE source <> 'cache'), 0
           FROM lookup_cache)""",
    select="SELECT table_name, rows_before, rows_before + rows_added AS rows_after, nulls_after FROM growth",
)

_SELECT_PROCESSED_MOVIES = (
    "SELECT * EXCLUDE (lookup_key, was_cached, id_conflict) FROM run_log"
)

BACKFILL_METADATA = query(
    _metadata_ctes(),
    _backfill_ctes("run", "movies", "cached", 500),
    select=_SELECT_PROCESSED_MOVIES,
)

BACKFILL_RETRYING_FAILURES = query(
    _metadata_ctes(
        f"(FROM lookup_cache WHERE {status('payload')} IN ('ok', 'not_found'))"
    ),
    _backfill_ctes("run", "movies", "cached", 500),
    select=_SELECT_PROCESSED_MOVIES,
)

BACKFILL_OFFLINE = query(
    f"cached AS {clean_payloads_sql('lookup_cache')}, records AS (SELECT * EXCLUDE (lookup_key) FROM cached LIMIT 0)",
    _backfill_ctes("run", "movies", "cached", 500),
    select=f"""
SELECT count(*) AS candidates, count(*) FILTER (was_cached) AS cache_hits,
       count(*) FILTER (outcome = 'enriched') AS enriched, count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (id_conflict) AS id_conflicts, count(*) FILTER ({_INCOMPLETE_CONDITION}) AS still_incomplete,
       (SELECT count(*) FROM run_movies SEMI JOIN ratings USING (movie_id) WHERE {_INCOMPLETE_CONDITION}) AS backlog
FROM run_log""",
)

BACKFILL_RESTART = query(
    _metadata_ctes(),
    _backfill_ctes("stopped", "movies", "cached", 200),
    _backfill_ctes("finished", "stopped_movies", "stopped_answers", 500),
    select="""
SELECT run_no, movie_id, place, was_cached, outcome, imdb_id, director
FROM (SELECT 1 AS run_no, * FROM stopped_log UNION ALL SELECT 2, * FROM finished_log)""",
)

# Ten batches cover a backlog of half a million movies.
BACKFILL_ROUNDS = query(
    _metadata_ctes(),
    _doubling_batch_ctes(10),
    select="SELECT movie_id, round_no, outcome, imdb_id, director FROM tried_10",
)

LOAD_BACKFILL_REPORT = query(
    *LOAD_CTES,
    _metadata_ctes(),
    "all_answers AS (FROM cached UNION ALL BY NAME FROM resolved WHERE source <> 'cache')",
    "all_ratings AS (FROM ratings UNION ALL SELECT * EXCLUDE (src_pos) FROM added)",
    "all_links AS (FROM named_links UNION ALL FROM new_links)",
    _backfill_ctes("run", "upserted", "all_answers", 500, ratings="all_ratings"),
    select=f"""
FROM (WITH movies AS (FROM run_movies), ratings AS (FROM all_ratings),
           movie_genres AS (SELECT movie_id, genre AS genre_id FROM all_links),
           genres AS (SELECT DISTINCT genre AS genre_id, genre FROM all_links)
      {RUN_REPORTS})""",
)
