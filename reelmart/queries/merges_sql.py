"""DuckDB SQL equivalents of the queries in `merges`."""

from reelmart.queries.common_sql import (
    GENRE_LIST,
    KNOWN_MOVIE_IDS,
    NAMED_LINKS_CTE,
    added_ratings_cte,
    clean_payloads_sql,
    clean_records_sql,
    format_each,
    listings,
    mean,
    query,
)
from reelmart.schemas import DETAIL_COLUMNS


def upserted(metadata: str, stored: str = "movies") -> str:
    """Build the `verdicts` (`imdb_id` claim outcomes) and `upserted` CTEs from `listings` and `metadata`."""
    return f"""
enriched AS (FROM listings LEFT JOIN {metadata} USING (lookup_key)),
incoming AS (
    SELECT movie_id, last(title ORDER BY src_pos) AS title, last(title_year ORDER BY src_pos) AS title_year,
           arg_max(imdb_id, src_pos) AS claimed_id, {format_each("arg_max({0}, src_pos) AS {0}", DETAIL_COLUMNS)}
    FROM enriched GROUP BY movie_id),
first_claimants AS (
    SELECT claimed_id, arg_min(movie_id, src_pos) AS first_id
    FROM incoming JOIN enriched USING (movie_id) WHERE imdb_id = claimed_id GROUP BY claimed_id),
verdicts AS (
    SELECT i.movie_id, claimed_id, coalesce(holder.movie_id, first_id) AS winner_id,
           CASE WHEN holder.movie_id = i.movie_id THEN 'confirmed' WHEN holder.movie_id IS NOT NULL THEN 'lost_to_owner'
                WHEN first_id = i.movie_id THEN 'won' ELSE 'lost_to_claim' END AS outcome,
           if(winner_id = i.movie_id, claimed_id, m.imdb_id) AS imdb_id
    FROM incoming i JOIN first_claimants USING (claimed_id)
    LEFT JOIN {stored} holder ON holder.imdb_id = claimed_id
    LEFT JOIN {stored} m ON m.movie_id = i.movie_id),
upserted AS (
    SELECT i.movie_id, i.title, i.title_year, coalesce(v.imdb_id, m.imdb_id) AS imdb_id,
           {format_each("coalesce(i.{0}, m.{0}) AS {0}", DETAIL_COLUMNS)},
           if(m.movie_id IS NULL, TIMESTAMP '2025-01-01', m.created_at) AS created_at
    FROM incoming i LEFT JOIN {stored} m ON m.movie_id = i.movie_id LEFT JOIN verdicts v ON v.movie_id = i.movie_id
    UNION ALL
    FROM {stored} ANTI JOIN incoming USING (movie_id))"""


UPSERTED_FROM_CACHE_CTE = upserted(clean_payloads_sql("lookup_cache"))

VALID_MOVIE_IDS = query(listings(), select=KNOWN_MOVIE_IDS)

DROP_ORPHAN_RATINGS = query(
    listings(), select=f"FROM ratings_raw WHERE movie_id IN ({KNOWN_MOVIE_IDS})"
)

UPSERT_MOVIES = query(
    listings(),
    UPSERTED_FROM_CACHE_CTE,
    "changed AS (SELECT * EXCLUDE (imdb_id) FROM upserted EXCEPT SELECT * EXCLUDE (imdb_id) FROM movies)",
    select="""
SELECT * EXCLUDE (imdb_id),
       CASE WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'inserted'
            WHEN movie_id NOT IN (SELECT movie_id FROM incoming) THEN 'kept'
            WHEN movie_id IN (SELECT movie_id FROM changed) THEN 'updated' ELSE 'unchanged' END AS action
FROM upserted""",
)

RESOLVE_IMDB_CLAIMS = query(listings(), UPSERTED_FROM_CACHE_CTE, select="FROM verdicts")

MOVIE_CHANGE_PREVIEW = query(
    listings(),
    NAMED_LINKS_CTE,
    f"""
latest AS (FROM listings QUALIFY src_pos = max(src_pos) OVER (PARTITION BY movie_id)),
file_links AS (SELECT movie_id, genre FROM mentions),
added AS (SELECT movie_id, {GENRE_LIST} AS genres_added FROM (FROM file_links EXCEPT FROM named_links) GROUP BY 1),
stale AS (SELECT movie_id, {GENRE_LIST} AS genres_stale FROM (FROM named_links EXCEPT FROM file_links) GROUP BY 1)""",
    select="""
SELECT movie_id,
       CASE WHEN m.title IS NULL THEN 'new' WHEN f.title IS NULL THEN 'unlisted' ELSE 'changed' END AS difference,
       m.title AS old_title, f.title AS new_title, m.title_year AS old_year, f.title_year AS new_year,
       genres_added, genres_stale
FROM movies m
FULL JOIN (FROM latest LEFT JOIN added USING (movie_id) LEFT JOIN stale USING (movie_id)) f USING (movie_id)
WHERE m.title IS DISTINCT FROM f.title OR m.title_year IS DISTINCT FROM f.title_year
   OR genres_added IS NOT NULL OR genres_stale IS NOT NULL""",
)

PATCH_MOVIES = f"""
SELECT movie_id, {format_each("coalesce(p.{0}, m.{0}) AS {0}", DETAIL_COLUMNS)},
       CASE WHEN p.imdb_id IS NULL THEN 'no_record'
            WHEN list_bool_and([{format_each("p.{0} IS NULL", DETAIL_COLUMNS)}]) THEN 'empty_patch'
            WHEN list_bool_or([{format_each("coalesce(p.{0}, m.{0}) IS DISTINCT FROM m.{0}", DETAIL_COLUMNS)}]) THEN 'changed'
            ELSE 'same' END AS outcome
FROM movies m LEFT JOIN {clean_records_sql("provider_catalog")} p ON p.imdb_id = m.imdb_id"""

EXTEND_GENRES = query(
    listings(),
    """
unseen AS (
    FROM mentions ANTI JOIN genres USING (genre)
    QUALIFY row_number() OVER (PARTITION BY genre ORDER BY src_pos, position) = 1),
extended AS (
    SELECT genre, genre_id, false AS is_new FROM genres
    UNION ALL
    SELECT genre, row_number() OVER (ORDER BY src_pos, position)
           + coalesce(greatest((SELECT max(genre_id) FROM genres), (SELECT max(genre_id) FROM movie_genres)), 0), true
    FROM unseen)""",
    select="SELECT *, row_number() OVER (ORDER BY genre_id) AS id_order FROM extended",
)

RESOLVE_GENRE_IDS = query(
    listings(),
    select="SELECT DISTINCT movie_id, genre_id FROM mentions JOIN genres USING (genre)",
)

LINK_MOVIE_GENRES = query(
    listings(),
    NAMED_LINKS_CTE,
    select="""
SELECT *, false AS is_new FROM named_links
UNION ALL
SELECT *, true FROM (SELECT movie_id, genre FROM mentions EXCEPT FROM named_links)""",
)

APPEND_RATINGS = query(
    listings(), added_ratings_cte(KNOWN_MOVIE_IDS), select="FROM added"
)

RATING_LOAD_AUDIT = query(
    listings(),
    added_ratings_cte(KNOWN_MOVIE_IDS),
    f"""
left_out AS (
    SELECT r.src_pos, r.rating, coalesce(s.rating, a.rating) AS standing,
           CASE WHEN movie_id IS NULL OR movie_id NOT IN ({KNOWN_MOVIE_IDS}) THEN 'unknown_movie'
                WHEN user_id IS NULL THEN 'no_user' WHEN r.rating IS NULL OR isnan(r.rating) THEN 'no_rating'
                WHEN s.rating IS NOT NULL THEN 'already_stored' ELSE 'repeat_in_file' END AS reason
    FROM (FROM ratings_raw ANTI JOIN added USING (src_pos)) r
    LEFT JOIN (SELECT user_id, movie_id, rating_ts, min(rating) AS rating FROM ratings GROUP BY ALL) s
        USING (user_id, movie_id, rating_ts)
    LEFT JOIN added a USING (user_id, movie_id, rating_ts))""",
    select="""
SELECT src_pos, reason, if(reason IN ('already_stored', 'repeat_in_file'), standing, NULL) AS kept_rating,
       rating <> kept_rating AS differs
FROM left_out""",
)

RELOAD_RATINGS_IDEMPOTENT = query(
    listings(),
    added_ratings_cte(KNOWN_MOVIE_IDS),
    """
final_rows AS (
    SELECT *, false AS is_new FROM ratings
    UNION ALL
    SELECT *, true FROM (SELECT * EXCLUDE (src_pos) FROM added EXCEPT ALL FROM ratings))""",
    select="""
SELECT movie_id, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS added_first,
       CAST(0 AS BIGINT) AS added_second, count(*) FILTER (rating_ts IS NULL) AS untimed_after
FROM final_rows GROUP BY movie_id""",
)

REFRESH_MOVIE_STATS = query(
    listings(),
    added_ratings_cte(KNOWN_MOVIE_IDS),
    select=f"""
SELECT movie_id, count(src_pos) AS num_added, count(*) AS num_ratings, sum(rating) AS rating_sum,
       {mean("sum(rating) FILTER (src_pos IS NULL)", "count(*) FILTER (src_pos IS NULL)")} AS avg_before,
       {mean()} AS avg_rating
FROM (FROM ratings UNION ALL BY NAME FROM added) GROUP BY movie_id""",
)
