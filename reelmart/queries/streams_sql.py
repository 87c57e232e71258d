"""DuckDB SQL that computes the final results of `streams` without modeling micro-batches."""

from reelmart.queries.common_sql import (
    GENRE_LIST,
    NAMED_LINKS_CTE,
    VALID_TIMESTAMP_CONDITION,
    RATING_TIME,
    LOOKUP_KEY_EXPR,
    VALID_RATING_CONDITION,
    added_ratings_cte,
    clean_payloads_sql,
    format_each,
    field,
    listings,
    mean,
    query,
)
from reelmart.schemas import DETAIL_COLUMNS

_DEDUPLICATED_RATINGS_CTE = added_ratings_cte(
    "SELECT movie_id FROM ratings_raw", stored="(FROM ratings_raw LIMIT 0)"
)

STREAM_APPEND_RATINGS = query(
    added_ratings_cte("SELECT movie_id FROM movies"),
    select="""
SELECT movie_id, count(*) AS num_ratings, sum(rating) AS rating_sum, count(src_pos) AS num_added
FROM (FROM ratings UNION ALL BY NAME FROM added) GROUP BY movie_id""",
)

STREAM_UPSERT_MOVIES = query(
    listings(),
    NAMED_LINKS_CTE,
    """
all_links AS (FROM named_links UNION SELECT movie_id, genre FROM mentions),
titles AS (
    SELECT movie_id, title, title_year FROM (FROM movies UNION ALL BY NAME FROM listings)
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_pos DESC NULLS LAST) = 1)""",
    select=f"""
SELECT t.*, director, (SELECT {GENRE_LIST} FROM all_links WHERE movie_id = t.movie_id) AS genre_list,
       m.movie_id IS NULL AS is_new
FROM titles t LEFT JOIN movies m ON m.movie_id = t.movie_id""",
)

STREAM_PATCH_MOVIES = query(
    f"""
successes AS (
    SELECT response_id, lookup_key, body AS payload FROM provider_responses
    WHERE call_kind IN ('title', 'detail') AND {field("body", "Response")} = 'True')""",
    select=f"""
SELECT movie_id, {format_each("coalesce(arg_max(a.{0}, response_id), any_value(m.{0})) AS {0}", DETAIL_COLUMNS)},
       count(*) AS num_replies
FROM movies m JOIN {clean_payloads_sql("successes")} a ON lookup_key = {LOOKUP_KEY_EXPR}
GROUP BY movie_id""",
)

STREAM_PENDING_RATINGS = query(
    listings(),
    select=f"""
SELECT movie_id, state, count(*) FILTER (state <> 'missing') AS num_released,
       count(*) FILTER (state = 'missing') AS num_waiting
FROM (SELECT movie_id, CASE WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'stored'
                            WHEN movie_id IN (SELECT movie_id FROM listings) THEN 'arrived' ELSE 'missing' END AS state
      FROM ratings_raw WHERE {VALID_RATING_CONDITION})
GROUP BY movie_id, state""",
)

STREAM_LATE_RATINGS = f"""
SELECT CAST(date_trunc('month', {RATING_TIME}) AS DATE) AS month_start,
       count(*) FILTER (delay <= 604800) AS num_on_time,
       count(*) FILTER (delay > 604800) AS num_late, max(delay) AS max_delay_seconds
FROM (SELECT rating_ts, max(rating_ts) OVER (ORDER BY src_pos) - rating_ts AS delay
      FROM ratings_raw WHERE {VALID_TIMESTAMP_CONDITION})
GROUP BY 1"""

STREAM_TOP_MOVIES = query(
    _DEDUPLICATED_RATINGS_CTE,
    select=f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, num_ratings DESC, movie_id) AS INT) AS place, *
FROM (SELECT movie_id, title, {mean()} AS avg_rating, count(*) AS num_ratings
      FROM added JOIN movies USING (movie_id) GROUP BY movie_id, title HAVING count(*) >= 50)
QUALIFY place <= 100""",
)

STREAM_GENRE_DAILY = query(
    _DEDUPLICATED_RATINGS_CTE,
    NAMED_LINKS_CTE,
    select=f"""
SELECT genre, CAST({RATING_TIME} AS DATE) AS rating_day, count(*) AS num_ratings, {mean()} AS avg_rating
FROM added JOIN named_links USING (movie_id) WHERE {VALID_TIMESTAMP_CONDITION} GROUP BY ALL""",
)

STREAM_RATING_SESSIONS = query(
    f"""
rating_events AS (
    SELECT DISTINCT user_id, movie_id, rating_ts FROM ratings_raw
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND {VALID_TIMESTAMP_CONDITION}),
pauses AS (
    SELECT *, rating_ts - lag(rating_ts) OVER (PARTITION BY user_id ORDER BY rating_ts) AS pause
    FROM rating_events)""",
    select="""
SELECT user_id, min(rating_ts) AS start_ts, max(rating_ts) AS end_ts, count(*) AS num_events
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY rating_ts) AS sitting FROM pauses)
GROUP BY user_id, sitting""",
)
