"""DuckDB SQL reference queries that exactly reproduce the results of `analytics`."""

from reelmart.queries.common_sql import (
    GENRE_LIST,
    MOVIE_YEAR,
    NAMED_LINKS_CTE,
    VALID_TIMESTAMP_CONDITION,
    RATING_TIME,
    LOOKUP_KEY_EXPR,
    clean_payloads_sql,
    format_each,
    listings,
    mean,
    query,
)
from reelmart.queries.reports_sql import MOVIE_RATING_STATS
from reelmart.schemas import METADATA_COLUMNS

_MOVIES_WITH_TOTALS_CTE = """
counted_movies AS (
    FROM movies
    LEFT JOIN (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM ratings GROUP BY 1) USING (movie_id))"""

MOVIE_PROFILES = query(
    NAMED_LINKS_CTE,
    select=f"""
SELECT movie_id, title, {MOVIE_YEAR} AS year, director, genre_list, count(rating) AS num_ratings,
       count(DISTINCT user_id) AS num_raters, {mean()} AS avg_rating, stddev_pop(rating) AS rating_stddev
FROM movies LEFT JOIN ratings USING (movie_id)
LEFT JOIN (SELECT movie_id, {GENRE_LIST} AS genre_list FROM named_links GROUP BY 1) USING (movie_id)
GROUP BY ALL""",
)

DIRECTOR_SCORECARD = query(
    _MOVIES_WITH_TOTALS_CTE,
    select=rf"""
SELECT director, count(*) AS movie_count, count(n) AS rated_movies, CAST(coalesce(sum(n), 0) AS BIGINT) AS num_ratings,
       {mean("sum(total)", "sum(n)")} AS avg_rating,
       first(movie_id ORDER BY n DESC, movie_id) FILTER (n > 0) AS most_rated_id,
       CAST(sum(TRY_CAST(regexp_extract(replace(box_office, ',', ''), '^\$([0-9]{{1,12}})$', 1) AS BIGINT)) AS BIGINT)
           AS gross_dollars
FROM counted_movies WHERE director IS NOT NULL GROUP BY director""",
)

METADATA_COVERAGE = query(
    _MOVIES_WITH_TOTALS_CTE,
    select=f"""
SELECT {MOVIE_YEAR} AS year, count(*) AS num_movies, {format_each("count(*) - count({0}) AS no_{0}", METADATA_COLUMNS)},
       count(n) FILTER (director IS NULL OR imdb_id IS NULL) AS backlog,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS num_ratings,
       coalesce(sum(n) FILTER (director IS NULL OR imdb_id IS NULL), 0) / sum(n) AS incomplete_share
FROM counted_movies GROUP BY 1""",
)

LATEST_RATINGS = """
SELECT user_id, movie_id, last(r.rating ORDER BY r.rating_ts NULLS FIRST, r.rating) AS rating,
       max(r.rating_ts) AS rating_ts, first(r.rating ORDER BY r.rating_ts NULLS FIRST, r.rating) AS first_rating,
       count(*) AS times_rated
FROM ratings r GROUP BY user_id, movie_id"""

USER_PROFILES = query(
    NAMED_LINKS_CTE,
    """
favourites AS (
    SELECT user_id, genre, count(*) AS n FROM ratings JOIN named_links USING (movie_id) GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre) = 1)""",
    select=f"""
SELECT user_id, count(*) AS num_ratings, count(DISTINCT movie_id) AS num_movies, {mean()} AS avg_rating,
       avg(movie_mean) AS crowd_avg, genre AS top_genre, coalesce(n, 0) AS top_genre_ratings
FROM (SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS movie_mean FROM ratings)
LEFT JOIN favourites USING (user_id)
GROUP BY user_id, genre, n""",
)

GENRE_DECADE_CUBE = query(
    NAMED_LINKS_CTE,
    f"""
dated AS (
    SELECT user_id, movie_id, rating, CAST(floor({MOVIE_YEAR} / 10) * 10 AS INT) AS decade
    FROM ratings JOIN movies USING (movie_id)),
in_genres AS (FROM dated LEFT JOIN named_links USING (movie_id)),
levels AS (
    SELECT 'genre_decade' AS level, * FROM in_genres
    UNION ALL BY NAME SELECT 'genre' AS level, * EXCLUDE (decade) FROM in_genres
    UNION ALL BY NAME SELECT 'decade' AS level, * FROM dated
    UNION ALL BY NAME SELECT 'total' AS level, * EXCLUDE (decade) FROM dated)""",
    select=f"""
SELECT level, genre, decade, count(DISTINCT movie_id) AS num_movies, count(DISTINCT user_id) AS num_raters,
       count(*) AS num_ratings, {mean()} AS avg_rating
FROM levels GROUP BY ALL""",
)

GENRE_MONTHLY_TREND = query(
    NAMED_LINKS_CTE,
    f"""
months AS (
    SELECT genre, CAST(date_trunc('month', {RATING_TIME}) AS DATE) AS month_start, count(*) AS n, sum(rating) AS total
    FROM ratings JOIN named_links USING (movie_id) WHERE {VALID_TIMESTAMP_CONDITION} GROUP BY ALL)""",
    select=f"""
SELECT m.genre, m.month_start, m.n AS num_ratings, {mean("m.total", "m.n")} AS avg_rating,
       coalesce(max(e.n) FILTER (date_diff('month', e.month_start, m.month_start) = 1), 0) AS previous_ratings,
       CAST(sum(e.n) AS BIGINT) AS trailing_ratings, {mean("sum(e.total)", "sum(e.n)")} AS trailing_avg
FROM months m JOIN months e ON e.genre = m.genre AND date_diff('month', e.month_start, m.month_start) BETWEEN 0 AND 11
GROUP BY m.genre, m.month_start, m.n, m.total""",
)

TOP_MOVIES_PER_GENRE = query(
    NAMED_LINKS_CTE,
    select=f"""
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, num_ratings DESC, movie_id) AS INT)
           AS place,
       movie_id, title, avg_rating, num_ratings
FROM ({MOVIE_RATING_STATS} HAVING count(*) >= 50) JOIN named_links USING (movie_id)
QUALIFY place <= 10""",
)

WEIGHTED_MOVIE_RANKING = query(
    "rated AS (SELECT movie_id, title, rating FROM movies JOIN ratings USING (movie_id))",
    select="""
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, num_ratings DESC, movie_id) AS place, *
FROM (SELECT movie_id, title, count(*) AS num_ratings,
             (sum(rating) + 50 * (SELECT avg(rating) FROM rated)) / (count(*) + 50) AS score
      FROM rated GROUP BY movie_id, title)""",
)

MOVIE_FLOW_RANK = query(
    f"""
steps AS (
    SELECT lag(movie_id) OVER (PARTITION BY user_id ORDER BY rating_ts, movie_id) AS source, movie_id AS target
    FROM ratings WHERE {VALID_TIMESTAMP_CONDITION}),
edges AS MATERIALIZED (
    SELECT source, target, count(*) AS weight, weight / sum(weight) OVER (PARTITION BY source) AS share
    FROM steps WHERE source <> target GROUP BY source, target),
scores_0 AS MATERIALIZED (
    SELECT target AS movie_id, count(*) OVER () AS n, 1 / n AS score FROM steps GROUP BY target)""",
    *[
        f"""
scores_{i + 1} AS MATERIALIZED (
    SELECT movie_id, n, 0.15 / n + 0.85 * (coalesce(received, 0) + (
               SELECT coalesce(sum(score), 0) FROM scores_{i} WHERE movie_id NOT IN (SELECT source FROM edges)) / n
           ) AS score
    FROM scores_{i}
    LEFT JOIN (SELECT target AS movie_id, sum(score * share) AS received
               FROM edges JOIN scores_{i} ON movie_id = source GROUP BY target) USING (movie_id))"""
        for i in range(10)
    ],
    select="""
SELECT movie_id, (SELECT CAST(coalesce(sum(weight), 0) AS BIGINT) FROM edges WHERE target = movie_id) AS in_weight,
       score
FROM scores_10""",
)

BIAS_ADJUSTED_RATINGS = query(
    "centred AS MATERIALIZED (SELECT *, avg(rating) OVER () AS overall FROM ratings)",
    "users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM ratings)",
    *[
        f"""
movies_{i + 1} AS MATERIALIZED (
    SELECT movie_id, sum(rating - overall - u.bias) / (count(*) + 5) AS bias
    FROM centred JOIN users_{i} u USING (user_id) GROUP BY movie_id),
users_{i + 1} AS MATERIALIZED (
    SELECT user_id, sum(rating - overall - m.bias) / (count(*) + 5) AS bias
    FROM centred JOIN movies_{i + 1} m USING (movie_id) GROUP BY user_id)"""
        for i in range(10)
    ],
    select="""
SELECT movie_id, count(*) AS num_ratings, avg(rating) AS raw_mean, overall + bias AS adjusted_mean
FROM centred JOIN movies_10 USING (movie_id) GROUP BY movie_id, overall, bias""",
)

SIMILAR_MOVIES = query(
    """
opinions AS (
    SELECT user_id, movie_id, avg(rating) AS value, sqrt(sum(value * value) OVER (PARTITION BY movie_id)) AS length
    FROM ratings SEMI JOIN movies USING (movie_id) WHERE rating BETWEEN 0.5 AND 5 GROUP BY user_id, movie_id
    QUALIFY count(*) OVER (PARTITION BY movie_id) >= 50),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS shared_raters,
           sum(a.value * b.value) / (a.length * b.length) AS similarity
    FROM opinions a JOIN opinions b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.length, b.length HAVING count(*) >= 5)""",
    select="""
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, other_id) AS INT) AS place,
       other_id, shared_raters, similarity
FROM pairs QUALIFY place <= 10""",
)

SHARED_AUDIENCES = query(
    """
audiences AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS size
    FROM ratings GROUP BY user_id, movie_id QUALIFY size >= 20)""",
    select="""
SELECT a.movie_id, b.movie_id AS other_id, count(*) AS shared_raters, count(*) / (a.size + b.size - count(*)) AS overlap
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id, a.size, b.size HAVING overlap >= 0.25""",
)

DUPLICATE_MOVIE_CLUSTERS = query(
    listings(),
    f"""
movie_keys AS (SELECT movie_id, {LOOKUP_KEY_EXPR} AS lookup_key FROM movies UNION SELECT movie_id, lookup_key FROM listings),
provider_ids AS (
    FROM (SELECT movie_id, imdb_id FROM movies
          UNION SELECT movie_id, imdb_id FROM movie_keys JOIN {clean_payloads_sql("lookup_cache")} USING (lookup_key))
    WHERE imdb_id NOT IN ('', 'N/A')),
links (one, other) AS MATERIALIZED (
    SELECT a.movie_id, b.movie_id FROM movie_keys a JOIN movie_keys b ON lower(a.lookup_key) = lower(b.lookup_key)
    UNION SELECT a.movie_id, b.movie_id FROM provider_ids a JOIN provider_ids b USING (imdb_id)),
reachable (one, other) AS (FROM links UNION SELECT r.one, l.other FROM reachable r JOIN links l ON l.one = r.other)""",
    select="SELECT one AS movie_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY one",
)
