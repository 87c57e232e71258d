"""DuckDB SQL equivalents of the queries in `upkeep`."""

from reelmart.queries.analytics_sql import DUPLICATE_MOVIE_CLUSTERS
from reelmart.queries.common_sql import (
    GENRE_LIST,
    NAMED_LINKS_CTE,
    WHITESPACE_PATTERN,
    format_each,
    listings,
    query,
)
from reelmart.schemas import CORE_TABLES, METADATA_COLUMNS


def _rows(table: str, rule: str, condition: str) -> str:
    return f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS violations FROM {table} WHERE {condition}"


def _count_duplicates_sql(table: str, rule: str, *key_columns: str) -> str:
    not_null_condition = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    duplicates_sql = f"SELECT 1 FROM {table} WHERE {not_null_condition} GROUP BY {', '.join(key_columns)} HAVING count(*) > 1"
    return f"SELECT '{table}', '{rule}', count(*) FROM ({duplicates_sql})"


def _trigrams(title_expr: str) -> str:
    words_expr = rf"regexp_extract_all(lower({title_expr}), '[\pL\p{{Nd}}]+')"
    trigrams_expr = "[substr(' ' || word || ' ', start, 3) FOR start IN generate_series(1, length(word))]"
    return f"list_distinct(flatten([{trigrams_expr} FOR word IN {words_expr}]))"


_MISSING_MOVIE_CONDITION = (
    "movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)"
)
_MISSING_GENRE_CONDITION = "genre_id NOT IN (SELECT genre_id FROM genres)"
_INCOMPLETE_RATING_CONDITION = (
    "user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR isnan(rating)"
)

CHECK_CONSTRAINTS = "\nUNION ALL ".join(
    [
        _rows("movies", "not_null", "movie_id IS NULL OR title IS NULL"),
        _rows("movies_raw", "not_null", "movie_id IS NULL OR title IS NULL"),
        _rows("genres", "not_null", "genre_id IS NULL OR genre IS NULL"),
        _rows("movie_genres", "not_null", "movie_id IS NULL OR genre_id IS NULL"),
        _rows("ratings", "not_null", _INCOMPLETE_RATING_CONDITION),
        _rows("ratings_raw", "not_null", _INCOMPLETE_RATING_CONDITION),
        _count_duplicates_sql("movies", "primary_key", "movie_id"),
        _count_duplicates_sql("movies_raw", "primary_key", "movie_id"),
        _count_duplicates_sql("genres", "primary_key", "genre_id"),
        _count_duplicates_sql("movie_genres", "primary_key", "movie_id", "genre_id"),
        _count_duplicates_sql(
            "ratings", "primary_key", "user_id", "movie_id", "rating_ts"
        ),
        _count_duplicates_sql(
            "ratings_raw", "primary_key", "user_id", "movie_id", "rating_ts"
        ),
        _count_duplicates_sql("movies", "unique", "imdb_id"),
        _count_duplicates_sql("genres", "unique", "genre"),
        _rows("movie_genres", "movie_reference", _MISSING_MOVIE_CONDITION),
        _rows("ratings", "movie_reference", _MISSING_MOVIE_CONDITION),
        _rows("ratings_raw", "movie_reference", _MISSING_MOVIE_CONDITION),
        _rows("movie_genres", "genre_reference", _MISSING_GENRE_CONDITION),
    ]
)

CASCADE_DELETE_MOVIES = """
SELECT d.movie_id, m.movie_id IS NOT NULL AS found, title,
       (SELECT count(*) FROM ratings WHERE movie_id = m.movie_id) AS ratings_deleted,
       (SELECT count(*) FROM movie_genres WHERE movie_id = m.movie_id) AS links_deleted
FROM (SELECT DISTINCT movie_id FROM delete_requests WHERE movie_id IS NOT NULL) d
LEFT JOIN movies m ON m.movie_id = d.movie_id"""

CASCADE_DELETE_GENRES = f"""
SELECT movie_id, {GENRE_LIST} AS lost_genres,
       (SELECT count(*) FROM movie_genres WHERE movie_id = l.movie_id) - count(*) AS links_left
FROM movie_genres l JOIN genres USING (genre_id)
WHERE genre_id IN (SELECT genre_id FROM delete_requests)
GROUP BY movie_id"""

PURGE_ORPHANS = f"""
SELECT 'ratings' AS table_name, 'movie' AS missing_parent, movie_id AS missing_id, count(*) AS rows_removed
FROM ratings WHERE {_MISSING_MOVIE_CONDITION} GROUP BY movie_id
UNION ALL
SELECT 'movie_genres', 'movie', movie_id, count(*) FROM movie_genres WHERE {_MISSING_MOVIE_CONDITION} GROUP BY movie_id
UNION ALL
SELECT 'movie_genres', 'genre', genre_id, count(*) FROM movie_genres
WHERE NOT ({_MISSING_MOVIE_CONDITION}) AND {_MISSING_GENRE_CONDITION} GROUP BY genre_id"""

AUDIT_PROVIDER_IDS = query(
    f"""
compared AS (
    SELECT movie_id, m.imdb_id, m.title, c.title AS provider_title, title_year, release_year, c.imdb_id AS listed_id,
           {_trigrams("m.title")} AS ours, {_trigrams("c.title")} AS theirs
    FROM movies m LEFT JOIN provider_catalog c ON c.imdb_id = m.imdb_id WHERE m.imdb_id IS NOT NULL)""",
    select="""
SELECT movie_id, imdb_id, title, provider_title,
       if(len(ours) > 0 AND len(theirs) > 0, len(list_intersect(ours, theirs)) / least(len(ours), len(theirs)), NULL)
           AS title_overlap,
       CASE WHEN listed_id IS NULL THEN 'dropped' WHEN title_overlap < 0.5 THEN 'other_title'
            WHEN title_year <> 0 AND abs(title_year - release_year) > 1 THEN 'other_year' ELSE 'confirmed'
       END AS verdict
FROM compared""",
)

MERGE_GENRE_VARIANTS = f"""
SELECT genre, first(genre) OVER (PARTITION BY plain_name ORDER BY num_links DESC, genre_id) AS merged_into, num_links
FROM (SELECT genre_id, genre, lower(regexp_replace(genre, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')) AS plain_name,
             count(movie_id) AS num_links
      FROM genres LEFT JOIN movie_genres USING (genre_id) GROUP BY genre_id, genre)
QUALIFY merged_into <> genre"""

PRUNE_STALE_LINKS = query(
    listings(),
    NAMED_LINKS_CTE,
    "last_lists AS (FROM listings WHERE genres <> '' QUALIFY src_pos = max(src_pos) OVER (PARTITION BY movie_id))",
    select="""
SELECT movie_id, genre FROM named_links SEMI JOIN last_lists USING (movie_id)
ANTI JOIN (FROM mentions SEMI JOIN last_lists USING (src_pos)) USING (movie_id, genre)""",
)

REPAIR_RATING_TIMES = """
SELECT user_id, movie_id, seconds AS rating_ts,
       count(*) FILTER (mended) - if(bool_and(mended), 1, 0) AS rows_removed
FROM (SELECT user_id, movie_id, rating_ts BETWEEN 4102444800 AND 4102444799999 AS mended,
             if(mended, rating_ts // 1000, rating_ts) AS seconds
      FROM ratings)
GROUP BY user_id, movie_id, seconds HAVING bool_or(mended)"""

QUERY_STORE = """
SELECT genre, rating, count(*) AS num_ratings, count(DISTINCT movie_id) AS num_movies,
       count(*) / sum(count(*)) OVER (PARTITION BY genre) AS share
FROM ratings JOIN movies USING (movie_id) JOIN movie_genres USING (movie_id) JOIN genres USING (genre_id)
GROUP BY genre, rating"""

EXPORT_STORE_TO_DATABASE = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS num_rows,
               count(*) - count({column}) AS num_nulls, count(DISTINCT {column}) AS num_distinct,
               if(typeof(min({column})) = 'VARCHAR',
                  CAST(coalesce(sum(length(CAST({column} AS VARCHAR))), 0) AS BIGINT), NULL)
                   AS total_chars
        FROM {table}"""
    for table, schema in CORE_TABLES.items()
    for column in schema.names
)

MERGE_DUPLICATE_MOVIES = f"""
WITH members AS MATERIALIZED (
    SELECT *, min(movie_id) OVER (PARTITION BY cluster_id) AS survivor
    FROM ({DUPLICATE_MOVIE_CLUSTERS}) JOIN movies USING (movie_id)),
moved AS MATERIALIZED (
    SELECT survivor, rating, rating_ts IS NULL
           OR row_number() OVER (PARTITION BY survivor, user_id, rating_ts ORDER BY movie_id, rating) = 1 AS stays
    FROM ratings JOIN members USING (movie_id)),
survivors AS (
    SELECT survivor AS movie_id,
           string_agg(m.movie_id, '|' ORDER BY m.movie_id) FILTER (WHERE m.movie_id <> survivor) AS merged_ids,
           {format_each("any_value({0} ORDER BY m.movie_id) AS {0}", METADATA_COLUMNS)}
    FROM members m GROUP BY survivor HAVING count(*) > 1)
SELECT *,
       (SELECT count(DISTINCT genre_id) FROM movie_genres JOIN members USING (movie_id)
        WHERE survivor = s.movie_id) AS num_links,
       (SELECT count(*) FROM moved WHERE survivor = s.movie_id AND stays) AS num_ratings,
       (SELECT coalesce(sum(rating), 0) FROM moved WHERE survivor = s.movie_id AND stays) AS rating_sum,
       (SELECT count(*) FROM moved WHERE survivor = s.movie_id AND NOT stays) AS ratings_dropped
FROM survivors s"""

# Assumes that movie and genre IDs are non-null and unique, as the store guarantees.
EXPORT_WITH_CONSTRAINTS = """
WITH judged (table_name, rule) AS MATERIALIZED (
    SELECT 'movies', if(imdb_id IS NOT NULL AND row_number() OVER (PARTITION BY imdb_id) > 1, 'unique', NULL)
    FROM movies
    UNION ALL
    SELECT 'genres', if(row_number() OVER (PARTITION BY genre) > 1, 'unique', NULL) FROM genres
    UNION ALL
    SELECT 'movie_genres',
           CASE WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'movie_reference'
                WHEN genre_id NOT IN (SELECT min(genre_id) FROM genres GROUP BY genre) THEN 'genre_reference'
                WHEN row_number() OVER (PARTITION BY movie_id, genre_id) > 1 THEN 'primary_key' END
    FROM movie_genres
    UNION ALL
    SELECT 'ratings',
           CASE WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR isnan(rating) THEN 'not_null'
                WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'movie_reference'
                WHEN rating_ts IS NOT NULL AND row_number() OVER (PARTITION BY user_id, movie_id, rating_ts) > 1
                     THEN 'primary_key' END
    FROM ratings),
rules (table_name, rule) AS (
    FROM unnest(['movies', 'genres', 'movie_genres', 'ratings']) t, unnest(['not_null', 'primary_key']) r
    UNION ALL
    VALUES ('movies', 'unique'), ('genres', 'unique'), ('movie_genres', 'movie_reference'),
           ('movie_genres', 'genre_reference'), ('ratings', 'movie_reference'))
SELECT *,
       (SELECT count(*) FROM judged WHERE table_name = r.table_name AND rule = r.rule) AS rows_affected,
       (SELECT count(*) FROM judged
        WHERE table_name = r.table_name AND (rule IS NULL OR table_name = 'movies')) AS table_rows,
       true AS enforced
FROM rules r"""
