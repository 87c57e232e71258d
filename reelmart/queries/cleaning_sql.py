"""DuckDB SQL reference queries for `cleaning`."""

from reelmart.queries.common_sql import (
    clean_payloads_sql,
    clean_records_sql,
    field,
    json_object,
    listings,
    query,
    split_titles,
    status,
)


def _cell(column: str) -> str:
    return f"nullif(cells[list_position(header, '{column}')], '')"


def _integer_cell(column: str) -> str:
    return f"TRY_CAST(regexp_extract({_cell(column)}, '^[+-]?[0-9]+$') AS BIGINT)"


# Defines `movie_rows` and `rating_rows`.
CSV_ROWS_CTE = rf"""
csv_lines AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_no,
           [if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell) FOR cell IN regexp_extract_all(
               if(row_no = 0, ltrim(line_text, chr(65279)), line_text) || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM file_lines WHERE line_text <> '' AND file_name NOT LIKE 'cache/%'),
data_lines AS (
    FROM csv_lines JOIN (SELECT file_name, cells AS header FROM csv_lines WHERE row_no = 0) USING (file_name)
    WHERE row_no > 0),
movie_rows AS (
    SELECT file_name, row_no, if(problem IS NULL, {_integer_cell("movieId")}, NULL) AS movie_id,
           if(problem IS NULL, {_cell("title")}, NULL) AS title,
           if(problem IS NULL, {_cell("genres")}, NULL) AS genres, problem
    FROM (SELECT *, CASE WHEN NOT list_has_all(header, ['movieId', 'title']) THEN 'missing_column'
                         WHEN len(cells) > len(header) THEN 'extra_cells'
                         WHEN {_integer_cell("movieId")} IS NULL THEN 'bad_id'
                         WHEN {_cell("title")} IS NULL THEN 'no_title' END AS problem
          FROM data_lines WHERE file_name LIKE 'movies/%')),
rating_rows AS (
    SELECT file_name, row_no, if(problem IS NULL, {_integer_cell("userId")}, NULL) AS user_id,
           if(problem IS NULL, {_integer_cell("movieId")}, NULL) AS movie_id,
           if(problem IS NULL, TRY_CAST(nullif({_cell("rating")}, 'NaN') AS DOUBLE), NULL) AS rating,
           if(problem IS NULL, {_integer_cell("timestamp")}, NULL) AS rating_ts, problem
    FROM (SELECT *, CASE WHEN NOT list_has_all(header, ['userId', 'movieId', 'rating']) THEN 'missing_column'
                         WHEN len(cells) > len(header) THEN 'extra_cells'
                         WHEN {_integer_cell("userId")} IS NULL OR {_integer_cell("movieId")} IS NULL THEN 'bad_id'
                         WHEN NOT regexp_full_match(
                             {_cell("rating")}, 'NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
                         ) THEN 'bad_rating'
                         WHEN {_cell("timestamp")} IS NOT NULL AND {_integer_cell("timestamp")} IS NULL THEN 'bad_time'
                    END AS problem
          FROM data_lines WHERE file_name LIKE 'ratings/%'))"""

# Defines `file_cache`.
FILE_CACHE_CTE = f"""
cache_texts AS (
    SELECT file_name, string_agg(line_text, chr(10) ORDER BY line_no) AS text
    FROM file_lines WHERE file_name LIKE 'cache/%' GROUP BY file_name),
file_cache AS (
    SELECT entry.key AS lookup_key, file_name, nullif(CAST(entry.value AS VARCHAR), 'null') AS payload
    FROM cache_texts, json_each({json_object("text")}) entry
    QUALIFY row_number() OVER (PARTITION BY entry.key ORDER BY file_name DESC, entry.id DESC) = 1)"""

READ_MOVIE_FILES = query(CSV_ROWS_CTE, select="FROM movie_rows")

READ_RATING_FILES = query(CSV_ROWS_CTE, select="FROM rating_rows")

VALIDATE_INPUT_FILES = query(
    CSV_ROWS_CTE,
    """
findings AS (
    SELECT file_name, count(row_no) AS data_rows, count(problem) AS bad_rows,
           min(row_no) FILTER (problem IS NOT NULL) AS first_bad_row, arg_min(problem, row_no) AS first_problem
    FROM (SELECT DISTINCT file_name FROM file_lines WHERE file_name LIKE 'movies/%' OR file_name LIKE 'ratings/%')
    LEFT JOIN (FROM movie_rows UNION ALL BY NAME FROM rating_rows) USING (file_name)
    GROUP BY file_name)""",
    select="""
SELECT *, (SELECT count(DISTINCT split_part(file_name, '/', 1)) = 2 AND max(bad_rows) = 0 FROM findings) AS load_allowed
FROM findings""",
)

IMPORT_CACHE_FILES = query(
    FILE_CACHE_CTE,
    select=f"""
SELECT *, {field("payload", "Response")} AS response_flag, {field("payload", "Error")} AS error_text,
       {field("payload", "imdbID")} AS imdb_id
FROM file_cache""",
)

SPLIT_TITLE_YEAR = f"SELECT * EXCLUDE (genres) FROM {split_titles('movies_raw')}"

EXPLODE_GENRES = query(listings(), select="FROM mentions")

CLEAN_METADATA = f"FROM {clean_payloads_sql('lookup_cache')}"

CLEAN_PROVIDER_RECORDS = f"""
SELECT imdb_id, director, plot, box_office, released, runtime_minutes FROM {clean_records_sql("provider_catalog")}"""

# Defines `replies`: the logged responses with their decoded fields, status and halt flags.
RESPONSES_CTE = f"""
replies AS (
    SELECT *, {json_object("body")} IS NOT NULL AS decoded, {status("body")} AS status,
           {field("body", "Error")} AS error_text, {field("body", "imdbID")} AS imdb_id,
           CAST(json_array_length({json_object("body")}, '$.Search') AS INT) AS num_hits,
           {field("body", "Search[0].imdbID")} AS first_hit_id,
           status IN ('bad_key', 'rate_limited') AS halts_load,
           coalesce(regexp_matches(lower(error_text), 'request limit|limit reached|invalid api key'), false)
               AS halts_backfill
    FROM provider_responses)"""

DECODE_RESPONSES = query(
    RESPONSES_CTE,
    select="SELECT * EXCLUDE (run_id, called_at, lookup_key, call_kind, http_status, body) FROM replies",
)
