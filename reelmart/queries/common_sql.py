"""DuckDB SQL fragments shared by the reference queries.

The SQL favors simplicity over scalability so that it serves as an independent check on the
Spark jobs. Constants ending in `_CTE` hold one or more common table expressions.
"""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
VALID_TIMESTAMP_CONDITION = "rating_ts BETWEEN 1 AND 4102444799"
RATING_TIME = "make_timestamp(rating_ts * 1000000)"
VALID_RATING_CONDITION = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating)"
)
MOVIE_YEAR = "CAST(coalesce(title_year, year(released)) AS INT)"
LOOKUP_KEY_EXPR = "title || '||' || coalesce(CAST(title_year AS VARCHAR), 'None')"


def query(*ctes: str, select: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def format_each(template: str, columns: tuple[str, ...]) -> str:
    """Format `template` once per column and join the results with commas."""
    return ", ".join(template.format(column) for column in columns)


def mean(sum_expr: str = "sum(rating)", count_expr: str = "count(rating)") -> str:
    """Return SQL for the mean, rounded half away from zero to three decimals. DuckDB's `round` gets some ties wrong."""
    return f"sign({sum_expr}) * floor(abs({sum_expr}) * 1000 / nullif({count_expr}, 0) + 0.5) / 1000"


def json_object(expr: str) -> str:
    """Return SQL that evaluates to `expr` if it is a JSON object and to null otherwise."""
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def field(expr: str, path: str) -> str:
    return f"json_extract_string({json_object(expr)}, '$.{path}')"


def status(payload_expr: str) -> str:
    error_expr = f"lower({field(payload_expr, 'Error')})"
    return f"""CASE WHEN {field(payload_expr, "Response")} = 'True' THEN 'ok'
        WHEN {error_expr} LIKE '%skipped%' OR {error_expr} LIKE '%no api key%' THEN 'skipped'
        WHEN {error_expr} LIKE '%invalid api key%' THEN 'bad_key'
        WHEN {error_expr} LIKE '%limit%' THEN 'rate_limited'
        WHEN {error_expr} LIKE '%not found%' THEN 'not_found'
        ELSE 'error' END"""


def clean_records_sql(table: str) -> str:
    """Return a subquery that parses the five provider-formatted detail columns of `table` into typed values."""
    text_columns = ("director", "plot", "box_office")
    return f"""(
    SELECT * EXCLUDE (director, plot, box_office, released, runtime),
           {format_each("nullif(nullif({0}, ''), 'N/A') AS {0}", text_columns)},
           CAST(CASE WHEN released LIKE '%0000%' THEN NULL
                     WHEN regexp_full_match(released, '[0-9]{{1,2}}{WHITESPACE_PATTERN}+[A-Za-z]{{3}}{WHITESPACE_PATTERN}+[0-9]{{4}}')
                     THEN try_strptime(regexp_replace(released, '{WHITESPACE_PATTERN}+', ' ', 'g'), '%d %b %Y')
                     WHEN regexp_full_match(released, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                     THEN try_strptime(released, '%Y-%m-%d') END AS DATE) AS released,
           CASE WHEN contains(runtime, 'min')
                THEN TRY_CAST(regexp_extract(runtime, '^{WHITESPACE_PATTERN}*([+-]?[0-9]+){WHITESPACE_PATTERN}', 1) AS INT)
           END AS runtime_minutes
    FROM {table})"""


def clean_payloads_sql(table: str) -> str:
    """Return a subquery that replaces the JSON `payload` of `table` with the six metadata columns."""
    json_paths = {
        "imdb_id": "imdbID",
        "director": "Director",
        "plot": "Plot",
        "box_office": "BoxOffice",
        "released": "Released",
        "runtime": "Runtime",
    }
    is_usable = f"{field('payload', 'Response')} IS DISTINCT FROM 'False'"
    select_list = ", ".join(
        f"if({is_usable}, {field('payload', path)}, NULL) AS {column}"
        for column, path in json_paths.items()
    )
    return clean_records_sql(
        f"(SELECT * EXCLUDE (payload), {select_list} FROM {table})"
    )


def split_titles(raw_table: str) -> str:
    title_year_pattern = rf"'^(.*){WHITESPACE_PATTERN}\(([0-9]{{4}})\)$'"
    return f"""(
    SELECT *, {LOOKUP_KEY_EXPR} AS lookup_key
    FROM (SELECT src_pos, movie_id, genres,
                 CASE WHEN regexp_matches(r.title, {title_year_pattern})
                      THEN regexp_replace(regexp_extract(r.title, {title_year_pattern}, 1), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')
                      ELSE r.title END AS title,
                 TRY_CAST(regexp_extract(r.title, {title_year_pattern}, 2) AS INT) AS title_year
          FROM {raw_table} r))"""


def listings(raw_table: str = "movies_raw") -> str:
    """Build CTEs for the valid `listings`, their distinct `lookups` and their exploded genres (`mentions`)."""
    return f"""
listings AS (FROM {split_titles(raw_table)} WHERE movie_id IS NOT NULL AND title IS NOT NULL),
lookups AS (SELECT DISTINCT lookup_key, title, title_year FROM listings),
mentions AS (
    SELECT src_pos, movie_id, CAST(generate_subscripts(names, 1) - 1 AS INT) AS position, unnest(names) AS genre
    FROM (SELECT *, [name FOR name IN string_split(genres, '|') IF name NOT IN ('', '(no genres listed)')] AS names
          FROM listings))"""


def title_matches(lookups_table: str) -> str:
    return f"""(
    SELECT k.lookup_key, k.title, k.title_year,
           first(c.imdb_id ORDER BY c.search_rank NULLS LAST, c.imdb_id) AS imdb_id, count(c.imdb_id) AS num_matches
    FROM {lookups_table} k
    LEFT JOIN provider_catalog c
      ON lower(c.title) = lower(k.title) AND (coalesce(k.title_year, 0) = 0 OR k.title_year = c.release_year)
    GROUP BY k.lookup_key, k.title, k.title_year)"""


_TITLE_TOKENS = f"list_distinct([word FOR word IN regexp_split_to_array(lower(title), '{WHITESPACE_PATTERN}+') IF word <> ''])"

# Requires `lookups`. Defines `by_title`, `by_search` and `matched` (each lookup's final match source and IMDb ID).
MATCHES_CTE = f"""
by_title AS {title_matches("lookups")},
searches AS (SELECT lookup_key, title_year, {_TITLE_TOKENS} AS words FROM by_title WHERE imdb_id IS NULL),
hits AS (
    SELECT lookup_key, imdb_id, title, search_rank
    FROM (SELECT *, unnest(words) AS word FROM searches)
    JOIN (SELECT imdb_id, title, search_rank, release_year, unnest({_TITLE_TOKENS}) AS word
          FROM provider_catalog WHERE kind = 'movie') USING (word)
    WHERE coalesce(title_year, 0) = 0 OR title_year = release_year
    GROUP BY lookup_key, imdb_id, title, search_rank
    HAVING count(*) = max(len(words))),
by_search AS (
    SELECT lookup_key,
           first(imdb_id ORDER BY search_rank NULLS LAST, imdb_id) AS imdb_id,
           first(title ORDER BY search_rank NULLS LAST, hits.imdb_id) AS matched_title,
           count(hits.imdb_id) AS num_hits
    FROM searches LEFT JOIN hits USING (lookup_key)
    GROUP BY lookup_key),
matched AS (
    SELECT lookup_key, 'title' AS source, imdb_id FROM by_title WHERE imdb_id IS NOT NULL
    UNION ALL
    SELECT lookup_key, if(imdb_id IS NULL, 'none', 'search'), imdb_id FROM by_search)"""


def resolved(cache_table: str = "lookup_cache") -> str:
    """Build the `resolved` CTE with the source and metadata of every lookup. Requires `matched`."""
    return f"""
resolved AS (
    SELECT 'cache' AS source, * FROM {clean_payloads_sql(cache_table)} SEMI JOIN lookups USING (lookup_key)
    UNION ALL BY NAME
    SELECT * EXCLUDE (title, release_year, kind, search_rank) FROM (FROM matched ANTI JOIN {cache_table} USING (lookup_key))
    LEFT JOIN {clean_records_sql("provider_catalog")} USING (imdb_id))"""


def added_ratings_cte(
    movie_ids_sql: str, raw_table: str = "ratings_raw", stored: str = "ratings"
) -> str:
    """Build the `added` CTE: rows of `raw_table` that a load appends. `movie_ids_sql` selects the allowed movie IDs."""
    return f"""
added AS (
    SELECT * FROM {raw_table} ANTI JOIN {stored} USING (user_id, movie_id, rating_ts)
    WHERE {VALID_RATING_CONDITION} AND movie_id IN ({movie_ids_sql})
    QUALIFY rating_ts IS NULL OR row_number() OVER (PARTITION BY user_id, movie_id, rating_ts ORDER BY src_pos) = 1)"""


KNOWN_MOVIE_IDS = "SELECT movie_id FROM movies UNION SELECT movie_id FROM listings"
NAMED_LINKS_CTE = "named_links AS (SELECT movie_id, genre FROM movie_genres JOIN genres USING (genre_id))"
GENRE_LIST = "string_agg(DISTINCT genre, '|' ORDER BY genre)"
