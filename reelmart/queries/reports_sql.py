"""DuckDB SQL equivalents of the queries in `reports`."""

from reelmart.queries.common_sql import MOVIE_YEAR, mean

_RATING_AGGREGATES = f"{mean()} AS avg_rating, count(*) AS num_ratings"


def _rank_sql(subquery: str, order_by: str, limit: int | str = "ALL") -> str:
    rank_expr = f"CAST(row_number() OVER (ORDER BY {order_by}) AS INT)"
    return (
        f"SELECT {rank_expr} AS place, * FROM ({subquery}) ORDER BY place LIMIT {limit}"
    )


def _ratings_by_year_sql(year_expr: str) -> str:
    yearly_stats_sql = f"SELECT {year_expr} AS year, {_RATING_AGGREGATES} FROM movies JOIN ratings USING (movie_id) GROUP BY 1"
    return _rank_sql(yearly_stats_sql, "year NULLS FIRST")


MOVIE_RATING_STATS = f"""
SELECT movie_id, title, {_RATING_AGGREGATES} FROM movies JOIN ratings USING (movie_id) GROUP BY movie_id, title"""

GENRE_RATING_STATS = f"""
SELECT genre, {_RATING_AGGREGATES}
FROM genres JOIN movie_genres USING (genre_id) JOIN ratings USING (movie_id) GROUP BY genre"""

DIRECTOR_MOVIE_COUNTS = """
SELECT director, count(*) AS movie_count FROM movies WHERE director IS NOT NULL GROUP BY director"""

INCOMPLETE_MOVIES = """
SELECT movie_id, title, title_year, imdb_id, director FROM movies WHERE director IS NULL OR imdb_id IS NULL"""

TOP_MOVIE = f"{MOVIE_RATING_STATS} HAVING count(*) >= 50 ORDER BY avg_rating DESC, num_ratings DESC, movie_id LIMIT 1"

TOP_GENRES = _rank_sql(
    f"{GENRE_RATING_STATS} HAVING count(*) >= 10", "avg_rating DESC, genre", 5
)

TOP_DIRECTOR = f"{DIRECTOR_MOVIE_COUNTS} ORDER BY movie_count DESC, director LIMIT 1"

RATINGS_BY_YEAR = _ratings_by_year_sql(MOVIE_YEAR)

RATINGS_BY_TITLE_YEAR = _ratings_by_year_sql("title_year")

BACKFILL_CANDIDATES = _rank_sql(
    f"""SELECT movie_id, title, title_year, count(*) AS num_ratings
        FROM ({INCOMPLETE_MOVIES}) JOIN ratings USING (movie_id) GROUP BY ALL""",
    "num_ratings DESC, movie_id",
    500,
)

RUN_REPORTS = f"""
SELECT 'top_movie' AS report, 1 AS place, title AS label, avg_rating, num_ratings AS num FROM ({TOP_MOVIE})
UNION ALL SELECT 'top_genres', place, genre, avg_rating, num_ratings FROM ({TOP_GENRES})
UNION ALL SELECT 'top_director', 1, director, NULL, movie_count FROM ({TOP_DIRECTOR})
UNION ALL SELECT 'ratings_by_year', place, CAST(year AS VARCHAR), avg_rating, num_ratings FROM ({RATINGS_BY_YEAR})"""
