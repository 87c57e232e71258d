"""Explicit table schemas. Skipping inference avoids an extra job per read and makes type mismatches fail early."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer detect that it is empty and eliminate joins to it."""
    return spark.createDataFrame([], schema).limit(0)


def require_columns(df: DataFrame, schema: StructType, description: str) -> None:
    """Raise `ValueError` unless `df` has every column in `schema` with the expected type."""
    actual_dtypes = set(df.dtypes)
    for field in schema:
        if (field.name, field.dataType.simpleString()) not in actual_dtypes:
            raise ValueError(f"{description} lack the column {field.simpleString()}")


MOVIES = _build_schema(
    movie_id=LongType(),
    title=StringType(),
    title_year=IntegerType(),
    imdb_id=StringType(),
    director=StringType(),
    plot=StringType(),
    box_office=StringType(),
    released=DateType(),
    runtime_minutes=IntegerType(),
    created_at=TimestampNTZType(),
)
GENRES = _build_schema(genre_id=LongType(), genre=StringType())
MOVIE_GENRES = _build_schema(movie_id=LongType(), genre_id=LongType())
RATINGS = _build_schema(
    user_id=LongType(), movie_id=LongType(), rating=DoubleType(), rating_ts=LongType()
)
LOOKUP_CACHE = _build_schema(lookup_key=StringType(), payload=StringType())

MOVIES_RAW = _build_schema(
    src_pos=LongType(), movie_id=LongType(), title=StringType(), genres=StringType()
)
RATINGS_RAW = StructType([StructField("src_pos", LongType()), *RATINGS])
FILE_LINES = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
DELETE_REQUESTS = _build_schema(
    request_id=LongType(), movie_id=LongType(), genre_id=LongType()
)
PROVIDER_CATALOG = _build_schema(
    imdb_id=StringType(),
    title=StringType(),
    release_year=IntegerType(),
    kind=StringType(),
    search_rank=IntegerType(),
    director=StringType(),
    plot=StringType(),
    box_office=StringType(),
    released=StringType(),
    runtime=StringType(),
)
PROVIDER_RESPONSES = _build_schema(
    response_id=LongType(),
    run_id=LongType(),
    called_at=TimestampNTZType(),
    lookup_key=StringType(),
    call_kind=StringType(),
    http_status=IntegerType(),
    body=StringType(),
)

# Ordered by foreign key dependency: parent tables before child tables.
CORE_TABLES = {
    "movies": MOVIES,
    "genres": GENRES,
    "movie_genres": MOVIE_GENRES,
    "ratings": RATINGS,
}
STORE_TABLES = {**CORE_TABLES, "lookup_cache": LOOKUP_CACHE}
INPUT_TABLES = {
    "movies_raw": MOVIES_RAW,
    "ratings_raw": RATINGS_RAW,
    "file_lines": FILE_LINES,
    "delete_requests": DELETE_REQUESTS,
    "provider_catalog": PROVIDER_CATALOG,
    "provider_responses": PROVIDER_RESPONSES,
}

# Movie metadata from the provider. `imdb_id` is handled separately because it must be unique across movies.
DETAIL_COLUMNS = ("director", "plot", "box_office", "released", "runtime_minutes")
METADATA_COLUMNS = ("imdb_id", *DETAIL_COLUMNS)

RATING_KEY = ("user_id", "movie_id", "rating_ts")
