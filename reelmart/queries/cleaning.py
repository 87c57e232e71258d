"""Queries that read input files and clean their values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmart.functions.answers import parse_response
from reelmart.operators import cache, listings, responses
from reelmart.plans.file_load import InputFiles, validate
from reelmart.plans.lookups import import_cache
from reelmart.sources import csv_files
from reelmart.sources.cache_files import read_cache_files
from reelmart.sources.dataset import Dataset
from reelmart.sources.providers import extract_catalog_metadata


def read_movie_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie files into typed rows, setting `problem` on rows that cannot be loaded."""
    input_dir = Dataset(spark, data_dir).unpack_files("movies")
    return csv_files.read_movie_files(spark, f"{input_dir}/movies").drop(
        "src_pos", "bad_line"
    )


def read_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating files into typed rows, setting `problem` on rows that cannot be loaded."""
    input_dir = Dataset(spark, data_dir).unpack_files("ratings")
    return csv_files.read_rating_files(spark, f"{input_dir}/ratings").drop(
        "src_pos", "bad_line"
    )


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the input for a strict load, reporting invalid rows per file and whether the load can proceed."""
    input_dir = Dataset(spark, data_dir).unpack_files("movies", "ratings")
    return validate(spark, InputFiles(f"{input_dir}/movies", f"{input_dir}/ratings"))


def import_cache_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the JSON cache files into a new store and return each entry with its main response fields."""
    dataset = Dataset(spark, data_dir)
    imported = import_cache(
        dataset.working_store(),
        read_cache_files(spark, f"{dataset.unpack_files('cache')}/cache"),
    )
    return imported.withColumn("answer", parse_response(col("payload"))).selectExpr(
        *imported.columns,
        "answer.Response AS response_flag",
        "answer.Error AS error_text",
        "answer.imdbID AS imdb_id",
    )


def split_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw title into title and year, and derive its lookup key."""
    return listings.split_titles(Dataset(spark, data_dir)["movies_raw"]).drop("genres")


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the genre list of each valid movie listing into one row per genre."""
    return listings.explode_listing_genres(
        listings.get_valid_listings(Dataset(spark, data_dir)["movies_raw"])
    )


def clean_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each cached response into the six typed metadata columns."""
    return cache.parse_metadata(Dataset(spark, data_dir)["lookup_cache"])


def clean_provider_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the six typed metadata columns from each provider catalog record."""
    return extract_catalog_metadata(Dataset(spark, data_dir)["provider_catalog"])


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and classify logged provider responses, flagging those that must halt further calls."""
    response_log = Dataset(spark, data_dir)["provider_responses"].select(
        "response_id", "body"
    )
    return responses.decode_responses(response_log).drop("body")
