"""End-to-end load and backfill jobs, covering online, offline and restart scenarios."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reelmart.operators.genres import genre_lists
from reelmart.operators.joins import bounded_tasks, estimate_narrow_rows
from reelmart.operators.listings import get_valid_listings, limit_listings
from reelmart.plans.backfill import BackfillRun, backfill, backfill_all
from reelmart.plans.drills import stop_after_saving, stop_while_writing
from reelmart.plans.file_load import InputFiles, load_files
from reelmart.plans.load import Delivery, load
from reelmart.plans.report import run_reports
from reelmart.plans.totals import movie_totals, init_movie_totals
from reelmart.queries.merges import LOADED_AT
from reelmart.schemas import METADATA_COLUMNS, STORE_TABLES
from reelmart.scratch import materialize, new_scratch_path
from reelmart.sources.dataset import Dataset
from reelmart.sources.providers import CatalogProvider
from reelmart.sources.store import Store

TRIAL_MOVIE_LIMIT = 50
_BACKFILL_TABLES = ("movies", "ratings", "lookup_cache")


def _build_delivery(dataset: Dataset) -> Delivery:
    return Delivery(dataset["movies_raw"], dataset["ratings_raw"])


def _provider(dataset: Dataset) -> CatalogProvider:
    return CatalogProvider(dataset["provider_catalog"])


def _count_rows_per_movie(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("movie_id").agg(count("*").alias(count_column))


def load_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new store from the input CSV and cache files and return its movies."""
    dataset = Dataset(spark, data_dir)
    input_dir = dataset.unpack_files("movies", "ratings", "cache")
    store = Store(spark, new_scratch_path(spark, "store"))
    files = InputFiles(
        f"{input_dir}/movies", f"{input_dir}/ratings", f"{input_dir}/cache"
    )
    load_files(store, files, _provider(dataset), loaded_at=LOADED_AT)
    return (
        store["movies"]
        .drop("created_at")
        .join(genre_lists(store["movie_genres"], store["genres"]), "movie_id", "left")
        .join(movie_totals(store), "movie_id", "left")
        .fillna(0, ["num_ratings", "rating_sum"])
    )


def load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery incrementally and return the stored movies with their genre link and rating counts."""
    dataset = Dataset(spark, data_dir)
    delivery = _build_delivery(dataset)
    provider = _provider(dataset)
    store = dataset.working_store(*STORE_TABLES)
    load(store, delivery, provider, loaded_at=LOADED_AT)
    movies = store["movies"]
    movie_genres = store["movie_genres"]
    ratings = store["ratings"]
    with bounded_tasks(
        spark, estimate_narrow_rows(movies, movie_genres) + store.count("ratings")
    ):
        return materialize(
            movies.join(
                _count_rows_per_movie(movie_genres, "num_links"), "movie_id", "left"
            )
            .join(_count_rows_per_movie(ratings, "num_ratings"), "movie_id", "left")
            .fillna(0, ["num_links", "num_ratings"])
        )


def load_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery using only cached responses and return the run's counts."""
    dataset = Dataset(spark, data_dir)
    delivery = _build_delivery(dataset)
    counts = load(
        dataset.working_store(*STORE_TABLES),
        delivery,
        offline=True,
        loaded_at=LOADED_AT,
    )
    return counts.drop("movies_processed", "keys_asked")


def load_first_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial load of the first movie rows and all ratings, and count ratings read and inserted per movie."""
    dataset = Dataset(spark, data_dir)
    delivery = _build_delivery(dataset)
    store = dataset.working_store(*STORE_TABLES)
    load(store, delivery, limit=TRIAL_MOVIE_LIMIT, offline=True, loaded_at=LOADED_AT)

    loaded_movies = get_valid_listings(
        limit_listings(delivery.movies, TRIAL_MOVIE_LIMIT)
    ).selectExpr("movie_id", "true AS loaded")
    movie_states = store["movies"].join(loaded_movies.distinct(), "movie_id", "left")
    count_deltas = delivery.ratings.selectExpr(
        "movie_id", "1 AS read", "1 AS inserted"
    ).union(store["rejected_ratings"].selectExpr("movie_id", "0", "-1"))
    with bounded_tasks(
        spark, estimate_narrow_rows(count_deltas, store["movies"].select("movie_id"))
    ):
        return materialize(
            count_deltas.groupBy("movie_id")
            .agg(
                F.sum("read").alias("ratings_read"),
                F.sum("inserted").alias("ratings_inserted"),
            )
            .join(
                movie_states.selectExpr(
                    "movie_id", "if(loaded, 'loaded', 'stored') AS state"
                ),
                "movie_id",
                "left",
            )
            .selectExpr(
                "movie_id",
                "coalesce(state, 'unknown') AS state",
                "ratings_read",
                "ratings_inserted",
            )
        )


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load before and then during the ratings write, resume it, and return row counts per table."""
    dataset = Dataset(spark, data_dir)
    run_load = partial(
        load,
        delivery=_build_delivery(dataset),
        provider=_provider(dataset),
        run_id="drill",
        loaded_at=LOADED_AT,
    )
    store = dataset.working_store(*STORE_TABLES)
    with stop_after_saving(store, "movies") as first_attempt_store:
        run_load(first_attempt_store)
    with stop_while_writing(store, "ratings") as second_attempt_store:
        run_load(second_attempt_store)
    run_load(Store.open(spark, store.folder))

    null_conditions = {"movies": "imdb_id IS NULL", "ratings": "rating_ts IS NULL"}
    table_counts = [
        dataset[table]
        .selectExpr("false AS after", "false AS gap")
        .union(store[table].selectExpr("true", null_conditions.get(table, "false")))
        .selectExpr(
            f"'{table}' AS table_name",
            "count_if(NOT after) AS rows_before",
            "count_if(after) AS rows_after",
            "count_if(gap) AS nulls_after",
        )
        for table in STORE_TABLES
    ]
    return reduce(DataFrame.union, table_counts)


def backfill_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill metadata for the 500 most-rated incomplete movies and return their updated rows."""
    dataset = Dataset(spark, data_dir)
    run = backfill(dataset.working_store(*_BACKFILL_TABLES), _provider(dataset))
    return run.movies().select(
        "movie_id", col("place").cast("int"), "outcome", *METADATA_COLUMNS
    )


def backfill_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill using only cached responses and return the run's counts."""
    return backfill(
        Dataset(spark, data_dir).working_store(*_BACKFILL_TABLES), offline=True
    ).counts()


def backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backfill after its first 200 movies, rerun it, and return the movies each run processed."""
    dataset = Dataset(spark, data_dir)
    provider = _provider(dataset)
    store = dataset.working_store(*_BACKFILL_TABLES)
    with stop_after_saving(store, "movies") as first_attempt_store:
        backfill(first_attempt_store, provider, save_every=200, run_id="1")
    first_run_movies = BackfillRun(store, "1").movies()
    second_run_movies = backfill(
        Store.open(spark, store.folder), provider, run_id="2"
    ).movies()
    return first_run_movies.union(second_run_movies).selectExpr(
        "int(run_id) AS run_no",
        "movie_id",
        "int(place) AS place",
        "was_cached",
        "outcome",
        "imdb_id",
        "director",
    )


def backfill_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the entire backlog in batches that double in size, interrupting and resuming after the first."""
    dataset = Dataset(spark, data_dir)
    run_backfill = partial(backfill_all, provider=_provider(dataset), run_id="backlog")
    store = dataset.working_store(*_BACKFILL_TABLES)
    with stop_after_saving(store, "movies") as first_attempt_store:
        run_backfill(first_attempt_store)
    completed_run = run_backfill(Store.open(spark, store.folder))
    return completed_run.movies().select(
        "movie_id", "round_no", "outcome", "imdb_id", "director"
    )


def backfill_retrying_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill that retries lookups cached as skipped or as another transient failure."""
    dataset = Dataset(spark, data_dir)
    run = backfill(
        dataset.working_store(*_BACKFILL_TABLES), _provider(dataset), retry_failed=True
    )
    return run.movies().select(
        "movie_id", col("place").cast("int"), "outcome", *METADATA_COLUMNS
    )


def load_backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load, backfill and report pipeline, sharing only the store directory between stages."""
    dataset = Dataset(spark, data_dir)
    delivery = _build_delivery(dataset)
    provider = _provider(dataset)
    store_dir = dataset.working_store(*STORE_TABLES).folder
    load(Store.open(spark, store_dir), delivery, provider, loaded_at=LOADED_AT)
    # Compute per-movie totals once: the backfill and the reports both need them, and neither modifies ratings.
    init_movie_totals(Store.open(spark, store_dir))
    backfill(Store.open(spark, store_dir), provider)
    return run_reports(Store.open(spark, store_dir), f"{store_dir}/reports").overview
