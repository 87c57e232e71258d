"""Metadata backfill: look up incomplete movies, most-rated first, and patch their metadata.

Each processed movie gets a row in the store's `backfill_log`, committed together with its patch.
A quota or API key error from the provider ends the run after its next commit. Movies whose keys were not
requested are neither cached nor logged, so the next run picks them up.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from reelmart.analytics.reports import backlog, most_rated_order
from reelmart.functions.measures import MISSING_METADATA_CONDITION
from reelmart.operators.cache import cached_keys, with_metadata
from reelmart.operators.joins import bounded_tasks, estimate_narrow_rows, skew_join
from reelmart.operators.listings import with_lookup_key
from reelmart.operators.movies import (
    any_value,
    get_granted_imdb_ids,
    get_patched_movies,
)
from reelmart.operators.ordering import assign_row_numbers, top_k
from reelmart.plans.counts import (
    count_by_condition,
    new_run_id,
    record_counts,
    run_counts,
)
from reelmart.plans.lookups import CACHE, update_cache
from reelmart.plans.totals import movie_totals, totals_source
from reelmart.schemas import METADATA_COLUMNS
from reelmart.scratch import materialize, scratch_scope
from reelmart.sources.fetching import BACKFILL_POLICY
from reelmart.sources.providers import Provider
from reelmart.sources.store import Store

DEFAULT_BATCH_SIZE = 500
BACKFILL_LOG = "backfill_log"
BACKFILL_METRICS = (
    "candidates",
    "cache_hits",
    "enriched",
    "skipped",
    "id_conflicts",
    "still_incomplete",
    "backlog",
)

# The metadata columns hold the values that were applied.
_LOG_SCHEMA = """run_id string, round_no int, movie_id bigint, place bigint, was_cached boolean, outcome string,
    id_conflict boolean, imdb_id string, director string, plot string, box_office string, released date,
    runtime_minutes int"""


@dataclass(frozen=True)
class BackfillRun:
    """A view of the committed results of a completed or interrupted run."""

    store: Store
    run_id: str

    def log(self) -> DataFrame:
        return self.store.saved_or_empty(BACKFILL_LOG, _LOG_SCHEMA).filter(
            col("run_id") == self.run_id
        )

    def movies(self) -> DataFrame:
        """Return the run's log joined with each movie's current metadata."""
        log = self.log().drop(*METADATA_COLUMNS)
        return log.join(
            self.store["movies"].select("movie_id", *METADATA_COLUMNS), "movie_id"
        )

    def counts(self) -> DataFrame:
        return run_counts(self.store, self.run_id, BACKFILL_METRICS)


class _BackfillRound:
    """One batch of candidates. `imdb_id` ownership and cache hits are evaluated as of the start of the round."""

    def __init__(
        self,
        run: BackfillRun,
        number: int,
        provider: Provider | None,
        retry_failed: bool,
    ):
        self._run = run
        self._number = number
        self._provider = provider
        self._retry_failed = retry_failed
        self._holders = run.store["movies"].select("movie_id", "imdb_id")
        self._cache_before = run.store[CACHE]

    def enrich(self, candidates: DataFrame) -> bool:
        """Look up a chunk of the batch, cache the responses, then commit the patches and log rows.

        Returns whether further requests can be sent to the provider.
        """
        store = self._run.store
        keyed_candidates = with_lookup_key(candidates)
        lookups = keyed_candidates.groupBy("lookup_key", "title", "title_year").agg(
            F.min("place").alias("priority")
        )
        responses = update_cache(
            store,
            lookups,
            self._provider,
            BACKFILL_POLICY,
            retry_failed=self._retry_failed,
        )
        can_continue = responses.filter("source = 'halted'").isEmpty()
        if not can_continue:
            keyed_candidates = skew_join(
                keyed_candidates,
                self._settled_keys(keyed_candidates, responses),
                "lookup_key",
                "left_semi",
            )
        with store.change(_get_job_name(self._run), self._number) as txn:
            log = txn.append(
                BACKFILL_LOG, self._log_rows(keyed_candidates, store[CACHE])
            )
            txn.update("movies", get_patched_movies(store["movies"], log), "movie_id")
        self._holders = self._holders.union(log.select("movie_id", "imdb_id"))
        return can_continue

    def _settled_keys(
        self, keyed_candidates: DataFrame, responses: DataFrame
    ) -> DataFrame:
        """Return the lookup keys that just received a response or were served from the cache."""
        cached = cached_keys(
            self._run.store[CACHE], keyed_candidates, retry_failed=self._retry_failed
        )
        return cached.union(responses.select("lookup_key"))

    def _log_rows(self, keyed_candidates: DataFrame, cache: DataFrame) -> DataFrame:
        cache_hits = cached_keys(self._cache_before, keyed_candidates).withColumn(
            "hit", lit(True)
        )
        lookup_results = materialize(
            skew_join(
                with_metadata(keyed_candidates, cache), cache_hits, "lookup_key", "left"
            )
            .withColumn("claimed_id", expr("nullif(imdb_id, '')"))
            .drop("imdb_id")
        )
        id_claims = lookup_results.filter("claimed_id IS NOT NULL").selectExpr(
            "movie_id", "claimed_id", "place AS priority"
        )
        return lookup_results.join(
            get_granted_imdb_ids(self._holders, id_claims), "movie_id", "left"
        ).select(
            lit(self._run.run_id).alias("run_id"),
            lit(self._number).alias("round_no"),
            "movie_id",
            col("place").cast("bigint"),
            col("hit").isNotNull().alias("was_cached"),
            when(any_value(METADATA_COLUMNS), "enriched")
            .otherwise("skipped")
            .alias("outcome"),
            expr("claimed_id IS NOT NULL AND imdb_id IS NULL AS id_conflict"),
            *METADATA_COLUMNS,
        )


def _get_job_name(run: BackfillRun) -> str:
    return f"backfill/{run.run_id}"


def _estimate_input_size(store: Store) -> int:
    return estimate_narrow_rows(store["movies"], store[CACHE], totals_source(store))


def _slice_queue(queue: DataFrame, start: int, count: int) -> DataFrame:
    return queue.filter(col("place").between(start, start + count - 1))


def backfill(
    store: Store,
    provider: Provider | None = None,
    *,
    batch: int = DEFAULT_BATCH_SIZE,
    offline: bool = False,
    retry_failed: bool = False,
    save_every: int = 100_000,
    run_id: str | None = None,
) -> BackfillRun:
    """Enrich the `batch` most-rated incomplete movies, by title only. Writes nothing if there are no candidates.

    Raises `FileNotFoundError` if the store is missing. An interrupted backfill is safe to rerun: committed
    results are preserved, and cached keys are not requested again.

    :param offline: use cached responses only, as if no provider were given.
    :param retry_failed: retry keys whose cached response is a transient failure, e.g. after an offline load.
    :param save_every: number of candidates per commit to the movies table. Responses are cached as they arrive.
    :param run_id: an unused identifier for the run's log rows and counts.
    """
    if batch < 0 or save_every < 1:
        raise ValueError(f"cannot backfill {batch} movies in parts of {save_every}")
    run = BackfillRun(store, run_id or new_run_id())
    if store.steps_done(_get_job_name(run)):
        raise ValueError(f"the run id {run.run_id} has been used before")
    backfill_round = _BackfillRound(run, 1, None if offline else provider, retry_failed)
    with scratch_scope(store.spark), bounded_tasks(
        store.spark, _estimate_input_size(store)
    ):
        initial_backlog = materialize(backlog(store["movies"], movie_totals(store)))
        candidates = materialize(top_k(initial_backlog, most_rated_order(), batch))
        num_candidates = candidates.count()
        for start in range(1, num_candidates + 1, save_every):
            if not backfill_round.enrich(_slice_queue(candidates, start, save_every)):
                break
        if num_candidates:
            _record_backfill_counts(run, initial_backlog)
    return run


def _record_backfill_counts(run: BackfillRun, initial_backlog: DataFrame) -> None:
    processed_counts = count_by_condition(
        run.movies(),
        candidates="true",
        cache_hits="was_cached",
        enriched="outcome = 'enriched'",
        skipped="outcome = 'skipped'",
        id_conflicts="id_conflict",
        still_incomplete=MISSING_METADATA_CONDITION,
    )
    backlog_counts = count_by_condition(
        run.store["movies"].join(initial_backlog, "movie_id", "left_semi"),
        backlog=MISSING_METADATA_CONDITION,
    )
    with run.store.change() as txn:
        record_counts(txn, run.run_id, processed_counts, backlog_counts)


def backfill_all(
    store: Store,
    provider: Provider | None = None,
    *,
    first_batch: int = DEFAULT_BATCH_SIZE,
    retry_failed: bool = False,
    run_id: str | None = None,
) -> BackfillRun:
    """Attempt every movie in the backlog once, doubling the batch size each round to limit the number of rounds.

    Movies that the provider cannot resolve are not retried. Rerunning with the same `run_id` resumes an
    interrupted run after its last committed batch.
    """
    if first_batch < 1:
        raise ValueError(f"the first batch must be positive, got {first_batch}")
    run = BackfillRun(store, run_id or new_run_id())
    round_no = store.steps_done(_get_job_name(run))
    with scratch_scope(store.spark), bounded_tasks(
        store.spark, _estimate_input_size(store)
    ):
        # Patches only affect movies that were already processed, so the pending ones need ranking only once.
        pending = backlog(store["movies"], movie_totals(store)).join(
            run.log(), "movie_id", "left_anti"
        )
        queue = materialize(assign_row_numbers(pending, most_rated_order(), "place"))
        start, queue_size = 1, queue.count()
        while start <= queue_size:
            batch = first_batch * 2**round_no
            round_no += 1
            if not _BackfillRound(run, round_no, provider, retry_failed).enrich(
                _slice_queue(queue, start, batch)
            ):
                break
            start += batch
    return run
