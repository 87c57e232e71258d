"""Call the live provider from Spark tasks, with rate limiting and checkpointing of billed responses.

A *fetcher* is any picklable function that makes one API call. It receives the request row as a dict, plus
`call_kind` (`title`, `search` or `detail`) and, for detail calls, `imdb_id`, and returns the response body.

Requests are grouped into *queues*. Each queue is processed in order, since any response may halt it; separate
queues run in parallel. Work proceeds in bounded *waves*, each materialized before the next starts, so losing
an executor repeats at most one wave of calls. Keep `spark.speculation` disabled.

When a timeout is set, a slow call does not block its queue: subsequent keys are requested while it is in flight.
"""

import json
import time
import warnings
from collections import deque
from collections.abc import Callable, Generator, Iterator
from contextlib import closing
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from queue import Empty, SimpleQueue
from threading import Thread
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from reelmart.functions.answers import (
    BACKFILL_FATAL_PHRASES,
    FATAL_STATUSES,
    STATUS_PHRASES,
    SUCCESS,
)
from reelmart.operators.joins import skew_join
from reelmart.operators.ordering import assign_row_numbers
from reelmart.scratch import materialize, new_scratch_path

Fetcher = Callable[[dict], str]

_ANSWER_SCHEMA = pa.schema(
    {
        "queue": pa.int64(),
        "place": pa.int64(),
        "lookup_key": pa.string(),
        "status": pa.string(),
        "payload": pa.string(),
        "raised": pa.string(),
        "halts": pa.bool_(),
    }
)
_WAVE_SECONDS = 300
_MAX_WAVE_KEYS = 50_000
# Fraction of the timeout to block on a call before starting the next. Limits a task to about 50 in-flight calls.
_PATIENCE = 1 / 50


@dataclass(frozen=True)
class LookupPolicy:
    """A job's lookup settings: search fallback for failed titles, seconds between calls, and errors that halt it.

    If `marks_unasked` is true, keys remaining after a halt are marked as skipped. Otherwise they stay pending
    for the next run.
    """

    search: bool
    pause: float
    halt_phrases: tuple[str, ...] = ("limit", "invalid api key")
    marks_unasked: bool = True


LOAD_POLICY = LookupPolicy(search=True, pause=0.12)
BACKFILL_POLICY = LookupPolicy(
    search=False, pause=0.15, halt_phrases=BACKFILL_FATAL_PHRASES, marks_unasked=False
)


@dataclass
class _Reply:
    """A provider response, parsed within the task to determine the next call. Mirrors `response_status`."""

    body: str | None = None
    # Store only the exception type, because the message may contain the URL with the API key.
    raised: str | None = None

    @cached_property
    def fields(self) -> dict:
        try:
            # `int` rejects `NaN` and `Infinity`, which Python accepts by default but are not valid JSON.
            parsed = json.loads(self.body, parse_constant=int)
        except (TypeError, ValueError):
            return {}
        return parsed if isinstance(parsed, dict) else {}

    @property
    def error(self) -> str:
        return str(self.fields.get("Error") or "").lower()

    @cached_property
    def status(self) -> str:
        if self.fields.get("Response") == SUCCESS:
            return "ok"
        return next(
            (status for phrase, status in STATUS_PHRASES if phrase in self.error),
            "error",
        )

    @property
    def first_hit_id(self) -> str | None:
        match self.fields.get("Search"):
            case [{"imdbID": imdb_id}, *_] if self.status == "ok":
                return imdb_id
        return None


class HaltSignal:
    """A marker file on shared storage that lets one task stop all others before their next call.

    If Python workers cannot access that file system, the other tasks stop only at the end of the wave or when
    they hit a quota error themselves.
    """

    def __init__(self, path: str):
        # Arrow uses `s3` for Hadoop's `s3a` scheme.
        self._uri = quote(path, safe=":/@").replace("s3a://", "s3://", 1)

    @cached_property
    def _marker(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self._uri)

    def give(self) -> None:
        self._on_marker(
            lambda filesystem, path: filesystem.open_output_stream(path).close()
        )

    def is_given(self) -> bool:
        return bool(
            self._on_marker(
                lambda filesystem, path: filesystem.get_file_info(path).is_file
            )
        )

    def _on_marker(
        self, action: Callable[[fs.FileSystem, str], bool | None]
    ) -> bool | None:
        """Run `action` on the marker file. Failures only warn, since a task retry would repeat billed calls."""
        try:
            return action(*self._marker)
        except (pa.ArrowException, OSError) as error:
            warnings.warn(
                f"tasks cannot signal a halt to one another: {error}", stacklevel=1
            )
            return None


def _call_fetcher(fetcher: Fetcher, call: dict) -> _Reply:
    try:
        return _Reply(fetcher(call))
    except Exception as error:
        return _Reply(raised=type(error).__name__)


# Coroutine that looks up one key: it yields each call and receives the response, or None if halted first.
_LookupGenerator = Generator[dict, _Reply | None, _Reply | None]


class _InFlightCalls:
    """Runs calls on a thread pool. Each response or timeout is passed to `on_response` on the waiting thread."""

    def __init__(
        self,
        fetcher: Fetcher,
        timeout: float | None,
        on_response: Callable[[_LookupGenerator, dict, _Reply], None],
    ):
        self._fetcher = fetcher
        self._timeout = timeout
        self._on_reply = on_response
        self._started = SimpleQueue()
        self._ended = SimpleQueue()
        self._open: dict[object, tuple[float, _LookupGenerator, dict]] = {}
        self._threads = self._busy_threads = 0

    def __bool__(self) -> bool:
        return bool(self._open)

    def make(self, lookup: _LookupGenerator, call: dict) -> None:
        """Submit a call and block until it completes or exceeds the slow-call threshold."""
        if self._timeout is None:
            self._on_reply(lookup, call, _call_fetcher(self._fetcher, call))
            return
        self._busy_threads += 1
        if self._busy_threads > self._threads:
            self._threads += 1
            Thread(target=self._serve, daemon=True).start()
        call_id, now = object(), time.monotonic()
        self._open[call_id] = now + self._timeout, lookup, call
        self._started.put((call_id, call))
        while (
            call_id in self._open
            and (remaining := now + _PATIENCE * self._timeout - time.monotonic()) > 0
        ):
            self.await_one(remaining)

    def pause(self, seconds: float) -> None:
        """Wait for `seconds`, handling any responses that arrive in the meantime."""
        deadline = time.monotonic() + seconds
        while self._open and (remaining := deadline - time.monotonic()) > 0:
            self.await_one(remaining)
        if (remaining := deadline - time.monotonic()) > 0:
            time.sleep(remaining)

    def await_one(self, seconds: float = float("inf")) -> None:
        """Wait up to `seconds` for any call to complete or time out."""
        oldest_id, (deadline, *_) = next(iter(self._open.items()))
        try:
            call_id, response = self._ended.get(
                timeout=max(0, min(seconds, deadline - time.monotonic()))
            )
            self._busy_threads -= 1
        except Empty:
            if time.monotonic() < deadline:
                return
            call_id, response = oldest_id, _Reply(raised=TimeoutError.__name__)
        if call_id in self._open:
            self._on_reply(*self._open.pop(call_id)[1:], response)

    def close(self) -> None:
        for _ in range(self._threads):
            self._started.put(None)

    def _serve(self) -> None:
        for call_id, call in iter(self._started.get, None):
            self._ended.put((call_id, _call_fetcher(self._fetcher, call)))


@dataclass(frozen=True)
class QueueWorker:
    """Processes sorted requests within a Spark task, holding one batch in memory at a time."""

    fetcher: Fetcher
    policy: LookupPolicy
    tasks: int
    timeout: float | None = None
    common_halt: HaltSignal | None = None

    def answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        halted_queues = set()
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                self._answers(batch.to_pylist(), halted_queues), _ANSWER_SCHEMA
            )

    def _answers(self, requests: list[dict], halted_queues: set[int]) -> list[dict]:
        """Start the lookups in order and return their results. Follow-up calls take priority over new lookups."""
        results, ready_calls = [], deque()
        pending_lookups = (
            self._look_up(request)
            for request in requests
            if request["queue"] not in halted_queues
        )

        def handle_response(
            lookup: _LookupGenerator, call: dict, response: _Reply | None
        ) -> None:
            if response is None or self._halts(response):
                halted_queues.add(call["queue"])
                if response and self.common_halt:
                    self.common_halt.give()
            try:
                ready_calls.append((lookup, lookup.send(response)))
            except StopIteration as stop:
                if result := stop.value:
                    status_fields = {
                        "status": result.status,
                        "raised": result.raised,
                        "halts": self._halts(result),
                    }
                    results.append({**call, **status_fields, "payload": result.body})

        with closing(
            _InFlightCalls(self.fetcher, self.timeout, handle_response)
        ) as in_flight:
            while True:
                if not ready_calls and (lookup := next(pending_lookups, None)):
                    ready_calls.append((lookup, next(lookup)))
                if ready_calls:
                    lookup, call = ready_calls.popleft()
                    in_flight.pause(self._seconds_to_turn(call["queue"]))
                    if call["queue"] in halted_queues or (
                        self.common_halt and self.common_halt.is_given()
                    ):
                        handle_response(lookup, call, None)
                    else:
                        in_flight.make(lookup, call)
                elif in_flight:
                    in_flight.await_one()
                else:
                    return results

    def _halts(self, response: _Reply) -> bool:
        return response.status in FATAL_STATUSES and any(
            phrase in response.error for phrase in self.policy.halt_phrases
        )

    def _look_up(self, request: dict) -> _LookupGenerator:
        """Look up one key and return its final response, or None if interrupted by the shared halt signal.

        A fatal error during the search fallback becomes the result, so that a later run retries the key.
        If the fallback fails for any other reason, the title response is returned.
        """
        title_response = yield {**request, "call_kind": "title"}
        if (
            title_response is None
            or title_response.status == "ok"
            or self._halts(title_response)
            or not self.policy.search
        ):
            return title_response
        search_response = yield {**request, "call_kind": "search"}
        if search_response is None or self._halts(search_response):
            return search_response
        if not search_response.first_hit_id:
            return title_response
        detail_response = yield {
            **request,
            "call_kind": "detail",
            "imdb_id": search_response.first_hit_id,
        }
        return (
            detail_response
            if detail_response is None
            or detail_response.status == "ok"
            or self._halts(detail_response)
            else title_response
        )

    def _seconds_to_turn(self, queue: int) -> float:
        """Return the seconds until this task's wall-clock slot. Staggered slots keep the overall call rate even."""
        if not self.policy.pause:
            return 0
        slot_offset = self.policy.pause * (queue % self.tasks) / self.tasks
        return (slot_offset - time.time()) % self.policy.pause


def _mark_skipped(requests_df: DataFrame) -> DataFrame:
    default_exprs = [
        "string(NULL) AS payload",
        "string(NULL) AS raised",
        "false AS halts",
        "false AS fetched",
    ]
    return requests_df.selectExpr(
        "queue", "place", "lookup_key", "'skipped' AS status", *default_exprs
    )


def _fetch_in_waves(requests_df: DataFrame, worker: QueueWorker) -> Iterator[DataFrame]:
    """Yield the materialized responses of each wave, followed by the requests skipped because of a halt."""
    requests_df = materialize(requests_df)
    pause = worker.policy.pause
    wave_size = (
        max(1, min(_MAX_WAVE_KEYS, int(_WAVE_SECONDS / pause)))
        if pause
        else _MAX_WAVE_KEYS
    )
    fetched_df = halted_df = requests_df.select("queue", "place").limit(0)
    for wave_start in range(
        1, (requests_df.agg(F.max("place")).first()[0] or 0) + 1, wave_size
    ):
        pending_df = requests_df.where(
            col("place").between(wave_start, wave_start + wave_size - 1)
        )
        if wave_start > 1:
            halted_df = materialize(halted_df)
            pending_df = skew_join(
                pending_df, halted_df.select("queue"), "queue", "left_anti"
            )
            if pending_df.isEmpty() or (worker.common_halt and not halted_df.isEmpty()):
                break
        responses_df = materialize(
            pending_df.repartitionById(
                worker.tasks, pmod("queue", lit(worker.tasks)).cast("int")
            )
            .sortWithinPartitions("queue", "place")
            .mapInArrow(worker.answer_batches, from_arrow_schema(_ANSWER_SCHEMA))
        )
        yield responses_df.withColumn("fetched", lit(True))
        fetched_df = fetched_df.union(responses_df.select("queue", "place"))
        halted_df = halted_df.union(
            responses_df.where("halts").select("queue", "place")
        )
    yield _mark_skipped(requests_df.join(fetched_df, ["queue", "place"], "left_anti"))


def fetch_until_halt(
    requests_df: DataFrame,
    fetcher: Fetcher | None = None,
    pause: float = LOAD_POLICY.pause,
) -> DataFrame:
    """Fetch each request (`queue`, one-based `place`, `lookup_key`) by title until its queue halts.

    Returns one row per request with `fetched`, `status` and `payload`. Exceptions map to the status `error`.
    Requests after a quota or API key error are `skipped`, as are all requests if there is no fetcher. Responses
    are materialized, so actions on the result trigger no further calls.
    """
    if fetcher is None:
        return _mark_skipped(requests_df)
    num_tasks = requests_df.sparkSession.sparkContext.defaultParallelism
    worker = QueueWorker(fetcher, LookupPolicy(search=False, pause=pause), num_tasks)
    return reduce(DataFrame.unionByName, _fetch_in_waves(requests_df, worker))


def fetch_with_rate_limit(
    lookups_df: DataFrame,
    fetcher: Fetcher,
    policy: LookupPolicy,
    num_tasks: int,
    timeout: float | None,
) -> Iterator[DataFrame]:
    """Fetch all lookups across `num_tasks` parallel tasks, yielding responses as they are materialized.

    `policy.pause` is the cluster-wide interval between calls. The first quota or API key error stops every
    task, and the remaining keys are returned as `skipped`. If there is a `priority` column, lookups are fetched
    in that order so that a limited quota is spent on the most important keys.
    """
    sort_cols = [
        name for name in ("priority", "lookup_key") if name in lookups_df.columns
    ]
    round_robin_cols = {
        "queue": expr(f"(turn - 1) % {num_tasks}"),
        "place": expr(f"(turn - 1) DIV {num_tasks} + 1"),
    }
    halt_signal = HaltSignal(new_scratch_path(lookups_df.sparkSession, "halt"))
    worker = QueueWorker(
        fetcher,
        replace(policy, pause=policy.pause * num_tasks),
        num_tasks,
        timeout,
        halt_signal,
    )
    return _fetch_in_waves(
        assign_row_numbers(lookups_df, sort_cols, "turn")
        .withColumns(round_robin_cols)
        .drop("turn"),
        worker,
    )
