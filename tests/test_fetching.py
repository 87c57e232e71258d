"""Fetching through stand-in fetchers. No test uses a network, and the address and API key are made up."""

import io
import time
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlparse

import pytest

from reelmart.operators.cache import with_status
from reelmart.plans.lookups import update_cache
from reelmart.sources import fetching
from reelmart.sources.fetching import LOAD_POLICY, fetch_until_halt
from reelmart.sources.providers import HttpFetcher, replay_fetcher
from tests.building import (
    LOOKUPS_SCHEMA,
    failed,
    build_success_response,
    collect_sorted_rows,
)
from tests.odd_data import MALFORMED_BODIES, ERRORS

REQUESTS_SCHEMA = "queue bigint, place bigint, lookup_key string, body string"
OK = build_success_response("tt1")
MISSING = failed("Not found")
QUOTA = failed("Request limit reached")
SEARCH_HIT_RESPONSE = (
    '{"Response": "True", "Search": [{"imdbID": "tt7"}, {"imdbID": "tt8"}]}'
)


@pytest.fixture
def call_log(tmp_path):
    """A file in which tasks note their calls, with a way to make a fetcher do so."""
    path = tmp_path / "calls"
    path.touch()

    class CallLog:
        @staticmethod
        def noting(fetcher):
            def fetch(request):
                with path.open("a") as log:
                    log.write(
                        f"{time.time()} {request['call_kind']}:{request['lookup_key']}\n"
                    )
                return fetcher(request)

            return fetch

        @staticmethod
        def calls():
            return [line.split()[1] for line in path.read_text().splitlines()]

        @staticmethod
        def times():
            return sorted(
                float(line.split()[0]) for line in path.read_text().splitlines()
            )

    return CallLog


def build_lookups(table, names):
    return table(LOOKUPS_SCHEMA, *[(name, name, None) for name in names])


@pytest.mark.parametrize("wave", [2, 100])
def test_a_halt_stops_only_its_own_queue(table, call_log, monkeypatch, wave):
    monkeypatch.setattr(fetching, "_MAX_WAVE_KEYS", wave)
    queues = {1: [OK, None, QUOTA, OK, OK], 9: [MISSING, "<html>", OK, OK, OK]}
    rows = [
        (queue, at, f"{queue}.{at}", body)
        for queue, bodies in queues.items()
        for at, body in enumerate(bodies, 1)
    ]
    answers = fetch_until_halt(
        table(REQUESTS_SCHEMA, *reversed(rows)),
        call_log.noting(replay_fetcher),
        pause=0,
    )
    assert collect_sorted_rows(
        answers.filter("queue = 1"), "place", "fetched", "status", "payload"
    ) == [
        (1, True, "ok", OK),
        (2, True, "error", None),
        (3, True, "rate_limited", QUOTA),
        (4, False, "skipped", None),
        (5, False, "skipped", None),
    ]
    assert collect_sorted_rows(answers.filter("queue = 9"), "place", "payload") == list(
        enumerate(queues[9], 1)
    )
    per_queue = sorted(call_log.calls(), key=lambda call: call.split(".")[0])
    assert per_queue == [
        f"title:{key}"
        for key in ("1.1", "1.2", "1.3", "9.1", "9.2", "9.3", "9.4", "9.5")
    ]


def test_a_queue_pauses_between_its_calls(table, call_log):
    requests = table(REQUESTS_SCHEMA, *[(1, place, "k", OK) for place in range(1, 12)])
    fetch_until_halt(requests, call_log.noting(replay_fetcher))
    times = call_log.times()
    assert times[-1] - times[0] > 0.9 * 10 * LOAD_POLICY.pause


def test_without_a_fetcher_every_key_is_skipped(table):
    answers = fetch_until_halt(table(REQUESTS_SCHEMA, (1, 1, "a", OK), (1, 2, "b", OK)))
    assert (
        collect_sorted_rows(answers, "fetched", "status", "payload")
        == [(False, "skipped", None)] * 2
    )


def test_tasks_and_columns_agree_on_statuses(table):
    bodies = [
        OK,
        *MALFORMED_BODIES,
        *map(failed, ERRORS),
        '{"Response": "True", "a": NaN}',
        '{"Error": ["limit"]}',
    ]
    requests = table(
        REQUESTS_SCHEMA, *[(queue, 1, "k", body) for queue, body in enumerate(bodies)]
    )
    answers = fetch_until_halt(requests, replay_fetcher, pause=0)
    assert collect_sorted_rows(answers, "queue", "status") == collect_sorted_rows(
        with_status(answers), "queue", "status"
    )


@pytest.mark.parametrize(
    ("call", "expected"),
    [
        ({"call_kind": "title", "title_year": 1999}, {"t": "A & É", "y": "1999"}),
        ({"call_kind": "title", "title_year": 0}, {"t": "A & É"}),
        ({"call_kind": "search", "title_year": None}, {"s": "A & É", "type": "movie"}),
        ({"call_kind": "detail", "title_year": 1999, "imdb_id": "tt7"}, {"i": "tt7"}),
    ],
)
def test_http_fetcher_sends_the_query_and_reads_refusals(call, expected):
    def refuse(url, timeout):
        sent = {name: value for name, (value,) in parse_qs(urlparse(url).query).items()}
        assert sent == {"apikey": "made-up-key", **expected}
        raise HTTPError(url, 401, "Unauthorized", None, io.BytesIO(QUOTA.encode()))

    fetcher = HttpFetcher("https://provider.invalid/", "made-up-key", open_url=refuse)
    assert fetcher({"title": "A & É", **call}) == QUOTA
    assert "made-up-key" not in repr(fetcher)


def test_a_halt_signal_is_seen_by_others_and_harmless_where_it_cannot_be_given(
    tmp_path,
):
    one, other = (fetching.HaltSignal(f"file:{tmp_path}/halt 100%") for _ in range(2))
    assert not other.is_given()
    one.give()
    assert other.is_given()

    unreachable = fetching.HaltSignal("unknown://cluster/halt")
    with pytest.warns(UserWarning):
        unreachable.give()
    assert not unreachable.is_given()
    with pytest.warns(UserWarning):
        fetching.HaltSignal(f"file:{tmp_path}/no folder/halt").give()
