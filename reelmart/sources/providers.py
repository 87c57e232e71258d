"""Metadata providers that handle cache misses: offline (no-op), catalog table and live API."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, to_json, when

from reelmart.functions.answers import (
    FAILURE,
    SUCCESS,
    parse_response,
    failure_payload,
    metadata_columns,
)
from reelmart.operators.joins import (
    bounded_tasks,
    estimate_narrow_rows,
    prefilter_by_keys,
    skew_join,
)
from reelmart.operators.matching import match_by_search, match_by_title
from reelmart.scratch import materialize
from reelmart.sources.fetching import Fetcher, LookupPolicy, fetch_with_rate_limit

NOT_FOUND_PAYLOAD = failure_payload("Title not found.")
SKIPPED_PAYLOAD = failure_payload("Provider not asked: skipped")


class Provider(Protocol):
    """Interface for the metadata sources used by loads and backfills."""

    def answer(
        self, lookups_df: DataFrame, policy: LookupPolicy
    ) -> Iterator[DataFrame]:
        """Produce one response row per distinct lookup (`lookup_key`, `title`, `title_year`), including failures.

        Rows have `lookup_key`, `payload` and `source`. They are yielded in one or more batches, and the caller
        saves each batch before requesting the next. Keys remaining after a halt may be omitted, depending on `policy`.
        """


def with_constant_payload(
    lookups_df: DataFrame, payload: str, source: str
) -> DataFrame:
    """Return the same `payload` and `source` for every lookup key."""
    return lookups_df.select(
        "lookup_key", lit(payload).alias("payload"), lit(source).alias("source")
    )


class OfflineProvider:
    """Makes no requests and marks every key as skipped, so that it can be retried later."""

    def answer(
        self, lookups_df: DataFrame, policy: LookupPolicy
    ) -> Iterator[DataFrame]:
        yield with_constant_payload(lookups_df, SKIPPED_PAYLOAD, "skipped")


def _build_response_struct() -> Column:
    return expr(
        f"""struct('{SUCCESS}' AS Response, imdb_id AS imdbID, title AS Title, director AS Director,
                   plot AS Plot, box_office AS BoxOffice, released AS Released, runtime AS Runtime)"""
    )


def extract_catalog_metadata(catalog_df: DataFrame) -> DataFrame:
    """Return the six typed metadata columns for every catalog record."""
    return catalog_df.select(_build_response_struct().alias("answer")).select(
        metadata_columns(col("answer"))
    )


@dataclass(frozen=True)
class CatalogProvider:
    """Resolves lookups by joining to a table of provider records, so no rate limit applies.

    `source` is `title`, `search` or `none`.
    """

    catalog: DataFrame

    def answer(
        self, lookups_df: DataFrame, policy: LookupPolicy
    ) -> Iterator[DataFrame]:
        with bounded_tasks(lookups_df.sparkSession, estimate_narrow_rows(self.catalog)):
            responses_df = materialize(self._answers(lookups_df, policy))
        yield responses_df

    def _answers(self, lookups_df: DataFrame, policy: LookupPolicy) -> DataFrame:
        by_title_df = materialize(match_by_title(lookups_df, self.catalog))
        matches_df = by_title_df.selectExpr(
            "lookup_key", "imdb_id", "'title' AS source"
        )
        if policy.search:
            by_search_df = match_by_search(
                by_title_df.filter("imdb_id IS NULL").select(lookups_df.columns),
                self.catalog,
            )
            search_matches_df = by_search_df.selectExpr(
                "lookup_key", "imdb_id", "'search' AS source"
            )
            matches_df = matches_df.filter("imdb_id IS NOT NULL").union(
                search_matches_df
            )

        # Matching reads only the narrow columns. Plots are joined last, and only for matched records.
        resolved_df = matches_df.filter("imdb_id IS NOT NULL")
        responses_df = skew_join(
            resolved_df,
            prefilter_by_keys(self.catalog, resolved_df, "imdb_id"),
            "imdb_id",
        ).select(
            "lookup_key", to_json(_build_response_struct()).alias("payload"), "source"
        )
        return responses_df.union(
            with_constant_payload(
                matches_df.filter("imdb_id IS NULL"), NOT_FOUND_PAYLOAD, "none"
            )
        )


@dataclass(frozen=True)
class LiveProvider:
    """Resolves lookups through a fetcher, with a cluster-wide rate limit and halt signal.

    If `calls_per_second` is unset, `policy.pause` determines the rate. `source` is `live`, `halted` for the quota
    or API key error that stopped the calls, or `skipped` for the remaining keys.
    """

    fetcher: Fetcher
    calls_per_second: float | None = None
    tasks: int = 8
    timeout: float | None = 9.0

    def answer(
        self, lookups_df: DataFrame, policy: LookupPolicy
    ) -> Iterator[DataFrame]:
        if self.calls_per_second:
            policy = replace(policy, pause=1 / self.calls_per_second)
        error_payload = expr(
            f"to_json(struct('{FAILURE}' AS Response, coalesce(raised, 'undecodable') AS Error))"
        )
        payload = (
            when(~col("fetched"), SKIPPED_PAYLOAD)
            .when(parse_response(col("payload")).isNull(), error_payload)
            .otherwise(col("payload"))
        )
        source = (
            when(col("halts"), "halted")
            .when(col("fetched"), "live")
            .otherwise("skipped")
        )
        for batch_df in fetch_with_rate_limit(
            lookups_df, self.fetcher, policy, self.tasks, self.timeout
        ):
            responses_df = (
                batch_df if policy.marks_unasked else batch_df.filter("fetched")
            )
            yield responses_df.select(
                "lookup_key", payload.alias("payload"), source.alias("source")
            )


@dataclass(frozen=True)
class HttpFetcher:
    """A fetcher for the provider's web API at `url`."""

    url: str
    api_key: str = field(repr=False)
    socket_timeout: float = 6.0
    open_url: Callable = urlopen

    def __call__(self, request: dict) -> str:
        year = request["title_year"] or None
        # The provider's query parameters for each kind of call.
        params = {
            "title": {"t": request["title"], "y": year},
            "search": {"s": request["title"], "type": "movie", "y": year},
            "detail": {"i": request.get("imdb_id")},
        }[request["call_kind"]]
        query = {"apikey": self.api_key} | {
            name: value for name, value in params.items() if value is not None
        }
        try:
            response = self.open_url(
                f"{self.url}?{urlencode(query)}", timeout=self.socket_timeout
            )
        except HTTPError as http_error:
            # Quota and API key errors return an HTTP error status, and the response body identifies the cause.
            response = http_error
        with response:
            return response.read().decode(errors="replace")


def replay_fetcher(request: dict) -> str:
    """Return the recorded response in the request's `body` field, for use as a fetcher in dry runs."""
    if request["body"] is None:
        raise TimeoutError("no reply was recorded")
    return request["body"]
