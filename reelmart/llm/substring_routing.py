"""Candidate generation for substring deduplication: pair spans with possible matches in earlier documents.

Streaming every document through every shard's automaton would be quadratic in corpus size. Instead, each window
gets an *anchor*: the minimum hash of its shorter word n-grams (winnowing; Schleimer et al., 2003). Identical windows
have the same anchor and adjacent windows usually share one, so a single row represents a *segment* of many windows.
Only segments with the same anchor can share a window. Hashes only select candidates; removal requires an exact match.

A *location* (the `place` column) is a struct of `doc_id`, `text_key` and the word range [`start`, `stop`).
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from reelmart.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    row_indices,
    run_offsets,
    split_rows,
)
from reelmart.llm.tables import Columns, map_batches, checkpoint_table
from reelmart.llm.words import Words, hash_strings, window_hashes
from reelmart.operators.joins import skew_join

_LOCATION_FIELD = "place struct<doc_id: long, text_key: long, start: int, stop: int>"


def find_candidate_repeats(
    docs: DataFrame, window: int, max_variants: int
) -> DataFrame:
    """Return candidate pairs of a location (`place`) and an `earlier` location in a document with a lower id.

    Every window that also occurs under a lower id is contained in both locations of at least one pair.

    - A segment that also occurs under a lower id is paired with its first occurrence, regardless of copy count.
    - Any other segment, even if repeated under its own id, is paired with the first occurrence of each variant
      (distinct segment content) of its anchor, provided there are at most `max_variants`.
    - For a hot anchor with more variants, such as boilerplate in many different contexts, those other segments are
      exploded into one segment per window. This limits skew without dropping any anchor.
    """
    segments = checkpoint_table(
        map_batches(
            docs,
            partial(_anchor_segments, window=window),
            f"anchor long, content long, {_LOCATION_FIELD}",
        )
    )
    anchor_stats = segments.groupBy("anchor").agg(
        (F.min("place.doc_id") < F.max("place.doc_id")).alias("is_shared")
    )
    shared_segments = checkpoint_table(
        skew_join(segments, anchor_stats.filter("is_shared").select("anchor"), "anchor")
    )
    variants = checkpoint_table(
        shared_segments.groupBy("content", "anchor").agg(
            F.min("place").alias("earlier")
        )
    )

    hot_anchors = variants.groupBy("anchor").count().filter(col("count") > max_variants)
    first_occurrences = checkpoint_table(
        skew_join(variants, hot_anchors, "anchor", "left")
    )
    with_first_occurrence = checkpoint_table(
        skew_join(shared_segments.drop("anchor"), first_occurrences, "content")
    )
    first_doc_segments = with_first_occurrence.filter("place.doc_id = earlier.doc_id")
    unskewed_segments = first_doc_segments.filter("count IS NULL").select(
        "anchor", "place"
    )
    explode_windows = partial(_explode_windows, window=window)
    skewed_locations = first_doc_segments.filter("count IS NOT NULL").select("place.*")
    windows = checkpoint_table(
        map_locations(
            docs, skewed_locations, explode_windows, f"content long, {_LOCATION_FIELD}"
        )
    )
    first_windows = windows.groupBy("content").agg(
        F.min("place").alias("earlier"), count("*").alias("copies")
    )

    candidates = [
        with_first_occurrence,
        skew_join(
            unskewed_segments,
            first_occurrences.filter("count IS NULL").select("anchor", "earlier"),
            "anchor",
        ),
        skew_join(windows, first_windows.filter("copies > 1"), "content"),
    ]
    duplicate_pairs, variant_pairs, window_pairs = (
        df.select("place", "earlier") for df in candidates
    )
    return (
        duplicate_pairs.union(variant_pairs)
        .union(window_pairs)
        .filter("earlier.doc_id < place.doc_id")
    )


def map_locations(
    docs: DataFrame,
    locations: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to the documents referenced by `locations`.

    The non-key columns of `locations` are collected into a `places` array for each document.
    """
    join_keys = ["doc_id", "text_key"]
    locations_by_doc = locations.groupBy(join_keys).agg(
        collect_list(struct(locations.drop(*join_keys).columns)).alias("places")
    )
    return map_batches(
        docs.dropDuplicates(join_keys).join(locations_by_doc, join_keys), func, schema
    )


def _word_hashes(words: Words) -> np.ndarray:
    vocabulary, word_ids = words.vocabulary()
    return hash_strings(vocabulary)[word_ids]


def _rolling_min(values: np.ndarray, length: int) -> np.ndarray:
    covered = 1
    while step := min(covered, length - covered):
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _build_locations(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
) -> pa.Array:
    fields = [
        batch["doc_id"].take(rows),
        batch["text_key"].take(rows),
        starts,
        starts + lengths,
    ]
    return pa.StructArray.from_arrays(fields, ["doc_id", "text_key", "start", "stop"])


def _anchor_segments(batch: pa.RecordBatch, window: int) -> Columns:
    """Group consecutive windows with the same anchor into segments of at most `window` windows.

    A segment's `content` is the combined hash of all its windows.
    """
    words = Words(batch["text"])
    hashes = _word_hashes(words)
    starts = words.window_starts(window)
    anchor_words = max(window // 3, 1)
    anchors = _rolling_min(
        window_hashes(hashes, anchor_words), window - anchor_words + 1
    )[starts]
    text_indices = row_indices(lengths_to_offsets(words.window_counts(window)))
    offsets = split_rows(run_offsets(anchors, text_indices), window)
    content_hashes = reduce_rows(np.add, window_hashes(hashes, window)[starts], offsets)
    first_windows = offsets[:-1]
    rows = text_indices[first_windows]
    locations = _build_locations(
        batch,
        rows,
        starts[first_windows] - words.offsets[rows],
        np.diff(offsets) + window - 1,
    )
    return (
        anchors[first_windows].view(np.int64),
        content_hashes.view(np.int64),
        locations,
    )


def _explode_windows(batch: pa.RecordBatch, window: int) -> Columns:
    words = Words(batch["text"])
    locations, offsets = from_lists(batch["places"])
    segment_starts = locations.field("start").to_numpy()
    window_counts = locations.field("stop").to_numpy() - segment_starts - window + 1
    rows = np.repeat(row_indices(offsets), window_counts)
    starts = concat_ranges(segment_starts, window_counts)
    content_hashes = window_hashes(_word_hashes(words), window)[
        words.offsets[rows] + starts
    ]
    return content_hashes.view(np.int64), _build_locations(batch, rows, starts, window)
