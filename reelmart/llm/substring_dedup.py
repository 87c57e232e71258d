"""Exact substring deduplication: remove passages found in an earlier document, using sharded suffix automata.

1. Spans that later documents may repeat (see `substring_routing`) are partitioned into reference shards of
   bounded size, and executors build one suffix automaton per shard.
2. Automata are broadcast in descending order of query volume, up to a byte budget. The rest are shuffled to only
   the tasks that need them.
3. Documents are streamed through the relevant automata. The matching statistics identify every maximal span that
   meets the minimum length and first occurs in a document with a lower id. Those spans are removed.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from reelmart.llm.arrays import (
    count_true,
    from_lists,
    merge_overlaps,
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    row_indices,
    row_slices,
    run_offsets,
    to_binary,
    to_lists,
    whole,
)
from reelmart.llm.substring_routing import map_locations, find_candidate_repeats
from reelmart.llm.suffix_automaton import SuffixAutomaton
from reelmart.llm.tables import (
    MEGABYTE,
    Columns,
    as_record,
    map_batches,
    map_columns,
    map_cogroups,
    map_groups,
    checkpoint_table,
    checkpoint_bucketed_table,
    text_key,
    with_new_text,
)
from reelmart.llm.words import Words
from reelmart.operators.joins import planned_partitions, skew_join

# Documents are assigned to shards in pages of this many words, so a very long one cannot create an oversized shard.
_PAGE_WORDS = 2048
# Longer spans are split into overlapping passages of this many windows, which traverse an automaton in lockstep.
_PASSAGE_WINDOWS = 400
_SLICE_BYTES = 4 * MEGABYTE
_MAX_BROADCAST_SHARDS = 1000
_AUTOMATON_SCHEMA = "shard long, n_bytes long, automaton array<binary>"
_SPAN_SCHEMA = "doc_id long, text_key long, start int, stop int"


@dataclass(frozen=True)
class PartitionSizes:
    """Tuning parameters for partitioning and broadcasting. They do not affect the result."""

    shard_words: int = 150_000
    broadcast_bytes: int = 16 * MEGABYTE
    max_variants: int = 8


def find_repeated_spans(
    docs: DataFrame, min_words: int = 50, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, `n_removed`, removed `spans` and remaining `text`.

    A word is removed if it is part of a sequence of `min_words` words that appears verbatim in an input document
    with a lower id. Repeats within a document, or across rows sharing an id, are therefore kept. Rows with a null
    id are unchanged and never used as references. `spans` are maximal, zero-based word ranges [`start`, `stop`).
    Whitespace in the remaining text is preserved, and null text stays null.
    """
    return _deduplicate_spans(docs.select("doc_id", "text"), min_words, sizes).select(
        "doc_id", "cut.*"
    )


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 50, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `docs`, dropping documents that lose all their words."""
    retained_docs = _deduplicate_spans(docs, min_words, sizes).filter(
        "cut.n_removed = 0 OR cut.n_removed < cut.n_words"
    )
    return with_new_text(retained_docs, col("cut.text"))


def _deduplicate_spans(
    docs: DataFrame, min_words: int, sizes: PartitionSizes
) -> DataFrame:
    if min_words < 1:
        raise ValueError("a repeated span needs at least one word")
    keyed_docs = docs.select(col("doc_id").cast("long"), text_key(), as_record(docs))
    keyed_docs = checkpoint_bucketed_table(keyed_docs, ["doc_id", "text_key"])
    texts = keyed_docs.select("doc_id", "text_key", "record.text").filter(
        "doc_id IS NOT NULL"
    )
    candidates = checkpoint_table(
        find_candidate_repeats(texts, min_words, sizes.max_variants)
    )
    passages = checkpoint_table(
        _shard_passages(texts, candidates, min_words, sizes.shard_words)
    )
    build_automaton = partial(_build_automaton, window=min_words)
    # Shards are small in bytes but slow to build, so Spark must not coalesce their partitions by size.
    references = passages.filter("is_reference").repartition(
        planned_partitions(docs.sparkSession), "shard"
    )
    automata = map_groups(references, ["shard"], build_automaton, _AUTOMATON_SCHEMA)
    spans = _matched_spans(
        passages.filter("NOT is_reference"),
        checkpoint_table(automata),
        min_words,
        sizes.broadcast_bytes,
    )
    spans_by_doc = spans.groupBy("doc_id", "text_key").agg(
        collect_list(struct("start", "stop")).alias("spans")
    )
    schema = "n_words long, n_removed long, spans array<struct<start: int, stop: int>>, text string"
    result = map_columns([col("record.text"), "spans"], _remove_spans, schema)
    return keyed_docs.join(
        checkpoint_table(spans_by_doc), ["doc_id", "text_key"], "left"
    ).select("doc_id", "record", result.alias("cut"))


def _shard_passages(
    texts: DataFrame, candidates: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Return the reference passages (`is_reference`) for each `shard` and the query passages to match against it."""
    page_key = (
        f"xxhash64(earlier.doc_id, earlier.text_key, earlier.start div {_PAGE_WORDS})"
    )
    paged = candidates.withColumn("page", expr(page_key))
    max_page_words = expr(
        "least(max(earlier.stop) - min(earlier.start), sum(earlier.stop - earlier.start)) AS words"
    )
    total_words = (
        paged.groupBy("page")
        .agg(max_page_words)
        .agg(zeroifnull(F.sum("words")))
        .first()[0]
    )
    sharded = paged.withColumn(
        "shard", pmod("page", lit(max(math.ceil(total_words / shard_words), 1)))
    )
    references = sharded.selectExpr(
        "shard", "true AS is_reference", "earlier.*"
    ).distinct()
    locations = references.union(sharded.selectExpr("shard", "false", "place.*"))
    schema = "shard long, is_reference boolean, doc_id long, text_key long, start int, words string"
    return map_locations(
        texts, locations, partial(_extract_passages, window=window), schema
    )


def _extract_passages(batch: pa.RecordBatch, window: int) -> Columns:
    words = Words(batch["text"])
    locations, offsets = from_lists(batch["places"])
    shard, is_reference, start, stop = (
        field.to_numpy(zero_copy_only=False) for field in locations.flatten()
    )
    # Give each (shard, is_reference) group a disjoint position range, so spans only merge within a group.
    group_keys, group_indices = np.unique(2 * shard + is_reference, return_inverse=True)
    base_offsets = group_indices * len(words) + words.offsets[row_indices(offsets)]
    starts, stops = merge_overlaps(base_offsets + start, base_offsets + stop)

    passage_counts = (stops - starts - window) // _PASSAGE_WINDOWS + 1
    starts = (
        np.repeat(starts, passage_counts)
        + concat_ranges(0, passage_counts) * _PASSAGE_WINDOWS
    )
    lengths = np.minimum(
        np.repeat(stops, passage_counts) - starts, _PASSAGE_WINDOWS + window - 1
    )
    group_indices, starts = np.divmod(starts, len(words))
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    joined, byte_offsets = words.spaced()
    passages = [
        joined[begin:end]
        for begin, end in zip(
            byte_offsets[starts].tolist(), byte_offsets[starts + lengths].tolist()
        )
    ]
    shard, is_reference = np.divmod(group_keys[group_indices], 2)
    doc_ids = batch["doc_id"].take(rows)
    text_keys = batch["text_key"].take(rows)
    return (
        shard,
        is_reference == 1,
        doc_ids,
        text_keys,
        starts - words.offsets[rows],
        passages,
    )


def _build_automaton(shard: pa.Table, window: int) -> Columns:
    serialized = SuffixAutomaton.of_passages(
        whole(shard["words"]), shard["doc_id"].to_numpy(), window
    ).packed()
    return shard["shard"][:1], [sum(map(len, serialized))], [serialized]


def _matched_spans(
    passages: DataFrame, automata: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Match each passage against its shard's automaton.

    Both the broadcast and shuffle paths spread a hot shard across many tasks.
    """
    query_bytes = passages.groupBy("shard").agg(
        F.sum(octet_length("words")).alias("traffic")
    )
    shard_stats = checkpoint_table(
        automata.select("shard", "n_bytes").join(query_bytes, "shard")
    )
    hot_shards = (
        shard_stats.orderBy(desc("traffic"), "shard")
        .limit(_MAX_BROADCAST_SHARDS)
        .collect()
    )
    cumulative_bytes = accumulate(shard.n_bytes for shard in hot_shards)
    broadcast_shard_ids = [
        shard.shard
        for shard, total in zip(hot_shards, cumulative_bytes)
        if total <= broadcast_bytes
    ]
    is_broadcast = col("shard").isin(broadcast_shard_ids)

    automaton_rows = (
        automata.filter(is_broadcast).select("shard", "automaton").collect()
    )
    automata_bc = passages.sparkSession.sparkContext.broadcast(dict(automaton_rows))
    broadcast_input = (
        passages.filter(is_broadcast)
        .repartitionByRange("shard", "doc_id", "start")
        .sortWithinPartitions("shard")
    )
    broadcast_spans = map_batches(
        broadcast_input,
        lambda batch: _match_passages(batch, automata_bc.value.get, window),
        _SPAN_SCHEMA,
        _SLICE_BYTES,
    )

    slice_counts = shard_stats.filter(~is_broadcast).selectExpr(
        "shard", f"traffic div {_SLICE_BYTES} + 1 AS slices"
    )
    shuffle_input = skew_join(passages.filter(~is_broadcast), slice_counts, "shard")
    shuffle_spans = map_cogroups(
        shuffle_input.withColumn(
            "slice", pmod(xxhash64("doc_id", "text_key", "start"), "slices")
        ),
        automata.join(slice_counts, "shard").selectExpr(
            "shard", "automaton", "explode(sequence(0L, slices - 1)) AS slice"
        ),
        ["shard", "slice"],
        lambda passage_group, automaton_group: _match_passages(
            passage_group, lambda _: automaton_group["automaton"][0].as_py(), window
        ),
        _SPAN_SCHEMA,
    )
    return broadcast_spans.union(shuffle_spans)


def _match_passages(
    passages: pa.RecordBatch | pa.Table,
    get_packed_automaton: Callable[[int], list[bytes]],
    window: int,
) -> Columns:
    """Find the repeated spans in `passages`, which must be sorted by shard."""
    shards, doc_ids, passage_starts = (
        passages[name].to_numpy() for name in ("shard", "doc_id", "start")
    )
    matches = []
    for shard_slice in row_slices(run_offsets(shards)):
        automaton = SuffixAutomaton.unpacked(
            get_packed_automaton(int(shards[shard_slice.start]))
        )
        words = Words(passages["words"][shard_slice])
        lengths, states = automaton.matching_statistics(words)
        is_earlier = automaton.first_doc[states] < doc_ids[shard_slice].repeat(
            words.counts
        )
        ends = np.flatnonzero((lengths >= window) & is_earlier) + 1
        starts, stops = merge_overlaps(ends - window, ends)
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        shift = passage_starts[shard_slice][rows] - words.offsets[rows]
        matches.append([shard_slice.start + rows, starts + shift, stops + shift])
    rows, starts, stops = np.hstack(matches)
    return doc_ids[rows], passages["text_key"].take(rows), starts, stops


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> Columns:
    words = Words(texts)
    spans, offsets = from_lists(span_lists)
    base_offsets = words.offsets[row_indices(offsets)]
    starts, stops = merge_overlaps(
        *(base_offsets + field.to_numpy() for field in spans.flatten())
    )
    is_removed = np.zeros(len(words), bool)
    is_removed[concat_ranges(starts, stops - starts)] = True

    # Also merge adjacent spans, but not across document boundaries.
    text_indices = row_indices(words.offsets)
    runs = run_offsets(is_removed, text_indices)
    starts = runs[:-1][is_removed[runs[:-1]]]
    stops = runs[1:][is_removed[runs[:-1]]]
    rows = text_indices[starts]
    span_offsets = np.searchsorted(starts, words.offsets)
    merged_spans = pa.StructArray.from_arrays(
        [starts - words.offsets[rows], stops - words.offsets[rows]], ["start", "stop"]
    )

    # Remove each span together with its trailing whitespace.
    byte_stops = np.minimum(
        np.append(words.starts, len(words.data))[stops], words.byte_offsets[rows + 1]
    )
    bytes_removed = byte_stops - words.starts[starts]
    data = np.delete(words.data, concat_ranges(words.starts[starts], bytes_removed))
    cleaned_texts = to_binary(
        data,
        words.byte_offsets
        - lengths_to_offsets(reduce_rows(np.add, bytes_removed, span_offsets)),
    )
    cleaned_texts = cleaned_texts.take(
        pa.array(
            np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
        )
    )
    return (
        words.counts,
        count_true(is_removed, words.offsets),
        to_lists(merged_spans, span_offsets),
        cleaned_texts,
    )
