"""Mix sources to target weights using only DataFrame operations. Tokens are words.

1. Concatenate each source's documents in ID order and split them into fixed-length blocks.
2. Sample a source for each slot of an output shard in proportion to the quotas, giving multinomial counts per shard.
3. Map a source's n-th slot to the n-th entry in a pseudorandom permutation of its block indexes. Each *epoch* (one
   pass over a source) has its own permutation, so blocks are sampled without replacement within an epoch.
4. Join slots to blocks on source and block index.

Only counts and positions are shuffled until the text is requested. No step collects a source's documents or blocks
into a single task; the unpartitioned windows process one row per source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from reelmart.llm.tables import (
    ROW_KEY_TYPE,
    as_record,
    row_key,
    checkpoint_table,
    with_new_text,
)
from reelmart.llm.words import WORD_PATTERN
from reelmart.operators.joins import planned_partitions, skew_join
from reelmart.operators.ordering import SEQ, sort_into_chunks, with_running_sum

_SHUFFLE_ROUNDS = 32


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using `default` for unlisted and null sources."""
    weight_map = create_map(
        [
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        ]
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(float(default)))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""
    return get(
        lit([float(weight) for weight in weights]), col("source_no") % len(weights)
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a mixture of `docs`.

    `sources` has one row per source, with its `source_size`, `weight` and `target` word count. `pieces` has one row
    per document span in a `slot` of a `shard`: `n_words` words starting at `first_word`, in a given `epoch`.
    """

    docs: DataFrame
    sources: DataFrame
    members: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `doc_id`, `size` and words `taken`, with its `source`, `source_size` and `target`."""
        sampled_counts = self.pieces.groupBy("member").agg(
            F.sum("n_words").alias("taken")
        )
        return self.members.join(sampled_counts, "member", "left").select(
            "key.row.doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "key.source",
        )

    def blocks(self) -> DataFrame:
        """Return each block's position in training order (`shard`, `slot`), `source`, `tokens` and `doc_ids`."""
        span = struct("shard", "slot", "offset", "first_word", "n_words")
        doc_spans = self.pieces.groupBy("key", "member").agg(
            collect_list(span).alias("pieces")
        )
        tokens_sql = _slice_tokens_sql("piece.shard, piece.slot, piece.offset")
        token_spans = self._with_records(doc_spans).selectExpr(
            "key", f"inline({tokens_sql})"
        )
        parts = array_sort(collect_list(struct("offset", "key.row.doc_id", "tokens")))
        grouped = token_spans.groupBy("shard", "slot", "key.source").agg(
            parts.alias("parts")
        )
        return grouped.selectExpr(
            "*", "flatten(parts.tokens) AS tokens", "parts.doc_id AS doc_ids"
        ).drop("parts")

    def documents(self) -> DataFrame:
        """Return the mixture as rows of `docs`, with one row per document for each epoch that samples from it.

        Fully sampled documents keep their original text; otherwise the sampled words are joined with spaces.
        """
        doc_spans = self.pieces.groupBy("key", "member", "epoch").agg(
            array_sort(collect_list(struct("first_word", "n_words"))).alias("pieces"),
            (F.sum("n_words") == F.max("size")).alias("is_whole"),
        )
        text = expr(
            f"if(is_whole, record.text, array_join(flatten({_slice_tokens_sql('piece.first_word')}.tokens), ' '))"
        )
        return with_new_text(self._with_records(doc_spans), text)

    def _with_records(self, doc_spans: DataFrame) -> DataFrame:
        records = self.docs.select(_key(), as_record(self.docs)).dropDuplicates(["key"])
        return skew_join(checkpoint_table(doc_spans), records, "key")


def _key() -> Column:
    """Build a join key from a document's source and `row_key`, cast to the type it has after being written."""
    return (
        struct("source", row_key())
        .cast(f"struct<source: string, row: {ROW_KEY_TYPE}>")
        .alias("key")
    )


def _slice_tokens_sql(fields: str) -> str:
    """Build SQL that returns `fields` and `tokens` for each of a record's `pieces`, splitting the text only once."""
    return f"""transform(
        array(regexp_extract_all(record.text, r'{WORD_PATTERN}', 0)),
        words -> transform(
            pieces, piece -> struct({fields}, slice(words, piece.first_word + 1, piece.n_words) AS tokens))
    )[0]"""


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 4,
    block_words: int = 512,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of `budget` times the word count of `docs`, allocated across `source` values by `weight`.

    Each source is capped at `max_epochs` times its size, and the excess is redistributed by weight to any sources
    with spare capacity. Each source meets its target to the nearest word: draws beyond its quota are discarded, the
    last shard covers any sampling shortfall, and the source's last block is truncated. The result is deterministic
    for a given input and seed.

    A null source is treated as its own source, and null or negative weights as 0. Documents with no words are never
    sampled. Rows with the same ID, source and text count separately, but take their other columns from a single row.
    """
    if budget < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "the budget must not be negative, and epochs and sizes must be positive"
        )
    size = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    doc_sizes = checkpoint_table(docs.select(_key(), size.alias("size"))).withColumn(
        "origin", struct("key.source")
    )
    sources = checkpoint_table(
        _with_quotas(
            _allocate_targets(doc_sizes, weight, budget, max_epochs), block_words
        )
    )
    numbered = skew_join(
        doc_sizes,
        sources.select("origin", "source_no", "source_size", "target"),
        "origin",
    )
    ends = with_running_sum(
        sort_into_chunks(numbered, ["source_no", "key.row"]),
        "end",
        col("size"),
        ["source_no"],
    )
    members = ends.selectExpr(
        f"{SEQ} AS member",
        "key",
        "size",
        "source_no",
        "source_size",
        "target",
        "end - size AS start",
    )
    members = checkpoint_table(members)
    slots = _assign_slots(
        _shard_counts(sources, shard_blocks, seed), sources, block_words, seed
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode on each side, so neither is safe to broadcast.
    pieces = slots.hint("merge").join(
        _pack_documents(members, block_words), ["source_no", "block"]
    )
    pieces = pieces.filter("offset < slot_words")
    pieces = pieces.withColumn(
        "n_words", expr("int(least(n_words, slot_words - offset))")
    )
    columns = [
        "shard",
        "slot",
        "offset",
        "epoch",
        "block",
        "member",
        "key",
        "size",
        "first_word",
        "n_words",
    ]
    summary = sources.select("source", "source_size", "weight", "target")
    return Mixture(docs, summary, members, checkpoint_table(pieces.select(columns)))


def _allocate_targets(
    doc_sizes: DataFrame, weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by closed-form water-filling: each source gets a common level times its weight, up to its cap.

    Sources saturate in order of their cap-to-weight ratio. Assuming that all preceding sources are capped gives each
    source a lower bound on the level. The bound is exact for one source, so the maximum is the true level.
    """
    totals = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "origin.source")
    )
    numbered = totals.withColumn(
        "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    cap = col("source_size") * float(max_epochs)
    weighted = numbered.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    cap_window = Window.orderBy(try_divide(cap, "weight").asc_nulls_last(), "source_no")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = zeroifnull(
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum("weight").over(
        cap_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    budget_words = float(budget) * F.sum("source_size").over(full_window)
    levels = weighted.withColumn(
        "level", try_divide(budget_words - capped_words, remaining_weight)
    )
    return levels.withColumn(
        "target",
        least(cap, zeroifnull(F.max("level").over(full_window)) * col("weight")),
    )


def _with_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's number of `blocks`, slot `quota`, and the start of its sampling range (`first_ticket`)."""

    def n_blocks_sql(words_sql: str) -> str:
        return f"(({words_sql}) + {block_words - 1}) div {block_words}"

    rounded = targets.selectExpr(
        "*",
        "bigint(round(target)) AS wanted",
        f"{n_blocks_sql('source_size')} AS blocks",
    )
    quota = expr(
        f"if(wanted = 0, 0, wanted div source_size * blocks + {n_blocks_sql('wanted % source_size')})"
    )
    cumulative_quota = F.sum("quota").over(Window.orderBy("source_no"))
    return rounded.withColumn("quota", quota).withColumn(
        "first_ticket", cumulative_quota - col("quota")
    )


def _shard_counts(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Return the range [`first_draw`, `next_draw`) of each source's slot indexes assigned to each shard."""
    active_sources = sources.filter("quota > 0")
    n_slots, n_sources = active_sources.agg(
        zeroifnull(F.sum("quota")), count("*")
    ).first()
    # Bin the samples into about as many cells as there are sources, so the range lookup becomes an equi-join.
    width = n_slots // max(n_sources, 1) + 1
    cells_sql = f"explode(sequence(first_ticket div {width}, (first_ticket + quota - 1) div {width})) AS cell"
    source_ranges = active_sources.selectExpr(
        "source_no", "quota", "first_ticket", cells_sql
    )
    samples = sources.sparkSession.range(n_slots).selectExpr(
        f"id div {shard_blocks} AS shard",
        f"pmod(xxhash64({seed}, id), {max(n_slots, 1)}) AS ticket",
    )
    draws = skew_join(
        samples.selectExpr("*", f"ticket div {width} AS cell"), source_ranges, "cell"
    )
    draws = draws.filter("ticket >= first_ticket AND ticket < first_ticket + quota")
    padding = active_sources.selectExpr(
        f"{(n_slots - 1) // shard_blocks}L", "source_no", "quota", "quota"
    )
    counts = draws.selectExpr("shard", "source_no", "quota", "1L AS n").union(padding)
    counts = counts.groupBy("shard", "source_no", "quota").agg(F.sum("n").alias("n"))
    cumulative = with_running_sum(
        sort_into_chunks(counts, ["source_no", "shard"]),
        "drawn",
        col("n"),
        ["source_no"],
    )
    ranges = cumulative.selectExpr(
        "shard",
        "source_no",
        "drawn - n AS first_draw",
        "least(drawn, quota) AS next_draw",
    )
    return checkpoint_table(ranges.filter("first_draw < next_draw"))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of 0 .. size - 1 determined by `key`.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no lookup table or sort.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), size) - position, size)
        return when(
            xxhash64(key, round_no, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _assign_slots(
    counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return one row per slot with its `block` and the number of words to use. A partial final block stays last."""
    ranges = skew_join(
        counts,
        sources.select("source_no", "source_size", "wanted", "blocks"),
        "source_no",
    )
    # A few count rows explode into many slots, so prevent Spark from coalescing their partitions by size.
    by_shard = ranges.repartition(planned_partitions(counts.sparkSession), "shard")
    draws = by_shard.selectExpr(
        "*", "explode(sequence(first_draw, next_draw - 1)) AS draw"
    )
    draws = draws.selectExpr(
        "*",
        "draw div blocks AS epoch",
        "draw % blocks AS turn",
        f"source_size div {block_words} AS full",
    )
    permuted_index = permute_index(
        col("turn"), col("full"), xxhash64(lit(seed), "source_no", "epoch")
    )
    slot_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "source_no", "draw"), "source_no", "draw"
    )
    return draws.select(
        "shard",
        (row_number().over(slot_window) - 1).alias("slot"),
        "source_no",
        "epoch",
        when(col("turn") < col("full"), permuted_index)
        .otherwise(col("turn"))
        .alias("block"),
        expr(
            f"least({block_words}, wanted - epoch * source_size - turn * {block_words})"
        ).alias("slot_words"),
    )


def _pack_documents(members: DataFrame, block_words: int) -> DataFrame:
    """Return one row per block that a document overlaps, with the `offset` of its `first_word` within the block."""
    blocks_sql = f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words})) AS block"
    doc_blocks = members.filter("size > 0").selectExpr(
        "member", "key", "size", "source_no", "start", blocks_sql
    )
    return doc_blocks.selectExpr(
        "*",
        f"int(greatest(start - block * {block_words}, 0)) AS offset",
        f"int(greatest(block * {block_words} - start, 0)) AS first_word",
        f"least(start + size, (block + 1) * {block_words}) - greatest(start, block * {block_words}) AS n_words",
    )
