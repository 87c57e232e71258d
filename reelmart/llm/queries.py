"""Run each corpus operator over a full dataset table with production settings.

These reports return one compact row per input row: large outputs, such as text and token IDs, are replaced by digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from reelmart.llm import bpe
from reelmart.llm.block_search import quantize, top_k_inner_products
from reelmart.llm.language_model import score_documents
from reelmart.llm.mixing import Mixture, mix_sources, cyclic_weights
from reelmart.llm.quality import evaluate_quality
from reelmart.llm.simhash import near_duplicate_groups
from reelmart.llm.substring_dedup import find_repeated_spans
from reelmart.llm.token_files import read_token_files, write_token_files
from reelmart.llm.tokenizing import tokenize, tokenizer_file
from reelmart.llm.toxicity import train_toxicity_model
from reelmart.llm.web_archive import archive_pages, read_pages
from reelmart.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_buckets: int) -> Column:
    """Flag one of `n_buckets` hash buckets as held out from training. Rows with a null ID are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_buckets == 0, lit(True))


def standard_mix(docs: DataFrame) -> Mixture:
    """Plan a mixture of 1.5 times the corpus size, with cyclic weights 3, 1 and 2 and at most two epochs per source."""
    return mix_sources(docs, cyclic_weights([3, 1, 2]), budget=1.5, max_epochs=2)


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the language/source outlier check."""
    scored = evaluate_quality(read_table(spark, data_dir, "documents"))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return scored.select(*columns, "distance", "judged_by")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for every 50th embedding, quantized in steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_k_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5, skip_own_id=True
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the lowest ID in its connected component (Hamming distance <= 3)."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(WORD_TOKENIZER),
        decoded=True,
    )
    digests = [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files with end token ID 0, then read back each one's position and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    encoded = tokenize(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(BYTE_TOKENIZER),
        end_id=0,
        id_bytes=2,
    )
    write_token_files(encoded, output_dir, id_bytes=2)
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans found in a lower-ID document, and return word counts and a digest of the remaining text."""
    deduplicated = find_repeated_spans(
        read_table(spark, data_dir, "documents"), min_words=50
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mixture samples from each document, along with its source's target."""
    return standard_mix(read_table(spark, data_dir, "documents")).usage()


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read back each page's record type, payload size and payload digest."""
    output_dir = new_scratch_path(spark, "archive")
    archive_pages(
        read_table(spark, data_dir, "pages"), output_dir, min_revisit_bytes=100
    )
    summary = expr(
        "struct(bigint(length(payload)) AS payload_bytes, sha2(payload, 256) AS payload_digest)"
    )
    return read_pages(spark, output_dir, summary).select(
        "page_id", "content.*", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using a model trained with 20% of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out(5))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document log10 probabilities under a trigram model trained on 90% of the corpus and a unigram baseline."""
    scored = score_documents(
        read_table(spark, data_dir, "documents"), trains=~is_held_out(10), order=3
    )
    train_tokens = f"{scored.totals.tokens}L AS train_tokens"
    return scored.scores.selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
