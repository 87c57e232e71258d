"""Pipeline that turns raw documents into token ids for a training mix.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the cluster's shared
directory, so losing an executor recomputes at most part of one stage. Every stage except the last preserves its
input columns, including any extra ones, and all stages accept an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmart.llm import bpe
from reelmart.llm.queries import WORD_TOKENIZER, is_held_out, read_table, standard_mix
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.llm.substring_dedup import remove_repeated_spans
from reelmart.llm.tables import checkpoint_table
from reelmart.llm.tokenizing import tokenizer_file
from reelmart.llm.toxicity import train_toxicity_model


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on `labels`. Keep all if there are no toxic examples."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out(5))
    return train_toxicity_model(docs, labels).drop_toxic(docs, threshold=0.5)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the lowest id per group. Null and empty texts share a group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50+ words that also occur in a lower-id document. Drop a document only if this empties it."""
    return remove_repeated_spans(docs, min_words=50)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample non-empty documents by the mix weights, at most twice each, keeping only the selected words."""
    return standard_mix(docs).documents()


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, returning `doc_id`, `n_tokens`, `ids` and the `decoded` text. Null text yields no ids."""
    return bpe.encode(docs, tokenizer_file(WORD_TOKENIZER), decoded=True)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("simhash_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("source_mix", mixed_to_weights),
    ("bpe_encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's `documents` table and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir))
    return docs
