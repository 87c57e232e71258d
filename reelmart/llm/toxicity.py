"""Score toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon is also learned from the labelled texts, so the model works in any language that has labels. Computing
features on the texts the lexicon was learned from would leak the labels and make the trees over-rely on it. To
prevent this, training uses out-of-fold features: each fold uses a lexicon learned from the other folds.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from reelmart.llm.arrays import to_lists
from reelmart.llm.tables import (
    Columns,
    as_record,
    map_batches,
    map_columns,
    checkpoint_table,
    text_key,
)
from reelmart.llm.toxicity_features import FEATURES, Terms, dense_features
from reelmart.operators.joins import skew_join

_NUM_FOLDS = 8
# Id of the lexicon learned from all folds, which the fitted model uses for scoring.
_ALL_FOLDS = _NUM_FOLDS
_VOTES_PER_TEXT = 5
_CALIBRATION_ONE_IN = 4
_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If training data lacked either class, it has no trees and predicts `toxic_share`."""

    lexicon: dict[str, float]
    toxic_share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability that the full text is toxic. Null text is treated as empty."""
        return self._scored(docs_df).select("record.doc_id", "score")

    def drop_toxic(self, docs_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of `docs_df` that score below `threshold`."""
        return self._scored(docs_df).filter(col("score") < threshold).select("record.*")

    def _scored(self, docs_df: DataFrame) -> DataFrame:
        if self.trees is None:
            return docs_df.select(
                as_record(docs_df), lit(self.toxic_share).alias("score")
            )
        features_df = docs_df.select(
            as_record(docs_df),
            _feature_vector({_ALL_FOLDS: self.lexicon}, lit(_ALL_FOLDS)),
        )
        return self.calibration.transform(self.trees.transform(features_df))


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 20,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` label (0 or 1) in `labels_df`.

    Samples at most `max_examples` distinct labelled texts by text hash. Null ids, labels and texts are ignored.
    Identical texts are deduplicated and labelled toxic if at least half of their labels are toxic.
    """
    examples_df = checkpoint_table(_sample_examples(docs_df, labels_df, max_examples))
    class_counts = examples_df.groupBy("calibrates", "label").count().collect()
    n_total = sum(row["count"] for row in class_counts)
    n_toxic = sum(row["count"] for row in class_counts if row.label)
    if n_toxic in (0, n_total):
        return ToxicityModel({}, n_toxic / max(n_total, 1))

    lexicons = _learn_lexicons(examples_df, n_toxic / n_total)
    df = checkpoint_table(
        examples_df.select(
            "text_key", "label", "calibrates", _feature_vector(lexicons, col("fold"))
        )
    )
    # Sort deterministically so the trees do not depend on the input partitioning.
    df = (
        df.orderBy("text_key")
        .limit(max_examples)
        .repartition(n_total // _EXAMPLES_PER_TASK + 1)
    )
    # Hold out a calibration set only if both splits contain both classes.
    train_df, calibration_df = (
        (df.filter("NOT calibrates"), df.filter("calibrates"))
        if len(class_counts) == 4
        else (df, df)
    )
    gbt = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        maxBins=128,
        checkpointInterval=-1,
        seed=0,
    )
    model = gbt.fit(train_df)
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return ToxicityModel(
        lexicons[_ALL_FOLDS],
        n_toxic / n_total,
        model,
        isotonic.fit(model.transform(calibration_df)),
    )


def _sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts using only their keys, to avoid shuffling texts outside the sample."""
    texts_df = docs_df.select("doc_id", text_key(), "text").filter("text IS NOT NULL")
    doc_labels_df = (
        labels_df.groupBy("doc_id")
        .agg(avg(col("toxic").cast("int")).alias("toxic"))
        .dropna()
    )
    grouped = (
        texts_df.drop("text")
        .distinct()
        .join(doc_labels_df, "doc_id")
        .groupBy("text_key")
    )
    sample_df = (
        grouped.agg((avg("toxic") >= 0.5).cast("int").alias("label"))
        .orderBy("text_key")
        .limit(max_examples)
    )
    return (
        texts_df.drop("doc_id")
        .join(broadcast(checkpoint_table(sample_df)), "text_key")
        .dropDuplicates(["text_key"])
        .withColumn("fold", pmod("text_key", lit(_NUM_FOLDS)).cast("int"))
        .withColumn(
            "calibrates", pmod(xxhash64("text_key"), lit(_CALIBRATION_ONE_IN)) == 0
        )
    )


def _explode_terms(examples_df: DataFrame) -> DataFrame:
    def explode_batch(batch: pa.RecordBatch) -> Columns:
        text_indices, terms = Terms(batch["text"]).distinct_by_text()
        return (
            *batch.select(["text_key", "fold", "label"]).take(text_indices).columns,
            terms,
        )

    return map_batches(
        examples_df, explode_batch, "text_key long, fold int, label int, term string"
    )


def _learn_lexicons(
    examples_df: DataFrame, base_rate: float
) -> dict[int, dict[str, float]]:
    """Learn an out-of-fold lexicon for each fold, plus a lexicon over all examples keyed by `_ALL_FOLDS`.

    A term's weight is the Wilson lower confidence bound on the toxic fraction of the texts containing it. Each toxic
    text then votes for its top-weighted terms, and only terms with enough votes are kept. This filters out harmless
    words from toxic texts with many near-duplicates, and bounds lexicon size by the number of examples.
    """
    lexicon_ids = range(_NUM_FOLDS + 1)
    counts_sql = ", ".join(
        f"struct({n} AS lexicon, count_if(fold <> {n} AND label = 1) AS toxic, count_if(fold <> {n}) AS texts)"
        for n in lexicon_ids
    )
    terms_df = (
        _explode_terms(examples_df)
        .groupBy("term")
        .agg(expr(f"array({counts_sql}) AS counts"))
    )
    stats_df = (
        terms_df.filter(f"counts[{_ALL_FOLDS}].toxic >= 2")
        .selectExpr("term", "inline(counts)")
        .filter("toxic >= 2")
    )
    lower_bound_sql = (
        "(toxic + 2 - 2 * sqrt(toxic * (1 - toxic / texts) + 1)) / (texts + 4)"
    )
    stats_df = stats_df.withColumn("weight", expr(lower_bound_sql))
    candidates_df = checkpoint_table(
        stats_df.filter(col("weight") > base_rate + (1 - base_rate) / 5)
    )

    is_stem = col("term").endswith("-")
    rank_window = Window.partitionBy("lexicon", "text_key", is_stem).orderBy(
        desc("weight"), "term"
    )
    matches_df = skew_join(
        checkpoint_table(_explode_terms(examples_df.filter("label = 1"))),
        candidates_df,
        "term",
    ).filter("fold <> lexicon")
    matches_df = matches_df.withColumn("choice", row_number().over(rank_window))
    votes_df = (
        matches_df.filter(col("choice") <= _VOTES_PER_TEXT)
        .groupBy("lexicon", "term", "toxic", "weight")
        .count()
    )
    selected = sorted(
        votes_df.filter("count >= least(5, toxic / 10)")
        .select("lexicon", "term", "weight")
        .collect()
    )
    return {
        n: {term: weight for lexicon_id, term, weight in selected if lexicon_id == n}
        for n in lexicon_ids
    }


def _feature_vector(
    lexicons: dict[int, dict[str, float]], lexicon_id_col: Column
) -> Column:
    """Build the feature vector for each row's `text`, using the lexicon selected by `lexicon_id_col`."""

    def compute_features(texts: pa.Array, lexicon_ids: pa.Array) -> Columns:
        features = np.zeros((len(texts), len(FEATURES)))
        for lexicon_id in lexicon_ids.unique().to_pylist():
            mask = lexicon_ids.to_numpy() == lexicon_id
            features[mask] = dense_features(texts.filter(mask), lexicons[lexicon_id])
        return [to_lists(features.ravel(), np.arange(len(texts) + 1) * len(FEATURES))]

    result_col = map_columns(
        ["text", lexicon_id_col.alias("lexicon")],
        compute_features,
        "features array<double>",
    )
    return array_to_vector(result_col["features"]).alias("features")
