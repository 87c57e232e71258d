"""Reject documents whose text statistics are outliers for their language and source.

Each document's statistics are transformed into a feature vector that is approximately normal for ordinary prose.
Outliers are detected by Mahalanobis distance from the *cohort's* mean and covariance, which are estimated robustly so
that low-quality documents do not bias them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, min_by, struct

from reelmart.llm.robust_covariance import (
    chi_square_quantile,
    adjusted_squared_distance,
    robust_estimates,
)
from reelmart.llm.tables import map_batches, checkpoint_table
from reelmart.llm.text_statistics import STATISTICS, text_statistics
from reelmart.operators.joins import skew_join

# Maps each feature expression to its resolution: the difference treated as noise even in a zero-variance cohort.
# The arcsine square root stabilizes the variance of a proportion. Length is excluded: it does not imply low quality.
FEATURES = {
    "ln(word_chars / n_words)": 0.04,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_non_letters / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.22,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}
# The last two resolutions tolerate one duplicate line in texts up to these line and word counts. For longer texts they
# shrink with the standard error of a proportion, but at most by half, because long prose naturally repeats phrases.
_SHORT_TEXT_THRESHOLDS = {"n_lines": 5, "n_words": 200}
_MIN_SCALE = 0.5


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    confidence: float = 0.9999,
    support: float = 0.6,
    min_cohort_size: int = 40,
) -> DataFrame:
    """Return each document's `doc_id`, `STATISTICS`, `base_failed`, `kept`, Mahalanobis `distance` and `judged_by`.

    Documents with fewer than `min_words` words (null text has zero) or more than `max_repeat_percent` repeated words
    fail the base rules. They have a null distance and are excluded from estimation. All others are kept unless they
    fall outside the normal distribution's `confidence` ellipsoid. The longer a document is, the less its proportion
    of repeated lines and words may exceed that of its cohort.

    `judged_by` identifies the cohort used: "source" for the document's language and source, falling back to "language"
    and then "corpus" when a cohort has fewer than `min_cohort_size` documents. If the corpus itself is too small, no
    outliers are flagged. A null language or source is treated as its own value.
    """
    doc_stats = map_batches(
        docs.selectExpr(
            "doc_id",
            "xxhash64(1, isnull(lang), lang)",
            "xxhash64(2, isnull(lang), lang, source)",
            "text",
        ),
        lambda batch: [*batch.columns[:3], *text_statistics(batch["text"])],
        ", ".join(
            f"{name} long" for name in ("doc_id", "language", "source", *STATISTICS)
        ),
    )
    failed = f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    df = checkpoint_table(doc_stats).selectExpr(
        "*",
        "0L AS corpus",
        f"{failed} AS base_failed",
        f"if({failed}, NULL, array({', '.join(FEATURES)})) AS vector",
    )
    vectors = df.filter("NOT base_failed").selectExpr(
        "explode(array(source, language, corpus)) AS cohort", "vector"
    )
    estimates = robust_estimates(
        checkpoint_table(vectors), list(FEATURES.values()), support, min_cohort_size
    )

    cohorts = df.select("source", "language", "corpus").distinct()
    cohorts = cohorts.selectExpr(
        "source", "posexplode(array(source, language, corpus)) AS (level, cohort)"
    )
    most_specific = min_by(struct("level", "center", "whitening"), "level").alias(
        "estimate"
    )
    selected = (
        cohorts.join(estimates, "cohort")
        .groupBy("source")
        .agg(most_specific)
        .select("source", "estimate.*")
    )
    scored = skew_join(df, checkpoint_table(selected), "source", "left").withColumn(
        "squared", _squared_distance()
    )
    return scored.selectExpr(
        "doc_id",
        *STATISTICS,
        "base_failed",
        f"NOT base_failed AND zeroifnull(squared) <= {chi_square_quantile(confidence, len(FEATURES))} AS kept",
        "sqrt(squared) AS distance",
        "if(base_failed, NULL, get(array('source', 'language', 'corpus'), level)) AS judged_by",
    )


def _squared_distance() -> Column:
    """Return the squared distance from the cohort estimate, scaling the repetition resolutions by document length."""
    variance_reductions = [
        resolution**2
        * (
            1
            - expr(
                f"greatest({threshold} / greatest({count_col}, {threshold}), {_MIN_SCALE**2})"
            )
        )
        for (count_col, threshold), resolution in zip(
            _SHORT_TEXT_THRESHOLDS.items(), list(FEATURES.values())[-2:]
        )
    ]
    return adjusted_squared_distance(len(FEATURES), *variance_reductions)
