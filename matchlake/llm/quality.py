"""Score document quality with hierarchical empirical Bayes.

A classifier provides evidence from each document's text. The prior is the positive rate among the
other documents under the same path, shrunk towards the host rate, which is in turn shrunk towards
the global rate. Shrinkage at each level is estimated from the corpus: the less sites vary beyond
sampling noise, the more documents a site needs before its observed rate outweighs the prior.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.steps import (
    salted_lookup_join,
    checkpoint_and_count,
    with_group_aggregates,
)
from matchlake.llm.tables import deduplicate_by_id, read_table
from matchlake.llm.text_classifier import SAMPLE_ROWS, TextClassifier, logit

# Clip priors away from 0 and 1 so that strong text evidence can always override them.
_MIN_RATE = 1e-3
_LEAST_CORRELATION, _MOST_CORRELATION = 1e-6, 0.5


def site_posteriors(evidence: DataFrame, base_rate: float) -> DataFrame:
    """Add host_rate, path_rate and score to (doc_id, host, path, evidence), which must be non-null.

    `evidence` is in log-odds relative to `base_rate`. Host and path rates are leave-one-out.
    """
    doc_probs = evidence.withColumn(
        "own", _sigmoid(F.col("evidence") + float(logit(base_rate)))
    )
    path_stats = doc_probs.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum("own").alias("yes")
    )
    path_stats, _ = checkpoint_and_count(
        with_group_aggregates(
            path_stats,
            ["host"],
            "path",
            "sum(n) host_n",
            "sum(yes) host_yes",
            "count(*) host_paths",
        )
    )
    global_rate, host_weight, path_weight = _estimate_hyperparameters(
        path_stats, base_rate
    )
    prior = F.greatest(F.least("path_rate", F.lit(1 - _MIN_RATE)), F.lit(_MIN_RATE))
    return (
        salted_lookup_join(doc_probs, path_stats, ["host", "path"], "doc_id")
        .withColumn(
            "host_rate",
            _smoothed_rate("host_yes", "host_n", F.lit(global_rate), host_weight),
        )
        .withColumn(
            "path_rate", _smoothed_rate("yes", "n", F.col("host_rate"), path_weight)
        )
        .withColumn("score", _sigmoid(F.col("evidence") + F.log(prior / (1 - prior))))
        .select(*evidence.columns, "host_rate", "path_rate", "score")
    )


def classify(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    targets: Sequence[str] = ("quality",),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return doc_id, n_words, and each target's `<target>_score` and `<target>_prior` per document.

    `labels` has doc_id and a 0/1 column per target; `sample_rows` caps the training set for the
    classifier's regression. For web pages, see `urls` for `host` and `path`. A null host or path is
    treated as a regular group, null labels are ignored, and text with no words scores its prior.
    If there are no labels, all scores are 0.5. Texts are never truncated.
    """
    prepared = docs.select(
        F.col("doc_id").cast("long"),
        *(
            F.coalesce(column.cast("string"), F.lit("")).alias(name)
            for name, column in {
                "host": host,
                "path": path,
                "text": F.col("text"),
            }.items()
        ),
    )
    prepared = deduplicate_by_id(prepared, "doc_id", "text", "host", "path")
    classifier = TextClassifier.fit(prepared, labels, targets, sample_rows)
    evidence, _ = checkpoint_and_count(
        classifier.evidence(prepared.withColumn("text", F.col("text").cast("binary")))
    )
    result = evidence.select("doc_id", "n_words")
    for index, (target, regression) in enumerate(zip(targets, classifier.regressions)):
        target_evidence = evidence.selectExpr(
            "doc_id", "host", "path", f"evidence[{index}] AS evidence"
        )
        scores = site_posteriors(target_evidence, regression.base_rate).select(
            "doc_id", "score", "path_rate"
        )
        result = result.join(
            scores.toDF("doc_id", f"{target}_score", f"{target}_prior"), "doc_id"
        )
    return result


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score quality and toxicity, with `source` as the host and `lang` as the path within it.

    `keep` is true unless a document has no words, quality below 0.5 or toxicity above 0.5.
    """
    scores = classify(
        docs, labels, F.col("source"), F.col("lang"), ["quality", "toxic"]
    )
    keep_condition = "n_words > 0 AND round(quality_score, 9) >= 0.5 AND round(toxic_score, 9) <= 0.5"
    return scores.selectExpr("doc_id", f"{keep_condition} AS keep", "* EXCEPT (doc_id)")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on `labels` and return each document's quality and toxicity scores and `keep` flag."""
    return score_documents(
        *(read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _smoothed_rate(
    positives_col: str, count_col: str, parent_rate: Column, weight: float
) -> Column:
    return (F.col(positives_col) - F.col("own") + weight * parent_rate) / (
        F.col(count_col) - 1 + weight
    )


def _estimate_hyperparameters(
    path_stats: DataFrame, base_rate: float
) -> tuple[float, float, float]:
    """Estimate the global rate and the host and path prior weights, as document pseudo-counts.

    Uses ANOVA-style method-of-moments estimates for a nested beta-binomial model.
    """
    sums = path_stats.selectExpr(
        "sum(n) AS n",
        "sum(yes) AS yes",
        "sum(1 / host_paths) AS hosts",
        "count(*) AS paths",
        "sum(n * pow(host_yes / host_n, 2)) AS host_squares",
        "sum(n * pow(yes / n, 2)) AS path_squares",
        "sum(double(n) * host_n) AS host_pairs",
        "sum(n / host_n * n) AS path_pairs",
    ).first()
    if not sums.n:
        return base_rate, 1.0, 1.0
    global_rate = sums.yes / sums.n
    variance = max(global_rate * (1 - global_rate), _MIN_RATE)

    def estimate_prior_weight(
        sum_of_squares: float, dof: float, effective_rows: float
    ) -> float:
        correlation = (sum_of_squares / variance - dof) / max(effective_rows - dof, 1)
        return 1 / min(max(correlation, _LEAST_CORRELATION), _MOST_CORRELATION) - 1

    ss_between_hosts = sums.host_squares - sums.n * global_rate**2
    ss_between_paths = sums.path_squares - sums.host_squares
    return (
        global_rate,
        estimate_prior_weight(
            ss_between_hosts, sums.hosts - 1, sums.n - sums.host_pairs / sums.n
        ),
        estimate_prior_weight(
            ss_between_paths, sums.paths - sums.hosts, sums.n - sums.path_pairs
        ),
    )
