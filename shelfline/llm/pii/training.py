"""Fit gradient-boosted trees to labelled candidates, calibrate their scores and select a threshold per PII kind."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit, xxhash64

from shelfline.llm.pii.candidates import KINDS, candidates, extract_features
from shelfline.llm.pii.examples import generate_synthetic_examples
from shelfline.sources.scratch import materialize

_FOLDS = 4
_THRESHOLDS = [step / 20 for step in range(1, 20)]


@dataclass(frozen=True)
class Detector:
    """A trained PII classifier.

    ``probability`` is a SQL expression over a candidate ``c`` with extracted features. A candidate is selected if its
    probability is at least the threshold for its kind.
    """

    probability: str
    thresholds: Mapping[str, float]


def train_detector(
    examples: DataFrame,
    false_negative_cost: float = 2,
    num_trees: int = 16,
    max_depth: int = 6,
    max_candidates: int = 100_000,
) -> Detector:
    """Train a detector on ``examples``: rows with a ``text`` and its PII ``spans`` (``kind``, ``start``, ``end``).

    A candidate is labelled positive if it lies within a span of the same kind. At most ``max_candidates`` are sampled
    pseudo-randomly. Three quarters are used to fit the trees, and the rest are held out for Platt scaling and for
    selecting minimum-cost thresholds, where a false negative costs ``false_negative_cost`` times a false positive.
    """
    candidates_df = examples.select(
        "text", "spans", candidates(col("text")).alias("found")
    )
    is_positive = "exists(spans, span -> span.kind = c.kind AND span.start <= c.start AND c.end <= span.end) IS TRUE"
    labelled = candidates_df.select(
        "text", "spans", explode(extract_features("found")).alias("c")
    ).select(
        xxhash64("text").alias("lot"), "c", expr(f"double({is_positive}) AS label")
    )
    sample = materialize(labelled.orderBy("lot", "c").limit(max_candidates))
    train_df = sample.where(f"lot % {_FOLDS} != 0")
    holdout_df = sample.where(f"lot % {_FOLDS} = 0")
    if sample.select(expr(f"lot % {_FOLDS} = 0"), "label").distinct().count() < 4:
        raise ValueError(
            "the examples must hold enough of both personal data and lookalikes"
        )

    gbt = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=5,
        seed=0,
    )
    margin_sql = _ensemble_to_sql(
        gbt.fit(
            train_df.select(
                "label", array_to_vector(col("c.features")).alias("features")
            )
        )
    )
    # Evaluate inside a lambda, as detection does, so Spark codegen doesn't compile all trees into one oversized method.
    margins = materialize(
        holdout_df.selectExpr(
            "c.kind", "label", f"transform(array(c), c -> {margin_sql})[0] AS margin"
        )
    )
    calibrator = LogisticRegression(regParam=1e-3).fit(
        margins.withColumn("features", array_to_vector(array("margin")))
    )
    probability_template = f"1 / (1 + exp(-({calibrator.intercept!r}D + {float(calibrator.coefficients[0])!r}D * ({{}}))))"
    thresholds = _select_min_cost_thresholds(
        margins.withColumn("probability", expr(probability_template.format("margin"))),
        false_negative_cost,
    )
    return Detector(probability_template.format(margin_sql), thresholds)


@cache
def default_detector(spark: SparkSession) -> Detector:
    """Return a detector trained on the synthetic examples. They are deterministic, so it is cached per session."""
    return train_detector(generate_synthetic_examples(spark))


def _ensemble_to_sql(model: GBTClassificationModel) -> str:
    """Convert the ensemble to a SQL expression, which unlike the model can be applied to array elements."""

    def subtree_to_sql(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if line.startswith("Predict: "):
            return f"{float(line.removeprefix('Predict: '))!r}D"
        feature, threshold = re.fullmatch(
            r"If \(feature (\d+) <= (.+)\)", line
        ).groups()
        left = subtree_to_sql(lines)
        _ = next(lines)
        right = subtree_to_sql(lines)
        return f"if(c.features[{feature}] <= {float(threshold)!r}D, {left}, {right})"

    tree_exprs = (
        subtree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
        for tree in model.trees
    )
    return " + ".join(
        f"{weight!r}D * {tree_expr}"
        for weight, tree_expr in zip(model.treeWeights, tree_exprs)
    )


def _select_min_cost_thresholds(
    scored: DataFrame, false_negative_cost: float
) -> dict[str, float]:
    """Select the minimum-cost threshold for each kind.

    Ties go to the threshold closest to the Bayes-optimal one, which assumes perfect calibration.
    """
    bayes_threshold = 1 / (1 + false_negative_cost)
    cost = expr(
        f"sum(if(probability >= threshold, 1 - label, {false_negative_cost} * label)) AS cost"
    )
    costs = (
        scored.withColumn("threshold", explode(lit(_THRESHOLDS)))
        .groupBy("kind", "threshold")
        .agg(cost)
    )
    best_thresholds = costs.groupBy("kind").agg(
        expr(
            f"min_by(threshold, (cost, abs(threshold - {bayes_threshold}), threshold))"
        )
    )
    return dict.fromkeys(KINDS, bayes_threshold) | dict(best_thresholds.collect())
