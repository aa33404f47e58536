"""Score documents from their text and source site using hierarchical empirical Bayes.

A classifier produces a log likelihood ratio for each document. The document's prior is the leave-one-out positive
rate of its path. The path rate is shrunk towards the host rate, and the host rate towards the corpus rate, with each
prior strength estimated from the between-group variance. Sites with few documents therefore fall back to the global
prior, while sites with many use their own rate.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count_if,
    desc,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
    xxhash64,
)
from xxhash import xxh32_intdigest

from shelfline.llm.texts import apply_text_udf, tokenize_words
from shelfline.operators.joins import lookup
from shelfline.sources.scratch import materialize

_CHARACTER_CLASSES = [
    list(characters.encode())
    for characters in (
        ascii_lowercase,
        ascii_uppercase,
        digits,
        " ",
        "\n",
        ".,",
        "!?",
        "|",
        "#$%&*+<=>@\\^_`{}~",
    )
]
_NUM_DENSE_FEATURES = len(_CHARACTER_CLASSES) + 6

# A term is a word or one of its prefix stems. Stems let the model generalize to words unseen in training.
_STEM_BYTES = (4, 6)

# Minimum G-test statistic for a term to be significantly associated with the label (p = 0.0001).
_TERM_SIGNIFICANCE_THRESHOLD = 15.1

_L2_PENALTY = 0.3
_NEWTON_ITERATIONS = 15

# Probabilities are clipped to [epsilon, 1 - epsilon], and prior strength (a document pseudo-count) to [1, max].
_PROBABILITY_EPSILON = 1e-6
_MAX_PRIOR_STRENGTH = 1e9


def _extract_features(text: bytes) -> tuple[list[float], list[int]]:
    """Return dense character and repetition features, and the hashed terms of each distinct word."""
    words = tokenize_words(text)
    lines = text.splitlines()
    counts = Counter(words)
    byte_frequencies = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        1, len(text)
    )
    dense_features = [
        *(byte_frequencies[char_class].sum() for char_class in _CHARACTER_CLASSES),
        math.log1p(len(words)),
        math.log1p(len(text)) - math.log1p(len(words)),
        math.log1p(len(words)) - math.log1p(len(counts)),
        max(counts.values(), default=0) / (len(words) + 10),
        sum(map(bytes.__eq__, words, words[1:])) / (len(words) + 1),
        1 - (len(set(lines)) + 1) / (len(lines) + 1),
    ]
    stems = [
        xxh32_intdigest(word[:size], size)
        for size in _STEM_BYTES
        for word in counts
        if len(word) >= size
    ]
    return dense_features, [*map(xxh32_intdigest, counts), *stems]


@dataclass(frozen=True)
class Classifier:
    """Logistic regression model. ``prior_odds`` holds the log odds of a positive label in the training set."""

    measure_weights: np.ndarray
    term_weights: Mapping[int, float]
    intercept: float
    prior_odds: float

    def log_odds(self, dense_features: list[float], terms: list[int]) -> float:
        term_counts = Counter(filter(self.term_weights.__contains__, terms))
        term_score = math.fsum(
            self.term_weights[term] * math.log2(1 + count)
            for term, count in term_counts.items()
        )
        return (
            self.intercept + float(self.measure_weights @ dense_features) + term_score
        )


def train_classifiers(
    documents: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str] = ("quality",),
    max_examples: int = 20_000,
    max_terms: int = 256,
) -> dict[str, Classifier]:
    """Train one classifier per 0/1 column in ``label_cols`` on a random sample of up to ``max_examples`` documents.

    Each classifier uses the dense text features and the ``max_terms`` words and stems most associated with its label.
    A stem's feature value grows with the number of distinct words that share it. Null labels are ignored, and
    conflicting labels for a ``doc_id`` resolve to the maximum. A single-class label gives a constant classifier.
    """
    deduped = (
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(*(F.max(name).alias(name) for name in label_cols))
    )
    sample = deduped.orderBy(xxhash64("doc_id")).limit(max_examples)
    features = apply_text_udf(
        _extract_features, "measures array<double>, terms array<bigint>"
    ).alias("features")
    rows = (
        documents.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("doc_id", *label_cols, features)
    )
    examples = materialize(
        rows.groupBy("doc_id", *label_cols).agg(F.max("features").alias("features"))
    )
    return {
        name: _fit(
            examples.select(
                "doc_id", "features.*", (col(name) == 1).alias("label")
            ).dropna(),
            max_terms,
        )
        for name in label_cols
    }


def score_documents(
    documents: DataFrame,
    classifiers: Mapping[str, Classifier],
    host: Column | str,
    path: Column | str,
) -> DataFrame:
    """Return ``doc_id``, ``host``, ``path`` and probabilities for each row of ``documents`` (``doc_id``, ``text``).

    Each classifier adds a struct column named after it, with the ``text``-only probability, the posterior ``host``
    rate, the leave-one-out posterior ``path`` rate, and the combined ``score``.

    Null text is treated as empty, and long texts are not truncated. A null host or path forms its own group, and
    duplicate rows count as separate documents. Empty input gives an empty result. Other columns are ignored.
    """

    def predict_log_odds(text: bytes) -> list[float]:
        features = _extract_features(text)
        return [classifier.log_odds(*features) for classifier in classifiers.values()]

    logits = apply_text_udf(predict_log_odds, "array<double>")
    predictions = materialize(
        documents.select("doc_id", host, path, logits).toDF(
            "doc_id", "host", "path", "odds"
        )
    )
    scored, score_cols = predictions, []
    for index, (name, classifier) in enumerate(classifiers.items()):
        text_prob = _sigmoid(col("odds")[index])
        posteriors = _compute_site_posteriors(predictions.withColumn("own", text_prob))
        scored = lookup(
            scored,
            posteriors.withColumnRenamed("site", f"site_{index}"),
            ["host", "path"],
        )
        site = col(f"site_{index}")
        prior = (site["hits"] - text_prob) / (site["trials"] - 1)
        score = _sigmoid(col("odds")[index] - classifier.prior_odds + _logit(prior))
        fields = (
            text_prob.alias("text"),
            site["host_rate"].alias("host"),
            prior.alias("path"),
            score.alias("score"),
        )
        score_cols.append(struct(*fields).alias(name))
    return scored.select("doc_id", "host", "path", *score_cols)


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it cannot be parsed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def extract_section(url: Column | str) -> Column:
    """Return the first directory in the URL's path, or an empty string if there is none."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def _fit(examples: DataFrame, max_terms: int) -> Classifier:
    """Select significant terms in Spark, then fit the small design matrix on the driver with Newton's method."""
    total, positives = examples.agg(F.count("*"), count_if("label")).first()
    prior_odds = math.log((positives + 1) / (total - positives + 1))
    if positives in (0, total):
        return Classifier(np.zeros(_NUM_DENSE_FEATURES), {}, prior_odds, prior_odds)

    terms = _select_significant_terms(examples, total, positives, max_terms)
    table = (
        examples.withColumn("terms", F.filter("terms", lambda term: term.isin(terms)))
        .toArrow()
        .sort_by("doc_id")
    )
    dense_features = (
        table["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(total, _NUM_DENSE_FEATURES)
    )
    mean = dense_features.mean(axis=0)
    scale = dense_features.std(axis=0) + 0.01
    hashes = table["terms"].combine_chunks()
    counts = np.zeros((total, len(terms)))
    np.add.at(
        counts,
        (
            hashes.value_parent_indices().to_numpy(),
            np.searchsorted(terms, hashes.flatten().to_numpy()),
        ),
        1,
    )

    design = np.hstack(
        [np.ones((total, 1)), (dense_features - mean) / scale, np.log2(1 + counts)]
    )
    weights = _fit_logistic_regression(design, table["label"].to_numpy())
    dense_weights = weights[1 : 1 + _NUM_DENSE_FEATURES] / scale
    term_weights = dict(zip(terms, weights[1 + _NUM_DENSE_FEATURES :].tolist()))
    return Classifier(
        dense_weights,
        term_weights,
        float(weights[0] - dense_weights @ mean),
        prior_odds,
    )


def _select_significant_terms(
    examples: DataFrame, total: int, positives: int, max_terms: int
) -> list[int]:
    def log_likelihood(hits: str, trials: str) -> str:
        outcomes = hits, f"{trials} - ({hits})"
        return " + ".join(
            f"if({count} > 0, ({count}) * ln(({count}) / ({trials})), 0)"
            for count in outcomes
        )

    split_loglik = f"{log_likelihood('hits', 'texts')} + {log_likelihood(f'{positives} - hits', f'{total} - texts')}"
    g_test = expr(
        f"2 * ({split_loglik} - ({log_likelihood(str(positives), str(total))}))"
    )
    by_term = examples.select(
        "label", explode(array_distinct("terms")).alias("term")
    ).groupBy("term")
    stats = by_term.agg(
        F.count("*").alias("texts"), count_if("label").alias("hits")
    ).withColumn("g_test", g_test)
    top_terms = (
        stats.where(col("g_test") >= _TERM_SIGNIFICANCE_THRESHOLD)
        .orderBy(desc("g_test"), "term")
        .limit(max_terms)
    )
    return sorted(row.term for row in top_terms.collect())


def _fit_logistic_regression(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_ITERATIONS):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            design.T * (predicted * (1 - predicted))
        ) @ design + _L2_PENALTY * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, design.T @ (labels - predicted) - _L2_PENALTY * weights
        )
    return weights


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    return log(clipped / (1 - clipped))


def _compute_site_posteriors(predictions: DataFrame) -> DataFrame:
    """Compute a beta posterior (``hits`` out of ``trials``) per host and path, using probabilities as soft counts."""
    paths = materialize(
        predictions.groupBy("host", "path").agg(
            F.count("*").alias("trials"), F.sum("own").alias("hits")
        )
    )
    hosts = paths.groupBy("host").agg(
        F.sum("trials").alias("trials"), F.sum("hits").alias("hits")
    )
    trials, hits = paths.selectExpr(
        "coalesce(sum(trials), 1)", "zeroifnull(sum(hits))"
    ).first()
    host_strength = _estimate_prior_strength(
        hosts.withColumns({"parent_trials": lit(trials), "parent_hits": lit(hits)})
    )
    host_rate = (col("hits") + host_strength * hits / trials) / (
        col("trials") + host_strength
    )
    host_stats = hosts.select("*", host_rate).toDF(
        "host", "parent_trials", "parent_hits", "host_rate"
    )
    paths_with_host_stats = lookup(paths, host_stats, ["host"])
    path_strength = _estimate_prior_strength(paths_with_host_stats)
    site_expr = f"(hits + {path_strength}D * host_rate AS hits, trials + {path_strength}D AS trials, host_rate) AS site"
    # Materialize so Spark knows the table size and can broadcast it when small, avoiding a shuffle of the documents.
    return materialize(paths_with_host_stats.selectExpr("host", "path", site_expr))


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the parent rate's pseudo-count using the beta-binomial method of moments (Kleinman, 1973).

    Groups differ from their parent through sampling noise alone. The excess variance gives the intraclass correlation.
    """
    rate = "(parent_hits / parent_trials)"
    sibling_share = "(1 - trials / parent_trials)"
    excess_variance, variance_per_correlation = groups.selectExpr(
        f"sum(trials * pow(hits / trials - {rate}, 2) - {rate} * (1 - {rate}) * {sibling_share})",
        f"sum({rate} * (1 - {rate}) * {sibling_share} * (trials - 1))",
    ).first()
    if not variance_per_correlation or excess_variance <= 0:
        return _MAX_PRIOR_STRENGTH
    return min(
        max(variance_per_correlation / excess_variance - 1, 1.0), _MAX_PRIOR_STRENGTH
    )
