"""Identify the language of texts with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector over hashed character n-grams. Each language has several
centroids, fitted with spherical k-means, to cover its different scripts and registers. A text is rejected when the
distance to its nearest centroid is an outlier for texts of that language and length.
"""

import json
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    from_json,
    get,
    lit,
    map_from_arrays,
    percentile,
    when,
    xxhash64,
)

from shelfline.llm.texts import limit_arrow_batch_size, in_sample, apply_text_udf
from shelfline.operators.reductions import top_per_key
from shelfline.sources.scratch import materialize

UNDETERMINED = "und"

CENTROIDS_PER_LANGUAGE = 4
SAMPLE_PER_LANGUAGE = 1_000
TOLERANCE = 0.5
BUCKET_BITS = 16

_MAX_NGRAM_LENGTH = 3
_LENGTH_BANDS = 34
_KMEANS_ITERATIONS = 12
_MAX_MODEL_BYTES = 256 << 20
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean, length_band int"


class _NgramCounter:
    """Counts hashed n-grams of lowercased letters and marks. Runs of other characters collapse to a single space."""

    def __init__(self, bucket_bits: int):
        self.bucket_bits = bucket_bits
        self._folded = np.zeros(0, np.uint32)

    def count(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty hash buckets and their counts, or empty arrays if the text has no letters."""
        decoded = text.decode(errors="replace")
        if not any(map(str.isalpha, decoded)):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        code_points = self._fold(
            np.frombuffer(f" {decoded} ".encode("utf-32-le"), np.uint32)
        )
        code_points = code_points[
            np.append(True, (code_points[1:] != _SPACE) | (code_points[:-1] != _SPACE))
        ]
        hashes = [code_points * _HASH_MULTIPLIER]
        for shift in range(1, _MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] ^ code_points[shift:]) * _HASH_MULTIPLIER)
        return np.unique(
            np.concatenate(hashes) >> 32 - self.bucket_bits, return_counts=True
        )

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        if code_points.max() >= len(self._folded):
            uncached = map(chr, range(len(self._folded), code_points.max() + 1))
            folded = [
                (
                    ord(char.lower()[0])
                    if unicodedata.category(char)[0] in "LM"
                    else _SPACE
                )
                for char in uncached
            ]
            self._folded = np.append(self._folded, np.array(folded, np.uint32))
        return self._folded.take(code_points)


@dataclass(frozen=True)
class _Vectorizer:
    ngrams: _NgramCounter
    idf: np.ndarray

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the buckets and weights of the text's normalized TF-IDF vector, and its log-scale length band."""
        buckets, counts = self.ngrams.count(text)
        weights = (np.sqrt(counts) * self.idf[buckets]).astype(np.float32)
        band = (int(counts.sum()) // _MAX_NGRAM_LENGTH).bit_length()
        return buckets.astype(np.int32), weights / (np.linalg.norm(weights) or 1), band


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier.

    Each entry of ``languages`` has a column in ``centroids`` and a row in ``max_distance``, which holds its rejection
    threshold for each length band.
    """

    vectorizer: _Vectorizer
    languages: Sequence[str]
    centroids: np.ndarray
    max_distance: np.ndarray

    def verdict(self) -> Column:
        """Return the prediction for the ``text`` column as a struct with ``lang_pred``, ``score`` and ``rejected``."""
        return apply_text_udf(self._judge, _PREDICTION_SCHEMA)

    def _judge(self, text: bytes) -> tuple[str, float, bool, int]:
        buckets, weights, band = self.vectorizer.vector(text)
        if not len(buckets) or not self.languages:
            return UNDETERMINED, 0.0, not len(buckets), band
        similarities = weights @ self.centroids.take(buckets, axis=0)
        nearest = similarities.argmax()
        score = min(1.0, float(similarities[nearest]))
        return (
            self.languages[nearest],
            score,
            bool(1 - score > self.max_distance[nearest, band]),
            band,
        )


def train_language_model(
    labelled: DataFrame,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    tolerance: float = TOLERANCE,
    bucket_bits: int = BUCKET_BITS,
) -> LanguageModel:
    """Train a language classifier on the rows with non-null ``text`` and ``lang``.

    Document frequencies and rejection thresholds use all of those rows. Only clustering uses a sample, of at most
    ``sample_per_language`` distinct texts. At prediction time, a text is rejected if its distance is both an extreme
    outlier for its language and length, and more than ``tolerance`` of the way from their median distance to 1.
    """
    train_df = labelled.select("lang", "text").dropna()
    model = _fit_centroids(
        train_df, centroids_per_language, sample_per_language, bucket_bits
    )
    return replace(
        model,
        max_distance=_compute_rejection_thresholds(
            _predict_languages(train_df, model, "lang"), model, tolerance
        ),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of ``text``, adding ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected``.

    Texts that are null, empty or have no letters are labelled ``und``, score 0 and are rejected. Long texts are not
    truncated. Ties go to the language that sorts first. A model trained on no data predicts ``und`` for every text and
    rejects only those with no letters. All rows are kept, including duplicates, and existing columns with the three
    output names are overwritten.
    """
    prediction = model.verdict()
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_rejected(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, leaving the columns unchanged."""
    return documents.where(~model.verdict()["rejected"])


def train_and_identify(
    documents: DataFrame,
    label: Column | str = "lang",
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    tolerance: float = TOLERANCE,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Train on the ``documents`` (``doc_id``, ``text``) with a non-null ``label``, then classify all documents.

    Predictions match ``train_language_model`` followed by ``identify_languages``, including edge cases, but each text
    is scored only once: its distance is materialized and reused to both compute and apply the rejection thresholds.

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for every row, including duplicates and null ids.
    Empty input produces no rows. Other columns are ignored.
    """
    df = documents.select("doc_id", "text", label).toDF("doc_id", "text", "lang")
    train_df = df.select("lang", "text").dropna()
    model = _fit_centroids(
        train_df, centroids_per_language, sample_per_language, bucket_bits
    )
    predictions = materialize(_predict_languages(df, model, "doc_id", "lang"))
    thresholds = dict(
        zip(
            model.languages,
            _compute_rejection_thresholds(predictions, model, tolerance).tolist(),
        )
    )
    band_thresholds = from_json(
        lit(json.dumps(thresholds)), "map<string, array<double>>"
    )[col("lang_pred")]
    is_outlier = coalesce(
        1 - col("score") > get(band_thresholds, "length_band"), lit(False)
    )
    return predictions.select(
        "doc_id", "lang_pred", "score", (col("rejected") | is_outlier).alias("rejected")
    )


def _fit_centroids(
    df: DataFrame,
    centroids_per_language: int,
    sample_per_language: int,
    bucket_bits: int,
) -> LanguageModel:
    """Fit the IDF weights and centroids, returning a model with distance-based rejection disabled."""
    max_languages = _MAX_MODEL_BYTES // (4 * centroids_per_language << bucket_bits)
    counts_df = df.groupBy("lang").agg(approx_count_distinct("text"))
    text_counts = dict(counts_df.limit(max_languages + 1).collect())
    if len(text_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer centroids or buckets"
        )

    ngram_counter = _NgramCounter(bucket_bits)
    vectorizer = _Vectorizer(ngram_counter, _compute_idf(df, ngram_counter))
    sample = _sample_vectors(df, vectorizer, text_counts, sample_per_language).groupBy(
        "lang"
    )
    clusters_df = sample.applyInArrow(
        lambda vectors: _fit_spherical_kmeans(vectors, centroids_per_language),
        "lang string, number int, buckets array<int>, weights array<float>",
    )
    clusters = clusters_df.toArrow().sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )
    centroids = np.zeros((1 << bucket_bits, len(clusters)), np.float32)
    for column, (buckets, weights) in enumerate(
        zip(clusters["buckets"], clusters["weights"])
    ):
        centroids[buckets.values.to_numpy(), column] = weights.values.to_numpy()
    return LanguageModel(
        vectorizer,
        clusters["lang"].to_pylist(),
        centroids,
        np.ones((len(clusters), _LENGTH_BANDS)),
    )


def _predict_languages(df: DataFrame, model: LanguageModel, *columns: str) -> DataFrame:
    return df.select(*columns, model.verdict().alias("verdict")).select(
        *columns, "verdict.*"
    )


def _compute_idf(df: DataFrame, ngram_counter: _NgramCounter) -> np.ndarray:
    num_buckets = 1 << ngram_counter.bucket_bits

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                doc_counts[ngram_counter.count(text)[0]] += 1
        buckets = np.flatnonzero(doc_counts)
        yield pa.record_batch({"bucket": buckets, "documents": doc_counts[buckets]})

    limit_arrow_batch_size(df.sparkSession)
    partial_counts = df.selectExpr("binary(text) AS text").mapInArrow(
        count_documents, "bucket long, documents long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_frequencies = np.zeros(num_buckets)
    doc_frequencies[totals["bucket"].to_numpy()] = totals["documents"].to_numpy()
    # Every text with a letter is padded with a space, so the maximum document frequency is the number of texts.
    return 1 + np.log((1 + doc_frequencies.max()) / (1 + doc_frequencies))


def _sample_vectors(
    df: DataFrame,
    vectorizer: _Vectorizer,
    text_counts: dict[str, int],
    sample_size: int,
) -> DataFrame:
    languages = lit(list(text_counts)).cast("array<string>")
    counts = lit(list(text_counts.values())).cast("array<long>")
    fraction = sample_size / map_from_arrays(languages, counts)[col("lang")]
    vector = apply_text_udf(
        vectorizer.vector, "buckets array<int>, weights array<float>, length_band int"
    )
    sampled_df = df.where(in_sample(fraction, "text")).distinct()
    vectors = sampled_df.select(
        "lang", xxhash64("text").alias("lot"), vector.alias("vector")
    )
    return top_per_key(vectors, ["lang"], ["lot"], sample_size, "place").select(
        "lang", "place", "vector.*"
    )


def _fit_spherical_kmeans(sample: pa.Table, k: int) -> pa.Table:
    """Run spherical k-means on one language's sparse vectors, initializing the clusters by text length."""
    sample = sample.filter(sample["length_band"].to_numpy() > 0)
    sample = sample.sort_by([("length_band", "ascending"), ("place", "ascending")])
    buckets = sample["buckets"].combine_chunks()
    row_idx = buckets.value_parent_indices().to_numpy()
    weights = sample["weights"].combine_chunks().flatten().to_numpy()
    used_buckets, col_idx = np.unique(buckets.flatten().to_numpy(), return_inverse=True)
    assignments = np.arange(len(sample)) * k // max(1, len(sample))
    centroids = np.zeros((0, 0))
    for _ in range(_KMEANS_ITERATIONS if len(sample) else 0):
        sums = np.bincount(
            assignments[row_idx] * len(used_buckets) + col_idx,
            weights,
            k * len(used_buckets),
        ).reshape(k, -1)
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = np.argmax(
            [
                np.bincount(row_idx, weights * centroid[col_idx])
                for centroid in centroids
            ],
            axis=0,
        )
    return pa.table(
        {
            "lang": sample["lang"][: len(centroids)],
            "number": pa.array(range(len(centroids)), pa.int32()),
            "buckets": pa.array([used_buckets] * len(centroids), pa.list_(pa.int32())),
            "weights": pa.array(
                list(centroids.astype(np.float32)), pa.list_(pa.float32())
            ),
        }
    )


def _compute_rejection_thresholds(
    predictions: DataFrame, model: LanguageModel, tolerance: float
) -> np.ndarray:
    """Compute the maximum accepted distance for each centroid and length band.

    A band with no examples inherits the threshold of the next shorter band, since longer texts have smaller distances.
    """
    # Rounding leaves about a thousand distinct values, which keeps the partial aggregate for exact quartiles small.
    distance = when(col("lang") == col("lang_pred"), F.round(1 - col("score"), 3))
    quartiles = predictions.groupBy("lang", "length_band").agg(
        percentile(distance, [0.25, 0.5, 0.75]).alias("quartiles")
    )
    thresholds = model.max_distance.copy()
    for lang, band, (q1, median, q3) in sorted(quartiles.dropna().collect()):
        lang_mask = np.array(
            [centroid_lang == lang for centroid_lang in model.languages], bool
        )
        thresholds[lang_mask, band:] = max(
            q3 + 3 * (q3 - q1), median + tolerance * (1 - median)
        )
    return thresholds
