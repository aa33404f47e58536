"""Prepare the documents in a data directory for training: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns. Every stage returns empty output for empty input, and long texts are not truncated.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfline.llm import decontamination, language, sentence_pieces, simhash
from shelfline.llm.pii.detection import redact_pii
from shelfline.llm.pii.training import default_detector
from shelfline.llm.queries import load_default_vocabulary, table
from shelfline.session import build_session
from shelfline.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on documents labeled with ``lang`` and drop texts that match no known language.

    Null texts and texts without letters are also dropped. Rows are not dropped for a null ``lang`` or as duplicates.
    """
    return language.drop_rejected(docs, language.train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per group. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    redacted_df = redact_pii(docs, default_detector(spark))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a round-trip check per row. Null text is treated as empty."""
    return sentence_pieces.encode_and_decode(
        docs, load_default_vocabulary()
    ).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS is_lossless",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("pii_redaction", redact),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    arguments = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run(spark, arguments.data_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
