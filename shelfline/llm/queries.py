"""Predefined queries that apply each operator to a full table in a data directory.

Each takes ``(spark, data_dir)``. Large outputs, such as token ids and payloads, are reported as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    length,
    lit,
    sha2,
    transform,
    when,
)

from shelfline.llm import (
    chat,
    decontamination,
    language,
    neighbours,
    quality,
    resharding,
    sentence_pieces,
    simhash,
    warc,
)
from shelfline.llm.pii.candidates import BASE_KINDS
from shelfline.llm.pii.detection import find_pii
from shelfline.llm.pii.training import default_detector
from shelfline.operators.evaluation import repartition_small_input
from shelfline.sources.dataset import get_table_paths
from shelfline.sources.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. Documents are expensive to process, so even a single file is repartitioned across all cores."""
    df = spark.read.parquet(*get_table_paths(data_dir, name))
    return repartition_small_input(df) if name == "documents" else df


def load_default_vocabulary(folder: str | None = None) -> sentence_pieces.Vocabulary:
    """Load the default vocabulary from ``folder``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    return sentence_pieces.load_vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching benchmark items."""
    matches = decontamination.find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents and set ``keep`` for those predicted to be high quality and non-toxic.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    documents = table(spark, data_dir, "documents")
    classifiers = quality.train_classifiers(
        documents, table(spark, data_dir, "labels"), ["quality", "toxic"]
    )
    return quality.score_documents(
        documents, classifiers, host="source", path="lang"
    ).selectExpr(
        "doc_id",
        "quality.score AS score",
        "quality.score >= 0.5 AND toxic.score < 0.5 AS keep",
        "quality.text AS text_score",
        "quality.host AS host_rate",
        "quality.path AS path_rate",
        "toxic.score AS toxic_score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from training."""
    held_out = expr("crc32(string(doc_id)) % 5 = 0")
    predictions = language.train_and_identify(
        table(spark, data_dir, "documents"), when(~held_out, col("lang"))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the maximal conversations as ChatML, with assistant reply spans formatted as ``start:end``."""
    rendered = chat.format_conversations(table(spark, data_dir, "conversations"))
    return rendered.withColumn(
        "trained_spans", _format_spans(col("trained_spans"), "start", "end")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document. Return per-kind counts and a digest of the base spans, plus the full span list."""
    detections = find_pii(
        table(spark, data_dir, "documents").select("doc_id", "text"),
        default_detector(spark),
    )
    base_spans = F.filter("pii_spans", lambda span: span["is_base"])
    count_template = "bigint(size(filter(pii_spans, span -> span.is_base AND span.kind = '{0}'))) AS n_{0}"
    return detections.select(
        "doc_id",
        *(expr(count_template.format(kind)) for kind in BASE_KINDS),
        sha2(_format_spans(base_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("pii_spans"), "kind", "start", "end").alias("spans"),
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return sentence_pieces.encode_and_decode(
        table(spark, data_dir, "documents"), load_default_vocabulary()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each page's record metadata."""
    folder = f"{create_scratch_folder(spark)}/archives"
    warc.write_archives(table(spark, data_dir, "pages"), folder)
    pages = warc.resolve_revisits(
        warc.read_archives(spark, folder),
        payload_bytes=length("payload").cast("long"),
        payload_digest=col("payload_digest"),
        original=col("page_id"),
    )
    refers_to = "if(record_type = 'revisit', original, NULL) AS refers_to"
    return pages.selectExpr(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each row whose id is divisible by 20."""
    embeddings = table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), embeddings.where("vec_id % 20 = 0"), 20
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the documents into eight shards of equal byte size, then read back their shard assignments."""
    layout = resharding.Layout.of_table(spark, *get_table_paths(data_dir, "documents"))
    return (
        resharding.reshard(layout, 8, create_scratch_folder(spark))
        .read()
        .select(
            "doc_id",
            resharding.document_size().alias("size"),
            expr("crc32(coalesce(text, '')) AS text_crc32"),
            lit("bytes").alias("law"),
            "shard",
            "slot",
            lit(None).cast("int").alias("grown_shard"),
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = simhash.find_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
