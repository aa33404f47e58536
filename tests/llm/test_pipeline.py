"""Tests that the corpus pipeline drops or redacts injected bad records and leaves clean records unchanged."""

import os

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from shelfline.llm import queries
from shelfline.sources.scratch import materialize
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_ITEM = generate_text(500, 25)


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, data_dir):
    texts = {n: generate_text(n, 200) for n in range(40)} | {
        40: generate_text(40, 30_000),
        None: generate_text(41, 200),
    }
    # The email address is fake.
    texts |= {
        50: None,
        51: "",
        52: generate_text(1, 200, "θα λο μη"),
        53: texts[0],
        54: f"{texts[40]} ba",
    }
    texts |= {
        55: f"{generate_text(55, 200)} {BENCHMARK_ITEM}",
        56: f"{generate_text(56, 200)} jo@example.org",
    }
    rows = [
        (n, text, None if n in (7, 52) else "xx", None) for n, text in texts.items()
    ]
    docs_df = documents(spark, rows + rows[1:3], DOCUMENTS_SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )
    expected_dtypes, remaining_ids = docs_df.dtypes, set(texts)

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{50, 51, 52}, {53, 54}, {55}, set()]
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert (
            docs_df.dtypes == expected_dtypes
            and {doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")}
            == remaining_ids
        )
    texts[56] = texts[56].replace("jo@example.org", "[EMAIL]")
    assert set(collect_sorted_rows(docs_df, "doc_id", "text", "n_chars")) == {
        (n, texts[n], len(texts[n])) for n in remaining_ids
    }

    tokenized_rows = collect_sorted_rows(
        corpus_pipeline.tokenize(spark, docs_df, data_dir)
    )
    reference_tokenizer = queries.load_default_vocabulary().library
    assert len(tokenized_rows) == len(remaining_ids)
    for doc_id, token_ids, token_count, is_lossless in tokenized_rows:
        assert (
            token_ids == reference_tokenizer.encode(texts[doc_id], add_eos=True)
            and token_count == len(token_ids)
            and is_lossless
        )


def test_pipeline_handles_empty_input(spark, data_dir):
    documents(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
