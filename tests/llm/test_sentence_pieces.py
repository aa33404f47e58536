"""Tests for encoding and decoding, using the sentencepiece library as the reference."""

import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from shelfline.llm import queries, sentence_pieces
from tests import plain
from tests.llm.support import documents, slow_test_settings, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    " " * 19,
    "▁",
    "the",
    "ing",
    "\n",
    "\0",
    "é",
    "梦",
    "𝒳",
    "<s>",
    "<0x41>",
    "=" * 70,
    "ab" * 30,
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=8), max_size=10
).map("".join)
TOKEN_IDS = st.lists(
    st.sampled_from([0, 1, 2, 35, 259, 28705])
    | st.integers(3, 258)
    | st.integers(0, 31_999),
    min_size=1,
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@slow_test_settings
@given(texts=st.lists(TEXTS, min_size=1, max_size=20), add_end=st.booleans())
def test_encode_matches_reference(vocabulary, texts, add_end):
    assert vocabulary.encode(
        pa.array(texts), add_end
    ).to_pylist() == vocabulary.library.encode(texts, add_eos=add_end)


@slow_test_settings
@given(ids=st.lists(TOKEN_IDS, min_size=1, max_size=20))
def test_decode_matches_reference(vocabulary, ids):
    assert vocabulary.decode(
        pa.array(ids, pa.list_(pa.int32()))
    ).to_pylist() == vocabulary.library.decode(ids)


def test_sample_corpus_matches_reference(spark, small_data, vocabulary):
    expected = []
    for row in plain.read(small_data, "documents"):
        token_ids = vocabulary.library.encode(row["text"], add_eos=True)
        texts = " ".join(map(str, token_ids)), vocabulary.library.decode(token_ids)
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert (
        collect_sorted_rows(queries.sentence_piece_round_trip(spark, small_data))
        == expected
    )


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        (1, None),
        (None, ""),
        (2, " x "),
        (2, " x "),
        (3, generate_text(1, 50_000)),
        (4, "na" * 50_000),
    ]
    docs_df = documents(spark, rows)
    decoded_df = sentence_pieces.decode_ids(
        sentence_pieces.encode_texts(docs_df, vocabulary), vocabulary
    )
    assert decoded_df.columns == [*docs_df.columns, "decoded"]
    expected = [
        (n, vocabulary.library.encode(text or "", add_eos=True), text or "")
        for n, text in rows
    ]
    assert_same_rows(decoded_df.select("doc_id", "token_ids", "decoded"), expected)


def test_encode_raises_when_batch_differs_from_reference():
    corrupted_vocabulary = queries.load_default_vocabulary()
    corrupted_vocabulary.scores[:-1] *= -1
    with pytest.raises(RuntimeError, match="differs"):
        corrupted_vocabulary.encode(pa.array(["", generate_text(1, 50)]), True)


def test_rejects_unsupported_model_type(vocabulary, tmp_path):
    model = sentencepiece_model_pb2.ModelProto.FromString(
        vocabulary.library.serialized_model_proto()
    )
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="the merge type"):
        sentence_pieces.load_vocabulary(str(tmp_path / "other.model"))
