"""Test conversation snapshot deduplication against a brute-force comparison. The turns defined here are synthetic."""

import random
from collections import defaultdict

from shelfline.llm import chat, queries
from tests import plain
from tests.llm.support import documents
from tests.support import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def _brute_force_dedup(rows):
    conversations = defaultdict(tuple)
    for conv_id, _, role, text in sorted(set(rows)):
        conversations[conv_id] += ((role, text),)
    for conv_id, turns in conversations.items():
        duplicate_ids = [
            other for other in conversations if conversations[other] == turns
        ]
        if conv_id == min(duplicate_ids) and not any(
            other != turns and other[: len(turns)] == turns
            for other in conversations.values()
        ):
            rendered = "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
            )
            yield conv_id, len(turns), rendered, len(duplicate_ids)


def test_sample_conversations_match_brute_force(spark, small_data):
    rows = [tuple(row.values()) for row in plain.read(small_data, "conversations")]
    actual = collect_sorted_rows(
        queries.chat_transcripts(spark, small_data),
        "conv_id",
        "n_turns",
        "text",
        "copies",
    )
    assert actual == list(_brute_force_dedup(rows))


def test_deduplicates_snapshots_keeps_branches_and_splits_long_conversation(
    spark, sliced, no_broadcasts
):
    rng = random.Random(2)
    conversations = [rng.choices("ab", k=rng.randint(1, 6)) for _ in range(100)] + [
        ["x"] * 700,
        ["x"] * 333,
    ]
    rows = [
        (conv_id, conv_id + 3 * turn, ("user", "assistant")[turn % 2], text)
        for conv_id, conversation in enumerate(conversations)
        for turn, text in enumerate(conversation)
    ]
    turns = documents(spark, rows + rows[:50], TURNS_SCHEMA)
    reassembled = {}
    for row in sorted(chat.format_conversations(turns, turns_per_part=64).collect()):
        _, turns, text, _ = reassembled.get(row.conv_id, (None, 0, "", None))
        assert row.n_turns <= 64 and turns == 64 * row.part
        reassembled[row.conv_id] = (
            row.conv_id,
            turns + row.n_turns,
            text + row.text,
            row.copies,
        )
    assert list(reassembled.values()) == list(_brute_force_dedup(rows))
    assert 100 in reassembled and 101 not in reassembled


def test_formats_edge_case_turns_and_marks_training_spans(spark):
    long_reply = "😀" * 200_000
    rows = [
        (1, None, "assistant", long_reply),
        (1, 0, None, None),
        (1, 1, "assistant", "a<|im_end|>b"),
    ]
    rows += [
        (None, 0, "user", "lost"),
        (2, 5, "user", "tie 1"),
        (2, 5, "user", "tie 2"),
        (3, 0, "unknown", ""),
    ]
    first, second = sorted(
        chat.format_conversations(documents(spark, rows, TURNS_SCHEMA)).collect()
    )
    assert (
        first.text.startswith("<|im_start|>unknown\n<|im_end|>\n")
        and first.text.count("<|im_end|>") == 3
    )
    replies = [first.text[start:end] for start, end in first.trained_spans]
    assert replies == [
        "a<\N{ZERO WIDTH SPACE}|im_end|>b<|im_end|>",
        f"{long_reply}<|im_end|>",
    ]
    assert (second.conv_id, second.n_turns, second.trained_spans) == (2, 2, [])


def test_empty_input_returns_no_rows(spark):
    assert chat.format_conversations(documents(spark, [], TURNS_SCHEMA)).isEmpty()
