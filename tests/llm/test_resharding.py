"""Tests that resharding minimizes data movement and preserves every row."""

import zlib
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import assume, given
from hypothesis import strategies as st

from shelfline.llm import queries
from shelfline.llm.flows import plan_min_cost_transfers
from shelfline.llm.resharding import Layout, reshard
from tests import plain
from tests.llm.support import documents, slow_test_settings
from tests.support import collect_sorted_rows

SHARD_SIZES = st.dictionaries(st.integers(0, 9), st.integers(0, 100))


@slow_test_settings
@given(
    SHARD_SIZES, SHARD_SIZES, st.lists(st.sampled_from("abc"), min_size=10, max_size=10)
)
def test_transfer_plan_minimizes_total_and_cross_zone_bytes(sizes, capacities, zones):
    assume(sum(sizes.values()) <= sum(capacities.values()))
    transfers = plan_min_cost_transfers(sizes, capacities, dict(enumerate(zones)))
    final_sizes = Counter(sizes)
    zone_excess = Counter()
    for source, target, size in transfers:
        final_sizes.update({source: -size, target: size})
    for shard, zone in enumerate(zones):
        assert 0 <= final_sizes[shard] <= capacities.get(shard, 0)
        zone_excess[zone] += sizes.get(shard, 0) - capacities.get(shard, 0)
    assert (
        sum(size for *_, size in transfers)
        == (Counter(sizes) - Counter(capacities)).total()
    )
    assert (
        sum(
            size for source, target, size in transfers if zones[source] != zones[target]
        )
        == (+zone_excess).total()
    )


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="10 bytes"):
        plan_min_cost_transfers({0: 10}, {0: 4, 1: 5})


def _assert_contiguous_slots(assignments):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def test_sample_corpus_is_evenly_sharded(spark, small_data):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in plain.read(small_data, "documents")
    }
    actual = collect_sorted_rows(queries.document_shards(spark, small_data))
    assert [row[:4] for row in actual] == [
        (n, len(text) + 1, zlib.crc32(text), "bytes") for n, text in texts.items()
    ]
    _assert_contiguous_slots([row[4:6] for row in actual])
    sizes = [sum(row[1] for row in actual if row[4] == shard) for shard in range(8)]
    assert all(
        abs(size - sum(sizes) / 8) <= max(map(len, texts.values())) for size in sizes
    )


def test_only_files_that_lose_rows_are_rewritten(spark, tmp_path):
    table_path = str(tmp_path / "old files")
    spark.range(0, 3_000, 1, 3).selectExpr(
        "id AS doc_id", "repeat('x', 9) AS text"
    ).write.parquet(table_path)
    old_layout = Layout.of_table(spark, table_path)
    original_contents = {path: path.read_bytes() for path in Path(table_path).iterdir()}
    reshard(
        old_layout, {0: 10_000, 1: 6_000, 2: 11_000, 3: 3_000}, str(tmp_path / "grown")
    )

    new_layout = Layout.load(spark, str(tmp_path / "grown"))
    assignments = {
        doc_id: (shard, slot)
        for doc_id, _, shard, slot in collect_sorted_rows(new_layout.read())
    }
    assert Counter(shard for shard, _ in assignments.values()) == {
        0: 1_000,
        1: 600,
        2: 1_100,
        3: 300,
    }
    assert (
        sum(
            assignment != divmod(doc_id, 1_000)
            for doc_id, assignment in assignments.items()
        )
        == 400
    )
    assert set(old_layout.files) - set(new_layout.files) == {old_layout.files[1]}
    assert {
        path: path.read_bytes() for path in Path(table_path).iterdir()
    } == original_contents

    two_shard_assignments = collect_sorted_rows(
        reshard(new_layout, 2, str(tmp_path / "halves")).read(), "shard", "slot"
    )
    assert two_shard_assignments == [
        (shard, slot) for shard in (0, 1) for slot in range(1_500)
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None), (1, ""), (2, "é" * 500_000), *[(3, "same")] * 40]],
    ids=len,
)
def test_edge_case_rows_and_empty_table(spark, tmp_path, output, rows):
    docs_df = documents(spark, rows)
    docs_df.write.parquet(str(tmp_path / "old"))
    resharded_df = reshard(
        Layout.of_table(spark, str(tmp_path / "old")), 4, output
    ).read()
    assert collect_sorted_rows(
        resharded_df.drop("shard", "slot")
    ) == collect_sorted_rows(docs_df.drop("shard"))
    _assert_contiguous_slots(collect_sorted_rows(resharded_df, "shard", "slot"))


def test_rejects_hive_partitioned_table(spark, output):
    spark.sql("SELECT 1 AS doc_id, 'words' AS text, 'en' AS lang").write.partitionBy(
        "lang"
    ).parquet(output)
    with pytest.raises(ValueError, match="names of its folders"):
        Layout.of_table(spark, output)
