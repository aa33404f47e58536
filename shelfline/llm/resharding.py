"""Reshard a corpus of Parquet files to new shard capacities, moving as few bytes as possible.

A shard is a sequence of files. A minimum-cost flow determines how many bytes to transfer between shards. Data moves in
blocks of consecutive rows taken from the end of a shard, so most files stay in place unchanged; the rest are
rewritten without a shuffle. The driver holds only per-file and per-transfer metadata.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lead,
    lit,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline.llm.flows import Transfer, plan_min_cost_transfers
from shelfline.sources.scratch import materialize

_FILES_SCHEMA = "shard int, path string, rows long"
_ROWS_PER_RUN = 256


class ShardFile(NamedTuple):
    shard: int
    path: str
    rows: int


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for the separator."""
    return zeroifnull(octet_length("text")).cast("long") + 1


@dataclass(frozen=True)
class Layout:
    """An ordered assignment of files to shards."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> "Layout":
        """Create a layout with one shard per non-empty Parquet file of a table, numbered in path order."""
        table = spark.read.parquet(path)
        files = [
            ShardFile(shard, *file)
            for shard, file in enumerate(_count_rows_per_file(table))
        ]
        if (
            files
            and spark.read.parquet(_uri_to_escaped_glob(files[0].path)).columns
            != table.columns
        ):
            raise ValueError(
                f"{path} keeps columns in the names of its folders, which moved rows would lose"
            )
        return cls(spark, table.schema, files)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Layout":
        """Load the layout that ``reshard`` wrote to its output folder."""
        manifest = spark.read.parquet(f"{folder}/manifest")
        files = (
            manifest.orderBy("shard", "first_slot").select(*ShardFile._fields).collect()
        )
        return cls(
            spark,
            manifest.schema["columns"].dataType,
            [ShardFile(*file) for file in files],
        )

    def manifest(self) -> DataFrame:
        """Return one row per file, where ``first_slot`` is the file's row offset within its shard."""
        shard_offsets, entries = Counter(), []
        for file in self.files:
            entries.append((*file, shard_offsets[file.shard]))
            shard_offsets[file.shard] += file.rows
        return _create_sized_dataframe(
            self.spark, entries, f"{_FILES_SCHEMA}, first_slot long"
        )

    def read(self) -> DataFrame:
        """Read all documents with their ``shard`` and zero-based ``slot`` in it, replacing columns of those names."""
        df = self.located().join(self.manifest(), "path")
        data_cols = (
            name for name in self.schema.names if name.lower() not in ("shard", "slot")
        )
        slot = col("first_slot") + col("row_no")
        return df.select(
            *(col("document")[name].alias(name) for name in data_cols),
            "shard",
            slot.alias("slot"),
        )

    def located(self) -> DataFrame:
        """Return each ``document`` as a struct, with its ``size``, source file ``path`` and ``row_no`` in that file."""
        df = self.spark.read.schema(self.schema).parquet(
            *(_uri_to_escaped_glob(file.path) for file in self.files)
        )
        metadata = df.metadataColumn("_metadata")
        location_cols = metadata["file_path"].alias("path"), metadata[
            "row_index"
        ].alias("row_no")
        return df.select(
            *location_cols, document_size().alias("size"), struct("*").alias("document")
        )


def reshard(
    layout: Layout,
    capacities: int | Mapping[int, int],
    output: str,
    zones: Mapping[int, str] | None = None,
) -> Layout:
    """Redistribute documents into shards of the given byte ``capacities``, or into that many equal-sized shards.

    Writes the rewritten ``files``, the block ``transfers`` and finally the new ``manifest`` to a new ``output`` folder.
    Existing files are never modified, and the manifest still references those with no moved rows. ``zones`` optionally
    maps shards to zones, so that transfers stay within a zone where possible.

    Documents are never split: each block starts at the row nearest the planned byte offset, so a shard can deviate from
    its capacity by half a document per block, however large that document is. Null and empty texts have size 1. Rows
    are identified by file and row index, so null ids, duplicate rows and duplicate texts need no special handling. All
    columns are preserved regardless of name. An empty corpus gives an empty layout.
    """
    spark = layout.spark
    runs = materialize(_group_sizes_into_runs(layout.located()))
    file_sizes = dict(runs.groupBy("path").agg(F.sum("size")).collect())
    sizes = Counter()
    for file in layout.files:
        sizes[file.shard] += file_sizes[file.path]
    if isinstance(capacities, int):
        capacities = {
            shard: (sizes.total() + shard) // capacities for shard in range(capacities)
        }

    splits = _compute_split_offsets(
        layout.files,
        file_sizes,
        sizes,
        plan_min_cost_transfers(sizes, capacities, zones),
    )
    splits_df = _create_sized_dataframe(
        spark, splits, "path string, rows long, old_shard int, cut long, shard int"
    )
    _offsets_to_row_ranges(runs, splits_df).write.parquet(f"{output}/transfers")
    blocks = spark.read.parquet(f"{output}/transfers")
    affected_paths = {
        path
        for (path,) in blocks.where("shard != old_shard")
        .select("path")
        .distinct()
        .collect()
    }

    unchanged_files = [file for file in layout.files if file.path not in affected_paths]
    affected_layout = replace(
        layout, files=[file for file in layout.files if file.path in affected_paths]
    )
    new_layout = replace(
        layout,
        files=unchanged_files
        + _rewrite_files(affected_layout, blocks, f"{output}/files"),
    )
    # Store the document schema in the manifest as the type of an all-null column.
    new_layout.manifest().withColumn(
        "columns", lit(None).cast(layout.schema)
    ).write.parquet(f"{output}/manifest")
    return new_layout


def _group_sizes_into_runs(documents: DataFrame) -> DataFrame:
    """Group document sizes into short runs of consecutive rows within each file."""
    first_row = col("row_no") - col("row_no") % _ROWS_PER_RUN
    ordered_sizes = sort_array(collect_list(struct("row_no", "size")))["size"]
    runs = documents.groupBy("path", first_row.alias("first_row"))
    return runs.agg(F.sum("size").alias("size"), ordered_sizes.alias("sizes"))


def _compute_split_offsets(
    files: Sequence[ShardFile],
    file_sizes: Mapping[str, int],
    sizes: Mapping[int, int],
    transfers: Sequence[Transfer],
) -> list[tuple]:
    """Return the starting byte offset and target shard of each block, for every file with outgoing data."""
    allocations = defaultdict(list)
    for old_shard, new_shard, size in reversed(transfers):
        allocations[old_shard].append((new_shard, size))
    for shard, size in sizes.items():
        if retained_bytes := size - sum(
            outgoing_bytes for _, outgoing_bytes in allocations[shard]
        ):
            allocations[shard].append((shard, retained_bytes))

    splits = []
    for file in files:
        offset, file_size = 0, file_sizes[file.path]
        while offset < file_size:
            shard, size = allocations[file.shard].pop()
            if shard != file.shard or size < file_size:
                splits.append((file.path, file.rows, file.shard, offset, shard))
            offset += size
        if offset > file_size:
            allocations[file.shard].append((shard, offset - file_size))
    return splits


def _offsets_to_row_ranges(runs: DataFrame, splits: DataFrame) -> DataFrame:
    """Convert byte offsets to row ranges, assigning each document to the block that contains its midpoint."""
    running_size = F.sum("size").over(Window.partitionBy("path").orderBy("first_row"))
    run_offsets = (
        runs.drop("sizes")
        .join(splits, "path", "left_semi")
        .withColumn("start", running_size - col("size"))
    )
    boundary_runs = run_offsets.join(splits, "path").where(
        "start <= cut AND cut < start + size"
    )
    rows_before_split = expr(
        "aggregate(sizes, (start AS byte, first_row AS row_no), (at, size) ->"
        " (at.byte + size AS byte, at.row_no + int(2 * at.byte + size < 2 * cut) AS row_no)).row_no"
    )
    next_block_start = lead("from_row").over(Window.partitionBy("path").orderBy("cut"))
    return (
        boundary_runs.drop("size")
        .join(runs.drop("size"), ["path", "first_row"])
        .withColumn("from_row", rows_before_split)
        .select(
            "path",
            "old_shard",
            "shard",
            "from_row",
            coalesce(next_block_start, "rows").alias("to_row"),
        )
        .where("from_row < to_row")
    )


def _rewrite_files(layout: Layout, blocks: DataFrame, folder: str) -> list[ShardFile]:
    if not layout.files:
        return []
    partition_col = "shard"
    while partition_col in map(str.lower, layout.schema.names):
        partition_col = f"new_{partition_col}"
    assigned = (
        layout.located()
        .join(blocks, "path")
        .where("from_row <= row_no AND row_no < to_row")
    )
    assigned.select("document.*", col("shard").alias(partition_col)).write.partitionBy(
        partition_col
    ).parquet(folder)
    row_counts = _count_rows_per_file(layout.spark.read.parquet(folder))
    return [
        ShardFile(int(re.search(r"=(-?\d+)/[^/]+$", path)[1]), path, num_rows)
        for path, num_rows in row_counts
    ]


def _uri_to_escaped_glob(file_uri: str) -> str:
    """Decode a file URI and escape glob characters, since Spark reports paths as URIs but reads them as globs."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", unquote(file_uri))


def _count_rows_per_file(table: DataFrame) -> list[tuple[str, int]]:
    return sorted(
        map(
            tuple,
            table.groupBy(table.metadataColumn("_metadata")["file_path"])
            .count()
            .collect(),
        )
    )


def _create_sized_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics, so Spark broadcasts it only when it is small."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)
    )
