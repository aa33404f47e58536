"""Parquet tables and append-only logs with atomic writes.

Every write goes to a hidden staging directory that is then renamed to a numbered *revision*::

    stock/
      0000000000-whole/    full snapshot
      0000000001-added/    rows appended since the snapshot
      0000000002-added/

Revisions are immutable. A failed write therefore leaves the table unchanged, and a write that is retried
with the same revision number is skipped, which makes micro-batch replays idempotent. Like Spark's own streaming
checkpoints, this requires a file system with atomic renames and a single writer per table.
"""

import hashlib
import re
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import NamedTuple, Self
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit, zeroifnull
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfline.operators.joins import lookup
from shelfline.operators.reductions import latest_per_key
from shelfline.session import get_shuffle_partitions
from shelfline.sources.folders import Folder
from shelfline.sources.scratch import materialize

Writer = Callable[[DataFrame, Folder], None]

# Empty marker directories, hidden from readers, whose names encode the key, bucket expression and revision metadata.
_KEY_MARKER_PREFIX = "_key."
_BUCKET_MARKER_PREFIX = "_bucket."
_METADATA_PATTERN = re.compile(r"_(\w+)\.(-?\d+)")

RevisionMetadata = Mapping[str, int | None]


class Revision(NamedTuple):
    number: int
    is_whole: bool

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{'whole' if self.is_whole else 'added'}"


def write_parquet(rows: DataFrame, folder: Folder) -> None:
    rows.write.parquet(folder.path)


def make_ordered_writer(position: str, num_files: int | None = None) -> Writer:
    """Return a writer whose files are streamed in ``position`` order, even at one file per trigger."""

    def write(rows: DataFrame, folder: Folder) -> None:
        partitioned = (
            rows.repartitionByRange(num_files, position)
            if num_files
            else rows.repartitionByRange(position)
        )
        write_parquet(partitioned.sortWithinPartitions(position), folder)
        # File names follow the range partitions, but the file source orders by modification time.
        part_files = [name for name in folder.names() if name.endswith(".parquet")]
        for mtime_ms, name in enumerate(
            part_files, start=time.time_ns() // 1_000_000 - len(part_files)
        ):
            (folder / name).set_modified(mtime_ms)

    return write


def make_file_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None
) -> DataStreamReader:
    """Return a stream reader for files of any age. By default Spark skips those a week older than the newest."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )


def list_revisions(folder: Folder) -> list[Revision]:
    """List the revisions in ``folder``, oldest first."""
    matches = (re.fullmatch(r"(\d+)-(whole|added)", name) for name in folder.names())
    return sorted(
        Revision(int(match[1]), match[2] == "whole") for match in matches if match
    )


def _read_marker(folder: Folder, prefix: str) -> str | None:
    return next(
        (
            name.removeprefix(prefix)
            for name in folder.names()
            if name.startswith(prefix)
        ),
        None,
    )


def next_revision_number(folder: Folder) -> int:
    return max((revision.number + 1 for revision in list_revisions(folder)), default=0)


def read_offset_key(log_path: str) -> str:
    """Return the metadata key that stores the read offset of the log at ``log_path``."""
    return f"read_{hashlib.sha256(log_path.rstrip('/').encode()).hexdigest()[:16]}"


def shop_bucket_sql(spark: SparkSession) -> str:
    """Return a SQL expression that hashes shops into one bucket per shuffle partition."""
    return f"pmod(xxhash64(bigint(shop_id)), {get_shuffle_partitions(spark)})"


def publish_revision(
    folder: Folder, revision: Revision, write_fn: Callable[[Folder], None]
) -> bool:
    """Stage a revision with ``write_fn`` and commit it atomically. Return False if it already exists."""
    target = folder / revision.name
    if target.exists():
        return False
    staging_dir = folder / f"_pending-{uuid.uuid4().hex}"
    write_fn(staging_dir)
    staging_dir.rename(target)
    return True


def publish_next_revision(folder: Folder, write_fn: Callable[[Folder], None]) -> None:
    """Publish a new snapshot revision of a non-table artifact, such as a model."""
    publish_revision(
        folder, Revision(next_revision_number(folder), is_whole=True), write_fn
    )


class Table:
    """A versioned table or log at ``path``. Also reads plain Parquet files written by other tools.

    A write can commit named integer metadata (``notes``) atomically with its rows. ``metrics`` are SQL aggregates
    that are observed during every write and stored as metadata under their names.
    """

    # Grace period for readers of a revision that has been superseded.
    grace_seconds = 900

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        writer: Writer = write_parquet,
        **metrics: str,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.totals = metrics
        self._writer = writer
        self._written_at: dict[Revision, float] = {}

    def stored_columns(self) -> dict[str, str]:
        """Return the lower-cased column names and types found in the files. Empty if there are no files."""
        revisions = self.revisions()
        latest_dir = self.folder / revisions[-1].name if revisions else self.folder
        try:
            df = self.spark.read.option("recursiveFileLookup", bool(revisions)).parquet(
                latest_dir.path
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return {}
            raise
        return {name.lower(): dtype for name, dtype in df.dtypes}

    def checked(self) -> Self:
        """Raise if the files, if any, lack a declared column, which Spark would silently read as nulls."""
        declared = {name.lower() for name in self.schema.names}
        if missing := declared - set(self.stored_columns() or declared):
            raise ValueError(
                f"{self.folder.path} lacks the columns {', '.join(sorted(missing))}"
            )
        return self

    def revisions(self, before: int | None = None) -> list[Revision]:
        """Return the latest snapshot and subsequent appends, optionally as of just before revision ``before``."""
        candidates = [
            rev
            for rev in list_revisions(self.folder)
            if before is None or rev.number < before
        ]
        snapshot_index = max(
            (index for index, rev in enumerate(candidates) if rev.is_whole), default=0
        )
        return candidates[snapshot_index:]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as of just before revision ``before``."""
        revisions = self.revisions(before)
        if before is None and not revisions:
            return self.spark.read.schema(self.schema).parquet(self.folder.path)
        return self._scan(revisions)

    def has_added(self, number: int) -> bool:
        return (self.folder / Revision(number, is_whole=False).name).exists()

    def added_in(self, number: int) -> DataFrame:
        """Return the rows appended in revision ``number``, or an empty DataFrame if there is no such revision."""
        return self._scan(
            [Revision(number, is_whole=False)] if self.has_added(number) else []
        )

    def follow(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the log as a stream, processing files in write order."""
        if any(revision.is_whole for revision in list_revisions(self.folder)[1:]):
            raise ValueError(
                f"{self.folder.path} has been rewritten, so it cannot be followed as a log"
            )
        return (
            make_file_stream_reader(self.spark, max_files_per_trigger)
            .schema(self.schema)
            .parquet(self.folder.path)
        )

    def replace(
        self, rows: DataFrame, number: int | None = None, position: int | None = None
    ) -> None:
        """Replace the table contents with ``rows``, storing the input offset ``position`` as metadata."""
        self._write(
            rows, self._revision(number, is_whole=True), lambda: {"position": position}
        )
        self._expire()

    def append(
        self,
        rows: DataFrame,
        number: int | None = None,
        position: int | None = None,
        notes: Callable[[], RevisionMetadata] = dict,
    ) -> None:
        """Append ``rows`` to the table. ``notes`` is called for extra metadata after the rows are computed."""
        self._write(
            rows,
            self._revision(number, is_whole=False),
            lambda: {"position": position, **notes()},
        )

    def compact(self, rows: DataFrame) -> None:
        """Supersede all revisions with ``rows``. The last revision number and metadata are kept so writers can resume."""
        revisions = self.revisions()
        metadata = {
            name: value
            for revision in revisions
            for name, value in self.notes_of(revision).items()
        }
        self._write(rows, Revision(revisions[-1].number, is_whole=True), metadata.copy)

    def append_any(self, rows: DataFrame) -> None:
        """Append ``rows`` if it is non-empty or the table does not exist yet."""
        if not self.revisions() or not rows.isEmpty():
            self.append(rows)

    def notes_of(self, revision: Revision) -> dict[str, int]:
        matches = map(
            _METADATA_PATTERN.fullmatch, (self.folder / revision.name).names()
        )
        return {match[1]: int(match[2]) for match in matches if match}

    def note(self, name: str, before: int | None = None) -> int | None:
        """Return the latest metadata value for ``name``, optionally as of just before revision ``before``."""
        newest_first = map(self.notes_of, reversed(self.revisions(before)))
        return next(
            (metadata[name] for metadata in newest_first if name in metadata), None
        )

    def position(self, before: int | None = None) -> int | None:
        return self.note("position", before)

    def additions(
        self, rows: DataFrame, key_columns: Sequence[str], is_complete: bool = False
    ) -> DataFrame:
        """Return the subset of ``rows`` that is not yet in the log.

        Published rows are immutable, so this raises ``ValueError`` if a row differs from a published row with the
        same ``key_columns``, or if ``is_complete`` is set and a published row is missing from ``rows``.
        """
        if not self.revisions():
            return rows
        published = self.read()
        incoming = rows.to(self.schema)
        new_rows = materialize(
            lookup(incoming, published, self.schema.names, "left_anti")
        )
        if is_complete:
            conflicts = lookup(published, incoming, self.schema.names, "left_anti")
        else:
            conflicts = lookup(published, new_rows, key_columns, "left_semi")
        if example := conflicts.select(*key_columns).first():
            raise ValueError(
                f"this run contradicts what {self.folder.path} has published, such as {example.asDict()}"
            )
        return new_rows

    def _revision(self, number: int | None, is_whole: bool) -> Revision:
        return Revision(
            next_revision_number(self.folder) if number is None else number, is_whole
        )

    def _scan(self, revisions: Iterable[Revision]) -> DataFrame:
        return self._read_folders([revision.name for revision in revisions])

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema).where(lit(False))
        return self.spark.read.schema(self.schema).parquet(
            *((self.folder / name).path for name in names)
        )

    def _write(
        self, rows: DataFrame, revision: Revision, notes: Callable[[], RevisionMetadata]
    ) -> None:
        def write_revision(staging_dir: Folder) -> RevisionMetadata:
            df = rows.to(self.schema)
            observation = Observation()
            if self.totals:
                df = df.observe(
                    observation,
                    *(
                        expr(agg_sql).alias(name)
                        for name, agg_sql in self.totals.items()
                    ),
                )
            self._writer(df, staging_dir)
            return {**notes(), **(observation.get if self.totals else {})}

        self._publish(revision, write_revision)

    def _publish(
        self, revision: Revision, write_fn: Callable[[Folder], RevisionMetadata]
    ) -> None:
        def write_with_metadata(staging_dir: Folder) -> None:
            for name, value in write_fn(staging_dir).items():
                if value is not None:
                    (staging_dir / f"_{name}.{value}").create()

        if publish_revision(self.folder, revision, write_with_metadata):
            self._written_at[revision] = time.monotonic()

    def _expire(self) -> None:
        """Delete revisions written by this instance once no reader or replay can need them."""
        previous = list(self._written_at)[:-1]
        past_grace = [
            rev
            for rev in previous
            if self._written_at[rev] <= time.monotonic() - self.grace_seconds
        ]
        required = self._needed(before=past_grace[-1].number + 1) if past_grace else ()
        for revision in past_grace[:-1]:
            if revision not in required:
                (self.folder / revision.name).remove()
                del self._written_at[revision]

    def _needed(self, before: int) -> Collection[Revision]:
        return self.revisions(before)


class _BucketPart(NamedTuple):
    """One bucket's data in one revision: either base data (``rows``) or a delta (``changes``)."""

    revision: Revision
    kind: str
    bucket: int

    @property
    def name(self) -> str:
        return f"{self.revision.name}/{self.kind}/_bucket={self.bucket}"


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where reads and upserts only touch the relevant buckets.

    ``bucket`` is an integer SQL expression that must be stable for each key; it is fixed at table creation.
    Changes are appended as deltas that override older rows on read. A bucket with ``compact_every`` deltas is
    compacted into new base data as part of the next write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        bucket: str = "0",
        compact_every: int = 8,
    ):
        super().__init__(spark, path, f"{schema}, _revision bigint, _deleted boolean")
        self.key = list(key)
        self.bucket = unquote(
            _read_marker(self.folder, _BUCKET_MARKER_PREFIX) or quote(bucket)
        )
        self.compact_every = compact_every
        self._parts: dict[Revision, list[_BucketPart]] = {}

    def buckets_of(self, rows: DataFrame) -> set[int]:
        return {
            bucket
            for (bucket,) in rows.select(self._bucket_number()).distinct().collect()
        }

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the latest row per key, optionally pruned to ``buckets`` and semi-joined with ``matching``.

        If ``buckets`` is omitted, ``matching`` must contain the columns used by the bucket expression.
        """
        parts_by_bucket = self._chains(before)
        if buckets is None:
            buckets = (
                parts_by_bucket
                if matching is None or len(parts_by_bucket) < 2
                else self.buckets_of(matching)
            )
        selected = [
            parts_by_bucket[bucket] for bucket in buckets if bucket in parts_by_bucket
        ]

        def scan(kind: str) -> DataFrame:
            df = self._read_folders(
                [part.name for parts in selected for part in parts if part.kind == kind]
            )
            return (
                df
                if matching is None
                else lookup(df, matching.distinct(), matching.columns, "left_semi")
            )

        base_rows, changes = scan("rows"), scan("changes")
        unchanged = lookup(base_rows, changes.select(self.key), self.key, "left_anti")
        if any(sum(part.kind == "changes" for part in parts) > 1 for parts in selected):
            changes = latest_per_key(changes, self.key, "_revision")
        return unchanged.unionByName(changes.where("NOT _deleted")).select(
            self.schema.names[:-2]
        )

    def seed(self, rows: DataFrame) -> None:
        """Write ``rows`` as the initial snapshot, unless the table already has revisions."""

        def write_revision(staging_dir: Folder) -> RevisionMetadata:
            self._store(rows, staging_dir / "rows", 0)
            return {}

        if not self.revisions():
            self._publish(Revision(0, is_whole=True), write_revision)

    def upsert(
        self,
        rows: DataFrame,
        number: int | None = None,
        deleted: Column | None = None,
        position: int | None = None,
    ) -> None:
        """Insert or update one row per key, or delete the key where ``deleted`` is true."""
        revision = self._revision(number, is_whole=False)

        def write_revision(staging_dir: Folder) -> RevisionMetadata:
            parts_by_bucket = self._chains(revision.number)
            if to_compact := [
                bucket
                for bucket, parts in parts_by_bucket.items()
                if len(parts) > self.compact_every
            ]:
                self._store(
                    self.read(revision.number, buckets=to_compact),
                    staging_dir / "rows",
                    revision.number,
                )
            # Mark each bucket as compacted, even if all of its rows were deleted.
            for bucket in to_compact:
                (staging_dir / f"rows/_bucket={bucket}").create()
            self._store(rows, staging_dir / "changes", revision.number, deleted)
            return {"position": position}

        self._publish(revision, write_revision)
        self._expire()

    def _bucket_number(self) -> Column:
        return zeroifnull(expr(self.bucket))

    def _store(
        self,
        rows: DataFrame,
        folder: Folder,
        number: int,
        deleted: Column | None = None,
    ) -> None:
        (self.folder / f"{_KEY_MARKER_PREFIX}{'.'.join(self.key)}").create()
        (self.folder / f"{_BUCKET_MARKER_PREFIX}{quote(self.bucket, safe='')}").create()
        system_columns = {
            "_revision": lit(number),
            "_deleted": lit(False) if deleted is None else deleted,
        }
        bucketed = (
            rows.withColumns(system_columns)
            .to(self.schema)
            .withColumn("_bucket", self._bucket_number())
        )
        rebalanced = (
            bucketed if self.bucket.isdigit() else bucketed.hint("rebalance", "_bucket")
        )
        rebalanced.write.partitionBy("_bucket").parquet(folder.path)

    def _chains(self, before: int | None) -> dict[int, list[_BucketPart]]:
        """Return each bucket's latest base part and later deltas. Revisions are immutable, so listings are cached."""
        self._parts = {
            rev: self._parts.get(rev) or self._list_parts(rev)
            for rev in self.revisions()
        }
        parts_by_bucket = defaultdict(list)
        for revision, parts in self._parts.items():
            for part in parts if before is None or revision.number < before else ():
                if part.kind == "rows":
                    parts_by_bucket[part.bucket].clear()
                parts_by_bucket[part.bucket].append(part)
        return parts_by_bucket

    def _list_parts(self, revision: Revision) -> list[_BucketPart]:
        return [
            _BucketPart(revision, kind, int(name.removeprefix("_bucket=")))
            for kind in ("rows", "changes")
            for name in (self.folder / revision.name / kind).names()
            if name.startswith("_bucket=")
        ]

    def _needed(self, before: int) -> Collection[Revision]:
        return {
            part.revision for parts in self._chains(before).values() for part in parts
        }


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table, a keyed table, a log or plain Parquet files with a declared schema."""
    table = Table(spark, path, schema).checked()
    if not (key_marker := _read_marker(table.folder, _KEY_MARKER_PREFIX)):
        return table.read()
    key = key_marker.split(".")
    undeclared = [
        f"{name} {table.stored_columns().get(name, 'int')}"
        for name in key
        if name not in table.schema.names
    ]
    return (
        KeyedTable(spark, path, ", ".join([schema, *undeclared]), key)
        .read()
        .select(table.schema.names)
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def write_tables(output: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each of ``tables`` under its name in ``output`` and read them back."""
    return {name: write_table(df, f"{output}/{name}") for name, df in tables.items()}


def write_table_if_changed(rows: DataFrame, path: str) -> DataFrame:
    """Like ``write_table``, but skip the write if the table already contains exactly these rows."""
    table = Table(rows.sparkSession, path, rows.schema)
    if (
        not table.revisions()
        or not rows.exceptAll(table.read())
        .union(table.read().exceptAll(rows))
        .isEmpty()
    ):
        table.replace(rows)
    return table.read()


def append_to_logs(
    output: str,
    key_columns: Sequence[str],
    is_complete: bool = False,
    **logs: DataFrame,
) -> dict[str, DataFrame]:
    """Append new rows to each of ``logs`` in ``output`` and return the full logs; see ``Table.additions``.

    If any log has a conflict, none of them is written.
    """
    tables = {
        name: Table(df.sparkSession, f"{output}/{name}", df.schema)
        for name, df in logs.items()
    }
    additions = {
        name: tables[name].additions(df, key_columns, is_complete)
        for name, df in logs.items()
    }
    for name, new_rows in additions.items():
        tables[name].append_any(new_rows)
    return {name: table.read() for name, table in tables.items()}
