"""Shared runtime for streaming jobs: log sources, checkpoints and exactly-once micro-batch writes."""

import json
import time
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfline.session import SHUFFLE_PARTITIONS, configured, get_shuffle_partitions
from shelfline.sources.folders import Folder
from shelfline.sources.scratch import cached, scratch_scope
from shelfline.sources.tables import KeyedTable, Revision, Table
from shelfline.streaming.journal import Journal

# Keep state on disk in RocksDB because it grows with the data. Session settings override these defaults.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 0.05
_ARRIVAL_TIME_SQL = "unix_micros(_metadata.file_modification_time)"

# Aggregations for tables whose row counts are reported in the job metrics.
REJECT_METRICS = {"rejected_count": "count(*)"}
ORDER_METRICS = {"order_count": "count(*)"}


@dataclass(frozen=True)
class Pace:
    """Trigger and ingestion options for a streaming job.

    With ``catch_up``, the job stops after processing the data available at startup. Set ``max_files_per_trigger``
    only if the log's files were written in ``seq`` order or the job does not require ordered input.
    A job that requires ordered input fails on an out-of-order record unless ``quarantine_out_of_order`` is set.
    With ``measure_backlog``, each micro-batch also reads the Parquet footers of unprocessed files.
    """

    catch_up: bool = False
    trigger_seconds: float = 0
    max_files_per_trigger: int | None = None
    quarantine_out_of_order: bool = False
    measure_backlog: bool = False


LIVE = Pace()
CATCH_UP = Pace(catch_up=True)


def batch_revision_number(batch_id: int) -> int:
    """Return a micro-batch's revision number. Odd numbers are reserved for writes between micro-batches."""
    return 2 * (batch_id + 1)


def _checkpoint_path(output: str, job_name: str) -> str:
    return f"{output}/_checkpoints/{job_name}"


def read_state(
    spark: SparkSession, output: str, job_name: str, **options: str
) -> DataFrame:
    """Read a job's Spark state store as of its last micro-batch, without modifying it."""
    return (
        spark.read.format("statestore")
        .options(**options)
        .load(_checkpoint_path(output, job_name))
    )


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams with different schemas, using one struct column each. ``demultiplex_streams`` is the inverse."""
    wrapped_streams = (
        stream.select(struct("*").alias(name)) for name, stream in streams.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        wrapped_streams,
    )


def demultiplex_streams(multiplexed_df: DataFrame) -> list[DataFrame]:
    return [
        multiplexed_df.where(col(name).isNotNull()).select(f"{name}.*")
        for name in multiplexed_df.columns
    ]


class LiveJob:
    """A streaming query with its source logs and the tables it maintains in ``output``."""

    query: StreamingQuery

    def __init__(self, spark: SparkSession, name: str, output: str, pace: Pace):
        self.spark = spark
        self.name = name
        self.output = output
        self.pace = pace
        self.checkpoint = Folder(spark, _checkpoint_path(output, name))
        self.journal = Journal(Folder(spark, output), name)
        self.sources: dict[str, Table] = {}
        self.tables: dict[str, Table] = {}
        self._started = Event()
        self._stopping = Event()
        self._at_rest = Event()

    def follow(
        self, name: str, path: str, schema: str, paced: bool = True
    ) -> DataFrame:
        """Read a log as a stream. Progress reports show its ``records`` and last ``position`` under ``name``.

        If ``paced`` is false, the source is not rate-limited by ``max_files_per_trigger``.
        """
        source = self.sources[name] = Table(self.spark, path, schema).checked()
        position = col(source.schema.names[0]).cast("string").try_cast("long")
        stream = source.follow(self.pace.max_files_per_trigger if paced else None)
        observed_stream = stream.withColumn(
            "_landed_at", expr(_ARRIVAL_TIME_SQL)
        ).observe(
            name,
            count("*").alias("records"),
            F.min(position).alias("first_position"),
            F.max(position).alias("position"),
            F.max("_landed_at").alias("landed_at"),
        )
        return observed_stream.drop("_landed_at")

    def seen(self, name: str) -> dict[str, int | None]:
        """Return a source's observed metrics for the current micro-batch, available once its rows are computed.

        Progress reports contain the same metrics, but only after the micro-batch, when a failure could lose them.
        """
        self._started.wait()
        metrics = (
            self.query._jsq.streamingQuery().lastExecution().observedMetrics().get(name)
        )
        return (
            json.loads(metrics.get().json())
            if metrics.isDefined()
            else {"records": 0, "position": None}
        )

    def reached(self, name: str, revision: int) -> int | None:
        """Return the highest position read from a source, up to and including the current micro-batch."""
        return max(
            {self.seen(name)["position"], self.journal.positions(revision).get(name)}
            - {None},
            default=None,
        )

    def in_order(self, name: str, batch_df: DataFrame, revision: int) -> DataFrame:
        """Return the in-order records of ``batch_df``, for a source that must be appended in ``seq`` order.

        Records at or below the previous high-water mark fail the job or are quarantined in ``out_of_order_<name>``.
        """
        high_water_mark = self.journal.positions(revision).get(name)
        metrics = self.seen(name)
        if (
            high_water_mark is None
            or not metrics["records"]
            or metrics["first_position"] > high_water_mark
        ):
            return batch_df
        if not self.pace.quarantine_out_of_order:
            raise ValueError(
                f"{name} arrive out of order: position {metrics['first_position']} comes after {high_water_mark}. "
                "Replay the log into a new folder, or restart with quarantine_out_of_order."
            )
        out_of_order_df = batch_df.where(col("seq") <= high_water_mark).withColumn(
            "reason", lit("behind_log_position")
        )
        self.table(
            f"out_of_order_{name}", out_of_order_df.schema, **REJECT_METRICS
        ).append(out_of_order_df, revision)
        return batch_df.where(col("seq") > high_water_mark)

    def table(self, name: str, schema: str | StructType, **totals: str) -> Table:
        """Register a table in the output directory. Its ``totals`` aggregations are reported in the job metrics."""
        self.tables[name] = Table(self.spark, f"{self.output}/{name}", schema, **totals)
        return self.tables[name]

    def keyed_table(
        self, name: str, schema: str, key_columns: list[str], bucket_sql: str = "0"
    ) -> KeyedTable:
        table = self.tables[name] = KeyedTable(
            self.spark, f"{self.output}/{name}", schema, key_columns, bucket_sql
        )
        return table

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
        single_pass: bool = False,
    ) -> "LiveJob":
        """Start the query, calling ``write_batch`` with each micro-batch of ``stream`` and its revision number.

        An interrupted micro-batch is replayed with the same rows and revision. To be idempotent, ``write_batch``
        should read its tables as they were before that revision and write at that revision. Unless ``single_pass``
        is set, each micro-batch is cached and empty ones are skipped.
        """
        may_be_replay = (self.checkpoint / "offsets").exists()
        self._claim_tables(is_resuming=may_be_replay)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal may_be_replay
            revision, started_at = self.journal.first_revision + batch_revision_number(
                batch_id
            ), datetime.now(timezone.utc)
            with scratch_scope():
                if single_pass and not may_be_replay:
                    write_batch(batch_df, revision)
                else:
                    # count() evaluates every partition, which commits Spark's state even if a replay skips all writes.
                    with cached(batch_df):
                        if batch_df.count():
                            write_batch(batch_df, revision)
            self._record(batch_id, revision, started_at)
            may_be_replay = False
            while self._stopping.is_set() and self.query.isActive:
                self._at_rest.set()
                time.sleep(_POLL_SECONDS)

        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint.path
        )
        with configured(self.spark, self._settings()):
            self.query = (
                writer.foreachBatch(process_batch).trigger(**self._trigger()).start()
            )
        self._started.set()
        return self

    def drain(self) -> None:
        """Block until all available input has been processed and written."""
        if self.pace.catch_up:
            self.query.awaitTermination()
        else:
            self.query.processAllAvailable()

    def stop(self) -> None:
        """Stop the query gracefully, after the current micro-batch finishes its writes."""
        self._stopping.set()
        while (
            self.query.isActive
            and self.query.status["isTriggerActive"]
            and not self._at_rest.is_set()
        ):
            time.sleep(_POLL_SECONDS)
        self.query.stop()

    def finish(self) -> Mapping[str, Table]:
        """Drain and stop the job, then return its tables."""
        try:
            self.drain()
        finally:
            self.stop()
        return self.tables

    def _record(self, batch_id: int, revision: int, started_at: datetime) -> None:
        source_metrics = {
            name: metrics
            for name in self.sources
            if (metrics := self.seen(name))["records"]
        }
        counts = Counter(
            record_count=sum(metrics["records"] for metrics in source_metrics.values())
        )
        for table in self.tables.values():
            metadata = (
                table.notes_of(Revision(revision, is_whole=False))
                if table.totals
                else {}
            )
            counts.update({name: metadata.get(name, 0) for name in table.totals})
        if counts.total():
            self.journal.record(
                revision,
                {
                    name: metrics["position"]
                    for name, metrics in source_metrics.items()
                    if metrics["position"] is not None
                },
                batch_id=batch_id,
                started_at=started_at.replace(tzinfo=None).isoformat(
                    timespec="milliseconds"
                ),
                duration_ms=max(
                    1,
                    round(
                        1000 * (datetime.now(timezone.utc) - started_at).total_seconds()
                    ),
                ),
                backlog_records=(
                    sum(map(self._backlog, source_metrics, source_metrics.values()))
                    if self.pace.measure_backlog
                    else None
                ),
                **counts,
            )

    def _backlog(self, name: str, metrics: Mapping[str, int]) -> int:
        """Count the unprocessed records of a source.

        The stream reads files in modification time order. Spark also prunes files by modification time
        and counts the remaining records from their Parquet footers.
        """
        source = self.sources[name]
        source_df = (
            self.spark.read.schema(source.schema)
            .option("recursiveFileLookup", True)
            .parquet(source.folder.path)
        )
        return source_df.where(expr(_ARRIVAL_TIME_SQL) > metrics["landed_at"]).count()

    def _settings(self) -> dict[str, str]:
        """Return the query's overrides to the session configuration, which the query copies at startup."""
        defaults = {
            name: value
            for name, value in _STATE_STORE_SETTINGS.items()
            if not self.spark.conf.get(name, None)
        }
        return {**defaults, SHUFFLE_PARTITIONS: str(get_shuffle_partitions(self.spark))}

    def _trigger(self) -> dict:
        if self.pace.catch_up:
            return {"availableNow": True}
        return {
            "processingTime": f"{round(1000 * self.pace.trigger_seconds)} milliseconds"
        }

    def _claim_tables(self, is_resuming: bool) -> None:
        """Create the output directories, rejecting tables that have earlier writes but no checkpoint.

        Without its checkpoint, a job would restart revision numbering and mistake earlier writes for its own.
        """
        for table in self.tables.values():
            written_revisions = (
                revision
                for revision in table.revisions()
                if revision.number or not revision.is_whole
            )
            if not is_resuming and any(
                revision.number >= self.journal.first_revision
                for revision in written_revisions
            ):
                raise ValueError(
                    f"{table.folder.path} holds rows that {self.name} has no checkpoint for"
                )
            table.folder.create()
        self.journal.folder.create()
