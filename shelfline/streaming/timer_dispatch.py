"""Dispatch each shop's buffered orders as one batch at fixed processing-time intervals."""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from datetime import datetime, timezone

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from shelfline import schemas
from shelfline.functions.times import from_epoch_millis
from shelfline.plans.dispatch import (
    PERIOD_SECONDS,
    TOTAL_AGGREGATIONS,
    build_batch_records,
    compute_dispatch_totals,
)
from shelfline.session import SHUFFLE_PARTITIONS, configured, get_shuffle_partitions
from shelfline.streaming.runtime import LIVE, LiveJob, Pace, read_state

_JOB_NAME = "timer_dispatch"
_FIELDS = ["seq", "shop_id", "product_id", "quantity"]
_BUFFERED_ORDERS_SCHEMA = ", ".join(f"{name} bigint" for name in [*_FIELDS, "due_ms"])
_SHARDS_PER_PARTITION = 4
_CORES_PER_PARTITION = 4
_COUNTS_SCHEMA = "period_start timestamp_ntz, order_count bigint, batch_count bigint"


def _unpack_chunk(chunk: bytes) -> pd.DataFrame:
    return pd.DataFrame(
        np.frombuffer(chunk, "<i8").reshape(-1, len(_FIELDS)), columns=_FIELDS
    )


def _state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions, capped to leave cores free for upstream jobs.

    Every trigger runs a Python task per state partition, even with no new orders or expired timers.
    With one partition per core, those tasks would delay every stage of the jobs that produce the orders.
    """
    return min(
        get_shuffle_partitions(spark),
        max(2, spark.sparkContext.defaultParallelism // _CORES_PER_PARTITION),
    )


class TickBufferProcessor(StatefulProcessor):
    """Buffer orders in list state per due time and shard, and emit them when the timer fires.

    All shops share the same due time, so orders are hashed into shards (``lane``) instead of keyed by shop,
    which avoids skew from busy shops. Each list entry is a chunk of orders serialized as one binary value.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "orders binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        due_ms, _shard = key
        for orders in rows:
            self.waiting.appendValue(
                (orders[_FIELDS].to_numpy().astype("<i8", casting="safe").tobytes(),)
            )
        self.handle.registerTimer(int(due_ms))
        return iter(())

    def handleExpiredTimer(
        self, key, timerValues, expiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        for (chunk,) in self.waiting.get():
            yield _unpack_chunk(chunk).assign(
                due_ms=expiredTimerInfo.getExpiryTimeInMs()
            )
        self.waiting.clear()


class _TimerJob(LiveJob):
    """A job that is drained once a micro-batch leaves its state empty, as timers keep micro-batches running forever."""

    def drain(self) -> None:
        requested_at = datetime.now(timezone.utc)
        while not self.query.awaitTermination(0.1):
            progress = self.query.lastProgress
            if progress and datetime.fromisoformat(progress.timestamp) > requested_at:
                if not any(state.numRowsTotal for state in progress.stateOperators):
                    return

    def _settings(self) -> dict[str, str]:
        return {
            **super()._settings(),
            SHUFFLE_PARTITIONS: str(_state_partitions(self.spark)),
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
        }


def start_timer_dispatch(
    spark: SparkSession,
    orders: str,
    output: str,
    period_seconds: int = PERIOD_SECONDS,
    pace: Pace = LIVE,
    on_dispatch: Callable[[DataFrame], None] | None = None,
) -> LiveJob:
    """Buffer incoming orders and dispatch one batch per shop at the end of each period, even without new input.

    Periods are aligned to the Unix epoch. Appends the batches to ``dispatches`` and the batch and order counts
    to ``dispatch_counts``. ``on_dispatch`` is called with the new dispatch records. Delivery is at-least-once:
    after a failure, the callback may receive a batch again with the same id.
    """
    # Timers are checked once per trigger, so the default trigger interval aligns with period boundaries.
    trigger_seconds = pace.trigger_seconds or math.gcd(period_seconds, 10)
    job = _TimerJob(
        spark,
        _JOB_NAME,
        output,
        replace(pace, catch_up=False, trigger_seconds=trigger_seconds),
    )
    dispatches_table = job.table("dispatches", schemas.DISPATCHES, **TOTAL_AGGREGATIONS)
    counts_table = job.table("dispatch_counts", _COUNTS_SCHEMA)
    period_ms = 1000 * period_seconds
    shuffle_settings = {SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark))}

    def write_batch(due_orders: DataFrame, revision: int) -> None:
        orders_with_period = due_orders.withColumn(
            "period_start", from_epoch_millis(col("due_ms") - period_ms)
        )
        with configured(due_orders.sparkSession, shuffle_settings):
            dispatches_table.append(
                build_batch_records(orders_with_period, period_seconds), revision
            )
        if on_dispatch and not counts_table.has_added(revision):
            on_dispatch(dispatches_table.added_in(revision))
        counts_table.append(
            compute_dispatch_totals(dispatches_table.added_in(revision)), revision
        )

    num_shards = _SHARDS_PER_PARTITION * _state_partitions(spark)
    order_stream = job.follow("orders", orders, schemas.ORDERS).selectExpr(
        f"(unix_millis(current_timestamp()) DIV {period_ms} + 1) * {period_ms} AS due_ms",
        f"pmod(xxhash64(seq), {num_shards}) AS lane",
        *_FIELDS,
    )
    due_order_stream = order_stream.groupBy(
        "due_ms", "lane"
    ).transformWithStateInPandas(
        TickBufferProcessor(),
        _BUFFERED_ORDERS_SCHEMA,
        outputMode="Append",
        timeMode="ProcessingTime",
    )
    return job.start(due_order_stream, write_batch)


def waiting_orders(spark: SparkSession, output: str) -> DataFrame:
    """Return the orders buffered by timer dispatch, with their due times. Safe while the job runs."""

    def unpack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from (
                _unpack_chunk(chunk).assign(due_ms=due_ms)
                for due_ms, chunk in batch.itertuples(index=False)
            )

    state_df = read_state(spark, output, _JOB_NAME, stateVarName="waiting")
    buffered_orders = state_df.select("key.due_ms", "list_element.orders").mapInPandas(
        unpack_batches, _BUFFERED_ORDERS_SCHEMA
    )
    return buffered_orders.select(
        *_FIELDS, from_epoch_millis(col("due_ms")).alias("due_at")
    )
