"""Supervise streaming jobs and report their metrics."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import ExitStack
from threading import Event

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfline.streaming.journal import ENTRY_SCHEMA
from shelfline.streaming.runtime import LiveJob

_COUNTER_TYPES = ["record", "rejected", "order", "batch"]


def job_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per micro-batch of each job in ``output``, with cumulative counters. Safe while the jobs run."""
    entries = (
        spark.read.schema(ENTRY_SCHEMA)
        .json(f"{output}/metrics")
        .fillna(0, [f"{kind}_count" for kind in _COUNTER_TYPES])
    )
    cumulative_window = Window.partitionBy("job").orderBy("revision")
    counters = {
        f"{kind}_counter": F.sum(f"{kind}_count").over(cumulative_window)
        for kind in _COUNTER_TYPES
    }
    throughput = expr("1000 * record_count / duration_ms")
    return entries.withColumns({"records_per_second": throughput, **counters}).drop(
        "revision"
    )


def supervise(
    jobs: Sequence[LiveJob], until: Event | None = None, poll_seconds: float = 5
) -> None:
    """Monitor jobs until the ``until`` event is set or, if there is no event, until they are drained in order.

    All jobs are stopped on exit, or as soon as any of them fails.
    """
    with ThreadPoolExecutor(max_workers=1) as executor, ExitStack() as cleanup:
        for job in jobs:
            cleanup.callback(job.stop)
        if until:
            cleanup.callback(until.set)
        completion = (
            executor.submit(until.wait) if until else executor.submit(_drain, jobs)
        )
        is_done = False
        while not is_done:
            is_done = bool(wait([completion], poll_seconds).done)
            for job in jobs:
                if error := job.query.exception():
                    raise error
        completion.result()


def _drain(jobs: Sequence[LiveJob]) -> None:
    for job in jobs:
        job.drain()
