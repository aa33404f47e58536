"""A streaming pipeline of intake, replenishment and timer-based dispatch, connected through their logs."""

from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import SparkSession

from shelfline.plans.dispatch import PERIOD_SECONDS
from shelfline.plans.replenishment import REFILL_FACTOR
from shelfline.streaming.intake import start_intake
from shelfline.streaming.replenishment import (
    start_replenishment,
    start_replenishment_with_edits,
)
from shelfline.streaming.runtime import LIVE, LiveJob, Pace
from shelfline.streaming.timer_dispatch import start_timer_dispatch


def start_chain(
    spark: SparkSession,
    requests: str,
    stock: str,
    output: str,
    period_seconds: int = PERIOD_SECONDS,
    refill_factor: int = REFILL_FACTOR,
    edits: str | None = None,
    pace: Pace = LIVE,
) -> list[LiveJob]:
    """Start the end-to-end pipeline from incoming requests to dispatched batches.

    Each stage has its own checkpoint, so it can be stopped and restarted independently on the same directory.
    If a log of stock ``edits`` is given, replenishment consumes it too.
    """
    # Downstream stages read entire revisions of their input log to preserve its order.
    downstream_trigger = replace(pace, catch_up=False, max_files_per_trigger=None)
    with ExitStack() as on_failure:
        intake = start_intake(spark, requests, output, pace)
        on_failure.callback(intake.stop)
        start_fn, inputs = (
            (start_replenishment_with_edits, [stock, edits])
            if edits
            else (start_replenishment, [stock])
        )
        replenishment = start_fn(
            spark, f"{output}/sales", *inputs, output, refill_factor, downstream_trigger
        )
        on_failure.callback(replenishment.stop)
        dispatch = start_timer_dispatch(
            spark, f"{output}/orders", output, period_seconds, downstream_trigger
        )
        on_failure.pop_all()
    return [intake, replenishment, dispatch]
