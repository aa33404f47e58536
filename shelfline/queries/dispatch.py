"""Batch and streaming queries for truck dispatch."""

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.chain import run_chain
from shelfline.jobs.dispatch import batch_orders
from shelfline.plans import dispatch
from shelfline.queries.running import (
    downcast_to_int,
    prepare_log_replay,
    run_job,
    run_ordered_stream,
)
from shelfline.sources.dataset import load, get_table_paths
from shelfline.sources.scratch import create_scratch_folder
from shelfline.streaming import dispatch as live
from shelfline.streaming.chain import start_chain
from shelfline.streaming.monitoring import job_metrics, supervise
from shelfline.streaming.timer_dispatch import start_timer_dispatch
from shelfline.streaming.words import start_word_counts

# Queries wait for the timer to fire after the last order, so use a shorter interval than in production.
_TICK_SECONDS = 1

_TIMER_LINE_COLUMNS = [
    "seq",
    "shop_id",
    "batch_id",
    "line_no",
    "product_id",
    "quantity",
]
_PERIOD_LINE_COLUMNS = [
    "shop_id",
    "period_start",
    "line_no",
    "seq",
    "product_id",
    "quantity",
]
_CUMULATIVE_LINE_COLUMNS = ["shop_id", "batch_id", "line_no", "product_id", "quantity"]

_ORDERS_WITH_PERIOD_SQL = (
    "(SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS period_start FROM delivery_log)"
)


def truck_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's five-minute batches, with line items formatted as text."""
    return dispatch.build_batch_listing(
        run_job(batch_orders, spark, data_dir, "delivery_log")["dispatches"]
    )


TRUCK_BATCHES_SQL = f"""
SELECT shop_id, period_start, md5(concat_ws('/', 'batch', shop_id, min(seq)))::UUID::VARCHAR AS batch_id,
       count(*) AS line_count, string_agg(product_id || ':' || quantity, ',' ORDER BY seq) AS lines
FROM {_ORDERS_WITH_PERIOD_SQL} GROUP BY shop_id, period_start
"""


def stream_timer_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of batches dispatched on a processing-time timer."""
    job = run_ordered_stream(
        start_timer_dispatch,
        spark,
        data_dir,
        "delivery_log",
        period_seconds=_TICK_SECONDS,
    )
    return downcast_to_int(
        dispatch.explode_lines(job.tables["dispatches"].read()).select(
            _TIMER_LINE_COLUMNS
        ),
        "quantity",
    )


def stream_truck_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items batched by per-shop event time, with late orders assigned to the next dispatch."""
    job = run_ordered_stream(live.start_clock_dispatch, spark, data_dir, "delivery_log")
    dispatches_df = live.close_open_batches(spark, job.output)["dispatches"]
    return downcast_to_int(
        dispatch.explode_lines(dispatches_df).select(_PERIOD_LINE_COLUMNS), "quantity"
    )


BATCH_LINES_BY_SHOP_CLOCK_SQL = """
SELECT shop_id, period_start, row_number() OVER (PARTITION BY shop_id, period_start ORDER BY seq) AS line_no,
       seq, product_id, quantity
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, max(ts) OVER (PARTITION BY shop_id ORDER BY seq)) AS period_start
      FROM delivery_log)
"""


def stream_open_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's open (not yet dispatched) batch."""
    job = run_ordered_stream(live.start_clock_dispatch, spark, data_dir, "delivery_log")
    return live.open_batches(spark, job.output)


OPEN_BATCHES_SQL = f"""
SELECT shop_id, period_start, min(seq) AS first_seq, count(*) AS line_count, sum(quantity)::BIGINT AS units
FROM ({BATCH_LINES_BY_SHOP_CLOCK_SQL}) GROUP BY shop_id, period_start
QUALIFY period_start = max(period_start) OVER (PARTITION BY shop_id)
"""


def cumulative_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the line items of each shop's cumulative batch from the order log."""
    lines_df = dispatch.build_cumulative_lines(load(spark, data_dir, "delivery_log"))
    return downcast_to_int(lines_df.select(_CUMULATIVE_LINE_COLUMNS), "quantity")


def stream_cumulative_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of each shop's latest cumulative batch in the streaming changelog."""
    job = run_ordered_stream(
        live.start_cumulative_batches, spark, data_dir, "delivery_log"
    )
    return downcast_to_int(
        live.published_batches(spark, job.output).select(_CUMULATIVE_LINE_COLUMNS),
        "quantity",
    )


CUMULATIVE_BATCHES_SQL = """
SELECT shop_id, shop_id::VARCHAR AS batch_id, row_number() OVER (PARTITION BY shop_id ORDER BY seq) AS line_no,
       product_id, quantity
FROM delivery_log
"""


def sales_to_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline on the recorded JSON requests and return the dispatched line items."""
    tables = run_job(run_chain, spark, data_dir, "sale_requests", "warehouse_stock")
    return dispatch.explode_lines(tables["dispatches"]).select(_PERIOD_LINE_COLUMNS)


def _run_streaming_pipeline(
    spark: SparkSession, data_dir: str, edits_path: str | None
) -> DataFrame:
    requests_path, trigger = prepare_log_replay(spark, data_dir, "sale_requests")
    (stock_path,) = get_table_paths(data_dir, "warehouse_stock")
    jobs = start_chain(
        spark,
        requests_path,
        stock_path,
        create_scratch_folder(spark),
        _TICK_SECONDS,
        edits=edits_path,
        pace=trigger,
    )
    supervise(jobs)
    return dispatch.explode_lines(jobs[-1].tables["dispatches"].read()).select(
        _TIMER_LINE_COLUMNS
    )


def stream_sales_to_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intake, replenishment and timer dispatch streams together and return the dispatched line items."""
    return _run_streaming_pipeline(spark, data_dir, None)


def stream_chain_with_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``stream_sales_to_dispatch``, with a second stream of stock corrections and threshold changes."""
    return _run_streaming_pipeline(
        spark, data_dir, *get_table_paths(data_dir, "stock_edits")
    )


def stream_job_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counters, throughput and backlog per micro-batch for the streaming pipeline and word count job."""
    (requests_path, trigger), (lines_path, _) = (
        prepare_log_replay(spark, data_dir, name)
        for name in ("sale_requests", "text_lines")
    )
    output_dir = create_scratch_folder(spark)
    backlog_trigger = replace(trigger, measure_backlog=True)
    word_count_job = start_word_counts(spark, lines_path, output_dir, backlog_trigger)
    pipeline_jobs = start_chain(
        spark,
        requests_path,
        *get_table_paths(data_dir, "warehouse_stock"),
        output_dir,
        _TICK_SECONDS,
        pace=backlog_trigger,
    )
    supervise([word_count_job, *pipeline_jobs])
    return job_metrics(spark, output_dir)


def dispatch_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order and batch counts with running totals."""
    return dispatch.compute_dispatch_counters(load(spark, data_dir, "delivery_log"))


DISPATCH_COUNTERS_SQL = f"""
SELECT *, (sum(order_count) OVER so_far)::BIGINT AS order_counter,
       (sum(batch_count) OVER so_far)::BIGINT AS batch_counter
FROM (SELECT ts::DATE AS dispatch_date, count(*) AS order_count,
             count(DISTINCT (shop_id, period_start)) AS batch_count
      FROM {_ORDERS_WITH_PERIOD_SQL} GROUP BY ALL)
WINDOW so_far AS (ORDER BY dispatch_date)
"""


def oldest_batch_per_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of each shop's oldest batch between the Unix epoch and now."""
    orders_df = load(spark, data_dir, "delivery_log")
    return downcast_to_int(
        dispatch.get_oldest_batches(
            orders_df, datetime(1970, 1, 1), datetime.now(timezone.utc)
        ),
        "quantity",
    )


OLDEST_BATCH_PER_SHOP_SQL = f"""
SELECT shop_id, period_start, row_number() OVER (PARTITION BY shop_id, period_start ORDER BY seq) AS line_no,
       seq, product_id, quantity
FROM {_ORDERS_WITH_PERIOD_SQL} WHERE epoch(period_start) BETWEEN 0 AND epoch(now())
QUALIFY period_start = min(period_start) OVER (PARTITION BY shop_id)
"""


def truck_load_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each batch into truck loads, using a capacity of 200 units."""
    return dispatch.assign_truck_loads(
        load(spark, data_dir, "delivery_log"), capacity=200
    )


TRUCK_LOADS_SQL = f"""
WITH RECURSIVE
lines AS (
  SELECT shop_id, period_start, row_number() OVER (PARTITION BY shop_id, period_start ORDER BY seq) AS line_no,
         seq, greatest(quantity, 0)::BIGINT AS units
  FROM {_ORDERS_WITH_PERIOD_SQL}),
loading AS (
  SELECT *, 1::BIGINT AS truck_no, units AS loaded FROM lines WHERE line_no = 1
  UNION ALL
  SELECT l.*, truck_no + (loaded + l.units > 200)::INT, if(loaded + l.units > 200, 0, loaded) + l.units
  FROM loading t
  JOIN lines l ON l.shop_id = t.shop_id AND l.period_start = t.period_start AND l.line_no = t.line_no + 1)
SELECT shop_id, period_start, truck_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS line_count,
       sum(units)::BIGINT AS units
FROM loading GROUP BY ALL
"""


def dispatch_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batch counts and wait times per shop for dispatch periods from five minutes to one day."""
    return dispatch.compare_periods(
        load(spark, data_dir, "delivery_log"), period_minutes=(5, 15, 60, 1440)
    )


DISPATCH_PERIOD_COMPARISON_SQL = """
WITH waits AS (
  SELECT *, time_bucket(to_minutes(period_minutes), ts) + to_minutes(period_minutes) AS leaves
  FROM (SELECT shop_id, ts, unnest([5, 15, 60, 1440]) AS period_minutes FROM delivery_log))
SELECT period_minutes, shop_id, count(*) AS order_count, count(DISTINCT leaves) AS batch_count,
       max(lines) AS max_lines, avg(epoch_us(leaves) - epoch_us(ts)) / 1e6 AS mean_wait_seconds
FROM (SELECT *, count(*) OVER (PARTITION BY period_minutes, shop_id, leaves) AS lines FROM waits)
GROUP BY ALL
"""


def approx_order_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 order sizes per shop."""
    return downcast_to_int(
        dispatch.compute_order_size_quantiles(load(spark, data_dir, "delivery_log")),
        "p50",
        "p90",
        "p99",
    )
