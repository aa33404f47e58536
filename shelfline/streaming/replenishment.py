"""Deduct streaming sales from stock and publish restock orders.

State is kept in the stock table itself. Per-key streaming state would send all sales of a hot product to
one task, so each micro-batch instead goes through the batch replay, which splits hot keys into slices.
The table is bucketed by shop, so a micro-batch reads only the buckets of the shops it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from shelfline import schemas
from shelfline.plans import replenishment as rule
from shelfline.plans.replenishment import REFILL_FACTOR
from shelfline.plans.stock import aggregate_stock_by_pair
from shelfline.plans.stock_edits import replay_with_edits
from shelfline.schemas import SHOP_PRODUCT_KEYS
from shelfline.sources.scratch import cached, materialize
from shelfline.sources.tables import KeyedTable, read_table, shop_bucket_sql
from shelfline.streaming.runtime import (
    LIVE,
    ORDER_METRICS,
    REJECT_METRICS,
    LiveJob,
    Pace,
    demultiplex_streams,
    multiplex_streams,
)

_LIVE_STOCK_SCHEMA = f"{schemas.STOCK}, last_seq bigint"


def _init_stock_table(job: LiveJob, opening_stock_path: str) -> KeyedTable:
    stock_table = job.keyed_table(
        "stock",
        _LIVE_STOCK_SCHEMA,
        [*SHOP_PRODUCT_KEYS, "id"],
        shop_bucket_sql(job.spark),
    )
    stock_table.seed(
        read_table(job.spark, opening_stock_path, schemas.STOCK).withColumn(
            "last_seq", lit(None)
        )
    )
    return stock_table


def start_replenishment(
    spark: SparkSession,
    sales: str,
    stock: str,
    output: str,
    refill_factor: int = REFILL_FACTOR,
    pace: Pace = LIVE,
) -> LiveJob:
    """Apply incoming sales to the stock and publish the restock orders they trigger.

    Seeds the ``stock`` output table from the given stock table and upserts changed stock levels. Appends to
    ``orders`` and ``unmatched_sales``.
    """
    job = LiveJob(spark, "replenishment", output, pace)
    orders_table = job.table("orders", schemas.ORDERS, **ORDER_METRICS)
    unmatched_table = job.table(
        "unmatched_sales", schemas.UNMATCHED_SALES, **REJECT_METRICS
    )
    stock_table = _init_stock_table(job, stock)

    def write_batch(sales_df: DataFrame, revision: int) -> None:
        sales_df = job.in_order("sales", sales_df, revision)
        opening_stock = stock_table.read(
            before=revision, matching=sales_df.select(SHOP_PRODUCT_KEYS)
        )
        with cached(opening_stock), cached(
            rule.replay_sales(sales_df, opening_stock, refill_factor)
        ) as replayed_df:
            unmatched_table.append(rule.unmatched_sales(replayed_df), revision)
            orders_table.append(rule.build_restock_orders(replayed_df), revision)
            closing_stock = rule.compute_closing_stock(
                opening_stock, rule.filter_applied_sales(replayed_df)
            )
            stock_table.upsert(closing_stock.where("last_seq IS NOT NULL"), revision)

    return job.start(job.follow("sales", sales, schemas.SALES), write_batch)


def current_stock(spark: SparkSession, output: str) -> DataFrame:
    """Return the persisted stock levels of shop-product pairs that have had sales. Safe while the job runs."""
    stock_df = read_table(spark, f"{output}/stock", _LIVE_STOCK_SCHEMA)
    return stock_df.where("last_seq IS NOT NULL").drop("id")


def start_replenishment_with_edits(
    spark: SparkSession,
    sales: str,
    stock: str,
    edits: str,
    output: str,
    refill_factor: int = REFILL_FACTOR,
    pace: Pace = LIVE,
) -> LiveJob:
    """Run replenishment with a second stream of stock corrections and threshold changes.

    An early edit is buffered in ``waiting_edits`` until the sales stream reaches its ``after_seq``. A late
    edit is applied before the next sale; published orders are not retracted. Maintains the same tables as
    replenishment without edits; a stock row created by an edit has a null ``id``.
    """
    job = LiveJob(spark, "replenishment_with_edits", output, pace)
    orders_table = job.table(
        "orders", f"{schemas.ORDERS}, delivery_threshold int", **ORDER_METRICS
    )
    unmatched_table = job.table(
        "unmatched_sales", schemas.UNMATCHED_SALES, **REJECT_METRICS
    )
    pending_edits_table = job.table("waiting_edits", schemas.STOCK_EDITS)
    stock_table = _init_stock_table(job, stock)

    def write_batch(batch_df: DataFrame, revision: int) -> None:
        new_sales, new_edits = demultiplex_streams(batch_df)
        # Materialize because the replay rereads a few columns and the multiplexed micro-batch prevents column pruning.
        new_sales = materialize(job.in_order("sales", new_sales, revision))
        max_sales_seq = job.reached("sales", revision)
        pending_edits = pending_edits_table.read(before=revision).unionByName(new_edits)
        is_due = coalesce(col("after_seq") <= lit(max_sales_seq), lit(False))
        due_edits = materialize(pending_edits.where(is_due))
        opening_stock = stock_table.read(
            before=revision,
            matching=new_sales.select(SHOP_PRODUCT_KEYS).union(
                due_edits.select(SHOP_PRODUCT_KEYS)
            ),
        )
        stock_by_pair = aggregate_stock_by_pair(opening_stock)
        with cached(opening_stock), cached(
            replay_with_edits(new_sales, stock_by_pair, due_edits, refill_factor)
        ) as replayed_df:
            unmatched_table.append(
                rule.unmatched_sales(replayed_df.where("NOT is_edit")), revision
            )
            orders_table.append(
                rule.build_restock_orders(replayed_df, "delivery_threshold"), revision
            )
            stock_table.upsert(
                _compute_stock_updates(opening_stock, replayed_df),
                revision,
                deleted=col("stock_rows") == 0,
            )
        pending_edits_table.replace(pending_edits.where(~is_due), revision)

    sale_stream = job.follow("sales", sales, schemas.SALES)
    edit_stream = job.follow("edits", edits, schemas.STOCK_EDITS, paced=False)
    return job.start(multiplex_streams(sale=sale_stream, edit=edit_stream), write_batch)


def _compute_stock_updates(
    opening_stock: DataFrame, replayed_df: DataFrame
) -> DataFrame:
    """Return the stock rows affected by sales and edits. Rows to delete have ``stock_rows = 0``."""
    closing_columns = {
        "stock_rows": "stock_rows",
        "in_stock": "stock_after",
        "delivery_threshold": "delivery_threshold",
    }
    closing_stock = replayed_df.groupBy(SHOP_PRODUCT_KEYS).agg(
        *(
            expr(f"max_by({column}, (seq, is_edit, edit_id)) AS {alias}")
            for alias, column in closing_columns.items()
        ),
        expr("max(seq) FILTER (WHERE NOT is_edit AND stock_rows = 1) AS sold_seq"),
    )
    updates_df = closing_stock.where("stock_rows <= 1").join(
        opening_stock.select(*SHOP_PRODUCT_KEYS, "id", "last_seq"),
        SHOP_PRODUCT_KEYS,
        "left",
    )
    return updates_df.withColumn("last_seq", coalesce("sold_seq", "last_seq"))
