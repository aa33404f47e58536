"""Replay a recorded sales log against the stock table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfline import schemas
from shelfline.plans import replenishment as rule
from shelfline.plans.logs import compute_split_boundaries
from shelfline.plans.replenishment import REFILL_FACTOR
from shelfline.sources.scratch import cached
from shelfline.sources.tables import (
    KeyedTable,
    Table,
    append_to_logs,
    next_revision_number,
    read_table,
    shop_bucket_sql,
    write_table_if_changed,
    write_tables,
)

_RUN_TOTALS_SCHEMA = (
    "run_no int, shop_id bigint, product_id bigint, opening_units bigint, closing_units bigint, "
    "order_count bigint, ordered_units bigint"
)


def _read_inputs(
    spark: SparkSession, sales: str, stock: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sales, schemas.SALES), read_table(
        spark, stock, schemas.STOCK
    )


def replenish(
    spark: SparkSession,
    sales: str,
    stock: str,
    output: str,
    refill_factor: int = REFILL_FACTOR,
) -> dict[str, DataFrame]:
    """Apply all sales to the opening stock and generate the resulting restock orders.

    Writes ``orders``, the updated ``stock`` and ``unmatched_sales`` from a single replay.
    A rerun appends only new rows, and fails if it would not reproduce the orders already written.
    """
    sales_df, opening_stock_df = _read_inputs(spark, sales, stock)
    with cached(
        rule.replay_sales(sales_df, opening_stock_df, refill_factor)
    ) as replayed_df:
        orders_df = rule.build_restock_orders(replayed_df)
        unmatched_df = rule.unmatched_sales(replayed_df)
        log_tables = append_to_logs(
            output,
            ["seq"],
            is_complete=True,
            unmatched_sales=unmatched_df,
            orders=orders_df,
        )
        return log_tables | {
            "stock": write_table_if_changed(
                rule.compute_closing_stock(
                    opening_stock_df, rule.filter_applied_sales(replayed_df)
                ),
                f"{output}/stock",
            )
        }


def write_ledger(
    spark: SparkSession,
    sales: str,
    stock: str,
    output: str,
    refill_factor: int = REFILL_FACTOR,
) -> dict[str, DataFrame]:
    """Write the audit ``ledger``: the stock level before and after each sale, and any order it triggered."""
    ledger_table = Table(spark, f"{output}/ledger", schemas.LEDGER)
    ledger_table.replace(
        rule.ledger(
            *_read_inputs(spark, sales, stock), "ts", "id", refill_factor=refill_factor
        )
    )
    return {"ledger": ledger_table.read()}


def close_stock(
    spark: SparkSession,
    sales: str,
    stock: str,
    output: str,
    refill_factor: int = REFILL_FACTOR,
) -> dict[str, DataFrame]:
    """Update the stored ``stock`` table from the sales log.

    The first run seeds it from the opening stock. Every run then upserts, by id, the closing levels of rows with sales.
    """
    sales_df, opening_stock_df = _read_inputs(spark, sales, stock)
    stock_table = KeyedTable(spark, f"{output}/stock", schemas.STOCK, ["id"])
    stock_table.seed(opening_stock_df)
    applied_sales_df = rule.apply_sales(
        rule.sequence_stocked_sales(sales_df, opening_stock_df),
        refill_factor,
        sparse=True,
    ).result()
    stock_table.upsert(
        rule.compute_closing_stock(opening_stock_df, applied_sales_df).where(
            "last_seq IS NOT NULL"
        )
    )
    return {"stock": stock_table.read()}


def find_unmatched_sales(
    spark: SparkSession, sales: str, stock: str, output: str
) -> dict[str, DataFrame]:
    """Write ``unmatched_sales``: sales whose stock row is missing or ambiguous."""
    joined_df = rule.match_stock(*_read_inputs(spark, sales, stock))
    return write_tables(output, unmatched_sales=rule.unmatched_sales(joined_df))


def catch_up(
    spark: SparkSession,
    sales: str,
    stock: str,
    output: str,
    through_seq: int | None = None,
    refill_factor: int = REFILL_FACTOR,
) -> dict[str, DataFrame]:
    """Incrementally apply sales since the last run, up to ``through_seq`` if given. Intended for scheduled runs.

    Appends to ``orders``, ``unmatched_sales`` and ``run_totals``, then atomically commits the changed ``stock`` rows
    and the log offset. The ``stock`` argument is only read on the first run.
    """
    stock_table = KeyedTable(
        spark, f"{output}/stock", schemas.STOCK, ["id"], shop_bucket_sql(spark)
    )
    orders_table = Table(spark, f"{output}/orders", schemas.ORDERS)
    unmatched_table = Table(spark, f"{output}/unmatched_sales", schemas.UNMATCHED_SALES)
    totals_table = Table(spark, f"{output}/run_totals", _RUN_TOTALS_SCHEMA)
    if not stock_table.revisions():
        stock_table.seed(read_table(spark, stock, schemas.STOCK))

    run_no = next_revision_number(stock_table.folder)
    start_seq = stock_table.position()
    end_seq = orders_table.position()
    sales_df = read_table(spark, sales, schemas.SALES)
    # If the orders offset is ahead of the stock offset, a run was interrupted and the retry must reuse its end offset.
    if end_seq == start_seq:
        end_seq = (
            _filter_seq_range(sales_df, start_seq, through_seq)
            .agg(F.max("seq"))
            .first()[0]
        )
    if end_seq is not None:
        new_sales_df = _filter_seq_range(sales_df, start_seq, end_seq)
        opening_stock_df = stock_table.read(
            matching=new_sales_df.select(schemas.SHOP_PRODUCT_KEYS)
        )
        with cached(opening_stock_df), cached(
            rule.replay_sales(new_sales_df, opening_stock_df, refill_factor)
        ) as replayed_df:
            applied_sales_df = rule.filter_applied_sales(replayed_df)
            orders_table.append(
                rule.build_restock_orders(replayed_df), run_no, position=end_seq
            )
            unmatched_table.append(rule.unmatched_sales(replayed_df), run_no)
            totals_table.append(
                rule.aggregate_pair_totals(applied_sales_df).withColumn(
                    "run_no", lit(run_no)
                ),
                run_no,
            )
            stock_table.upsert(
                rule.compute_closing_stock(opening_stock_df, applied_sales_df).where(
                    "last_seq IS NOT NULL"
                ),
                run_no,
                position=end_seq,
            )
    tables = {
        "stock": stock_table,
        "orders": orders_table,
        "unmatched_sales": unmatched_table,
        "run_totals": totals_table,
    }
    return {name: table.read(before=run_no + 1) for name, table in tables.items()}


def catch_up_in_runs(
    spark: SparkSession,
    sales: str,
    stock: str,
    output: str,
    runs: int = 3,
    refill_factor: int = REFILL_FACTOR,
) -> dict[str, DataFrame]:
    """Process a large sales log in equal-sized incremental runs, so a failure loses at most one run's work."""
    boundaries = compute_split_boundaries(read_table(spark, sales, schemas.SALES), runs)
    for end_seq in boundaries[:-1]:
        catch_up(spark, sales, stock, output, end_seq, refill_factor)
    return catch_up(spark, sales, stock, output, None, refill_factor)


def _filter_seq_range(
    df: DataFrame, after_seq: int | None, through_seq: int | None
) -> DataFrame:
    df = df if after_seq is None else df.where(col("seq") > after_seq)
    return df if through_seq is None else df.where(col("seq") <= through_seq)
