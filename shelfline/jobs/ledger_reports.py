"""Reports and reconciliation checks that read the persisted ledger, so sales only need to be replayed once."""

from pyspark.sql import DataFrame, SparkSession

from shelfline import schemas
from shelfline.plans import reconciliation, stock_reports
from shelfline.plans.demand import count_calendar_days
from shelfline.sources.tables import read_table, write_tables


def write_stock_reports(
    spark: SparkSession, ledger: str, sales: str, stock: str, output: str
) -> dict[str, DataFrame]:
    """Write all stock reports from a ledger and the sales and opening stock it was built from."""
    ledger_df = read_table(spark, ledger, schemas.LEDGER)
    sales_df = read_table(spark, sales, schemas.SALES)
    opening_stock_df = read_table(spark, stock, schemas.STOCK)
    return write_tables(
        output,
        daily_stock_movements=stock_reports.compute_daily_stock_movements(ledger_df),
        shop_stock_balance=stock_reports.compute_shop_stock_balance(
            ledger_df, opening_stock_df
        ),
        product_fill_rate=stock_reports.compute_product_fill_rate(ledger_df),
        restock_cycles=stock_reports.compute_restock_cycles(ledger_df),
        days_of_cover=stock_reports.compute_days_of_cover(
            ledger_df, count_calendar_days(sales_df)
        ),
        idle_stock=stock_reports.find_idle_stock(sales_df, opening_stock_df),
        stock_ageing=stock_reports.compute_stock_ageing(ledger_df, opening_stock_df),
        bullwhip_ratio=stock_reports.compute_bullwhip_ratio(
            ledger_df, count_calendar_days(sales_df)
        ),
    )


def check_shelf_counts(
    spark: SparkSession, counts: str, ledger: str, stock: str, output: str
) -> dict[str, DataFrame]:
    """Reconcile shelf counts with the ledger as of each count and write mismatches to ``count_differences``."""
    differences_df = reconciliation.reconcile_counts(
        read_table(spark, counts, schemas.STOCK_COUNTS),
        read_table(spark, ledger, schemas.LEDGER),
        read_table(spark, stock, schemas.STOCK),
    )
    return write_tables(output, count_differences=differences_df)


def check_order_log(
    spark: SparkSession, orders: str, ledger: str, output: str
) -> dict[str, DataFrame]:
    """Reconcile the order log with the ledger by shop and product and write mismatches to ``order_differences``."""
    differences_df = reconciliation.reconcile_orders(
        read_table(spark, orders, schemas.ORDERS),
        read_table(spark, ledger, schemas.LEDGER),
    )
    return write_tables(output, order_differences=differences_df)
