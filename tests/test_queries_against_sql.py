"""Compare every query that can be expressed in SQL against its reference SQL."""

import pytest

from shelfline.queries import (
    depot,
    dispatch,
    intake,
    logs,
    policy,
    replenishment,
    sales,
    stock,
    stock_reports,
    words,
)
from tests.support import assert_matches_sql

CASES = [
    (intake.repeated_sale_ids, intake.REPEATED_SALE_IDS_SQL),
    (intake.stream_sale_dedup, intake.SALES_WITHOUT_RESENDS_SQL),
    (intake.duplicate_sale_impact, intake.DUPLICATE_SALE_IMPACT_SQL),
    (stock.stock_table_load, stock.LOADED_STOCK_SQL),
    (stock.stock_load_rejects, stock.REFUSED_STOCK_LINES_SQL),
    (stock.stock_edits_merge, stock.MERGED_STOCK_SQL),
    (stock.stock_edit_rejects, stock.REFUSED_STOCK_EDITS_SQL),
    (stock.threshold_history, stock.THRESHOLD_HISTORY_SQL),
    (replenishment.stock_ledger, replenishment.STOCK_LEDGER_SQL),
    (replenishment.restock_orders, replenishment.RESTOCK_ORDERS_SQL),
    (replenishment.stream_replenishment, replenishment.RESTOCK_ORDERS_SQL),
    (replenishment.closing_stock, replenishment.CLOSING_STOCK_SQL),
    (replenishment.stream_stock_state, replenishment.SAVED_STOCK_LEVELS_SQL),
    (replenishment.unmatched_sales, replenishment.UNMATCHED_SALES_SQL),
    (replenishment.incremental_replenishment, replenishment.CATCH_UP_RUN_TOTALS_SQL),
    (replenishment.replenishment_with_edits, replenishment.ORDERS_UNDER_EDITS_SQL),
    (replenishment.stream_live_stock_edits, replenishment.ORDERS_UNDER_EDITS_SQL),
    (dispatch.truck_batches, dispatch.TRUCK_BATCHES_SQL),
    (dispatch.stream_truck_batches, dispatch.BATCH_LINES_BY_SHOP_CLOCK_SQL),
    (dispatch.stream_open_batches, dispatch.OPEN_BATCHES_SQL),
    (dispatch.cumulative_batches, dispatch.CUMULATIVE_BATCHES_SQL),
    (dispatch.stream_cumulative_batches, dispatch.CUMULATIVE_BATCHES_SQL),
    (dispatch.dispatch_counters, dispatch.DISPATCH_COUNTERS_SQL),
    (dispatch.oldest_batch_per_shop, dispatch.OLDEST_BATCH_PER_SHOP_SQL),
    (dispatch.truck_load_split, dispatch.TRUCK_LOADS_SQL),
    (dispatch.dispatch_period_comparison, dispatch.DISPATCH_PERIOD_COMPARISON_SQL),
    (words.word_counts, words.DOCUMENT_WORD_COUNTS_SQL),
    (words.stream_word_counts, words.LINE_WORD_COUNTS_SQL),
    (words.stream_word_count_state, words.LINE_WORD_COUNTS_SQL),
    (words.word_count_updates, words.WORD_COUNT_UPDATES_SQL),
    (words.word_counts_resume, words.RESUMED_WORD_COUNTS_SQL),
    (words.stream_word_counts_restore, words.RESTORED_WORD_COUNTS_SQL),
    (words.stream_daily_top_words, words.DAILY_TOP_WORDS_SQL),
    (logs.stream_changelog_upsert, logs.CURRENT_COUNTS_SQL),
    (logs.changelog_compaction, logs.COMPACTED_CHANGELOG_SQL),
    (logs.log_head, logs.LOG_HEAD_SQL),
    (logs.log_replay, logs.REPLAYED_LOG_SQL),
    (logs.log_lateness_profile, logs.LATENESS_PROFILE_SQL),
    (depot.batch_manifests, depot.BATCH_MANIFESTS_SQL),
    (depot.picking_list, depot.PICKING_LIST_SQL),
    (depot.products_shipped_together, depot.PRODUCTS_SHIPPED_TOGETHER_SQL),
    (depot.product_families, depot.PRODUCT_FAMILIES_SQL),
    (depot.frequent_product_sets, depot.FREQUENT_PRODUCT_SETS_SQL),
    (stock_reports.stock_reconciliation, stock_reports.STOCK_RECONCILIATION_SQL),
    (
        stock_reports.order_log_reconciliation,
        stock_reports.ORDER_LOG_RECONCILIATION_SQL,
    ),
    (stock_reports.daily_stock_movements, stock_reports.DAILY_STOCK_MOVEMENTS_SQL),
    (stock_reports.shop_stock_balance, stock_reports.SHOP_STOCK_BALANCE_SQL),
    (stock_reports.product_fill_rate, stock_reports.PRODUCT_FILL_RATE_SQL),
    (stock_reports.restock_cycles, stock_reports.RESTOCK_CYCLES_SQL),
    (stock_reports.days_of_cover, stock_reports.DAYS_OF_COVER_SQL),
    (stock_reports.idle_stock, stock_reports.IDLE_STOCK_SQL),
    (stock_reports.stock_ageing, stock_reports.STOCK_AGEING_SQL),
    (stock_reports.bullwhip_ratio, stock_reports.BULLWHIP_RATIO_SQL),
    (policy.refill_policy_backtest, policy.REFILL_POLICY_BACKTEST_SQL),
    (policy.threshold_recommendation, policy.THRESHOLD_RECOMMENDATION_SQL),
    (policy.threshold_calibration, policy.THRESHOLD_CALIBRATION_SQL),
    (sales.sales_rollup, sales.SALES_ROLLUP_SQL),
    (sales.top_products_per_shop, sales.TOP_PRODUCTS_PER_SHOP_SQL),
    (sales.product_abc_classes, sales.PRODUCT_ABC_CLASSES_SQL),
    (sales.sale_quantity_outliers, sales.SALE_QUANTITY_OUTLIERS_SQL),
    (sales.intermittent_demand_rate, sales.INTERMITTENT_DEMAND_RATE_SQL),
    (sales.order_valuation, sales.ORDER_VALUATION_SQL),
    (sales.price_history, sales.PRICE_HISTORY_SQL),
    (sales.price_elasticity, sales.PRICE_ELASTICITY_SQL),
    (sales.stream_sales_velocity, sales.SALES_VELOCITY_SQL),
    (sales.stream_trading_sessions, sales.TRADING_SESSIONS_SQL),
    (sales.stream_order_recent_demand, sales.ORDER_RECENT_DEMAND_SQL),
]

parametrize_cases = pytest.mark.parametrize(
    ("query", "statement"), CASES, ids=[query.__name__ for query, _ in CASES]
)


@parametrize_cases
def test_matches_sql_on_sample_data(spark, small_data, query, statement):
    assert_matches_sql(query(spark, small_data), statement, small_data)


@parametrize_cases
def test_matches_sql_on_edge_cases_with_hot_keys_sliced(
    spark, sliced, odd_data, query, statement
):
    assert_matches_sql(query(spark, odd_data), statement, odd_data)
