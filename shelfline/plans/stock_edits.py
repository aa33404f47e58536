"""Apply external upserts and deletes to the stock table.

A ``delete`` removes a shop-product pair. An ``upsert`` overwrites the stock level and threshold with its
non-null values, and inserts a missing pair only if both are set. Any other operation is a no-op. A pair's
existence is therefore determined by its latest delete or complete upsert, and each value by the latest upsert
that set it, so edits never need to be processed sequentially.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfline.operators.joins import lookup
from shelfline.operators.sequenced import (
    Sequenced,
    next_value,
    last_value,
    with_row_number,
    previous_value,
    total,
)
from shelfline.plans.replenishment import REFILL_FACTOR, apply_sales
from shelfline.plans.stock import aggregate_stock_by_pair
from shelfline.schemas import SHOP_PRODUCT_KEYS
from shelfline.sources.scratch import materialize

_UNAMBIGUOUS = "zeroifnull(stock_rows) <= 1"


def _compute_edit_effects(edits: DataFrame) -> DataFrame:
    """Add the ``is_present``, ``new_stock`` and ``new_threshold`` values set by each edit. Null means unchanged."""
    return edits.selectExpr(
        "*",
        """CASE
            WHEN op = 'delete' THEN false
            WHEN op = 'upsert' AND in_stock IS NOT NULL AND delivery_threshold IS NOT NULL THEN true
        END AS is_present""",
        "if(op = 'upsert', in_stock, NULL) AS new_stock",
        "if(op = 'upsert', delivery_threshold, NULL) AS new_threshold",
    )


def merge_edits(stock: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge edits into the stock per shop and product in ``edit_id`` order, excluding pairs with duplicate rows."""
    latest_value_exprs = (
        expr(f"max_by({name}, edit_id) FILTER (WHERE {name} IS NOT NULL) AS {name}")
        for name in ("is_present", "new_stock", "new_threshold")
    )
    last_upsert_id = expr("max(edit_id) FILTER (WHERE op = 'upsert') AS last_edit_id")
    return (
        aggregate_stock_by_pair(stock)
        .join(
            _compute_edit_effects(edits)
            .groupBy(SHOP_PRODUCT_KEYS)
            .agg(*latest_value_exprs, last_upsert_id),
            SHOP_PRODUCT_KEYS,
            "full",
        )
        .where(f"{_UNAMBIGUOUS} AND coalesce(is_present, stock_rows = 1)")
        .selectExpr(
            *SHOP_PRODUCT_KEYS,
            "coalesce(new_stock, in_stock) AS in_stock",
            "coalesce(new_threshold, delivery_threshold) AS delivery_threshold",
            "last_edit_id",
        )
    )


def with_row_ids(merged: DataFrame, stock: DataFrame) -> DataFrame:
    """Add row ids, reusing those in ``stock`` for existing pairs and numbering new pairs after its maximum id."""
    joined = materialize(
        merged.join(
            stock.groupBy(SHOP_PRODUCT_KEYS).agg(F.min("id").alias("id")),
            SHOP_PRODUCT_KEYS,
            "left",
        )
    )
    max_id = stock.selectExpr("zeroifnull(max(id))").scalar()
    new_rows = with_row_number(
        joined.where("id IS NULL"), "id", SHOP_PRODUCT_KEYS
    ).withColumn("id", col("id") + max_id)
    return (
        joined.where("id IS NOT NULL")
        .unionByName(new_rows)
        .select("id", *merged.columns)
    )


def ambiguous_stock(stock: DataFrame) -> DataFrame:
    """Return all stock rows with a duplicate shop-product key."""
    return lookup(
        stock,
        aggregate_stock_by_pair(stock).where("stock_rows > 1"),
        SHOP_PRODUCT_KEYS,
        "left_semi",
    )


def refused_edits(stock: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the edits that ``merge_edits`` cannot apply, each with a rejection ``reason``."""
    reason_sql = """CASE
        WHEN stock_rows > 1 THEN 'ambiguous_stock_row'
        WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'unknown_op'
        WHEN coalesce(was_present, stock_rows = 1) OR is_present THEN NULL
        WHEN op = 'delete' THEN 'nothing_to_delete'
        ELSE 'incomplete_insert'
    END"""
    return (
        Sequenced.of(_compute_edit_effects(edits), SHOP_PRODUCT_KEYS, ["edit_id"])
        .lookup(
            aggregate_stock_by_pair(stock).select(*SHOP_PRODUCT_KEYS, "stock_rows"),
            "left",
        )
        .running(was_present=previous_value("is_present"))
        .result()
        .select(*edits.columns, expr(reason_sql).alias("reason"))
        .where("reason IS NOT NULL")
    )


def threshold_history(stock: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of thresholds, with one row per shop, product and validity interval.

    Each row references the edits that opened and closed it. A null start means the version comes from the
    opening stock table; a null end means it is still current.
    """
    stock_by_pair = aggregate_stock_by_pair(stock)
    initial_state = stock_by_pair.selectExpr(
        *SHOP_PRODUCT_KEYS,
        "false AS is_edit",
        "0L AS edit_id",
        "true AS is_present",
        "delivery_threshold AS new_threshold",
    )
    changes = _compute_edit_effects(edits).selectExpr(
        *SHOP_PRODUCT_KEYS,
        "true AS is_edit",
        "edit_id",
        "is_present",
        "new_threshold",
        "struct(edit_id, ts) AS began",
    )
    return (
        Sequenced.of(
            changes.unionByName(initial_state, allowMissingColumns=True),
            SHOP_PRODUCT_KEYS,
            ["is_edit", "edit_id"],
        )
        .lookup(
            stock_by_pair.where("stock_rows > 1").select(SHOP_PRODUCT_KEYS), "left_anti"
        )
        .running(
            present_before=previous_value("is_present"),
            threshold_before=previous_value("new_threshold"),
            present_after=last_value("is_present"),
            threshold_after=last_value("new_threshold"),
        )
        .where(
            "NOT if(present_before, threshold_before, NULL) <=> if(present_after, threshold_after, NULL)"
        )
        .running(
            version_no=total("int(present_after)"), next=next_value("struct(began)")
        )
        .result()
        .where("present_after")
        .selectExpr(
            *SHOP_PRODUCT_KEYS,
            "version_no",
            "threshold_after AS delivery_threshold",
            "began.edit_id AS from_edit_id",
            "next.began.edit_id AS to_edit_id",
            "began.ts AS valid_from",
            "next.began.ts AS valid_to",
        )
    )


def replay_with_edits(
    sales: DataFrame,
    stock_by_pair: DataFrame,
    edits: DataFrame,
    refill_factor: int = REFILL_FACTOR,
) -> DataFrame:
    """Replay sales and edits together, starting from ``stock_by_pair``, the output of ``aggregate_stock_by_pair``.

    Each edit is applied after all sales up to and including its ``after_seq``. The result contains the sales
    that a regular replay retains plus the edits, flagged with ``is_edit``. Each row has its resulting
    ``stock_rows``, ``delivery_threshold`` and ``stock_after``.
    """
    changes = _compute_edit_effects(edits).selectExpr(
        *SHOP_PRODUCT_KEYS,
        "after_seq AS seq",
        "true AS is_edit",
        "edit_id",
        "is_present",
        "new_stock",
        "new_threshold",
    )
    events = sales.selectExpr("*", "false AS is_edit", "0L AS edit_id")
    events = events.unionByName(changes, allowMissingColumns=True)
    events_with_state = (
        Sequenced.of(events, SHOP_PRODUCT_KEYS, ["seq", "is_edit", "edit_id"])
        .lookup(stock_by_pair, "left")
        .running(
            is_present=last_value("is_present"),
            new_threshold=last_value("new_threshold"),
        )
        .with_columns(
            stock_rows=f"if({_UNAMBIGUOUS}, coalesce(int(is_present), stock_rows, 0), stock_rows)"
        )
        .with_columns(
            delivery_threshold="if(stock_rows = 1, nvl(new_threshold, delivery_threshold), NULL)"
        )
        .drop("is_present", "new_threshold")
    )
    return apply_sales(
        events_with_state, refill_factor, corrected_stock=col("new_stock"), sparse=True
    ).result()
