"""Validate and load the stock table, and build lookups keyed by shop and product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from shelfline.operators.evaluation import with_columns_evaluated_once
from shelfline.operators.joins import lookup
from shelfline.operators.sequenced import with_row_number
from shelfline.schemas import SHOP_PRODUCT_KEYS

_UPLOAD_TYPES = {
    "shop_id": "bigint",
    "product_id": "bigint",
    "in_stock": "int",
    "delivery_threshold": "int",
}


def aggregate_stock_by_pair(stock: DataFrame) -> DataFrame:
    """Aggregate by shop and product, counting ``stock_rows``. Stock and threshold are null for duplicate keys."""
    return stock.groupBy(SHOP_PRODUCT_KEYS).agg(
        count("*").alias("stock_rows"),
        F.expr("if(count(*) = 1, bigint(min(in_stock)), NULL) AS in_stock"),
        F.expr("if(count(*) = 1, min(delivery_threshold), NULL) AS delivery_threshold"),
    )


def get_stocked_pairs(stock: DataFrame) -> DataFrame:
    """Return shop-product pairs with exactly one stock row. Sales can only be applied to these pairs."""
    return aggregate_stock_by_pair(stock).where("stock_rows = 1").drop("stock_rows")


def validate_upload(upload: DataFrame) -> DataFrame:
    """Cast the string columns of an opening stock upload and add a rejection ``reason`` to invalid lines.

    The first valid line per shop and product is accepted. Later ones are rejected as ``duplicate_key`` and
    reference the accepted line in ``loaded_line_no``.
    """
    values_sql = f"array({', '.join(f'trim({name})' for name in _UPLOAD_TYPES)})"
    cast_exprs = [
        f"try_cast(trim({name}) AS {data_type})"
        for name, data_type in _UPLOAD_TYPES.items()
    ]
    error_sql = rf"""CASE
        WHEN exists({values_sql}, value -> value IS NULL OR value = '') THEN 'missing'
        WHEN exists({values_sql}, value -> NOT value RLIKE r'\A[+-]?[0-9]+\z') THEN 'not_integer'
        WHEN exists(array({", ".join(cast_exprs)}), value -> value IS NULL) THEN 'out_of_range'
    END"""
    lines = with_columns_evaluated_once(
        upload, fault=F.expr(error_sql), as_uploaded=struct(*_UPLOAD_TYPES)
    ).withColumns(
        {
            name: F.expr(f"if(fault IS NULL, {expr}, NULL)")
            for name, expr in zip(_UPLOAD_TYPES, cast_exprs)
        }
    )
    first_lines = (
        lines.where("fault IS NULL")
        .groupBy(SHOP_PRODUCT_KEYS)
        .agg(F.min("line_no").alias("first_line_no"))
    )
    return lookup(lines, first_lines, SHOP_PRODUCT_KEYS, "left").selectExpr(
        "line_no",
        *_UPLOAD_TYPES,
        "if(first_line_no < line_no, 'duplicate_key', fault) AS reason",
        "nullif(first_line_no, line_no) AS loaded_line_no",
        "as_uploaded",
    )


def build_stock_from_upload(validated_upload: DataFrame) -> DataFrame:
    """Build stock rows from the accepted upload lines, assigning sequential ids from 1 in line order."""
    valid_lines = validated_upload.where("reason IS NULL").select(
        "line_no", *_UPLOAD_TYPES
    )
    return with_row_number(valid_lines, "id", ["line_no"]).select(
        "id", *valid_lines.columns
    )


def refused_lines(validated_upload: DataFrame) -> DataFrame:
    """Return the rejected upload lines with their raw values."""
    return validated_upload.where("reason IS NOT NULL").select(
        "line_no", "reason", "loaded_line_no", "as_uploaded"
    )
