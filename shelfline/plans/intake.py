"""Parse raw point-of-sale JSON requests into typed sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from shelfline.functions import json_binding
from shelfline.operators.evaluation import (
    with_columns_evaluated_once,
    repartition_small_input,
)

# The fields of a request body.
_JSON_FIELDS = ["id", "shopId", "productId", "quantity", "price"]

_SALE_FIELDS = ["id", "shop_id", "product_id", "quantity", "price"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each ``body`` into sale fields, setting a ``reason`` on failure. Supports streaming input.

    The reason is the first that applies: ``malformed`` if the body is not a single strict JSON object, ``bad_id``
    if its id is not a scalar, or ``bad_number`` if a number does not fit its type. Missing numbers default to 0.
    Only rejected requests keep their body.
    """
    parsed = with_columns_evaluated_once(
        repartition_small_input(requests),
        parsed=json_binding.parse_object("body", _JSON_FIELDS),
    )
    typed = with_columns_evaluated_once(
        parsed,
        is_object=json_binding.is_object(col("parsed")),
        id=json_binding.bind_text(col("parsed.id")),
        shop_id=json_binding.bind_integer(col("parsed.shopId"), "bigint"),
        product_id=json_binding.bind_integer(col("parsed.productId"), "bigint"),
        quantity=json_binding.bind_integer(col("parsed.quantity"), "int"),
        price=json_binding.bind_double(col("parsed.price")),
    )
    reason = """CASE
        WHEN NOT is_object THEN 'malformed'
        WHEN id IS NULL THEN 'bad_id'
        WHEN shop_id IS NULL OR product_id IS NULL OR quantity IS NULL OR price IS NULL THEN 'bad_number'
    END"""
    validated = typed.select(
        *requests.columns, *_SALE_FIELDS, expr(reason).alias("reason")
    )
    return validated.withColumn("body", when(col("reason").isNotNull(), col("body")))


def get_accepted_sales(validated: DataFrame) -> DataFrame:
    """Return the sales from requests that passed validation."""
    return validated.where("reason IS NULL").select("seq", "ts", *_SALE_FIELDS)


def refused_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their original bodies."""
    return validated.where("reason IS NOT NULL").select("seq", "ts", "reason", "body")
