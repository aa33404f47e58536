"""Test JSON ingestion against Python's standard-library JSON parser."""

import random
from datetime import timedelta
from itertools import groupby

import pytest

from shelfline import schemas
from shelfline.plans.intake import (
    get_accepted_sales,
    refused_requests,
    validate_requests,
)
from shelfline.queries.dispatch import sales_to_dispatch
from shelfline.queries.intake import intake_rejects, sales_intake, stream_sales_intake
from shelfline.sources.scratch import cached
from tests import made_up, plain
from tests.support import assert_same_rows, collect_sorted_rows


def _to_tuples(records: list[dict]) -> list[tuple]:
    return [tuple(record.values()) for record in records]


@pytest.mark.parametrize(
    ("body", "outcome"),
    [
        (
            '{"id":"t1","shopId":1,"productId":2,"quantity":150,"price":2.5}',
            ("t1", 1, 2, 150, 2.5),
        ),
        ('{"id":"a"}', ("a", 0, 0, 0, 0.0)),
        ('{"id":7.50,"quantity":"3"}', ("7.50", 0, 0, 3, 0.0)),
        ('{"id":"a","quantity":2.9,"x":1}', ("a", 0, 0, 2, 0.0)),
        ('{"shopId":1}', ("bad_id",)),
        ('{"id":"a","quantity":3000000000}', ("bad_number",)),
        ("{bad", ("malformed",)),
    ],
)
def test_validates_single_request(spark, body, outcome):
    request_df = spark.createDataFrame([(1, None, body)], schemas.SALE_REQUESTS)
    *sale, reason = validate_requests(request_df).drop(*request_df.columns).first()
    assert ((reason,) if reason else tuple(sale)) == outcome


def test_every_request_is_accepted_or_rejected(spark, any_data):
    sales, rejected = plain.intake(plain.read(any_data, "sale_requests"))
    assert collect_sorted_rows(intake_rejects(spark, any_data)) == rejected
    assert collect_sorted_rows(sales_intake(spark, any_data)) == _to_tuples(sales)
    assert collect_sorted_rows(stream_sales_intake(spark, any_data)) == _to_tuples(
        sales
    )


def test_fuzzed_bodies_match_reference_parser(spark):
    # Fuzz the synthetic request bodies by randomly inserting, replacing and deleting characters.
    rng = random.Random(4)
    tokens = [*'{}[]":,\\ \n-.e01', "", "", "null", '"id":', '"price":', "\\u00e9"]
    requests = []
    for seq in range(20_000):
        body = rng.choice(made_up.REQUEST_BODIES[2:])
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(body))
            body = (
                body[:position]
                + rng.choice(tokens)
                + body[position + rng.randint(0, 1) :]
            )
        requests.append({"seq": seq, "ts": None, "body": body})
    sales, rejected = plain.intake(requests)
    with cached(
        validate_requests(
            spark.createDataFrame(_to_tuples(requests), schemas.SALE_REQUESTS)
        )
    ) as validated_df:
        assert_same_rows(refused_requests(validated_df).drop("ts"), rejected)
        assert_same_rows(get_accepted_sales(validated_df), _to_tuples(sales))


def test_large_bodies_are_fully_parsed(spark):
    padding = '"note":"' + 'x\\"' * 200_000 + '","tags":[' + '{"a":1},' * 50_000 + "0]"
    request_df = spark.createDataFrame(
        [(1, None, "{" + padding + ',"id":"last"}')], schemas.SALE_REQUESTS
    )
    assert collect_sorted_rows(validate_requests(request_df), "id", "reason") == [
        ("last", None)
    ]


def test_sales_to_dispatch_batches_orders_by_shop_and_window(spark, any_data):
    def get_batch_key(order):
        minute_start = order["ts"].replace(second=0, microsecond=0)
        return order["shop_id"], minute_start - timedelta(
            minutes=minute_start.minute % 5
        )

    expected = [
        (*batch_key, line_no, order["seq"], order["product_id"], order["quantity"])
        for batch_key, orders in groupby(
            sorted(plain.orders_from_requests(any_data), key=get_batch_key),
            key=get_batch_key,
        )
        for line_no, order in enumerate(orders, start=1)
    ]
    assert collect_sorted_rows(sales_to_dispatch(spark, any_data)) == expected
