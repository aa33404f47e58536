"""Models outperform their baselines on holdout data, and that data never leaks into training."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfline.models import anomalies, assortment, forecast, restock_risk
from shelfline.queries import models as queries
from shelfline.schemas import SHOP_PRODUCT_KEYS, STOCK
from shelfline.session import configured
from shelfline.sources.dataset import get_table_paths
from tests import plain
from tests.support import collect_sorted_rows


def _pair_key(row: dict) -> tuple[int, int]:
    return row["shop_id"], row["product_id"]


def _holdout_start(sales: list[dict]):
    return max(sale["ts"] for sale in sales).date() - timedelta(days=6)


def _write_sales(sales: list[dict], data_dir: str, path) -> str:
    """Write sales to Parquet using the schema of the sales log in `data_dir`."""
    pq.write_table(
        pa.Table.from_pylist(
            sales, pq.read_table(f"{data_dir}/sale_log.parquet").schema
        ),
        path,
    )
    return str(path)


@pytest.fixture
def variants(small_data, tmp_path):
    """Return paths to three sales logs: original, holdout quantities altered, and holdout week removed."""
    sales = plain.read(small_data, "sale_log")
    holdout_start = _holdout_start(sales)
    altered_sales = [
        sale | {"quantity": 77} if sale["ts"].date() >= holdout_start else sale
        for sale in sales
    ]
    training_sales = [sale for sale in sales if sale["ts"].date() < holdout_start]
    return [
        _write_sales(rows, small_data, tmp_path / f"{n}.parquet")
        for n, rows in enumerate([sales, altered_sales, training_sales])
    ]


def test_forecast_outperforms_naive_and_constant_baselines(spark, large_data, output):
    tables = forecast.train_demand_forecast(
        spark, *get_table_paths(large_data, "sale_log"), output
    )
    predicted, naive, actual = np.log1p(
        collect_sorted_rows(tables["holdout_forecasts"].drop(*SHOP_PRODUCT_KEYS))
    ).T
    errors = (
        np.mean((predicted - actual) ** 2),
        np.mean((naive - actual) ** 2),
        np.var(actual),
    )
    assert tables["holdout_errors"].first()[1:] == pytest.approx(errors)
    assert errors[0] < 0.9 * min(errors[1:])


def test_forecast_covers_every_pair_with_prior_demand(spark, any_data):
    sales = plain.read(any_data, "sale_log")
    holdout_start = _holdout_start(sales)
    weekly_units = defaultdict(lambda: defaultdict(int))
    for sale in sales:
        if sale["quantity"] > 0:
            weekly_units[_pair_key(sale)][
                (sale["ts"].date() - holdout_start).days // 7
            ] += sale["quantity"]
    expected = sorted(
        (*pair, units[-1], units[0])
        for pair, units in weekly_units.items()
        if min(units) < 0
    )
    forecast_df = queries.demand_forecast(spark, any_data)
    assert collect_sorted_rows(forecast_df.drop("forecast_units")) == expected
    assert all(
        0 <= units < float("inf")
        for (units,) in collect_sorted_rows(forecast_df, "forecast_units")
    )


def test_forecast_has_no_holdout_leakage_and_matches_saved_model(
    spark, variants, output
):
    original_path, altered_path, training_path = variants
    results = [
        forecast.train_demand_forecast(spark, path, output)["holdout_forecasts"]
        for path in (original_path, altered_path)
    ]
    results.append(
        forecast.score_demand_forecast(spark, training_path, f"{output}/model", output)[
            "forecasts"
        ]
    )
    expected, *others = (
        collect_sorted_rows(df, *SHOP_PRODUCT_KEYS, "forecast_units") for df in results
    )
    assert others == [expected, expected]


def test_restock_risk_ranks_pairs_with_orders_higher(spark, large_data, output):
    tables = restock_risk.train_restock_risk(
        spark, *get_table_paths(large_data, "sale_log", "warehouse_stock"), output
    )
    risk, did_order = np.array(
        collect_sorted_rows(tables["holdout_risks"], "risk", "did_order")
    ).T
    negative_scores = np.sort(risk[did_order == 0])
    concordant_counts = [
        np.searchsorted(negative_scores, risk[did_order == 1], side)
        for side in ("left", "right")
    ]
    assert tables["holdout_quality"].first().roc_area == pytest.approx(
        np.mean(concordant_counts) / len(negative_scores)
    )
    assert np.mean(concordant_counts) / len(negative_scores) > 0.8


def test_restock_risk_covers_every_stocked_pair(spark, any_data):
    sales = plain.read(any_data, "sale_log")
    stock = plain.read(any_data, "warehouse_stock")
    holdout_start = _holdout_start(sales)
    pairs = [_pair_key(row) for row in stock]
    pairs_with_orders = {
        _pair_key(order)
        for order in plain.replenish(sales, stock)
        if order["ts"].date() >= holdout_start
    }
    risks_df = queries.restock_risk_model(spark, any_data)
    assert collect_sorted_rows(risks_df.drop("risk")) == sorted(
        (*pair, pair in pairs_with_orders) for pair in pairs if pairs.count(pair) == 1
    )
    assert all(0 <= risk <= 1 for (risk,) in collect_sorted_rows(risks_df, "risk"))


def test_restock_risk_has_no_holdout_leakage_and_matches_saved_model(
    spark, small_data, variants, output
):
    original_path, altered_path, training_path = variants
    (stock_path,) = get_table_paths(small_data, "warehouse_stock")
    results = [
        restock_risk.train_restock_risk(spark, path, stock_path, output)[
            "holdout_risks"
        ]
        for path in (original_path, altered_path)
    ]
    results.append(
        restock_risk.score_restock_risk(
            spark, training_path, stock_path, f"{output}/model", output
        )["risks"]
    )
    expected, *others = (
        collect_sorted_rows(df, *SHOP_PRODUCT_KEYS, "risk") for df in results
    )
    assert others == [expected, expected]


@pytest.mark.parametrize("quantity", [0, 1, 10_000])
def test_weekly_models_handle_constant_sale_quantities(
    spark, small_data, tmp_path, output, quantity
):
    overrides = {"shop_id": 1, "product_id": 1, "quantity": quantity}
    sales = [sale | overrides for sale in plain.read(small_data, "sale_log")]
    sales_path = _write_sales(sales, small_data, tmp_path / "sales.parquet")
    spark.createDataFrame([(1, 1, 1, 5_000, 10)], STOCK).write.parquet(
        f"{output}/stock"
    )
    risks_df = restock_risk.train_restock_risk(
        spark, sales_path, f"{output}/stock", f"{output}/risk"
    )["holdout_risks"]
    assert collect_sorted_rows(risks_df.selectExpr("risk > 0.5", "did_order")) == [
        (quantity > 1, quantity > 1)
    ]
    assert forecast.train_demand_forecast(spark, sales_path, output)[
        "holdout_forecasts"
    ].count() == min(quantity, 1)


def test_segments_are_compact_converged_and_deterministic(spark, large_data):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for sale in plain.read(large_data, "sale_log"):
        hourly_counts[sale["shop_id"]][sale["ts"].hour] += 1
    profiles = np.array(
        [
            hourly_counts[shop] / hourly_counts[shop].sum()
            for shop in sorted(hourly_counts)
        ]
    )

    shops, _, segments, distances = np.array(
        collect_sorted_rows(queries.shop_segments(spark, large_data))
    ).T
    centroids = {
        segment: profiles[segments == segment].mean(axis=0) for segment in set(segments)
    }
    assert list(shops) == sorted(hourly_counts) and len(centroids) == 4
    assert all(segment == shops[segments == segment].min() for segment in centroids)
    assert distances == pytest.approx(
        np.min(
            [
                ((profiles - centroid) ** 2).sum(axis=1)
                for centroid in centroids.values()
            ],
            axis=0,
        )
    )
    assert distances.sum() < 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_rows(
            queries.shop_segments(spark, large_data), "shop_id", "segment_id"
        ) == list(zip(shops, segments))


def test_segment_count_does_not_exceed_distinct_profiles(spark, small_data, tmp_path):
    sale = plain.read(small_data, "sale_log")[0]
    sales = [
        sale | {"shop_id": shop, "ts": sale["ts"].replace(hour=min(shop, 2))}
        for shop in range(40)
    ]
    _write_sales(sales, small_data, tmp_path / "sale_log.parquet")
    assert collect_sorted_rows(queries.shop_segments(spark, str(tmp_path))) == [
        (shop, 1, min(shop, 2), 0) for shop in range(40)
    ]


@pytest.mark.parametrize("folds", [3, 5])
def test_recommendations_outperform_popularity_baseline(
    spark, large_data, output, folds
):
    tables = assortment.evaluate_assortment(
        spark, *get_table_paths(large_data, "sale_log"), output, folds=folds
    )
    hits = tables["holdout_hits"].first()
    assert hits.model_hits > 1.1 * hits.popularity_hits


def test_recommendations_exclude_training_pairs(spark, any_data):
    sold_pairs = {
        _pair_key(sale)
        for sale in plain.read(any_data, "sale_log")
        if sale["quantity"] > 0
    }
    training_pairs = {pair for pair in sold_pairs if sum(pair) % 5}
    recommendations = defaultdict(list)
    for shop, _, product, score, is_hit in collect_sorted_rows(
        queries.assortment_recommendations(spark, any_data)
    ):
        recommendations[shop].append((-score, product))
        assert is_hit == ((shop, product) in sold_pairs)
    for shop in {shop for shop, _ in training_pairs}:
        candidates = {
            product
            for _, product in training_pairs
            if (shop, product) not in training_pairs
        }
        recommended = {product for _, product in recommendations[shop]}
        assert recommended <= candidates and len(recommended) == len(
            recommendations[shop]
        ) == min(10, len(candidates))
        assert recommendations[shop] == sorted(recommendations[shop])


def test_injected_anomalies_in_holdout_are_flagged_for_review(
    spark, large_data, tmp_path, output
):
    sales = plain.read(large_data, "sale_log")
    history = sales[:-20_000]
    holdout = sales[-20_000:]
    known_pairs = {_pair_key(sale) for sale in history}
    normal_sales = [
        sale
        for sale in holdout
        if 1 < sale["quantity"] < 20
        and sale["price"] > 0
        and _pair_key(sale) in known_pairs
    ]
    # Simulate data entry errors: two extra digits in a quantity or price.
    injected_errors = {}
    for sale, field in zip(normal_sales[::100], ["quantity", "price"] * 30):
        sale[field] *= 100
        injected_errors[sale["seq"]] = field
    paths = [
        _write_sales(rows, large_data, tmp_path / name)
        for name, rows in (("unseen", holdout), ("history", history))
    ]
    review_df = anomalies.find_anomalies(
        spark, paths[0], output, history=paths[1], size=300
    )["review_list"]
    assert len(
        set(collect_sorted_rows(review_df, "seq", "main_reason"))
        & injected_errors.items()
    ) >= 0.95 * len(injected_errors)


def test_anomaly_scores_are_finite_for_edge_case_sales(spark, odd_data):
    ranks, scores = np.array(
        collect_sorted_rows(
            queries.sale_anomaly_model(spark, odd_data), "review_rank", "anomaly_score"
        )
    ).T
    assert list(ranks) == list(range(1, 901))
    assert np.isfinite(scores).all() and (np.diff(scores) <= 0).all()


def test_anomaly_ranking_includes_every_sale(spark, small_data):
    ranks = collect_sorted_rows(
        queries.sale_anomaly_model(spark, small_data), "review_rank"
    )
    assert ranks == [
        (rank,) for rank, _ in enumerate(plain.read(small_data, "sale_log"), start=1)
    ]
