"""Queries that train models on sales and return their results on holdout data."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.models.anomalies import find_anomalies
from shelfline.models.assortment import evaluate_assortment
from shelfline.models.forecast import train_demand_forecast
from shelfline.models.restock_risk import train_restock_risk
from shelfline.models.segments import segment_shops
from shelfline.queries.running import run_job


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast for the log's final week, alongside prior-week and actual sales."""
    return run_job(train_demand_forecast, spark, data_dir, "sale_log")[
        "holdout_forecasts"
    ]


def restock_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted restock risk and actual outcome per stocked shop-product pair for the log's final week."""
    return run_job(train_restock_risk, spark, data_dir, "sale_log", "warehouse_stock")[
        "holdout_risks"
    ]


def shop_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shops into four segments by hourly sales profile."""
    return run_job(segment_shops, spark, data_dir, "sale_log", segments=4)[
        "shop_segments"
    ]


def assortment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products for each shop to add, flagging those in the holdout set."""
    return run_job(evaluate_assortment, spark, data_dir, "sale_log", size=10)[
        "holdout_recommendations"
    ]


def sale_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sales from most to least anomalous, with the most anomalous feature of each."""
    return run_job(find_anomalies, spark, data_dir, "sale_log")["review_list"]
