"""Predict which shops and products will raise a restock order in the coming week.

A logistic regression model compares the stock remaining above the reorder threshold with each shop-product
pair's sales volume, sales frequency and order rate.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, expr, greatest, lit

from shelfline import schemas
from shelfline.models import weeks
from shelfline.operators.sequenced import Sequenced, total
from shelfline.plans.replenishment import apply_sales, sequence_stocked_sales
from shelfline.plans.stock import get_stocked_pairs
from shelfline.schemas import SHOP_PRODUCT_KEYS
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import read_table, write_tables

_HEADROOM = "greatest(closing_units - delivery_threshold, 0)"
_WEEKLY_UNITS = "sale_count / weeks * exp(size_logs / greatest(sale_count, 1))"
_FEATURES = {
    "pressure": f"greatest(ln(0.1 + {_WEEKLY_UNITS}) - log1p({_HEADROOM}), -6)",
    "frequency": "log1p(sale_count / weeks)",
    "order_rate": "log1p(order_count / weeks)",
    "has_sold": "double(sale_count > 0)",
}


def compute_stock_positions(
    sales: DataFrame, stock: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute each stocked pair's position on each date by replaying only the sales before that date."""
    stocked_sales = sequence_stocked_sales(sales, stock, "ts", forks=len(as_of_dates))
    prior_sales = stocked_sales.fork("as_of", weeks.to_date_array(as_of_dates)).where(
        "date(ts) < as_of"
    )
    sales_stats = (
        apply_sales(prior_sales)
        .result()
        .groupBy(*SHOP_PRODUCT_KEYS, "as_of")
        .agg(
            expr("sum(stock_after - stock_before) AS change"),
            expr("count_if(quantity > 0) AS sale_count"),
            expr("sum(ln(greatest(quantity, 1))) AS size_logs"),
            expr("count(order_qty) AS order_count"),
            expr(
                "count(order_qty) FILTER (WHERE date(ts) >= as_of - 7) AS recent_orders"
            ),
        )
    )
    first_date = sales.selectExpr("date(min(ts))").scalar()
    return (
        get_stocked_pairs(stock)
        .withColumn("as_of", explode(weeks.to_date_array(as_of_dates)))
        .join(sales_stats, [*SHOP_PRODUCT_KEYS, "as_of"], "left")
        .fillna(0)
        .withColumn("closing_units", expr("in_stock + change"))
        .withColumn("weeks", greatest(datediff("as_of", first_date) / 7, lit(1.0)))
    )


def fit_risk_model(train_df: DataFrame) -> PipelineModel:
    """Fit on positions labelled with ``did_order``. If there are none, fall back to a sigmoid of ``pressure``."""
    if train_df.isEmpty():
        return PipelineModel(
            [
                weeks.make_sql_transformer(
                    prediction=f"1 / (1 + exp(-{_FEATURES['pressure']}))"
                )
            ]
        )
    # With so few features, Newton's method needs far fewer passes over the data than gradient-based solvers.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, maxIter=10
    )
    return weeks.fit(
        train_df.withColumn("label", col("did_order").cast("double")),
        _FEATURES,
        estimator,
    )


def predict_restock_risk(model: PipelineModel, positions: DataFrame) -> DataFrame:
    """Add a ``risk`` column, rounded to mask floating-point noise from nondeterministic summation order."""
    return model.transform(positions).select(
        *positions.columns, F.round("prediction", 6).alias("risk")
    )


def holdout_quality(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC, with ties counting half, and the Brier score."""
    label_counts = predictions.groupBy("risk").agg(
        expr("count_if(did_order) AS ordered"), expr("count_if(NOT did_order) AS quiet")
    )
    cumulative_counts = (
        Sequenced.of(label_counts, [], ["risk"])
        .running(quiet_so_far=total("quiet"))
        .result()
    )
    return cumulative_counts.selectExpr(
        "sum(ordered) AS ordering_pairs",
        "sum(quiet) AS quiet_pairs",
        "try_divide(sum(ordered * (quiet_so_far - quiet / 2)), double(sum(ordered)) * sum(quiet)) AS roc_area",
        "sum(ordered * pow(1 - risk, 2) + quiet * pow(risk, 2)) / sum(ordered + quiet) AS brier_score",
    )


def train_restock_risk(
    spark: SparkSession, sales: str, stock: str, output: str
) -> dict[str, DataFrame]:
    """Train a model to predict which pairs order within a week, holding out the last seven days for evaluation.

    Saves the ``model`` and writes ``holdout_risks`` and ``holdout_quality``.
    """
    sales_df = read_table(spark, sales, schemas.SALES)
    boundaries = weeks.get_week_boundaries(sales_df, 2)
    holdout_start = lit(boundaries[-2].isoformat())
    positions = compute_stock_positions(
        sales_df, read_table(spark, stock, schemas.STOCK), boundaries
    )
    positions = positions.withColumn(
        "did_order", weeks.lead_one_week("recent_orders") > 0
    )
    positions = materialize(positions.where(col("as_of") <= holdout_start))

    model = fit_risk_model(positions.where(col("as_of") < holdout_start))
    weeks.save_model(spark, model, f"{output}/model")
    predictions = predict_restock_risk(
        model, positions.where(col("as_of") == holdout_start)
    )
    tables = write_tables(
        output,
        holdout_risks=predictions.select(*SHOP_PRODUCT_KEYS, "risk", "did_order"),
    )
    return tables | write_tables(
        output, holdout_quality=holdout_quality(tables["holdout_risks"])
    )


def score_restock_risk(
    spark: SparkSession, sales: str, stock: str, model: str, output: str
) -> dict[str, DataFrame]:
    """Score the week after the sales log ends with a saved model and write the ``risks`` table."""
    sales_df = read_table(spark, sales, schemas.SALES)
    positions = compute_stock_positions(
        sales_df,
        read_table(spark, stock, schemas.STOCK),
        weeks.get_week_boundaries(sales_df, 0),
    )
    predictions = predict_restock_risk(weeks.load_model(spark, model), positions)
    return write_tables(
        output, risks=predictions.select(*SHOP_PRODUCT_KEYS, "as_of", "risk")
    )
