"""Forecast next week's demand for each shop-product pair.

A single global linear model predicts log demand from each pair's history. Most pairs are too sparse for a
separate model, and the log transform keeps data entry errors in quantities from dominating the fit.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, explode, expr, greatest, lit, log1p

from shelfline import schemas
from shelfline.models import weeks
from shelfline.plans.demand import daily_demand
from shelfline.schemas import SHOP_PRODUCT_KEYS
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import read_table, write_tables

_FEATURES = {
    "last_week": "log1p(naive_units)",
    "typical_week": "weekly_logs / weeks",
    "selling_share": "selling_weeks / weeks",
    "frequency": "log1p(demand_days / weeks)",
    "steady_rate": "log1p(demand_days / weeks * exp(daily_logs / demand_days))",
}


def build_demand_history(sales: DataFrame, as_of: Sequence[date]) -> DataFrame:
    """Aggregate each pair's demand before each ``as_of`` date. Pairs with no earlier demand are omitted."""
    first_date = sales.selectExpr("date(min(ts))").scalar()
    return (
        daily_demand(sales)
        .repartition(*SHOP_PRODUCT_KEYS)
        .withColumn("as_of", explode(weeks.to_date_array(as_of)))
        .where("sale_date < as_of")
        .groupBy(
            *SHOP_PRODUCT_KEYS,
            "as_of",
            expr("(datediff(as_of, sale_date) - 1) DIV 7 AS weeks_back"),
        )
        .agg(
            expr("sum(units) AS units"),
            expr("count(*) AS days"),
            expr("sum(ln(units)) AS logs"),
        )
        .groupBy(*SHOP_PRODUCT_KEYS, "as_of")
        .agg(
            expr("sum(if(weeks_back = 0, units, 0)) AS naive_units"),
            expr("sum(log1p(units)) AS weekly_logs"),
            expr("count(*) AS selling_weeks"),
            expr("sum(days) AS demand_days"),
            expr("sum(logs) AS daily_logs"),
        )
        .withColumn("weeks", greatest(datediff("as_of", first_date) / 7, lit(1.0)))
    )


def fit_forecaster(training_df: DataFrame) -> PipelineModel:
    """Fit on histories labeled with ``actual_units``. Falls back to predicting ``typical_week`` if there are none."""
    if training_df.isEmpty():
        return PipelineModel(
            [weeks.make_sql_transformer(prediction=_FEATURES["typical_week"])]
        )
    estimator = LinearRegression(solver="normal", regParam=1e-3)
    return weeks.fit(
        training_df.withColumn("label", log1p("actual_units")), _FEATURES, estimator
    )


def forecast(model: PipelineModel, histories: DataFrame) -> DataFrame:
    """Add ``forecast_units``, rounded to hide floating-point noise from nondeterministic summation order."""
    units = expr("round(expm1(least(greatest(prediction, 0), ln(9e18))), 4)")
    return model.transform(histories).select(
        *histories.columns, units.alias("forecast_units")
    )


def holdout_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean squared log error of the model, the naive last-week baseline and the best constant baseline."""
    return forecasts.selectExpr(
        "count(*) AS pair_count",
        "avg(pow(log1p(forecast_units) - log1p(actual_units), 2)) AS model_error",
        "avg(pow(log1p(naive_units) - log1p(actual_units), 2)) AS naive_error",
        "var_pop(log1p(actual_units)) AS constant_error",
    )


def train_demand_forecast(
    spark: SparkSession, sales: str, output: str, training_weeks: int = 2
) -> dict[str, DataFrame]:
    """Train the weekly demand model and evaluate it on a holdout of the last seven days.

    Saves the ``model`` and writes ``holdout_forecasts`` and ``holdout_errors``.
    """
    sales_df = read_table(spark, sales, schemas.SALES)
    boundaries = weeks.get_week_boundaries(sales_df, training_weeks + 1)
    holdout_start = lit(boundaries[-2].isoformat())
    histories = build_demand_history(sales_df, boundaries).withColumn(
        "actual_units", weeks.lead_one_week("naive_units")
    )
    histories = materialize(histories.where(col("as_of") <= holdout_start))

    model = fit_forecaster(histories.where(col("as_of") < holdout_start))
    weeks.save_model(spark, model, f"{output}/model")
    holdout_forecasts = forecast(model, histories.where(col("as_of") == holdout_start))
    holdout_forecasts = holdout_forecasts.select(
        *SHOP_PRODUCT_KEYS, "forecast_units", "naive_units", "actual_units"
    )
    tables = write_tables(output, holdout_forecasts=holdout_forecasts)
    return tables | write_tables(
        output, holdout_errors=holdout_errors(tables["holdout_forecasts"])
    )


def score_demand_forecast(
    spark: SparkSession, sales: str, model: str, output: str
) -> dict[str, DataFrame]:
    """Load a saved model and write ``forecasts`` for the week after the sales data ends."""
    sales_df = read_table(spark, sales, schemas.SALES)
    scored = forecast(
        weeks.load_model(spark, model),
        build_demand_history(sales_df, weeks.get_week_boundaries(sales_df, 0)),
    )
    return write_tables(
        output, forecasts=scored.select(*SHOP_PRODUCT_KEYS, "as_of", "forecast_units")
    )
