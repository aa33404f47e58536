"""Shared utilities for the weekly models.

Features describe each shop-product pair on an ``as_of`` date, using only earlier sales. Labels come from
the seven days starting on that date.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, lead, lit

from shelfline.schemas import SHOP_PRODUCT_KEYS
from shelfline.sources.folders import Folder
from shelfline.sources.tables import list_revisions, publish_next_revision


def get_week_boundaries(sales: DataFrame, num_weeks: int) -> list[date]:
    """Return the start dates of the last ``num_weeks`` weeks of sales, followed by the day after the last sale."""
    last_date = sales.selectExpr("coalesce(date(max(ts)), current_date())").first()[0]
    return [
        last_date + timedelta(days=1, weeks=-weeks_ago)
        for weeks_ago in range(num_weeks, -1, -1)
    ]


def to_date_array(dates: Sequence[date]) -> Column:
    return array(*(lit(value.isoformat()).cast("date") for value in dates))


def lead_one_week(column: str) -> Column:
    """Return the value of ``column`` at the shop-product pair's next ``as_of`` date."""
    return lead(column).over(Window.partitionBy(SHOP_PRODUCT_KEYS).orderBy("as_of"))


def make_sql_transformer(**columns: str) -> SQLTransformer:
    """Build a pipeline stage that adds columns from SQL expressions, so the expressions are saved with the model."""
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def fit(
    train_df: DataFrame, features: dict[str, str], estimator: Estimator
) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(
        stages=[make_sql_transformer(**features), assembler, estimator]
    ).fit(train_df)


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the model as a new revision, retaining earlier revisions."""
    publish_next_revision(Folder(spark, path), lambda folder: model.save(folder.path))


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest revision of a saved model."""
    folder = Folder(spark, path)
    revisions = list_revisions(folder)
    if not revisions:
        raise FileNotFoundError(f"no model has been saved in {path}")
    return PipelineModel.load((folder / revisions[-1].name).path)
