"""Rank sales by anomaly score relative to their shop and product baselines.

The model holds each shop-product pair's typical quantity, price and return rate, and each shop's hourly profile.
It uses medians and quartiles to stay robust to the outliers it should detect, and shrinks sparse pairs toward
their product's baseline. A sale's score is the sum of its surprisal, in nats, across all four features.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, struct

from shelfline import schemas
from shelfline.models.segments import build_hourly_profiles
from shelfline.operators.joins import lookup
from shelfline.operators.sequenced import with_row_number
from shelfline.plans.pricing import HAS_PRICE
from shelfline.schemas import SHOP_PRODUCT_KEYS
from shelfline.sources.tables import read_table, write_tables

# Both metrics are log-scaled. The minimum spread stops every discount on a fixed price from scoring as an anomaly.
_METRICS = {
    "quantity": "ln(abs(bigint(quantity)))",
    "price": f"if({HAS_PRICE}, ln(price), NULL)",
}
_MIN_SPREAD = {"quantity": 0.35, "price": 0.25}

# Weight of the product-level prior, as an equivalent number of the pair's own sales.
_PRODUCT_PRIOR_WEIGHT = 10

# The z-score assigned to a zero quantity or an invalid price.
_INVALID_VALUE_SCORE = 5


def _compute_baselines(sales: DataFrame, keys: list[str], output_col: str) -> DataFrame:
    quartiles = [
        percentile_approx(F.expr(expr), [0.25, 0.5, 0.75], 1_000).alias(metric)
        for metric, expr in _METRICS.items()
    ]
    counts = F.expr("count(*) AS sales"), F.expr("count_if(quantity < 0) AS returns")
    return sales.groupBy(keys).agg(struct(*counts, *quartiles).alias(output_col))


def pair_norms(sales: DataFrame) -> DataFrame:
    """Compute each shop-product pair's ``return_share`` and the centre and spread of its log quantity and log price."""

    def shrink_to_prior(pair_expr: str, prior_expr: str) -> str:
        weighted_sum = f"pair.sales * coalesce({pair_expr}, {prior_expr}) + {_PRODUCT_PRIOR_WEIGHT} * ({prior_expr})"
        return f"({weighted_sum}) / (pair.sales + {_PRODUCT_PRIOR_WEIGHT})"

    # Smooth toward a prior return rate of 1 in 50, which dominates until a product has a few dozen sales.
    return_share = shrink_to_prior(
        "pair.returns / pair.sales", "(product.returns + 1) / (product.sales + 50)"
    )
    columns = [f"{return_share} AS return_share"]
    for name, min_spread in _MIN_SPREAD.items():
        # The interquartile range of a normal distribution is 1.349 standard deviations.
        spreads = (
            f"({level}.{name}[2] - {level}.{name}[0]) / 1.349"
            for level in ("pair", "product")
        )
        columns.append(
            f"{shrink_to_prior(f'pair.{name}[1]', f'product.{name}[1]')} AS {name}_centre"
        )
        columns.append(
            f"greatest({shrink_to_prior(*spreads)}, {min_spread}) AS {name}_spread"
        )
    baselines = lookup(
        _compute_baselines(sales, SHOP_PRODUCT_KEYS, "pair"),
        _compute_baselines(sales, ["product_id"], "product"),
        ["product_id"],
    )
    return baselines.selectExpr(*SHOP_PRODUCT_KEYS, *columns)


def score_sales(
    sales: DataFrame, baselines: DataFrame, shop_hours: DataFrame
) -> DataFrame:
    """Add ``anomaly_score`` and its ``main_reason``. Shop-product pairs not seen in training score high."""
    surprisals = {}
    for name, expr in _METRICS.items():
        # A hyperbolic distribution: normal near the centre, with exponential tails for discounts and bulk purchases.
        z_score = f"coalesce(({expr} - {name}_centre) / {name}_spread, {_INVALID_VALUE_SCORE})"
        surprisals[name] = f"sqrt(4 + 4 * pow({z_score}, 2)) - 2"
    surprisals["hour"] = (
        "ln((array_max(profile) * sale_count + 1) / (profile[hour(ts)] * sale_count + 1))"
    )
    surprisals["return"] = "-ln(if(quantity < 0, return_share, 1 - return_share))"

    enriched_sales = lookup(
        lookup(sales, baselines, SHOP_PRODUCT_KEYS, "left"),
        shop_hours,
        ["shop_id"],
        "left",
    )
    score_columns = {
        f"{name}_surprise": F.expr(f"zeroifnull({expr})")
        for name, expr in surprisals.items()
    }
    reason_cases = " ".join(
        f"WHEN {name}_surprise THEN '{name}'" for name in surprisals
    )
    return enriched_sales.withColumns(score_columns).selectExpr(
        *sales.columns,
        "exp(quantity_centre) AS usual_quantity",
        "exp(price_centre) AS usual_price",
        f"{' + '.join(score_columns)} AS anomaly_score",
        f"CASE greatest({', '.join(score_columns)}) {reason_cases} END AS main_reason",
    )


def review_list(scored: DataFrame, size: int | None = None) -> DataFrame:
    """Assign ``review_rank`` by descending anomaly score, keeping only the top ``size`` sales if given."""
    ranked = with_row_number(
        scored.withColumn("normality", -col("anomaly_score")),
        "review_rank",
        ["normality", "seq"],
    )
    top_ranked = ranked if size is None else ranked.where(col("review_rank") <= size)
    return top_ranked.select("review_rank", *scored.columns)


def find_anomalies(
    spark: SparkSession,
    sales: str,
    output: str,
    history: str | None = None,
    size: int | None = None,
) -> dict[str, DataFrame]:
    """Fit baselines on ``history``, which defaults to ``sales``, and rank the sales by anomaly score.

    Writes the model as ``pair_norms`` and ``shop_hours``, plus ``scored_sales`` and ``review_list``, which
    ranks every sale unless limited by ``size``.
    """
    training_sales = read_table(spark, history or sales, schemas.SALES)
    tables = write_tables(
        output,
        pair_norms=pair_norms(training_sales),
        shop_hours=build_hourly_profiles(training_sales),
    )
    scored = score_sales(
        read_table(spark, sales, schemas.SALES),
        tables["pair_norms"],
        tables["shop_hours"],
    )
    tables |= write_tables(output, scored_sales=scored)
    return tables | write_tables(
        output, review_list=review_list(tables["scored_sales"], size)
    )
