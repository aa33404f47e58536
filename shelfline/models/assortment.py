"""Recommend products that a shop does not sell but similar shops do.

Shops are clustered by hourly sales profile, a proxy for customer type. Clustering by assortment would group
shops by their missing products, which are what the model needs to find. A product's score is the fraction of
shops in the cluster that sell it, shrunk toward the chain-wide fraction. Products are ranked once per cluster,
which avoids scoring every shop against the whole catalogue.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, lit

from shelfline import schemas
from shelfline.models.segments import cluster_shops, build_hourly_profiles
from shelfline.operators.joins import lookup
from shelfline.operators.reductions import top_per_key
from shelfline.operators.sequenced import with_row_number
from shelfline.schemas import SHOP_PRODUCT_KEYS
from shelfline.sources.scratch import materialize
from shelfline.sources.tables import read_table, write_tables

# Weight of the chain-wide prior, as an equivalent number of the cluster's own shops.
_CHAIN_PRIOR_WEIGHT = 10


def get_sold_pairs(sales: DataFrame) -> DataFrame:
    return sales.where("quantity > 0").select(SHOP_PRODUCT_KEYS).distinct()


def recommend(sales: DataFrame, size: int = 10, clusters: int = 4) -> DataFrame:
    """Return the top ``size`` products that each shop does not sell. With one cluster, ranks by overall popularity."""
    pairs = materialize(get_sold_pairs(sales))
    shops = pairs.groupBy("shop_id").agg(count("*").alias("range_size"))
    if clusters > 1:
        shop_clusters = cluster_shops(
            build_hourly_profiles(sales.where("quantity > 0")), clusters
        )
        shops = shops.join(shop_clusters.select("shop_id", "cluster"), "shop_id")
    else:
        shops = shops.withColumn("cluster", lit(0))

    # The top range_size + size ranks leave enough candidates after excluding the products a shop already sells.
    shop_ranks = shops.selectExpr(
        "shop_id", "cluster", f"explode(sequence(1L, range_size + {size})) AS place"
    )
    candidates = shop_ranks.join(
        _rank_products(pairs, shops, clusters), ["cluster", "place"]
    ).join(pairs, SHOP_PRODUCT_KEYS, "left_anti")
    top_products = top_per_key(candidates, ["shop_id"], ["place"], size, "product_rank")
    return top_products.select("shop_id", "product_rank", "product_id", "score")


def _rank_products(pairs: DataFrame, shops: DataFrame, clusters: int) -> DataFrame:
    """Compute each product's ``score`` and rank (``place``) in every cluster."""
    seller_counts = (
        lookup(pairs, shops, ["shop_id"]).groupBy("product_id", "cluster").count()
    )
    product_stats = seller_counts.groupBy("product_id").agg(
        expr("sum(count) AS chain_sellers"),
        expr("map_from_entries(collect_list(struct(cluster, count))) AS sellers"),
    )
    cluster_sellers = "zeroifnull(try_element_at(sellers, cluster))"
    scores = (
        product_stats.withColumn("cluster", explode(lit(list(range(clusters)))))
        .transform(
            lookup,
            shops.groupBy("cluster").agg(count("*").alias("cluster_shops")),
            ["cluster"],
        )
        .withColumn(
            "chain_share", col("chain_sellers") / shops.groupBy().count().scalar()
        )
        .selectExpr(
            "cluster",
            "product_id",
            f"({cluster_sellers} + {_CHAIN_PRIOR_WEIGHT} * chain_share) / (cluster_shops + {_CHAIN_PRIOR_WEIGHT}) AS score",
        )
    )
    scores_with_sort_key = materialize(scores).withColumn("best_first", -col("score"))
    return with_row_number(
        scores_with_sort_key, "place", ["best_first", "product_id"], ["cluster"]
    )


def in_test_fold(folds: int) -> Column:
    """Return a predicate for the holdout pairs: a deterministic fold spread across all shops and products."""
    return expr(
        f"pmod(pmod(shop_id, {folds}) + pmod(product_id, {folds}), {folds}) = 0"
    )


def evaluate_assortment(
    spark: SparkSession,
    sales: str,
    output: str,
    size: int = 10,
    clusters: int = 4,
    folds: int = 5,
) -> dict[str, DataFrame]:
    """Hold out one fold of the sold shop-product pairs and count how many the recommendations recover.

    Writes ``holdout_recommendations``, and ``holdout_hits`` for both the model and a popularity baseline.
    """
    sales_df = read_table(spark, sales, schemas.SALES)
    training_sales = sales_df.where(~in_test_fold(folds))
    holdout_pairs = get_sold_pairs(sales_df.where(in_test_fold(folds))).withColumn(
        "is_hit", lit(True)
    )

    def flag_hits(recommendations: DataFrame) -> DataFrame:
        flagged = recommendations.join(holdout_pairs, SHOP_PRODUCT_KEYS, "left").fillna(
            {"is_hit": False}
        )
        return flagged.select(*recommendations.columns, "is_hit")

    tables = write_tables(
        output,
        holdout_recommendations=flag_hits(recommend(training_sales, size, clusters)),
    )
    popularity_hits = (
        flag_hits(recommend(training_sales, size, clusters=1))
        .selectExpr("count_if(is_hit)")
        .scalar()
    )
    hits = tables["holdout_recommendations"].selectExpr(
        "count_if(is_hit) AS model_hits"
    )
    return tables | write_tables(
        output, holdout_hits=hits.withColumn("popularity_hits", popularity_hits)
    )


def recommend_assortment(
    spark: SparkSession, sales: str, output: str, size: int = 10, clusters: int = 4
) -> dict[str, DataFrame]:
    """Train on all sales and write ``recommendations``: the products that each shop should add."""
    sales_df = read_table(spark, sales, schemas.SALES)
    return write_tables(output, recommendations=recommend(sales_df, size, clusters))
