"""Cluster shops into segments by their hourly sales distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shelfline import schemas
from shelfline.sources.scratch import cached, materialize
from shelfline.sources.tables import read_table, write_tables

_HOURS = range(24)
_SHOPS_PER_TASK = 100_000


def cluster_shops(
    profiles: DataFrame, num_clusters: int, num_runs: int = 3
) -> DataFrame:
    """Add a ``cluster`` column by running k-means to convergence on each shop's ``profile``.

    Keeps the best of ``num_runs`` seeded runs. K-means samples its initial centroids per partition, so the
    shops are partitioned and sorted deterministically to make the clusters reproducible.
    """
    shops = materialize(profiles)
    num_partitions = 2 + shops.count() // _SHOPS_PER_TASK
    partitioned = shops.repartition(num_partitions, "shop_id").sortWithinPartitions(
        "shop_id"
    )
    with cached(
        partitioned.withColumn("features", array_to_vector(col("profile")))
    ) as features_df:
        if num_clusters < 2 or features_df.isEmpty():
            return shops.withColumn("cluster", lit(0))
        kmeans = KMeans(
            k=num_clusters,
            predictionCol="cluster",
            initSteps=num_clusters,
            tol=0,
            maxIter=1_000,
        )
        models = [kmeans.setSeed(seed).fit(features_df) for seed in range(num_runs)]
        best_model = min(
            models,
            key=lambda model: (
                model.summary.clusterSizes.count(0),
                model.summary.trainingCost,
            ),
        )
        return materialize(best_model.transform(features_df).drop("features"))


def build_hourly_profiles(sales: DataFrame) -> DataFrame:
    """Compute each shop's ``sale_count`` and ``profile``: the fraction of its sales in each hour of the day."""
    counts_sql = ", ".join(f"sum(if(hour = {hour}, count, 0))" for hour in _HOURS)
    return (
        sales.groupBy("shop_id", F.hour("ts").alias("hour"))
        .count()
        .groupBy("shop_id")
        .agg(expr("sum(count) AS sale_count"), expr(f"array({counts_sql}) AS counts"))
        .selectExpr(
            "shop_id",
            "sale_count",
            "transform(counts, sales -> sales / sale_count) AS profile",
        )
    )


def segment_shops(
    spark: SparkSession, sales: str, output: str, segments: int = 4
) -> dict[str, DataFrame]:
    """Group shops with similar hourly sales profiles for dispatch shift planning.

    Writes each segment's centroid to ``segment_profiles``, and each shop's segment and squared distance
    from its centroid to ``shop_segments``. A segment's ID is its lowest shop ID.
    """
    clustered = cluster_shops(
        build_hourly_profiles(read_table(spark, sales, schemas.SALES)), segments
    )
    centroids = clustered.groupBy("cluster").agg(
        expr("min(shop_id) AS segment_id"),
        expr("count(*) AS shop_count"),
        expr(
            f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)}) AS mean_profile"
        ),
    )
    tables = write_tables(output, segment_profiles=centroids)
    squared_diffs = "zip_with(profile, mean_profile, (own, mean) -> pow(own - mean, 2))"
    assignments = clustered.join(tables["segment_profiles"], "cluster").selectExpr(
        "shop_id",
        "sale_count",
        "segment_id",
        f"reduce({squared_diffs}, 0D, (a, b) -> a + b) AS squared_distance",
    )
    return tables | write_tables(output, shop_segments=assignments)
