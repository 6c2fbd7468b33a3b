"""Customer clustering with k-means."""

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, log1p

from stockpot.errors import VerificationError
from stockpot.runtime import materialize
from stockpot.shop.customers import build_customer_activity
from stockpot.shop.features import account_age_days
from stockpot.shop.sources import AS_OF, open_catalog
from stockpot.sources.models import SavedModel

NUM_CLUSTERS = 5
FEATURE_COLUMNS = ["account_age_days", "log_orders", "log_revenue"]

_KMEANS_INIT_STEPS = (2, 10, 30)


def build_cluster_features(customers: DataFrame, as_of: datetime.date) -> DataFrame:
    """Compute `FEATURE_COLUMNS` for customers with a known account age. Log scaling limits the effect of outliers."""
    metrics = customers.select(
        "customer_id", account_age_days(as_of), "total_orders", "lifetime_revenue"
    )
    return metrics.filter(col("account_age_days").isNotNull()).withColumns(
        {
            "log_orders": log1p("total_orders"),
            "log_revenue": log1p(greatest("lifetime_revenue", lit(0))),
        }
    )


def train_cluster_model(
    features: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> PipelineModel:
    """Fit a pipeline that standardizes the features and clusters them with k-means.

    Retries with more initialization steps if a cluster is empty, which can happen when most points are identical.
    """
    for steps in _KMEANS_INIT_STEPS:
        stages = [
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="point"),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
            KMeans(
                k=num_clusters,
                initSteps=steps,
                seed=steps,
                tol=0.01,
                maxIter=50,
                predictionCol="cluster_id",
            ),
        ]
        model = Pipeline(stages=stages).fit(features)
        if (
            sum(size > 0 for size in model.stages[-1].summary.clusterSizes)
            == num_clusters
        ):
            return model
    raise VerificationError(f"k-means did not find {num_clusters} clusters")


def customer_clusters(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = AS_OF,
) -> DataFrame:
    """Train and save a new version of the clustering model, and use it to assign customers to clusters.

    The cluster count is capped at the number of distinct feature vectors. Training is skipped with fewer than two.
    """
    catalog = open_catalog(spark, source_dir, output_dir)
    features = materialize(
        build_cluster_features(build_customer_activity(catalog, as_of), as_of)
    )
    num_clusters = (
        features.select(FEATURE_COLUMNS).distinct().limit(NUM_CLUSTERS).count()
    )
    if num_clusters < 2:
        clustered = features.withColumn("cluster_id", lit(0))
    else:
        saved_model = SavedModel(spark, catalog.folder("models/customer_clusters"))
        clustered = saved_model.load(
            saved_model.save(train_cluster_model(features, num_clusters))
        ).transform(features)
    return clustered.select(
        "customer_id",
        "account_age_days",
        "total_orders",
        "lifetime_revenue",
        "cluster_id",
    )
