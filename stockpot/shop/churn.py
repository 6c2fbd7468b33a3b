"""Feature engineering, training and scoring for the customer churn model."""

import datetime
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    pmod,
    upper,
    xxhash64,
)

from stockpot.functions.columns import first_matching_label, alias_columns
from stockpot.shop.features import TRAINING_FOLDER
from stockpot.shop.sources import AS_OF, open_catalog
from stockpot.sources.catalog import Catalog
from stockpot.sources.datasets import Dataset
from stockpot.sources.models import SavedModel

log = logging.getLogger(__name__)

# Hold out roughly 1 in N labelled customers as the test set.
TEST_SPLIT_MODULUS = 5
REGULARIZATION = 0.02
_NON_FEATURE_COLUMNS = ("customer_id", "data_split", "label")


def _log_scale(column: Column | str) -> Column:
    """Return ln(1 + column), treating null and negative values as 0."""
    return log1p(greatest(column, lit(0)))


def churn_features(catalog: Catalog, as_of: datetime.date) -> DataFrame:
    """Build one row per customer with the `label`, the `data_split` and non-null numeric features."""
    orders = (
        catalog.read("erp_orders")
        .filter(col("order_date") < as_of)
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"),
            F.sum("total_amount").alias("revenue"),
            F.max("order_date").alias("last_order"),
        )
    )
    sessions = catalog.read("web_sessions").filter(col("session_date") < as_of)
    visits = sessions.groupBy(col("user_id").alias("customer_id")).agg(
        count("*").alias("visits")
    )

    def days_since(date_column: str) -> Column:
        return datediff(lit(as_of), col(date_column).cast("date"))

    features = {
        "years_since_login": greatest(days_since("last_login"), lit(0)) / 365,
        "log_days_since_login": _log_scale(days_since("last_login")),
        "never_logged_in": col("last_login").isNull(),
        "log_account_age": _log_scale(days_since("created_date")),
        "log_days_since_order": _log_scale(days_since("last_order")),
        "never_ordered": col("orders").isNull(),
        "log_orders": _log_scale("orders"),
        "log_revenue": _log_scale("revenue"),
        "log_visits": _log_scale("visits"),
        "log_loyalty_points": _log_scale("loyalty_points"),
        "is_vip": col("is_vip").eqNullSafe(True),
        "is_active": upper("status").eqNullSafe("A"),
    }
    # Hash the customer ID so that the train/test split is deterministic and independent of the label value.
    is_test = pmod(xxhash64("customer_id"), lit(TEST_SPLIT_MODULUS)) == 0
    data_split = first_matching_label(
        {"unlabelled": col("churned").isNull(), "test": is_test}, otherwise="train"
    )
    customers = (
        catalog.read("crm_customers")
        .join(orders, "customer_id", "left")
        .join(visits, "customer_id", "left")
    )
    return customers.select(
        "customer_id",
        data_split.alias("data_split"),
        col("churned").cast("double").alias("label"),
        *alias_columns({name: expr.cast("double") for name, expr in features.items()}),
    )


def train_churn_model(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the training split. The elastic net's L1 term drops uninformative features."""
    feature_columns = [
        name for name in features.columns if name not in _NON_FEATURE_COLUMNS
    ]
    stages = [
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
        LogisticRegression(
            regParam=REGULARIZATION, elasticNetParam=0.8, maxIter=30, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(features.filter(col("data_split") == "train"))


def _predict_churn_probabilities(
    features: DataFrame, saved_model: SavedModel
) -> DataFrame:
    churn_rate = (
        features.filter(col("data_split") == "train").agg(avg("label")).first()[0]
    )
    if churn_rate in (None, 0, 1):
        log.warning(
            "the training rows do not show both outcomes, so there is no model and everyone is scored alike"
        )
        return features.withColumn(
            "churn_probability", lit(0.5 if churn_rate is None else churn_rate)
        )
    version = saved_model.save(train_churn_model(features))
    scored = saved_model.load(version).transform(features)
    auc = BinaryClassificationEvaluator().evaluate(
        scored.filter(col("data_split") == "test")
    )
    log.info(
        "churn model version %d has an area under the ROC curve of %.3f on the test rows",
        version,
        auc,
    )
    return scored.withColumn(
        "churn_probability", vector_to_array(col("probability"))[1]
    )


def churn_prediction(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = AS_OF,
) -> DataFrame:
    """Train and save a new version of the churn model, log its test set AUC, and score every customer."""
    catalog = open_catalog(spark, source_dir, output_dir)
    features = churn_features(catalog, as_of)
    training_data = Dataset(
        catalog.folder(f"{TRAINING_FOLDER}/churn_features"), features.schema
    )
    training_data.write(features)
    scored = _predict_churn_probabilities(
        training_data.read(spark), SavedModel(spark, catalog.folder("models/churn"))
    )
    predicted_churn = (col("churn_probability") >= 0.5).alias("predicted_churn")
    return scored.select(
        "customer_id", "data_split", "churn_probability", predicted_churn
    )
