"""Quality tests for the churn and clustering models."""

import datetime
import random

import numpy as np
import pandas as pd
import pytest

from stockpot.shop.churn import churn_prediction
from stockpot.shop.clusters import customer_clusters
from stockpot.shop.sources import AS_OF, open_catalog
from stockpot.sources.models import SavedModel
from tests.shop.samples import shop
from tests.support import assert_rows


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn_holdout_auc_is_comparable_to_last_login_baseline(spark, tables):
    customers_pdf = pd.read_parquet(f"{tables}/crm_customers.parquet")
    scored_pdf = (
        churn_prediction(spark, tables).toPandas().merge(customers_pdf, "outer")
    )
    assert scored_pdf.churn_probability.between(0, 1).all()
    assert (scored_pdf.predicted_churn == (scored_pdf.churn_probability >= 0.5)).all()
    assert ((scored_pdf.data_split == "unlabelled") == scored_pdf.churned.isna()).all()
    holdout_pdf = scored_pdf[scored_pdf.data_split == "test"]
    assert 0.15 <= len(holdout_pdf) / scored_pdf.churned.count() <= 0.25
    labels = holdout_pdf.churned.astype(bool)
    baseline_scores = holdout_pdf.last_login.rank(ascending=False, na_option="bottom")
    assert (
        area_under_roc(labels, holdout_pdf.churn_probability)
        >= area_under_roc(labels, baseline_scores) - 0.05
    )


def test_holdout_labels_do_not_leak_and_model_version_increments(spark, tmp_path):
    rng = random.Random(0)
    output_dir = str(tmp_path / "out")
    customers = [
        {"customer_id": i, "loyalty_points": i, "churned": rng.random() < i / 100}
        for i in range(100)
    ]
    predictions = churn_prediction(
        spark, shop(tmp_path / "true", crm_customers=customers), output_dir
    ).collect()
    holdout_ids = {row.customer_id for row in predictions if row.data_split == "test"}
    flipped_customers = [
        row | {"churned": row["churned"] != (row["customer_id"] in holdout_ids)}
        for row in customers
    ]
    assert_rows(
        churn_prediction(
            spark,
            shop(tmp_path / "flipped", crm_customers=flipped_customers),
            output_dir,
        ),
        predictions,
    )
    assert SavedModel(
        spark, open_catalog(spark, "", output_dir).folder("models/churn")
    ).versions() == [1, 2]


@pytest.mark.parametrize("label", [None, False])
def test_churn_scores_all_customers_with_null_or_single_class_labels(
    spark, tmp_path, label
):
    customers = [{"customer_id": i, "churned": label} for i in range(20)]
    scored_df = churn_prediction(spark, shop(tmp_path, crm_customers=customers))
    assert scored_df.where("churn_probability <= 0.5").count() == 20


def test_within_cluster_variance_is_low(spark, tables):
    assignments_pdf = customer_clusters(spark, tables).toPandas()
    revenue = assignments_pdf.lifetime_revenue.astype(float).clip(lower=0)
    points = np.column_stack(
        [
            assignments_pdf.account_age_days,
            np.log1p(assignments_pdf.total_orders),
            np.log1p(revenue),
        ]
    )
    points, cluster_ids = (points - points.mean(axis=0)) / points.std(
        axis=0
    ), assignments_pdf.cluster_id.to_numpy()
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize(
    "ages",
    [[], [3, 3], [0] * 500 + [1, 2, 900, 3000]],
    ids=["nobody", "one point", "five points"],
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, tmp_path, ages):
    customers = [
        {
            "customer_id": i,
            "status": "A",
            "created_date": AS_OF - datetime.timedelta(days=age),
        }
        for i, age in enumerate(ages)
    ]
    assignments = customer_clusters(
        spark, shop(tmp_path, crm_customers=customers)
    ).collect()
    assert len(assignments) == len(ages)
    assert len({row.cluster_id for row in assignments}) == len(set(ages))
    assert len({(row.account_age_days, row.cluster_id) for row in assignments}) == len(
        set(ages)
    )
