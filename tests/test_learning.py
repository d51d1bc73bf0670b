"""Evaluate each model on unseen data and check that held-out data does not leak into training."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from saltveil.learning.segments import MEASURES
from saltveil.learning.sensitivity import predict_sensitivity_labels
from saltveil.model.catalog import CATALOG_COLUMNS
from saltveil.model.shop import SALT_KEYS
from saltveil.queries import models
from saltveil.queries.models import TRAINING_CUTOFF
from saltveil.sources.extracts import read_extract
from tests.datasets import make_df
from tests.support import assert_rows_equal, get_data_folder, connect_duckdb


@pytest.fixture
def sample():
    return get_data_folder("sf0.01")


def test_sensitivity_predictions_are_accurate_on_held_out_databases(spark, sample):
    predictions_df = models.learn_sensitive_columns(spark, sample)
    labelled_pdf = predictions_df.where("sensitivity IS NOT NULL").toPandas()
    assert len(labelled_pdf) >= 300
    assert (labelled_pdf.predicted == labelled_pdf.sensitivity).mean() >= 0.9
    assert (
        labelled_pdf[labelled_pdf.sensitivity != "none"].predicted != "none"
    ).mean() >= 0.85

    is_held_out = F.col("database_id") % 5 == 0
    corrupted_label = F.when(is_held_out, "made_up").otherwise(F.col("sensitivity"))
    catalog_df = read_extract(spark, sample, CATALOG_COLUMNS).withColumn(
        "sensitivity", corrupted_label
    )
    assert_rows_equal(
        predict_sensitivity_labels(catalog_df, is_held_out).drop("sensitivity"),
        predictions_df.drop("sensitivity"),
    )


def test_proposed_treatments_follow_masking_rules_for_unlabelled_columns(spark, sample):
    proposals_df = models.propose_masking_policies(spark, sample).where(
        "table_schema = 'shop' AND needs_review"
    )
    representative_df = proposals_df.where(
        F.col("column_name").isin("name", "email", "notes", "status")
    )
    assert_rows_equal(
        representative_df.select("table_name", "column_name", "treatment").distinct(),
        [
            ("customers", "name", "drop"),
            ("customers", "email", "hash"),
            ("orders", "notes", "length"),
            ("orders", "status", "keep"),
            ("products", "name", "keep"),
        ],
    )


def test_classifier_supports_high_cardinality_labels(spark):
    columns = [("shop", "t", f"name{n}", "BASE TABLE", 1, "text") for n in range(500)]
    rows = [(1, *column, f"label of {column[2]}") for column in columns] + [
        (2, *column, None) for column in columns
    ]
    predictions_df = predict_sensitivity_labels(
        make_df(spark, CATALOG_COLUMNS, rows)
    ).select("column_name", "predicted")
    assert_rows_equal(
        predictions_df, [(column[2], f"label of {column[2]}") for column in columns]
    )


def test_refunded_orders_score_higher_than_completed_orders_on_held_out_data(
    spark, sample
):
    scored_pdf = models.learn_refund_risk(spark, sample).toPandas()
    refund_count = scored_pdf.refunded.sum()
    ranks = scored_pdf.refund_score.rank()
    mann_whitney_u = (
        ranks[scored_pdf.refunded].sum() - refund_count * (refund_count + 1) / 2
    )
    assert mann_whitney_u / (refund_count * (len(scored_pdf) - refund_count)) >= 0.75
    assert scored_pdf.refund_score.between(0, 1).all()
    assert scored_pdf.refund_score.mean() == pytest.approx(
        scored_pdf.refunded.mean(), abs=0.02
    )


def test_segments_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, sample
):
    customers_pdf = models.learn_customer_segments(spark, sample).toPandas()
    features = np.log1p(
        customers_pdf[list(MEASURES)].astype(float).clip(lower=0).to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers_pdf.segment) == {0, 1, 2, 3}

    centroids = np.array(
        [
            features[customers_pdf.segment == segment].mean(axis=0)
            for segment in range(4)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(features)), customers_pdf.segment].sum()
        <= (features**2).sum() / 2
    )
    assert (squared_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.95


def load_purchase_splits(folder):
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    order_lines = connect_duckdb(folder).sql("""
        SELECT customer_id, product_id, order_date
        FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
        WHERE status = 'completed'
    """)
    for customer, product, order_date in order_lines.fetchall():
        (train_purchases if order_date < TRAINING_CUTOFF else test_purchases)[
            customer
        ].add(product)
    return train_purchases, test_purchases


def validate_and_group_recommendations(recommendations_df, train_purchases):
    """Return the set of recommended products for each customer.

    Assert that each list has the expected length, excludes prior purchases and has consecutive ranks.
    """
    ranked_by_customer = defaultdict(dict)
    sold_products = set().union(*train_purchases.values())
    for customer, rank, product in recommendations_df.collect():
        ranked_by_customer[customer][rank] = product
    assert set(ranked_by_customer) <= set(train_purchases)
    for customer, purchased in train_purchases.items():
        products = set(ranked_by_customer[customer].values())
        assert products <= sold_products - purchased and len(products) == min(
            5, len(sold_products - purchased)
        )
        assert set(ranked_by_customer[customer]) == set(range(1, len(products) + 1))
    return {
        customer: set(products.values())
        for customer, products in ranked_by_customer.items()
    }


def test_recommendations_outperform_popularity_baseline(spark, sample):
    train_purchases, test_purchases = load_purchase_splits(sample)
    recommendations = validate_and_group_recommendations(
        models.learn_product_recommendations(spark, sample), train_purchases
    )

    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: set([p for p in best_sellers if p not in purchased][:5])
        for customer, purchased in train_purchases.items()
    }
    hits, baseline_hits = (
        sum(bool(recommended[c] & test_purchases[c]) for c in train_purchases)
        for recommended in (recommendations, baseline)
    )
    assert hits > 1.4 * baseline_hits
