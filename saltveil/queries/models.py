"""Queries that fit ML models on a training split and apply them to held-out data."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.learning.recommendations import recommend_products
from saltveil.learning.refunds import score_refund_risk
from saltveil.learning.segments import segment_customers
from saltveil.learning.sensitivity import predict_sensitivity_labels, propose_treatments
from saltveil.model.catalog import CATALOG_COLUMNS
from saltveil.model.shop import SHOP_POLICIES, Shop
from saltveil.operators.masking import curate
from saltveil.sources.extracts import read_extract, read_shop

TRAINING_CUTOFF = date(2025, 7, 1)


def learn_sensitive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Predict sensitivity labels for unlabelled columns and for every fifth database, held out for validation."""
    return predict_sensitivity_labels(
        read_extract(spark, folder, CATALOG_COLUMNS),
        held_out=F.col("database_id") % 5 == 0,
    )


def propose_masking_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Propose keep, hash, length or drop for each raw column from its label, falling back to a predicted label."""
    return propose_treatments(read_extract(spark, folder, CATALOG_COLUMNS))


def learn_refund_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Score refund risk for orders from July 2025 onward, training on the curated columns of earlier orders."""
    raw = read_shop(spark, folder)
    # The model uses no hashed columns, so skip hashing to retain customers without a salt.
    curated = Shop(
        lambda name: curate(
            raw.table(name),
            replace(SHOP_POLICIES[name], hash=(), required=()),
            name=name,
        )
    )
    return score_refund_risk(curated, TRAINING_CUTOFF)


def learn_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into four segments by recency, order count and revenue."""
    return segment_customers(read_shop(spark, folder))


def learn_product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five new products per customer, training on purchases before July 2025."""
    return recommend_products(read_shop(spark, folder), TRAINING_CUTOFF)
