"""Score orders by refund risk."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltveil.analytics.lines import orders_with_values
from saltveil.functions.text import normalize_text
from saltveil.model.shop import COMPLETED, REFUNDED, Shop
from saltveil.plans.joins import join_lookup
from saltveil.plans.scratch import Scratch

NUM_FEATURES = 2**9
# Smooth each customer's refund rate toward the global rate, as if they had this many extra orders.
PRIOR_ORDERS = 12


def score_refund_risk(curated: Shop, cutoff: date) -> DataFrame:
    """Train on completed and refunded orders before ``cutoff``, and score those on or after it.

    Returns ``order_id``, the actual ``refunded`` label, and ``refund_score``, the refund probability
    predicted by logistic regression. Statuses on or after the cutoff never leak into the model.
    """
    is_settled = F.col("status").isin(COMPLETED, REFUNDED)
    flags = {
        "refunded": F.col("status") == REFUNDED,
        "training": F.col("order_date") < cutoff,
    }
    labelled_df = curated.orders.filter(is_settled).withColumns(flags)
    train_df = labelled_df.filter("training")
    base_rate = train_df.agg(F.avg(F.col("refunded").cast("int"))).first()[0] or 0.0
    if base_rate in (0, 1):
        return labelled_df.filter("NOT training").select(
            "order_id", "refunded", F.lit(base_rate).alias("refund_score")
        )

    history = train_df.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.count_if("refunded").alias("refunds")
    )
    profiles = curated.customers.select("customer_id", "region", "signup_date").join(
        history, "customer_id", "full"
    )
    orders = orders_with_values(curated).filter(is_settled).withColumns(flags)
    joined_df = join_lookup(
        orders,
        profiles,
        "customer_id",
        "left",
        spread_by=["order_id"],
        skew_from=curated.orders,
    )

    features = _build_features(base_rate)
    features_df = joined_df.select(
        "order_id", *flags, *[expr.alias(name) for name, expr in features.items()]
    )
    scratch = Scratch(features_df.sparkSession)
    materialized_df = scratch.hold(features_df)
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_FEATURES
    )

    # Group orders with the same features and label into one weighted example, so duplicates add no training cost.
    label = F.col("refunded").cast("double").alias("label")
    examples = scratch.hold(
        hasher.transform(
            materialized_df.filter("training").groupBy(label, *features).count()
        )
    )
    model = GeneralizedLinearRegression(
        family="binomial",
        weightCol="count",
        regParam=0.001,
        tol=0.01,
        predictionCol="refund_score",
    ).fit(examples)
    predictions = model.transform(
        hasher.transform(materialized_df.filter("NOT training"))
    )
    return predictions.select("order_id", "refunded", "refund_score")


def _build_features(base_rate: float) -> dict[str, Column]:
    """Build the feature columns, bucketing numeric values to capture nonlinearity and limit the effect of outliers."""
    # Leave-one-out encoding: exclude each training order from its customer's history to prevent target leakage.
    own_order = F.col("training").cast("int")
    own_refund = (F.col("training") & F.col("refunded")).cast("int")
    smoothed_refunds = (
        F.coalesce("refunds", F.lit(0)) - own_refund + PRIOR_ORDERS * base_rate
    )
    smoothed_orders = F.coalesce("orders", F.lit(0)) - own_order + PRIOR_ORDERS
    return {
        "refund_log_odds": F.round(
            4 * F.log(smoothed_refunds / (smoothed_orders - smoothed_refunds))
        )
        / 4,
        "region": normalize_text(F.col("region")),
        "notes_band": _log_bucket(F.col("notes_len"), per_doubling=2),
        "value_band": _log_bucket(F.col("value"), per_doubling=0.5),
        "lines_band": _log_bucket(F.col("lines"), per_doubling=1),
        "tenure_band": _log_bucket(
            F.datediff("order_date", "signup_date"), per_doubling=0.5
        ),
    }


def _log_bucket(value: Column, per_doubling: float) -> Column:
    bucket = F.floor(
        F.log2(F.greatest(value.cast("double"), F.lit(0.0)) + 1) * per_doubling
    )
    return F.when(value.isNull(), "none").otherwise(bucket.cast("string"))
