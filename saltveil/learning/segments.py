"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.analytics.lines import completed_order_values
from saltveil.functions.money import total
from saltveil.model.shop import Shop
from saltveil.plans.scratch import Scratch

MEASURES = ("orders", "revenue", "recency_days")
# A standard deviation below this is treated as floating-point noise in a constant feature.
MIN_STDDEV = 1e-12


def segment_customers(shop: Shop, num_segments: int = 4, seed: int = 1) -> DataFrame:
    """Return each customer's completed ``orders``, ``revenue``, ``recency_days`` and k-means ``segment``.

    Features are log-transformed and standardized so that a few very large buyers do not
    dominate the clustering.
    """
    orders_by_customer = completed_order_values(shop).groupBy("customer_id")
    totals = orders_by_customer.agg(
        F.count("*").alias("orders"),
        total("value").alias("revenue"),
        F.max("order_date").alias("last_day"),
    )
    materialized_df, metrics = Scratch(totals.sparkSession).measure(
        totals, latest_day=F.max(F.unix_date("last_day"))
    )
    recency = F.lit(metrics["latest_day"]).cast("int") - F.unix_date("last_day")
    customers = materialized_df.select(
        "customer_id", "orders", "revenue", recency.alias("recency_days")
    )
    if metrics["latest_day"] is None:
        return customers.withColumn("segment", F.lit(0))

    log_cols = [
        F.log1p(F.greatest(F.col(measure).cast("double"), F.lit(0.0)))
        for measure in MEASURES
    ]
    stats = customers.agg(
        *[F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols]
    ).first()
    scaled_cols = [
        (col - mean) / stddev if stddev > MIN_STDDEV else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )

    # Only the row solver handles inputs with fewer distinct points than clusters.
    model = KMeans(
        k=num_segments,
        seed=seed,
        solver="row",
        maxIter=40,
        tol=0.01,
        predictionCol="segment",
    ).fit(features_df)
    return model.transform(features_df).drop("features")
