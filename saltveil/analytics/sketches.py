"""Approximate aggregates using mergeable, bounded-size sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltveil.analytics.lines import completed_order_values
from saltveil.functions.columns import any_of
from saltveil.functions.dates import order_month
from saltveil.model.shop import Shop
from saltveil.plans.joins import join_lookup, shuffle_partitions
from saltveil.plans.scratch import Scratch

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error of about 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The quantile sketch stores doubles, which lose cent precision at or above this amount.
DOUBLE_PRECISION_LIMIT = 10**13
# Frequent-item sketches are first merged in this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values of any primitive type into a HyperLogLog sketch.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), HLL_BITS)


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return one row per day with the exact number of ``orders`` and an HLL sketch of distinct ``customers``."""
    return orders.groupBy("order_date").agg(
        F.count("*").alias("orders"),
        distinct_sketch(F.col("customer_id")).alias("customers"),
    )


def active_customers(daily_sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct customers per day and over the trailing ``days``, using only the daily sketches."""
    window_ends = F.explode(
        F.sequence(F.unix_date("order_date"), F.unix_date("order_date") + (days - 1))
    )
    exploded = daily_sketches.repartitionByRange(
        shuffle_partitions(daily_sketches), "order_date"
    ).select("*", window_ends.alias("day"))
    is_same_day = F.unix_date("order_date") == F.col("day")
    estimates = exploded.groupBy("day").agg(
        F.max(F.when(is_same_day, F.col("orders"))).alias("orders"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("customers"))).alias(
            "customers_day"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
            f"customers_{days}_days"
        ),
    )
    with_date = estimates.withColumn(
        "day", F.date_from_unix_date("day")
    ).withColumnRenamed("day", "order_date")
    return with_date.filter("orders IS NOT NULL")


def order_value_quantiles(
    shop: Shop, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate monthly quantiles of completed order value. Each estimate is an actual value from that month."""
    values = completed_order_values(shop).select(order_month(), "value")
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), QUANTILE_ACCURACY
    )
    quantile_exprs = [
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    ]
    is_inexact = any_of(F.abs(name) >= DOUBLE_PRECISION_LIMIT for name in quantiles)
    summary, metrics = Scratch(values.sparkSession).measure(
        values.groupBy("order_month").agg(
            F.count("*").alias("orders"), *quantile_exprs
        ),
        inexact=F.count_if(is_inexact),
    )
    if not metrics["inexact"]:
        return summary
    nearest_values = [
        F.min_by("value", F.abs(F.col("value") - F.col(name))).alias(name)
        for name in quantiles
    ]
    return (
        join_lookup(values, summary, "order_month")
        .groupBy("order_month", "orders")
        .agg(*nearest_values)
    )


def frequent_products(items: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy hitters: all products on at least ``min_share`` of the order lines, and none below half that.

    A frequent-items sketch that tracks m items has an error of at most 3.5 / m of the line count. Here that is
    under a quarter of ``min_share``, so a threshold of ``0.75 * min_share`` satisfies both guarantees.
    """
    max_items_tracked = int(16 / min_share)
    top_k = int(2 / min_share)
    partial_sketches = items.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))
    ).agg(
        F.expr(f"approx_top_k_accumulate(product_id, {max_items_tracked}) AS sketch"),
        F.count("*").alias("lines"),
    )
    # Group by a constant: on empty input, a global aggregate would try to merge zero sketches and fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("lines").alias("total_lines"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (product_id, estimated_lines)",
        "total_lines",
    )
    return estimates.filter(
        F.col("estimated_lines") >= 0.75 * min_share * F.col("total_lines")
    )
