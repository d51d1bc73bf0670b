"""Audits of re-identification risk and unintentionally excluded rows in the curated layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.analytics.lines import orders_with_values
from saltveil.functions.dates import month_start, order_month
from saltveil.functions.money import total
from saltveil.model.shop import Shop
from saltveil.plans.frames import literal_frame

DATE_GRAINS = ("day", "month", "year")


def reidentification_risk(customers: DataFrame) -> DataFrame:
    """Measure the k-anonymity of curated customers by region and signup date, at each date grain.

    A pseudonym does not make a row anonymous: anyone who knows these two quasi-identifiers can
    re-identify a customer whose combination is unique. ``alone`` counts those customers.
    """
    daily_counts = customers.groupBy("region", "signup_date").count()
    periods = daily_counts.select(
        "region",
        "count",
        F.col("signup_date").alias("day"),
        month_start("signup_date").alias("month"),
        F.trunc("signup_date", "year").alias("year"),
    ).unpivot(["region", "count"], list(DATE_GRAINS), "grain", "period")
    group_sizes = (
        periods.groupBy("grain", "region", "period")
        .agg(F.sum("count").alias("size"))
        .select("grain", "size")
    )

    grain_placeholders = literal_frame(
        customers.sparkSession,
        [(grain, None) for grain in DATE_GRAINS],
        group_sizes.schema,
    )
    size = F.col("size")
    per_grain = group_sizes.unionByName(grain_placeholders).groupBy("grain")
    summary = per_grain.agg(
        F.sum(size).alias("customers"),
        F.count(size).alias("group_count"),
        F.count_if(size == 1).alias("alone"),
        F.sum(F.when(size < 5, size)).alias("under_five"),
        F.min(size).alias("smallest_group"),
    )
    return summary.fillna(0, ["customers", "under_five"])


def summarize_unmatched_orders(raw: Shop, curated_customers: DataFrame) -> DataFrame:
    """Aggregate monthly orders and revenue by whether the orders match a curated customer."""
    visible_customers = curated_customers.select(
        "customer_id", F.lit("visible").alias("visibility")
    )
    customer_visibility = (
        raw.customers.select("customer_id")
        .join(visible_customers, "customer_id", "left")
        .fillna("unsalted", "visibility")
    )
    per_month = orders_with_values(raw).groupBy("customer_id", order_month())
    activity = per_month.agg(
        F.count("*").alias("orders"), total("value").alias("revenue")
    )
    labelled_activity = activity.join(
        customer_visibility, "customer_id", "left"
    ).fillna("unknown_customer", "visibility")
    return labelled_activity.groupBy("order_month", "visibility").agg(
        F.sum("orders").alias("orders"),
        F.count("*").alias("customers"),
        total("revenue").alias("revenue"),
    )
