"""Customer analytics: rankings, activity, signup cohorts and order frequency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saltveil.analytics.lines import (
    completed_order_values,
    is_completed,
    order_values,
    orders_with_values,
)
from saltveil.functions.dates import month_start, order_month
from saltveil.functions.money import total
from saltveil.model.shop import Shop
from saltveil.operators.ranking import with_ranks


def top_by_orders(shop: Shop, label: str = "name", k: int = 5) -> DataFrame:
    """Return the top ``k`` values of the customer column ``label`` by order count, across all statuses.

    Customers with the same ``label`` are grouped together. For curated data, use ``customer_id`` or ``email_hash``.
    """
    order_counts = shop.orders.groupBy("customer_id").agg(F.count("*").alias("orders"))
    return _top_k_by_label(order_counts, shop.customers, "orders", label, k)


def top_by_revenue(shop: Shop, label: str = "name", k: int = 5) -> DataFrame:
    """Like ``top_by_orders``, but ranked by revenue. Includes refunded orders."""
    orders = shop.orders.join(order_values(shop), "order_id")
    revenue = orders.groupBy("customer_id").agg(total("value").alias("revenue"))
    return _top_k_by_label(revenue, shop.customers, "revenue", label, k)


def _top_k_by_label(
    per_customer: DataFrame, customers: DataFrame, measure: str, label: str, k: int
) -> DataFrame:
    per_label = (
        per_customer.join(customers, "customer_id")
        .groupBy(label)
        .agg(F.sum(measure).alias(measure))
    )
    return per_label.orderBy(F.desc(measure), label).limit(k)


def top_customers_by_completed_revenue(curated: Shop, k: int = 5) -> DataFrame:
    """Return the top ``k`` customers by completed revenue, identified by pseudonym only."""
    per_customer = completed_order_values(curated).groupBy("customer_id")
    totals = per_customer.agg(
        F.count("*").alias("orders"), total("value").alias("revenue")
    )
    with_pseudonyms = curated.customers.select("customer_id", "email_hash").join(
        totals, "customer_id"
    )
    return with_pseudonyms.orderBy(F.desc("revenue"), "customer_id").limit(k)


def customer_activity(curated: Shop) -> DataFrame:
    """Return every curated customer with their order count, total note length and revenue."""
    per_customer = orders_with_values(curated).groupBy("customer_id")
    totals = per_customer.agg(
        F.count("*").alias("orders"),
        F.sum("notes_len").alias("notes_chars"),
        total("value").alias("revenue"),
    )
    return curated.customers.join(totals, "customer_id", "left").fillna(0, "orders")


def compare_customer_rankings(shop: Shop) -> DataFrame:
    """Rank customers with orders by order count, total revenue and completed revenue. The ranks often differ."""
    per_customer = orders_with_values(shop).groupBy("customer_id")
    totals = per_customer.agg(
        F.count("*").alias("orders"),
        total("value").alias("revenue_all"),
        total("value", is_completed()).alias("revenue_completed"),
    )
    matched_totals = totals.join(shop.customers.select("customer_id"), "customer_id")
    rank_columns = {
        "orders": "orders_rank",
        "revenue_all": "revenue_rank",
        "revenue_completed": "completed_rank",
    }
    return with_ranks(matched_totals, rank_columns, "customer_id")


def signup_cohorts(shop: Shop) -> DataFrame:
    """Aggregate active customers, orders and revenue by signup month and order month."""
    per_month = orders_with_values(shop).groupBy("customer_id", order_month())
    activity = per_month.agg(
        F.count("*").alias("orders"), total("value").alias("revenue")
    )
    cohorts = shop.customers.select(
        "customer_id", month_start("signup_date").alias("cohort_month")
    )
    return (
        activity.join(cohorts, "customer_id")
        .groupBy("cohort_month", "order_month")
        .agg(
            F.count("*").alias("customers"),
            F.sum("orders").alias("orders"),
            total("revenue").alias("revenue"),
        )
    )


def reorder_intervals(shop: Shop) -> DataFrame:
    """Summarize the intervals between each customer's completed order dates, and the days since the latest one.

    Orders are deduplicated by date first, so each window and median holds at most one row per calendar day.
    """
    order_dates = (
        shop.orders.filter(is_completed())
        .select("customer_id", "order_date")
        .distinct()
    )
    previous_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    intervals = order_dates.withColumn("gap", F.datediff("order_date", previous_date))
    interval_stats = intervals.groupBy("customer_id").agg(
        F.count("*").alias("order_days"),
        F.median("gap").alias("median_gap"),
        F.max("gap").alias("longest_gap"),
        F.max("order_date").alias("last_day"),
    )
    max_order_date = shop.orders.agg(F.max("order_date")).scalar()
    all_customers = (
        shop.customers.select("customer_id")
        .join(interval_stats, "customer_id", "left")
        .fillna(0, "order_days")
    )
    return all_customers.withColumn(
        "quiet_days", F.datediff(max_order_date, "last_day")
    ).drop("last_day")
