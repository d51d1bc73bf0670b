"""Revenue analytics by period, status, region and category."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltveil.analytics.lines import (
    completed_category_values,
    is_completed,
    filter_items_by_orders,
    order_values,
    product_sales,
    orders_with_values,
)
from saltveil.functions.columns import first_matching_label
from saltveil.functions.dates import order_month
from saltveil.functions.money import MONEY_TYPE, total
from saltveil.model.shop import REFUNDED, Shop
from saltveil.plans.joins import (
    join_with_partitions,
    aggregate_skewed,
    partitions_for_tables,
)

# Aggregates over fewer customers than this risk re-identifying an individual.
MIN_CUSTOMERS = 5


def revenue_summary(shop: Shop) -> DataFrame:
    """Return total and completed revenue. The difference is the overstatement from omitting a status filter."""
    sales = product_sales(
        shop, shop.orders.withColumn("completed", is_completed()), by=["completed"]
    )
    return sales.agg(
        total("value").alias("revenue_all"),
        total("value", F.col("completed")).alias("revenue_completed"),
    )


def orders_between(orders: DataFrame, start: date, end: date) -> DataFrame:
    """Return the orders dated from ``start`` (inclusive) to ``end`` (exclusive)."""
    return orders.filter((F.col("order_date") >= start) & (F.col("order_date") < end))


def period_summary(shop: Shop, start: date, end: date) -> DataFrame:
    """Return the order count and total order value for a period, including orders without lines."""
    orders = orders_between(shop.orders, start, end).select("order_id")
    values = order_values(shop, items=filter_items_by_orders(orders, shop.order_items))
    with_values = orders.join(values, "order_id", "left")
    return with_values.agg(
        F.count("*").alias("orders"), total("value").alias("order_value")
    )


def monthly_summary(shop: Shop) -> DataFrame:
    """Return order count, refund rate and revenue per month, with a running total of completed revenue."""
    is_refunded = F.col("status") == REFUNDED
    per_month = orders_with_values(shop).groupBy(order_month())
    summary = per_month.agg(
        F.count("*").alias("orders"),
        (F.count_if(is_refunded) / F.count("*")).alias("refund_rate"),
        total("value").alias("revenue_all"),
        total("value", is_completed()).alias("revenue_completed"),
        total("value", is_refunded).alias("revenue_refunded"),
    )
    # An unpartitioned window is safe here because there is only one row per calendar month.
    running_window = Window.orderBy("order_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return summary.withColumn(
        "running_completed",
        F.sum("revenue_completed").over(running_window).cast(MONEY_TYPE),
    )


def revenue_rollup(shop: Shop) -> DataFrame:
    """Aggregate completed revenue, orders and customers by region and category, including all subtotals.

    An order has one customer and a customer has one region, so distinct counts are additive across regions.
    Across categories, each order and customer is counted only in its first category to avoid double counting.
    """
    cube = _regional_sales(shop).cube("region", "category")
    by_region = F.grouping("region") == 0
    by_category = F.grouping("category") == 0
    grain = {
        "region_category": by_region & by_category,
        "region": by_region,
        "category": by_category,
    }
    counts = [
        F.when(by_category, F.sum(measure))
        .otherwise(F.sum(f"first_{measure}"))
        .alias(measure)
        for measure in ("orders", "customers")
    ]
    totals = cube.agg(
        first_matching_label(grain).alias("grain"),
        total("revenue").alias("revenue"),
        *counts,
    )
    return totals.select(
        "grain", "region", "category", "revenue", "orders", "customers"
    ).fillna("total", "grain")


def aggregate_with_suppression(
    shop: Shop, min_customers: int = MIN_CUSTOMERS
) -> DataFrame:
    """Aggregate completed sales by month, region and category, suppressing the measures of small groups.

    Subtotals are omitted because they could be used to derive suppressed values.
    """
    sales = _regional_sales(shop, "order_month")
    is_suppressed = F.col("customers") < min_customers
    measures = [
        F.when(~is_suppressed, F.col(name)).alias(name)
        for name in ("customers", "orders", "revenue")
    ]
    return sales.select(
        "order_month", "region", "category", is_suppressed.alias("withheld"), *measures
    ).alias("aggregates")


def _regional_sales(shop: Shop, *by: str) -> DataFrame:
    """Aggregate customers, orders and revenue by region, category and the ``by`` columns.

    ``first_orders`` and ``first_customers`` count each order or customer only in its first category. Their
    window partitions hold one row per category, and Spark prunes the windows when these columns are unused.
    """

    def is_first_category(key: str) -> Column:
        return (
            F.row_number().over(Window.partitionBy(key, *by).orderBy("category")) == 1
        )

    partitions = partitions_for_tables(
        shop.order_items, shop.orders, shop.customers, shop.products
    )
    orders = completed_category_values(shop, partitions).withColumns(
        {
            "orders": F.lit(1),
            "first_orders": is_first_category("order_id").cast("int"),
            "revenue": F.col("value"),
        }
    )
    agg_exprs = [
        *[F.sum(name).alias(name) for name in ("orders", "first_orders")],
        total("revenue").alias("revenue"),
    ]
    keys = ["customer_id", "category", *by]
    regions = shop.customers.select("customer_id", "region")
    sales = aggregate_skewed(
        orders,
        keys,
        agg_exprs,
        spread_by=["order_id"],
        skew_from=shop.orders,
        partitions=partitions,
    )
    with_region = join_with_partitions(
        sales, regions, ["customer_id"], "inner", partitions
    )
    flagged = with_region.withColumn("first", is_first_category("customer_id"))
    return flagged.groupBy("region", "category", *by).agg(
        F.count("*").alias("customers"),
        F.count_if("first").alias("first_customers"),
        F.sum("orders").alias("orders"),
        F.sum("first_orders").alias("first_orders"),
        total("revenue").alias("revenue"),
    )
