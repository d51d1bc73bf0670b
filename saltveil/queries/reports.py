"""Business reports on orders, revenue, customers and products."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.analytics import customers, products, revenue, sketches, support
from saltveil.analytics.lines import (
    is_completed,
    order_lines,
    priced_lines,
    orders_with_values,
)
from saltveil.functions.money import MONEY_TYPE, total
from saltveil.jobs.summaries import store_daily_customers
from saltveil.model.shop import ORDER_ITEMS, ORDERS, PENDING, REFUNDED
from saltveil.operators.masking import mask_shop
from saltveil.plans.scratch import Scratch
from saltveil.queries.inputs import (
    read_masked_shop,
    read_masked_tickets,
    create_temp_zone,
)
from saltveil.sources.extracts import read_extract, read_shop

REPORTED_MONTH = (date(2025, 5, 1), date(2025, 6, 1))


def top_customers_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five customer names by order count."""
    return customers.top_by_orders(read_shop(spark, folder))


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five customer names by revenue, including refunded orders."""
    return customers.top_by_revenue(read_shop(spark, folder))


def curated_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five customers by completed revenue, using curated tables to keep identities masked."""
    return customers.top_customers_by_completed_revenue(read_masked_shop(spark, folder))


def customer_rank_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each customer by order count, total revenue and completed revenue."""
    return customers.compare_customer_rankings(read_shop(spark, folder))


def signup_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate customers, orders and revenue by signup month and order month."""
    return customers.signup_cohorts(read_shop(spark, folder))


def reorder_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's time between orders and time since their last order."""
    return customers.reorder_intervals(read_shop(spark, folder))


def revenue_all_vs_completed(spark: SparkSession, folder: str) -> DataFrame:
    """Compare total revenue with revenue from completed orders."""
    return revenue.revenue_summary(read_shop(spark, folder))


def orders_in_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order count and total order value for May 2025."""
    return revenue.period_summary(read_shop(spark, folder), *REPORTED_MONTH)


def monthly_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, refunds and revenue by month."""
    return revenue.monthly_summary(read_shop(spark, folder))


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up completed revenue and buyers by region and category, with subtotals and a grand total."""
    return revenue.revenue_rollup(read_shop(spark, folder))


def top_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category with the highest completed revenue."""
    return products.top_categories(read_shop(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three products per category and their share of category revenue."""
    return products.top_products_per_category(read_shop(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent product pairs in completed orders, with their lift."""
    return products.frequent_product_pairs(read_shop(spark, folder))


def join_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return denormalized order lines from the masked tables."""
    return order_lines(read_masked_shop(spark, folder))


def join_on_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Join independently masked tickets and customers on their pseudonym."""
    tickets = Scratch(spark).hold(read_masked_tickets(spark, folder))
    return support.link_tickets(tickets, read_masked_shop(spark, folder).customers)


def group_by_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate support activity by pseudonym."""
    return support.activity_by_pseudonym(read_masked_tickets(spark, folder))


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and 30-day active customers from stored daily sketches."""
    return sketches.active_customers(
        store_daily_customers(
            create_temp_zone(spark), read_extract(spark, folder, ORDERS)
        )
    )


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of completed order value per month."""
    return sketches.order_value_quantiles(read_shop(spark, folder))


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products that appear on at least 1 in 500 order lines, with estimated counts."""
    return sketches.frequent_products(read_extract(spark, folder, ORDER_ITEMS))


def visible_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orders visible in the curated layer."""
    return mask_shop(read_shop(spark, folder)).orders.agg(
        F.count("*").alias("orders_visible")
    )


def orders_of_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the masked orders for May 2025."""
    return revenue.orders_between(
        mask_shop(read_shop(spark, folder)).orders, *REPORTED_MONTH
    )


def line_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the value of each order line that has a matching product."""
    lines = priced_lines(read_shop(spark, folder))
    return lines.select(
        "order_id",
        "product_id",
        "quantity",
        F.col("value").cast(MONEY_TYPE).alias("line_value"),
    )


def price_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return curated products with price list column names and prices in cents."""
    products_df = mask_shop(read_shop(spark, folder)).products
    cents = (F.col("unit_price") * 100).cast("bigint")
    return products_df.select(
        "product_id",
        F.col("name").alias("product_name"),
        "category",
        cents.alias("price_cents"),
    )


def revenue_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders and revenue by unnormalized status to show what a status filter excludes."""
    by_status = orders_with_values(read_shop(spark, folder)).groupBy("status")
    return by_status.agg(F.count("*").alias("orders"), total("value").alias("revenue"))


def yearly_revenue_split(spark: SparkSession, folder: str) -> DataFrame:
    """Compute completed, refunded and pending revenue per year in a single pass."""
    by_year = orders_with_values(read_shop(spark, folder)).groupBy(
        F.year("order_date").alias("order_year")
    )
    return by_year.agg(
        total("value", is_completed()).alias("revenue_completed"),
        total("value", F.col("status") == REFUNDED).alias("revenue_refunded"),
        total("value", F.col("status") == PENDING).alias("revenue_pending"),
    )


def top_pseudonyms_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five pseudonyms by order count, the curated equivalent of ``top_customers_by_orders``."""
    return customers.top_by_orders(read_masked_shop(spark, folder), label="email_hash")
