"""Order line joins shared by the revenue queries.

Lines without a matching product are excluded. Measures are rolled up one grain at a time (line, order,
customer), so a skewed product or customer key is reduced to one row before it joins its parent table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltveil.functions.dates import order_month
from saltveil.functions.money import MONEY_TYPE, line_value, total
from saltveil.model.shop import COMPLETED, Shop
from saltveil.plans.joins import fits_broadcast, join_lookup, aggregate_skewed


def is_completed() -> Column:
    return F.col("status") == COMPLETED


def filter_items_by_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the order lines that belong to the given orders."""
    return join_lookup(
        items,
        orders.select("order_id"),
        "order_id",
        "left_semi",
        spread_by=["product_id"],
    )


def priced_lines(
    shop: Shop,
    *product_columns: str,
    items: DataFrame | None = None,
    partitions: int | None = None
) -> DataFrame:
    """Join order lines to products, adding the line ``value`` and the requested product columns.

    ``items`` overrides ``shop.order_items`` when only a subset is needed.
    ``partitions`` sets the join's partition count if the products table is too large to broadcast.
    """
    products = shop.products.select("product_id", "unit_price", *product_columns)
    lines = shop.order_items if items is None else items
    if partitions and fits_broadcast(products):
        partitions = None
    priced = join_lookup(
        lines,
        products,
        "product_id",
        spread_by=["order_id"],
        skew_from=shop.order_items,
        partitions=partitions,
    )
    return priced.withColumn("value", line_value())


def order_values(shop: Shop, items: DataFrame | None = None) -> DataFrame:
    """Return the number of ``lines`` and their total ``value`` per order."""
    per_order = priced_lines(shop, items=items).groupBy("order_id")
    return per_order.agg(F.count("*").alias("lines"), total("value").alias("value"))


def orders_with_values(shop: Shop) -> DataFrame:
    """Return every order with its ``lines`` and ``value``, both null for an order without lines."""
    return shop.orders.join(order_values(shop), "order_id", "left")


def completed_order_values(shop: Shop) -> DataFrame:
    """Like ``orders_with_values``, but limited to completed orders that have lines."""
    return shop.orders.filter(is_completed()).join(order_values(shop), "order_id")


def completed_category_values(shop: Shop, partitions: int | None = None) -> DataFrame:
    """Return the ``value`` per completed order and ``category``, with the order's customer and month.

    Few lines in an order share a category, so the aggregation runs after the join and reuses its shuffle.
    """
    orders = shop.orders.filter(is_completed()).select(
        "order_id", "customer_id", order_month()
    )
    shuffle_options = {
        "spread_by": ["product_id"],
        "skew_from": shop.order_items,
        "partitions": partitions,
    }
    lines = join_lookup(
        priced_lines(shop, "category", partitions=partitions),
        orders,
        "order_id",
        **shuffle_options
    )
    return aggregate_skewed(
        lines,
        [*orders.columns, "category"],
        [total("value").alias("value")],
        **shuffle_options
    )


def product_sales(shop: Shop, orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``quantity`` and ``value`` sold in ``orders``, grouped by product and the order columns in ``by``.

    Quantities are aggregated before prices are joined, so individual lines are never shuffled by product.
    """
    lines = join_lookup(
        shop.order_items,
        orders.select("order_id", *by),
        "order_id",
        spread_by=["product_id"],
    )
    quantities = lines.groupBy("product_id", *by).agg(
        F.sum("quantity").alias("quantity")
    )
    return quantities.join(shop.products, "product_id").withColumn(
        "value", line_value()
    )


def order_lines(curated: Shop) -> DataFrame:
    """Denormalize a curated shop into a wide table of order lines with order, customer and product columns."""
    orders = join_lookup(
        curated.orders, curated.customers, "customer_id", spread_by=["order_id"]
    )
    lines = priced_lines(curated, "category")
    denormalized = join_lookup(
        lines,
        orders,
        "order_id",
        spread_by=["product_id"],
        skew_from=curated.order_items,
    )
    return denormalized.select(
        "order_id",
        "product_id",
        "customer_id",
        "email_hash",
        "region",
        "order_date",
        "status",
        "category",
        "quantity",
        "unit_price",
        F.col("value").cast(MONEY_TYPE).alias("line_value"),
    )
