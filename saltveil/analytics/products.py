"""Product analytics: top sellers and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saltveil.analytics.lines import is_completed, filter_items_by_orders, product_sales
from saltveil.functions.money import MONEY_TYPE, total
from saltveil.model.shop import Shop
from saltveil.operators.baskets import find_frequent_pairs
from saltveil.plans.joins import join_lookup
from saltveil.plans.scratch import Scratch


def top_categories(shop: Shop, k: int = 1) -> DataFrame:
    """Return the top ``k`` categories by revenue from completed orders."""
    sales = product_sales(shop, shop.orders.filter(is_completed()))
    revenue = sales.groupBy("category").agg(total("value").alias("revenue"))
    return revenue.orderBy(F.desc("revenue"), "category").limit(k)


def top_products_per_category(shop: Shop, k: int = 3) -> DataFrame:
    """Return the top ``k`` products per category by completed revenue, with their share of category revenue.

    Category totals are aggregated separately so the window computes only a rank. This lets Spark
    limit each task to ``k`` rows per category before the shuffle.
    """
    sales = product_sales(shop, shop.orders.filter(is_completed()))
    totals = sales.groupBy("category").agg(
        total("value").cast("double").alias("category_revenue")
    )
    rank_window = Window.partitionBy("category").orderBy(F.desc("value"), "product_id")
    top_products = sales.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= k
    )
    return top_products.join(totals, "category").select(
        "category",
        "place",
        "product_id",
        "name",
        F.col("quantity").alias("units"),
        F.col("value").cast(MONEY_TYPE).alias("revenue"),
        F.try_divide(F.col("value").cast("double"), "category_revenue").alias(
            "revenue_share"
        ),
    )


def frequent_product_pairs(shop: Shop, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` completed orders, with their lift."""
    scratch = Scratch(shop.orders.sparkSession)
    lines = filter_items_by_orders(shop.orders.filter(is_completed()), shop.order_items)
    basket_items = scratch.hold(
        lines.selectExpr("order_id AS basket", "product_id AS item")
    )
    pairs = scratch.hold(
        find_frequent_pairs(basket_items, min_baskets).toDF(
            "product_a", "product_b", "baskets"
        )
    )

    support = basket_items.groupBy("item").count()
    with_support_a = join_lookup(
        pairs,
        support.toDF("product_a", "baskets_a"),
        "product_a",
        spread_by=["product_b"],
    )
    with_supports = join_lookup(
        with_support_a,
        support.toDF("product_b", "baskets_b"),
        "product_b",
        spread_by=["product_a"],
        skew_from=pairs,
    )
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    lift = (
        F.col("baskets").cast("double")
        * basket_count
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return with_supports.select("product_a", "product_b", "baskets", lift.alias("lift"))
