"""Recommend products based on the purchases of similar customers.

Customers are clustered by label propagation over the purchase graph. Each customer is then recommended
the most popular products, within their cluster or globally, that they have not yet bought. Every step is
linear in the number of purchases: there are no pairwise comparisons of customers or products.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saltveil.analytics.lines import is_completed
from saltveil.model.shop import Shop
from saltveil.operators.ranking import with_sequential_id
from saltveil.plans.concurrency import run_concurrently
from saltveil.plans.joins import join_lookup, shuffle_partitions
from saltveil.plans.scratch import Scratch

PROPAGATION_PASSES = 2
# Smooth each cluster's purchase rates toward the global rates, as if it had this many extra average members.
PRIOR_MEMBERS = 5
# Scale affinities to integers so that their sums do not depend on summation order.
AFFINITY_SCALE = 1e9
SLOTS_PER_ROW = 10_000


def recommend_products(shop: Shop, cutoff: date, k: int = 5) -> DataFrame:
    """Return ``k`` new products, ranked by ``place``, for each customer with a completed purchase before ``cutoff``."""
    spark = shop.orders.sparkSession
    scratch = Scratch(spark)
    purchases = scratch.hold(_count_purchases(shop, cutoff))

    def aggregate_purchases(
        key: str, total_col: str, degree_col: str
    ) -> tuple[DataFrame, dict]:
        totals = purchases.groupBy(key).agg(
            F.sum("times").alias(total_col), F.count("*").alias(degree_col)
        )
        return scratch.measure(totals, count=F.count("*"))

    (customers, customer_metrics), (products, product_metrics) = run_concurrently(
        spark,
        lambda: aggregate_purchases("customer_id", "customer_times", "owned"),
        lambda: aggregate_purchases("product_id", "product_times", "buyers"),
    )
    affinities = scratch.hold(_compute_affinities(purchases, customers, products))
    clusters = _cluster_customers(affinities, scratch)
    cluster_purchases = join_lookup(
        affinities, clusters, "customer_id", spread_by=["product_id"]
    )
    buyer_counts = scratch.hold(
        cluster_purchases.groupBy("taste", "product_id", "buyers").agg(
            F.count("*").alias("group_buyers")
        )
    )
    rankings = scratch.hold(
        _rank_group_products(
            buyer_counts, clusters, products, customer_metrics["count"]
        )
    )

    slots = _candidate_slots(customers, clusters, rankings, product_metrics["count"], k)
    candidates = join_lookup(
        slots, rankings.drop("taste"), "slot", spread_by=["customer_id"]
    )
    recommendations = candidates.groupBy("customer_id", "product_id").agg(
        F.max("score").alias("score")
    )
    recommendations = recommendations.join(
        purchases, ["customer_id", "product_id"], "left_anti"
    )
    rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    )
    return recommendations.select(
        "customer_id", rank.alias("place"), "product_id"
    ).filter(F.col("place") <= k)


def _count_purchases(shop: Shop, cutoff: date) -> DataFrame:
    orders = shop.orders.filter(is_completed() & (F.col("order_date") < cutoff)).select(
        "order_id", "customer_id"
    )
    items = shop.order_items
    valid_items = join_lookup(
        items,
        shop.products.select("product_id"),
        "product_id",
        "left_semi",
        spread_by=["order_id"],
    )
    line_items = join_lookup(
        valid_items, orders, "order_id", spread_by=["product_id"], skew_from=items
    )
    return line_items.groupBy("customer_id", "product_id").agg(
        F.count("*").alias("times")
    )


def _compute_affinities(
    purchases: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute customer-product affinities, down-weighting popular products and high-volume customers."""
    joined_df = join_lookup(
        purchases, customers, "customer_id", spread_by=["product_id"]
    )
    joined_df = join_lookup(
        joined_df,
        products,
        "product_id",
        spread_by=["customer_id"],
        skew_from=purchases,
    )
    affinity = F.col("times") / F.sqrt("customer_times") / F.sqrt("product_times")
    return joined_df.select(
        "customer_id",
        "product_id",
        "buyers",
        F.ceil(affinity * AFFINITY_SCALE).alias("affinity"),
    )


def _cluster_customers(affinities: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each customer a cluster (``taste``) by label propagation, seeded with their highest-affinity product."""

    def select_top_label(votes: DataFrame, node_col: str) -> DataFrame:
        label_weights = votes.groupBy(node_col, "taste").agg(
            F.sum("affinity").alias("weight")
        )
        return scratch.hold(
            label_weights.groupBy(node_col).agg(
                F.max(F.struct("weight", "taste"))["taste"].alias("taste")
            )
        )

    customer_labels = select_top_label(
        affinities.withColumn("taste", F.col("product_id")), "customer_id"
    )
    for _ in range(PROPAGATION_PASSES):
        product_labels = select_top_label(
            join_lookup(
                affinities, customer_labels, "customer_id", spread_by=["product_id"]
            ),
            "product_id",
        )
        customer_labels = select_top_label(
            join_lookup(
                affinities, product_labels, "product_id", spread_by=["customer_id"]
            ),
            "customer_id",
        )
    return customer_labels


def _rank_group_products(
    buyer_counts: DataFrame,
    clusters: DataFrame,
    products: DataFrame,
    customer_count: int,
) -> DataFrame:
    """Rank products globally and then per cluster, assigning consecutive slots by descending score.

    A product's ``score`` is the fraction of customers who bought it, globally or (smoothed) within the cluster.
    """
    global_rate = F.try_divide("buyers", F.lit(customer_count))
    cluster_sizes = clusters.groupBy("taste").agg(F.count("*").alias("members"))
    buyer_counts = join_lookup(
        buyer_counts, cluster_sizes, "taste", spread_by=["product_id"]
    )
    cluster_rate = (F.col("group_buyers") + PRIOR_MEMBERS * global_rate) / (
        F.col("members") + PRIOR_MEMBERS
    )

    scored_df = buyer_counts.select(
        "taste", "product_id", cluster_rate.alias("score")
    ).unionByName(
        products.select("product_id", global_rate.alias("score")),
        allowMissingColumns=True,
    )
    with_sort_key = scored_df.withColumn("shortfall", -F.col("score"))
    return with_sequential_id(
        with_sort_key, "slot", ["taste", "shortfall", "product_id"]
    ).drop("shortfall")


def _candidate_slots(
    customers: DataFrame,
    clusters: DataFrame,
    rankings: DataFrame,
    product_count: int,
    k: int,
) -> DataFrame:
    """Return the first ``owned + k`` slots of each customer's rankings, which must contain their top ``k`` new products."""
    cluster_bounds = rankings.groupBy("taste").agg(
        F.min("slot").alias("first"), F.max("slot").alias("last")
    )
    customer_bounds = join_lookup(
        clusters, cluster_bounds, "taste", spread_by=["customer_id"]
    ).join(customers, "customer_id")
    slot_ranges = customer_bounds.selectExpr(
        "customer_id",
        f"""stack(2,
            first, least(last, first + owned + {k - 1}),
            1L, least({product_count}, owned + {k})
        ) AS (first, last)""",
    )
    # Split and repartition the ranges before exploding them, to avoid skew from customers with many products.
    chunks = slot_ranges.withColumn(
        "first", F.explode(F.sequence("first", "last", F.lit(SLOTS_PER_ROW)))
    )
    repartitioned_df = chunks.repartition(
        shuffle_partitions(chunks), "customer_id", "first"
    )
    slots = F.sequence("first", F.least("last", F.col("first") + (SLOTS_PER_ROW - 1)))
    return repartitioned_df.select("customer_id", F.explode(slots).alias("slot"))
