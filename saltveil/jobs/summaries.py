"""Summary tables: incrementally updated monthly revenue, daily sketches, and exports with suppression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.analytics.lines import order_values
from saltveil.analytics.revenue import MIN_CUSTOMERS, aggregate_with_suppression
from saltveil.analytics.sketches import daily_customer_sketches
from saltveil.functions.dates import order_month
from saltveil.functions.money import total
from saltveil.jobs.merge import ORDER_CHANGES, parse_valid_orders
from saltveil.model.shop import Shop
from saltveil.operators.changes import ChangeTarget
from saltveil.plans.concurrency import run_concurrently
from saltveil.plans.frames import union_all
from saltveil.plans.joins import prune_to_batch_keys
from saltveil.plans.scratch import Scratch
from saltveil.sources.zone import Snapshot, Zone

MONTHLY_REVENUE = "monthly_revenue"
DAILY_CUSTOMERS = "daily_customers"
# Tracks each order's contribution to the summary so it can be retracted when the order is updated.
CONTRIBUTIONS = ChangeTarget("order_contributions", "order_id", ORDER_CHANGES.position)
GROUP_KEYS = ["order_month", "status"]


def build_monthly_revenue(zone: Zone, shop: Shop) -> Snapshot:
    """Fully rebuild the table of order counts and revenue by month and status."""
    txn = zone.draft()
    orders = shop.orders.select("order_id", order_month(), "status")
    txn.replace(CONTRIBUTIONS.table, _with_order_value(orders, order_values(shop)))
    txn.replace(
        MONTHLY_REVENUE,
        _aggregate_totals(_to_signed_totals(txn.read(CONTRIBUTIONS.table), sign=1)),
    )
    txn.drop(CONTRIBUTIONS.ledger)
    return txn.commit()


def refresh_monthly_revenue(zone: Zone, shop: Shop, order_feed: DataFrame) -> Snapshot:
    """Incrementally apply new and updated orders to the summary, using the line items in ``shop``.

    Only each changed order's previous and current months are updated: its old contribution is
    subtracted and its new one added. Unchanged orders are not re-aggregated.
    """
    txn = zone.draft()
    incoming_orders = parse_valid_orders(order_feed).select(
        "order_id", order_month(), "status", *CONTRIBUTIONS.position
    )
    with Scratch(zone.spark) as scratch:
        changed_orders = scratch.hold(CONTRIBUTIONS.unapplied(txn, incoming_orders))
        line_items = prune_to_batch_keys(shop.order_items, changed_orders, ["order_id"])
        changes = scratch.hold(
            _with_order_value(changed_orders, order_values(shop, items=line_items))
        )
        new_contributions = changes.drop(*CONTRIBUTIONS.position)
        old_contributions = prune_to_batch_keys(
            txn.read(CONTRIBUTIONS.table), changes, ["order_id"]
        ).join(changes, "order_id", "left_semi")

        def update_monthly_totals() -> None:
            deltas = scratch.hold(
                _sum_groups(
                    union_all(
                        [
                            _to_signed_totals(new_contributions, sign=1),
                            _to_signed_totals(old_contributions, sign=-1),
                        ]
                    )
                )
            )
            affected_months = deltas.select("order_month").distinct()
            existing_totals = txn.read(MONTHLY_REVENUE).join(
                affected_months, "order_month", "left_semi"
            )
            txn.merge(
                MONTHLY_REVENUE,
                affected_months,
                _aggregate_totals(existing_totals.unionByName(deltas)),
            )

        run_concurrently(
            zone.spark,
            update_monthly_totals,
            lambda: CONTRIBUTIONS.apply(txn, changes, new_contributions),
        )
    return txn.commit()


def _with_order_value(orders: DataFrame, values: DataFrame) -> DataFrame:
    return orders.join(values.select("order_id", "value"), "order_id", "left")


def _to_signed_totals(contributions: DataFrame, sign: int) -> DataFrame:
    """Return signed deltas. ``valued_orders`` counts orders with line items, to distinguish null from zero revenue."""
    return contributions.select(
        *GROUP_KEYS,
        F.lit(sign).alias("orders"),
        F.when(F.col("value").isNotNull(), sign).otherwise(0).alias("valued_orders"),
        (F.col("value") if sign > 0 else -F.col("value")).alias("revenue"),
    )


def _sum_groups(totals: DataFrame) -> DataFrame:
    count_exprs = [
        F.sum(column).alias(column) for column in ("orders", "valued_orders")
    ]
    return totals.groupBy(*GROUP_KEYS).agg(
        *count_exprs, total("revenue").alias("revenue")
    )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    groups = _sum_groups(totals).filter("orders > 0")
    return groups.withColumn(
        "revenue", F.when(F.col("valued_orders") > 0, F.col("revenue"))
    )


def store_daily_customers(zone: Zone, orders: DataFrame) -> DataFrame:
    """Upsert a customer sketch for each date in ``orders`` and return the full sketch table."""
    txn = zone.draft()
    order_dates = orders.select("order_date").distinct()
    txn.merge(DAILY_CUSTOMERS, order_dates, daily_customer_sketches(orders))
    return txn.commit().read(DAILY_CUSTOMERS)


def export_aggregates(
    shop: Shop, path: str, min_customers: int = MIN_CUSTOMERS
) -> DataFrame:
    """Write monthly aggregates as plain Parquet to a new path for external consumers, and read them back."""
    aggregates = aggregate_with_suppression(shop, min_customers)
    aggregates.write.parquet(path)
    return aggregates.sparkSession.read.schema(aggregates.schema).parquet(path)
