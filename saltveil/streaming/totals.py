"""Streaming jobs that incrementally update revenue totals."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltveil.analytics.lines import is_completed, priced_lines
from saltveil.functions.money import total
from saltveil.model.shop import ORDER_ITEMS, ORDERS, Shop
from saltveil.plans.concurrency import run_concurrently
from saltveil.plans.joins import (
    filter_to_key_range,
    join_lookup,
    aggregate_skewed,
    prune_to_batch_keys,
    partitions_for_tables,
)
from saltveil.plans.scratch import Scratch
from saltveil.sources.zone import Transaction, Zone
from saltveil.streaming.runner import StreamSourceConfig, start_micro_batch_query

CATEGORY_REVENUE = "category_revenue"
ORDER_TOTALS = "order_totals"
PENDING_LINES = "lines_awaiting_order"
ORDER_HEADER = ("customer_id", "order_date", "status")


def _prune_for_small_batch(
    df: DataFrame, batch: DataFrame, key: str, partitions: int | None
) -> DataFrame:
    """Prune ``df`` to the batch's keys, or only to its key range if ``partitions`` is set.

    For a batch that large, matching keys would cause the shuffle that pruning is meant to avoid.
    """
    return (
        filter_to_key_range(df, batch, key)
        if partitions
        else prune_to_batch_keys(df, batch, [key])
    )


def _join_product_prices(
    lines: DataFrame,
    products: DataFrame,
    *product_columns: str,
    partitions: int | None = None
) -> DataFrame:
    pruned_products = _prune_for_small_batch(products, lines, "product_id", partitions)
    return priced_lines(
        Shop.of({"order_items": lines, "products": pruned_products}),
        *product_columns,
        partitions=partitions
    )


def start_category_revenue(
    zone: Zone, source: StreamSourceConfig, orders: DataFrame, products: DataFrame
) -> StreamingQuery:
    """Update each category's line count and revenue from incoming lines that match a known order and product."""
    order_status = orders.select("order_id", is_completed().alias("completed"))

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        pruned_orders = prune_to_batch_keys(order_status, batch, ["order_id"])
        priced = _join_product_prices(batch, products, "category")
        amounts = join_lookup(
            priced, pruned_orders, "order_id", spread_by=["product_id"], skew_from=batch
        ).selectExpr(
            "category",
            "1L AS lines",
            "value AS revenue_all",
            "IF(completed, value, NULL) AS revenue_completed",
        )
        if CATEGORY_REVENUE in txn:
            amounts = amounts.unionByName(txn.read(CATEGORY_REVENUE))
        revenue_aggs = [
            total(column).alias(column)
            for column in ("revenue_all", "revenue_completed")
        ]
        txn.replace(
            CATEGORY_REVENUE,
            amounts.groupBy("category").agg(
                F.sum("lines").alias("lines"), *revenue_aggs
            ),
        )

    return start_micro_batch_query(
        source.read(zone.spark, ORDER_ITEMS),
        [ORDER_ITEMS],
        source,
        zone,
        CATEGORY_REVENUE,
        process_batch,
    )


def start_order_totals(
    zone: Zone, source: StreamSourceConfig, products: DataFrame
) -> StreamingQuery:
    """Update each order's line count and value from the order and line streams, whichever arrives first.

    Lines that arrive before their order are pre-aggregated and buffered in a separate table with no
    expiry. Notes are never read.
    """
    orders = source.read(zone.spark, ORDERS).select(
        "order_id", *ORDER_HEADER, F.lit(True).alias("is_order")
    )
    lines = source.read(zone.spark, ORDER_ITEMS).withColumn("is_order", F.lit(False))

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        with Scratch(zone.spark) as scratch:
            totals = scratch.hold(_compute_updated_totals(batch, txn, products))
            # Orders are never deleted from the totals. Pending lines are deleted once their order arrives.
            matched = (
                totals.filter("is_order")
                .drop("is_order", "waited")
                .withColumn("gone", F.lit(False))
            )
            pending = totals.filter("waited OR NOT is_order").select(
                "order_id", "lines", "order_value", "is_order"
            )
            run_concurrently(
                zone.spark,
                lambda: txn.upsert(
                    ORDER_TOTALS, matched.select("order_id"), matched, deleted="gone"
                ),
                lambda: txn.upsert(
                    PENDING_LINES,
                    pending.select("order_id"),
                    pending,
                    deleted="is_order",
                ),
            )

    stream = orders.unionByName(lines, allowMissingColumns=True)
    return start_micro_batch_query(
        stream, [ORDERS, ORDER_ITEMS], source, zone, ORDER_TOTALS, process_batch
    )


def _compute_updated_totals(
    batch: DataFrame, txn: Transaction, products: DataFrame
) -> DataFrame:
    """Compute the totals for each order in the batch by merging its stored state with its new rows.

    The ``waited`` column indicates whether the order had pending lines before this batch.
    """
    state_tables = [table for table in (ORDER_TOTALS, PENDING_LINES) if table in txn]
    partitions = partitions_for_tables(batch) and partitions_for_tables(
        batch, products, counted=sum(map(txn.unresolved, state_tables))
    )

    new_lines = _join_product_prices(
        batch.filter("NOT is_order").select(*ORDER_ITEMS.columns),
        products,
        partitions=partitions,
    )
    facts = batch.filter("is_order").select(
        "order_id", *ORDER_HEADER, F.lit(0).alias("lines")
    )
    line_facts = new_lines.selectExpr(
        *ORDER_ITEMS.key, "1 AS lines", "value AS order_value"
    )
    facts = facts.unionByName(line_facts, allowMissingColumns=True)
    facts = facts.withColumns({"touched": F.lit(True), "waited": F.lit(False)})

    if state_tables:
        state_dfs = [
            txn.read(table).withColumn("waited", F.lit(table == PENDING_LINES))
            for table in state_tables
        ]
        state = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), state_dfs
        )
        facts = facts.unionByName(
            _prune_for_small_batch(state, batch, "order_id", partitions),
            allowMissingColumns=True,
        )

    aggs = [
        *[
            F.max(column).alias(column)
            for column in (*ORDER_HEADER, "touched", "waited")
        ],
        F.sum("lines").alias("lines"),
        total("order_value").alias("order_value"),
    ]
    totals = aggregate_skewed(
        facts,
        ["order_id"],
        aggs,
        spread_by=["product_id"],
        skew_from=batch,
        partitions=partitions,
    )
    # The stream requires every order to have a status, so a null means that only its lines have arrived.
    return (
        totals.filter("touched")
        .drop("touched")
        .withColumn("is_order", F.col("status").isNotNull())
    )
