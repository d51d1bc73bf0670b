"""Queries that replay full extracts through the streaming jobs in batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.audits.leaks import build_contact_index
from saltveil.jobs.deployment import Deployment
from saltveil.jobs.merge import CUSTOMER_CHANGES
from saltveil.model.shop import (
    CUSTOMER_FEED,
    CUSTOMERS,
    ORDER_INBOX,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_POLICIES,
    SUPPORT_TICKETS,
    TICKET_POLICY,
    MONITORED_TICKET_COLUMNS,
)
from saltveil.plans.scratch import Scratch
from saltveil.queries.inputs import (
    create_salted_deployment,
    create_temp_zone,
    with_fresh_hash,
)
from saltveil.sources.extracts import read_extract, read_shop
from saltveil.streaming.curation import (
    ORDER_RECORDS,
    start_curation,
    start_customer_changes,
    start_order_intake,
)
from saltveil.streaming.monitors import (
    DAILY_INTAKE,
    LEAK_ALERTS,
    start_intake_monitor,
    start_leak_monitor,
)
from saltveil.streaming.replay import replay
from saltveil.streaming.totals import (
    CATEGORY_REVENUE,
    ORDER_TOTALS,
    start_category_revenue,
    start_order_totals,
)


def curate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Mask streaming tickets, generating a salt the first time a new customer appears."""
    deployment = create_salted_deployment(spark, folder)
    spec = SUPPORT_TICKETS
    replay(
        spark,
        folder,
        [spec],
        lambda source: start_curation(deployment, source, spec, TICKET_POLICY),
    )
    tickets = deployment.curated.read(spec.name).select(
        *TICKET_POLICY.keep, "body_len", "email_hash"
    )
    return with_fresh_hash(tickets, folder)


def stream_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply out-of-order change events and return the latest masked state of each changed customer."""
    deployment = create_salted_deployment(spark, folder)
    replay(
        spark,
        folder,
        [CUSTOMER_FEED],
        lambda source: start_customer_changes(deployment, source),
    )
    version = deployment.curated.current()
    latest_changes = version.read(CUSTOMER_CHANGES.ledger).selectExpr(
        "customer_id", "change_id AS last_change_id"
    )
    current_customers = version.read(CUSTOMER_CHANGES.table).select(
        F.lit(False).alias("deleted"), "*"
    )
    customer_states = latest_changes.join(
        current_customers, "customer_id", "left"
    ).fillna(True, "deleted")
    return with_fresh_hash(customer_states, folder, skew_from=latest_changes)


def stream_order_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, mask and deduplicate streaming order records, and return the stored records."""
    deployment = Deployment.throwaway(spark)
    customers = read_extract(spark, folder, CUSTOMERS)
    replay(
        spark,
        folder,
        [ORDER_INBOX],
        lambda source: start_order_intake(deployment, source, customers),
    )
    return deployment.curated.read(ORDER_RECORDS).select(
        "record_id", *SHOP_POLICIES["orders"].outputs
    )


def stream_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update revenue per category from a stream of order lines."""
    zone = create_temp_zone(spark)
    shop = read_shop(spark, folder)
    orders, products = shop.orders, shop.products
    replay(
        spark,
        folder,
        [ORDER_ITEMS],
        lambda source: start_category_revenue(zone, source, orders, products),
    )
    return zone.read(CATEGORY_REVENUE)


def stream_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update order totals from separate streams of orders and order lines."""
    zone = create_temp_zone(spark)
    products = read_extract(spark, folder, PRODUCTS)
    replay(
        spark,
        folder,
        [ORDERS, ORDER_ITEMS],
        lambda source: start_order_totals(zone, source, products),
    )
    return zone.read(ORDER_TOTALS)


def stream_intake_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily volume and error counts for incoming orders, handling late and duplicate records."""
    zone = create_temp_zone(spark)
    replay(
        spark, folder, [ORDER_INBOX], lambda source: start_intake_monitor(zone, source)
    )
    return zone.read(DAILY_INTAKE)


def stream_leak_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for streaming tickets with a customer's name, email or phone in an unmasked column."""
    zone = create_temp_zone(spark)
    spec = SUPPORT_TICKETS
    columns = MONITORED_TICKET_COLUMNS
    with Scratch(spark) as scratch:
        contact_index = scratch.hold(
            build_contact_index(read_extract(spark, folder, CUSTOMERS))
        )
        replay(
            spark,
            folder,
            [spec],
            lambda source: start_leak_monitor(
                zone, source, spec, columns, contact_index
            ),
        )
    return zone.read(LEAK_ALERTS)
