"""Queries that read, validate and load raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.jobs.clone import clone_sample
from saltveil.jobs.load import append_batches, insert_or_quarantine, replace_tables
from saltveil.model.shop import (
    CUSTOMER_FEED,
    CUSTOMERS,
    DELETE_OP,
    ORDER_INBOX,
    ORDER_ITEMS,
    ORDERS,
    SALT_KEYS,
    STATUSES,
)
from saltveil.model.tables import TableSpec
from saltveil.operators.constraints import (
    domain_violations,
    key_violations,
    null_violations,
    foreign_key_violations,
)
from saltveil.operators.intake import parse_order_records
from saltveil.operators.ranking import next_sequential_id, with_sequential_id
from saltveil.plans.frames import with_labels, union_all
from saltveil.plans.joins import join_lookup
from saltveil.queries.inputs import create_temp_zone
from saltveil.sources.extracts import read_extract, read_shop

# Order lines that another system exports under its own column names.
INCOMING_LINES = TableSpec(
    name="lineitem", columns={"l_orderkey": "bigint", "l_partkey": "bigint"}
)


def scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse incoming order records into the declared orders schema, flagging invalid dates."""
    return parse_order_records(read_extract(spark, folder, ORDER_INBOX))


def serial_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequential order ids to incoming records by send time, starting after the highest stored id."""
    records = (
        read_extract(spark, folder, ORDER_INBOX)
        .select("record_id", "sent_at")
        .distinct()
    )
    start_id = next_sequential_id(read_extract(spark, folder, ORDERS), "order_id")
    return with_sequential_id(
        records, "new_order_id", ["sent_at", "record_id"], start_id
    ).drop("sent_at")


def load_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw zone, overwrite it with a full reload, and return the reload's stored and rejected row counts."""
    zone = create_temp_zone(spark)
    tables = read_shop(spark, folder).tables()
    replace_tables(zone, tables)
    return replace_tables(zone, tables)


def load_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append each incoming batch to the stored orders atomically."""
    zone = create_temp_zone(spark)
    shop = read_shop(spark, folder)
    zone.store("orders", shop.orders)
    return append_batches(
        zone, read_extract(spark, folder, ORDER_INBOX), shop.customers
    )


def load_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the valid new orders from the incoming records and quarantine the rest."""
    zone = create_temp_zone(spark)
    shop = read_shop(spark, folder)
    zone.store("orders", shop.orders)
    return insert_or_quarantine(
        zone, read_extract(spark, folder, ORDER_INBOX), shop.customers
    )


def staging_clone(spark: SparkSession, folder: str) -> DataFrame:
    """Clone a 1-in-8 customer sample with its related rows, and count orders, lines and products per customer."""
    clone = clone_sample(create_temp_zone(spark), read_shop(spark, folder))
    order_counts = clone.orders.groupBy("customer_id").agg(F.count("*").alias("orders"))
    order_customers = clone.orders.select("order_id", "customer_id")
    customer_lines = join_lookup(
        clone.order_items, order_customers, "order_id", spread_by=["product_id"]
    )
    per_product = customer_lines.groupBy("customer_id", "product_id").count()
    line_counts = per_product.groupBy("customer_id").agg(
        F.sum("count").alias("lines"), F.count("*").alias("products")
    )
    customers = clone.customers.select("customer_id")
    return (
        customers.join(order_counts, "customer_id", "left")
        .join(line_counts, "customer_id", "left")
        .fillna(0)
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Report required columns that contain nulls in the incoming orders and customers."""
    orders = read_extract(spark, folder, ORDER_INBOX)
    customers = read_extract(spark, folder, CUSTOMER_FEED).filter(
        F.col("op") != DELETE_OP
    )
    return union_all(
        [
            with_labels(
                null_violations(orders, ORDERS.required), table_name=ORDER_INBOX.name
            ),
            with_labels(
                null_violations(customers, CUSTOMERS.required),
                table_name=CUSTOMER_FEED.name,
            ),
        ]
    )


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Report null and duplicate primary keys in the incoming orders and order lines."""
    lines = read_extract(spark, folder, INCOMING_LINES).toDF(*ORDER_ITEMS.key)
    orders = read_extract(spark, folder, ORDER_INBOX)
    line_violations = with_labels(
        key_violations(lines, ORDER_ITEMS.key), table_name=INCOMING_LINES.name
    )
    order_violations = with_labels(
        key_violations(orders, ORDERS.key), table_name=ORDER_INBOX.name
    )
    return line_violations.unionByName(order_violations, allowMissingColumns=True)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Report foreign key violations across the shop tables, salts and order inbox."""
    shop = read_shop(spark, folder)
    relations = {
        "order_customer": (shop.orders, shop.customers, "customer_id"),
        "item_order": (shop.order_items, shop.orders, "order_id"),
        "item_product": (shop.order_items, shop.products, "product_id"),
        "customer_salt": (
            shop.customers,
            read_extract(spark, folder, SALT_KEYS),
            "customer_id",
        ),
        "inbox_customer": (
            read_extract(spark, folder, ORDER_INBOX),
            shop.customers,
            "customer_id",
        ),
    }
    return union_all(
        with_labels(foreign_key_violations(*relation), relation=name)
        for name, relation in relations.items()
    )


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Report orders whose status is not an allowed value."""
    return domain_violations(
        read_extract(spark, folder, ORDERS), ORDERS.key, "status", STATUSES
    )
