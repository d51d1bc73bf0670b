"""Queries that build and maintain the salt store and the curated zone."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.analytics.customers import customer_activity
from saltveil.analytics.people import activity_by_pseudonym
from saltveil.audits.leaks import extract_sensitive_values
from saltveil.jobs import summaries
from saltveil.jobs.analyst import run_statement
from saltveil.jobs.deployment import Deployment
from saltveil.jobs.erase import get_deleted_customers, erase, count_rows_per_id
from saltveil.jobs.merge import (
    CUSTOMER_CHANGES,
    ORDER_CHANGES,
    merge_customers,
    merge_orders,
)
from saltveil.jobs.publish import publish, publish_shop
from saltveil.jobs.rollout import publish_database, run_rollout
from saltveil.jobs.rotate import rotate_salts
from saltveil.jobs.upkeep import run_maintenance
from saltveil.jobs.validate import validate
from saltveil.model.business import INVOICES, PERSON_POLICIES, REFERRALS
from saltveil.model.policy import Policy
from saltveil.model.shop import (
    CONTACT_COLUMNS,
    CUSTOMER_FEED,
    CUSTOMERS,
    ORDER_INBOX,
    ORDERS,
    SALT_KEYS,
    SHOP_POLICIES,
    SUPPORT_TICKETS,
    TICKET_POLICY,
    Shop,
)
from saltveil.plans.concurrency import run_concurrently
from saltveil.plans.frames import literal_frame
from saltveil.plans.scratch import Scratch
from saltveil.queries.inputs import (
    create_salted_deployment,
    create_temp_zone,
    with_fresh_hash,
)
from saltveil.sources.exports import read_exports
from saltveil.sources.extracts import read_extract, read_shop, read_undeclared
from saltveil.sources.filesystem import Location

# The id of the extracts' source database in the exported catalogs.
SHOP_DATABASE = 1

_BASE_POLICY = replace(TICKET_POLICY, hash=["email", "phone"])
CANDIDATE_POLICIES = {
    "base": _BASE_POLICY,
    "with_ref": _BASE_POLICY.also_keeping("order_ref"),
    "stale": replace(_BASE_POLICY, hash=["email", "mobile"]),
}

REGIONAL_SALES = """
    WITH order_values AS (
        SELECT order_id, sum(quantity * unit_price) AS value
        FROM order_items JOIN products USING (product_id)
        GROUP BY order_id
    ), customer_years AS (
        SELECT customer_id, year(order_date) AS order_year, count(*) AS orders, sum(value) AS revenue
        FROM orders JOIN order_values USING (order_id)
        WHERE status = 'completed'
        GROUP BY customer_id, order_year
    )
    SELECT region, order_year, count(*) AS customers, sum(orders) AS orders, sum(revenue) AS revenue
    FROM customer_years JOIN customers USING (customer_id)
    GROUP BY region, order_year
"""


def salt_generate(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a new salt store with one salt per customer."""
    store = Deployment.throwaway(spark).salts()
    store.backfill(read_extract(spark, folder, CUSTOMERS))
    return store.read()


def salt_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill an existing salt store twice, and report which salts are unchanged and which are new."""
    store = create_salted_deployment(spark, folder).salts()
    customers = read_extract(spark, folder, CUSTOMERS)
    store.backfill(customers)
    store.backfill(customers)
    existing_ids = read_extract(spark, folder, SALT_KEYS).select(
        "customer_id", F.lit(False).alias("is_new")
    )
    salts = (
        store.read().join(existing_ids, "customer_id", "left").fillna(True, "is_new")
    )
    return salts.selectExpr(
        "customer_id",
        "IF(is_new, NULL, salt) AS kept_salt",
        "IF(is_new, salt, NULL) AS new_salt",
        "is_new",
    )


def salt_rotate(spark: SparkSession, folder: str) -> DataFrame:
    """Publish customers, rotate unsafe salts, and compare each email hash before and after rotation."""
    deployment = create_salted_deployment(spark, folder)
    raw = {"customers": read_extract(spark, folder, CUSTOMERS)}
    before = publish(deployment, raw, add_salts=False).read("customers")
    old_hashes = deployment.reports.store(
        "hashes_before_rotation",
        before.selectExpr("customer_id", "email_hash AS old_hash"),
    )
    rotated_ids = rotate_salts(deployment, raw).ids.withColumn("rotated", F.lit(True))
    new_hashes = deployment.curated.read("customers").selectExpr(
        "customer_id", "email_hash AS new_hash"
    )
    hashes = (
        old_hashes.join(new_hashes, "customer_id")
        .join(rotated_ids, "customer_id", "left")
        .fillna(False, "rotated")
    )
    return hashes.select("customer_id", "rotated", "old_hash", "new_hash")


def erase_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Erase customers deleted in the change feed from the salt store and every table containing their hashes."""
    deployment = create_salted_deployment(spark, folder)
    shop = read_shop(spark, folder)
    raw = {
        "customers": shop.customers,
        "orders": shop.orders,
        "tickets": read_extract(spark, folder, SUPPORT_TICKETS),
    }
    publish(
        deployment, raw, {**SHOP_POLICIES, "tickets": TICKET_POLICY}, add_salts=False
    )

    erasure = erase(
        deployment, get_deleted_customers(read_extract(spark, folder, CUSTOMER_FEED))
    )
    erasure.require_complete()
    order_counts = count_rows_per_id(
        erasure.removed.select("customer_id"),
        {"orders_left": deployment.curated.read("orders")},
    )
    return erasure.removed.join(order_counts, "customer_id").selectExpr(
        "customer_id",
        "salts > 0 AS salt_removed",
        "customers > 0 AS customer_removed",
        "tickets AS tickets_removed",
        "orders_left",
    )


def publish_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all shop tables, and summarize each customer's activity from the published data."""
    curated = Shop(publish_shop(create_salted_deployment(spark, folder), folder).read)
    return with_fresh_hash(
        customer_activity(curated), folder, skew_from=curated.customers
    )


def curated_sql_report(
    spark: SparkSession, folder: str, statement: str = REGIONAL_SALES
) -> DataFrame:
    """Publish the shop tables using existing salts, and run an analyst's SQL against the curated zone."""
    deployment = create_salted_deployment(spark, folder)
    publish_shop(deployment, folder, add_salts=False)
    return run_statement(spark, str(deployment.curated.root), statement)


def validate_deployment(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a deployment end to end, and report the results of the standard queries and checks."""
    return validate(read_shop(spark, folder), read_extract(spark, folder, SALT_KEYS))


def rollout_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Roll out three candidate ticket policies to separate targets with automatic approval."""
    tickets = read_extract(spark, folder, SUPPORT_TICKETS)
    scratch = Scratch(spark)
    sensitive_values = scratch.hold(
        extract_sensitive_values(
            (read_extract(spark, folder, CUSTOMERS), CONTACT_COLUMNS)
        )
    )
    private_path = str(create_salted_deployment(spark, folder).private)

    def roll_out_candidate(name: str, policy: Policy) -> tuple:
        deployment = Deployment(spark, private_path, scratch.path(name))
        return name, *run_rollout(
            deployment,
            "tickets",
            tickets,
            policy,
            sensitive_values,
            approve=lambda findings: True,
        )

    results = run_concurrently(
        spark,
        *[
            partial(roll_out_candidate, *candidate)
            for candidate in CANDIDATE_POLICIES.items()
        ],
    )
    schema = """
        policy string, missing_columns string, staged_rows bigint, leaked_cells bigint,
        outcome string, published_rows bigint
    """
    return literal_frame(spark, results, schema)


def publish_all_by_policy(
    spark: SparkSession, folder: str, database: int = SHOP_DATABASE
) -> DataFrame:
    """Publish all extracted tables of a database using its draft views, and report the outcome for each view."""
    exports = read_exports(spark, folder, database)
    paths = {
        row.source: Location(spark, folder) / f"{row.extract_name}.parquet"
        for row in exports.extracts.collect()
    }
    tables = {
        source: read_undeclared(spark, str(path))
        for source, path in paths.items()
        if path.exists()
    }
    sensitive_values = extract_sensitive_values(
        (read_extract(spark, folder, CUSTOMERS), CONTACT_COLUMNS)
    )
    return publish_database(
        create_salted_deployment(spark, folder), exports, tables, sensitive_values
    )


def publish_shared_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Publish customers, invoices and referrals with one pseudonym per customer, and use it as the only join key."""
    deployment = create_salted_deployment(spark, folder)
    raw = {
        spec.name: read_extract(spark, folder, spec)
        for spec in (CUSTOMERS, INVOICES, REFERRALS)
    }
    deployment.salts().backfill(raw[CUSTOMERS.name])
    sensitive_values = extract_sensitive_values((raw[CUSTOMERS.name], CONTACT_COLUMNS))
    version = publish(
        deployment, raw, PERSON_POLICIES, add_salts=False, sensitive=sensitive_values
    )
    activity = activity_by_pseudonym(*map(version.read, raw)).withColumnRenamed(
        "person", "person_hash"
    )
    return with_fresh_hash(
        activity, folder, skew_from=version.read(CUSTOMERS.name), column="person_hash"
    )


def maintain_curated_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Publish customers, run all maintenance steps, and report each customer's salt as kept, rotated or new."""
    deployment = create_salted_deployment(spark, folder)
    publish(deployment, {"customers": read_extract(spark, folder, CUSTOMERS)})
    run_maintenance(deployment, folder, read_extract(spark, folder, CUSTOMER_FEED))
    initial_salts = read_extract(spark, folder, SALT_KEYS).withColumnRenamed(
        "salt", "first_salt"
    )
    salts = deployment.salts().read().join(initial_salts, "customer_id", "left")
    return (
        deployment.curated.read("customers")
        .join(salts, "customer_id")
        .selectExpr(
            *SHOP_POLICIES["customers"].keep,
            "CASE WHEN first_salt IS NULL THEN 'new' WHEN first_salt = salt THEN 'kept' ELSE 'rotated' END AS salt_state",
            "IF(first_salt = salt, email_hash, NULL) AS email_hash",
            "IF(first_salt = salt, NULL, email_hash) AS fresh_hash",
        )
    )


def upsert_curated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish orders, upsert the inbox records, and report the merge action for each order."""
    deployment = Deployment.throwaway(spark)
    before = publish(deployment, {"orders": read_extract(spark, folder, ORDERS)})
    after = merge_orders(deployment, read_extract(spark, folder, ORDER_INBOX))
    return ORDER_CHANGES.with_merge_action(before, after)


def merge_curated_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish customers, apply the change feed, and report the merge action for each remaining customer."""
    deployment = create_salted_deployment(spark, folder)
    before = publish(deployment, {"customers": read_extract(spark, folder, CUSTOMERS)})
    after = merge_customers(deployment, read_extract(spark, folder, CUSTOMER_FEED))
    return with_fresh_hash(
        CUSTOMER_CHANGES.with_merge_action(before, after),
        folder,
        skew_from=after.read("customers"),
    )


def refresh_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Build monthly revenue by status, refresh it from the inbox, and add each group's previous order count."""
    zone = create_temp_zone(spark)
    shop = read_shop(spark, folder)
    before = summaries.build_monthly_revenue(zone, shop)
    after = summaries.refresh_monthly_revenue(
        zone, shop, read_extract(spark, folder, ORDER_INBOX)
    )
    old_counts = before.read(summaries.MONTHLY_REVENUE).select(
        *summaries.GROUP_KEYS, F.col("orders").alias("orders_before")
    )
    current_summary = after.read(summaries.MONTHLY_REVENUE).drop("valued_orders")
    return current_summary.join(old_counts, summaries.GROUP_KEYS, "left").fillna(
        0, "orders_before"
    )


def safe_aggregate_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export monthly sales by region and category, suppressing aggregates with too few customers."""
    return summaries.export_aggregates(
        read_shop(spark, folder), Scratch(spark).path("export")
    )
