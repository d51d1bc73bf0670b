"""Merge change feeds into published tables to keep them in sync with their sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.jobs.deployment import Deployment, record_policy
from saltveil.model.shop import DELETE_OP, SHOP_POLICIES
from saltveil.operators.changes import ChangeTarget, latest_per_key
from saltveil.operators.intake import (
    BAD_DATE,
    MISSING_VALUE,
    as_orders,
    first_validation_error,
)
from saltveil.operators.masking import curate
from saltveil.plans.concurrency import run_concurrently
from saltveil.plans.scratch import Scratch
from saltveil.sources.zone import Transaction, Snapshot, Zone

ORDER_CHANGES = ChangeTarget("orders", "order_id", position=("sent_at", "record_id"))
CUSTOMER_CHANGES = ChangeTarget(
    "customers", "customer_id", position=("changed_at", "change_id")
)
INVALID_RECORDS = "unusable_order_records"


def parse_valid_orders(inbox: DataFrame) -> DataFrame:
    """Parse records with all required values and a valid date into orders, keeping their sequence columns."""
    return as_orders(
        inbox.filter(first_validation_error(MISSING_VALUE, BAD_DATE).isNull()),
        *ORDER_CHANGES.position
    )


def quarantine_records(
    quarantine: Zone, table: str, invalid_records: DataFrame, inbox: DataFrame
) -> None:
    """Quarantine invalid inbox records for inspection, deduplicating redelivered records."""
    txn = quarantine.draft()
    txn.append(
        table, txn.absent(table, invalid_records, ["record_id"], inbox).distinct()
    )
    txn.commit()


def merge_orders(deployment: Deployment, inbox: DataFrame) -> Snapshot:
    """Upsert the latest record for each order into the curated orders table.

    Notes are replaced by their length before any shuffle or write. Invalid records are written
    to the private quarantine with a ``reason``.
    """
    policy = SHOP_POLICIES["orders"]
    masked = curate(
        parse_valid_orders(inbox), policy.also_keeping(*ORDER_CHANGES.position)
    )
    invalid_records = inbox.withColumn(
        "reason", first_validation_error(MISSING_VALUE, BAD_DATE)
    ).filter("reason IS NOT NULL")
    txn = deployment.curated.draft()

    def merge_changes() -> None:
        with Scratch(deployment.spark) as scratch:
            changes = scratch.hold(ORDER_CHANGES.unapplied(txn, masked))
            ORDER_CHANGES.apply(txn, changes, changes.select(*policy.outputs))

    def quarantine_invalid() -> None:
        quarantine_records(
            deployment.quarantine, INVALID_RECORDS, invalid_records, inbox
        )

    run_concurrently(deployment.spark, merge_changes, quarantine_invalid)
    return txn.commit()


def merge_customers(deployment: Deployment, feed: DataFrame) -> Snapshot:
    """Apply each customer's latest insert, update or delete to the curated customers table."""
    deployment.salts().verify()
    txn = deployment.curated.draft()
    apply_customer_changes(deployment, txn, feed)
    return txn.commit()


def select_customer_changes(feed: DataFrame) -> DataFrame:
    """Select the change feed columns needed to update the curated customers table."""
    return feed.select(
        "op", *CUSTOMER_CHANGES.position, *SHOP_POLICIES["customers"].inputs
    )


def current_customers(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply the change feed to the raw customers and return the masking policy's input columns."""
    input_columns = SHOP_POLICIES["customers"].inputs
    latest_changes = latest_per_key(
        select_customer_changes(feed), CUSTOMER_CHANGES.key, CUSTOMER_CHANGES.position
    )
    unchanged = customers.join(latest_changes, CUSTOMER_CHANGES.key, "left_anti")
    return unchanged.select(*input_columns).union(
        latest_changes.filter(F.col("op") != DELETE_OP).select(*input_columns)
    )


def apply_customer_changes(
    deployment: Deployment, txn: Transaction, feed: DataFrame
) -> None:
    """Mask pending customer changes and apply them within the transaction.

    Salts are retained across updates and deletes, so an unchanged email keeps its hash. An erased
    customer's latest change is tracked in the private location, so older changes cannot reinsert them.
    """
    policy = SHOP_POLICIES["customers"]
    target = CUSTOMER_CHANGES
    erased = deployment.erased.current()
    record_policy(txn, target.table, policy)
    unapplied = target.unapplied(txn, select_customer_changes(feed))
    if target.ledger in erased:
        unapplied = target.later_than(
            txn.absent(target.table, erased.read(target.ledger), [target.key]),
            unapplied,
        )
    with Scratch(txn.zone.spark) as scratch:
        changes = scratch.hold(unapplied)
        upserts = changes.filter(F.col("op") != DELETE_OP)
        masked = curate(upserts, policy, deployment.salts().salts_for(upserts))
        # Updating an existing table reads the rows twice, so materialize them to avoid repeating the salt join.
        target.apply(
            txn, changes, scratch.hold(masked) if txn.in_use(target.table) else masked
        )
