"""Streaming jobs that incrementally update curated tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from saltveil.functions.columns import top_level
from saltveil.jobs.deployment import Deployment, record_policy
from saltveil.jobs.merge import (
    CUSTOMER_CHANGES,
    apply_customer_changes,
    select_customer_changes,
    quarantine_records,
)
from saltveil.model.policy import Policy
from saltveil.model.shop import CUSTOMER_FEED, ORDER_INBOX, SHOP_POLICIES
from saltveil.model.tables import TableSpec
from saltveil.operators.intake import (
    BAD_DATE,
    MISSING_VALUE,
    UNKNOWN_CUSTOMER,
    as_orders,
    first_validation_error,
    with_known_customer,
)
from saltveil.operators.masking import curate, entity_ids, require_policy_columns
from saltveil.plans.concurrency import run_concurrently
from saltveil.sources.zone import Transaction
from saltveil.streaming.runner import StreamSourceConfig, start_micro_batch_query

ORDER_RECORDS = "order_records"
INVALID_RECORDS = "invalid_order_records"


def start_curation(
    deployment: Deployment, source: StreamSourceConfig, feed: TableSpec, policy: Policy
) -> StreamingQuery:
    """Mask incoming rows with ``policy`` and append them to the curated table named after the feed.

    An entity is assigned a salt when it first appears. The salt is committed before the rows, so a
    replayed batch produces the same hashes. Rows without an entity are dropped.
    """
    stream = source.read(deployment.spark, feed)
    require_policy_columns(feed.name, stream, policy)
    salt_store = deployment.salts(policy.store) if policy.hashes else None
    if salt_store:
        salt_store.verify()

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        record_policy(txn, feed.name, policy)
        salts = salt_store.salts_for(entity_ids(batch, policy)) if salt_store else None
        txn.append(feed.name, curate(batch, policy, salts, feed.name))

    projected = stream.select(*map(top_level, policy.inputs))
    return start_micro_batch_query(
        projected, [feed], source, deployment.curated, feed.name, process_batch
    )


def start_customer_changes(
    deployment: Deployment, source: StreamSourceConfig
) -> StreamingQuery:
    """Merge incoming changes into the curated customers. A late change never overwrites a newer one."""
    deployment.salts().verify()
    stream = select_customer_changes(source.read(deployment.spark, CUSTOMER_FEED))

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        apply_customer_changes(deployment, txn, batch)

    return start_micro_batch_query(
        stream,
        [CUSTOMER_FEED],
        source,
        deployment.curated,
        CUSTOMER_CHANGES.table,
        process_batch,
    )


def start_order_intake(
    deployment: Deployment, source: StreamSourceConfig, customers: DataFrame
) -> StreamingQuery:
    """Mask, deduplicate and append valid order records to the curated zone, and quarantine invalid ones."""
    policy = SHOP_POLICIES["orders"].also_keeping("record_id")

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        reason = first_validation_error(MISSING_VALUE, BAD_DATE, UNKNOWN_CUSTOMER)
        validated = with_known_customer(batch, customers).select(
            *batch.columns, reason.alias("reason")
        )
        valid = curate(
            as_orders(validated.filter("reason IS NULL"), "record_id"), policy
        ).distinct()
        invalid = validated.filter("reason IS NOT NULL")
        run_concurrently(
            deployment.spark,
            lambda: txn.append(
                ORDER_RECORDS, txn.absent(ORDER_RECORDS, valid, ["record_id"], batch)
            ),
            lambda: quarantine_records(
                deployment.quarantine, INVALID_RECORDS, invalid, batch
            ),
        )

    stream = source.read(deployment.spark, ORDER_INBOX)
    return start_micro_batch_query(
        stream, [ORDER_INBOX], source, deployment.curated, ORDER_RECORDS, process_batch
    )
