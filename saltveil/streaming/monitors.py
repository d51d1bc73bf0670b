"""Streaming jobs that monitor incoming data for validation errors and PII leaks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltveil.audits.leaks import build_leak_alerts
from saltveil.model.shop import ORDER_INBOX
from saltveil.model.tables import TableSpec
from saltveil.operators.intake import (
    BAD_DATE,
    BAD_STATUS,
    MISSING_VALUE,
    has_validation_error,
)
from saltveil.sources.zone import Transaction, Zone
from saltveil.streaming.runner import StreamSourceConfig, start_micro_batch_query

DAILY_INTAKE = "daily_intake"
COUNTED_RECORDS = "counted_records"
LEAK_ALERTS = "leak_alerts"
ERROR_COUNT_COLUMNS = {
    "incomplete": MISSING_VALUE,
    "bad_dates": BAD_DATE,
    "bad_statuses": BAD_STATUS,
}


def start_intake_monitor(zone: Zone, source: StreamSourceConfig) -> StreamingQuery:
    """Count order records and their validation errors by sent date.

    Duplicate records are counted once, and a late record updates the counts for the day it was sent.
    """
    metrics = ["records", *ERROR_COUNT_COLUMNS]
    stream = source.read(zone.spark, ORDER_INBOX).select(
        "record_id",
        F.col("sent_at").cast("date").alias("sent_day"),
        F.lit(1).alias("records"),
        *[
            has_validation_error(error).cast("int").alias(column)
            for column, error in ERROR_COUNT_COLUMNS.items()
        ],
    )

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        txn.append(
            COUNTED_RECORDS,
            txn.absent(COUNTED_RECORDS, batch, ["record_id"]).distinct(),
        )
        counts = txn.added(COUNTED_RECORDS).drop("record_id")
        if DAILY_INTAKE in txn:
            counts = counts.unionByName(txn.read(DAILY_INTAKE))
        txn.replace(
            DAILY_INTAKE,
            counts.groupBy("sent_day").agg(*[F.sum(m).alias(m) for m in metrics]),
        )

    return start_micro_batch_query(
        stream, [ORDER_INBOX], source, zone, DAILY_INTAKE, process_batch
    )


def start_leak_monitor(
    zone: Zone,
    source: StreamSourceConfig,
    feed: TableSpec,
    columns: Sequence[str],
    contacts: DataFrame,
) -> StreamingQuery:
    """Emit one alert for each value in ``columns`` that equals a customer's name, email or phone.

    ``contacts`` is the output of ``build_contact_index``. Every batch reads it, so it should be
    materialized or cached.
    """
    (key,) = feed.key

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        # Rows with the same key are duplicates, so a key that already has alerts cannot produce new ones.
        txn.append(
            LEAK_ALERTS,
            txn.absent(
                LEAK_ALERTS,
                build_leak_alerts(batch, key, columns, contacts),
                [key],
                batch,
            ),
        )

    stream = source.read(zone.spark, feed).select(key, *columns)
    return start_micro_batch_query(
        stream, [feed], source, zone, LEAK_ALERTS, process_batch
    )
