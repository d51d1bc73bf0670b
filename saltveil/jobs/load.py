"""Load data into the raw zone, enforcing relational constraints.

Each load commits its rows, rejects and outcomes atomically, so interrupted runs are
invisible to readers and reruns do not insert duplicates.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.errors import SchemaDriftError
from saltveil.functions.columns import any_of, first_matching_label, top_level
from saltveil.model.shop import SHOP_TABLES
from saltveil.model.tables import TableSpec
from saltveil.operators.admission import find_conflicting_batches
from saltveil.operators.constraints import (
    cast_declared_columns,
    foreign_key_violations,
    require_primary_keys_and_not_null,
    require_no_violations,
    require_foreign_keys,
)
from saltveil.operators.intake import (
    BAD_DATE,
    BAD_STATUS,
    MISSING_VALUE,
    UNKNOWN_CUSTOMER,
    as_orders,
    first_validation_error,
    with_known_customer,
)
from saltveil.operators.ranking import next_sequential_id, with_sequential_id
from saltveil.plans.concurrency import run_concurrently
from saltveil.plans.frames import with_labels, union_all
from saltveil.plans.joins import with_key_exists_flag, join_lookup, prune_to_batch_keys
from saltveil.plans.scratch import Scratch
from saltveil.sources.zone import Transaction, Snapshot, Zone

BATCH_OUTCOMES = "order_batch_outcomes"
BATCHED_RECORDS = "order_batch_records"
REJECTED_BATCHES = "rejected_order_batches"
RECORD_OUTCOMES = "order_record_outcomes"
REJECTED_RECORDS = "rejected_order_records"
ROW_COUNT_COLUMNS = ["rows_read", "rows_stored", "rows_set_aside"]


def quarantine_table_name(table: str) -> str:
    return f"{table}_set_aside"


def replace_tables(
    zone: Zone,
    tables: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec] = SHOP_TABLES,
) -> DataFrame:
    """Overwrite the entire zone with ``tables``. ``specs`` must list parent tables before their children.

    A null required value or a duplicate key fails the load before anything is written. Orphan rows
    are quarantined in ``<table>_set_aside`` with a ``reason``. Returns each table's ``rows_read``,
    along with ``rows_stored`` and ``rows_set_aside`` counted from the committed snapshot.
    """
    require_primary_keys_and_not_null(tables, specs)
    txn = zone.draft()
    for table in list(txn.tables):
        txn.drop(table)

    with Scratch(zone.spark) as scratch:
        outputs = {}
        for name, spec in specs.items():
            outputs[name] = tables[name]
            if spec.parents:
                flagged = _flag_orphan_rows(tables[name], spec, outputs, scratch)
                outputs[name] = flagged.filter("reason IS NULL").drop("reason")
                outputs[quarantine_table_name(name)] = flagged.filter(
                    "reason IS NOT NULL"
                )
        run_concurrently(
            zone.spark,
            *[partial(txn.replace, name, df) for name, df in outputs.items()],
        )
    return _row_counts({name: tables[name] for name in specs}, txn.commit())


def _flag_orphan_rows(
    df: DataFrame,
    spec: TableSpec,
    parent_tables: Mapping[str, DataFrame],
    scratch: Scratch,
) -> DataFrame:
    """Add a ``reason`` column naming the first foreign key with no match in ``parent_tables``, or null.

    Orphan keys are computed first. There are usually few, which avoids shuffling ``df``.
    """

    def find_orphan_keys(column: str) -> DataFrame:
        violations = foreign_key_violations(
            df, parent_tables[spec.parents[column]], column
        )
        return scratch.hold(violations.select(F.col("missing_id").alias(column)))

    flagged = df
    for orphan_keys in run_concurrently(
        df.sparkSession, *[partial(find_orphan_keys, column) for column in spec.parents]
    ):
        (column,) = orphan_keys.columns
        flagged = with_key_exists_flag(
            flagged,
            orphan_keys,
            column,
            f"unknown_{column}",
            spread_by=spec.key,
            skew_from=df,
        )
    reason = first_matching_label(
        {f"unknown_{column}": F.col(f"unknown_{column}") for column in spec.parents}
    )
    return flagged.select(*df.columns, reason.alias("reason"))


def _row_counts(tables: Mapping[str, DataFrame], snapshot: Snapshot) -> DataFrame:
    counts = []
    for name, source_df in tables.items():
        dfs = [
            source_df,
            *[
                snapshot.read(table)
                for table in (name, quarantine_table_name(name))
                if table in snapshot
            ],
        ]
        counts += [
            with_labels(df.groupBy().count(), table_name=name, measure=m)
            for m, df in zip(ROW_COUNT_COLUMNS, dfs)
        ]
    return (
        union_all(counts)
        .groupBy("table_name")
        .pivot("measure", ROW_COUNT_COLUMNS)
        .sum("count")
        .fillna(0)
    )


def insert_rows(
    zone: Zone, spec: TableSpec, df: DataFrame, serial_order: Sequence[str] = ()
) -> int:
    """Insert rows into a table by column name. Any constraint violation fails the entire insert.

    Nullable columns may be omitted. If ``serial_order`` is given, the key may be omitted too: rows are
    assigned the next sequential ids, ordered by those columns. Returns the number of rows inserted.
    """
    txn, name = zone.draft(), spec.name
    if serial_order:
        (key,) = spec.key
        df = with_sequential_id(
            df,
            key,
            serial_order,
            next_sequential_id(txn.read(name), key) if name in txn else 1,
        )
    missing_columns = [column for column in spec.required if column not in df.columns]
    if missing_columns:
        raise SchemaDriftError(name, missing_columns)

    cast_exprs = cast_declared_columns(df, spec)
    typed_df = df.select(*[expr.alias(column) for column, expr in cast_exprs.items()])
    cast_failed = any_of(
        top_level(c).isNotNull() & cast_exprs[c].isNull()
        for c in spec.columns
        if c in df.columns
    )
    checks = {f"{name} has values of the wrong type": df.filter(cast_failed)}
    if name in txn and spec.key:
        existing_df = prune_to_batch_keys(txn.read(name), typed_df, spec.key)
        checks[f"{name} already holds some of the keys"] = existing_df.select(
            *spec.key
        ).intersect(typed_df.select(*spec.key))
    require_no_violations(checks)
    require_primary_keys_and_not_null({name: typed_df}, {name: spec})
    require_foreign_keys(
        {name: typed_df}
        | {parent: txn.read(parent) for parent in spec.parents.values()},
        {name: spec},
    )

    inserted_count = txn.append(name, typed_df)
    txn.commit()
    return inserted_count


def append_batches(zone: Zone, inbox: DataFrame, customers: DataFrame) -> DataFrame:
    """Append order batches to the zone in batch order, accepting or rejecting each batch atomically.

    A batch's ``outcome`` is the first that applies: ``invalid`` (a record has a missing value, invalid date
    or unknown customer), ``repeated_key``, ``key_conflict`` (with an existing order or an earlier loaded
    batch), otherwise ``loaded``. Previously processed records are skipped, and new records for an already
    processed batch are rejected as ``late``. Returns the outcomes of this and all previous runs.
    """
    txn = zone.draft()
    with Scratch(zone.spark) as scratch:
        new_records = scratch.hold(
            _get_unprocessed_records(txn, BATCHED_RECORDS, inbox, customers)
        )
        records = _reject_late_records(txn, new_records, inbox.columns, scratch)
        batches = scratch.hold(_validate_batches_independently(records))

        candidate_batches = batches.filter("outcome IS NULL").select("batch_id")
        candidate_records = join_lookup(
            records, candidate_batches, "batch_id", "left_semi", spread_by=["record_id"]
        )
        conflicts = find_conflicting_batches(
            candidate_records.selectExpr("batch_id AS batch", "order_id AS key"),
            scratch,
        )
        outcomes = batches.join(
            conflicts, F.col("batch_id") == F.col("batch"), "left"
        ).selectExpr(
            "batch_id",
            "records",
            "coalesce(outcome, IF(batch IS NULL, 'loaded', 'key_conflict')) AS outcome",
        )

        classified = join_lookup(
            records, outcomes.drop("records"), "batch_id", spread_by=["record_id"]
        )
        is_loaded = F.col("outcome") == "loaded"
        rows_added = F.when(is_loaded, F.col("records")).otherwise(0)
        run_concurrently(
            zone.spark,
            lambda: txn.append("orders", as_orders(classified.filter(is_loaded))),
            lambda: txn.append(
                REJECTED_BATCHES,
                classified.filter(~is_loaded).select(*inbox.columns, "outcome"),
            ),
            lambda: txn.append(
                BATCH_OUTCOMES, outcomes.withColumn("rows_added", rows_added)
            ),
            lambda: txn.append(
                BATCHED_RECORDS, new_records.select("record_id", "batch_id")
            ),
        )
    return txn.commit().read(BATCH_OUTCOMES)


def _reject_late_records(
    txn: Transaction, records: DataFrame, input_columns: list[str], scratch: Scratch
) -> DataFrame:
    """Reject records whose batch has already been processed and return the rest."""
    if BATCH_OUTCOMES not in txn:
        return records
    processed_batches = prune_to_batch_keys(
        txn.read(BATCH_OUTCOMES), records, ["batch_id"]
    )
    flagged = scratch.hold(
        with_key_exists_flag(
            records, processed_batches, "batch_id", "late", spread_by=["record_id"]
        )
    )
    txn.append(
        REJECTED_BATCHES,
        flagged.filter("late").select(*input_columns, F.lit("late").alias("outcome")),
    )
    return flagged.filter("NOT late")


def _validate_batches_independently(records: DataFrame) -> DataFrame:
    """Return each batch's ``outcome`` (null if valid), without checking for conflicts between batches."""
    order_stats = records.groupBy("batch_id", "order_id").agg(
        F.count("*").alias("records"),
        F.bool_or(
            first_validation_error(
                MISSING_VALUE, BAD_DATE, UNKNOWN_CUSTOMER
            ).isNotNull()
        ).alias("invalid"),
        F.bool_or("already_stored").alias("already_stored"),
    )
    rejection_rules = {
        "invalid": F.bool_or("invalid"),
        "repeated_key": F.max("records") > 1,
        "key_conflict": F.bool_or("already_stored"),
    }
    return order_stats.groupBy("batch_id").agg(
        F.sum("records").alias("records"),
        first_matching_label(rejection_rules).alias("outcome"),
    )


def insert_or_quarantine(
    zone: Zone, inbox: DataFrame, customers: DataFrame
) -> DataFrame:
    """Insert valid records for new orders and quarantine the rest.

    Valid records are deduplicated by order, keeping the lowest ``record_id``. Previously processed
    records are skipped. Returns the ``outcome`` of every record from this and all previous runs.
    """
    txn = zone.draft()
    rejection_reason = F.coalesce(
        first_validation_error(MISSING_VALUE, BAD_DATE, BAD_STATUS, UNKNOWN_CUSTOMER),
        F.when(F.col("already_stored"), "already_stored"),
    )
    with Scratch(zone.spark) as scratch:
        new_records = _get_unprocessed_records(txn, RECORD_OUTCOMES, inbox, customers)
        records = scratch.hold(
            new_records.select(*inbox.columns, rejection_reason.alias("fault"))
        )
        order_stats = (
            records.filter("fault IS NULL")
            .groupBy("order_id")
            .agg(F.min("record_id"), F.count("*"))
        )
        duplicate_orders = scratch.hold(
            order_stats.toDF("order_id", "winner", "rivals").filter("rivals > 1")
        )

        outcome = F.expr(
            "coalesce(fault, IF(record_id > winner, 'repeated_key', 'inserted')) AS outcome"
        )
        classified = join_lookup(
            records, duplicate_orders, "order_id", "left", spread_by=["record_id"]
        )
        classified = classified.select(*inbox.columns, outcome)
        is_inserted = F.col("outcome") == "inserted"
        run_concurrently(
            zone.spark,
            lambda: txn.append("orders", as_orders(classified.filter(is_inserted))),
            lambda: txn.append(REJECTED_RECORDS, classified.filter(~is_inserted)),
            lambda: txn.append(
                RECORD_OUTCOMES, classified.select("record_id", "order_id", "outcome")
            ),
        )
    return txn.commit().read(RECORD_OUTCOMES)


def _get_unprocessed_records(
    txn: Transaction, processed_table: str, inbox: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return distinct records not in ``processed_table``, with ``known_customer`` and ``already_stored`` flags."""
    records = txn.absent(processed_table, inbox, ["record_id"]).distinct()
    existing_ids = prune_to_batch_keys(
        txn.read("orders").select("order_id"), inbox, ["order_id"]
    )
    flagged = with_known_customer(records, customers)
    return with_key_exists_flag(
        flagged,
        existing_ids,
        "order_id",
        "already_stored",
        spread_by=["record_id"],
        skew_from=inbox,
    )
