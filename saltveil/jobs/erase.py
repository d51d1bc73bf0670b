"""Data subject erasure. Deleting a subject's salt makes their pseudonyms impossible to recompute."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.errors import AuditFailedError, StorageError
from saltveil.jobs.deployment import Deployment, get_hashed_tables
from saltveil.jobs.merge import CUSTOMER_CHANGES
from saltveil.model.shop import DELETE_OP
from saltveil.operators.changes import latest_per_key, changelog_table_name
from saltveil.operators.salts import REPLACED_SALTS, SALTS
from saltveil.plans.concurrency import run_concurrently
from saltveil.plans.frames import with_labels, union_all
from saltveil.plans.joins import prune_to_batch_keys
from saltveil.plans.scratch import Scratch
from saltveil.sources.zone import Zone

ERASURE_REPORT = "last_erasure"


class ErasureResult(NamedTuple):
    """The result of an erasure.

    Attributes:
        removed: Deleted row counts per erased id, with one column per table and one for ``salts``.
        files_to_purge: Files that still contain an erased id. The erasure is complete once none remain.
    """

    removed: DataFrame
    files_to_purge: list[str]

    def require_complete(self) -> None:
        if self.files_to_purge:
            listing = "\n".join(self.files_to_purge)
            raise AuditFailedError(
                f"erased ids remain until these superseded files are deleted:\n{listing}"
            )


def get_deleted_customers(feed: DataFrame) -> DataFrame:
    """Return the ids of customers whose latest change is a delete."""
    sequence_columns = CUSTOMER_CHANGES.position
    latest_changes = latest_per_key(
        feed.select("customer_id", "op", *sequence_columns),
        "customer_id",
        sequence_columns,
    )
    return latest_changes.filter(F.col("op") == DELETE_OP).select("customer_id")


def erase(
    deployment: Deployment, ids: DataFrame, entity: str = "customer_id"
) -> ErasureResult:
    """Delete the salts for ``ids`` and their rows in every hashed table, including old versions.

    Tables without hashes are left unchanged. So are tables that do not expose the id, since their rows
    cannot be linked to the subject once the salt is deleted. Changelog entries for the erased ids
    are moved to the private location.

    Superseded files are deleted only if this run wrote them. Files from earlier runs are returned
    for the storage administrator to purge. No active version references them.
    """
    salt_store = deployment.salts(entity)
    salt_txn = salt_store.zone.draft()
    curated_txn = deployment.curated.draft()
    if REPLACED_SALTS in salt_txn:
        raise StorageError(
            "a rotation of these salts is unfinished; run it again first"
        )
    id_columns = {
        table: policy.shown_as(policy.entity)
        for table, policy in get_hashed_tables(curated_txn, entity).items()
    }
    targets = [
        (salt_txn, SALTS, entity),
        *[(curated_txn, table, key) for table, key in id_columns.items() if key],
    ]
    changelogs = [
        (curated_txn, changelog_table_name(table), key)
        for _, table, key in targets[1:]
        if changelog_table_name(table) in curated_txn
    ]

    with Scratch(deployment.spark) as scratch:
        erased = scratch.hold(ids.select(entity).dropna().distinct())
        tables = {
            table: txn.read(table).select(key).toDF(entity)
            for txn, table, key in targets
        }
        for _, changelog, key in changelogs:
            _upsert_ledger(
                deployment.erased,
                changelog,
                key,
                curated_txn.read(changelog).join(erased.toDF(key), key, "left_semi"),
            )
        report, *_ = run_concurrently(
            deployment.spark,
            partial(
                deployment.reports.store,
                ERASURE_REPORT,
                count_rows_per_id(erased, tables),
            ),
            *[
                partial(txn.merge, table, erased.toDF(key))
                for txn, table, key in targets + changelogs
            ],
        )
        curated_txn.commit()
        salt_txn.commit()
        purge_targets = [*targets, *changelogs, (salt_txn, REPLACED_SALTS, entity)]
        purge_tasks = [
            partial(_purge, txn.zone, table, erased.toDF(key))
            for txn, table, key in purge_targets
        ]
        remaining_files = run_concurrently(deployment.spark, *purge_tasks)
    return ErasureResult(report, [file for files in remaining_files for file in files])


def count_rows_per_id(ids: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows per id in each table. ``ids`` must be distinct."""
    (entity,) = ids.columns
    candidates = union_all(
        with_labels(prune_to_batch_keys(df.select(entity), ids, [entity]), table=name)
        for name, df in tables.items()
    )
    counts = candidates.groupBy(entity).agg(
        *[F.count_if(F.col("table") == table).alias(table) for table in tables]
    )
    return ids.join(counts, entity, "left").fillna(0)


def _upsert_ledger(zone: Zone, changelog: str, key: str, entries: DataFrame) -> None:
    zone.update(lambda txn: txn.upsert(changelog, entries.select(key), entries))


def _purge(zone: Zone, table: str, erased: DataFrame) -> list[str]:
    """Delete this run's superseded files, then scan the remaining files and return those with erased ids."""
    zone.discard_superseded(table, erased)
    return [str(zone.root / table / file) for file in zone.files_holding(table, erased)]
