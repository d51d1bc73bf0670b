"""Apply a change data capture (CDC) feed to a stored table, regardless of arrival order.

A companion changelog table records the position of the last change applied to each key, including
deletes. Duplicate and stale changes are detected against it and ignored, both within a run and
across runs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.plans.concurrency import run_concurrently
from saltveil.plans.joins import prune_to_batch_keys
from saltveil.sources.zone import Transaction, Snapshot


def changelog_table_name(table: str) -> str:
    return f"{table}_changes"


def latest_per_key(changes: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest change for each key according to the ``order_by`` columns.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_columns = [column for column in changes.columns if column != key]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return changes.groupBy(key).agg(latest.alias("latest")).select(key, "latest.*")


@dataclass(frozen=True)
class ChangeTarget:
    """A CDC target table, its key, and the columns that order the changes for each key."""

    table: str
    key: str
    position: tuple[str, ...]

    @property
    def ledger(self) -> str:
        return changelog_table_name(self.table)

    def unapplied(self, snapshot: Snapshot, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key, unless it or a newer change has already been applied."""
        latest = latest_per_key(changes, self.key, self.position)
        if self.ledger not in snapshot:
            return latest
        return self.later_than(
            prune_to_batch_keys(snapshot.read(self.ledger), changes, [self.key]), latest
        )

    def later_than(self, changelog: DataFrame, latest: DataFrame) -> DataFrame:
        """Filter ``latest`` (one change per key) to changes whose changelog entry is missing or older."""
        joined = latest.join(
            changelog.select(self.key, F.struct(*self.position).alias("applied")),
            self.key,
            "left",
        )
        return joined.filter(
            F.col("applied").isNull() | (F.struct(*self.position) > F.col("applied"))
        ).drop("applied")

    def apply(
        self, transaction: Transaction, changes: DataFrame, upserts: DataFrame
    ) -> None:
        """Write ``upserts`` to the table and update the changelog. Changed keys missing from ``upserts`` are deleted.

        ``changes`` is the materialized result of ``unapplied``.
        """
        keys = changes.select(self.key)
        changelog_entries = changes.select(
            self.key, *self.position, F.lit(transaction.version).alias("version")
        )
        run_concurrently(
            changes.sparkSession,
            lambda: transaction.upsert(self.table, keys, upserts),
            lambda: transaction.upsert(self.ledger, keys, changelog_entries),
        )

    def with_merge_action(self, before: Snapshot, after: Snapshot) -> DataFrame:
        """Return the table in ``after`` with a ``merge_action`` of inserted, updated or kept since ``before``."""
        changed_keys = (
            after.read(self.ledger)
            .filter(F.col("version") > before.version)
            .select(self.key)
        )
        existing_keys = before.read(self.table).select(
            self.key, F.lit("updated").alias("merge_action")
        )
        actions = changed_keys.join(existing_keys, self.key, "left").fillna(
            "inserted", "merge_action"
        )
        return (
            after.read(self.table)
            .join(actions, self.key, "left")
            .fillna("kept", "merge_action")
        )
