"""Storage locations used by the masking jobs."""

from dataclasses import asdict

from pyspark.sql import SparkSession

from saltveil.errors import StorageError
from saltveil.model.policy import Policy
from saltveil.operators.salts import SaltStore
from saltveil.plans.scratch import Scratch
from saltveil.sources.filesystem import Location
from saltveil.sources.zone import Transaction, Snapshot, Zone


class Deployment:
    """A curated zone readable by analysts and a private location restricted to the jobs.

    All potentially sensitive data is stored in the private location: salts, staged tables awaiting
    audit, quarantined records, audit reports and the latest changelog entries of erased entities.
    """

    def __init__(self, spark: SparkSession, private: str, curated: str):
        self.spark = spark
        self.private = Location(spark, private)
        self.curated = Zone(spark, curated)
        if self.private.contains(self.curated.root) or self.curated.root.contains(
            self.private
        ):
            raise StorageError(
                "the private and the curated location must not contain each other"
            )
        self.staging = self.private / "staging"
        self.quarantine = Zone(spark, str(self.private / "quarantine"))
        self.reports = Zone(spark, str(self.private / "reports"))
        self.erased = Zone(spark, str(self.private / "erased"))
        self._stores: dict[str, SaltStore] = {}

    @classmethod
    def throwaway(cls, spark: SparkSession) -> "Deployment":
        """Create an empty deployment in a new directory under the shared checkpoint directory."""
        scratch = Scratch(spark)
        return cls(spark, scratch.path("private"), scratch.path("curated"))

    def salts(self, entity: str = "customer_id") -> SaltStore:
        """Return the named salt store. A policy's store name defaults to its entity column."""
        if entity not in self._stores:
            self._stores[entity] = SaltStore(
                self.spark, str(self.private / "salts" / entity), entity
            )
        return self._stores[entity]

    def require_apart_from(self, raw_path: str) -> None:
        location = Location(self.spark, raw_path)
        if self.private.contains(location) or self.curated.root.contains(location):
            raise StorageError(
                "raw data must lie outside the private and the curated location"
            )


def record_policy(txn: Transaction, table: str, policy: Policy) -> None:
    """Record a curated table's policy in the commit metadata so later jobs can identify its salt store."""
    txn.marks[f"policy:{table}"] = asdict(policy)


def restore_policy(txn: Transaction, table: str, snapshot: Snapshot) -> None:
    txn.marks[f"policy:{table}"] = snapshot.marks.get(f"policy:{table}")


def get_hashed_tables(curated: Snapshot, entity: str) -> dict[str, Policy]:
    """Return the policies of published tables hashed with the entity's salts, keyed by table name."""
    policy_configs = {
        table: curated.marks.get(f"policy:{table}") for table in curated.tables
    }
    policies = {
        table: Policy.from_dict(config)
        for table, config in policy_configs.items()
        if config
    }
    return {
        table: policy
        for table, policy in policies.items()
        if policy.hashes and policy.store == entity
    }
