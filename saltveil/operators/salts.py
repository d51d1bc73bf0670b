"""The private salt store: one stable, unpredictable salt per entity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.errors import ConstraintViolationError, StorageError
from saltveil.functions.columns import top_level
from saltveil.functions.hashing import SALT_DIGITS, is_hex, random_salt
from saltveil.model.policy import SALT
from saltveil.plans.frames import union_all
from saltveil.plans.joins import with_key_exists_flag, prune_to_batch_keys
from saltveil.sources.zone import Transaction, Snapshot, Zone

SALTS = "salts"
# Holds the previous salts while a rotation is in progress.
REPLACED_SALTS = "replaced_salts"


class SaltStore:
    """Persistent salts for one entity type, such as customers.

    A newly generated salt is always written and read back before use, so a retried task
    cannot hash with a salt other than the stored one.
    """

    def __init__(self, spark: SparkSession, root: str, entity: str = "customer_id"):
        self.zone = Zone(spark, root)
        self.entity = entity

    def read(self) -> DataFrame:
        return self.zone.read(SALTS)

    def adopt(self, salts: DataFrame) -> int:
        """Import external salts for entities that have none in this store."""
        txn = self._checked_zone().draft()
        num_added = txn.append(
            SALTS, txn.absent(SALTS, salts.select(self.entity, SALT), [self.entity])
        )
        self._require_one_each(txn)
        txn.commit()
        return num_added

    def backfill(self, entities: DataFrame) -> int:
        """Generate a salt for each entity in ``entities`` that lacks one, and return the number added.

        The same pass validates the store: an entity with an invalid entry gets a null salt, which raises an error.
        """
        txn = self._checked_zone().draft()
        salt = F.when(F.col("entries") == 0, random_salt(F.col("entity")))
        new_salts = self._without_one_salt(txn, entities).select(
            F.col("entity").alias(self.entity), salt.alias(SALT)
        )
        num_added = txn.append(SALTS, new_salts)
        if num_added and not txn.added(SALTS).filter(F.col(SALT).isNull()).isEmpty():
            raise self._unsound()
        txn.commit()
        return num_added

    def salts_for(self, batch: DataFrame) -> DataFrame:
        """Backfill salts for one batch of a feed and return salts covering its entities.

        If another feed commits first, its salts are kept and only the remaining ones are regenerated.
        This does not scan the whole store, so call ``verify`` once before the first batch.
        """
        snapshot = self._checked_zone().update(
            lambda txn: self._add_missing(txn, batch)
        )
        return prune_to_batch_keys(snapshot.read(SALTS), batch, [self.entity])

    def verify(self) -> None:
        """Raise unless each stored entity has exactly one salt. Extra salts would duplicate its masked rows."""
        snapshot = self.zone.current()
        if SALTS in snapshot:
            self._require_one_each(snapshot)

    def _require_one_each(self, snapshot: Snapshot) -> None:
        if not self._without_one_salt(snapshot).isEmpty():
            raise self._unsound()

    def _unsound(self) -> ConstraintViolationError:
        return ConstraintViolationError(
            f"the salt store does not hold exactly one salt for each {self.entity}"
        )

    def _without_one_salt(
        self, snapshot: Snapshot, entities: DataFrame | None = None
    ) -> DataFrame:
        """Return each stored or given ``entity`` that does not have exactly one salt, with its ``entries`` count."""
        entity = top_level(self.entity).alias("entity")
        dfs = []
        if SALTS in snapshot:
            dfs.append(
                snapshot.read(SALTS).select(
                    entity, F.col(SALT).isNotNull().alias("salted")
                )
            )
        if entities is not None:
            dfs.append(
                entities.select(entity)
                .dropna()
                .withColumn("salted", F.lit(None).cast("boolean"))
            )
        agg_exprs = [
            F.count_if("salted").alias("salts"),
            F.count("salted").alias("entries"),
        ]
        return (
            union_all(dfs)
            .groupBy("entity")
            .agg(*agg_exprs)
            .filter("entity IS NULL OR salts <> 1 OR entries <> 1")
        )

    def _checked_zone(self) -> Zone:
        """Return the zone, or raise if its root contains files but is not a salt store.

        Only a missing store counts as empty. Treating anything else as empty would regenerate every salt.
        """
        if not self.zone.exists() and self.zone.root.names():
            raise StorageError(f"{self.zone.root} holds files but is not a salt store")
        return self.zone

    def _add_missing(self, txn: Transaction, entities: DataFrame) -> int:
        ids = entities.select(top_level(self.entity)).dropna().distinct()
        return txn.append(
            SALTS, generate_salts(txn.absent(SALTS, ids, [self.entity]), self.entity)
        )


def generate_salts(ids: DataFrame, entity: str) -> DataFrame:
    """Generate a random salt for each of the distinct ``ids``. The salts change on every action until written."""
    return ids.select(top_level(entity), random_salt(top_level(entity)).alias(SALT))


def validate_salts(salts: DataFrame, entity: str) -> DataFrame:
    """Flag whether each entity's salt is ``malformed`` and whether it is ``shared`` with another entity."""
    duplicate_salts = salts.groupBy(SALT).count().filter("count > 1")
    flagged = with_key_exists_flag(
        salts, duplicate_salts, SALT, "shared", spread_by=[entity]
    )
    is_well_formed = F.coalesce(is_hex(F.col(SALT), SALT_DIGITS), F.lit(False))
    return flagged.select(entity, (~is_well_formed).alias("malformed"), "shared")
