"""Rotate unsafe salts and recompute the hashes derived from them, preserving all rows and other columns.

New salts are committed together with the old salts they replace. The old salts stay in the private
store until the curated zone has been updated, so a restarted job resumes the same rotation.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.audits.pseudonyms import build_hash_lookup
from saltveil.errors import PolicyError
from saltveil.functions.columns import top_level
from saltveil.functions.hashing import salted_hash
from saltveil.jobs.deployment import Deployment, get_hashed_tables
from saltveil.model.policy import SALT, Policy
from saltveil.operators.constraints import require_no_violations
from saltveil.operators.salts import (
    REPLACED_SALTS,
    SALTS,
    SaltStore,
    generate_salts,
    validate_salts,
)
from saltveil.plans.joins import join_lookup
from saltveil.plans.scratch import Scratch
from saltveil.sources.zone import Transaction, Snapshot


class RotationResult(NamedTuple):
    """The result of a salt rotation.

    Attributes:
        ids: IDs of the entities that received a new salt.
        files_to_purge: Superseded curated files from earlier runs that still link old hashes to IDs.
    """

    ids: DataFrame
    files_to_purge: list[str]


def rotate_salts(
    deployment: Deployment,
    raw_tables: Mapping[str, DataFrame],
    entity: str = "customer_id",
) -> RotationResult:
    """Replace every malformed or shared salt and recompute the affected published hashes with the new salts.

    ``raw_tables`` must provide the source values for every table hashed with these salts, including values
    merged in from a change feed. Extra rows are allowed. If an affected hash cannot be traced to its source
    value, the job fails before generating any salts.
    """
    txn = deployment.curated.draft()
    store = deployment.salts(entity)
    policies = get_hashed_tables(txn, entity)
    missing_tables = sorted(set(policies) - set(raw_tables))
    if missing_tables:
        raise PolicyError(
            f"a rotation also needs the raw form of: {', '.join(missing_tables)}"
        )

    with Scratch(deployment.spark) as scratch:
        initial_snapshot = store.zone.current()
        old_salts, metrics = scratch.measure(
            _find_unsafe_salts(initial_snapshot, entity), salts=F.count("*")
        )
        rotated_ids = Scratch(deployment.spark).hold(old_salts.select(entity))
        if not metrics["salts"]:
            return RotationResult(rotated_ids, [])
        active_salts = old_salts
        if REPLACED_SALTS in initial_snapshot:
            # An interrupted rotation may already have published hashes with its new salts.
            active_salts = scratch.hold(
                store.read()
                .join(rotated_ids, entity, "left_semi")
                .unionByName(old_salts)
                .distinct()
            )
        affected_rows = {
            name: _get_affected_rows(txn, name, policy, rotated_ids, scratch)
            for name, policy in policies.items()
        }
        for name, policy in policies.items():
            require_no_violations(
                _find_untraceable_hashes(
                    name, affected_rows[name], raw_tables[name], policy, active_salts
                )
            )

        rotated_snapshot = replace_unsafe_salts(
            store, old_salts, initial_snapshot.version
        )
        salts = scratch.hold(
            old_salts.join(
                rotated_snapshot.read(SALTS).withColumnRenamed(SALT, "new_salt"), entity
            )
        )
        ids_by_table = {
            name: _rehash(
                txn, name, affected_rows[name], raw_tables[name], policy, salts
            )
            for name, policy in policies.items()
        }
        txn.commit()
        files_to_purge = [
            f
            for name, ids in ids_by_table.items()
            if ids is not None
            for f in txn.zone.discard_superseded(name, ids)
        ]

    store.zone.update(lambda cleanup_txn: cleanup_txn.drop(REPLACED_SALTS))
    store.zone.discard(REPLACED_SALTS, rotated_snapshot)
    return RotationResult(rotated_ids, files_to_purge)


def replace_unsafe_salts(
    store: SaltStore, unsafe_salts: DataFrame | None = None, version: int | None = None
) -> Snapshot:
    """Replace unsafe salts as the first phase of a rotation, unless an earlier rotation is still incomplete.

    Precomputed ``unsafe_salts`` are reused if the store is still at ``version``, and recomputed otherwise.
    """
    txn = store.zone.draft()
    if REPLACED_SALTS not in txn:
        if unsafe_salts is None or version != txn.base.version:
            unsafe_salts = _find_unsafe_salts(txn.base, store.entity)
        if not txn.replace(REPLACED_SALTS, unsafe_salts):
            return txn.base
        unsafe_ids = txn.read(REPLACED_SALTS).select(store.entity)
        txn.merge(SALTS, unsafe_ids, generate_salts(unsafe_ids, store.entity))
    return txn.commit()


def _find_unsafe_salts(snapshot: Snapshot, entity: str) -> DataFrame:
    """Return the malformed or shared salts, or the salts already replaced by an incomplete rotation."""
    if REPLACED_SALTS in snapshot:
        return snapshot.read(REPLACED_SALTS)
    invalid_df = validate_salts(snapshot.read(SALTS), entity).filter(
        "malformed OR shared"
    )
    return snapshot.read(SALTS).join(invalid_df, entity, "left_semi")


def _id_column(policy: Policy) -> str | None:
    """Return the published entity ID column that applies to all of a row's hashes, if there is one."""
    return policy.shown_as(policy.entity) if len(policy.entities) == 1 else None


def _get_affected_rows(
    txn: Transaction, table: str, policy: Policy, ids: DataFrame, scratch: Scratch
) -> DataFrame:
    """Materialize and return the rows for ``ids``, or return the full table if it has no single ID column."""
    id_col = _id_column(policy)
    return (
        scratch.hold(txn.read(table, only=ids.toDF(id_col)))
        if id_col
        else txn.read(table)
    )


def _find_untraceable_hashes(
    table: str, df: DataFrame, raw_df: DataFrame, policy: Policy, salts: DataFrame
) -> dict[str, DataFrame]:
    """Find hashes with no source value if the ID is published, or hashes matching multiple IDs otherwise."""
    checks = {}
    for output in policy.hashes:
        hash_lookup = build_hash_lookup(raw_df, output, salts)
        entity_col = policy.shown_as(output.entity)
        if entity_col:
            hashes = df.select(
                top_level(entity_col).alias("id"), top_level(output.name).alias("hash")
            ).dropna()
            affected_hashes = join_lookup(
                hashes, salts.toDF("id", SALT), "id", "left_semi"
            ).distinct()
            unmatched_hashes = affected_hashes.join(
                hash_lookup, ["id", "hash"], "left_anti"
            )
            checks[
                f"{table}.{output.name} has hashes of values that its raw form lacks"
            ] = unmatched_hashes
        else:
            ambiguous_hashes = hash_lookup.groupBy("hash").count().filter("count > 1")
            checks[f"{table}.{output.name} has hashes that fit several entities"] = (
                ambiguous_hashes
            )
    return checks


def _rehash(
    txn: Transaction,
    table: str,
    df: DataFrame,
    raw_df: DataFrame,
    policy: Policy,
    salts: DataFrame,
) -> DataFrame | None:
    """Recompute the hashes in ``df``. If it has an ID column, rewrite only the affected files and return the IDs."""
    id_col = _id_column(policy)
    ids = salts.select(top_level(policy.store).alias(id_col)) if id_col else None
    for output in policy.hashes:
        join_keys = {"hash": output.name} | (
            {"id": entity_col} if (entity_col := policy.shown_as(output.entity)) else {}
        )
        new_hash = salted_hash(F.col("value"), F.col("new_salt")).alias("_renewed")
        hash_mapping = build_hash_lookup(raw_df, output, salts).select(
            *[F.col(key).alias(join_keys[key]) for key in join_keys], new_hash
        )
        joined_df = join_lookup(df, hash_mapping, list(join_keys.values()), "left")
        df = joined_df.withColumn(
            output.name, F.coalesce("_renewed", top_level(output.name))
        ).drop("_renewed")
    if id_col:
        txn.merge(table, ids, df)
    else:
        txn.replace(table, df.select(*map(top_level, policy.outputs)))
    return ids
