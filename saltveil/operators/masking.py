"""Apply a masking policy to a table.

Spark lets a filter or a sort resolve a column that an earlier ``select`` dropped. An alias prevents
this, so every masked DataFrame ends with one. This only guards against mistakes; protection from a
malicious reader comes from the published files and their storage permissions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.errors import PolicyError, SchemaDriftError
from saltveil.functions.columns import top_level
from saltveil.functions.hashing import salted_hash
from saltveil.model.policy import LENGTH, SALT, Policy
from saltveil.model.shop import SHOP_POLICIES, Shop
from saltveil.plans.frames import union_all
from saltveil.plans.joins import join_lookup


def require_policy_columns(name: str, df: DataFrame, policy: Policy) -> None:
    """Raise ``SchemaDriftError`` if a column the policy reads is missing or renamed. New columns are allowed."""
    missing = policy.missing_from(df.columns)
    if missing:
        raise SchemaDriftError(name, missing)


def curate(
    df: DataFrame, policy: Policy, salts: DataFrame | None = None, name: str = "curated"
) -> DataFrame:
    """Keep, hash or take the length of each column listed in ``policy``, and drop all others.

    A policy that hashes columns requires ``salts``, with one row per entity. Rows whose entity has
    no salt are dropped, since they cannot be hashed safely.
    """
    require_policy_columns(name, df, policy)
    if policy.hashes and salts is None:
        raise PolicyError(f"the policy of {name} hashes columns, so it needs salts")

    # Replace free text with its length first, so the raw text is never shuffled.
    exprs = {output.name: top_level(output.column) for output in policy.columns}
    exprs |= {
        output.name: F.length(exprs[output.name]) for output in policy.treated(LENGTH)
    }
    id_cols = {entity: f"_entity_{i}" for i, entity in enumerate(policy.entities)}
    masked = df.select(
        *[v.alias(output) for output, v in exprs.items()],
        *[top_level(e).alias(id_cols[e]) for e in id_cols],
    )

    for entity, join_key in id_cols.items():
        salt_lookup = salts.select(top_level(policy.store).alias(join_key), SALT)
        is_primary = entity == policy.entity
        if is_primary and policy.one_row_per_entity:
            salted = masked.join(salt_lookup, join_key)
        else:
            skew_from = (
                None if is_primary else df.select(top_level(entity).alias(join_key))
            )
            salted = join_lookup(
                masked,
                salt_lookup,
                join_key,
                "inner" if is_primary else "left",
                skew_from=skew_from,
            )
        hash_cols = [output.name for output in policy.hashes if output.entity == entity]
        hash_exprs = {
            output: salted_hash(top_level(output), F.col(SALT)) for output in hash_cols
        }
        masked = salted.withColumns(hash_exprs).drop(SALT)
    return masked.select(*map(top_level, policy.outputs)).alias(name)


def entity_ids(df: DataFrame, policy: Policy) -> DataFrame:
    """Return the entity ids in ``df`` that the policy needs salts for, aliased to the salt store's key column."""
    return union_all(
        df.select(top_level(entity).alias(policy.store)) for entity in policy.entities
    )


def select_allowed_columns(
    df: DataFrame, columns: Sequence[str], name: str = "curated"
) -> DataFrame:
    """Select only the allowlisted columns, so that a column added to the raw table later cannot leak."""
    return curate(df, Policy(keep=columns), name=name)


def pseudonymize(
    df: DataFrame, columns: Sequence[str], salts: DataFrame, entity: str
) -> DataFrame:
    """Replace ``columns`` with salted hashes. Others pass through, so call ``select_allowed_columns`` first."""
    passthrough_cols = [column for column in df.columns if column not in columns]
    return curate(df, Policy(keep=passthrough_cols, hash=columns, entity=entity), salts)


def text_to_length(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace free-text ``columns`` with lengths. Others pass through, so call ``select_allowed_columns`` first."""
    return curate(
        df,
        Policy(
            keep=[column for column in df.columns if column not in columns],
            length=columns,
        ),
    )


def mask_shop(raw: Shop, salts: DataFrame | None = None) -> Shop:
    """Return the masked shop tables for analysts, recomputed from the raw tables on every read like a view.

    Only the customers table needs ``salts``.
    """
    return Shop(lambda name: curate(raw.table(name), SHOP_POLICIES[name], salts, name))
