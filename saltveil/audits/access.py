"""Audit read and write access from exported grants. This module never modifies privileges."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.functions.columns import first_matching_label, concat_sorted_distinct
from saltveil.model.catalog import (
    BASE_TABLE,
    CURATED_ROLE,
    CURATED_SCHEMA,
    PUBLIC_ROLE,
    PRIVATE_SCHEMA,
    ROLE_SCOPES,
    TABLE_KEY,
    WRITE_PRIVILEGES,
)
from saltveil.operators.graph import shortest_paths
from saltveil.plans.frames import with_labels, union_all
from saltveil.plans.joins import (
    join_lookup,
    join_with_partitions,
    repartition_by_keys,
    partitions_for_tables,
)


def effective_roles(
    members: DataFrame, roles: Sequence[str] | None = None
) -> DataFrame:
    """Resolve transitive memberships for ``roles`` (all roles by default), excluding self-membership.

    ``hops`` is the length of the shortest membership path. ``inherited`` indicates whether privileges
    are inherited, which requires a path where every membership has ``inherit_option`` set.
    """
    edges = members.selectExpr(
        "struct(database_id, member_role AS role) AS source",
        "struct(database_id, granted_role AS role) AS target",
        "inherit_option AS marked",
    )
    paths = shortest_paths(
        edges, None if roles is None else F.col("source.role").isin(*roles)
    )
    return paths.filter("origin <> target").selectExpr(
        "origin.database_id",
        "origin.role AS role_name",
        "target.role AS reached_role",
        "hops",
        "marked AS inherited",
    )


def effective_privileges(
    grants: DataFrame, members: DataFrame, roles: Sequence[str]
) -> DataFrame:
    """Return the direct, public and inherited grants for each of ``roles``, identified by ``role_name``."""
    role_names = F.when(F.col("grantee") == PUBLIC_ROLE, F.lit(list(roles))).otherwise(
        F.array("grantee")
    )
    direct = grants.filter(F.col("grantee").isin(PUBLIC_ROLE, *roles)).withColumn(
        "role_name", F.explode(role_names)
    )
    inherited_roles = effective_roles(members.filter("inherit_option"), roles)
    grantees = inherited_roles.selectExpr(
        "database_id", "reached_role AS grantee", "role_name"
    )
    partitions = partitions_for_tables(grants, grantees)
    return direct.unionByName(
        join_lookup(grants, grantees, ["database_id", "grantee"], partitions=partitions)
    )


def raw_select_grants(
    catalog: DataFrame, effective_grants: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Return each base table outside the curated schema, with its ``zone``, once per ``grantee`` with SELECT on it.

    ``partitions`` is the result of ``partitions_for_tables`` for the catalog and the source of ``effective_grants``.
    """
    tables = catalog.filter(
        (F.col("table_type") == BASE_TABLE) & (F.col("table_schema") != CURATED_SCHEMA)
    )
    select_grants = effective_grants.filter("privilege_type = 'SELECT'").select(
        *TABLE_KEY, "grantee"
    )
    select_grants, tables = (
        repartition_by_keys(df, TABLE_KEY, partitions)
        for df in (select_grants, tables.select(*TABLE_KEY))
    )
    zone = F.when(F.col("table_schema") == PRIVATE_SCHEMA, "private").otherwise("raw")
    return join_with_partitions(
        select_grants.distinct(), tables.distinct(), TABLE_KEY, "inner", partitions
    ).withColumn("zone", zone)


def raw_access(
    catalog: DataFrame, grants: DataFrame, members: DataFrame, role: str = CURATED_ROLE
) -> DataFrame:
    """Return the raw and private tables on which ``role`` has SELECT, with the grantees that provide it.

    Tables are included even without ``schema_usage``, since a single USAGE grant would make them readable.
    """
    effective_grants = effective_privileges(grants, members, [role])
    select_grants = raw_select_grants(
        catalog, effective_grants, partitions_for_tables(catalog, grants)
    )
    tables = select_grants.groupBy(*TABLE_KEY, "zone").agg(
        concat_sorted_distinct(F.col("grantee")).alias("grantees")
    )
    schema_key = ["database_id", "table_schema"]
    usage_grants = (
        effective_grants.filter("privilege_type = 'USAGE' AND table_name IS NULL")
        .select(*schema_key)
        .distinct()
    )
    usage_grants = usage_grants.withColumn("schema_usage", F.lit(True))
    flagged = join_lookup(
        tables,
        usage_grants,
        schema_key,
        "left",
        spread_by=["table_name"],
        skew_from=grants,
    )
    return flagged.fillna(False, "schema_usage")


def write_access(
    catalog: DataFrame,
    grants: DataFrame,
    members: DataFrame,
    roles: Sequence[str] = tuple(ROLE_SCOPES),
) -> DataFrame:
    """Return the live tables and views on which a role meant to be read-only has write ``privileges``."""
    write_grants = effective_privileges(
        grants.filter(F.col("privilege_type").isin(*WRITE_PRIVILEGES)), members, roles
    )
    privileges = write_grants.groupBy("role_name", *TABLE_KEY).agg(
        concat_sorted_distinct(F.col("privilege_type")).alias("privileges")
    )
    writable_tables = privileges.join(
        catalog.select(*TABLE_KEY).distinct(), list(TABLE_KEY)
    )
    return writable_tables.select(
        "database_id", "role_name", "table_schema", "table_name", "privileges"
    )


def build_grant_plan(
    catalog: DataFrame, grants: DataFrame, scopes: Mapping[str, str] = ROLE_SCOPES
) -> DataFrame:
    """Compute the grants and revokes that leave each role with USAGE on its schema and SELECT on all its objects."""
    grant_key = [
        "database_id",
        "role_name",
        "table_schema",
        "table_name",
        "privilege_type",
    ]
    in_scope = union_all(
        with_labels(catalog.filter(F.col("table_schema") == schema), role_name=role)
        for role, schema in scopes.items()
    )
    desired_grants = in_scope.selectExpr(
        "database_id",
        "role_name",
        "table_schema",
        "stack(2, table_name, 'SELECT', NULL, 'USAGE') AS (table_name, privilege_type)",
        "true AS wanted",
    )
    current_grants = grants.filter(F.col("grantee").isin(*scopes)).withColumnRenamed(
        "grantee", "role_name"
    )
    per_grant = desired_grants.unionByName(
        current_grants.withColumn("wanted", F.lit(False))
    ).groupBy(*grant_key)
    diff = per_grant.agg(
        first_matching_label(
            {"grant": F.bool_and("wanted"), "revoke": ~F.bool_or("wanted")}
        ).alias("action")
    )
    databases = catalog.select("database_id").distinct()
    return join_lookup(
        diff.filter("action IS NOT NULL"),
        databases,
        "database_id",
        spread_by=grant_key,
        skew_from=grants,
    )
