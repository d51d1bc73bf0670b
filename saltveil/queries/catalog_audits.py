"""Audits of catalog metadata exported from multiple databases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.audits import access, catalog, lineage
from saltveil.functions.columns import concat_sorted_distinct
from saltveil.jobs.gate import run_gate
from saltveil.model.catalog import (
    CATALOG_COLUMNS,
    CURATED_ROLE,
    CURATED_SCHEMA,
    ROLE_GRANTS,
    ROLE_MEMBERS,
    VIEW_COLUMNS,
)
from saltveil.model.policy import TREATMENTS
from saltveil.model.tables import TableSpec
from saltveil.queries.inputs import create_temp_zone
from saltveil.sources.extracts import read_extract


def _read_extracts(
    spark: SparkSession, folder: str, *specs: TableSpec
) -> list[DataFrame]:
    return [read_extract(spark, folder, spec) for spec in specs]


def audit_forbidden_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find databases whose curated schema has a raw name, email or notes column."""
    return catalog.exposure_summary(read_extract(spark, folder, CATALOG_COLUMNS))


def exposed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per raw name, email or notes column in a curated schema."""
    return catalog.find_forbidden_columns(read_extract(spark, folder, CATALOG_COLUMNS))


def curated_column_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted list of column names for each curated table."""
    curated = read_extract(spark, folder, CATALOG_COLUMNS).filter(
        F.col("table_schema") == CURATED_SCHEMA
    )
    return curated.groupBy("database_id", "table_name").agg(
        concat_sorted_distinct(F.col("column_name")).alias("column_names")
    )


def audit_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns referenced by draft views that no longer exist in the live catalog."""
    return catalog.detect_schema_drift(
        *_read_extracts(spark, folder, VIEW_COLUMNS, CATALOG_COLUMNS)
    )


def audit_unlisted_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find live curated columns that are not declared in any draft view."""
    return catalog.find_undeclared_columns(
        *_read_extracts(spark, folder, CATALOG_COLUMNS, VIEW_COLUMNS)
    )


def audit_column_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each curated column to its source columns and flag sensitive ones exposed without masking."""
    return lineage.column_lineage(
        *_read_extracts(spark, folder, VIEW_COLUMNS, CATALOG_COLUMNS)
    )


def drafted_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a masking policy from each draft curated view and report whether it is ready to publish."""
    policies = lineage.drafted_policies(
        *_read_extracts(spark, folder, VIEW_COLUMNS, CATALOG_COLUMNS)
    )
    return policies.withColumns(
        {treatment: F.array_join(treatment, ",") for treatment in TREATMENTS}
    ).drop("outputs")


def drop_cascade_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find the dependent views that would be dropped with the raw schema during a reload."""
    return lineage.cascade_impact(
        read_extract(spark, folder, VIEW_COLUMNS)
    ).withColumnRenamed("tables", "shop_tables")


def effective_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the direct and inherited roles of each login or group."""
    return access.effective_roles(read_extract(spark, folder, ROLE_MEMBERS))


def audit_raw_access(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw and private tables that the curated role can select from. Any row is a violation."""
    return access.raw_access(
        *_read_extracts(spark, folder, CATALOG_COLUMNS, ROLE_GRANTS, ROLE_MEMBERS)
    )


def audit_view_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensitive columns that the curated role can read unmasked through a view. Any row is a violation."""
    privileges = access.effective_privileges(
        *_read_extracts(spark, folder, ROLE_GRANTS, ROLE_MEMBERS), [CURATED_ROLE]
    )
    return lineage.find_view_exposures(
        *_read_extracts(spark, folder, VIEW_COLUMNS, CATALOG_COLUMNS), privileges
    )


def audit_write_access(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables that either of the two read-only roles can modify. Any row is a violation."""
    return access.write_access(
        *_read_extracts(spark, folder, CATALOG_COLUMNS, ROLE_GRANTS, ROLE_MEMBERS)
    )


def role_grant_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List the grants and revokes needed to restrict the two read-only roles to their schemas."""
    return access.build_grant_plan(
        *_read_extracts(spark, folder, CATALOG_COLUMNS, ROLE_GRANTS)
    )


def rollout_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return a go/no-go rollout decision for each database's curated layer."""
    extracts = _read_extracts(
        spark, folder, CATALOG_COLUMNS, VIEW_COLUMNS, ROLE_GRANTS, ROLE_MEMBERS
    )
    return run_gate(create_temp_zone(spark), *extracts)
