"""Rollout gate that validates each database's curated layer using its exported catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltveil.audits.access import effective_privileges, raw_select_grants
from saltveil.audits.catalog import (
    SOURCE_COLUMN,
    find_forbidden_columns,
    find_missing_source_columns,
)
from saltveil.functions.columns import any_of
from saltveil.model.catalog import COLUMN_KEY, CURATED_ROLE, TABLE_KEY
from saltveil.plans.frames import with_labels, union_all
from saltveil.plans.joins import repartition_by_keys, partitions_for_tables
from saltveil.sources.zone import Zone

GATE_REPORT = "rollout_findings"
CHECKS = ("missing_columns", "forbidden_columns", "raw_tables", "private_tables")


def build_gate_findings(
    catalog: DataFrame, views: DataFrame, grants: DataFrame, members: DataFrame
) -> DataFrame:
    """Return one row per failed ``check`` and offending table or column."""
    drifted = find_missing_source_columns(views.select(*SOURCE_COLUMN), catalog)
    missing_columns = (
        repartition_by_keys(
            drifted, SOURCE_COLUMN, partitions_for_tables(views, catalog)
        )
        .distinct()
        .toDF(*COLUMN_KEY)
    )
    privileges = effective_privileges(grants, members, [CURATED_ROLE])
    access_violations = raw_select_grants(
        catalog, privileges, partitions_for_tables(catalog, grants)
    ).select(
        F.concat("zone", F.lit("_tables")).alias("check"),
        *TABLE_KEY,
        F.lit(None).cast("string").alias("column_name")
    )
    return union_all(
        [
            with_labels(missing_columns, check="missing_columns"),
            with_labels(find_forbidden_columns(catalog), check="forbidden_columns"),
            access_violations.distinct(),
        ]
    )


def run_gate(
    reports: Zone,
    catalog: DataFrame,
    views: DataFrame,
    grants: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Write the findings report and return each database's failure counts and ``passed`` flag."""
    findings = reports.store(
        GATE_REPORT, build_gate_findings(catalog, views, grants, members)
    )
    counts = findings.groupBy("database_id").agg(*map(_count_check_failures, CHECKS))
    results = (
        catalog.select("database_id")
        .distinct()
        .join(counts, "database_id", "left")
        .fillna(0)
    )
    return results.withColumn("passed", ~any_of(F.col(check) > 0 for check in CHECKS))


def _count_check_failures(check: str) -> Column:
    return F.count_if(F.col("check") == check).alias(check)
