"""Compare live catalogs with declared view definitions across all databases in one pass."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.functions.columns import any_of, concat_sorted_distinct
from saltveil.model.catalog import COLUMN_KEY, CURATED_SCHEMA, TABLE_KEY
from saltveil.model.shop import FORBIDDEN_COLUMNS
from saltveil.plans.joins import join_lookup, repartition_by_keys, partitions_for_tables

SOURCE_TABLE = ("database_id", "source_schema", "source_table")
SOURCE_COLUMN = (*SOURCE_TABLE, "source_column")


def find_forbidden_columns(
    catalog: DataFrame, forbidden: Iterable[tuple[str, str]] = FORBIDDEN_COLUMNS
) -> DataFrame:
    """Return the curated columns that match a forbidden (table, column) pair."""
    is_forbidden = any_of(
        (F.col("table_name") == table) & (F.col("column_name") == column)
        for table, column in forbidden
    )
    return catalog.filter(
        (F.col("table_schema") == CURATED_SCHEMA) & is_forbidden
    ).select(*COLUMN_KEY)


def exposure_summary(catalog: DataFrame) -> DataFrame:
    """Count and list the forbidden columns for each database that exposes any."""
    per_database = find_forbidden_columns(catalog).groupBy("database_id")
    return per_database.agg(
        F.count("*").alias("exposed_count"),
        concat_sorted_distinct(F.concat_ws(".", "table_name", "column_name")).alias(
            "exposed_columns"
        ),
    )


def find_missing_source_columns(views: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the view definition rows whose source column is missing from the live catalog."""
    live_columns = catalog.select(*COLUMN_KEY).toDF(*SOURCE_COLUMN)
    return join_lookup(
        views,
        live_columns,
        SOURCE_COLUMN,
        "left_anti",
        partitions=partitions_for_tables(views, catalog),
    )


def detect_schema_drift(views: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each view's missing source columns. ``reason`` says whether the table or only the column is missing."""
    drift_key = [
        "database_id",
        "view_schema",
        "view_name",
        "source_schema",
        "source_table",
        "source_column",
    ]
    missing_columns = (
        find_missing_source_columns(views, catalog).select(*drift_key).distinct()
    )
    partitions = partitions_for_tables(views, catalog)
    live_tables = repartition_by_keys(
        catalog.select(*TABLE_KEY).toDF(*SOURCE_TABLE), SOURCE_TABLE, partitions
    )
    tables = live_tables.distinct().withColumn("reason", F.lit("column_missing"))
    with_reason = join_lookup(
        missing_columns,
        tables,
        SOURCE_TABLE,
        "left",
        spread_by=drift_key,
        skew_from=views,
        partitions=partitions,
    )
    return with_reason.select(*drift_key, "reason").fillna("table_missing", "reason")


def find_undeclared_columns(catalog: DataFrame, views: DataFrame) -> DataFrame:
    """Return live curated columns not in any view definition, which suggests a wildcard view or untracked change."""
    declared = views.select(
        "database_id", "view_schema", "view_name", "view_column"
    ).toDF(*COLUMN_KEY)
    is_curated = F.col("table_schema") == CURATED_SCHEMA
    undeclared = catalog.filter(is_curated).join(
        declared.filter(is_curated).distinct(), list(COLUMN_KEY), "left_anti"
    )
    return undeclared.select("database_id", "table_name", "column_name", "data_type")
