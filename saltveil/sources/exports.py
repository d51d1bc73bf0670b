"""Read a database's metadata from a folder of catalog exports."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.model.catalog import (
    ADDED_CATALOG,
    CATALOG_COLUMNS,
    ROLE_GRANTS,
    ROLE_MEMBERS,
    TABLE_KEY,
    VIEW_COLUMNS,
)
from saltveil.model.tables import TableSpec
from saltveil.plans.frames import literal_frame
from saltveil.sources.extracts import extract_path, read_extract
from saltveil.sources.filesystem import Location


class DatabaseExports(NamedTuple):
    """Exported metadata for one database: columns, draft views, grants and role memberships.

    ``extracts`` has a row for each extracted ``source`` table, with its ``extract_name`` and ``entity_column``.
    """

    catalog: DataFrame
    views: DataFrame
    grants: DataFrame
    members: DataFrame
    extracts: DataFrame


def read_exports(spark: SparkSession, folder: str, database_id: int) -> DatabaseExports:
    """Read a database's exports, pushing the id filter down to every scan. ``ADDED_CATALOG`` is optional."""

    def read_filtered(spec: TableSpec) -> DataFrame:
        return read_extract(spark, folder, spec).filter(
            F.col("database_id") == database_id
        )

    has_additions = Location(spark, extract_path(folder, ADDED_CATALOG)).exists()
    additions = (
        read_filtered(ADDED_CATALOG)
        if has_additions
        else literal_frame(spark, [], ADDED_CATALOG.ddl)
    )
    source = F.concat_ws(".", "table_schema", "table_name").alias("source")
    return DatabaseExports(
        read_filtered(CATALOG_COLUMNS).unionByName(
            additions.select(*TABLE_KEY, "table_type", F.inline("columns"))
        ),
        read_filtered(VIEW_COLUMNS).union(
            additions.select(*TABLE_KEY, F.inline("links"))
        ),
        read_filtered(ROLE_GRANTS),
        read_filtered(ROLE_MEMBERS),
        additions.filter("extract_name IS NOT NULL").select(
            source, "extract_name", "entity_column"
        ),
    )
