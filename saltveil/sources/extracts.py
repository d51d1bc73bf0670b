"""Read raw extracts using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from saltveil.errors import SchemaDriftError
from saltveil.functions.columns import top_level
from saltveil.model.shop import SHOP_TABLES, Shop
from saltveil.model.tables import TableSpec
from saltveil.sources.footers import common_columns
from saltveil.sources.zone import Zone


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet file or folder using its declared schema, matching columns by name.

    Undeclared columns are never read. Raises ``SchemaDriftError`` if any file is missing a declared
    column, since Spark would silently fill it with nulls.
    """
    df = spark.read.schema(spec.ddl).parquet(path)
    require_columns(spec, common_columns(spark, path))
    return df.select(*map(top_level, spec.columns))


def require_columns(spec: TableSpec, available_columns: set[str] | None) -> None:
    """Raise ``SchemaDriftError`` if a declared column is missing. ``None`` means no files and skips the check."""
    missing_columns = (
        [] if available_columns is None else spec.missing_from(list(available_columns))
    )
    if missing_columns:
        raise SchemaDriftError(spec.name, missing_columns)


def read_undeclared(spark: SparkSession, path: str) -> DataFrame:
    """Read the columns common to all files. A policy that needs any other column fails its schema drift check."""
    df = spark.read.parquet(path)
    available_columns = common_columns(spark, path)
    return df.select(
        *[
            top_level(column)
            for column in df.columns
            if column.lower() in available_columns
        ]
    )


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files with schema merging, returning the union of their columns."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def extract_path(folder: str, spec: TableSpec) -> str:
    return f"{str(folder).rstrip('/')}/{spec.extract_name}.parquet"


def read_extract(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read one table from a folder that contains a ``<name>.parquet`` file or folder per table."""
    return read_table(spark, extract_path(folder, spec), spec)


def read_shop(spark: SparkSession, location: str) -> Shop:
    """Read the shop tables from a raw or curated zone, falling back to a folder of extracts."""
    zone = Zone(spark, location)
    if zone.exists():
        return Shop(zone.current().read)
    return Shop(lambda name: read_extract(spark, location, SHOP_TABLES[name]))
