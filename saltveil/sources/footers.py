"""Find the columns common to all files of a Parquet table, since Spark silently fills missing ones with nulls."""

import re
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from saltveil.plans.frames import literal_frame
from saltveil.sources.filesystem import Location

# Reading up to this many footers on the driver is faster than starting a Spark job.
MAX_DRIVER_FILES = 16
PARTITION_FOLDER = r"/([^/=]+)=[^/]*(?=/)"


def common_columns(spark: SparkSession, path: str) -> set[str] | None:
    """Return the lowercase data and partition column names common to all files, or None if there are no files."""
    first_files = list(islice(Location(spark, path).data_files(), MAX_DRIVER_FILES + 1))
    if len(first_files) <= MAX_DRIVER_FILES:
        return _intersection(map(_read_file_columns, first_files))
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return _read_columns_on_executors(files_df.select("_metadata.file_path"))


def common_columns_for_files(spark: SparkSession, uris: list[str]) -> set[str] | None:
    """Return the lowercase data and partition column names common to a batch of files, or None if it is empty."""
    if len(uris) <= MAX_DRIVER_FILES:
        return _intersection(
            _read_file_columns(Location(spark, unquote(uri))) for uri in uris
        )
    return _read_columns_on_executors(
        literal_frame(spark, zip(uris), "file_path string")
    )


def _read_file_columns(file: Location) -> list[str]:
    return file.footer_columns() + re.findall(PARTITION_FOLDER, str(file))


def _intersection(column_lists: Iterable[list[str]]) -> set[str] | None:
    column_sets = {
        frozenset(column.lower() for column in columns) for columns in column_lists
    }
    return set(frozenset.intersection(*column_sets)) if column_sets else None


def _read_columns_on_executors(files_df: DataFrame) -> set[str] | None:
    """Read footers on the executors and return the columns common to all files.

    The driver receives only distinct column lists and the paths PyArrow could not read, which it retries via Hadoop.
    """

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("columns", pa.list_(pa.string())), ("unread", pa.string())]
        )
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            try:
                row = {
                    "columns": pq.read_schema(uri).names
                    + re.findall(PARTITION_FOLDER, unquote(uri))
                }
            except (OSError, pa.ArrowException):
                row = {"unread": unquote(uri)}
            yield pa.RecordBatch.from_pylist([row], schema)

    results = (
        files_df.mapInArrow(read_footers, "columns array<string>, unread string")
        .distinct()
        .toLocalIterator()
    )
    spark = files_df.sparkSession
    return _intersection(
        _read_file_columns(Location(spark, path)) if path else columns
        for columns, path in results
    )
