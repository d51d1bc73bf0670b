"""Helpers for comparing Spark results with expected rows and with DuckDB."""

import multiprocessing
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ProcessPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from saltveil import build_session

DUCKDB_TO_SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet extract in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the normalized rows as a multiset, ignoring order but preserving duplicates."""
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in local_rows)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_counts = bag(actual)
    expected_counts = bag(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected: {extra[:5]}\n{len(missing)} missing: {missing[:5]}"


def assert_matches_sql(
    result_df: DataFrame, sql: str, folder: str, ignored_columns: Iterable[str] = ()
) -> int:
    """Assert that column names, order, types and rows match the DuckDB query, and return the row count.

    Use ``ignored_columns`` to exclude columns that the reference SQL cannot compute.
    """
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        duckdb_types = [str(data_type).lower() for data_type in expected.types]
        actual_df = result_df.drop(*ignored_columns)
        assert actual_df.dtypes == [
            (name, DUCKDB_TO_SPARK_TYPES.get(t, t))
            for name, t in zip(expected.columns, duckdb_types, strict=True)
        ]
        expected_rows = expected.fetchall()
    assert_rows_equal(actual_df, expected_rows)
    return len(expected_rows)


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def crashing(target_class: type, method_name: str) -> Iterator[None]:
    """Patch a method to simulate a process crash, and assert that the block raises the injected error."""
    with patch.object(
        target_class, method_name, side_effect=RuntimeError("crash")
    ), pytest.raises(Exception, match="crash"):
        yield


def get_query_plan(rows: DataFrame) -> str:
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


@contextmanager
def evaluated(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Record the DataFrames counted, collected or written to Parquet in the block, with one entry per action."""
    evaluated_dfs, df_class = [], type(spark.range(0))

    def track_action(action: Callable) -> Callable:
        def wrapper(target, *args, **kwargs):
            evaluated_dfs.append(
                target._df if isinstance(target, DataFrameWriter) else target
            )
            return action(target, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for target_class, method_name in [
            (df_class, "count"),
            (df_class, "collect"),
            (DataFrameWriter, "parquet"),
        ]:
            patches.enter_context(
                patch.object(
                    target_class,
                    method_name,
                    track_action(getattr(target_class, method_name)),
                )
            )
        yield evaluated_dfs


def filter_by_input_folder(dfs: Iterable[DataFrame], folder: str) -> list[DataFrame]:
    """Return the DataFrames that have an input file under a folder with the given name."""
    return [df for df in dfs if any(f"/{folder}/" in file for file in df.inputFiles())]


def run_recomputation_in_subprocess(
    queries: Sequence[Callable[[SparkSession, str], DataFrame]],
    folder: str,
    scratch: Path,
) -> list[tuple]:
    """Return each query's rows before and after deleting all shuffle files and cached blocks.

    This requires a separate process. A local session that loses its shuffle files deregisters its
    only block manager, after which every task result larger than 1 MB is also lost.
    """
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(
            _collect_before_and_after_block_loss, queries, folder, scratch
        ).result()


def _collect_before_and_after_block_loss(
    queries: Sequence[Callable], folder: str, scratch: Path
) -> list[tuple]:
    session_conf = {
        "spark.checkpoint.dir": str(scratch / "shared"),
        "spark.sql.warehouse.dir": str(scratch / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.log.level": "OFF",
    }
    with build_session("local[4]", NO_BROADCAST_CONF | session_conf) as spark:
        result_dfs = [query(spark, folder) for query in queries]
        rows_before_loss = [bag(df) for df in result_dfs]
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        for local_dir in (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        ):
            for file in Path(local_dir).rglob("shuffle_*"):
                file.unlink(missing_ok=True)
        return list(zip(rows_before_loss, map(bag, result_dfs), strict=True))
