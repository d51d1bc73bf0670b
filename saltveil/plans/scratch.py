"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage in iterative jobs, and gives
the optimizer accurate size statistics, which a checkpointed join does not.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.errors import StorageError
from saltveil.sources.filesystem import OwnedFolder, Location, write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Spark chooses broadcast joins by file size, which dictionary encoding can shrink to 1% of the in-memory size.
WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise StorageError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="saltveil-"))
    return sc.getCheckpointDir()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up shuffle files as each write finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    if previous_value == "true":
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


class Scratch:
    """A temporary directory for one run's intermediate tables.

    When used as a context manager, it is deleted on exit. A function that returns a DataFrame backed
    by it leaves cleanup to the checkpoint directory's retention policy.
    """

    def __init__(self, spark: SparkSession):
        self._folder = OwnedFolder(
            Location(spark, get_checkpoint_dir(spark)) / "saltveil"
        )
        self._held: list[tuple[DataFrame, OwnedFolder]] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def path(self, name: str) -> str:
        return str(self._folder.location / name)

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and return a DataFrame that reads it back."""
        return self.measure(df, rows_written=F.count("*"))[0]

    def measure(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``df`` like ``hold``, and also compute aggregate ``metrics`` during the write."""
        folder = OwnedFolder(self._folder.location)
        metric_values = write_parquet(df, folder, metrics, **WRITE_OPTIONS)
        materialized = df.sparkSession.read.schema(df.schema).parquet(
            str(folder.location)
        )
        self._held.append((materialized, folder))
        return materialized, metric_values

    def keep_only(self, *dfs: DataFrame) -> None:
        """Delete all materialized tables except ``dfs``, for example to clean up after earlier iterations."""
        tables, self._held = self._held, []
        for materialized, folder in tables:
            if any(materialized is df for df in dfs):
                self._held.append((materialized, folder))
            else:
                folder.remove()
