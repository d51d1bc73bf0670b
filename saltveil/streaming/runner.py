"""Apply each micro-batch of a file stream to a zone exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltveil.errors import StorageError
from saltveil.functions.columns import any_null
from saltveil.model.tables import TableSpec
from saltveil.sources.extracts import extract_path, require_columns
from saltveil.sources.footers import common_columns, common_columns_for_files
from saltveil.sources.zone import Transaction, Zone

BATCHES_PER_COMPACTION = 25


@dataclass(frozen=True)
class StreamSourceConfig:
    """File source, checkpoint and trigger settings for a streaming job.

    Attributes:
        folder: The landing directory, with a ``<name>.parquet`` folder per feed that completed
            files are moved into.
        progress: The job's dedicated checkpoint location, on shared storage.
        files_per_batch: The maximum number of files per micro-batch.
        every: The trigger interval, such as ``"1 minute"``. If unset, the job processes all
            available files and stops.
    """

    folder: str
    progress: str
    files_per_batch: int = 1000
    every: str | None = None

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read a feed as a stream with its declared schema. A null in a required column fails the job."""
        path = extract_path(self.folder, spec)
        require_columns(spec, common_columns(spark, path))
        reader = spark.readStream.schema(spec.ddl).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        not_null_check = F.assert_true(
            ~any_null(spec.required), f"{spec.name} has rows that lack a required value"
        )
        return reader.parquet(path, recursiveFileLookup=True).filter(
            not_null_check.isNull()
        )


def start_micro_batch_query(
    stream: DataFrame,
    feeds: Sequence[TableSpec],
    source: StreamSourceConfig,
    zone: Zone,
    name: str,
    process_batch: Callable[[DataFrame, Transaction], object],
) -> StreamingQuery:
    """Start a query that commits one version of ``zone`` per micro-batch.

    The batch ID is committed atomically with the rows, so when Spark replays the last batch after a
    crash, it is detected and skipped. The job fails if any file in a batch is missing a column
    declared by its spec in ``feeds``.
    """
    mark_key = f"stream:{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = zone.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        txn = zone.draft()
        last_commit = txn.marks.get(mark_key, {"query": query_id, "batch": -1})
        if last_commit["query"] != query_id or batch_id > last_commit["batch"] + 1:
            raise StorageError(
                f"the progress in {source.progress} does not belong to {name} in {zone.root}"
            )
        if batch_id > last_commit["batch"]:
            with _cache_and_validate_batch(batch, feeds) as cached:
                process_batch(cached, txn)
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                for table in [
                    t
                    for t, entry in txn.tables.items()
                    if entry != txn.base.tables.get(t)
                ]:
                    txn.compact(table)
            txn.marks[mark_key] = {"query": query_id, "batch": batch_id}
            txn.commit()

    trigger = (
        {"processingTime": source.every} if source.every else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .trigger(**trigger)
        .start(checkpointLocation=source.progress)
    )


@contextmanager
def _cache_and_validate_batch(
    batch: DataFrame, feeds: Sequence[TableSpec]
) -> Iterator[DataFrame]:
    """Cache a batch for reuse and validate the columns of its files (at most ``files_per_batch`` per feed)."""
    cached = batch.withColumn("_file", F.input_file_name()).persist()
    try:
        files = cached.agg(F.collect_set("_file")).first()[0]
        for feed in feeds:
            feed_files = [
                file for file in files if f"{extract_path('', feed)}/" in file
            ]
            require_columns(
                feed, common_columns_for_files(batch.sparkSession, feed_files)
            )
        yield cached.drop("_file")
    finally:
        cached.unpersist()
