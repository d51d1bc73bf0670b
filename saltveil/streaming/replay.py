"""Replay stored extracts through a streaming job to test it before it runs on a live feed."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltveil.model.tables import TableSpec
from saltveil.plans.concurrency import run_concurrently
from saltveil.plans.scratch import Scratch
from saltveil.sources.extracts import extract_path, read_extract
from saltveil.sources.filesystem import Location
from saltveil.streaming.runner import StreamSourceConfig


def replay(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[TableSpec],
    start_query: Callable[[StreamSourceConfig], StreamingQuery],
    num_deliveries: int = 3,
) -> None:
    """Replay every row of the extracts through a job under worst-case delivery conditions.

    Rows are assigned to deliveries by a hash of their file position, so they arrive out of order and
    duplicates are spread across batches. The job stops after each delivery and resumes from its checkpoint.
    """
    with Scratch(spark) as scratch:
        source = StreamSourceConfig(scratch.path("arrived"), scratch.path("progress"))
        waiting = Location(spark, scratch.path("waiting"))
        run_concurrently(
            spark,
            *[
                partial(
                    _split_into_deliveries,
                    folder,
                    feed,
                    waiting / feed.name,
                    num_deliveries,
                )
                for feed in feeds
            ],
        )
        for _ in range(num_deliveries):
            for feed in feeds:
                _deliver_next(
                    waiting / feed.name,
                    Location(spark, extract_path(source.folder, feed)),
                )
            start_query(source).awaitTermination()


def _split_into_deliveries(
    folder: str, feed: TableSpec, waiting: Location, num_deliveries: int
) -> None:
    df = read_extract(waiting.spark, folder, feed)
    delivery_col = F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.lit(num_deliveries)
    )
    # Write a file even for an empty extract, so that the job creates its tables.
    delivery_ids = [row[0] for row in df.select(delivery_col).distinct().collect()] or [
        0
    ]
    # Write each delivery separately, because a partitioned write would sort all the rows of each task.
    for delivery_id in delivery_ids:
        df.filter(delivery_col == delivery_id).write.parquet(
            str(waiting / f"delivery={delivery_id}")
        )


def _list_deliveries(waiting: Location) -> list[str]:
    return [name for name in waiting.names() if name.startswith("delivery=")]


def _deliver_next(waiting: Location, destination: Location) -> None:
    pending = _list_deliveries(waiting)
    if pending:
        (waiting / pending[0]).move_to(destination / pending[0].replace("=", "-"))
