"""Global row numbering and ranking without a single-partition sort."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltveil.plans.frames import literal_frame
from saltveil.plans.joins import join_lookup, shuffle_partitions
from saltveil.plans.scratch import Scratch


def with_sequential_id(
    df: DataFrame, id_col: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Add consecutive ids beginning at ``start``, ordered by ``order_by``, which must be unique."""
    numbered = _with_prefix_sum(df, [F.col(column) for column in order_by], F.lit(1))
    return numbered.withColumn(id_col, F.col("_preceding") + start).drop("_preceding")


def next_sequential_id(df: DataFrame, key: str) -> int:
    """Return the maximum existing id plus one, or 1 for an empty table."""
    return df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0] + 1


def with_ranks(df: DataFrame, ranks: Mapping[str, str], key: str) -> DataFrame:
    """Rank numeric columns globally in descending order. ``ranks`` maps each column to its rank column name.

    Ties share a rank and leave gaps, and nulls get a null rank. Distinct values are ranked instead
    of rows, so even a very frequent value adds only one row to the sort.
    """
    materialized = Scratch(df.sparkSession).hold(df)
    unpivoted = materialized.unpivot([], list(ranks), "measure", "value").dropna()
    value_counts = unpivoted.groupBy("measure", "value").count()
    ranked = _with_prefix_sum(
        value_counts, [F.desc("value")], F.col("count"), within=["measure"]
    )

    result = materialized
    for measure, rank_col in ranks.items():
        lookup = ranked.filter(F.col("measure") == measure).select(
            F.col("value").cast(materialized.schema[measure].dataType).alias(measure),
            (F.col("_preceding") + 1).alias(rank_col),
        )
        result = join_lookup(
            result, lookup, measure, "left", spread_by=[key], skew_from=materialized
        )
    return result.select(*materialized.columns, *ranks.values())


def _with_prefix_sum(
    df: DataFrame, order_by: list[Column], weight: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``_preceding``, the exclusive prefix sum of ``weight`` grouped by the low-cardinality ``within`` columns.

    Rows are range-partitioned and materialized so that later steps and retries see the same
    boundaries. Each partition's running total is then offset by the total of the preceding partitions.
    """
    partitioned = df.repartitionByRange(*within, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = Scratch(df.sparkSession).hold(partitioned)

    # Safe to collect: about one row per shuffle partition, regardless of table size.
    totals = materialized.groupBy("_range", *within).agg(F.sum(weight).alias("_offset"))
    running_totals, offsets = Counter(), []
    for partition_id, *group, total in sorted(totals.collect()):
        offsets.append((partition_id, *group, running_totals[tuple(group)]))
        running_totals[tuple(group)] += total

    window = (
        Window.partitionBy("_range", *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = F.broadcast(literal_frame(df.sparkSession, offsets, totals.schema))
    joined = materialized.repartitionById(shuffle_partitions(df), "_range").join(
        offsets_df, ["_range", *within]
    )
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.sum(weight).over(window) - weight).alias("_preceding")
    )
