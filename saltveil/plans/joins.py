"""Join helpers that mitigate data skew and avoid extra work when one side is small."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, IntegralType

from saltveil.functions.columns import top_level
from saltveil.plans.frames import literal_frame, union_all

HOT_KEY_SAMPLE = 0.01
# A key is hot if it would fill more than a quarter of an average shuffle partition.
BUCKETS_PER_PARTITION = 4
SAMPLE_CACHE_SIZE = 256
# A row takes a few hundred bytes in a task's sorts and hash tables, regardless of its compressed size on disk.
ROWS_PER_TASK = 500_000
_hot_keys_by_plan: dict[tuple[int, int], list[tuple[int, int]]] = {}


def estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partitions_for_tables(*tables: DataFrame, counted: int = 0) -> int | None:
    """Return the shuffle partition count for these materialized tables, or ``None`` if they fit in one task.

    Uses row counts, because Spark estimates from compressed bytes, which can be 1% of the in-memory size.
    ``counted`` is the row count of any additional tables whose size is already known.
    """
    return partitions_for_row_count(
        tables[0],
        counted + union_all(table.select(F.lit(1)) for table in tables).count(),
    )


def partitions_for_row_count(rows: DataFrame, count: int) -> int | None:
    """Like ``partitions_for_tables``, but for a shuffle with a known row count."""
    return (
        max(ceil(count / ROWS_PER_TASK), shuffle_partitions(rows))
        if count > ROWS_PER_TASK
        else None
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], partitions: int | None
) -> DataFrame:
    """Hash-partition by ``keys`` into partitions that AQE will not coalesce. No-op if ``partitions`` is unset."""
    return rows.repartition(partitions, *map(top_level, keys)) if partitions else rows


def join_with_partitions(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    partitions: int | None,
) -> DataFrame:
    """Force a sort-merge join with the given partition count, or use a plain join if ``partitions`` is unset."""
    if partitions:
        left = repartition_by_keys(left, on, partitions)
        right = repartition_by_keys(right, on, partitions).hint("merge")
    return left.join(right, list(on), how)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    skew_from: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join a possibly skewed table to a lookup table with one or a few rows per key.

    If either side is small, this is a plain join. Otherwise hot keys are detected by sampling and salted:
    their rows are spread across several buckets, and their lookup rows are replicated once per bucket.
    Sampling only affects partitioning: the result always equals that of a plain join.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: Columns that vary within a key and are hashed to assign each row a bucket. Defaults
            to the row's file position if available, which also splits exact duplicates, or else its values.
            The assignment is deterministic, so it is stable across task retries and allows filter pushdown.
        skew_from: A materialized table with the same key distribution, sampled instead of ``rows``
            when ``rows`` is expensive to compute.
        partitions: The result of ``partitions_for_tables``. If set, neither side is broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    sample_source = rows if skew_from is None else skew_from
    if rows.isStreaming or (
        not partitions and (fits_broadcast(sample_source) or fits_broadcast(lookup))
    ):
        return rows.join(lookup, keys, how)
    rows, lookup, bucket_cols = _split_hot_keys(
        rows, lookup, keys, sample_source, spread_by, "_lane", partitions
    )
    return join_with_partitions(rows, lookup, keys + bucket_cols, how, partitions).drop(
        *bucket_cols
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: str, partitions: int | None = None
) -> DataFrame:
    """Inner join two materialized, deduplicated tables, handling hot keys on either or both sides."""
    if not partitions and (fits_broadcast(left) or fits_broadcast(right)):
        return left.join(right, on)
    left_split, right_split, left_bucket_cols = _split_hot_keys(
        left, right, [on], left, left.columns, "_left_lane", partitions
    )
    right_split, left_split, right_bucket_cols = _split_hot_keys(
        right_split, left_split, [on], right, right.columns, "_right_lane", partitions
    )
    bucket_cols = left_bucket_cols + right_bucket_cols
    return join_with_partitions(
        left_split, right_split, [on, *bucket_cols], "inner", partitions
    ).drop(*bucket_cols)


def aggregate_skewed(
    rows: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    *,
    spread_by: Sequence[str],
    skew_from: DataFrame,
    partitions: int | None,
) -> DataFrame:
    """Aggregate by ``keys``, partitioning by the first key so a later join or window can reuse the partitioning.

    Hot keys are pre-aggregated per bucket, so each of ``agg_exprs`` must keep its input column's name and
    be valid on its own partial results, like sum or max. See ``join_lookup`` for the other arguments.
    """
    digest = _digest(rows, keys[:1])
    hot_digests = (
        [key for key, _ in find_hot_keys(skew_from, digest, partitions)]
        if partitions
        else []
    )
    if hot_digests:
        bucket = F.pmod(
            _row_distribution_hash(rows, spread_by),
            F.lit(BUCKETS_PER_PARTITION * partitions),
        )
        bucketed = repartition_by_keys(
            rows.withColumn("_lane", F.when(digest.isin(hot_digests), bucket)),
            [keys[0], "_lane"],
            partitions,
        )
        rows = bucketed.groupBy(*keys, "_lane").agg(*agg_exprs)
    return (
        repartition_by_keys(rows, keys[:1], partitions).groupBy(*keys).agg(*agg_exprs)
    )


def _split_hot_keys(
    rows: DataFrame,
    other: DataFrame,
    keys: list[str],
    sample_source: DataFrame,
    spread_by: Sequence[str],
    bucket_col: str,
    partitions: int | None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Add ``bucket_col`` to both sides of a join if any key is hot. Return both sides and any extra join keys."""
    digest = _digest(rows, keys)
    hot_keys = find_hot_keys(sample_source, digest, partitions)
    if not hot_keys:
        return rows, other, []

    hot_keys_df = F.broadcast(
        literal_frame(rows.sparkSession, hot_keys, "_digest bigint, _lanes bigint")
    )
    num_buckets = F.coalesce("_lanes", F.lit(1))

    def with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
        joined = df.join(hot_keys_df, digest == F.col("_digest"), "left")
        return joined.withColumn(bucket_col, bucket).drop("_digest", "_lanes")

    bucketed = with_bucket(
        rows.withColumn(bucket_col, _row_distribution_hash(rows, spread_by)),
        F.pmod(bucket_col, num_buckets),
    )
    return (
        bucketed,
        with_bucket(other, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
        [bucket_col],
    )


def _digest(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns. Keys may contain PII, so only their digests are collected or shown in query plans."""
    return F.xxhash64(
        *[top_level(key).try_cast(rows.schema[key].dataType) for key in keys]
    )


def _row_distribution_hash(rows: DataFrame, spread_by: Sequence[str]) -> Column:
    if spread_by:
        return F.xxhash64(*map(top_level, spread_by))
    if _is_file_scan(rows):
        return F.xxhash64("_metadata.file_name", "_metadata.row_index")
    return F.xxhash64(
        F.lit(0),
        *[top_level(f.name) for f in rows.schema if isinstance(f.dataType, AtomicType)],
    )


def _is_file_scan(rows: DataFrame) -> bool:
    """Return whether each row comes directly from a Parquet scan and so has a file name and row index."""
    plan = rows._jdf.queryExecution().analyzed()
    if "_metadata" in rows.columns or plan.metadataOutput().isEmpty():
        return False
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def find_hot_keys(
    rows: DataFrame, digest: Column, partitions: int | None = None
) -> list[tuple[int, int]]:
    """Return the digest and bucket count of each hot key.

    A hot key accounts for more than ``1 / total_buckets`` of the sample, so fewer than ``total_buckets``
    keys are returned regardless of table size. Results are cached per table and key: a stale entry
    can leave partitions skewed, but never affects correctness.
    """
    total_buckets = BUCKETS_PER_PARTITION * (partitions or shuffle_partitions(rows))
    digests = rows.select(digest.alias("digest"))
    cache_key = (digests.semanticHash(), total_buckets)
    hot_keys = _hot_keys_by_plan.get(cache_key)
    if hot_keys is None:
        counts = digests.sample(HOT_KEY_SAMPLE, seed=0).groupBy("digest").count()
        share = F.try_divide("count", counts.agg(F.sum("count")).scalar())
        hot_keys_df = counts.select(
            "digest", F.ceil(share * total_buckets).alias("lanes")
        ).filter("lanes > 1")
        if len(_hot_keys_by_plan) >= SAMPLE_CACHE_SIZE:
            _hot_keys_by_plan.clear()
        hot_keys = _hot_keys_by_plan[cache_key] = [
            tuple(row) for row in hot_keys_df.collect()
        ]
    return hot_keys


def sample_for_joins(rows: DataFrame, lookups: Mapping[str, DataFrame]) -> None:
    """Detect hot keys in one pass for upcoming joins with ``lookups``, a mapping of join key to lookup table.

    This warms the ``find_hot_keys`` cache, avoiding a separate table scan in each ``join_lookup`` call.
    """
    keys = [key for key, lookup in lookups.items() if not fits_broadcast(lookup)]
    if len(keys) < 2 or fits_broadcast(rows):
        return
    total_buckets = BUCKETS_PER_PARTITION * shuffle_partitions(rows)
    digests = {key: _digest(rows, [key]) for key in keys}
    sample = rows.select(*[digests[key].alias(key) for key in keys]).sample(
        fraction=HOT_KEY_SAMPLE, seed=0
    )
    counts = sample.unpivot([], None, "key", "digest").groupBy("key", "digest").count()
    share = F.try_divide(
        F.col("count") * len(keys), counts.agg(F.sum("count")).scalar()
    )
    hot_keys = (
        counts.select("key", "digest", F.ceil(share * total_buckets).alias("lanes"))
        .filter("lanes > 1")
        .collect()
    )
    if len(_hot_keys_by_plan) >= SAMPLE_CACHE_SIZE:
        _hot_keys_by_plan.clear()
    for key, digest in digests.items():
        cache_key = (rows.select(digest.alias("digest")).semanticHash(), total_buckets)
        _hot_keys_by_plan[cache_key] = [
            (row["digest"], row["lanes"]) for row in hot_keys if row["key"] == key
        ]


def with_key_exists_flag(
    rows: DataFrame,
    parent: DataFrame,
    key: str,
    flag_col: str,
    *,
    spread_by: Sequence[str] = (),
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether the row's key exists in ``parent``, which must be unique by ``key``."""
    parent_keys = parent.select(key, F.lit(True).alias(flag_col))
    joined = join_lookup(
        rows, parent_keys, key, "left", spread_by=spread_by, skew_from=skew_from
    )
    return joined.select(
        *map(top_level, rows.columns), F.col(flag_col).isNotNull().alias(flag_col)
    )


def prune_to_batch_keys(
    df: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a subset of ``df`` that includes at least every row whose key occurs in ``batch``.

    This avoids shuffling a large table for each batch. For an integer key, a range filter is pushed down
    to the scan, where Parquet statistics skip row groups. A semi join filters the remaining rows.
    """
    if fits_broadcast(df):
        return df
    batch_keys = batch.select(*map(top_level, key))
    return filter_to_key_range(df, batch_keys, key[0]).join(
        batch_keys.distinct(), list(key), "left_semi"
    )


def filter_to_key_range(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the min/max key range of ``batch``, or return it unchanged if the key is not an integer."""
    key_col = top_level(key)
    if not isinstance(batch.select(key_col).schema[0].dataType, IntegralType):
        return df
    return df.filter(
        key_col.between(*batch.agg(F.min(key_col), F.max(key_col)).first())
    )
