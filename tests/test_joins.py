from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from saltveil.errors import StorageError
from saltveil.plans import joins
from saltveil.plans.joins import join_lookup, join_many_to_many, prune_to_batch_keys
from saltveil.plans.scratch import Scratch, get_checkpoint_dir
from saltveil.queries import masking
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    get_data_folder,
    evaluated,
    get_query_plan,
    settings,
)

WIDE_SHUFFLE_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with skewed join keys: 1/3 are 0, 1/6 are unmatched (-1) and 1/6 are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN -1 WHEN id % 6 = 2 THEN NULL ELSE id % 997 END"
    return spark.range(0, 24_000, numPartitions=24).selectExpr(
        f"{key_expr} AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_hot_keys_preserves_join_result(spark, skewed, how):
    lookup_df = spark.range(1000).selectExpr("int(id % 900) AS key", "id AS detail")
    with settings(spark, NO_BROADCAST_CONF):
        assert_rows_equal(
            join_lookup(skewed, lookup_df, "key", how, spread_by=["id"]),
            skewed.join(lookup_df, "key", how),
        )


@pytest.mark.parametrize("spread_by", [["id"], []])
def test_hot_keys_are_distributed_across_partitions(spark, skewed, spread_by):
    with settings(spark, WIDE_SHUFFLE_CONF):
        joined_df = join_lookup(
            skewed, spark.range(1000).toDF("key"), "key", "left", spread_by=spread_by
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 10


def test_shared_sample_finds_same_hot_keys_as_per_join_samples(
    spark, skewed, monkeypatch
):
    df = skewed.selectExpr("key", "IF(id % 5 = 0, 0, id) AS other")
    join_keys = ["key", "other"]
    # Sample every row so that sampling variance cannot affect the comparison.
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(joins, "_hot_keys_by_plan", {})
    with settings(spark, WIDE_SHUFFLE_CONF):
        per_join_hot_keys = [
            sorted(joins.find_hot_keys(df, joins._digest(df, [key])))
            for key in join_keys
        ]
        joins._hot_keys_by_plan.clear()
        with evaluated(spark) as evaluated_dfs:
            joins.sample_for_joins(
                df, {key: spark.range(1000).toDF(key) for key in join_keys}
            )
            shared_hot_keys = [
                sorted(joins.find_hot_keys(df, joins._digest(df, [key])))
                for key in join_keys
            ]
    assert (
        shared_hot_keys == per_join_hot_keys
        and all(per_join_hot_keys)
        and len(evaluated_dfs) == 1
    )


def test_many_to_many_join_handles_skew_on_either_or_both_sides(spark):
    left_df = spark.range(3000).selectExpr(
        "IF(id < 1000, -1, IF(id < 1400, -3, id)) AS key", "id AS a"
    )
    right_df = left_df.selectExpr("IF(key = -1 AND a > 1, -2, key) AS key", "a AS b")
    with settings(spark, WIDE_SHUFFLE_CONF):
        joined_df = join_many_to_many(left_df, right_df, "key")
        assert "_left_lane" in get_query_plan(
            joined_df
        ) and "_right_lane" in get_query_plan(joined_df)
        assert_rows_equal(joined_df, left_df.join(right_df, "key"))


@pytest.mark.parametrize(
    ("query", "condition", "pushed"),
    [
        (masking.curate_by_policy, "ticket_id = 5", "EqualTo(ticket_id,5)"),
        (
            masking.mask_entity_key,
            "order_date = '2025-05-01'",
            "EqualTo(order_date,2025-05-01)",
        ),
    ],
)
def test_salting_hot_keys_preserves_predicate_pushdown(spark, query, condition, pushed):
    with settings(spark, WIDE_SHUFFLE_CONF):
        plan = get_query_plan(query(spark, get_data_folder("sf0.1")).filter(condition))
    assert pushed in plan and "_lane" in plan


def test_duplicate_rows_in_one_file_are_distributed_across_partitions(spark):
    with Scratch(spark) as scratch, settings(spark, WIDE_SHUFFLE_CONF):
        duplicates_df = scratch.hold(
            spark.range(0, 9000, numPartitions=1).selectExpr("0L AS key")
        )
        partition_sizes = (
            join_lookup(duplicates_df, spark.range(9).toDF("key"), "key")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 900


def test_prunes_to_batch_keys_when_batch_is_too_large_to_broadcast(spark):
    with settings(spark, NO_BROADCAST_CONF):
        assert_rows_equal(
            prune_to_batch_keys(spark.range(1000), spark.range(1, 1000, 997), ["id"]),
            [(1,), (998,)],
        )


def test_small_lookup_is_broadcast_without_salting(spark, skewed):
    plan = get_query_plan(join_lookup(skewed, spark.range(10).toDF("key"), "key"))
    assert "BroadcastHashJoin" in plan and "_lane" not in plan


def test_small_batch_scans_only_its_key_range_of_large_table(spark):
    low_broadcast_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "10000",
        "spark.sql.adaptive.enabled": "false",
    }
    with Scratch(spark) as scratch, settings(spark, low_broadcast_threshold_conf):
        stored_df = scratch.hold(spark.range(0, 100_000, numPartitions=10))
        pruned_df = prune_to_batch_keys(stored_df, spark.range(500, 510, 3), ["id"])
        assert_rows_equal(pruned_df, [(500,), (503,), (506,), (509,)])
        scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() == 10_000
        assert prune_to_batch_keys(stored_df, spark.range(0), ["id"]).isEmpty()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        file = Path(scratch.hold(spark.range(1)).inputFiles()[0].removeprefix("file:"))
        assert file.exists() and file.is_relative_to(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not file.exists()


def test_cluster_without_checkpoint_dir_raises_storage_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
