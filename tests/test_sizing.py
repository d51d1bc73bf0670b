"""Test that tables exceeding the per-task row limit are partitioned by row count, regardless of file size."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from saltveil.plans import joins
from saltveil.queries import expected_sql
from saltveil.queries.index import all_queries
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_rows_equal,
    get_data_folder,
    get_query_plan,
    settings,
)

SESSION_PARTITIONS = 2


@pytest.fixture
def run(spark, monkeypatch):
    """Run a query on sample data with small tasks, check it against its reference SQL, and return its plan."""

    def verify_and_get_plan(query_name: str, rows_per_task: int) -> str:
        monkeypatch.setattr(
            "saltveil.plans.joins.ROWS_PER_TASK", rows_per_task, raising=False
        )
        folder = get_data_folder("sf0.01")
        result_df = all_queries()[query_name](spark, folder)
        plan = get_query_plan(result_df)
        assert assert_matches_sql(result_df, expected_sql(query_name), folder)
        return plan

    with settings(spark, {"spark.sql.shuffle.partitions": str(SESSION_PARTITIONS)}):
        yield verify_and_get_plan


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the query plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return plans


def assert_shuffled_by_keys(plan: str, *keys: str) -> None:
    """Assert that each key has no broadcast join and is shuffled into more partitions than the session default."""
    for key in keys:
        assert not re.search(
            rf"BroadcastHashJoin.*\nLeft keys \S+ \[(?!xxhash64).*\b{key}#", plan
        ), key
        partition_counts = re.findall(rf"hashpartitioning\(.*\b{key}#.*, (\d+)\)", plan)
        assert (
            partition_counts and min(map(int, partition_counts)) > SESSION_PARTITIONS
        ), key


def test_schema_drift_audit_does_not_broadcast_catalog(run):
    assert_shuffled_by_keys(run("audit_schema_drift", 3000), "source_table")


def test_rollout_gate_does_not_broadcast_catalog_or_grants(run, written):
    run("rollout_gate", 1500)
    assert_shuffled_by_keys(written[-1], "source_column", "table_name", "grantee")


def test_revenue_rollup_scales_partitions_with_line_item_count(spark, run):
    with settings(spark, NO_BROADCAST_CONF):
        assert_shuffled_by_keys(
            run("revenue_rollup", 15_000), "product_id", "order_id", "customer_id"
        )


def test_skewed_key_uses_salted_pre_aggregation(spark):
    df = spark.range(24_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 997 END AS key", "id"
    )
    agg_exprs = [F.sum("id").alias("id")]
    aggregated_df = joins.aggregate_skewed(
        df, ["key"], agg_exprs, spread_by=["id"], skew_from=df, partitions=5
    )
    assert_shuffled_by_keys(get_query_plan(aggregated_df), "_lane")
    assert_rows_equal(aggregated_df, df.groupBy("key").agg(*agg_exprs))


def test_export_scales_partitions_with_line_item_count(run, written):
    run("safe_aggregate_export", 15_000)
    assert_shuffled_by_keys(written[-1], "order_id", "customer_id")


def test_large_batches_scale_partitions_for_aggregation_write_and_read(run, written):
    assert_shuffled_by_keys(run("stream_order_totals", 4000), "order_id")
    assert_shuffled_by_keys("\n".join(written), "order_id")


def test_lineage_traversal_is_partitioned_and_does_not_broadcast_catalog(run, written):
    assert_shuffled_by_keys(run("audit_column_lineage", 1500), "target")
    for first_pass_plan in written[:3]:
        assert_shuffled_by_keys(first_pass_plan, "target")


def test_draft_policies_scale_partitions_with_view_count(run):
    assert_shuffled_by_keys(run("drafted_policies", 3000), "target", "view_name")
