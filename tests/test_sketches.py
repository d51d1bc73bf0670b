"""Test that sketch estimates match exact values within their error bounds."""

import pytest

from saltveil.analytics.sketches import frequent_products
from saltveil.queries import reports
from tests.support import get_data_folder, settings


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    return (
        get_data_folder("sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_folder")
    )


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_frequent_item_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    estimated_counts = {product: estimate for product, estimate, _ in estimates}
    assert {
        product for product, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimated_counts)
    for product, estimate, reported_total in estimates:
        assert (
            reported_total == total
            and exact_counts[product] >= 0.001 * total
            and abs(estimate - exact_counts[product]) <= 0.001 * total
        )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "IF(id % 5 = 0, -(id DIV 5 % 100) - 1, IF(id % 5 = 1, -(id DIV 5 % 201) - 1000, id % 100000))"
    items_df = spark.range(0, 1_000_000, numPartitions=5).selectExpr(
        f"{product_expr} AS product_id"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_frequent_item_estimates(
            frequent_products(items_df).collect(),
            dict(items_df.groupBy("product_id").count().collect()),
        )
