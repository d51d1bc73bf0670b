"""The iterative and ranking operators against plain Python versions of the same definitions."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from saltveil.operators import admission
from saltveil.operators.admission import (
    find_conflicting_batches,
    resolve_small_components,
)
from saltveil.operators.baskets import find_frequent_pairs
from saltveil.operators.graph import connected_components, shortest_paths
from saltveil.operators.ranking import with_ranks, with_sequential_id
from saltveil.plans.frames import literal_frame
from saltveil.plans.scratch import Scratch
from tests.support import NO_BROADCAST_CONF, assert_rows_equal, get_query_plan, settings

LINKS_SCHEMA = "source bigint, target bigint, marked boolean"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def compute_hop_distances(links, origin):
    following = defaultdict(set)
    for source, target, *_ in links:
        following[source].add(target)
    found, frontier, hops = {}, {origin}, 0
    while frontier:
        hops += 1
        frontier = {target for node in frontier for target in following[node]} - set(
            found
        )
        found |= dict.fromkeys(frontier, hops)
    return found


def iter_shortest_paths(links, origins):
    marked = [link for link in links if link[2]]
    for origin in origins:
        by_marked = compute_hop_distances(marked, origin)
        yield from (
            (origin, target, hops, target in by_marked)
            for target, hops in compute_hop_distances(links, origin).items()
        )


@pytest.mark.parametrize("size", [45, 70, 300])
def test_shortest_paths_in_random_graphs_with_loops(spark, size):
    rng = random.Random(size)
    links = [
        (rng.randrange(40), rng.randrange(40), rng.random() < 0.75) for _ in range(size)
    ]
    assert_rows_equal(
        shortest_paths(literal_frame(spark, links, LINKS_SCHEMA)),
        iter_shortest_paths(links, range(40)),
    )


def test_origins_that_finish_early_keep_their_paths(spark):
    links = [(node, node + 1, node != 3) for node in range(9)]
    links += [(-node, 100 + node % 3, True) for node in range(1, 200)]
    with settings(spark, NO_BROADCAST_CONF):
        paths = shortest_paths(
            literal_frame(spark, links, LINKS_SCHEMA),
            spark.range(-150, 3).toDF("source"),
        )
        assert_rows_equal(paths, iter_shortest_paths(links, range(-150, 3)))


def test_a_long_marked_detour_is_found_behind_short_unmarked_links(spark):
    links = [(node, node + 1, True) for node in range(700)] + [
        (0, node, False) for node in range(2, 701)
    ]
    assert_rows_equal(
        shortest_paths(literal_frame(spark, links, LINKS_SCHEMA), F.col("source") == 0),
        iter_shortest_paths(links, [0]),
    )


def test_a_hub_is_not_expanded_for_origins_that_nobody_asked_about(spark):
    into = spark.range(1, 100_001).selectExpr(
        "id AS source", "0L AS target", "true AS marked"
    )
    out_of = spark.range(1, 100_001).selectExpr(
        "0L AS source", "-id AS target", "true AS marked"
    )
    paths = shortest_paths(into.union(out_of), F.col("source") == 1)
    assert_rows_equal(paths.groupBy("hops").count(), [(1, 1), (2, 100_000)])


@pytest.mark.parametrize("shuffled", [False, True])
def test_components_of_chains_stars_and_tangles(spark, shuffled):
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 1000) if shuffled else list(range(1000))
    edges = [*pairwise(nodes[:300]), *[(nodes[599], node) for node in nodes[300:600]]]
    edges += [(rng.choice(nodes[600:]), rng.choice(nodes[600:])) for _ in range(250)]

    roots, both_ways = {}, edges + [(b, a) for a, b in edges]
    for node in sorted(nodes):
        if node not in roots:
            roots |= dict.fromkeys(compute_hop_distances(both_ways, node), node)
    found = connected_components(literal_frame(spark, edges, "a bigint, b bigint"))
    assert_rows_equal(
        found, [(node, root) for node, root in roots.items() if node != root]
    )


def compute_expected_rejections(claims):
    keys = defaultdict(set)
    taken = set()
    rejected = []
    for batch, key in claims:
        keys[batch].add(key)
    for batch in sorted(keys):
        if keys[batch] & taken:
            rejected.append((batch,))
        else:
            taken |= keys[batch]
    return rejected


def test_batches_are_admitted_as_if_one_after_another(spark):
    rng = random.Random(5)
    chain = {(batch, 1000 + batch + step) for batch in range(200) for step in (0, 1)}
    claims = sorted(
        chain
        | {
            (rng.randrange(200, 300), rng.choice([7, rng.randrange(80)]))
            for _ in range(200)
        }
    )
    table = literal_frame(spark, claims, "batch bigint, key bigint")
    with Scratch(spark) as scratch:
        assert_rows_equal(
            find_conflicting_batches(table, scratch),
            compute_expected_rejections(claims),
        )


def test_a_long_chain_of_conflicts_is_walked_in_bounded_pieces(spark):
    claims = [
        (batch, batch + step)
        for batch in [*range(14), *range(50, 55)]
        for step in (0, 1)
    ]
    walk, walked = admission._walk, []

    def watched(chains):
        walked.extend(Counter(row.chain for row in chains.collect()).values())
        return walk(chains)

    with patch.multiple(admission, MOST_WALKED_CLAIMS=11, _walk=watched), Scratch(
        spark
    ) as scratch:
        rejected = find_conflicting_batches(
            literal_frame(spark, claims, "batch bigint, key bigint"), scratch
        )
        assert_rows_equal(rejected, compute_expected_rejections(claims))
    # One parallel pass leaves groups of 5 and 23 claims, and five whole batches of the larger fit the bound.
    assert sorted(walked) == [5, 10]


def test_unrelated_chains_of_conflicts_are_walked_by_many_tasks(spark):
    links = [(chain, link) for chain in range(10_000) for link in range(5)]
    claims = [
        (link * 10_000 + chain, 10 * chain + link + step)
        for chain, link in links
        for step in (0, 1)
    ]
    with settings(spark, NO_COALESCE_CONF):
        walked = resolve_small_components(
            literal_frame(spark, claims, "batch bigint, key bigint")
        )
        rejected = walked.select("batch", F.spark_partition_id()).collect()
    assert_rows_equal(
        [row[:1] for row in rejected], compute_expected_rejections(claims)
    )
    assert max(Counter(task for _, task in rejected).values()) < len(rejected) / 6


@pytest.mark.parametrize(
    ("min_baskets", "block_items"), [(1, 4), (2, 4), (3, 4), (3, 1000)]
)
def test_recurring_pairs_are_counted_exactly(spark, min_baskets, block_items):
    rng = random.Random(min_baskets)
    baskets = [
        rng.sample(range(60), size)
        for size in [55, 50, 50, 30, 12, 9, 5] + [1, 2, 3, 4] * 40
    ]
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    contents = literal_frame(spark, rows, "basket int, item int")
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    ]
    assert_rows_equal(find_frequent_pairs(contents, min_baskets, block_items), expected)


def test_huge_baskets_count_without_their_pairs_being_listed(spark):
    huge = spark.range(400_000).selectExpr("id % 2 AS basket", "id DIV 2 AS item")
    small = literal_frame(spark, [(2, 10), (2, 11), (3, 10), (3, -1)], huge.schema)
    assert_rows_equal(find_frequent_pairs(huge.union(small), 3), [(10, 11, 3)])


@pytest.mark.parametrize("partitions", [1, 7])
def test_serial_ids_have_no_gaps_whatever_the_input_splitting(spark, partitions):
    rng = random.Random(9)
    rows = [
        (rng.choice([0, 0, rng.randrange(50)]), key)
        for key in rng.sample(range(10_000), 900)
    ]
    table = literal_frame(spark, rows, "sent int, key int").repartition(partitions)
    with settings(spark, NO_COALESCE_CONF):
        numbered = with_sequential_id(table, "id", ["sent", "key"], 41)
        assert "SinglePartition" not in get_query_plan(numbered)
        assert_rows_equal(
            numbered, [(*row, number) for number, row in enumerate(sorted(rows), 41)]
        )


def test_ranks_share_ties_and_skip_nulls_across_ranges(spark):
    rng = random.Random(2)
    rows = [
        (
            key,
            rng.choice([1, 1, rng.randrange(40)]),
            rng.choice([None, rng.randrange(-99, 99)]),
        )
        for key in range(500)
    ]
    table = literal_frame(spark, rows, "key int, a int, b bigint")

    def rank(column, value):
        return (
            None
            if value is None
            else 1
            + sum(row[column] is not None and row[column] > value for row in rows)
        )

    with settings(spark, NO_COALESCE_CONF):
        ranked = with_ranks(table, {"a": "a_rank", "b": "b_rank"}, "key")
        assert_rows_equal(
            ranked, [(key, a, b, rank(1, a), rank(2, b)) for key, a, b in rows]
        )
