"""Graph algorithms implemented as iterative joins, for role memberships, view lineage and linked accounts.

No graph or component is collected into a single task, and each pass is materialized before the next begins.
"""

from functools import partial
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltveil.plans.concurrency import run_concurrently
from saltveil.plans.frames import union_all
from saltveil.plans.joins import (
    fits_broadcast,
    join_lookup,
    join_many_to_many,
    repartition_by_keys,
    partitions_for_tables,
)
from saltveil.plans.scratch import Scratch

# Double the stride only while the self-join yields at most this many rows per input edge.
MAX_SHORTCUTS_PER_EDGE = 4
# Splitting off finished origins is worthwhile once the frontier is less than this fraction of all paths.
SMALL_FRONTIER_RATIO = 0.1


def shortest_paths(
    edges: DataFrame, start_nodes: Column | DataFrame | None = None
) -> DataFrame:
    """Find the shortest distance from each origin to every node reachable through one or more edges.

    Args:
        edges: Columns ``source`` and ``target`` of the same type, which may be a struct, and a boolean
            ``marked``. Duplicate edges and cycles are allowed.
        start_nodes: The origins, as a predicate on ``source`` or a DataFrame with that column. Defaults
            to all nodes.

    Returns:
        ``origin``, ``target``, ``hops`` (the shortest path length) and ``marked`` (whether
        some path of any length between them uses only marked edges).

    Each pass extends the frontier by ``stride`` edges at once and doubles the stride,
    so a chain takes a logarithmic number of passes. Doubling pauses when joining a hub's incoming and
    outgoing edges would cause a row explosion. Fully explored origins are excluded from later passes.
    """
    spark = edges.sparkSession
    scratch = Scratch(spark)
    result_scratch = Scratch(spark)
    shortcuts, edge_metrics = scratch.measure(
        _deduplicate_edges(edges, partitions_for_tables(edges)), links=F.count("*")
    )
    finished_dfs = []

    def expand_frontier(
        known_paths: DataFrame, current_shortcuts: DataFrame, stride: int, depth: int
    ) -> tuple[DataFrame, int]:
        is_frontier = F.greatest("hops", "marked_hops") == depth + stride
        extended, metrics = scratch.measure(
            _extend_paths(known_paths, current_shortcuts, stride, depth),
            paths=F.count("*"),
            open=F.count_if(is_frontier),
        )
        if 0 < metrics["open"] < SMALL_FRONTIER_RATIO * metrics[
            "paths"
        ] and not fits_broadcast(extended):
            origins = extended.filter(is_frontier).select("origin")
            active_origins = scratch.hold(
                repartition_by_keys(
                    origins, ["origin"], partitions_for_tables(origins)
                ).distinct()
            )
            join_options = {
                "spread_by": ["target"],
                "partitions": (
                    None
                    if fits_broadcast(active_origins)
                    else partitions_for_tables(extended)
                ),
            }
            finished_dfs.append(
                result_scratch.hold(
                    join_lookup(
                        extended, active_origins, "origin", "left_anti", **join_options
                    )
                )
            )
            extended = scratch.hold(
                join_lookup(
                    extended, active_origins, "origin", "left_semi", **join_options
                )
            )
        return extended, metrics["open"]

    def try_double_stride(
        current_shortcuts: DataFrame, stride: int
    ) -> tuple[DataFrame, int]:
        if (
            _count_two_hop_walks(current_shortcuts)
            > MAX_SHORTCUTS_PER_EDGE * edge_metrics["links"]
        ):
            return current_shortcuts, stride
        return scratch.hold(_compose_edges(current_shortcuts)), 2 * stride

    # Invariant: all paths of up to ``depth`` edges are known, and each shortcut spans exactly ``stride`` edges.
    paths, frontier_size, depth, stride = (
        _initial_paths(shortcuts, start_nodes),
        edge_metrics["links"],
        1,
        1,
    )
    while frontier_size:
        (paths, frontier_size), (shortcuts, next_stride) = run_concurrently(
            spark,
            partial(expand_frontier, paths, shortcuts, stride, depth),
            partial(try_double_stride, shortcuts, stride),
        )
        scratch.keep_only(paths, shortcuts)
        depth, stride = depth + stride, next_stride
    return union_all([*finished_dfs, paths]).selectExpr(
        "origin", "target", "hops", "marked_hops IS NOT NULL AS marked"
    )


def _initial_paths(
    edges: DataFrame, start_nodes: Column | DataFrame | None
) -> DataFrame:
    if isinstance(start_nodes, DataFrame):
        origins = start_nodes.select("source")
        num_partitions = partitions_for_tables(edges, start_nodes)
        edges = join_lookup(
            edges,
            origins,
            "source",
            "left_semi",
            spread_by=["target"],
            partitions=num_partitions,
        )
    elif start_nodes is not None:
        edges = edges.filter(start_nodes)
    return edges.selectExpr(
        "source AS origin", "target", "1 AS hops", "IF(marked, 1, NULL) AS marked_hops"
    )


def _deduplicate_edges(edges: DataFrame, num_partitions: int | None) -> DataFrame:
    key_columns = ["source", "target"]
    return (
        repartition_by_keys(edges, key_columns, num_partitions)
        .groupBy(*key_columns)
        .agg(F.bool_or("marked").alias("marked"))
    )


def _extend_paths(
    paths: DataFrame, shortcuts: DataFrame, stride: int, depth: int
) -> DataFrame:
    """Extend the frontier by one shortcut and merge with ``paths``, keeping the minimum hops per node pair."""
    frontier = paths.filter(
        F.greatest("hops", "marked_hops") > depth - stride
    ).withColumnRenamed("target", "source")
    key_columns = ["origin", "target"]
    num_partitions = partitions_for_tables(paths, shortcuts)
    extended = join_many_to_many(
        frontier, shortcuts, "source", num_partitions
    ).selectExpr(
        "origin",
        "target",
        f"hops + {stride} AS hops",
        f"IF(marked, marked_hops + {stride}, NULL) AS marked_hops",
    )
    min_hops = [F.min("hops").alias("hops"), F.min("marked_hops").alias("marked_hops")]
    return (
        repartition_by_keys(paths.unionByName(extended), key_columns, num_partitions)
        .groupBy(*key_columns)
        .agg(*min_hops)
    )


def _count_two_hop_walks(edges: DataFrame) -> float:
    """Return the number of rows that ``_compose_edges`` would produce before deduplication."""
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, outgoing)"
    )
    walks_per_node = endpoints.groupBy("node").agg(
        F.expr("double(count_if(outgoing)) * count_if(NOT outgoing) AS walks")
    )
    return walks_per_node.agg(F.sum("walks")).first()[0] or 0


def _compose_edges(edges: DataFrame) -> DataFrame:
    first_hop = edges.selectExpr("source", "target AS via", "marked AS first_marked")
    second_hop = edges.selectExpr("source AS via", "target", "marked")
    num_partitions = partitions_for_tables(first_hop, second_hop)
    walks = join_many_to_many(first_hop, second_hop, "via", num_partitions)
    return _deduplicate_edges(
        walks.selectExpr("source", "target", "first_marked AND marked AS marked"),
        num_partitions,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its connected component.

    ``edges`` is undirected and has two node id columns. This is the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The number of edges never grows, and a chain takes a logarithmic number of passes.
    """
    scratch = Scratch(edges.sparkSession)
    normalized = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    current_edges = scratch.hold(normalized.distinct())
    unchanged_steps = 0
    for step in cycle((_large_star, _small_star)):
        if unchanged_steps == 2:
            break
        deduplicated = (
            step(current_edges)
            .groupBy("high", "low")
            .agg(F.bool_or("moved").alias("moved"))
        )
        next_edges, metrics = scratch.measure(deduplicated, moved=F.count_if("moved"))
        scratch.keep_only(next_edges)
        current_edges = next_edges
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
    return current_edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    joined = join_lookup(edges, min_neighbours, "low", "left", spread_by=["high"])
    return joined.selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = join_lookup(edges, min_neighbours, "high", spread_by=["low"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low", "low <> lowest AS moved"
    )
