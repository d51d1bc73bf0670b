"""Exact counts of frequent item pairs for baskets of any size.

Enumerating every pair in a large basket is quadratic, and nearly all of those pairs are too rare to
report. Each item therefore defers its ``min_baskets - 1`` largest baskets among the large ones. Two items
that share ``min_baskets`` baskets still co-occur in one that neither deferred, making them a candidate pair.
The deferred baskets are then counted by probing them for each candidate. This is the prefix
filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltveil.plans.frames import union_all
from saltveil.plans.joins import join_lookup, shuffle_partitions
from saltveil.plans.scratch import Scratch

# Baskets with more items than this count as large and are split into blocks of about this size.
BLOCK_ITEMS = 64
PAIR = ["item_a", "item_b"]


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_ITEMS
) -> DataFrame:
    """Return pairs ``item_a < item_b`` that co-occur in at least ``min_baskets``, with the count as ``baskets``.

    ``basket_items`` must be materialized and have one row per ``basket`` and ``item``.
    """
    scratch = Scratch(basket_items.sparkSession)
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_sizes, metrics = scratch.measure(
        sizes.filter(F.col("size") > block_size), baskets=F.count("*")
    )

    small_baskets = join_lookup(
        basket_items, large_sizes, "basket", "left_anti", spread_by=["item"]
    )
    small_basket_pairs = _pairs_within_blocks(
        small_baskets.groupBy("basket").agg(F.collect_list("item").alias("items"))
    )
    if not metrics["baskets"]:
        return _count_pairs(small_basket_pairs).filter(F.col("baskets") >= min_baskets)

    large_baskets = scratch.hold(
        join_lookup(basket_items, large_sizes, "basket", spread_by=["item"])
    )
    deferred = scratch.hold(_select_largest_baskets(large_baskets, min_baskets - 1))
    prefix_items = join_lookup(
        large_baskets, deferred, "item", spread_by=["basket"]
    ).filter("NOT array_contains(aside, basket)")
    blocks = scratch.hold(
        _blocks(prefix_items.select("basket", "item"), large_baskets, block_size)
    )

    pair_counts = _count_pairs(
        union_all(
            [
                small_basket_pairs,
                _pairs_within_blocks(blocks),
                _pairs_across_blocks(blocks),
            ]
        )
    )
    may_be_frequent = F.col("baskets") + F.size("probes") >= min_baskets
    candidates = scratch.hold(
        _with_probes(pair_counts, deferred, basket_items).filter(may_be_frequent)
    )
    fully_counted = candidates.filter("size(probes) = 0").drop("probes")
    return fully_counted.unionByName(
        _count_probed_candidates(candidates, blocks)
    ).filter(F.col("baskets") >= min_baskets)


def _select_largest_baskets(large_baskets: DataFrame, top_n: int) -> DataFrame:
    """Return each item's ``top_n`` largest baskets as ``aside``. ``listed`` flags items in other large baskets too."""
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    ranked = large_baskets.withColumn("place", F.row_number().over(size_window)).filter(
        F.col("place") <= top_n + 1
    )
    return ranked.groupBy("item").agg(
        F.collect_list(F.when(F.col("place") <= top_n, F.col("basket"))).alias("aside"),
        (F.max("place") > top_n).alias("listed"),
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR).agg(F.count("*").alias("baskets"))


def _normalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "least(one, other) AS item_a", "greatest(one, other) AS item_b"
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.selectExpr("items", "posexplode(items) AS (position, one)")
    return _normalize_pairs(
        exploded.selectExpr("one", "explode(slice(items, 1, position)) AS other")
    )


def _blocks(
    prefix_items: DataFrame, large_baskets: DataFrame, block_size: int
) -> DataFrame:
    block_counts = prefix_items.groupBy("basket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    joined = join_lookup(
        prefix_items,
        block_counts,
        "basket",
        spread_by=["item"],
        skew_from=large_baskets,
    )
    block_id = F.pmod(F.xxhash64("item"), F.col("blocks")).alias("block")
    return joined.groupBy("basket", block_id).agg(F.collect_list("item").alias("items"))


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Pair items across a basket's blocks, distributing each block pair as a bounded unit of work."""
    later_blocks = blocks.filter("block > 0").selectExpr(
        "basket",
        "block AS later_block",
        "items AS later_items",
        "explode(sequence(0, block - 1)) AS earlier_block",
    )
    block_pairs = later_blocks.join(
        blocks.withColumnRenamed("block", "earlier_block"), ["basket", "earlier_block"]
    )
    repartitioned = block_pairs.repartition(
        shuffle_partitions(blocks), "basket", "earlier_block", "later_block"
    )
    exploded = repartitioned.selectExpr("explode(items) AS one", "later_items")
    return _normalize_pairs(exploded.selectExpr("one", "explode(later_items) AS other"))


def _with_probes(
    pair_counts: DataFrame, deferred: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Add baskets deferred by both items to each pair's count, and list the remaining lookups in ``probes``.

    A basket deferred by only one item counts if it contains the other as a non-deferred item.
    """
    for item_col, other_col in (PAIR, reversed(PAIR)):
        lookup = deferred.toDF(item_col, f"{item_col}_aside", f"{item_col}_listed")
        skew_source = basket_items.withColumnRenamed("item", item_col)
        pair_counts = join_lookup(
            pair_counts,
            lookup,
            item_col,
            "left",
            spread_by=[other_col],
            skew_from=skew_source,
        )

    def build_probes(deferring_col: str, probe_col: str) -> Column:
        probe_baskets = F.when(
            F.col(f"{probe_col}_listed"),
            F.array_except(f"{deferring_col}_aside", f"{probe_col}_aside"),
        )
        probes = F.transform(
            probe_baskets,
            lambda basket: F.struct(
                basket.alias("basket"), F.col(probe_col).alias("item")
            ),
        )
        return F.coalesce(probes, F.array())

    shared_deferred_count = F.coalesce(
        F.array_size(F.array_intersect("item_a_aside", "item_b_aside")), F.lit(0)
    )
    all_probes = F.concat(
        build_probes("item_a", "item_b"), build_probes("item_b", "item_a")
    )
    return pair_counts.select(
        *PAIR,
        (F.col("baskets") + shared_deferred_count).alias("baskets"),
        all_probes.alias("probes"),
    )


def _count_probed_candidates(candidates: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the final basket count for each candidate pair that has probes."""
    probes = candidates.select(*PAIR, "baskets", F.inline("probes"))
    prefix_items = blocks.selectExpr(
        "basket", "explode(items) AS item", "true AS found"
    )
    probe_results = join_lookup(
        probes, prefix_items, ["basket", "item"], "left", spread_by=PAIR
    )
    return probe_results.groupBy(*PAIR).agg(
        (F.max("baskets") + F.count("found")).alias("baskets")
    )
