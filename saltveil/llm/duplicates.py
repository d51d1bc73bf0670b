"""Near-duplicate document detection using MinHash LSH banding, verification and connected components.

Candidate pairs are never materialized. Documents with identical shingle sets are deduplicated first. Buckets with
the same minimum id (the *leader*) form a *cell*, so any two documents that share a band share a cell. Each task
compares the documents in a cell and returns only a spanning forest of verified edges.

A large cell is split into blocks, each of which is compared with the leader included. This resolves a group of
near duplicates in linear time. Unresolved cells are then compared block against block, so no edge is missed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltveil.functions.columns import top_level
from saltveil.llm.columns import pack_row, text_or_empty, unpack_row
from saltveil.llm.minhash import MINIMUM, SimilarityConfig
from saltveil.operators.graph import connected_components
from saltveil.plans.joins import join_lookup
from saltveil.plans.scratch import Scratch

# A document's weight is its shingle count plus this overhead, which limits the number of short documents per block.
DOCUMENT_WEIGHT = 1 << 10


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_weight: int = 1 << 20,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning only each row's integer id, ``n_shingles``, ``component_id`` and ``kept``.

    The component id is the lowest id reachable through a chain of near duplicates, and that document is kept.
    Texts with no words are never matched. Neither are rows with a null id: their component is null and they are
    kept. Rows that share an id are treated as one document with the edges of all its texts.

    Args:
        block_weight: Approximate number of shingles per block. A task holds two blocks at a time.
    """
    texts = docs.select(
        top_level(key).cast("long").alias("id"), text_or_empty(text).alias("text")
    )
    texts = texts.withColumn("version", F.xxhash64("text"))
    with Scratch(docs.sparkSession) as scratch:
        sketched_df = texts.withColumn(
            "sketch", similarity.sketch(F.col("text"))
        ).select("id", "version", "sketch.*")
        sketches = scratch.hold(sketched_df)
        canonical_df, duplicate_edges = _deduplicate_shingle_sets(sketches, scratch)
        members = scratch.hold(_cell_members(canonical_df, similarity, scratch))
        candidate_sketches = canonical_df.join(members, "id", "left_semi").drop(
            "digest"
        )
        candidates = scratch.hold(
            texts.join(candidate_sketches, ["id", "version"]).dropDuplicates(
                ["id", "version"]
            )
        )

        components = _CellComparator(
            candidates, similarity, block_weight, scratch
        ).connect(members, duplicate_edges)
        result = _with_component(sketches, components).select(
            F.col("id").alias(key),
            "n_shingles",
            F.col("component").alias("component_id"),
            F.col("id").eqNullSafe(F.col("component")).alias("kept"),
        )
        return Scratch(docs.sparkSession).hold(result)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows ``near_duplicates`` keeps, unchanged: one per id, and one per distinct text with a null id."""
    drop_ids = (
        near_duplicates(docs, similarity, key=key, text=text)
        .filter("NOT kept")
        .select(top_level(key).alias("id"))
    )
    version = F.xxhash64(text_or_empty(text)).alias("version")
    packed_df = docs.select(
        pack_row(docs), top_level(key).cast("long").alias("id"), version
    )
    dedup_window = Window.partitionBy(
        "id", F.when(F.isnull("id"), F.col("version"))
    ).orderBy("version")
    ranked_df = packed_df.join(drop_ids, "id", "left_anti").withColumn(
        "turn", F.row_number().over(dedup_window)
    )
    return unpack_row(ranked_df.filter("turn = 1"), {})


def _deduplicate_shingle_sets(
    sketches: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the canonical (lowest-id) document per shingle set, and an edge to it from each duplicate."""
    eligible_df = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    first_doc = F.min(F.struct("id", "version", "n_shingles", "signature")).alias(
        "first"
    )
    canonical_df = scratch.hold(
        eligible_df.groupBy("digest").agg(first_doc).select("digest", "first.*")
    )
    canonical_ids = canonical_df.select("digest", F.col("id").alias("other"))
    edges = join_lookup(
        eligible_df.select("id", "digest"), canonical_ids, "digest", spread_by=["id"]
    )
    return canonical_df, edges.select("id", "other").filter("id <> other")


def _cell_members(
    canonical_df: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    band_bytes = similarity.band_rows * MINIMUM.itemsize
    band_slices = [
        F.substring("signature", band * band_bytes + 1, band_bytes)
        for band in range(similarity.bands)
    ]
    band_hashes = [
        F.xxhash64(F.lit(band), band_slice)
        for band, band_slice in enumerate(band_slices)
    ]
    banded_df = canonical_df.select(
        "id", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    buckets = banded_df.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    shared_buckets = scratch.hold(buckets.filter("leader < last").drop("last"))
    return (
        join_lookup(banded_df, shared_buckets, "bucket", spread_by=["id"])
        .select("leader", "id")
        .distinct()
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    roots = components.withColumnRenamed("node", "id")
    return (
        df.join(roots, "id", "left")
        .withColumn("component", F.coalesce("root", "id"))
        .drop("root")
    )


class _CellComparator:
    """Compares the documents within each cell. ``candidates`` holds the signatures and texts of all cell members."""

    def __init__(
        self,
        candidates: DataFrame,
        similarity: SimilarityConfig,
        block_weight: int,
        scratch: Scratch,
    ):
        self.candidates = candidates
        self.similarity = similarity
        self.block_weight = block_weight
        self.scratch = scratch

    def connect(self, members: DataFrame, known_edges: DataFrame) -> DataFrame:
        """Compute connected components over the known edges and those found within the cells."""
        weights = self.candidates.groupBy("id").agg(
            F.sum(F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")
        )
        weighted_df = members.join(weights, "id")
        block_counts = weighted_df.groupBy("leader").agg(
            self._blocks(F.sum("weight")).alias("blocks")
        )
        sized_df = join_lookup(
            weighted_df, block_counts, "leader", spread_by=["id"], skew_from=members
        )
        cells, metrics = self.scratch.measure(
            sized_df, split=F.count_if(F.col("blocks") > 1)
        )

        block = F.array(F.pmod(F.xxhash64("id"), "blocks"))
        tile_ids = F.when(
            F.col("id") == F.col("leader"), F.sequence(F.lit(0), F.col("blocks") - 1)
        ).otherwise(block)
        tiles = cells.select(
            "leader",
            F.explode(tile_ids).alias("tile"),
            "id",
            F.col("id").alias("component"),
        )
        edges = self._compare(tiles)
        components = connected_components(known_edges.unionByName(edges))
        if not metrics["split"]:
            return components

        unresolved = self._unsettled(
            _with_component(cells.filter("blocks > 1").drop("blocks"), components)
        )
        if unresolved.isEmpty():
            return components
        edges = self.scratch.hold(
            self._compare(
                self._block_pairs(self._unsettled(self._without_loners(unresolved)))
            )
        )
        return (
            components
            if edges.isEmpty()
            else connected_components(components.union(edges))
        )

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self.block_weight)

    def _compare(self, tiles: DataFrame) -> DataFrame:
        similarity = self.similarity
        grouped = tiles.join(
            self.candidates.select("id", "signature", "text"), "id"
        ).groupBy("leader", "tile")
        return grouped.applyInArrow(
            lambda tile: similarity.links_within(tile), "id long, other long"
        )

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return the members of cells that span more than one component."""
        mixed = (
            members.groupBy("leader")
            .agg((F.min("component") < F.max("component")).alias("mixed"))
            .filter("mixed")
        )
        return self.scratch.hold(
            join_lookup(members, mixed, "leader", "left_semi", spread_by=["id"])
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune documents with too many unique shingles to reach the similarity threshold with any other.

        Such documents inflate the buckets of widely quoted passages, and can be found in linear time.
        """
        texts = self.candidates.join(members, "id", "left_semi")
        owner = F.struct("id", "version", "n_shingles").alias("owner")
        shingles = texts.select(
            owner, F.explode(self.similarity.shingles(F.col("text"))).alias("shingle")
        )
        owner_aggs = [
            F.min(f"owner.{name}").alias(name)
            for name in ("id", "version", "n_shingles")
        ]
        unique_shingles = (
            shingles.groupBy("shingle")
            .agg(*owner_aggs, F.count("*").alias("owners"))
            .filter("owners = 1")
        )
        counts = unique_shingles.groupBy("id", "version", "n_shingles").count()
        pruned = counts.filter(
            100 * (F.col("n_shingles") - F.col("count"))
            < self.similarity.percent * F.col("n_shingles")
        )
        matchable_df = self.candidates.join(pruned, ["id", "version"], "left_anti")
        return self.scratch.hold(members.join(matchable_df, "id", "left_semi"))

    def _block_pairs(self, members: DataFrame) -> DataFrame:
        """Build a tile for each pair of blocks in a cell, unless both belong to its largest component."""
        component_weights = members.groupBy("leader", "component").agg(
            F.sum("weight").alias("weight")
        )
        cells = component_weights.groupBy("leader").agg(
            F.max(F.struct("weight", "component"))["component"].alias("largest"),
            self._blocks(F.max("weight")).alias("inner"),
            self._blocks(F.sum("weight") - F.max("weight")).alias("outer"),
        )
        inner = F.col("inner")
        outer = F.col("outer")
        in_largest = F.col("component") == F.col("largest")
        block = F.when(in_largest, outer + F.pmod(F.xxhash64("id"), inner)).otherwise(
            F.pmod(F.xxhash64("id"), outer)
        )
        other_blocks = F.sequence(
            F.lit(0), F.when(in_largest, outer).otherwise(outer + inner) - 1
        )
        pairs = join_lookup(members, cells, "leader", spread_by=["id"]).withColumn(
            "partner", F.explode(other_blocks)
        )
        tile_id = F.least(block, "partner") * (outer + inner) + F.greatest(
            block, "partner"
        )
        return pairs.select("leader", tile_id.alias("tile"), "id", "component")
