"""Mix data sources according to target weights, using only DataFrame functions.

Each source's documents are randomly ordered, repeated up to the source's target size, and split into blocks.
The exact block quotas are then distributed down a binary tree over the output shards: each node splits its blocks
between its children with one multivariate hypergeometric draw. Using only counts, this gives each shard the same
source distribution as a global shuffle of all blocks. Each shard then draws its quota of permuted blocks and
shuffles their documents locally.

All randomness is derived from hashes of the seed and the data, so reruns and task retries are deterministic.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltveil.functions.columns import top_level
from saltveil.llm.columns import (
    document_key,
    let,
    pack_row,
    text_or_empty,
    unpack_row,
    word_count,
)
from saltveil.plans.joins import shuffle_partitions
from saltveil.plans.scratch import Scratch

# A prime larger than any block count, so modular multiplication by it permutes a source's blocks.
PRIME = 2**61 - 1
LEVELS_PER_STAGE = 6


@dataclass(frozen=True)
class MixConfig:
    """Size and shard layout of a data mix.

    Attributes:
        budget: Size of the mix, as a multiple of the input's total word count.
        max_epochs: Maximum number of times a document is sampled.
    """

    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 4096
    shard_blocks: int = 256
    seed: int = 0


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig,
    *,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Plan the mix without shuffling texts, with one row per sampled copy and one per unsampled document.

    ``weights`` has the columns ``source`` and ``weight``. The budget is allocated to sources by weight. Each source
    is capped at ``max_epochs`` times its word count, and the excess is redistributed to the others. Documents are
    never split, so a source deviates from its target by at most half a document.

    Null is treated as a regular source. Sources without a positive weight and documents without words are never
    sampled. Rows with the same id, source and text count as one document and are sampled together.

    Returns:
        A DataFrame with ``document`` (including its ``id``), ``rows`` (its row count), ``size`` (words per row),
        ``source_size``, ``target``, ``epoch``, ``shard`` and ``position``. The last three are zero-based, and
        null for unsampled documents.
    """
    scratch = Scratch(docs.sparkSession)
    word_counts = docs.select(
        _document_key(key, source, text),
        _source_key(source),
        word_count(text_or_empty(text)).alias("size"),
    )
    doc_sizes, corpus_stats = scratch.measure(
        word_counts, documents=F.count("*"), words=F.sum("size")
    )
    targets = _allocate_source_targets(
        doc_sizes,
        weights,
        config.budget * (corpus_stats["words"] or 0),
        config.max_epochs,
        scratch,
    )
    targets_with_quota = targets.withColumn(
        "quota", F.ceil(F.col("target") / config.block_words)
    )
    quotas, quota_stats = scratch.measure(
        targets_with_quota, blocks=F.coalesce(F.sum("quota"), F.lit(0))
    )
    n_shards = max(1, math.ceil(quota_stats["blocks"] / config.shard_blocks))

    blocks = scratch.hold(
        draw_blocks(split_quotas(quotas, n_shards, config.seed), config.seed)
    )
    doc_epochs = _expand_epochs(
        _assign_document_offsets(
            doc_sizes, quotas, corpus_stats["documents"], config.seed
        ),
        config,
    )
    assignments = doc_epochs.join(blocks, ["source", "block"], "left")

    # Salt unsampled documents across n_shards window partitions to avoid skew.
    partition_key = F.coalesce(
        "shard", -1 - F.pmod(F.xxhash64("document"), F.lit(n_shards))
    )
    sort_key = F.xxhash64("epoch", "document", F.lit(config.seed))
    shard_window = Window.partitionBy(partition_key).orderBy(
        sort_key, "document", "epoch"
    )
    position = F.when(
        F.col("shard").isNotNull(), F.row_number().over(shard_window) - 1
    ).alias("position")
    return assignments.select(
        "document", "rows", "size", "source_size", "target", "epoch", "shard", position
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    *,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return each row once per sampled copy in the plan, adding ``epoch``, ``shard`` and ``position``.

    Each shard is contained in a single partition and sorted by position.
    """
    packed_docs = docs.select(pack_row(docs), _document_key(key, source, text))
    sampled_docs = packed_docs.join(plan.filter("shard IS NOT NULL"), "document")
    sorted_docs = sampled_docs.repartition("shard").sortWithinPartitions(
        "shard", "position"
    )
    return unpack_row(
        sorted_docs, {name: F.col(name) for name in ("epoch", "shard", "position")}
    )


def split_quotas(quotas: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Split the ``quota`` of each ``source`` across shards whose sizes differ by at most one block.

    Each output row assigns a ``shard`` ``blocks`` draws from a source, starting at draw index ``first``. Each
    tree node is represented as one row, with one such entry per source that has blocks in that node.
    """
    entry = F.struct(
        "source",
        "quota",
        F.lit(0).cast("long").alias("first"),
        F.col("quota").alias("blocks"),
    )
    root = quotas.filter("quota > 0").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    nodes = root.select(
        F.lit(0).cast("long").alias("shard"),
        F.lit(n_shards).cast("long").alias("width"),
        "entries",
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(shuffle_partitions(nodes), "shard")
    return nodes.select("shard", F.inline("entries"))


def draw_blocks(shard_quotas: DataFrame, seed: int = 0) -> DataFrame:
    """Assign each ``block`` of each ``source`` to exactly one ``shard`` by permuting the draw indices."""
    draw_indices = F.sequence("first", F.col("first") + F.col("blocks") - 1)
    draws = shard_quotas.select(
        "shard", "source", "quota", F.explode(draw_indices).alias("draw")
    )
    permuted_index = F.col("draw").cast("decimal(18,0)") * PRIME + F.xxhash64(
        "source", F.lit(seed)
    )
    return draws.select(
        "source",
        F.pmod(permuted_index, F.col("quota")).cast("long").alias("block"),
        "shard",
    )


def sample_hypergeometric(
    successes: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, deterministically for a given ``seed``.

    Uses the Gumbel-max trick, which only requires the ratios of adjacent probabilities. Outcomes outside the
    evaluated range have a combined probability below 1e-21.
    """
    mean = successes / F.greatest(population, F.lit(1)) * draws
    radius = 5 * F.sqrt(F.least(successes, draws))
    lower_bound = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - radius)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + radius))

    def make_state(log_prob: Column, score: Column, outcome: Column) -> Column:
        return F.struct(
            log_prob.alias("log_chance"), score.alias("score"), outcome.alias("outcome")
        )

    def update_state(acc: Column, outcome: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, outcome), 12) + 0.5) / 2.0**52
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (population - successes - draws + outcome + 1)
        )
        return let(
            acc["log_chance"] - F.log(-F.log(uniform)),
            lambda score: make_state(
                acc["log_chance"] + F.log(pmf_ratio),
                F.greatest(score, acc["score"]),
                F.when(score > acc["score"], outcome).otherwise(acc["outcome"]),
            ),
        )

    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        make_state(F.lit(0.0), F.lit(-math.inf), lower_bound),
        update_state,
    )["outcome"]


def _document_key(key: str, source: str, text: str) -> Column:
    return document_key(key, _source_key(source), text_or_empty(text)).alias("document")


def _source_key(column_name: str) -> Column:
    """Wrap the source column in a struct to make it a null-safe join key."""
    return F.struct(top_level(column_name).cast("string").alias("name")).alias("source")


def _allocate_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int,
    scratch: Scratch,
) -> DataFrame:
    """Allocate the word budget to sources by water-filling.

    The number of words per unit of weight is increased until the uncapped sources absorb the remaining budget.
    """
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key("source"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = scratch.hold(
        source_sizes.join(source_weights, "source", "left").fillna({"weight": 0.0})
    )

    capacity = F.col("source_size") * max_epochs
    rate = 0.0
    while True:
        is_capped = capacity <= F.col("weight") * rate
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_rate = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources.select(
                "source",
                "source_size",
                F.least(capacity, F.col("weight") * rate).alias("target"),
            )
        rate = next_rate


def _assign_document_offsets(
    doc_sizes: DataFrame, targets: DataFrame, n_rows: int, seed: int
) -> DataFrame:
    """Randomly order each source's documents and add the word offset of each one's midpoint as ``middle``.

    Cumulative sums are computed within hash buckets and then across buckets. This limits each window partition
    to roughly ``sqrt(n_rows)`` rows, regardless of source size.
    """
    doc_hash = F.xxhash64("document", F.lit(seed))
    bucketed_docs = doc_sizes.withColumn(
        "pile", F.pmod(doc_hash, F.lit(math.isqrt(n_rows) + 1))
    )
    bucket_sizes = bucketed_docs.groupBy("source", "pile").agg(
        F.sum("size").alias("words")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("pile")
    ) - F.col("words")
    bucket_offsets = bucket_sizes.select(
        "source", "pile", preceding_words.alias("start")
    ).join(targets, "source")

    grouped_docs = bucketed_docs.repartition("source", "pile").groupBy(
        "source", "pile", "document", "size"
    )
    doc_words = F.col("size") * F.col("rows")
    cumulative_words = F.sum(doc_words).over(
        Window.partitionBy("source", "pile").orderBy(doc_hash, "document")
    )
    docs_with_offsets = grouped_docs.agg(F.count("*").alias("rows")).join(
        bucket_offsets, ["source", "pile"]
    )
    return docs_with_offsets.withColumn(
        "middle", F.col("start") + cumulative_words - doc_words / 2
    )


def _expand_epochs(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit a row for each ``epoch`` in which a document's midpoint is below the target, with that midpoint's ``block``.

    Unsampled documents are salted with negative block ids, which match no block, to avoid a skewed join key.
    """
    n_epochs = F.ceil(
        F.try_divide(F.col("target") - F.col("middle"), "source_size")
    ).cast("int")
    epochs = F.when(
        (F.col("size") > 0) & (n_epochs > 0), F.sequence(F.lit(0), n_epochs - 1)
    )
    block = F.floor(
        (F.col("epoch") * F.col("source_size") + F.col("middle")) / config.block_words
    )
    doc_epochs = docs.withColumn("epoch", F.explode_outer(epochs))
    return doc_epochs.withColumn("block", F.coalesce(block, -1 - F.col("pile")))


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node's blocks between its two children, using one conditional hypergeometric draw per source."""

    def make_state(
        remaining_blocks: Column, remaining_draws: Column, left_counts: Column
    ) -> Column:
        return F.struct(
            remaining_blocks.alias("total"),
            remaining_draws.alias("draws"),
            left_counts.alias("taken"),
        )

    def sample_source(acc: Column, entry: Column) -> Column:
        draw_seed = F.xxhash64("shard", "width", F.size(acc["taken"]), F.lit(seed))
        return let(
            sample_hypergeometric(
                entry["blocks"], acc["total"], acc["draws"], draw_seed
            ),
            lambda left_count: make_state(
                acc["total"] - entry["blocks"],
                acc["draws"] - left_count,
                F.array_append(acc["taken"], left_count),
            ),
        )

    def make_child(shard: Column, width: Column, entries: Column) -> Column:
        non_empty_entries = F.filter(entries, lambda entry: entry["blocks"] > 0)
        return F.struct(
            shard.alias("shard"),
            width.alias("width"),
            non_empty_entries.alias("entries"),
        )

    def make_right_entry(entry: Column, left_count: Column) -> Column:
        return entry.withField("first", entry["first"] + left_count).withField(
            "blocks", entry["blocks"] - left_count
        )

    total_blocks = F.aggregate(
        "entries", F.lit(0).cast("long"), lambda acc, entry: acc + entry["blocks"]
    )
    with_totals = nodes.withColumns(
        {"total": total_blocks, "cut": F.expr("width div 2")}
    )
    initial_state = make_state(
        F.col("total"), F.expr("total * cut div width"), F.array().cast("array<long>")
    )
    with_left_counts = with_totals.withColumn(
        "taken", F.aggregate("entries", initial_state, sample_source)["taken"]
    )
    shard = F.col("shard")
    width = F.col("width")
    left_width = F.col("cut")
    left = make_child(
        shard,
        left_width,
        F.zip_with(
            "entries",
            "taken",
            lambda entry, left_count: entry.withField("blocks", left_count),
        ),
    )
    right = make_child(
        shard + left_width,
        width - left_width,
        F.zip_with("entries", "taken", make_right_entry),
    )
    return with_left_counts.select(F.inline(F.array(left, right))).filter("width > 0")
