import random
from collections import Counter, defaultdict
from math import comb
from statistics import pvariance

import pytest
from pyspark.sql import functions as F

from saltveil.llm.mixing import (
    MixConfig,
    apply_mix,
    draw_blocks,
    sample_hypergeometric,
    plan_mix,
    split_quotas,
)
from saltveil.llm.queries import source_mix
from saltveil.plans.frames import literal_frame
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    generate_text,
    split_words,
    write_documents,
)
from tests.support import NO_BROADCAST_CONF, assert_rows_equal, get_query_plan, settings

WEIGHTS_SCHEMA = "source string, weight double"
SMALL_SHARD_RECIPE = MixConfig(budget=1.5, max_epochs=2, block_words=50, shard_blocks=8)


def build_corpus_rows() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 4 + ["B", "a", "é", "\U0001f600", "Ａ", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(seed, rng.randrange(1, 60)) for seed in range(400)],
    ]
    return [
        (doc_id, text, None, rng.choice(sources)) for doc_id, text in enumerate(texts)
    ] + [(-1, "", None, "wordless")]


def compute_expected_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        allocations = {
            s: (budget - sum(targets.values()))
            * weights[s]
            / sum(weights[r] for r in remaining)
            for s in remaining
        }
        targets |= {
            s: 2 * sizes[s] for s in remaining if allocations[s] > 2 * sizes[s]
        } or allocations
    return targets


def test_source_totals_are_within_half_a_document_of_redistributed_targets(
    spark, tmp_path
):
    rows = build_corpus_rows()
    rows_by_source = defaultdict(list)
    result = {
        row.doc_id: row
        for row in source_mix(spark, write_documents(spark, tmp_path, rows)).collect()
    }
    for doc_id, text, _, source in rows:
        assert result[doc_id].size == len(split_words(text))
        assert result[doc_id].taken in (0, result[doc_id].size, 2 * result[doc_id].size)
        rows_by_source[source].append(result[doc_id])

    sizes = {
        source: sum(row.size for row in group)
        for source, group in rows_by_source.items()
    }
    weights = {
        s: (5, 2, 1)[n % 3]
        for n, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))
    }
    for source, target in compute_expected_targets(
        sizes, weights, 1.5 * sum(sizes.values())
    ).items():
        group = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in group
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )


def test_mix_plan_depends_on_seed_but_not_partitioning(spark):
    docs_df = literal_frame(spark, build_corpus_rows(), DOCUMENTS)
    weights_df = literal_frame(spark, [("hot", 1.0), (None, 1.0)], WEIGHTS_SCHEMA)
    baseline_plan = plan_mix(docs_df, weights_df, SMALL_SHARD_RECIPE).collect()
    with settings(spark, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(
            plan_mix(docs_df.repartition(5), weights_df, SMALL_SHARD_RECIPE),
            baseline_plan,
        )
    assert set(
        plan_mix(docs_df, weights_df, MixConfig(1.5, 2, 50, 8, seed=1)).collect()
    ) != set(baseline_plan)


def test_mix_repeats_whole_rows_in_shard_order_without_python_udfs(spark):
    rows = [(doc_id, generate_text(doc_id, 20), None, "a") for doc_id in range(60)] + [
        (None, "no id", None, "a")
    ] * 2
    docs_df = literal_frame(
        spark, [*rows, (99, generate_text(0, 900), None, "unweighted")], DOCUMENTS
    )
    mixed_df = apply_mix(
        docs_df,
        plan_mix(
            docs_df,
            literal_frame(spark, [("a", 1.0)], WEIGHTS_SCHEMA),
            SMALL_SHARD_RECIPE,
        ),
    )
    assert not any(
        node in get_query_plan(mixed_df) for node in ("Python", "Arrow", "Pandas")
    )
    assert_rows_equal(
        mixed_df.select(*docs_df.columns, "epoch"),
        [(*row, epoch) for row in rows for epoch in (0, 1)],
    )
    positions_by_shard = defaultdict(list)
    for row in mixed_df.collect():
        positions_by_shard[row.shard].append(row.position)
    assert len(positions_by_shard) == 7 and all(
        list(dict.fromkeys(p)) == list(range(p[-1] + 1))
        for p in positions_by_shard.values()
    )


@pytest.mark.parametrize(
    ("good", "total", "draws"),
    [(5, 20, 8), (18, 20, 15), (0, 9, 4), (9, 9, 4), (400, 900, 300)],
)
def test_draws_follow_the_hypergeometric_distribution(spark, good, total, draws):
    sample_col = sample_hypergeometric(
        *[F.lit(n).cast("long") for n in (good, total, draws)], F.col("id")
    )
    observed_counts = Counter(
        row[0] for row in spark.range(8000).select(sample_col).collect()
    )
    expected_pmf = {
        k: comb(good, k) * comb(total - good, draws - k) / comb(total, draws)
        for k in range(draws + 1)
    }
    assert all(expected_pmf[k] for k in observed_counts) and {
        k: observed_counts[k] / 8000 for k in expected_pmf
    } == pytest.approx(expected_pmf, abs=0.015)


def test_assigns_each_block_once_to_balanced_shards_like_a_random_permutation(spark):
    quotas = {"a": 5000, "b": 2999, "c": 2003, "d": 1}
    num_shards = 333
    shard_quotas_df = split_quotas(
        literal_frame(spark, quotas.items(), "source string, quota long"), num_shards
    )
    blocks = draw_blocks(shard_quotas_df).collect()
    assert_rows_equal(
        [row[:2] for row in blocks],
        [(source, n) for source, quota in quotas.items() for n in range(quota)],
    )
    shard_sizes = Counter(row.shard for row in blocks)
    source_a_counts = Counter(row.shard for row in blocks if row.source == "a")
    assert set(shard_sizes) == set(range(num_shards)) and set(shard_sizes.values()) == {
        30,
        31,
    }
    assert pvariance(
        [source_a_counts[shard] for shard in range(num_shards)]
    ) == pytest.approx(30 / 4, rel=0.25)
