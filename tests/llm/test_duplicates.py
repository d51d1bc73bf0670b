import random
from collections import defaultdict
from itertools import combinations

import pytest

from saltveil.llm.duplicates import drop_near_duplicates, near_duplicates
from saltveil.llm.queries import duplicate_groups
from saltveil.plans.frames import literal_frame
from tests.llm.corpus import (
    create_documents_df,
    lower,
    build_sample_texts,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    get_data_folder,
    settings,
)


def brute_force_deduplicate(texts: list[str | None]) -> list[tuple]:
    tokenized = [split_words(lower(text)) for text in texts]
    shingle_sets = [
        {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {""}
        for words in tokenized
    ]
    inverted_index, component_ids = defaultdict(list), list(range(len(texts)))
    for doc_id, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if component_ids[a] != component_ids[b] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 75 * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(component_ids)
    ]


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def build_edge_case_texts() -> list[str | None]:
    """Build pairs at and just below the Jaccard threshold, a transitive chain, duplicate clusters and texts sharing a passage."""
    rng = random.Random(0)
    threshold_pairs = [
        make_numbered_words(f"e{pair}_", 0, num_words)
        for pair in range(20)
        for num_words in (104, 79 - pair % 2)
    ]
    chain = [
        make_numbered_words("c", start, start + 100) for start in range(0, 300, 10)
    ]
    cluster = [f"{generate_text(50, 120)} {suffix % 40}" for suffix in range(120)]
    shared_prefix_texts = [
        f"{make_numbered_words('q', 0, 60)} {make_numbered_words(f'own{n}_', 0, rng.randrange(8, 40))}"
        for n in range(90)
    ]
    texts = [
        *build_sample_texts(),
        *threshold_pairs,
        *chain,
        *cluster,
        *shared_prefix_texts,
        *[f"{text} again" for text in shared_prefix_texts[:30]],
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("block_weight", [1 << 20, 6000])
def test_components_match_brute_force_regardless_of_block_weight(spark, block_weight):
    with settings(spark, NO_BROADCAST_CONF):
        result_df = near_duplicates(
            create_documents_df(spark, build_edge_case_texts()),
            block_weight=block_weight,
        )
    assert_rows_equal(result_df, brute_force_deduplicate(build_edge_case_texts()))


def test_finds_non_leader_pairs_across_blocks(spark):
    """Neither text in a pair matches the shorter text that leads most of their buckets, and each block holds one text."""
    texts = [
        make_numbered_words(f"t{group}_", 0, num_words)
        for group in range(6)
        for num_words in (76, 104, 105)
    ]
    assert_rows_equal(
        near_duplicates(create_documents_df(spark, texts), block_weight=100),
        brute_force_deduplicate(texts),
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = [
        (None, text_a),
        (None, text_a),
        (None, text_b),
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
        (4, None),
    ]
    docs_df = literal_frame(spark, rows, "doc_id long, text string")
    groups_df = near_duplicates(docs_df).select("doc_id", "component_id", "kept")
    assert_rows_equal(
        groups_df,
        [
            (doc_id, doc_id and (4 if doc_id == 4 else 1), doc_id not in (2, 3))
            for doc_id, _ in rows
        ],
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        [(None, text_a), (None, text_b), (1, text_a), (4, None)],
    )


def test_sample_data_groups_match_brute_force(spark):
    folder = get_data_folder("sf0.01")
    assert_rows_equal(
        duplicate_groups(spark, folder),
        brute_force_deduplicate([doc["text"] for doc in sample_rows(folder)]),
    )
