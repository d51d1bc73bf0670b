from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from saltveil.llm.fingerprints import (
    fingerprint_similarity,
    with_fingerprints,
    with_phrases,
)
from saltveil.plans.frames import literal_frame
from tests.llm.corpus import (
    collect_sorted_by_id,
    create_documents_df,
    build_sample_texts,
    generate_text,
)


def test_fingerprints_match_iff_texts_are_equal_regardless_of_adjacent_rows(spark):
    texts = (
        build_sample_texts()
        + build_sample_texts()[::-1]
        + ["ab", "ba", "aab", "abb", "x" * 69_999]
    )
    rows = with_fingerprints(create_documents_df(spark, texts).coalesce(2)).collect()
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )


def test_interior_phrases_are_shift_invariant(spark):
    passage = generate_text(1, 2000)
    offsets = [0, 1, 2, 37, 1001]
    texts = [
        generate_text(offset, 400)[:offset] + passage + generate_text(offset + 9, 50)
        for offset in offsets
    ]
    interior_range = range(801, len(passage) - 800)
    interior_phrases = [
        {
            (p.level, p.start - offset, p.name)
            for p in row.phrases
            if p.level <= 4 and p.start - offset in interior_range
        }
        for offset, row in zip(
            offsets,
            collect_sorted_by_id(
                with_phrases(create_documents_df(spark, texts), from_level=1)
            ),
            strict=True,
        )
    ]
    assert {level for level, _, _ in interior_phrases[0]} == {1, 2, 3, 4}
    assert all(phrases == interior_phrases[0] for phrases in interior_phrases)


def test_levels_nest_and_halve_phrase_count_without_name_collisions(spark):
    bytes_by_name = {}
    for row in with_phrases(
        create_documents_df(spark, build_sample_texts()[:-3]), from_level=1
    ).collect():
        data = (row.text or "").encode()
        prev_boundaries = None
        for level in sorted({phrase.level for phrase in row.phrases}):
            phrases = [phrase for phrase in row.phrases if phrase.level == level]
            boundaries = [phrase.start for phrase in phrases]
            assert boundaries[0] == 0
            assert (
                not prev_boundaries
                or set(boundaries) <= set(prev_boundaries)
                and 2 * len(boundaries) <= len(prev_boundaries) + 1
            )
            for phrase, (start, end) in zip(
                phrases, pairwise([*boundaries, len(data)]), strict=True
            ):
                assert (
                    bytes_by_name.setdefault(phrase.name, data[start:end])
                    == data[start:end]
                )
            prev_boundaries = boundaries
        assert prev_boundaries == ([0] if data else None)


def test_fingerprint_similarity_approximates_phrase_jaccard(spark):
    text = generate_text(1, 1500)
    unrelated_text = generate_text(2, 1500, "bb")
    variants = [
        text,
        "shifted " + text,
        text[:6000] + unrelated_text[:3000],
        unrelated_text,
        "",
    ]
    phrase_sets = [
        {phrase.name for phrase in row.phrases}
        for row in collect_sorted_by_id(
            with_phrases(create_documents_df(spark, variants))
        )
    ]
    pairs_df = literal_frame(
        spark,
        [(text, variant) for variant in variants] + [(None, "")],
        "a string, b string",
    )
    fingerprints_df = with_fingerprints(
        with_fingerprints(pairs_df, text="a", name="a", slots=512),
        text="b",
        name="b",
        slots=512,
    )
    estimates = [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(F.col("a"), F.col("b"))
        ).collect()
    ]
    assert estimates == pytest.approx(
        [len(phrase_sets[0] & s) / len(phrase_sets[0] | s) for s in phrase_sets] + [1],
        abs=0.06,
    )
