import math
import random
import zlib
from collections import Counter
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from saltveil.llm import batches
from saltveil.llm.ngrams import (
    pack_by_range,
    count_ngrams,
    score_unigram_baseline,
    unpack,
)
from saltveil.llm.queries import language_model_scores
from saltveil.llm.scoring import BloomModel, answer_questions, build_model, score_texts
from tests.llm.corpus import (
    collect_sorted_by_id,
    create_documents_df,
    lower,
    build_sample_texts,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support import NO_BROADCAST_CONF, get_data_folder, get_query_plan, settings

TRAINING_TEXTS = [*build_sample_texts(), *[generate_text(77, 200)] * 5]
TEXTS_TO_SCORE = [
    *build_sample_texts()[:-3],
    generate_text(77, 200),
    generate_text(78, 200),
    generate_text(79, 50, "bb"),
]


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [""] * (order > 1) + [*split_words(lower(text)), ""]
    return list(zip(*[tokens[start:] for start in range(order)]))


def counted(texts: list, order: int) -> Counter:
    return Counter(ngram for text in texts for ngram in extract_ngrams(text, order))


def compute_expected_unigram_score(
    unigram_counts: Counter, total_tokens: int, text: str | None
) -> tuple:
    counts = [unigram_counts[token] for token in extract_ngrams(text, 1)]
    score = sum(
        math.log10((count + 0.5) / (total_tokens + 0.5 * (len(unigram_counts) + 1)))
        for count in counts
    )
    return len(counts), sum(map(bool, counts)), pytest.approx(score, rel=1e-9)


@pytest.fixture(scope="module")
def counts(spark):
    with patch("saltveil.llm.ngrams.RANGE_BYTES", 100_000):
        return count_ngrams(create_documents_df(spark, TRAINING_TEXTS))


def collect_ngram_arrays(counts, order: int) -> tuple[np.ndarray, np.ndarray]:
    chunks = [
        unpack(row.asDict())
        for row in counts.table.filter(f"order = {order}").collect()
    ]
    return tuple(map(np.concatenate, zip(*chunks, strict=True)))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_counts_are_exact_and_bloom_filter_errors_are_rare_overestimates(counts, order):
    (hashes, frequencies), model = collect_ngram_arrays(counts, order), build_model(
        counts
    )
    assert sorted(frequencies) == sorted(counted(TRAINING_TEXTS, order).values())
    errors = np.floor(np.log2(model.counts(hashes, order))) - np.floor(
        np.log2(frequencies)
    )
    assert errors.min() == 0 and (errors > 0).mean() < 0.03
    assert (model.counts(hashes + np.uint64(1), order) > 0).mean() < 0.03


@pytest.mark.parametrize("head", [0, 30, 10**6])
def test_unigram_baseline_is_exact_for_any_broadcast_size(spark, counts, head):
    unigram_counts = counted(TRAINING_TEXTS, 1)
    with settings(spark, NO_BROADCAST_CONF):
        rows = collect_sorted_by_id(
            score_unigram_baseline(
                create_documents_df(spark, TEXTS_TO_SCORE), counts, head=head
            )
        )
    assert [row[1:] for row in rows] == [
        compute_expected_unigram_score(unigram_counts, unigram_counts.total(), text)
        for text in TEXTS_TO_SCORE
    ]


def test_scores_match_reference_interpolation_of_quantised_counts(spark, counts):
    model = build_model(counts, bits_per_entry=2000)
    quantised_counts = Counter()
    for order in (1, 2, 3):
        exact_counts = counted(TRAINING_TEXTS, order)
        quantised_counts.update(
            {
                ngram: model.means[order - 1, count.bit_length() - 1]
                for ngram, count in exact_counts.items()
            }
        )

    for row in score_texts(create_documents_df(spark, TEXTS_TO_SCORE), model).collect():
        tokens, expected_score = ("", *split_words(lower(row.text)), ""), 0.0
        for end in range(2, len(tokens) + 1):
            count = quantised_counts[tokens[end - 1 : end]]
            probability = (count + 0.5) / model.smoothed_tokens
            for ngram in (
                tokens[end - order : end] for order in (2, 3) if order <= end
            ):
                context_count = min(
                    quantised_counts[ngram[:-1]],
                    quantised_counts[ngram[:1]],
                    quantised_counts[ngram[-2:-1]],
                )
                count, weight = (
                    min(count, context_count, quantised_counts[ngram]),
                    model.weights[len(ngram) - 1],
                )
                probability = (
                    weight * count / context_count + (1 - weight) * probability
                    if context_count
                    else probability
                )
            expected_score += math.log10(probability)
        assert row.score == pytest.approx(expected_score)


def test_bloom_filter_respects_size_limit_and_remains_sensitive_to_word_order(
    spark, counts
):
    model = build_model(counts, max_bytes=20_000)
    words = split_words(generate_text(77, 200))
    assert model.words.nbytes <= 20_000 < build_model(counts).words.nbytes
    texts = [
        " ".join(words),
        " ".join(random.Random(0).sample(words, len(words))),
        generate_text(1, 200, "cc"),
    ]
    fluent_score, shuffled_score, foreign_score = (
        row.score
        for row in collect_sorted_by_id(
            score_texts(create_documents_df(spark, texts), model)
        )
    )
    assert 0 > fluent_score > shuffled_score > foreign_score


@pytest.mark.parametrize("texts", [TEXTS_TO_SCORE, [None, ""]], ids=["mixed", "blank"])
def test_scores_are_independent_of_broadcast_limit(spark, counts, texts):
    docs_df = create_documents_df(spark, texts)
    joined_rows = collect_sorted_by_id(
        score_texts(docs_df, build_model(counts, max_bytes=1000))
    )
    assert joined_rows == collect_sorted_by_id(
        score_texts(docs_df, build_model(counts))
    )


def test_join_based_scoring_handles_empty_filter_segments(spark):
    with patch("saltveil.llm.ngrams.RANGE_BYTES", 1):
        sparse_counts = count_ngrams(create_documents_df(spark, ["a b"] * 8))
    docs_df = create_documents_df(spark, ["a b", generate_text(1, 200)])
    joined_rows, broadcast_rows = (
        collect_sorted_by_id(
            score_texts(
                docs_df, build_model(sparse_counts, max_bytes=n, bits_per_entry=200)
            )
        )
        for n in (100, 10**6)
    )
    assert joined_rows == broadcast_rows


def test_lookups_from_multiple_bundles_are_batched_into_one_probe(counts):
    model = build_model(counts)
    known_hashes = np.sort(collect_ngram_arrays(counts, 2)[0])[:200]
    segment = pa.record_batch(
        {
            "bundle": [None],
            "order": [None],
            "range": [0],
            "packed": [model.words[0].tobytes()],
        }
    )
    hash_chunks = np.array_split(known_hashes + np.arange(200, dtype=np.uint64) % 2, 30)
    lookup_batch = pa.concat_batches(
        [
            pack_by_range(2, chunk, np.ones(len(chunk)), model.layout.segment_bits)
            for chunk in hash_chunks
        ]
    )
    with patch.object(
        BloomModel, "probe", autospec=True, side_effect=BloomModel.probe
    ) as probe_spy:
        _, result_batch = answer_questions(
            model,
            iter([segment, lookup_batch.append_column("bundle", pa.array(range(30)))]),
        )
    assert probe_spy.call_count == 1
    assert result_batch["heights"].to_pylist() == [
        model.probe(chunk, 2, model.words).tobytes() for chunk in hash_chunks
    ]


@pytest.fixture
def written(monkeypatch) -> list[int]:
    """Record the size in bytes of each Parquet table written during the test."""
    sizes = []
    original_write = DataFrameWriter.parquet

    def write_and_record_size(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        sizes.append(
            sum(
                file.stat().st_size
                for file in Path(urlparse(path).path).glob("*.parquet")
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_size)
    return sizes


def test_counting_and_model_building_do_not_shuffle_all_ngrams_at_once(spark, written):
    with patch("saltveil.llm.ngrams.RANGE_BYTES", 100_000):
        counts = count_ngrams(create_documents_df(spark, TRAINING_TEXTS))
    assert max(written) < 0.6 * sum(written)
    written.clear()
    build_model(counts)
    assert max(written) < 0.6 * sum(written)


def test_join_based_scoring_returns_materialized_rows_without_further_shuffle(
    spark, counts
):
    scored_df = score_texts(
        create_documents_df(spark, TEXTS_TO_SCORE), build_model(counts, max_bytes=0)
    )
    assert "Exchange" not in get_query_plan(scored_df)
    assert [row.text for row in collect_sorted_by_id(scored_df)] == TEXTS_TO_SCORE


def test_ngrams_are_not_shuffled_when_filter_can_be_broadcast_in_chunks(spark, counts):
    docs_df = create_documents_df(spark, TEXTS_TO_SCORE)
    broadcast_model = build_model(counts)
    chunked_model = build_model(counts, max_bytes=broadcast_model.words.nbytes // 2)
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        scored_df = score_texts(docs_df, chunked_model)
    plans = [get_query_plan(call.args[0]._df) for call in write_spy.call_args_list]
    assert plans and not any("hashpartitioning(range" in plan for plan in plans)
    assert collect_sorted_by_id(scored_df) == collect_sorted_by_id(
        score_texts(docs_df, broadcast_model)
    )


@pytest.mark.parametrize("segments", [1, 3])
def test_large_filter_broadcasts_one_bounded_chunk_at_a_time_and_joins_remainder(
    spark, segments
):
    with patch("saltveil.llm.ngrams.RANGE_BYTES", 10_000):
        counts = count_ngrams(create_documents_df(spark, TRAINING_TEXTS))
    docs_df = create_documents_df(spark, TEXTS_TO_SCORE)
    broadcast_model = build_model(counts)
    max_bytes = broadcast_model.words[:segments].nbytes
    sizes = []
    broadcast_files = []
    original_broadcast = SparkContext.broadcast

    def broadcast_and_record(context: SparkContext, filter_words: np.ndarray):
        assert not any(file.exists() for file in broadcast_files)
        broadcast_var = original_broadcast(context, filter_words)
        sizes.append(filter_words.nbytes)
        broadcast_files.append(Path(broadcast_var._path))
        return broadcast_var

    with patch.object(SparkContext, "broadcast", broadcast_and_record):
        scored_df = score_texts(docs_df, build_model(counts, max_bytes=max_bytes))
    assert (
        set(sizes) == {max_bytes}
        and max_bytes < sum(sizes) < broadcast_model.words.nbytes
    )
    assert collect_sorted_by_id(scored_df) == collect_sorted_by_id(
        score_texts(docs_df, broadcast_model)
    )


@pytest.mark.parametrize("text", ["text", "TEXT", "doc_id"])
def test_scoring_preserves_columns_of_any_type_across_bundles(spark, counts, text):
    passthrough_exprs = [
        "timestamp_micros(doc_id) AS instant",
        "CAST(timestamp_micros(doc_id) AS timestamp_ntz) AS clock",
        "CAST(doc_id / 7 AS decimal(38, 20)) AS share",
        "map(doc_id, array(named_struct('text', text, 'day', DATE '1500-01-01'), NULL)) AS nested",
        "parse_json(CAST(doc_id AS string)) AS loose",
        "make_dt_interval(doc_id) AS days",
        "make_ym_interval(doc_id, 1) AS months",
        "array(named_struct('months', make_ym_interval(-doc_id))) AS nested_months",
        "text COLLATE UTF8_LCASE AS caseless",
    ]
    docs_df = (
        create_documents_df(spark, TEXTS_TO_SCORE)
        .coalesce(2)
        .selectExpr("*", *passthrough_exprs)
    )
    docs_df = docs_df.withColumn("vector", array_to_vector(F.array("doc_id")))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}), patch(
        "saltveil.llm.scoring.BUNDLE_BYTES", 50
    ):
        joined_df, broadcast_df = (
            score_texts(docs_df, build_model(counts, max_bytes=n), text=text)
            for n in (0, 10**7)
        )
        assert joined_df.dtypes == broadcast_df.dtypes
        string_columns = [F.col(name).cast("string") for name in broadcast_df.columns]
        assert collect_sorted_by_id(
            joined_df.select(string_columns)
        ) == collect_sorted_by_id(broadcast_df.select(string_columns))


@pytest.mark.parametrize("highest", [1, 5000, 2**64 - 1])
def test_unique_with_inverse_matches_numpy_even_when_only_low_bits_differ(highest):
    hashes = np.tile(np.random.default_rng(0).integers(0, highest, 3000, np.uint64), 2)
    assert all(
        map(
            np.array_equal,
            batches.unique_with_inverse(hashes),
            np.unique(hashes, return_inverse=True),
        )
    )


@pytest.mark.parametrize("most", [1, 256, 2**16, 2**62])
def test_pack_and_unpack_round_trip_hashes_and_counts(most):
    hashes = np.array([0, 1, 2**32, 2**63, 2**64 - 1], np.uint64)
    frequencies = np.array([most, 1, 1, most, 1])
    chunks = map(unpack, pack_by_range(1, hashes, frequencies, 3).to_pylist())
    assert all(
        map(
            np.array_equal,
            map(np.concatenate, zip(*chunks, strict=True)),
            (hashes, frequencies),
        )
    )


def test_word_order_seen_once_scores_higher_than_reversed_order(spark):
    model = build_model(
        count_ngrams(create_documents_df(spark, ["a b c d", *["x y"] * 3])),
        bits_per_entry=200,
    )
    seen_score, reversed_score = (
        row.score
        for row in collect_sorted_by_id(
            score_texts(create_documents_df(spark, ["a b c d", "d c b a"]), model)
        )
    )
    assert seen_score > reversed_score + 1


def test_sample_scores_use_only_training_fold_counts(spark):
    folder = get_data_folder("sf0.01")
    docs = sample_rows(folder)
    unigram_counts = counted(
        [
            doc["text"]
            for doc in docs
            if zlib.crc32(str(doc["doc_id"]).encode()) % 5 != 1
        ],
        1,
    )
    rows = collect_sorted_by_id(language_model_scores(spark, folder))
    total_tokens = unigram_counts.total()
    expected = [
        compute_expected_unigram_score(unigram_counts, total_tokens, doc["text"])
        for doc in docs
    ]
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == expected
    assert {row.train_tokens for row in rows} == {total_tokens}
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
