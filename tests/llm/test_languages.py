import math
import zlib
from collections import Counter, defaultdict

import pytest

from saltveil.llm.languages import (
    identify_languages,
    filter_by_language_score,
    train_language_models,
)
from saltveil.llm.queries import predict_document_languages
from saltveil.plans.frames import literal_frame
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    sample_rows,
    write_documents,
)
from tests.support import assert_rows_equal, get_data_folder

LABELLED_ROWS = [
    (doc_id, generate_text(doc_id, 80, language), language, None)
    for doc_id, language in enumerate(list(SYLLABLES) * 6)
]


def compute_ppm_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Return the code length of `text` in bits, using byte-level PPM with escape method C and exclusion."""
    context_counts = defaultdict(Counter)
    bits = 0.0
    padding = b"\xff" * order
    for data in (padding + sample.encode() for sample in training_texts):
        for i in range(order, len(data)):
            for depth in range(order + 1):
                context_counts[data[i - depth : i]][data[i]] += 1
    data = padding + text.encode()
    for i in range(order, len(data)):
        excluded = set()
        for counts in filter(
            None,
            (context_counts[data[i - depth : i]] for depth in range(order, -1, -1)),
        ):
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(data[i], len(counts)) / total)
            if data[i] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 7])
def test_code_lengths_match_reference_ppm(spark, order):
    models = train_language_models(
        literal_frame(spark, LABELLED_ROWS * 2, DOCUMENTS), order=order
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(99, 12, language) for language in SYLLABLES],
    ]
    for row in identify_languages(create_documents_df(spark, texts), models).collect():
        if not any(character.isalpha() for character in row.text or ""):
            assert (row.lang_pred, row.score, row.code_bits) == ("und", 0.0, None)
            continue
        code_lengths = {
            lang: compute_ppm_code_length(
                [r[1] for r in LABELLED_ROWS if r[2] == lang], row.text, order
            )
            for lang in SYLLABLES
        }
        assert (
            row.code_bits
            == pytest.approx(min(code_lengths.values()))
            == code_lengths[row.lang_pred]
        )
        assert row.score == pytest.approx(
            1 / sum(2 ** (row.code_bits - length) for length in code_lengths.values()),
            abs=1e-4,
        )


def test_accuracy_on_held_out_sample_documents(spark):
    folder = get_data_folder("sf0.01")
    pairs = list(
        zip(
            collect_sorted_by_id(predict_document_languages(spark, folder)),
            sample_rows(folder),
            strict=True,
        )
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row, _ in pairs
    )
    is_correct = [row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {
        doc_id
        for doc_id, *_ in LABELLED_ROWS
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    rows = [
        (doc_id, text, "leak" if doc_id in held_out_ids else lang, None)
        for doc_id, text, lang, _ in LABELLED_ROWS
    ]
    predictions = collect_sorted_by_id(
        predict_document_languages(spark, write_documents(spark, tmp_path, rows))
    )
    assert [row.lang_pred for row in predictions] == [
        lang for _, _, lang, _ in LABELLED_ROWS
    ]


@pytest.mark.parametrize("bound", [{"sample_rows": 1}, {"sample_bytes": 10}])
def test_row_and_byte_limits_cap_sample_without_truncating_texts(spark, bound):
    docs_df = literal_frame(
        spark,
        [(n, letter * 50 + ".", "x", None) for n, letter in enumerate("abcdef")],
        DOCUMENTS,
    )
    assert len(train_language_models(docs_df, **bound).trees["x"].depths[0].grams) == 2


def test_breaks_ties_alphabetically_and_drops_low_confidence_texts(spark):
    rows = [(1, "same", lang, None) for lang in "cba"] + [
        (2, "über üben", "d", None),
        (3, "unlabelled", None, None),
    ]
    models = train_language_models(literal_frame(spark, rows, DOCUMENTS))
    docs_df = create_documents_df(spark, ["same", "über", "42"])
    assert [
        row.lang_pred
        for row in collect_sorted_by_id(identify_languages(docs_df, models))
    ] == ["a", "d", "und"]
    assert_rows_equal(filter_by_language_score(docs_df, models), [(1, "über")])


def test_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    models = train_language_models(
        literal_frame(spark, [(1, "text", None, None)], DOCUMENTS)
    )
    docs_df = create_documents_df(spark, ["a", "1"])
    assert_rows_equal(
        identify_languages(docs_df, models).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_rows_equal(filter_by_language_score(docs_df, models), [(0, "a")])
