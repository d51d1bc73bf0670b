import hashlib
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from saltveil.llm.bpe import MAX_FOLD_BYTES, Vocabulary, decode, encode
from saltveil.llm.queries import read_vocabulary, token_round_trip
from saltveil.plans.frames import literal_frame
from tests.datasets import sha256
from tests.llm.corpus import (
    collect_sorted_by_id,
    create_documents_df,
    build_sample_texts,
    sample_rows,
)
from tests.support import assert_rows_equal, get_data_folder, get_query_plan

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark)


def build_reference_encoder(vocabulary: Vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


def assert_matches_reference_encoder(
    spark, vocabulary: Vocabulary, texts: list[str | None], sample_rows: int
) -> None:
    encoded_df = encode(
        create_documents_df(spark, texts).coalesce(2),
        vocabulary,
        sample_rows=sample_rows,
    )
    rows = collect_sorted_by_id(
        encoded_df.withColumn("data", decode(F.col("token_ids"), vocabulary))
    )
    reference_encoder = build_reference_encoder(vocabulary)
    for row, text in zip(rows, texts, strict=True):
        assert (row.token_ids, row.data) == (
            reference_encoder(text or ""),
            (text or "").encode(),
        )


def test_matches_tiktoken_on_edge_cases_random_text_and_long_words(spark, vocabulary):
    rng = random.Random(0)
    alphabet = "aeht'slm  \n\t\r\x1c\x85  　.,!0²٣éßя語́\U0001f600<|>"
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(400)
    ]
    latin1_fragments = [
        *map(chr, range(256)),
        *["'s", "'ll", "'re", " ", "  ", "\n", "\x85", "\xa0"] * 20,
    ]
    random_texts += [
        "".join(rng.choices(latin1_fragments, k=rng.randrange(80))) for _ in range(400)
    ]
    long_words = [
        "".join(rng.choices("ethanoris", k=size))
        for size in (MAX_FOLD_BYTES, MAX_FOLD_BYTES + 1, 30_000)
    ]
    texts = [
        *build_sample_texts(),
        *random_texts,
        *long_words,
        " " * 999,
        "<|endoftext|>",
    ]
    assert_matches_reference_encoder(spark, vocabulary, texts, sample_rows=200)


def test_matches_tiktoken_on_ties_and_out_of_order_merge_ranks(spark):
    rng = random.Random(1)
    merges = [b"aaa", b"bab", b"aa", b"ab", b"abab", b"ba", b"bb", b"aabb"]
    vocabulary = Vocabulary(
        BYTE_VOCABULARY
        | {piece: 300 + 2 * rank for rank, piece in enumerate([*merges, b"cde"])}
    )
    texts = [
        "".join(rng.choices("ab", k=size))
        for size in [*range(1, 40), 300, 700]
        for _ in range(5)
    ]
    assert_matches_reference_encoder(
        spark, vocabulary, [*texts, "cde", "cdecde"], sample_rows=0
    )


def test_unknown_ids_decode_to_the_replacement_character(spark):
    ids_df = literal_frame(
        spark, zip([[104, 300], [], None, [299], [301], [-1], [None]]), "ids array<int>"
    )
    decoded_df = ids_df.select(
        decode(F.col("ids"), Vocabulary(BYTE_VOCABULARY | {b"i\xff": 300}))
    )
    assert [row[0] for row in decoded_df.collect()] == [
        b"hi\xff",
        b"",
        None,
        *["\ufffd".encode()] * 4,
    ]


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})


def test_encodes_sample_data_without_shuffle(spark, vocabulary):
    folder = get_data_folder("sf0.01")
    expected = []
    reference_encoder = build_reference_encoder(vocabulary)
    for doc in sample_rows(folder):
        ids = reference_encoder(doc["text"])
        digest = hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        expected.append((doc["doc_id"], len(ids), digest, sha256(doc["text"])))
    result_df = token_round_trip(spark, folder)
    assert ") Exchange" not in get_query_plan(result_df)
    assert_rows_equal(result_df, expected)
