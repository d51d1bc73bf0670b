"""Byte-level byte-pair encoding (BPE) and decoding using Spark higher-order functions.

Each task collects the distinct words in a bundle of documents. Spark applies the ranked merges to each word's
bytes in a fold (``F.aggregate``), looking up ranks in a literal map, then reassembles the documents from the
words' token ids. Words are deduplicated per bundle rather than per corpus, because joining every word back would
shuffle more data than the corpus itself. Only sampled words, which most bundles share, are precomputed and broadcast.
"""

import base64
import heapq
import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructType

from saltveil.llm.batches import Ragged, slice_by_size
from saltveil.llm.columns import let, pack_row, text_or_empty, unpack_row
from saltveil.llm.shipping import ship_package
from saltveil.plans.frames import literal_frame
from saltveil.plans.scratch import Scratch
from saltveil.sources.filesystem import Location

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BUNDLE_BYTES = 4 << 20
# Limits for the broadcast words: word count, bytes per word, and number of encoding tasks.
SHARED_WORDS = 1 << 20
SHARED_WORD_BYTES = 24
SHARED_WORD_TASKS = 16
# The fold is quadratic in word length.
MAX_FOLD_BYTES = 256
# Subtracted from ranks in the fold, so that they sort before all token ids in the same array.
RANK_OFFSET = 1 << 30
# Hash multiplier that distributes pairs of adjacent ids across the rank table's buckets.
RANK_HASH_MULTIPLIER = 1009


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank. The rank is also the token id, and lower ranks merge first."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Location(spark, path).read_text().splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def pieces(self) -> list[bytes | None]:
        """Return the token bytes indexed by id, with None for unused ids."""
        by_rank = {rank: piece for piece, rank in self.ranks.items()}
        return [by_rank.get(rank) for rank in range(max(by_rank) + 1)]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    sample_rows: int = 20_000,
    text: str = "text",
) -> DataFrame:
    """Replace the text column with ``token_ids`` (empty for null or empty text) without shuffling the documents.

    Each match of the vocabulary's pattern is encoded independently, and there are no special tokens. Two kinds
    of words bypass the fold: those that are already a single token, and the rare ones longer than
    ``MAX_FOLD_BYTES`` bytes, which get the same merges from a heap in near-linear time.

    Args:
        sample_rows: Approximate number of texts sampled to precompute word encodings. Does not affect the result.
    """
    ship_package()
    packed_df = docs.select(
        pack_row(docs, blank=text), text_or_empty(text).alias("text")
    )
    sample_df = packed_df.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    rank_map = _rank_map(docs.sparkSession, vocabulary)
    known = _precompute_word_ids(sample_df, vocabulary, rank_map)
    return unpack_row(
        _encode_rows(packed_df, vocabulary, rank_map, known),
        {"token_ids": F.col("ids")},
    ).drop(text)


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null or unknown ids become the Unicode replacement character."""
    return concat_pieces(token_ids, vocabulary.pieces())


def concat_pieces(indices: Column, pieces: Sequence[bytes | None]) -> Column:
    """Concatenate the pieces at the given indices into one binary value."""
    b64_pieces = [
        None if piece is None else base64.b64encode(piece).decode() for piece in pieces
    ]
    # Casts between binary and string preserve the bytes, and only strings can be concatenated in linear time.
    table = _literal(b64_pieces, "array<binary>").cast("array<string>")
    return F.array_join(
        F.transform(indices, lambda index: F.get(table, index)), "", "\ufffd"
    ).cast("binary")


def _precompute_word_ids(
    sample_df: DataFrame, vocabulary: Vocabulary, rank_map: Column
) -> list[bytes]:
    """Return the sample's distinct words (``row``) and their token ``ids`` as compressed Arrow streams."""
    pattern = vocabulary.pattern

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in _split_batches(batches):
            yield pa.record_batch(
                {"text": _split(bundle["text"], pattern)[0].cast(pa.string())}
            )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as stream:
                stream.write(batch)
            yield pa.record_batch({"stream": [sink.getvalue().to_pybytes()]})

    short_words = sample_df.mapInArrow(extract_words, "text string").where(
        F.octet_length("text") <= SHARED_WORD_BYTES
    )
    num_partitions = min(
        SHARED_WORD_TASKS, sample_df.sparkSession.sparkContext.defaultParallelism
    )
    with Scratch(sample_df.sparkSession) as scratch:
        words = scratch.hold(
            short_words.distinct().limit(SHARED_WORDS).repartition(num_partitions)
        )
        word_rows = words.select(F.col("text").cast("binary").alias("row"), "text")
        encoded_df = scratch.hold(
            _encode_rows(
                word_rows, replace(vocabulary, pattern=r"(?s).+"), rank_map, known=[]
            )
        )
        return [
            row.stream
            for row in encoded_df.mapInArrow(compress, "stream binary").collect()
        ]


def _encode_rows(
    df: DataFrame, vocabulary: Vocabulary, rank_map: Column, known: list[bytes]
) -> DataFrame:
    """Encode ``text`` and return each ``row`` with its token ``ids``."""
    int_array = ArrayType(IntegerType())
    doc_schema = (
        StructType().add("row", df.schema["row"].dataType).add("words", int_array)
    )
    schema = StructType().add("documents", ArrayType(doc_schema))
    schema.add("words", ArrayType(int_array)).add("settled", ArrayType(int_array))
    broadcast = df.sparkSession.sparkContext.broadcast((vocabulary, known))
    arrow_schema = to_arrow_schema(schema)

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocabulary, streams = broadcast.value
        tables = (pa.ipc.open_stream(stream).read_all() for stream in streams)
        lookup_table = pa.concat_tables(tables).combine_chunks() if streams else None
        for batch in _split_batches(batches):
            yield _bundle_documents(batch, local_vocabulary, lookup_table).cast(
                arrow_schema
            )
            pa.default_memory_pool().release_unused()

    def reassemble_documents(ids: Column) -> Column:
        def lookup_ids(doc: Column) -> Column:
            return F.transform(doc["words"], lambda word_index: ids[word_index]).alias(
                "words"
            )

        return F.transform(
            "documents", lambda doc: F.struct(doc["row"].alias("row"), lookup_ids(doc))
        )

    bundles = df.mapInArrow(build_bundles, schema).withColumn("rank_map", rank_map)
    encoded_df = bundles.select(
        F.inline(let(_word_ids(vocabulary), reassemble_documents))
    )
    return encoded_df.select("row", F.flatten("words").alias("ids"))


def _literal(value: list, data_type: str) -> Column:
    """Build a large constant from JSON. It is sent to the JVM in one call and constant-folded into a literal."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def _rank_map(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Build a constant lookup table with the rank of every mergeable token pair.

    Spark map lookups are linear scans, so pairs are hashed into an array of small maps keyed by the left id.
    The table enters the plan as a scalar subquery, which Spark turns into a literal at execution time.
    Inlining it would add megabytes to every plan description that Spark retains.
    """
    ranks = vocabulary.ranks
    buckets: list[list[tuple[int, int]]] = [[] for _ in vocabulary.pieces()]
    for token, rank in ranks.items():
        for left, right in (
            (ranks.get(token[:split]), ranks.get(token[split:]))
            for split in range(1, len(token))
        ):
            if left is not None and right is not None:
                buckets[(left * RANK_HASH_MULTIPLIER + right) % len(buckets)].append(
                    (left, rank - RANK_OFFSET)
                )
    return literal_frame(spark, [(buckets,)], "rank_map array<map<int, int>>").scalar()


def _word_ids(vocabulary: Vocabulary) -> Column:
    """Return the token ids of each distinct word in a bundle."""
    ranks = vocabulary.ranks
    num_buckets = len(vocabulary.pieces())
    byte_ids = _literal([ranks[bytes([byte])] for byte in range(256)], "array<int>")

    def encode_words(rank_map: Column) -> Column:
        def get_rank(left: Column, right: Column) -> Column:
            return rank_map[(left * RANK_HASH_MULTIPLIER + right) % num_buckets][left]

        def encode_word(word: Column, known: Column) -> Column:
            return F.coalesce(
                known,
                let(
                    F.transform(word, lambda byte: byte_ids[byte]),
                    partial(_folded, get_rank),
                ),
            )

        return F.zip_with("words", "settled", encode_word)

    return let(F.col("rank_map"), encode_words)


def _folded(get_rank: Callable[[Column, Column], Column], ids: Column) -> Column:
    """Repeatedly merge a word's leftmost lowest-ranked pair until no mergeable pair remains.

    The state interleaves the word's token ids with the rank of each adjacent pair, with null at both ends. A
    merge replaces five entries with three, so only the two new pairs need a rank lookup.
    """

    def merge(state: Column, pos: Column, token: Column) -> Column:
        middle = F.array(
            get_rank(F.get(state, pos - 4), token),
            token,
            get_rank(token, F.get(state, pos + 2)),
        )
        return F.flatten(
            F.array(
                F.slice(state, 1, pos - 3),
                middle,
                F.slice(state, pos + 3, 2 * MAX_FOLD_BYTES),
            )
        )

    def step(state: Column, _: Column) -> Column:
        def apply_merge(min_rank: Column) -> Column:
            pos = F.array_position(state, min_rank).cast("int")
            token = min_rank + RANK_OFFSET
            return F.when(
                min_rank < 0, let(pos, lambda p: let(token, partial(merge, state, p)))
            ).otherwise(state)

        return let(F.array_min(state), apply_merge)

    next_ids = F.slice(ids, 2, MAX_FOLD_BYTES)
    interleaved = F.flatten(
        F.zip_with(
            ids, next_ids, lambda left, right: F.array(left, get_rank(left, right))
        )
    )
    initial_state = F.array_prepend(interleaved, F.lit(None).cast("int"))
    return F.aggregate(
        next_ids,
        initial_state,
        step,
        lambda state: F.filter(state, lambda entry: entry >= 0),
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), BUNDLE_BYTES
        ):
            yield batch[row_slice]


@cache
def _build_pretokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Build a word splitter. The default pattern has a Latin-1 fast path using ``re``, which is twice as fast."""
    split_unicode = partial(regex.compile(pattern).findall, concurrent=False)
    if pattern != SPLIT_PATTERN:
        return split_unicode
    latin1 = bytes(range(256)).decode("latin-1")
    letter, number, space = (
        re.escape("".join(regex.findall(kind, latin1)))
        for kind in (r"\p{L}", r"\p{N}", r"\s")
    )
    word_pattern = f" ?[{letter}]+|'(?:[stmd]|re|ve|ll)| ?[{number}]+| ?[^{space}{letter}{number}]+"
    split_latin1 = re.compile(
        f"{word_pattern}|[{space}]+(?![^{space}])|[{space}]+"
    ).findall
    return lambda text: (
        split_latin1(text)
        if len(text.encode("latin-1", "ignore")) == len(text)
        else split_unicode(text)
    )


def _split(texts: pa.Array, pattern: str) -> tuple[pa.Array, pa.Array]:
    """Split and dictionary-encode the texts, returning the distinct words and each text's word indices."""
    decoded = (
        text.as_py().decode(errors="replace") for text in texts.cast(pa.large_binary())
    )
    words = [
        pa.array(matches, pa.binary())
        for matches in map(_build_pretokenizer(pattern), decoded)
    ]
    encoded = pa.concat_arrays(words).dictionary_encode()
    return (
        encoded.dictionary,
        Ragged.of_lengths(encoded.indices.to_numpy(), list(map(len, words))).as_lists(),
    )


def _bundle_documents(
    batch: pa.RecordBatch, vocabulary: Vocabulary, known: pa.Table | None
) -> pa.RecordBatch:
    """Pack documents into one row, with their distinct words' bytes and the ids of words that bypass the fold."""
    (words, word_indices), ranks = (
        _split(batch["text"], vocabulary.pattern),
        vocabulary.ranks,
    )
    word_bytes = words.to_numpy(zero_copy_only=False)
    direct_ids = [
        _merge_with_heap(w, ranks) if w in ranks or len(w) > MAX_FOLD_BYTES else None
        for w in word_bytes
    ]
    resolved_ids = pa.array(direct_ids, word_indices.type)
    if known is not None:
        resolved_ids = pc.coalesce(
            resolved_ids, _lookup_word_ids(words, known).cast(word_indices.type)
        )
    columns = {
        "documents": pa.StructArray.from_arrays(
            [batch["row"], word_indices], ["row", "words"]
        ),
        "words": Ragged.of_texts(words).as_lists(),
        "settled": resolved_ids,
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(items)], items)
            for name, items in columns.items()
        }
    )


def _lookup_word_ids(words: pa.Array, known: pa.Table) -> pa.Array:
    """Look up each word's precomputed ids, or null if absent. The hash table is built on ``words``, the smaller side."""
    word_indices = pc.index_in(known["row"], words).fill_null(len(words)).to_numpy()
    known_indices = np.full(len(words) + 1, -1, np.int32)
    known_indices[word_indices] = np.arange(len(word_indices), dtype=np.int32)
    return (
        known["ids"]
        .take(pa.array(known_indices, mask=known_indices < 0)[:-1])
        .combine_chunks()
    )


def _merge_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    if word in ranks:
        return [ranks[word]]
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(split: int) -> None:
        if (
            0 < split < len(word)
            and (rank := ranks.get(word[start_by_end[split] : end_by_start[split]]))
            is not None
        ):
            heapq.heappush(
                heap, (rank, start_by_end[split], split, end_by_start[split])
            )

    for split in range(len(word)):
        push_candidate(split)
    while heap:
        _, start, split, end = heapq.heappop(heap)
        if end_by_start.get(start) == split and end_by_start.get(split) == end:
            del end_by_start[split], start_by_end[split]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
