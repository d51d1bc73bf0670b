"""Exact corpus-wide n-gram counts and a unigram baseline with add-half smoothing.

Each text is tokenized into ASCII-lowercased words followed by one end token. N-grams are identified by 64-bit
hashes. Tasks pre-aggregate their counts before the shuffle and pack them into one row per hash range.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.llm import batches
from saltveil.llm.batches import Ragged
from saltveil.llm.columns import pack_row, text_or_empty, unpack_row
from saltveil.llm.shipping import ship_package
from saltveil.plans.frames import union_all
from saltveil.plans.joins import join_lookup
from saltveil.plans.scratch import Scratch, shuffles_freed

END_TOKEN = np.uint64(0)
# Number of quantization levels. An n-gram with count c has level floor(log2(c)).
LEVELS = 63
COUNT_CHUNK_BYTES = 8 << 20
# Bytes of input text per hash range, which bounds how much a task merges at once.
RANGE_BYTES = 4 << 20
# Number of shuffle passes. Shuffling all counts at once would use more disk space than the input texts.
COUNT_TURNS = 2
PACKED_SCHEMA = "order int, range long, size long, packed binary"


@dataclass(frozen=True)
class NgramCounts:
    """Materialized n-gram counts and their summary statistics.

    Attributes:
        table: One row per ``order`` and ``range``, with ``size`` hashes and their counts encoded in ``packed``.
        range_bits: Number of leading hash bits that determine the range.
        distinct: Number of distinct n-grams, indexed by ``[order - 1, level]``.
        occurrences: Sum of the n-gram counts, indexed like ``distinct``.
    """

    table: DataFrame
    range_bits: int
    distinct: np.ndarray
    occurrences: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.occurrences[0].sum())

    @property
    def smoothed_tokens(self) -> float:
        """Total token count, plus 0.5 for each distinct token and for the unknown token."""
        return self.tokens + 0.5 * (int(self.distinct[0].sum()) + 1)


def count_ngrams(
    docs: DataFrame,
    *,
    order: int = 3,
    text: str = "text",
    scratch: Scratch | None = None,
) -> NgramCounts:
    """Count the n-grams in all rows, up to the given order.

    A null or empty text contributes only the end token, and rows are not deduplicated. Each chunk of texts
    emits one entry per distinct n-gram, so frequent n-grams do not skew their hash range.

    Args:
        scratch: Storage for the counts, for callers that want to release them early.
    """
    texts = docs.select(text_or_empty(text).alias("text"))
    range_bits = (
        (texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // RANGE_BYTES
    ).bit_length()

    def count_partition(
        key_range: range, rows: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batch_by_text_size(rows, COUNT_CHUNK_BYTES):
            for n, hashes, counts in count_ngrams_in_pass(
                chunk["text"], order, key_range, range_bits
            ):
                yield pack_by_range(n, hashes, counts, range_bits)

    def aggregate_counts(key_range: range) -> DataFrame:
        groups = texts.mapInArrow(
            partial(count_partition, key_range), PACKED_SCHEMA
        ).groupBy("order", "range")
        return groups.applyInArrow(
            _merge_packed_counts,
            f"{PACKED_SCHEMA}, distinct array<long>, occurrences array<long>",
        )

    ship_package()
    table = materialize_in_passes(
        scratch or Scratch(docs.sparkSession),
        aggregate_counts,
        1 << range_bits,
        COUNT_TURNS,
    )

    level_stats = table.select(
        "order",
        F.posexplode(F.arrays_zip("distinct", "occurrences")).alias("level", "sums"),
    )
    summary = np.zeros((2, order, LEVELS), np.int64)
    for n, level, *sums in (
        level_stats.groupBy("order", "level")
        .sum("sums.distinct", "sums.occurrences")
        .collect()
    ):
        summary[:, n - 1, level] = sums
    return NgramCounts(table.drop("distinct", "occurrences"), range_bits, *summary)


def score_unigram_baseline(
    docs: DataFrame, counts: NgramCounts, *, head: int = 1 << 20, text: str = "text"
) -> DataFrame:
    """Replace the text column with ``n_tokens``, ``n_known`` (the in-vocabulary token count) and ``base_score``.

    The score is the sum of ``log10((count + 0.5) / counts.smoothed_tokens)`` over all tokens, using exact counts.

    Args:
        head: Maximum number of most frequent tokens to broadcast. The rest are looked up with a join.
    """
    scratch = Scratch(docs.sparkSession)
    vocabulary = scratch.hold(
        counts.table.filter("order = 1").mapInArrow(
            _unpack_token_counts, "token long, count long"
        )
    )
    min_head_level = int(np.argmax(np.cumsum(counts.distinct[0][::-1])[::-1] <= head))
    is_frequent = F.col("count") >= 2**min_head_level
    head_vocabulary = vocabulary.filter(is_frequent).toArrow()
    hashes, sort_indices = batches.sort_with_indices(
        head_vocabulary["token"].to_numpy().view(np.uint64)
    )
    broadcast_head = docs.sparkSession.sparkContext.broadcast(
        (hashes, head_vocabulary["count"].to_numpy()[sort_indices])
    )

    def score_head_tokens(texts: Ragged) -> pa.Array:
        tokens, (head_hashes, head_counts) = tokenize_texts(texts), broadcast_head.value
        unique_tokens, inverse = batches.unique_with_inverse(tokens.values)
        in_head, head_indices = batches.search_sorted(head_hashes, unique_tokens)
        lift = np.zeros(len(unique_tokens))
        lift[in_head] = np.log10(2.0 * head_counts[head_indices] + 1)
        tail_positions = tokens.positions(~in_head[inverse])
        tail_hashes = tail_positions.holding(
            tokens.values[tail_positions.values].view(np.int64)
        ).as_lists()
        return batches.to_struct_array(
            n_tokens=tokens.lengths, lift=tokens.sums(lift[inverse]), rest=tail_hashes
        )

    # Every token gets the unknown-token score, plus a log-ratio (``lift``) if it is in the vocabulary.
    # The generated row ids are stable because the rows are materialized.
    head_scores = batches.map_texts(
        score_head_tokens,
        text_or_empty(text),
        "n_tokens long, lift double, rest array<long>",
        2 << 20,
    )
    scored_docs = docs.select(pack_row(docs, blank=text), head_scores.alias("head"))
    indexed_docs = scratch.hold(
        scored_docs.select(
            "row", "head.*", F.monotonically_increasing_id().alias("number")
        )
    )
    tail_tokens = indexed_docs.select("number", F.explode("rest").alias("token"))
    matches_by_doc = join_lookup(
        tail_tokens, vocabulary.filter(~is_frequent), "token", spread_by=["number"]
    ).groupBy("number")
    tail_scores = matches_by_doc.agg(
        F.count("*").alias("tail"),
        F.sum(F.log10(2.0 * F.col("count") + 1)).alias("tail_lift"),
    )

    unknown_score = F.col("n_tokens") * float(np.log10(0.5 / counts.smoothed_tokens))
    output_columns = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("n_tokens") - F.size("rest") + F.col("tail"),
        "base_score": unknown_score + F.col("lift") + F.col("tail_lift"),
    }
    return unpack_row(
        indexed_docs.join(tail_scores, "number", "left").fillna(
            0, ["tail", "tail_lift"]
        ),
        output_columns,
    ).drop(text)


def tokenize_texts(texts: Ragged) -> Ragged:
    words = batches.word_hashes(batches.lowercase_bytes(texts))
    return Ragged.of_lengths(
        np.insert(words.values, words.bounds[1:], END_TOKEN), words.lengths + 1
    )


def ngram_hashes(tokens: Ragged, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order from 1, yield the hash of the n-gram ending at each token and a mask of complete n-grams.

    An n-gram is complete if it fits within its text. One end token precedes the first word as the start marker.
    """
    hashes = tokens.values
    is_complete = np.ones(len(tokens.values), bool)
    for n in range(1, order + 1):
        if n > 1:
            hashes = batches.mix64(
                np.roll(hashes, 1) * batches.GOLDEN_RATIO_64 + tokens.values
            )
        if n > 2:
            is_complete = np.roll(is_complete, 1)
            is_complete[tokens.firsts] = False
        yield hashes, is_complete


def batch_by_text_size(
    rows: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches at row boundaries into chunks with about ``target_bytes`` bytes of ``text``."""
    for batch in rows:
        for row_slice in batches.slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def split_key_range(n_keys: int, n_passes: int) -> list[range]:
    """Split ``range(n_keys)`` into at most ``n_passes`` subranges of roughly equal size."""
    boundaries = sorted({n_keys * i // n_passes for i in range(n_passes + 1)})
    return [range(*bounds) for bounds in pairwise(boundaries)]


def materialize_in_passes(
    scratch: Scratch,
    build_pass: Callable[[range], DataFrame],
    n_keys: int,
    n_passes: int,
) -> DataFrame:
    """Materialize one subrange of ``range(n_keys)`` at a time, so only one pass's shuffle files are on disk."""
    pass_dfs = [
        build_pass(key_range) for key_range in split_key_range(n_keys, n_passes)
    ]
    with shuffles_freed(pass_dfs[0].sparkSession):
        return union_all([scratch.hold(df) for df in pass_dfs])


def count_ngrams_in_pass(
    texts: pa.Array, order: int, key_range: range, range_bits: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (order, sorted hashes, counts) for each order with n-grams in the hash ranges of ``key_range``."""
    min_hash = np.uint64(key_range.start << 64 - range_bits)
    max_hash = np.uint64((key_range.stop << 64 - range_bits) - 1)
    hashes_by_order = [[] for _ in range(order)]
    for chunk in batches.iter_chunks(texts):
        for hash_chunks, (hashes, is_complete) in zip(
            hashes_by_order, ngram_hashes(tokenize_texts(chunk), order), strict=True
        ):
            hash_chunks.append(
                hashes[
                    np.flatnonzero(
                        is_complete & (hashes >= min_hash) & (hashes <= max_hash)
                    )
                ]
            )
    for n, hashes in enumerate(map(np.concatenate, hashes_by_order), start=1):
        if len(hashes):
            hashes.sort()
            starts = batches.group_starts(hashes)
            yield n, hashes[starts], np.diff(starts, append=len(hashes))


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1] - 1


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Decode a row of ``NgramCounts.table`` into sorted hashes and their counts."""
    size = row["size"]
    data = memoryview(row["packed"])
    planes = np.frombuffer(
        pa.decompress(data[4 * size : -1], data[-1] * size, "zstd"), np.uint8
    ).reshape(-1, size)
    entry_bytes = np.zeros((size, 16), np.uint8)
    for byte_index, plane in enumerate(planes, start=4):
        entry_bytes[:, byte_index] = plane
    deltas, counts = entry_bytes.view(np.uint64).T
    return np.cumsum(deltas) | np.frombuffer(data, np.uint32, size), counts.astype(
        np.int64
    )


def _pack(hashes: np.ndarray, counts: np.ndarray, starts: list[int]) -> list[bytes]:
    """Encode each segment in ``starts`` as the hashes' low 32 bits, compressed byte planes, and the plane count.

    The high 32 bits of the sorted hashes are delta-encoded. The deltas and counts are small integers, so they
    compress well once split into byte planes.
    """
    low = hashes.astype(np.uint32)
    high = (hashes >> 32).astype(np.uint32)
    deltas = np.diff(high, prepend=np.uint32(0))
    deltas[starts] = high[starts]
    columns = deltas, counts.astype(np.min_scalar_type(int(counts.max())))
    planes = np.stack(
        [
            plane
            for column in columns
            for plane in column.view(np.uint8).reshape(len(low), -1).T
        ]
    )
    codec = pa.Codec("zstd")
    footer = bytes([len(planes)])
    segments = (slice(*bounds) for bounds in pairwise([*starts, len(low)]))
    return [
        b"".join([low[segment], codec.compress(planes[:, segment].tobytes()), footer])
        for segment in segments
    ]


def pack_by_range(
    order: int, hashes: np.ndarray, counts: np.ndarray, range_bits: int
) -> pa.RecordBatch:
    """Pack sorted hashes and their counts into one ``PACKED_SCHEMA`` row per hash range."""
    range_ids = (hashes >> 1 >> 63 - range_bits).view(np.int64)
    starts = batches.group_starts(range_ids)
    return pa.record_batch(
        {
            "order": np.full(len(starts), order, np.int32),
            "range": range_ids[starts],
            "size": np.diff(starts, append=len(hashes)),
            "packed": _pack(hashes, counts, starts.tolist()),
        }
    )


def _merge_packed_counts(group: pa.Table) -> pa.Table:
    hashes, counts = map(
        np.concatenate, zip(*map(unpack, group.to_pylist()), strict=True)
    )
    hashes, sort_indices = batches.sort_with_indices(hashes)
    starts = batches.group_starts(hashes)
    hashes = hashes[starts]
    counts = np.add.reduceat(counts[sort_indices], starts)
    levels = quantize_counts(counts)
    return pa.table(
        {
            "order": group["order"][:1],
            "range": group["range"][:1],
            "size": [len(hashes)],
            "packed": _pack(hashes, counts, [0]),
            "distinct": [np.bincount(levels, minlength=LEVELS)],
            "occurrences": [np.bincount(levels, counts, LEVELS).astype(np.int64)],
        }
    )


def _unpack_token_counts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for hashes, counts in (unpack(row) for batch in rows for row in batch.to_pylist()):
        yield pa.record_batch({"token": hashes.view(np.int64), "count": counts})
