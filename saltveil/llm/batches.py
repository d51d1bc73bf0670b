"""Represent text batches as flat NumPy arrays for vectorized processing, avoiding per-word Python loops."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from saltveil.llm.shipping import ship_package

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19
# Longer spans are hashed individually, since the per-call overhead is amortized over more bytes.
SHORT_SPAN_BYTES = 64
# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged array of each text's UTF-8 bytes. Nulls become empty rows."""
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @cached_property
    def firsts(self) -> np.ndarray:
        """The start offset of each non-empty row."""
        return self.bounds[:-1][self.lengths > 0]

    def owner_of(self, indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, indices, side="right") - 1

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same row boundaries and the given values."""
        return Ragged(values, self.bounds)

    def positions(self, mask: np.ndarray) -> "Ragged":
        """Return the flat indices where ``mask`` is true, grouped by row."""
        indices = np.flatnonzero(mask)
        return Ragged(indices, np.searchsorted(indices, self.bounds))

    def rows_where(self, mask: np.ndarray) -> "Ragged":
        return Ragged.of_lengths(
            self.values[np.repeat(mask, self.lengths)], self.lengths[mask]
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the per-row sums of a numeric or boolean array aligned with ``self.values``."""
        totals = np.zeros(len(self), np.int64 if values.dtype == bool else values.dtype)
        totals[self.lengths > 0] = np.add.reduceat(
            values, self.firsts, dtype=totals.dtype
        )
        return totals

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def slice_by_size(lengths: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose lengths sum to at most ``max_size``. An oversized row gets its own slice."""
    ends, start = np.cumsum(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, ends[start] - lengths[start] + max_size, side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Ragged]:
    """Yield chunks of about ``chunk_bytes`` bytes without splitting any text."""
    batch = Ragged.of_texts(texts)
    for row_slice in slice_by_size(batch.lengths, chunk_bytes):
        bounds = batch.bounds[row_slice.start : row_slice.stop + 1]
        yield Ragged(batch.values[bounds[0] : bounds[-1]], bounds - bounds[0])


def map_texts(
    func: Callable[[Ragged], pa.Array],
    text: Column,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of a text column in an Arrow UDF. It must return one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    ship_package()
    return F.arrow_udf(process_batch, return_type)(text)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and inverse indices, using hash-based dictionary encoding."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def sort_with_indices(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes and their original indices. Packing indices into the low bits is much faster than ``argsort``."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = hashes & ~index_mask
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    indices = keys.view(np.int64)
    sorted_hashes = hashes[indices]
    # The few hashes that differ only in their low bits may still be out of order.
    final_order = (
        np.argsort(sorted_hashes, kind="stable")
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any()
        else slice(None)
    )
    return sorted_hashes[final_order], indices[final_order]


def group_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


def unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes in ascending order and the inverse indices that reconstruct the input."""
    sorted_hashes, indices = sort_with_indices(hashes)
    starts = group_starts(sorted_hashes)
    inverse = np.empty_like(indices)
    inverse[indices] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(sorted_hashes))
    )
    return sorted_hashes[starts], inverse


def search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in ``sorted_values``, and their indices in that array."""
    indices = np.searchsorted(sorted_values, queries)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == queries[found]
    return found, indices[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive ASCII character range."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return ~(between(data, "\t", "\r") | (data == ord(" ")))


def lowercase_bytes(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return texts.holding(
        texts.values + between(texts.values, "A", "Z") * np.uint8(ord("a") - ord("A"))
    )


def find_runs(texts: Ragged, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the start and exclusive end offsets of each text's maximal runs of bytes where ``mask`` is true."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[texts.bounds] = False
    return (
        texts.positions(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span."""
    lengths = ends - starts
    windows = uint64_windows(data)
    hashes = mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_SPAN_BYTES, 8):
        if not len(pending):
            break
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                windows[starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64


def word_hashes(texts: Ragged) -> Ragged:
    starts, ends = find_runs(texts, is_word_byte(texts.values))
    return starts.holding(span_hashes(texts.values, starts.values, ends))


def window_hashes(words: Ragged, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each word, truncated at the end of its text, and a mask of full n-grams."""
    remaining = np.repeat(words.bounds[1:], words.lengths) - np.arange(
        len(words.values)
    )
    hashes = words.values.copy()
    for offset in range(1, ngram_size):
        hashes *= GOLDEN_RATIO_64
        hashes[:-offset] += words.values[offset:] * (remaining[:-offset] > offset)
    return mix64(hashes), remaining >= ngram_size
