"""Document fingerprinting using locally consistent parsing.

A text's bytes are split into short phrases, each phrase is hashed, and the hashes are split and hashed again
until one remains (Mehlhorn, Sundar and Uhrig, "Maintaining Dynamic Sequences under Equality Tests in
Polylogarithmic Time", 1997). Boundaries come from deterministic coin tossing (Cole and Vishkin, 1986) and depend
on only a few neighbours. Equal substrings therefore get equal hashes at any offset, except near their ends.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltveil.llm.batches import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    map_texts,
    to_struct_array,
)
from saltveil.llm.columns import let, text_or_empty

# Four rounds reduce 64-bit hashes to six possible labels: 2^64, 128, 14, 8, 6.
COIN_TOSS_ROUNDS = 4
EMPTY_SLOT = "0000"
PARSE_CHUNK_BYTES = 1 << 17


def with_fingerprints(
    docs: DataFrame,
    *,
    slots: int = 64,
    from_level: int = 2,
    text: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint column: the text's root hash, a colon, and a sketch of its phrase hashes.

    Equal texts have equal fingerprints, and any two can be compared with ``fingerprint_similarity``. Null and
    empty texts have the same fingerprint. Requires no shuffle.

    Args:
        slots: Number of slots that phrase hashes are bucketed into. Each stores a four-hex-digit digest of its minimum.
        from_level: Lowest parse level included in the sketch. Phrases at level ``k`` are about ``3 ** k`` bytes long.
    """
    fingerprint_fn = partial(_compute_fingerprints, slots=slots, from_level=from_level)
    return docs.withColumn(
        name,
        map_texts(fingerprint_fn, text_or_empty(text), "string", PARSE_CHUNK_BYTES),
    )


def with_phrases(
    docs: DataFrame, *, from_level: int = 2, text: str = "text"
) -> DataFrame:
    """Add ``phrases``: each phrase's ``level``, ``start`` in UTF-8 bytes and hash (``name``), from ``from_level`` up.

    Texts that share a hash share that phrase's bytes, so the hashes can index passages. Empty texts have no phrases.
    """
    extract_fn = partial(_extract_phrases, from_level=from_level)
    return_type = "array<struct<level: long, start: long, name: long>>"
    return docs.withColumn(
        "phrases",
        map_texts(extract_fn, text_or_empty(text), return_type, PARSE_CHUNK_BYTES),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' phrases from their fingerprints. Equal texts score 1."""

    def get_slots(fingerprint: Column) -> Column:
        return F.regexp_extract_all(
            F.substring_index(fingerprint, ":", -1), F.lit("." * len(EMPTY_SLOT)), 0
        )

    def match_ratio(flags: Column) -> Column:
        return F.size(F.array_remove(flags, False)) / F.greatest(
            F.size(flags), F.lit(1)
        )

    matches = F.zip_with(
        get_slots(left),
        get_slots(right),
        lambda a, b: F.when(F.greatest(a, b) != EMPTY_SLOT, a == b),
    )
    return F.when(left == right, 1.0).when(
        left != right, let(F.array_compact(matches), match_ratio)
    )


def _parse_levels(texts: Ragged) -> Iterator[tuple[int, Ragged, np.ndarray]]:
    """Yield each level's number, its phrase hashes per text, and the phrases' start offsets in the flat byte array.

    Once a text is reduced to a single phrase, it is excluded from later levels.
    """
    hashes = texts
    starts = np.arange(len(texts.values))
    level = 0
    while len(hashes.values):
        symbols, run_starts = _collapse_runs(hashes)
        boundaries = symbols.positions(_find_landmarks(symbols))
        hashes = _hash_phrases(symbols, boundaries)
        starts = starts[run_starts[boundaries.values]]
        level = level + 1
        yield level, hashes, starts
        unfinished = hashes.lengths > 1
        if not unfinished.all():
            active = np.repeat(unfinished, hashes.lengths)
            hashes = Ragged.of_lengths(
                hashes.values[active], hashes.lengths * unfinished
            )
            starts = starts[active]


def _collapse_runs(hashes: Ragged) -> tuple[Ragged, np.ndarray]:
    """Collapse each run of equal hashes into one symbol, since coin tossing requires adjacent symbols to differ."""
    is_run_start = np.ones(len(hashes.values), bool)
    is_run_start[1:] = hashes.values[1:] != hashes.values[:-1]
    is_run_start[hashes.firsts] = True
    starts = hashes.positions(is_run_start)
    run_lengths = np.diff(starts.values, append=len(is_run_start)).view(np.uint64)
    return (
        starts.holding(hashes.values[starts.values] + run_lengths * GOLDEN_RATIO_64),
        starts.values,
    )


def _find_landmarks(symbols: Ragged) -> np.ndarray:
    """Return a mask of phrase starts: each text's first symbol, and symbols whose label is a local maximum.

    Each round replaces a label with the index and value of the lowest bit that differs from the previous
    label. Adjacent labels remain distinct, so landmarks are two to ten symbols apart.
    """
    labels = symbols.values
    for _ in range(COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[symbols.firsts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)
    peaks = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    peaks[symbols.firsts - 1] = False
    peaks[symbols.firsts] = True
    return peaks


def _hash_phrases(symbols: Ragged, boundaries: Ragged) -> Ragged:
    """Hash each phrase using a position-weighted sum of its symbols."""
    sizes = np.diff(boundaries.values, append=len(symbols.values))
    positions = np.arange(len(symbols.values)) - np.repeat(boundaries.values, sizes)
    weights = mix64(np.arange(sizes.max(), dtype=np.uint64)) | 1
    prefix_sums = np.cumsum(symbols.values * weights[positions])[
        boundaries.values + sizes - 1
    ]
    return boundaries.holding(mix64(np.diff(prefix_sums, prepend=np.uint64(0))))


def _compute_fingerprints(texts: Ragged, slots: int, from_level: int) -> pa.Array:
    empty_sentinel = np.iinfo(np.uint64).max
    roots = np.zeros(len(texts), np.uint64)
    min_hashes = np.full(len(texts) * slots, empty_sentinel, np.uint64)
    for level, hashes, _ in _parse_levels(texts):
        roots[hashes.lengths > 0] = hashes.values[hashes.firsts]
        if level >= from_level:
            np.minimum.at(
                min_hashes,
                hashes.owners * slots + (hashes.values % slots).view(np.int64),
                hashes.values,
            )
    sketches = (
        np.where(min_hashes == empty_sentinel, 0, mix64(min_hashes) % 0xFFFF + 1)
        .astype(">u2")
        .reshape(-1, slots)
    )
    return pa.array(
        [
            f"{root:016x}:{row.tobytes().hex()}"
            for root, row in zip(roots, sketches, strict=True)
        ]
    )


def _extract_phrases(texts: Ragged, from_level: int) -> pa.Array:
    parts = [np.empty((4, 0), np.int64)]
    for level, hashes, starts in _parse_levels(texts):
        if level >= from_level:
            offsets = starts - texts.bounds[hashes.owners]
            parts.append(
                np.stack(
                    [
                        hashes.owners,
                        np.full_like(starts, level),
                        offsets,
                        hashes.values.view(np.int64),
                    ]
                )
            )
    table = np.concatenate(parts, axis=1)
    text_indices, levels, starts, hashes = table[:, np.argsort(table[0], kind="stable")]
    bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        bounds, to_struct_array(level=levels, start=starts, name=hashes)
    )
