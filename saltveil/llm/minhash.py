"""Shingle sets, MinHash signatures, and pairwise comparison of a bounded group of documents within one task."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from saltveil.llm import batches
from saltveil.llm.batches import Ragged, mix64, map_texts

# Signatures store 16 bits of each MinHash value.
MINIMUM = np.dtype("<u2")
# Maximum false negative rate of the signature check for a pair exactly at the similarity threshold.
VERIFICATION_RISK = 1e-8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their shingle sets have a Jaccard similarity of at least ``percent``. A shingle
    is ``shingle_words`` consecutive ASCII-lowercased words. A shorter text is a single shingle, and a text without
    words has none. With the defaults, the probability that a pair shares no LSH band is 5e-6 at the threshold and
    5e-8 at a similarity of 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4

    @cached_property
    def min_agreement(self) -> int:
        """Minimum number of matching signature values required before comparing the full shingle sets."""
        n_hashes = self.bands * self.band_rows
        threshold = self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n_hashes, k) * threshold**k * (1 - threshold) ** (n_hashes - k)
            for k in range(n_hashes + 1)
        )
        return sum(probability <= VERIFICATION_RISK for probability in binomial_cdf)

    def shingles(self, text: Column) -> Column:
        """Return the hashes of a text's distinct shingles."""
        return map_texts(
            lambda texts: self._sets(texts).as_lists().view(pa.list_(pa.int64())),
            text,
            "array<long>",
        )

    def sketch(self, text: Column) -> Column:
        """Return a struct of ``n_shingles``, a 128-bit ``digest`` of the shingle set, and the MinHash ``signature``."""
        return map_texts(
            self._sketches,
            text,
            "n_shingles long, digest binary, signature binary",
            1 << 18,
        )

    def links_within(self, group: pa.Table) -> pa.Table:
        """Return a spanning forest of verified near-duplicate edges between the components in a group.

        Each document has a ``component``, a ``signature`` and a ``text``. Only documents that are still in different
        components are compared, first by signature and then by exact Jaccard similarity.
        """
        components, labels = np.unique(
            group["component"].to_numpy(), return_inverse=True
        )
        signatures = np.frombuffer(
            b"".join(group["signature"].to_pylist()), MINIMUM
        ).reshape(len(labels), -1)
        shingle_sets = self._sets(Ragged.of_texts(group["text"].combine_chunks()))
        shingles, shingle_ids = batches.distinct(shingle_sets.values)
        doc_shingles = np.split(shingle_ids, shingle_sets.bounds[1:-1])
        in_current_doc = np.zeros(len(shingles), bool)
        edges = []
        for i in range(len(labels) - 1):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            candidates = candidates[
                (signatures[candidates] == signatures[i]).sum(axis=1)
                >= self.min_agreement
            ]
            if not len(candidates):
                continue
            in_current_doc[doc_shingles[i]] = True
            candidate_shingles = Ragged.of_lengths(
                np.concatenate([doc_shingles[j] for j in candidates]),
                shingle_sets.lengths[candidates],
            )
            intersection_sizes = candidate_shingles.sums(
                in_current_doc[candidate_shingles.values]
            )
            in_current_doc[doc_shingles[i]] = False
            is_similar = 100 * intersection_sizes >= self.percent * (
                shingle_sets.lengths[i]
                + candidate_shingles.lengths
                - intersection_sizes
            )
            matched_labels = np.unique(labels[candidates[is_similar]])
            edges.extend((labels[i], label) for label in matched_labels)
            labels[np.isin(labels, matched_labels)] = labels[i]
        src, dst = components[np.array(edges, np.int64).reshape(-1, 2)].T
        return pa.table({"id": src, "other": dst})

    def _sets(self, texts: Ragged) -> Ragged:
        words = batches.word_hashes(batches.lowercase_bytes(texts))
        hashes, is_shingle = batches.window_hashes(words, self.shingle_words)
        is_shingle[words.firsts] = True
        shingles = words.positions(is_shingle).holding(hashes[is_shingle])
        for i in range(len(shingles)):
            shingles.row(i).sort()
        is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
        is_first_occurrence[shingles.firsts] = True
        return shingles.positions(is_first_occurrence).holding(
            shingles.values[is_first_occurrence]
        )

    def _sketches(self, texts: Ragged) -> pa.Array:
        """Compute the sketches for a batch of texts.

        Each MinHash value uses a different hash from the universal family ``(a * x + b) mod 2**64`` on 32-bit keys.
        """
        shingle_sets = self._sets(texts)
        n_hashes = self.bands * self.band_rows
        keys = shingle_sets.values >> 32
        hash_buffer = np.empty_like(shingle_sets.values)
        min_hashes = np.empty((n_hashes, len(shingle_sets.firsts)), np.uint64)
        hash_params = mix64(np.arange(2 * n_hashes, dtype=np.uint64)).reshape(-1, 2)
        for min_hash_row, (multiplier, offset) in zip(
            min_hashes, hash_params, strict=True
        ):
            np.multiply(keys, multiplier, out=hash_buffer)
            hash_buffer += offset
            np.minimum.reduceat(hash_buffer, shingle_sets.firsts, out=min_hash_row)
        signatures = np.zeros((len(shingle_sets), n_hashes), MINIMUM)
        signatures[shingle_sets.lengths > 0] = mix64(min_hashes).T.astype(MINIMUM)
        digests = np.stack(
            [
                shingle_sets.sums(shingle_sets.values),
                shingle_sets.sums(mix64(shingle_sets.values)),
            ],
            axis=1,
        )
        return batches.to_struct_array(
            n_shingles=shingle_sets.lengths,
            digest=_to_binary_array(digests),
            signature=_to_binary_array(signatures),
        )


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())
