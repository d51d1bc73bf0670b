"""Detect license texts and notices in documents, ignoring case, punctuation and line breaks.

Winnowed fingerprints (Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting",
2003) are looked up in an inverted index of the templates. When enough of a template's fingerprints fall on nearby
diagonals, its words are aligned with the document's using banded Smith-Waterman around those diagonals.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from saltveil.llm import batches
from saltveil.llm.batches import Ragged, between
from saltveil.llm.columns import text_or_empty
from saltveil.llm.license_templates import TEMPLATES, Template

# Texts that share GRAM + WINDOW - 1 consecutive letters are guaranteed to share a fingerprint.
GRAM, WINDOW = 8, 8
# Fraction of a template's fingerprints that must match for it to be a candidate.
# About twice this fraction still matches when every fifth word is changed.
MIN_VOTE_SHARE = 0.2
MATCH, MISMATCH, GAP = 2, -1, -1
# Wider diagonal ranges are split into overlapping bands for alignment.
MAX_BAND_WIDTH = 1024
SPAN_FIELDS = [("start", pa.int64()), ("end", pa.int64())]
FINDING_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("coverage", pa.float64()),
        *SPAN_FIELDS,
        ("spans", pa.list_(pa.struct(SPAN_FIELDS))),
    ]
)
FINDINGS_SCHEMA = from_arrow_type(pa.list_(FINDING_TYPE)).simpleString()


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_coverage: float = 0.8,
    band: int = 16,
    text: str = "text",
) -> DataFrame:
    """Add a ``licenses`` column with each text's findings, sorted by offset. Does not shuffle.

    Each finding contains the ``license``, its ``coverage`` (the fraction of template words matched), ``start`` and
    ``end`` offsets, and the ``spans`` of contiguous matches. Offsets are zero-based, end-exclusive and measured in
    code points. When findings overlap, the highest-scoring one is kept, with ties going to the shorter template
    and then the earlier one. A null or empty text has no findings.

    Args:
        templates: Templates to search for. Their index is broadcast and has about one entry per five letters.
        band: Maximum distance, in words, that an alignment may deviate from the candidate diagonals.
    """
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _FingerprintIndex(templates, min_coverage, band)
    )
    return docs.withColumn(
        "licenses",
        batches.map_texts(
            lambda texts: broadcast_index.value.scan(texts),
            text_or_empty(text),
            FINDINGS_SCHEMA,
        ),
    )


class _TokenizedTexts:
    """A batch of texts tokenized into lowercase alphanumeric words."""

    def __init__(self, texts: Ragged):
        self.texts = batches.lowercase_bytes(texts)
        data = self.texts.values
        self.inside = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
        # Exclude common non-ASCII punctuation and symbols, identified by their UTF-8 lead bytes.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
            self.inside.put(
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length),
                False,
                mode="clip",
            )
        self.starts, self.ends = batches.find_runs(self.texts, self.inside)

    @cached_property
    def hashes(self) -> Ragged:
        return self.starts.holding(
            batches.span_hashes(self.texts.values, self.starts.values, self.ends)
        )

    def winnowed(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimum k-gram hash and starting byte offset, skipping consecutive duplicates."""
        letter_offsets = self.texts.positions(self.inside)
        min_hashes = (
            batches.uint64_windows(self.texts.values[letter_offsets.values])
            * batches.GOLDEN_RATIO_64
        )
        stride = 1
        while stride < WINDOW:
            min_hashes[:-stride] = np.minimum(min_hashes[:-stride], min_hashes[stride:])
            stride *= 2
        is_new_min = min_hashes != np.roll(min_hashes, 1)
        is_new_min[letter_offsets.firsts] = True
        windows = letter_offsets.positions(is_new_min)
        full_windows = windows.values[
            windows.values + GRAM + WINDOW - 1
            <= letter_offsets.bounds[windows.owners + 1]
        ]
        return min_hashes[full_windows], letter_offsets.values[full_windows]

    def locate(self, byte_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each byte offset to its text index and its word index within that text."""
        text_ids = self.texts.owner_of(byte_offsets)
        return (
            text_ids,
            np.searchsorted(self.starts.values, byte_offsets, side="right")
            - 1
            - self.starts.bounds[text_ids],
        )


@dataclass(frozen=True)
class _Alignment:
    template: int
    score: int
    template_words: np.ndarray
    text_words: np.ndarray


class _FingerprintIndex:
    """Inverted index from fingerprints to (template, word index) postings."""

    def __init__(self, templates: Sequence[Template], min_coverage: float, band: int):
        self.licenses = [template.license for template in templates]
        self.min_coverage = min_coverage
        self.band = band
        template_tokens = _TokenizedTexts(
            Ragged.of_texts(pa.array([template.text for template in templates]))
        )
        required_tokens = _TokenizedTexts(
            Ragged.of_texts(pa.array([template.required for template in templates]))
        )
        self.words = template_tokens.hashes
        self.required = required_tokens.hashes

        fingerprints, byte_offsets = template_tokens.winnowed()
        self.prints, counts = np.unique(fingerprints, return_counts=True)
        self.postings = Ragged.of_lengths(
            np.stack(
                template_tokens.locate(byte_offsets[np.argsort(fingerprints)]), axis=1
            ),
            counts,
        )
        template_ids = np.unique(
            np.stack([self.postings.values[:, 0], self.postings.owners]), axis=1
        )[0]
        self.quorum = np.ceil(
            MIN_VOTE_SHARE * np.bincount(template_ids, minlength=len(templates))
        )
        if not self.quorum.all():
            raise ValueError(
                f"a template needs at least {GRAM + WINDOW - 1} letters and digits"
            )

    def scan(self, texts: Ragged) -> pa.Array:
        tokens = _TokenizedTexts(texts)
        alignments_by_text = [[] for _ in range(len(texts))]
        for text_id, template_id, min_diagonal, max_diagonal in self._candidates(
            tokens
        ):
            alignments_by_text[text_id].extend(
                self._align(
                    template_id,
                    tokens.hashes.row(text_id),
                    min_diagonal - self.band,
                    max_diagonal + self.band,
                )
            )
        findings = [
            self._report(tokens, text_id, alignments) if alignments else []
            for text_id, alignments in enumerate(alignments_by_text)
        ]
        return pa.array(findings, pa.list_(FINDING_TYPE))

    def _candidates(
        self, tokens: _TokenizedTexts
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text, template, min diagonal, max diagonal) for diagonal clusters that meet the vote threshold."""
        fingerprints, byte_offsets = tokens.winnowed()
        in_index, fingerprint_ids = batches.search_sorted(self.prints, fingerprints)
        hits = Ragged.of_lengths(
            np.repeat(fingerprint_ids, self.postings.lengths[fingerprint_ids]),
            self.postings.lengths[fingerprint_ids],
        )
        posting_offsets = np.arange(len(hits.values)) - hits.bounds[hits.owners]
        template_ids, template_words = self.postings.values[
            self.postings.bounds[hits.values] + posting_offsets
        ].T
        text_ids, text_words = tokens.locate(byte_offsets[in_index][hits.owners])

        hit_table = np.stack(
            [text_ids, template_ids, text_words - template_words, hits.values]
        )
        text_ids, template_ids, diagonals, fingerprint_ids = hit_table[
            :, np.lexsort(hit_table[::-1])
        ]
        is_cluster_start = (np.diff(text_ids, prepend=-1) != 0) | (
            np.diff(template_ids, prepend=-1) != 0
        )
        is_cluster_start |= np.diff(diagonals, prepend=0) > self.band
        clusters = Ragged(
            diagonals,
            np.append(np.flatnonzero(is_cluster_start), len(is_cluster_start)),
        )
        votes = np.unique(clusters.owners * len(self.prints) + fingerprint_ids) // max(
            len(self.prints), 1
        )
        for cluster_id in np.flatnonzero(
            np.bincount(votes) >= self.quorum[template_ids[clusters.firsts]]
        ):
            first_hit, (min_diagonal, max_diagonal) = (
                clusters.bounds[cluster_id],
                clusters.row(cluster_id)[[0, -1]],
            )
            for band_start in range(min_diagonal, max_diagonal + 1, MAX_BAND_WIDTH):
                yield text_ids[first_hit], template_ids[first_hit], band_start, min(
                    max_diagonal, band_start + MAX_BAND_WIDTH
                )

    def _align(
        self,
        template_id: int,
        text_hashes: np.ndarray,
        min_diagonal: int,
        max_diagonal: int,
    ) -> Iterator[_Alignment]:
        """Yield the local alignments within a band that meet the score and coverage requirements.

        Cell (i, d) pairs template word i with text word i + min_diagonal + d.
        """
        template_hashes = self.words.row(template_id)
        width = max_diagonal - min_diagonal + 1
        positions = np.arange(min_diagonal, max_diagonal + len(template_hashes))
        padded_hashes = np.where(
            (positions >= 0) & (positions < len(text_hashes)),
            text_hashes.take(positions, mode="clip"),
            0,
        )
        match_scores = np.where(
            sliding_window_view(padded_hashes, width) == template_hashes[:, None],
            MATCH,
            MISMATCH,
        )
        if not self._covers(
            template_id, (match_scores == MATCH).any(axis=1).nonzero()[0]
        ):
            return

        scores = np.zeros((len(template_hashes) + 1, width + 1), np.int64)
        gap_penalties = GAP * np.arange(width)
        for row, row_match_scores in enumerate(match_scores):
            candidate_scores = np.maximum(
                np.maximum(scores[row, :-1] + row_match_scores, scores[row, 1:] + GAP),
                0,
            )
            scores[row + 1, :-1] = (
                np.maximum.accumulate(candidate_scores - gap_penalties) + gap_penalties
            )

        end_scores = np.where(match_scores == MATCH, scores[1:, :-1], 0)
        for diagonal in np.flatnonzero(
            end_scores.max(axis=0) >= max(1, self.min_coverage * len(template_hashes))
        ):
            row = end_scores[:, diagonal].argmax()
            rows, diagonals = np.array(
                list(_backtrack(scores, match_scores, row, diagonal))[::-1]
            ).T
            if self._covers(template_id, rows):
                yield _Alignment(
                    template_id,
                    end_scores[row, diagonal],
                    rows,
                    rows + min_diagonal + diagonals,
                )

    def _covers(self, template_id: int, matched_indices: np.ndarray) -> bool:
        template_hashes = self.words.row(template_id)
        meets_coverage = (
            len(matched_indices) / len(template_hashes) >= self.min_coverage
        )
        return meets_coverage and set(self.required.row(template_id).tolist()) <= set(
            template_hashes[matched_indices].tolist()
        )

    def _report(
        self, tokens: _TokenizedTexts, text_id: int, alignments: list[_Alignment]
    ) -> list[dict]:
        code_point_offsets = (
            np.flatnonzero(tokens.texts.row(text_id) >> 6 != 0b10)
            + tokens.texts.bounds[text_id]
        )
        is_covered = np.zeros(tokens.starts.lengths[text_id], bool)
        findings = []
        for alignment in sorted(
            alignments,
            key=lambda a: (-a.score, self.words.lengths[a.template], a.template),
        ):
            overlap = is_covered[alignment.text_words[0] : alignment.text_words[-1] + 1]
            if overlap.any():
                continue
            overlap[:] = True
            split_indices = (
                np.flatnonzero(
                    (np.diff(alignment.text_words) > 1)
                    | (np.diff(alignment.template_words) > 1)
                )
                + 1
            )
            runs = np.split(
                alignment.text_words + tokens.starts.bounds[text_id], split_indices
            )
            spans = np.searchsorted(
                code_point_offsets,
                [(tokens.starts.values[run[0]], tokens.ends[run[-1]]) for run in runs],
            )
            findings.append(
                {
                    "license": self.licenses[alignment.template],
                    "coverage": len(alignment.text_words)
                    / self.words.lengths[alignment.template],
                    "start": spans[0, 0],
                    "end": spans[-1, 1],
                    "spans": [tuple(span) for span in spans],
                }
            )
        return sorted(findings, key=lambda finding: finding["start"])


def _backtrack(
    scores: np.ndarray, match_scores: np.ndarray, row: int, diagonal: int
) -> Iterator[tuple[int, int]]:
    """Trace back the best path ending at the given cell, yielding its matching cells in reverse order."""
    while row >= 0 and (score := scores[row + 1, diagonal]) > 0:
        if score == scores[row, diagonal] + match_scores[row, diagonal]:
            if match_scores[row, diagonal] == MATCH:
                yield row, diagonal
            row -= 1
        elif score == scores[row, diagonal + 1] + GAP:
            row, diagonal = row - 1, diagonal + 1
        else:
            diagonal -= 1
