"""Text quality filters applied as a short-circuit cascade: evaluation stops at the first rule that rejects a text.

Rules are ordered greedily on a sample, each time picking the rule that rejects the most remaining texts per unit
of measured cost (Babu et al., "Adaptive Ordering of Pipelined Stream Filters", 2004). The order affects the cost
and which rule is reported as failed, but never which texts are kept.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.llm import batches
from saltveil.llm.batches import Ragged, between, map_texts, to_struct_array
from saltveil.llm.columns import text_or_empty, with_fields

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


class TextMetrics:
    """Per-text counts for a batch of texts, computed lazily and cached."""

    def __init__(self, texts: Ragged):
        self.texts = texts

    @cached_property
    def n_words(self) -> np.ndarray:
        return batches.find_runs(self.texts, self._in_word)[0].lengths

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points within words."""
        return self.texts.lengths - self._count(
            ~self._in_word | (self.texts.values >> 6 == 0b10)
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._count(
            np.logical_or.reduce([self.texts.values == symbol for symbol in SYMBOLS])
        )

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self._count(between(self.texts.values, "A", "Z"))

    @cached_property
    def n_digits(self) -> np.ndarray:
        return self._count(between(self.texts.values, "0", "9"))

    @cached_property
    def n_wide_chars(self) -> np.ndarray:
        """Number of code points at or above U+0800, the range that covers scripts written without spaces."""
        return self._count(self.texts.values >= 0xE0)

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of lines that contain at least one word."""
        return self._lines.lengths

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of lines that duplicate an earlier line, ignoring lines without words."""
        _, first_indices = np.unique(
            _scope_hashes_to_text(self._lines), return_index=True
        )
        return self.n_lines - np.bincount(
            self._lines.owners[first_indices], minlength=len(self.texts)
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a window of ``REPEAT_WINDOW`` words that occurs more than once in the text."""
        words = self._words
        hashes, is_complete = batches.window_hashes(words, REPEAT_WINDOW)
        _, inverse = batches.distinct(
            _scope_hashes_to_text(words.holding(hashes))[is_complete]
        )
        repeat_starts = np.flatnonzero(is_complete)[np.bincount(inverse)[inverse] > 1]
        covered = np.zeros(len(hashes), bool)
        for offset in range(REPEAT_WINDOW):
            covered[repeat_starts + offset] = True
        return words.sums(covered)

    @cached_property
    def n_echo_words(self) -> np.ndarray:
        """Number of words that repeat the immediately preceding word."""
        equals_previous = self._words.values == np.roll(self._words.values, 1)
        equals_previous[self._words.firsts] = False
        return self._words.sums(equals_previous)

    @cached_property
    def _words(self) -> Ragged:
        return batches.word_hashes(self.texts)

    @cached_property
    def _in_word(self) -> np.ndarray:
        return batches.is_word_byte(self.texts.values)

    @cached_property
    def _lines(self) -> Ragged:
        starts, ends = batches.find_runs(self.texts, self.texts.values != ord("\n"))
        nonblank = starts.positions(
            np.logical_or.reduceat(self._in_word, starts.values)
        )
        return nonblank.holding(
            batches.span_hashes(
                self.texts.values, starts.values[nonblank.values], ends[nonblank.values]
            )
        )

    def _count(self, mask: np.ndarray) -> np.ndarray:
        return self.texts.positions(mask).lengths


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMetrics], np.ndarray]


# None of these rules depends on a language-specific vocabulary.
RULES = (
    Rule("too_short", lambda m: m.n_words < 20),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    Rule("stuttering", lambda m: 100 * m.n_echo_words > 30 * m.n_words),
    Rule("symbols", lambda m: 4 * m.n_symbols > m.n_words),
    Rule("capitals", lambda m: 100 * m.n_capitals > 40 * m.word_chars),
    Rule("digits", lambda m: 100 * m.n_digits > 30 * m.word_chars),
    Rule("short_words", lambda m: m.word_chars < 2 * m.n_words),
    Rule("long_words", lambda m: m.word_chars - m.n_wide_chars > 15 * m.n_words),
)


def with_text_metrics(
    docs: DataFrame, metric_names: Sequence[str], *, text: str = "text"
) -> DataFrame:
    """Add a column for each named ``TextMetrics`` count. All counts are 0 for a null or empty text."""

    def compute_metrics(texts: Ragged) -> pa.Array:
        metrics = TextMetrics(texts)
        return to_struct_array(
            **{name: getattr(metrics, name) for name in metric_names}
        )

    return with_fields(
        docs,
        map_texts(
            compute_metrics,
            text_or_empty(text),
            ", ".join(f"{name} long" for name in metric_names),
        ),
        metric_names,
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    sample_rows: int = 2000,
    text: str = "text",
) -> list[Rule]:
    """Return all rules ordered by rejections per CPU second on a random sample of about ``sample_rows`` texts.

    Rules with no additional rejections in the sample come last, cheapest first. Empty input preserves the order.
    """
    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    profile = map_texts(
        partial(_profile_rules, rules=rules),
        text_or_empty(text),
        "failed array<boolean>, seconds array<double>",
    )
    total_seconds = F.array(
        *[F.sum(F.col("trial.seconds")[i]) for i in range(len(rules))]
    )
    outcomes = (
        sample.select(profile.alias("trial"))
        .groupBy("trial.failed")
        .agg(F.count("*"), total_seconds)
        .collect()
    )
    cpu_seconds = [
        sum(timings[i] for _, _, timings in outcomes) + 1e-9 for i in range(len(rules))
    ]

    def rule_priority(i: int) -> tuple[float, float]:
        return (
            sum(n_texts for failed, n_texts, _ in outcomes if failed[i])
            / cpu_seconds[i],
            -cpu_seconds[i],
        )

    order: list[int] = []
    for _ in rules:
        order.append(
            max((i for i in range(len(rules)) if i not in order), key=rule_priority)
        )
        outcomes = [outcome for outcome in outcomes if not outcome.failed[order[-1]]]
    return [rules[i] for i in order]


def run_cascade(
    docs: DataFrame, rules: Sequence[Rule], *, text: str = "text"
) -> DataFrame:
    """Add ``failed_rule`` (the first rule that rejects the text) and ``kept`` (true if no rule does).

    The built-in rules reject a null or empty text as too short. No shuffle is required.
    """
    failed_rule = map_texts(
        partial(_first_failure, rules=rules), text_or_empty(text), "string"
    )
    return docs.withColumns({"failed_rule": failed_rule, "kept": failed_rule.isNull()})


def _scope_hashes_to_text(hashes: Ragged) -> np.ndarray:
    """Salt each hash with its text's index so that hashes match only within the same text."""
    return hashes.values + hashes.owners.view(np.uint64) * batches.GOLDEN_RATIO_64


def _profile_rules(texts: Ragged, rules: Sequence[Rule]) -> pa.Array:
    failed = np.zeros((len(texts), len(rules)), bool)
    seconds = np.zeros((len(texts), len(rules)))
    for i, rule in enumerate(rules):
        start_time = time.thread_time()
        failed[:, i] = rule.rejects(TextMetrics(texts))
        seconds[:, i] = (time.thread_time() - start_time) / len(texts)
    offsets = np.arange(len(texts) + 1) * len(rules)
    return to_struct_array(
        failed=Ragged(failed.ravel(), offsets).as_lists(),
        seconds=Ragged(seconds.ravel(), offsets).as_lists(),
    )


def _first_failure(texts: Ragged, rules: Sequence[Rule]) -> pa.Array:
    failures = np.full(len(texts), None)
    remaining = np.arange(len(texts))
    metrics = TextMetrics(texts)
    for rule in rules:
        rejected = rule.rejects(metrics)
        failures[remaining[rejected]] = rule.name
        if rejected.all():
            break
        if rejected.any():
            remaining = remaining[~rejected]
            metrics = TextMetrics(metrics.texts.rows_where(~rejected))
    return pa.array(failures, pa.string())
