"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

Each language has a tree of byte contexts for prediction by partial matching (PPM), with escape method C and full
exclusion (Moffat, "Implementing the PPM Data Compression Scheme", 1990). The statistics are frozen after
training, so a text's code length does not depend on any other text.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltveil.functions.columns import top_level
from saltveil.llm.batches import (
    LOW_BYTE_MASKS,
    Ragged,
    iter_chunks,
    distinct,
    uint64_windows,
    search_sorted,
    map_texts,
    to_struct_array,
)
from saltveil.llm.columns import text_or_empty, with_fields
from saltveil.llm.shipping import ship_package
from saltveil.plans.joins import join_lookup
from saltveil.plans.scratch import Scratch

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
# A context and its next byte must fit in 64 bits.
MAX_ORDER = 7
SCORE_CHUNK_BYTES = 1 << 21


@dataclass(frozen=True)
class ContextLevel:
    """Contexts of one length. An n-gram is a context plus the next byte, packed in little-endian order."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """The PPM context tree for one language, from the empty context at depth 0 to the longest."""

    depths: tuple[ContextLevel, ...]

    @classmethod
    def grow(
        cls, max_order_grams: np.ndarray, counts: np.ndarray, order: int
    ) -> "ContextTree":
        """Build the tree from the counts of its highest-order n-grams.

        After an escape, bytes seen in the context are excluded from the next shorter context. The saving is
        the same whichever byte follows, so it is subtracted from the escape cost.
        """
        levels: list[ContextLevel] = []
        for depth in range(order + 1):
            grams, gram_indices = np.unique(
                max_order_grams >> 8 * (order - depth), return_inverse=True
            )
            contexts, context_indices = np.unique(
                grams & LOW_BYTE_MASKS[depth], return_inverse=True
            )
            gram_counts = np.bincount(gram_indices, counts)
            escape_counts = np.bincount(context_indices)
            totals = np.bincount(context_indices, gram_counts) + escape_counts
            backoff_bits = (
                levels[-1].gram_bits[search_sorted(levels[-1].grams, grams >> 8)[1]]
                if depth
                else np.full(len(grams), 8)
            )
            remaining_prob = np.maximum(
                1 - np.bincount(context_indices, np.exp2(-backoff_bits)),
                np.finfo(float).eps,
            )
            escape_bits = np.log2(totals / escape_counts * remaining_prob)
            levels.append(
                ContextLevel(
                    grams,
                    np.log2(totals[context_indices] / gram_counts),
                    contexts,
                    escape_bits,
                )
            )
        return cls(tuple(levels))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode the last byte of each highest-order n-gram, including escapes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for depth, level in reversed(list(enumerate(self.depths))):
            matched, indices = search_sorted(level.grams, grams)
            bits[pending[matched]] += level.gram_bits[indices]
            pending = pending[~matched]
            grams = grams[~matched]
            escaped, indices = search_sorted(
                level.contexts, grams & LOW_BYTE_MASKS[depth]
            )
            bits[pending[escaped]] += level.escape_bits[indices]
            grams = grams >> 8
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModels:
    order: int
    trees: Mapping[str, ContextTree]


def train_language_models(
    docs: DataFrame,
    *,
    order: int = 3,
    sample_rows: int = 1000,
    sample_bytes: int = 16_000_000,
    text: str = "text",
    label: str = "lang",
) -> LanguageModels:
    """Fit a context tree for each label on a bounded sample of distinct, untruncated texts.

    Rows with a null label or no letters are ignored. Sampling is based only on a hash of the text. It bounds
    the size of the models, which have at most ``order + 1`` n-grams per sampled byte.

    Args:
        order: Maximum context length, in bytes.
        sample_rows: Maximum number of texts per language.
        sample_bytes: Byte budget, split evenly across languages. Sampling stops once a language reaches its share.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")

    def count_grams(group: pa.Table) -> pa.Table:
        parts = [
            np.unique(_byte_ngrams(chunk, order), return_counts=True)
            for chunk in iter_chunks(group["text"].combine_chunks())
        ]
        grams, counts = map(np.concatenate, zip(*parts, strict=True))
        grams, indices = distinct(grams)
        language = pa.repeat(group["language"][0], len(grams))
        return pa.table(
            {
                "language": language,
                "gram": grams.view(np.int64),
                "count": np.bincount(indices, counts),
            }
        )

    ship_package()
    input_df = docs.select(
        top_level(label).cast("string").alias("language"),
        text_or_empty(text).alias("text"),
    )
    labelled_df = (
        input_df.dropna()
        .filter(F.col("text").rlike(LETTER_PATTERN))
        .withColumn("draw", F.xxhash64("text"))
    )
    with Scratch(docs.sparkSession) as scratch:
        sample_df = _sample_per_language(
            labelled_df, sample_rows, sample_bytes, scratch
        )
        counts_df = sample_df.groupBy("language").applyInArrow(
            count_grams, "language string, gram long, count double"
        )
        table = counts_df.toArrow()

    trees = {}
    for language in sorted(table["language"].unique().to_pylist()):
        subset = table.filter(pc.field("language") == language)
        trees[language] = ContextTree.grow(
            subset["gram"].to_numpy().view(np.uint64), subset["count"].to_numpy(), order
        )
    return LanguageModels(order, trees)


def identify_languages(
    docs: DataFrame, models: LanguageModels, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability among the trained languages as ``score``, and its ``code_bits``.

    Texts with no letters get ``und``, score 0 and a null code length, as do all texts if no languages were
    trained. Ties go to the language that sorts first. Requires no shuffle.
    """
    return with_fields(
        docs,
        _prediction_column(docs, models, text),
        ["lang_pred", "score", "code_bits"],
    )


def filter_by_language_score(
    docs: DataFrame,
    models: LanguageModels,
    *,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least ``min_score``.

    If no languages were trained, texts cannot be scored and only those with no letters are dropped.
    """
    if not models.trees:
        return docs.filter(text_or_empty(text).rlike(LETTER_PATTERN))
    score = _prediction_column(docs, models, text)["score"]
    return docs.filter((score > 0) & (score >= min_score))


def _sample_per_language(
    df: DataFrame, max_rows: int, byte_budget: int, scratch: Scratch
) -> DataFrame:
    """Sample each language's lowest-hash texts. A prefilter limits the sort to about twice ``max_rows`` rows."""
    texts = scratch.hold(
        df.select("language", "draw", F.octet_length("text").alias("bytes")).distinct()
    )
    counts_df = join_lookup(
        texts,
        scratch.hold(texts.groupBy("language").count()),
        "language",
        spread_by=["draw"],
    )
    candidates = counts_df.filter(
        (F.col("draw") / 2.0**64 + 0.5) * F.col("count") <= 2 * max_rows + 50
    )
    window = Window.partitionBy("language").orderBy("draw")
    ranked_df = candidates.withColumn("turn", F.row_number().over(window)).filter(
        F.col("turn") <= max_rows
    )
    sample_df, metrics = scratch.measure(
        ranked_df, languages=F.count_if(F.col("turn") == 1)
    )
    cumulative_df = sample_df.withColumn(
        "spent", F.sum("bytes").over(window) - F.col("bytes")
    )
    sample_keys = cumulative_df.filter(
        F.col("spent") * metrics["languages"] < byte_budget
    ).select("language", "draw")
    return (
        df.join(F.broadcast(sample_keys), ["language", "draw"], "left_semi")
        .select("language", "text")
        .distinct()
    )


def _byte_ngrams(texts: Ragged, order: int) -> np.ndarray:
    """Pack each byte with the preceding ``order`` bytes. Texts are left-padded with 0xFF, which UTF-8 never uses."""
    padded = np.concatenate([np.zeros(order, np.uint8), texts.values])
    grams = uint64_windows(padded)[: len(texts.values)] & LOW_BYTE_MASKS[order + 1]
    for position in range(order):
        grams[texts.bounds[:-1][texts.lengths > position] + position] |= LOW_BYTE_MASKS[
            order - position
        ]
    return grams


def _prediction_column(docs: DataFrame, models: LanguageModels, text: str) -> Column:
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    scorable_text = F.when(
        text_or_empty(text).rlike(LETTER_PATTERN), text_or_empty(text)
    )
    return_type = "lang_pred string, score double, code_bits double"
    return map_texts(
        lambda texts: _predict(texts, broadcast_models.value),
        scorable_text,
        return_type,
        SCORE_CHUNK_BYTES,
    )


def _predict(texts: Ragged, models: LanguageModels) -> pa.Array:
    grams, indices = distinct(_byte_ngrams(texts, models.order))
    code_lengths = [
        texts.sums(tree.code_lengths(grams)[indices]) for tree in models.trees.values()
    ]
    bits = np.array(code_lengths or [np.zeros(len(texts))])
    unknown = (texts.lengths == 0) | (not models.trees)
    min_bits = bits.min(axis=0)
    return to_struct_array(
        lang_pred=pa.array([UNDETERMINED, *models.trees]).take(
            np.where(unknown, 0, bits.argmin(axis=0) + 1)
        ),
        score=np.where(unknown, 0.0, 1 / np.exp2(min_bits - bits).sum(axis=0)),
        code_bits=pa.array(min_bits, mask=unknown),
    )
