"""Text scoring with an n-gram language model stored in a log-frequency Bloom filter.

An n-gram is inserted once for each doubling of its count, and the count is recovered by probing until the
first miss (Talbot and Osborne, "Smoothed Bloom Filter Language Models", 2007). A count's level can be
overestimated, but never underestimated. The filter grows with the corpus and is stored in segments.
A small filter is broadcast. A larger one is probed in multiple passes, each of which broadcasts as many
segments as fit and shuffles only the remaining n-grams to their segments.
"""

import json
import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saltveil.functions.columns import top_level
from saltveil.llm.batches import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    map_texts,
    unique_with_inverse,
    slice_by_size,
)
from saltveil.llm.columns import pack_row, text_or_empty, unpack_row
from saltveil.llm.ngrams import (
    COUNT_TURNS,
    LEVELS,
    PACKED_SCHEMA,
    NgramCounts,
    pack_by_range,
    materialize_in_passes,
    quantize_counts,
    ngram_hashes,
    count_ngrams_in_pass,
    batch_by_text_size,
    tokenize_texts,
    split_key_range,
    unpack,
)
from saltveil.plans.frames import union_all
from saltveil.plans.scratch import Scratch, shuffles_freed

# Each entry sets five bits in one 64-bit word, so a probe is a single memory read. Masks are looked up in bit pairs.
ONE_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
TWO_BIT_MASKS = np.bitwise_or.outer(ONE_BIT_MASKS, ONE_BIT_MASKS).ravel()
# A bundle emits one row per segment, so beyond 2^10 segments, increase the segment size before the segment count.
SEGMENT_BITS = 10
MAX_SEGMENT_WORDS = 2 << 20
# Probe the segments in several passes, because shuffling all n-grams at once takes more disk space than the texts.
NUM_PASSES = 4
# Enough n-grams to amortize the fixed per-level cost of a probe while still fitting in the CPU cache.
PROBE_BATCH_SIZE = 1 << 15
BUNDLE_BYTES = 4 << 20
PROBE_RESULT_SCHEMA = "bundle long, order int, range long, heights binary"


@dataclass(frozen=True)
class FilterLayout:
    """Maps entries to filter positions. A hash's leading bits select its segment; tasks build segments separately."""

    segment_bits: int
    segment_words: int

    def segments(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 1 >> 63 - self.segment_bits).view(np.int64)

    def slots(self, hashes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's word index within its segment and its bit mask at the given level."""
        mixed = mix64(hashes ^ np.uint64(level * int(GOLDEN_RATIO_64) % 2**64))
        signed = mixed.view(np.int64)
        masks = (
            TWO_BIT_MASKS[signed & 4095]
            | TWO_BIT_MASKS[signed >> 12 & 4095]
            | ONE_BIT_MASKS[signed >> 24 & 63]
        )
        return ((mixed >> 32) * self.segment_words >> 32).view(np.int64), masks


@dataclass(frozen=True)
class BloomModel:
    """Quantized n-gram counts with Jelinek-Mercer interpolation weights for their relative frequencies.

    Attributes:
        table: The materialized filter, with the ``words`` of each ``segment``. None in the copy sent to tasks.
        words: The in-memory filter if it is small enough to broadcast, otherwise empty.
        means: The mean count per order and level, used as the estimate for all counts at that level.
        weights: The interpolation weight per order, applied wherever the context is known.
        max_bytes: Maximum number of filter bytes to broadcast at a time.
    """

    layout: FilterLayout
    table: DataFrame | None
    words: np.ndarray
    means: np.ndarray
    weights: list[float]
    smoothed_tokens: float
    max_bytes: int

    def probe(
        self, hashes: np.ndarray, order: int, words: np.ndarray, first_segment: int = 0
    ) -> np.ndarray:
        """Return each n-gram's level plus one, or 0 if absent. ``words`` starts at segment ``first_segment``."""
        heights = np.zeros(len(hashes), np.uint8)
        active_indices = np.arange(len(hashes))
        for level in range(LEVELS):
            slots, masks = self.layout.slots(hashes, level)
            if len(words) > 1:
                slots += (
                    self.layout.segments(hashes) - first_segment
                ) * self.layout.segment_words
            hits = np.flatnonzero(words.ravel()[slots] & masks == masks)
            active_indices = active_indices[hits]
            hashes = hashes[hits]
            if not len(active_indices):
                break
            heights[active_indices] = level + 1
        return heights

    def counts(
        self,
        hashes: np.ndarray,
        order: int,
        probe_results: Mapping[int, np.ndarray] | None = None,
    ) -> np.ndarray:
        """Estimate the counts of n-grams of the given order.

        Args:
            probe_results: For each order, the output of ``probe`` for the distinct hashes sorted ascending.
                Required if the filter is not in memory.
        """
        hashes, inverse = unique_with_inverse(hashes)
        heights = (
            self.probe(hashes, order, self.words)
            if probe_results is None
            else probe_results[order]
        )
        return np.append(0.0, self.means[order - 1])[heights[inverse]]

    def log10_probabilities(
        self, texts: Ragged, probe_results: Mapping[int, np.ndarray] | None = None
    ) -> np.ndarray:
        """Return each text's log10 probability, capping every n-gram's count at the counts of its two (n-1)-grams."""
        tokens = tokenize_texts(texts)
        counts = self.counts(tokens.values, 1, probe_results)
        probs = (counts + 0.5) / self.smoothed_tokens
        for order, (hashes, is_complete) in islice(
            enumerate(ngram_hashes(tokens, len(self.means)), start=1), 1, None
        ):
            context_counts = np.roll(counts, 1) * is_complete
            counts = np.minimum(context_counts, counts)
            counts[is_complete] = np.minimum(
                counts[is_complete],
                self.counts(hashes[is_complete], order, probe_results),
            )
            probs += (
                (context_counts > 0)
                * self.weights[order - 1]
                * (counts / np.maximum(context_counts, 1) - probs)
            )
        return tokens.sums(np.log10(np.minimum(probs, 1)))


def build_model(
    counts: NgramCounts, *, max_bytes: int = 64 << 20, bits_per_entry: int = 12
) -> BloomModel:
    """Build a Bloom filter model sized to the n-gram counts. Tasks populate the filter one segment at a time.

    Args:
        max_bytes: Maximum number of filter bytes to collect and broadcast at a time. Does not affect scores.
        bits_per_entry: Filter bits per entry. 12 gives a false positive rate of about 1%.
    """
    n_entries = int((counts.distinct @ np.arange(1, LEVELS + 1)).sum())
    required_words = max(1, math.ceil(n_entries * bits_per_entry / 64))
    target_bits = max(SEGMENT_BITS, (required_words // MAX_SEGMENT_WORDS).bit_length())
    segment_bits = min(counts.range_bits, target_bits, required_words.bit_length() - 1)
    layout = FilterLayout(segment_bits, required_words >> segment_bits)

    def populate_segment(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(layout.segment_words, np.uint64)
        for row in (row for batch in rows for row in batch.to_pylist()):
            hashes, occurrences = unpack(row)
            levels = quantize_counts(occurrences)
            for level in range(levels.max(initial=-1) + 1):
                hashes = hashes[levels >= level]
                levels = levels[levels >= level]
                np.bitwise_or.at(words, *layout.slots(hashes, level))
        yield pa.record_batch({"segment": [row["segment"]], "words": [words.tobytes()]})

    def build_segments(turn: range) -> DataFrame:
        shift = counts.range_bits - segment_bits
        pass_counts = counts.table.filter(
            F.col("range").between(turn.start << shift, (turn.stop << shift) - 1)
        )
        by_segment = pass_counts.withColumn(
            "segment", F.shiftright("range", shift)
        ).groupBy("segment")
        return by_segment.applyInArrow(populate_segment, "segment long, words binary")

    table = materialize_in_passes(
        Scratch(counts.table.sparkSession),
        build_segments,
        1 << segment_bits,
        COUNT_TURNS,
    )

    words = _collect_segments(
        table,
        layout,
        range(1 << segment_bits if 8 * required_words <= max_bytes else 0),
    )
    means = np.maximum(
        counts.occurrences / np.maximum(counts.distinct, 1), np.exp2(np.arange(LEVELS))
    )
    return BloomModel(
        layout,
        table,
        words,
        means,
        _interpolation_weights(counts),
        counts.smoothed_tokens,
        max_bytes,
    )


def score_texts(docs: DataFrame, model: BloomModel, *, text: str = "text") -> DataFrame:
    """Add ``score``, the log10 probability of the text including its end token.

    No shuffle is required if the filter is in memory. A null text is scored as empty. A model trained on
    an empty corpus scores every text as 0.
    """
    if not model.words.size:
        return _score_by_join(docs, replace(model, table=None), model.table, text)
    model_bc = docs.sparkSession.sparkContext.broadcast(replace(model, table=None))
    score = map_texts(
        lambda texts: pa.array(model_bc.value.log10_probabilities(texts)),
        text_or_empty(text),
        "double",
    )
    return docs.withColumn("score", score)


def _collect_segments(
    segments: DataFrame, layout: FilterLayout, segment_ids: range
) -> np.ndarray:
    """Collect the words of consecutive segments to the driver. Empty segments may be missing from the table."""
    words = np.zeros((len(segment_ids), layout.segment_words), np.uint64)
    if segment_ids:
        for segment_id, data in segments.filter(
            F.col("segment").between(segment_ids[0], segment_ids[-1])
        ).toLocalIterator():
            words[segment_id - segment_ids.start] = np.frombuffer(data, np.uint64)
    return words


def _score_by_join(
    docs: DataFrame, model: BloomModel, segments: DataFrame, text: str
) -> DataFrame:
    """Score bundles of rows by looking up one byte per distinct n-gram in the filter segments.

    Each bundle holds its full rows in compressed form, so the texts are shuffled only once.
    """
    # A non-string column cannot be restored from its string cast, so it stays in the packed row.
    restored_columns = {text: F.col("text")} if (text, "string") in docs.dtypes else {}
    rows = docs.select(
        pack_row(docs, blank=text if restored_columns else None),
        top_level(text).cast("string").alias("text"),
    )
    row_type = rows.schema["row"].dataType
    rows = rows.withColumn("row", F.col("row").cast(_arrow_compatible_schema(row_type)))
    numbered = rows.withColumn("number", F.monotonically_increasing_id())
    bundled = numbered.mapInArrow(
        partial(_serialize_bundles, BUNDLE_BYTES), "bundle long, rows binary"
    )
    with Scratch(docs.sparkSession) as scratch:
        # Materializing the bundles keeps their ids stable.
        bundles, metrics = scratch.measure(
            bundled, last=F.coalesce(F.max("bundle"), F.lit(0))
        )
        pass_ranges = split_key_range(1 << model.layout.segment_bits, NUM_PASSES)
        results = union_all(
            [
                _probe_segments(bundles, model, segments, pass_range, scratch)
                for pass_range in pass_ranges
            ]
        )
        score_pass = partial(
            _score_bundles,
            bundles.unionByName(results, allowMissingColumns=True),
            model,
            row_type,
        )
        scored = materialize_in_passes(
            Scratch(docs.sparkSession), score_pass, metrics["last"] + 1, NUM_PASSES
        )
    return unpack_row(scored, restored_columns | {"score": F.col("score")})


def _score_bundles(
    answered: DataFrame, model: BloomModel, row_type: StructType, turn: range
) -> DataFrame:
    """Return the rows of the bundles whose ids are in ``turn``, with a ``score`` column.

    A bundle row has a null ``order``, so it sorts before its probe results.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        for _, (bundle, *results) in groupby(records, itemgetter("bundle")):
            rows = _deserialize_bundle(bundle)
            probe_results = dict.fromkeys(
                range(1, len(model.means) + 1), np.zeros(0, np.uint8)
            )
            for order, group in groupby(results, itemgetter("order")):
                probe_results[order] = np.frombuffer(
                    b"".join(result["heights"] for result in group), np.uint8
                )
            scores = model.log10_probabilities(
                Ragged.of_texts(rows["text"]), probe_results
            )
            yield rows.append_column("score", pa.array(scores))

    pass_rows = answered.filter(F.col("bundle").between(turn[0], turn[-1]))
    ordered = pass_rows.repartition("bundle").sortWithinPartitions(
        "bundle", "order", "range"
    )
    schema = (
        StructType()
        .add("row", _arrow_compatible_schema(row_type), False)
        .add("text", "string")
        .add("score", "double")
    )
    return ordered.mapInArrow(score_partition, schema).withColumn(
        "row", F.col("row").cast(row_type)
    )


def _probe_segments(
    bundles: DataFrame,
    model: BloomModel,
    segments: DataFrame,
    turn: range,
    scratch: Scratch,
) -> DataFrame:
    """Probe the segments in ``turn`` and materialize ``heights`` per ``bundle``, ``order`` and starting hash ``range``.

    Leading segments that fit the broadcast limit are probed map-side. The rest use a shuffle join.
    """
    spark, layout = bundles.sparkSession, model.layout
    n_broadcast = int(
        min(len(turn), max(0, model.max_bytes) // (8 * layout.segment_words))
    )
    broadcast_ids = turn[:n_broadcast]
    shuffle_ids = turn[n_broadcast:]
    words_bc = spark.sparkContext.broadcast(
        _collect_segments(segments, layout, broadcast_ids)
    )

    def probe_or_request(texts: pa.Array) -> Iterator[pa.RecordBatch]:
        for order, hashes, _ in count_ngrams_in_pass(
            texts, len(model.means), turn, layout.segment_bits
        ):
            local_hashes, remote_hashes = np.split(
                hashes, [np.searchsorted(layout.segments(hashes), broadcast_ids.stop)]
            )
            if len(local_hashes):
                chunks = np.split(
                    local_hashes,
                    range(PROBE_BATCH_SIZE, len(local_hashes), PROBE_BATCH_SIZE),
                )
                heights = b"".join(
                    model.probe(chunk, order, words_bc.value, broadcast_ids.start)
                    for chunk in chunks
                )
                result = {
                    "order": np.int32([order]),
                    "range": [broadcast_ids.start],
                    "size": [len(local_hashes)],
                    "packed": [heights],
                }
                yield pa.record_batch(result)
            if len(remote_hashes):
                yield pack_by_range(
                    order,
                    remote_hashes,
                    np.zeros(len(remote_hashes), np.uint8),
                    layout.segment_bits,
                )

    def emit_probes(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in rows for row in batch.to_pylist()):
            for probe_batch in probe_or_request(_deserialize_bundle(row)["text"]):
                yield probe_batch.append_column(
                    "bundle", pa.array([row["bundle"]] * len(probe_batch), pa.int64())
                )

    probes = bundles.mapInArrow(emit_probes, f"{PACKED_SCHEMA}, bundle long")
    if shuffle_ids:
        segment_rows = segments.filter(
            F.col("segment").between(shuffle_ids[0], shuffle_ids[-1])
        ).toDF("range", "packed")
        # Map-side results go through the same shuffle, salted by bundle id, so texts are hashed only once per pass.
        salt = F.when(F.col("range") < shuffle_ids.start, F.col("bundle"))
        combined = probes.unionByName(segment_rows, allowMissingColumns=True)
        ordered = combined.repartition("range", salt).sortWithinPartitions(
            "range", "order"
        )
        results = ordered.mapInArrow(
            partial(answer_questions, model, answered=broadcast_ids),
            PROBE_RESULT_SCHEMA,
        )
    else:
        results = probes.select(
            "bundle", "order", "range", F.col("packed").alias("heights")
        )
    try:
        with shuffles_freed(spark):
            return scratch.hold(results)
    finally:
        words_bc.destroy()


def answer_questions(
    model: BloomModel, rows: Iterator[pa.RecordBatch], answered: range = range(0)
) -> Iterator[pa.RecordBatch]:
    """Resolve the probe requests that follow each segment row, batching them across bundles.

    A segment row has a null ``order``, so it sorts before its requests. Empty segments may be missing.
    Rows in the ``answered`` ranges already contain their heights and are passed through.
    """
    current_segment, words = None, None
    for batch in rows:
        heights = []
        for (segment_id, order), group in groupby(
            batch.to_pylist(), itemgetter("range", "order")
        ):
            group_rows = list(group)
            if order is None:
                current_segment = segment_id
                words = np.frombuffer(group_rows[0]["packed"], np.uint64)[None]
            elif segment_id in answered:
                heights += [row["packed"] for row in group_rows]
            elif segment_id == current_segment:
                sizes = np.array([row["size"] for row in group_rows])
                for chunk in slice_by_size(sizes, PROBE_BATCH_SIZE):
                    results = model.probe(
                        np.concatenate([unpack(row)[0] for row in group_rows[chunk]]),
                        order,
                        words,
                        current_segment,
                    )
                    heights += [
                        row_heights.tobytes()
                        for row_heights in np.split(
                            results, np.cumsum(sizes[chunk])[:-1]
                        )
                    ]
            else:
                heights += [bytes(row["size"]) for row in group_rows]
        probe_keys = batch.select(["bundle", "order", "range"]).drop_null()
        yield probe_keys.append_column("heights", pa.array(heights, pa.binary()))


def _arrow_compatible_schema(schema: StructType) -> StructType:
    """Replace year-month interval types with integers, since PySpark cannot convert them to Arrow."""
    return StructType.fromJson(
        json.loads(
            re.sub(r'"interval (year to month|year|month)"', '"integer"', schema.json())
        )
    )


def _serialize_bundles(
    size: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batch_by_text_size(rows, size):
        payload = batch.drop_columns("number")
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, payload.schema, options=options) as stream:
            stream.write_batch(payload)
        yield pa.record_batch(
            {"bundle": batch["number"][:1], "rows": [sink.getvalue().to_pybytes()]}
        )


def _deserialize_bundle(bundle: dict) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        bundle["rows"], options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _interpolation_weights(counts: NgramCounts) -> list[float]:
    """Return, for each order, the fraction of tokens following a known context that repeat a known n-gram."""
    totals = counts.occurrences.sum(axis=1).tolist()
    distinct_counts = counts.distinct.sum(axis=1).tolist()
    return [1.0] + [
        (totals[n] - distinct_counts[n]) / max(totals[n - 1], 1)
        for n in range(1, len(totals))
    ]
