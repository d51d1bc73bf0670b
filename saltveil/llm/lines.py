"""Remove boilerplate lines repeated across documents, such as menus and footers, using only DataFrame functions.

Only line hashes are sorted. The result is one run-length encoded bitmap per document, which is cheap to
store. The texts are shuffled at most once, when the bitmaps are applied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltveil.functions.columns import top_level
from saltveil.llm.columns import (
    WHITESPACE,
    ascii_lower,
    document_key,
    let,
    pack_row,
    text_or_empty,
    unpack_row,
)
from saltveil.plans.joins import find_hot_keys
from saltveil.plans.scratch import Scratch

# Two 64-bit halves of the line hash. A single 64-bit hash would collide in a corpus of many billions of lines.
HASH_COLUMNS = ["high", "low"]


def build_keep_bitmaps(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Build a ``keep`` bitmap of (``start``, ``length``) line runs for each ``document`` with lines to drop.

    Texts are split on line feeds, and lines are compared after trimming whitespace and ASCII lowercasing. A line
    with at least ``min_length`` characters that occurs in at least ``min_documents`` documents is dropped
    everywhere. Rows with the same id and text count as one document; null is treated as a regular id.

    Args:
        keep_first: Keep the first occurrence of each repeated line, ordered by id and then by position.
    """
    occurrences = Scratch(docs.sparkSession).hold(
        _line_occurrences(docs, min_length, key, text)
    )
    is_hot_key = F.col("high").isin(
        [high for high, _ in find_hot_keys(occurrences, F.col("high"))]
    )
    line_counts = _count_in_ranges(occurrences.filter(~is_hot_key)).unionByName(
        _count_skewed_lines(occurrences.filter(is_hot_key))
    )
    dropped_lines = line_counts.filter(
        (F.col("documents") >= min_documents) & ~(F.col("first") & F.lit(keep_first))
    )
    dropped_positions = dropped_lines.groupBy("document", "n_lines").agg(
        F.sort_array(F.collect_set("position")).alias("gaps")
    )
    return dropped_positions.select(
        "document", _runs_between(F.col("gaps"), F.col("n_lines")).alias("keep")
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Filter each text's lines by its bitmap, adding ``n_lines`` (the original line count) and ``n_dropped``.

    A null or empty text counts as one empty line and is unchanged. A text with every line dropped becomes empty.
    """
    original_text = top_level(text).cast("string").alias("text")
    packed_docs = docs.select(
        pack_row(docs, blank=text),
        document_key(key, text_or_empty(text)).alias("document"),
        original_text,
    )
    joined = packed_docs.join(bitmaps, "document", "left")

    def join_kept_lines(lines: Column) -> Column:
        kept_runs = F.transform(
            "keep", lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )
        return F.array_join(F.flatten(kept_runs), "\n")

    n_lines = F.size(_lines("text")).cast("long")
    n_kept = F.aggregate("keep", F.lit(0), lambda acc, run: acc + run["length"])
    cleaned_text = F.when(F.col("keep").isNull(), F.col("text")).otherwise(
        let(_lines("text"), join_kept_lines)
    )
    return unpack_row(
        joined,
        {
            text: cleaned_text,
            "n_lines": n_lines,
            "n_dropped": F.coalesce(n_lines - n_kept, F.lit(0)),
        },
    )


def _lines(text: str) -> Column:
    return F.split(text_or_empty(text), "\n")


def _line_occurrences(
    docs: DataFrame, min_length: int, key: str, text: str
) -> DataFrame:
    split_docs = docs.select(
        document_key(key, text_or_empty(text)).alias("document"),
        _lines(text).alias("lines"),
    )
    with_line_count = split_docs.withColumn("n_lines", F.size("lines"))
    lines = with_line_count.select(
        "document", "n_lines", F.posexplode_outer("lines").alias("position", "line")
    )
    trimmed_lines = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
    eligible_lines = trimmed_lines.filter(
        F.length(F.left("line", F.lit(min_length))) >= min_length
    )
    normalized_lines = eligible_lines.withColumn("line", ascii_lower(F.col("line")))
    return normalized_lines.withColumns(
        {name: F.xxhash64(F.lit(name), "line") for name in HASH_COLUMNS}
    ).drop("line")


def _count_in_ranges(occurrences: DataFrame) -> DataFrame:
    """Add each line's ``documents`` count and ``first`` occurrence flag in one pass over sorted range partitions."""
    partitioned = occurrences.repartitionByRange(*HASH_COLUMNS).sortWithinPartitions(
        *HASH_COLUMNS, "document", "position"
    )
    line_window = Window.partitionBy(*HASH_COLUMNS).orderBy("document", "position")
    unbounded_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_previous = partitioned.withColumn(
        "before", F.lag("document").over(line_window)
    )
    n_documents = F.count_if(~F.col("before").eqNullSafe(F.col("document"))).over(
        unbounded_window
    )
    return with_previous.withColumns(
        {"documents": n_documents, "first": F.col("before").isNull()}
    ).drop("before")


def _count_skewed_lines(occurrences: DataFrame) -> DataFrame:
    """Add ``documents`` and ``first`` for hot keys that would skew a range partition.

    There are at most four hot keys per shuffle partition, so their aggregates are small enough to broadcast.
    """
    location = F.struct("document", "position")
    n_documents = F.count_distinct("document").alias("documents")
    line_stats = occurrences.groupBy(*HASH_COLUMNS).agg(
        n_documents, F.min(location).alias("first")
    )
    return occurrences.join(F.broadcast(line_stats), HASH_COLUMNS).withColumn(
        "first", F.col("first") == location
    )


def _runs_between(dropped_positions: Column, n_lines: Column) -> Column:
    lower_bounds = F.array_prepend(dropped_positions, -1)
    upper_bounds = F.array_append(dropped_positions, n_lines)
    runs = F.zip_with(
        lower_bounds,
        upper_bounds,
        lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("length")),
    )
    return F.filter(runs, lambda run: run["length"] > 0)
