"""Pipeline that converts raw documents into a tokenized training mix using five ``saltveil.llm`` stages.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
Empty input produces empty output, and extra columns are passed through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.llm import bpe, duplicates, languages, lines, mixing
from saltveil.llm.columns import WORD_PATTERN, pack_row, unpack_row
from saltveil.llm.queries import (
    MIX,
    assign_source_weights,
    read_documents,
    read_vocabulary,
)
from saltveil.plans.scratch import Scratch


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language ID models on the labelled documents and drop texts with no letters or no clear language."""
    return languages.filter_by_language_score(
        docs, languages.train_language_models(docs)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, then drop documents with no remaining words."""
    cleaned = lines.apply_bitmaps(
        docs.select(pack_row(docs, blank="text"), "doc_id", "text"),
        lines.build_keep_bitmaps(docs),
    )
    return unpack_row(
        cleaned.filter(F.col("text").rlike(WORD_PATTERN)), {"text": F.col("text")}
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate identical rows."""
    return duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight into shuffled shards. Upsampled copies keep their original id."""
    packed = docs.select(pack_row(docs, blank="text"), "doc_id", "source", "text")
    plan = mixing.plan_mix(docs, assign_source_weights(docs), MIX)
    return unpack_row(mixing.apply_mix(packed, plan), {"text": F.col("text")})


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with ``token_ids`` and ``n_tokens``. ``round_trip`` flags whether decoding restores it."""
    vocabulary = read_vocabulary(spark)
    token_ids = F.col("token_ids")
    encoded = bpe.encode(
        docs.withColumn("round_trip", F.xxhash64(F.coalesce("text", F.lit("")))),
        vocabulary,
    )
    decoded_hash = F.xxhash64(bpe.decode(token_ids, vocabulary))
    return encoded.withColumns(
        {
            "n_tokens": F.size(token_ids).cast("long"),
            "round_trip": decoded_hash == F.col("round_trip"),
        }
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet`` in a folder. Each result is stored in the shared checkpoint folder."""
    scratch = Scratch(spark)
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch.hold(stage(spark, docs, sf_dir))
        scratch.keep_only(docs)
    return docs
