"""Ready-made runs of the corpus operators over a folder that holds ``documents.parquet`` and ``pages.parquet``."""

import os
from dataclasses import replace
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saltveil.llm import (
    bpe,
    duplicates,
    languages,
    licenses,
    lines,
    mixing,
    ngrams,
    quality,
    scoring,
    urls,
)
from saltveil.llm.columns import text_or_empty
from saltveil.operators.ranking import with_sequential_id
from saltveil.plans.scratch import Scratch

URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX = mixing.MixConfig(budget=1.5, max_epochs=2)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_vocabulary(spark: SparkSession, folder: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from a local folder, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return bpe.Vocabulary.read(spark, f"file://{path.absolute()}")


def held_out(n_folds: int) -> Column:
    """Flag one of ``n_folds`` deterministic folds as held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by name with nulls last."""
    sources = docs.select(
        F.col("source").cast("string"), F.isnull("source").alias("unnamed")
    ).distinct()
    weight_index = (F.col("turn") % len(SOURCE_WEIGHTS)).cast("int")
    numbered = with_sequential_id(sources, "turn", ["unnamed", "source"], start=0)
    return numbered.select(
        "source", F.lit(list(SOURCE_WEIGHTS))[weight_index].alias("weight")
    )


def classify_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by a matching rule, falling back to its host's reputation in the link graph."""
    classified = urls.classify_urls(
        spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def detect_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licenses with coverage and spans, or one row of nulls if it has none."""
    return licenses.scan_licenses(read_documents(spark, folder)).select(
        "doc_id", F.inline_outer("licenses")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words a weighted mix samples from each document, with the assigned shards and positions."""
    docs = read_documents(spark, folder)
    plan = mixing.plan_mix(docs, assign_source_weights(docs), MIX)
    positions = F.sort_array(
        F.collect_list(F.when(F.isnotnull("shard"), F.struct("shard", "position")))
    ).alias("places")
    per_document = plan.groupBy(
        "document", "rows", "size", "source_size", "target"
    ).agg(positions)
    exploded = per_document.withColumn(
        "doc_id", F.explode(F.array_repeat("document.id", F.col("rows").cast("int")))
    )
    sampled_words = (F.col("size") * F.size("places")).alias("taken")
    return exploded.select(
        "doc_id", "size", "source_size", "target", sampled_words, "places"
    )


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, with a third of them held out from training."""
    docs = read_documents(spark, folder).withColumn("held_out", held_out(3))
    models = languages.train_language_models(docs.filter("NOT held_out"))
    return languages.identify_languages(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score", "code_bits"
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents; return per-document line counts and a hash of the remaining text."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    cleaned = lines.apply_bitmaps(docs, lines.build_keep_bitmaps(docs))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return trigram and exact unigram scores for all documents, with a fifth of them held out from training."""
    docs = read_documents(spark, folder).select(
        "doc_id", held_out(5).alias("held_out"), "text"
    )
    with Scratch(spark) as scratch:
        counts = ngrams.count_ngrams(docs.filter("NOT held_out"), scratch=scratch)
        model = scoring.build_model(counts)
        # Higher-order n-grams are now in the Bloom filter, and the baseline only needs unigrams.
        counts = replace(
            counts, table=Scratch(spark).hold(counts.table.filter("order = 1"))
        )
    scored = ngrams.score_unigram_baseline(scoring.score_texts(docs, model), counts)
    train_tokens = F.lit(counts.tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative to keep."""
    return duplicates.near_duplicates(read_documents(spark, folder))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with SHA-256 hashes of its token ids and decoded bytes."""
    vocabulary = read_vocabulary(spark)
    encoded = bpe.encode(
        read_documents(spark, folder).select("doc_id", "text"), vocabulary
    )
    token_ids = F.col("token_ids")
    id_bytes = [
        token_id.to_bytes(4, "little") for token_id in range(len(vocabulary.pieces()))
    ]
    return encoded.select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(bpe.concat_pieces(token_ids, id_bytes), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def evaluate_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_documents(spark, folder)
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.run_cascade(
        quality.with_text_metrics(docs, metric_names), quality.plan_cascade(docs)
    )
    base_failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )
