"""Predict sensitivity labels for catalog columns to bootstrap a masking policy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltveil.functions.columns import first_matching_label
from saltveil.functions.text import ascii_lower
from saltveil.model.catalog import (
    BASE_TABLE,
    COLUMN_KEY,
    CURATED_SCHEMA,
    NOT_SENSITIVE,
    PRIVATE_SCHEMA,
)
from saltveil.plans.joins import join_lookup, join_many_to_many
from saltveil.plans.scratch import Scratch

FEATURE_COLUMNS = ("table_name", "column_name", "data_type")
# Additive smoothing: the assumed vocabulary size and the pseudocount per term and label.
VOCABULARY_SIZE = 2**16
SMOOTHING = 0.01
MIN_LABELLED_EXAMPLES = 3
# Masking treatment for each label. Columns with any other label are dropped.
TREATMENT_BY_LABEL = {
    NOT_SENSITIVE: "keep",
    "identifier": "hash",
    "free_text": "length",
}
# Split names on non-alphanumeric characters and camelCase boundaries.
_WORD_BREAK = r"[^\p{L}\p{N}]+|(?<=\p{Ll})(?=\p{Lu})"


def predict_sensitivity_labels(
    catalog: DataFrame, held_out: Column | None = None
) -> DataFrame:
    """Train on the labelled base table columns and return the rest with a ``predicted`` label.

    Labelled rows matching ``held_out`` are excluded from training and scored instead, for evaluation.
    A column with enough labelled examples of the same table, name and type gets their most frequent
    label. Other columns are classified by naive Bayes over the tokens in their names. The model is a
    table of counts, so it supports any number of labels. With no labels, predictions are null.
    """
    columns_df = catalog.filter(F.col("table_type") == BASE_TABLE)
    is_training = F.col("sensitivity").isNotNull() & (
        F.lit(True) if held_out is None else ~held_out
    )
    scratch = Scratch(catalog.sparkSession)
    inference_df = columns_df.filter(~is_training)
    examples = scratch.hold(
        columns_df.filter(is_training).groupBy(*FEATURE_COLUMNS, "sensitivity").count()
    )

    top_labels = examples.groupBy(*FEATURE_COLUMNS).agg(
        F.max(F.struct("count", "sensitivity")).alias("usual")
    )
    exact_match_label = F.when(
        F.col("usual.count") >= MIN_LABELLED_EXAMPLES, F.col("usual.sensitivity")
    )
    bayes_predictions = _most_likely_labels(
        examples, inference_df.select(*FEATURE_COLUMNS).distinct(), scratch
    )
    joined_df = bayes_predictions.join(top_labels, list(FEATURE_COLUMNS), "left")
    predictions = joined_df.select(
        *FEATURE_COLUMNS, F.coalesce(exact_match_label, "guess").alias("own")
    )
    fallback_label = (
        examples.groupBy("sensitivity")
        .agg(F.sum("count").alias("count"))
        .agg(_argmax_label("count"))
        .scalar()
    )
    predicted_df = join_lookup(
        inference_df,
        scratch.hold(predictions),
        FEATURE_COLUMNS,
        "left",
        spread_by=COLUMN_KEY,
    )
    return predicted_df.select(
        *COLUMN_KEY, "sensitivity", F.coalesce("own", fallback_label).alias("predicted")
    )


def propose_treatments(catalog: DataFrame) -> DataFrame:
    """Draft a masking policy for every raw table by mapping each column's ``label`` to a ``treatment``.

    ``needs_review`` flags the columns whose label was predicted.
    """
    labelled_df = catalog.filter(
        (F.col("table_type") == BASE_TABLE) & F.col("sensitivity").isNotNull()
    )
    known_labels = labelled_df.selectExpr(
        *COLUMN_KEY, "sensitivity AS label", "false AS needs_review"
    )
    predicted_labels = predict_sensitivity_labels(catalog).selectExpr(
        *COLUMN_KEY, "predicted AS label", "true AS needs_review"
    )
    treatment = first_matching_label(
        {
            treatment: F.col("label") == label
            for label, treatment in TREATMENT_BY_LABEL.items()
        }
    )
    columns_df = known_labels.unionByName(predicted_labels).filter(
        ~F.col("table_schema").isin(PRIVATE_SCHEMA, CURATED_SCHEMA)
    )
    return columns_df.withColumn("treatment", F.coalesce(treatment, F.lit("drop")))


def _argmax_label(score_col: str) -> Column:
    return F.max(F.struct(score_col, "sensitivity"))["sensitivity"]


def _most_likely_labels(
    examples: DataFrame, inference_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each column's naive Bayes prediction as ``guess``, considering only labels that share a term with it."""
    # Use sublinear weights so that names common to every database do not dominate rarer ones.
    weighted_terms = _with_terms(examples).withColumn("weight", F.ceil(F.sqrt("count")))
    term_counts = scratch.hold(
        weighted_terms.groupBy("sensitivity", "term").agg(
            F.sum("weight").alias("weight")
        )
    )
    label_stats = weighted_terms.groupBy("sensitivity").agg(
        F.log(F.sum(F.col("weight") / F.col("terms"))).alias("prior"),
        F.log(SMOOTHING / (F.sum("weight") + SMOOTHING * VOCABULARY_SIZE)).alias(
            "unseen"
        ),
    )
    matched_terms = join_many_to_many(
        scratch.hold(_with_terms(inference_df)), term_counts, "term"
    ).groupBy(*FEATURE_COLUMNS, "terms", "sensitivity")
    lifts = scratch.hold(
        matched_terms.agg(F.sum(F.log1p(F.col("weight") / SMOOTHING)).alias("lift"))
    )
    score = F.expr("round(prior + terms * unseen + lift, 9)")
    scored_df = join_lookup(lifts, label_stats, "sensitivity").withColumn(
        "score", score
    )
    return scored_df.groupBy(*FEATURE_COLUMNS).agg(
        _argmax_label("score").alias("guess")
    )


def _with_terms(columns_df: DataFrame) -> DataFrame:
    """Explode each catalog column into one row per ``term``, with the term count in ``terms``.

    Name suffixes are the most informative: ``phone_verified`` is a flag, while ``billing_phone`` is a phone number.
    """
    normalized_name = ascii_lower(F.regexp_replace("column_name", _WORD_BREAK, " "))
    terms_sql = """concat(
        words,
        array(
            'type:' || data_type,
            'last:' || element_at(words, -1),
            'last and type:' || element_at(words, -1) || ' ' || data_type,
            'ending:' || concat_ws(' ', try_element_at(words, -2), element_at(words, -1)),
            'name:' || array_join(words, ' '),
            'place:' || table_name || '.' || array_join(words, ' ')
        )
    )"""
    tokenized_df = columns_df.withColumn("words", F.split(F.trim(normalized_name), " "))
    terms_df = tokenized_df.withColumn("all", F.array_distinct(F.expr(terms_sql)))
    return terms_df.select(
        *columns_df.columns,
        F.size("all").alias("terms"),
        F.explode("all").alias("term")
    )
