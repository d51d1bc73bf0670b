"""Test every operator and pipeline stage against nulls, duplicate rows, column name collisions and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from saltveil.llm import (
    bpe,
    duplicates,
    fingerprints,
    languages,
    licenses,
    lines,
    mixing,
    ngrams,
    quality,
    scoring,
    urls,
)
from saltveil.llm.queries import MIX, URL_RULES, assign_source_weights, read_vocabulary
from saltveil.plans.frames import literal_frame
from tests.llm.corpus import DOCUMENTS, EDGE_CASE_TEXTS, generate_text

OPERATORS = {
    "urls": lambda df: urls.classify_urls(df, URL_RULES, url="source", html="text"),
    "fingerprints": fingerprints.with_fingerprints,
    "phrases": fingerprints.with_phrases,
    "licenses": licenses.scan_licenses,
    "languages": lambda df: languages.identify_languages(
        df, languages.train_language_models(df)
    ),
    "lines": lambda df: lines.apply_bitmaps(
        df, lines.build_keep_bitmaps(df, min_documents=2)
    ),
    "scores": lambda df: scoring.score_texts(
        df, scoring.build_model(ngrams.count_ngrams(df))
    ),
    "joined": lambda df: scoring.score_texts(
        df, scoring.build_model(ngrams.count_ngrams(df), max_bytes=0)
    ),
    "baseline": lambda df: ngrams.score_unigram_baseline(df, ngrams.count_ngrams(df)),
    "duplicates": duplicates.near_duplicates,
    "tokens": lambda df: bpe.encode(df, read_vocabulary(df.sparkSession)),
    "quality": lambda df: quality.run_cascade(df, quality.plan_cascade(df)),
}
SELECTION_OPERATORS = {
    "mix": lambda df: mixing.apply_mix(
        df, mixing.plan_mix(df, assign_source_weights(df), MIX)
    ),
    **{
        name: lambda df, stage=stage: stage(df.sparkSession, df, "")
        for name, stage in corpus_pipeline.STAGES
    },
}
EDGE_CASE_ROWS = [
    *[
        (doc_id, text, "aa", "http://a.net/")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ],
    *[
        (100, generate_text(1, 40), "aa", "s"),
        (101, generate_text(1, 40), None, None),
        (None, generate_text(2, 40, "bb"), "bb", "s"),
    ]
    * 2,
    (None, None, None, None),
]
# Intermediate and output columns used by the operators, plus a name that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    row document id keep host rule Score size count shard draw language number head version turn sketch kept n_lines
    fingerprint licenses token_ids words _lane _digest a.b
""".split()


def run_thrice(spark, operator):
    docs_df = literal_frame(spark, EDGE_CASE_ROWS, DOCUMENTS)
    wide_df = docs_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )
    results = [operator(df) for df in (docs_df, wide_df, docs_df.limit(0))]
    return [
        (result_df.dtypes, [row.asDict() for row in result_df.collect()])
        for result_df in results
    ]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                run_thrice, spark, (OPERATORS | SELECTION_OPERATORS)[name]
            )
            for name in names
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_output_row_per_input_row(outcomes, name):
    (_, rows), _, _ = outcomes[name].result()
    assert sorted(str(row["doc_id"]) for row in rows) == sorted(
        str(row[0]) for row in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("name", OPERATORS | SELECTION_OPERATORS)
def test_extra_columns_do_not_affect_results_and_pass_through_unless_overwritten(
    outcomes, name
):
    (dtypes, baseline_rows), (_, wide_rows), _ = outcomes[name].result()
    projected_rows = [
        {column: row[column] for column, _ in dtypes} for row in wide_rows
    ]
    assert baseline_rows and sorted(map(repr, projected_rows)) == sorted(
        map(repr, baseline_rows)
    )
    passthrough_columns = (
        []
        if name == "duplicates"
        else [
            column
            for column in CONFLICTING_COLUMN_NAMES
            if column.lower() not in dict(dtypes)
        ]
    )
    assert all(
        row[column] == "extra" for row in wide_rows for column in passthrough_columns
    )
    assert len(wide_rows[0]) == len(dtypes) + len(passthrough_columns)


@pytest.mark.parametrize("name", OPERATORS | SELECTION_OPERATORS)
def test_empty_input_returns_no_rows_with_same_schema(outcomes, name):
    (dtypes, _), _, empty_result = outcomes[name].result()
    assert empty_result == (dtypes, [])
