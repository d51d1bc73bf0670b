import random
from collections import Counter

import numpy as np

from saltveil.llm.quality import RULES, Rule, plan_cascade, run_cascade
from saltveil.llm.queries import evaluate_document_quality
from tests.llm.corpus import (
    collect_sorted_by_id,
    create_documents_df,
    build_sample_texts,
    generate_text,
    sample_rows,
    split_words,
    write_documents,
)
from tests.support import get_data_folder


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def test_quality_metrics_match_python_reference(spark, tmp_path):
    rng = random.Random(0)
    texts = build_sample_texts() + [
        "".join(rng.choices(["a ", "é ", "a\n", "#\n", " "], k=size))
        for size in range(0, 900, 9)
    ]
    folder = write_documents(
        spark,
        tmp_path,
        [(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
    )
    rows = collect_sorted_by_id(evaluate_document_quality(spark, folder))
    assert [row[1:-1] for row in rows] == [
        compute_expected_metrics(text) for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in rows)


def test_each_rule_rejects_its_target_text_regardless_of_rule_order(spark):
    words = split_words(generate_text(1, 100))
    # One valid text, plus one deliberately low-quality text per rule.
    texts_by_failed_rule = {
        None: " ".join(words),
        "too_short": None,
        "repeated_passages": " ".join(words * 2),
        "repeated_lines": "\n".join(random.Random(0).choices(words[:20], k=100)),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "symbols": " | ".join(words),
        "capitals": " ".join(words).upper(),
        "digits": " ".join(map(str, range(1000, 1100))),
        "short_words": " ".join(random.Random(0).choices("abcdefgh", k=100)),
        "long_words": " ".join(word * 9 for word in words),
    }
    docs_df = create_documents_df(spark, texts_by_failed_rule.values()).coalesce(1)
    for rules in (RULES, RULES[::-1]):
        assert [
            (row.failed_rule, row.kept)
            for row in collect_sorted_by_id(run_cascade(docs_df, rules))
        ] == [(name, not name) for name in texts_by_failed_rule]


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def slow_predicate(metrics):
        sum(range(2_000_000))
        return metrics.n_words <= 70

    rules = [
        Rule("idle", lambda m: m.n_words < 0),
        Rule("costly", slow_predicate),
        Rule("redundant", lambda m: m.n_words <= 2),
        Rule("cheap", lambda m: m.n_words <= 60),
    ]
    ordered_rules = plan_cascade(
        create_documents_df(
            spark, [generate_text(n_words, n_words) for n_words in range(1, 101)]
        ).coalesce(1),
        rules,
    )
    assert [rule.name for rule in ordered_rules[:2]] == ["cheap", "costly"] and set(
        ordered_rules
    ) == set(rules)
    assert plan_cascade(create_documents_df(spark, []), rules) == rules


def test_rejected_texts_skip_later_rules(spark):
    def assert_no_short_texts(metrics):
        assert metrics.n_words.min() >= 20
        return np.zeros(len(metrics.texts), bool)

    result_df = run_cascade(
        create_documents_df(spark, build_sample_texts()),
        [RULES[0], Rule("later", assert_no_short_texts)],
    )
    assert [row.kept for row in collect_sorted_by_id(result_df)] == [
        len(split_words(text)) >= 20 for text in build_sample_texts()
    ]


def test_quality_filter_agrees_with_sample_labels(spark):
    folder = get_data_folder("sf0.1")
    rows_by_id = {
        row.doc_id: row for row in evaluate_document_quality(spark, folder).collect()
    }
    labelled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in sample_rows(folder, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled_rows if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]
    ), confusion_matrix
