import random
import re

import pytest

from saltveil.llm.license_templates import APACHE, MIT, TEMPLATES, Template
from saltveil.llm.licenses import scan_licenses
from saltveil.llm.queries import detect_document_licenses
from tests.llm.corpus import (
    collect_sorted_by_id,
    create_documents_df,
    build_sample_texts,
    generate_text,
    sample_rows,
)
from tests.support import assert_rows_equal, get_data_folder


def scan(spark, texts, *templates):
    return [
        row.licenses
        for row in collect_sorted_by_id(
            scan_licenses(create_documents_df(spark, texts), *templates)
        )
    ]


def test_identifies_and_locates_each_template(spark):
    prefix = generate_text(1, 40, "bb") + " \U0001f600 "
    texts = [
        f"{prefix}{template.text}\n{generate_text(2, 40)}" for template in TEMPLATES
    ]
    for template, text, (match,) in zip(
        TEMPLATES, texts, scan(spark, texts), strict=True
    ):
        assert (match.license, match.coverage) == (template.license, 1.0)
        assert text[match.start : match.end] == template.text.rstrip("./")
        assert match.spans == [(match.start, match.end)]


def test_ignores_case_comment_markers_and_smart_quotes(spark):
    commented = "\n".join(
        f" * {line}" for line in MIT.upper().replace('"', "”").splitlines()
    )
    assert [
        (match.license, match.coverage) for match in scan(spark, [commented])[0]
    ] == [("MIT", 1.0)]


def test_coverage_and_spans_match_words_retained_after_edits(spark):
    words = re.findall(r"\w+", MIT)
    texts = []
    retained_words = []
    for seed in range(20):
        rng = random.Random(seed)
        edits = {
            i: rng.choice(["", "zzz", f"zzz yyy {words[i]}"])
            for i in rng.sample(range(6, 155, 6), 15)
        }
        edited = " ".join(edits.get(i, word) for i, word in enumerate(words))
        texts.append(f"{generate_text(seed, 30)} {edited} {generate_text(seed, 9)}")
        retained_words.append(
            [word for word in edited.split() if word not in ("zzz", "yyy")]
        )
    for text, expected_words, (match,) in zip(
        texts, retained_words, scan(spark, texts), strict=True
    ):
        assert (
            " ".join(text[start:end] for start, end in match.spans).split()
            == expected_words
        )
        assert match.coverage == len(expected_words) / len(words)


def test_finds_all_notices_in_long_text_in_order(spark):
    text = (
        f"{APACHE} {generate_text(1, 150_000)} "
        + "All rights reserved. " * 900
        + "Licensed under CC BY-NC 4.0"
    )
    names = [match.license for match in scan(spark, [text])[0]]
    assert names == ["Apache-2.0", *["All-Rights-Reserved"] * 900, "CC-BY-NC-4.0"]


def test_no_matches_for_fragments_unknown_licenses_or_edge_cases(spark):
    texts = [
        *build_sample_texts(),
        MIT[:400],
        "Released under the Zlib License.",
        "All rights",
        "reserved.",
    ]
    assert not any(scan(spark, texts))


def test_accepts_custom_templates_unless_too_short_to_fingerprint(spark):
    custom_template = Template("House", "Nur für den Gebrauch im Hause bestimmt")
    assert [
        match.license
        for match in scan(
            spark, [f"{MIT} {custom_template.text}"], [custom_template, custom_template]
        )[0]
    ] == ["House"]
    with pytest.raises(ValueError, match="at least 15"):
        scan(spark, [], [Template("Short", "MIT License")])


def test_detects_sample_data_licenses_without_false_positives(spark):
    notices = {
        "GPL-3.0": "GNU General Public License, version 3",
        "MIT": "the MIT License",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "All-Rights-Reserved": "All rights reserved",
    }
    folder = get_data_folder("sf0.01")
    licenses_by_doc = {
        doc["doc_id"]: [name for name in notices if notices[name] in doc["text"]]
        for doc in sample_rows(folder)
    }
    expected = [
        (doc_id, name)
        for doc_id, names in licenses_by_doc.items()
        for name in names or [None]
    ]
    assert_rows_equal(
        detect_document_licenses(spark, folder).select("doc_id", "license"), expected
    )
