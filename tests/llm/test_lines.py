import random
from collections import defaultdict

import pytest

from saltveil.llm.lines import apply_bitmaps, build_keep_bitmaps
from saltveil.llm.queries import repeated_lines
from saltveil.plans.frames import literal_frame
from tests.datasets import sha256
from tests.llm.corpus import (
    create_documents_df,
    lower,
    build_sample_texts,
    sample_rows,
    write_documents,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    get_data_folder,
    get_query_plan,
    settings,
)


def reference_deduplicate_lines(
    rows: list[tuple],
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
) -> list[tuple]:
    locations_by_line, result = defaultdict(list), []
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        for position, line in enumerate((text or "").split("\n")):
            locations_by_line[lower(line).strip(" \t\n\x0b\x0c\r")].append(
                (doc_id, text, position)
            )
    repeated = [
        locations
        for line, locations in locations_by_line.items()
        if len(line) >= min_length
        and len({loc[:2] for loc in locations}) >= min_documents
    ]
    dropped_locations = {
        loc for locations in repeated for loc in locations[keep_first:]
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, text, position) not in dropped_locations
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"min_documents": 2, "keep_first": True},
        {"min_documents": 3, "min_length": 2},
    ],
)
def test_matches_reference_on_frequent_rare_and_edge_case_lines(spark, options):
    rng = random.Random(0)
    variants = ["Menu", " menu\r", "\x0bMENU\t", "menu ", "É", "é", "", " "]
    lines = [
        [
            rng.choice([rng.choice(variants), f"line {rng.randrange(500)}"])
            for _ in range(n % 30)
        ]
        for n in range(600)
    ]
    rows = list(
        enumerate(
            [
                *map("\n".join, lines),
                *build_sample_texts(),
                "only here\n" * 3000,
                "menu\nkept\n" * 20_000,
            ]
        )
    )
    rows += [(None, "Menu\nno id"), *[(-1, "one document\nmenu")] * 12]
    docs_df = literal_frame(spark, rows, "doc_id long, text string")
    with settings(spark, NO_BROADCAST_CONF):
        assert_rows_equal(
            apply_bitmaps(docs_df, build_keep_bitmaps(docs_df, **options)),
            reference_deduplicate_lines(rows, **options),
        )


def test_bitmaps_are_run_length_encoded_using_range_partitioning_and_no_python_udfs(
    spark,
):
    docs_df = create_documents_df(spark, ["a\nb\nx\nx\nc", "x", "untouched"])
    bitmaps_df = build_keep_bitmaps(docs_df, min_documents=2)
    assert {row.document.id: row.keep for row in bitmaps_df.collect()} == {
        0: [(0, 2), (4, 1)],
        1: [],
    }
    plan = get_query_plan(apply_bitmaps(docs_df, bitmaps_df))
    assert "rangepartitioning" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Pandas")
    )


def test_returns_digest_of_deduplicated_text_for_sample_data_and_edge_cases(
    spark, tmp_path
):
    rows = list(
        enumerate(
            [
                *[doc["text"] for doc in sample_rows(get_data_folder("sf0.01"))],
                *build_sample_texts(),
            ]
        )
    )
    folder = write_documents(spark, tmp_path, [(*row, None, None) for row in rows])
    expected = reference_deduplicate_lines(rows)
    assert_rows_equal(
        repeated_lines(spark, folder),
        [
            (doc_id, num_lines, num_dropped, sha256(text or ""))
            for doc_id, text, num_lines, num_dropped in expected
        ],
    )
