import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F
from saltveil.functions.dates import parse_iso_date
from saltveil.plans.frames import literal_frame
from saltveil.sources.extracts import read_table
from tests.datasets import BAD_DATES, GOOD_DATES
from tests.support import assert_rows_equal


def test_parse_iso_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        *BAD_DATES,
        "2026-01-05 or later",
        "2026-01-05T00",
        "+2026-01-05",
        "２０２６-01-05",
        "1900-02-29",
    ]
    df = literal_frame(
        spark, [(text,) for text in GOOD_DATES + invalid_dates], "text string"
    )
    expected = [(text, date.fromisoformat(text.strip())) for text in GOOD_DATES] + [
        (text, None) for text in invalid_dates
    ]
    assert_rows_equal(df.select("text", parse_iso_date(F.col("text"))), expected)


# Synthetic customers with boundary IDs and edge-case values that a lossy extraction would alter.
STORED_CUSTOMERS = [
    (-(2**63), " Zoë ", "", "North ", date(1999, 12, 31), None),
    (0, "\U0001f600", "x" * 40_000, "", date(2024, 2, 29), ""),
    (5, "Ada", "ada@shop.test", "South", date(2025, 3, 30), "1"),
    (2**63 - 1, "Bo", "bo@shop.test", "South", date(2025, 10, 26), "2"),
]
