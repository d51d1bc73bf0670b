"""Small test corpora. All texts are synthetic, and the edge cases are malformed on purpose."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from saltveil.plans.frames import literal_frame

DOCUMENTS = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": ["ta", "ri", "mo", "ne", "ku", "sa"],
    "bb": ["sch", "ü", "ein", "pf", "ung"],
    "cc": ["é", "oi", "ça", "eau"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "a",
    "One two",
    "ONE\ttwo ",
    "ÄÖ İ ß äö",
    "no break space\x1c\x85here",
    "12 34 ### $$$ <>|",
    "\U0001f600\U0001f600 日本語のテキスト é",
    "nul\x00 nul\x00\x00 nul",
    "it's we'll  I'M\n\n  they've   \n",
    "same line\nsame line\n\n \nSame line\r\nsame line",
    "again and " * 400,
    "x" * 70_000,
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + ("\n" if rng.random() < 0.05 else " ") for word in words
    ).strip()


def build_sample_texts() -> list[str | None]:
    """Return the edge cases, generated texts of varying length (one very long), and duplicates."""
    generated = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate(
            [3, 4, 5, 6, 7, 8, 9, 19, 20, 60, 300, 120_000]
        )
    ]
    return [*EDGE_CASE_TEXTS, *generated, *generated[8:10]]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return literal_frame(spark, enumerate(texts), "doc_id long, text string")


def write_documents(spark: SparkSession, folder: Path, rows: Iterable[Sequence]) -> str:
    pq.write_table(
        literal_frame(spark, rows, DOCUMENTS).toArrow(), folder / "documents.parquet"
    )
    return str(folder)


def sample_rows(folder: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
