"""Column expressions shared by the corpus operators. All of them run entirely in the JVM."""

from collections.abc import Callable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltveil.functions.columns import top_level

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(top_level(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on each lambda call."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def document_key(key: str, *content: Column) -> Column:
    """Build a null-safe join key that sorts by id and distinguishes documents with null or duplicate ids."""
    return F.struct(top_level(key).alias("id"), F.xxhash64(*content).alias("digest"))


def pack_row(df: DataFrame, blank: str | None = None) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's temporary columns.

    The column named by ``blank`` becomes a placeholder, which keeps its position without carrying its values.
    """
    return F.struct(
        *[
            F.lit(0).alias(name) if name == blank else top_level(name)
            for name in df.columns
        ]
    ).alias("row")


def unpack_row(df: DataFrame, extra_columns: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct into columns and add ``extra_columns``, replacing any with the same name."""
    columns = {name: F.col("row")[name] for name in df.schema["row"].dataType.names}
    by_name = {
        name.lower(): column.alias(name)
        for name, column in (*columns.items(), *extra_columns.items())
    }
    return df.select(*by_name.values())


def with_fields(df: DataFrame, struct: Column, names: Sequence[str]) -> DataFrame:
    """Add the named struct fields as top-level columns."""
    return df.withColumns({name: struct[name] for name in names})
