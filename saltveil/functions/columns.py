"""Helpers for building expressions over columns whose names are only known at runtime."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_level(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are not parsed as struct field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(names: Iterable[str]) -> Column:
    return any_of(top_level(name).isNull() for name in names)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )


def concat_sorted_distinct(values: Column) -> Column:
    """Aggregate distinct strings into a sorted, comma-separated string, or null if there are none."""
    distinct_values = F.array_sort(F.collect_set(values))
    return F.when(F.size(distinct_values) > 0, F.array_join(distinct_values, ","))
