"""Database constraint checks as queries. Each returns its violations, so an empty result means it passed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltveil.errors import ConstraintViolationError
from saltveil.functions.columns import any_null, top_level
from saltveil.functions.dates import parse_iso_date
from saltveil.model.tables import TableSpec
from saltveil.plans.frames import with_labels, union_all


def cast_declared_columns(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Return expressions that select each ``spec`` column from ``df`` by name and cast it to its declared type.

    Values that cannot be cast become null, because a cast error would expose the raw value in its message.
    """
    source_types = dict(df.dtypes)

    def cast_column(column: str, data_type: str) -> Column:
        if (source_types.get(column), data_type) == ("string", "date"):
            return parse_iso_date(top_level(column))
        return (top_level(column) if column in source_types else F.lit(None)).try_cast(
            data_type
        )

    return {
        column: cast_column(column, data_type)
        for column, data_type in spec.columns.items()
    }


def null_violations(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return the required columns that contain nulls, with their null count and the total row count."""
    null_counts = [
        F.count_if(top_level(column).isNull()).alias(column) for column in required
    ]
    counts = df.agg(F.count("*").alias("checked_rows"), *null_counts)
    per_column = counts.unpivot("checked_rows", None, "column_name", "null_rows")
    return per_column.filter("null_rows > 0").select(
        "column_name", "null_rows", "checked_rows"
    )


def key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null or are duplicated, with their row counts."""
    key_counts = df.groupBy(*map(top_level, key_columns)).agg(
        F.count("*").alias("row_count")
    )
    reason = F.when(any_null(key_columns), "null_key").when(
        F.col("row_count") > 1, "repeated"
    )
    return key_counts.withColumn("reason", reason).filter("reason IS NOT NULL")


def foreign_key_violations(
    child: DataFrame, parent: DataFrame, column: str
) -> DataFrame:
    """Return the non-null values of ``column`` missing from the parent, with their child row counts.

    Child rows are aggregated before the join, so each foreign key value contributes only one row.
    """
    reference_counts = (
        child.filter(top_level(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("child_rows"))
    )
    return reference_counts.join(
        parent.select(column), column, "left_anti"
    ).withColumnRenamed(column, "missing_id")


def domain_violations(
    df: DataFrame, key_columns: Sequence[str], column: str, allowed: Sequence[str]
) -> DataFrame:
    """Return the rows whose value has no exact match in ``allowed``. Nulls are handled by ``null_violations``."""
    return df.filter(~top_level(column).isin(*allowed)).select(*key_columns, column)


def require_primary_keys_and_not_null(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]
) -> None:
    """Raise ``ConstraintViolationError`` if any table violates a NOT NULL or primary key constraint."""
    checks = {}
    for name, spec in specs.items():
        checks[f"{name} has rows that lack a required value"] = tables[name].filter(
            any_null(spec.required)
        )
        if spec.key:
            checks[f"{name} has null or repeated keys"] = key_violations(
                tables[name], spec.key
            )
    require_no_violations(checks)


def require_foreign_keys(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]
) -> None:
    """Raise ``ConstraintViolationError`` if any foreign key has no matching parent row."""
    require_no_violations(
        {
            f"{name}.{column} has values that {parent} lacks": foreign_key_violations(
                tables[name], tables[parent], column
            )
            for name, spec in specs.items()
            for column, parent in spec.parents.items()
        }
    )


def require_no_violations(checks: Mapping[str, DataFrame]) -> None:
    """Raise ``ConstraintViolationError`` if any named check returns rows. All checks are counted in one job."""
    if not checks:
        return
    counts = union_all(
        with_labels(violations.groupBy().count(), problem=problem)
        for problem, violations in checks.items()
    )
    failures = [f"{problem} ({count})" for problem, count in counts.collect() if count]
    if failures:
        raise ConstraintViolationError("; ".join(failures))
