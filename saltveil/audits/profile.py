"""Table profiling, the first step in writing a masking policy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from saltveil.analytics.sketches import distinct_sketch
from saltveil.functions.columns import top_level
from saltveil.model.tables import TableSpec


def describe_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each column's position, type, key membership and null count in a single table scan."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.array(*[F.count(top_level(column)) for column in df.columns]).alias("filled"),
    )
    per_column = counts.select(
        "row_count", F.posexplode("filled").alias("position", "filled_rows")
    )
    return per_column.select(
        _lookup_by_position(df.columns).alias("column_name"),
        (F.col("position") + 1).alias("ordinal_position"),
        _lookup_by_position([data_type for _, data_type in df.dtypes]).alias(
            "data_type"
        ),
        _lookup_by_position([column in spec.key for column in df.columns]).alias(
            "is_key"
        ),
        _lookup_by_position([spec.parents.get(column) for column in df.columns])
        .cast("string")
        .alias("parent_table"),
        "row_count",
        (F.col("row_count") - F.col("filled_rows")).alias("null_count"),
    )


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return non-null and approximate distinct counts per atomic column. Similar counts suggest an identifier."""
    atomic_columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    metrics = [
        F.struct(
            F.count(column).alias("filled_rows"),
            F.hll_sketch_estimate(distinct_sketch(column)).alias("distinct_values"),
        )
        for column in map(top_level, atomic_columns)
    ]
    per_column = df.agg(F.array(*metrics).alias("all")).select(
        F.posexplode("all").alias("position", "measures")
    )
    return per_column.select(
        _lookup_by_position(atomic_columns).alias("column_name"), "measures.*"
    )


def _lookup_by_position(values: list) -> Column:
    return F.lit(values)[F.col("position")]


def profile_foreign_key(
    child: DataFrame, parent: DataFrame, join_key: str
) -> DataFrame:
    """Return a one-row summary of unmatched rows and fan-out for a foreign key join."""
    child_counts = child.groupBy(join_key).agg(F.count("*").alias("children"))
    joined = parent.select(join_key, F.lit(True).alias("is_parent")).join(
        child_counts, join_key, "full"
    )
    has_parent = F.col("is_parent").isNotNull()
    num_children = F.coalesce("children", F.lit(0))
    summary = joined.agg(
        F.count_if(has_parent).alias("parent_rows"),
        F.sum(num_children).alias("child_rows"),
        F.sum(F.when(~has_parent, num_children)).alias("orphan_rows"),
        F.count_if(has_parent & (num_children == 0)).alias("childless_parents"),
        F.max(F.when(has_parent, num_children)).alias("max_children"),
        F.avg(F.when(has_parent, num_children)).alias("mean_children"),
    )
    return summary.fillna(0, ["child_rows", "orphan_rows"])
