"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    if not records:
        return (
            spark.range(0)
            .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct])
            .limit(0)
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def with_labels(rows: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify each row's source in a union."""
    return rows.select(
        *[F.lit(value).alias(name) for name, value in labels.items()], "*"
    )
