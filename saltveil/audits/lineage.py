"""Column and table lineage through nested draft views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltveil.functions.columns import any_of, first_matching_label
from saltveil.model.catalog import (
    BASE_TABLE,
    COLUMN_KEY,
    CURATED_SCHEMA,
    NOT_SENSITIVE,
    PRIVATE_SCHEMA,
    RAW_SCHEMA,
    TABLE_KEY,
)
from saltveil.model.policy import TREATMENTS
from saltveil.model.shop import FORBIDDEN_COLUMNS
from saltveil.operators.graph import shortest_paths
from saltveil.plans.joins import (
    join_lookup,
    join_with_partitions,
    repartition_by_keys,
    partitions_for_tables,
)

CURATED_COLUMN_KEY = ["database_id", "view_name", "view_column"]


def _node(*names: str) -> Column:
    """Build a struct that identifies a table or column node, using the catalog's field names."""
    return F.struct(
        *[
            F.col(name).alias(field)
            for name, field in zip(("database_id", *names), COLUMN_KEY)
        ]
    )


def _build_column_edges(views: DataFrame) -> DataFrame:
    return views.select(
        _node("view_schema", "view_name", "view_column").alias("source"),
        _node("source_schema", "source_table", "source_column").alias("target"),
        (F.col("treatment") == "keep").alias("marked"),
        "treatment",
    )


def _curated_paths(edges: DataFrame) -> DataFrame:
    return shortest_paths(edges, F.col("source.table_schema") == CURATED_SCHEMA)


def _select_origin_columns(paths: DataFrame, *extra_exprs: str) -> DataFrame:
    return paths.selectExpr(
        "origin.database_id",
        "origin.table_name AS view_name",
        "origin.column_name AS view_column",
        *extra_exprs,
    )


def _base_column_exprs(node: str) -> list[str]:
    aliases = {
        "table_schema": "base_schema",
        "table_name": "base_table",
        "column_name": "base_column",
    }
    return [f"{node}.{field} AS {alias}" for field, alias in aliases.items()]


def column_lineage(views: DataFrame, catalog: DataFrame) -> DataFrame:
    """Trace each curated column to its base columns through any number of nested views.

    ``in_clear`` is true if at least one path leaves the value unmasked. ``leaks`` is true if the base
    column is also labelled as sensitive, regardless of the curated column's name.
    """
    return _resolve_base_columns(_curated_paths(_build_column_edges(views)), catalog)


def _resolve_base_columns(paths: DataFrame, catalog: DataFrame) -> DataFrame:
    base_columns = catalog.filter(F.col("table_type") == BASE_TABLE).select(
        F.struct(*COLUMN_KEY).alias("target"), "sensitivity"
    )
    return _select_origin_columns(
        join_lookup(
            paths,
            base_columns,
            "target",
            spread_by=["origin"],
            partitions=partitions_for_tables(paths, base_columns),
        ),
        *_base_column_exprs("target"),
        "hops",
        "marked AS in_clear",
        "sensitivity",
        f"marked AND coalesce(sensitivity <> '{NOT_SENSITIVE}', false) AS leaks",
    )


def drafted_policies(views: DataFrame, catalog: DataFrame) -> DataFrame:
    """Derive a masking policy on the base table of each draft curated view.

    ``keep``, ``hash`` and ``length`` list base columns, and ``outputs`` has each view column's ``name``,
    ``treatment`` and base ``column``. ``status`` is the first of these that applies, otherwise ``ready``:

    * ``drift``: a column does not resolve to an existing base column.
    * ``leak``: a sensitive or forbidden column, or the salt, is exposed unmasked.
    * ``unsupported``: multiple base tables, an unknown treatment, or a column that is derived from
      multiple columns or masked twice.
    * ``needs_review``: a column with no sensitivity label is exposed unmasked.
    """
    edges = _build_column_edges(views)
    paths = _curated_paths(edges)
    partitions = partitions_for_tables(paths, views)

    # A column's treatment is the first step other than "keep", going upstream from the curated view.
    masking_nodes = edges.filter("NOT marked").select(
        F.col("source").alias("target"), "treatment"
    )
    masking_nodes = repartition_by_keys(
        masking_nodes, ["target"], partitions
    ).distinct()
    curated_steps = masking_nodes.filter(
        F.col("target.table_schema") == CURATED_SCHEMA
    ).withColumnRenamed("target", "origin")
    upstream_steps = join_lookup(
        paths, masking_nodes, "target", spread_by=["origin"], partitions=partitions
    ).drop("hops")
    steps = curated_steps.withColumns(
        {"target": F.col("origin"), "marked": F.lit(True)}
    ).unionByName(upstream_steps)
    step = F.struct("target", "treatment")
    column_steps = repartition_by_keys(
        _select_origin_columns(steps, "target", "treatment", "marked"),
        CURATED_COLUMN_KEY,
        partitions,
    )
    masks = column_steps.groupBy(*CURATED_COLUMN_KEY).agg(
        F.collect_set(F.when(F.col("marked"), F.col("treatment"))).alias("mask"),
        (F.min(step) != F.max(step)).alias("twice"),
    )

    is_private = F.col("base_schema") == PRIVATE_SCHEMA
    sources = _resolve_base_columns(paths, catalog).filter(
        F.col("in_clear") | ~is_private
    )
    draft_columns = views.filter(F.col("view_schema") == CURATED_SCHEMA).select(
        *CURATED_COLUMN_KEY
    )
    columns = repartition_by_keys(
        draft_columns, CURATED_COLUMN_KEY, partitions
    ).distinct()
    for details in (sources, masks):
        columns = join_with_partitions(
            columns, details, CURATED_COLUMN_KEY, "left", partitions
        )
    columns = columns.withColumn("mask", F.explode_outer("mask"))

    treatment = F.when(F.col("in_clear"), "keep").otherwise(F.col("mask"))
    is_forbidden = any_of(
        (F.col("base_table") == t) & (F.col("base_column") == c)
        for t, c in FORBIDDEN_COLUMNS
    )
    base_table = F.when(
        F.col("base_table").isNotNull(), F.struct("base_schema", "base_table")
    )
    output = F.struct(
        F.col("view_column").alias("name"),
        treatment.alias("treatment"),
        F.col("base_column").alias("column"),
    )
    has_unsupported_mask = F.bool_or(F.col("twice") | ~treatment.isin(*TREATMENTS))
    has_multi_source_column = F.size(F.collect_set(output)) > F.size(
        F.collect_set("view_column")
    )
    status_conditions = {
        "drift": F.bool_or(F.col("base_column").isNull()),
        "leak": F.bool_or(
            F.col("leaks") | (F.col("in_clear") & (is_private | is_forbidden))
        ),
        "unsupported": (F.min(base_table) != F.max(base_table))
        | has_multi_source_column
        | has_unsupported_mask,
        "needs_review": F.bool_or(F.col("in_clear") & F.col("sensitivity").isNull()),
        "ready": F.lit(True),
    }
    treatment_aggs = [
        F.array_sort(F.collect_set(F.when(treatment == t, F.col("base_column")))).alias(
            t
        )
        for t in TREATMENTS
    ]
    view_key = ["database_id", "view_name"]
    policies = (
        repartition_by_keys(columns, view_key, partitions)
        .groupBy(*view_key)
        .agg(
            F.min(base_table).alias("base"),
            *treatment_aggs,
            F.array_sort(F.collect_set(output)).alias("outputs"),
            first_matching_label(status_conditions).alias("status"),
        )
    )
    return policies.select(
        "database_id", "view_name", "base.*", *TREATMENTS, "outputs", "status"
    )


def find_view_exposures(
    views: DataFrame, catalog: DataFrame, privileges: DataFrame
) -> DataFrame:
    """Find sensitive base columns that a role can read unmasked through an existing view in any schema.

    ``privileges`` is the role's ``effective_privileges``. A view runs with its owner's privileges, so one
    grant on a reporting view is enough to expose data, and auditing base table grants would miss it.
    """
    view_columns = catalog.filter(F.col("table_type") != BASE_TABLE).select(*COLUMN_KEY)
    selectable_tables = (
        privileges.filter("privilege_type = 'SELECT'").select(*TABLE_KEY).distinct()
    )
    readable_columns = join_lookup(
        view_columns,
        selectable_tables,
        TABLE_KEY,
        "left_semi",
        spread_by=["column_name"],
    )
    sensitive_columns = catalog.filter(
        (F.col("table_type") == BASE_TABLE) & (F.col("sensitivity") != NOT_SENSITIVE)
    )

    # Few columns are sensitive, so start from them and traverse downstream to the views that read them.
    unmasked_edges = (
        _build_column_edges(views)
        .filter("marked")
        .selectExpr("target AS source", "source AS target", "marked")
    )
    start_nodes = sensitive_columns.select(
        F.struct(*COLUMN_KEY).alias("source"), "sensitivity"
    )
    paths = shortest_paths(unmasked_edges, start_nodes)
    readable_nodes = readable_columns.select(F.struct(*COLUMN_KEY).alias("target"))
    exposures = join_lookup(
        paths, readable_nodes, "target", "left_semi", spread_by=["origin"]
    )
    return join_lookup(
        exposures,
        start_nodes.toDF("origin", "sensitivity"),
        "origin",
        spread_by=["target"],
    ).selectExpr(
        "target.database_id",
        "target.table_schema AS view_schema",
        "target.table_name AS view_name",
        "target.column_name AS view_column",
        *_base_column_exprs("origin"),
        "sensitivity",
    )


def cascade_impact(views: DataFrame, schema: str = RAW_SCHEMA) -> DataFrame:
    """Find the views in other schemas that a cascading drop of ``schema`` would remove.

    Returns each view's minimum ``hops`` to the schema and the number of ``tables`` it depends on there.
    """
    edges = views.filter(F.col("view_schema") != schema).select(
        _node("source_schema", "source_table").alias("source"),
        _node("view_schema", "view_name").alias("target"),
        F.lit(True).alias("marked"),
    )
    dependent_views = shortest_paths(
        edges, F.col("source.table_schema") == schema
    ).selectExpr(
        "target.database_id",
        "target.table_schema AS view_schema",
        "target.table_name AS view_name",
        "hops",
    )
    per_view = dependent_views.groupBy("database_id", "view_schema", "view_name")
    return per_view.agg(F.min("hops").alias("hops"), F.count("*").alias("tables"))
