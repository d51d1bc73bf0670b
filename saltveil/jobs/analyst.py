"""Run analyst SQL queries against the published curated zone."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from saltveil.errors import StatementNotAllowedError, StorageError
from saltveil.sources.zone import Zone

# Leaf plan nodes that do not read from storage: literal or generated rows, and CTE references.
IN_MEMORY_PLAN_NODES = {
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}


def run_statement(spark: SparkSession, curated_path: str, statement: str) -> DataFrame:
    """Run one query, resolving unqualified table names to the latest version of the masked tables.

    The query runs in an isolated session, so it cannot see the caller's views. Commands, queries
    on file paths and queries on catalog tables outside the zone are rejected. This only guards against
    mistakes; to stop a malicious analyst, restrict their storage access to the curated zone.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    # Analysts should not have to know which join keys are skewed.
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    version = Zone(session, curated_path).current()
    if not version.tables:
        raise StorageError(f"nothing is published at {curated_path}")
    tables = {name: version.read(name) for name in version.tables}
    for name, df in tables.items():
        df.createTempView(name)

    # Only a query parses as a view body. Check this first, because ``sql`` executes commands eagerly.
    session._jsparkSession.sessionState().sqlParser().parsePlan(
        f"CREATE TEMPORARY VIEW answer AS\n{statement}"
    )
    result = session.sql(statement)
    allowed_indexes = [
        _get_file_index(source)
        for df in tables.values()
        for source in _get_plan_leaves(df)
    ]
    if not all(
        _is_allowed_source(source, allowed_indexes)
        for source in _get_plan_leaves(result)
    ):
        raise StatementNotAllowedError(
            "the statement reads a table outside the curated zone"
        )
    return result


def _get_plan_leaves(df: DataFrame) -> list[JavaObject]:
    """Return the optimized plan's leaf nodes. ``inputFiles`` would miss subqueries and non-file sources."""
    as_list = getattr(
        df.sparkSession._jvm, "scala.jdk.javaapi.CollectionConverters"
    ).asJava
    plan = df._jdf.queryExecution().optimizedPlan()
    return [
        leaf
        for subplan in (plan, *as_list(plan.subqueriesAll()))
        for leaf in as_list(subplan.collectLeaves())
    ]


def _get_file_index(source: JavaObject) -> JavaObject | None:
    """Return the source's file index, if any. Indexes compare by root paths, so no file listing is needed."""
    if (
        source.nodeName() == "LogicalRelation"
        and source.relation().getClass().getSimpleName() == "HadoopFsRelation"
    ):
        return source.relation().location()
    return None


def _is_allowed_source(
    source: JavaObject, allowed_indexes: list[JavaObject | None]
) -> bool:
    file_index = _get_file_index(source)
    return (
        source.nodeName() in IN_MEMORY_PLAN_NODES
        if file_index is None
        else any(map(file_index.equals, allowed_indexes))
    )
