"""Gated rollout of user-supplied tables to the curated zone."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from saltveil.audits.lineage import drafted_policies
from saltveil.errors import PolicyError
from saltveil.jobs.deployment import Deployment
from saltveil.jobs.gate import build_gate_findings
from saltveil.jobs.publish import (
    RAW_VALUE,
    Finding,
    Release,
    audit_masked,
    record_audit,
    require_audit_passed,
    violations,
)
from saltveil.model.policy import Policy
from saltveil.plans.concurrency import run_concurrently
from saltveil.plans.frames import literal_frame
from saltveil.plans.scratch import Scratch
from saltveil.sources.exports import DatabaseExports
from saltveil.sources.zone import TABLE_NAME


class RolloutResult(NamedTuple):
    """The result of a rollout. ``outcome`` is ``drift``, ``leak``, ``not_approved`` or ``published``."""

    missing_columns: str | None
    staged_rows: int | None
    leaked_cells: int | None
    outcome: str
    published_rows: int = 0


def run_rollout(
    deployment: Deployment,
    name: str,
    df: DataFrame,
    policy: Policy,
    sensitive: DataFrame,
    approve: Callable[[list[Finding]], bool],
) -> RolloutResult:
    """Roll out one table: schema drift check, dry run, leak audit, approval, publish and post-publish audit.

    The rollout stops at the first failed step. ``approve`` is called with the findings of a successful
    dry run. Raw data and salts are not modified, so rows for entities without a salt are dropped.
    """
    missing_columns = policy.missing_from(df.columns)
    if missing_columns:
        return RolloutResult(",".join(missing_columns), None, None, "drift")

    previous_snapshot = deployment.curated.current()
    with Release(deployment, {name: df}, {name: policy}) as release:
        staged_rows = release.stage(name)
        findings = release.audit(sensitive)
        leaked_cells = violations(findings, RAW_VALUE)
        if violations(findings):
            return RolloutResult(None, staged_rows, leaked_cells, "leak")
        if not approve(findings):
            return RolloutResult(None, staged_rows, leaked_cells, "not_approved")
        promoted_snapshot = release.promote()

    published_df = promoted_snapshot.read(name)
    post_publish_findings = audit_masked(
        {name: published_df}, {name: policy}, sensitive
    )
    if violations(post_publish_findings):
        release.roll_back(previous_snapshot, promoted_snapshot)
    record_audit(deployment, "published", post_publish_findings)
    require_audit_passed(post_publish_findings)
    return RolloutResult(
        None, staged_rows, leaked_cells, "published", published_df.count()
    )


def publish_database(
    deployment: Deployment,
    exports: DatabaseExports,
    tables: Mapping[str, DataFrame],
    sensitive: DataFrame | None = None,
) -> DataFrame:
    """Derive draft policies from a database's views and publish via ``publish_drafts`` if the gate passes.

    Masking is ineffective if the curated role can read raw or private tables, or the curated schema has a
    forbidden column, so all ready drafts are then marked ``gate_failed``. Schema drift is checked per view.
    """
    findings = build_gate_findings(
        exports.catalog, exports.views, exports.grants, exports.members
    )
    drafts, gate_passed, entity_columns = run_concurrently(
        deployment.spark,
        lambda: Scratch(deployment.spark).hold(
            drafted_policies(exports.views, exports.catalog)
        ),
        findings.filter("check <> 'missing_columns'").isEmpty,
        exports.extracts.select("source", "entity_column").collect,
    )
    gated_drafts = (
        drafts if gate_passed else drafts.replace("ready", "gate_failed", "status")
    )
    return publish_drafts(
        deployment, gated_drafts, tables, sensitive, dict(entity_columns)
    )


def publish_drafts(
    deployment: Deployment,
    drafts: DataFrame,
    tables: Mapping[str, DataFrame],
    sensitive: DataFrame | None = None,
    entity_columns: Mapping[str, str | None] | None = None,
    salt_store: str = "customer_id",
) -> DataFrame:
    """Publish a database's ready drafts in a single commit, using the table and column names they define.

    Args:
        drafts: The materialized output of ``drafted_policies`` for the database.
        tables: The database's raw tables, keyed by ``<schema>.<table>``.
        entity_columns: Entity column per table, where it differs from the salt store name.
        salt_store: Name of the salt store shared by all tables.

    Returns:
        One row per draft with its ``published_rows`` and ``outcome``: ``published``, ``audit_failed``,
        ``no_data``, or the reason the draft is not ready.
    """
    source = F.concat_ws(".", "base_schema", "base_table")
    ready_drafts = drafts.withColumn("source", source).filter(
        (F.col("status") == "ready") & source.isin(*tables)
    )
    raw_tables, policies, outcomes = {}, {}, []
    # Collects only one row per table to publish.
    for draft in ready_drafts.collect():
        policy = _draft_to_policy(
            draft, (entity_columns or {}).get(draft.source, salt_store), salt_store
        )
        if policy is None:
            outcomes.append((draft.view_name, "unsupported", 0))
        elif policy.missing_from(tables[draft.source].columns):
            outcomes.append((draft.view_name, "drift", 0))
        else:
            raw_tables[draft.view_name], policies[draft.view_name] = (
                tables[draft.source],
                policy,
            )

    with Release(deployment, raw_tables, policies) as release:
        staged_counts = release.stage_all(add_salts=True)
        release.audit(sensitive)
        failed = release.withdraw_failed()
        release.promote()
    outcomes += [(name, "audit_failed", 0) for name in failed]
    outcomes += [
        (name, "published", row_count)
        for name, row_count in staged_counts.items()
        if name not in failed
    ]

    results = literal_frame(
        deployment.spark,
        outcomes,
        "view_name string, outcome string, published_rows bigint",
    )
    return drafts.join(results, "view_name", "left").select(
        "database_id",
        "view_name",
        "base_schema",
        "base_table",
        F.expr("coalesce(outcome, IF(status = 'ready', 'no_data', status)) AS outcome"),
        F.expr("coalesce(published_rows, 0) AS published_rows"),
    )


def _draft_to_policy(draft: Row, entity: str | None, salt_store: str) -> Policy | None:
    if not TABLE_NAME.fullmatch(draft.view_name):
        return None
    try:
        return Policy(named=draft.outputs, entity=entity, salts=salt_store)
    except PolicyError:
        return None
