"""Publish masked tables: check for schema drift, backfill salts, stage, audit, then promote."""

from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.audits.leaks import count_leaked_cells, extract_sensitive_values
from saltveil.audits.pseudonyms import build_hash_lookup, count_inconsistent_hashes
from saltveil.errors import AuditFailedError
from saltveil.functions.columns import any_null, top_level
from saltveil.functions.hashing import HASH_DIGITS, is_hex
from saltveil.functions.text import may_contain_strings
from saltveil.jobs.deployment import Deployment, record_policy, restore_policy
from saltveil.model.policy import KEEP, SALT, Policy
from saltveil.model.shop import CONTACT_COLUMNS, FORBIDDEN_COLUMNS, SHOP_POLICIES
from saltveil.operators.changes import changelog_table_name
from saltveil.operators.constraints import null_violations
from saltveil.operators.masking import curate, entity_ids, require_policy_columns
from saltveil.plans.concurrency import run_concurrently
from saltveil.plans.frames import with_labels, literal_frame, union_all
from saltveil.plans.scratch import Scratch
from saltveil.sources.extracts import read_shop
from saltveil.sources.filesystem import OwnedFolder, write_parquet
from saltveil.sources.zone import Snapshot

AUDIT_REPORT = "publish_audits"
FORBIDDEN_COLUMN = "forbidden_column"
INCONSISTENT_HASH = "inconsistent_hash"
MALFORMED_HASH = "malformed_hash"
MISSING_VALUE = "missing_value"
RAW_VALUE = "raw_value"


class Finding(NamedTuple):
    """The result of one check on one column."""

    table_name: str
    column_name: str
    check: str
    violations: int


def violations(findings: Iterable[Finding], check: str | None = None) -> int:
    return sum(
        finding.violations for finding in findings if check in (None, finding.check)
    )


def audit_masked(
    tables: Mapping[str, DataFrame],
    policies: Mapping[str, Policy],
    sensitive: DataFrame | None = None,
    forbidden_columns: Iterable[tuple[str, str]] = FORBIDDEN_COLUMNS,
) -> list[Finding]:
    """Validate the columns, hashes and required values of written tables in a single Spark query.

    A column is forbidden if it is in ``forbidden_columns``, is the salt, or is not in the table's policy.
    If ``sensitive`` is given, unmasked columns are also scanned for exact matches, including nested strings.
    """
    denylist = set(forbidden_columns)
    findings, scans, leak_scan_targets = [], [], []
    for name, df in tables.items():
        policy = policies[name]
        for column in df.columns:
            is_allowed = (
                column in policy.outputs
                and column != SALT
                and (name, column) not in denylist
            )
            findings.append(
                Finding(name, column, FORBIDDEN_COLUMN, int(not is_allowed))
            )
        for column in [output.name for output in policy.hashes]:
            malformed = df.agg(
                F.count_if(~is_hex(top_level(column), HASH_DIGITS)).alias("violations")
            )
            scans.append(
                with_labels(
                    malformed, table_name=name, column_name=column, check=MALFORMED_HASH
                )
            )
        if policy.required:
            # Filter first so Parquet null-count statistics can skip row groups with no nulls.
            nulls = null_violations(
                df.filter(any_null(policy.required)), policy.required
            )
            counts = nulls.selectExpr("column_name", "null_rows AS violations")
            scans.append(with_labels(counts, table_name=name, check=MISSING_VALUE))
        unmasked_columns = {output.name for output in policy.treated(KEEP)}
        text_columns = [
            field.name
            for field in df.schema
            if field.name in unmasked_columns and may_contain_strings(field.dataType)
        ]
        if text_columns:
            leak_scan_targets.append((name, df, text_columns))

    if sensitive is not None and leak_scan_targets:
        leaks = count_leaked_cells(leak_scan_targets, sensitive).withColumnRenamed(
            "leaked_cells", "violations"
        )
        scans.append(with_labels(leaks, check=RAW_VALUE).select(*Finding._fields))
    return findings + (
        [Finding(**row.asDict()) for row in union_all(scans).collect()] if scans else []
    )


class Release:
    """A set of tables to mask, stage, audit and promote to the curated zone.

    Tables are staged in the private location, so a table that fails its audit is never exposed to
    analysts. When used as a context manager, unpromoted files are deleted on exit.
    """

    def __init__(
        self,
        deployment: Deployment,
        tables: Mapping[str, DataFrame],
        policies: Mapping[str, Policy],
    ):
        for name, df in tables.items():
            require_policy_columns(name, df, policies[name])
        self.deployment = deployment
        self.tables = dict(tables)
        self.policies = {name: policies[name] for name in tables}
        self.staged: dict[str, DataFrame] = {}
        self._folders: dict[str, OwnedFolder] = {}
        self._passed: set[str] = set()

    def __enter__(self) -> "Release":
        return self

    def __exit__(self, *_: object) -> None:
        for folder in self._folders.values():
            folder.remove()

    def backfill_salts(self) -> None:
        """Ensure every entity to be hashed has a salt, so none is dropped during masking."""
        hash_policies = {
            name: policy for name, policy in self.policies.items() if policy.hashes
        }
        for store in sorted({policy.store for policy in hash_policies.values()}):
            ids = [
                entity_ids(self.tables[name], policy)
                for name, policy in hash_policies.items()
                if policy.store == store
            ]
            self.deployment.salts(store).backfill(union_all(ids))

    def stage(self, name: str) -> int:
        """Write one masked table to staging and return its row count."""
        policy = self.policies[name]
        masked = curate(self.tables[name], policy, self._salts(policy), name)
        if policy.cluster_by:
            cluster_columns = [top_level(column) for column in policy.cluster_by]
            masked = masked.repartitionByRange(*cluster_columns).sortWithinPartitions(
                *cluster_columns
            )
        folder = self._folders[name] = OwnedFolder(self.deployment.staging)
        self._passed.clear()
        metrics = write_parquet(masked, folder, {"written": F.count("*")})
        # Infer the schema from the files so the audit validates what was actually written.
        self.staged[name] = self.deployment.spark.read.parquet(str(folder.location))
        return metrics["written"]

    def stage_all(self, add_salts: bool = False) -> dict[str, int]:
        """Stage all tables and return their row counts. Tables without hashes do not wait for the salt backfill."""
        row_counts: dict[str, int] = {}

        def stage_group(has_hashes: bool) -> None:
            if has_hashes and add_salts:
                self.backfill_salts()
            names = [
                name
                for name in self.tables
                if bool(self.policies[name].hashes) == has_hashes
            ]
            counts = run_concurrently(
                self.deployment.spark, *[partial(self.stage, name) for name in names]
            )
            row_counts.update(zip(names, counts, strict=True))

        run_concurrently(
            self.deployment.spark,
            partial(stage_group, True),
            partial(stage_group, False),
        )
        return row_counts

    def audit(self, sensitive: DataFrame | None = None) -> list[Finding]:
        findings = (
            audit_masked(self.staged, self.policies, sensitive)
            + self._audit_shared_hashes()
        )
        record_audit(self.deployment, "staged", findings)
        self._passed = set(self.staged) - {
            finding.table_name for finding in findings if finding.violations
        }
        return findings

    def withdraw_failed(self) -> set[str]:
        """Exclude tables that did not pass the audit so the rest can be promoted. Returns the excluded names."""
        failed = set(self.tables) - self._passed
        self.tables = {
            name: df for name, df in self.tables.items() if name not in failed
        }
        return failed

    def promote(self) -> Snapshot:
        """Atomically promote all tables in the release to the curated zone."""
        if not self._passed.issuperset(self.tables):
            raise AuditFailedError(
                "only a release that is fully staged and has passed its audit can be promoted"
            )
        txn = self.deployment.curated.draft()
        for name in self.tables:
            txn.promote(name, self._folders[name], self.staged[name].schema)
            record_policy(txn, name, self.policies[name])
            # The table is fully replaced, so reset its changelog to let previously merged changes be replayed.
            txn.drop(changelog_table_name(name))
        return txn.commit()

    def roll_back(
        self, previous_snapshot: Snapshot, promoted_snapshot: Snapshot
    ) -> None:
        """Restore the previous tables, policies and changelogs, then delete the promoted files."""
        txn = self.deployment.curated.draft()
        for name in self.tables:
            txn.restore(name, previous_snapshot)
            txn.restore(changelog_table_name(name), previous_snapshot)
            restore_policy(txn, name, previous_snapshot)
        txn.commit()
        for name in self.tables:
            self.deployment.curated.discard(name, promoted_snapshot)

    def _salts(self, policy: Policy) -> DataFrame | None:
        return self.deployment.salts(policy.store).read() if policy.hashes else None

    def _audit_shared_hashes(self) -> list[Finding]:
        """Check shared hashes for consistency. Ids come from the raw tables, since staged tables may omit them."""
        hash_mappings = []
        for name, staged_df in self.staged.items():
            for output in [
                output for output in self.policies[name].hashes if output.shared
            ]:
                hash_lookup = build_hash_lookup(
                    self.tables[name], output, self._salts(self.policies[name])
                ).select("hash", "id")
                hashes = (
                    staged_df.select(top_level(output.name).alias("hash"))
                    .dropna()
                    .distinct()
                )
                labels = {
                    "table_name": name,
                    "column_name": output.name,
                    "shared": output.shared,
                }
                hash_mappings.append(
                    with_labels(hashes.join(hash_lookup, "hash", "left"), **labels)
                )
        if not hash_mappings:
            return []
        with Scratch(self.deployment.spark) as scratch:
            counts = count_inconsistent_hashes(
                scratch.hold(union_all(hash_mappings))
            ).collect()
        return [Finding(check=INCONSISTENT_HASH, **row.asDict()) for row in counts]


def record_audit(deployment: Deployment, stage: str, findings: list[Finding]) -> None:
    """Append findings to the private audit report. Findings contain only names and counts."""
    schema = "table_name string, column_name string, check string, violations bigint"
    findings_df = with_labels(
        literal_frame(deployment.spark, findings, schema),
        zone=str(deployment.curated.root),
        stage=stage,
    )
    report_df = findings_df.withColumn("audited_at", F.current_timestamp()).coalesce(1)
    deployment.reports.update(lambda txn: txn.append(AUDIT_REPORT, report_df))


def require_audit_passed(findings: Iterable[Finding]) -> None:
    failures = [
        f"{f.table_name}.{f.column_name}: {f.check} ({f.violations})"
        for f in findings
        if f.violations
    ]
    if failures:
        raise AuditFailedError("; ".join(failures))


def publish(
    deployment: Deployment,
    tables: Mapping[str, DataFrame],
    policies: Mapping[str, Policy] = SHOP_POLICIES,
    *,
    add_salts: bool = True,
    sensitive: DataFrame | None = None,
) -> Snapshot:
    """Mask the raw ``tables`` and publish them atomically as a new version, raising on failure.

    An interrupted run is safe to retry: its stored salts are reused and its staged files are never
    visible to readers. If ``add_salts`` is false, rows for entities without a salt are dropped.
    """
    with Release(deployment, tables, policies) as release:
        release.stage_all(add_salts)
        require_audit_passed(release.audit(sensitive))
        return release.promote()


def publish_shop(
    deployment: Deployment, raw_path: str, *, add_salts: bool = True
) -> Snapshot:
    """Publish the four shop tables from a raw zone or extract directory without modifying the source.

    Publishing fails if an unmasked string equals any customer's name, email or phone number.
    """
    deployment.require_apart_from(raw_path)
    shop = read_shop(deployment.spark, raw_path)
    contacts = extract_sensitive_values((shop.customers, CONTACT_COLUMNS))
    return publish(deployment, shop.tables(), add_salts=add_salts, sensitive=contacts)
