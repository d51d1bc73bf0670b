"""Resolve conflicts between batches that claim the same keys, as if they were applied sequentially.

A batch is admitted unless an earlier admitted batch claimed one of its keys. A rejected batch reserves
no keys, so one decision can depend on a whole chain of earlier decisions.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltveil.operators.graph import connected_components
from saltveil.operators.ranking import with_sequential_id
from saltveil.plans.frames import union_all
from saltveil.plans.joins import join_lookup
from saltveil.plans.scratch import Scratch

# A parallel pass that resolves less than this fraction of the claims indicates long conflict chains.
MIN_PROGRESS_RATIO = 0.25
# Maximum claims a task processes per connected component, which bounds the keys it holds in memory.
MOST_WALKED_CLAIMS = 1_000_000


def find_conflicting_batches(claims: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``batch`` numbers to reject, given distinct claims with columns ``batch`` and ``key``.

    Only keys claimed by multiple batches matter. Each parallel pass admits every batch that is the earliest
    for all of its keys, which also resolves contention on hot keys. Passes repeat while they make enough progress.
    The remaining conflict chains are resolved sequentially within each connected component.
    If a component is too large for one task, only its earliest batches are, since they do not depend on later ones.
    The remainder goes back to the parallel passes, after which its components are recomputed.
    """
    contested_keys = claims.groupBy("key").count().where("count > 1").select("key")
    pending, metrics = scratch.measure(
        join_lookup(claims, contested_keys, "key", "left_semi", spread_by=["batch"]),
        claims=F.count("*"),
    )
    rejected_dfs = [pending.select("batch").limit(0)]
    stalled = False
    with Scratch(claims.sparkSession) as pass_scratch:
        while previous_count := metrics["claims"]:
            decisions = (
                _resolve_earliest_batches(pending, pass_scratch)
                if stalled
                else _build_admission_decisions(
                    pending, _find_unblocked_batches(pending)
                )
            )
            resolved = scratch.hold(decisions)
            rejected_dfs.append(resolved.where("rejected").select("batch"))
            pending, metrics = pass_scratch.measure(
                join_lookup(pending, resolved, "batch", "left_anti", spread_by=["key"]),
                claims=F.count("*"),
            )
            pass_scratch.keep_only(pending)
            stalled = (
                not stalled
                and previous_count - metrics["claims"]
                < MIN_PROGRESS_RATIO * previous_count
            )
    return union_all(rejected_dfs)


def resolve_small_components(claims: DataFrame) -> DataFrame:
    """Return the batches to reject, assuming each connected component fits in one task."""
    return _walk(_with_component_id(claims))


def _walk(claims: DataFrame) -> DataFrame:
    """Return the batches to reject by streaming sorted claims, holding one component's keys in memory at a time."""

    def find_rejected_batches(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rejected = []
        for _, component_claims in groupby(
            (claim for pdf in pdfs for claim in pdf.itertuples(False)), itemgetter(0)
        ):
            reserved_keys = set()
            for batch, batch_claims in groupby(component_claims, itemgetter(1)):
                keys = {key for _, _, key in batch_claims}
                if reserved_keys.isdisjoint(keys):
                    reserved_keys |= keys
                else:
                    rejected.append(batch)
            if len(rejected) >= MOST_WALKED_CLAIMS:
                yield pd.DataFrame({"batch": rejected}, dtype="int64")
                rejected = []
        yield pd.DataFrame({"batch": rejected}, dtype="int64")

    sorted_claims = (
        claims.select("chain", "batch", "key")
        .repartition("chain")
        .sortWithinPartitions("chain", "batch")
    )
    return sorted_claims.mapInPandas(
        find_rejected_batches, claims.select("batch").schema
    )


def _resolve_earliest_batches(pending: DataFrame, scratch: Scratch) -> DataFrame:
    """Return decisions for each component's earliest batches, up to the task limit, and the batches they block."""
    selected_claims, metrics = scratch.measure(
        _with_component_id(pending), claims=F.count("*")
    )
    if metrics["claims"] > MOST_WALKED_CLAIMS:
        numbered = scratch.hold(
            with_sequential_id(selected_claims, "place", ["chain", "batch", "key"])
        )
        offsets = scratch.hold(
            numbered.groupBy("chain").agg(F.min("place").alias("start"))
        )
        by_batch = join_lookup(numbered, offsets, "chain", spread_by=["place"]).groupBy(
            "batch"
        )
        earliest_batches = by_batch.agg(F.expr("max(place - start) AS depth")).where(
            F.col("depth") < MOST_WALKED_CLAIMS
        )
        selected_claims = scratch.hold(
            join_lookup(
                selected_claims,
                earliest_batches,
                "batch",
                "left_semi",
                spread_by=["key"],
            )
        )
    return _build_admission_decisions(
        pending,
        scratch.hold(
            selected_claims.select("batch")
            .distinct()
            .join(_walk(selected_claims), "batch", "left_anti")
        ),
    )


def _with_component_id(claims: DataFrame) -> DataFrame:
    """Add ``chain``, the earliest batch in the claim's connected component."""
    roots = connected_components(
        _with_first_batch_per_key(claims).select("batch", "head")
    ).toDF("batch", "root")
    return join_lookup(claims, roots, "batch", "left").selectExpr(
        "coalesce(root, batch) AS chain", "batch", "key"
    )


def _with_first_batch_per_key(pending: DataFrame) -> DataFrame:
    """Add ``head``, the earliest batch that claims the same key."""
    return join_lookup(
        pending,
        pending.groupBy("key").agg(F.min("batch").alias("head")),
        "key",
        spread_by=["batch"],
    )


def _find_unblocked_batches(pending: DataFrame) -> DataFrame:
    batch_flags = (
        _with_first_batch_per_key(pending)
        .groupBy("batch")
        .agg(F.expr("every(batch = head) AS leads"))
    )
    return batch_flags.where("leads").select("batch")


def _build_admission_decisions(pending: DataFrame, admitted: DataFrame) -> DataFrame:
    """Return the admitted batches and the batches they block, with the latter flagged as ``rejected``."""
    admitted_claims = join_lookup(
        pending, admitted, "batch", "left_semi", spread_by=["key"]
    )
    overlapping = join_lookup(
        pending,
        admitted_claims.withColumnRenamed("batch", "holder"),
        "key",
        spread_by=["batch"],
    )
    return overlapping.groupBy("batch").agg(F.expr("any(batch <> holder) AS rejected"))
