import random
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from saltveil import Zone
from saltveil.errors import StorageError, WriteConflictError
from saltveil.plans.concurrency import run_concurrently
from saltveil.plans.frames import literal_frame
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    evaluated,
    get_query_plan,
    filter_by_input_folder,
    settings,
)


def create_id_value_df(spark, *rows):
    return literal_frame(spark, rows, "id bigint, value string")


def test_multi_table_commit_is_atomic(spark, zone):
    zone.store("a", create_id_value_df(spark, (1, "old")))
    previous_snapshot = zone.current()
    draft = zone.draft()
    draft.replace("a", create_id_value_df(spark, (1, "new")))
    draft.replace("b", create_id_value_df(spark, (2, "new")))
    assert "b" not in zone.current()
    assert_rows_equal(zone.read("a"), [(1, "old")])

    assert draft.commit().version == 2
    assert_rows_equal(zone.read("a").union(zone.read("b")), [(1, "new"), (2, "new")])
    assert_rows_equal(previous_snapshot.read("a"), [(1, "old")])


def test_concurrent_commits_to_different_tables_succeed(spark, zone):
    drafts = [zone.draft() for _ in range(8)]
    for index, draft in enumerate(drafts):
        draft.replace(f"table_{index}", create_id_value_df(spark, (index, "x")))
    snapshots = run_concurrently(spark, *[draft.commit for draft in drafts])
    assert sorted(snapshot.version for snapshot in snapshots) == list(range(1, 9))
    assert len(zone.current().tables) == 8


def test_second_writer_to_same_table_raises_write_conflict(spark, zone):
    first_draft = zone.draft()
    second_draft = zone.draft()
    first_draft.replace("a", create_id_value_df(spark, (1, "first")))
    second_draft.replace("a", create_id_value_df(spark, (1, "second")))
    first_draft.commit()
    with pytest.raises(WriteConflictError):
        second_draft.commit()
    assert_rows_equal(zone.read("a"), [(1, "first")])


def test_merge_rewrites_only_files_with_matching_keys(spark, zone):
    original_files = set(
        zone.store(
            "a", spark.range(0, 400, numPartitions=4).withColumn("value", F.lit("old"))
        ).inputFiles()
    )
    for keys, rows in [([5, 6, 1000], [(5, "new"), (1000, "new")]), ([105], [])]:
        draft = zone.draft()
        draft.merge(
            "a",
            literal_frame(spark, [(key,) for key in keys], "id bigint"),
            create_id_value_df(spark, *rows),
        )
        draft.commit()

    assert len(original_files & set(zone.read("a").inputFiles())) == 2
    unchanged_rows = [(key, "old") for key in range(400) if key not in (5, 6, 105)]
    assert_rows_equal(zone.read("a"), [*unchanged_rows, (5, "new"), (1000, "new")])


def count_rows_on_disk(zone):
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(str(zone.root)).rglob("*.parquet")
    )


def test_sparse_upserts_write_only_changed_rows(spark, zone):
    zone.store(
        "a", spark.range(0, 20_000, numPartitions=100).withColumn("value", F.lit("old"))
    )
    changes_df = create_id_value_df(
        spark, *[(key, "new") for key in range(0, 20_000, 100)]
    )
    result_df = zone.update(
        lambda draft: draft.upsert("a", changes_df.select("id"), changes_df)
    ).read("a")
    assert count_rows_on_disk(zone) == 20_200 and not zone.superseded()
    assert_rows_equal(
        result_df.groupBy("value").count(), [("old", 19_800), ("new", 200)]
    )
    assert get_query_plan(result_df.filter("id = 7")).count("EqualTo(id,7)") == 3


def test_flagged_deletes_match_inferred_deletes(spark, zone):
    changes_df = create_id_value_df(
        spark, (1, None), (2, "gone"), (None, "keyless"), (4, "new"), (5, "gone")
    )
    is_deleted = F.col("value").eqNullSafe("gone")
    draft = zone.draft()
    for table in ("searched", "marked"):
        draft.replace(
            table,
            create_id_value_df(
                spark,
                (1, "old"),
                (2, "old"),
                (2, "old"),
                (3, "old"),
                (3, "old"),
                (None, "old"),
            ),
        )
    draft.upsert("searched", changes_df.select("id"), changes_df.filter(~is_deleted))
    for table in ("marked", "new"):
        draft.upsert(
            table,
            changes_df.select("id"),
            changes_df.withColumn("gone", is_deleted),
            deleted="gone",
        )
    assert_rows_equal(draft.read("marked"), draft.read("searched"))
    assert_rows_equal(draft.read("new"), changes_df.filter(~is_deleted))
    assert (
        spark.read.parquet(str(zone.root / "marked"), recursiveFileLookup=True)
        .filter(is_deleted)
        .isEmpty()
    )


def test_reading_upserted_table_counts_only_rows_written_by_another_run(
    spark, zone, monkeypatch
):
    monkeypatch.setattr("saltveil.plans.joins.ROWS_PER_TASK", 10)
    zone.store("a", spark.range(100))
    zone.update(lambda draft: draft.upsert("a", spark.range(50), spark.range(20)))
    for reader, expected_scans in [(zone, 0), (Zone(spark, str(zone.root)), 1)]:
        with evaluated(spark) as evaluated_dfs:
            df = reader.read("a")
        assert [
            len(filter_by_input_folder(evaluated_dfs, folder))
            for folder in zone.current().in_use("a")
        ] == [expected_scans, expected_scans]
        assert (reader.current().unresolved("a"), reader.current().count("a")) == (
            150,
            70,
        )
        assert ", 15), REPARTITION_BY_NUM" in get_query_plan(df)


@pytest.mark.parametrize("stored", [6, 20_000])
def test_upserts_and_deletes_accumulate_across_compactions_and_merges(
    spark, zone, stored
):
    rng, expected = random.Random(0), dict.fromkeys(range(stored), "old")
    zone.store("a", create_id_value_df(spark, *expected.items()).coalesce(1))
    for iteration in range(5):
        keys = rng.sample(range(10), 5)
        rows = [(key, f"turn {iteration}") for key in keys[:3]]
        expected = {
            key: value for key, value in expected.items() if key not in keys
        } | dict(rows)
        draft = zone.draft()
        with patch("saltveil.sources.zone.MOST_CHANGE_SETS", 2):
            draft.upsert(
                "a",
                literal_frame(spark, zip(keys), "id bigint").coalesce(1),
                create_id_value_df(spark, *rows).coalesce(1),
            )
        assert_rows_equal(draft.commit().read("a"), expected.items())
        assert len(draft.tables["a"].changes) <= 2
    merged_snapshot = zone.update(lambda draft: draft.merge("a", spark.range(3)))
    assert_rows_equal(
        merged_snapshot.read("a"), [row for row in expected.items() if row[0] >= 3]
    )


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST_CONF])
def test_merge_applies_change_sets_and_preserves_null_and_duplicate_keys(
    spark, zone, joins
):
    draft = zone.draft()
    for keys in ([1, 2, 2, 3, 3, 4, None], [10, 11], [20]):
        draft.append(
            "a", create_id_value_df(spark, *[(key, "old") for key in keys]).coalesce(1)
        )
    changes_df = create_id_value_df(spark, (1, "changed"), (2, None), (4, "gone"))
    draft.upsert("a", changes_df.select("id"), changes_df.filter("id <> 4"))
    initial_row_count = count_rows_on_disk(zone)
    source_df = create_id_value_df(
        spark, (1, "merged"), (10, "merged"), (None, "merged")
    )
    with settings(spark, joins):
        draft.merge("a", source_df.select("id"), source_df)

    rewritten_rows = [
        (2, None),
        (3, "old"),
        (3, "old"),
        (None, "old"),
        (11, "old"),
        *source_df.collect(),
    ]
    assert_rows_equal(draft.commit().read("a"), [*rewritten_rows, (20, "old")])
    if not joins:
        assert count_rows_on_disk(zone) == initial_row_count + len(rewritten_rows)


def test_discard_superseded_does_not_read_active_files(spark, zone):
    zone.store("a", spark.range(0, 4, numPartitions=2))
    current_df = zone.update(lambda draft: draft.merge("a", spark.range(1))).read("a")
    with evaluated(spark) as evaluated_dfs:
        assert zone.discard_superseded("a", spark.range(4)) == []
    assert {file for df in evaluated_dfs for file in df.inputFiles()}.isdisjoint(
        current_df.inputFiles()
    )
    assert count_rows_on_disk(zone) == current_df.count() == 3


def test_superseded_paths_match_files_unreferenced_by_latest_version(spark, zone):
    zone.store("dropped", create_id_value_df(spark, (1, "x")))
    zone.store("a", spark.range(0, 4, numPartitions=2))
    zone.draft().replace("a", spark.range(9))
    draft = zone.draft()
    draft.merge("a", spark.range(1))
    draft.drop("dropped")
    active_files = {
        Path(file.removeprefix("file://"))
        for file in draft.commit().read("a").inputFiles()
    }

    superseded_paths = zone.superseded()
    all_files = set(Path(str(zone.root)).rglob("*.parquet"))
    assert {
        file
        for file in all_files
        if not any(file.is_relative_to(path) for path in superseded_paths)
    } == active_files


def test_append_matches_columns_by_name_and_rejects_extra_columns(spark, zone):
    zone.store("a", create_id_value_df(spark, (1, "x")))
    draft = zone.draft()
    draft.append("a", create_id_value_df(spark, (2, "y")).select("value", "id"))
    with pytest.raises(StorageError):
        draft.append(
            "a", create_id_value_df(spark, (3, "z")).withColumn("extra", F.lit(1))
        )
    assert_rows_equal(draft.added("a"), [(2, "y")])
    assert_rows_equal(draft.commit().read("a"), [(1, "x"), (2, "y")])


def test_empty_table_preserves_schema(spark, zone):
    stored_df = zone.store("a", create_id_value_df(spark))
    assert (stored_df.dtypes, stored_df.count()) == (
        [("id", "bigint"), ("value", "string")],
        0,
    )


def test_zone_can_be_moved_to_path_with_spaces(spark, zone, tmp_path):
    zone.store("a", create_id_value_df(spark, (1, "x"), (2, "y")))
    moved_zone = Zone(spark, str(Path(str(zone.root)).rename(tmp_path / "new place")))
    draft = moved_zone.draft()
    draft.merge("a", create_id_value_df(spark, (1, "x")).select("id"))
    assert_rows_equal(draft.commit().read("a"), [(2, "y")])


@pytest.mark.parametrize("name", ["../outside", "_versions", "a/b", ""])
def test_store_rejects_path_traversal_and_invalid_table_names(spark, zone, name):
    with pytest.raises(StorageError):
        zone.store(name, create_id_value_df(spark, (1, "x")))
