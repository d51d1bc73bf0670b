"""Zones: directories of versioned Parquet tables with atomic multi-table commits.

Parquet has no transactions, so a job writes new files alongside the existing ones and then commits
a small manifest listing the files of the next version. Readers use the latest manifest and never
see uncommitted writes::

    <zone>/_versions/0000000002/manifest.json
    <zone>/<table>/<write id>/part-*.parquet

Upserts are merge-on-read: they only write a change set, which readers apply to the base files.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saltveil.errors import StorageError, WriteConflictError
from saltveil.functions.columns import top_level
from saltveil.plans.frames import literal_frame, union_all
from saltveil.plans.joins import (
    estimated_bytes,
    fits_broadcast,
    join_lookup,
    join_with_partitions,
    prune_to_batch_keys,
    repartition_by_keys,
    partitions_for_tables,
    partitions_for_row_count,
)
from saltveil.sources.filesystem import OwnedFolder, Location, write_parquet

MANIFESTS = "_versions"
MANIFEST = "manifest.json"
SMALL_FILE_BYTES = 32 * 2**20
# Exceeding this many change sets triggers compaction. They are merged into the base files if they
# reach COMPACTION_RATIO of the base size, and into a single change set otherwise.
MOST_CHANGE_SETS = 25
COMPACTION_RATIO = 0.25
TABLE_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


class StoredTable(NamedTuple):
    """A table's manifest entry: schema, base parts (write folders or single files), and change sets by ``key``."""

    schema: StructType
    parts: tuple[str, ...]
    key: tuple[str, ...] = ()
    changes: tuple[str, ...] = ()

    @classmethod
    def from_json(cls, entry: Mapping[str, Any]) -> "StoredTable":
        return cls(
            StructType.fromJson(entry["schema"]),
            *[tuple(entry.get(name, ())) for name in cls._fields[1:]],
        )

    def as_json(self) -> dict[str, Any]:
        return self._asdict() | {
            "schema": self.schema.jsonValue(),
            "parts": sorted(self.parts),
        }


class Snapshot:
    """One version of a zone. ``marks`` holds metadata that jobs commit along with their tables."""

    def __init__(
        self,
        zone: "Zone",
        version: int,
        tables: Mapping[str, StoredTable],
        marks: Mapping[str, Any],
    ):
        self.zone = zone
        self.version = version
        self.tables = dict(tables)
        self.marks = dict(marks)

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtering to the keys in ``only`` before change sets are applied."""

        def filter_to_keys(
            df: DataFrame, skew_from: DataFrame | None = None
        ) -> DataFrame:
            if only is None:
                return df
            matched = join_lookup(
                df, only, only.columns, "left_semi", skew_from=skew_from
            )
            return matched.select(*map(top_level, df.columns))

        if table not in self:
            raise StorageError(f"{self.zone.root} has no table {table}")
        entry = self.tables[table]
        base_df = filter_to_keys(self._read_parts(table, entry.parts))
        if not entry.changes:
            return base_df
        columns = [top_level(name) for name in entry.schema.names]
        changes = self._change_sets(table)
        change_count = self._count_parts(table, entry.changes)
        partitions = partitions_for_row_count(changes, change_count)
        # Avoid shuffling a large table when there are only a few changes.
        if partitions:
            partitions = partitions_for_row_count(
                base_df, change_count + self._count_parts(table, entry.parts)
            )
        unchanged = join_with_partitions(
            base_df, changes, entry.key, "left_anti", partitions
        ).select(*columns)
        upserts = self._latest_changes(table).filter("NOT _deleted")
        return unchanged.union(
            filter_to_keys(upserts, skew_from=changes).select(*columns)
        )

    def count(self, table: str) -> int:
        """Return a table's row count. No scan is needed if this run wrote the rows and there are no change sets."""
        return (
            self.read(table).count()
            if self.tables[table].changes
            else self.unresolved(table)
        )

    def unresolved(self, table: str) -> int:
        """Return the number of rows ``read`` has to scan: base rows plus change set rows."""
        return self._count_parts(table, sorted(self.in_use(table)))

    def absent(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        batch: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table, or all rows if the table does not exist.

        If ``df`` was derived from ``batch``, the batch's keys are used for pruning and skew detection instead.
        """
        if table not in self:
            return df
        existing_keys = prune_to_batch_keys(
            self.read(table), df if batch is None else batch, key
        ).select(*map(top_level, key))
        return join_lookup(df, existing_keys, key, "left_anti", skew_from=batch).select(
            *map(top_level, df.columns)
        )

    def in_use(self, table: str) -> set[str]:
        """Return the folders and files that this version references for a table."""
        return (
            {*self.tables[table].parts, *self.tables[table].changes}
            if table in self
            else set()
        )

    def _manifest(self) -> str:
        tables = {name: entry.as_json() for name, entry in self.tables.items()}
        return json.dumps({"tables": tables, "marks": self.marks}, sort_keys=True)

    def _change_sets(self, table: str) -> DataFrame:
        entry = self.tables[table]
        schema = (
            StructType(list(entry.schema))
            .add("_deleted", "boolean")
            .add("_turn", "integer")
        )
        return self.zone.spark.read.schema(schema).parquet(
            *[str(self.zone.root / table / c) for c in entry.changes]
        )

    def _latest_changes(self, table: str) -> DataFrame:
        changes, key, change_sets = (
            self._change_sets(table),
            self.tables[table].key,
            self.tables[table].changes,
        )
        if len(change_sets) == 1:
            return changes
        changes = repartition_by_keys(
            changes,
            key,
            partitions_for_row_count(changes, self._count_parts(table, change_sets)),
        )
        latest = F.max_by(
            F.struct(*[top_level(name) for name in changes.columns if name not in key]),
            "_turn",
        )
        return (
            changes.groupBy(*map(top_level, key))
            .agg(latest.alias("_row"))
            .select(*map(top_level, key), "_row.*")
        )

    def _read_parts(self, table: str, parts: Sequence[str]) -> DataFrame:
        schema = self.tables[table].schema
        if not parts:
            return literal_frame(self.zone.spark, [], schema)
        return self.zone.spark.read.schema(schema).parquet(
            *[str(self.zone.root / table / part) for part in parts]
        )

    def _count_parts(self, table: str, parts: Sequence[str]) -> int:
        """Count the rows in parts or change sets. Those written by this run have cached counts and need no scan."""
        row_counts = self.zone.rows_written
        uncounted = [part for part in parts if part not in row_counts]
        return sum(row_counts.get(part, 0) for part in parts) + (
            self._read_parts(table, uncounted).count() if uncounted else 0
        )


class Transaction(Snapshot):
    """The uncommitted next version of a zone. Its writes are visible only to itself until ``commit``.

    Different tables may be written from different threads. Writes return the number of rows written.
    """

    def __init__(self, base: Snapshot):
        super().__init__(base.zone, base.version + 1, base.tables, base.marks)
        self.base = base

    def replace(self, table: str, df: DataFrame) -> int:
        return self._write(table, df, df.schema, kept=())

    def append(self, table: str, df: DataFrame) -> int:
        if table not in self:
            return self.replace(table, df)
        self._fold_changes(table)
        return self._write(
            table,
            self._aligned(table, df),
            self.tables[table].schema,
            self.tables[table].parts,
        )

    def added(self, table: str) -> DataFrame:
        """Read back the rows that this transaction has appended to a table."""
        base_parts = set(self.base.tables[table].parts) if table in self.base else set()
        return self._read_parts(
            table, [part for part in self.tables[table].parts if part not in base_parts]
        )

    def upsert(
        self, table: str, keys: DataFrame, df: DataFrame, deleted: str | None = None
    ) -> int:
        """Upsert ``df`` for the distinct ``keys``, and delete the keys that have no row in ``df``.

        The table must have one row per key. This writes one row per key in ``keys``, regardless of
        table size. Both inputs should be materialized tables.

        A caller that knows which keys to delete can skip the anti join that finds them: ``df`` must then
        contain every key, and ``deleted`` names an extra column that is true for deletes and false otherwise.
        """
        upserts = df.filter(~top_level(deleted)).drop(deleted) if deleted else df
        if not self.in_use(table):
            return self.append(table, upserts)
        entry = self.tables[table]
        key = tuple(keys.columns)
        if entry.changes and entry.key != key:
            raise StorageError(f"{table} is being changed by {entry.key}, not by {key}")
        upserts = self._aligned(table, upserts)
        if deleted:
            # Tombstones store only the key, so null out the other columns.
            values = {
                c: F.when(~top_level(deleted), top_level(c))
                for c in upserts.columns
                if c not in key
            }
            flagged = df.withColumns(values).withColumnRenamed(deleted, "_deleted")
            changes = flagged.select(*map(top_level, upserts.columns), "_deleted")
        else:
            tombstones = join_with_partitions(
                keys, df, key, "left_anti", partitions_for_tables(keys)
            ).withColumn("_deleted", F.lit(True))
            changes = upserts.withColumn("_deleted", F.lit(False)).unionByName(
                tombstones, allowMissingColumns=True
            )
        row_count = self._add_changes(table, key, changes, entry.changes)
        if len(self.tables[table].changes) > MOST_CHANGE_SETS:
            self.compact(table)
        return row_count

    def merge(self, table: str, keys: DataFrame, df: DataFrame | None = None) -> int:
        """Delete the existing rows that match the distinct ``keys``, then insert ``df``.

        Unlike ``upsert``, this is copy-on-write: files containing any of the keys are rewritten, so no
        live file retains the old rows. ``keys`` is read twice, so it should be a materialized table.
        """
        if not fits_broadcast(keys):
            self._fold_changes(table)
        if not self.in_use(table):
            return 0 if df is None else self.append(table, df)
        entry = self.tables[table]
        parts = entry.parts
        new_dfs = [] if df is None else [self._aligned(table, df)]
        if entry.changes:
            # Delete a small key set in the same pass that applies the change sets, so no file is rewritten twice.
            merged, parts = self._folded(table)
            new_dfs.append(merged.join(keys, keys.columns, "left_anti"))
        retained, untouched_parts = self._split(table, parts, keys)
        return self._write(
            table,
            self._aligned(table, union_all([retained, *new_dfs])),
            entry.schema,
            untouched_parts,
        )

    def compact(self, table: str) -> None:
        """Compact change sets and small files, which accumulate with every micro-batch, into larger files."""
        entry = self.tables[table]
        if entry.changes:
            base_bytes = estimated_bytes(self._read_parts(table, entry.parts))
            if (
                estimated_bytes(self._change_sets(table))
                < COMPACTION_RATIO * base_bytes
            ):
                self._add_changes(
                    table, entry.key, self._latest_changes(table), kept=()
                )
                return
            self._fold_changes(table)
        if not self.tables[table].parts:
            return
        small_files = _list_source_files(
            self.read(table)
            .filter(F.col("_metadata.file_size") < SMALL_FILE_BYTES)
            .select(_source_file_column())
        )
        if len(small_files) > 1:
            df = self._read_parts(table, small_files).hint("rebalance")
            self._write(
                table,
                df,
                entry.schema,
                self._parts_without(table, self.tables[table].parts, small_files),
            )

    def promote(self, table: str, staged: OwnedFolder, schema: StructType) -> None:
        """Replace a table with files staged by this run, moving them if they are on the same filesystem."""
        if staged.location.shares_filesystem(self.zone.root):
            folder = self.zone.new_folder(table)
            staged.location.move_to(folder.location)
            self.tables[table] = StoredTable(schema, (folder.name,))
        else:
            self.replace(
                table, self.zone.spark.read.schema(schema).parquet(str(staged.location))
            )

    def drop(self, table: str) -> None:
        self.tables.pop(table, None)

    def restore(self, table: str, snapshot: Snapshot) -> None:
        """Restore a table to an earlier snapshot, or drop it if it did not exist in that snapshot."""
        self.drop(table)
        if table in snapshot:
            self.tables[table] = snapshot.tables[table]

    def commit(self) -> Snapshot:
        """Commit all changes atomically. A transaction with no changes creates no version.

        Jobs writing different tables may commit concurrently. If they write the same table, the later
        commit raises ``WriteConflictError``.
        """
        if self._manifest() == self.base._manifest():
            return self.base
        latest = self.base
        while True:
            tables = _three_way_merge(self.base.tables, self.tables, latest.tables)
            marks = _three_way_merge(self.base.marks, self.marks, latest.marks)
            next_snapshot = Snapshot(self.zone, latest.version + 1, tables, marks)
            if self.zone.version_folder(next_snapshot.version).claim(
                MANIFEST, next_snapshot._manifest()
            ):
                return next_snapshot
            latest = self.zone.current()

    def _write(
        self, table: str, df: DataFrame, schema: StructType, kept: Sequence[str]
    ) -> int:
        row_count, folders = self._store(table, df)
        self.tables[table] = StoredTable(schema, (*kept, *folders))
        return row_count

    def _add_changes(
        self, table: str, key: tuple[str, ...], changes: DataFrame, kept: Sequence[str]
    ) -> int:
        row_count, folders = self._store(
            table, changes.withColumn("_turn", F.lit(len(kept)))
        )
        if folders:
            self.tables[table] = self.tables[table]._replace(
                key=key, changes=(*kept, *folders)
            )
        return row_count

    def _store(self, table: str, df: DataFrame) -> tuple[int, list[str]]:
        """Write ``df`` to a new folder, and remove the folder if no rows were written."""
        folder = self.zone.new_folder(table)
        row_count = write_parquet(df, folder, {"written": F.count("*")})["written"]
        self.zone.rows_written[folder.name] = row_count
        if not row_count:
            folder.remove()
        return row_count, [folder.name] if row_count else []

    def _fold_changes(self, table: str) -> None:
        if table in self and self.tables[table].changes:
            merged, untouched_parts = self._folded(table)
            self._write(
                table,
                self._aligned(table, merged),
                self.tables[table].schema,
                untouched_parts,
            )

    def _folded(self, table: str) -> tuple[DataFrame, list[str]]:
        """Apply the change sets to the files they affect, and return the merged rows and the untouched parts."""
        entry = self.tables[table]
        latest = self._latest_changes(table)
        retained, untouched_parts = self._split(
            table, entry.parts, latest.select(*map(top_level, entry.key))
        )
        return (
            retained.unionByName(
                latest.filter("NOT _deleted").drop("_deleted", "_turn")
            ),
            untouched_parts,
        )

    def _split(
        self, table: str, parts: Sequence[str], keys: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        """Return the non-matching rows of the files containing any of ``keys``, and ``parts`` minus those files."""
        affected_files = (
            _find_files_with_keys(self._read_parts(table, parts), keys) if parts else []
        )
        return self._rows_without(table, affected_files, keys), self._parts_without(
            table, parts, affected_files
        )

    def _aligned(self, table: str, df: DataFrame) -> DataFrame:
        """Validate the schema and select columns in table order. A mismatch would corrupt or leak data."""
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in self.tables[table].schema
        }
        if dict(df.dtypes) != expected_types:
            raise StorageError(
                f"{table} is stored as {expected_types}, which {dict(df.dtypes)} does not match"
            )
        return df.select(*map(top_level, expected_types))

    def _rows_without(
        self, table: str, files: Sequence[str], keys: DataFrame
    ) -> DataFrame:
        """Return the rows of ``files`` that match none of ``keys``.

        A shuffle join destroys key clustering, so every later merge would touch all the output files. The
        rows are therefore range-partitioned by key, with the original row index to split skewed keys.
        """
        df = self._read_parts(table, files)
        if not files or fits_broadcast(keys):
            return df.join(keys, keys.columns, "left_anti")
        indexed = df.withColumn("_row", F.col("_metadata.row_index"))
        retained = join_lookup(
            indexed, keys, keys.columns, "left_anti", spread_by=["_row"]
        )
        return retained.repartitionByRange(*map(top_level, keys.columns), "_row").drop(
            "_row"
        )

    def _parts_without(
        self, table: str, parts: Sequence[str], files: Sequence[str]
    ) -> list[str]:
        files_by_folder = _group_by_folder(files)
        expanded_parts = set()
        for part in parts:
            if part in files_by_folder:
                expanded_parts.update(
                    f"{part}/{name}"
                    for name in _data_files(self.zone.root / table / part)
                )
            else:
                expanded_parts.add(part)
        return sorted(expanded_parts.difference(files))


class Zone:
    """A location that holds versioned tables. ``rows_written`` maps each folder this run wrote to its row count."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.rows_written: dict[str, int] = {}
        self._made: dict[str, OwnedFolder] = {}

    def exists(self) -> bool:
        return (self.root / MANIFESTS).exists()

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty version 0 if there is none."""
        names = (self.root / MANIFESTS).names()
        version = max((int(name) for name in names if name.isdigit()), default=0)
        if not version:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads((self.version_folder(version) / MANIFEST).read_text())
        tables = {
            name: StoredTable.from_json(entry)
            for name, entry in manifest["tables"].items()
        }
        return Snapshot(self, version, tables, manifest["marks"])

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest snapshot. For consistent reads across tables, use ``current``."""
        return self.current().read(table)

    def draft(self) -> Transaction:
        return Transaction(self.current())

    def update(self, operation: Callable[[Transaction], object]) -> Snapshot:
        """Run ``operation`` in a transaction and commit, retrying on write conflicts. It must be safe to retry."""
        while True:
            txn = self.draft()
            operation(txn)
            with suppress(WriteConflictError):
                return txn.commit()

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in its own transaction and read it back."""
        return self.update(lambda txn: txn.replace(table, df)).read(table)

    def version_folder(self, version: int) -> Location:
        return self.root / MANIFESTS / f"{version:010d}"

    def new_folder(self, table: str) -> OwnedFolder:
        if not TABLE_NAME.fullmatch(table):
            raise StorageError(f"{table!r} is not a valid table name")
        (self.root / MANIFESTS).make_folder()
        folder = OwnedFolder(self.root / table)
        self._made[folder.name] = folder
        return folder

    def superseded(self) -> list[str]:
        """List paths unreferenced by the latest version. They can be deleted once no job or older reader is running."""
        latest = self.current()
        if not latest.version:
            raise StorageError(f"nothing is committed at {self.root}")
        return sorted(
            path
            for table in set(self.root.names()) - {MANIFESTS}
            for path in self._unused(table, latest)
        )

    def files_holding(
        self, table: str, keys: DataFrame, unused_by: Snapshot | None = None
    ) -> list[str]:
        """List the table's files that contain any of ``keys``, across all versions and abandoned transactions.

        If ``unused_by`` is given, files referenced by that snapshot are excluded and not read.
        """
        folder = self.root / table
        paths = [str(folder)] if unused_by is None else self._unused(table, unused_by)
        if not paths or not folder.exists():
            return []
        reader = self.spark.read.schema(keys.schema).option(
            "recursiveFileLookup", "true"
        )
        return _find_files_with_keys(reader.parquet(*paths), keys)

    def discard(self, table: str, version: Snapshot) -> None:
        """Delete the folders that this run wrote for a version of a table, if they are no longer referenced."""
        for folder in (version.in_use(table) & self._made.keys()) - _folders(
            self.current().in_use(table)
        ):
            self._made[folder].remove()

    def discard_superseded(self, table: str, keys: DataFrame) -> list[str]:
        """Delete the superseded files written by this run that contain any of ``keys``.

        Returns the paths of matching files from earlier runs, which this run does not own and must not delete.
        """
        remaining_paths = []
        for folder, names in _group_by_folder(
            self.files_holding(table, keys, unused_by=self.current())
        ).items():
            if folder in self._made:
                self._made[folder].remove_files(names)
            else:
                remaining_paths += [
                    str(self.root / table / folder / name) for name in names
                ]
        return sorted(remaining_paths)

    def _unused(self, table: str, version: Snapshot) -> list[str]:
        """List the paths of a table's folders and files that ``version`` does not reference."""
        live_parts, unused = version.in_use(table), []
        live_files_by_folder = _group_by_folder(
            part for part in live_parts if "/" in part
        )
        for folder in set((self.root / table).names()) - live_parts:
            location = self.root / table / folder
            if folder in live_files_by_folder:
                unused += [
                    location / file
                    for file in _data_files(location) - live_files_by_folder[folder]
                ]
            else:
                unused.append(location)
        return sorted(map(str, unused))


def _three_way_merge(base: dict, ours: dict, theirs: dict) -> dict:
    """Return ``theirs`` updated with the entries that ``ours`` has changed or dropped since ``base``."""
    changed = {
        name for name in base.keys() | ours.keys() if base.get(name) != ours.get(name)
    }
    conflicts = sorted(name for name in changed if theirs.get(name) != base.get(name))
    if conflicts:
        raise WriteConflictError(f"another job has changed: {', '.join(conflicts)}")
    merged = theirs | {name: ours.get(name) for name in changed}
    return {name: entry for name, entry in merged.items() if entry is not None}


def _source_file_column() -> Column:
    """Return a column with each row's source file, as ``<write id>/<file>``."""
    return F.substring_index("_metadata.file_path", "/", -2).alias("_file")


def _list_source_files(df: DataFrame) -> list[str]:
    """Collect the distinct source files. The result is no larger than the listing Spark already holds for the scan."""
    return sorted(row["_file"] for row in df.select("_file").distinct().collect())


def _find_files_with_keys(df: DataFrame, keys: DataFrame) -> list[str]:
    key_locations = df.select(
        *map(top_level, keys.columns),
        _source_file_column(),
        F.col("_metadata.row_index").alias("_row"),
    )
    candidates = prune_to_batch_keys(key_locations, keys, keys.columns)
    return _list_source_files(
        join_lookup(
            candidates, keys, keys.columns, "left_semi", spread_by=["_file", "_row"]
        )
    )


def _data_files(folder: Location) -> set[str]:
    return {name for name in folder.names() if name.endswith(".parquet")}


def _folders(parts: Iterable[str]) -> set[str]:
    return {part.partition("/")[0] for part in parts}


def _group_by_folder(files: Iterable[str]) -> dict[str, set[str]]:
    files_by_folder = defaultdict(set)
    for file in files:
        folder, name = file.split("/")
        files_by_folder[folder].add(name)
    return files_by_folder
