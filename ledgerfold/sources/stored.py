"""Versioned Parquet tables with atomic commits.

Every write goes to a new folder under ``data/``, then commits a small manifest under ``versions/``
that lists the table's folders. A failed write therefore leaves the table unchanged, readers never
see a partial load, and a table can be computed from its own previous version. Data files are never
overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Container, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerfold.operators import merge
from ledgerfold.operators.conform import conform_to_schema, replace_null_types
from ledgerfold.operators.frames import union_by_name
from ledgerfold.sources.journal import (
    ConcurrentWriteError,
    Journal,
    as_pattern,
    qualify_path,
    glob_paths,
)
from ledgerfold.workspace import materialize

CommitMetadata = Mapping[str, Any] | None

# Patches are merged on read, so the table is compacted periodically to limit their number.
MAX_PATCHES = 32

_PART = "table_part"


@dataclass(frozen=True)
class Version:
    """The manifest of one table snapshot.

    ``folders`` hold the base data. ``patches`` hold later upserts, oldest first, which are merged
    by ``key``. ``notes`` is commit metadata, which lets jobs record their progress atomically with
    the data.
    """

    number: int
    schema: StructType
    partition_by: str | None = None
    folders: Sequence[str] = ()
    key: Sequence[str] = ()
    patches: Sequence[str] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)


class StoredTable:
    """A versioned table at ``path``. Its schema is set by ``create`` or by the first write.

    If ``files_per_write`` is positive, each write is repartitioned into that many files.
    """

    def __init__(
        self, spark: SparkSession, path: str, files_per_write: int = 0
    ) -> None:
        self.spark = spark
        self.path = qualify_path(spark, path)
        self._files_per_write = files_per_write
        self._journal = Journal(spark, f"{self.path}/versions")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredTable:
        """Open the table at ``path``. Raises FileNotFoundError if it does not exist."""
        table = cls(spark, path)
        if not table.exists():
            raise FileNotFoundError(f"There is no stored table at {path}")
        return table

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._journal.last_number() >= 0

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, defaulting to the current one."""
        entry = self._journal.entry(
            self._journal.last_number() if number is None else number
        )
        return Version(**{**entry, "schema": StructType.fromJson(entry["schema"])})

    def history(self) -> Iterator[Version]:
        """Iterate over all versions, newest first."""
        return map(self.version, range(self._journal.last_number(), -1, -1))

    def note(self, name: str, default: Any = None) -> Any:
        """Return the current commit metadata value for ``name``, or ``default`` if unset."""
        return self.version().notes.get(name, default) if self.exists() else default

    def read(self, number: int | None = None) -> DataFrame:
        """Read a snapshot, defaulting to the current version. Later writes don't affect it."""
        return self._rows(self.version(number))

    def read_parts(self, partition_ids: Container[int]) -> DataFrame:
        """Read only the given partitions of a table that is written by partition ID."""
        current = self.version()
        folders = (
            folder
            for folder in current.folders
            if _parse_partition_id(folder) in partition_ids
        )
        return self.scan(current.schema, *folders)

    def scan(self, schema: StructType, *folders: str) -> DataFrame:
        """Read the given Parquet folders with ``schema``."""
        return self.spark.read.schema(schema).parquet(*map(as_pattern, folders))

    def row_count(self) -> int:
        """Return the number of rows, or 0 if the table does not exist yet."""
        return self.read().count() if self.exists() else 0

    def unused_folders(self, earlier_versions: int) -> list[str]:
        """List the table's own data folders that can be expired to free space.

        Folders referenced by the current version or the ``earlier_versions`` before it are
        retained. Uncommitted folders are not listed, since a running job may still be writing them.
        """
        folders_by_version = [
            {*version.folders, *version.patches} for version in self.history()
        ]
        retained = set().union(*folders_by_version[: max(earlier_versions, 0) + 1])
        unused = set().union(*folders_by_version) - retained
        return sorted(
            folder for folder in unused if folder.startswith(f"{self.path}/data/")
        )

    def create(
        self,
        schema: StructType,
        *,
        initial: str | None = None,
        partition_by: str | None = None,
    ) -> StoredTable:
        """Create the table if it does not exist, optionally copying the Parquet at ``initial``."""
        if not self.exists():
            schema = replace_null_types(schema)
            folders = (
                [self._write(self.scan(schema, initial), partition_by)]
                if initial
                else []
            )
            # It is not an error if a concurrent job creates the table first.
            with suppress(ConcurrentWriteError):
                self._publish(Version(-1, schema, partition_by, folders))
        return self

    def record(self, notes: CommitMetadata) -> None:
        """Record ``notes`` in a metadata-only commit."""
        self._publish(self.version(), notes)

    def overwrite(
        self, rows: DataFrame, notes: CommitMetadata = None, *, after: int | None = None
    ) -> None:
        """Overwrite the table's data and schema with ``rows``.

        If the rows were derived from this table, pass the version that was read as ``after``. The
        write then raises ConcurrentWriteError if another version has been committed since.
        """
        self._rewrite(self._base_for(rows, after), rows, notes)

    def adopt(
        self, schema: StructType, folders: Sequence[str], notes: CommitMetadata = None
    ) -> None:
        """Register existing Parquet ``folders`` as the table's entire contents."""
        self._publish(
            Version(self._journal.last_number(), schema, folders=folders), notes
        )

    def append(
        self, rows: DataFrame, notes: CommitMetadata = None, *, after: int | None = None
    ) -> None:
        """Append ``rows``, matching columns by name. See ``overwrite`` for ``after``."""
        base = self._without_patches(self._base_for(rows, after))
        folder = self._write(conform_to_schema(rows, base.schema), base.partition_by)
        self._publish(replace(base, folders=[*base.folders, folder]), notes)

    def write_parts(self, rows: DataFrame, partition_id: Column) -> dict[int, str]:
        """Write ``rows`` in one pass, partitioned by integer ``partition_id``, without committing."""
        df = conform_to_schema(rows, self._base_for(rows).schema).withColumn(
            _PART, partition_id
        )
        folders = write_partitioned(df, _PART, self._new_folder()).values()
        return dict(sorted((_parse_partition_id(folder), folder) for folder in folders))

    def replace_parts(
        self,
        rows: DataFrame,
        partition_id: Column,
        replaced_ids: Container[int],
        notes: CommitMetadata = None,
    ) -> None:
        """Drop the existing partitions in ``replaced_ids`` and append ``rows`` by ``partition_id``.

        Other partitions are not read or rewritten. All writes to such a table must use this method.
        """
        base = self._base_for(rows)
        retained = [
            folder
            for folder in base.folders
            if _parse_partition_id(folder) not in replaced_ids
        ]
        written = self.write_parts(rows, partition_id).values()
        self._publish(replace(base, folders=[*retained, *written]), notes)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        notes: CommitMetadata = None,
        *,
        keep_other_columns: bool = False,
    ) -> DataFrame:
        """Upsert ``rows`` (unique by ``key``) using copy-on-write, and return them as stored.

        The incoming rows are written first, then the unmatched existing rows are copied. The copy
        needs no shuffle if there are few incoming keys, and is skipped if there are none.
        """
        base = self._base_for(rows)
        has_rows = bool(base.folders or base.patches)
        if has_rows and keep_other_columns:
            updates_df = materialize(rows)
            merged_df = merge.upsert(
                self._rows(base), updates_df, key, keep_other_columns=True
            )
            self._rewrite(base, merged_df, notes)
            return updates_df
        folders = [self._write(conform_to_schema(rows, base.schema), base.partition_by)]
        updates_df = self.scan(base.schema, *folders)
        if has_rows and updates_df.isEmpty():
            self._publish(base, notes)
            return updates_df
        if has_rows:
            unmatched_df = conform_to_schema(
                merge.anti_join(self._rows(base), updates_df, key), base.schema
            )
            folders.append(self._write(unmatched_df, base.partition_by))
        self._publish(replace(base, folders=folders, patches=()), notes)
        return updates_df

    def patch(
        self, rows: DataFrame, key: Sequence[str], notes: CommitMetadata = None
    ) -> DataFrame:
        """Upsert ``rows`` (unique by ``key``) using merge-on-read, and return them as stored.

        The patch contains only the incoming rows, which suits small or frequent loads.
        """
        base = self._base_for(rows)
        folder = self._write(conform_to_schema(rows, base.schema))
        self.add_patch(base, folder, key, notes)
        return self.scan(base.schema, folder)

    def add_patch(
        self, base: Version, folder: str, key: Sequence[str], notes: CommitMetadata
    ) -> Version:
        """Commit an existing ``folder`` as a patch on ``base``, which must still be current."""
        if len(base.patches) >= MAX_PATCHES or list(base.key) != list(key):
            base = self._without_patches(base)
        return self._publish(
            replace(base, key=key, patches=[*base.patches, folder]), notes
        )

    def compact(self) -> str:
        """Compact the table into one plain Parquet folder and return its path.

        A table written by partition ID keeps its partitions, so the folder is then only a copy.
        """
        current = self.version()
        if any(f"/{_PART}=" in folder for folder in current.folders):
            return self._write(self._rows(current))
        (folder,) = self._rewrite(current, self._rows(current)).folders
        return folder

    def restore(self, number: int) -> None:
        """Roll back to an earlier version, including its commit metadata. No data is written."""
        self._publish(replace(self.version(number), number=self._journal.last_number()))

    def _rows(self, version: Version) -> DataFrame:
        scan = partial(self.scan, version.schema)
        if version.folders and version.partition_by:
            df = union_by_name(map(scan, version.folders))
        else:
            df = scan(*version.folders)
        if version.patches:
            updates_df = scan(*version.patches)
            df = merge.anti_join(df, updates_df, version.key)
            if len(version.patches) > 1:
                sequenced_df = union_by_name(
                    scan(folder).selectExpr("*", f"{number} AS _patch")
                    for number, folder in enumerate(version.patches)
                )
                updates_df = merge.greatest_per_key(
                    sequenced_df, version.key, ["_patch"]
                ).drop("_patch")
            df = updates_df.unionByName(df)
        return conform_to_schema(df, version.schema)

    def _base_for(self, rows: DataFrame, after: int | None = None) -> Version:
        """Return the base version for a write of ``rows``."""
        number = self._journal.last_number() if after is None else after
        return (
            self.version(number)
            if number >= 0
            else Version(number, replace_null_types(rows.schema))
        )

    def _without_patches(self, base: Version) -> Version:
        return self._rewrite(base, self._rows(base)) if base.patches else base

    def _rewrite(
        self, base: Version, rows: DataFrame, notes: CommitMetadata = None
    ) -> Version:
        folder = self._write(rows, base.partition_by)
        pending = Version(
            base.number, rows.schema, base.partition_by, [folder], notes=base.notes
        )
        return self._publish(pending, notes)

    def _new_folder(self) -> str:
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def _write(self, rows: DataFrame, partition_by: str | None = None) -> str:
        folder = self._new_folder()
        if self._files_per_write > 0:
            rows = rows.repartition(self._files_per_write)
        rows.write.parquet(folder, partitionBy=partition_by)
        return folder

    def _publish(self, pending: Version, notes: CommitMetadata = None) -> Version:
        """Commit ``pending`` as the next version. It must still have its base version's number."""
        version = replace(
            pending, number=pending.number + 1, notes={**pending.notes, **(notes or {})}
        )
        self._journal.add(
            version.number, {**vars(version), "schema": version.schema.jsonValue()}
        )
        return version


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition(f"/{_PART}=")[2])


def write_partitioned(rows: DataFrame, column: str, folder: str) -> dict[str, str]:
    """Write ``rows`` to ``folder`` in one pass, partitioned by ``column``.

    Returns the partition paths, keyed and sorted by partition value as a string. Skewed partitions
    are split across several tasks.
    """
    rows.hint("rebalance", column).write.parquet(folder, partitionBy=column)
    partition_paths = glob_paths(rows.sparkSession, f"{as_pattern(folder)}/{column}=*")
    return {path.rpartition("=")[2]: path for path in partition_paths}
