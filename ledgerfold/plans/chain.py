"""Run a DAG of SQL files that read each other's targets, as migrated stored procedures often do.

A file depends on another if its ``source.tables`` contains the other file's ``job.name``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from graphlib import CycleError, TopologicalSorter
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.operators.frames import create_small_dataframe
from ledgerfold.plans.loader import Job
from ledgerfold.schemas import TEXT, schema_of
from ledgerfold.settings import EXPORT, JobSettings, SettingsError
from ledgerfold.sources.audit import FAILED, SUCCESS, format_error
from ledgerfold.sources.sql_template import SqlTemplate
from ledgerfold.sources.stored import StoredTable
from ledgerfold.workspace import run_concurrently

PENDING, BLOCKED = "PENDING", "BLOCKED"

FILE_STATUS_SCHEMA = schema_of(
    job_name=TEXT, run_status=TEXT, audit_text=TEXT, fingerprint=TEXT
)


class ChainError(RuntimeError):
    """Raised when some files fail, after all files that do not depend on them have run."""


@dataclass(frozen=True)
class SqlFile:
    """A query and its settings."""

    settings: JobSettings
    query: SqlTemplate

    @classmethod
    def read(
        cls,
        settings_file: str | Path,
        sql_file: str | Path,
        overrides: Mapping[str, Any] | None = None,
    ) -> SqlFile:
        """Load the settings and SQL files, applying ``overrides`` as in ``JobSettings.from_file``."""
        return cls(
            JobSettings.from_file(settings_file, overrides),
            SqlTemplate.from_file(sql_file),
        )

    def status(
        self, run_status: str, audit_text: str | None = None
    ) -> dict[str, str | None]:
        """Build a status table row with a fingerprint of the query, windows, source and target."""
        settings = self.settings
        sql = self.query.render(settings.dates, settings.run_date)
        hash_input = repr((sql, settings.windows, settings.source, settings.target))
        fingerprint = hashlib.sha256(hash_input.encode()).hexdigest()
        values = settings.name, run_status, audit_text, fingerprint
        return dict(zip(FILE_STATUS_SCHEMA.names, values, strict=True))


def run_chain(
    spark: SparkSession, files: Sequence[SqlFile], status_dir: str
) -> dict[str, DataFrame]:
    """Run the files in dependency order and return their target tables keyed by job name.

    Independent files run concurrently, and the table at ``status_dir`` tracks each file's status.
    A failure blocks only downstream files and is raised as ChainError at the end. The next call
    then skips the files that succeeded. After a fully successful run, the next call reruns them all.
    """
    files_by_name = {file.settings.name: file for file in files}
    if len(files_by_name) < len(files) or any(
        file.settings.target.mode == EXPORT for file in files
    ):
        raise SettingsError(
            "Each file needs a job.name of its own and a table as its target"
        )
    dependencies = {
        name: files_by_name.keys() & file.settings.source.tables
        for name, file in files_by_name.items()
    }
    levels = _group_by_dependency_level(dependencies)

    status_table = StoredTable(spark, status_dir).create(FILE_STATUS_SCHEMA)
    prior_statuses = status_table.read().toArrow().to_pylist()
    is_restart = any(row["run_status"] != SUCCESS for row in prior_statuses)
    statuses = {}

    def get_unmet_deps(name: str) -> list[str]:
        return sorted(
            dep for dep in dependencies[name] if statuses[dep]["run_status"] != SUCCESS
        )

    def read_target(name: str) -> DataFrame:
        return Job(spark, files_by_name[name].settings).target.read()

    def run_file(name: str) -> dict[str, str | None]:
        file = files_by_name[name]
        if get_unmet_deps(name):
            return file.status(BLOCKED, f"Needs {', '.join(get_unmet_deps(name))}")
        try:
            inputs = {dep: read_target(dep) for dep in dependencies[name]}
            Job(spark, file.settings, inputs).run(file.query)
        except Exception as error:
            return file.status(FAILED, format_error(error))
        return file.status(SUCCESS)

    def write_statuses() -> None:
        status_table.overwrite(
            create_small_dataframe(spark, list(statuses.values()), FILE_STATUS_SCHEMA)
        )

    for name in (name for level in levels for name in level):
        is_done = (
            is_restart
            and files_by_name[name].status(SUCCESS) in prior_statuses
            and not get_unmet_deps(name)
        )
        statuses[name] = files_by_name[name].status(SUCCESS if is_done else PENDING)
    write_statuses()
    for level in levels:
        pending = [name for name in level if statuses[name]["run_status"] == PENDING]
        results = run_concurrently(
            spark, *(partial(run_file, name) for name in pending)
        )
        statuses.update(zip(pending, results, strict=True))
        write_statuses()

    failed = [row for row in statuses.values() if row["run_status"] == FAILED]
    if failed:
        raise ChainError(
            "; ".join(f"{row['job_name']}: {row['audit_text']}" for row in failed)
        )
    return {name: read_target(name) for name in files_by_name}


def _group_by_dependency_level(dependencies: Mapping[str, set[str]]) -> list[list[str]]:
    """Topologically sort job names into levels, each depending only on earlier levels."""
    sorter = TopologicalSorter(dependencies)
    try:
        sorter.prepare()
    except CycleError as error:
        raise SettingsError(
            f"Circular dependency: {' -> '.join(error.args[1])}"
        ) from None
    levels = []
    while sorter.is_active():
        levels.append(sorted(sorter.get_ready()))
        sorter.done(*levels[-1])
    return levels
