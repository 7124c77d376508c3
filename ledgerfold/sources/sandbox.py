"""Isolated copies of the staging and target tables for dry-running a refresh."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.sources.journal import Journal
from ledgerfold.sources.stored import StoredTable
from ledgerfold.workspace import run_concurrently


class Sandbox(NamedTuple):
    """A copy of staging and two of the target: a comparison baseline and one to load into."""

    staging: StoredTable
    baseline: StoredTable
    working: StoredTable

    @classmethod
    def create(cls, path: str, staging: DataFrame, target: DataFrame) -> Sandbox:
        """Write three independent copies, replacing any existing sandbox at ``path``.

        They are committed atomically once all writes finish, so a failure commits none of them.
        """
        spark = staging.sparkSession
        journal = Journal(spark, f"{path}/versions")
        next_version = journal.last_number() + 1
        sandbox_id = uuid.uuid4().hex
        sandbox = cls._in_folder(spark, f"{path}/{sandbox_id}")
        run_concurrently(
            spark,
            lambda: sandbox.staging.overwrite(staging),
            lambda: sandbox.baseline.overwrite(target),
            lambda: sandbox.working.overwrite(target),
        )
        journal.add(next_version, {"name": sandbox_id})
        return sandbox

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Sandbox:
        """Open the latest committed sandbox at ``path``. Raises LookupError if there is none."""
        journal = Journal(spark, f"{path}/versions")
        sandbox_id = journal.entry(journal.last_number())["name"]
        return cls._in_folder(spark, f"{path}/{sandbox_id}")

    @classmethod
    def _in_folder(cls, spark: SparkSession, folder: str) -> Sandbox:
        return cls(*(StoredTable(spark, f"{folder}/{name}") for name in cls._fields))
