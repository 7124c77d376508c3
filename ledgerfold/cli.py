"""The command line: run a SQL file with its settings, or one of the ready-made jobs."""

import argparse
import inspect
import sys
import tomllib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import is_dataclass, replace
from pathlib import Path
from textwrap import shorten
from typing import Any

from ledgerfold import jobs
from ledgerfold.functions.periods import today
from ledgerfold.operators.reconcile import verify_copy
from ledgerfold.plans.chain import ChainError, SqlFile, run_chain
from ledgerfold.plans.loader import Job
from ledgerfold.session import build_session
from ledgerfold.settings import JobSettings, SettingsError
from ledgerfold.sources.sql_template import SqlTemplate
from ledgerfold.sources.stored import StoredTable
from ledgerfold.workspace import reused

EXIT_TABLES_DIFFER = FILES_FAILED = 1
EXIT_USAGE_ERROR = 2

# Accepted override types, keyed by the type of the option's default value.
_ACCEPTED_OPTION_TYPES = {
    float: int | float,
    tuple: list,
    type(Path()): str,
    type(None): object,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Invalid settings are rejected before Spark starts."""
    options = _build_parser().parse_args(argv)
    try:
        return options.command(options) or 0
    except (SettingsError, FileNotFoundError, FileExistsError) as error:
        print(f"ledgerfold: {error}", file=sys.stderr)
        return EXIT_USAGE_ERROR


def _load(options: argparse.Namespace) -> None:
    settings = JobSettings.from_file(options.settings_file, dict(options.set))
    query = SqlTemplate.from_file(options.sql_file)
    Job(build_session(), settings).run(query)
    print(f"{settings.name}: done")


def _load_files(options: argparse.Namespace) -> None:
    settings = JobSettings.from_file(options.settings_file, dict(options.set))
    Job(build_session(), settings).load_files(options.folder)
    print(f"{settings.name}: done")


def _run_chain(options: argparse.Namespace) -> int:
    overrides = dict(options.set)
    files = [
        SqlFile.read(sql.with_suffix(".toml"), sql, overrides)
        for sql in options.sql_files
    ]
    try:
        run_chain(build_session(), files, options.status_folder)
    except ChainError as error:
        print(f"ledgerfold: {error}", file=sys.stderr)
        return FILES_FAILED
    return 0


def _run_job(options: argparse.Namespace) -> None:
    job_kwargs = _job_options(options.job, dict(options.set))
    result_df = getattr(jobs, options.job)(
        build_session(), options.data_dir, **job_kwargs
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name in jobs.__all__:
        print(f"{name}: {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")


def _describe_job(options: argparse.Namespace) -> None:
    print(inspect.getdoc(getattr(jobs, options.job)), end="\n\n")
    for name, default in _flatten_options(_job_defaults(options.job)):
        print(f"{name} = {default}")


def _list_versions(options: argparse.Namespace) -> None:
    for version in _open_table(options.table).history():
        notes = (
            f", {name}: {shorten(str(value), 60)}"
            for name, value in version.notes.items()
        )
        print(f"version {version.number}{''.join(notes)}")


def _restore(options: argparse.Namespace) -> None:
    try:
        _open_table(options.table).restore(options.version)
    except LookupError:
        raise SettingsError(
            f"{options.table} has no version {options.version}"
        ) from None


def _compact(options: argparse.Namespace) -> None:
    print(_open_table(options.table).compact())


def _list_unused_folders(options: argparse.Namespace) -> None:
    for folder in _open_table(options.table).unused_folders(options.keep):
        print(folder)


def _verify(options: argparse.Namespace) -> int:
    spark = build_session()
    source_df = spark.read.parquet(options.source)
    copy_df = spark.read.parquet(options.copy)
    with reused(
        verify_copy(source_df, copy_df, options.by).where("NOT is_equal")
    ) as diff_df:
        if diff_df.isEmpty():
            print("The copy equals its source")
            return 0
        diff_df.show()
        return EXIT_TABLES_DIFFER


def _open_table(path: str) -> StoredTable:
    return StoredTable.open(build_session(), path)


def _job_defaults(job_name: str) -> dict[str, Any]:
    """Return a job's default options, with ``run_date`` resolved to ``today()``."""
    _, _, *parameters = inspect.signature(getattr(jobs, job_name)).parameters.values()
    return {p.name: today() if p.name == "run_date" else p.default for p in parameters}


def _job_options(job_name: str, overrides: Mapping[str, Any]) -> dict[str, Any]:
    """Apply ``overrides`` to a job's defaults, validating each against its default's type."""
    options = _job_defaults(job_name)
    defaults = dict(_flatten_options(options))
    for name, value in overrides.items():
        if name not in defaults:
            raise SettingsError(f"{job_name} has no option {name}")
        default_type = type(defaults[name])
        if not isinstance(
            value, _ACCEPTED_OPTION_TYPES.get(default_type, default_type)
        ):
            raise SettingsError(f"{name} cannot be of type {type(value).__name__}")
        try:
            options = _with_option(options, name, value)
        except ValueError as error:
            raise SettingsError(str(error)) from error
    return options


def _flatten_options(
    options: Mapping[str, Any], prefix: str = ""
) -> Iterator[tuple[str, Any]]:
    """Yield each leaf value in ``options`` with its dotted name, such as ``dates.start``."""
    for name, value in options.items():
        if is_dataclass(value):
            yield from _flatten_options(vars(value), f"{prefix}{name}.")
        else:
            yield prefix + name, value


def _with_option(
    options: Mapping[str, Any], dotted_name: str, value: Any
) -> dict[str, Any]:
    name, _, nested_name = dotted_name.partition(".")
    if nested_name:
        value = replace(
            options[name], **_with_option(vars(options[name]), nested_name, value)
        )
    return {**options, name: value}


def _parse_assignment(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, reading the value as TOML and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("ledgerfold", description=__doc__)
    commands = parser.add_subparsers(required=True)
    set_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_assignment,
        "metavar": "NAME=VALUE",
    }

    load = commands.add_parser("load", help="run a SQL file and load its result")
    load.add_argument("settings_file", type=Path)
    load.add_argument("sql_file", type=Path)
    load.add_argument(
        "--set", help="override a setting, such as dates.start", **set_kwargs
    )
    load.set_defaults(command=_load)

    files = commands.add_parser("load-files", help="load a folder of delimited files")
    files.add_argument("settings_file", type=Path)
    files.add_argument("folder")
    files.add_argument(
        "--set", help="override a setting, such as target.folder", **set_kwargs
    )
    files.set_defaults(command=_load_files)

    chain = commands.add_parser(
        "chain", help="run SQL files that read each other's targets"
    )
    chain.add_argument("status_folder", help="where each file's status is recorded")
    chain.add_argument(
        "sql_files", nargs="+", type=Path, help="each NAME.sql beside its NAME.toml"
    )
    chain.add_argument("--set", help="override a setting of all files", **set_kwargs)
    chain.set_defaults(command=_run_chain)

    run = commands.add_parser("run", help="run a ready-made job")
    run.add_argument("job", choices=jobs.__all__, metavar="job")
    run.add_argument("data_dir", help="the folder that holds the input tables")
    run.add_argument(
        "--set", help="give the job an option, such as output_dir", **set_kwargs
    )
    run.add_argument(
        "--save", metavar="FOLDER", help="write the result instead of showing it"
    )
    run.set_defaults(command=_run_job)

    commands.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    describe = commands.add_parser(
        "describe", help="show what a job does, and its options"
    )
    describe.add_argument("job", choices=jobs.__all__, metavar="job")
    describe.set_defaults(command=_describe_job)

    versions = commands.add_parser(
        "versions", help="list the versions of a stored table"
    )
    versions.add_argument("table")
    versions.set_defaults(command=_list_versions)

    restore = commands.add_parser(
        "restore", help="make an earlier version of a table current"
    )
    restore.add_argument("table")
    restore.add_argument("version", type=int)
    restore.set_defaults(command=_restore)

    compact = commands.add_parser(
        "compact", help="rewrite a stored table into one Parquet folder"
    )
    compact.add_argument("table")
    compact.set_defaults(command=_compact)

    unused = commands.add_parser(
        "unused", help="list the folders that only old versions need"
    )
    unused.add_argument("table")
    unused.add_argument(
        "--keep", type=int, default=1, help="how many earlier versions to keep"
    )
    unused.set_defaults(command=_list_unused_folders)

    verify = commands.add_parser(
        "verify", help="compare a Parquet copy with its source"
    )
    verify.add_argument("source")
    verify.add_argument("copy")
    verify.add_argument(
        "--by", nargs="*", default=[], help="the columns to locate differences by"
    )
    verify.set_defaults(command=_verify)
    return parser
