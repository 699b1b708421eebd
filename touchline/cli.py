"""Command-line interface. Run with ``python -m touchline <command>`` or ``spark-submit``."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.catalog import JOBS
from touchline.errors import DataQualityError, TouchlineError
from touchline.gold.jobs import read_updates
from touchline.gold.star import MODELS, StarSchema
from touchline.plans.end_to_end import build_platform
from touchline.plans.gold_runs import daily_load, full_refresh, release_gate
from touchline.quality.rules import ERROR, require_passed, results_to_dataframe
from touchline.session import run_concurrently, session_builder
from touchline.sources.inputs import read_silver
from touchline.sources.landing import read_delivery_folder
from touchline.sources.scratch import tidying_up
from touchline.sources.warehouse import Warehouse

PREVIEW_ROWS = 30

_OPTIONS = {
    "--source": "folder of input tables, a warehouse, or catalog:<namespace>",
    "--warehouse": "folder of the stored tables",
    "--folder": "folder of delivered files, with one subfolder per feed",
    "--run-id": "name of this delivery, such as its date; use it again to resume",
    "--namespace": "namespace of the session's catalog, such as gold",
    "--output": "new folder for the result as Parquet; without it the first rows are shown",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 on a ``TouchlineError``, such as a failed gate."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    try:
        with tidying_up():
            options.command(options)
    except TouchlineError as error:
        print(f"touchline: {error}", file=sys.stderr)
        return 1
    return 0


def _jobs(_: Namespace) -> None:
    """List the jobs available to 'run'."""
    for name, job in JOBS.items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: Namespace) -> None:
    """Run one job."""
    job = JOBS[options.job]
    accepts_warehouse = "warehouse" in inspect.signature(job).parameters
    job_kwargs = {"warehouse": options.warehouse} if accepts_warehouse else {}
    _write_or_show(job(_get_spark(), options.source, **job_kwargs), options.output)


def _ingest(options: Namespace) -> None:
    """Ingest new landing files, rebuild the silver layer and update the gold tables."""
    files = read_delivery_folder(_get_spark(), options.folder)
    _write_or_show(
        build_platform(
            _open_warehouse(options), files, options.full_refresh
        ).fingerprints()
    )


def _refresh(options: Namespace) -> None:
    """Rebuild all or selected gold tables from the silver layer."""
    silver = read_silver(_get_spark(), options.source)
    full_refresh(_open_warehouse(options), silver, options.tables)


def _daily(options: Namespace) -> None:
    """Update all or selected gold tables from the silver layer and run their data tests."""
    silver = read_silver(_get_spark(), options.source)
    updates = (
        read_updates(_get_spark(), options.source) if options.with_updates else None
    )
    daily_load(
        _open_warehouse(options), silver, options.run_id, updates, options.tables
    )


def _gate(options: Namespace) -> None:
    """Build and test candidate gold tables; exit with 1 if the release gate fails."""
    silver = read_silver(_get_spark(), options.source)
    gate_result = release_gate(_open_warehouse(options), silver, options.publish)
    _write_or_show(gate_result.report(_get_spark()))
    if not gate_result.release_allowed:
        raise DataQualityError(
            "release refused; the results are in candidate/test_results"
        )


def _test(options: Namespace) -> None:
    """Run data tests on all or selected gold tables and store the results; exit with 1 on error."""
    star_schema = StarSchema(_open_warehouse(options), {})
    results_by_table = run_concurrently(
        _get_spark(), (partial(star_schema.test, name) for name in options.tables)
    )
    results = [result for table_results in results_by_table for result in table_results]
    _write_or_show(results_to_dataframe(_get_spark(), results))
    require_passed([result for result in results if result.rule.severity == ERROR])


def _publish(options: Namespace) -> None:
    """Register the gold tables in the session catalog; later loads keep the entries up to date."""
    StarSchema(_open_warehouse(options), {}).publish(options.namespace)


def _sql(options: Namespace) -> None:
    """Query the stored tables with Spark SQL."""
    _open_warehouse(options).create_views()
    _write_or_show(_get_spark().sql(options.statement), options.output)


def _compact(options: Namespace) -> None:
    """Compact a table's small files, preserving its clustering."""
    _open_warehouse(options).table(options.table).compact()


def _unused(options: Namespace) -> None:
    """List the data folders referenced only by earlier table versions."""
    for folder in _open_warehouse(options).unused_folders():
        print(folder)


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_get_spark(), options.warehouse)


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(PREVIEW_ROWS, truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="touchline")
    subparsers = parser.add_subparsers(title="commands", required=True)

    def add_command(
        name: str,
        handler: Callable,
        required: Sequence[str] = (),
        optional: Sequence[str] = (),
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                option, required=option in required, help=_OPTIONS[option]
            )
        return subparser

    common_options = ("--source", "--warehouse")
    add_command("jobs", _jobs)
    run_parser = add_command("run", _run, ["--source"], ["--warehouse", "--output"])
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    ingest_parser = add_command("ingest", _ingest, ["--folder", "--warehouse"])
    ingest_parser.add_argument(
        "--full-refresh", action="store_true", help="rebuild the facts as well"
    )
    daily_parser = add_command("daily", _daily, [*common_options, "--run-id"])
    daily_parser.add_argument(
        "--with-updates",
        action="store_true",
        help="also merge match_updates and event_updates",
    )
    for command_parser in (
        daily_parser,
        add_command("refresh", _refresh, common_options),
        add_command("test", _test, ["--warehouse"]),
    ):
        command_parser.add_argument(
            "--tables", nargs="+", choices=MODELS, default=tuple(MODELS)
        )
    gate_parser = add_command("gate", _gate, common_options)
    gate_parser.add_argument(
        "--publish", action="store_true", help="publish the candidates if all pass"
    )
    add_command("publish", _publish, ["--warehouse", "--namespace"])
    add_command("sql", _sql, ["--warehouse"], ["--output"]).add_argument("statement")
    add_command("compact", _compact, ["--warehouse"]).add_argument("table")
    add_command("unused", _unused, ["--warehouse"])
    return parser
