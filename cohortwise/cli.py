"""Command-line interface: ``python -m cohortwise COMMAND ...``, one subcommand per job or query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from cohortwise.errors import DataQualityError, FitError
from cohortwise.incremental import backlog
from cohortwise.jobs import (
    backtest,
    ledger,
    order_files,
    raw_data,
    refresh,
    star_schema,
    valuation_marts,
)
from cohortwise.jobs import marts as mart_job
from cohortwise.operators import quality
from cohortwise.plans import (
    checks,
    forecasts,
    intake,
    marketing,
    marts,
    planning,
    reports,
    steps,
    survival,
    value,
    views,
)
from cohortwise.session import build_session
from cohortwise.sources.exports import write_mart
from cohortwise.sources.scratch import cached
from cohortwise.streaming import runs

_JOBS = (
    raw_data.audit_and_export_raw,
    raw_data.quarantine_and_publish_raw,
    mart_job.build_marts,
    valuation_marts.export_standard_valuation,
    valuation_marts.export_valuation_marts,
    valuation_marts.fit_survival_marts,
    refresh.full_refresh,
    refresh.full_refresh_with_restart,
    star_schema.publish_star_schema,
    star_schema.publish_valuation_tables,
    ledger.consolidate_order_ledger,
    backtest.backtest_channel_valuation,
    order_files.ingest_order_files,
    order_files.load_text_files,
)
_QUERY_MODULES = (
    intake,
    marts,
    views,
    marketing,
    reports,
    checks,
    survival,
    planning,
    value,
    forecasts,
)
_ARGPARSE_OPTIONS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    datetime: {"type": datetime.fromisoformat},
    Sequence[datetime]: {"type": datetime.fromisoformat, "nargs": "+"},
}

_log = logging.getLogger(__name__)


def get_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs and queries by name. Each takes a session first and returns a DataFrame."""
    discovered_commands = [
        function
        for module in (backlog, runs, *_QUERY_MODULES, steps)
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    ]
    return {function.__name__: function for function in (*_JOBS, *discovered_commands)}


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    output_parser.add_argument("--format", choices=("csv", "parquet"), default="csv")

    parser = argparse.ArgumentParser(prog="cohortwise")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in get_commands().items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            parents=[output_parser],
            help=docstring.splitlines()[0],
            description=docstring,
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            options = _ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation, {})
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(flag, default=parameter.default, **options)
    return parser


def _save_or_show(df: DataFrame, output_dir: str | None, file_format: str) -> None:
    if output_dir:
        write_mart(df, output_dir, file_format)
    else:
        df.show(truncate=32)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 if a data quality check or model fit fails."""
    arguments = vars(_build_parser().parse_args(argv))
    name, output_dir, file_format = (
        arguments.pop(key) for key in ("command", "save", "format")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortwise").setLevel(logging.INFO)
    try:
        result_df = get_commands()[name](
            build_session(f"cohortwise {name}"), **arguments
        )
        if set(quality.REPORT_COLUMNS) <= set(result_df.columns):
            with cached(result_df) as report_df:
                _save_or_show(report_df, output_dir, file_format)
                quality.require(report_df)
        else:
            _save_or_show(result_df, output_dir, file_format)
    except (DataQualityError, FitError) as error:
        _log.error("%s", error)
        return 1
    return 0
