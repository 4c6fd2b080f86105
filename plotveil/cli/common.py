"""Shared helpers for CLI commands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from plotveil.plans.run import Run
from plotveil.session import build_session


def add_command(
    subparsers, name: str, handler: Callable[[Namespace], None]
) -> ArgumentParser:
    """Register `handler` as a subcommand, using its docstring as the help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler, command=name)
    return parser


def add_run_options(parser: ArgumentParser) -> None:
    """Add the options used by `start_run`."""
    parser.add_argument("--output-root", required=True, help="gets one folder per run")
    parser.add_argument(
        "--run-id", help="names the run; repeat it to resume a stopped run"
    )


def start_session(arguments: Namespace) -> SparkSession:
    """Return a SparkSession with the subcommand in its application name."""
    return build_session(f"plotveil {arguments.command}")


def start_run(arguments: Namespace) -> Run:
    """Start or resume a run and print its output directory."""
    run = Run(start_session(arguments), arguments.output_root, arguments.run_id)
    print(f"run: {run.folder}", flush=True)
    return run
