"""Command-line interface. Each command module registers its subcommands on a shared parser."""

import argparse
import logging
from collections.abc import Sequence

import plotveil
from plotveil.cli import analysis, corpus, upkeep


def build_parser() -> argparse.ArgumentParser:
    """Build the top-level parser. Each subcommand sets `run` to a handler for the parsed args."""
    parser = argparse.ArgumentParser(prog="plotveil", description=plotveil.__doc__)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (corpus, upkeep, analysis):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On invalid input, print an error and exit with status 2."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(plotveil.__name__).setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except ValueError as exc:
        parser.error(str(exc))
