"""Corpus analysis commands: predefined queries and the baseline spoiler detector."""

from argparse import Namespace

from plotveil import queries
from plotveil.cli.common import add_command, add_run_options, start_run
from plotveil.operators.exact_duplicates import drop_all_duplicate_texts
from plotveil.plans import detection
from plotveil.plans.ingest import ingest
from plotveil.sources import sinks
from plotveil.sources.exports import read_exports
from plotveil.sources.records import COMMENTS


def add_commands(subparsers) -> None:
    """Register the `queries`, `query`, `train` and `flag` subcommands."""
    add_command(subparsers, "queries", _run_list_queries)

    parser = add_command(subparsers, "query", _run_query)
    parser.add_argument(
        "name", metavar="NAME", choices=queries.catalogue(), help="see `queries`"
    )
    parser.add_argument(
        "--snapshot", required=True, help="folder of the forum's Parquet tables"
    )
    add_run_options(parser)

    parser = add_command(subparsers, "train", _run_train)
    parser.add_argument(
        "exports", nargs="+", help="JSON-lines folders of positives and negatives"
    )
    add_run_options(parser)

    parser = add_command(subparsers, "flag", _run_flag)
    parser.add_argument("--comments", required=True, help="folder of comment dumps")
    parser.add_argument("--model", required=True, help="folder that `train` printed")
    add_run_options(parser)


def _run_list_queries(_: Namespace) -> None:
    """Name and describe the ready-made queries."""
    for name, query in queries.catalogue().items():
        print(f"{name:31}{query.__doc__}")


def _run_query(arguments: Namespace) -> None:
    """Run a ready-made query on a snapshot and save its result as Parquet."""
    run = start_run(arguments)
    query = queries.catalogue()[arguments.name]
    path = run.save(
        arguments.name, lambda: sinks.parquet(query(run.spark, arguments.snapshot))
    )
    run.spark.read.parquet(path).show()


def _run_train(arguments: Namespace) -> None:
    """Test the baseline spoiler detector on exports, then train it on all of them and save it."""
    run = start_run(arguments)
    exports_df = read_exports(run.spark, arguments.exports)
    detection.evaluate_detector(run, exports_df)
    print(f"model: {detection.train_detector(run, exports_df)}")


def _run_flag(arguments: Namespace) -> None:
    """Score dumped comments with a saved detector, to find spoilers that nobody marked."""
    run = start_run(arguments)
    model = detection.load_detector(run.spark, arguments.model)
    comments_df = drop_all_duplicate_texts(
        ingest(run, COMMENTS, arguments.comments).records
    )
    path = run.save(
        "scores", lambda: sinks.parquet(detection.flag_candidates(comments_df, model))
    )
    print(f"scores: {path}")
