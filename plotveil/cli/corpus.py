"""Commands that collect comments from dumps and build datasets from them."""

from argparse import ArgumentParser, Namespace

from plotveil.cli.common import add_command, add_run_options, start_run
from plotveil.functions.example_text import LABEL_LEVELS, TEXT_MODES
from plotveil.operators.selection import SelectionRules
from plotveil.plans.collect import (
    NEGATIVES,
    OUTPUTS,
    POSITIVES,
    CollectOptions,
    collect,
)
from plotveil.plans.dataset import (
    DatasetOptions,
    build_dataset,
    build_dataset_from_dumps,
)

_DEFAULT_HELP_SUFFIX = " (default: %(default)s)"


def add_commands(subparsers) -> None:
    """Register the `collect`, `dataset` and `build` subcommands."""
    parser = add_command(subparsers, "collect", _run_collect)
    parser.add_argument("outputs", nargs="+", choices=OUTPUTS, help="what to write")
    parser.add_argument(
        "--month", metavar="YYYY-MM", help="rank communities in this month only"
    )
    parser.add_argument(
        "--top", type=int, help="leading communities per month" + _DEFAULT_HELP_SUFFIX
    )
    _add_collect_options(parser)
    add_run_options(parser)

    parser = add_command(subparsers, "dataset", _run_dataset)
    parser.add_argument(
        "exports", nargs="+", help="JSON-lines folders of positives and negatives"
    )
    _add_dataset_options(parser)
    add_run_options(parser)

    parser = add_command(subparsers, "build", _run_build)
    parser.set_defaults(outputs=(POSITIVES, NEGATIVES))
    _add_collect_options(parser)
    _add_dataset_options(parser)
    add_run_options(parser)


def _run_collect(arguments: Namespace) -> None:
    """Read the dumps once and write statistics, positives and negatives."""
    options = _build_collect_options(arguments)
    _print_summary(collect(start_run(arguments), options).summary().first().asDict())


def _run_dataset(arguments: Namespace) -> None:
    """Merge exports, render their texts and write train, dev and test splits."""
    options = _build_dataset_options(arguments)
    _print_summary(
        build_dataset(start_run(arguments), arguments.exports, options).folders
    )


def _run_build(arguments: Namespace) -> None:
    """Go from raw dumps to a balanced dataset in one restartable run."""
    collect_options = _build_collect_options(arguments)
    dataset_options = _build_dataset_options(arguments)
    _print_summary(
        build_dataset_from_dumps(
            start_run(arguments), collect_options, dataset_options
        ).folders
    )


def _print_summary(outcome: dict[str, object]) -> None:
    for name, value in outcome.items():
        print(f"{name}: {value}")


def _add_collect_options(parser: ArgumentParser) -> None:
    parser.set_defaults(month=None, top=CollectOptions.top_communities)
    add = parser.add_argument_group("collection").add_argument
    add("--comments", required=True, help="folder of comment dumps")
    add("--posts", help="folder of post dumps; needed for positives and negatives")
    add("--allowlist", help="file with one community per line; needed likewise")
    add(
        "--parsed",
        action="store_true",
        help="comments and posts are ingested tables, not dumps",
    )
    add(
        "--export-month",
        metavar="YYYY-MM",
        help="export the comments of this month only",
    )
    add(
        "--unescape",
        action="store_true",
        help="read &gt; and &lt; in texts as brackets",
    )
    add(
        "--bots",
        nargs="*",
        default=SelectionRules.bots,
        help="authors to leave out" + _DEFAULT_HELP_SUFFIX,
    )
    add(
        "--min-score",
        type=int,
        default=SelectionRules.min_score,
        help="of a negative" + _DEFAULT_HELP_SUFFIX,
    )
    add(
        "--title-warning",
        default=SelectionRules.title_warning,
        help="pattern in a title" + _DEFAULT_HELP_SUFFIX,
    )
    add(
        "--exact-balance",
        action="store_true",
        help="balance exactly, not only on average",
    )
    add(
        "--sample-seed",
        type=int,
        default=CollectOptions.seed,
        help="for negatives" + _DEFAULT_HELP_SUFFIX,
    )


def _build_collect_options(arguments: Namespace) -> CollectOptions:
    return CollectOptions(
        comments=arguments.comments,
        posts=arguments.posts,
        allowlist=arguments.allowlist,
        outputs=tuple(arguments.outputs),
        parsed=arguments.parsed,
        export_month=arguments.export_month,
        month=arguments.month,
        top_communities=arguments.top,
        unescape=arguments.unescape,
        exact_balance=arguments.exact_balance,
        seed=arguments.sample_seed,
        rules=SelectionRules(
            tuple(arguments.bots), arguments.min_score, arguments.title_warning
        ),
    )


def _add_dataset_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("dataset").add_argument
    defaults = DatasetOptions()
    add(
        "--text-mode",
        choices=TEXT_MODES,
        default=defaults.text_mode,
        help=_DEFAULT_HELP_SUFFIX,
    )
    add(
        "--label-level",
        choices=LABEL_LEVELS,
        default=defaults.label_level,
        help=_DEFAULT_HELP_SUFFIX,
    )
    add(
        "--temporal",
        action="store_true",
        help="split and order by time instead of at random",
    )
    add(
        "--deduplicate",
        action="store_true",
        help="drop every comment that has a near copy",
    )
    add(
        "--max-distance",
        type=float,
        default=defaults.max_distance,
        help="of a near copy" + _DEFAULT_HELP_SUFFIX,
    )
    add(
        "--split-seed",
        type=int,
        default=defaults.seed,
        help="for splits and order" + _DEFAULT_HELP_SUFFIX,
    )


def _build_dataset_options(arguments: Namespace) -> DatasetOptions:
    return DatasetOptions(
        text_mode=arguments.text_mode,
        label_level=arguments.label_level,
        temporal=arguments.temporal,
        deduplicate=arguments.deduplicate,
        max_distance=arguments.max_distance,
        seed=arguments.split_seed,
    )
