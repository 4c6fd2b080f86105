"""Maintenance commands that update tables and reports as new dumps arrive."""

import time
from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from plotveil.cli.common import add_command, add_run_options, start_run, start_session
from plotveil.plans.maintenance import CommentTable, plan_downloads
from plotveil.plans.unpack import UnpackJob
from plotveil.plans.update import UpdateOptions, update_corpus
from plotveil.sources import dumps, mirrors
from plotveil.sources.allowlist import read_allowlist
from plotveil.sources.exports import stream_exports
from plotveil.sources.records import RECORD_KINDS, POSTS
from plotveil.streaming.corpus import IncrementalCorpus
from plotveil.streaming.counts import MonthlyCounts, SpoilerBursts, TopCommunities
from plotveil.streaming.duplicates import NearDuplicates, UniqueComments
from plotveil.streaming.ingest import IncrementalIngest, watch_dumps
from plotveil.streaming.job import StreamJob, await_queries
from plotveil.streaming.selection import PositivesExport, SpoilerDelays

_COMMENT_STREAM_JOBS = {
    "monthly-counts": MonthlyCounts,
    "top-communities": TopCommunities,
    "bursts": SpoilerBursts,
    "unique-comments": UniqueComments,
}


def add_commands(subparsers) -> None:
    """Register `plan-downloads`, `unpack`, `ingest`, `merge`, `update`, `follow` and `watch`."""
    parser = add_command(subparsers, "plan-downloads", _run_plan_downloads)
    parser.add_argument(
        "--pages", required=True, help="saved listing pages, one folder per kind"
    )
    _add_dump_root(parser)
    add_run_options(parser)

    parser = add_command(subparsers, "unpack", _run_unpack)
    parser.add_argument(
        "--downloads", required=True, help="packed dumps, one folder per kind"
    )
    _add_dump_root(parser)

    parser = add_command(subparsers, "ingest", _run_ingest)
    _add_dump_root(parser)
    _add_stream_options(parser)

    parser = add_command(subparsers, "merge", _run_merge)
    parser.add_argument("--comments", required=True, help="folder of comment dumps")
    parser.add_argument("--table", required=True, help="folder of the table's versions")

    parser = add_command(subparsers, "update", _run_update)
    parser.add_argument(
        "--stored-comments", required=True, help="table of earlier comments"
    )
    parser.add_argument("--stored-posts", required=True, help="table of earlier posts")
    parser.add_argument("--comments", required=True, help="folder of new comment dumps")
    parser.add_argument("--posts", required=True, help="folder of new post dumps")
    parser.add_argument(
        "--allowlist", required=True, help="file with one community per line"
    )
    add_run_options(parser)

    parser = add_command(subparsers, "follow", _run_follow)
    _add_dump_root(parser)
    parser.add_argument(
        "--allowlist", required=True, help="file with one community per line"
    )
    parser.add_argument(
        "--folder", required=True, help="keeps the typed tables and the editions"
    )
    parser.add_argument(
        "--pause", type=float, help="seconds between runs; without it, run once"
    )

    parser = add_command(subparsers, "watch", _run_watch)
    job_names = [*_COMMENT_STREAM_JOBS, "positives", "delays", "near-duplicates"]
    parser.add_argument("job", choices=job_names, help="what to keep current")
    parser.add_argument(
        "landing", help="where comment dumps or, for near-duplicates, exports land"
    )
    parser.add_argument(
        "--posts", help="folder of post dumps; needed for positives and delays"
    )
    parser.add_argument(
        "--allowlist", help="file with one community per line; for positives"
    )
    _add_stream_options(parser)


def _add_dump_root(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--dump-root", required=True, help="holds comments/ and submissions/"
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--folder", required=True, help="keeps the checkpoint and the results"
    )
    parser.add_argument(
        "--interval", help="such as '1 hour'; without it, end when caught up"
    )


def _run_plan_downloads(arguments: Namespace) -> None:
    """List the dumps that the mirrors offer and storage lacks."""
    run = start_run(arguments)
    pages_df = mirrors.read_index_pages(run.spark, arguments.pages)
    stored_files_df = mirrors.list_stored_files(run.spark, arguments.dump_root)
    print(
        f"dumps to fetch: {plan_downloads(run, pages_df, stored_files_df, arguments.dump_root).count()}"
    )


def _run_unpack(arguments: Namespace) -> None:
    """Unpack one whole copy of each downloaded dump, and report broken and spare files."""
    report_df = UnpackJob(
        start_session(arguments), arguments.downloads, arguments.dump_root
    ).run()
    report_df.groupBy("outcome").count().show()


def _run_ingest(arguments: Namespace) -> None:
    """Append the dumps that have newly landed to typed comment and post tables."""
    spark, queries = start_session(arguments), []
    for kind in RECORD_KINDS:
        files_df = dumps.stream_dump_files(spark, f"{arguments.dump_root}/{kind.name}")
        job = IncrementalIngest(spark, f"{arguments.folder}/{kind.name}", kind)
        queries.append(job.start(files_df, interval=arguments.interval))
    await_queries(*queries)


def _run_merge(arguments: Namespace) -> None:
    """Merge dumps into a table that holds the current version of every comment."""
    spark = start_session(arguments)
    lines_df = dumps.read_dump_lines_with_ids(spark, arguments.comments)
    CommentTable(spark, arguments.table).merge(lines_df).groupBy(
        "action"
    ).count().show()


def _run_update(arguments: Namespace) -> None:
    """Write the corpus as it stands with new dumps, and the comments added and withdrawn."""
    option_names = ("stored_comments", "stored_posts", "comments", "posts", "allowlist")
    options = UpdateOptions(**{name: getattr(arguments, name) for name in option_names})
    update_corpus(start_run(arguments), options).changes.groupBy(
        "change"
    ).count().show()


def _run_follow(arguments: Namespace) -> None:
    """Collect continuously: keep the statistics, the positives and the negative pool current."""
    corpus = IncrementalCorpus(start_session(arguments), arguments.folder)
    while True:
        corpus_version = corpus.catch_up(arguments.dump_root, arguments.allowlist)
        print(f"edition: {corpus_version.folder}", flush=True)
        if arguments.pause is None:
            return
        time.sleep(arguments.pause)


def _run_watch(arguments: Namespace) -> None:
    """Keep a report or an export current as files land; each dump name counts once."""
    spark = start_session(arguments)
    if arguments.job == "near-duplicates":
        job = NearDuplicates(spark, arguments.folder)
        await_queries(
            job.start(
                stream_exports(spark, arguments.landing), interval=arguments.interval
            )
        )
    else:
        job, *input_dirs = _resolve_job_and_input_dirs(spark, arguments)
        watch_dumps(job, *input_dirs, interval=arguments.interval)
    job.result().show()


def _resolve_job_and_input_dirs(
    spark: SparkSession, arguments: Namespace
) -> tuple[StreamJob, *tuple[str, ...]]:
    job_name = arguments.job
    job_dir = arguments.folder
    comments_dir = arguments.landing
    if job_name == "delays":
        return (
            SpoilerDelays(spark, job_dir),
            comments_dir,
            _get_required_option(arguments, "posts"),
        )
    if job_name == "positives":
        allowlist = read_allowlist(spark, _get_required_option(arguments, "allowlist"))
        posts_df = dumps.read_records(
            spark, _get_required_option(arguments, "posts"), POSTS
        )
        return PositivesExport(spark, job_dir, posts_df, allowlist), comments_dir
    return _COMMENT_STREAM_JOBS[job_name](spark, job_dir), comments_dir


def _get_required_option(arguments: Namespace, option: str) -> str:
    if (value := getattr(arguments, option)) is None:
        raise ValueError(f"watching {arguments.job} needs --{option}")
    return value
