"""Writers and readers for a run's activity reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from plotveil import storage
from plotveil.operators.joins import union_all
from plotveil.plans.run import Run
from plotveil.reports import activity as reports
from plotveil.sources import sinks

MONTHLY_COMMENTS = "monthly-comments"
MONTHLY_POSITIVES = "monthly-positives"
LEADERS = "monthly-leaders"
LEADERS_HEADER = "monthly-leaders-header"
RANKING = "community-ranking"


def _to_single_sorted_partition(df: DataFrame) -> DataFrame:
    """Repartition to a single partition sorted by the first column.

    Intended for tables with one row per month, whose first column starts with that month.
    """
    return df.repartition(1).sortWithinPartitions(df.columns[0])


def write_monthly_totals(run: Run, activity: DataFrame) -> None:
    """Write monthly comment and positive counts to two headerless CSV directories."""

    def build_series_writer(count_col: str) -> DataFrameWriter:
        totals = reports.monthly_totals(activity).filter(F.col(count_col) > 0)
        lines = totals.selectExpr("month || '-01T00:00:00.000Z' AS start", count_col)
        return sinks.headerless_csv_writer(_to_single_sorted_partition(lines))

    run.save(MONTHLY_COMMENTS, lambda: build_series_writer("n_comments"))
    run.save(MONTHLY_POSITIVES, lambda: build_series_writer("n_positives"))


def write_wide_report(
    run: Run, activity: DataFrame, top_communities: Sequence[str]
) -> None:
    """Write monthly positive counts per top community, with the header in a separate directory."""

    def write_header(path: str) -> None:
        storage.write_text_file(
            run.spark,
            f"{path}/header.csv",
            reports.format_wide_header(top_communities) + "\n",
        )

    lines = _to_single_sorted_partition(
        reports.format_wide_lines(activity, top_communities)
    )
    run.save(LEADERS, lambda: sinks.text_writer(lines))
    run.stage(LEADERS_HEADER, write_header)


def write_ranking(run: Run, counts: DataFrame) -> None:
    """Write each community's `subreddit` and count `n` in rank order, as headerless CSV."""
    ordered = counts.select("subreddit", "n").orderBy(F.desc("n"), "subreddit")
    run.save(RANKING, lambda: sinks.headerless_csv_writer(ordered))


def read_series(run: Run, stage: str) -> DataFrame:
    """Read a time series written by `write_monthly_totals` as `month` and count `n`."""
    lines = run.spark.read.csv(run.path(stage), schema="start string, n bigint")
    return lines.selectExpr("left(start, 7) AS month", "n")


def read_wide_lines(run: Run) -> DataFrame:
    """Read the wide report as `line_no` and `line`: the header (line 0), then a line per month."""
    header = run.spark.read.text(run.path(LEADERS_HEADER)).selectExpr("0", "value")
    data_lines = run.spark.read.text(run.path(LEADERS))
    numbered = data_lines.selectExpr("row_number() OVER (ORDER BY value)", "value")
    return header.union(numbered).toDF("line_no", "line")


def read_wide_report(run: Run) -> DataFrame:
    """Parse the wide report into `month` and a `counts` array that ends with the "others" total."""
    fields = run.spark.read.text(run.path(LEADERS)).select(
        F.split("value", ",").alias("fields")
    )
    return fields.selectExpr(
        "left(fields[0], 7) AS month",
        "cast(slice(fields, 2, size(fields)) AS array<bigint>) AS counts",
    )


def read_statistics(run: Run, top_communities: Sequence[str]) -> DataFrame:
    """Read all monthly reports as a long-format table of `report`, `month`, `subreddit` and `n`."""
    series = [
        read_series(run, stage).selectExpr(
            f"'{report}' AS report", "month", "'' AS subreddit", "n"
        )
        for report, stage in (
            ("total", MONTHLY_COMMENTS),
            ("positives", MONTHLY_POSITIVES),
        )
    ]
    exploded = read_wide_report(run).selectExpr(
        "month", "posexplode(counts) AS (slot, n)"
    )
    unpivoted = exploded.select(
        F.when(F.col("slot") < len(top_communities), "leader")
        .otherwise("others")
        .alias("report"),
        "month",
        F.get(F.lit([*top_communities, ""]), "slot").alias("subreddit"),
        "n",
    )
    return union_all([*series, unpivoted])
