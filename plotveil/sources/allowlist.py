"""The manually maintained list of subreddits to collect: one case-sensitive name per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotveil.functions.text import trim_white_space


def parse_allowlist(lines: DataFrame) -> DataFrame:
    """Parse each non-blank `line` into a trimmed `subreddit` name."""
    names = lines.select(trim_white_space("line").alias("subreddit"))
    return names.filter(F.col("subreddit") != "")


def require_non_empty(allowlist: DataFrame) -> DataFrame:
    """Raise ValueError for an empty allowlist, which would silently select nothing."""
    if allowlist.isEmpty():
        raise ValueError("the allowlist names no community")
    return allowlist


def read_allowlist(spark: SparkSession, path: str) -> DataFrame:
    """Read an allowlist file into a `subreddit` column; raise ValueError if it is empty."""
    return require_non_empty(
        parse_allowlist(spark.read.text(path, lineSep="\n").toDF("line"))
    )
