"""Batch and streaming readers for folders of dump files.

A dump is a JSON Lines file, either uncompressed or compressed as .gz, .bz2 or .zst. A large dump
may instead be a `file_name=NAME` folder of part files, which can be written and read in parallel.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plotveil.functions.text import replace
from plotveil.operators.joins import lookup_join
from plotveil.session import shuffle_partitions
from plotveil.sources.records import RecordKind, select_valid_records, parse_lines
from plotveil.storage import materialize

# Spark has no codec for these formats and would silently read the compressed bytes as lines.
UNSUPPORTED_SUFFIXES = (".xz", ".lzma", ".lz", ".7z", ".zip", ".rar", ".br", ".tgz")
_RECOMPRESS_HINT = "unpack these dumps or repack them as .bz2: "

# These formats aren't splittable, so Spark decompresses each file in a single task.
_UNSPLITTABLE_SUFFIXES = (".gz", ".zst")

# A carriage return is whitespace in JSON and must not be treated as a line separator.
_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# Downloads keep the mirror's modification time, and by default a stream skips older files.
UNLIMITED_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _open(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read `path` as text; raise ValueError if a file has an unsupported compression format."""
    text_df = spark.read.options(**_READ_OPTIONS).text(path)
    if unsupported_files := _files_with_suffix(text_df, UNSUPPORTED_SUFFIXES):
        raise ValueError(_RECOMPRESS_HINT + ", ".join(unsupported_files))
    return text_df


def _files_with_suffix(text_df: DataFrame, suffixes: tuple[str, ...]) -> list[str]:
    return sorted(
        path for path in text_df.inputFiles() if path.lower().endswith(suffixes)
    )


def _parent_dir_name() -> Column:
    return F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)


def _source_path() -> Column:
    """Return the input file's path, or its parent folder if it is a part file of a dump."""
    path = F.col("_metadata.file_path")
    folder = F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))
    return F.when(_parent_dir_name().startswith("file_name="), folder).otherwise(path)


def _url_decode(name: Column) -> Column:
    return F.when(
        name.contains("%"), F.url_decode(replace(name, "+", "%2B"))
    ).otherwise(name)


def _dump_name() -> Column:
    # Names are URL-encoded, and folder names are escaped a second time as partition values.
    parent = _parent_dir_name()
    name_from_folder = _url_decode(_url_decode(F.substring_index(parent, "=", -1)))
    name_from_file = _url_decode(F.col("_metadata.file_name"))
    file_name = F.when(parent.startswith("file_name="), name_from_folder).otherwise(
        name_from_file
    )
    return file_name.alias("file_name")


def _lines_with_file_name(text_df: DataFrame) -> DataFrame:
    return text_df.select(_dump_name(), F.col("value").alias("line"))


def _repartition_if_unsplittable(lines: DataFrame, text_df: DataFrame) -> DataFrame:
    """Rebalance if any file is unsplittable, since parsing costs far more than decompression."""
    return (
        lines.hint("rebalance")
        if _files_with_suffix(text_df, _UNSPLITTABLE_SUFFIXES)
        else lines
    )


def read_dump_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the dumps under `path` into `file_name` and `line` columns, one row per line."""
    text_df = _open(spark, path)
    return _repartition_if_unsplittable(_lines_with_file_name(text_df), text_df)


def read_dump_files(spark: SparkSession, files: list[str]) -> DataFrame:
    """Call `read_dump_lines` on exactly these files, escaping glob characters in their paths."""
    return read_dump_lines(
        spark, [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in files]
    )


def read_dump_lines_with_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read dump lines with a `line_id` that sorts by file, then by position within the file."""
    text_df = _open(spark, path)
    line_id = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    return _repartition_if_unsplittable(
        _lines_with_file_name(text_df).withColumn("line_id", line_id), text_df
    )


def read_lines_with_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Read dump lines with a 1-based `line_no` within each dump.

    Lines are counted per input split, so only a dump's split counts are shuffled to a single task.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = read_dump_lines_with_ids(spark, path)
    lines = materialize(lines.select("file_name", "line", "line_id.*"))
    splits = lines.groupBy("file_name", *split_keys).agg(
        F.expr("min(row) first"), F.expr("count(1) n")
    )
    running_total = F.sum("n").over(
        Window.partitionBy("file_name").orderBy(*split_keys)
    )
    offsets = splits.select(
        *split_keys, (running_total - F.expr("n + first - 1")).alias("shift")
    )
    with_offsets = lookup_join(lines, materialize(offsets), split_keys)
    return with_offsets.selectExpr("file_name", "row + shift AS line_no", "line")


def stream_dump_files(spark: SparkSession, landing: str) -> DataFrame:
    """Stream one row per file in a landing folder, without reading file contents.

    Each row has the file's `path`, and the `file_name` and `location` of the dump it belongs to.
    Empty files are skipped. Raises ValueError if an existing dump has an unsupported format.
    """
    _open(spark, landing)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.options(
        recursiveFileLookup="true", maxFileAge=UNLIMITED_FILE_AGE
    ).load(landing)
    return files.select(_dump_name(), _source_path().alias("location"), "path")


def stream_dump_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Stream the dump lines in a landing folder, processing each file once.

    Raises ValueError if an existing dump has an unsupported format. One that arrives later fails
    its micro-batch before any of that batch is committed.
    """
    existing_df = _open(spark, landing)
    text_df = spark.readStream.options(
        **_READ_OPTIONS, maxFileAge=UNLIMITED_FILE_AGE
    ).text(landing)
    error = F.raise_error(F.concat(F.lit(_RECOMPRESS_HINT), "_metadata.file_path"))
    suffix = F.concat(
        F.lit("."), F.lower(F.substring_index("_metadata.file_name", ".", -1))
    )
    format_check = F.when(suffix.isin(*UNSUPPORTED_SUFFIXES), error)
    lines = _lines_with_file_name(text_df).withColumn(
        "line", format_check.otherwise(F.col("line"))
    )
    if _files_with_suffix(existing_df, _UNSPLITTABLE_SUFFIXES):
        return lines.repartition(shuffle_partitions(spark))
    return lines


def read_records(spark: SparkSession, path: str, kind: RecordKind) -> DataFrame:
    """Read valid typed records with their `file_name`; use `plans.ingest` to keep rejects too."""
    return select_valid_records(
        parse_lines(read_dump_lines(spark, path), kind), kind, "file_name"
    )
