"""Writers for the output formats. Every writer fails if the output path already exists."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from plotveil import storage

JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def json_lines_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a JSON Lines writer with explicit nulls and UTC timestamps."""
    return rows.write.format("json").options(**JSON_OPTIONS)


def headerless_csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that omits the header."""
    return rows.write.format("csv").options(**_CSV_OPTIONS)


def text_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a text writer for a single string column, one line per row."""
    return rows.write.format("text")


def parquet(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer, for typed tables read by downstream jobs."""
    return rows.write.format("parquet")


def rename_partition_folders(
    spark: SparkSession, path: str, names: Mapping[str, str]
) -> None:
    """Rename the partition folders of a newly written table according to `names`.

    Empty partitions get an empty folder, so that readers don't need to check whether it exists.
    """
    for partition, name in names.items():
        if storage.exists(spark, f"{path}/{partition}"):
            storage.rename(spark, f"{path}/{partition}", f"{path}/{name}")
        else:
            storage.make_folder(spark, f"{path}/{name}")


def save_in_folders(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    by: str,
    folders: Mapping[str, str],
) -> None:
    """Partition by column `by` and save each partition to `path/folders[value]`, in one pass."""
    writer.partitionBy(by).save(path)
    rename_partition_folders(
        spark, path, {f"{by}={value}": folder for value, folder in folders.items()}
    )
