"""Dataset job: builds train, dev and test examples from exported comments."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotveil import schemas
from plotveil.functions import example_text
from plotveil.operators.near_duplicates import drop_near_duplicates
from plotveil.operators.similarity.threshold import JaccardThreshold
from plotveil.operators.splits import (
    SPLIT_SEED,
    SPLIT_SHARES,
    split_by_time,
    split_randomly,
)
from plotveil.plans.collect import NEGATIVES, POSITIVES, CollectOptions, collect
from plotveil.plans.run import Run
from plotveil.sources import sinks
from plotveil.sources.exports import read_exports
from plotveil.storage import expand_glob, materialize, scratch_scope

EXAMPLES = "examples"
SPLITS = "splits"


@dataclass(frozen=True)
class DatasetOptions:
    """Options for converting comments to examples. See `functions.example_text` for the modes."""

    text_mode: str = "plain"
    label_level: str = "document"
    # Split and sort chronologically instead of randomly.
    temporal: bool = False
    # Drop every comment with a near-duplicate within `max_distance` to prevent train/test leakage.
    deduplicate: bool = False
    max_distance: float = 0.05
    seed: int = SPLIT_SEED

    def __post_init__(self) -> None:
        example_text.validate_modes(self.text_mode, self.label_level)
        JaccardThreshold(self.max_distance)


DEFAULT_OPTIONS = DatasetOptions()


@dataclass(frozen=True)
class Dataset:
    """A saved dataset: the JSON Lines directory of each split, and the examples with their ids."""

    folders: dict[str, str]
    examples: DataFrame


def example_columns(text: Column) -> list[Column | str]:
    """Return the columns that project a comment onto `schemas.EXAMPLE`."""
    return [
        text.alias("text"),
        F.col("contains_spoiler").alias("spoiler"),
        "permalink",
        "created",
    ]


def to_examples(
    comments: DataFrame, options: DatasetOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Optionally deduplicate, then split and render comments as `schemas.INDEXED_EXAMPLE` rows."""
    comments = comments.select("id", "text", "contains_spoiler", "permalink", "created")
    if options.deduplicate or options.temporal:
        # Both steps scan the comments several times, reading only one or two columns each time.
        comments = materialize(comments)
    if options.deduplicate:
        comments = drop_near_duplicates(comments, options.max_distance)
        if options.temporal:
            comments = materialize(comments)
    if options.temporal:
        split_df = split_by_time(comments)
    else:
        split_df = split_randomly(comments, seed=options.seed)
    text = example_text.from_markdown("text", options.text_mode, options.label_level)
    return split_df.select("id", "split", *example_columns(text))


def _sort_examples(examples: DataFrame, options: DatasetOptions) -> DataFrame:
    """Sort stored examples so each split, read in file name order, is chronological or shuffled."""
    random_key = F.xxhash64(F.lit(options.seed), "id", "text")
    if options.temporal:
        # The row index breaks ties, so many identical rows can still be range-partitioned.
        return examples.orderBy("split", "created", random_key, "_metadata.row_index")
    # Partitioning and sorting locally by a random key gives a random order with no sampling pass.
    shuffled = examples.withColumn("draw", random_key).hint("rebalance", "draw")
    return shuffled.sortWithinPartitions("split", "draw")


def build_dataset(
    run: Run, export_paths: list[str], options: DatasetOptions = DEFAULT_OPTIONS
) -> Dataset:
    """Run or resume the job, writing each split to `splits/SPLIT-TEXT_MODE-LABEL_LEVEL-RUN`."""
    spark = run.spark
    export_paths = [
        path for pattern in export_paths for path in expand_glob(spark, pattern)
    ]
    run.pin_options("dataset", options, export_paths)
    with scratch_scope(spark):
        run.save(
            EXAMPLES,
            lambda: sinks.parquet(
                to_examples(read_exports(spark, export_paths), options)
            ),
        )
    examples = spark.read.schema(schemas.INDEXED_EXAMPLE).parquet(run.path(EXAMPLES))
    variant = f"{options.text_mode}-{options.label_level}-{run.id}"
    dir_names = {split: f"{split}-{variant}" for split in SPLIT_SHARES}

    def write_splits(path: str) -> None:
        sorted_df = _sort_examples(examples, options).select(
            "split", *schemas.EXAMPLE.names
        )
        sinks.save_in_folders(
            spark, sinks.json_lines_writer(sorted_df), path, "split", dir_names
        )

    root = run.stage(SPLITS, write_splits)
    return Dataset(
        {split: f"{root}/{name}" for split, name in dir_names.items()}, examples
    )


def build_dataset_from_dumps(
    run: Run, collect_options: CollectOptions, options: DatasetOptions = DEFAULT_OPTIONS
) -> Dataset:
    """Collect positives and negatives and build a dataset from them in one resumable run."""
    if not {POSITIVES, NEGATIVES} <= set(collect_options.outputs):
        raise ValueError(
            "a dataset needs both the positives and the negatives collected"
        )
    collect(run, collect_options)
    return build_dataset(run, [run.path(POSITIVES), run.path(NEGATIVES)], options)
