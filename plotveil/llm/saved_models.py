"""Save and load trained models so that later Spark jobs can apply them to other tables.

Each model is written atomically to a directory that includes its training config. Saving to an
existing path raises FileExistsError, and loading a model of the wrong kind raises ValueError.
A loaded model produces exactly the same results as the original.
"""

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from plotveil import storage
from plotveil.llm.clustering import EncodingConfig
from plotveil.llm.codebooks import QuantiserConfig
from plotveil.llm.language_model.blocks import BLOCK_SCHEMA, build_records
from plotveil.llm.language_model.seating import PitmanYorPrior
from plotveil.llm.language_model.training import LanguageModel, SamplerConfig

_METADATA_FILE = "model.json"
_BLOCKS_DIR = "blocks"
# Keep row groups small: a model block can be megabytes, and readers load a whole row group at once.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 24,
    "parquet.page.size.row.check.min": 1,
}


def _save_model(
    spark: SparkSession, path: str, metadata: dict, blocks: DataFrame | None = None
) -> None:
    def write(output_dir: str) -> None:
        if blocks is not None:
            blocks.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
                f"{output_dir}/{_BLOCKS_DIR}"
            )
        storage.write_text_file(
            spark, f"{output_dir}/{_METADATA_FILE}", json.dumps(metadata)
        )

    if storage.exists(spark, path):
        raise FileExistsError(path)
    storage.write_atomically(spark, path, write)


def _load_metadata(spark: SparkSession, path: str, kind: str) -> dict:
    metadata = json.loads(storage.read_text_file(spark, f"{path}/{_METADATA_FILE}"))
    if metadata["kind"] != kind:
        raise ValueError(f"{path} holds {metadata['kind']}, not {kind}")
    return metadata


def _serialize_centroids(
    kind: str, centroids: np.ndarray, config: EncodingConfig | QuantiserConfig
) -> dict:
    return {
        "kind": kind,
        "settings": asdict(config),
        "shape": centroids.shape,
        "components": centroids.ravel().tolist(),
    }


def _deserialize_centroids(metadata: dict) -> np.ndarray:
    return np.array(metadata["components"], np.int64).reshape(metadata["shape"])


def save_centroids(
    spark: SparkSession, path: str, centroids: np.ndarray, encoding: EncodingConfig
) -> None:
    """Save `clustering` centroids with the encoding config needed to interpret their integers."""
    _save_model(spark, path, _serialize_centroids("centroids", centroids, encoding))


def load_centroids(spark: SparkSession, path: str) -> tuple[np.ndarray, EncodingConfig]:
    """Load the centroids and encoding config written by `save_centroids`."""
    metadata = _load_metadata(spark, path, "centroids")
    return _deserialize_centroids(metadata), EncodingConfig(**metadata["settings"])


def save_codebooks(
    spark: SparkSession, path: str, codebooks: np.ndarray, quantiser: QuantiserConfig
) -> None:
    """Save codebooks with their quantiser config; both are required to decompress codes."""
    _save_model(spark, path, _serialize_centroids("codebooks", codebooks, quantiser))


def load_codebooks(
    spark: SparkSession, path: str
) -> tuple[np.ndarray, QuantiserConfig]:
    """Load the codebooks and quantiser config written by `save_codebooks`."""
    metadata = _load_metadata(spark, path, "codebooks")
    return _deserialize_centroids(metadata), QuantiserConfig(**metadata["settings"])


def save_language_model(spark: SparkSession, path: str, model: LanguageModel) -> None:
    """Copy a model from its scratch tables to `path`. Runs on the executors without a shuffle."""
    metadata = {
        "kind": "word pairs",
        "settings": asdict(model.sampler),
        "sizes": {
            "n_shards": model.n_shards,
            "n_tokens": model.n_tokens,
            "n_words": model.n_words,
        },
        "unseen_word": [
            model.unseen_word[name].tolist() for name in model.unseen_word.dtype.names
        ],
    }
    _save_model(spark, path, metadata, model.blocks)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by `save_language_model`. Tasks read its blocks lazily from `path`."""
    metadata = _load_metadata(spark, path, "word pairs")
    config = metadata["settings"]
    priors = {name: PitmanYorPrior(**config[name]) for name in ("contexts", "parent")}
    sampler = SamplerConfig(**config | priors)
    return LanguageModel(
        blocks=spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/{_BLOCKS_DIR}"),
        unseen_word=build_records(sampler.word_layout, *metadata["unseen_word"]),
        sampler=sampler,
        **metadata["sizes"],
    )
