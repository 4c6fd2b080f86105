"""Compression-based text quality scoring.

One zstandard dictionary is trained on good texts and one on bad texts. A text that compresses
better with the good dictionary resembles the good texts. Its *margin*, the difference in compressed
size divided by its length, is mapped to a probability by a logistic curve (Platt scaling).

A long text would mostly match its own earlier content, driving its margin towards zero. Texts are
therefore split into blocks, and each block is compressed independently.

The model has a fixed size, and scoring is a single pass over the corpus with no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotveil.llm.arrays import build_struct_array
from plotveil.llm.frames import (
    named,
    sample_labelled,
    to_utf8_bytes,
    with_struct_fields,
)
from plotveil.llm.ordinal import sigmoid

# Shorter matches occur by chance, and can cost more than the bytes that they replace.
_MIN_MATCH = 6
_BLOCK_BYTES = 2048
# The length at which a text's margin gets half its weight.
_HALF_WEIGHT_BYTES = 64
_FOLDS = 3
_NEWTON_STEPS = 100
_RIDGE = 1e-6


def _build_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the concatenated texts if there are too few."""
    try:
        return zstandard.train_dictionary(
            size, list(texts), k=200, d=6, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:size]


def _blocks(text: bytes) -> Iterator[bytes]:
    """Split the text evenly into the fewest blocks of at most `_BLOCK_BYTES`."""
    n_blocks = -(-len(text) // _BLOCK_BYTES)
    return (
        text[len(text) * i // n_blocks : len(text) * (i + 1) // n_blocks]
        for i in range(n_blocks)
    )


def _calibration_features(margins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the slope and intercept features, down-weighting short texts as less informative."""
    weights = lengths / (lengths + _HALF_WEIGHT_BYTES)
    return np.column_stack((weights * margins, weights))


@dataclass(frozen=True)
class CompressionDictionaries:
    """The zstandard dictionaries for bad and good text, and the compression level."""

    bad: bytes
    good: bytes
    level: int

    def margins(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return the bytes that the good dictionary saves over the bad, per byte of each text."""
        parameters = zstandard.ZstdCompressionParameters.from_level(
            self.level,
            min_match=_MIN_MATCH,
            write_content_size=False,
            write_dict_id=False,
        )
        bad_compressor, good_compressor = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(content),
                compression_params=parameters,
            )
            for content in (self.bad, self.good)
        )

        def compute_margin(text: bytes) -> float:
            bytes_saved = (
                len(bad_compressor.compress(block))
                - len(good_compressor.compress(block))
                for block in _blocks(text)
            )
            return sum(bytes_saved) / max(len(text), 1)

        return np.fromiter(map(compute_margin, texts), float)


@dataclass(frozen=True)
class QualityModel:
    """A classifier with log-odds of `prior` plus a length-weighted `slope * margin + intercept`."""

    dictionaries: CompressionDictionaries
    prior: float
    slope: float = 0.0
    intercept: float = 0.0

    def scores(self, margins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its margin and length in bytes."""
        logit_terms = _calibration_features(margins, lengths) * (
            self.slope,
            self.intercept,
        )
        return sigmoid(self.prior + logit_terms.sum(axis=1))


def _calibrate(features: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept. Label smoothing keeps them finite on separable data."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    prior = np.log((n_good + 1) / (n_bad + 1))

    def loss(coefs: np.ndarray) -> float:
        logits = prior + features @ coefs
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _RIDGE * coefs @ coefs / 2

    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(prior + features @ coefs)
        hessian = (features.T * probs * (1 - probs)) @ features + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (probs - targets) + _RIDGE * coefs)
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-8:
            break
    return coefs


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    examples_per_class: int = 2000,
    bytes_per_class: int = 1 << 24,
    dictionary_bytes: int = 1 << 19,
    level: int = 5,
) -> QualityModel:
    """Fit a quality model from `labels`, which marks some ids as good (1) or bad (0).

    Training samples at most `examples_per_class` whole texts per class, then takes them shortest
    first until `bytes_per_class` is reached. The calibration curve is fitted on out-of-fold
    margins, and its prior is then adjusted to the true class sizes.

    Null ids and other labels are ignored, texts are deduplicated, and conflicting labels resolve to
    good. If either class has no examples, every text is scored with the smoothed fraction of good
    labels, which is 0.5 if there are no labels.
    """
    labels = labels.filter(named(label_column).cast("int").isin(0, 1))
    sample = sample_labelled(
        documents, labels, label_column, examples_per_class, id_column, text_column
    )
    size = F.length("text")
    examples = sample.examples.withColumn("key", F.md5("text"))
    preceding_bytes = (
        F.sum(size).over(Window.partitionBy("label").orderBy(size, "key")) - size
    )
    examples = examples.withColumn("before", preceding_bytes).filter(
        F.col("before") < bytes_per_class
    )
    examples = examples.toArrow().sort_by("key")
    texts = examples["text"].to_numpy()
    is_good = examples["label"].to_numpy() == 1

    prior = np.log(
        (sample.class_sizes.get(1, 0) + 1) / (sample.class_sizes.get(0, 0) + 1)
    )
    if is_good.all() or not is_good.any():
        return QualityModel(CompressionDictionaries(b"", b"", level), prior)

    # Cap each dictionary at half its class's bytes, so the folds and final model use equal sizes.
    class_masks = (~is_good, is_good)
    dictionary_sizes = [
        min(dictionary_bytes, sum(map(len, texts[mask])) // 2) for mask in class_masks
    ]

    def train_dictionaries(train_mask: np.ndarray) -> CompressionDictionaries:
        bad, good = map(
            _build_dictionary,
            (texts[mask & train_mask] for mask in class_masks),
            dictionary_sizes,
        )
        return CompressionDictionaries(bad, good, level)

    folds = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % _FOLDS
    margins = np.zeros(len(texts))
    for fold in range(_FOLDS):
        margins[folds == fold] = train_dictionaries(folds != fold).margins(
            texts[folds == fold]
        )
    coefs = _calibrate(
        _calibration_features(margins, np.fromiter(map(len, texts), int)), is_good
    )
    return QualityModel(train_dictionaries(np.ones(len(texts), bool)), prior, *coefs)


def score_quality(
    documents: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add `margin` and `score` (the probability of being good), computed over each full text.

    Null or empty texts get margin 0 and the fraction of good labels as their score. Rows are scored
    independently, so duplicates are preserved and empty input gives empty output. Existing columns
    with the output names are replaced.
    """

    @F.arrow_udf("margin double, score double")
    def score_texts(texts: pa.Array) -> pa.Array:
        margins = model.dictionaries.margins(text.as_py() for text in texts)
        lengths = pc.binary_length(texts).to_numpy()
        return build_struct_array(margin=margins, score=model.scores(margins, lengths))

    return with_struct_fields(documents, score_texts(to_utf8_bytes(text_column)))
