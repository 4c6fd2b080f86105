"""Score toxicity severity using ordinal regression on words and word stems.

Spark draws a bounded sample of the labelled texts and selects the terms most associated with the
grade. The model is fitted on those terms only, so its size is fixed and scoring takes a single
pass over the corpus with no shuffle.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotveil.llm.arrays import (
    changes,
    build_list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    build_struct_array,
    slice_by_bytes,
)
from plotveil.llm.frames import sample_labelled, to_utf8_bytes, with_struct_fields
from plotveil.llm.ordinal import fit_ordinal, grade_probabilities
from plotveil.llm.words import Vocabulary, Words
from plotveil.storage import materialize, scratch_scope

STEM_LENGTH = 5


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and term hash of every word and stem occurrence."""
    words = Words.of(texts, STEM_LENGTH)
    doc_indices = counts_to_parent_indices(words.counts)
    has_stem = words.stems != words.hashes
    return np.append(doc_indices, doc_indices[has_stem]), np.append(
        words.hashes, words.stems[has_stem]
    )


def _build_features(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse `log(1 + count)` matrix as COO (rows, columns, values), sorted by row."""
    doc_indices, terms = _extract_terms(texts)
    positions, columns = vocabulary.find(terms)
    n_columns = max(len(vocabulary), 1)
    flat_indices, counts = np.unique(
        doc_indices[positions] * n_columns + columns, return_counts=True
    )
    return *np.divmod(flat_indices, n_columns), np.log1p(counts)


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression model with one weight per term and thresholds between adjacent `grades`."""

    vocabulary: Vocabulary
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade, with one row per UTF-8 text."""
        scores = np.zeros(len(texts))
        for chunk in slice_by_bytes(texts):
            rows, columns, values = _build_features(texts[chunk], self.vocabulary)
            scores[chunk] = np.bincount(
                rows, values * self.weights[columns], len(texts[chunk])
            )
        return grade_probabilities(scores, self.thresholds)


def _select_top_terms(
    examples: DataFrame, grade_counts: dict[int, int], limit: int
) -> pa.Table:
    """Return the `limit` most discriminative terms at any grade threshold, strongest first."""

    @F.arrow_udf("array<long>")
    def distinct_terms(texts: pa.Array) -> pa.Array:
        results = []
        for chunk in slice_by_bytes(texts):
            doc_indices, terms = _extract_terms(texts[chunk])
            order = np.lexsort((terms, doc_indices))
            unique_indices = order[changes(doc_indices[order], terms[order])]
            counts = np.bincount(
                doc_indices[unique_indices], minlength=len(texts[chunk])
            )
            results.append(
                build_list_array(counts, terms[unique_indices].view(np.int64))
            )
        return pa.concat_arrays(results)

    doc_freq = F.count("*")
    n_examples = sum(grade_counts.values())
    max_deviation = F.lit(0)
    for grade, cumulative_count in zip(
        grade_counts, accumulate(grade_counts.values()), strict=True
    ):
        observed = F.count_if(F.col("label") <= grade)
        max_deviation = F.greatest(
            max_deviation, F.abs(observed - doc_freq * cumulative_count / n_examples)
        )
    strength = max_deviation / F.sqrt(doc_freq * (1 - doc_freq / (n_examples + 1)))
    return (
        examples.select("label", F.explode_outer(distinct_terms("text")).alias("term"))
        .groupBy("term")
        .agg(doc_freq.alias("uses"), strength.alias("strength"))
        .filter("term IS NOT NULL AND uses > 1 AND strength > 0")
        .orderBy(F.desc("strength"), "term")
        .limit(limit)
        .toArrow()
    )


def _build_design_matrix(
    examples: DataFrame, vocabulary: Vocabulary
) -> tuple[np.ndarray, list]:
    """Return the labels and one sparse feature column, as (row indices, values), per term."""

    @F.arrow_udf("array<struct<column: int, value: float>>")
    def featurize(texts: pa.Array) -> pa.Array:
        results = []
        for chunk in slice_by_bytes(texts):
            rows, columns, values = _build_features(texts[chunk], vocabulary)
            entries = build_struct_array(
                column=columns.astype(np.int32), value=values.astype(np.float32)
            )
            results.append(
                build_list_array(
                    np.bincount(rows, minlength=len(texts[chunk])), entries
                )
            )
        return pa.concat_arrays(results)

    table = examples.select(
        "label", featurize("text").alias("cells"), F.md5("text").alias("key")
    )
    table = table.toArrow().sort_by("key")
    entries = table["cells"].combine_chunks()
    rows = counts_to_parent_indices(entries.value_lengths().to_numpy())
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    column_ends = counts_to_offsets(np.bincount(columns, minlength=len(vocabulary)))[1:]
    indices_by_column = np.split(np.argsort(columns, kind="stable"), column_ends)[:-1]
    return table["label"].to_numpy(), [
        (rows[indices], values[indices]) for indices in indices_by_column
    ]


def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    examples_per_grade: int = 10_000,
    max_terms: int = 2048,
    sparsity: float = 0.03,
) -> SeverityModel:
    """Fit a severity model from `labels`, which maps ids to integer grades (higher is more severe).

    Training uses at most `examples_per_grade` full texts per grade, reweighted to the true class
    sizes, and at most `max_terms` features. `sparsity` is the L1 penalty on the strongest term;
    weaker terms are penalised more, as in the adaptive lasso.

    Null ids and grades are ignored, texts are deduplicated, and conflicting grades resolve to the
    highest. With only one grade the model always predicts it; with none, it predicts grade 0.
    """
    with scratch_scope(documents.sparkSession):
        sample = sample_labelled(
            documents, labels, grade_column, examples_per_grade, id_column, text_column
        )
        examples = materialize(sample.examples)
        grade_counts = dict(sorted(examples.groupBy("label").count().collect()))
        if not grade_counts:
            empty = np.zeros(0)
            return SeverityModel(
                Vocabulary(empty.view(np.uint64)), empty, empty, np.zeros(1)
            )
        terms = _select_top_terms(examples, grade_counts, max_terms)
        hashes = terms["term"].to_numpy().view(np.uint64)
        strengths = terms["strength"].to_numpy()
        vocabulary = Vocabulary(hashes)
        example_grades, features = _build_design_matrix(examples, vocabulary)

    grades, grade_indices, n_sampled = np.unique(
        example_grades, return_inverse=True, return_counts=True
    )
    sample_weights = (
        np.array([sample.class_sizes[grade] for grade in grades]) / n_sampled
    )[grade_indices]
    _, ranked_columns = vocabulary.find(hashes)
    weights = np.zeros(len(vocabulary))
    weights[ranked_columns], thresholds = fit_ordinal(
        [features[column] for column in ranked_columns],
        sparsity * (strengths.max(initial=0) / strengths) ** 2,
        grade_indices,
        sample_weights / sample_weights.mean(),
    )
    return SeverityModel(vocabulary, weights, thresholds, grades.astype(float))


def _predict_severity(
    model: SeverityModel, text_column: str, toxic_from: int
) -> Column:
    @F.arrow_udf("severity double, grade_probabilities array<double>, toxic boolean")
    def predict(texts: pa.Array) -> pa.Array:
        probabilities = model.probabilities(texts)
        return build_struct_array(
            severity=(probabilities * model.grades).sum(axis=1),
            grade_probabilities=build_list_array(
                np.full(len(texts), len(model.grades)), probabilities.ravel()
            ),
            toxic=probabilities[:, model.grades >= toxic_from].sum(axis=1) >= 0.5,
        )

    return predict(to_utf8_bytes(text_column))


def score_severity(
    documents: DataFrame,
    model: SeverityModel,
    *,
    text_column: str = "text",
    toxic_from: int = 1,
) -> DataFrame:
    """Score each row's full text and add `severity`, `grade_probabilities` and `toxic` columns.

    `severity` is the expected grade, and `toxic` is true when P(grade >= `toxic_from`) >= 0.5.
    Null or empty text is scored like text with no in-vocabulary terms. Rows are scored
    independently, so duplicates are preserved and empty input returns an empty DataFrame. Existing
    columns with the same names are overwritten.
    """
    return with_struct_fields(
        documents, _predict_severity(model, text_column, toxic_from)
    )


def drop_toxic(
    documents: DataFrame,
    model: SeverityModel,
    *,
    text_column: str = "text",
    toxic_from: int = 1,
) -> DataFrame:
    """Filter out the rows that `score_severity` flags as toxic, leaving the columns unchanged."""
    return documents.filter(~_predict_severity(model, text_column, toxic_from)["toxic"])
