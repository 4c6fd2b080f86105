"""Tests for the ordinal severity model: fitting, accuracy on unseen texts and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from plotveil.llm.frames import create_local_df
from plotveil.llm.ordinal import fit_ordinal, grade_probabilities
from plotveil.llm.toxicity import drop_toxic, fit_severity, score_severity
from plotveil.llm.words import Words
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    conflicting_columns_preserved,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)

# Synthetic placeholder words for rudeness, insults and threats.
WORDS_BY_GRADE = {
    0: [""],
    1: ["grumblex", "pffth"],
    2: ["snarfle", "dorkle"],
    4: ["zapperx"],
}


def labels(spark, pairs):
    return create_local_df(spark, pairs, "doc_id long, toxic int")


def generate_graded_texts(seed, n):
    rng = random.Random(seed)
    grades = rng.choices(list(WORDS_BY_GRADE), [6, 2, 1, 1], k=n)
    suffixes = (" ".join(rng.choices(WORDS_BY_GRADE[grade], k=2)) for grade in grades)
    return [
        f"{generate_text(rng, rng.randint(5, 200))} {suffix}!" for suffix in suffixes
    ], grades


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = generate_graded_texts(0, 900)
    docs_df = documents(spark, texts)
    return fit_severity(
        docs_df, labels(spark, enumerate(grades)), examples_per_grade=300
    )


def test_fit_recovers_known_cumulative_link_model():
    rng = np.random.default_rng(0)
    matrix = (rng.random((20_000, 4)) < 0.3).astype(float)
    weights = np.array([2.0, -1.0, 0.5, 0.0])
    thresholds = np.array([-0.5, 1.0, 2.5])
    grades = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    features = [(np.flatnonzero(column), column[column > 0]) for column in matrix.T]
    fitted_params = fit_ordinal(features, np.zeros(4), grades, np.ones(len(grades)))
    assert fitted_params[0] == pytest.approx(weights, abs=0.1)
    assert fitted_params[1] == pytest.approx(thresholds, abs=0.1)
    assert grade_probabilities(np.array([-1e9, 0, 1e9]), thresholds).sum(
        axis=1
    ) == pytest.approx(1)


def test_severities_match_brute_force(spark, model):
    def get_term_weight(term):
        return weights.get(Words.of(pa.array([term.encode()])).hashes[0], 0)

    weights = dict(zip(model.vocabulary.hashes, model.weights, strict=True))
    texts = [
        *generate_graded_texts(2, 20)[0],
        None,
        "",
        "SNARFLED, snarfle_pffth " * 50,
    ]
    expected = [
        brute_force.expected_severity(
            text, get_term_weight, model.thresholds, model.grades
        )
        for text in texts
    ]
    rows = sorted(score_severity(documents(spark, texts), model).collect())
    assert [row.severity for row in rows] == pytest.approx(expected)


def test_expected_severity_matches_true_grade_on_unseen_texts(spark, model):
    texts, grades = generate_graded_texts(1, 300)
    scored_df = score_severity(documents(spark, texts), model, toxic_from=2)
    rows = sorted(scored_df.collect())
    assert (
        model.grades.tolist() == [0, 1, 2, 4] and (np.diff(model.thresholds) > 0).all()
    )
    assert np.abs(np.array([row.severity for row in rows]) - grades).mean() < 0.1
    assert (
        np.mean([row.toxic == (grade >= 2) for row, grade in zip(rows, grades)]) > 0.98
    )
    for row in rows:
        assert row.severity == pytest.approx(
            np.dot(row.grade_probabilities, model.grades)
        )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_detects_insult_at_end_of_long_text(spark, model):
    clean_text = generate_text(random.Random(2), 400_000)
    non_toxic_df = drop_toxic(
        documents(spark, [clean_text, f"{clean_text} SNARFLE, dorkle."]), model
    )
    assert [row.doc_id for row in non_toxic_df.select("doc_id").collect()] == [0]


def test_scoring_handles_edge_case_rows_and_preserves_columns(spark, model):
    pairs = [
        (1, None),
        (2, ""),
        (None, "…"),
        (3, "zapperx zapperx"),
        (3, "zapperx zapperx"),
    ]
    docs_df = add_conflicting_columns(documents(spark, pairs), "toxic")
    rows = score_severity(docs_df, model).collect()
    assert [row.toxic for row in rows] == [False, False, False, True, True]
    assert conflicting_columns_preserved(rows)
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:3]
    assert score_severity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "pairs, severity",
    [([], 0), ([(0, 3), (0, 1), (1, None), (None, 0)], 3), ([(0, 0), (1, 1)], 0.5)],
)
def test_uninformative_labels_yield_constant_severity(spark, pairs, severity):
    docs_df = documents(spark, ["one text", None])
    scored_df = score_severity(docs_df, fit_severity(docs_df, labels(spark, pairs)))
    assert [row.severity for row in scored_df.collect()] == pytest.approx(
        [severity] * 2
    )
