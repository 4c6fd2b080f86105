"""Test that reloaded models reproduce the original models' results, including on unseen rows."""

import random

import numpy as np
import pytest

from plotveil import storage
from plotveil.llm import saved_models
from plotveil.llm.clustering import EncodedVectors, EncodingConfig, assign_clusters
from plotveil.llm.codebooks import (
    PivotedVectors,
    QuantiserConfig,
    compress,
    train_codebooks,
)
from plotveil.llm.language_model.scoring import score_texts
from plotveil.llm.language_model.seating import PitmanYorPrior
from plotveil.llm.language_model.training import SamplerConfig, fit_language_model
from tests.llm import brute_force
from tests.llm.support import documents, create_embeddings_df, generate_text
from tests.support.forum import to_sorted_tuples


def test_loaded_language_model_scores_match_after_scratch_cleanup(spark, tmp_path):
    rng, path = random.Random(0), f"{tmp_path}/model"
    sampler = SamplerConfig(
        PitmanYorPrior(0.6, 2.0), burn_in=0, n_samples=2, shard_bytes=5000
    )
    train_texts = [generate_text(rng, 50) for _ in range(40)]
    docs_df = documents(
        spark, [train_texts[0], generate_text(rng, 30), "never seen", None]
    )
    with storage.scratch_scope(spark):
        model = fit_language_model(
            documents(spark, [*train_texts, train_texts[0]]), sampler
        )
        expected = to_sorted_tuples(score_texts(docs_df, model))
        saved_models.save_language_model(spark, path, model)
    loaded_model = saved_models.load_language_model(spark, path)
    assert loaded_model.sampler == sampler and loaded_model.n_shards > 1
    assert to_sorted_tuples(score_texts(docs_df, loaded_model)) == expected


def test_saved_centroids_assign_new_vectors(spark, tmp_path):
    rng = np.random.default_rng(0)
    path = f"{tmp_path}/centroids"
    saved_centroids = rng.integers(-9, 9, (6, 3))
    vectors = rng.normal(size=(50, 3)).tolist()
    saved_models.save_centroids(
        spark, path, saved_centroids, EncodingConfig(3, scale=8)
    )
    loaded_centroids, encoding = saved_models.load_centroids(spark, path)
    encoded = EncodedVectors.of(
        create_embeddings_df(spark, enumerate(vectors)), encoding
    )
    points = [brute_force.quantize_vector(vector, 8) for vector in vectors]
    _, expected = brute_force.k_means(points, saved_centroids.tolist(), 0)
    assert [
        row[1:] for row in to_sorted_tuples(assign_clusters(encoded, loaded_centroids))
    ] == expected


def test_resumed_codebook_training_matches_uninterrupted_training(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(200, 4))
    path = f"{tmp_path}/codebooks"
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    quantiser = QuantiserConfig(2, 10, scale=64)
    checkpoint = train_codebooks(PivotedVectors.of(embeddings_df, quantiser), 1)
    saved_models.save_codebooks(spark, path, checkpoint, quantiser)
    resumed = PivotedVectors.under(
        embeddings_df, *saved_models.load_codebooks(spark, path)
    )
    points = [brute_force.quantize_vector(vector, 64) for vector in vectors]
    assert (
        train_codebooks(resumed, 2).tolist()
        == brute_force.product_quantize(points, 2, 10, 3)[0]
    )


def test_pads_short_vectors_and_rejects_incompatible_codebooks(spark):
    codebooks = np.array([[[0, 0], [5, 5]], [[3, 3], [0, 1]]])
    quantiser = QuantiserConfig(2, scale=1)
    short_df = create_embeddings_df(spark, enumerate([[4.0, 5.0], [], None]))
    encoded_df = compress(
        PivotedVectors.under(short_df, codebooks, quantiser), codebooks
    )
    assert to_sorted_tuples(encoded_df, "vec_id", "code", "error") == [
        (0, b"\1\1", 2),
        (1, b"\0\1", 1),
    ]
    long_df = create_embeddings_df(spark, [(0, [1.0] * 5)])
    for df, incompatible_codebooks in (
        (long_df, codebooks),
        (short_df, codebooks[:, :0]),
        (short_df, codebooks[:1]),
    ):
        with pytest.raises(ValueError, match="codebooks"):
            PivotedVectors.under(df, incompatible_codebooks, quantiser)


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    path = f"{tmp_path}/model"
    empty_centroids = np.zeros((0, 4), np.int64)
    saved_models.save_centroids(spark, path, empty_centroids, EncodingConfig(4))
    with pytest.raises(FileExistsError):
        saved_models.save_centroids(
            spark, path, np.ones((1, 4), np.int64), EncodingConfig(4)
        )
    with pytest.raises(ValueError, match="holds centroids"):
        saved_models.load_codebooks(spark, path)
    assert saved_models.load_centroids(spark, path)[0].shape == (0, 4)
