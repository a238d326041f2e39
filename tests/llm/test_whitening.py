"""Whitened vectors against an eigendecomposition of the whole covariance."""

import math

import numpy as np
import pytest

from quoteflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture
def folder_with(spark, folder_of):
    return lambda vectors: folder_of(spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA).repartition(3), "embeddings")


def check(found, vectors):
    x = np.floor(1024 * np.array(vectors, np.float32).astype(float)) + 100_000
    n = len(x)
    values, axes = np.linalg.eigh((x - x.mean(axis=0)).T @ (x - x.mean(axis=0)) / n)
    whole = x.astype(int).astype(object)
    deviation = ((n * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    by_component = {}
    for row in found:
        by_component.setdefault(row["component"], {})[row["vec_id"]] = row
    for k, rows in by_component.items():
        own = np.array([rows[i]["whitened"] for i in range(n)])
        expected = (x - x.mean(axis=0)) @ axes[:, -k] / math.sqrt(values[-k])
        assert np.abs(own - expected * np.sign(own @ expected)).max() < 1e-8
        assert all(rows[i]["deviation"] == deviation[i] and rows[i]["n"] == n for i in range(n))
        assert math.isclose(rows[0]["explained"], values[-k] / values.sum(), rel_tol=1e-10) and rows[0]["identity_error"] < 1e-9
    return len(by_component)


@pytest.mark.parametrize("scales", [
    np.ones(64), 1 / np.arange(1, 65), np.r_[100, 30, np.ones(62)], np.r_[np.ones(10), np.zeros(54)], np.ones(5),
], ids=["flat", "falling", "two far ahead", "flat and deficient", "few dimensions"])
def test_matches_the_whole_covariance(spark, folder_with, scales):
    vectors = (np.random.default_rng(3).standard_normal((500, len(scales))) * scales).astype(np.float32).tolist()
    found = whitening.whiten_embeddings(spark, folder_with(vectors)).collect()
    assert check(found, vectors) == min(8, len(scales))


def test_odd_vectors_are_left_out(spark, folder_with):
    good = [[1.0, 2.0], [1.5, -2.0], [1.5, -2.0], [0.0, 0.25]]
    odd = [None, [], [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [1.0, 2.0, 3.0], [1e30, 0.0]]
    assert check(whitening.whiten_embeddings(spark, folder_with(good + odd)).collect(), good) == 2


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_vectors_that_do_not_vary_have_no_components(spark, folder_with, vectors):
    assert whitening.whiten_embeddings(spark, folder_with(vectors)).collect() == []
