"""Tests for histogram-based trees, compared with MLlib on small tables treated as large."""

import gc

import numpy as np
import pyarrow as pa
import pytest

from stationflow.models import binned, ensembles, histograms
from stationflow.models.ensembles import (
    Forest,
    fit_forest,
    load_model,
    predict,
    save_model,
)

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def train(spark):
    features_df = spark.range(0, 3000, 1, 3).selectExpr(
        "id", "double(id % 11) a", "double(id % 7) b", "double(id % 5) c"
    )
    return features_df.selectExpr(
        "*", "a * b + exp(c) + sin(id) ghi", "if(id % 3 = 0, NULL, sqrt(b)) dni"
    )


def test_bootstrap_weights_are_independent_poisson_with_mean_one():
    draws = np.random.default_rng(1).integers(2**64, size=200_000, dtype=np.uint64)
    weights_a, weights_b = (
        histograms.compute_bootstrap_weights(draws, seed)
        for seed in (123456789123, 987654321987)
    )
    stats = (
        weights_a.mean(),
        weights_a.var(),
        (weights_a == 0).mean(),
        np.corrcoef(weights_a, weights_b)[0, 1],
    )
    assert stats == pytest.approx((1, 1, np.exp(-1), 0), abs=0.02)


def test_packed_histograms_omit_empty_bins():
    bin_sums = np.zeros((3, 2, 35, 32))
    bin_sums[:, :, 7, 4], bin_sums[:, :, 7, 20] = (2, 10.0), (3, 90.0)
    packed = pa.Table.from_batches([histograms.pack_histograms(5, 32, bin_sums)] * 2)
    assert packed.nbytes < bin_sums.nbytes / 20
    assert histograms.find_best_splits(packed, 3, (35, 32)) == histograms.choose_splits(
        2 * bin_sums, 5, 32
    )


def test_histogram_pass_leaves_few_objects_for_gc_to_scan():
    gc.unfreeze()
    n_before = len(gc.get_objects())
    batch = (np.zeros((1, 3), np.uint8), np.ones(3))
    histograms.build_residual_histograms(
        binned._init_tree(0, None), np.arange(1), [], [batch], (1, 2)
    )
    n_after = len(gc.get_objects())
    gc.unfreeze()
    assert n_after < n_before / 10
