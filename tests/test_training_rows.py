"""Oversampling against a brute-force neighbour search, and joint boosting against single learners, on made-up rows."""

import numpy as np
import pytest

from leadlens.models import learners, oversample

SCHEMA = "src_file string, line_no long, features array<double>, label int"


def neighbour_pairs(points, keys, k):
    """Every point with each of its k nearest others, ties by key."""
    pairs = set()
    for i, apart in enumerate(oversample.distances(points, points)):
        for _, _, j in sorted((apart[j], keys[j], j) for j in range(len(points)) if j != i)[:k]:
            pairs.add((tuple(points[i]), tuple(points[j])))
    return pairs


@pytest.mark.parametrize("count, grid", [(300, 3), (60, 1), (4, 9)])  # many ties, long runs of equal rows, few rows
def test_synthetic_rows_lie_between_nearest_neighbours(spark, count, grid):
    rng = np.random.default_rng(count)
    points, keys = rng.integers(0, grid + 1, (count, 3)).astype(float), [(f"f{i % 3}", int(i)) for i in rng.permutation(count)]
    rows = [(*key, p.tolist(), 1) for key, p in zip(keys, points)] + [("n", i, [0.0] * 3, 0) for i in range(4 * count + 3)]
    out = oversample.smote(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert (out.label == 1).sum() == (out.label == 0).sum() == 4 * count + 3
    made = out[out.synthetic]
    assert made.src_file.isna().all() and made.line_no.isna().all() and len(out) - len(made) == len(rows)
    ends = np.array(sorted(neighbour_pairs(points, keys, min(5, count - 1))))
    start, step = ends[:, 0], ends[:, 1] - ends[:, 0]
    for point in np.stack(made.features):
        along = np.clip(((point - start) * step).sum(1) / np.maximum((step ** 2).sum(1), 1e-300), 0, 1)
        assert np.abs(start + along[:, None] * step - point).max(1).min() < 1e-9


def test_nothing_is_added_to_frequent_or_single_rows(spark):
    rows = [("a", i, [float(i)], int(i < 3)) for i in range(10)]
    assert oversample.smote(spark.createDataFrame(rows, SCHEMA)).where("synthetic").count() == 0
    assert oversample.smote(spark.createDataFrame(rows[2:], SCHEMA)).where("synthetic").count() == 0
    assert oversample.smote(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_learner_fits_on_oversampled_rows(spark):
    rows = [("a", i, float(i % 10), int(i % 10 == 9)) for i in range(100)]
    df = spark.createDataFrame(rows, "src_file string, line_no long, size double, label int")
    ready = learners.prepare(df, ["size"], "label", learners.CANDIDATES["v1"][0])
    assert ready.counts == {0: 90, 1: 90}
    scored = learners.positive_probability(learners.fit_prepared(ready, learners.CANDIDATES["v1"][0]), df)
    assert scored.where("(probability > 0.5) <> (label = 1)").where("size < 5 or size = 9").count() == 0
