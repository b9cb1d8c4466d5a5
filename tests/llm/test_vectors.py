"""Operators on embeddings against brute-force versions, with odd rows among them."""

import math

import numpy as np
import pytest

from ordermart.llm import hard_negatives
from ordermart.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, n string, x string"


def made_up_rows(count=400, width=6):
    """Random unit vectors, some of them copied, and rows that no operator can use."""
    draw = np.random.default_rng(7)
    x = draw.normal(size=(count, width))
    x[count // 2:3 * count // 4] = x[0]
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32).tolist()
    rows = [(i, v, int(draw.integers(3)), "clash", "clash", "clash") for i, v in enumerate(x)]
    odd = [None, [], [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1)]
    return rows + [(1_000 + i, v, 1, None, None, None) for i, v in enumerate(odd)] + [(2_000, x[1][:2], None, None, None, None)]


def used(rows, width=6):
    return [(r[0], r[1] + [0.0] * (width - len(r[1])), r[2]) for r in rows if r[1] and all(v is not None and math.isfinite(v) for v in r[1])]


def nearest(rows, width=6):
    rows = [(i, np.floor(256 * np.array(v, dtype=float)).astype(int), label) for i, v, label in used(rows, width) if label is not None]
    for anchor, q, label in rows:
        if anchor % 20:
            continue
        scored = sorted((-int(x @ q), i, other) for i, x, other in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            yield from ((anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1))


@pytest.mark.parametrize("rows, anchors, sample, together, pairs", [(32_000, 4_000, 4_000, 256, 1 << 20), (90, 7, 50, 3, 64)])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, rows, anchors, sample, together, pairs):
    for name, value in (("ROWS", rows), ("ANCHORS", anchors), ("SAMPLE", sample), ("TOGETHER", together), ("PAIRS", pairs)):
        monkeypatch.setattr(hard_negatives, name, value)
    table = made_up_rows()
    found = hard_negatives.hard_negatives(spark.createDataFrame(table, SCHEMA), anchor_every=20)
    assert sorted(map(tuple, found.collect())) == sorted(nearest(table))


def test_large_entries_keep_exact_scores(spark):
    table = [(0, [3e5, 1e5], 1), (1, [2.9e5, 1.1e5], 1), (2, [2.8e5, 1.2e5], 2), (3, [2.8e5 + 1 / 32, 1.2e5], 2)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, found.collect())) == sorted(nearest(table, width=2))


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitening_equals_a_plain_eigendecomposition(spark, count_copies):
    rows = used(made_up_rows())
    x = np.floor(1024 * np.array([v for _, v, _ in rows])).astype(int) + 100_000
    fit = x if count_copies else np.unique(x, axis=0)
    centre = fit.sum(0) / len(fit)
    variance, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    z = (x - centre) @ directions[:, ::-1] / np.sqrt(variance[::-1])
    found = whiten(spark.createDataFrame(made_up_rows(), SCHEMA), components=4, count_copies=count_copies).toPandas().sort_values(["vec_id", "component"])
    assert found.vec_id.tolist() == [i for i, _, _ in rows for _ in range(4)]
    assert found.deviation.tolist()[::4] == ((len(fit) * x - fit.sum(0)) ** 2).sum(1).tolist()
    assert np.allclose(np.abs(found.whitened.to_numpy().reshape(-1, 4)), np.abs(z[:, :4]), atol=1e-9)
    assert np.allclose(found.explained[:4], variance[::-1][:4] / variance.sum()) and found.identity_error.max() < 1e-9


def test_vectors_without_variance_or_rows(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0], 1, None, None, None) for i in range(5)], SCHEMA)
    for some in (table, table.limit(0)):
        assert whiten(some).count() == hard_negatives.hard_negatives(some).count() == 0
