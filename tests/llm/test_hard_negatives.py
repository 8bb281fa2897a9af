"""Hard negatives against a full sort of all scores."""

from __future__ import annotations

import numpy as np
import pytest

from txscreen.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<double>, label int, id long, score string, block int"


def _rows(spark, vectors, labels):
    """Rows with extra columns whose names the search uses for itself."""
    return spark.createDataFrame([(i, v, n, None, "s", 1) for i, (v, n) in enumerate(zip(vectors, labels, strict=True))], SCHEMA)


def _expected(vectors, labels, every):
    scaled = np.floor(np.array(vectors) * 256)
    found = []
    for a in range(0, len(scaled), every):
        scores = (scaled @ scaled[a]).astype(int).tolist()
        order = sorted(range(len(scaled)), key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            found += [(a, p, rank + 1, i, scores[p], scores[i]) for rank, i in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("numbers", [1 << 19, 300])  # one block, and many small ones
def test_negatives_equal_a_full_sort(spark, monkeypatch, numbers):
    monkeypatch.setattr(mining, "NUMBERS", numbers)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(6, 19))
    vectors = [(centres[i % 6] + draw.normal(size=19) * (i % 5) / 3).tolist() for i in range(240)]
    vectors[100:160] = [vectors[100]] * 60  # copies, so that many scores are equal
    labels = [int(draw.integers(0, 4)) for _ in vectors]
    labels[7] = 9  # an anchor without positives
    got = sorted(map(tuple, mining.hard_negatives(_rows(spark, vectors, labels), anchor_every=7).collect()))
    assert got == _expected(vectors, labels, 7)
    assert got


def test_rows_without_a_whole_vector_take_no_part(spark):
    vectors = [[1.0, 0.5], [1.0, 0.4], [1.0], None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 0.3], []]
    labels = [1, 1, 2, 2, 2, 2, 2, None, 2]
    rows = _rows(spark, vectors, labels)
    got = mining.hard_negatives(rows.union(rows)).collect()  # every row twice
    assert [(r.anchor_id, r.positive_id, r.rank, r.negative_id) for r in got] == [(0, 1, 1, 2)]
    assert mining.hard_negatives(rows.limit(0)).count() == 0


def test_threshold_join_gives_up_only_lower_scores():
    draw = np.random.default_rng(1)
    anchors, rows = (np.floor(draw.normal(size=(n, 40)) * np.linspace(90, 1, 40)) for n in (30, 200))
    scores = anchors @ rows.T
    for share in (-1, 0.2, 0.6, 2):
        low = share * (anchors**2).sum(axis=1)
        assert np.array_equal(mining.scores_from(low, anchors, rows), np.where(scores >= low[:, None], scores, mining.NONE))
