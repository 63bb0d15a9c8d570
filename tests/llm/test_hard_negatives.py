import numpy as np
import pytest
from pyspark.sql import functions as F

from therapy_analytics.llm import hard_negatives
from therapy_analytics.llm.hard_negatives import spanning_tree

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def by_comparing_all(rows):
    """Every anchor against every row, one at a time."""
    usable = [(i, np.floor(np.array(v, np.float32).astype(float) * 256), label) for i, v, label, _ in rows if label is not None and v and np.isfinite(np.array(v, float)).all()]
    out = []
    for a, va, la in usable:
        if a % 10:
            continue
        scored = sorted((-int(va @ vb), b, lb == la) for b, vb, lb in usable if b != a)
        for s, positive, _ in [x for x in scored if x[2]][:5]:
            near = [(t, b) for t, b, same in scored if not same and 80 * -s <= 100 * -t <= 100 * -s][:5]
            out += [(a, positive, rank, b, -s, -t) for rank, (t, b) in enumerate(near, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Vectors made up for the test: tight groups with mixed labels, copies, and rows that cannot be used."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + 0.02 * rng.normal(size=8)).tolist(), int(rng.integers(3)), "") for i in range(700)]
    rows += [(i, rows[0][1], i % 3, "") for i in range(700, 740)]
    rows += [(740, None, 1, ""), (750, [1.0] * 8, None, ""), (760, [float("nan")] + [1.0] * 7, 1, ""), (770, [float("inf")] * 8, 1, "")]
    return rows


@pytest.mark.parametrize("block", [2048, 20])
def test_equals_comparing_all(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    docs = spark.createDataFrame(vectors, SCHEMA).repartition(3)
    got = hard_negatives.hard_negatives(docs, F.col("vec_id") % 10 == 0)
    expected = by_comparing_all(vectors)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 500


def test_tree_bounds_spare_scores(vectors):
    """With close anchors, most rows are ruled out by their bounds."""
    points = np.floor(np.array([v for _, v, label, _ in vectors if v and label is not None][:700]) * 256)
    parent, edge, depth = spanning_tree(points[::10])
    assert (depth > 0).sum() == len(depth) - 1 and np.allclose(edge, np.linalg.norm(points[::10] - points[::10][parent], axis=1))
    scores, norms = points[::10] @ points.T, np.linalg.norm(points, axis=1)
    off = np.abs(scores - scores[parent])
    assert (off <= edge[:, None] * norms + 1e-6).all()
    # A window of the best scores of each anchor overlaps few of the bounds.
    best = np.sort(scores, axis=1)[:, -60]
    assert (scores[parent] + edge[:, None] * norms >= best[:, None]).mean() < 0.4


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5], 1, ""), (0, [1.0, 0.5], 1, ""), (1, [1.0], 1, ""), (2, [1.0, 0.4, 9.0], 2, ""), (None, [1.0, 0.5], 2, ""), (10, [], 2, "")]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    # The short vector counts as (1, 0), and of the long one only the anchor's two components count.
    assert [tuple(r) for r in got if r.anchor_id == 0] == []
    assert {r.anchor_id for r in got} <= {0, 10}
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
