"""Hard negatives against scores of all pairs."""

import numpy as np

from alertlens.llm import hard_negatives
from alertlens.llm.hard_negatives import hard_negatives as mined

ROWS = "vec_id long, embedding array<double>, label int, score string"


def expected(rows, percent=(50, 95)):
    out = []
    for a, va, la in rows:
        if a % 10:
            continue
        scores = [(-float(np.dot(va, v)), i, label) for i, v, label in rows if i != a]
        for ps, p, _ in sorted(s for s in scores if s[2] == la)[:5]:
            band = sorted((ns, n) for ns, n, label in scores if label != la and percent[0] * -ps <= 100 * -ns <= percent[1] * -ps)[:3]
            out += [(a, p, k, n, -ps, -ns) for k, (ns, n) in enumerate(band, 1)]
    return sorted(out)


def grouped(seed, size, noise):
    """Integer vectors around a few centres, some of them longer, many equal."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, 12))
    vectors = np.floor((centres[draw.integers(0, 6, size)] + noise * draw.normal(size=(size, 12))) * draw.choice([3, 20, 90], (size, 1)))
    return [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, draw.integers(0, 3, size)))]


def test_all_pairs_give_the_same_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PART", 150)
    for noise in (0.02, 1.0):
        rows = grouped(4, 600, noise)
        frame = spark.createDataFrame([(*r, "own") for r in rows], ROWS)
        assert sorted(map(tuple, mined(frame, "vec_id % 10 = 0").collect())) == expected(rows)


def test_sorted_lists_leave_rows_out_but_no_match():
    rows = np.array([v for _, v, _ in grouped(8, 3000, 0.05)])
    lengths = np.sqrt((rows ** 2).sum(axis=1))
    order = np.argsort(-lengths)
    bucket = hard_negatives.Bucket(order, order % 2, rows[order], lengths[order])
    left = 0
    for direction in bucket.directions[::100]:
        pieces = bucket.pieces(direction, np.argsort(-abs(direction))[:4], 0.95)
        kept = set.intersection(*(set(p.tolist()) for p in pieces))
        assert kept >= set(np.flatnonzero(bucket.directions @ direction >= 0.95).tolist())
        left += len(kept)
    assert left < 0.6 * 30 * len(rows)


def test_rows_that_take_no_part(spark):
    odd = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [2.0, 0.0], 1), (2, [1.0, 5.0], 2), (3, [1.0, -5.0], 3), (4, [0.0, 0.0], 2),
           (5, None, 2), (6, [1.0, None], 2), (7, [float("nan"), 1.0], 2), (8, [1.0], 2), (9, [1.0, 1.0], None), (None, [1.0, 1.0], 2), (11, [], 2)]
    frame = spark.createDataFrame([(*r, None) for r in odd], ROWS)
    assert [tuple(r) for r in mined(frame, "vec_id % 10 = 0").orderBy("rank").collect()] == [(0, 1, 1, 2, 2.0, 1.0), (0, 1, 2, 3, 2.0, 1.0)]
    assert mined(frame.limit(0), "vec_id % 10 = 0").count() == 0
