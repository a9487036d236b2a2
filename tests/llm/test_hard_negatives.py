"""Hard negatives against a search through all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrina.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, curve string, block int"


def expected(rows, every, positives=5, negatives=3):
    usable = [(i, np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label, *_ in rows
              if None not in (i, v, label) and None not in v and np.isfinite(v).all()]
    out = set()
    for a, v, label in usable:
        if a % every:
            continue
        ranked = sorted((-int(v @ w), i, other) for i, w, other in usable if i != a)
        same = [(-s, i) for s, i, other in ranked if other == label][:positives]
        for score, p in same:
            inside = [(-s, i) for s, i, other in ranked if other != label and 50 * score <= -100 * s <= 95 * score]
            out |= {(a, p, rank, i, score, s) for rank, (s, i) in enumerate(inside[:negatives], 1)}
    return out


@pytest.mark.parametrize("spread", [1.0, 0.05])
def test_equals_search_through_all(spark, spread):
    r = np.random.default_rng(4)
    centres = r.normal(size=(6, 12))
    vectors = [(centres[i % 6] + spread * r.normal(size=12)).round(1 if i % 3 else 6) / 3 for i in range(900)]
    rows = [(i, v.tolist(), int(i % 6 if i % 5 else i % 4), "a", None, 1) for i, v in enumerate(vectors)]
    rows += [(900, None, 1, "a", "b", 1), (901, [1.0] * 11 + [None], 1, "a", "b", 1), (950, [0.5] * 12, None, "a", "b", 1),
             (1000, [float("nan")] * 12, 1, "a", "b", 1), (1050, [float("inf")] + [0.0] * 11, 1, "a", "b", 1),
             (None, [0.5] * 12, 1, "a", "b", 1), (1100, [0.0] * 12, 2, "a", "b", 1), (1150, [0.3] * 12, 77, "a", "b", 1)]
    table = spark.createDataFrame(rows + rows[:3], SCHEMA)  # three rows come twice
    found = [tuple(x) for x in hn.hard_negatives(table, F.col("vec_id") % 50 == 0).collect()]
    assert len(found) == len(set(found)) > 50 and set(found) == expected(rows, 50)


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_scores_are_exact_at_any_size():
    r = random.Random(1)
    for size in (100, 2**20, 2**26):
        a, b = (np.array([[r.randrange(-size, size) for _ in range(9)] for _ in range(5)]) for _ in range(2))
        assert (hn.scores(a, b) == [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]).all()


def test_curve_visits_every_cell_and_only_steps_to_neighbours():
    for axes, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * axes), axis=-1).reshape(-1, axes)
        keys = hn.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold():
    r = np.random.default_rng(2)
    values, anchors = r.integers(-300, 300, (50, 8)), r.integers(-300, 300, (20, 8))
    assert (hn.most_possible(anchors, values.min(axis=0), values.max(axis=0)) >= hn.scores(anchors, values).max(axis=1)).all()
