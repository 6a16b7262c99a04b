"""Hard negatives against the inner products of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rangekit.llm import hard_negatives as module
from rangekit.llm.hard_negatives import hard_negatives, hilbert_index


def plain_negatives(rows, is_anchor) -> list[tuple]:
    known = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in filter(is_anchor, known):
        scores = sorted((-sum(x * y for x, y in zip(known[a][1], v)), i, label == known[a][0]) for i, (label, v) in known.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            within = [s for s in scores if not s[2] and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(a, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(within)]
    return sorted(out)


def made_up_vectors() -> list[tuple]:
    """Made-up vectors with groups of copies, ties, zeros, large values and odd rows."""
    draw = np.random.default_rng(4)
    bases = np.round(draw.normal(size=(12, 6)), 1)
    rows = [(i, int(draw.integers(3)), (bases[draw.integers(12)] + draw.choice([0, 0, 0.1], 6)).tolist()) for i in range(600)]
    rows += [(1000, 1, None), (1010, None, [1.0] * 6), (1020, 1, [float("nan")] * 6), (1030, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1040, 1, [float("inf")] * 6),
             (1050, 1, [0.0] * 6), (1060, 1, []), (1070, 9, [1.0] * 6), (1080, 2, [-3000.5] * 6)]
    return rows


@pytest.mark.parametrize("anchors", [module.SLICE_ANCHORS, 20])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, anchors):
    monkeypatch.setattr(module, "SLICE_ANCHORS", anchors)
    monkeypatch.setattr(module, "BLOCK_ROWS", 16)
    rows = made_up_vectors()
    frame = spark.createDataFrame([(*r, "clash") for r in [*rows, *rows[:30]]], "vec_id long, label int, embedding array<double>, anchor string")
    found = hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_no_vectors_have_no_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"), F.lit(True)).count() == 0


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dimensions, bits):
    cells = np.array(list(np.ndindex(*[1 << bits] * dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()
