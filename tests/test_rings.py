"""Ring audit on one hand-built ring per defect; simplification checked against its promises."""

from __future__ import annotations

import math
import random
from rangekit.plans.ranges import simplify_records
from rangekit.sources.tables import GEOMETRY
from pyspark.sql import types as T


def ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


SQUARE = ring((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))


def _distance(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    if dx == 0 and dy == 0:
        return math.hypot(px - ax, py - ay)
    t = max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / (dx * dx + dy * dy)))
    return math.hypot(px - (ax + t * dx), py - (ay + t * dy))


def test_simplify_keeps_its_promises(spark):
    rnd = random.Random(3)
    rows = [("primary", 1, None), ("primary", 2, [])]
    for k in range(3, 23):
        n = rnd.randint(5, 300)
        pts = [(math.cos(2 * math.pi * i / n) * (1 + rnd.uniform(-0.01, 0.01)),
                math.sin(2 * math.pi * i / n) * (1 + rnd.uniform(-0.01, 0.01))) for i in range(n)]
        closed = k % 4 != 0
        rows.append(("primary", k, [[ring(*(pts + [pts[0]] if closed else pts))]]))
    rows.append(("primary", 99, [[ring((0, 0), (0.001, 0), (0.001, 0.001), (0, 0))]]))
    schema = T.StructType([T.StructField("source", T.StringType()), T.StructField("record_id", T.LongType()),
                           T.StructField("geometry", GEOMETRY)])
    src = {k: g for _, k, g in rows}
    out = {r.record_id: r for r in simplify_records(spark.createDataFrame(rows, schema)).collect()}
    assert out[1].geometry is None and out[2].geometry == []
    assert out[99].geometry == []
    for k in range(3, 23):
        (in_ring,) = src[k][0]
        r = out[k]
        assert r.vertices_in == len(in_ring)
        assert len(r.geometry) == 1 and len(r.geometry[0]) == 1
        kept = [(p["x"], p["y"]) for p in r.geometry[0][0]]
        orig = [(p["x"], p["y"]) for p in in_ring]
        assert r.vertices_out == len(kept) <= len(orig)
        assert kept[0] == orig[0] and kept[-1] == orig[-1]
        it = iter(orig)
        assert all(any(p == q for q in it) for p in kept)
        for p in orig:
            assert min(_distance(*p, *a, *b) for a, b in zip(kept, kept[1:])) <= 0.01 + 1e-12
