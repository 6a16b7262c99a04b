"""Range parts: hand-built cases and a brute-force all-pairs check on the small tables."""

from __future__ import annotations

import os
import random

import numpy as np
from rangekit.plans import ranges
from rangekit.sources.tables import GEOMETRY, read_primary, read_secondary_raw
from pyspark.sql import functions as F
from pyspark.sql import types as T


def square(x0, y0, x1, y1, holes=()):
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    rings = [ring] + [list(h) for h in holes]
    return [[[{"x": float(x), "y": float(y)} for x, y in r] for r in rings]]


SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("record_id", T.LongType()),
                       T.StructField("geometry", GEOMETRY)])


def _touch(p, q, r, s):
    def orient(a, b, c):
        v = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
        return (v > 0) - (v < 0)

    def on(a, b, c):
        return min(a[0], b[0]) <= c[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= c[1] <= max(a[1], b[1])

    o1, o2, o3, o4 = orient(p, q, r), orient(p, q, s), orient(r, s, p), orient(r, s, q)
    if o1 * o2 < 0 and o3 * o4 < 0:
        return True
    return (o1 == 0 and on(p, q, r)) or (o2 == 0 and on(p, q, s)) or (o3 == 0 and on(r, s, p)) or (o4 == 0 and on(r, s, q))


def _closed(ring):
    pts = [(p["x"], p["y"]) for p in ring]
    return pts if not pts or pts[0] == pts[-1] else pts + [pts[0]]


def _inside(pt, ring):
    count = 0
    for (x0, y0), (x1, y1) in zip(ring, ring[1:]):
        if (y0 > pt[1]) != (y1 > pt[1]) and pt[0] < x0 + (pt[1] - y0) * (x1 - x0) / (y1 - y0):
            count += 1
    return count % 2 == 1


def _meet(a, b):
    ra = [[_closed(r) for r in poly if r] for poly in a]
    rb = [[_closed(r) for r in poly if r] for poly in b]
    ea = [(p, q) for poly in ra for r in poly for p, q in zip(r, r[1:])]
    eb = [(p, q) for poly in rb for r in poly for p, q in zip(r, r[1:])]
    if any(_touch(p, q, r, s) for p, q in ea for r, s in eb):
        return True

    def held(x, polys):
        return x and any(_inside(x, poly[0]) and not any(_inside(x, h) for h in poly[1:]) for poly in polys if poly)

    return any(held(poly[0][0], rb) for poly in ra if poly) or any(held(poly[0][0], ra) for poly in rb if poly)


def test_equals_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    recs = ranges.species_records(ranges.catalogue_records(spark, folder)).where(
        ranges.has_shape("geometry")).select("source", "sci_name", "record_id", "geometry").collect()
    groups = {}
    for r in recs:
        groups.setdefault((r.source, r.sci_name), []).append([[list(ring) for ring in poly] for poly in r.geometry])
    want = {}
    for key, shapes in groups.items():
        parent = list(range(len(shapes)))

        def find(i):
            while parent[i] != i:
                i = parent[i]
            return i

        for i in range(len(shapes)):
            for j in range(i + 1, len(shapes)):
                if find(i) != find(j) and _meet(shapes[i], shapes[j]):
                    parent[find(j)] = find(i)
        sizes = {}
        for i in range(len(shapes)):
            sizes[find(i)] = sizes.get(find(i), 0) + 1
        want[key] = (len(sizes), max(sizes.values()))
    got = {(r.source, r.sci_name): (r.parts, r.largest) for r in ranges.range_part_components(spark, folder).collect()}
    assert got == want


def test_shapes_without_area_are_no_parts(spark, tiny, scratch_dir):
    """All primary shapes but one are replaced by flat or doubled-back rings, made up for the test."""
    flat = F.expr("array(array(array(named_struct('x', 0D, 'y', 0D), named_struct('x', 1D, 'y', 1D), named_struct('x', 2D, 'y', 2D), named_struct('x', 0D, 'y', 0D))))")
    unit = F.expr("array(array(array(named_struct('x', 9D, 'y', 9D), named_struct('x', 9D, 'y', 10D), named_struct('x', 10D, 'y', 9D))))")
    primary = read_primary(spark, tiny).withColumn("sci_name", F.when(F.col("row_pos") < 5, "Aus bus").otherwise("Cus dus"))
    primary.withColumn("geometry", F.when(F.col("row_pos") == 1, unit).otherwise(flat)).write.parquet(f"{scratch_dir}/range_primary.parquet")
    read_secondary_raw(spark, tiny).where("false").write.parquet(f"{scratch_dir}/range_secondary.parquet")
    shards = primary.where("row_pos = 1").count()
    assert [tuple(r) for r in ranges.range_part_components(spark, scratch_dir).collect()] == [("primary", "Aus bus", 1, shards)]
