"""Export: files round-trip to the dissolved areas, a rerun writes nothing, bad stems fail."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rangekit.plans import ranges
from rangekit.plans.extract import check_stems, run_extraction
from rangekit.sources.shapefile import decode_shp, encode_dbf, encode_shp


def _area(rings):
    total = 0.0
    for r in rings:
        total -= 0.5 * sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(r, r[1:]))
    return total


def test_shapefile_round_trip_orients_rings():
    # Counter-clockwise shell with a clockwise hole, as some inputs carry them.
    shell = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]
    hole = [(1, 1), (1, 2), (2, 2), (2, 1), (1, 1)]
    geom = [[[{"x": float(x), "y": float(y)} for x, y in r] for r in (shell, list(reversed(hole)))]]
    shp, shx = encode_shp(geom)
    (rings,) = decode_shp(shp)
    assert _area(rings) == pytest.approx(15.0)
    assert len(shx) == 108
    assert decode_shp(encode_shp([])[0]) == [[]]


def test_dbf_cuts_long_text_at_a_character():
    data = encode_dbf([("NAME", "C", 10)], ["ñ" * 8])
    value = data[32 + 32 + 1 + 1:32 + 32 + 1 + 1 + 10]
    assert value.rstrip(b" ").decode("utf-8") == "ñ" * 5


def test_export_round_trip_and_rerun(spark, tiny, scratch_dir):
    out, manifest = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "manifest")
    written = {r.slug: r.sci_name for r in run_extraction(spark, tiny, "primary", out, manifest).collect()}
    assert written
    dissolved = {r.sci_name: r.area for r in ranges.dissolve_species_ranges(spark, tiny)
                 .where(F.col("source") == "primary").collect()}
    for slug, name in written.items():
        for ext in (".shp", ".shx", ".dbf", ".prj", ".cpg"):
            assert os.path.exists(os.path.join(out, slug + ext))
        with open(os.path.join(out, slug + ".shp"), "rb") as fh:
            (rings,) = decode_shp(fh.read())
        assert _area(rings) == pytest.approx(dissolved[name], rel=1e-9, abs=1e-9)
    rows = spark.read.option("header", True).csv(manifest).count()
    assert rows >= len(written)
    assert run_extraction(spark, tiny, "primary", out, manifest).count() == 0
    stale = sorted(written)[0]
    os.utime(os.path.join(out, stale + ".shp"), (0, 0))
    assert [r.slug for r in run_extraction(spark, tiny, "primary", out, manifest).collect()] == [stale]
    assert not [n for n in os.listdir(out) if n.startswith(".staging")]


def test_colliding_and_unsafe_stems_fail(spark):
    clash = spark.createDataFrame([("primary", "A a", "Owl"), ("primary", "B b", "Owl")], "source string, sci_name string, slug string")
    with pytest.raises(ValueError, match="collide"):
        check_stems(clash)
    unsafe = spark.createDataFrame([("primary", "A a", "Owl/Barn")], "source string, sci_name string, slug string")
    with pytest.raises(ValueError):
        check_stems(unsafe)
    check_stems(spark.createDataFrame([("primary", "A a", "Owl")], "source string, sci_name string, slug string"))
