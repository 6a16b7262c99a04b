"""Exported range files read back, and the check of an export against the catalogue."""

from __future__ import annotations

import datetime as dt
import os
import struct

import pytest
from pyspark.sql import functions as F

from rangekit.plans.exports import EXPORT_DIR
from rangekit.plans.ranges import dissolve_species_ranges
from rangekit.plans.verification import compare_ranges, shapefile_scan, verify_exported_ranges, write_scan
from rangekit.sources.range_files import FILE_SCHEMA, BrokenFile, attribute_rows, cut_records, rings_of, scan_range_files
from rangekit.sources.shapefile import encode_dbf, encode_range_files, encode_shp

FIELDS = [("COMNAME", "C", 254), ("SCINAME", "C", 254), ("speciesID", "N", 19)]


def square(x: float, size: float = 1) -> list:
    return [[{"x": float(x + a * size), "y": float(b * size)} for a, b in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))]]


def test_files_come_back_as_they_were_written():
    geometry = [square(0, 4) + [[dict(p, x=p["x"] + 1, y=p["y"] + 1) for p in square(0)[0]]], square(9)]
    (record,) = cut_records(encode_shp(geometry)[0])
    assert [len(r) for r in rings_of(record)] == [5, 5, 5]
    assert attribute_rows(encode_dbf(FIELDS, ["Élan ", " ", 7])) == [{"COMNAME": "Élan", "SCINAME": "", "speciesID": "                  7"}]
    assert attribute_rows(encode_dbf(FIELDS, ["a", "b", None])[:-20]) == [] == attribute_rows(None)


@pytest.mark.parametrize("damage", [lambda c: None, lambda c: b"", lambda c: c[:-2], lambda c: c + b"\0\0", lambda c: b"<html>" * 40, lambda c: c[:108] + struct.pack("<i", 3) + c[112:],
                                    lambda c: c[:144] + struct.pack("<i", 9) + c[148:]])
def test_damaged_files_are_found(damage):
    with pytest.raises(BrokenFile):
        cut_records(damage(encode_shp([square(0)])[0]))


def exported_files(spark, ranges: dict):
    """The file sets that an export would write, as a table of files."""
    rows = []
    for name, geometry in ranges.items():
        for extension, content in encode_range_files(geometry, "EPSG:4326", FIELDS, ["x", name, 3]).items():
            rows.append((f"{EXPORT_DIR}/{name.replace(' ', '')}{extension}", len(content), dt.datetime(2020, 1, 1), content))
    return spark.createDataFrame(rows, FILE_SCHEMA)


def test_an_export_reads_back_to_the_merged_areas(spark, tiny):
    merged = dissolve_species_ranges(spark, tiny).where("source = 'primary'").select("sci_name", "area", "geometry").collect()
    records = scan_range_files(exported_files(spark, {r.sci_name: [[[p.asDict() for p in ring] for ring in polygon] for polygon in r.geometry] for r in merged}), EXPORT_DIR).collect()
    assert {r.sci_name: r.area for r in records} == pytest.approx({r.sci_name: r.area for r in merged})
    assert {(r.crs, r.master_row, r.record) for r in records} == {("EPSG:4326", 3, 1)}


def test_verdicts(spark):
    files = exported_files(spark, {"A a": [square(0)], "B b": [square(0)], "C c": [square(0)], "D d": []})
    features = [("A a", [square(0, 0.5)]), ("A a", [square(0)]), ("B b", [square(0.5)]), ("D d", None), ("E e", [square(0)])]
    frame = spark.createDataFrame(features, "sci_name string, geometry array<array<array<struct<x:double,y:double>>>>")
    found = {r.sci_name: (r.verdict, r.area_file, r.area_range, r.area_shared, r.stems) for r in compare_ranges(scan_range_files(files, EXPORT_DIR), frame).collect()}
    assert found == {"A a": ("same", 1, 1, 1, ["Aa"]), "B b": ("differs", 1, 1, 0.5, ["Bb"]), "C c": ("no_range", 1, 0, 0, ["Cc"]), "D d": ("same", 0, 0, 0, ["Dd"])}


@pytest.mark.parametrize("table", ["sf0.1", "odd"])
def test_given_files(spark, data_root, scratch_dir, table):
    folder = os.path.join(data_root, table)
    main = spark.read.parquet(f"{folder}/range_files.parquet").where(F.col("path").rlike(f"^{EXPORT_DIR}/[^/]*[.]shp$")).count()
    rows = shapefile_scan(spark, folder).collect()
    write_scan(spark, folder, scratch_dir)
    broken = spark.read.parquet(f"{scratch_dir}/broken").collect()
    assert len({r.stem for r in rows}) + len(broken) == main and broken
    assert all((r.area > 0) == (r.geometry is not None) == (r.rings > 0) for r in rows)
    verdicts = {r.verdict for r in verify_exported_ranges(spark, folder).collect()}
    assert "same" in verdicts and "differs" in verdicts
