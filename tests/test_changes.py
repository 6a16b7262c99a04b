"""Changes of primary features and of species' ranges since a date, and species lists per site and report."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rangekit.plans import changes, reports, search
from rangekit.sources.tables import GEOMETRY, HISTORY_SCHEMA, MASTER_SCHEMA
from tests.test_refresh import square, write_tables


def write_history(spark, folder, rows):
    table = spark.createDataFrame(rows, f"version_id long, feature_id long, sci_name string, edited_at string, replaced_at string, geometry {GEOMETRY.simpleString()}")
    given = {c: F.col(c) for c in table.columns} | {"shard": F.lit(1)}
    table.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA]).write.parquet(f"{folder}/primary_history.parquet")


def test_changes_since_a_date(spark, scratch_dir):
    write_tables(spark, scratch_dir,
                 [(1, "Same a", "2024-01-01", square(0)), (2, "Grown b", "2025-02-01", square(0, 2)), (3, "New (=Old) c", "2025-02-01", square(0)),
                  (4, "Touched d", "2025-02-01", None), (5, "Undated e", None, square(0))], [(1, "Other x", square(0))])
    write_history(spark, scratch_dir, [
        (1, 2, "Grown b", "2023-01-01", "2024-01-01", square(5)), (2, 2, "Grown b", "2024-01-01", "2025-02-01", square(0)),
        (3, 4, "Touched d", "2024-01-01", "2025-02-01", None), (4, 5, "Wrong e", "2024-01-01", "2025-02-01", square(9)),
        (5, 6, "Gone f", "2024-01-01", "2025-01-02", square(0)), (6, 7, "Long gone g", "2023-01-01", "2025-01-01", square(0))])
    log = {r.feature_id: (r.change, r.fields, r.species) for r in changes.catalogue_change_log(spark, scratch_dir).collect()}
    assert log == {2: ("changed", ["geometry"], ["Grown b"]), 3: ("added", [], ["New c", "Old c"]), 6: ("removed", [], ["Gone f"])}
    report = {r.sci_name: tuple(round(x, 9) for x in r[1:]) for r in changes.range_change_report(spark, scratch_dir).collect()}
    assert report == {
        "Same a": (1, 1, 1, 1, 0, 0), "Grown b": (1, 1, 1, 4, 3, 0), "New c": (0, 1, 0, 1, 1, 0), "Old c": (0, 1, 0, 1, 1, 0),
        "Touched d": (1, 1, 0, 0, 0, 0), "Undated e": (1, 1, 1, 1, 0, 0), "Gone f": (1, 0, 1, 0, 0, 1)}


def test_site_coverage(spark, scratch_dir):
    write_tables(spark, scratch_dir, [(1, "A (=B) a", None, None)], [(1, "B a", []), (2, "C c", None)])
    rows = [(1, "A a", [1, None]), (2, "C c", [0, 2]), (3, "C c", [5]), (4, "D d", [1, 0, 0]), (5, None, [1, 1, 1]), (6, "D d ", [1]), (7, "E e", None)]
    table = spark.createDataFrame(rows, "row_pos long, sci_name string, site_tallies array<int>")
    table.select(*[(F.col(f.name) if f.name in table.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in MASTER_SCHEMA]).write.parquet(
        f"{scratch_dir}/species_master.parquet")
    found = {r.site: tuple(r)[1:] for r in search.site_range_coverage(spark, scratch_dir).collect()}
    assert found == {1: (4, 1, 1, ["D d", "D d "]), 2: (1, 0, 1, [])}


def test_extraction_lists(spark, tiny):
    cells = spark.createDataFrame([(1, "A a", "B b"), (2, "", "A a"), (3, " C c", None)], "row long, primary string, secondary string")
    found = {tuple(r) for r in reports.extraction_lists(cells).collect()}
    assert found == {("primary", 1, "A a", True), ("secondary", 1, "B b", True), ("secondary", 2, "A a", False), ("primary", 3, " C c", True)}
    report = search.full_name_match_report(spark, tiny).agg(F.count("primary") + F.count("secondary")).first()[0]
    assert reports.read_match_report(spark, tiny).count() == report
