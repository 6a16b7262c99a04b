"""Match lists over tables with missing names, repeated rows and names in one word."""

from __future__ import annotations

import os

import pytest

from rangekit.plans import search

MASTER = [(0, "Aa bb"), (1, None), (2, "Aa bb cc"), (3, "Solo"), (4, " Aa bb"), (5, "Old bb"), (5, "Old bb"), (6, ""), (7, "Xx yy")]
PRIMARY = [(1, 1, 0, "Aa bb"), (2, 1, 1, None), (3, 2, 0, "Solo"), (4, 2, 1, "New (=Old) bb"), (4, 2, 1, "New (=Old) bb"), (5, 1, 2, "")]
SECONDARY = [(1, 0, "Aa bb dd"), (1, 0, "Aa bb dd"), (2, 1, None), (3, 2, " Aa bb")]


@pytest.fixture()
def folder(spark, scratch_dir) -> str:
    """Made-up tables for these tests."""
    tables = {"species_master": (MASTER, "row_pos long, sci_name string"),
              "range_primary": (PRIMARY, "feature_id long, shard int, row_pos long, sci_name string"),
              "range_secondary": (SECONDARY, "object_id long, row_pos long, Scientific_Name string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    return scratch_dir


def test_match_lists_with_odd_names(spark, folder):
    found = sorted(map(tuple, search.shard_match_lists(spark, folder).collect()))
    assert found == [
        ("primary", 1, "full", 0, "Aa bb", 1), ("primary", 1, "full", 6, "", 2),
        ("primary", 1, "short", 0, "Aa bb", 1), ("primary", 1, "short", 2, "Aa bb", 2),
        ("primary", 2, "full", 3, "Solo", 1), ("primary", 2, "full", 5, "Old bb", 2), ("primary", 2, "full", 5, "Old bb", 3),
        ("primary", 2, "short", 5, "Old bb", 1), ("primary", 2, "short", 5, "Old bb", 2),
        ("secondary", 1, "full", 4, " Aa bb", 1),
        ("secondary", 1, "short", 0, "Aa bb", 1), ("secondary", 1, "short", 2, "Aa bb", 2)]


def test_numbering_does_not_search_the_catalogues_again(spark, folder):
    plan = search.shard_match_lists(spark, folder)._jdf.queryExecution().sparkPlan().toString()
    assert "FileScan" not in plan


def test_unmatched_species_leave_short_names_alone(spark, folder):
    unmatched = search.unmatched_species(spark, folder)
    assert sorted(map(tuple, unmatched.collect())) == [(2, "Aa bb cc"), (7, "Xx yy")]
    plan = unmatched._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 3
