"""A range table follows late, undated and removed records of both catalogues."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rangekit.plans.ranges import catalogue_records, dissolve_records, refresh_ranges, species_records, write_dissolved
from rangekit.sources.tables import GEOMETRY, PRIMARY_SCHEMA, SECONDARY_SCHEMA


def square(x: float, size: float = 1.0):
    x, size = float(x), float(size)
    return [[[(x, 0.0), (x + size, 0.0), (x + size, size), (x, size), (x, 0.0)]]]


def write_tables(spark, folder, primary, secondary):
    """Catalogues with the given names and shapes; primary rows also say when they were edited."""
    for name, schema, key, rows, columns in [
            ("range_primary", PRIMARY_SCHEMA, "feature_id", primary, "id long, sci_name string, edited_at string, geometry"),
            ("range_secondary", SECONDARY_SCHEMA, "object_id", secondary, "id long, Scientific_Name string, geometry")]:
        table = spark.createDataFrame(rows, f"{columns} {GEOMETRY.simpleString()}")
        given = {c: F.col(c) for c in table.columns} | {key: F.col("id"), "row_pos": F.col("id"), "shard": F.lit(1)}
        table.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]).write.parquet(f"{folder}/{name}.parquet")


def test_refresh_misses_nothing(spark, scratch_dir):
    old, new = os.path.join(scratch_dir, "old"), os.path.join(scratch_dir, "new")
    write_tables(spark, old,
                 [(1, "Late a", "2024-05-01", square(0)), (2, "Undated b", None, square(0)), (3, "Same c", "2024-05-01", square(0)),
                  (4, "Gone d", "2024-05-01", square(0))],
                 [(1, "Same c", square(0)), (2, "Moved e", square(0))])
    write_tables(spark, new,
                 [(1, "Late a", "2024-05-01", square(0)), (5, "Late a", "2020-01-01", square(1)), (2, "Undated b", None, square(0, 2)),
                  (3, "Same c", "2024-06-01", square(0)), (6, "New (=Old) f", None, [])],
                 [(1, "Same c", square(0)), (2, "Moved e", square(0, 3))])
    write_dissolved(spark, old, f"{scratch_dir}/ranges")
    refreshed = refresh_ranges(spark, new, spark.read.parquet(f"{scratch_dir}/ranges"))
    found = {(r.source, r.sci_name): (r.records, round(r.area, 9), r.change) for r in refreshed.collect()}
    assert found == {
        ("primary", "Late a"): (2, 2.0, "updated"), ("primary", "Undated b"): (1, 4.0, "updated"), ("primary", "Same c"): (1, 1.0, "kept"),
        ("primary", "New f"): (1, 0.0, "inserted"), ("primary", "Old f"): (1, 0.0, "inserted"),
        ("secondary", "Same c"): (1, 1.0, "kept"), ("secondary", "Moved e"): (1, 9.0, "updated")}
    full = dissolve_records(species_records(catalogue_records(spark, new)))
    assert {(r.sci_name, r.fingerprint) for r in full.collect()} == {(r.sci_name, r.fingerprint) for r in refreshed.collect()}
