"""Checks of an export: read its files back and compare them with the catalogue's ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangekit.operators.overlay import union_areas
from rangekit.plans.exports import EXPORT_DIR
from rangekit.plans.ranges import catalogue_records, species_records
from rangekit.session import saved
from rangekit.sources.range_files import broken_range_files, read_files, scan_range_files

#: Areas in square degrees below this count as none, and ranges as the same if they differ by less than this share.
NO_AREA, SAME_SHARE = 1e-9, 1e-6


def shapefile_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all exported range files that can be read."""
    return scan_range_files(read_files(spark, folder), EXPORT_DIR).select(
        "stem", "record", "common_name", "sci_name", "master_row", "rings", "points", "area", "geometry")


def write_scan(spark: SparkSession, folder: str, target: str) -> None:
    """Write the tables `records`, with shapes and coordinate systems, and `broken`, with reasons, below `target`."""
    files = read_files(spark, folder)
    scan_range_files(files, EXPORT_DIR).drop("region").write.parquet(f"{target}/records")
    broken_range_files(files, EXPORT_DIR).write.parquet(f"{target}/broken")


def compare_ranges(exported: DataFrame, features: DataFrame) -> DataFrame:
    """For each name among the exported records, the areas of its files, of its range and of what they share.

    `exported` has stem, sci_name and region; `features` sci_name and geometry. Files and features of a name are overlaid
    in one sweep, which spreads a large range over many tasks.
    """
    exported = exported.where(F.col("sci_name").isNotNull())
    names = exported.groupBy("sci_name").agg(F.array_sort(F.collect_set("stem")).alias("stems"))
    features = features.join(names.select("sci_name"), "sci_name", "left_semi")
    both = exported.select("sci_name", F.lit(0).alias("side"), F.col("region").alias("geometry")).unionByName(features.select("sci_name", F.lit(1).alias("side"), "geometry"))
    areas = union_areas(both, ["sci_name"], layer="side")
    counted = features.groupBy("sci_name").agg(F.count(F.lit(1)).alias("_features"))
    area = {new: F.when(F.col(old) >= NO_AREA, F.col(old)).otherwise(0.0) for new, old in (("area_file", "area0"), ("area_range", "area1"), ("area_shared", "area_both"))}
    rows = names.join(areas, "sci_name", "left").join(counted, "sci_name", "left").select("sci_name", "stems", *[c.alias(name) for name, c in area.items()], "_features")
    surplus = F.greatest("area_file", "area_range") - F.col("area_shared")
    same = surplus <= SAME_SHARE * F.greatest("area_file", "area_range")
    return rows.withColumn("verdict", F.when(F.col("_features").isNull(), "no_range").when(same, "same").otherwise("differs")).drop("_features")


def verify_exported_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Which species' exported files still hold the range that the primary catalogue gives."""
    exported = scan_range_files(read_files(spark, folder), EXPORT_DIR).select("stem", "sci_name", "region").transform(saved)
    return compare_ranges(exported, species_records(catalogue_records(spark, folder, source="primary")).select("sci_name", "geometry"))
