"""Name matching between the wanted-species list and the catalogues.

All matching is exact byte equality on Spark strings; nulls never match because equi-joins
drop null keys.  Catalogue names are first expanded into the names they stand for
(``functions.names.expand_synonyms``).  Expanded names are reduced to one row per distinct
name before they meet the master list, so a species with millions of records costs one
partially aggregated group, not a skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangekit.functions.names import expand_synonyms
from rangekit.sources.tables import read_primary, read_secondary

NAME_COLUMNS = ["source", "shard", "record_id", "row_pos", "variant", "name", "raw_name"]


def expand_names(df: DataFrame, name_col: str, carry: list) -> DataFrame:
    """One row per (record, expanded name): ``carry`` columns, ``raw_name``, ``variant``, ``name``."""
    return df.select(*carry, F.col(name_col).alias("raw_name"), F.inline(expand_synonyms(name_col)))


def primary_names(primary: DataFrame, extra: list[str] = ()) -> DataFrame:
    carry = [F.lit("primary").alias("source"), F.col("shard"), F.col("feature_id").alias("record_id"),
             F.col("row_pos"), *extra]
    return expand_names(primary, "sci_name", carry)


def secondary_names(secondary: DataFrame, extra: list[str] = ()) -> DataFrame:
    carry = [F.lit("secondary").alias("source"), F.lit(1).alias("shard"),
             F.col("object_id").alias("record_id"), F.col("row_pos"), *extra]
    return expand_names(secondary, "Scientific_Name", carry)


def catalogue_names(spark: SparkSession, folder: str) -> DataFrame:
    """Expanded names of both catalogues (replayed secondary rows counted once)."""
    p = primary_names(read_primary(spark, folder))
    s = secondary_names(read_secondary(spark, folder, ["row_pos", "Scientific_Name"]))
    return p.unionByName(s).select(*NAME_COLUMNS)


def species_lookup(master: DataFrame) -> DataFrame:
    """One row per distinct non-null master name: first sheet position and that row's own ID."""
    return (master.where(F.col("sci_name").isNotNull()).groupBy("sci_name").agg(
        F.min("row_pos").alias("master_row"),
        F.min_by("species_id", "row_pos").alias("species_id"),
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("species_id")).alias("ids"),
    ))
