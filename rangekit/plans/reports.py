"""Search reports as CSV: a leading row number from 1, and NA for null."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangekit.functions.names import short_name
from rangekit.operators.positions import ordinal
from rangekit.plans import search
from rangekit.session import checkpoint_dir

# Text keeps its outer spaces, quotes and line breaks.
CSV = {"header": True, "nullValue": "NA", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_report(rows: DataFrame, path: str, order: list[str], columns: list[str]) -> None:
    """Write ``columns`` of the rows, numbered by ``order``, to a new folder of CSV files."""
    numbered = ordinal(rows, order, name="row").select("row", *columns)
    numbered.repartitionByRange("row").sortWithinPartitions("row").write.options(**CSV).csv(path)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report back; ``schema`` names the columns after ``row``.  The text `NA` comes back as null."""
    return spark.read.schema(f"row bigint, {schema}").options(**CSV, multiLine=True).csv(path)


def write_search_reports(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write both match reports, the wanted list with short names and the species that no catalogue covers."""
    out = out_dir.rstrip("/")
    write_report(search.full_name_match_report(spark, folder), f"{out}/full_name_matches", ["pos"], ["primary", "secondary"])
    write_report(search.short_name_match_report(spark, folder), f"{out}/short_name_matches", ["pos"], ["primary", "secondary"])
    master = search.master_table(spark, folder).withColumn("short_name", short_name("sci_name"))
    write_report(master, f"{out}/wanted_species", ["row_pos"], ["common_name", "sci_name", "short_name", "species_id"])
    write_report(search.unmatched_species(spark, folder), f"{out}/not_matched", ["row_pos"], ["sci_name"])


def extraction_lists(matches: DataFrame) -> DataFrame:
    """The species lists held by a match report (row, primary, secondary) that was read back.

    One row per filled cell, with its row number as ``pos``; an empty name counts as missing.  ``extract`` says whether
    the extraction from that source takes the species: the primary one takes all, the secondary one what is left.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("source"), F.col(c).alias("name")) for c in ["primary", "secondary"]])
    filled = matches.select(F.col("row").alias("pos"), F.inline(cells)).where(F.col("name") != "")
    in_primary = filled.where("source = 'primary'").select("name", F.lit(True).alias("taken")).distinct()
    return filled.join(in_primary, "name", "left").select(
        "source", "pos", "name", (F.col("taken").isNull() | (F.col("source") == "primary")).alias("extract"))


def read_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full-name match report to the shared folder and read the extractions' species lists from it."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/reports-{uuid.uuid4()}"
    write_report(search.full_name_match_report(spark, folder), path, ["pos"], ["primary", "secondary"])
    return extraction_lists(read_report(spark, path, "primary string, secondary string"))
