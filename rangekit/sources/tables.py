"""Typed readers for the input tables.

Every reader takes the folder that holds ``<table>.parquet`` files and returns a DataFrame with
an explicit schema, so a drifted file fails at read time instead of deep inside a job.
Columns are selected late: callers project what they need and Catalyst prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
# Multipolygon: list of polygons, each a list of rings (shell first), each a list of points.
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

MASTER_SCHEMA = T.StructType([
    T.StructField("row_pos", T.LongType(), False),
    T.StructField("common_name", T.StringType()),
    T.StructField("sci_name", T.StringType()),
    T.StructField("species_id", T.LongType()),
    T.StructField("site_tallies", T.ArrayType(T.IntegerType())),
])

PRIMARY_SCHEMA = T.StructType([
    T.StructField("feature_id", T.LongType(), False),
    T.StructField("shard", T.IntegerType(), False),
    T.StructField("row_pos", T.LongType(), False),
    T.StructField("sci_name", T.StringType()),
    T.StructField("common_name", T.StringType()),
    T.StructField("spcode", T.StringType()),
    T.StructField("listing_status", T.StringType()),
    T.StructField("pop_desc", T.StringType()),
    T.StructField("lead_office", T.StringType()),
    T.StructField("edited_at", T.TimestampType()),
    T.StructField("geometry", GEOMETRY),
    T.StructField("crs", T.StringType()),
])

# The secondary layer's 39 service attributes, in service order, with their types.
SECONDARY_ATTRIBUTES = [
    ("FileName", T.StringType()), ("EPA_Species_Group", T.StringType()), ("Phase", T.StringType()),
    ("Common_Name", T.StringType()), ("Scientific_Name", T.StringType()),
    ("Scientific_Name_url", T.StringType()), ("ESA_Listing_Status", T.StringType()),
    ("Entity_Description", T.StringType()), ("ESA_Listing_Date", T.DateType()),
    ("Distinct_Population_Segment_", T.StringType()), ("ECOS_Listed_Species_ID", T.StringType()),
    ("Entity_Abbreviation", T.StringType()), ("Foreign_or_Domestic", T.StringType()),
    ("Is_BCC_", T.StringType()), ("Is_Foreign_", T.StringType()), ("Lead_Agency", T.StringType()),
    ("More_Information_Link_To_Popula", T.StringType()),
    ("Proposed_ESA_Listing_Status", T.StringType()), ("Range_Shapefile", T.StringType()),
    ("Range_Shapefile_url", T.StringType()), ("Range_Shapefile_Last_Updated", T.DateType()),
    ("Recovery_Priority_Number", T.StringType()), ("Species_Group", T.StringType()),
    ("Status_Category", T.StringType()), ("VIP_Code", T.StringType()),
    ("Taxonomic_Family", T.StringType()), ("Taxonomic_Group", T.StringType()),
    ("Taxonomic_Kingdom", T.StringType()), ("Taxonomic_Serial_Number", T.LongType()),
    ("Taxonomic_Serial_Number_url", T.StringType()), ("Office_Name", T.StringType()),
    ("Address_City", T.StringType()), ("Region_Name", T.StringType()),
    ("Region_Name_url", T.StringType()), ("Region_Description", T.StringType()),
    ("Shape__Length", T.DoubleType()), ("Shape__Area", T.DoubleType()),
    ("EPA_Polygon_Datestamp", T.DateType()), ("Acres", T.LongType()),
]

SECONDARY_SCHEMA = T.StructType(
    [T.StructField("object_id", T.LongType(), False), T.StructField("row_pos", T.LongType(), False)]
    + [T.StructField(name, dtype) for name, dtype in SECONDARY_ATTRIBUTES]
    + [T.StructField("geometry", GEOMETRY)]
)

# Earlier versions of primary features, each valid from ``edited_at`` until ``replaced_at``.
HISTORY_SCHEMA = T.StructType([
    T.StructField("version_id", T.LongType(), False),
    T.StructField("feature_id", T.LongType(), False),
    *[PRIMARY_SCHEMA[c] for c in ["shard", "sci_name", "common_name", "geometry", "edited_at"]],
    T.StructField("replaced_at", T.TimestampType()),
])

DONE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("modified_at", T.TimestampType(), False),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_master(spark: SparkSession, folder: str) -> DataFrame:
    """The wanted-species list, one row per sheet row."""
    return spark.read.schema(MASTER_SCHEMA).parquet(table_path(folder, "species_master"))


def read_primary(spark: SparkSession, folder: str) -> DataFrame:
    """Both shards of the primary catalogue, one row per range feature."""
    return spark.read.schema(PRIMARY_SCHEMA).parquet(table_path(folder, "range_primary"))


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier versions of edited or removed primary features."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(table_path(folder, "primary_history"))


def read_secondary_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The secondary layer exactly as delivered, replayed rows included."""
    return spark.read.schema(SECONDARY_SCHEMA).parquet(table_path(folder, "range_secondary"))


def read_secondary(spark: SparkSession, folder: str, columns: list[str] | None = None,
                   measures: dict[str, Column] | None = None) -> DataFrame:
    """The secondary layer with replayed rows dropped: one row per object_id.

    Overlapping pages replay rows verbatim, so any copy serves.  Projecting before the
    de-duplication keeps the shuffle narrow; the aggregate is partial on the map side.
    ``measures`` are columns computed before it, so that a flag or a box of a shape is shuffled
    and not the shape.
    """
    df = read_secondary_raw(spark, folder)
    if columns is not None:
        keep = ["object_id"] + [c for c in columns if c != "object_id"]
        df = df.select(*keep, *[c.alias(name) for name, c in (measures or {}).items()])
    return df.dropDuplicates(["object_id"])


def read_done_listing(spark: SparkSession, folder: str) -> DataFrame:
    """A listing of the export folder: one row per file, with its full path, size and time."""
    return spark.read.schema(DONE_SCHEMA).parquet(table_path(folder, "done_listing"))


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a live export folder with the same columns as ``read_done_listing``.

    Uses the ``binaryFile`` source without reading contents, so only metadata is fetched.
    It is not recursive; names starting with ``_`` or ``.`` are hidden by the file source,
    which is why ``_``-prefixed stems count as unsafe for export.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "false")
            .load(folder).select(F.col("path"), F.col("length"),
                                 F.col("modificationTime").alias("modified_at")))


def stream_pattern(path: str) -> str:
    """A path the streaming file source accepts for ``path``.

    The file source streams a folder or a glob pattern, not a single file; a file path is turned
    into a pattern that matches exactly that file (its last character as a one-letter class).
    """
    if path.endswith("/") or "." not in path.rsplit("/", 1)[-1]:
        return path
    return f"{path[:-1]}[{path[-1]}]"
