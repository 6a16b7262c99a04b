"""Attribute tables of both catalogues from the CSV files that a search starts with.

All fields are read as text first, so that only a record with another number of fields than the header counts as damaged;
a value that doesn't fit its type becomes null. Text keeps its commas, quotes, line breaks and outer spaces, and only `NA`
stands for null. A file is read by one task, as line breaks inside quotes hide where its records begin; deliver large
tables as folders of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangekit.sources.tables import PRIMARY_SCHEMA, SECONDARY_SCHEMA

#: Stands for a field without any character, not even quotes, while a file is read.
_BARE = "\ufffe"
CSV_IN = {"header": True, "enforceSchema": False, "multiLine": True, "lineSep": "\n", "escape": '"', "nullValue": _BARE, "columnPruning": False,
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "damaged"}


def attributes_of(schema: T.StructType) -> list[T.StructField]:
    """The columns that a CSV file holds: all but the shape."""
    return [f for f in schema if f.name != "geometry"]


def read_attributes(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed attributes, with `damaged`, the text of a record with a wrong number of fields, and `file`.

    A damaged record keeps its first column, the identifier; its other attributes are null.
    """
    fields = attributes_of(schema)
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in fields] + [T.StructField("damaged", T.StringType())])
    rows = spark.read.schema(text).options(**CSV_IN).csv(path).select("*", F.col("_metadata.file_path").alias("file"))

    def typed(field: T.StructField):
        value = F.nullif(F.coalesce(F.col(field.name), F.lit("")), F.lit("NA")).try_cast(field.dataType)
        return (value if field is fields[0] else F.when(F.col("damaged").isNull(), value)).alias(field.name)

    return rows.select(*map(typed, fields), "damaged", "file")


def load_attribute_files(spark: SparkSession, primary: str, secondary: str) -> DataFrame:
    """One row for each record of both catalogues' files, with what they have in common."""
    first = read_attributes(spark, primary, PRIMARY_SCHEMA).select(
        F.lit("primary").alias("source"), F.col("feature_id").alias("record_id"), F.col("damaged").isNotNull().alias("rejected"), "sci_name", "common_name",
        F.col("listing_status").alias("status"), F.col("pop_desc").alias("description"), F.lit(None).cast("date").alias("listed"),
        F.lit(None).cast("long").alias("serial_number"), F.lit(None).cast("double").alias("shape_area"))
    second = read_attributes(spark, secondary, SECONDARY_SCHEMA).select(
        F.lit("secondary").alias("source"), F.col("object_id").alias("record_id"), F.col("damaged").isNotNull().alias("rejected"), F.col("Scientific_Name").alias("sci_name"),
        F.col("Common_Name").alias("common_name"), F.col("ESA_Listing_Status").alias("status"), F.col("Entity_Description").alias("description"),
        F.col("ESA_Listing_Date").alias("listed"), F.col("Taxonomic_Serial_Number").alias("serial_number"), F.col("Shape__Area").alias("shape_area"))
    return first.unionByName(second)


def write_attribute_tables(spark: SparkSession, primary: str, secondary: str, target: str) -> None:
    """Write the tables `primary`, `secondary` and `quarantine` (source, file, record_id, damaged) below `target`."""
    for source, path, schema in (("primary", primary, PRIMARY_SCHEMA), ("secondary", secondary, SECONDARY_SCHEMA)):
        rows = read_attributes(spark, path, schema)
        rows.where("damaged is null").drop("damaged", "file").write.parquet(f"{target}/{source}")
        rows.where("damaged is not null").select(F.lit(source).alias("source"), "file", F.col(schema[0].name).alias("record_id"), "damaged").write.mode("append").parquet(f"{target}/quarantine")
