"""Saved answers of the paged feature service behind the secondary catalogue, as a typed layer.

A page is good if its body is one complete JSON object with a list of features; the HTTP status says little, because
errors often come with 200. Neighbouring pages share features, and pages are asked for again after features were edited,
so that an object can come several times; the copy fetched last counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangekit.operators.repair import GEOMETRY_ARROW, as_rows, group_rings
from rangekit.sources.tables import GEOMETRY, SECONDARY_ATTRIBUTES, table_path

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType(), False), T.StructField("result_offset", T.LongType(), False),
    T.StructField("fetched_at", T.TimestampType(), False), T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType())])
RINGS = "array<array<array<double>>>"
DAY_MS = 24 * 60 * 60 * 1000


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All saved answers, with `features` (null for a failed page) and `reason` (null for a good one)."""
    pages = spark.read.schema(PAGE_SCHEMA).parquet(table_path(folder, "secondary_pages"))
    # As the only element of a list, a body with anything after its end is no valid JSON.
    parsed = pages.withColumn("_answer", F.expr("try_variant_get(try_parse_json(concat('[', body, ']')), '$', 'array<variant>')"))
    one = F.when(F.size("_answer") == 1, F.col("_answer")[0])
    parsed = parsed.withColumn("_answer", one).withColumn("features", F.expr("try_variant_get(_answer, '$.features', 'array<variant>')"))
    error = F.expr("try_variant_get(_answer, '$.error.message', 'string')")
    reason = (F.when(F.col("features").isNotNull(), None).when(F.col("body").isNull(), "no answer").when(F.col("_answer").isNull(), "incomplete JSON")
              .when(error.isNotNull(), F.concat(F.lit("error: "), error)).otherwise("no list of features"))
    return parsed.withColumn("reason", reason).drop("_answer")


def _attribute(name: str, kind: T.DataType) -> Column:
    """An attribute of a feature; dates come as milliseconds since 1970."""
    path = f"$.attributes.{name}"
    if isinstance(kind, T.DateType):
        return F.expr(f"date_from_unix_date(cast(floor(try_variant_get(_feature, '{path}', 'bigint') / {DAY_MS}) as int))")
    return F.expr(f"try_variant_get(_feature, '{path}', '{kind.simpleString()}')")


def delivered_features(pages: DataFrame) -> DataFrame:
    """One row for each feature in a good page: object_id, the attributes, `rings` as delivered, and `version`, which orders copies."""
    rows = pages.select("page_id", "fetched_at", F.posexplode("features").alias("_place", "_feature"))
    return rows.select(
        F.expr("try_variant_get(_feature, '$.attributes.OBJECTID', 'bigint')").alias("object_id"),
        *[_attribute(name, kind).alias(name) for name, kind in SECONDARY_ATTRIBUTES],
        F.expr(f"try_variant_get(_feature, '$.geometry.rings', '{RINGS}')").alias("rings"),
        F.struct("fetched_at", "page_id", "_place").alias("version")).where(F.col("object_id").isNotNull())


def latest(features: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """The named columns of the last copy of each object, and `deliveries`, the number of copies."""
    rows = features.select("object_id", "version", F.struct(*[c.alias(name) for name, c in columns.items()]).alias("_row"))
    return rows.groupBy("object_id").agg(F.max_by("_row", "version").alias("_row"), F.count(F.lit(1)).alias("deliveries")).select(
        "object_id", *[F.col(f"_row.{name}") for name in columns], "deliveries")


def load_service_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the layer: name, status, size and number of deliveries of each object."""
    points = F.aggregate(F.transform("rings", lambda r: F.coalesce(F.size(r), F.lit(0))), F.lit(0), lambda total, n: total + n)
    return latest(delivered_features(read_pages(spark, folder)), {
        "sci_name": F.col("Scientific_Name"), "common_name": F.col("Common_Name"), "listing_status": F.col("ESA_Listing_Status"),
        "listing_date": F.col("ESA_Listing_Date"), "acres": F.col("Acres"), "rings": F.when(F.col("rings").isNotNull(), F.size("rings")), "points": points})


def service_layer(pages: DataFrame) -> DataFrame:
    """The whole layer: object_id, its 39 attributes and `geometry`, with each hole in the shell around it."""
    rows = latest(delivered_features(pages), {name: F.col(name) for name in [n for n, _ in SECONDARY_ATTRIBUTES] + ["rings"]}).drop("deliveries")

    def shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for rings in batch.column("rings").to_pylist():
                arrays = [np.array([p[:2] for p in r], float).reshape(-1, 2) for r in rings or [] if r]
                closed = [r if (r[0] == r[-1]).all() else np.concatenate([r, r[:1]]) for r in arrays]
                made.append(None if rings is None else as_rows(group_rings(closed)))
            place = batch.schema.get_field_index("rings")
            yield batch.remove_column(place).append_column("geometry", pa.array(made, GEOMETRY_ARROW))

    return rows.mapInArrow(shape, T.StructType([*rows.drop("rings").schema, T.StructField("geometry", GEOMETRY)]))


def missing_offsets(pages: DataFrame) -> DataFrame:
    """Offsets for which no good page came, with the number of attempts and the last reason."""
    return pages.groupBy("result_offset").agg(F.count_if(F.col("reason").isNull()).alias("_good"), F.count(F.lit(1)).alias("attempts"),
                                              F.max_by("reason", F.struct("fetched_at", "page_id")).alias("reason")).where("_good = 0").drop("_good")


def write_service_layer(spark: SparkSession, folder: str, target: str) -> None:
    """Write the tables `layer`, `quarantine` (failed pages with their reason) and `missing_offsets` below `target`."""
    pages = read_pages(spark, folder)
    service_layer(pages).write.parquet(f"{target}/layer")
    pages.where(F.col("reason").isNotNull()).drop("features").write.parquet(f"{target}/quarantine")
    missing_offsets(pages).write.parquet(f"{target}/missing_offsets")
