"""Range geometry jobs: extents, audits, simplification, union area and dissolve per species.

Species are the expanded catalogue names; a record belongs to each distinct name it expands to
(``array_distinct`` before ``explode``, so no shuffle is needed to de-duplicate).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangekit.functions.geometry import bbox, has_shape, is_empty, shape_hash
from rangekit.functions.names import expand_synonyms
from rangekit.operators.components import part_components
from rangekit.operators.grid import cells_of_batches
from rangekit.operators.overlay import dissolve, union_areas
from rangekit.operators.repair import drop_empty_regions, repair_batches
from rangekit.operators.rings import audit_batches, simplify_batches_fn
from rangekit.operators.upsert import upsert_by_key
from rangekit.session import saved
from rangekit.sources.tables import GEOMETRY, read_master, read_primary, read_secondary, read_secondary_raw

# Coordinate system of both catalogues; single records may declare another one.
CATALOGUE_CRS = "EPSG:4326"
SIMPLIFY_TOLERANCE = 0.01


def _extras(extra) -> list[tuple[str, str]]:
    return [(e, e) if isinstance(e, str) else (e[0], e[1]) for e in extra]


def catalogue_records(spark: SparkSession, folder: str, extra_primary=(), extra_secondary=(),
                      measures: dict[str, Column] | None = None, source: str | None = None) -> DataFrame:
    """Records of both catalogues, or of one ``source``, with common column names (replayed secondary rows once).

    Columns: source, shard, row_pos, record_id, raw_name, common_name, geometry, crs, plus the
    extras, given as column names or (output name, source column) pairs.  ``measures``, named
    expressions over ``geometry``, take its place if given: they are computed in the scan, so
    that no shape goes through a shuffle.
    """
    xp, xs = _extras(extra_primary), _extras(extra_secondary)
    shape = {"geometry": F.col("geometry")} if measures is None else measures
    p = read_primary(spark, folder).select(
        F.lit("primary").alias("source"), "shard", "row_pos", F.col("feature_id").alias("record_id"),
        F.col("sci_name").alias("raw_name"), "common_name", *[c.alias(name) for name, c in shape.items()], "crs",
        *[F.col(src).alias(out) for out, src in xp])
    if source == "primary":
        return p
    s = read_secondary(spark, folder, ["row_pos", "Scientific_Name", "Common_Name", *[src for _, src in xs]], shape).select(
        F.lit("secondary").alias("source"), F.lit(1).alias("shard"), "row_pos", F.col("object_id").alias("record_id"),
        F.col("Scientific_Name").alias("raw_name"), F.col("Common_Name").alias("common_name"), *shape,
        F.lit(CATALOGUE_CRS).alias("crs"), *[F.col(src).alias(out) for out, src in xs])
    return s if source == "secondary" else p.unionByName(s, allowMissingColumns=True)


def species_records(records: DataFrame) -> DataFrame:
    """One row per (record, distinct expanded name); null names belong to no species."""
    names = F.array_distinct(F.transform(expand_synonyms("raw_name"), lambda v: v["name"]))
    return (records.withColumn("sci_name", F.explode(names)).where(F.col("sci_name").isNotNull()))


def wanted(records: DataFrame, master: DataFrame) -> DataFrame:
    """Species records whose name equals some master Latin name."""
    names = master.where(F.col("sci_name").isNotNull()).select("sci_name").distinct()
    return records.join(names, "sci_name", "left_semi")


def species_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box of each catalogue species' records (null when it has no point)."""
    recs = species_records(catalogue_records(spark, folder, measures=bbox("geometry")))
    return recs.groupBy("source", "sci_name").agg(F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
                                                  F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"))


def layer_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Record counts and bounding box of each whole catalogue, unnamed records included."""
    measures = {"_missing": F.col("geometry").isNull(), "_empty": is_empty("geometry"), **bbox("geometry")}
    return catalogue_records(spark, folder, measures=measures).groupBy("source").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.coalesce("_empty", F.lit(False))).alias("empty"),
        F.count_if("_missing").alias("missing"), F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"))


def empty_geometry_species(spark: SparkSession, folder: str) -> DataFrame:
    """Species none of whose records carries a shape."""
    measures = {"_missing": F.col("geometry").isNull(), "_has_shape": has_shape("geometry")}
    per = species_records(catalogue_records(spark, folder, measures=measures)).groupBy("source", "sci_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("_missing").alias("missing"), F.count_if("_has_shape").alias("_shaped"))
    return per.where(F.col("_shaped") == 0).select("source", "sci_name", "records", "missing")


AUDIT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("record_id", T.LongType()),
    T.StructField("sci_name", T.StringType()), T.StructField("reasons", T.ArrayType(T.StringType())),
    T.StructField("bad_rings", T.IntegerType())])


def geometry_validity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose geometry has defective rings, with the sorted defect kinds."""
    recs = catalogue_records(spark, folder).where(has_shape("geometry")).select(
        "source", "record_id", F.col("raw_name").alias("sci_name"), "geometry")
    return recs.mapInArrow(audit_batches, AUDIT_SCHEMA)


SIMPLIFY_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("record_id", T.LongType()),
    T.StructField("vertices_in", T.LongType()), T.StructField("vertices_out", T.LongType()),
    T.StructField("geometry", GEOMETRY)])


def simplify_records(records: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE) -> DataFrame:
    """Douglas-Peucker per ring; rings left with fewer than four points are dropped."""
    return records.select("source", "record_id", "geometry").mapInArrow(simplify_batches_fn(tolerance), SIMPLIFY_SCHEMA)


def simplify_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's geometry thinned with a 0.01-degree tolerance."""
    return simplify_records(catalogue_records(spark, folder))


REPAIR_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("record_id", T.LongType()), T.StructField("repaired", T.BooleanType()),
    T.StructField("area", T.DoubleType()), T.StructField("geometry", GEOMETRY)])


def repair_geometries(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's shape, made sound where it was not, with its area.

    Shapes are repaired where they are read; replayed records are dropped by their identifier afterwards.
    """
    primary = read_primary(spark, folder).select(F.lit("primary").alias("source"), F.col("feature_id").alias("record_id"), "geometry")
    secondary = read_secondary_raw(spark, folder).select(F.lit("secondary").alias("source"), F.col("object_id").alias("record_id"), "geometry")
    return primary.mapInArrow(repair_batches, REPAIR_SCHEMA).unionByName(secondary.mapInArrow(repair_batches, REPAIR_SCHEMA).dropDuplicates(["record_id"]))


def write_repaired(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write the repaired shapes of both catalogues as a table that merging can read, and return it."""
    repair_geometries(spark, folder).write.partitionBy("source").parquet(target)
    return spark.read.parquet(target)


RANGE_KEYS = ["source", "sci_name"]
RANGE_COLUMNS = ["source", "sci_name", "records", "nonempty", "area", "geometry"]


def _counts(recs: DataFrame, shaped: Column, shape: Column) -> DataFrame:
    """Per species its records, those with a shape, and a fingerprint that changes when a record comes, goes or gets another shape."""
    return recs.groupBy(*RANGE_KEYS).agg(F.count(F.lit(1)).alias("records"), F.count_if(shaped).alias("nonempty"),
                                         F.sum(F.xxhash64("record_id", shape).cast("decimal(20,0)")).alias("fingerprint"))


def dissolve_records(recs: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Dissolve species records (``species_records`` rows) into ``RANGE_COLUMNS`` and their ``fingerprint``.

    ``counts`` has the ``_counts`` of the same records, if they are known already.
    """
    merged = dissolve(recs.where(has_shape("geometry")).select(*RANGE_KEYS, "geometry"), RANGE_KEYS)
    if counts is None:
        counts = _counts(recs, has_shape("geometry"), shape_hash("geometry"))
    return counts.join(merged, RANGE_KEYS, "left").select(
        *RANGE_KEYS, "records", "nonempty", F.coalesce("area", F.lit(0.0)).alias("area"),
        F.coalesce("geometry", F.array().cast(GEOMETRY)).alias("geometry"), "fingerprint")


def dissolve_species_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """One merged multipolygon per catalogue species, with its exact area."""
    return dissolve_records(species_records(catalogue_records(spark, folder))).select(*RANGE_COLUMNS)


def write_dissolved(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the dissolved ranges to a new folder, with the catalogues' coordinate system as a ``crs`` column.

    ``odd_records`` lists the records that declare another system.  ``refresh_ranges`` brings the table up to date later.
    """
    ranges = dissolve_records(species_records(catalogue_records(spark, folder))).withColumn("crs", F.lit(CATALOGUE_CRS))
    ranges.write.partitionBy("source").parquet(out_path)


def odd_records(records: DataFrame) -> DataFrame:
    """Defects of species records, one row each: a defect kind of a ring, or `crs` for another or no coordinate system.

    Such records still take part in their species' range.
    """
    shaped = records.where(has_shape("geometry")).select("source", "record_id", "sci_name", "geometry")
    rings = shaped.mapInArrow(audit_batches, AUDIT_SCHEMA).select("source", "sci_name", "record_id", F.explode("reasons").alias("reason"))
    other_system = records.where(~F.col("crs").eqNullSafe(F.lit(CATALOGUE_CRS)))
    return rings.union(other_system.select("source", "sci_name", "record_id", F.lit("crs")))


def approx_range_area(spark: SparkSession, folder: str) -> DataFrame:
    """Union area per catalogue species, computed by the exact sweep without building rings."""
    recs = species_records(catalogue_records(spark, folder))
    areas = union_areas(recs.where(has_shape("geometry")).select("source", "sci_name", "geometry"), ["source", "sci_name"])
    names = recs.select("source", "sci_name").distinct()
    return names.join(areas, ["source", "sci_name"], "left").select(
        "source", "sci_name", F.coalesce("area", F.lit(0.0)).alias("area"))


def range_overlap_between_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For master species in both catalogues: each range's area, their shared area and overlap ratio."""
    recs = wanted(species_records(catalogue_records(spark, folder)), read_master(spark, folder))
    both = (recs.groupBy("sci_name").agg(F.count_distinct("source").alias("_n"))
            .where(F.col("_n") == 2).select("sci_name"))
    recs = recs.join(both, "sci_name", "left_semi").withColumn(
        "layer", F.when(F.col("source") == "primary", 0).otherwise(1))
    areas = union_areas(recs.where(has_shape("geometry")).select("sci_name", "layer", "geometry"), ["sci_name"], layer="layer")
    out = both.join(areas, "sci_name", "left").select(
        "sci_name", F.coalesce("area0", F.lit(0.0)).alias("area_primary"),
        F.coalesce("area1", F.lit(0.0)).alias("area_secondary"),
        F.coalesce("area_both", F.lit(0.0)).alias("area_shared"), F.coalesce("area", F.lit(0.0)).alias("_union"))
    return out.select("sci_name", "area_primary", "area_secondary", "area_shared",
                      F.when(F.col("_union") > 0, F.col("area_shared") / F.col("_union")).alias("overlap"))


def refresh_ranges(spark: SparkSession, folder: str, existing: DataFrame) -> DataFrame:
    """Bring a range table (``dissolve_records`` rows) of both catalogues up to date with their present records.

    A species is dissolved again, from all its records, if their fingerprint differs from that of its row, whatever
    their edit times say.  Other species keep their rows; those without a record any more lose theirs.  The result has
    the columns of ``existing`` that ``dissolve_records`` makes, plus ``change`` (see ``upsert_by_key``).
    """
    measures = {"shaped": has_shape("geometry"), "shape": shape_hash("geometry")}
    present = _counts(species_records(catalogue_records(spark, folder, measures=measures)), F.col("shaped"), F.col("shape")).transform(saved)
    stale = present.join(existing.select(*RANGE_KEYS, "fingerprint"), [*RANGE_KEYS, "fingerprint"], "left_anti").transform(saved)
    recs = species_records(catalogue_records(spark, folder)).join(stale.select(*RANGE_KEYS), RANGE_KEYS, "left_semi")
    fresh = dissolve_records(recs, stale).transform(saved)
    current = existing.select(*RANGE_COLUMNS, "fingerprint").join(present.select(*RANGE_KEYS), RANGE_KEYS, "left_semi")
    return upsert_by_key(current, fresh, RANGE_KEYS, ["records", "nonempty", "area", "geometry"])


def range_part_components(spark: SparkSession, folder: str) -> DataFrame:
    """Separate pieces of each species' merged range: groups of records linked through touching
    or overlapping shapes, with the size of the biggest group.  Shapes without area count as empty."""
    shaped = catalogue_records(spark, folder).where(has_shape("geometry")).select("source", "record_id", "raw_name", "geometry")
    recs = species_records(shaped.mapInArrow(drop_empty_regions, shaped.schema))
    return part_components(recs.select(*RANGE_KEYS, "record_id", "geometry"), RANGE_KEYS)


RICHNESS_CELL = 0.5


def species_richness_grid(spark: SparkSession, folder: str) -> DataFrame:
    """How many species reach each half-degree cell, in all and by catalogue.

    Cells are found where shapes are read, and only (species, cell) pairs are shuffled; replayed records add none.
    """
    name = expand_synonyms("raw_name")[0]["name"]
    primary = read_primary(spark, folder).select(F.lit(True).alias("in_primary"), F.col("sci_name").alias("raw_name"), "geometry")
    secondary = read_secondary_raw(spark, folder).select(F.lit(False).alias("in_primary"), F.col("Scientific_Name").alias("raw_name"), "geometry")
    shapes = primary.unionByName(secondary).where(has_shape("geometry")).select("in_primary", name.alias("species"), "geometry").where(F.col("species").isNotNull())
    cells = shapes.mapInArrow(cells_of_batches(RICHNESS_CELL, ["in_primary", "species"]), "in_primary boolean, species string, cell_x int, cell_y int")
    pairs = cells.groupBy("cell_x", "cell_y", "species").agg(F.max("in_primary").alias("primary"), F.max(~F.col("in_primary")).alias("secondary"))
    return pairs.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("species"), F.count_if("primary").alias("primary"), F.count_if("secondary").alias("secondary"))
