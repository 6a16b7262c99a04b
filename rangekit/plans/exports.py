"""Extraction and export ledger: species to export, their file stems, what is done, what is stale.

The export key is the file stem ("slug") of a species, derived from its first record's common
name.  The export folder doubles as a ledger: a species whose ``<slug>.shp`` exists is done.
Everything here is computed from attributes only; geometry is merged only for rows that will
actually be written (``plans.extract``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangekit.functions.geometry import has_shape
from rangekit.functions.names import (display_name, distinct_expansions, expand_synonyms, file_slug,
                                     output_path, species_slug)
from rangekit.operators.matching import species_lookup
from rangekit.operators.positions import ordinal
from rangekit.plans.ranges import catalogue_records, species_records, wanted
from rangekit.sources.tables import SECONDARY_SCHEMA, read_done_listing, read_master, read_primary, read_secondary

# Where a previous run wrote its range files, and where a new run writes them.
DONE_DIR = "file:/data/ranges/exported"
EXPORT_DIR = "file:/data/ranges/export"


def files_in(listing: DataFrame, folder: str) -> DataFrame:
    """Files directly inside ``folder``: path, name, length, modified_at."""
    prefix = folder.rstrip("/") + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return (listing.where(F.col("path").startswith(prefix))
            .withColumn("name", rest).where(~F.col("name").contains("/") & (F.col("name") != "")))


def done_stems(listing: DataFrame, folder: str = DONE_DIR) -> DataFrame:
    """Stems of '<stem>.shp' files directly in the folder, with that file's size and time."""
    f = files_in(listing, folder).where(F.col("name").endswith(".shp"))
    return f.select(F.expr("substring(name, 1, length(name) - 4)").alias("stem"),
                    F.col("length").alias("shp_bytes"), "modified_at")


def done_slugs(spark: SparkSession, folder: str) -> DataFrame:
    """Stems of species already exported, from the export-folder listing."""
    return done_stems(read_done_listing(spark, folder)).groupBy("stem").agg(
        F.max("shp_bytes").alias("shp_bytes"), F.max("modified_at").alias("modified_at"))


def incomplete_exports(spark: SparkSession, folder: str) -> DataFrame:
    """File sets in the export folder that have side files but no main '.shp' file."""
    f = files_in(read_done_listing(spark, folder), DONE_DIR).where(F.col("name").contains("."))
    f = f.select(F.expr("substring(name, 1, length(name) - length(substring_index(name, '.', -1)) - 1)").alias("stem"),
                 F.substring_index("name", ".", -1).alias("ext"), "length")
    per = f.groupBy("stem").agg(
        F.max(F.col("ext") == "shp").alias("_has_shp"),
        F.max(F.col("ext").isin("shx", "dbf", "prj", "cpg")).alias("_has_side"),
        F.array_sort(F.collect_set("ext")).alias("present"),
        F.sum("length").alias("bytes"))
    return per.where(F.col("_has_side") & ~F.col("_has_shp")).select("stem", "present", "bytes")


def shaped() -> dict[str, Column]:
    """All that these jobs need of a shape."""
    return {"shaped": has_shape("geometry")}


def first_records(records: DataFrame, attrs: list[str], *totals: Column) -> DataFrame:
    """Per (source, species): attributes of its first record, and ``totals`` over all of them.

    Primary: first by (shard, row_pos).  Secondary: first non-empty piece by row_pos, or the
    first piece when none has a shape.  ``min_by`` keeps this a partial aggregate, so a species
    with millions of pieces costs one small state per task.
    """
    order = F.struct((F.col("source") == "secondary") & ~F.col("shaped"), "shard", "row_pos")
    per = records.groupBy("source", "sci_name").agg(F.min_by(F.struct(*attrs), order).alias("_first"), *totals)
    return per.select("*", "_first.*").drop("_first")


def _slugged(df: DataFrame) -> DataFrame:
    return (df.withColumn("display_name", display_name("common_name", "sci_name"))
            .withColumn("slug", file_slug("display_name")))


def species_slugs(spark: SparkSession, folder: str, export_dir: str = EXPORT_DIR) -> DataFrame:
    """Display name, file stem and output path of every catalogue species."""
    recs = species_records(catalogue_records(spark, folder, measures=shaped()))
    first = _slugged(first_records(recs, ["common_name"]))
    return first.select("source", "sci_name", "common_name", "display_name", "slug",
                        output_path(export_dir, "slug").alias("path"))


def species_first_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The descriptive attributes of each catalogue species' first record."""
    recs = species_records(catalogue_records(
        spark, folder,
        extra_primary=[("status", "listing_status"), ("population", "pop_desc"), ("office", "lead_office")],
        extra_secondary=[("status", "ESA_Listing_Status"), ("population", "Distinct_Population_Segment_"),
                         ("office", "Office_Name")], measures=shaped()))
    first = first_records(recs, ["record_id", "common_name", "status", "population", "office"])
    return first.select("source", "sci_name", "record_id", "common_name", "status", "population", "office")


def records_to_export(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """Records of the species that an export run covers, from both catalogues or one ``source``.

    A secondary record counts only if no primary record carries its name, so only the primary
    catalogue is read for a primary run.
    """
    def of(catalogue: str) -> DataFrame:
        return wanted(species_records(catalogue_records(spark, folder, measures=shaped(), source=catalogue)), read_master(spark, folder))

    if source == "primary":
        return of("primary")
    secondary = of("secondary").join(of("primary").select("sci_name").distinct(), "sci_name", "left_anti")
    return secondary if source == "secondary" else of("primary").unionByName(secondary)


def export_species(spark: SparkSession, folder: str, source: str | None = None, drop_empty_secondary: bool = True) -> DataFrame:
    """Species one export run covers, with source, first common name, pieces and slug.

    Primary species: expanded primary names equal to a master name.  Secondary species: the
    same for the secondary layer, minus names any primary record carries.  With
    ``drop_empty_secondary``, a secondary species whose several pieces are all empty is dropped.
    """
    out = _slugged(first_records(records_to_export(spark, folder, source), ["common_name"],
                                 F.count(F.lit(1)).alias("n_records"), F.count_if("shaped").alias("n_shaped")))
    if drop_empty_secondary:
        out = out.where(~((F.col("source") == "secondary") & (F.col("n_records") > 1) & (F.col("n_shaped") == 0)))
    return out


def _with_collisions(df: DataFrame) -> DataFrame:
    per_slug = df.groupBy("slug").agg(F.count(F.lit(1)).alias("_same"))
    return df.join(per_slug, "slug").withColumn("collides", F.col("_same") > 1).drop("_same")


def _done_flag(df: DataFrame, spark: SparkSession, folder: str, done_dir: str = DONE_DIR) -> DataFrame:
    stems = done_stems(read_done_listing(spark, folder), done_dir).select(F.col("stem").alias("slug")).distinct()
    return df.join(stems.withColumn("done", F.lit(True)), "slug", "left").withColumn(
        "done", F.coalesce("done", F.lit(False)))


def export_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Every species one run would export, its source and stem, whether done, whether colliding."""
    plan = _with_collisions(export_species(spark, folder))
    return _done_flag(plan, spark, folder).select("sci_name", "source", "slug", "done", "collides")


def slug_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Stems shared by several exported species, or unsafe as file names."""
    sp = export_species(spark, folder, drop_empty_secondary=False)
    per = sp.groupBy("slug").agg(F.array_sort(F.collect_set("sci_name")).alias("species"),
                                 F.array_sort(F.collect_set("source")).alias("sources"))
    unsafe = F.coalesce(F.col("slug").contains("/") | (F.col("slug") == ""), F.lit(True))
    return per.withColumn("unsafe", unsafe).where((F.size("species") >= 2) | F.col("unsafe")).select(
        "slug", "species", "sources", "unsafe")


def resume_primary_export(spark: SparkSession, folder: str) -> DataFrame:
    """Primary species whose range file is not yet in the done folder."""
    sp = _done_flag(export_species(spark, folder, "primary"), spark, folder)
    return sp.where(~F.col("done")).select("sci_name", "slug")


def resume_secondary_export(spark: SparkSession, folder: str) -> DataFrame:
    """Secondary-only species whose range file is not yet in the done folder."""
    sp = _done_flag(export_species(spark, folder, "secondary"), spark, folder)
    return sp.where(~F.col("done")).select("sci_name", "slug")


def stale_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Exported primary species whose file is older than their latest feature edit."""
    records = catalogue_records(spark, folder, extra_primary=["edited_at"], measures=shaped(), source="primary")
    recs = wanted(species_records(records), read_master(spark, folder))
    slugs = _slugged(first_records(recs, ["common_name"], F.max("edited_at").alias("last_edit")))
    stems = done_stems(read_done_listing(spark, folder)).groupBy("stem").agg(F.max("modified_at").alias("exported_at"))
    return slugs.join(stems, slugs["slug"] == stems["stem"]).where(F.col("last_edit") > F.col("exported_at")).select("sci_name", "slug", "last_edit", "exported_at")


def matched_features(spark: SparkSession, folder: str, keep_all: bool = False) -> DataFrame:
    """Primary features of wanted species, one row per (feature, matching expanded name), numbered.

    ``sci_name`` is the matched expanded name and ``raw_name`` the stored one; ``seq`` orders
    rows by (shard, row_pos, variant).
    """
    p = read_primary(spark, folder)
    rows = p.select(*[c for c in p.columns if c != "sci_name"], F.col("sci_name").alias("raw_name"),
                    F.inline(distinct_expansions("sci_name")))
    rows = rows.withColumnRenamed("name", "sci_name")
    master_names = read_master(spark, folder).where(F.col("sci_name").isNotNull()).select("sci_name").distinct()
    rows = rows.join(master_names, "sci_name", "left_semi")
    rows = ordinal(rows, ["shard", "row_pos", "variant"], name="seq", position="row_pos")
    lead = ["feature_id", "shard", "row_pos", "sci_name", "raw_name", "common_name", "seq"]
    if keep_all:
        return rows.select(*lead, *[c for c in p.columns if c not in lead])
    return rows.select(*lead)


def matched_primary_features(spark: SparkSession, folder: str) -> DataFrame:
    """Primary features of wanted species from both shards, in (shard, row_pos) order."""
    return matched_features(spark, folder)


def matched_pieces(spark: SparkSession, folder: str, keep_all: bool = False) -> DataFrame:
    """Secondary pieces of wanted species the primary catalogue lacks, numbered in delivery order."""
    columns = SECONDARY_SCHEMA.names if keep_all else ["row_pos", "Scientific_Name", "Common_Name"]
    s = read_secondary(spark, folder, columns, {"empty": ~has_shape("geometry")})
    rows = s.select(*[c for c in s.columns if c != "Scientific_Name"], F.col("Scientific_Name").alias("raw_name"),
                    F.inline(distinct_expansions("Scientific_Name")))
    rows = rows.withColumnRenamed("name", "Scientific_Name")
    master_names = read_master(spark, folder).where(F.col("sci_name").isNotNull()).select(
        F.col("sci_name").alias("Scientific_Name")).distinct()
    prim = species_records(catalogue_records(spark, folder, measures={}, source="primary")).select(
        F.col("sci_name").alias("Scientific_Name")).distinct()
    wanted_names = master_names.join(prim, "Scientific_Name", "left_anti")
    rows = rows.join(wanted_names, "Scientific_Name", "left_semi")
    rows = ordinal(rows, ["row_pos", "variant"], name="seq", position="row_pos")
    lead = ["object_id", "row_pos", "Scientific_Name", "raw_name", "Common_Name", "empty", "seq"]
    if keep_all:
        return rows.select(*lead, *[c for c in s.columns if c not in lead])
    return rows.select(*lead)


def matched_secondary_features(spark: SparkSession, folder: str) -> DataFrame:
    """Secondary pieces of secondary-only wanted species, in delivery order."""
    return matched_pieces(spark, folder)


def added_species_log(spark: SparkSession, folder: str) -> DataFrame:
    """One audit line per primary species naming the sheet position it was given."""
    species = records_to_export(spark, folder, "primary").select("sci_name").distinct()
    ids = species_lookup(read_master(spark, folder)).select("sci_name", "master_row")
    out = species.join(ids, "sci_name")
    line = F.concat(F.col("sci_name"), F.lit(" speciesID:  "), F.col("master_row").cast("string"),
                    F.lit("  | has been added"))
    return out.select("sci_name", "master_row", line.alias("line"))


def extract_primary_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The primary extraction as the original workflow behaves.

    Features are kept by their raw name (so synonym-only matches are lost); repeats are found by
    common name but merged by scientific name, so a species whose rows carry different common
    names can lose rows or stay unmerged.
    """
    master = read_master(spark, folder)
    p = read_primary(spark, folder)
    expanded = (p.select(F.inline(expand_synonyms("sci_name"))).select(F.col("name").alias("_n"))
                .where(F.col("_n").isNotNull()).distinct())
    wanted_expanded = expanded.join(master.select(F.col("sci_name").alias("_n")), "_n", "left_semi")
    kept = p.join(wanted_expanded, p["sci_name"] == wanted_expanded["_n"], "left_semi")
    common_counts = kept.groupBy("common_name").agg(F.count(F.lit(1)).alias("_c"))
    kept = kept.join(common_counts, kept["common_name"].eqNullSafe(common_counts["common_name"]), "left") \
        .drop(common_counts["common_name"])
    merged_names = kept.where(F.col("_c") >= 2).select("sci_name").distinct().withColumn("_merged", F.lit(True))
    kept = kept.join(merged_names, "sci_name", "left").withColumn("merged", F.coalesce("_merged", F.lit(False)))
    single = kept.where(~F.col("merged")).select(
        F.concat(F.lit("f"), F.col("feature_id").cast("string")).alias("row_key"), "sci_name", "common_name",
        F.lit(False).alias("merged"), F.lit(1).cast("bigint").alias("features"))
    groups = kept.where(F.col("merged")).groupBy("sci_name").agg(
        F.min_by("common_name", F.struct("shard", "row_pos")).alias("common_name"),
        F.count(F.lit(1)).alias("features"))
    groups = groups.select(F.concat(F.lit("m:"), F.col("sci_name")).alias("row_key"), "sci_name", "common_name",
                           F.lit(True).alias("merged"), "features")
    rows = single.unionByName(groups)
    ids = species_lookup(master).select("sci_name", "master_row")
    out = rows.join(ids, "sci_name", "left")
    return out.select("row_key", "sci_name", "common_name", "merged", "features", "master_row",
                      species_slug("common_name", "sci_name").alias("slug"))


def _manifest(species: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    ids = species_lookup(read_master(spark, folder)).select("sci_name", "master_row", "species_id")
    return species.join(ids, "sci_name", "left")


def extract_primary_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the primary extraction: one row per wanted species found in the primary catalogue."""
    out = _manifest(export_species(spark, folder, "primary"), spark, folder)
    return out.select("sci_name", "common_name", "master_row", "species_id", "slug",
                      F.col("n_records").alias("n_features"), F.col("n_shaped").alias("n_parts"))


def secondary_species(spark: SparkSession, folder: str) -> DataFrame:
    """Secondary-only wanted species after the piece rules, with kept-piece counts.

    A species with one piece keeps it even if empty; with several, only pieces with a shape are
    kept and a species left with none disappears.
    """
    sp = export_species(spark, folder, "secondary")
    kept = F.when(F.col("n_records") == 1, F.lit(1)).otherwise(F.col("n_shaped")).cast("bigint")
    return sp.withColumn("n_parts", kept)


def extract_secondary_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the secondary extraction for species the primary catalogue lacks."""
    out = _manifest(secondary_species(spark, folder), spark, folder)
    return out.select("sci_name", "common_name", "master_row", "species_id", "slug", "n_parts")
