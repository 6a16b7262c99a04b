"""Extraction runs: merge each wanted species' range and export one range file per species.

Order of work, chosen so that a rerun costs little:

1. Decide the species of the run and their file stems from attributes only.
2. Fail if two species share a stem, or a stem is unsafe as a file name ('/', a leading '_' or
   '.', empty): on export they would overwrite each other or land elsewhere.
3. Drop species whose ``<stem>.shp`` is already in the done folder (a live listing) and not older
   than their latest edit, before any geometry is merged.
4. Dissolve the rest, attach the catalogues' coordinate system, and write the files from tasks
   partitioned by stem.  Each task stages a species' files in a private folder and moves them
   into place with the ``.shp`` last, since that file marks the species as done; a retried or
   lost task never leaves a half set that looks finished.
5. Write the manifest (common name, scientific name, sheet position, sheet ID) for every species
   of the run, done ones included.

Files are written with local file I/O from the executors, so ``out_dir`` must be a folder that
all executors mount (a ``file:`` path or a plain path).
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangekit.functions.geometry import has_shape
from rangekit.operators.overlay import dissolve
from rangekit.plans.exports import done_stems, export_species
from rangekit.plans.ranges import CATALOGUE_CRS, catalogue_records, odd_records, species_records
from rangekit.operators.matching import species_lookup
from rangekit.sources.shapefile import encode_range_files
from rangekit.sources.tables import GEOMETRY, list_folder, read_master

# Attribute fields of every range file: (name, dBase type, width).
RANGE_FIELDS = [("COMNAME", "C", 254), ("SCINAME", "C", 254), ("MASTER_ROW", "N", 18), ("SPECIES_ID", "N", 18)]

WRITTEN_SCHEMA = T.StructType([
    T.StructField("slug", T.StringType()), T.StructField("sci_name", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("bytes", T.LongType())])


def local_path(path: str) -> str:
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        raise ValueError(f"range files are written with local file I/O; not a shared local folder: {path}")
    return path


def folder_uri(path: str) -> str:
    """The folder as the binaryFile listing spells it ('file:/...')."""
    return "file:" + os.path.abspath(local_path(path))


def unsafe_stem(slug) -> F.Column:
    s = F.col(slug) if isinstance(slug, str) else slug
    return (s.isNull() | (s == "") | s.contains("/") | s.startswith("_") | s.startswith("."))


def check_stems(species: DataFrame) -> None:
    """Raise when stems collide between species or are unsafe as file names."""
    per_slug = species.groupBy("slug").agg(F.count_distinct("source", "sci_name").alias("_n"),
                                           F.sort_array(F.collect_set("sci_name")).alias("_names"))
    bad = per_slug.where((F.col("_n") > 1) | unsafe_stem("slug")).limit(20).collect()
    if bad:
        listed = "; ".join(f"{r.slug!r}: {list(r._names)[:5]}" for r in bad)
        raise ValueError(f"file stems that collide or are unsafe: {listed}")


def _write_fn(out_dir: str):
    target = local_path(out_dir)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        staging = os.path.join(target, f".staging-{uuid.uuid4().hex}")
        os.makedirs(staging, exist_ok=True)
        for batch in batches:
            out = {"slug": [], "sci_name": [], "path": [], "bytes": []}
            for row in batch.to_pylist():
                files = encode_range_files(row["geometry"], row["crs"], RANGE_FIELDS,
                                           [row["common_name"], row["sci_name"], row["master_row"], row["species_id"]])
                for ext, data in files.items():
                    with open(os.path.join(staging, row["slug"] + ext), "wb") as fh:
                        fh.write(data)
                for ext in sorted(files, key=lambda e: e == ".shp"):
                    os.replace(os.path.join(staging, row["slug"] + ext), os.path.join(target, row["slug"] + ext))
                out["slug"].append(row["slug"])
                out["sci_name"].append(row["sci_name"])
                out["path"].append(os.path.join(target, row["slug"] + ".shp"))
                out["bytes"].append(sum(len(d) for d in files.values()))
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("slug", pa.string()), ("sci_name", pa.string()), ("path", pa.string()), ("bytes", pa.int64())]))
        os.rmdir(staging)

    return write


def finished(spark: SparkSession, folder: str, species: DataFrame, listing: DataFrame, done_dir: str) -> DataFrame:
    """Stems of the species (sci_name, slug) whose file is in the listing and not older than their latest edit.

    Only primary features carry an edit time; without one, a file never gets old.
    """
    edits = species_records(catalogue_records(spark, folder, extra_primary=["edited_at"], measures={}, source="primary"))
    last = edits.groupBy("sci_name").agg(F.max("edited_at").alias("last_edit"))
    stems = done_stems(listing, folder_uri(done_dir)).select(F.col("stem").alias("slug"), "modified_at")
    files = species.select("sci_name", "slug").join(stems, "slug").join(last, "sci_name", "left")
    return files.where(F.col("last_edit").isNull() | (F.col("last_edit") <= F.col("modified_at"))).select("slug")


def run_extraction(spark: SparkSession, folder: str, source: str, out_dir: str, manifest_dir: str,
                   done_dir: str | None = None) -> DataFrame:
    """Export one range file per wanted species of ``source`` ('primary' or 'secondary').

    ``done_dir`` (default ``out_dir``) is listed once, before the run; species whose stem has a
    ``.shp`` there are skipped, unless a feature was edited since.  Returns the files written
    (slug, sci_name, path, bytes).  Each run writes its manifest as CSV to a folder of its own,
    ``manifest_dir/run=<id>``, and to ``out_dir/_runs/<id>`` the list of files and ``odd_records``:
    the merged records with defective rings or another coordinate system.
    """
    os.makedirs(local_path(out_dir), exist_ok=True)
    done_dir, run = done_dir or out_dir, uuid.uuid4().hex
    species = export_species(spark, folder, source)
    check_stems(species)
    ids = species_lookup(read_master(spark, folder)).select("sci_name", "master_row", "species_id")
    manifest = species.join(ids, "sci_name", "left")
    (manifest.select("common_name", "sci_name", "master_row", "species_id")
     .write.option("header", True).option("nullValue", "NA").csv(f"{manifest_dir.rstrip('/')}/run={run}"))

    todo = manifest
    if os.path.isdir(local_path(done_dir)):
        todo = manifest.join(finished(spark, folder, species, list_folder(spark, local_path(done_dir)), done_dir), "slug", "left_anti")
    recs = species_records(catalogue_records(spark, folder, source=source)).join(todo.select("sci_name"), "sci_name", "left_semi")
    merged = dissolve(recs.where(has_shape("geometry")).select("source", "sci_name", "geometry"), ["source", "sci_name"])
    rows = todo.join(merged, ["source", "sci_name"], "left").select(
        "slug", "sci_name", "common_name", "master_row", "species_id", F.lit(CATALOGUE_CRS).alias("crs"),
        F.coalesce("geometry", F.array().cast(GEOMETRY)).alias("geometry"))
    log_dir = f"{folder_uri(out_dir)}/_runs/{run}"
    odd_records(recs).write.parquet(f"{log_dir}/odd_records")
    n_parts = max(1, spark.sparkContext.defaultParallelism)
    rows.repartition(n_parts, "slug").mapInArrow(_write_fn(out_dir), WRITTEN_SCHEMA).write.parquet(f"{log_dir}/files")
    return spark.read.parquet(f"{log_dir}/files")
