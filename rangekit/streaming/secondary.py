"""Streaming jobs over the secondary layer.

The feature service delivers the layer in overlapping pages, so a stream of pages replays some
rows.  Both jobs read the layer with ``readStream`` and keep their progress in a checkpoint, so
a stopped run resumes where it stopped without losing or double-counting rows:

* ``run_layer_dedup`` writes every distinct object once to a layer table (Spark's streaming
  de-duplication, whose state holds one key per object) and, in a second query, the number of
  deliveries per object and batch.  The per-batch output folders are overwritten when a batch
  is replayed, so a retried batch cannot count twice.
* ``run_coverage_updates`` keeps, per wanted name, how many distinct pieces carry it and the
  first delivered position, as a streaming aggregate in update mode: each batch emits only
  the names whose coverage changed.

No watermark is used: replays can arrive arbitrarily late and must still be recognised, so no
row is dropped for its time.  The state grows with the number of distinct objects or wanted
names, which the state store spreads over its partitions.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangekit.functions.names import expand_synonyms
from rangekit.session import checkpoint_dir
from rangekit.sources.tables import SECONDARY_SCHEMA, list_folder, read_master, stream_pattern, table_path

LAYER_COLUMNS = ["object_id", "row_pos", "Scientific_Name", "Common_Name"]


def secondary_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The secondary layer as a stream of delivered files (each file one or more pages).

    ``source`` is a folder that receives page files, or a glob pattern.
    """
    reader = spark.readStream.schema(SECONDARY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _write_batch(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch idempotent.
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    return write


def _write_counts(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Deliveries of this batch alone, so the stream itself keeps no state for them.
        counts = batch.groupBy("object_id").agg(F.count(F.lit(1)).alias("copies"))
        counts.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    return write


def run_layer_dedup(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> None:
    """Process every file that has arrived under ``source``, then stop.

    Writes ``out_dir/layer`` (one row per distinct object) and ``out_dir/deliveries`` (copies per
    object and batch); progress is kept under ``out_dir/_checkpoints``.
    """
    pages = secondary_stream(spark, source, files_per_batch).select(*LAYER_COLUMNS)
    layer = (pages.dropDuplicates(["object_id"]).writeStream.format("parquet")
             .option("path", f"{out_dir}/layer")
             .option("checkpointLocation", f"{out_dir}/_checkpoints/layer")
             .outputMode("append").trigger(availableNow=True).start())
    counts = (pages.select("object_id").writeStream
              .foreachBatch(_write_counts(f"{out_dir}/deliveries"))
              .option("checkpointLocation", f"{out_dir}/_checkpoints/deliveries")
              .trigger(availableNow=True).start())
    layer.awaitTermination()
    counts.awaitTermination()


def layer_dedup_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The final state: each distinct object with its values and its total number of deliveries."""
    layer = spark.read.parquet(f"{out_dir}/layer")
    copies = (spark.read.parquet(f"{out_dir}/deliveries").groupBy("object_id")
              .agg(F.sum("copies").alias("copies")))
    return layer.join(copies, "object_id").select(*LAYER_COLUMNS, "copies")


def run_coverage_updates(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> None:
    """Keep the secondary coverage of every catalogue name current as pieces arrive.

    Each batch writes the changed names, with their running totals, to ``out_dir/updates/batch_id=<n>``.  Names that
    nobody wants are counted too, so that the wanted list may grow between runs.
    """
    pieces = (secondary_stream(spark, source, files_per_batch)
              .select("object_id", "row_pos", "Scientific_Name")
              .dropDuplicates(["object_id"]))
    names = pieces.select("object_id", "row_pos", F.explode(F.array_distinct(
        F.transform(expand_synonyms("Scientific_Name"), lambda v: v["name"]))).alias("name"))
    per_name = (names.where(F.col("name").isNotNull()).groupBy("name")
                .agg(F.count(F.lit(1)).alias("pieces"), F.min("row_pos").alias("first_seen")))
    query = (per_name.writeStream.outputMode("update")
             .foreachBatch(_write_batch(f"{out_dir}/updates"))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/coverage")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def coverage_result(spark: SparkSession, master: DataFrame, out_dir: str) -> DataFrame:
    """Current coverage per named master row: the latest update of its name, or none."""
    named = master.where(F.col("sci_name").isNotNull()).select("row_pos", "sci_name")
    try:
        updates = spark.read.parquet(f"{out_dir}/updates")
        latest = (updates.withColumn("_r", F.row_number().over(
            Window.partitionBy("name").orderBy(F.col("batch_id").desc()))).where(F.col("_r") == 1)
            .select(F.col("name").alias("sci_name"), "pieces", "first_seen"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        latest = spark.createDataFrame([], "sci_name string, pieces bigint, first_seen bigint")
    out = named.join(latest, "sci_name", "left")
    return out.select("row_pos", "sci_name", F.col("pieces").isNotNull().alias("covered"),
                      F.coalesce("pieces", F.lit(0)).cast("long").alias("pieces"), "first_seen")


def _job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Where a job on a whole table keeps its state: a stopped run goes on there, one on replaced files starts anew."""
    files = list_folder(spark, source).agg(F.bit_xor(F.xxhash64("path", "length", "modified_at"))).first()[0]
    tag = hashlib.sha1(f"{source} {files}".encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rstrip('/')}/rangekit/{job}/{tag}"


def stream_secondary_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicate the secondary layer as a stream and return the resulting layer table."""
    source = stream_pattern(table_path(folder, "range_secondary"))
    out_dir = _job_dir(spark, "secondary_dedup", source)
    run_layer_dedup(spark, source, out_dir)
    return layer_dedup_result(spark, out_dir)


def stream_coverage_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the secondary layer against the wanted list and return the current coverage."""
    source = stream_pattern(table_path(folder, "range_secondary"))
    master = read_master(spark, folder).select("row_pos", "sci_name")
    out_dir = _job_dir(spark, "coverage_of_names", source)
    run_coverage_updates(spark, source, out_dir)
    return coverage_result(spark, master, out_dir)
