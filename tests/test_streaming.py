"""Streaming jobs reach the batch answer whatever the batch split, and resume from their checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rangekit.functions.names import expand_synonyms
from rangekit.sources.tables import read_master, read_secondary_raw
from rangekit.streaming import secondary as streams


def _pages(spark, folder, pages_dir, first, count, pieces=6):
    """Write rows of the layer as page files ``first`` .. ``first + count - 1`` of ``pieces``."""
    raw = read_secondary_raw(spark, folder).withColumn("_page", F.col("object_id") % pieces)
    for page in range(first, first + count):
        (raw.where(F.col("_page") == page).drop("_page").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(pages_dir, f"page={page}")))


def _move_pages_into(pages_dir, source_dir, pages):
    for page in pages:
        src = os.path.join(pages_dir, f"page={page}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(source_dir, f"p{page}-{name}"))


def _batch_dedup(spark, folder):
    raw = read_secondary_raw(spark, folder)
    return {r.object_id: (r.row_pos, r.Scientific_Name, r.Common_Name, r.copies) for r in raw.groupBy(
        "object_id", "row_pos", "Scientific_Name", "Common_Name").agg(F.count(F.lit(1)).alias("copies")).collect()}


def test_layer_dedup_resumes_without_loss_or_repeats(spark, odd, scratch_dir):
    pages_dir, source, out = (os.path.join(scratch_dir, d) for d in ("pages", "source", "out"))
    os.makedirs(source)
    # Every row lands in one of six page files; replays are written twice, as delivered.
    _pages(spark, odd, pages_dir, 0, 6)
    _move_pages_into(pages_dir, source, [0, 1, 2])
    streams.run_layer_dedup(spark, source, out, files_per_batch=1)
    _move_pages_into(pages_dir, source, [3, 4, 5])
    streams.run_layer_dedup(spark, source, out, files_per_batch=2)
    streams.run_layer_dedup(spark, source, out)
    layer = spark.read.parquet(os.path.join(out, "layer"))
    assert layer.count() == layer.select("object_id").distinct().count()
    got = {r.object_id: (r.row_pos, r.Scientific_Name, r.Common_Name, r.copies)
           for r in streams.layer_dedup_result(spark, out).collect()}
    assert got == _batch_dedup(spark, odd)


def test_registered_dedup_equals_batch(spark, tiny):
    got = {r.object_id: (r.row_pos, r.Scientific_Name, r.Common_Name, r.copies)
           for r in streams.stream_secondary_dedup(spark, tiny).collect()}
    assert got == _batch_dedup(spark, tiny)


def _batch_coverage(spark, folder):
    master = read_master(spark, folder).where(F.col("sci_name").isNotNull())
    pieces = read_secondary_raw(spark, folder).select("object_id", "row_pos", "Scientific_Name").distinct()
    names = pieces.select("object_id", "row_pos", F.explode(F.array_distinct(
        F.transform(expand_synonyms("Scientific_Name"), lambda v: v["name"]))).alias("sci_name"))
    stats = {r.sci_name: (r.n, r.first) for r in names.groupBy("sci_name").agg(
        F.count_distinct("object_id").alias("n"), F.min("row_pos").alias("first")).collect()}
    out = {}
    for r in master.collect():
        n, first = stats.get(r.sci_name, (0, None))
        out[r.row_pos] = (r.sci_name, n > 0, n, first)
    return out


def test_coverage_updates_resume_and_match_batch(spark, odd, scratch_dir):
    pages_dir, source, out = (os.path.join(scratch_dir, d) for d in ("pages", "source", "out"))
    os.makedirs(source)
    master = read_master(spark, odd).select("row_pos", "sci_name")
    _pages(spark, odd, pages_dir, 0, 6)
    _move_pages_into(pages_dir, source, [0, 1])
    streams.run_coverage_updates(spark, source, out, files_per_batch=1)
    few = master.where("row_pos % 10 = 0")  # the wanted list grows between the runs
    first = {r.row_pos: r.pieces for r in streams.coverage_result(spark, few, out).collect()}
    _move_pages_into(pages_dir, source, [2, 3, 4, 5])
    streams.run_coverage_updates(spark, source, out, files_per_batch=1)
    got = {r.row_pos: (r.sci_name, r.covered, r.pieces, r.first_seen)
           for r in streams.coverage_result(spark, master, out).collect()}
    want = _batch_coverage(spark, odd)
    assert got == want
    assert all(first[k] <= want[k][2] for k in first)
    updates = spark.read.parquet(os.path.join(out, "updates"))
    # Later batches re-emit only the names whose coverage changed.
    assert updates.groupBy("batch_id").count().count() >= 2
    assert updates.count() < updates.select("name").distinct().count() * updates.select("batch_id").distinct().count()


def test_registered_coverage_equals_batch(spark, tiny):
    got = {r.row_pos: (r.sci_name, r.covered, r.pieces, r.first_seen)
           for r in streams.stream_coverage_updates(spark, tiny).collect()}
    assert got == _batch_coverage(spark, tiny)
