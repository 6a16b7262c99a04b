"""Length of every document in flat token files that have no index, by a search for the separators.

A file arrives as blocks of raw little-endian identifiers, cut anywhere. Each block is searched on its own; a prefix scan
over one small row for each block then tells how many tokens and documents came before it and where the last one ended.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def document_lengths(blocks: DataFrame, end_id: int, width: int = 2) -> DataFrame:
    """Rows (file, document, start, n_tokens) from `blocks` (file, block, tokens).

    Blocks of a file are numbered in order and hold whole identifiers of `width` bytes. A document ends before `end_id`,
    which is not counted; tokens after the last `end_id` are a document too. `document` counts from 0 in each file, and
    `start` is its first token's place. Null or empty blocks hold nothing; a separator alone ends an empty document.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.frombuffer(x.as_py() or b"", f"<u{width}") for x in batch.column("tokens")]
            yield pa.RecordBatch.from_arrays([
                batch.column("file"), batch.column("block"), pa.array([len(x) for x in tokens], pa.int64()),
                pa.array([np.flatnonzero(x == end_id) for x in tokens], pa.list_(pa.int64()))], ["file", "block", "size", "ends"])

    found = blocks.select(F.col("file").cast("string"), F.col("block").cast("long"), "tokens").mapInArrow(find, "file string, block long, size long, ends array<long>")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = found.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    last = F.col("before") + F.try_element_at("ends", F.lit(-1))
    placed = placed.withColumns({
        "document": F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)),
        "start": F.coalesce(F.max(last).over(earlier) + 1, F.lit(0)),
        "final": F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull()})
    total = F.col("before") + F.col("size")
    open_end = F.when(F.col("final") & (total > F.greatest(F.coalesce(last + 1, F.lit(0)), "start")), F.array("size")).otherwise(F.array().cast("array<long>"))
    ends = placed.withColumn("ends", F.concat("ends", open_end))
    starts = F.concat(F.array("start"), F.transform("ends", lambda e: F.col("before") + e + 1))
    return (ends.select("file", "document", "before", starts.alias("starts"), F.posexplode("ends").alias("nth", "end"))
            .select("file", (F.col("document") + F.col("nth")).alias("document"), F.element_at("starts", F.col("nth") + 1).alias("start"),
                    (F.col("before") + F.col("end") - F.element_at("starts", F.col("nth") + 1)).alias("n_tokens")))
