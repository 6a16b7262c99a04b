"""Packing of tokenized texts into training sequences in one pass and bounded space.

Each task reads its texts once and keeps a fixed number of open windows. A text goes, whole, to the fullest window that
holds it, or to a new one while fewer are open. If none fits, the fullest window takes the head of the text and leaves,
so that every window leaves without padding and few texts are cut. The windows still open at the end of each task are
merged: laid end to end across all tasks, cut at every full sequence, and the rest, shorter than one sequence, at powers
of two, which need no padding either.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangekit.llm.packing import TOKENIZER_FILE
from rangekit.llm.tokens import shared_tokenizer
from rangekit.llm.words import slices
from rangekit.session import saved

OPEN_WINDOWS = 64
ADDED = ["start", "length", "doc_tokens", "sequence_id", "offset", "ids"]


class OpenWindows:
    """At most `limit` windows of `capacity` tokens that still have room, as (room, window number) by room."""

    def __init__(self, capacity: int, limit: int) -> None:
        self.capacity, self.limit, self.room, self.opened = capacity, limit, [], 0

    def place(self, tokens: int) -> list[tuple[int, int, int, int]]:
        """Pieces (start, length, window, offset) of a text of so many tokens."""
        start, pieces = 0, []
        while start < tokens:
            left = tokens - start
            fit = bisect_left(self.room, (left, -1))
            if fit < len(self.room):
                room, window = self.room.pop(fit)
            elif left < self.capacity and len(self.room) == self.limit:
                room, window = self.room.pop(0)
            else:
                room, window = self.capacity, self.opened
                self.opened += 1
            length = min(room, left)
            pieces.append((start, length, window, self.capacity - room))
            if length < room:
                insort(self.room, (room - length, window))
            start += length
        return pieces


def fill_windows(texts: DataFrame, tokenizer: str, capacity: int, end_id: int, windows: int) -> DataFrame:
    """Pieces of all texts, with the columns ADDED and `part`, the task that placed them.

    In windows left open at the end, `sequence_id` is null and `offset` counts through all such windows of the task.
    """
    others = [c for c in texts.columns if c != "text"]
    names = [*others, *ADDED, "part"]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, state, waiting = shared_tokenizer(tokenizer), TaskContext.get().partitionId(), OpenWindows(capacity, windows), None
        for rows in (x for batch in batches for x in slices(batch, "text")):
            ids, bounds = words.encode(rows.column("text"))
            made, own_ids, row_of = [], [], []
            for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                own = np.append(ids[a:b], end_id).astype("<u4").tobytes()
                for start, length, window, offset in state.place(b - a + 1):
                    made.append((start, length, b - a + 1, window, offset))
                    own_ids.append(own[4 * start : 4 * (start + length)])
                    row_of.append(row)
            numbers = np.array(made, np.int64).reshape(-1, 5).T.copy()
            placed = pa.Table.from_arrays([*rows.select(others).take(pa.array(row_of, pa.int64())).columns, *map(pa.array, numbers),
                                           pa.array(own_ids, pa.binary()), pa.array(np.full(len(made), part))], names)
            waiting = placed if waiting is None else pa.concat_tables([waiting, placed])
            still = np.isin(waiting["sequence_id"].to_numpy(), [window for _, window in state.room])
            full, waiting = waiting.filter(pa.array(~still)), waiting.filter(pa.array(still)).combine_chunks()
            numbered = pa.array((part + 1 << 32) + full["sequence_id"].to_numpy())
            yield from full.set_column(names.index("sequence_id"), "sequence_id", numbered).to_batches()
        if waiting is not None and len(waiting):
            filled = {window: capacity - room for room, window in state.room}
            before = dict(zip(sorted(filled), np.cumsum([0, *(filled[w] for w in sorted(filled))]).tolist()))
            offset = waiting["offset"].to_numpy() + np.array([before[w] for w in waiting["sequence_id"].to_pylist()], np.int64)
            waiting = waiting.set_column(names.index("offset"), "offset", pa.array(offset))
            yield from waiting.set_column(names.index("sequence_id"), "sequence_id", pa.nulls(len(waiting), pa.int64())).to_batches()

    added = [T.StructField(c, T.BinaryType() if c == "ids" else T.LongType()) for c in [*ADDED, "part"]]
    schema = T.StructType([*[texts.schema[c] for c in others], *added])
    return texts.mapInArrow(fill, schema)


def merge_windows(left: DataFrame, capacity: int) -> DataFrame:
    """Pieces of the windows left open, laid end to end and cut into sequences without padding.

    The prefix sum over tasks has one row for each task.
    """
    tasks = left.groupBy("part").agg(F.max(F.col("offset") + F.col("length")).alias("filled"))
    earlier = F.sum("filled").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select("part", F.coalesce(earlier, F.lit(0)).alias("before"), F.sum("filled").over(Window.partitionBy()).alias("total"))
    a, size = F.col("before") + F.col("row.offset"), F.lit(capacity).cast("long")
    b, rest = a + F.col("row.length"), F.col("total") % size
    whole = F.col("total") - rest
    full = F.transform(F.sequence(a - a % size, b, size), lambda s: F.struct(s.alias("first"), (s + size).alias("last")))
    powers = F.filter(F.array(*[F.lit(1 << k).cast("long") for k in range((capacity - 1).bit_length())]), lambda p: rest.bitwiseAND(p) != 0)
    short = F.transform(powers, lambda p: F.struct((whole + rest - rest % (2 * p)).alias("first"), (whole + rest - rest % (2 * p) + p).alias("last")))
    cuts = F.filter(F.concat(F.filter(full, lambda s: s["last"] <= whole), short), lambda s: (s["first"] < b) & (s["last"] > a))
    rows = left.select("part", F.struct("*").alias("row")).join(tasks, "part").select("row", a.alias("at"), F.explode(cuts).alias("cut"))
    first, last = F.greatest("at", "cut.first"), F.least(F.col("at") + F.col("row.length"), "cut.last")
    skipped, length = first - F.col("at"), last - first
    changed = {"start": F.col("row.start") + skipped, "length": length, "sequence_id": -1 - F.col("cut.first"), "offset": first - F.col("cut.first"),
               "ids": F.substring("row.ids", (4 * skipped + 1).cast("int"), (4 * length).cast("int"))}
    return rows.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in left.columns])


def pack_online(texts: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, windows: int = OPEN_WINDOWS) -> DataFrame:
    """Cut and place every text, followed by `end_id`, in sequences of `capacity` tokens, a power of two.

    Returns the columns besides `text` with start (tokens of the text before the piece), length, doc_tokens (of the whole
    text, with its end), sequence_id, offset (place in the sequence) and ids (little-endian 32-bit identifiers). All
    sequences are full but for at most one of each smaller power of two. A null text is empty and still has its end;
    repeated rows are packed as often as they occur; no rows give none. Columns of `texts` with one of the names above,
    or `part`, are left out. `tokenizer` is a file of merge ranks that all executors can read.
    """
    kept = [c for c in texts.columns if c not in [*ADDED, "part"]]
    placed = fill_windows(texts.select(*[F.col(f"`{c}`") for c in kept]), tokenizer, capacity, end_id, windows).transform(saved)
    merged = merge_windows(placed.where("sequence_id is null"), capacity)
    return placed.where("sequence_id is not null").unionByName(merged).drop("part")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed online into sequences of 2048 tokens; `tokenizers` defaults to the folder TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_online(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
