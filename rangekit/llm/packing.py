"""Best-fit packing of tokenized texts into training sequences of a fixed length.

Texts longer than a sequence are cut into full pieces, the first of which may be shorter; nothing else is cut. Pieces
and gaps of one size are interchangeable, so the packing is worked out on sizes: sweeping from the longest pieces to
the shortest, all pieces of a size go to the successor of that size among the gaps, the smallest that holds them, as
many as there are gaps; those left over go to the next gap, and new sequences open when none is left. The gaps shrink
and the sweep goes on. Which piece takes which gap is settled by rank: pieces of a size are numbered across all
partitions, and so are gaps. The plan depends on the counts of at most `capacity` sizes, however many texts there are.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangekit.llm.tokens import shared_tokenizer
from rangekit.llm.words import slices
from rangekit.session import saved

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): from that rank on, pieces go to consecutive sequences.

    Sorted by length and rank; a row holds up to the next one of its length.
    """
    gaps: list[tuple[int, int, int]] = []  # size, first sequence, number of sequences
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fit = bisect_left(gaps, (length, -1, -1))
            if fit < len(gaps):
                size, sequence, many = gaps.pop(fit)
            else:
                size, sequence, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            used = min(many, left)
            plan.append((length, rank, sequence, capacity - size))
            if size > length:
                insort(gaps, (size - length, sequence, used))
            if many > used:
                insort(gaps, (size, sequence + used, many - used))
            rank, left = rank + used, left - used
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def token_pieces(texts: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most `capacity` tokens of every text, each text followed by `end_id`.

    Columns: those besides `text`, then piece, start, length, ids_crc32, and (part, nth): the piece is the nth of its
    length in that part of the rows.
    """
    others = [c for c in texts.columns if c != "text"]
    added = pa.schema([(n, pa.int64()) for n in ("piece", "start", "length", "ids_crc32", "part", "nth")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = shared_tokenizer(tokenizer), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for rows in (x for batch in batches for x in slices(batch, "text")):
            ids, bounds = words.encode(rows.column("text"))
            made, row_of = [], []
            for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                own = memoryview(np.append(ids[a:b], end_id).astype("<u4").tobytes())
                start, total = 0, b - a + 1
                stop = total % capacity or capacity
                for piece in range(-(-total // capacity)):
                    length = stop - start
                    made.append((piece, start, length, zlib.crc32(own[4 * start : 4 * stop]), part, seen[length]))
                    row_of.append(row)
                    seen[length] += 1
                    start, stop = stop, stop + capacity
            columns = np.array(made, np.int64).reshape(-1, len(added))
            yield pa.RecordBatch.from_arrays([*rows.select(others).take(pa.array(row_of, pa.int64())).columns, *map(pa.array, columns.T.copy())], [*others, *added.names])

    schema = texts.select(*[F.col(f"`{c}`") for c in others], *[F.lit(0).cast("long").alias(n) for n in added.names]).schema
    return texts.mapInArrow(cut, schema)


def pack(texts: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place every piece of every text in a sequence of at most `capacity` tokens.

    Returns the columns besides `text` with piece (from 0), start (tokens of the text before it), length, ids_crc32 (of
    its identifiers as little-endian 32-bit numbers), sequence_id and offset (place in the sequence). A null text is
    empty and still has its end token; repeated rows are packed as often as they occur. `tokenizer` is a file of merge
    ranks that all executors can read. Columns of `texts` with one of these names are left out.
    """
    made = ["piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    kept = [F.col(f"`{c}`") for c in texts.columns if c not in [*made, "part", "nth"]]
    pieces = token_pieces(texts.select(*kept), tokenizer, capacity, end_id).transform(saved)
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("many"))
    before = F.sum("many").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranked = pieces.join(sizes.select("length", "part", F.coalesce(before, F.lit(0)).alias("before")), ["length", "part"])
    plan = plan_packing({r.length: r.many for r in pieces.groupBy("length").agg(F.count("*").alias("many")).collect()}, capacity)
    keys = plan[:, 0] << 48 | plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = plan[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            columns = {c: batch.column(c) for c in batch.schema.names} | {"sequence_id": pa.array(row[:, 2] + rank - row[:, 1]), "offset": pa.array(row[:, 3].copy())}
            yield pa.RecordBatch.from_arrays([columns[c] for c in names], names)

    ranked = ranked.select(*[F.col(f"`{c}`") for c in pieces.columns if c not in ("part", "nth")], (F.col("before") + F.col("nth")).alias("rank"))
    names = [*[c for c in ranked.columns if c != "rank"], "sequence_id", "offset"]
    schema = ranked.drop("rank").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranked.mapInArrow(place, schema)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; `tokenizers` defaults to the folder TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), tokenizer)
