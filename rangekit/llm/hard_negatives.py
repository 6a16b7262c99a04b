"""Hard negatives: rows of another label that score a little below an anchor's nearest rows of its own label.

Vectors are ordered along a Hilbert curve through their widest dimensions and written as Parquet blocks of neighbours,
each with a zone map, the lowest and highest value in every dimension, and its number of rows by label. Interval arithmetic
on a zone map bounds the inner product of an anchor with every vector of the block. First those blocks are read that can
hold one of the anchor's best rows of its own label; their scores give the anchor's windows. Then those that can hold a row
of another label inside a window. Reading a block narrows what the next must beat.

Anchors are a stated set. They are handled in slices of a fixed size, each sent to all tasks, so that no pairs are shuffled;
a task returns only the best rows that it found for each anchor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangekit.session import checkpoint_dir

BLOCK_ROWS = 1024
#: Anchors sent to all tasks at a time: 8 MB of 64 dimensions.
SLICE_ANCHORS = 1 << 14
#: The curve runs through this many dimensions, with this many bits each.
CURVE_DIMENSIONS, CURVE_BITS = 15, 4


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points given by whole coordinates of `bits` bits, one row for each point."""
    x = cells.astype(np.int64).copy()
    width = x.shape[1]
    for b in reversed(range(1, bits)):  # undo the turns and reflections of each level
        low = (1 << b) - 1
        for i in range(width):
            inside = (x[:, i] >> b & 1).astype(bool)
            swapped = np.where(inside, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(inside, low, swapped)
            x[:, i] ^= swapped
    for i in range(1, width):  # the rest is a Gray code across dimensions
        x[:, i] ^= x[:, i - 1]
    turn = np.zeros(len(x), np.int64)
    for b in reversed(range(1, bits)):
        turn ^= np.where(x[:, -1] >> b & 1, (1 << b) - 1, 0)
    x ^= turn[:, None]
    index = np.zeros(len(x), np.int64)
    for b in reversed(range(bits)):
        for i in range(width):
            index = index << 1 | (x[:, i] >> b & 1)
    return index


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles; missing dimensions are 0."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), lengths)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = column.flatten().to_numpy()
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers; raises OverflowError where 64 bits may not hold them."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    if largest >= 2**63:
        raise OverflowError("inner products may pass 64 bits; scale the vectors down")
    return a.astype(np.int64) @ b.astype(np.int64).T


def dimension_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: number, sum and sum of squares of the values in each dimension."""
    total = np.zeros((3, 1))
    for batch in batches:
        vectors = batch.column("vector")
        own = matrix(vectors, max(total.shape[1], int(vectors.value_lengths().to_numpy().max(initial=1))))
        total = np.pad(total, ((0, 0), (0, own.shape[1] - total.shape[1]))) + [np.full(own.shape[1], len(own)), own.sum(0), (own**2).sum(0)]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.shape[1])), *map(pa.array, total.copy())], ["dimension", "n", "s", "q"])


def write_blocks(rows: DataFrame, folder: str) -> int:
    """Write vectors (vec_id, label, vector, anchor) as blocks along a Hilbert curve, and anchors as rows; returns the number of dimensions.

    Every file of `blocks` lies in the folder of its stretch of the curve, so that a reader can leave out whole stretches.
    """
    stats = rows.mapInArrow(dimension_stats, "dimension long, n double, s double, q double").groupBy("dimension").agg(*[F.sum(c).alias(c) for c in "nsq"]).orderBy("dimension").toPandas()
    mean = (stats.s / stats.n.clip(lower=1)).to_numpy()
    spread = np.sqrt(np.maximum((stats.q / stats.n.clip(lower=1)).to_numpy() - mean**2, 0))
    widest, width = np.argsort(-spread, kind="stable")[:CURVE_DIMENSIONS], len(stats)

    def along_curve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = (matrix(batch.column("vector"), width) - mean)[:, widest] / np.maximum(4 * spread[widest], 1e-300) + 0.5
            curve = hilbert_index(np.clip(x * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(curve)], [*batch.schema.names, "curve"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, names = TaskContext.get().partitionId(), ["stretch", "low", "high", "labels", "ids", "vectors"]
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                own = batch.slice(at, BLOCK_ROWS)
                x = matrix(own.column("vector"), width)
                values = [stretch, x.min(0), x.max(0), own.column("label").to_numpy(), own.column("vec_id").to_numpy(), x.ravel()]
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names)

    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.mapInArrow(along_curve, rows.drop("curve").withColumn("curve", F.lit(0).cast("long")).schema)
    ordered = placed.repartitionByRange(tasks, "curve", "vec_id").sortWithinPartitions("curve", "vec_id")
    doubles = "array<double>"
    ordered.mapInArrow(cut, f"stretch long, low {doubles}, high {doubles}, labels array<int>, ids array<long>, vectors {doubles}").write.partitionBy("stretch").parquet(f"{folder}/blocks")
    slices = -(-rows.where("anchor").count() // SLICE_ANCHORS)
    anchors = placed.where("anchor").repartitionByRange(slices, "curve", "vec_id").withColumn("slice", F.spark_partition_id())
    anchors.select("slice", "vec_id", "label", "vector").write.parquet(f"{folder}/anchors")
    return width


class Windows:
    """Ranges of scores in which the best rows are sought: at most a few for each anchor, sorted by anchor."""

    def __init__(self, anchors: pd.DataFrame, width: int, of: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, most: int) -> None:
        self.ids, self.labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        self.vectors = matrix(pa.array(anchors["vector"], pa.list_(pa.float64())), width)
        self.of, self.low, self.high, self.same_label, self.most = of, low, high, same_label, most

    def bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of each anchor with any vector between `low` and `high`."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        return (products(up, low[None]) + products(down, high[None]))[:, 0], (products(up, high[None]) + products(down, low[None]))[:, 0]

    def reached(self, low: np.ndarray, high: np.ndarray, labels: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Windows, open from `limit` up, in which a block with this zone map can have a row."""
        least, greatest = self.bounds(low, high)
        fits = np.isin(self.labels, labels) if self.same_label else (labels.min() != labels.max()) | (self.labels != labels[0])
        return np.flatnonzero(fits[self.of] & (greatest[self.of] >= limit) & (least[self.of] <= self.high))

    def best(self, found: np.ndarray) -> np.ndarray:
        """The best rows (window, score, id) of each window, each id once."""
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        found = found[np.append(True, (found[1:] != found[:-1]).any(axis=1))[: len(found)]]
        first = np.searchsorted(found[:, 0], found[:, 0])
        return found[np.arange(len(found)) - first < self.most]

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """mapInArrow body: the best rows (window, score, id) of each window in all blocks of a task."""
        found, limit = np.zeros((0, 3), np.int64), self.low.copy()
        for low, high, labels, ids, vectors in (x for batch in batches for x in zip(*(batch.column(c) for c in ZONE + ["ids", "vectors"]))):
            labels, ids = labels.values.to_numpy(), ids.values.to_numpy()
            rows = vectors.values.to_numpy().reshape(len(ids), -1)
            reached = self.reached(low.values.to_numpy(), high.values.to_numpy(), labels, limit)
            for at in range(0, len(reached), 2048):
                windows = reached[at : at + 2048]
                anchors, place = np.unique(self.of[windows], return_inverse=True)
                scores = products(self.vectors[anchors], rows)
                fits = ((labels == self.labels[anchors, None]) == self.same_label) & (ids != self.ids[anchors, None])
                for one in range(int(np.bincount(place).max())):  # windows of one anchor, one after the other
                    nth = np.arange(len(place)) - np.searchsorted(place, place) == one
                    own, score = windows[nth], scores[place[nth]]
                    i, j = np.nonzero(fits[place[nth]] & (score >= limit[own, None]) & (score <= self.high[own, None]))
                    found = np.concatenate([found, np.stack([own[i], score[i, j], ids[j]], axis=1)])
            if len(reached):
                found = self.best(found)
                full = np.flatnonzero(np.bincount(found[:, 0], minlength=len(limit)) == self.most)
                limit[full] = found[np.searchsorted(found[:, 0], full, "right") - 1, 1]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T.copy()], ["window", "score", "id"])

    def in_blocks(self, blocks: DataFrame) -> DataFrame:
        """The best rows (window, place, score, id) of each window; reads only stretches whose zone maps reach a window."""
        spark, context = blocks.sparkSession, blocks.sparkSession.sparkContext
        shared = context.broadcast(self)

        def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                zones = zip(*(batch.column(c) for c in ZONE))
                keep = [len(shared.value.reached(*(z.values.to_numpy() for z in zone), shared.value.low)) > 0 for zone in zones]
                yield batch.select(["stretch"]).filter(pa.array(keep, pa.bool_()))

        stretches = [r.stretch for r in blocks.select("stretch", *ZONE).mapInArrow(needed, "stretch int").distinct().collect()]
        read = blocks.where(F.col("stretch").isin(stretches)).select(*ZONE, "ids", "vectors")
        found = read.mapInArrow(lambda batches: shared.value.search(batches), "window long, score long, id long").distinct()
        order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
        return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= self.most)


ZONE = ["low", "high", "labels"]


def least_scores(blocks: DataFrame, anchors: pd.DataFrame, width: int, many: int) -> np.ndarray:
    """For each anchor, a score that at least `many` other rows of its label reach, as far as zone maps tell."""
    anyone = np.arange(len(anchors))
    shared = blocks.sparkSession.sparkContext.broadcast(Windows(anchors, width, anyone, anyone, anyone, True, many))
    lowest = np.iinfo(np.int64).min

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, best = shared.value, np.full(len(anyone), lowest)
        for low, high, labels in (x for batch in batches for x in zip(*(batch.column(c) for c in ZONE))):
            values, counts = np.unique(labels.values.to_numpy(), return_counts=True)
            enough = np.isin(own.labels, values[counts > many])
            best = np.where(enough, np.maximum(best, own.bounds(low.values.to_numpy(), high.values.to_numpy())[0]), best)
        known = np.flatnonzero(best > lowest)
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(best[known])], ["anchor", "least"])

    found = blocks.select(*ZONE).mapInArrow(run, "anchor long, least long").groupBy("anchor").agg(F.max("least").alias("least")).toPandas()
    out = np.full(len(anchors), lowest)
    out[found["anchor"].to_numpy(np.int64)] = found["least"].to_numpy(np.int64)
    return out


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """For every anchor and each of its best rows of the same label, the best rows of other labels within reach of that score.

    `rows` have vec_id, label and embedding; other columns are ignored. A component x counts as floor(256 * x), and a score is
    the inner product. Higher scores come first, then smaller ids. A negative scores from `share` percent of the positive's
    score up to all of it. Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Rows without
    label or vector, or with a null or non-finite component, take no part; repeated rows count once, and a row is never its
    own partner. Shorter vectors are filled up with zeros. Anchors without a match give no rows.
    """
    spark = rows.sparkSession
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    rows = rows.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd)
    rows = rows.select("vec_id", F.col("label").cast("int").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if rows.where("anchor").isEmpty():
        return spark.createDataFrame([], schema)
    folder = f"{checkpoint_dir(spark)}/hard-negatives-{uuid.uuid4()}"
    width = write_blocks(rows, folder)
    blocks, anchors = spark.read.parquet(f"{folder}/blocks"), spark.read.parquet(f"{folder}/anchors")
    made = []
    for (number,) in anchors.select("slice").distinct().orderBy("slice").collect():
        own = anchors.where(F.col("slice") == number).drop("slice").toPandas().drop_duplicates("vec_id", ignore_index=True)
        one = np.arange(len(own))
        alike = Windows(own, width, one, least_scores(blocks, own, width, positives), np.full(len(own), np.iinfo(np.int64).max), True, positives)
        best = alike.in_blocks(blocks).toPandas().sort_values(["window", "place"], ignore_index=True)
        of, top = best["window"].to_numpy(np.int64), best["score"].to_numpy(np.int64)
        below = Windows(own, width, of, -(-share * top // 100), top, False, negatives).in_blocks(blocks)
        best["anchor_id"] = own["vec_id"].to_numpy()[of]
        known = spark.createDataFrame(pa.table({"window": np.arange(len(best)), "anchor_id": best["anchor_id"].to_numpy(np.int64), "positive_id": best["id"].to_numpy(np.int64), "positive_score": top}))
        found = below.join(known, "window").select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        found.write.parquet(f"{folder}/found/{number}")
        made.append(spark.read.schema(schema).parquet(f"{folder}/found/{number}"))
    return reduce(DataFrame.unionByName, made)
