"""Near-duplicate texts by an LSH forest over MinHash signatures, confirmed on whole shingle sets.

Every distinct shingle set has a signature of one byte per hash function. A tree of the forest is the sorted order of
the signatures read from another starting point, so that texts alike stand beside each other in most trees. Neighbours
that share a long enough prefix form a region; where a region is crowded, a longer prefix is asked for.

Candidates are confirmed in two passes. The first takes from each region the pairs most likely to join it: everybody
with the most central member, and with the nearest one. That joins large groups of copies with few pairs. The second
pass is exact: it takes all texts that have a candidate or stood in a crowded or cut region, and finds every pair of them
in different components that can reach the similarity, as two such sets share one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangekit.llm.components import connected
from rangekit.llm.words import mix, shingle_hashes, slices, word_hashes
from rangekit.session import saved

HASHES, TREES, MIN_DEPTH, CROWDED = 96, 16, 3, 2048
#: Shingles are counted by this many leading bits of their hash.
COUNTED_BITS = 20
_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low byte of the smallest value under each hash function."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(low, (short[i : i + 2048] * _FACTORS[:, None]).min(axis=1), out=low)
    return low.astype(np.uint8)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    shingles, bounds = shingle_hashes(*word_hashes(column), size)
    return [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _row_key() -> Column:
    return F.concat_ws(":", F.col("doc_id"), F.xxhash64("text"))


def describe(texts: DataFrame, size: int) -> DataFrame:
    """Per row (doc_id, row_key, n_shingles, digest of the shingle set, signature)."""
    names = ["n_shingles", "digest", "signature"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (x for batch in batches for x in slices(batch, "text")):
            sets = shingle_sets(rows.column("text"), size)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), rows.column("row_key"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([signature(s).tobytes() for s in sets], pa.binary())], ["doc_id", "row_key", *names])

    rows = texts.select("doc_id", _row_key().alias("row_key"), "text")
    schema = rows.select("doc_id", "row_key", F.lit(0).cast("long").alias(names[0]), *[F.lit(None).cast("binary").alias(n) for n in names[1:]]).schema
    return rows.mapInArrow(read, schema)


def regions(shared: np.ndarray, first: int, end: int, depth: int) -> Iterator[tuple[int, int]]:
    """Runs of rows in [first, end) that share prefixes of at least `depth`, more where over CROWDED rows do.

    `shared[i]` is the length of the prefix that row i shares with row i - 1. Equal signatures are cut at CROWDED rows,
    with one row in common.
    """
    cuts = np.concatenate([[first], first + 1 + np.flatnonzero(shared[first + 1 : end] < depth), [end]])
    sizes = np.diff(cuts)
    for i in np.flatnonzero(sizes > 1).tolist():
        a, b = int(cuts[i]), int(cuts[i + 1])
        if b - a <= CROWDED:
            yield a, b
        elif depth < HASHES:
            yield from regions(shared, a, b, depth + 1)
        else:
            yield from ((k, min(k + CROWDED, b)) for k in range(a, b - 1, CROWDED - 1))


def likely_pairs(signatures: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row of a region with the most central and with the nearest one, if they agree on a share of at least `least`."""
    n, counts = len(signatures), np.zeros((len(signatures),) * 2, np.uint8)
    for k in range(signatures.shape[1]):
        counts += signatures[:, k, None] == signatures[:, k]
    np.fill_diagonal(counts, 0)
    centre, near = int(counts.sum(axis=1, dtype=np.int64).argmax()), counts.argmax(axis=1)
    one, two = np.concatenate([np.arange(n)] * 2), np.concatenate([np.full(n, centre), near])
    kept = counts[one, two] >= least * HASHES
    return one[kept], two[kept]


def unfinished(shared: np.ndarray) -> np.ndarray:
    """Rows whose region is crowded, or may go on in the batch before or after, so that not all its pairs were seen."""
    starts = np.flatnonzero(shared < MIN_DEPTH)
    sizes = np.diff(np.append(starts, len(shared)))
    open_ended = sizes > CROWDED
    open_ended[[0, -1]] = True
    return np.flatnonzero(np.repeat(open_ended, sizes))


def candidates(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b), a < b, from `sets` (node, signature), and (a, a) for every node whose region was not searched whole."""
    least = similarity - 4.2 * (similarity * (1 - similarity) / HASHES) ** 0.5
    step = HASHES // TREES

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for x in batches if len(x)):
            keys = np.array(batch.column("key").to_pylist(), f"S{HASHES}").view(np.uint8).reshape(-1, HASHES)
            tree, node = batch.column("tree").to_numpy(), batch.column("node").to_numpy()
            differs = np.ones((len(keys), HASHES + 1), bool)
            differs[1:, :-1] = keys[1:] != keys[:-1]
            shared = np.where(np.append(True, tree[1:] != tree[:-1]), 0, differs.argmax(axis=1))
            shared[0] = 0
            found = [np.stack([node[unfinished(shared)]] * 2)]
            for a, b in regions(shared, 0, len(keys), MIN_DEPTH):
                found.append(node[a:b][np.stack(likely_pairs(keys[a:b], least))])
            pairs = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0].copy()), pa.array(pairs[1].copy())], ["a", "b"])

    turned = F.expr(f"concat(substring(signature, tree * {step} + 1), substring(signature, 1, tree * {step}))")
    forest = sets.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))).select("tree", turned.alias("key"), "node")
    return forest.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key").mapInArrow(search, "a long, b long").distinct()


def shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How often shingles occur in all texts, added up over those whose hashes begin with the same COUNTED_BITS."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTED_BITS, np.int64)
        for rows in (x for batch in batches for x in slices(batch, "text")):
            begin = shingle_hashes(*word_hashes(rows.column("text")), size)[0] >> np.uint64(64 - COUNTED_BITS)
            total += np.bincount(begin.astype(np.int64), minlength=len(total))
        held = np.flatnonzero(total)
        for i in range(0, len(held), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(held[i : i + (1 << 16)]), pa.array(total[held[i : i + (1 << 16)]])], ["begin", "n"])

    found = texts.select("text").mapInArrow(count, "begin long, n long").groupBy("begin").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    counts[found.column("begin").to_numpy()] = found.column("n").to_numpy()
    return counts


def pairs_by_rare_shingles(nodes: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """All pairs (a, b), a < b, of `nodes` (node, row_key, label) with different labels that can have this similarity.

    With shingles in one order for all texts, rare ones first, two sets that share k shingles share one that has at
    most |set| - k before it in either. The similarity asks for a k that depends on both sizes: the larger set is known
    by more of its first shingles, the smaller one by fewer, and what lies behind a shared shingle must suffice for k.
    """
    percent, counts = round(similarity * 100), shingle_counts(texts, size)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (x for batch in batches for x in slices(batch, "text")):
            sets = shingle_sets(rows.column("text"), size)
            rare = [s[np.argsort(counts[(s >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)], kind="stable")][: len(s) + 1 - -(-percent * len(s) // 100)] for s in sets]
            yield pa.RecordBatch.from_arrays([rows.column("node"), rows.column("label"), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array([s.view(np.int64) for s in rare], pa.list_(pa.int64()))], ["node", "label", "n", "rare"])

    found = texts.select(_row_key().alias("row_key"), "text").join(nodes, "row_key").select("node", "label", "text")
    read_once = found.mapInArrow(read, "node long, label long, n long, rare array<long>").dropDuplicates(["node"]).transform(saved)
    enough = lambda n, m: F.ceil(percent * (n + m) / F.lit(100 + percent))
    placed = read_once.select("node", "label", "n", F.posexplode("rare").alias("place", "shingle"))
    first = F.col("place") <= F.col("n") - enough(F.col("n"), F.col("n"))
    shared = placed.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max(first).alias("first")).where("low < high and first")
    placed = placed.join(shared.select("shingle"), "shingle").transform(saved)
    small = placed.where(first).select("shingle", *[F.col(c).alias(f"small_{c}") for c in ("node", "label", "n", "place")])
    left = F.least(F.col("n") - F.col("place"), F.col("small_n") - F.col("small_place"))
    fits = (F.col("label") != F.col("small_label")) & (F.col("small_n") <= F.col("n")) & (left >= enough(F.col("n"), F.col("small_n")))
    return placed.join(small, "shingle").where(fits).select(F.least("node", "small_node").alias("a"), F.greatest("node", "small_node").alias("b")).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs whose whole shingle sets have at least this Jaccard similarity."""
    percent = round(similarity * 100)
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = sets.join(nodes, "node").select("node", "row_key")
    found = texts.select(_row_key().alias("row_key"), "text").join(wanted, "row_key").select("node", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (x for batch in batches for x in slices(batch, "text")):
            linked = []
            for one, two in zip(shingle_sets(rows.column("text"), size), shingle_sets(rows.column("other"), size)):
                both = len(np.intersect1d(one, two, assume_unique=True))
                linked.append(100 * both >= percent * (len(one) + len(two) - both))
            yield pa.RecordBatch.from_arrays([rows.column("a"), rows.column("b")], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    with_texts = (pairs.join(found.withColumnRenamed("node", "a"), "a")
                  .join(found.select(F.col("node").alias("b"), F.col("text").alias("other")), "b"))
    return with_texts.select("a", "b", "text", "other").mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(texts: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Per row of `texts` (doc_id, text): doc_id, row_key, n_shingles, component_id and chosen.

    Words are runs of characters other than white space, with A-Z as a-z. Texts whose sets of `size`-word shingles
    have a Jaccard similarity of at least `similarity` are linked, and component_id is the smallest doc_id that can be
    reached. A text with fewer words has one shingle; one without words, or a null text, is linked with nothing. Equal
    rows have equal row keys; `chosen` is true for the rows of one key in each component, that of its smallest doc_id.
    """
    described = describe(texts, size).transform(saved)
    first_row = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "signature"))
    sets = (described.where("n_shingles > 0").groupBy("digest").agg(first_row.alias("of"))
            .select(F.monotonically_increasing_id().alias("node"), "digest", "of.*").transform(saved))
    first = candidates(sets, similarity).transform(saved)
    links = confirmed(first.where("a < b"), sets, texts, size, similarity).transform(saved)
    joined = connected(links)
    near = first.select(F.col("a").alias("node")).union(first.select("b")).distinct()
    labelled = sets.join(near, "node").join(joined, "node", "left").select("node", "row_key", F.coalesce("component", "node").alias("label"))
    rest = pairs_by_rare_shingles(labelled, texts, size, similarity).join(first, ["a", "b"], "left_anti").transform(saved)
    more = confirmed(rest, sets, texts, size, similarity).transform(saved)
    if not more.isEmpty():
        joined = connected(links.union(more))
    groups = sets.join(joined, "node", "left").select("digest", "unnamed", "doc_id", "row_key", F.coalesce("component", "node").alias("component"))
    lowest = groups.groupBy("component").agg(F.min(F.struct("unnamed", "doc_id", "row_key")).alias("lowest"))
    of_sets = groups.select("digest", "component").join(lowest, "component").select("digest", "lowest")
    with_words = described.where("n_shingles > 0").join(of_sets, "digest").select(
        "doc_id", "row_key", "n_shingles", F.col("lowest.doc_id").alias("component_id"), (F.col("row_key") == F.col("lowest.row_key")).alias("chosen"))
    return with_words.union(described.where("n_shingles = 0").select("doc_id", "row_key", "n_shingles", "doc_id", F.lit(True)))


def without_near_duplicates(texts: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row of `texts` (doc_id, text and any others) from each group of near duplicates; all rows without words."""
    groups = near_duplicate_groups(texts.select("doc_id", "text"), size, similarity)
    chosen = groups.where("chosen and n_shingles > 0").select(F.col("row_key").alias("_chosen_row")).distinct()
    wordless = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    one_each = texts.join(chosen, _row_key() == F.col("_chosen_row")).dropDuplicates(["_chosen_row"]).drop("_chosen_row")
    return one_each.union(texts.where(wordless))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents alike in 85 of 100 three-word shingles, and which document of each is kept."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), size=3, similarity=0.85)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
