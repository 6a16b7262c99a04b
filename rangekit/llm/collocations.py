"""Phrases of two to five words whose words occur together more often than apart, for each language.

Counting takes two passes over the texts. The first counts words and pairs of neighbouring words by their hash. The
second sends the words that follow every frequent pair to the task that this leading pair belongs to; an infrequent pair
is abandoned, with all phrases that hold it. Repeats within a task travel as one row with a number,
and the few pairs with more rows than a task should take are dealt out by their third word as well.

Each task then sorts pointers to its rows by multikey three-way quicksort: the rows at hand are parted into those whose
word at the current depth is less than, equal to or greater than a pivot, and the equal part is parted further by the next
word. The size of an equal part is the count of the phrase that it shares; a part too small to hold a frequent phrase is
abandoned. Words are compared as text, so hashes never decide a count that is returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangekit.llm.words import hash_spans, mix, slices, string_buffers, word_spans
from rangekit.operators.positions import ordinal
from rangekit.session import saved

LONGEST = 5
#: Frequent words and pairs that tasks look up in memory, 32 MB; with more of them Spark joins the rows instead.
LOOKED_UP = 1 << 22
#: Rows that a sorting task takes.
TASK_ROWS = 1 << 21
SLICE_BYTES = 1 << 21
#: Hashes, and half as many rows, that a task gathers before it adds up equal ones.
GATHERED = 1 << 21
_ENDS_WORD = np.isin(np.arange(256), list(b"\x20\x09"))
_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\x0a\x0b\x0c\x0d"))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """Words of one slice of texts in one language: their hashes, and how many follow each in its piece, itself included."""

    def __init__(self, column: pa.Array, lang: str) -> None:
        data, offsets = string_buffers(column)
        starts, ends, rows = word_spans(data, offsets, _ENDS_WORD | _ENDS_PIECE)
        self.hashes = hash_spans(data, starts, ends)
        seed = hash_spans(np.frombuffer(lang.encode() + b" ", np.uint8), np.array([0]), np.array([len(lang.encode()) + 1]), fold=False)
        self.words = mix(self.hashes ^ seed)
        piece = np.concatenate([[0], np.cumsum(_ENDS_PIECE[data])])[starts] + np.repeat(np.arange(len(column)), np.diff(rows))
        last = np.append(np.flatnonzero(piece[1:] != piece[:-1]), len(piece) - 1)
        self.following = np.minimum(last[np.searchsorted(last, np.arange(len(piece)))] + 1 - np.arange(len(piece)), LONGEST)
        # The same words in lower case, each followed by one space.
        self.bounds = np.concatenate([[0], np.cumsum(ends - starts + 1)])
        source = np.arange(self.bounds[-1]) + np.repeat(starts - self.bounds[:-1], ends - starts + 1)
        self.text = _LOWER[np.append(data, 0x20)[source]]
        self.text[self.bounds[1:] - 1] = 0x20

    def keys(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where a phrase of `size` words begins, and its hash."""
        at = np.flatnonzero(self.following >= size)
        total = self.words[at]
        for i in range(1, size):
            total = mix(total * _STEP + self.hashes[at + i])
        return at, total

    def phrases(self, at: np.ndarray, size: np.ndarray) -> pa.Array:
        first, length = self.bounds[at], self.bounds[at + size] - self.bounds[at] - 1
        ends = np.concatenate([[0], np.cumsum(length)])
        made = self.text[np.arange(ends[-1]) + np.repeat(first - ends[:-1], length)]
        return pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(made)])


def words_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """Slices of the columns text and lang, each with the rows of one language."""
    for rows in (x for batch in batches for x in slices(batch, "text", SLICE_BYTES)):
        for lang in rows.column("lang").unique().to_pylist():
            yield lang, Words(rows.filter(pc.equal(rows.column("lang"), lang)).column("text"), lang)


def count_leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: hashes of words and pairs, with how often each occurs in a run of slices."""
    gathered: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        keys, many = np.unique(np.concatenate([*gathered, np.zeros(0, np.uint64)]), return_counts=True)
        gathered.clear()
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(many)], ["lead", "many"])

    for _, words in words_by_language(batches):
        gathered += [words.keys(1)[1], words.keys(2)[1]]
        if sum(map(len, gathered)) > GATHERED:
            yield counted()
    yield counted()


def _isin(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    at = np.searchsorted(ordered, values)
    return ordered[np.minimum(at, len(ordered) - 1)] == values if len(ordered) else np.zeros(len(values), bool)


def route_phrases(known: np.ndarray | None, crowded: np.ndarray):
    """mapInArrow body: rows (lead, route, lang, depth, phrase, many) to sort.

    A row counts for the phrases that start it and have `depth` words or more; `route` stands for its first `depth` words.
    There is one for the words of a text, of depth 0, one for each word and one for each place where a pair begins.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[pa.RecordBatch] = []
        for made in slice_rows(batches):
            gathered.append(made)
            if sum(map(len, gathered)) > GATHERED // 2:
                added = added_up(gathered)
                gathered = added if sum(map(len, added)) < GATHERED // 4 else []
                yield from added if not gathered else []
        yield from added_up(gathered)

    def slice_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in words_by_language(batches):
            at2, lead2 = words.keys(2)
            size = words.following
            if known is not None:  # a frequent phrase has no infrequent pair inside
                found = _isin(lead2, known)
                at2, lead2 = at2[found], lead2[found]
                frequent = np.zeros(len(size) + LONGEST, bool)
                frequent[at2] = True
                size = 1 + np.logical_and.accumulate([frequent[i : i + len(size)] for i in range(LONGEST - 1)]).sum(axis=0)
            at, lead = words.keys(1)
            hot = _isin(lead2, crowded)
            parts = [(at, lead, lead, 1, np.ones(len(at), np.int64)), (at2, lead2, lead2, 2, np.where(hot, 2, size[at2]))]
            hot &= size[at2] > 2
            at3, route = words.keys(3)
            parts.append((at2[hot], lead2[hot], route[np.searchsorted(at3, at2[hot])], 3, size[at2[hot]]))
            rows = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.int64),) * 4]
            for at, lead, route, depth, own in parts:
                total = words.words[at]
                for i in range(1, LONGEST):
                    total = np.where(own > i, mix(total * _STEP + words.hashes[np.minimum(at + i, len(words.hashes) - 1)]), total)
                _, first, many = np.unique(total, return_index=True, return_counts=True)
                if known is not None and depth == 1:  # each word is looked up once
                    found = _isin(lead[first], known)
                    first, many = first[found], many[found]
                rows.append((lead[first].view(np.int64), route[first].view(np.int64), at[first], own[first], np.full(len(first), depth), many))
            lead, route, at, size, depth, many = (np.concatenate(x) for x in zip(*rows))
            phrases = words.phrases(at, size).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(lead), pa.array(route), pa.array([lang] * len(at), pa.string()), pa.array(depth.astype(np.int32)), phrases, pa.array(many.astype(np.int64))], ROUTED)
            yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([0]), pa.array([lang]), pa.array([0], pa.int32()), pa.array([b""]), pa.array([len(words.words)])], ROUTED)

    return run


ROUTED = ["lead", "route", "lang", "depth", "phrase", "many"]


def added_up(rows: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """One row for equal phrases of the same depth, with the sum of their numbers."""
    if not rows:
        return []
    groups = pa.Table.from_batches(rows).group_by(ROUTED[:-1], use_threads=False).aggregate([("many", "sum")])
    return groups.rename_columns({"many_sum": "many"}).select(ROUTED).combine_chunks().to_batches()


def frequent_prefixes(columns: np.ndarray, many: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Sort rows of numbers by multikey three-way quicksort; yields (row, depth, count) for each frequent prefix.

    The first `depth` columns of that row are the prefix. A row ends before its first 0.
    """
    parts = [(np.arange(len(many)), 0)]
    while parts:
        rows, depth = parts.pop()
        own = columns[rows, depth]
        pivot = own[len(own) // 2]
        less, equal, greater = rows[own < pivot], rows[own == pivot], rows[own > pivot]
        for part in (less, greater):
            if len(part) and many[part].sum() >= least:
                parts.append((part, depth))
        total = int(many[equal].sum())
        if pivot and total >= least:
            yield int(equal[0]), depth + 1, total
            if depth + 1 < columns.shape[1]:
                parts.append((equal, depth + 1))


def sort_phrases(least: int):
    """mapInArrow body: the frequent phrases (lang, phrase, many) among all rows of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        phrases = table["phrase"].combine_chunks().cast(pa.large_binary())
        data = np.frombuffer(phrases.buffers()[2] or b"", np.uint8)
        offsets = np.frombuffer(phrases.buffers()[1], np.int64)[phrases.offset : phrases.offset + len(phrases) + 1]
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        starts, ends, rows = word_spans(data, offsets, _ENDS_WORD)
        bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
        letters = data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
        number = words.dictionary_encode().indices.to_numpy() + 1
        columns = np.zeros((len(table), LONGEST + 2), np.int32)
        columns[:, 0] = table["lang"].combine_chunks().dictionary_encode().indices.to_numpy() + 1
        columns[:, 1] = depth = table["depth"].to_numpy() + 1
        row = np.repeat(np.arange(len(table)), np.diff(rows))
        columns[row, 2 + np.arange(len(starts)) - rows[row]] = number
        found = [x for x in frequent_prefixes(columns, table["many"].to_numpy(), least) if x[1] - 1 >= depth[x[0]]]
        at = np.array([x[0] for x in found], np.int64)
        size = np.array([x[1] - 2 for x in found], np.int64)
        spans = [bytes(data[offsets[r] : ends[rows[r] + n - 1] if n else offsets[r]]).decode() for r, n in zip(at.tolist(), size.tolist())]
        yield pa.RecordBatch.from_arrays([table["lang"].combine_chunks().take(pa.array(at)), pa.array(spans, pa.string()), pa.array([x[2] for x in found], pa.int64())], ["lang", "phrase", "many"])

    return run


def frequent_phrases(texts: DataFrame, least: int = 100) -> DataFrame:
    """(lang, phrase, many): phrases of up to five words that occur `least` times or more, overlaps included.

    A-Z are lower-cased; phrases don't cross punctuation or line breaks. The empty phrase has the number of all words. A
    null text is empty, a null language is `und`; repeated rows count as often as they occur.
    """
    spark = texts.sparkSession
    texts = texts.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    leads = texts.mapInArrow(count_leads, "lead long, many long").groupBy("lead").agg(F.sum("many").alias("many")).where(F.col("many") >= least).transform(saved)
    number, rows = leads.agg(F.count("*"), F.coalesce(F.sum("many"), F.lit(0))).first()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))
    # A pair with a tenth of a task's rows; there are fewer than ten such pairs a task.
    crowded = np.sort(leads.where(F.col("many") > max(least, rows // tasks // 10)).select("lead").toPandas()["lead"].to_numpy(np.int64).view(np.uint64))
    if number <= LOOKED_UP:
        known = np.sort(leads.select("lead").toPandas()["lead"].to_numpy(np.int64).view(np.uint64))
        routed = texts.mapInArrow(route_phrases(known, crowded), "lead long, route long, lang string, depth int, phrase binary, many long")
    else:
        routed = texts.mapInArrow(route_phrases(None, crowded), "lead long, route long, lang string, depth int, phrase binary, many long")
        routed = routed.where("lead is null").unionByName(routed.join(leads.select("lead"), "lead", "left_semi"))
    # A task's number repeats in the rows that it gets, so it takes less room in the shuffle than the hash that it comes from.
    task = F.pmod(F.xxhash64("route", "lang", "depth"), F.lit(tasks)).cast("int").alias("task")
    return routed.select(task, "lang", "depth", "phrase", "many").repartitionById(tasks, "task").mapInArrow(sort_phrases(least), "lang string, phrase string, many long")


def collocations(texts: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The `most` strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of two to five words that occurs a >= `least` times scores as its weakest cut in two does: 1000 * a * n / (l * r),
    rounded down, where n counts the language's words and l and r the two parts. Phrases inside a longer one that occurs
    as often are left out. Ties go to the more frequent phrase, then by bytes. Texts without frequent phrases give no rows.
    """
    counted = frequent_phrases(texts, least).transform(saved)
    own = counted.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("many").alias("a"), (F.size(F.split("phrase", " "))).alias("words"))

    longer = own.where("words > 2").select("lang", "a", F.expr("explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)))").alias("phrase"))
    covered = longer.groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    kept = own.join(covered, ["lang", "phrase"], "left").where("inside is null or inside < a")

    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")})
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(part), F.col("many").alias(name)), ["lang", part])
    cuts = cuts.join(counted.where("phrase = ''").select("lang", F.col("many").alias("n")), "lang")
    wide = {c: F.col(c).cast("decimal(18,0)") for c in "alnr"}
    cuts = cuts.withColumn("thousand", wide["a"] * 1000).withColumn("by", wide["l"] * wide["r"]).withColumn("score", F.expr("(thousand * cast(n as decimal(16,0))) div by"))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").transform(saved)
    ranked = ordinal(best, [-F.col("score"), -F.col("a"), F.col("phrase")], ["lang"], "rank")
    return ranked.where(F.col("rank") <= most).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language among all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang"))
