"""Benchmark items that occur in training texts, by BM25 search of every passage and a check of the words' order.

The benchmark is indexed, not the corpus: each item is a short document, and each passage of a training text is a query.
A passage must reach a share of the score that the item gives itself. As in block-max WAND, items stand in blocks
with the largest weight of each word in the block; a passage whose bound for a block stays below the threshold is not
scored against its items. Bounds and scores are summed in arrays, for as many passages at a time as fit in them. What is found must then hold the words
of the item's question (its first half) and answer (its second half) in their order, pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangekit.llm.words import PUNCTUATION, hash_spans, shingle_hashes, slices, string_buffers, word_spans

#: Words of a passage; the next one starts half a passage later, so that every run of half that length is in one.
PASSAGE, HALF = 128, 64
K1, B = 1.2, 0.75
#: Numbers that are summed at a time.
SUMMED = 1 << 21


class Index(NamedTuple):
    """Postings of a bounded set of items. `words` is sorted; postings of word i begin at `first[i]`, for items and blocks."""

    words: np.ndarray
    item_first: np.ndarray
    items: np.ndarray
    item_weights: np.ndarray
    block_first: np.ndarray
    blocks: np.ndarray
    block_weights: np.ndarray
    pairs: list[tuple[np.ndarray, np.ndarray]]  # of each item's question and answer
    ids: list
    block_size: int


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word in lower case and without punctuation, where each row's words begin, and the words' first bytes."""
    data, offsets = string_buffers(pc.utf8_lower(column))
    starts, ends, rows = word_spans(data, offsets, PUNCTUATION)
    return hash_spans(data, starts, ends), rows, starts


def word_pairs(words: np.ndarray) -> np.ndarray:
    return np.unique(shingle_hashes(words, np.array([0, len(words)]), 2)[0])


def question_and_answer(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Question and answer of an item; with two or three words, where a half has no pair, both are the whole item."""
    middle = (len(words) + 1) // 2
    return (words, words) if len(words) in (2, 3) else (words[:middle], words[middle:])


def build_index(ids: list, texts: pa.Array, block_size: int = 16) -> Index:
    """Index of items; one longer than half a passage counts as several, each of which shows that it leaked."""
    words, rows, _ = words_of(texts)
    parts = [(ids[i], part) for i, (a, b) in enumerate(zip(rows[:-1], rows[1:])) if b > a for part in np.array_split(words[a:b], -(-(b - a) // HALF))]
    lengths = np.array([len(w) for _, w in parts], float)
    distinct, inverse = np.unique(np.concatenate([w for _, w in parts]) if parts else words, return_inverse=True)
    item = np.repeat(np.arange(len(parts)), lengths.astype(int))
    posting, often = np.unique(inverse * max(len(parts), 1) + item, return_counts=True)
    word, item = np.divmod(posting, max(len(parts), 1))
    held = np.bincount(word, minlength=len(distinct))
    idf = np.log1p((len(parts) - held + 0.5) / (held + 0.5))
    weight = idf[word] * often * (K1 + 1) / (often + K1 * (1 - B + B * lengths[item] / max(lengths.mean(), 1))) if parts else np.zeros(0)
    weight = weight / np.bincount(item, weight, max(len(parts), 1))[item]
    key = word * (len(parts) // block_size + 1) + item // block_size
    in_block, start = np.unique(key, return_index=True)
    block_word, block = np.divmod(in_block, len(parts) // block_size + 1)
    most = np.maximum.reduceat(weight, start) if len(start) else weight
    return Index(distinct, np.searchsorted(word, np.arange(len(distinct) + 1)), item, weight, np.searchsorted(block_word, np.arange(len(distinct) + 1)), block, most,
                 [tuple(map(word_pairs, question_and_answer(w))) for _, w in parts], [i for i, _ in parts], block_size)


def postings(word: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all postings of the words, and for each the place of its word."""
    count = first[word + 1] - first[word]
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[word] - ends + count, count), np.repeat(np.arange(len(word)), count)


def runs(passage: np.ndarray, cost: np.ndarray) -> Iterator[slice]:
    """Cut terms, sorted by passage, into runs of whole passages that cost at most SUMMED, or one passage each."""
    ends, borders, start = np.cumsum(cost), np.append(np.flatnonzero(np.diff(passage)) + 1, len(passage)), 0
    while start < len(passage):
        most = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + SUMMED, "right"))
        at = int(np.searchsorted(borders, most, "right")) - 1
        stop = int(borders[at]) if at >= 0 and borders[at] > start else int(borders[np.searchsorted(borders, start, "right")])
        yield slice(start, stop)
        start = stop


def best_pairs(index: Index, passage: np.ndarray, word: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(passage, item, score) of those with at least `least`, from the distinct words (`passage`, `word`) of all passages."""
    blocks, size = len(index.ids) // index.block_size + 1, index.block_size
    opens = np.append(True, passage[1:] != passage[:-1])[: len(passage)]
    number = np.cumsum(opens) - 1
    for run in runs(number, np.diff(index.block_first)[word] + blocks * opens):
        back, own_word = number[run] - number[run.start], word[run]
        places = passage[run][opens[run]]
        at, term = postings(own_word, index.block_first)
        bound = np.bincount(back[term] * blocks + index.blocks[at], index.block_weights[at], len(places) * blocks)
        hopeful = np.flatnonzero(bound >= least - 1e-9)
        if not len(hopeful):
            continue
        place = np.full(len(bound), -1, np.int32)  # of each hopeful (passage, block) pair
        place[hopeful] = np.arange(len(hopeful))
        some = np.bincount(hopeful // blocks, minlength=len(places))
        kept = some[back] > 0
        back, own_word, first = back[kept], own_word[kept], opens[run][kept]
        for part in runs(back, np.diff(index.item_first)[own_word] + size * some[back] * first):
            at, term = postings(own_word[part], index.item_first)
            pair = place[back[part][term] * blocks + index.items[at] // size]
            scored = pair >= 0
            low, high = np.searchsorted(hopeful, [back[part][0] * blocks, (back[part][-1] + 1) * blocks])
            total = np.bincount((pair[scored] - low) * size + index.items[at[scored]] % size, index.item_weights[at[scored]], (high - low) * size)
            found = np.flatnonzero(total >= least - 1e-9)
            pair = hopeful[low + found // size]
            yield places[pair // blocks], pair % blocks * size + found % size, total[found]


def search(index: Index, texts: pa.Array, min_score: float, min_overlap: float) -> list[dict]:
    """For every row, the items found in it: their id, and the score of the best passage."""
    words, rows, _ = words_of(texts)
    leaks: list[dict] = [{} for _ in range(len(texts))]
    if not len(words) or not index.ids:
        return leaks
    place = np.minimum(np.searchsorted(index.words, words), len(index.words) - 1)
    known = np.flatnonzero(index.words[place] == words)
    row_of = np.repeat(np.arange(len(texts)), np.diff(rows))
    halves = -(-np.diff(rows) // HALF)
    first_half = np.concatenate([[0], np.cumsum(halves)])
    half = first_half[row_of[known]] + (known - rows[row_of[known]]) // HALF
    starts_row = np.zeros(first_half[-1] + 1, bool)
    starts_row[first_half[:-1][halves > 0]] = True
    earlier = ~starts_row[half]  # passage p holds the halves p and p + 1 of a row
    terms = np.unique(np.concatenate([half, half[earlier] - 1]) * len(index.words) + np.concatenate([place[known], place[known][earlier]]))
    passage, word = np.divmod(terms, len(index.words))
    for p, item, score in (x for found in best_pairs(index, passage, word, min_score) for x in zip(*(part.tolist() for part in found))):
        row = int(np.searchsorted(first_half, p, "right")) - 1
        start = rows[row] + (p - first_half[row]) * HALF
        own = word_pairs(words[start : min(start + PASSAGE, rows[row + 1])])
        if all(np.isin(part, own).sum() >= min_overlap * len(part) for part in index.pairs[item]) or len(index.pairs[item][1]) == 0 and score > 1 - 1e-9:
            leaks[row][index.ids[item]] = max(score, leaks[row].get(index.ids[item], 0))
    return leaks


def find_leaks(texts: DataFrame, benchmark: DataFrame, min_score: float = 0.6, min_overlap: float = 0.6, shard: int = 20_000) -> DataFrame:
    """Add `leaks` to the rows of `texts` (column `text`): an array of (item_id, score) of the items found in each.

    Items (item_id, text) are indexed `shard` at a time, and every text is searched for each such part, so that no
    index outgrows a task. Null or empty texts and items match nothing; repeated items count once; all rows stay.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    shards = max(1, -(-items.count() // shard))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64())]))
    texts = texts.select(*[F.col(f"`{c}`") for c in texts.columns if c != "leaks"]).withColumn("leaks", F.expr("cast(array() as array<struct<item_id:bigint,score:double>>)"))
    for number in range(shards):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == number).orderBy("item_id", "text").toArrow()
        index = build_index(part.column("item_id").to_pylist(), part.column("text").combine_chunks())

        def add(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for rows in (x for batch in batches for x in slices(batch, "text")):
                found = search(index, rows.column("text"), min_score, min_overlap)
                leaks = [old + [{"item_id": i, "score": s} for i, s in sorted(new.items(), key=str)] for old, new in zip(rows.column("leaks").to_pylist(), found)]
                yield rows.set_column(rows.schema.get_field_index("leaks"), "leaks", pa.array(leaks, kind))

        texts = texts.mapInArrow(add, texts.schema)
    return texts


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of documents and the benchmark items that they hold."""
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_leaks(texts, spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.score")
