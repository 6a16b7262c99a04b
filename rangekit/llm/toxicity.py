"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

A document is a bag of sentences, and it is toxic if at least one of them is. The chance of a sentence comes from
a logistic model of its words; those of a document's sentences combine by noisy-or, 1 - (1-p1)(1-p2)..., and the
model is fitted so that this matches the documents' labels. It can then score sentences, which have no labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangekit.llm.words import PUNCTUATION, hash_spans, slices, string_buffers, word_spans
from rangekit.session import saved

SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))


class Model(NamedTuple):
    """Sorted hashes of the words that carry a weight, their weights, and the log-odds to which they add."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """Words of some rows: hash and sentence of each, and where each row's words and sentences begin."""

    words: np.ndarray
    sentence: np.ndarray
    word_rows: np.ndarray
    sentence_rows: np.ndarray
    first_byte: np.ndarray


def read_sentences(column: pa.Array) -> Sentences:
    """Sentences end at a full stop, exclamation mark, question mark or line feed; those without a word don't count."""
    data, offsets = string_buffers(column)
    starts, ends, rows = word_spans(data, offsets, PUNCTUATION)
    stops = np.concatenate([[0], np.cumsum(SENTENCE_END[data])])[starts] if len(data) else starts
    new = np.ones(len(starts), bool)
    new[1:] = stops[1:] != stops[:-1]
    new[rows[:-1][rows[:-1] < len(starts)]] = True
    sentence = np.cumsum(new) - 1
    before = np.concatenate([[0], np.cumsum(new)])
    return Sentences(hash_spans(data, starts, ends), sentence, rows, before[rows], starts[new])


def sentence_scores(model: Model, found: Sentences) -> np.ndarray:
    """Chance that each sentence is toxic; a word counts as often as it occurs.

    A sentence without a word that carries a weight has none, else very long texts would add up to toxic ones.
    """
    if not len(model.words):
        return np.zeros(found.sentence_rows[-1])
    place = np.minimum(np.searchsorted(model.words, found.words), len(model.words) - 1)
    known = model.words[place] == found.words
    logit = model.bias + np.bincount(found.sentence[known], model.weights[place[known]], found.sentence_rows[-1])
    speaks = np.bincount(found.sentence[known], minlength=found.sentence_rows[-1]) > 0
    return np.where(speaks, 1 / (1 + np.exp(-np.clip(logit, -30, 30))), 0.0)


def noisy_or(chances: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Chance that at least one of each row's sentences is toxic; 0 for a row without any."""
    total = np.concatenate([[0.0], np.cumsum(np.log1p(-np.minimum(chances, 1 - 1e-12)))])
    return -np.expm1(np.minimum(total[rows[1:]] - total[rows[:-1]], 0))


def count_words(rows: DataFrame) -> DataFrame:
    """In how many texts, and how many toxic ones, each word occurs, from rows (text, toxic, copies)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, "text")):
            found, copies = read_sentences(part.column("text")), part.column("copies").to_numpy()
            words, ids = np.unique(found.words, return_inverse=True)
            row = np.repeat(np.arange(len(part)), np.diff(found.word_rows))
            word, row = np.divmod(np.unique(ids * len(part) + row), len(part))
            held = [np.bincount(word, weight[row], len(words)) for weight in (copies, copies * part.column("toxic").to_numpy())]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (words.view(np.int64), *held)], ["word", "texts", "toxic"])

    counts = rows.select("text", "toxic", "copies").mapInArrow(count, "word long, texts double, toxic double")
    return counts.groupBy("word").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))


def evidence(rows: DataFrame, words: np.ndarray) -> DataFrame:
    """Where the given words occur in each text: their places in `words`, and the number of the sentence of each."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, "text")):
            found = read_sentences(part.column("text"))
            place = np.minimum(np.searchsorted(words, found.words), len(words) - 1)
            known = np.flatnonzero(words[place] == found.words)
            row = np.repeat(np.arange(len(part)), np.diff(found.word_rows))[known]
            bounds = pa.array(np.searchsorted(row, np.arange(len(part) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (place[known], found.sentence[known] - found.sentence_rows[row])]
            yield pa.RecordBatch.from_arrays([part.column("toxic"), part.column("copies"), *lists], ["toxic", "copies", "words", "sentences"])

    return rows.select("text", "toxic", "copies").mapInArrow(search, "toxic double, copies long, words array<int>, sentences array<int>")


def fit(found: pa.Table, words: np.ndarray, steps: int = 200, rate: float = 0.1, decay: float = 1e-4) -> Model:
    """Fit the weights of `words` to rows of `evidence` by gradient steps with Adam."""
    toxic, copies = found.column("toxic").to_numpy(), found.column("copies").to_numpy()
    ids, within = (found.column(c).combine_chunks().flatten().to_numpy() for c in ("words", "sentences"))
    row = np.repeat(np.arange(len(toxic)), found.column("words").combine_chunks().value_lengths().to_numpy())
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (within[1:] != within[:-1])
    sentence, row_of = np.cumsum(new) - 1, row[new]
    bounds = np.searchsorted(row_of, np.arange(len(toxic) + 1))
    theta, mean, square = np.zeros(len(words) + 1), np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    theta[-1] = -4.0
    for step in range(1, steps + 1):
        chance = 1 / (1 + np.exp(-np.clip(theta[-1] + np.bincount(sentence, theta[ids], len(row_of)), -30, 30)))
        whole = np.clip(noisy_or(chance, bounds), 1e-9, 1 - 1e-9)
        slope = chance * (copies * (1 - toxic / whole))[row_of] / copies.sum()  # of the log loss by a sentence's log-odds
        gradient = np.append(np.bincount(ids, slope[sentence], len(words)), slope.sum()) + decay * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(words, theta[:-1], float(theta[-1]))


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 12_000, min_score: float = 4.5) -> Model:
    """Fit a model to documents (doc_id, text) with labels (doc_id, toxic), to the first `max_rows` by a hash of the text.

    Further copies of the last text count too. Rows without a label don't count; a null text is empty.

    Only words that occur in more toxic texts than chance explains get a weight: those whose count of toxic texts
    lies `min_score` standard deviations above the mean. Without that, rare words learn the labels by heart. Only hashes
    of the texts meet the labels; at most `max_rows` different texts are then fetched, by a broadcast of their hashes.
    Texts stay on the executors; the driver gets these words and their places in each different text.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    rows = texts.select("doc_id", "hash").join(known, "doc_id")
    last = rows.select("hash").orderBy("hash").limit(max_rows).agg(F.max("hash")).first()[0]
    if last is None:
        return Model(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    wanted = rows.where(F.col("hash") <= last).groupBy("hash", "toxic").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    drawn = texts.join(F.broadcast(wanted), ["doc_id", "hash"]).dropDuplicates(["hash", "toxic"]).transform(saved)
    share = drawn.agg(F.sum(F.col("toxic") * F.col("copies")) / F.sum("copies")).first()[0]
    spread = F.sqrt(F.col("texts") * share * (1 - share)) + 1e-9
    telling = count_words(drawn).where(F.col("toxic") - F.col("texts") * share > min_score * spread).select("word").toArrow()
    words = np.sort(telling.column("word").to_numpy().view(np.uint64))
    if not len(words):
        return Model(words, np.zeros(0), -30.0)
    return fit(evidence(drawn, words).toArrow(), words)


def score_texts(texts: DataFrame, model: Model, threshold: float = 0.5, keep_text: bool = False) -> DataFrame:
    """Add `score`, the chance that a text is toxic, and `offending`, its toxic sentences, to the columns of `texts`.

    The column `text` itself is only returned with `keep_text`.

    `offending` holds (start, score) of every sentence that reaches the threshold, or of the highest where only all
    together do; `start` counts UTF-8 bytes. A text without words scores 0. Repeated rows stay.
    """
    others = [c for c in texts.columns if c not in ("score", "offending") and (keep_text or c != "text")]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, "text")):
            found, offsets = read_sentences(part.column("text")), string_buffers(part.column("text"))[1]
            chances = sentence_scores(model, found)
            scores = noisy_or(chances, found.sentence_rows)
            offending = []
            for i, total in enumerate(scores):
                own = chances[found.sentence_rows[i] : found.sentence_rows[i + 1]]
                over = np.flatnonzero(own >= min(threshold, own.max())) if total >= threshold else ()
                offending.append([{"start": int(found.first_byte[found.sentence_rows[i] + k] - offsets[i]), "score": float(own[k])} for k in over])
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in others], pa.array(scores), pa.array(offending, kind)], [*others, "score", "offending"])

    kept = [F.col(f"`{c}`") for c in others]
    schema = texts.select(*kept, F.lit(0.0).alias("score"), F.expr("cast(null as array<struct<start:bigint,score:double>>)").alias("offending")).schema
    return texts.select(*kept, *["text"] * (not keep_text)).mapInArrow(score, schema)


def held_out(doc_id) -> F.Column:
    """One document in five, by a checksum of its id, whose label is never learned."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learnable(labels: DataFrame) -> DataFrame:
    """The labels that may be learned from."""
    return labels.where(~held_out(F.col("doc_id")))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document by a model learned from the labelled ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train(documents, learnable(spark.read.parquet(f"{folder}/labels.parquet")))
    return score_texts(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
