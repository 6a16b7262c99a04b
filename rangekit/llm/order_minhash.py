"""Fingerprints that tell how much two texts differ by edits, by Order MinHash.

A text is the set of its k-mers of bytes, each with the number of its occurrence. Every hash function selects the
smallest of them, and their hashes in text order form one part of the fingerprint. A part is equal in two texts only if
they share these k-mers in the same order, so that moved passages count as edits, which they don't for MinHash.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangekit.llm.words import mix, slices

K, SELECTED, PARTS, CHUNK = 8, 2, 64, 4096
_FACTORS = (mix(np.arange(1, PARTS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_ALL = np.arange(PARTS)


def numbered_kmers(text: bytes) -> np.ndarray:
    """Hash of every k-mer and of how often it came before; a shorter text is one k-mer, an empty one has none."""
    if not text:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(text.ljust(K, b"\0"), np.uint8)
    kmers = np.lib.stride_tricks.sliding_window_view(data, K).copy().view("<u8").ravel()
    order = np.argsort(kmers, kind="stable")
    new = np.append(True, kmers[order][1:] != kmers[order][:-1])
    number = np.arange(len(kmers))
    earlier = np.empty(len(kmers), np.uint64)
    earlier[order] = number - np.maximum.accumulate(np.where(new, number, 0))
    return mix(mix(kmers) + earlier)


def fingerprint(text: bytes) -> np.ndarray:
    """PARTS numbers of 16 bits; all zero for an empty text."""
    kmers = numbered_kmers(text)
    short = (kmers >> np.uint64(32)).astype(np.uint32)
    places, values = [], []
    for i in range(0, len(short), CHUNK):
        hashed = short[i : i + CHUNK] * _FACTORS[:, None]
        for _ in range(min(SELECTED, hashed.shape[1])):
            best = hashed.argmin(axis=1)
            places.append(best + i)
            values.append(hashed[_ALL, best])
            hashed[_ALL, best] = 0xFFFFFFFF
    if not places:
        return np.zeros(PARTS, np.uint16)
    smallest = np.argsort(np.array(values), axis=0, kind="stable")[:SELECTED]
    total = np.zeros(PARTS, np.uint64)
    for place in np.sort(np.take_along_axis(np.array(places), smallest, axis=0), axis=0):
        total = mix(total + kmers[place])
    return (total >> np.uint64(48)).astype(np.uint16)


def likeness(one: np.ndarray, two: np.ndarray) -> float:
    """Share of equal parts."""
    return float((one == two).mean())


def beside_next(texts: DataFrame) -> DataFrame:
    """Rows (at, guest, doc_id, text) in ascending doc_id inside partitions, each partition ending with a guest.

    A guest is a copy of the row after the last one of its range `at`; the last range has the first row of all as its
    guest. Rows with the same doc_id are ordered by text. Ranges are cut at quantiles of doc_id.
    """
    many = max(texts.rdd.getNumPartitions(), int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shares = [i / many for i in range(1, many)]
    bounds = sorted(set(texts.agg(F.percentile_approx("doc_id", shares or [0.5], 100 * many)).first()[0] or []))
    at = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("doc_id"))) if bounds else F.lit(0)
    rows = texts.select(F.coalesce(at, F.lit(0)).alias("at"), F.lit(0).alias("guest"), "doc_id", "text")
    first = rows.groupBy("at").agg(F.min(F.struct("doc_id", "text")).alias("first"))
    in_order = Window.orderBy("at")  # one row for each range
    after = F.coalesce(F.lead("first").over(in_order), F.first("first").over(in_order))
    guests = first.select("at", F.lit(1).alias("guest"), after.alias("next")).select("at", "guest", "next.*")
    return rows.union(guests).repartitionByRange(many, "at").sortWithinPartitions("at", "guest", "doc_id", "text")


def edited_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints of every text, and of the text with its second half taken from the next one's beginning.

    `texts` has doc_id and text. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. A null text is empty, and two empty texts are alike (1.0).
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for rows in (x for batch in batches for x in slices(batch, "text")):
            made = []
            for guest, doc_id, text in zip(*(rows.column(c).to_pylist() for c in ("guest", "doc_id", "text"))):
                text = text or ""
                own = fingerprint(text.encode())
                if held:
                    held_id, before, mark = held
                    half = len(before) // 2
                    edited = (before[: len(before) - half] + text[:half]).encode()
                    other = fingerprint(edited)
                    made.append((held_id, len(before), sha256(edited).hexdigest(), mark.tobytes().hex(), other.tobytes().hex(), likeness(mark, other), likeness(mark, own)))
                held = None if guest else (doc_id, text, own)
            yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in made], schema)

    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = pa.schema([("doc_id", pa.int32() if kind == "int" else pa.int64()), ("n_chars", pa.int64()), *[(n, pa.string()) for n in names[2:5]], *[(n, pa.float64()) for n in names[5:]]])
    return beside_next(texts.select("doc_id", "text")).mapInArrow(
        compare, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, with how they change when half of the text does."""
    return edited_fingerprints(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
