"""Removal of byte strings of a fixed length that occurred before, in the same text or in another one.

Equal strings of LENGTH bytes are found through the suffixes that start at their anchor, the k-gram with the smallest hash
in the string, so that about one suffix in thirty is sorted and not every one. Suffixes whose k-gram occurs once drop out.
Each task sorts the rest into runs, front-coded: a suffix is the length of the prefix that it shares with the one before,
and the other bytes. A loser tree merges the runs of a bucket; as it knows how much each suffix shares with the last
winner, it compares no byte of a known prefix twice. In merged order, suffixes that share enough bytes are neighbours.
The bytes before the anchor then tell which of the strings around it are equal, and all but the earliest are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangekit.llm.words import mix, powers, slices, string_buffers
from rangekit.session import saved

LENGTH, K = 100, 32
LEFT = LENGTH - K  # most bytes of a string before its anchor
_CODE = mix(np.arange(1, 257, dtype=np.uint64))
#: Of a suffix: its text, place, the least and most bytes before the anchor in the strings that it anchors, and these bytes.
SUFFIX = np.dtype([("id", "<i8"), ("hash", "<i8"), ("at", "<i8"), ("low", "u1"), ("high", "u1"), ("left", "u1", LEFT)])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every anchor: its place in `data`, the hash of its k-gram, and the first and last string that it anchors."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    up, down = powers(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODE[data] * up[:-1])])
    grams = mix((total[K:] - total[:-K]) * down[: len(data) - K + 1])
    least = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= LEFT + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = LEFT + 1 - width
    least = np.minimum(least[:-rest], least[rest:]) if rest else least
    inside = np.zeros(len(data) + 1, np.int64)
    starts, ends = offsets[:-1], offsets[1:] - LENGTH + 1
    np.add.at(inside, starts[ends > starts], 1)
    np.add.at(inside, ends[ends > starts], -1)
    strings = np.flatnonzero(np.cumsum(inside)[: len(least)])
    at = (least[strings] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.append(True, at[1:] != at[:-1])[: len(at)])
    return at[new], grams[at[new]], strings[new], strings[np.append(new[1:], len(at)) - 1] if len(at) else strings


def shared_prefix(one: bytes, two: bytes, known: int) -> int:
    """Length of the common prefix of two suffixes that share `known` bytes."""
    size = min(len(one), len(two))
    differs = int.from_bytes(one[known:size], "big") ^ int.from_bytes(two[known:size], "big")
    return size - (differs.bit_length() + 7) // 8


def merge_runs(runs: list[list[tuple[int, bytes]]]) -> tuple[list[int], list[int], list[int]]:
    """Merge sorted front-coded runs by a loser tree: the run and place of each suffix, and what it shares with the one before."""
    size = 1 << max(len(runs) - 1, 0).bit_length()
    at = [0] * size
    heads: list[bytes | None] = [run[0][1] if run else None for run in runs] + [None] * (size - len(runs))
    shared = [0] * size  # with the last suffix put out

    def play(one: int, two: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        if heads[one] is None or heads[two] is None:
            return (two, one) if heads[one] is None else (one, two)
        if shared[one] != shared[two]:
            return (one, two) if shared[one] > shared[two] else (two, one)
        common = shared_prefix(heads[one], heads[two], shared[one])
        if heads[one][common:] > heads[two][common:]:
            one, two = two, one
        shared[two] = common
        return one, two

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best, out_run, out_at, out_shared = winners[1] if size > 1 else 0, [], [], []
    while heads[best] is not None:
        out_run.append(best)
        out_at.append(at[best])
        out_shared.append(shared[best])
        last = heads[best]
        at[best] += 1
        if at[best] < len(runs[best]):
            common, tail = runs[best][at[best]]
            heads[best], shared[best] = last[:common] + tail, common
        else:
            heads[best] = None
        node = (best + size) >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1
    return out_run, out_at, out_shared


def read_run(shared: bytes, tails: bytes, sizes: bytes) -> list[tuple[int, bytes]]:
    ends = np.cumsum(np.frombuffer(sizes, np.uint8), dtype=np.int64).tolist()
    return [(common, tails[a:b]) for common, a, b in zip(shared, [0, *ends], ends)]


def later_strings(found: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of sorted suffixes: (suffix, first, end) of the byte ranges covered by strings that occurred before."""
    order = np.lexsort((found["at"], found["hash"], found["id"]))
    place = found[order][["id", "hash", "at"]]
    rank = np.empty(len(found), np.int64)
    rank[order] = np.cumsum(np.append(False, place[1:] != place[:-1]))
    before, repeated = np.zeros(len(found), np.uint64), np.zeros((len(found), LEFT + 3), np.int8)
    for left in range(LEFT + 1):
        if left:
            before = mix(before + _CODE[found["left"][:, LEFT - left]])
        equal = mix(before + np.cumsum(shared < LENGTH - left).astype(np.uint64))
        own = order[((found["low"] <= left) & (found["high"] >= left))[order]]
        _, first, group = np.unique(equal[own], return_index=True, return_inverse=True)
        repeated[own[rank[own] > rank[own[first]][group]], left + 1] = 1
    step = np.diff(repeated, axis=1)
    suffix, low = np.nonzero(step == 1)
    high = np.nonzero(step == -1)[1] - 1
    return suffix, found["at"][suffix] - high, found["at"][suffix] - low + LENGTH


RANGES = "id long, hash long, first long, end long"


def _sorted_runs(texts: DataFrame, buckets: int) -> DataFrame:
    """Front-coded runs of suffixes by bucket, from rows (id, hash, text, grams); `known` has ranges repeated in a run itself."""
    names = ["bucket", "shared", "tails", "sizes", "suffixes", "known"]
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("id", "hash", "first", "end")]))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (x for batch in batches for x in slices(batch, "text", 1 << 25)):
            kept, tails, of = [], [], []
            for part in slices(rows, "text"):
                data, offsets = string_buffers(part.column("text"))
                at, grams, first, last = anchors(data, offsets)
                row = np.searchsorted(offsets, at, "right") - 1
                wanted = part.column("grams").combine_chunks() if isinstance(part.column("grams"), pa.ChunkedArray) else part.column("grams")
                repeated = np.flatnonzero(np.isin(grams, wanted.flatten().to_numpy().view(np.uint64)))
                at, grams, row = at[repeated], grams[repeated], row[repeated]
                own = np.zeros(len(at), SUFFIX)
                own["id"], own["hash"] = (part.column(c).to_numpy()[row] for c in ("id", "hash"))
                own["at"], own["low"], own["high"] = at - offsets[row], at - last[repeated], at - first[repeated]
                own["left"] = np.concatenate([np.zeros(LEFT, np.uint8), data])[at[:, None] + np.arange(LEFT)]
                own["left"][np.arange(LEFT) < LEFT - own["high"][:, None]] = 0
                raw, ends = data.tobytes(), offsets[row + 1]
                tails += [raw[a:b] for a, b in zip(at.tolist(), np.minimum(at - own["low"] + LENGTH, ends).tolist())]
                kept.append(own)
                of.append((grams % np.uint64(buckets)).astype(np.int64))
            suffixes, bucket = np.concatenate(kept), np.concatenate(of)
            text_order = np.lexsort((suffixes["at"], suffixes["hash"], suffixes["id"])).tolist()
            first_of: dict[tuple, int] = {}
            again = []
            plain = [x.tobytes() for x in suffixes["left"]]
            low, high = suffixes["low"].tolist(), suffixes["high"].tolist()
            for i in text_order:
                j = first_of.setdefault((tails[i], plain[i], low[i], high[i]), i)
                if j != i and suffixes[["id", "hash", "at"]][i] != suffixes[["id", "hash", "at"]][j]:
                    again.append(i)
            buckets_of = bucket.tolist()
            order = sorted(first_of.values(), key=lambda i: (buckets_of[i], tails[i]))
            out = {n: [] for n in names}
            cuts = [0, *(np.flatnonzero(np.diff(bucket[order])) + 1).tolist(), len(order)] if order else []
            for a, b in zip(cuts, cuts[1:]):
                run = order[a:b]
                common = [0, *(shared_prefix(tails[i], tails[j], 0) for i, j in zip(run, run[1:]))]
                cut = [tails[i][c:] for i, c in zip(run, common)]
                for n, x in zip(names, (buckets_of[run[0]], bytes(common), b"".join(cut), bytes(map(len, cut)), suffixes[run].tobytes(), [])):
                    out[n].append(x)
            if again:
                x = suffixes[again]
                ranges = zip(x["id"].tolist(), x["hash"].tolist(), (x["at"] - x["high"]).tolist(), (x["at"] - x["low"] + LENGTH).tolist())
                for n, v in zip(names, (int(x["id"][0]) % buckets, b"", b"", b"", b"", [dict(zip(("id", "hash", "first", "end"), r)) for r in ranges])):
                    out[n].append(v)
            yield pa.RecordBatch.from_arrays([pa.array(out["bucket"], pa.int64()), *[pa.array(out[n], pa.binary()) for n in names[1:5]], pa.array(out["known"], kind)], names)

    return texts.mapInArrow(sort, f"bucket long, shared binary, tails binary, sizes binary, suffixes binary, known array<struct<{RANGES.replace(' ', ':').replace(',:', ',')}>>")


def _merge_bucket(rows: pa.Table) -> pa.Table:
    known = pa.Table.from_struct_array(rows.column("known").combine_chunks().flatten())
    runs = rows.filter(pc.greater(pc.binary_length(rows.column("suffixes")), 0))
    if not len(runs):
        return known
    parts = [read_run(*x) for x in zip(*(runs.column(c).to_pylist() for c in ("shared", "tails", "sizes")))]
    suffixes = [np.frombuffer(x, SUFFIX) for x in runs.column("suffixes").to_pylist()]
    run, at, shared = merge_runs(parts)
    begin = np.cumsum([0, *map(len, suffixes)])
    merged = np.concatenate(suffixes)[begin[run] + at]
    suffix, first, end = later_strings(merged, np.array(shared))
    return pa.concat_tables([known, pa.table({"id": merged["id"][suffix], "hash": merged["hash"][suffix], "first": first, "end": end})])


def remove_repeated_text(texts: DataFrame, bucket_bytes: int = 1 << 24) -> DataFrame:
    """Per row of `texts` (doc_id, text): what stays when each byte in a repeated string of LENGTH bytes goes.

    Texts are UTF-8 bytes. A string is repeated if it also starts earlier: in a text with a smaller doc_id, or further
    ahead in its own. Among different texts with the same doc_id their hash decides; equal rows don't count as earlier
    than each other. Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (binary). A null text is empty,
    a null doc_id comes first.
    """
    lowest = -(1 << 63)
    rows = texts.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("id"), F.xxhash64("text").alias("hash"), F.coalesce("text", F.lit("")).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, "text")):
            data, offsets = string_buffers(part.column("text"))
            at, grams, *_ = anchors(data, offsets)
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, offsets), pa.int32()), pa.array(grams.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in ("id", "hash", "size", "check")], lists], ["id", "hash", "size", "check", "grams"])

    sized = rows.select("id", "hash", F.octet_length("text").cast("long").alias("size"), F.crc32("text").alias("check"), "text")
    copies = ["hash", "size", "check"]
    sources = (sized.where(F.col("size") >= LENGTH).mapInArrow(read, "id long, hash long, size long, check long, grams array<long>")
               .groupBy(copies).agg(F.min(F.struct("id", "grams")).alias("of")).select(*copies, "of.*"))
    sources = sources.transform(saved)
    whole = sized.drop("text").join(sources.select(*copies, F.col("id").alias("source")), copies).where("id > source").select("id", "hash", F.lit(0).cast("long").alias("first"), F.col("size").alias("end"))
    grams = sources.select("id", F.explode("grams").alias("gram"))
    repeated = grams.groupBy("gram").agg(F.count("*").alias("many")).where("many > 1").select("gram")
    wanted = grams.join(repeated, "gram").groupBy("id").agg(F.collect_set("gram").alias("grams"))
    total = sources.agg(F.sum("size")).first()[0] or 0
    # Both joins take the same columns of `rows` by `id`, so that the texts are shuffled once.
    runs = _sorted_runs(rows.join(wanted, "id"), total // bucket_bytes + 1)
    ranges = runs.groupBy("bucket").applyInArrow(_merge_bucket, RANGES).union(whole)
    removed = ranges.groupBy("id").agg(F.collect_set(F.struct("hash", "first", "end")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, "text")):
            out = []
            for text, own, spans in zip(*(part.column(c).to_pylist() for c in ("text", "hash", "ranges"))):
                raw, kept, done, runs_removed = text.encode(), [], 0, 0
                for first, end in sorted((x["first"], x["end"]) for x in spans or () if x["hash"] == own):
                    if first > done or not runs_removed:
                        kept.append(raw[done:first])
                        runs_removed += 1
                    done = max(done, end)
                kept = b"".join([*kept, raw[done:]])
                out.append((len(raw), len(raw) - len(kept), runs_removed, kept))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *[pa.array(x, k) for x, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(removed, "id", "left").mapInArrow(
        cut, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document when strings of 100 bytes that occurred before are removed."""
    left = remove_repeated_text(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
