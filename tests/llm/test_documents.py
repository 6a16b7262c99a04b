"""Operators on documents against plain Python versions over small made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rangekit.llm import decontamination
from rangekit.llm.decontamination import find_leaks
from rangekit.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from rangekit.llm.order_minhash import edited_fingerprints, fingerprint, likeness
from rangekit.llm.packing import TOKENIZER_FILE, pack, plan_packing
from rangekit.llm.pii import find_personal_data, listed, redacted
from rangekit.llm.repeated_text import merge_runs, remove_repeated_text, shared_prefix
from rangekit.llm.token_counts import document_lengths
from rangekit.llm.toxicity import score_texts, train
from tests.llm.conftest import ODD_TEXTS

WORDS = [f"w{i}" for i in range(400)]


def changed_copies(seed: int, texts: int = 12, copies: int = 12) -> list[tuple[int, str]]:
    """Made-up texts with copies in which some words differ."""
    draw, rows = random.Random(seed), []
    for _ in range(texts):
        base = draw.choices(WORDS, k=draw.randrange(20, 150))
        for _ in range(copies):
            own = [draw.choice(WORDS) if draw.random() < 0.02 else w for w in base]
            rows.append((len(rows), " ".join(own)))
    return rows


def plain_groups(rows, size: int, similarity: float) -> dict:
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and len(one & sets[j]) >= similarity * len(one | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = defaultdict(list)
    for (doc_id, _), g in zip(rows, group):
        lowest[g].append(doc_id)
    return {doc_id: min(lowest[g]) for (doc_id, _), g in zip(rows, group)}


def test_near_duplicate_groups_equal_those_of_all_pairs(spark):
    rows = changed_copies(1)
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 0.85).collect()
    assert {r.doc_id: r.component_id for r in found} == plain_groups(rows, 3, 0.85)


def test_pairs_in_a_large_family_of_texts_alike_below_the_threshold(spark):
    """Made-up notices from one template: two of them share 0.82 of their words, planted pairs just over 0.85."""
    family, own = [f"t{i}" for i in range(182)], lambda i, n: [f"n{i}x{k}" for k in range(n)]
    rows = [(i, " ".join(family + own(i, 20))) for i in range(6000)]
    rows += [(6000 + i, " ".join(family + own(i, 5) + own(6000 + i, 15))) for i in range(0, 6000, 20)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 1, 0.85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 6000 for i, _ in rows}


def test_one_near_duplicate_of_each_group_stays(odd_texts, no_texts):
    left = without_near_duplicates(odd_texts)
    assert left.columns == odd_texts.columns
    assert Counter(r.text for r in left.collect()) == Counter({t: 1 for _, t in ODD_TEXTS} | {None: 2})
    assert without_near_duplicates(no_texts).count() == 0


def test_fingerprints_follow_edits():
    text = " ".join(random.Random(2).choices(WORDS, k=500)).encode()
    half = len(text) // 2
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    assert likeness(fingerprint(text), fingerprint(text[:-20])) > 0.7
    assert likeness(fingerprint(text), fingerprint(text[half:] + text[:half])) < 0.8  # moved halves are an edit
    assert likeness(fingerprint(text), fingerprint(text[::-1])) < 0.1


def test_edited_texts_take_from_the_next_one(spark, odd_texts, no_texts):
    rows = edited_fingerprints(odd_texts).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in ODD_TEXTS)
    assert len({r.fingerprint for r in rows if r.doc_id == 4 or r.doc_id == 5}) == 2
    assert edited_fingerprints(no_texts).count() == 0


def test_benchmark_items_are_found_in_any_case_and_place(spark, odd_texts, no_texts):
    draw = random.Random(3)
    items = [(i, " ".join(draw.choices(WORDS, k=n))) for i, n in enumerate([12, 40, 60, 150])] + [(9, None), (10, "")]
    filler = lambda n: " ".join(draw.choices(WORDS, k=n))
    texts = [(i, f"{filler(draw.randrange(300))} {text.upper()}, {filler(70)}") for i, text in items[:4]] + [(7, filler(900)), (8, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark, shard=2).collect()
    assert {(r.doc_id, x.item_id) for r in found for x in r.leaks} == {(i, i) for i in range(4)}
    assert find_leaks(odd_texts, benchmark).where("size(leaks) = 0").count() == len(ODD_TEXTS)
    assert find_leaks(no_texts, benchmark).count() == 0
    assert find_leaks(odd_texts, benchmark.limit(0)).count() == len(ODD_TEXTS)


def test_benchmark_items_of_two_and_three_words_are_found(spark):
    benchmark = spark.createDataFrame([(1, "blue whale"), (2, "northern right whale")], "item_id long, text string")
    texts = [(1, "Here a Blue Whale, there none."), (2, "A northern right whale."), (3, "The whale is blue, right of the northern one.")]
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, x.item_id) for r in found for x in r.leaks} == {(1, 1), (2, 2)}


def test_personal_data_and_labels_that_announce_it(spark, odd_texts, no_texts):
    # Made-up addresses and numbers.
    rows = [(i, f"Phone: +1 (743) 555-38{i:02}") for i in range(12)] + [(20, "phone: 99-77-11"), (21, "\U0001f600 a@b.co 1.2.3.4 or 4994 2260 2090 0891 or 999.1.1.1")]
    texts = spark.createDataFrame(rows, "doc_id long, text string").withColumn("copy", F.col("text"))
    found = find_personal_data(texts).select("doc_id", listed(F.col("spans")).alias("all"), redacted(F.col("copy"), F.col("spans")).alias("left"))
    by_id = {r.doc_id: (r["all"], r.left) for r in found.collect()}
    assert by_id[0] == ("phone:7:24", "Phone: [PHONE]")
    assert by_id[20] == ("context:7:15", "phone: [CONTEXT]")
    assert by_id[21] == ("email:2:8,ip:9:16,card:20:39", "\U0001f600 [EMAIL] [IP] or [CARD] or 999.1.1.1")
    assert find_personal_data(odd_texts).where("size(spans) = 0").count() == len(ODD_TEXTS)
    assert find_personal_data(no_texts).count() == 0


def test_identifiers_are_found_by_the_plain_words_around_them(spark):
    # Made-up numbers and addresses.
    rows = [(i, f"In {1990 + i} you could call +1 (743) 555-38{i:02} after six.") for i in range(12)]
    rows += [(20 + i, f"Write to ann{chr(97 + i)}@example.org for my passport.") for i in range(6)]
    rows += [(30, "Or call 555 0142, we have 12 rooms."), (31, "They sent X123456 for my passport"), (32, "In 2020 we had 14 rooms.")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", listed(F.col("spans")).alias("all"))
    by_id = {r.doc_id: r["all"] for r in found.collect()}
    assert (by_id[30], by_id[31], by_id[32]) == ("context:8:16", "context:10:17", "")
    assert by_id[0] == "phone:23:40" and by_id[20] == "email:9:25"


def test_toxic_sentences_are_learned_from_labels_of_texts(spark, odd_texts, no_texts):
    draw, rows = random.Random(4), []
    for i in range(600):
        sentences = [" ".join(draw.choices(WORDS, k=8)) for _ in range(6)]
        if i % 3 == 0:
            sentences[draw.randrange(6)] += " vile"  # the made-up toxic word
        rows.append((i, ". ".join(sentences), int(i % 3 == 0)))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = score_texts(texts.where("doc_id >= 400"), train(texts, texts.where("doc_id < 400")), keep_text=True).collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in scored]) > 0.97
    for r in scored:
        assert all("vile" in r.text[x.start :].split(".")[0] for x in r.offending) or not r.toxic
    assert score_texts(odd_texts, train(texts, texts)).where("score < 0.5").count() == len(ODD_TEXTS)
    assert score_texts(no_texts, train(texts, texts.limit(0))).count() == 0


def test_packing_keeps_every_token_and_fills_sequences(spark, odd_texts, no_texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(file.replace(".tiktoken", ".json"))
    expected = Counter()
    for doc_id, text in ODD_TEXTS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        stop = len(ids) % 1024 or 1024
        for piece, end in enumerate(range(stop, len(ids) + 1, 1024)):
            start = max(0, end - 1024) if piece else 0
            expected[doc_id, piece, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())] += 1
    rows = pack(odd_texts, file).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    filled = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 1024
    assert pack(no_texts, file).count() == 0


def test_packing_plan_uses_hardly_more_sequences_than_tokens_need():
    draw = np.random.default_rng(5)
    lengths, many = np.unique(draw.integers(1, 1025, 20_000), return_counts=True)
    plan = plan_packing(dict(zip(lengths.tolist(), many.tolist())), 1024)
    assert plan[:, 2].max() < 1.02 * (lengths * many).sum() / 1024


def test_document_lengths_across_blocks(spark):
    draw, rows, expected = random.Random(6), [], []
    for file in "ab":
        lengths = [draw.randrange(12) for _ in range(60)]
        tokens = [x for n in lengths for x in [*draw.choices(range(9), k=n), 9]] + [1, 2]
        expected += [(file, i, n) for i, n in enumerate([*lengths, 2])]
        cuts = sorted({0, len(tokens), *draw.sample(range(len(tokens)), 40)})
        rows += [(file, i, bytearray(np.array(tokens[a:b], "<u2").tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    blocks = spark.createDataFrame([*rows, ("c", 0, None)], "file string, block long, tokens binary")
    found = sorted(document_lengths(blocks, 9).collect())
    assert [(r.file, r.document, r.n_tokens) for r in found] == expected
    assert all(b.start == a.start + a.n_tokens + 1 for a, b in zip(found, found[1:]) if a.file == b.file)


def test_merged_runs_are_sorted_and_know_shared_prefixes():
    draw = random.Random(7)
    runs = [sorted(bytes(draw.choices(b"ab", k=draw.randrange(1, 12))) for _ in range(draw.randrange(1, 40))) for _ in range(7)]
    coded = [[(c := shared_prefix(before, own, 0), own[c:]) for before, own in zip([b"", *run], run)] for run in runs]
    run, at, shared = merge_runs(coded)
    merged = [runs[i][j] for i, j in zip(run, at)]
    assert merged == sorted(x for r in runs for x in r)
    assert shared[1:] == [shared_prefix(a, b, 0) for a, b in zip(merged, merged[1:])]


def test_repeated_strings_are_removed_but_for_the_first(spark, odd_texts, no_texts):
    draw = random.Random(8)
    bases = ["".join(draw.choices(["ab", "cd ", "x", "hello ", "é"], k=200)) for _ in range(6)]
    texts = []
    for i in range(80):
        a = draw.randrange(200)
        texts.append((i, draw.choice(bases)[a : a + draw.randrange(60, 400)] + draw.choice(bases)[a : a + 150]))
    texts += [(80, "a" * 500), (81, "ab" * 300), (82, None), (83, "a" * 99), (84, bases[0]), (85, bases[0])]
    seen, expected = set(), {}
    for doc_id, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        expected[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(data, gone) if not g))
    found = remove_repeated_text(spark.createDataFrame(texts, "doc_id long, text string"), bucket_bytes=4096).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert remove_repeated_text(odd_texts).count() == len(ODD_TEXTS)
    assert remove_repeated_text(no_texts).count() == 0


def plain_leaks(items: list[tuple], text: str, min_score: float, min_overlap: float) -> dict:
    """Items of up to 64 words in a text, each passage scored against each item."""
    parts = [(i, re.findall(r"\w+", t.lower())) for i, t in items]
    held = Counter(w for _, words in parts for w in set(words))
    mean = sum(len(words) for _, words in parts) / len(parts)

    def weight(w, words):
        often = words.count(w)
        return math.log1p((len(parts) - held[w] + 0.5) / (held[w] + 0.5)) * often * 2.2 / (often + 1.2 * (0.25 + 0.75 * len(words) / mean))

    words, found = re.findall(r"\w+", text.lower()), {}
    for start in range(0, len(words), 64):
        passage = words[start : start + 128]
        pairs = set(zip(passage, passage[1:]))
        for i, item in parts:
            score = sum(weight(w, item) for w in set(item) & set(passage)) / sum(weight(w, item) for w in set(item))
            halves = [set(zip(h, h[1:])) for h in (item[: (len(item) + 1) // 2], item[(len(item) + 1) // 2 :])]
            if score >= min_score and all(len(h & pairs) >= min_overlap * len(h) for h in halves):
                found[i] = max(score, found.get(i, 0))
    return found


@pytest.mark.parametrize("summed", [decontamination.SUMMED, 500])
def test_leaks_equal_a_score_of_all_passages_and_items(monkeypatch, summed):
    monkeypatch.setattr(decontamination, "SUMMED", summed)
    draw = random.Random(9)
    items = [(i, " ".join(draw.choices(WORDS, weights=range(400, 0, -1), k=draw.randrange(6, 60)))) for i in range(150)]
    texts = []
    for _ in range(60):
        words = draw.choices(WORDS, weights=range(400, 0, -1), k=draw.randrange(0, 500))
        for _ in range(draw.randrange(3)):
            leak = [w if draw.random() < 0.85 else "x" for w in draw.choice(items)[1].split()]
            words[(at := draw.randrange(len(words) + 1)) : at] = leak
        texts.append(" ".join(words))
    index = decontamination.build_index([i for i, _ in items], pa.array([t for _, t in items]))
    found = decontamination.search(index, pa.array(texts), 0.6, 0.6)
    expected = [plain_leaks(items, t, 0.6, 0.6) for t in texts]
    assert sum(map(len, expected)) > 20
    assert [{i: round(s, 6) for i, s in f.items()} for f in found] == [{i: round(s, 6) for i, s in e.items()} for e in expected]
