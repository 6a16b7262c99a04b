"""Phrases and their scores against a plain count over all texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rangekit.llm import collocations as module
from rangekit.llm.collocations import collocations, count_leads, document_collocations, frequent_phrases, route_phrases


def plain_collocations(rows, least: int, most: int) -> list[tuple]:
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                counts.update((lang, *words[i:j]) for j in range(i + 1, min(len(words), i + 5) + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i:j]) for p, a in candidates.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    rows = []
    for p, a in candidates.items():
        if p not in inside:
            lang, n = p[0], total[p[0]]
            score, k = min((1000 * a * n // (counts[p[: k + 1]] * counts[(lang, *p[k + 1 :])]), k) for k in range(1, len(p) - 1))
            rows.append((lang, -score, -a, " ".join(p[1:]), counts[p[: k + 1]], counts[(lang, *p[k + 1 :])], n))
    ranks, out = Counter(), []
    for lang, score, a, phrase, left, right, n in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3].encode())):
        ranks[lang] += 1
        if ranks[lang] <= most:
            out.append((lang, ranks[lang], phrase, -a, left, right, n, -score))
    return out


def made_up_texts() -> list[tuple]:
    """Made-up texts with set phrases, hot pairs, odd white space, long runs of one word and rows without text or language."""
    draw, rows = random.Random(3), [(None, "en"), ("", None), (" \t\n", "en"), ("a " * 3000, "en"), ("...", "xx")]
    common = [f"w{i}" for i in range(30)]
    for i in range(400):
        words = draw.choices(common, weights=range(30, 0, -1), k=draw.randrange(60))
        for at in range(0, len(words), 9):
            words[at:at] = draw.choice([["New", "york", "CITY"], ["of", "the"], ["of", "the", draw.choice(common)], ["É", "\U0001f600"], []])
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\n"]) for w in words)
        rows.append((text, draw.choice(["en", "en", "fr", None])))
    return rows + rows[:50]


@pytest.mark.parametrize("looked_up", [module.LOOKED_UP, 0])
def test_collocations_equal_a_plain_count(spark, monkeypatch, looked_up):
    monkeypatch.setattr(module, "LOOKED_UP", looked_up)
    rows = made_up_texts()
    found = collocations(spark.createDataFrame(rows, "text string, lang string").repartition(4), 7, 40).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 7, 40)


def test_each_pair_is_looked_up_once(monkeypatch):
    texts = pa.RecordBatch.from_pydict({"text": ["the cat of the house of the cat"] * 50, "lang": ["en"] * 50})
    (leads,) = count_leads(iter([texts]))
    known, looked_up = np.sort(leads["lead"].to_numpy().view(np.uint64)), []
    isin = module._isin
    monkeypatch.setattr(module, "_isin", lambda values, ordered: looked_up.append(len(values) if ordered is known else 0) or isin(values, ordered))
    (rows,) = route_phrases(known, known[:0])(iter([texts]))
    assert sum(looked_up) == 7 * 50 + 4  # every place of a pair, and each different word
    assert {tuple(r.values()) for r in rows.select(["depth", "phrase", "many"]).to_pylist()} >= {(0, b"", 400), (1, b"the", 150), (2, b"the cat of the house", 50), (2, b"the cat", 50)}


def test_rows_are_sent_with_the_number_of_their_task_only(spark):
    plan = frequent_phrases(spark.createDataFrame(made_up_texts(), "text string, lang string"), 7)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"AS task#\d+, lang#\d+, depth#\d+, phrase#\d+, many#\d+L\]", plan)


def test_collocations_of_documents(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("text", "lang").collect()]
    assert sorted(map(tuple, document_collocations(spark, small).collect())) == plain_collocations(rows, 100, 2000)


def test_no_texts_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string, score string")).count() == 0
