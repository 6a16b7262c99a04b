"""Online packing against the given tokenizer, and its bounds on padding and cuts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from rangekit.llm.online_packing import OpenWindows, pack_online, packed_documents
from rangekit.llm.packing import TOKENIZER_FILE
from rangekit.llm.tokens import END_OF_TEXT
from tests.llm.conftest import ODD_TEXTS


def sequences_of(pieces) -> dict:
    """Lengths of the sequences, after checking that their pieces leave no hole."""
    found = defaultdict(list)
    for r in pieces:
        found[r.sequence_id].append((r.offset, r.length))
    for placed in found.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
    return {k: sum(length for _, length in v) for k, v in found.items()}


def check_no_padding(lengths: dict, capacity: int) -> None:
    short = [n for n in lengths.values() if n != capacity]
    assert len(set(short)) == len(short) and all(0 < n < capacity and n & (n - 1) == 0 for n in short)


def test_windows_leave_full_and_stay_bounded():
    draw, windows, filled = random.Random(5), OpenWindows(64, 4), defaultdict(int)
    for tokens in draw.choices(range(1, 200), k=2000):
        at = 0
        for start, length, window, offset in windows.place(tokens):
            assert start == at and filled[window] == offset
            filled[window] += length
            at += length
        assert at == tokens and len(windows.room) <= 4
    assert {w: 64 - n for w, n in filled.items() if n < 64} == {w: room for room, w in windows.room}


def test_pieces_hold_all_identifiers_in_order(spark):
    """The texts are made up, some to share the end mark with the row after them."""
    draw = random.Random(6)
    texts = [t for _, t in ODD_TEXTS] + ["it ends <|endof", "text|> it starts", END_OF_TEXT * 2 + "x"]
    texts += [" ".join(draw.choices(["some", "words", "Étude", "\n", "42"], k=draw.randrange(400))) for _ in range(120)]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, offset string").repartition(5)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = pack_online(rows, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), 64, 1, windows=3).collect()
    check_no_padding(sequences_of(found), 64)
    pieces = defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist() and own[0].doc_tokens == len(ids)


def test_no_texts_make_no_sequences(spark, no_texts):
    assert pack_online(no_texts, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).count() == 0


def test_all_documents_are_packed_without_padding(spark, small):
    found = packed_documents(spark, small).collect()
    check_no_padding(sequences_of(found), 2048)
    assert len({r.doc_id for r in found}) == spark.read.parquet(f"{small}/documents.parquet").count()
    assert len(found) < 3 * len({r.doc_id for r in found})
