"""Token identifiers of whole Arrow string columns; a word that came up before is looked up, not encoded again.

Byte-level BPE with the usual split pattern never merges across a blank before a printable character, nor across
the end of a word. Texts are cut there, and the pieces are looked up by a 64-bit hash.
"""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from rangekit.llm.words import hash_spans, string_buffers

#: Bytes after a blank that can start a piece: visible ASCII, and the first byte of U+00C0 to U+00FF.
_STARTS = np.array([0x21 <= i < 0x7F or i == 0xC3 for i in range(256)])
_LETTER = np.array([i < 128 and chr(i).isalpha() for i in range(256)])
_OTHER = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])
_BLANK = 0x20
#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    new = np.zeros(len(data) + 1, bool)
    new[:-2] = (data[:-1] == _BLANK) & _STARTS[data[1:]]
    new[1:-1] |= _LETTER[data[:-1]] & _OTHER[data[1:]]
    new[offsets] = True
    raw, mark = data.tobytes(), END_OF_TEXT.encode()
    at = raw.find(mark)
    while at >= 0:
        end = at + len(mark)
        if np.searchsorted(offsets, at, "right") < np.searchsorted(offsets, end):  # it runs on into the next row
            end = at + 1
        else:
            new[at], new[at + 1 : end], new[end] = True, False, True
        at = raw.find(mark, end)
    return np.flatnonzero(new[:-1])


class WordTokenizer:
    """Encodes columns with the byte-level BPE whose merge ranks are in the file at `path`.

    Nothing is added to a text; the string END_OF_TEXT in it becomes the first free identifier. Known pieces stand in a table of 2^`bits` places, where a new one takes the place of
    an old one; the table starts anew when the identifiers it refers to exceed eight a place.
    """

    def __init__(self, path: str, bits: int = 21) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.shift, self.places = np.uint64(64 - bits), 1 << bits
        self.forget()

    def forget(self) -> None:
        self.hashes, self.first, self.count = np.zeros(self.places, np.uint64), np.zeros(self.places, np.int64), np.zeros(self.places, np.int64)
        self.ids, self.used = np.zeros(self.places, np.uint32), 0

    def learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the identifiers of each piece begin in `ids`, and how many they are."""
        encode = self.encoding.encode_ordinary
        made = [encode(x) if x != END_OF_TEXT else [self.encoding.n_vocab] for x in pieces]
        count = np.fromiter(map(len, made), np.int64, len(made))
        first = self.used + np.cumsum(count) - count
        self.used += int(count.sum())
        if self.used > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(self.used, np.uint32)])
        self.ids[first[0] : self.used] = np.fromiter((i for x in made for i in x), np.uint32, self.used - int(first[0]))
        return first, count

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Identifiers of all rows, one after the other, and where each row's begin; null counts as empty."""
        data, offsets = string_buffers(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if self.used > 8 * self.places:
            self.forget()
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = hash_spans(data, starts, ends, fold=False)
        place = (hashes >> self.shift).astype(np.int64)
        first, count = self.first[place], self.count[place]
        missing = np.flatnonzero(self.hashes[place] != hashes)
        if len(missing):
            distinct, where, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            where, raw = missing[where], data.tobytes()
            new_first, new_count = self.learn([raw[a:b].decode() for a, b in zip(starts[where].tolist(), ends[where].tolist())])
            first[missing], count[missing] = new_first[inverse], new_count[inverse]
            put = place[where]
            self.hashes[put], self.first[put], self.count[put] = distinct, new_first, new_count
        bounds = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], count)]
        return ids, bounds[np.searchsorted(starts, offsets)]


@cache
def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each file in a Python process, so that later tasks find the words of earlier ones."""
    return WordTokenizer(path)
