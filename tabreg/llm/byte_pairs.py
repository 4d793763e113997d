"""Byte-pair encoding of whole texts, and decoding.

Texts are split into words by the kind of their characters, as NumPy does for a few megabytes
at once. Only words that a worker hasn't met yet are encoded. Short ones are encoded together:
each is a row of parts (at first its bytes) beside the ranks of neighbouring parts. The lowest
rank of a row is looked for, its boundary deleted, and the two ranks beside it refreshed, until
no pair of parts in any row can be merged. Long words keep their pairs in a heap instead, as a
row would be scanned too often.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.texthash import Texts, range_hash, texts_of

TOKENIZER_FILE = "byte_bpe_50k.json"
SHORT_WORD = 48
_NO_RANK = np.iinfo(np.int64).max
_CACHE_WORDS = 300_000
_LONG_TEXT = 1 << 21
_ROWS = 1000
_LETTER, _DIGIT, _SPACE, _SIGN = range(4)
#: Endings that are words of their own after an apostrophe.
_ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary file: itself if it can be printed,
    else the next one from U+0100 on."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printed else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Letter, digit, white space or sign, for every code point."""
    kinds = np.full(0x110000, _SIGN, np.uint8)
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_DIGIT, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, characters):
            kinds[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    return kinds


def word_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which of the code points ``points`` begin a word; ``first`` marks the beginnings of texts.

    A word is a run of letters, digits or signs, with one blank before it if there is one, or the
    white space before that. An apostrophe and an ending such as ``'ll`` are one word."""
    kind = _kinds()[points]
    if not len(points):
        return first
    before, blank = np.roll(kind, 1), np.roll(points == 32, 1)
    followed = np.append(~first[1:] & (kind[1:] != _SPACE), False)
    start = first | np.where(kind == _SPACE, (before != _SPACE) | followed, (before != kind) & ~blank)
    quotes = np.flatnonzero(start & (points == 39))
    padded = np.concatenate([np.where(first, 0, points), [0, 0]])
    ends_text = np.concatenate([first, [True, True, True]])
    for ending in _ENDINGS:
        found = quotes
        for k, letter in enumerate(ending, 1):
            found = found[(found + k < len(points))]
            found = found[(padded[found + k] == ord(letter)) & ~ends_text[found + k]]
        for k in range(1, len(ending) + 1):
            start[found + k] = False
        after = found + len(ending) + 1
        start[after[after < len(points)]] = True
    return start


class BytePairEncoder:
    """The vocabulary of one tokenizer file, and the words encoded so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary = content["model"]["vocab"]
        letters = byte_letters()
        byte_of = {letter: b for b, letter in enumerate(letters)}
        self.byte_ids = np.array([vocabulary[letter] for letter in letters])
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"]]
        names = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs])
        order = np.argsort(names)
        self.pairs, self.ranks = names[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        self.special = {token["content"].encode(): token["id"] for token in content["added_tokens"]}
        tokens = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        tokens.update((i, token) for token, i in self.special.items())
        size = max(tokens) + 1
        # One more, empty entry stands for ids that the vocabulary doesn't have.
        self.token_bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(size)), np.uint8)
        self.token_sizes = np.array([len(tokens.get(i, b"")) for i in range(size + 1)])
        self.token_ends = np.cumsum(self.token_sizes)
        self.known: dict[int, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbouring parts; parts below 0 are none."""
        names = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, names), len(self.pairs) - 1)
        return np.where((self.pairs[at] == names) & (left >= 0) & (right >= 0), self.ranks[at], _NO_RANK)

    def encode_short(self, words: list[bytes]) -> list[bytes]:
        """Ids of all ``words``, each as unsigned 32-bit little-endian integers."""
        if not words:
            return []
        sizes = np.array([len(w) for w in words])
        width = int(sizes.max()) + 1
        parts = np.full((len(words), width), -1, np.int64)
        inside = np.arange(width) < sizes[:, None]
        parts[inside] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.full((len(words), width), _NO_RANK)
        ranks[:, :-1] = self._ranks(parts[:, :-1], parts[:, 1:])
        place, live = np.arange(width - 1), np.arange(len(words))
        while True:
            lowest = ranks[live].argmin(1)
            rank = ranks[live, lowest]
            live, lowest, rank = live[rank < _NO_RANK], lowest[rank < _NO_RANK], rank[rank < _NO_RANK]
            if not len(live):
                break
            # Delete the boundary: what lies behind it moves up by one place.
            moved = place + (place > lowest[:, None])
            parts[live, :-1] = np.take_along_axis(parts[live], moved, 1)
            parts[live, lowest] = self.merged[rank]
            ranks[live, :-1] = np.take_along_axis(ranks[live], moved, 1)
            ranks[live, lowest] = self._ranks(parts[live, lowest], parts[live, lowest + 1])
            inner = lowest > 0
            row, at = live[inner], lowest[inner]
            ranks[row, at - 1] = self._ranks(parts[row, at - 1], parts[row, at])
        raw = parts[parts >= 0].astype("<u4").tobytes()
        ends = np.cumsum((parts >= 0).sum(1)) * 4
        return [raw[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def encode_long(self, word: bytes) -> bytes:
        """The same for one word of any length, in a time of about its length."""
        parts = self.byte_ids[np.frombuffer(word, np.uint8)]
        ranks = self._ranks(parts[:-1], parts[1:])
        waiting = [(int(ranks[i]), int(i)) for i in np.flatnonzero(ranks < _NO_RANK)]
        heapq.heapify(waiting)
        ids, after, before = parts.tolist(), list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        rank_at = ranks.tolist()
        while waiting:
            rank, i = heapq.heappop(waiting)
            if i >= len(rank_at) or rank_at[i] != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = int(self.merged[rank]), -1, after[gone]
            if gone < len(rank_at):
                rank_at[gone] = -1
            if after[i] < len(ids):
                before[after[i]] = i
            else:
                rank_at[i] = -1
            for left in (before[i], i):
                if left >= 0 and after[left] < len(ids):
                    new = int(self._ranks(np.array([ids[left]]), np.array([ids[after[left]]]))[0])
                    rank_at[left] = new
                    if new < _NO_RANK:
                        heapq.heappush(waiting, (new, left))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def _ids_of_words(self, texts: Texts, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a run of texts, and the number of ids of each word."""
        which, names = pd.factorize(range_hash(texts.prefix(), start, end))
        if len(self.known) > _CACHE_WORDS:
            self.known.clear()
        names = names.tolist()
        new = np.array([name not in self.known for name in names], bool)
        if new.any():
            example = np.zeros(len(names), np.int64)
            example[which[::-1]] = np.arange(len(which))[::-1]
            raw = texts.data.tobytes()
            words = {names[i]: raw[start[example[i]]:end[example[i]]] for i in np.flatnonzero(new)}
            for name, word in words.items():
                if word in self.special:
                    self.known[name] = np.array([self.special[word]], "<u4").tobytes()
                elif len(word) > SHORT_WORD:
                    self.known[name] = self.encode_long(word)
            short = sorted((w for w in words.items() if w[0] not in self.known), key=lambda w: len(w[1]))
            for at in range(0, len(short), 4096):
                part = short[at:at + 4096]
                self.known.update(zip((name for name, _ in part), self.encode_short([word for _, word in part])))
        found = [self.known[name] for name in names]
        pool, sizes = np.frombuffer(b"".join(found), "<u4"), np.array([len(ids) // 4 for ids in found], np.int64)
        return _joined(pool, np.cumsum(sizes), sizes, which), sizes[which]

    def _special_in(self, raw: bytes, text_ends: np.ndarray) -> np.ndarray:
        """Start and end of each special token that lies within one text."""
        names = b"|".join(map(re.escape, self.special))
        found = np.array([m.span() for m in re.finditer(names, raw)] if names else [], np.int64).reshape(-1, 2)
        return found[found[:, 1] <= text_ends[np.searchsorted(text_ends, found[:, 0], "right")]]

    def encode(self, column: pa.Array) -> list[bytes]:
        """Ids of each text, as unsigned 32-bit little-endian integers."""
        out = [b""] * len(column)
        for texts in _in_parts(column):
            raw = texts.data.tobytes()
            first = np.zeros(len(raw) + 1, bool)
            first[texts.starts] = True
            special = self._special_in(raw, texts.ends)
            first[special.ravel()] = True
            begins = np.flatnonzero((texts.data & 0xC0) != 0x80)
            points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
            start = begins[word_starts(points, first[begins])]
            inside = np.searchsorted(special[:, 0], start) > np.searchsorted(special[:, 1], start, "right")
            start = start[~inside]
            ids, sizes = self._ids_of_words(texts, start, np.append(start[1:], len(raw)))
            before = np.concatenate([[0], np.cumsum(sizes)])
            cuts = before[np.searchsorted(start, np.append(texts.starts, len(raw)))] * 4
            flat = ids.astype("<u4").tobytes()
            for row, a, b in zip(range(texts.first, texts.first + len(texts.starts)), cuts.tolist(), cuts[1:].tolist()):
                out[row] = out[row] + flat[a:b] if out[row] else flat[a:b]
        return out

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``. Ids that the vocabulary doesn't have are left out; bytes that are
        no text become U+FFFD."""
        which = np.minimum(np.frombuffer(ids, "<u4"), len(self.token_ends) - 1)
        parts = (which[at:at + _LONG_TEXT] for at in range(0, len(which), _LONG_TEXT))
        return b"".join(_joined(self.token_bytes, self.token_ends, self.token_sizes, part).tobytes()
                        for part in parts).decode("utf-8", "replace")


def _joined(pool: np.ndarray, ends: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The entries ``which`` of ``pool`` one after the other; entries have their own sizes."""
    size = sizes[which]
    after = np.cumsum(size)
    return pool[np.repeat(ends[which] - after, size) + np.arange(after[-1] if len(after) else 0)]


def _in_parts(column: pa.Array) -> Iterator[Texts]:
    """Runs of whole texts, and long texts in parts. These end before a blank that follows a
    visible ASCII character, where a word begins whatever stands around it."""
    for texts in texts_of(column):
        data, at = texts.data, 0
        if len(data) > _LONG_TEXT and len(texts.starts) == 1:
            blanks = np.flatnonzero((data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)) + 1
            while (k := np.searchsorted(blanks, at + _LONG_TEXT)) < len(blanks):
                yield Texts(texts.first, data[at:blanks[k]], np.array([0]), np.array([blanks[k] - at]))
                at = blanks[k]
            texts = Texts(texts.first, data[at:], np.array([0]), np.array([len(data) - at]))
        yield texts


@lru_cache(maxsize=1)
def _encoder(path: str) -> BytePairEncoder:
    """One per Python worker, so that later tasks start with the words of earlier ones."""
    return BytePairEncoder(path)


def _vocabulary(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encode(docs: DataFrame, tokenizer_dir: str | None = None, decoded: bool = False) -> DataFrame:
    """The token ids of each text of ``docs`` (``doc_id``, ``text``): ``doc_id`` and ``ids``, which
    holds unsigned 32-bit little-endian integers; with ``decoded`` also the text that the ids give, as
    ``text``, without a second trip to Python.

    ``tokenizer_dir`` holds the vocabulary file and defaults to the setting TOKENIZER_DIR; executors
    read it too. A special token's name in a text becomes that token. A null or empty text has no
    ids. Every row is encoded for itself, repeated rows and null ids as well. Other columns are
    ignored. No rows give no rows."""
    path = _vocabulary(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                ids = _encoder(path).encode(part.column("text"))
                columns = {"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.binary())}
                if decoded:
                    columns["text"] = pa.array(map(_encoder(path).decode, ids), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, ids binary" + (", text string" if decoded else "")))


def decode(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` of the ids, for the rows of ``encoded`` (``doc_id``,
    ``ids`` as ``encode`` returns them). Null ids give an empty text, unknown ones are left out, and
    bytes that are no text become U+FFFD."""
    path = _vocabulary(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([_encoder(path).decode(ids or b"") for ids in batch.column("ids").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
