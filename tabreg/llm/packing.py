"""Token packing: all documents laid end to end and cut into sequences of equal length.

The first pass encodes every text once and writes the ids with each document's place in
its partition. The totals of the partitions (one row each) give every partition its
global offset by a prefix sum. The second pass then cuts each document at the multiples
of the sequence length, without a shuffle; only the very last sequence isn't full.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.store import written
from tabreg.llm.texthash import Texts, mix, range_hash, texts_of

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
_LETTERS = "a-zªµºß-öø-ž"
_KINDS = {kind: re.compile(f"[{signs}]") for kind, signs in enumerate((" \t\n\r", _LETTERS, "0-9²³¹¼-¾"))}
_SPACE, _LETTER, _DIGIT, _SIGN, _ODD = range(5)
#: Texts with other characters (or with the tokenizer's special strings) go to it whole.
_PLAIN = re.compile("[\t\n\r -~¡-įıĴ-ž]")
_ENDINGS = [(b"s",), (b"t",), (b"m",), (b"d",), (b"r", b"e"), (b"v", b"e"), (b"l", b"l")]
_CACHE_WORDS = 1_000_000


def _character_table() -> tuple[np.ndarray, np.ndarray]:
    """Kind and lower case of all code points of up to two bytes."""
    kind, lower = np.full(0x800, _ODD, np.uint8), np.arange(0x800)
    for i in filter(lambda i: _PLAIN.fullmatch(chr(i)), range(0x180)):
        lower[i] = ord(chr(i).lower())
        kind[i] = next((k for k, signs in _KINDS.items() if signs.fullmatch(chr(lower[i]))), _SIGN)
    return kind, lower


_KIND, _LOWER = _character_table()


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased bytes, starts and ends of all words, and the texts that aren't plain, whose
    words are left out. A word is a run of letters, a digit, an ending such as 's, or a run of signs."""
    size = len(texts.data)
    data = np.append(texts.data, np.zeros(3, np.uint8))
    kind = _KIND[data]
    wide = np.flatnonzero(data >= 0xC0)
    code = np.where(data[wide] < 0xE0, (data[wide] & 0x1F).astype(np.int64) << 6 | data[wide + 1] & 0x3F, 0x7FF)
    kind[wide] = kind[wide + 1] = _KIND[code]
    is_odd = np.flatnonzero((kind[:size] == _ODD) & (data[:size] & 0xC0 != 0x80) | (data[:size] == 60) & (data[1:size + 1] == 124))
    odd = np.unique(np.searchsorted(texts.starts, is_odd, "right") - 1)
    for i in odd.tolist():
        kind[texts.starts[i]:texts.ends[i]] = _SPACE
    data = np.where(data < 0x80, _LOWER[data], data).astype(np.uint8)
    two = _KIND[code] != _ODD
    wide, code = wide[two], _LOWER[code[two]]
    data[wide], data[wide + 1] = 0xC0 | code >> 6, 0x80 | code & 0x3F

    border = np.zeros(size + 3, bool)
    border[texts.starts] = border[size:] = True
    cut = border | (kind == _DIGIT) & (data & 0xC0 != 0x80)
    cut[1:] |= kind[1:] != kind[:-1]
    quote = np.flatnonzero(cut[:size] & (data[:size] == 39) & (kind[1:size + 1] == _LETTER) & ~border[1:size + 1])
    for ending in _ENDINGS:
        length, fits = len(ending), np.ones(len(quote), bool)
        for k, letter in enumerate(ending, 1):
            fits &= (data[quote + k] == ord(letter)) & ~border[quote + k]
        cut[quote[fits] + 1] = False
        cut[quote[fits] + length + 1] = True
    cuts = np.flatnonzero(cut[:size + 1])
    start, end = cuts[:-1], cuts[1:]
    is_word = kind[start] != _SPACE
    return data[:size], start[is_word], end[is_word], odd


class WordEncoder:
    """Encodes texts with a word-level BPE, each distinct word once.

    Its words never span white space or a change between letters, digits and signs, so
    the ids of a text are those of its words in turn. The words of a whole run of texts are
    looked up at once, by their hashes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        if size > 1 << 16:
            raise ValueError(f"{path} has {size} ids; packed ids are kept in 16 bits")
        self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self._forget()

    def _forget(self) -> None:
        """Known words by hash, and where the ids of each lie in ``ids``."""
        self.names, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint16)
        self.begin = self.size = np.zeros(0, np.int64)

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint16)

    def _learn(self, names: np.ndarray, words: list[str]) -> None:
        ids, sizes = [self.ids], []
        for at in range(0, len(words), 2000):
            part = words[at:at + 2000]
            found = self._whole(" ".join(part))
            ends = np.flatnonzero(self.ends_word[found]) + 1
            if len(ends) == len(part):
                ids.append(found)
                sizes.append(np.diff(ends, prepend=0))
            else:
                each = [self._whole(w) for w in part]
                ids += each
                sizes.append(np.array([len(x) for x in each]))
        size = np.concatenate(sizes)
        begin = len(self.ids) + np.cumsum(size) - size
        place = np.searchsorted(self.names, names)
        self.names, self.begin, self.size = (np.insert(old, place, new) for old, new in (
            (self.names, names), (self.begin, begin), (self.size, size)))
        self.ids = np.concatenate(ids)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and the number of ids of each text."""
        if len(self.names) > _CACHE_WORDS:
            self._forget()
        data, start, end, odd = _words(texts)
        names = mix(range_hash(Texts(0, data, texts.starts, texts.ends).prefix(), start, end))
        spot = np.searchsorted(self.names, names)
        new = np.flatnonzero(np.append(self.names, np.uint64(0))[spot] != names) if len(self.names) else np.arange(len(names))
        if len(new):
            fresh, first = np.unique(names[new], return_index=True)
            first = new[first]
            self._learn(fresh, [data[a:b].tobytes().decode() for a, b in zip(start[first].tolist(), end[first].tolist())])
            spot = np.searchsorted(self.names, names)
        # A text that isn't plain counts as one word.
        whole = [self._whole(texts.data[texts.starts[i]:texts.ends[i]].tobytes().decode()) for i in odd.tolist()]
        sizes = np.array([len(x) for x in whole], np.int64)
        at = np.searchsorted(start, texts.starts)
        begin = np.insert(self.begin[spot], at[odd], len(self.ids) + np.cumsum(sizes) - sizes)
        size = np.insert(self.size[spot], at[odd], sizes)
        words = np.diff(at, append=len(start))
        words[odd] = 1
        before = np.append(0, np.cumsum(size))
        ids = np.concatenate([self.ids, *whole])[np.repeat(begin - before[:-1], size) + np.arange(before[-1])]
        return ids, np.diff(before[np.append(0, np.cumsum(words))])


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One per Python worker, so that later tasks start with the words of earlier ones."""
    return WordEncoder(path)


def _encoded(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, total = _encoder(path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in texts_of(batch.column("text")):
                ids, sizes = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                ends = np.cumsum(sizes + 1)
                raw = pa.Array.from_buffers(pa.large_binary(), len(sizes), [
                    None, pa.py_buffer(np.append(0, 2 * ends).astype(np.int64)), pa.py_buffer(ids.astype("<u2"))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(sizes)), pa.array(np.full(len(sizes), part, np.int32)),
                     pa.array(total + ends - sizes - 1), pa.array(sizes + 1), raw.cast(pa.binary())],
                    names=["doc_id", "part", "before", "doc_tokens", "ids"])
                total += int(ends[-1])

    return run


_PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]


def _cut(offsets, length: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_of = offsets.value
        for batch in batches:
            rows = []
            columns = (batch.column(i) for i in range(5))
            for doc, part, before, tokens, ids in zip(*(c.to_pylist() for c in columns)):
                ids, at, begin = np.frombuffer(ids, np.uint16).astype(np.uint32), 0, start_of[part] + before
                while at < tokens:
                    sequence, offset = divmod(begin + at, length)
                    size = min(length - offset, tokens - at)
                    piece = ids[at:at + size]
                    rows.append((doc, at, size, zlib.crc32(piece), tokens, sequence, offset,
                                 piece.tobytes() if with_ids else None))
                    at += size
            columns = list(zip(*rows)) or [[]] * 8
            kinds = [pa.int64()] * 7 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=_PIECE_COLUMNS)

    return run


def pack(docs: DataFrame, tokenizer_dir: str | None = None, length: int = 4096, end_id: int = END_ID,
         with_ids: bool = True) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of ``length`` tokens.

    A document is the ids of its text, then ``end_id``. ``tokenizer_dir`` holds the
    vocabulary file and defaults to the setting TOKENIZER_DIR; executors read it too.
    Returns per piece ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` (the piece's place in the
    sequence, gapless from 0) and, unless ``with_ids`` is false, the ``ids`` as unsigned 32-bit little-endian integers.

    A null or empty text is ``end_id`` alone. Every row is packed for itself, so repeated
    rows or ids (null as well) each get their pieces. Other columns are ignored. No rows
    give no rows."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    spark = docs.sparkSession
    encoded = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _encoded(path, end_id), "doc_id long, part int, before long, doc_tokens long, ids binary"), "tokens")
    totals = sorted(encoded.groupBy("part").agg(F.sum("doc_tokens").alias("n")).collect())  # a row per partition
    starts = dict(zip((r.part for r in totals), accumulate((r.n for r in totals), initial=0)))
    pieces = encoded.mapInArrow(_cut(spark.sparkContext.broadcast(starts), length, with_ids),
                                "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                "sequence_id long, offset long, ids binary")
    return pieces if with_ids else pieces.drop("ids")
