"""Scores of texts by cross-entropy difference between two word-pair language models.

The background model counts all texts, the target model those that are marked as examples of
what is wanted. Both share one vocabulary: all words that occur a few times in the corpus. Any
rarer word is replaced by its shape (such as capitals, then signs). A text's score is its loss
per token under the background model minus that under the target model; a text that resembles
the target scores higher.

No task needs the vocabulary or the table of pairs, which grow with the corpus. Texts are read
in chunks of a few megabytes. A chunk asks once for each different word or pair that it holds,
in blocks by ranges of their hashes; each range is added up over all chunks, and the sums go
back to the chunks that asked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.store import written
from tabreg.llm.texthash import BASE, Texts, mix, range_hash, texts_of, words_of

WORD_COUNT = 5
WORD_SHARE = 1e-4  # enough in a small corpus, where it is less than WORD_COUNT
PAIR_WEIGHT = 0.7
CHUNK_BYTES = 4 << 20
RANGE_TOKENS = 2_000_000
_SHAPES = 1000
_SHAPE_BITS = 10
_EDGE = _SHAPES
_KIND = np.full(256, 4, np.uint8)
_KIND[97:123] = _KIND[128:] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3


def _shapes(texts: Texts, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A number for the sequence of kinds of characters in each word, runs taken as one."""
    kind = _KIND[texts.data]
    new = np.ones(len(kind), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[start] = True
    before = np.concatenate([[0], np.cumsum(new)])
    runs = Texts(0, kind[new], texts.starts, texts.ends)
    return (mix(range_hash(runs.prefix(), before[start], before[end])) % np.uint64(_SHAPES)).astype(np.int64)


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The names of all words with an edge before each text and after the last one, and the
    number of words of each text, its edge included. A name's lowest bits are the word's shape."""
    start, end, at = words_of(texts)
    names = mix(range_hash(texts.prefix(), start, end)).view(np.int64) >> _SHAPE_BITS << _SHAPE_BITS
    return np.insert(names | _shapes(texts, start, end), at, _EDGE), np.diff(at) + 1


def _pack(x: np.ndarray) -> bytes:
    """Whole numbers in few bytes: first the lowest byte of each, then the next ones."""
    return zstandard.compress(x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes(), 1)


def _unpack(x: bytes, kind: type = np.int64) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(x), np.uint8)
    return np.ascontiguousarray(data.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of texts as their different words and each token's place among these."""
    chunk = TaskContext.get().partitionId() << 40
    for batch in batches:
        for texts in texts_of(batch.column("text"), CHUNK_BYTES):
            tokens, sizes = _tokens(texts)
            words, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
            often = np.argsort(-counts, kind="stable")  # frequent words get small codes, which take few bytes
            ids = batch.column("doc_id").slice(texts.first, len(sizes))
            row = [chunk, ids.to_pylist(), sizes, _pack(np.diff(words[often], prepend=0)), _pack(np.argsort(often)[codes].astype(np.int32))]
            yield pa.RecordBatch.from_pylist([dict(zip(_CHUNK.names, row))], _CHUNK)
            chunk += 1


_CHUNK = pa.schema([("chunk", pa.int64()), *((c, pa.list_(pa.int64())) for c in ("doc_ids", "sizes")),
                    *((c, pa.binary()) for c in ("words", "codes"))])
_CHUNK_SQL = "chunk long, doc_ids array<long>, sizes array<long>, words binary, codes binary"
_ASKED = pa.schema([("range", pa.int64()), ("chunk", pa.int64()), *((c, pa.binary()) for c in ("names", "every", "wanted"))])
_ASKED_SQL = "range long, chunk long, names binary, every binary, wanted binary"
_SUMS = pa.schema([("range", pa.int64()), ("chunk", pa.int64()), ("every", pa.binary()), ("wanted", pa.binary()),
                   ("kept", pa.int64()), ("rare_every", pa.list_(pa.int64())), ("rare_wanted", pa.list_(pa.int64()))])
_SUMS_SQL = "range long, chunk long, every binary, wanted binary, kept long, rare_every array<long>, rare_wanted array<long>"


def _words(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """A chunk's different words, sorted, and each token's place among them."""
    words = np.cumsum(_unpack(row["words"]))
    order = np.argsort(words)
    return words[order], np.argsort(order)[_unpack(row["codes"], np.int32)]


def _in_target(row: dict) -> np.ndarray:
    """Whether each pair of a chunk lies in a text of the target."""
    wanted = np.zeros(len(row["sizes"]), bool)
    wanted[row["places"] or []] = True
    return np.repeat(wanted, row["sizes"])


def _questions(chunk: int, names: np.ndarray, spot: np.ndarray, is_target: np.ndarray, ranges: int) -> pa.Table:
    """A chunk's counts of each of its sorted ``names``, in blocks by ranges of the names."""
    counts = [np.bincount(x, minlength=len(names)) for x in (spot, spot[is_target])]
    cuts = np.array([-2**63 + i * 2**64 // ranges for i in range(1, ranges)], np.int64)
    bounds = [0, *np.searchsorted(names, cuts), len(names)]
    rows = [dict(zip(_ASKED.names, (i, chunk, _pack(np.diff(names[a:b], prepend=0)), *(_pack(c[a:b]) for c in counts))))
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
    return pa.Table.from_pylist(rows, _ASKED)


def _ask_for_words(ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, codes = _words(row)
                # The last edge starts no pair.
                yield from _questions(row["chunk"], words, codes[:-1], _in_target(row), ranges).to_batches()

    return run


def _add_up(least: float):
    """Sums over all chunks for one range of names, for each chunk in the order it asked. The first
    row also tells how many names occur ``least`` times, and the sums of rarer ones by shape."""

    def run(asked: pa.Table) -> pa.Table:
        names = [np.cumsum(_unpack(x)) for x in asked.column("names").to_pylist()]
        each, spot = np.unique(np.concatenate(names), return_inverse=True)
        sums = []
        for c in ("every", "wanted"):
            sums.append(np.zeros(len(each), np.int64))
            np.add.at(sums[-1], spot, np.concatenate([_unpack(x) for x in asked.column(c).to_pylist()]))
        is_rare = (sums[0] < least) & (each != _EDGE)
        rare = [np.zeros(_SHAPES, np.int64) for _ in sums]
        for total, s in zip(rare, sums):
            np.add.at(total, each[is_rare] & ((1 << _SHAPE_BITS) - 1), s[is_rare])
        ends = np.cumsum([len(x) for x in names])
        more = [(int((~is_rare).sum()), *rare)] + [(0, None, None)] * (len(names) - 1)
        rows = [(r, chunk, *(_pack(s[spot[end - len(x):end]]) for s in sums), *m) for r, chunk, x, end, m in zip(
            asked.column("range").to_pylist(), asked.column("chunk").to_pylist(), names, ends, more)]
        return pa.Table.from_pylist([dict(zip(_SUMS.names, row)) for row in rows], _SUMS)

    return run


def _answers(sums: pa.Table) -> np.ndarray:
    """Two rows, over all texts and over the target, with an entry for each name that a chunk asked for."""
    rows = sorted(sums.select(["range", "every", "wanted"]).to_pylist(), key=lambda r: r["range"])
    return np.stack([np.concatenate([_unpack(r[c]) for r in rows]) for c in ("every", "wanted")])


def _pairs(names: np.ndarray, codes: np.ndarray, every: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's tokens, rare words as their shapes, its different pairs, and the place of each pair
    among these. ``every``: how often each of ``names`` occurs."""
    is_rare = (every < least) & (names != _EDGE)
    tokens = np.where(is_rare, names & ((1 << _SHAPE_BITS) - 1), names)[codes]
    pairs = mix(mix(tokens[:-1].view(np.uint64)) * np.uint64(BASE) + tokens[1:].view(np.uint64)).view(np.int64)
    return tokens, *np.unique(pairs, return_inverse=True)


def _ask_for_pairs(least: float, ranges: int):
    def run(chunks: pa.Table, sums: pa.Table) -> pa.Table:
        row = chunks.to_pylist()[0]
        _, pairs, spot = _pairs(*_words(row), _answers(sums)[0], least)
        return _questions(row["chunk"], pairs, spot, _in_target(row), ranges)

    return run


def _losses(least: float, shapes: np.ndarray, sizes: tuple[int, int]):
    """Each text's mean losses. A part of the likelihood comes from a pair's second token alone."""

    def run(chunks: pa.Table, sums: pa.Table) -> pa.Table:
        row = chunks.to_pylist()[0]
        is_pair = sums.column("of_pairs").to_numpy()
        words, pair_sums = _answers(sums.filter(pa.array(~is_pair))), _answers(sums.filter(pa.array(is_pair)))
        names, codes = _words(row)
        tokens, _, spot = _pairs(names, codes, words[0], least)
        is_shape = (tokens >= 0) & (tokens < _SHAPES)
        n = np.array(row["sizes"])
        owner, out = np.repeat(np.arange(len(n)), n), []
        for word, pair, shape, size in zip(words, pair_sums, shapes, sizes):
            count = word[codes]
            count[is_shape] = shape[tokens[is_shape]]
            after = pair[spot] / np.maximum(count[:-1], 1)
            loss = -np.log(PAIR_WEIGHT * after + (1 - PAIR_WEIGHT) * (count[1:] + 1) / size)
            out.append(np.bincount(owner, loss, len(n)) / n)
        return pa.table([pa.array(row["doc_ids"], pa.int64()), pa.array(n), *map(pa.array, out)],
                        names=["doc_id", "n_tokens", "background_loss", "target_loss"])

    return run


def score_by_language_models(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Score each text of ``docs`` (``doc_id``, ``text``) by how much it resembles the texts whose
    ids are in ``wanted`` (``doc_id``).

    Returns per row ``doc_id``, ``n_tokens`` (words, and one for the end of the text),
    ``background_loss`` and ``target_loss`` in nats per token, and ``score``, their difference. A
    null or empty text is an end alone. Repeated rows and rows without an id are scored each for
    itself; a null id is never wanted. If no text is wanted, all tokens are equally likely under
    the target model. Other columns are ignored. No rows give no rows."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chunks = written(docs.mapInArrow(_read_chunks, _CHUNK_SQL), "chunks")
    # Ids alone are joined, so that no text moves to be marked.
    text = F.posexplode(F.arrays_zip("doc_ids", "sizes")).alias("place", "t")
    texts = chunks.select("chunk", text).select("chunk", "place", F.col("t.doc_ids").alias("doc_id"), F.col("t.sizes").alias("tokens"))
    marks = written(texts.join(wanted.select(F.col("doc_id").cast("long")).distinct(), "doc_id").groupBy("chunk")
                    .agg(F.collect_list("place").alias("places"), F.sum("tokens").alias("tokens")), "marks")
    size = texts.agg(F.count(F.lit(1)).alias("texts"), F.sum("tokens").alias("every")).first()
    in_target = marks.agg(F.sum("tokens")).first()[0] or 0
    chunks = chunks.join(marks.drop("tokens"), "chunk", "left")

    every = size.every or 0
    least, ranges = min(WORD_COUNT, WORD_SHARE * (every - size.texts)), 1 + every // RANGE_TOKENS
    words = written(chunks.mapInArrow(_ask_for_words(ranges), _ASKED_SQL)
                    .groupBy("range").applyInArrow(_add_up(least), _SUMS_SQL), "words")
    shapes = np.zeros((2, _SHAPES), np.int64)
    rare = words.select(F.posexplode(F.arrays_zip("rare_every", "rare_wanted")).alias("shape", "n"))
    for r in rare.groupBy("shape").agg(F.sum("n.rare_every"), F.sum("n.rare_wanted")).collect():
        shapes[:, r[0]] = r[1:]
    kinds = (words.agg(F.sum("kept")).first()[0] or 0) + int((shapes[0] > 0).sum())

    by_chunk = chunks.groupBy("chunk")
    pairs = written(by_chunk.cogroup(words.groupBy("chunk")).applyInArrow(_ask_for_pairs(least, ranges), _ASKED_SQL)
                    .groupBy("range").applyInArrow(_add_up(0), _SUMS_SQL), "pairs")
    sums = [df.select("range", "chunk", "every", "wanted", F.lit(is_pair).alias("of_pairs"))
            for df, is_pair in ((words, False), (pairs, True))]
    sizes = tuple(n + kinds + 1 for n in (every, in_target))
    return (by_chunk.cogroup(sums[0].unionByName(sums[1]).groupBy("chunk"))
            .applyInArrow(_losses(least, shapes, sizes), "doc_id long, n_tokens long, background_loss double, target_loss double")
            .withColumn("score", F.col("background_loss") - F.col("target_loss")))
