"""Removal of every byte that lies in a long string seen earlier in the corpus.

Blocks of text are named by window minima; suffixes are neither sorted nor compared by
common prefixes. A repeated string has at least ``length`` (100) bytes:

1. In each window of ``length`` bytes the ``k``-byte string with the smallest hash is the
   window's minimum, so equal windows have equal minima wherever they stand. Neighbouring
   windows with the same minimum form one block, about one row for every 35 bytes.
2. Spark sorts the tuples (minimum, name of the block's bytes, document, place). The sort
   spills to disk, so its size isn't bound by memory. One pass over the sorted tuples sees
   which blocks stand earlier too; all their windows are repeated.
3. Blocks that share their minimum but not all their bytes share a prefix or suffix at
   most. They go through the same steps again with a longer ``k`` and so with shorter
   blocks, until at ``k = length`` every window has its own name.

A document's rows never meet in one task but for its own ranges. A passage that fills a
third of the corpus sends one tuple from each Arrow batch; its other tuples are known to
be repeated before the shuffle and are dealt out evenly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.store import written
from tabreg.llm.texthash import Texts, mix, range_hash, texts_of

LENGTH = 100
DEPTHS = (32, 84, LENGTH)
_LEN_BITS, _LO_BITS = 15, 32
_NAMES = "key long, content long, doc long, place long, state int"
_FRESH, _LOOPED, _REPEATED = 0, 1, 2


def _pack(tag, lo, size):
    """One sortable long: text tag, first window, number of windows."""
    return (tag << (_LEN_BITS + _LO_BITS)) | (lo << _LEN_BITS) | size


def _unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lo = (place >> _LEN_BITS) & ((1 << _LO_BITS) - 1)
    return lo, lo + (place & ((1 << _LEN_BITS) - 1))


def _window_minima(prefix: np.ndarray, k: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Mixed hashes of all ``k``-byte strings, and the smallest in each window."""
    at = np.arange(len(prefix) - k)
    values = mix(range_hash(prefix, at, at + k))
    width, low, step = length - k + 1, values, 1
    while step * 2 <= width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    if width > step:
        low = np.minimum(low[:step - width], low[width - step:])
    return values, low


def _blocks(texts: Texts, lo: np.ndarray, hi: np.ndarray, k: int, length: int):
    """Blocks of the windows in the ranges ``lo`` to ``hi`` (end exclusive, ascending):
    first window, end, minimum, name of the bytes, and whether the minimum occurs twice
    (only then can a window repeat inside its own block)."""
    prefix = texts.prefix()
    values, low = _window_minima(prefix, k, length)
    edge = np.zeros(len(low) + 1, np.int32)
    np.add.at(edge, lo, 1)
    np.add.at(edge, hi, -1)
    inside = np.cumsum(edge)[:len(low)] > 0
    cut = np.ones(len(low) + 1, bool)
    if k < length:
        cut[1:-1] = (low[1:] != low[:-1]) | (inside[1:] != inside[:-1])
        cut[lo] = True
        cut[::(1 << _LEN_BITS) - 1] = True
    at = np.flatnonzero(cut)
    first, end = at[:-1], at[1:]
    keep = inside[first]
    first, end = first[keep], end[keep]
    name = range_hash(prefix, first, end + length - 1)
    looped = np.zeros(len(first), bool)
    if k < length and len(first):
        sizes = end - first + length - k
        begin = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(first - begin, sizes)
        same = values[places] == np.repeat(low[first], sizes)
        looped = np.add.reduceat(same, begin, dtype=np.int64) > 1
    return first, end, low[first], name, looped


def _tags(texts: Texts) -> np.ndarray:
    """15 bits of each text's hash: tells apart rows that share a ``doc_id``."""
    return (mix(range_hash(texts.prefix(), texts.starts, texts.ends)) >> np.uint64(49)).astype(np.int64)


def _without_copies(columns: list[np.ndarray]) -> np.ndarray:
    """False for each sorted row equal to the one before: the same row came twice."""
    fresh = np.ones(len(columns[0]), bool)
    fresh[1:] = np.any([x[1:] != x[:-1] for x in columns], axis=0)
    return fresh


def _names(k: int, length: int, nested: bool):
    """Tuples of all blocks of a batch of texts; with ``nested`` only those of the text's
    ``unsure`` ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            docs = batch.column("doc").to_numpy(zero_copy_only=False)
            for texts in texts_of(batch.column("text")):
                if len(texts.data) < length:
                    continue
                rows = range(texts.first, texts.first + len(texts.starts))
                if nested:
                    asked = [np.sort(np.asarray(batch.column("unsure")[r].values, np.int64)) for r in rows]
                    owner = np.repeat(np.arange(len(rows)), [len(x) for x in asked])
                    lo, hi = _unpack(np.concatenate(asked))
                    lo, hi = lo + texts.starts[owner], hi + texts.starts[owner]
                else:
                    long_enough = texts.ends - texts.starts >= length
                    lo, hi = texts.starts[long_enough], texts.ends[long_enough] - length + 1
                if not len(lo):
                    continue
                first, end, key, name, looped = _blocks(texts, lo, hi, k, length)
                row = np.searchsorted(texts.starts, first, "right") - 1
                place = _pack(_tags(texts)[row], first - texts.starts[row], end - first)
                parts.append((key, name, docs[texts.first + row], place, looped.astype(np.int32)))
            if not parts:
                continue
            key, name, doc, place, state = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((place, doc, name, key))
            key, name, doc, place, state = (x[order] for x in (key, name, doc, place, state))
            once = _without_copies([key, name, doc, place])
            key, name, doc, place, state = (x[once] for x in (key, name, doc, place, state))
            again = np.zeros(len(key), bool)
            again[1:] = (key[1:] == key[:-1]) & (name[1:] == name[:-1])
            state[again] = _REPEATED
            key[again] = mix(doc[again].astype(np.uint64) ^ (place[again].astype(np.uint64) << np.uint64(17)))
            for at in range(0, len(key), 100_000):
                cut = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[cut].view(np.int64)), pa.array(name[cut].view(np.int64)), pa.array(doc[cut]),
                     pa.array(place[cut]), pa.array(state[cut])], names=["key", "content", "doc", "place", "state"])

    return run


def _compare_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pass over tuples sorted by key, content, document and place. Yields repeated
    blocks, and as ``unsure`` the first block of each content where a key has several
    contents or a block may repeat within itself. Holds one tuple between batches."""
    held, held_mixed = None, False
    names = ["key", "content", "doc", "place", "state"]

    def settle(rows: list[np.ndarray]):
        key, content, _, _, state = rows
        again = np.zeros(len(key), bool)
        again[1:] = (key[1:] == key[:-1]) & (content[1:] == content[:-1])
        again |= state == _REPEATED
        fresh = np.flatnonzero(~again)
        mixed = np.zeros(len(key), bool)
        twin = key[fresh[1:]] == key[fresh[:-1]]
        mixed[fresh[1:][twin]] = True
        mixed[fresh[:-1][twin]] = True
        mixed |= ~again & (state != _FRESH)
        return again, mixed, fresh

    for batch in batches:
        rows = [batch.column(n).to_numpy(zero_copy_only=False) for n in names]
        if not len(rows[0]):
            continue
        if held is not None:
            rows = [np.concatenate([np.array([h[0]], x.dtype), x]) for h, x in zip(held, rows)]
        once = _without_copies(rows[:4])
        rows = [x[once] for x in rows]
        again, mixed, fresh = settle(rows)
        if held_mixed:
            mixed[0] = True
        keep = len(fresh) and fresh[-1]
        out = again | mixed
        if len(fresh):
            held, held_mixed = [x[keep:keep + 1].copy() for x in rows], bool(mixed[keep])
            out[keep] = False
        if out.any():
            yield pa.RecordBatch.from_arrays([pa.array(rows[2][out]), pa.array(rows[3][out]), pa.array(mixed[out])],
                                             names=["doc", "place", "unsure"])
    if held is not None and held_mixed:
        yield pa.RecordBatch.from_arrays([pa.array(held[2]), pa.array(held[3]), pa.array([True])],
                                         names=["doc", "place", "unsure"])


def _settled(names: DataFrame) -> DataFrame:
    """(doc, tag, repeated, unsure): the ranges of each text."""
    ordered = names.repartition("key").sortWithinPartitions("key", "content", "doc", "place")
    found = ordered.mapInArrow(_compare_sorted, "doc long, place long, unsure boolean")
    return (found.groupBy("doc", F.shiftright("place", _LEN_BITS + _LO_BITS).alias("tag"))
            .agg(F.collect_list(F.when(~F.col("unsure"), F.col("place"))).alias("repeated"),
                 F.collect_list(F.when(F.col("unsure"), F.col("place"))).alias("unsure")))


def _cover(places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal byte runs covered by the windows of the given ranges."""
    lo, end = _unpack(np.sort(places))
    if not len(lo):
        return lo, end
    end = np.maximum.accumulate(end + length - 1)
    new = np.ones(len(lo), bool)
    new[1:] = lo[1:] > end[:-1]
    return lo[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(lo) - 1)]


_RESULT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string, spans array<struct<start:long,end:long>>"


def _digest(length: int, keep_text: bool):
    """Drop the repeated bytes of each text. The kept text is the remaining bytes as
    UTF-8; a character that lost some of its bytes becomes U+FFFD."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column("text"), batch.column("repeated")):
                raw = (text.as_py() or "").encode()
                start, end = _cover(np.asarray(places.values if places.is_valid else [], np.int64), length)
                edges = [0, *np.stack([start, end], 1).ravel().tolist(), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(raw), len(raw) - len(kept), len(start), hashlib.sha256(kept).hexdigest(),
                             kept.decode(errors="replace") if keep_text else None,
                             [{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist())]))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(),
                     pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text", "spans"])

    return run


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, depths: tuple[int, ...] = DEPTHS,
                             keep_text: bool = True) -> DataFrame:
    """Every text of ``docs`` (``doc_id``, ``text``) without the bytes covered by a string
    of ``length`` bytes that also starts earlier: in a document with a smaller id, or
    earlier in the same one. Strings are judged on the input and never cross documents.

    Returns per row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``,
    ``kept_text`` (null unless ``keep_text``) and ``spans`` (byte ranges removed).
    A null text is empty. A null id sorts before all others. Rows with the same id and
    text are one document and get one result each; rows with the same id and other text
    are separate documents. Other columns are ignored. No rows give no rows."""
    if depths[-1] != length or list(depths) != sorted(set(depths)):
        raise ValueError("depths must ascend and end with length")
    column = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), column.alias("doc"),
                         F.coalesce("text", F.lit("")).alias("text"))
    # Only ranges are written between the passes. The tag tells a row's ranges from those of other
    # texts with its id.
    tagged = source.mapInArrow(_tagged, "doc_id long, doc long, text string, tag long")
    ranges = written(_settled(source.select("doc", "text").mapInArrow(_names(depths[0], length, False), _NAMES)), "ranges")
    every = ranges
    for k in depths[1:]:
        unsure = tagged.join(ranges.where(F.size("unsure") > 0).select("doc", "tag", "unsure"), ["doc", "tag"])
        ranges = written(_settled(unsure.select("doc", "text", "unsure").mapInArrow(_names(k, length, True), _NAMES)), "ranges")
        every = every.unionByName(ranges)
    every = every.groupBy("doc", "tag").agg(F.flatten(F.collect_list("repeated")).alias("repeated"))
    return (tagged.join(every, ["doc", "tag"], "left").select("doc_id", "text", "repeated")
            .mapInArrow(_digest(length, keep_text), "doc_id long, " + _RESULT))


def _tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tags = [_tags(t) for t in texts_of(batch.column("text"))]
        tag = np.concatenate(tags) if tags else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tag)], names=[*batch.schema.names, "tag"])
