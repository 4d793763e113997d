"""Vectors as a few bytes each: the nearest entry of a codebook for each part of a vector.

Components become integers, so every result is exact and alike on all machines. Vectors are
stored in blocks. For each dimension a block has a dictionary of its distinct integers, and for
each vector a place in it. To compare all vectors of a block with a codebook, only the dictionary's
squared differences to the entries are computed; distances are sums of what the places point at.
A block has a few thousand vectors, and so its dictionaries have a bound of their own.

Codebooks are learned from all vectors. A round needs only sums and counts of the parts nearest to
each entry: one small row for each entry and dimension from every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.store import written

BLOCK = 8192
#: Integers up to this size keep all squared distances and sums within 64 bits.
_LARGEST = 1 << 27


def _integers(vectors: pa.ListArray, steps: int) -> np.ndarray:
    """A row of integers ``floor(steps * x)`` for each vector."""
    sizes = np.unique(vectors.value_lengths().to_numpy(zero_copy_only=False))
    if len(sizes) > 1:
        raise ValueError(f"vectors differ in length: {sizes.tolist()}")
    flat = np.floor(steps * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if np.abs(flat).max(initial=0) > _LARGEST:
        raise ValueError(f"components beyond {_LARGEST / steps:g} are too large for exact distances")
    return flat.astype(np.int64).reshape(len(vectors), -1)


def _blocks(steps: int):
    """Blocks of vectors: the rows' other columns, and for each dimension the distinct integers
    (``values``, ``distinct`` of them) and every vector's place among them (``places``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                found = [np.unique(column, return_inverse=True) for column in _integers(part.column("embedding"), steps).T]
                rows = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("row"))
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array([np.concatenate([v for v, _ in found]).tobytes()]),
                     pa.array([[len(v) for v, _ in found]], pa.list_(pa.int32())),
                     pa.array([np.stack([p for _, p in found]).astype(np.uint16).tobytes()])],
                    names=["rows", "values", "distinct", "places"])

    return run


def _nearest(block: dict, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """For each vector and part the nearest entry (ties: the first) and its squared distance; then
    the block's dictionaries and places. ``codebooks``: part, entry, position within the part."""
    n_parts, n_entries, width = codebooks.shape
    values = np.split(np.frombuffer(block["values"], np.int64), np.cumsum(block["distinct"])[:-1])
    places = np.frombuffer(block["places"], np.uint16).reshape(n_parts * width, -1)
    code = np.zeros((places.shape[1], n_parts), np.int64)
    error = np.zeros_like(code)
    for part in range(n_parts):
        distance = np.zeros((places.shape[1], n_entries), np.int64)
        for k in range(width):
            at = part * width + k
            distance += ((values[at][:, None] - codebooks[part, :, k]) ** 2)[places[at]]
        code[:, part] = distance.argmin(1)
        error[:, part] = distance.min(1)
    return code, error, values, places


def _sums(codebooks: np.ndarray):
    """Of all parts nearest to an entry: their number and the sum of each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, n_entries, width = codebooks.shape
        total, count = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                code, _, values, places = _nearest(block, codebooks)
                for at in range(n_parts * width):
                    entry, part, k = code[:, at // width], at // width, at % width
                    # Sums of a block are exact in doubles.
                    total[part, :, k] += np.bincount(entry, values[at][places[at]], n_entries).astype(np.int64)
                    count[part, :, k] += np.bincount(entry, minlength=n_entries)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel()), pa.array(count.ravel())],
                                         names=["place", "total", "n"])

    return run


def _codes(codebooks: np.ndarray, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("rows")
            for i, block in enumerate(batch.select(["values", "distinct", "places"]).to_pylist()):
                code, error, _, _ = _nearest(block, codebooks)
                digits, size = code.astype(np.uint8).tobytes().hex(), 2 * code.shape[1]
                own = rows.slice(i, 1).flatten()
                yield pa.RecordBatch.from_arrays(
                    [*own.flatten(), pa.array([digits[at:at + size] for at in range(0, len(digits), size)], pa.string()),
                     pa.array(error.sum(1))], names=[*names, "code", "error"])

    return run


def compress(vectors: DataFrame, by: str | None = None, parts: int = 8, entries: int = 16, rounds: int = 6,
             steps: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors`` (``vec_id``, ``embedding``), and the codebooks that they refer to.

    Each component x becomes ``floor(steps * x)``. A vector has ``parts`` equal parts, each with a
    codebook of ``entries`` (256 at most). These begin as the parts of the vectors with the smallest
    ids. In each of ``rounds`` every part goes to its nearest entry, and every entry becomes the mean
    of its parts, rounded down; an entry without parts stays. Returns per vector ``vec_id``, ``code``
    (the entries' indexes, two hexadecimal digits for each part), ``error`` (squared distance from
    the vector that the code stands for) and, if ``by`` names a column, that column as ``group``.
    The codebooks are an array by part, entry and position within the part.

    Vectors that are null or empty, or have null or non-finite components, are left out. Repeated rows
    and ids (null as well, which come last) each get their code. With fewer vectors than ``entries``
    the codebooks are that much smaller; without any there are no rows and no entries. Vectors of
    different lengths, or of a length that ``parts`` doesn't divide, are an error."""
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    group = F.lit(None).cast("string") if by is None else F.col(by)
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = (vectors.where(F.size("embedding") > 0).where(whole)
            .select(F.struct(F.col("vec_id").cast("long").alias("vec_id"), group.alias("group")).alias("row"),
                    F.col("embedding").cast("array<double>").alias("embedding")))
    row_type = kept.schema["row"].dataType.simpleString()
    first = [r.embedding for r in kept.orderBy(F.col("row.vec_id").asc_nulls_last(), "embedding").limit(entries).collect()]
    if first and len(first[0]) % parts:
        raise ValueError(f"vectors of length {len(first[0])} can't be cut into {parts} equal parts")
    start = _integers(pa.array(first, pa.list_(pa.float64())), steps) if first else np.zeros((0, parts), np.int64)
    codebooks = start.reshape(len(first), parts, -1 if first else 1).transpose(1, 0, 2).copy()
    schema = f"vec_id long, group {kept.schema['row'].dataType['group'].dataType.simpleString()}, code string, error long"
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), codebooks
    blocks = written(kept.mapInArrow(_blocks(steps), f"rows array<{row_type}>, values binary, distinct array<int>, places binary"),
                     "vector-blocks")
    for _ in range(rounds):
        # A row for each entry and dimension, whatever the number of vectors.
        found = (blocks.mapInArrow(_sums(codebooks), "place long, total long, n long")
                 .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect())
        flat = codebooks.ravel()
        for r in found:
            flat[r.place] = r.total // r.n
    return blocks.mapInArrow(_codes(codebooks, ["vec_id", "group"]), schema), codebooks


def codebook_checksum(codebooks: np.ndarray) -> str:
    """SHA-256 of all integers of the codebooks in order, written in decimals with commas between."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
