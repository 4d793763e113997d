"""Nearest neighbours by an inverted-list index whose lists are scanned a few dimensions at a time.

Vectors are rotated at random, so that the first columns say something about the whole
distance. A list's vectors are kept in blocks of columns. After each block of columns a test
compares the partial distance, scaled to all dimensions, with the largest distance that is
still of use, and abandons candidates that are very unlikely to come below it. Survivors are
measured exactly, on the original vectors.

Lists and queries meet as blocks of bounded size, so a list that holds a third of all vectors
is only many blocks. How many lists to probe is measured on the sample that the index is fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.llm.store import written

SAMPLE = 20_000
WANTED_RECALL = 0.97
COLUMNS = 16
CONFIDENCE = 2.1
_BLOCK_VALUES = 1 << 16
_QUERIES = 256


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two bounded blocks."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


class Index:
    """Centres of the lists, the rotation, and how many lists to probe."""

    def __init__(self, sample: np.ndarray, lists: int, k: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        dim = sample.shape[1]
        self.rotation = np.linalg.qr(rng.standard_normal((dim, dim)))[0]
        self.centres = sample[rng.permutation(len(sample))[:lists]]
        for _ in range(10):
            own = self.order(sample)[:, 0]
            size = np.bincount(own, minlength=len(self.centres))
            sums = np.zeros_like(self.centres)
            np.add.at(sums, own, sample)
            self.centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], self.centres)
        self.near = sample[rng.permutation(len(sample))[:2000]]
        self.probes = self._measured(sample, rng, k)

    def order(self, rows: np.ndarray) -> np.ndarray:
        """All lists, nearest first, for each row."""
        return np.concatenate([np.zeros((0, len(self.centres)), np.int64), *(
            np.argsort(_squares(rows[a:a + 1000], self.centres), axis=1, kind="stable") for a in range(0, len(rows), 1000))])

    def _measured(self, sample: np.ndarray, rng: np.random.Generator, k: int) -> int:
        """The least number of lists that hold ``WANTED_RECALL`` of the sample's neighbours."""
        own = self.order(sample)[:, 0]
        asked = sample[rng.permutation(len(sample))[:500]]
        found = np.argpartition(_squares(asked, sample), min(k, len(sample) - 1), axis=1)[:, :k + 1]
        rank = np.argsort(self.order(asked), axis=1)
        needed = np.sort(np.take_along_axis(rank, own[found], axis=1).ravel())
        return int(needed[int(WANTED_RECALL * (len(needed) - 1))]) + 1


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(batch.num_rows, -1)


def _list_blocks(index):
    """The vectors of a partition by list, in blocks of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        count = 0

        def blocks() -> Iterator[pa.RecordBatch]:
            for number, parts in held.items():
                ids, rows = (np.concatenate(x) for x in zip(*parts))
                size = max(1, _BLOCK_VALUES // rows.shape[1])
                for a in range(0, len(ids), size):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number], pa.int32()), pa.array([len(ids[a:a + size])]), pa.array([ids[a:a + size].tobytes()]),
                         pa.array([rows[a:a + size].tobytes()])], names=["list", "size", "ids", "vectors"])

        for batch in batches:
            ids, rows = batch.column("vec_id").to_numpy(), _vectors(batch)
            own = index.value.order(rows)[:, 0]
            for number in np.unique(own).tolist():
                held.setdefault(number, []).append((ids[own == number], rows[own == number]))
            count += rows.size
            if count > 128 * _BLOCK_VALUES:
                yield from blocks()
                held.clear()
                count = 0
        yield from blocks()

    return run


def _query_blocks(index, sizes: dict[int, int], k: int, limited: bool):
    """Queries by probed list, each with a distance that its ``k`` nearest can't exceed; if not
    ``limited``, with none, so that no candidate is abandoned."""
    at_once = _QUERIES if limited else _QUERIES // 8

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = index.value
        for batch in batches:
            all_ids, every = batch.column("vec_id").to_numpy(), _vectors(batch)
            for a in range(0, len(all_ids), at_once):
                ids, rows = all_ids[a:a + at_once], every[a:a + at_once]
                order = lists.order(rows)
                # A query may itself be in the sample, so one more row is passed over.
                near = np.sort(_squares(rows, lists.near), axis=1)
                limit = near[:, k] if limited and near.shape[1] > k else np.full(len(ids), np.inf)
                held = np.cumsum(np.array([sizes.get(i, 0) for i in range(len(lists.centres))])[order], axis=1)
                probes = np.maximum(lists.probes, (held <= k).sum(1) + 1)
                asked = np.arange(order.shape[1]) < probes[:, None]
                for number in np.unique(order[asked]).tolist():
                    at = ((order == number) & asked).any(1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number], pa.int32()), pa.array([ids[at].tobytes()]), pa.array([rows[at].tobytes()]),
                         pa.array([limit[at].tobytes()])], names=["list", "query_ids", "queries", "limits"])

    return run


def scan(queries: np.ndarray, rows: np.ndarray, limits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) that survive the test after each block of columns. Both sides are
    rotated; ``limits`` are squared distances beyond which a row is of no use."""
    dim = rows.shape[1]
    partial = _squares(queries[:, :COLUMNS], rows[:, :COLUMNS])
    q, r, seen = None, None, min(COLUMNS, dim)
    while True:
        bound = limits * (seen / dim) * (1 + CONFIDENCE / np.sqrt(seen)) ** 2 if seen < dim else limits * (1 + 1e-9) + 1e-12
        if q is None:
            q, r = np.nonzero(partial <= bound[:, None])
            partial = partial[q, r]
        else:
            keep = partial <= bound[q]
            q, r, partial = q[keep], r[keep], partial[keep]
        if seen >= dim:
            return q, r
        columns = slice(seen, seen + COLUMNS)
        gap = queries[q, columns] - rows[r, columns]
        partial = partial + (gap * gap).sum(1)
        seen = min(dim, seen + COLUMNS)


def _scan_blocks(index, k: int):
    """The ``k`` nearest of each block of a list to each query that probes it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = index.value.rotation
        dim = len(rotation)
        for batch in batches:
            parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for i in range(batch.num_rows):
                ids, rows, query_ids, queries, limits = (
                    np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in
                    (("ids", np.int64), ("vectors", float), ("query_ids", np.int64), ("queries", float), ("limits", float)))
                rows, queries = rows.reshape(-1, dim), queries.reshape(-1, dim)
                q, r = scan(queries @ rotation, rows @ rotation, limits, k)
                other = query_ids[q] != ids[r]
                q, r = q[other], r[other]
                gap = queries[q] - rows[r]
                score = np.sqrt((gap * gap).sum(1))
                order = np.lexsort((ids[r], score, q))
                q, r, score = q[order], r[order], score[order]
                place = np.arange(len(q)) - np.searchsorted(q, q)
                best = place < k
                parts.append((query_ids[q[best]], ids[r[best]], score[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)],
                                             names=["query_id", "vec_id", "score"])

    return run


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(``vec_id``, ``vector``): vectors that aren't null, empty or zero and hold finite numbers only."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
            .where("vec_id is not null and vector is not null").where(finite).where(F.exists("vector", lambda x: x != 0)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, lists: int | None = None) -> DataFrame:
    """The ``k`` nearest ``vectors`` to each of ``queries`` (both ``vec_id``, ``embedding``), by
    Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the distance in double
    precision; of equal distances the smaller ``vec_id`` comes first. A row isn't its own
    neighbour. The index is fitted on at most ``SAMPLE`` vectors, chosen by a hash of their ids,
    and holds every vector. Vectors that are null, zero or hold null or non-finite numbers take no
    part, nor do those of another length than most of the sample. A repeated row is a candidate
    once for each time it occurs. Other columns are ignored. No rows give no rows."""
    spark = vectors.sparkSession
    held = usable_vectors(vectors)
    schema = "query_id long, rank int, vec_id long, score double"
    sample = [r.vector for r in held.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()]
    if not sample:
        return spark.createDataFrame([], schema)
    lengths, times = np.unique([len(v) for v in sample], return_counts=True)
    dim = int(lengths[times.argmax()])
    held = held.where(F.size("vector") == dim)
    lists = lists or min(1024, max(1, held.count() // 1000))
    # A vector that occurs often counts once, or its copies would decide where lists lie.
    distinct = np.unique(np.array([v for v in sample if len(v) == dim]), axis=0)
    index = spark.sparkContext.broadcast(Index(distinct, lists, k))
    blocks = written(held.mapInArrow(_list_blocks(index), "list int, size long, ids binary, vectors binary"), "lists")
    sizes = {r.list: r.n for r in blocks.groupBy("list").agg(F.sum("size").alias("n")).collect()}

    def search(asked: DataFrame, limited: bool) -> DataFrame:
        probes = asked.mapInArrow(_query_blocks(index, sizes, k, limited), "list int, query_ids binary, queries binary, limits binary")
        return blocks.join(probes, "list").mapInArrow(_scan_blocks(index, k), "query_id long, vec_id long, score double")

    asked = usable_vectors(queries).where(F.size("vector") == dim)
    found = written(search(asked, True), "near")
    # The sample's distances can be too short for a query whose lists are far from most of it.
    full = written(found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k).select("query_id"), "full")
    rest = asked.join(full, F.col("vec_id") == F.col("query_id"), "left_anti")
    found = found.join(full, "query_id", "left_semi").unionByName(search(rest, False))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")).alias("rank")
    return found.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= k)
