import math
import random

import numpy as np
import pytest

from tabreg.llm.vector_codes import codebook_checksum, compress

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts=8, entries=16, rounds=6):
    """The same in plain Python, one part after the other."""
    kept = [(i, [math.floor(4096 * x) for x in v]) for i, v, *_ in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(kept[0][1]) // parts
    codes, errors, books = [[] for _ in kept], [0] * len(kept), []
    for p in range(parts):
        cut = [v[p * width:(p + 1) * width] for _, v in kept]
        book = [list(c) for c in cut[:entries]]
        for last in [False] * rounds + [True]:
            near = [min((sum((a - b) ** 2 for a, b in zip(c, e)), k) for k, e in enumerate(book)) for c in cut]
            if not last:
                for k in range(len(book)):
                    own = [c for c, (_, at) in zip(cut, near) if at == k]
                    book[k] = [sum(x) // len(own) for x in zip(*own)] if own else book[k]
        for i, (distance, k) in enumerate(near):
            codes[i].append(f"{k:02x}")
            errors[i] += distance
        books.append(book)
    return sorted(((i, "".join(c), e) for (i, _), c, e in zip(kept, codes, errors)), key=str), books


def found(spark, rows, partitions=4, **options):
    coded, books = compress(spark.createDataFrame(rows, SCHEMA).repartition(partitions), **options)
    return sorted(((r.vec_id, r.code, r.error) for r in coded.collect()), key=str), books


def random_rows(n, size, seed):
    rng = random.Random(seed)
    return [(i, np.array([rng.gauss(0, 0.3) for _ in range(size)], np.float32).tolist(), i % 3, "own") for i in range(n)]


def test_equals_plain_python(spark):
    rows = random_rows(300, 16, 1)
    odd = [(500, None, 1, ""), (501, [], 1, ""), (502, [None] * 16, 1, ""), (503, [math.nan] * 16, 1, ""),
           (504, [math.inf] * 16, None, ""), rows[3], rows[3], (None, rows[4][1], None, None), (7, rows[9][1], 1, "")]
    expected, books = plain(rows + odd)
    codes, codebooks = found(spark, rows + odd)
    assert codes == expected and codebooks.tolist() == books
    assert codebook_checksum(codebooks) == codebook_checksum(found(spark, rows + odd, partitions=1)[1])


def test_few_equal_and_no_vectors(spark):
    few = [(i, [0.25, -0.25, 1.0, 0.0], 1, "") for i in range(5)]
    codes, books = found(spark, few, parts=2)
    assert codes == [(i, "0000", 0) for i in range(5)] and books.shape == (2, 5, 2)
    assert found(spark, [(1, None, 1, "")])[0] == []


def test_groups_are_kept(spark):
    coded, _ = compress(spark.createDataFrame(random_rows(40, 8, 2), SCHEMA), by="label")
    assert {(r.vec_id, r.group) for r in coded.collect()} == {(i, i % 3) for i in range(40)}


def test_lengths_must_fit(spark):
    with pytest.raises(ValueError, match="equal parts"):
        found(spark, random_rows(20, 9, 3))
