import numpy as np
import pytest

from tabreg.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, queries, k):
    ids = np.array(sorted(rows))
    table = np.array([rows[i] for i in ids], np.float32).astype(float)
    out = {}
    for q in queries:
        gap = table - np.array(rows[q], np.float32).astype(float)
        far = np.sqrt((gap * gap).sum(1))
        order = [i for i in np.lexsort((ids, far)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), far[i]) for i in order]
    return out


@pytest.mark.parametrize("clustered", [True, False])
def test_recall_and_scores(spark, clustered):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 48)) * (4 if clustered else 0)
    rows = {i: (centres[i % 20] + rng.standard_normal(48)).tolist() for i in range(3000)}
    rows |= {i: rows[0] for i in range(3000, 3700)}  # one very common vector
    df = spark.createDataFrame([(i, v, "x") for i, v in rows.items()], SCHEMA).repartition(4)
    found = {}
    for r in nearest(df, df.where("vec_id % 100 = 0"), lists=16).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    truth = brute_force(rows, [i for i in rows if i % 100 == 0], 10)
    assert found.keys() == truth.keys()
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in truth[q]}) for q in truth)
    assert hits >= 0.95 * 10 * len(truth)
    assert found[0] == [(i, 0.0) for i in range(3000, 3010)]
    for q in truth:
        exact = dict(truth[q])
        assert all(abs(s - exact[i]) < 1e-12 for i, s in found[q] if i in exact)


def test_every_query_gets_all_its_neighbours(spark):
    # Lists hold several clusters, so some queries lie far from all that their own lists hold.
    rng = np.random.default_rng(1)
    table = rng.standard_normal((30, 16))[np.arange(6000) % 30] + rng.standard_normal((6000, 16)) * 0.6
    rows = dict(enumerate(table.tolist()))
    df = spark.createDataFrame([(i, v, "x") for i, v in rows.items()], SCHEMA)
    asked = [i for i in rows if i % 10 == 0]
    found = {}
    for r in nearest(df, df.where("vec_id % 10 = 0"), lists=6).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert found.keys() == set(asked) and {len(f) for f in found.values()} == {10}
    truth = brute_force(rows, asked, 10)
    assert sum(len(found[q] & {i for i, _ in truth[q]}) for q in asked) >= 0.9 * 10 * len(asked)


def test_odd_and_few_vectors(spark):
    rows = [(0, [1.0, 0.0], ""), (1, [0.0, 1.0], ""), (2, [0.0, 0.0], ""), (3, None, ""), (4, [None, 1.0], ""), (6, [], ""),
            (5, [float("nan"), 1.0], ""), (7, [float("inf"), 1.0], ""), (8, [1.0, 2.0, 3.0], ""), (None, [1.0, 1.0], ""), (9, [1.0, 0.0], "")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = [(r.query_id, r.rank, r.vec_id) for r in nearest(df, df).orderBy("query_id", "rank").collect()]
    assert out == [(0, 1, 9), (0, 2, 1), (1, 1, 0), (1, 2, 9), (9, 1, 0), (9, 2, 1)]
    assert nearest(df.limit(0), df).count() == 0 and nearest(df, df.limit(0)).count() == 0
