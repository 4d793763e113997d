import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from tabreg.llm import shingle_join
from tabreg.llm.shingle_join import _common_in_batch, _may_be_similar, _sketch, near_copy_groups, without_near_copies


def brute(rows, words=4, percent=85):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())

    sets = {d: shingles(t) for d, t in rows}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(sets[d]), find(d)) for d in ids}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_same_as_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "The", "the"]
    line = rng.choices(vocabulary, k=12)
    rows = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([5, 40, 120]))
        for _ in range(rng.choice([1, 1, 3, 12])):
            text = edited(rng, base, rng.randrange(1 + len(base) // 25))
            rows.append(" ".join(text + (line if rng.random() < .5 else [])))
    chain = rng.choices(vocabulary, k=150)
    for _ in range(60):
        chain = edited(rng, chain, 1)
        rows.append("\n".join(chain))
    rows += ["", None, " \t\n", "One two", "one TWO", "one two three four", "a b c d e", "x", "X", rows[3], rows[3].upper()]
    ids = rng.sample(range(10**6), len(rows))
    rows = list(zip(ids, rows))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for settings in ({}, {"rare_sets": 2, "common_share": 0.2}, {"k": 1},
                     {"rare_sets": 2, "crowd_sets": 3, "common_share": 0.2}, {"rare_sets": 2, "crowd_sets": 2, "k": 1}):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(df, **settings).collect()}
        assert found == brute(rows), settings


def test_edits_of_one_text_are_not_all_compared_with_each_other(spark, monkeypatch):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(edited(rng, base, rng.choice([1, 2, 3, 4, 5, 6])))) for i in range(400)] + [(400, " ".join(base))]
    compared = []

    def counted(df, name):
        df = written(df, name)
        compared.append(df.count() if name in ("pairs", "likely") else 0)
        return df

    written = shingle_join.written
    monkeypatch.setattr(shingle_join, "written", counted)
    found = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute(rows)
    assert sum(compared) < 8 * len(rows)


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b c d e", 1), (4, "a b c d e", 2), (4, "q r s t u v", 3), (4, "q r s t u v", 3),
                                (9, None, None)], "doc_id long, text string, node int")
    found = sorted(near_copy_groups(df).collect(), key=str)
    assert [tuple(r) for r in found] == [(4, 2, 4), (4, 3, 4), (4, 3, 4), (9, 0, 9), (None, 2, 4)]
    assert near_copy_groups(df.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(7, text, "a"), (3, text + " more", "b"), (3, text + " more", "b"), (None, text, "c"), (5, "quite another text with words", "d"),
            (8, None, "e"), (9, "", "f"), (None, "a text without an id and partners", "g")]
    df = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = without_near_copies(df)
    assert kept.columns == df.columns
    assert sorted(r.node for r in kept.collect()) == ["b", "d", "e", "f", "g"]
    assert without_near_copies(df.limit(0)).count() == 0


def test_sketches_rule_out_no_similar_sets():
    rng = np.random.default_rng(7)
    ruled_out = 0
    for n in [1, 2, 3, 5, 8, 9, 40, 127, 128, 130, 1000, 5000] * 8:
        pool = np.unique(rng.integers(0, 2**64, 3 * n, np.uint64))
        for kept in (1.0, 0.95, 0.9, 0.5, 0.0):
            x = pool[:n]
            y = np.concatenate([x[:int(kept * n)], pool[n:n + int((1 - kept) * n * rng.random())]])
            x, y = np.sort(x), np.sort(y)
            if len(y):
                both = len(np.intersect1d(x, y))
                likely = _may_be_similar(_sketch(x), _sketch(y), 85)
                assert likely or 100 * both < 85 * (len(x) + len(y) - both)
                ruled_out += not likely
    assert ruled_out > 100


def test_common_shingles_are_counted_in_little_memory():
    rng = np.random.default_rng(2)
    texts = [" ".join(map(str, rng.integers(0, 1000, 4000))) for _ in range(1500)]
    texts = pa.RecordBatch.from_arrays([pa.array(texts + texts[:2])], names=["text"])
    tracemalloc.start()
    found = list(_common_in_batch(4, 0.001)([texts]))[0]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert found.num_rows >= 7900 and set(found.column("n").to_pylist()) <= {2, 3}
    assert peak < 3 * 8 * 4000 * 1502
