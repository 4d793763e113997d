import hashlib
import random

from tabreg.llm.repeated_passages import remove_repeated_passages


def brute(rows, length):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            w = raw[i:i + length]
            if w in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(w)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def run(spark, rows, **settings):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = remove_repeated_passages(df, **settings).collect()
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found}


def test_same_as_brute_force(spark):
    rng = random.Random(5)
    words = ["ab", "ba", "é", "xyz", " ", "\n", "aa", "qrs"]
    pool = ["".join(rng.choices(words, k=120)) for _ in range(6)]
    rows = []
    for i in range(60):
        text = "".join(rng.choices(words, k=rng.randrange(90)))
        for _ in range(rng.randrange(3)):
            piece = rng.choice(pool)
            a = rng.randrange(len(piece) // 2)
            text += piece[a:a + rng.randrange(150)] + "".join(rng.choices(words, k=rng.randrange(40)))
        rows.append((i * 3, text))
    rows += [(1, "a" * 700), (2, "ab" * 300), (4, None), (5, ""), (7, "b" + "a" * 99), (8, rows[10][1]),
             (None, rows[11][1]), (10, "x" * 99), (11, "x" * 100), (13, "x" * 101), (14, "abcdefghijk" * 25)]
    assert run(spark, rows) == brute(rows, 100)
    assert run(spark, rows, length=20, depths=(8, 20)) == brute(rows, 20)


def test_ids_used_twice_and_no_rows(spark):
    text, other = (" ".join(random.Random(seed).choices(["ab", "ba", "cd", "e"], k=90)) for seed in (1, 2))
    df = spark.createDataFrame([(1, text, "x"), (1, text, "y"), (1, other, "z"), (2, other, "z")],
                               "doc_id long, text string, tag string")
    removed = sorted((r.doc_id, r.n_removed > 0) for r in remove_repeated_passages(df).collect())
    assert removed == [(1, False), (1, False), (1, False), (2, True)]
    assert remove_repeated_passages(df.limit(0)).count() == 0
