import hashlib
import random

from pyspark.sql import functions as F

from tabreg.llm.simhash import BITS, compare_with_edits, fingerprints, near_fingerprints


def test_edits_and_neighbours(spark):
    rng = random.Random(6)
    rows = [(i * 7, " ".join(f"w{rng.randrange(3000)}é" for _ in range(rng.randrange(30, 300)))) for i in range(200)]
    rows += [(3, None), (5, ""), (9, "x"), (None, "no id"), (2000, "one two  three\nfour")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, place string").repartition(5)
    found = {r.doc_id: r for r in compare_with_edits(df).collect()}
    assert len(found) == len(rows)
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0], reverse=True)
    margin = []
    for (doc, text), (after, following) in zip(order, order[1:] + order[:1]):
        text, following, r = text or "", following or "", found[doc]
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        apart = bin(int(r.fingerprint, 16) ^ int(found[after].fingerprint, 16)).count("1")
        assert abs(r.near_next - (1 - apart / BITS)) < 1e-9
        margin.append(r.near_edited > r.near_next)
    assert sum(margin) > 0.97 * len(rows)


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (1, "d e f"), (None, None)], "doc_id long, text string")
    found = compare_with_edits(df).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "1", "None"]
    assert len({r.fingerprint for r in found}) == 3
    assert compare_with_edits(df.limit(0)).count() == 0


def test_votes_equal_a_plain_count(spark):
    text = "a b a b c d e a b"
    df = spark.createDataFrame([(1, text)], "id int, text string")
    words = text.split()
    pairs = spark.createDataFrame(list(zip(words, [*words[1:], None])), "w string, v string")
    hashes = [tuple(r) for r in pairs.select(F.xxhash64("w", "v").alias("h")).select("h", F.xxhash64("h", F.lit(7))).collect()]
    got = fingerprints(df, ["id"]).first()
    for k, f in enumerate((got.f0, got.f1)):
        for bit in range(63):
            ones = sum(h[k] >> bit & 1 for h in hashes)
            assert f >> bit & 1 == (2 * ones > len(hashes))


def test_votes_of_a_very_long_text(spark):
    # The pair "a a" has nearly all votes, so it alone decides every bit.
    df = spark.range(1).select("id", F.expr("repeat('a ', 2200000)").alias("text"))
    pair = df.select(F.xxhash64(F.lit("a"), F.lit("a")).alias("h")).select("h", F.xxhash64("h", F.lit(7))).first()
    got = fingerprints(df, ["id"]).first()
    assert (got.f0, got.f1) == tuple(h & (1 << 63) - 1 for h in pair)


def test_search_finds_all_within_the_radius(spark):
    rng = random.Random(8)
    prints = []
    for i in range(300):
        base = rng.getrandbits(BITS) if i % 3 == 0 else prints[-1][1]
        for _ in range(rng.randrange(4)):
            base ^= 1 << rng.randrange(BITS)
        prints.append((i, base))
    low = (1 << 63) - 1
    df = spark.createDataFrame([(i, p & low, p >> 63) for i, p in prints] + [(None, 1, 1), (999, None, 2)],
                               "id long, f0 long, f1 long")
    for radius in (1, 3, 6):
        found = {tuple(r) for r in near_fingerprints(df, df.where("id % 5 = 0"), radius).collect()}
        assert found == {(a, b, d) for a, x in prints[::5] for b, y in prints
                         if a != b and (d := bin(x ^ y).count("1")) <= radius}
