import hashlib
import random
import re

from tabreg.llm.personal_data import mask_personal_data, personal_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"


def luhn(digits):
    double = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in double) % 10 == 0


def plain(text):
    """The four kinds by whole-text patterns."""
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = [("email", EMAIL, lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    spans = [(k, m.start(), m.end()) for k, p, ok in kinds for m in re.finditer(p, text) if ok(m)]
    return [sum(s[0] == k for s in spans) for k, _, _ in kinds], ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def test_base_kinds_equal_plain_patterns(spark):
    rng = random.Random(4)
    # Made-up fragments that look like personal data, joined at random.
    bits = ["a.b", "@", "x-1.org", ".", "1", "25", "255", "256.", "4111 1111 1111 1111", "+1 (555) 010-9999", " ", "-",
            "+", "0", "é", "10.0.0.1", "4111111111111111", "(", "\n", "password=", "user1@mail.example", "iban "]
    texts = ["".join(rng.choices(bits, k=rng.randrange(25))) for _ in range(4000)]
    texts += [None, "", "1" * 60_000, "1." * 30_000, "a" * 50_000 + "@", "@" * 2000, "+1" * 3000]
    rows = list(enumerate(texts))
    found = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        counts, spans = plain(text or "")
        r = found[i]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == counts, text
        assert r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert r.spans == spans or r.spans.startswith(spans + "," if spans else "")


def test_masking(spark):
    # Credentials and numbers below are made up for the test.
    rows = [(1, "é mail x@y.org, login ftp://joe:pw123@h.example/a", "k"), (1, "clean text 12", None), (None, None, "k"),
            (3, 'token = "0a1b2c3d4e5f6071" IBAN: DE44 5001 0517 5407 3249 31', "k")]
    df = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, spans string, n_chars long")
    out = {r.text: r for r in mask_personal_data(df).collect()}
    assert set(out) == {"é mail [EMAIL], login [URL]/a", "clean text 12", None, 'token = "[SECRET]" IBAN: [ACCOUNT]'}
    assert out["clean text 12"].n_chars == 13 and out[None].n_chars is None and out["clean text 12"].spans is None
    assert personal_data(df.limit(0)).count() == mask_personal_data(df.limit(0)).count() == 0
