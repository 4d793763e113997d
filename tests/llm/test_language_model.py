import math
import random
from collections import Counter

from tabreg.llm import language_model
from tabreg.llm.language_model import PAIR_WEIGHT, score_by_language_models


def plain_losses(texts, wanted):
    """The same two models counted with dictionaries; all words are in the vocabulary."""
    def pairs(text):
        words = ["", *text.split(), ""]
        return list(zip(words, words[1:]))

    out = []
    every, target = (Counter(p for i, t in texts if keep(i) for p in pairs(t)) for keep in (lambda i: True, wanted.__contains__))
    kinds = {b for _, b in every}
    for counts in (every, target):
        head, tail = Counter(), Counter()
        for (a, b), n in counts.items():
            head[a] += n
            tail[b] += n
        size = sum(tail.values()) + len(kinds) + 1
        out.append([sum(-math.log(PAIR_WEIGHT * (counts[a, b] / head[a] if head[a] else 0)
                                  + (1 - PAIR_WEIGHT) * (tail[b] + 1) / size) for a, b in pairs(t)) / len(pairs(t))
                    for _, t in texts])
    return out


def test_equals_a_plain_count(spark, monkeypatch):
    rng = random.Random(4)
    texts = [(i, " ".join(f"w{min(rng.randrange(60), rng.randrange(60))}" for _ in range(rng.randrange(0, 60)))) for i in range(150)]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in texts], "doc_id long, text string, score double").repartition(3)
    wanted = set(range(0, 150, 3))
    background, target = plain_losses(texts, wanted)
    ids = spark.createDataFrame([(i,) for i in wanted] * 2 + [(None,)], "doc_id long")
    for tokens in (10**6, 300):  # counted in one range of hashes, and in many
        monkeypatch.setattr(language_model, "RANGE_TOKENS", tokens)
        found = {r.doc_id: r for r in score_by_language_models(docs, ids).collect()}
        assert len(found) == 150
        for (i, t), b, w in zip(texts, background, target):
            assert found[i].n_tokens == len(t.split()) + 1
            assert abs(found[i].background_loss - b) < 1e-9 and abs(found[i].target_loss - w) < 1e-9


def test_unseen_texts_like_the_target_score_higher(spark):
    rng = random.Random(5)

    def text(odd):
        return " ".join(f"w{rng.randrange(300)}" + ("%%%" if odd and rng.random() < 0.5 else "") for _ in range(rng.randrange(30, 90)))

    rows = [(i, text(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    wanted = spark.createDataFrame([(i,) for i in range(200) if i % 4], "doc_id long")
    new = [(r.score, r.doc_id % 4 > 0) for r in score_by_language_models(docs, wanted).collect() if r.doc_id >= 200]
    good, bad = ([s for s, g in new if g is k] for k in (True, False))
    assert sum(a > b for a in good for b in bad) > 0.95 * len(good) * len(bad)


def test_rare_subject_words_tell_texts_apart(spark):
    # Each subject word is less than a ten-thousandth of all words, and all have one shape.
    def text(i):
        return " ".join(f"{'good' if i % 2 else 'other'}{i // 2 % 40} of the" for _ in range(3)) if i < 800 else "of the " * 500

    docs = spark.createDataFrame([(i, text(i)) for i in range(1200)], "doc_id long, text string")
    wanted = spark.createDataFrame([(i,) for i in range(1, 400, 2)], "doc_id long")
    new = [(r.score, r.doc_id % 2) for r in score_by_language_models(docs, wanted).collect() if 400 <= r.doc_id < 800]
    assert min(s for s, good in new if good) > max(s for s, good in new if not good)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "a b"), (2, "")], "doc_id long, text string")
    for wanted in (docs.select("doc_id"), docs.select("doc_id").limit(0)):
        out = score_by_language_models(docs, wanted).collect()
        assert sorted(r.n_tokens for r in out) == [1, 1, 1, 3] and all(math.isfinite(r.score) for r in out)
    assert score_by_language_models(docs.limit(0), docs.select("doc_id")).count() == 0
