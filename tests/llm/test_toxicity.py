import random

import pytest

from tabreg.llm.toxicity import learn_lexicon, score_toxicity, without_toxic

# Made-up words that stand for insults in this test.
INSULTS = ["glorbak", "snivvle", "drungo"]


def made_up_texts(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        words = [f"w{rng.randrange(400)}ord" for _ in range(rng.randrange(5, 200))]
        toxic = int(i % 6 == 0)
        if toxic:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "s", "ish,"]))
        yield i, " ".join(words), toxic


@pytest.fixture(scope="module")
def tables(spark):
    rows = list(made_up_texts(900, 3))
    odd = [(5000, None, "x"), (5001, "", "x"), (None, "glorbak you glorbak", "x"), (5002, "you gl0rbak", "x"), (5002, "you gl0rbak", "x")]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + odd, "doc_id long, text string, score string").repartition(4)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5000, None), (None, 1)], "doc_id long, toxic int")
    return docs, labels, {i: y for i, _, y in rows}


def test_held_out_rows_are_told_apart(tables):
    docs, labels, truth = tables
    out = score_toxicity(docs, labels).collect()
    assert len(out) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in out)
    held = [r for r in out if r.held_out and r.doc_id in truth]
    assert 100 < len(held) < 260
    assert sum(r.predicted == truth[r.doc_id] for r in held) > 0.97 * len(held)
    assert [r.predicted for r in out if r.doc_id == 5002] == [1, 1]
    assert [r.predicted for r in out if r.doc_id in (5000, 5001)] == [0, 0]


def test_filter_keeps_columns(tables):
    docs, labels, truth = tables
    left = without_toxic(docs, labels)
    assert left.columns == docs.columns
    ids = {r.doc_id for r in left.collect()}
    assert len({i for i, y in truth.items() if not y} - ids) < 8 and len({i for i, y in truth.items() if y} & ids) < 8


def test_labels_of_one_kind_or_none(tables):
    docs, labels, _ = tables
    assert {r.score for r in score_toxicity(docs, labels.where("toxic = 0")).collect()} == {0.0}
    assert {r.score for r in score_toxicity(docs, labels.where("toxic = 1")).collect()} == {1.0}
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), labels).count() == 0


def test_lexicon_holds_rare_terms(spark):
    # Made-up texts: three of 400 toxic ones hold a word that no clean one holds.
    rows = [("some usual words" + " zorblax" * (i < 3), int(i < 400), i % 4) for i in range(4400)]
    terms, weights = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int, part int"))
    assert len(terms) and (weights[:, -1] >= 2).all()
