import random
from collections import Counter

import pytest

from tabreg.llm import spelling
from tabreg.llm.spelling import spelling_forms, text_words


def edits(word, letters):
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cut if b} | {a + c + b[1:] for a, b in cut if b for c in letters}
            | {a + c + b for a, b in cut for c in letters}) - {word}


def plain(occurrences, least_length=6, least_count=5, times=5):
    counts = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= least_length and n >= least_count}
    letters, rows, forms = {c for w in counts for c in w}, {}, {}
    for word, n in counts.items():
        near = [w for w in edits(word, letters) if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= times * n:
            forms[word] = best
        rows[word] = (forms.get(word), n, len(near), counts.get(forms.get(word)))
    out = []
    for word, (form, n, n_near, form_n) in rows.items():
        root = word
        while root in forms:
            root = forms[root]
        out.append((word, form, root, n, n_near, form_n))
    return sorted(out)


@pytest.mark.parametrize("block", [2048, 7])
def test_equals_plain_python(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(block)
    stems = ["".join(rng.choices("abé", k=rng.randrange(5, 12))) for _ in range(60)] + ["caravan", "😀mosaic", "aaaaaa", "aaaaaaa"]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([5, 30, 200])
        for near in rng.sample(sorted(edits(stem, "abcé")), 6):
            words += [near] * rng.choice([1, 5, 6, 40])
    words += ["short", None, ""] * 9
    rng.shuffle(words)
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n int").repartition(5)
    assert sorted(map(tuple, spelling_forms(df).collect())) == plain(words)


def test_forms_are_followed_to_the_end(spark):
    chain = ["letters" + "abcdef"[:k] for k in range(5)]
    words = [w for k, w in enumerate(chain) for _ in range(5 * 5**(4 - k))]
    found = {r.word: r.root for r in spelling_forms(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found == {w: "letters" for w in chain}


def test_words_of_texts(spark):
    rows = [(1, "It's ÉTÉ, Été\nx2y straße÷a"), (2, None), (3, ""), (None, "Lone"), (4, "Long texts " * 50000)]
    found = Counter(map(tuple, text_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert found == Counter({(1, w): 1 for w in ["it", "s", "ÉtÉ", "Été", "x", "y", "straße÷a"]}
                            | {(None, "lone"): 1, (4, "long"): 50000, (4, "texts"): 50000})


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string")).collect() == []
