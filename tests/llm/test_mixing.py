import math
import random
from collections import Counter

import pytest

from tabreg.llm.mixing import mix_sources, source_weights


def weights(spark, tokens, **target):
    df = spark.createDataFrame(list(tokens.items()), "source_key string, tokens long")
    return {r.source_key: r for r in source_weights(df, **target).collect()}


def test_targets_are_met(spark):
    tokens = {"a": 100_000, "b": 10_000, "c": 1000, "d": 500}
    found = weights(spark, tokens, max_repetition=3.0)
    times = [r.weight / r.share for r in found.values()]
    assert max(times) / min(times) == pytest.approx(3, rel=1e-3)
    assert sum(r.weight for r in found.values()) == pytest.approx(1)
    x = found["a"].exponent
    assert found["a"].weight / found["c"].weight == pytest.approx(100 ** x, rel=1e-6)
    found = weights(spark, tokens, entropy=1.0)
    assert -sum(r.weight * math.log(r.weight) for r in found.values()) == pytest.approx(1.0, abs=1e-3)
    assert weights(spark, tokens, entropy=9.0)["a"].weight == pytest.approx(0.25)
    assert weights(spark, {"a": 5})["a"].weight == 1


def test_budgets(spark):
    rng = random.Random(2)
    sources = ["big"] * 700 + ["small"] * 60 + [None] * 40
    rows = [(i, f"t{i} " * rng.randrange(20, 60), s, 1) for i, s in enumerate(sources)]
    rows += [(None, None, "small", None), (5000, "", "small", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, tokens long").repartition(4)
    out = mix_sources(df, max_repetition=2.5).collect()
    size = Counter()
    for _, text, source, _ in rows:
        size[source] += len((text or "").split()) + 1
    used, times = Counter(), Counter()
    weight = {}
    for r in out:
        used[r.source] += len((r.text or "").split()) + 1
        times[r.doc_id, r.source] += 1
        weight[r.source] = r.mix_weight
    assert set(times) == {(r[0], r[2]) for r in rows} and set(times.values()) <= {1, 2, 3}
    total = size["big"] / weight["big"]
    for s in size:
        assert -0.01 < used[s] - weight[s] * total < 62
    half = mix_sources(df, budget=8000).collect()
    assert 8000 <= sum(len((r.text or "").split()) + 1 for r in half) < 8200
    assert mix_sources(df.limit(0)).count() == 0
