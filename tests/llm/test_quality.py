"""The language model against a direct computation, on texts made up for the test."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from quotewise.llm import quality


def _grams(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return [tuple(int(g) >> quality.BITS * i & 4095 for i in reversed(range(quality.ORDER))) for g in quality._grams(data, np.array([0, len(data)]))[0]]


def _direct_model(texts):
    """Smoothed probabilities by recursion over plain dictionaries."""
    counts = {quality.ORDER: Counter(g for t in texts for g in _grams(t))}
    for k in range(quality.ORDER - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    discounts, totals, spare = {}, defaultdict(int), defaultdict(float)
    for k, c in counts.items():
        n = [0, *[sum(v == i for v in c.values()) for i in (1, 2, 3, 4)]]
        y = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
        d = [min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.1), 0.9 * i) if n[i] and n[i + 1] else 0.5 * i for i in (1, 2, 3)]
        discounts[k] = d
        for g, v in c.items():
            totals[g[:-1], k] += v
            spare[g[:-1], k] += d[min(v, 3) - 1]

    def p(g):
        if not g:
            return 1 / 4096
        k, context = len(g), (g[:-1], len(g))
        if not totals[context]:
            return p(g[1:])
        v = counts[k][g]
        own = v - discounts[k][min(v, 3) - 1] if v else 0
        return own / totals[context] + spare[context] / totals[context] * p(g[1:])

    return p


@pytest.mark.parametrize("entries", [150, 1_000_000])
def test_perplexity_equals_a_direct_computation(spark, monkeypatch, entries):
    monkeypatch.setattr(quality, "SHARD_ENTRIES", entries)
    learnt = ["The cat sat. The cat ran off.", "A cat, 12 dogs and the the rat", "ещё один кот 漢字 😀", ""]
    asked = ["The cat ran", "xyz ж 漢", "the the the", "The cat ran", "", None, "😀", "\n \t"]
    docs = spark.createDataFrame([(t, "en") for t in asked], "text string, lang string")
    model = quality.train(spark.createDataFrame([(t,) for t in learnt], "text string"))
    p = _direct_model(learnt)
    expected = sorted(math.exp(-sum(math.log(p(g)) for g in _grams(t)) / len(_grams(t))) for t in {t for t in asked if t})
    got = quality.perplexity(docs, model).collect()
    assert sorted(r.perplexity for r in got if r.perplexity is not None) == pytest.approx(expected, rel=1e-5)
    assert sum(r.perplexity is None for r in got) == 1  # null and empty texts are one


def test_random_letters_of_any_alphabet_are_rejected(spark):
    r = random.Random(3)
    parts = ["ко", "ра", "сти", "на", "вел", "про"]
    prose = [" ".join("".join(r.choices(parts, k=r.randint(1, 3))) for _ in range(120)) for _ in range(60)]
    noise = ["".join(r.sample(t.replace(" ", ""), len(t.replace(" ", "")))) for t in prose[:5]]
    noise = [" ".join(t[i : i + 5] for i in range(0, len(t), 5)) for t in noise]
    rows = [(i, t, "ru", "own") for i, t in enumerate([*prose, *noise])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, own string")
    trusted = spark.range(40).toDF("doc_id")
    judged = quality.judge(docs, trusted)
    assert {x.doc_id for x in judged.collect() if not x.accepted} == set(range(60, 65))
    kept = quality.keep_accepted(docs, trusted)
    assert kept.columns == docs.columns and {x.doc_id for x in kept.collect()} == set(range(60))
