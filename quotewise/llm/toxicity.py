"""Toxicity by a string-kernel support vector machine.

Two words are alike when they share subsequences of three letters, the more
so the closer the letters stand; so "idiot" is still found in "idxiot" or
"i-d-i-o-t". Nyström landmarks (example words) turn this kernel into a few
hundred numbers per word, on which a linear support vector machine is
trained. As the kernel is a sum over subsequences, the machine and its
landmarks fold into one weight per subsequence, and scoring a text is a
lookup per letter triple.

Labels belong to documents. Words that stand in toxic documents far more
often than in others are the positive examples; a text is as toxic as its
most toxic word, and a logistic curve turns that margin into a score.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.tables import stored
from quotewise.llm.textarrays import LOWER, NOT_SPACE, slices, text_buffer, word_spans

DECAY = 0.7
SPAN = 5
LANDMARKS = 600
#: Clean words of the first training round; later ones add those taken for toxic.
FIRST_CLEAN = 8_000
#: Words that are turned into numbers at a time.
BLOCK_WORDS = 250
_SPACE, _NONE, _SYMBOLS = 30, 31, 32
#: a-z; four classes for the bytes of other letters; space; no letter.
_LETTER = np.full(256, _NONE, np.uint8)
_LETTER[97:123] = np.arange(26)
_LETTER[128:256] = 26 + np.arange(128) % 4
_LETTER[~NOT_SPACE] = _SPACE
_PATTERNS = [(j, k) for k in range(2, SPAN + 1) for j in range(1, k)]


def _apart(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space after each, so that no word runs on into the next text."""
    return np.insert(data, offsets[1:], 32), offsets + np.arange(len(offsets))


def _triples(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Subsequences of three letters in texts that are apart: ``(place of the
    middle letter, subsequence, weight)``. The first or last may be the space at
    the word's edge."""
    letters = np.full(len(data) + 2 * SPAN, _SPACE, np.int32)
    letters[SPAN : SPAN + len(data)] = _LETTER[LOWER[data]]
    # No subsequence leaves its word: words are numbered, and a space belongs to both sides.
    space = letters == _SPACE
    word = np.cumsum(space, dtype=np.int32)
    usable = letters != _NONE
    middle = usable & ~space
    n = len(data) + SPAN
    for j, k in _PATTERNS:
        a, b, c = slice(0, n), slice(j, n + j), slice(k, n + k)
        ok = middle[b] & usable[a] & usable[c] & (word[a] == word[b]) & (word[c] - space[c] == word[b])
        at = np.flatnonzero(ok)
        yield at + j - SPAN, (letters[at] * _SYMBOLS + letters[at + j]) * _SYMBOLS + letters[at + k], DECAY ** (k - 2)


@dataclass
class ToxicityModel:
    """A weight per subsequence, the bias, and the logistic curve."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    middle: float = 0.0

    def margins(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The largest margin of any word of each text; -9 without words."""
        data, offsets = _apart(data, offsets)
        gain, norm = np.zeros(len(data) + 1), np.zeros(len(data) + 1)
        for at, triple, weight in _triples(data):
            gain[at] += weight * self.weights[triple]
            norm[at] += weight * weight
        start, end, first = word_spans(data, offsets, NOT_SPACE)
        gains, norms = np.concatenate([[0.0], np.cumsum(gain)]), np.concatenate([[0.0], np.cumsum(norm)])
        margin = (gains[end] - gains[start]) / np.sqrt(np.maximum(norms[end] - norms[start], 1)) + self.bias
        out = np.full(len(offsets) - 1, -9.0)
        some = np.flatnonzero(np.diff(first))
        if len(some):
            out[some] = np.maximum.reduceat(margin, first[:-1][some])
        return out


def _features(words: list[str]) -> np.ndarray:
    """Normalised subsequence weights of each word."""
    data, offsets = _apart(*text_buffer(pa.array(words)))
    out = np.zeros((len(words), _SYMBOLS**3), np.float32)
    norm = np.zeros(len(words))
    for at, triple, weight in _triples(data):
        row = np.searchsorted(offsets, at, side="right") - 1
        np.add.at(out, (row, triple), weight)
        norm += np.bincount(row, minlength=len(words)) * weight * weight
    return out / np.sqrt(np.maximum(norm, 1))[:, None]


def _machine(x: np.ndarray, y: np.ndarray, importance: np.ndarray, ridge: float = 1e-5) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss. The
    normal equations are added up over blocks of rows, never copied whole."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        left, right = ridge * np.eye(len(w)), np.zeros(len(w))
        for i in range(0, len(x), BLOCK_WORDS):
            part, side, weight = x[i : i + BLOCK_WORDS].astype(np.float64), y[i : i + BLOCK_WORDS], importance[i : i + BLOCK_WORDS]
            weight = np.where(side * (part @ w) < 1, weight, 0.0)
            left += part.T @ (part * weight[:, None])
            right += part.T @ (weight * side)
        new = np.linalg.solve(left, right)
        if np.allclose(new, w, atol=1e-6):
            break
        w = (w + new) / 2
    return w


def _fit_words(found: dict[str, int], clean: list[str], hard_rounds: int = 6) -> ToxicityModel:
    """Train on the toxic words and a first part of the clean ones, then again
    with the clean words that came out as most toxic. A toxic word counts by the
    number of toxic documents that it was found in, so that many rare words do
    not outweigh a few common insults."""
    toxic, documents = list(found), np.array(list(found.values()), np.float64)
    landmarks = _features([*toxic[: LANDMARKS // 2], *clean[: LANDMARKS // 2]])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    good = values > 1e-6
    project = landmarks.T @ (vectors[:, good] / np.sqrt(values[good])).astype(np.float32)
    del landmarks

    def mapped(words: list[str]) -> np.ndarray:
        parts = [_features(words[i : i + BLOCK_WORDS]) @ project for i in range(0, len(words), BLOCK_WORDS)]
        return np.column_stack([np.concatenate(parts), np.ones(len(words), np.float32)])

    bad, rows = len(toxic), mapped([*toxic, *clean[:FIRST_CLEAN]])
    column = pa.array(clean)
    for _ in range(hard_rounds + 1):
        y = np.repeat([1.0, -1.0], [bad, len(rows) - bad])
        importance = np.full(len(rows), 10 / (len(rows) - bad))
        importance[:bad] = documents / documents.sum()
        w = _machine(rows, y, importance)
        model = ToxicityModel(project @ w[:-1].astype(np.float32), float(w[-1]))
        margins = np.concatenate([model.margins(data, offsets) for _, _, data, offsets in slices(column)])
        worst = np.argsort(-margins)[: FIRST_CLEAN // 4]
        rows = np.concatenate([rows, mapped([clean[i] for i in worst])])
    return model


def _explaining(pairs: dict[str, set[int]], rounds: int = 3, least: int = 2) -> list[str]:
    """Words that between them account for the toxic documents: always the one
    found in most documents not accounted for yet, over again for each round
    with the words left. Other words of copied documents add nothing to what
    the insults in them explain, and stay out."""
    chosen: list[str] = []
    for _ in range(rounds):
        covered: set[int] = set()
        waiting = [(-len(docs), word) for word, docs in pairs.items()]
        heapq.heapify(waiting)
        while waiting:
            gain, word = heapq.heappop(waiting)
            now = len(pairs[word] - covered)
            if now == -gain:
                chosen.append(word)
                covered |= pairs[word]
            elif now >= least:
                heapq.heappush(waiting, (-now, word))
        taken = set(chosen)
        pairs = {word: docs for word, docs in pairs.items() if word not in taken}
    return chosen


def _measure(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [model.margins(data, offsets) for _, _, data, offsets in slices(batch.column("text"))]
        rest = [i for i, name in enumerate(batch.schema.names) if name != "text"]
        columns = [batch.column(i) for i in rest] + [pa.array(np.concatenate([*found, np.zeros(0)]))]
        yield pa.RecordBatch.from_arrays(columns, [*(batch.schema.names[i] for i in rest), "margin"])


def train(labelled: DataFrame, most_rows: int = 20_000) -> ToxicityModel:
    """A model from ``text, toxic``. At most about ``most_rows`` rows, chosen
    by the hash of their text, are learned from, with all their words. Rows with a null text or label are left out. Without both
    kinds of label every text scores the share of toxic rows."""
    rows = labelled.where("text is not null and toxic is not null").select("text", "toxic")
    n = max(rows.count(), 1)
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1e6 * min(1.0, most_rows / n))
    sample = stored(chosen.withColumn("row", F.monotonically_increasing_id()), "labelled")
    size = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = size.get(1, 0), size.get(0, 0)
    flat = ToxicityModel(np.zeros(_SYMBOLS**3), 0.0, 0.0, -np.log((bad + 1) / (good + 1)))
    if not bad or not good:
        return flat
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,30}"), F.lit(0)))
    words = sample.select("toxic", F.when(F.col("toxic") == 1, F.col("row")).alias("row"), F.explode(found).alias("word"))
    counts = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"), F.collect_list("row").alias("rows"))
    counts = counts.withColumn("good", F.col("all") - F.col("bad"))
    lift = (F.col("bad") + 0.1) / bad / ((F.col("good") + 0.1) / good)
    scored = stored(counts.withColumn("lift", lift), "words")
    suspects = scored.where("lift > 20 and bad > 2").select("word", "rows").toArrow()
    pairs = {w: set(r) for w, r in zip(suspects["word"].to_pylist(), suspects["rows"].to_pylist())}
    toxic = {word: len(pairs[word]) for word in _explaining(pairs)}
    clean = scored.where("lift < 3 and good > 0").orderBy(F.xxhash64("word")).select("word").toArrow()["word"].to_pylist()
    if not toxic or not clean:
        return flat
    model = _fit_words(toxic, clean)
    seen = sample.select("text", "toxic").mapInArrow(lambda it: _measure(it, model), "toxic int, margin double").toArrow()
    return _calibrate(model, seen["margin"].to_numpy(), seen["toxic"].to_numpy())


def _calibrate(model: ToxicityModel, margin: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Put the curve's middle where it parts the labels best."""
    order = np.argsort(margin)
    margin, toxic = margin[order], toxic[order]
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum((1 - toxic)[::-1])[::-1], [0]])
    best = np.flatnonzero(wrong == wrong.min())
    edges = np.concatenate([[margin[0] - 1], margin, [margin[-1] + 1]])
    gap = max(best, key=lambda i: edges[i + 1] - edges[i])
    model.middle = float(edges[gap] + edges[gap + 1]) / 2
    model.slope = 6.0
    return model


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents without their text, with ``score`` from 0 to 1. Null and
    empty texts have no words and score close to 0; each row gets one score."""
    others = [c for c in documents.columns if c not in ("text", "margin", "score")]
    fields = documents.select(*others).schema.add("margin", "double")
    measured = documents.select("text", *others).mapInArrow(lambda it: _measure(it, model), fields)
    value = 1 / (1 + F.exp(-F.lit(float(model.slope)) * F.col("margin") + F.lit(float(model.slope or 1.0) * float(model.middle))))
    return measured.select(*others, value.alias("score"))
