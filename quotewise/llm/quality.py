"""Text quality by the perplexity of a Kneser-Ney n-gram model.

The model reads characters, so it judges words it has never seen. Capitals
A-Z are one symbol and so are digits. Each word starts with a symbol that says
whether it is new; a word that repeats the one before it is that symbol alone. Counts come from the trusted documents, and the model's
table grows with what they contain. Modified Kneser-Ney smoothing, interpolated
down to single symbols, is a chain of grouped counts and joins on contexts.

The logarithm of a smoothed probability is a sum: every known n-gram that ends
at a symbol adds a number of its own, and so does every known context. A
document's surprise is therefore the sum, over the model's entries, of the
entry's number times the times it occurs. Entries can be split by hash into
shards of a fixed size, and one shard after the other is joined to the texts,
each adding its part.

A document is rejected when its perplexity lies above what nearly all trusted
documents of its language stay below. The documents that set this limit are
not among those that were counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.llm.tables import stored
from quotewise.llm.textarrays import NOT_SPACE, SpanHash, slices, word_spans
from quotewise.operators.sequence import attach_per_key

ORDER = 5
#: Bits of a symbol: the lowest of a character's code point.
BITS = 12
#: Entries of the model that a task holds at a time, 12 bytes each.
SHARD_ENTRIES = 2_000_000
_SYMBOL = np.arange(256, dtype=np.int64)
_SYMBOL[65:91] = ord("A")
_SYMBOL[48:58] = ord("0")
_SYMBOL[9] = ord(" ")
_SYMBOL[13] = ord("\n")
_REPEAT, _START, _NEW = 1, 2, 3
#: The context in which a word is told to be new or a repeat.
_WORD = sum(4 << BITS * i for i in range(1, ORDER))
_TASK_GRAMS = 1 << 21


def _symbols(data: np.ndarray) -> np.ndarray:
    """For each byte that begins a character, the character's symbol."""
    symbols = _SYMBOL[data]
    tail = np.concatenate([data & 0x3F, np.zeros(3, np.uint8)]).astype(np.int64)
    two, three, four = (np.flatnonzero((data >= low) & (data < high)) for low, high in ((0xC0, 0xE0), (0xE0, 0xF0), (0xF0, 0xF8)))
    symbols[two] = (data[two] & 0x1F).astype(np.int64) << 6 | tail[two + 1]
    symbols[three] = tail[three + 1] << 6 | tail[three + 2]
    symbols[four] = tail[four + 2] << 6 | tail[four + 3]
    return np.maximum(symbols, 5)  # those below have a meaning of their own


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each symbol, and where each text's begin."""
    symbols = _symbols(data)
    keep = (data & 0xC0) != 0x80  # one symbol per character, not per byte
    start, end, _ = word_spans(data, offsets, NOT_SPACE)
    names = SpanHash(data).of(start, end)
    again = np.flatnonzero(names[1:] == names[:-1]) + 1
    again = again[np.searchsorted(offsets, start[again], side="right") == np.searchsorted(offsets, start[again - 1], side="right")]
    symbols[start[again]] = _REPEAT
    if len(again):
        # The symbol stands for the word and the space before it.
        gone = np.zeros(len(data) + 1, np.int32)
        gone[end[again - 1]] += 1
        gone[end[again]] -= 1
        keep &= np.cumsum(gone[:-1]) == 0
        keep[start[again]] = True
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    places = kept_before[offsets]
    kept = symbols[keep]
    # Texts are parted by start symbols, so no n-gram crosses from one to the next.
    at = np.arange(len(kept)) + (ORDER - 1) * (np.searchsorted(places, np.arange(len(kept)), side="right"))
    spaced = np.full(len(kept) + (ORDER - 1) * len(offsets), _START, np.int64)
    spaced[at] = kept
    grams = np.zeros(len(kept), np.int64)
    for j in range(ORDER):
        grams = grams << BITS | spaced[at - (ORDER - 1) + j]
    # Every word is new or a repeat, whatever stands before it: one text that
    # repeats a word at length must not make long repeats likely.
    grams[kept == _REPEAT] = _WORD | _REPEAT
    first = kept_before[start]
    first = first[kept[first] != _REPEAT]
    return np.insert(grams, first, _WORD | _NEW), places + np.searchsorted(first, places)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        gram, n = np.unique(np.concatenate([*held, np.zeros(0, np.int64)]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n.astype(np.int64))], ["gram", "n"])

    for batch in batches:
        for _, _, data, offsets in slices(batch.column("text")):
            held.append(_grams(data, offsets)[0])
            size += len(held[-1])
            if size > _TASK_GRAMS:
                yield flush()
                held, size = [], 0
    yield flush()


def _shorter(order: int) -> int:
    """The bits of the last ``order`` symbols."""
    return (1 << BITS * order) - 1


def _tag(order: int, context: bool = False) -> int:
    """What tells the entries of n-grams and contexts of each order apart."""
    tag = (order + 8 * context) << BITS * ORDER
    return tag - (1 << 64) if tag >> 63 else tag


def kneser_ney(counts: DataFrame) -> DataFrame:
    """The entries ``(key, value)`` of a model, from counts ``(gram, n)`` of
    n-grams of the highest order.

    A context's value is the logarithm of the weight that it hands down to the
    next shorter one. An n-gram's value is what its own probability adds to the
    handed down one.
    """
    tables, lower, entries = {ORDER: counts}, None, []
    for order in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts in how many different contexts it continues.
        gram = F.col("gram").bitwiseAND(F.lit(_shorter(order)))
        tables[order] = stored(tables[order + 1].groupBy(gram.alias("gram")).agg(F.count("*").alias("n")), f"counts{order}")
    for order in range(1, ORDER + 1):
        c = tables[order]
        # Counts of counts: four numbers.
        n1, n2, n3, n4 = c.agg(*[F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4)]).first()
        y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
        discount = [min(max(k - (k + 1) * y * b / a, 0.1), 0.9 * k) if a and b else 0.5 * k for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        d = F.when(F.col("n") == 1, discount[0]).when(F.col("n") == 2, discount[1]).otherwise(discount[2])
        rows = c.withColumn("context", F.shiftright("gram", BITS)).withColumn("d", d)
        contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("d").alias("spare"))
        own = rows.join(contexts, "context")
        if lower is None:
            own = own.withColumn("q", F.lit(1 / (1 << BITS)))
        else:
            suffix = F.col("gram").bitwiseAND(F.lit(_shorter(order - 1)))
            own = own.withColumn("suffix", suffix).join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("q")), "suffix")
        down = F.col("spare") / F.col("total") * F.col("q")
        p = (F.col("n") - F.col("d")) / F.col("total") + down
        lower = stored(own.select("gram", p.alias("p"), F.log(p / down).alias("value")), f"grams{order}")
        entries.append(lower.select(F.col("gram").bitwiseOR(F.lit(_tag(order))).alias("key"), "value"))
        entries.append(contexts.select(F.col("context").bitwiseOR(F.lit(_tag(order, True))).alias("key"), F.log(F.col("spare") / F.col("total")).alias("value")))
    return reduce(DataFrame.unionByName, entries)


def train(trusted: DataFrame) -> DataFrame:
    """The model of the ``text`` of all ``trusted`` rows."""
    counts = trusted.select("text").mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return stored(kneser_ney(stored(counts, "counts")), "model")


def _found(keys: np.ndarray, shard: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The values of ``keys``, 0 for those that the shard does not hold."""
    at = np.minimum(np.searchsorted(shard[0], keys), len(shard[0]) - 1)
    return np.where(shard[0][at] == keys, shard[1][at], 0.0)


def _log_p(grams: np.ndarray, shard: tuple[np.ndarray, np.ndarray], order: int = ORDER) -> np.ndarray:
    """What a shard adds to the logarithm of each n-gram's probability."""
    unique, place = np.unique(grams, return_inverse=True)
    value = _found(unique | _tag(order), shard) + _found(unique >> BITS | _tag(order, True), shard)
    if order > 1:
        value += _log_p(unique & _shorter(order - 1), shard, order - 1)
    return value[place]


def _score(batches: Iterator[pa.RecordBatch], shard: tuple[np.ndarray, np.ndarray], first: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        symbols, surprise = [np.zeros(0, np.int64)], [np.zeros(0)]
        for _, _, data, offsets in slices(batch.column("text")):
            grams, places = _grams(data, offsets)
            n = np.diff(places) * first
            symbols.append(n)
            surprise.append(n * (BITS * math.log(2)) - np.diff(np.concatenate([[0.0], np.cumsum(_log_p(grams, shard))])[places]))
        columns = [batch.column("name"), batch.column("lang"), pa.array(np.concatenate(symbols)), pa.array(np.concatenate(surprise))]
        yield pa.RecordBatch.from_arrays(columns, ["name", "lang", "symbols", "surprise"])


def text_name() -> Column:
    """A name of 128 bits for a row's ``text`` and ``lang``."""
    return F.unhex(F.md5(F.concat(F.to_json(F.struct("lang")), F.coalesce("text", F.lit("")))))


def perplexity(documents: DataFrame, model: DataFrame) -> DataFrame:
    """``(name, lang, perplexity)`` for every different text: the perplexity per
    symbol, null for texts without symbols.

    Texts are read once per shard of the model and never shuffled.
    """
    texts = documents.select(text_name().alias("name"), F.col("lang").cast("string").alias("lang"), "text")
    n_shards, parts = max(1, math.ceil(model.count() / SHARD_ENTRIES)), []
    for i in range(n_shards):
        entries = model.where(F.pmod(F.xxhash64("key"), F.lit(n_shards)) == i).toArrow().sort_by("key")
        # One more entry, which no n-gram has, keeps an empty shard searchable.
        keys = np.append(entries.column("key").to_numpy(), np.iinfo(np.int64).max)
        shard = keys, np.append(entries.column("value").to_numpy(), 0).astype(np.float32)
        scored = texts.mapInArrow(lambda it, s=shard, f=i == 0: _score(it, s, f), "name binary, lang string, symbols long, surprise double")
        parts.append(stored(scored, "surprise"))
    # Copies of a text add to both sums alike.
    total = reduce(DataFrame.unionByName, parts).groupBy("name", "lang").agg(F.sum("symbols").alias("n"), F.sum("surprise").alias("s"))
    return total.select("name", "lang", F.when(F.col("n") > 0, F.exp(F.col("s") / F.col("n"))).alias("perplexity"))


def verdicts(documents: DataFrame, trusted: DataFrame, quantile: float = 0.999, slack: float = 1.5) -> DataFrame:
    """``(name, perplexity, most, accepted)`` for every different text and language.

    ``trusted`` holds the ``doc_id`` of the documents to learn from. Four in
    five are counted, all others set the limits: ``slack`` times the ``quantile``
    of their perplexities in a language. A language with too few for that quantile,
    or a null one, has at least the limit of all languages together. Null and empty texts have no perplexity
    and are accepted; so is everything when no trusted document sets a limit.
    """
    # Only ids are matched with texts: no text is shuffled for up to two million of them.
    good = attach_per_key(documents.select("doc_id", "lang", "text"), trusted.select("doc_id").distinct(), ["doc_id"], "left_semi")
    sets_limit = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = stored(perplexity(documents, train(good.where(~sets_limit))), "scores")
    known = attach_per_key(scores, good.where(sets_limit).select(text_name().alias("name")).distinct(), ["name"], "left_semi")
    limit = (F.percentile_approx("perplexity", quantile, 10_000) * slack).alias("own")
    by_language = known.where("lang is not null").groupBy("lang").agg(limit, F.count("perplexity").alias("n"))
    overall = F.lit(known.agg(limit).first()["own"]).cast("double")
    most = F.when(F.col("n") * (1 - quantile) >= 1, F.col("own")).otherwise(F.greatest("own", overall))
    judged = attach_per_key(scores, by_language, ["lang"], "left").select("name", "perplexity", most.alias("most"))
    return judged.withColumn("accepted", F.coalesce(F.col("perplexity") <= F.col("most"), F.lit(True)))


def judge(documents: DataFrame, trusted: DataFrame, quantile: float = 0.999, slack: float = 1.5) -> DataFrame:
    """The documents with their ``perplexity``, ``most`` (the limit of their
    language) and ``accepted``, by :func:`verdicts`. Columns named like these, or
    ``name``, are replaced."""
    rows = documents.drop("perplexity", "most", "accepted").withColumn("name", text_name())
    return attach_per_key(rows, verdicts(documents, trusted, quantile, slack), ["name"], "left").drop("name")


def keep_accepted(documents: DataFrame, trusted: DataFrame, quantile: float = 0.999, slack: float = 1.5) -> DataFrame:
    """The documents that :func:`verdicts` accepts. Only names of rejected texts
    are matched with the rows."""
    rejected = verdicts(documents, trusted, quantile, slack).where("not accepted").select("name")
    return attach_per_key(documents.withColumn("name", text_name()), rejected, ["name"], "left_anti").drop("name")
