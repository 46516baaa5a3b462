"""Benchmark decontamination with a positional inverted index.

The corpus is indexed in shards. A shard holds, for some whole documents,
every word with the sorted list of its positions. A phrase is found from its
rarest word: that word's positions, moved back by its place in the phrase,
are the candidate starts, and each further word keeps those candidates that
its own list confirms. Phrases come in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.tables import stored
from quotewise.llm.textarrays import ALNUM, slices, text_buffer, word_hashes

#: Benchmark items that are searched for at a time.
ITEMS_PER_BLOCK = 5_000
_SHARD_BYTES = 1 << 20
_POSITION_BITS = 26
_SHARD = "rows binary, doc_ids binary, has_id binary, first binary, terms binary, counts binary, positions binary"


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in slices(batch.column("text"), _SHARD_BYTES):
            words, first = word_hashes(data, offsets, ALNUM)
            bits = np.uint64(_POSITION_BITS)
            if len(words) >> _POSITION_BITS:  # one very long text
                positions = np.argsort(words >> bits, kind="stable")
                terms = words[positions] >> bits
            else:
                postings = (words >> bits << bits) | np.arange(len(words), dtype=np.uint64)
                postings.sort()
                terms, positions = postings >> bits, postings & np.uint64((1 << _POSITION_BITS) - 1)
            begins = np.flatnonzero(np.diff(terms, prepend=np.uint64(0xFFFFFFFFFFFFFFFF)))
            doc = batch.column("doc_id").slice(row, end - row)
            parts = [
                batch.column("row").slice(row, end - row).to_numpy(),
                doc.fill_null(0).to_numpy(),
                doc.is_valid().to_numpy(zero_copy_only=False),
                first.astype(np.int64),
                terms[begins],
                np.diff(begins, append=len(terms)).astype(np.uint32),
                positions.astype(np.uint32),
            ]
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], [f.split()[0] for f in _SHARD.split(", ")])


def positional_index(documents: DataFrame) -> DataFrame:
    """Shards of the inverted index of ``doc_id, text``, one row each. Write
    it once and search it for every new benchmark. Words are runs of ASCII
    letters, digits and non-ASCII characters, A-Z folded."""
    return documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(_shards, _SHARD)


class PhraseSet:
    """The windows of some benchmark items, as arrays of words."""

    def __init__(self, items: pa.Table, window: int) -> None:
        data, offsets = text_buffer(items.column("text"))
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        words, first = word_hashes(data, offsets, ALNUM)
        counts = np.diff(first)
        each = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
        self.item = np.repeat(np.arange(len(counts)), each)
        self.item_ids = items.column("item_id").to_pylist()
        self.length = np.minimum(counts, window)[self.item]
        start = first[:-1][self.item] + np.arange(len(self.item)) - (np.cumsum(each) - each)[self.item]
        place = start[:, None] + np.minimum(np.arange(window), self.length[:, None] - 1)
        self.terms, term = np.unique(words >> np.uint64(_POSITION_BITS), return_inverse=True)
        self.windows = term[place] if len(words) else np.zeros((0, window), int)
        self.places = np.minimum(np.arange(window), self.length[:, None] - 1)


def _search(shard: dict[str, np.ndarray], phrases: PhraseSet, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """``(phrase, start)`` of every match in a shard."""
    terms, counts, positions = shard["terms"], shard["counts"].astype(np.int64), shard["positions"].astype(np.int64)
    begins = np.cumsum(counts) - counts
    at = np.minimum(np.searchsorted(terms, phrases.terms), max(len(terms) - 1, 0))
    present = terms[at] == phrases.terms if len(terms) else np.zeros(len(phrases.terms), bool)
    frequency = np.where(present, counts[at], 0) if len(terms) else np.zeros(len(phrases.terms), np.int64)
    often = frequency[phrases.windows]
    phrase = np.flatnonzero(often.min(axis=1) > 0) if len(often) else np.zeros(0, int)
    order = np.argsort(often[phrase], axis=1, kind="stable")
    rare = order[:, 0]
    n = often[phrase, rare]
    which = np.repeat(np.arange(len(phrase)), n)
    step = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
    start = positions[begins[at[phrases.windows[phrase, rare]]][which] + step] - phrases.places[phrase, rare][which]
    # One sorted array of (term, position) answers "is this term near there?".
    wide = np.int64(1) << np.int64(40)
    lists = np.repeat(np.arange(len(terms)), counts) * wide + positions
    for k in range(1, phrases.windows.shape[1]):
        place = order[which, k]
        term = at[phrases.windows[phrase[which], place]]
        wanted = term * wide + np.maximum(start + phrases.places[phrase[which], place], 0)
        found = np.searchsorted(lists, wanted - slop)
        near = lists[np.minimum(found, len(lists) - 1)] if len(lists) else wanted
        keep = (found < len(lists)) & (near <= wanted + slop) & (near // wide == term)
        which, start = which[keep], start[keep]
    doc = np.searchsorted(shard["first"], start, side="right") - 1
    whole = (start >= 0) & (start + phrases.length[phrase[which]] <= shard["first"][np.minimum(doc + 1, len(shard["first"]) - 1)])
    return phrase[which][whole], start[whole]


def _matches(batches: Iterator[pa.RecordBatch], phrases: PhraseSet, slop: int) -> Iterator[pd.DataFrame]:
    kinds = {"rows": np.int64, "doc_ids": np.int64, "has_id": bool, "first": np.int64, "terms": np.uint64, "counts": np.uint32, "positions": np.uint32}
    for batch in batches:
        for row in range(batch.num_rows):
            shard = {name: np.frombuffer(batch.column(name)[row].as_buffer(), kind) for name, kind in kinds.items()}
            phrase, start = _search(shard, phrases, slop)
            first = shard["first"]
            hit: list[list[int]] = [[] for _ in shard["rows"]]
            items: list[list] = [[] for _ in shard["rows"]]
            doc = np.searchsorted(first, start, side="right") - 1
            for d in np.unique(doc).tolist():
                own = doc == d
                covered = start[own, None] + phrases.places[phrase[own]] - first[d]
                hit[d] = np.unique(covered).tolist()
                items[d] = list(dict.fromkeys(phrases.item_ids[i] for i in np.unique(phrases.item[phrase[own]]).tolist()))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(shard["rows"]),
                    pa.array(shard["doc_ids"], mask=~shard["has_id"]),
                    pa.array(np.diff(first)),
                    pa.array(hit, pa.list_(pa.int64())),
                    pa.array(items, pa.list_(pa.int64())),
                ],
                ["row", "doc_id", "n_words", "hit", "items"],
            )


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``hit`` (positions of its
    words inside a benchmark window) and ``items`` (the ``item_id`` values
    whose windows occur in it).

    A window is ``window`` consecutive words of an item, or all its words if
    it has fewer. With ``slop`` above 0, each word may lie up to that many
    words from its place. Null and empty texts have no words and match
    nothing. Repeated rows each get a row; repeated items are named once. Items with a null ``item_id`` are
    searched for and named null. Other columns are ignored; an empty
    benchmark leaves every document clean.
    """
    index = stored(positional_index(documents), "index")
    items = benchmark.select("item_id", "text").where("text is not null")
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    parted = stored(items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))), "items")
    found = None
    for block in range(blocks):
        phrases = PhraseSet(parted.where(F.col("block") == block).select("item_id", "text").toArrow(), window)
        part = index.mapInArrow(
            lambda it, phrases=phrases: _matches(it, phrases, slop), "row long, doc_id long, n_words long, hit array<long>, items array<long>"
        )
        found = part if found is None else found.unionByName(part)
    if blocks == 1:
        return found.drop("row")
    merged = found.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        *(F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hit", "items")),
    )
    return merged.drop("row")
