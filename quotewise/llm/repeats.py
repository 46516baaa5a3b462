"""Long repeated byte strings, found with suffix arrays over content shards.

Every string of ``length`` bytes (a window) is named after the smallest hash
among its shorter substrings. Equal windows share that name, and neighbouring
windows mostly do, so a text is a sequence of short runs of windows with one
name. Only names that occur again matter, and most of their runs are equal as
a whole and need no search. What is left, one example of each different run,
goes to the shard of its name. A shard sorts the suffixes of its texts by
prefix doubling; within a stretch of suffixes that share ``length`` bytes, the
previous and next smaller positions give the longest previous factor, and the
same read backwards gives later matches. A name with more bytes than a shard
holds is not searched in one place: its windows are counted by their hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.llm.tables import stored
from quotewise.llm.textarrays import SpanHash, mix, slices

#: Bytes of example runs per shard, on average.
SHARD_BYTES = 2_000_000
_PLACE = np.uint64((1 << 26) - 1)


def _runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of windows with one name: first and last window, text, name, and
    the hash of all bytes that the run covers."""
    part = length // 3
    width = length - part + 1
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hashes = SpanHash(data)
    starts = np.arange(len(data) - part + 1)
    names = hashes.of(starts, starts + part)
    least = (names & ~_PLACE) | (starts.astype(np.uint64) & _PLACE)  # the leftmost of equals
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
    # A window lies in one text if no text ends inside it.
    text = np.searchsorted(offsets, np.arange(n), side="right") - 1
    whole = np.arange(n) + length <= offsets[text + 1]
    change = np.ones(n + 1, bool)
    change[1:-1] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    bounds = np.flatnonzero(change)
    first, last = bounds[:-1], bounds[1:] - 1
    last = np.minimum(last, offsets[text[first] + 1] - length)
    fine = whole[first]
    first, last = first[fine], last[fine]
    place = (first & ~int(_PLACE)) + (least[first] & _PLACE).astype(np.int64)
    place += np.where(place < first, int(_PLACE) + 1, 0)
    cover = mix(hashes.of(first, last + length) + (place - first).astype(np.uint64))
    return first, last, text[first], names[place], cover


def _named_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, data, offsets in slices(batch.column("text")):
            _, _, text, name, cover = _runs(data, offsets, length)
            number = np.arange(len(text)) - np.searchsorted(text, text)
            key = batch.column("key").take(pa.array(row + text))
            yield pa.RecordBatch.from_arrays([key, pa.array(number.astype(np.int32)), pa.array(name.view(np.int64)), pa.array(cover.view(np.int64))], ["key", "run", "name", "cover"])


def _examples(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed runs."""
    for batch in batches:
        wanted = batch.column("runs").to_pylist()
        for row, end, data, offsets in slices(batch.column("text")):
            first, last, text, name, cover = _runs(data, offsets, length)
            begin = np.searchsorted(text, np.arange(end - row))
            at = np.concatenate([np.zeros(0, np.int64), *(begin[k] + np.array(wanted[row + k]) for k in range(end - row))]).astype(np.int64)
            raw = data.tobytes()
            parts = [raw[i:j] for i, j in zip(first[at].tolist(), (last[at] + length).tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(name[at].view(np.int64)), pa.array(cover[at].view(np.int64)), pa.array(parts, pa.binary())], ["name", "cover", "bytes"])


def suffix_order(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in order of the ``length`` bytes that start there, equal ones
    by position, and whether each shares them all with the one before."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    rank = np.zeros(n, np.uint64)
    for j in range(8):
        rank = (rank << np.uint64(8)) | padded[j : j + n]
    rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
    known = 8
    while known < length:
        step = min(known, length - known)
        after = np.zeros(n, np.uint64)
        after[: n - step] = rank[step:] + np.uint64(1)
        rank = np.unique((rank << np.uint64(32)) | after, return_inverse=True)[1].astype(np.uint64)
        known += step
    order = np.argsort(rank, kind="stable")
    return order, np.concatenate([[False], rank[order][1:] == rank[order][:-1]])


def longest_factors(data: np.ndarray, length: int, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether ``length`` bytes from each usable position also start at an
    earlier, and at a later, usable position."""
    order, same = suffix_order(data, length)
    keep = usable[order]
    stretch = np.cumsum(~same)[keep]
    order = order[keep]
    # In a stretch positions ascend: the previous smaller one is the neighbour before.
    near = stretch[1:] == stretch[:-1]
    earlier, later = np.zeros(len(data), bool), np.zeros(len(data), bool)
    earlier[order[1:]] = near
    later[order[:-1]] = near
    return earlier, later


def _search(shard: pa.Table, length: int) -> pa.Table:
    parts = shard.column("bytes").to_pylist()
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    begin = np.cumsum(sizes) - sizes
    usable = np.ones(len(data), bool)
    tails = (begin + sizes)[:, None] - np.arange(1, length)
    usable[tails.ravel()] = False
    earlier, later = longest_factors(data, length, usable)
    found = np.flatnonzero(earlier | later)
    owner = np.searchsorted(begin, found, side="right") - 1
    cut = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
    stop = np.append(cut[1:], len(found)) - 1
    return pa.table({
        "cover": shard.column("cover").take(pa.array(owner[cut])).cast(pa.int64()),
        "low": (found[cut] - begin[owner[cut]]).astype(np.int32),
        "high": (found[stop] - begin[owner[cut]]).astype(np.int32),
    })


def _window_names(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Hash and place of every window of the example runs."""
    for batch in batches:
        parts = batch.column("bytes").to_pylist()
        sizes = np.array([len(p) for p in parts], np.int64)
        each = sizes - length + 1
        owner = np.repeat(np.arange(len(parts)), each)
        at = np.arange(len(owner)) - (np.cumsum(each) - each)[owner]
        start = (np.cumsum(sizes) - sizes)[owner] + at
        names = SpanHash(np.frombuffer(b"".join(parts), np.uint8)).of(start, start + length).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("cover").take(pa.array(owner)), pa.array(at.astype(np.int32)), pa.array(names)], ["cover", "at", "window"])


def _counted(examples: DataFrame, length: int) -> DataFrame:
    """What ``_search`` finds, for names of any size."""
    windows = stored(examples.mapInArrow(lambda it: _window_names(it, length), "cover long, at int, window long"), "windows")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    # A run has fewer windows than ``length``; neighbours differ from their rank by the same number.
    rank = F.row_number().over(Window.partitionBy("cover").orderBy("at"))
    found = windows.join(again, "window", "left_semi").select("cover", "at", (F.col("at") - rank).alias("stretch"))
    return found.groupBy("cover", "stretch").agg(F.min("at").alias("low"), F.max("at").alias("high")).drop("stretch")


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Texts without the windows found, as digests."""
    for batch in batches:
        found = batch.column("found").to_pylist()
        for row, end, data, offsets in slices(batch.column("text")):
            first, last, text, _, _ = _runs(data, offsets, length)
            begin = np.searchsorted(text, np.arange(end - row))
            depth = np.zeros(len(data) + 1, np.int32)
            for k in range(end - row):
                for hit in found[row + k] or []:
                    i = begin[k] + hit["run"]
                    low, high = (first[i], last[i]) if hit["low"] is None else (first[i] + hit["low"], first[i] + hit["high"])
                    depth[low] += 1
                    depth[high + length] -= 1
            gone = np.cumsum(depth[:-1]) > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            opens[inner] |= gone[inner]
            removed, spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, opens))
            kept = [data[i:j][~gone[i:j]].tobytes() for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, end - row), pa.array(np.diff(offsets)), pa.array(np.diff(removed)), pa.array(np.diff(spans)),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )


def drop_repeated_strings(documents: DataFrame, length: int = 200) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes), ``kept_sha256`` and ``kept``, the bytes left.

    A byte goes if any string of ``length`` bytes around it also starts at
    another place of the corpus, the same document included. Texts are UTF-8
    bytes, so what is left may begin inside a character. Null texts are empty,
    shorter texts stay whole, and repeated rows are repeats of each other.
    Other columns are ignored.
    """
    docs = documents.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    runs = stored(docs.mapInArrow(lambda it: _named_runs(it, length), "key long, run int, name long, cover long"), "runs")
    covers = runs.groupBy("name", "cover").agg(F.count("*").alias("n"), F.min(F.struct("key", "run")).alias("example"))
    names = covers.groupBy("name").agg(F.count("*").alias("covers"), F.sum("n").alias("n")).where("n > 1")
    covers = stored(covers.join(names.select("name", "covers"), "name"), "covers")

    wanted = covers.where("covers > 1").groupBy("example.key").agg(F.collect_list("example.run").alias("runs"))
    examples = docs.dropDuplicates(["key"]).join(wanted, "key").mapInArrow(lambda it: _examples(it, length), "name long, cover long, bytes binary")
    examples = stored(examples, "examples")
    size = examples.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    large = examples.groupBy("name").agg(F.sum(F.octet_length("bytes")).alias("size")).where(F.col("size") > SHARD_BYTES).select("name")
    large = stored(large, "large")
    shard = F.pmod(F.xxhash64("name"), F.lit(size // SHARD_BYTES + 1)).alias("shard")
    small = examples.join(large, "name", "left_anti")
    partly = small.groupBy(shard).applyInArrow(lambda t: _search(t, length), "cover long, low int, high int")
    if not large.isEmpty():
        partly = partly.unionByName(_counted(examples.join(large, "name", "left_semi"), length))

    whole = covers.where("n > 1").select("cover", F.lit(None).cast("int").alias("low"), F.lit(None).cast("int").alias("high"))
    found = runs.join(whole.unionByName(partly), "cover").groupBy("key").agg(F.collect_set(F.struct("run", "low", "high")).alias("found"))
    return docs.join(found, "key", "left").mapInArrow(
        lambda it: _cut(it, length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
