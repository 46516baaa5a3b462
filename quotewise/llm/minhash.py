"""Near-duplicate documents by SuperMinHash signatures.

A document is the set of its word shingles. Each shingle visits the
registers of the signature in a random order of its own; its value in the
register it visits at step *j* lies in ``[j, j + 1)``. The registers of one
shingle are therefore correlated, which lowers the variance of the estimate,
and a signature is final as soon as a step ends with no register empty.

Equal sets become one node first, so thousands of copies cost one row.
Nodes that agree on a band of the signature meet in a bucket. Buckets never
emit all pairs:

1. every node is compared with one centre per bucket (the same centre in
   most buckets of a group), and links found join nodes into components;
2. nodes of one bucket that are still apart are compared only where a link
   is possible at all. Two sets share at most the shingles that either has
   in common with any other set, so a node whose own shingles are mostly
   unique is ruled out without meeting its partners;
3. of those, small buckets meet as pairs. The nodes of large ones are dealt
   into blocks of bounded size, and two blocks with a bucket in common are
   compared in one task, which returns at most one link per node.

Each link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.llm.grouping import components
from quotewise.llm.tables import stored
from quotewise.llm.textarrays import NOT_SPACE, mix, shingles, slices, word_hashes
from quotewise.operators.sequence import attach_per_key

REGISTERS = 128
BAND_ROWS = 4
#: Nodes of a bucket that still meet as pairs.
PAIRED = 8
#: Shingles of a block of nodes, each node counting for 500 more.
BLOCK_ITEMS = 500_000
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_ODD = 0xD6E8FEB86659FD93


def superminhash(elements: np.ndarray, owner: np.ndarray, sets: int, registers: int = REGISTERS) -> np.ndarray:
    """``sets x registers`` signatures of the sets that ``owner`` numbers;
    ``elements`` are 64-bit hashes. Equal registers estimate the Jaccard
    similarity. A register of an empty set keeps the largest value."""
    signature = np.full(sets * registers, _EMPTY)
    order = row = None
    for step in range(registers):
        if not len(elements):
            break
        draw = mix(elements + np.uint64((2 * step + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        pick = step + (((draw & np.uint64(0xFFFFFFFF)) * np.uint64(registers - step)) >> np.uint64(32)).astype(np.int64)
        if step == 0:
            visited = pick
        else:
            visited = order[row + pick]
            order[row + pick] = order[row + step]
        value = (np.uint64(step) << np.uint64(56)) | (draw * np.uint64(_ODD) >> np.uint64(8))
        np.minimum.at(signature, owner * registers + visited, value)
        unfilled = (signature.reshape(sets, registers) == _EMPTY).any(axis=1)
        live = np.flatnonzero(unfilled[owner])
        elements, owner = elements[live], owner[live]
        if step == 0:
            # The order of visits is drawn by swaps; only elements that go on need it.
            order = np.tile(np.arange(registers, dtype=np.uint8), len(elements))
            row = np.arange(len(elements)) * registers
            order[row + pick[live]] = 0
        else:
            row = row[live]
    return signature.reshape(sets, registers)


def _distinct(items: np.ndarray) -> np.ndarray:
    items.sort()
    return items[np.concatenate([[True], items[1:] != items[:-1]])] if len(items) else items


def _distinct_shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    words, first = word_hashes(data, offsets, NOT_SPACE)
    hashes, begin = shingles(words, first, size)
    return [_distinct(hashes[i:j]) for i, j in zip(begin[:-1].tolist(), begin[1:].tolist())]


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    bands = REGISTERS // BAND_ROWS
    for batch in batches:
        for row, end, data, offsets in slices(batch.column("text")):
            sets = _distinct_shingles(data, offsets, size)
            counts = np.array([len(s) for s in sets], np.int64)
            signature = superminhash(np.concatenate(sets), np.repeat(np.arange(len(sets)), counts), len(sets))
            keys = np.zeros((len(sets), bands), np.uint64)
            for j in range(BAND_ROWS):
                keys = mix(keys * np.uint64(31) + signature[:, j::BAND_ROWS])
            keys = mix(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)
            node = np.array([_node(s) for s in sets], np.int64)
            full = counts > 0
            lengths = np.where(full, bands, 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, end - row),
                    pa.array(counts),
                    pa.array(node, pa.int64(), mask=~full),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(keys[full].ravel())),
                ],
                ["doc_id", "n_shingles", "node", "bands"],
            )


def _node(items: np.ndarray) -> int:
    """The name of a set: equal sets, equal name."""
    return int.from_bytes(hashlib.blake2b(items.tobytes(), digest_size=8).digest(), "little", signed=True)


def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in slices(batch.column("text")):
            sets = _distinct_shingles(data, offsets, size)
            begin = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([_node(s) for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(np.concatenate(sets).view(np.int64))),
                ],
                ["node", "items"],
            )


def _sets_of(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """The full set of each node, from the texts of the documents that stand
    for the nodes (a repeated ``doc_id`` may bring other sets along)."""
    own_id = F.struct("doc_id").alias("_id")  # structs are equal also where the id is null
    ids = nodes.select(F.col("first_doc").alias("doc_id")).distinct().select(own_id)
    texts = attach_per_key(docs.select("text", own_id), ids, ["_id"], "left_semi").select("text")
    found = texts.mapInArrow(lambda it: _shingle_sets(it, shingle_words), "node long, items array<long>")
    return found.join(nodes.select("node"), "node", "left_semi").groupBy("node").agg(F.first("items").alias("items"))


def _still_apart(met: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``band, node, component, n, most, c`` of nodes that share a bucket of ``c``
    nodes with other components and may be similar enough to them, given
    how many of their shingles (``most``) others have."""
    placed = met.select("band", "node", "n").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))

    def mixed(rows: DataFrame) -> DataFrame:
        several = rows.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("c"))
        return rows.join(several.where("lo <> hi").select("band", "c"), "band")

    open_rows = mixed(placed).drop("c").checkpoint()
    items = sets.join(open_rows.select("node").distinct(), "node", "left_semi").select("node", F.explode("items").alias("item"))
    common = items.groupBy("item").agg(F.count("*").alias("c")).where("c > 1").select("item")
    most = items.join(common, "item").groupBy("node").agg(F.count("*").alias("most"))
    return mixed(open_rows.join(most, "node").where(100 * F.col("most") >= percent * F.col("n"))).checkpoint()


def _pairs(able: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes from small buckets."""
    x, y = able.alias("x"), able.alias("y")
    bound = F.least("x.most", "y.most")
    return (
        x.join(y, F.expr("x.band = y.band and x.node < y.node and x.component <> y.component")
               & (100 * bound >= percent * (F.col("x.n") + F.col("y.n") - bound)))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )


def shared_counts(items: np.ndarray, owner: np.ndarray, sets: int, dense: int = 64) -> np.ndarray:
    """How many elements each two of ``sets`` sets share; ``owner`` ascends."""
    shared = np.zeros((sets, sets), np.float32)
    order = np.argsort(items, kind="stable")
    new = np.concatenate([[True], items[order[1:]] != items[order[:-1]]])
    count = np.diff(np.append(np.flatnonzero(new), len(items)))
    held = np.repeat(count, count)
    few = (held > 1) & (held <= dense)
    column, row = np.cumsum(new)[few], owner[order[few]]
    # Rare elements: every element with its next holder, the one after, and so on.
    for apart in range(1, dense):
        same = column[apart:] == column[:-apart]
        if not same.any():
            break
        np.add.at(shared, (row[:-apart][same], row[apart:][same]), 1)
    shared += shared.T
    column, row = np.cumsum(new)[held > dense], owner[order[held > dense]]
    names, column = np.unique(column, return_inverse=True)
    for begin in range(0, len(names), 1024):
        part = np.zeros((sets, 1024), np.float32)
        some = (column >= begin) & (column < begin + 1024)
        part[row[some], column[some] - begin] = 1
        shared += part @ part.T
    return shared


def _block_links(nodes: pa.Table, percent: int) -> pa.Table:
    """Links between the nodes of two blocks, one per node that has any: to the
    first node of those that links connect it with."""
    items = pa.concat_arrays(nodes.column("items").chunks)
    size = np.diff(items.offsets.to_numpy())
    node = nodes.column("node").to_numpy()
    shared = shared_counts(items.flatten().to_numpy(), np.repeat(np.arange(len(node)), size), len(node))
    linked = 100 * shared >= percent * (size[:, None] + size[None] - shared)
    waiting, links = np.ones(len(node), bool), []
    for first in range(len(node)):
        reached = [first] if waiting[first] else []
        waiting[first] = False
        for i in reached:
            more = np.flatnonzero(linked[i] & waiting)
            waiting[more] = False
            reached += more.tolist()
        links += [(node[i], node[first]) for i in reached[1:]]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _links_in_blocks(able: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between nodes of large buckets. A node's block is part of its
    largest bucket, so that most of its partners are in few blocks."""
    home = able.groupBy("node").agg(F.max("n").alias("n"), F.max(F.struct("c", "band"))["band"].alias("home"))
    parts = home.groupBy("home").agg(F.ceil(F.sum(F.col("n") + 500) / BLOCK_ITEMS).alias("parts"))
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("parts")))
    placed = home.join(parts, "home").select("node", block.alias("block")).checkpoint()
    met = able.select("band", "node").join(placed, "node").select("band", "block").distinct()
    pairs = met.toDF("band", "a").join(met.toDF("band", "b"), "band").where("a <= b").select(F.col("a").alias("left"), F.col("b").alias("right")).distinct()
    sides = pairs.select("left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))
    members = placed.join(sets, "node").join(sides, "block").select("left", "right", "node", "items")
    return members.groupBy("left", "right").applyInArrow(lambda t: _block_links(t, percent), "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose full sets are similar enough."""
    shared = F.size(F.array_intersect("left_items", "right_items"))
    return (
        pairs.join(sets.toDF("a", "left_items"), "a")
        .join(sets.toDF("b", "right_items"), "b")
        .where(100 * shared >= percent * (F.size("left_items") + F.size("right_items") - shared))
        .select("a", "b")
    )


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest ``doc_id`` reachable by links, itself included) and ``kept``
    (``doc_id`` equals ``component_id``).

    Words are runs of non-space bytes with A-Z folded; a document's set holds
    its distinct runs of ``shingle_words`` words, or all its words as one run
    if it has fewer. Documents link when ``100 * shared >= percent * union``.
    A band agrees with probability 0.316 at a similarity of 0.75, so one of
    the 32 bands misses such a pair once in 190,000.

    Null, empty and blank texts have no shingles and link with nothing.
    Repeated rows each get a row; they share a component. A null ``doc_id``
    never names a component unless all its members are null, and is not kept.
    Other columns are ignored. An empty table gives an empty result.
    """
    docs = documents.select("doc_id", "text")
    signed = stored(
        docs.mapInArrow(lambda it: _signatures(it, shingle_words), "doc_id long, n_shingles long, node long, bands array<long>"),
        "signatures",
    )
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_doc"), F.max("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    banded = nodes.select("node", "n", F.explode("bands").alias("band"))
    # Names of nodes are hashes, so the smallest one is as good as drawn.
    shared = banded.groupBy("band").agg(F.count("*").alias("c"), F.min("node").alias("centre"))
    met = stored(banded.join(shared.where("c > 1").select("band", "centre"), "band"), "buckets")
    partners = nodes.select("node", "first_doc").join(met.select("node").distinct(), "node", "left_semi")
    sets = stored(_sets_of(docs, partners, shingle_words), "sets")

    to_centre = met.where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    links = _confirmed(to_centre, sets, percent).checkpoint()
    apart = _still_apart(met, components(links, "a", "b"), sets, percent)
    near = _confirmed(_pairs(apart.where(F.col("c") <= PAIRED), percent), sets, percent)
    links = links.unionByName(near).unionByName(_links_in_blocks(apart.where(F.col("c") > PAIRED), sets, percent)).checkpoint()

    groups = components(links, "a", "b")
    firsts = nodes.select("node", "first_doc").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = firsts.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = firsts.join(smallest, "component").select("node", "component_id")
    return (
        signed.select("doc_id", "n_shingles", "node")
        .join(named, "node", "left")
        .select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )
