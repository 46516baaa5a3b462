"""Near-equal vectors: an exact metric range join over pivot cells.

Unit vectors with a cosine of at least ``c`` lie within ``r = sqrt(2 - 2c)``
of each other. Every vector has its home in the cell of its nearest pivot.
If two vectors are within ``r``, the triangle inequality says that the
pivot of one is at most ``2r`` farther from the other than that one's own
pivot; only there is a vector copied to as a guest. A cell then compares its
own vectors with each other and with its guests, and needs no other cell.

Within a cell, distances to the pivot bound the search once more: vectors are
sorted into rings of width ``r``, and only neighbouring rings can meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from quotewise.llm.grouping import components
from quotewise.llm.tables import stored

#: Vectors of a cell that one task compares with as many others.
BLOCK = 2_000


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components as bytes of doubles; null where a vector cannot link."""
    for batch in batches:
        column = batch.column("embedding").cast(pa.large_list(pa.float64()))
        null = column.is_null().to_numpy(zero_copy_only=False)
        offsets = column.offsets.to_numpy()
        values = column.values.to_numpy(zero_copy_only=False)  # null components become NaN
        out = []
        for i, j, gone in zip(offsets[:-1].tolist(), offsets[1:].tolist(), null.tolist()):
            x = values[i:j]
            scale = 0.0 if gone or i == j else np.abs(x).max()
            # Scaled first, so that squares neither overflow nor vanish.
            out.append((x / scale).tobytes() if 0 < scale < np.inf else None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(out, pa.binary())], ["vec_id", "label", "vector"])


def _unit(column) -> np.ndarray:
    rows = [np.frombuffer(v, np.float64) for v in column.to_pylist()]
    x = np.stack(rows)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _place(batches: Iterator[pa.RecordBatch], pivots: dict, radius: float) -> Iterator[pa.RecordBatch]:
    """The home cell of every vector, and the lower-numbered cells it visits."""
    for batch in batches:
        label, size, vector = (batch.column(c).to_pylist() for c in ("label", "dims", "vector"))
        groups: dict[tuple, list[int]] = {}
        for row, key in enumerate(zip(label, size)):
            groups.setdefault(key, []).append(row)
        source, cell, home = [], [], []
        for key, rows in groups.items():
            x, p = _unit(batch.column("vector").take(pa.array(rows))), pivots[key]
            near = x @ p.T
            own = near.argmax(axis=1)
            apart = np.sqrt(np.maximum(((p[:, None] - p[None]) ** 2).sum(-1), 1e-30))
            # Distance to the plane between two pivots, which bounds that to any vector beyond it.
            beyond = (near[np.arange(len(x)), own][:, None] - near) / apart[own]
            i, c = np.nonzero((beyond <= radius * (1 + 1e-9)) & (np.arange(len(p)) <= own[:, None]) | (np.arange(len(p)) == own[:, None]))
            source += np.array(rows)[i].tolist()
            cell += c.tolist()
            home += (c == own[i]).tolist()
        part = batch.take(pa.array(source, pa.int64()))
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell, pa.int32()), pa.array(home, pa.bool_())], [*part.schema.names, "cell", "home"])


def _compare(block: pa.Table, least: float) -> pa.Table:
    """Links between two chunks of a cell (or inside one): per vector, how many
    vectors it links with and the smallest node that these links reach."""
    left = block.column("chunk").to_numpy() == block.column("a")[0].as_py()
    node, members = block.column("node").to_numpy(), block.column("members").to_numpy()
    home, x = block.column("home").to_numpy(), _unit(block.column("vector"))
    one = bool(left.all())
    a, b = np.flatnonzero(left), np.flatnonzero(left if one else ~left)
    linked = (x[a] @ x[b].T >= least) & (home[a][:, None] | home[b][None])
    if one:
        np.fill_diagonal(linked, False)
    count = np.zeros(len(node), np.int64)
    count[a] = linked @ members[b]
    if not one:
        count[b] = linked.T @ members[a]
    root, top = node.copy(), np.iinfo(np.int64).max
    while True:
        before = root.copy()
        root[a] = np.minimum(root[a], np.where(linked, root[b], top).min(axis=1, initial=top))
        root[b] = np.minimum(root[b], np.where(linked, root[a][:, None], top).min(axis=0, initial=top))
        if (root == before).all():
            break
    some = count > 0
    return pa.table({"node": node[some], "links": count[some], "root": root[some]})


def linked_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors of its label
    with a cosine of at least ``least``), ``component_id`` (smallest ``vec_id``
    reachable by links, itself included) and ``kept``.

    Equal vectors of a label are one node with a number of members. Vectors
    that are null, empty or zero, hold null or non-finite components, or have
    no label link with nothing, and neither do vectors of different length.
    Repeated rows count as separate vectors. Other columns are ignored.
    """
    packed = stored(vectors.select("vec_id", "label", "embedding").mapInArrow(_pack, f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, vector binary"), "vectors")
    packed = packed.withColumn("node", F.when(F.col("label").isNotNull() & F.col("vector").isNotNull(), F.xxhash64("label", "vector")))
    nodes = stored(
        packed.where("node is not null").groupBy("node", "label", "vector").agg(F.count("*").alias("members"), F.min("vec_id").alias("first"))
        .withColumn("dims", F.octet_length("vector")),
        "nodes",
    )
    # Pivots: about sqrt(n) / 24 vectors of each label, chosen by their hash.
    sizes = nodes.groupBy("label", "dims").agg(F.count("*").alias("n"), F.min("node").alias("least"))
    share = F.ceil(F.sqrt("n") / 24) / F.col("n")
    chosen = nodes.join(sizes, ["label", "dims"]).where((F.col("node") == F.col("least")) | (F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < share * (1 << 30)))
    rows = chosen.select("label", "dims", "vector").toArrow()
    pivots: dict[tuple, list[bytes]] = {}
    for key, vector in zip(zip(rows["label"].to_pylist(), rows["dims"].to_pylist()), rows["vector"].to_pylist()):
        pivots.setdefault(key, []).append(vector)
    cells = {key: _unit(pa.array(v, pa.binary())) for key, v in pivots.items()}

    radius = float(np.sqrt(2 - 2 * least))
    bare = nodes.drop("first")
    schema = StructType([*bare.schema.fields, StructField("cell", IntegerType()), StructField("home", BooleanType())])
    placed = stored(bare.mapInArrow(lambda it: _place(it, cells, radius), schema), "cells")
    where = ["label", "dims", "cell"]
    chunks = placed.groupBy(where).agg(F.ceil(F.count("*") / BLOCK).alias("chunks"))
    split = (
        placed.join(chunks, where).withColumn("chunk", F.pmod(F.xxhash64("node", F.lit(7)), F.col("chunks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        .withColumn("a", F.least("chunk", "other")).withColumn("b", F.greatest("chunk", "other"))
    )
    found = stored(split.groupBy(*where, "a", "b").applyInArrow(lambda t: _compare(t, least), "node long, links long, root long"), "links")
    groups = components(found, "node", "root")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.select("node", "members", "first").join(links, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select("node", (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("n_links"), "component_id")
    return (
        packed.select("vec_id", "node").join(named, "node", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )
