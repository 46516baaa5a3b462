"""Best-fit packing of documents into fixed-length token sequences.

Packing needs only the lengths, and there are at most ``capacity`` of them.
The plan is made over a histogram: best-fit decreasing places whole blocks
of equal pieces into whole blocks of equally full sequences. Pieces then
find their place by joining the plan on their rank within their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.llm.tables import stored
from quotewise.llm.textarrays import slices
from quotewise.llm.tokens import TOKEN_SLICE, encoder

#: Pieces of one length that are ranked together in one task, on average.
RANKED_TOGETHER = 100_000


def plan_best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """``(length, first rank, end rank, first sequence, offset)`` blocks: the
    piece of rank ``r`` goes to sequence ``first sequence + r - first rank``."""
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    blocks, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            fit = next((r for r in range(length, capacity) if room[r]), None)
            if fit is None:
                # As many new sequences as it takes when each is filled up with this length.
                opened = -(-left // (capacity // length))
                fit, (first, count) = capacity, (sequences, opened)
                sequences += opened
            else:
                first, count = room[fit].pop()
            used = min(count, left)
            blocks.append((length, rank, rank + used, first, capacity - fit))
            if fit > length:
                room[fit - length].append((first, used))
            if count > used:
                room[fit].append((first + used, count - used))
            rank, left = rank + used, left - used
    return blocks


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_file: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer_file).encode
    for batch in batches:
        for row, _, data, offsets in slices(batch.column("text"), TOKEN_SLICE):
            ids, begin = encode(data, offsets)
            doc, piece, start, length, crc = [], [], [], [], []
            for k, (i, j) in enumerate(zip(begin[:-1].tolist(), begin[1:].tolist())):
                own = np.append(ids[i:j], np.uint32(end_id)).astype("<u4", copy=False)
                at, part = 0, 0
                while at < len(own):
                    size = (len(own) - at) % capacity or capacity
                    doc.append(row + k), piece.append(part), start.append(at), length.append(size)
                    crc.append(zlib.crc32(own[at : at + size].tobytes()))
                    at, part = at + size, part + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32())]
                + [pa.array(x, pa.int64()) for x in (start, length, crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )


def pack(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    A document is its ids and ``end_id``; only one longer than ``capacity`` is
    cut, its first piece taking the remainder. Null and empty texts are the
    end id alone. Repeated rows are packed as often as they come. Other columns
    are ignored. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    pieces = stored(
        documents.select("doc_id", "text").mapInArrow(
            lambda it: _pieces(it, tokenizer_file, capacity, end_id),
            "doc_id long, piece int, start long, length long, ids_crc32 long",
        ),
        "pieces",
    )
    # Ranks: within shares of a length, plus the pieces in the shares before.
    shares = pieces.count() // RANKED_TOGETHER + 8
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares)))
    counts = shared.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    own = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = shared.withColumn("own", F.row_number().over(own) - 1).join(begins, ["length", "share"]).withColumn("rank", F.col("begin") + F.col("own"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(plan_best_fit(histogram, capacity), "length long, low long, high long, first long, offset long")
    # The plan's size depends on the capacity, not on the corpus.
    return ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & F.col("rank").between(F.col("low"), F.col("high") - 1)).select(
        "doc_id", "piece", "start", ranked["length"], "ids_crc32", (F.col("first") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset"
    )
