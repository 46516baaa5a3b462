"""Corpora as files of compressed token ids.

A token file table is a folder of Parquet files whose rows are groups of
whole documents in ascending ``doc_id`` order: the documents' ids and token
counts, and the range-coded blocks of their tokens with a checksum each.
``part`` and ``part_group`` order the groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.llm.coder import decode_blocks, encode_blocks
from quotewise.llm.textarrays import slices
from quotewise.llm.tokens import TOKEN_SLICE, encoder

#: Token ids that are coded side by side; a longer document is a group of its own.
GROUP_IDS = 4_000_000
FILE_SCHEMA = "part int, part_group int, doc_ids array<long>, n_tokens array<long>, sizes array<long>, checks array<long>, codes array<binary>"


def _groups(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer_file).encode
    names = [f.split()[0] for f in FILE_SCHEMA.split(", ")]
    types = [pa.int32(), pa.int32(), *[pa.list_(pa.int64())] * 4, pa.list_(pa.binary())]
    part = TaskContext.get().partitionId()
    docs, counts, held, group = [], [], [], 0

    def written() -> pa.RecordBatch:
        sizes, checks, codes = zip(*encode_blocks(np.concatenate(held)))
        row = [part, group, docs, counts, sizes, checks, codes]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    for batch in batches:
        for row, end, data, offsets in slices(batch.column("text"), TOKEN_SLICE):
            ids, begin = encode(data, offsets)
            held.append(np.insert(ids, begin[1:], end_id))
            docs += batch.column("doc_id").slice(row, end - row).to_pylist()
            counts += (np.diff(begin) + 1).tolist()
            if sum(map(len, held)) >= GROUP_IDS:
                yield written()
                docs, counts, held, group = [], [], [], group + 1
    if docs:
        yield written()


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Write ``doc_id, text`` as token ids, each document followed by ``end_id``.

    Documents are in ascending ``doc_id`` order, null ids first. Null and empty
    texts are the end id alone; repeated rows are written as often as they come.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda it: _groups(it, tokenizer_file, end_id), FILE_SCHEMA).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_blocks(list(zip(row["sizes"], row["checks"], row["codes"])))
            counts = np.array(row["n_tokens"], np.int64)
            ends = np.cumsum(counts)
            texts = [ids[i:j].astype("<u4", copy=False) for i, j in zip((ends - counts).tolist(), ends.tolist())]
            n = len(texts)
            columns = {
                "part": pa.array([row["part"]] * n, pa.int32()),
                "part_group": pa.array([row["part_group"]] * n, pa.int32()),
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "before": pa.array(ends - counts),
                "n_tokens": pa.array(counts),
                "ids_crc32": pa.array([zlib.crc32(t.tobytes()) for t in texts], pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array([t.astype(np.int64) for t in texts], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)


def read_token_files(files: DataFrame, with_ids: bool = False) -> DataFrame:
    """Per document of a token file table: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``.
    A damaged block raises an error."""
    schema = "part int, part_group int, doc_id long, before long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    found = files.mapInArrow(lambda it: _documents(it, with_ids), schema)
    # One short row per group of millions of ids: their running total is a small window.
    totals = files.select("part", "part_group", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    earlier = Window.orderBy("part", "part_group").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.select("part", "part_group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    return found.join(begins, ["part", "part_group"]).select(
        "doc_id", (F.col("begin") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids
    )
