"""Vectors as bytes of doubles, with equal ones held once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.operators.snapshots import top_k_per_group


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("embedding").cast(pa.large_list(pa.float64()))
        offsets = column.offsets.to_numpy()
        values = np.ascontiguousarray(column.values.to_numpy(zero_copy_only=False)) + 0.0  # null becomes NaN, -0 becomes 0
        good = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
        usable = column.is_valid().to_numpy(zero_copy_only=False) & (offsets[1:] > offsets[:-1]) & (good[offsets[1:]] == good[offsets[:-1]])
        vector = [values[i:j].tobytes() if ok else None for i, j, ok in zip(offsets[:-1].tolist(), offsets[1:].tolist(), usable.tolist())]
        names = [n for n in batch.schema.names if n != "embedding"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(vector, pa.binary())], [*names, "vector"])


def packed(vectors: DataFrame) -> DataFrame:
    """``embedding`` as binary ``vector``, for rows where it is not null or
    empty and holds finite numbers only; other columns stay."""
    kept = [f for f in vectors.schema.fields if f.name != "embedding"]
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), "vector binary"])
    return vectors.select(*[f.name for f in kept], "embedding").mapInArrow(_pack, schema).where("vector is not null")


def matrix(column) -> np.ndarray:
    """Rows of equal length from binary vectors."""
    return np.stack([np.frombuffer(v, np.float64) for v in column.to_pylist()])


def equal_once(rows: DataFrame, keys: Sequence[str], most: int) -> DataFrame:
    """One row per distinct ``keys`` with its ``most`` smallest ``vec_id`` as
    ``ids``. No search for fewer neighbours can need more of them, so a vector
    stored a billion times is compared once."""
    first = top_k_per_group(rows, keys, [F.col("vec_id").asc()], most, "_rank")
    return first.groupBy(*keys).agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
