"""Repeated passages: runs of whole lines that stand earlier in the corpus.

Every line opens a window that ends with the line in which it reaches the
least number of words, and closes one that reaches back as far. The extent
of a window depends on its own lines only, so the same passage holds the same
windows wherever it stands. Any run of lines with enough words is covered by
such windows inside it. A line therefore belongs to a repeated passage exactly
if one of its windows occurs earlier, and no passage has to be extended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quotewise.llm.tables import stored
from quotewise.llm.textarrays import NOT_SPACE, slices, word_spans

_WINDOWS = "key long, doc_id long, first int, last int, name binary"


def _line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the lines of a slice begin, with its end, and the first line of
    each text, with their number."""
    begins = np.zeros(len(data) + 1, bool)
    begins[1:] = data == 10
    begins[offsets] = True
    bounds = np.flatnonzero(begins)
    return bounds, np.searchsorted(bounds, offsets)


def _line_windows(data: np.ndarray, offsets: np.ndarray, least_words: int) -> tuple[np.ndarray, ...]:
    """First and last line, text, and byte span of every window of a slice."""
    bounds, first_line = _line_bounds(data, offsets)
    n = len(bounds) - 1
    before = np.searchsorted(word_spans(data, offsets, NOT_SPACE)[0], bounds)  # words before each line
    line = np.arange(n)
    text = np.searchsorted(first_line, line, side="right") - 1
    ahead = np.searchsorted(before, before[:-1] + least_words) - 1
    back = np.searchsorted(before, before[1:] - least_words, side="right") - 1
    opened, closed = ahead < first_line[text + 1], back >= first_line[text]
    windows = np.unique(np.concatenate([line[opened] * (n + 1) + ahead[opened], back[closed] * (n + 1) + line[closed]]))
    first, last = windows // (n + 1), windows % (n + 1)
    stop = bounds[last + 1]
    # A text's last line may lack the line feed that the same line has elsewhere.
    return first - first_line[text[first]], last - first_line[text[first]], text[first], bounds[first], stop - (data[stop - 1] == 10)


def _windows(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, data, offsets in slices(batch.column("text")):
            if not len(data):
                continue
            first, last, text, start, stop = _line_windows(data, offsets, least_words)
            raw = memoryview(data.tobytes())
            names = [hashlib.blake2b(raw[i:j], digest_size=16).digest() for i, j in zip(start.tolist(), stop.tolist())]
            source = pa.array(row + text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(source), batch.column("doc_id").take(source), pa.array(first.astype(np.int32)),
                 pa.array(last.astype(np.int32)), pa.array(names, pa.binary())],
                [f.split()[0] for f in _WINDOWS.split(", ")],
            )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines in ``drop``, and the number of runs taken out."""
    for batch in batches:
        drop = batch.column("drop").to_pylist()
        texts = batch.column("text").to_pylist()
        runs = np.zeros(len(texts), np.int32)
        for row, end, data, offsets in slices(batch.column("text")):
            hit = [k for k in range(end - row) if drop[row + k]]
            if not hit:
                continue
            bounds, first_line = _line_bounds(data, offsets)
            for k in hit:
                own = bounds[first_line[k] : first_line[k + 1] + 1]
                gone = np.zeros(len(own) + 1, bool)  # with a line that stays at either end
                for span in drop[row + k]:
                    gone[span["first"] + 1 : span["last"] + 2] = True
                turns = np.flatnonzero(gone[1:] != gone[:-1])
                runs[row + k] = len(turns) // 2
                cuts = [own[0], *own[turns], own[-1]]
                left = b"".join(data[i:j].tobytes() for i, j in zip(cuts[::2], cuts[1::2]))
                if not texts[row + k].endswith("\n"):
                    left = left.removesuffix(b"\n")
                texts[row + k] = left.decode()
        column = pa.array(texts, batch.schema.field("text").type)
        cleaned = batch.set_column(batch.schema.get_field_index("text"), "text", column).drop_columns(["drop"])
        yield cleaned.append_column("n_removed", pa.array(runs))


def drop_repeated_passages(documents: DataFrame, least_words: int = 50) -> DataFrame:
    """The documents with ``text`` freed of passages that stand earlier in the
    corpus (by ``doc_id``, then by place), and ``n_removed``, the runs of lines
    taken out. All other columns stay as they are.

    A passage is any run of whole lines with ``least_words`` words or more in
    total, however they spread over the lines. Its first occurrence stays,
    also where a later one overlaps it. Null and empty texts stay as they are.
    A repeated row is the same document again: all its copies get one result.
    A null ``doc_id`` comes before all others. A table that has columns named
    ``key``, ``drop`` or ``n_removed`` of its own loses nothing but the last.
    """
    columns = [c for c in documents.columns if c != "n_removed"]
    rest = [c for c in columns if c not in ("doc_id", "text")]
    packed = documents.select(
        F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text", F.struct(*rest, F.lit(1).alias("__filler")).alias("rest")
    )
    windows = stored(packed.select("key", "doc_id", "text").mapInArrow(lambda it: _windows(it, least_words), _WINDOWS), "windows")
    place = F.struct("doc_id", "key", "first")
    firsts = windows.groupBy("name").agg(F.min(place).alias("lo"), F.max(place).alias("hi")).where("lo <> hi").select("name", "lo")
    again = windows.join(firsts, "name").where(place != F.col("lo"))
    # In one document the first occurrence may reach into the next.
    own_end = F.when(F.col("key") == F.col("lo.key"), F.col("lo.first") + F.col("last") - F.col("first") + 1)
    spans = again.select("key", F.greatest("first", own_end).alias("first"), "last").where("first <= last")
    drop = spans.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("drop"))
    marked = packed.join(drop, "key", "left").select("doc_id", "text", "rest", "drop")
    schema = StructType([*marked.drop("drop").schema, StructField("n_removed", IntegerType())])
    cleaned = marked.mapInArrow(_without, schema)
    return cleaned.select(*[F.col(c) if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in columns], "n_removed")
