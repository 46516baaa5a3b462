"""Ordered sequences per key without putting a whole key in one task.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so
one hot asset holding a third of the table would make one task read a third
of the table. The operators here split each key into bounded pieces:

* :func:`number_rows` gives each row its 1-based position in its key. It
  numbers rows inside (key, bucket) pieces, where the bucket is monotone in
  the order (a UTC day, say), and adds the row counts of the key's earlier
  buckets, taken from a small per-bucket count table.
* :func:`over_chunks` cuts the numbered rows into chunks of ``chunk`` rows and
  copies the last ``halo`` rows of each chunk into the next one as context,
  so lags and moving windows of up to ``halo`` rows are exact inside a chunk.
* :func:`running_total` and :func:`ewma` carry a per-chunk summary forward.
* :func:`rank_median` finds exact medians by numbering rows in value order.
* :func:`asof_join` finds, for each probe row, the newest row of the same key
  at or before a probe time, by bucket, with a carry from earlier buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.functions.timeutil import MICROS_PER_DAY
from quotewise.sources.sinks import work_root

DEFAULT_CHUNK = 50_000
# Rows a time bucket of one key should hold at most, when time is spread evenly.
BUCKET_ROWS = 500_000


# Per-key tables up to this many rows are broadcast; larger ones are joined
# with a salt that spreads the rows of hot keys over SALT partitions.
BROADCAST_KEY_ROWS = 2_000_000
SALT = 256
# Rows from which on a key counts as hot.
HOT_KEY_ROWS = 1_000_000


def attach_per_key(rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join rows to a small table keyed by ``keys`` (a dimension, or one row
    per key), without ever gathering a key's rows in one task.

    The table is written to the checkpoint folder and counted. Within
    ``BROADCAST_KEY_ROWS`` rows it is broadcast, a size proven by the count;
    beyond that the join runs on (key, salt). Only keys with more than
    ``HOT_KEY_ROWS`` rows draw a salt, from a hash of the row, and only their
    entries of the table are repeated once per salt value.
    """
    keys = list(keys)
    work_root(table.sparkSession)
    table = table.checkpoint()
    if table.count() <= BROADCAST_KEY_ROWS:
        return rows.join(F.broadcast(table), keys, how)
    # At most one hot key per HOT_KEY_ROWS rows: a short list.
    hot = rows.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > HOT_KEY_ROWS)
    hot = F.broadcast(hot.select(*keys, F.lit(True).alias("_hot")).checkpoint())
    unmatched = F.lit(False)
    for k in keys:
        unmatched = unmatched | F.col(k).isNull()  # null keys find nothing, wherever they go
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(SALT)).cast("int")
    spread = rows.join(hot, keys, "left").withColumn("_salt", F.when(F.col("_hot") | unmatched, salt).otherwise(0)).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(SALT - 1))).otherwise(F.array(F.lit(0)))
    salted = table.join(hot, keys, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return spread.join(salted, [*keys, "_salt"], how).drop("_salt")


def co_partitioned(small: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Give a small per-key or per-(key, bucket) table its own exchange on
    all of ``cols`` before it is joined to the rows on those columns.

    Such tables come out of a window or an aggregate partitioned by the key
    alone, and a join could then re-shuffle the rows by the key alone to
    match, sending a hot key's rows to one task. With its own exchange the
    table is a separate stage: adaptive execution measures it and
    broadcasts it when small, or else joins two shuffles, where its
    skew-join handling splits an oversized partition of the rows.
    """
    return small.repartition(*cols)


def key_time_grid(df: DataFrame, keys: Sequence[str], ts: str, rows_per_bucket: int | None = None) -> DataFrame:
    """Per key: the start ``_t0`` and width ``_width`` (microseconds) of time
    buckets holding about ``rows_per_bucket`` rows each.

    A key with few rows gets one bucket. A hot key gets buckets so narrow
    that its fullest day is cut into pieces of that size, so a row stamped
    years away adds an almost empty bucket and widens none. The result has one
    row per key: small, and joined back by key.
    """
    rows_per_bucket = rows_per_bucket or BUCKET_ROWS
    stats = (
        _rows_per_day(df, keys, ts).groupBy(*keys)
        .agg(F.sum("_n").alias("_n"), F.max("_n").alias("_most"), F.min("_t0").alias("_t0"), F.max("_t1").alias("_t1"))
    )
    narrow = F.greatest(F.lit(1), F.floor(F.lit(float(MICROS_PER_DAY)) * rows_per_bucket / F.col("_most")))
    whole = F.col("_t1") - F.col("_t0") + 1
    width = F.when(F.col("_n") <= rows_per_bucket, whole).otherwise(F.least(whole, narrow)).cast("long")
    return stats.select(*keys, "_t0", width.alias("_width"))


def _rows_per_day(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Per key and UTC day: rows ``_n``, first and last time ``_t0``, ``_t1``."""
    timed = df.where(F.col(ts).isNotNull()).select(*keys, F.unix_micros(F.col(ts)).alias("_t"))
    return timed.groupBy(*keys, F.floor(F.col("_t") / F.lit(MICROS_PER_DAY)).alias("_day")).agg(
        F.count("*").alias("_n"), F.min("_t").alias("_t0"), F.max("_t").alias("_t1")
    )


def with_time_bucket(df: DataFrame, grid: DataFrame, keys: Sequence[str], ts: str, out: str = "_tbucket") -> DataFrame:
    """Add each row's bucket on its key's grid (0 for keys off the grid)."""
    joined = attach_per_key(df, grid, keys, "left")
    bucket = F.floor((F.unix_micros(F.col(ts)) - F.col("_t0")) / F.col("_width"))
    return joined.withColumn(out, F.coalesce(bucket, F.lit(0)).cast("long")).drop("_t0", "_width")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column | str,
    seq: str = "seq",
    distinct_on: str | None = None,
) -> DataFrame:
    """Add ``seq``, the 1-based position of each row within its key.

    ``bucket`` must not decrease along ``order`` and ``order`` must be unique
    within a key. Given as the name of a timestamp column, buckets come from
    :func:`key_time_grid`, sized to the key's row count; a column expression
    is used as it is. Key columns must be non-null. With ``distinct_on``,
    rows repeating that column's value within a (key, bucket) count once:
    copies of a snapshot share key and bucket, so one shuffle on
    (key, bucket) serves the deduplication, the numbering and the counts.
    """
    keys = list(keys)
    if isinstance(bucket, str):
        b = with_time_bucket(df, key_time_grid(df, keys, bucket), keys, bucket, "_bucket")
    else:
        b = df.withColumn("_bucket", bucket)
    b = b.repartition(*keys, "_bucket")
    if distinct_on is not None:
        b = b.dropDuplicates([*keys, "_bucket", distinct_on])
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.withColumn("_rn", F.row_number().over(in_bucket))
    counts = b.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        b.join(co_partitioned(offsets, [*keys, "_bucket"]), [*keys, "_bucket"], "inner")
        .withColumn(seq, (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_bucket", "_rn", "_offset")
    )


def over_chunks(
    df: DataFrame,
    keys: Sequence[str],
    seq: str,
    halo: int,
    compute: Callable[[DataFrame, Window], DataFrame],
    chunk: int | None = None,
) -> DataFrame:
    """Apply ``compute(rows, window)`` per chunk of ``chunk`` rows of a key.

    ``window`` is partitioned by key and chunk and ordered by ``seq``. Each
    chunk also holds the previous ``halo`` rows of its key as context, so any
    lag or frame reaching back at most ``halo`` rows is exact. Context copies
    are removed from the result.
    """
    chunk = chunk or DEFAULT_CHUNK
    if halo > chunk:
        raise ValueError("halo must not exceed the chunk size")
    position = F.col(seq) - 1
    own = F.floor(position / F.lit(chunk))
    in_halo = F.pmod(position, F.lit(chunk)) >= F.lit(chunk - halo)
    spread = df.withColumn("_own", own).withColumn(
        "_chunk", F.explode(F.when(in_halo & F.lit(halo > 0), F.array(own, own + 1)).otherwise(F.array(own)))
    )
    w = Window.partitionBy(*keys, "_chunk").orderBy(seq)
    out = compute(spread, w)
    return out.where(F.col("_chunk") == F.col("_own")).drop("_chunk", "_own")


def with_previous(
    df: DataFrame, keys: Sequence[str], seq: str, columns: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Add the previous row's value of each column (null on a key's first row)."""

    def compute(rows: DataFrame, w: Window) -> DataFrame:
        for c in columns:
            rows = rows.withColumn(prefix + c, F.lag(c).over(w))
        return rows

    return over_chunks(df, keys, seq, 1, compute)


def with_following(
    df: DataFrame, keys: Sequence[str], seq: str, columns: Sequence[str], prefix: str = "next_"
) -> DataFrame:
    """Add the next row's value of each column (null on a key's last row),
    by running :func:`with_previous` over the reversed order."""
    reversed_seq = "_rev_" + seq
    flipped = df.withColumn(reversed_seq, -F.col(seq))
    out = with_previous(flipped, keys, reversed_seq, columns, prefix)
    return out.drop(reversed_seq)


def previous_in_time(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tie: str,
    columns: Sequence[str],
    prefix: str = "prev_",
    distinct_on: str | None = None,
) -> DataFrame:
    """Add the previous row's value of each column in ``(ts, tie)`` order per
    key (null on a key's first row), without numbering the rows.

    Rows are split into per-key time buckets (:func:`key_time_grid`); inside
    a bucket the previous row comes from a window; a bucket's first row takes
    the last row of the key's previous non-empty bucket, from a table with
    one row per bucket. One shuffle of the rows, on (key, bucket), serves
    the optional copy removal (``distinct_on``), the window and the tails.
    Key columns must be non-null.
    """
    keys = list(keys)
    b = with_time_bucket(df, key_time_grid(df, keys, ts), keys, ts, "_bucket").repartition(*keys, "_bucket")
    if distinct_on is not None:
        b = b.dropDuplicates([*keys, "_bucket", distinct_on])
    w = Window.partitionBy(*keys, "_bucket").orderBy(ts, tie)
    b = b.withColumn("_first", F.row_number().over(w) == 1)
    for c in columns:
        b = b.withColumn("_lag_" + c, F.lag(c).over(w))
    order = F.struct(F.col(ts).alias("_ts"), F.col(tie).alias("_tie"))
    tails = b.groupBy(*keys, "_bucket").agg(F.max_by(F.struct(*columns), order).alias("_tail"))
    before = Window.partitionBy(*keys).orderBy("_bucket")
    carry = tails.select(*keys, "_bucket", F.lag("_tail").over(before).alias("_carry"))
    out = b.join(co_partitioned(carry, [*keys, "_bucket"]), [*keys, "_bucket"], "inner")
    for c in columns:
        out = out.withColumn(prefix + c, F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col("_lag_" + c)))
    return out.drop("_bucket", "_first", "_carry", *["_lag_" + c for c in columns])


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    seq: str,
    value: str,
    out: str,
    how: str = "max",
    chunk: int | None = None,
) -> DataFrame:
    """Add the running ``max`` or ``sum`` of ``value`` along ``seq``, current
    row included.

    Within a chunk it is a running window; the total of the key's earlier
    chunks is carried in from a one-row-per-chunk table.
    """
    chunk = chunk or DEFAULT_CHUNK
    agg = {"max": F.max, "sum": F.sum}[how]

    def combine(local: Column, carried: Column) -> Column:
        if how == "max":
            return F.greatest(local, carried)
        return local + F.coalesce(carried, F.lit(0))

    c = df.withColumn("_chunk", F.floor((F.col(seq) - 1) / F.lit(chunk)))
    w = Window.partitionBy(*keys, "_chunk").orderBy(seq).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = c.withColumn("_local", agg(value).over(w))
    tails = c.groupBy(*keys, "_chunk").agg(agg(value).alias("_m"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*keys, "_chunk", agg("_m").over(before).alias("_carry"))
    return (
        c.join(co_partitioned(carry, [*keys, "_chunk"]), [*keys, "_chunk"], "inner")
        .withColumn(out, combine(F.col("_local"), F.col("_carry")))
        .drop("_chunk", "_local", "_carry")
    )


def ewma_chunk_size(alpha: float, most: int = 1_000_000) -> int:
    """Rows per chunk for :func:`ewma`: at most ``most``, and few enough that
    ``(1 - alpha) ** -chunk`` stays below 1e200, so in-chunk sums cannot overflow."""
    decay = 1.0 - alpha
    return max(1, min(most, int(200 / -math.log10(decay))))


def ewma(
    df: DataFrame, keys: Sequence[str], seq: str, value: str, alpha: float, out: str, most_rows: int = 1_000_000
) -> DataFrame:
    """Add the exponentially weighted moving average of ``value`` along ``seq``.

    The first row's average is its value; each later one is
    ``alpha * value + (1 - alpha) * previous``. Written as
    ``ewma_j = w^(t_j + 1) * E + sum_i alpha * w^(t_j - t_i) * value_i`` over a
    chunk (``w = 1 - alpha``, ``t`` the position in the chunk, ``E`` the average
    before the chunk), the sum is a running window sum. ``E`` is the first
    value for a key's first chunk; from chunk to chunk it is carried on as
    ``w^chunk * E`` plus the chunk's last in-chunk sum. ``most_rows`` bounds a chunk.
    """
    if not 0 < alpha <= 1:
        raise ValueError("alpha must lie in (0, 1]")
    if alpha == 1:
        return df.withColumn(out, F.col(value).cast("double"))
    decay = 1.0 - alpha
    chunk = ewma_chunk_size(alpha, most_rows)
    position = F.col(seq) - 1
    c = df.withColumn("_chunk", F.floor(position / F.lit(chunk))).withColumn("_t", F.pmod(position, F.lit(chunk)))
    w = Window.partitionBy(*keys, "_chunk").orderBy(seq).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scaled = F.lit(alpha) * F.col(value) * F.pow(F.lit(decay), -F.col("_t"))
    c = c.withColumn("_local", F.pow(F.lit(decay), F.col("_t")) * F.sum(scaled).over(w))
    tails = c.groupBy(*keys, "_chunk").agg(
        F.max_by("_local", "_t").alias("_last"), F.min_by(value, "_t").cast("double").alias("_first")
    )
    # One number per earlier chunk of the key: a short list even for a hot key.
    ordered = Window.partitionBy(*keys).orderBy("_chunk")
    earlier = F.collect_list("_last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    start = F.first("_first").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = decay**chunk
    carry = tails.select(*keys, "_chunk", earlier.alias("_earlier"), start.alias("_start")).select(
        *keys, "_chunk", F.aggregate("_earlier", F.col("_start"), lambda e, last: last + F.lit(whole) * e).alias("_carry")
    )
    return (
        c.join(co_partitioned(carry, [*keys, "_chunk"]), [*keys, "_chunk"], "inner")
        .withColumn(out, F.pow(F.lit(decay), F.col("_t") + 1) * F.col("_carry") + F.col("_local"))
        .drop("_chunk", "_t", "_local", "_carry")
    )


def value_bucket(value: Column, resolution: float = 2.0**-20) -> Column:
    """A monotone bucket of a numeric value for numbering rows in value order."""
    return F.floor(value / F.lit(resolution))


def rank_median(df: DataFrame, keys: Sequence[str], value: str, tie: str, out: str) -> DataFrame:
    """Exact median of ``value`` per key (mean of the middle two for an even count).

    Rows are numbered in value order with :func:`number_rows`, so no key's
    values are ever gathered into one aggregation buffer; only the one or two
    middle rows per key are kept. ``tie`` makes the order unique.
    """
    numbered = number_rows(df, keys, [F.col(value), F.col(tie)], value_bucket(F.col(value)), seq="_vseq")
    counts = df.groupBy(*keys).agg(F.count("*").alias("_cnt"))
    mid = attach_per_key(numbered, counts, keys).where(
        (F.col("_vseq") == F.floor((F.col("_cnt") + 1) / 2)) | (F.col("_vseq") == F.ceil((F.col("_cnt") + 1) / 2))
    )
    return mid.groupBy(*keys).agg(F.avg(value).alias(out))


def asof_join(
    probes: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    row_time: str,
    tie: str,
    take: Sequence[str],
    bucket_micros: int | None = None,
    prefix: str = "ref_",
) -> DataFrame:
    """Attach to each probe the newest row of the same key with
    ``row_time <= probe_time`` (ties to the largest ``tie``).

    Probes and rows are split into time buckets: of ``bucket_micros`` when
    given, else per key from :func:`key_time_grid` over both sides, so a hot
    key is cut into as many buckets as its volume needs. A window over the
    union of both sides finds matches inside a probe's bucket; the newest
    row of the key's earlier buckets comes from a one-row-per-(key, bucket)
    table. The taken columns get ``prefix``; probes without a match get
    nulls. Key columns must be non-null on both sides.
    """
    keys = list(keys)
    payload = F.struct(
        F.unix_micros(F.col(row_time)).alias("_t"),
        F.col(tie).alias("_tie"),
        *[F.col(c).alias(prefix + c) for c in take],
        F.col(row_time).alias(prefix + row_time),
        F.col(tie).alias(prefix + tie),
    )
    if bucket_micros is None:
        times = rows.select(*keys, F.col(row_time).alias("_ts")).unionByName(
            probes.select(*keys, F.col(probe_time).alias("_ts"))
        )
        work_root(rows.sparkSession)
        grid = key_time_grid(times, keys, "_ts").checkpoint()  # both sides use it
        rows = with_time_bucket(rows, grid, keys, row_time, "_b")
        probes_b = with_time_bucket(probes, grid, keys, probe_time, "_b")
    else:
        rows = rows.withColumn("_b", F.floor(F.unix_micros(F.col(row_time)) / F.lit(bucket_micros)))
        probes_b = probes.withColumn("_b", F.floor(F.unix_micros(F.col(probe_time)) / F.lit(bucket_micros)))
    r = rows.select(
        *keys,
        "_b",
        F.unix_micros(F.col(row_time)).alias("_t"),
        F.lit(0).alias("_side"),
        F.col(tie).alias("_tie"),
        payload.alias("_ref"),
    )
    p_cols = probes.columns
    p = probes_b.withColumn("_probe_key", F.struct(*[F.col(c) for c in p_cols]))
    p = p.select(
        *keys,
        "_b",
        F.unix_micros(F.col(probe_time)).alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(r.schema["_tie"].dataType).alias("_tie"),
        F.lit(None).cast(r.schema["_ref"].dataType).alias("_ref"),
        "_probe_key",
    )
    both = r.withColumn("_probe_key", F.lit(None).cast(p.schema["_probe_key"].dataType)).unionByName(p)
    w = (
        Window.partitionBy(*keys, "_b")
        .orderBy("_t", "_side", "_tie")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inside = both.withColumn("_in", F.last("_ref", ignorenulls=True).over(w)).where(F.col("_side") == 1)
    tails = r.groupBy(*keys, "_b").agg(F.max("_ref").alias("_tail"))
    probe_buckets = inside.select(*keys, "_b").distinct().withColumn("_tail", F.lit(None).cast(tails.schema["_tail"].dataType))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        tails.unionByName(probe_buckets)
        .groupBy(*keys, "_b")
        .agg(F.max("_tail").alias("_tail"))
        .withColumn("_carry", F.max("_tail").over(earlier))
        .select(*keys, "_b", "_carry")
    )
    matched = inside.join(co_partitioned(carry, [*keys, "_b"]), [*keys, "_b"], "left").withColumn(
        "_m", F.coalesce("_in", "_carry")
    )
    ref_cols = [prefix + c for c in take] + [prefix + row_time, prefix + tie]
    return matched.select("_probe_key.*", *[F.col("_m." + c).alias(c) for c in ref_cols])


def forward_range_min(
    df: DataFrame, keys: Sequence[str], ts: str, value: str, horizon_micros: int, out: str
) -> DataFrame:
    """Add the minimum of ``value`` over the key's rows stamped in
    ``(ts, ts + horizon]``, null when there are none.

    Time is cut into buckets of ``horizon / m``, with ``m`` chosen from the
    fullest day of any key so that a bucket holds about ``BUCKET_ROWS`` rows. For a row
    in bucket ``b`` whose window ends in bucket ``c``, the minimum combines
    the rest of its own bucket (a range window inside the bucket), the whole
    buckets between ``b`` and ``c`` (a range window over one-row-per-bucket
    minima) and the part of bucket ``c`` up to the window's end (an as-of
    lookup of the running minimum inside ``c``). Every window and lookup
    works on one bucket or on bucket summaries, never on a whole key.
    """
    keys = list(keys)
    micros = F.unix_micros(F.col(ts))
    # The fullest day of any key decides how finely to cut time: one number.
    fullest = _rows_per_day(df, keys, ts).agg(F.max("_n")).first()[0] or 0
    m = max(1, math.ceil(fullest * horizon_micros / MICROS_PER_DAY / BUCKET_ROWS))
    width = max(1, horizon_micros // m)
    q = horizon_micros // width

    rows = df.withColumn("_t", micros).withColumn("_b", F.floor(F.col("_t") / F.lit(width)))
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_t")
    rows = rows.withColumn("_own", F.min(value).over(in_bucket.rangeBetween(1, horizon_micros)))
    rows = rows.withColumn(
        "_c", F.floor((F.col("_t") + F.lit(horizon_micros)) / F.lit(width))
    ).withColumn("_end", F.timestamp_micros(F.col("_t") + F.lit(horizon_micros)))

    # Whole buckets strictly between b and c: b+1 .. b+q-1 when c = b+q, else b+1 .. b+q.
    summary = rows.groupBy(*keys, "_b").agg(F.min(value).alias("_bm"))
    over_b = Window.partitionBy(*keys).orderBy("_b")
    short = F.min("_bm").over(over_b.rangeBetween(1, q - 1)) if q > 1 else F.lit(None).cast("double")
    summary = summary.select(
        *keys,
        "_b",
        short.alias("_mid_short"),
        F.min("_bm").over(over_b.rangeBetween(1, q)).alias("_mid_long"),
    )
    rows = rows.join(co_partitioned(summary, [*keys, "_b"]), [*keys, "_b"], "left")
    rows = rows.withColumn(
        "_mid", F.when(F.col("_c") == F.col("_b") + F.lit(q), F.col("_mid_short")).otherwise(F.col("_mid_long"))
    )

    # The part of bucket c up to the window's end: the running minimum of c
    # at the newest row not later than the end.
    running = df.select(*keys, F.col(ts).alias("_rt"), F.col(value).alias("_v")).withColumn(
        "_c", F.floor(F.unix_micros("_rt") / F.lit(width))
    )
    in_c = Window.partitionBy(*keys, "_c").orderBy("_rt", "_v")
    running = running.withColumn(
        "_run", F.min("_v").over(in_c.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("_rid", F.row_number().over(in_c))
    probes = rows.where(F.col("_c") > F.col("_b")).select(*keys, "_c", "_t", "_end").distinct()
    tail = asof_join(probes, running, [*keys, "_c"], "_end", "_rt", "_rid", ["_run"], prefix="tail")
    tail = tail.select(*keys, "_c", "_t", F.col("tail_run").alias("_tail"))
    rows = rows.join(tail, [*keys, "_c", "_t"], "left")
    result = F.least(F.col("_own"), F.col("_mid"), F.col("_tail"))
    return rows.withColumn(out, result).drop(
        "_t", "_b", "_own", "_c", "_end", "_mid_short", "_mid_long", "_mid", "_tail"
    )


MEDIAN_ACCURACY = 100_000


def exact_median(df: DataFrame, keys: Sequence[str], value: str, tie: str, out: str, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Exact median of ``value`` per key (mean of the middle two for an even count).

    A quantile sketch per key (bounded memory, merged across partitions)
    brackets the middle ranks; rows below the bracket are only counted, and
    rows inside it are counted per distinct value, so equal values collapse
    and a hot key contributes a handful of rows to the final window. The
    bracket is checked against the exact counts: keys where it does not
    hold both middle ranks are answered by :func:`rank_median` instead.
    """
    keys = list(keys)
    margin = 10.0 / accuracy
    probs = [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)]
    stats = df.groupBy(*keys).agg(
        F.count("*").alias("_n"), F.percentile_approx(value, probs, accuracy).alias("_q")
    ).select(*keys, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    tagged = attach_per_key(df, stats, keys)
    v = F.col(value)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    counts = tagged.groupBy(*keys).agg(
        F.count(F.when(v < F.col("_lo"), 1)).alias("_below"),
        F.count(F.when(inside, 1)).alias("_mid"),
        F.first("_n").alias("_n"),
    )
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.ceil((F.col("_n") + 1) / 2)
    checked = counts.withColumn("_ok", (F.col("_below") < k1) & (k2 <= F.col("_below") + F.col("_mid")))
    good = checked.where("_ok").select(*keys, (k1 - F.col("_below")).alias("_t1"), (k2 - F.col("_below")).alias("_t2"))
    middle = tagged.where(inside).groupBy(*keys, value).agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = middle.join(co_partitioned(good, keys), keys, "inner").withColumn("_cum", F.sum("_c").over(w))
    fast = ranked.groupBy(*keys).agg(
        ((F.min(F.when(F.col("_cum") >= F.col("_t1"), v)) + F.min(F.when(F.col("_cum") >= F.col("_t2"), v))) / 2).alias(out)
    )
    retry = attach_per_key(df, checked.where(~F.col("_ok")).select(*keys), keys, "left_semi")
    return fast.unionByName(rank_median(retry, keys, value, tie, out))
