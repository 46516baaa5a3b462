"""The sequence operators agree with plain per-key loops, also when a key is
split into many chunks and buckets."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from quotewise.operators import sequence
from quotewise.operators.sequence import (
    asof_join,
    ewma,
    ewma_chunk_size,
    number_rows,
    over_chunks,
    rank_median,
    running_total,
    with_previous,
)

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _rows(n_per_key, keys=("HOT", "B", "C"), seed=7):
    rng = random.Random(seed)
    out = []
    sid = 0
    for k in keys:
        t = T0
        for i in range(n_per_key if k == "HOT" else max(1, n_per_key // 10)):
            # Several rows share a time now and then; the id breaks the tie.
            if rng.random() > 0.2:
                t = t + dt.timedelta(minutes=rng.choice([1, 7, 90, 600]))
            sid += 1
            out.append((k, sid, t, round(rng.uniform(0.5, 2.0), 6)))
    rng.shuffle(out)
    return out


def test_adaptive_buckets_split_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(sequence, "BUCKET_ROWS", 5)
    rows = _rows(120)
    df = spark.createDataFrame(rows, "k string, sid long, ts timestamp, v double")
    out = number_rows(df, ["k"], [F.col("ts"), F.col("sid")], "ts")
    got = {(r.k, r.sid): r.seq for r in out.collect()}
    for k, seq_rows in _expected_order(rows).items():
        for i, (sid, _, _) in enumerate(seq_rows, start=1):
            assert got[(k, sid)] == i
    grid = sequence.key_time_grid(df, ["k"], "ts")
    buckets = sequence.with_time_bucket(df, grid, ["k"], "ts").groupBy("k", "_tbucket").count()
    sizes = {}
    for r in buckets.collect():
        sizes.setdefault(r.k, []).append(r["count"])
    # The hot key is cut into many buckets, each far smaller than the key.
    assert len(sizes["HOT"]) >= 10 and max(sizes["HOT"]) < 40


@pytest.fixture()
def numbered(spark):
    rows = _rows(120)
    df = spark.createDataFrame(rows, "k string, sid long, ts timestamp, v double")
    # Hour buckets: many buckets per key, so the offsets carry across them.
    bucket = F.floor(F.unix_micros("ts") / F.lit(3_600_000_000))
    out = number_rows(df, ["k"], [F.col("ts"), F.col("sid")], bucket)
    return rows, out


def _expected_order(rows):
    by_key = {}
    for k, sid, t, v in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        by_key.setdefault(k, []).append((sid, t, v))
    return by_key


def test_number_rows_matches_sorted_positions(numbered):
    rows, out = numbered
    got = {(r.k, r.sid): r.seq for r in out.collect()}
    for k, seq_rows in _expected_order(rows).items():
        for i, (sid, _, _) in enumerate(seq_rows, start=1):
            assert got[(k, sid)] == i


def test_number_rows_drops_copies(spark):
    rows = _rows(30)
    copies = rows + rows[:10]
    df = spark.createDataFrame(copies, "k string, sid long, ts timestamp, v double")
    out = number_rows(df, ["k"], [F.col("ts"), F.col("sid")], F.lit(0), distinct_on="sid")
    assert out.count() == len(rows)
    assert sorted(r.seq for r in out.where("k = 'HOT'").collect()) == list(range(1, 31))


@pytest.mark.parametrize("chunk", [1, 3, 7, 1000])
def test_previous_value_across_chunks(numbered, chunk):
    rows, out = numbered

    def compute(r, w):
        return r.withColumn("prev_v", F.lag("v").over(w)).withColumn("prev2", F.lag("v", 2).over(w))

    halo = min(2, chunk)
    got = {r.sid: (r.prev_v, r.prev2) for r in over_chunks(out, ["k"], "seq", halo, compute, chunk=chunk).collect()}
    for seq_rows in _expected_order(rows).values():
        for i, (sid, _, _) in enumerate(seq_rows):
            assert got[sid][0] == (seq_rows[i - 1][2] if i >= 1 else None)
            if halo == 2:
                assert got[sid][1] == (seq_rows[i - 2][2] if i >= 2 else None)


def test_with_previous_default(numbered):
    rows, out = numbered
    got = {r.sid: r.prev_v for r in with_previous(out, ["k"], "seq", ["v"]).collect()}
    for seq_rows in _expected_order(rows).values():
        for i, (sid, _, _) in enumerate(seq_rows):
            assert got[sid] == (seq_rows[i - 1][2] if i else None)


@pytest.mark.parametrize("how", ["max", "sum"])
@pytest.mark.parametrize("chunk", [1, 4, 1000])
def test_running_total_across_chunks(numbered, how, chunk):
    rows, out = numbered
    got = {r.sid: r.run for r in running_total(out, ["k"], "seq", "v", "run", how=how, chunk=chunk).collect()}
    for seq_rows in _expected_order(rows).values():
        acc = None
        for sid, _, v in seq_rows:
            acc = v if acc is None else (max(acc, v) if how == "max" else acc + v)
            assert math.isclose(got[sid], acc, rel_tol=1e-12)


@pytest.mark.parametrize("alpha", [0.2, 0.97, 0.999])
def test_ewma_matches_recursion(spark, alpha):
    # 0.97 and 0.999 give chunks of a few dozen rows, so the hot key spans
    # many chunks and the carry between chunks is exercised.
    n = 400
    rows = _rows(n)
    df = spark.createDataFrame(rows, "k string, sid long, ts timestamp, v double")
    seq = number_rows(df, ["k"], [F.col("ts"), F.col("sid")], F.lit(0))
    got = {r.sid: r.e for r in ewma(seq, ["k"], "seq", "v", alpha, "e").collect()}
    assert ewma_chunk_size(alpha) < n or alpha == 0.2
    for seq_rows in _expected_order(rows).values():
        e = None
        for sid, _, v in seq_rows:
            e = v if e is None else alpha * v + (1 - alpha) * e
            assert math.isclose(got[sid], e, rel_tol=1e-9), (alpha, sid)


@pytest.mark.parametrize("accuracy", [1, 100_000])
def test_exact_median_matches_sorting(spark, accuracy):
    from quotewise.operators.sequence import exact_median

    rng = random.Random(5)
    data, sid = [], 0
    for k, n in [("HOT", 2001), ("even", 1000), ("one", 1), ("two", 2), ("ties", 500)]:
        for _ in range(n):
            sid += 1
            x = 0.0 if k == "ties" and rng.random() < 0.9 else rng.gauss(0, 1)
            data.append((k, sid, x))
    df = spark.createDataFrame(data, "k string, sid long, v double")
    got = {r.k: r.m for r in exact_median(df, ["k"], "v", "sid", "m", accuracy=accuracy).collect()}
    for k in ["HOT", "even", "one", "two", "ties"]:
        xs = sorted(x for kk, _, x in data if kk == k)
        n = len(xs)
        expected = (xs[(n - 1) // 2] + xs[n // 2]) / 2
        assert math.isclose(got[k], expected, rel_tol=1e-12, abs_tol=1e-15), k


def test_rank_median_even_and_odd(spark):
    data = [("a", i, float(v)) for i, v in enumerate([5, 1, 3])] + [
        ("b", 10 + i, float(v)) for i, v in enumerate([4, 1, 3, 2])
    ] + [("c", 20, 7.5)] + [("d", 30 + i, 0.0) for i in range(5)]
    df = spark.createDataFrame(data, "k string, sid long, v double")
    got = {r.k: r.m for r in rank_median(df, ["k"], "v", "sid", "m").collect()}
    assert got == {"a": 3.0, "b": 2.5, "c": 7.5, "d": 0.0}


@pytest.mark.parametrize("bucket_micros,rows_per_bucket", [(6 * 3_600_000_000, None), (None, 7), (None, 10_000)])
def test_asof_join_matches_brute_force(spark, monkeypatch, bucket_micros, rows_per_bucket):
    if rows_per_bucket is not None:
        monkeypatch.setattr(sequence, "BUCKET_ROWS", rows_per_bucket)
    rng = random.Random(3)
    refs, probes = [], []
    for i in range(300):
        k = rng.choice(["X", "Y", "HOT", "HOT", "HOT"])
        t = T0 + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 6))
        refs.append((k, t, i, float(i)))
    # Exact ties on time between looked-up rows, and probes on the very same instants.
    refs.append(("HOT", refs[0][1], 1000, 1000.0))
    for j in range(200):
        k = rng.choice(["X", "Y", "HOT", "Z"])
        t = T0 + dt.timedelta(minutes=rng.randrange(-600, 60 * 24 * 7))
        probes.append((j, k, t))
    probes.append((999, "HOT", refs[0][1]))
    r = spark.createDataFrame(refs, "k string, ts timestamp, sid long, val double")
    p = spark.createDataFrame(probes, "pid long, k string, pts timestamp")
    out = asof_join(p, r, ["k"], "pts", "ts", "sid", ["val"], bucket_micros=bucket_micros)
    got = {row.pid: (row.ref_val, row.ref_sid) for row in out.collect()}
    assert len(got) == len(probes)
    for pid, k, t in probes:
        cands = [x for x in refs if x[0] == k and x[1] <= t]
        best = max(cands, key=lambda x: (x[1], x[2])) if cands else None
        assert got[pid] == ((best[3], best[2]) if best else (None, None)), pid


@pytest.mark.parametrize("rows_per_bucket", [None, 3])
def test_with_following_and_forward_range_min(spark, monkeypatch, rows_per_bucket):
    from quotewise.operators.sequence import forward_range_min, with_following

    if rows_per_bucket is not None:
        monkeypatch.setattr(sequence, "BUCKET_ROWS", rows_per_bucket)
    rows = _rows(60)
    df = spark.createDataFrame(rows, "k string, sid long, ts timestamp, v double")
    seq = number_rows(df, ["k"], [F.col("ts"), F.col("sid")], F.lit(0))
    nxt = {r.sid: r.next_v for r in with_following(seq, ["k"], "seq", ["v"]).collect()}
    horizon = 6 * 3_600_000_000
    fmin = {r.sid: r.m for r in forward_range_min(df, ["k"], "ts", "v", horizon, "m").collect()}
    for k, seq_rows in _expected_order(rows).items():
        for i, (sid, t, _) in enumerate(seq_rows):
            assert nxt[sid] == (seq_rows[i + 1][2] if i + 1 < len(seq_rows) else None)
            ahead = [v for (_, t2, v) in seq_rows if t < t2 <= t + dt.timedelta(hours=6)]
            assert fmin[sid] == (min(ahead) if ahead else None)


@pytest.mark.parametrize("rows_per_bucket", [None, 4])
def test_previous_in_time_with_copies(spark, monkeypatch, rows_per_bucket):
    from quotewise.operators.sequence import previous_in_time

    if rows_per_bucket is not None:
        monkeypatch.setattr(sequence, "BUCKET_ROWS", rows_per_bucket)
    rows = _rows(80)
    # A few values are missing: the previous row's null must stay null.
    rows = [(k, sid, t, None if sid % 17 == 0 else v) for k, sid, t, v in rows]
    copies = rows + rows[::5]
    df = spark.createDataFrame(copies, "k string, sid long, ts timestamp, v double")
    out = previous_in_time(df, ["k"], "ts", "sid", ["v"], distinct_on="sid")
    got = {r.sid: r.prev_v for r in out.collect()}
    assert len(got) == len(rows) == out.count()
    for seq_rows in _expected_order(rows).values():
        for i, (sid, _, _) in enumerate(seq_rows):
            assert got[sid] == (seq_rows[i - 1][2] if i else None)


@pytest.mark.parametrize("stray", [dt.datetime(1970, 1, 2), dt.datetime(2099, 1, 1)])
def test_one_stray_time_leaves_buckets_small(spark, stray):
    rows = [("HOT", T0 + dt.timedelta(minutes=10 * i)) for i in range(2000)]
    df = spark.createDataFrame([*rows, ("HOT", stray.replace(tzinfo=dt.timezone.utc))], "k string, ts timestamp")
    grid = sequence.key_time_grid(df, ["k"], "ts", rows_per_bucket=50)
    sizes = sequence.with_time_bucket(df, grid, ["k"], "ts").groupBy("_tbucket").count()
    assert sizes.agg(F.max("count")).first()[0] <= 100


@pytest.mark.parametrize("hot_rows", [0, 20, 1_000_000])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_only_hot_keys_are_salted(spark, monkeypatch, hot_rows, how):
    monkeypatch.setattr(sequence, "BROADCAST_KEY_ROWS", 0)
    monkeypatch.setattr(sequence, "HOT_KEY_ROWS", hot_rows)
    extra = [("NOKEY", 999, T0, 1.0), (None, 1000, T0, 1.0)]
    rows = spark.createDataFrame(_rows(50) + extra, "k string, sid long, ts timestamp, v double")
    table = spark.createDataFrame([("HOT", 1.5), ("B", 2.5), ("C", 3.5), (None, 4.5)], "k string, w double")
    got = sequence.attach_per_key(rows, table, ["k"], how)
    plain = rows.join(table, ["k"], how)
    assert got.columns == plain.columns
    assert sorted(got.collect(), key=str) == sorted(plain.collect(), key=str)


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_attach_per_key_broadcast_or_salted(spark, monkeypatch, broadcast_rows, how):
    from quotewise.operators.sequence import attach_per_key

    monkeypatch.setattr(sequence, "BROADCAST_KEY_ROWS", broadcast_rows)
    rows = spark.createDataFrame(_rows(50) + [("NOKEY", 999, T0, 1.0)], "k string, sid long, ts timestamp, v double")
    table = spark.createDataFrame([("HOT", 1.5), ("B", 2.5), ("C", None)], "k string, w double")
    got = sorted(attach_per_key(rows, table, ["k"], how).collect())
    expected = sorted(rows.join(table, ["k"], how).collect())
    assert got == expected
