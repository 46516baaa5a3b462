"""Repair of conversations that lost, repeated or mislabelled turns.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn. Every conversation gets the cheapest list of edits
that makes it sound: keep a turn, change its role, delete it, or insert an
empty one. Only four states matter between two turns (nothing yet, after a
system, a user or an assistant turn), so Hirschberg's method needs four
numbers on either side of a turn: costs from the front and costs from the
back meet in the middle, the best crossing is fixed, and both halves are
solved the same way, in linear space.

Rows are sorted by range, not gathered by conversation, so a conversation of
any length spreads over tasks. It is cut into pieces of bounded size. A piece
that may continue elsewhere is first reduced to its cost from each state to
each state; the same method over these small tables gives the states at the
cuts, and then every piece is solved on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.llm.tables import stored

#: A piece of a conversation holds at most so many turns, and ends once it has so many bytes.
PIECE_TURNS = 5_000
PIECE_BYTES = 32 << 20

DELETE, INSERT, REROLE, CLIPPED = 2, 5, 1, 5
FRONT, SYSTEM, USER, ASSISTANT = range(4)
#: Cost of the insertions that end a conversation soundly, by state.
CLOSING = (0, 2 * INSERT, INSERT, 0)
_NEXT = {FRONT: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_WHITE = " \t\n\x0b\f\r"
_INF = float("inf")

# A step lists its moves: (state before, state after, cost, order), where order
# ranks the edit strings of moves that leave the same state.
Step = tuple[tuple[int, int, int, int], ...]


def _moves(code: str) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest edits of one turn by states before and after it. ``code`` is the
    initial of its role, in upper case if the text is cut off, or ``x`` if it
    must go. Insertions stand before a kept turn: after a deleted one they
    cost the same and sort first."""
    best = {(s, s): (DELETE, "D") for s in range(4)}
    if code == "x":
        return best
    clipped = CLIPPED if code.isupper() else 0
    role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(code.lower())
    for before in range(4):
        state, inserted = before, 0
        while inserted < 3:
            after = _NEXT[state]
            options = [(after, clipped + REROLE, "R")]
            if role == after or role == SYSTEM and state == FRONT:
                options.append((role, clipped, "K"))
            for after, cost, letter in options:
                found = (cost + inserted * INSERT, "I" * inserted + letter)
                best[before, after] = min(best.get((before, after), found), found)
            state, inserted = _NEXT[state], inserted + 1
    return best


MOVES = {code: _moves(code) for code in "xsuaoSUAO"}


def _step(moves: dict[tuple[int, int], tuple[int, str]]) -> Step:
    names = sorted({text for _, text in moves.values()})
    return tuple((s, t, cost, names.index(text)) for (s, t), (cost, text) in moves.items())


STEPS = {code: _step(moves) for code, moves in MOVES.items()}


def forward(steps: Sequence[Step], start: int) -> tuple[list[float], list[int]]:
    """Cheapest cost from ``start`` to each state, and the order of the edit
    strings that reach them. No such string begins another one, as all cover
    the same turns, so order among states decides before anything later does."""
    cost: list[float] = [_INF] * 4
    cost[start], rank = 0, [0] * 4
    for step in steps:
        best = [(_INF, 0, 0)] * 4
        for s, t, c, order in step:
            found = (cost[s] + c, rank[s], order)
            if found < best[t]:
                best[t] = found
        cost = [b[0] for b in best]
        names = sorted({b[1:] for b in best})
        rank = [names.index(b[1:]) for b in best]
    return cost, rank


def backward(steps: Sequence[Step], after: Sequence[float]) -> list[float]:
    """Cheapest cost from each state over ``steps``, plus ``after`` at the end."""
    for step in reversed(steps):
        best = [_INF] * 4
        for s, t, c, _ in step:
            if c + after[t] < best[s]:
                best[s] = c + after[t]
        after = best
    return list(after)


def crossings(steps: Sequence[Step], start: int, after: Sequence[float]) -> list[int]:
    """The state behind every step on the cheapest way from ``start``, ties to
    the edit string that sorts first."""
    if not steps:
        return []
    middle = (len(steps) + 1) // 2
    cost, rank = forward(steps[:middle], start)
    rest = backward(steps[middle:], after)
    meet = min(range(4), key=lambda s: (cost[s] + rest[s], rank[s]))
    if len(steps) == 1:
        return [meet]
    fixed = [0 if s == meet else _INF for s in range(4)]
    return crossings(steps[:middle], start, fixed) + crossings(steps[middle:], meet, after)


def edits(codes: str, start: int = FRONT, end: int | None = None) -> tuple[int, str]:
    """Cost and letters (Keep, Rerole, Delete, Insert) of the cheapest edits of
    turns ``codes`` between two states; with no ``end``, to a sound end."""
    after = CLOSING if end is None else [0 if s == end else _INF for s in range(4)]
    total, letters, state = 0, [], start
    for code, to in zip(codes, crossings([STEPS[c] for c in codes], start, after)):
        cost, text = MOVES[code][state, to]
        total, state = total + cost, to
        letters.append(text)
    if end is None:
        total += CLOSING[state]
        letters.append("I" * (CLOSING[state] // INSERT))
    return total, "".join(letters)


_short_edits = lru_cache(maxsize=100_000)(edits)


def _plan(initials: str, faults: str, start: int = FRONT, end: int | None = None) -> tuple[int, str]:
    codes = "".join("x" if f in "bd" else i.upper() if f == "t" else i for i, f in zip(initials, faults))
    return (_short_edits if len(codes) <= 64 else edits)(codes, start, end)


def _apply(audit: str, initials: str, start: int, first: int) -> tuple[list[int | None], list[str | None]]:
    """Row and new role of every turn after the edits: no row for an inserted
    turn, no new role for a kept one. Rows count from ``first``."""
    rows, roles, state, at = [], [], start, 0
    for letter in audit:
        if letter == "D":
            at += 1
            continue
        state = SYSTEM if letter == "K" and initials[at] == "s" else _NEXT[state]
        rows.append(None if letter == "I" else first + at)
        roles.append(None if letter == "K" else "user" if state == USER else "assistant")
        at += letter != "I"
    return rows, roles


_PIECES = {
    "piece": "long", "open": "boolean", "turns": "array<long>", "initials": "string", "faults": "string", "marks": "array<string>",
    "cost": "long", "audit": "string", "roles": "array<string>", "texts": "array<string>",
}


def _lists(bounds: Sequence[int], values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _repaired(bounds: np.ndarray, roles: pa.Array, texts: pa.Array, plans: list[tuple[str | None, str, int]]) -> tuple[pa.Array, pa.Array]:
    """Roles and texts of every piece after its edits (audit, initials, first
    state); unchanged where there is no audit."""
    rows: list[int | None] = []
    new: list[str | None] = []
    ends = [0]
    for begin, end, (audit, initials, start) in zip(bounds[:-1].tolist(), bounds[1:].tolist(), plans):
        r, n = (range(begin, end), [None] * (end - begin)) if audit is None else _apply(audit, initials, start, begin)
        rows += r
        new += n
        ends.append(len(rows))
    at = pa.array(rows, pa.int64())
    kept = pc.if_else(pc.is_valid(at), texts.take(at), pa.scalar("", texts.type))
    return _lists(ends, pc.coalesce(pa.array(new, pa.string()), roles.take(at))), _lists(ends, kept)


def _faults(found: list[str], marks: list[str], seen: set[str]) -> str:
    """First fault of each turn: blank, repeated or cut off."""
    out = []
    for fault, mark in zip(found, marks):
        out.append("d" if fault != "b" and mark in seen else fault)
        seen.add(mark)
    return "".join(out)


def _cut(rows: pa.Table, bounds: np.ndarray, is_open: Sequence[bool], number: int) -> pa.RecordBatch:
    """One output row for each piece between two ``bounds``; a piece that is
    not open is a whole conversation and gets its edits at once."""
    flat = {c: pa.concat_arrays(rows.column(c).chunks) for c in rows.column_names}
    initials, found, marks = (flat[c].to_pylist() for c in ("initial", "fault", "mark"))
    letters, faults, plans, costs, kept = [], [], [], [], []
    for begin, end, part in zip(bounds[:-1].tolist(), bounds[1:].tolist(), is_open):
        letters.append("".join(initials[begin:end]))
        faults.append(_faults(found[begin:end], marks[begin:end], set()))
        cost, audit = (None, None) if part else _plan(letters[-1], faults[-1])
        costs.append(cost)
        plans.append((audit, letters[-1], FRONT))
        kept.append(marks[begin:end] if part else None)
    roles, texts = _repaired(bounds, flat["role"], flat["text"], plans)
    columns = [
        flat["conv_id"].take(pa.array(bounds[:-1])), pa.array(range(number, number + len(letters)), pa.int64()),
        pa.array(list(is_open), pa.bool_()), _lists(bounds, flat["turn"]), pa.array(letters, pa.string()), pa.array(faults, pa.string()),
        pa.array(kept, pa.list_(pa.string())), pa.array(costs, pa.int64()), pa.array([a for a, *_ in plans], pa.string()), roles, texts,
    ]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", *_PIECES])


def _pieces(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows into pieces. The first and last conversation of a
    partition may go on in another one, and a long one goes on in the next piece."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 40
    held, opened = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        ids = pa.concat_arrays(rows.column("conv_id").chunks)
        a, b = ids[1:], ids[:-1]
        other = pc.fill_null(pc.not_equal(a, b), pc.xor(pc.is_null(a), pc.is_null(b))) if len(ids) > 1 else pa.array([], pa.bool_())
        bounds = np.concatenate([[0], np.flatnonzero(other.to_numpy(zero_copy_only=False)) + 1, [len(ids)]])
        last = int(bounds[-2])
        if last:
            out = _cut(rows.slice(0, last), bounds[:-1], [opened, *[False] * (len(bounds) - 3)], number)
            number, opened = number + out.num_rows, False
            yield out
        held = rows.slice(last)
        while len(held) > most or len(held) > 1 and held.nbytes > PIECE_BYTES:
            size = min(len(held) - 1, most)
            yield _cut(held.slice(0, size), np.array([0, size]), [True], number)
            held, number, opened = held.slice(size), number + 1, True
    if held is not None:
        yield _cut(held, np.array([0, len(held)]), [True], number)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each open piece as one step: costs and order from every state to every state."""
    for batch in batches:
        out = []
        for initials, faults in zip(batch.column("initials").to_pylist(), batch.column("faults").to_pylist()):
            codes = [STEPS["x" if f in "bd" else i.upper() if f == "t" else i] for i, f in zip(initials, faults)]
            flat = []
            for s in range(4):
                cost, rank = forward(codes, s)
                flat += [x for t in range(4) if cost[t] < _INF for x in (s, t, int(cost[t]), rank[t])]
            out.append(flat)
        yield pa.RecordBatch.from_arrays([batch.column("conv"), batch.column("piece"), pa.array(out, pa.list_(pa.int64()))], ["conv", "piece", "step"])


def _route(pieces: pa.Table) -> pa.Table:
    """States at both ends of every piece of one conversation."""
    pieces = pieces.sort_by("piece")
    steps = [tuple(zip(*[iter(flat)] * 4)) for flat in pieces.column("step").to_pylist()]
    ends = crossings(steps, FRONT, CLOSING)
    return pa.table({
        "piece": pieces.column("piece").cast(pa.int64()),
        "start": pa.array([FRONT, *ends[:-1]], pa.int32()),
        "end": pa.array([*ends[:-1], None], pa.int32()),
    })


def _solve_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        letters, faults, start, end = (batch.column(c).to_pylist() for c in ("initials", "faults", "start", "end"))
        plans = [_plan(*row) for row in zip(letters, faults, start, end)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("piece"), pa.array([c for c, _ in plans], pa.int64()), pa.array([a for _, a in plans], pa.string())],
            ["piece", "cost", "audit"],
        )


def _solve_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the edits of open pieces to their turns."""
    for batch in batches:
        old_roles, old_texts = batch.column("roles"), batch.column("texts")
        bounds = old_roles.offsets.to_numpy() - old_roles.offsets[0].as_py()
        plans = list(zip(*(batch.column(c).to_pylist() for c in ("audit", "initials", "start"))))
        roles, texts = _repaired(bounds, old_roles.flatten(), old_texts.flatten(), plans)
        names = batch.schema.names
        columns = [roles if n == "roles" else texts if n == "texts" else batch.column(n) for n in names if n != "start"]
        yield pa.RecordBatch.from_arrays(columns, [n for n in names if n != "start"])


def _join_open(pieces: DataFrame) -> DataFrame:
    """Solve the conversations that may reach over several pieces."""
    conv = F.struct(F.col("conv_id").isNull().alias("none"), "conv_id")
    opened = pieces.where("open")
    marks = opened.select(conv.alias("conv"), "piece", F.posexplode("marks").alias("place", "mark"))
    first = marks.groupBy("conv", "mark").agg(F.min("piece").alias("first"), F.max("piece").alias("last")).where("first < last")
    again = (
        marks.join(first, ["conv", "mark"]).where("piece > first")
        .groupBy("piece").agg(F.sort_array(F.collect_set("place")).alias("places"))
    )
    letter = F.transform(
        F.split("faults", ""),
        lambda f, i: F.when(F.array_contains("places", i) & (f != "b"), "d").otherwise(f),
    )
    light = stored(
        opened.select(conv.alias("conv"), "piece", "initials", "faults").join(again, "piece", "left")
        .withColumn("faults", F.when(F.col("places").isNull(), F.col("faults")).otherwise(F.array_join(letter, ""))).drop("places"),
        "open-pieces",
    )
    key = light.schema["conv"].dataType.simpleString()
    routes = light.mapInArrow(_summaries, f"conv {key}, piece long, step array<long>").groupBy("conv").applyInArrow(_route, "piece long, start int, end int")
    routed = stored(light.drop("conv").join(routes, "piece"), "routes")
    solved = routed.mapInArrow(_solve_open, "piece long, cost long, audit string").join(routed.select("piece", "faults", "start"), "piece")
    schema = pieces.schema
    return opened.drop("faults", "cost", "audit").join(solved, "piece").select(*pieces.columns, "start").mapInArrow(_solve_rows, schema)


def repair_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Repaired conversations, one row per piece: ``conv_id``; ``piece``
    (ascending within a conversation); ``open`` (false for a conversation that
    lies in this one piece); ``turns``, ``initials`` and ``faults``
    of its rows as they came (``b`` blank, ``d`` repeated, ``t`` cut off, ``.``
    none); ``cost`` and ``audit`` of the edits; ``roles`` and ``texts`` after them.

    Rows are taken by ``turn`` (nulls first), then role and text. A blank or
    repeated turn must be deleted; a text that does not end in ``.``, ``!`` or
    ``?`` is cut off and costs more to keep. Null roles are unknown, null texts
    blank; null ids form one conversation. Other columns are ignored. A table
    without rows gives none.
    """
    body = F.rtrim("text", F.lit(_WHITE))
    fault = F.when(F.coalesce(body == "", F.lit(True)), "b").when(F.right(body, F.lit(1)).isin(".", "!", "?"), ".").otherwise("t")
    head = F.left("role", F.lit(1))
    mark = F.md5(F.concat(F.coalesce(F.length("role"), F.lit(-1)).cast("string"), F.lit(":"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))))
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "role", "text",
        F.when(head.isin("s", "u", "a"), head).otherwise("o").alias("initial"), fault.alias("fault"), mark.alias("mark"),
    ).withColumn("head", F.left("text", F.lit(100)))
    order = ["conv_id", "turn", "role", "head", "mark"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("head")
    types = {"conv_id": turns.schema["conv_id"].dataType.simpleString(), **_PIECES}
    pieces = stored(ordered.mapInArrow(lambda it: _pieces(it, piece_turns), ", ".join(" ".join(c) for c in types.items())), "conversations")
    return pieces.where("not open").unionByName(stored(_join_open(pieces), "long-conversations")).drop("marks")


def conversation_report(pieces: DataFrame) -> DataFrame:
    """Per conversation: ``gaps`` (turn numbers missing between the first and
    last), counts of ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal``
    neighbours, and ``cost`` and ``audit`` of its edits."""
    pair = "(?=..)(?!su|ua|au)"
    before = Window.partitionBy("conv_id").orderBy("piece")

    def count(letter: str) -> Column:
        return F.length("faults") - F.length(F.replace("faults", F.lit(letter), F.lit("")))

    light = pieces.select(
        "conv_id", "piece", "cost", "audit", count("b").alias("b"), count("d").alias("d"), count("t").alias("t"),
        F.array_min("turns").alias("low"), F.array_max("turns").alias("high"), F.size(F.array_distinct(F.array_compact("turns"))).alias("n"),
        F.regexp_count("initials", F.lit(pair)).alias("inside"), F.left("initials", F.lit(1)).alias("first"), F.right("initials", F.lit(1)).alias("last"),
    )
    joint = F.regexp_count(F.concat(F.lag("last").over(before), "first"), F.lit(pair))
    same_turn = (F.lag("high").over(before) == F.col("low")).cast("int")
    light = light.withColumn("illegal", F.col("inside") + F.coalesce(joint, F.lit(0))).withColumn("n", F.col("n") - F.coalesce(same_turn, F.lit(0)))
    ordered = F.array_sort(F.collect_list(F.struct("piece", "audit")))
    return light.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("n"), F.lit(0)).cast("long").alias("gaps"),
        F.sum("b").cast("long").alias("blank"), F.sum("d").cast("long").alias("duplicate"), F.sum("t").cast("long").alias("truncated"),
        F.sum("illegal").cast("long").alias("illegal"), F.sum("cost").cast("long").alias("cost"),
        F.array_join(F.transform(ordered, lambda p: p["audit"]), "").alias("audit"),
    )


def _digest_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation from its sorted pieces, one piece at a time."""
    conv, sha, some = None, None, False
    for batch in batches:
        done: list[tuple] = []
        for key, roles, texts in zip(batch.column("conv").to_pylist(), batch.column("roles"), batch.column("texts")):
            if conv != key:
                if conv is not None:
                    done.append((conv["conv_id"], sha.hexdigest()))
                conv, sha, some = key, hashlib.sha256(), False
            for role, text in zip(roles.as_py(), texts.as_py()):
                sha.update(f"{'\n' if some else ''}{role}:{text}".encode())
                some = True
        ids = pa.array([c for c, _ in done], batch.column("conv").type.field("conv_id").type)
        yield pa.RecordBatch.from_arrays([ids, pa.array([h for _, h in done], pa.string())], ["conv_id", "sha256"])
    if conv is not None:
        ids = pa.array([conv["conv_id"]], batch.column("conv").type.field("conv_id").type)
        yield pa.RecordBatch.from_arrays([ids, pa.array([sha.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """``sha256`` of each repaired conversation, written as ``role:text`` lines.

    A conversation in one piece is hashed where it lies. The pieces of a
    longer one are read in order as a stream, never held together."""
    lines = F.transform(F.arrays_zip("roles", "texts"), lambda t: F.concat(t["roles"], F.lit(":"), t["texts"]))
    whole = pieces.where("not open").select("conv_id", F.sha2(F.array_join(lines, "\n"), 256).alias("sha256"))
    conv = F.struct(F.col("conv_id").isNull().alias("none"), "conv_id").alias("conv")
    split = pieces.where("open").select(conv, "piece", "roles", "texts").repartition("conv").sortWithinPartitions("conv", "piece")
    return whole.unionByName(split.mapInArrow(_digest_stream, whole.schema))
