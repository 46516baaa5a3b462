"""Conversation repair against an exhaustive search over all edits.

The chat turns are made up for these tests."""

import hashlib
from itertools import product

import pytest

from quotewise.llm import dialogue

SCHEMA = "conv_id long, turn long, role string, text string, piece string, open string"


def _turns() -> list[tuple]:
    talks = {
        1: [("system", "Be brief."), ("user", "Why?"), ("assistant", "So.")],
        2: [("user", "Why?"), ("user", "Why?"), ("assistant", "So")],
        3: [("assistant", "So."), ("user", " \t")],
        4: [("system", "Be brief."), ("system", "Be kind.")],
        5: [(None, "Lost."), ("tool", "3"), ("user", None), ("assistant", "Yes!")],
        6: [("user", "")],
        7: [("user", "A."), ("assistant", "B."), ("user", "C."), ("user", "D."), ("assistant", "E")],
    }
    rows = [(c, None if (c, t) == (5, 0) else 2 * t, role, text, "p", "o") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    return [*rows, (None, 0, "user", "Nobody's.", None, None), (None, 1, "assistant", "Fine.", None, None)]


def _faulty(turns: list[tuple]) -> list[tuple]:
    seen, out = set(), []
    for role, text in turns:
        body = (text or "").strip(" \t\n\x0b\f\r")
        out.append((role, text, "b" if not body else "d" if (role, text) in seen else "." if body[-1] in ".!?" else "t"))
        seen.add((role, text))
    return out


def _cheapest(turns: list[tuple]) -> tuple:
    """The least (cost, audit) over every list of edits, with its turns."""
    best = None
    steps = [i + k for i in ("", "I", "II") for k in "DKR"]
    for plan in product(*[steps] * len(turns), ("", "I", "II")):
        cost, out, at = 0, [], 0
        for letter in "".join(plan):
            if letter == "I":
                cost, out = cost + 5, [*out, (None, "")]
                continue
            role, text, fault = turns[at]
            at += 1
            if letter == "D":
                cost += 2
            else:
                cost += (letter == "R") + 5 * (fault == "t") + 1000 * (fault in "bd")
                out.append((role or "unknown" if letter == "K" else None, text))
        system = bool(out) and out[0][0] == "system"
        wanted = ["system"] * system + ["user", "assistant"] * ((len(out) - system) // 2)
        if len(wanted) == len(out) and wanted != ["system"] and all(r in (None, w) for (r, _), w in zip(out, wanted)):
            found = (cost, "".join(plan), [f"{w}:{t}" for w, (_, t) in zip(wanted, out)])
            best = found if best is None else min(best, found)
    return best


@pytest.mark.parametrize("piece_turns", [1, 2, 5000])
def test_repairs_are_the_cheapest(spark, piece_turns):
    turns = _turns()
    pieces = dialogue.repair_conversations(spark.createDataFrame(turns, SCHEMA).repartition(3), piece_turns).persist()
    report = {r["conv_id"]: r for r in dialogue.conversation_report(pieces).collect()}
    digest = {r["conv_id"]: r["sha256"] for r in dialogue.conversation_digests(pieces).collect()}
    assert report.keys() == digest.keys() == {t[0] for t in turns}
    for conv, row in report.items():
        talk = _faulty([t[2:4] for t in turns if t[0] == conv])
        cost, audit, lines = _cheapest(talk)
        assert (row["cost"], row["audit"]) == (cost, audit), conv
        assert digest[conv] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [row["blank"], row["duplicate"], row["truncated"]] == [sum(f == x for *_, f in talk) for x in "bdt"]
    assert report[1]["gaps"] == 2 and report[5]["gaps"] == 2 and report[6]["gaps"] == 0
    assert report[4]["illegal"] == 1 and report[1]["illegal"] == 0


def test_no_conversations(spark):
    pieces = dialogue.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert pieces.count() == dialogue.conversation_report(pieces).count() == dialogue.conversation_digests(pieces).count() == 0


def test_long_conversation_takes_linear_space():
    cost, audit = dialogue.edits("ua" * 3000 + "u" + "ua" * 3000)
    assert cost == 2 and len(audit) == 12001 and audit.count("D") == 1
