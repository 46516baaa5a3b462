"""Personal data in texts: patterns propose, checksums confirm, context scores.

Everything is a column expression. A pattern is matched together with the
text before it, ``(gap)(match)``, so the lengths of gaps and matches give each
match's place. Patterns start where a run of their characters starts (or
where the last match ended), which keeps the search linear in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: Kind: (a character every match holds, pattern).
PATTERNS = {
    "email": ("@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (None, r"[0-9](?:[ -]?[0-9])++"),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]"),
    "iban": (None, r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])"),
    "local_phone": (None, r"(?<![A-Za-z0-9+.-])0[0-9]{1,4}[ /-][0-9][0-9 -]{4,10}[0-9](?![A-Za-z0-9])"),
}
BASE_KINDS = ("email", "ip", "card", "phone")

#: Score of a confirmed match without context; words nearby add to it.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "local_phone": 0.3}
CONTEXT_WORDS = {
    "email": "mail|contact|write|kontakt|correo|courriel",
    "ip": "ip|server|host|address|adresse",
    "card": "card|visa|credit|payment|karte|tarjeta|carte",
    "phone": "phone|call|tel|mobile|fax|telefon|llame|appel",
    "iban": "iban|bank|account|konto|cuenta|compte",
    "local_phone": "phone|call|tel|mobile|fax|telefon|llame|appel",
}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn test."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _mod97(iban: Column) -> Column:
    """Whether an account number, its head moved to the end and its letters
    read as 10 to 35, leaves 1 when divided by 97."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) - 55
        return F.when(letter >= 10, (rest * 100 + letter) % 97).otherwise((rest * 10 + c.cast("int")) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(step(r, c))) == 1


def _holds(kind: str, match: Column) -> Column:
    n = F.length(_digits(match))
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(n.between(14, 19), _luhn(_digits(match))).otherwise(False)
    if kind == "phone":
        return n.between(10, 15)
    if kind == "local_phone":
        return n.between(7, 12)
    return _mod97(match) if kind == "iban" else F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """Confirmed matches of one kind: ``kind, start, end, score``."""
    must, pattern = PATTERNS[kind]
    both = rf"(?s)\G(.*?)({pattern})"  # \G: one search per match, not one per character
    gaps, found = (F.regexp_extract_all(text, F.lit(both), F.lit(g)) for g in (1, 2))
    placed = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), found.alias("match")),
        F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<struct<start:int,stop:int,match:string,near:string>>").alias("out")),
        lambda s, m: F.struct(
            (s["at"] + F.char_length(m["gap"]) + F.char_length(m["match"])).alias("at"),
            F.when(
                _holds(kind, m["match"]),
                F.array_append(
                    s["out"],
                    F.struct(
                        (s["at"] + F.char_length(m["gap"])).alias("start"),
                        (s["at"] + F.char_length(m["gap"]) + F.char_length(m["match"])).alias("stop"),
                        m["match"].alias("match"),
                        F.lower(F.right(m["gap"], F.lit(CONTEXT_CHARS))).alias("near"),
                    ),
                ),
            ).otherwise(s["out"]).alias("out"),
        ),
        lambda s: s["out"],
    )
    scored = F.transform(
        placed,
        lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["stop"].alias("end"),
            (BASE_SCORE[kind] + F.when(m["near"].rlike(rf"(?:{CONTEXT_WORDS[kind]})"), CONTEXT_BONUS).otherwise(0.0)).alias("score"),
        ),
    )
    none = F.lit([]).cast("array<struct<kind:string,start:int,end:int,score:double>>")
    possible = F.contains(text, F.lit(must)) if must else text.rlike("[0-9][ /-]?[0-9]")
    return F.when(possible, scored).otherwise(none)


def find_personal_data(documents: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``doc_id``, ``text`` and ``spans``: an array of ``kind, start, end,
    score`` in order of start, then of kind as listed in :data:`PATTERNS`.
    Places count characters; ``end`` is exclusive.

    E-mail addresses, IP addresses (parts up to 255), card numbers (14 to 19
    digits, Luhn) and international phone numbers (10 to 15 digits) always
    count. Account numbers (mod 97) and national phone numbers count from
    ``least_score`` on, which the latter reach only next to a word such as
    "phone". Null and empty texts have no spans. Each row gets one result.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = list(PATTERNS)
    arrays = [_spans(text, k).alias(k) for k in kinds]
    parts = documents.select("doc_id", "text", *arrays)
    optional = [F.filter(F.col(k), lambda s: s["score"] >= least_score) for k in kinds if k not in BASE_KINDS]
    ranked = F.transform(
        F.concat(*[F.col(k) for k in BASE_KINDS], *optional),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(F.lit(kinds), s["kind"]).alias("rank"), s.alias("span")),
    )
    return parts.select("doc_id", "text", F.transform(F.array_sort(ranked), lambda s: s["span"]).alias("spans"))
