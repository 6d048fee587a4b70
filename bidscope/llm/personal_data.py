"""Personal data in texts, found with built-in expressions only.

Regular expressions propose spans, checksums and digit counts confirm them, and words
nearby raise the score of spans that are doubtful on their own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NEARBY = 40


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.when(
        i % 2 == 1, F.substr(F.reverse(digits), i, F.lit(1)).cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                     F.substr(F.reverse(digits), i, F.lit(1)).cast("int") + 1)))
    return F.aggregate(places, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an international account number passes its check (remainder 1 of 97)."""
    turned = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))
    rest = F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), lambda r, i: F.transform(
        F.array(F.ascii(F.substr(turned, i, F.lit(1)))),
        lambda c: F.when(c >= 65, (r * 100 + c - 55) % 97).otherwise((r * 10 + c - 48) % 97))[0])
    return rest == 1


@dataclass(frozen=True)
class Kind:
    """What one kind of data looks like. ``valid`` confirms a match; ``score`` rises by
    ``near_score`` where one of the words ``near`` stands close by."""
    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    near: str = ""
    near_score: float = 0.0


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# Repetitions never give characters back (++) and runs are entered at their beginning or
# where the last match ended (\G): the matches stay the same, and long runs of digits or
# letters take time in proportion to their length.
KINDS = (
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9),
    Kind("ip", ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda m: F.rlike(m, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")), 0.7, "address|host|server|ip", 0.2),
    Kind("card", "", r"[0-9](?:[\x20-]?[0-9])++",
         lambda m: F.when(F.length(_digits(m)).between(16, 19), luhn(_digits(m))).otherwise(False),
         0.8, "card|visa|credit|payment", 0.2),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(8, 15), 0.7, "phone|call|tel|mobile|fax", 0.2),
    Kind("iban", "", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
         lambda m: mod_97(F.replace(m, F.lit(" "), F.lit(""))), 0.9, "iban|account|bank", 0.1),
    Kind("social_security", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~F.rlike(m, F.lit("^(?:000|666|9)|-00-|-0000$")), 0.3, "ssn|social security", 0.6),
)
#: The kinds that are always reported, whatever their score.
BASE_KINDS = ("email", "ip", "card", "phone")


def _pieces(text: Column, kind: Kind) -> tuple[Column, Column]:
    """The matches of a kind and the text between them (one piece more)."""
    return F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)


def _possible(text: Column, kind: Kind) -> Column:
    return F.contains(text, F.lit(kind.hint)) & F.rlike(text, F.lit(r"@" if kind.hint == "@" else "[0-9]"))


def _judged(matches: Column, between: Column, kind: Kind) -> Column:
    """For each match its length, the length of the text before it, and its score (0 if it
    is not valid)."""
    def judge(match: Column, i: Column) -> Column:
        score = F.lit(kind.score)
        if kind.near:
            around = F.lower(F.concat(F.right(between[i], F.lit(_NEARBY)), F.lit(" "),
                                      F.left(between[i + 1], F.lit(_NEARBY))))
            score += F.when(F.rlike(around, F.lit(rf"\b(?:{kind.near})\b")), kind.near_score).otherwise(0.0)
        return F.struct(F.length(between[i]).alias("before"), F.length(match).alias("length"),
                        F.when(kind.valid(match), F.round(score, 2)).otherwise(0.0).alias("score"))
    return F.transform(matches, judge)


def _spans(text: Column, kind: Kind, least: float) -> Column:
    """Spans of one kind with at least this score, in order."""
    matches, between = _pieces(text, kind)
    judged = F.transform(F.array(F.struct(matches.alias("m"), between.alias("b"))),
                         lambda x: _judged(x["m"], x["b"], kind))[0]
    span = "struct<kind:string,start:int,end:int,score:double>"
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    placed = F.aggregate(judged, none, lambda done, m: F.struct(
        (done["at"] + m["before"] + m["length"]).alias("at"),
        F.when(m["score"] >= least, F.concat(done["spans"], F.array(F.struct(
            F.lit(kind.name).alias("kind"), (done["at"] + m["before"]).alias("start"),
            (done["at"] + m["before"] + m["length"]).alias("end"), m["score"].alias("score")).cast(span))))
        .otherwise(done["spans"]).alias("spans")), lambda done: done["spans"])
    return F.when(_possible(text, kind), placed).otherwise(F.array().cast(f"array<{span}>"))


def _least(kind: Kind, threshold: float) -> float:
    return 0.01 if kind.name in BASE_KINDS else threshold


def find_personal_data(docs: DataFrame, threshold: float = 0.5, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id`` and, per kind, an array of the spans in the whole text: ``kind, start,
    end, score``, in code points, end exclusive. The kinds beyond ``BASE_KINDS`` need a
    score of ``threshold``. Spans of one kind do not overlap; those of different kinds
    may. A null text is empty and has none."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    return rows.select("doc_id", *(_spans(F.col("_text"), k, _least(k, threshold)).alias(k.name) for k in KINDS))


def redact(docs: DataFrame, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents with each found span replaced by its kind, such as ``<EMAIL>``.
    Kinds are replaced one after another; a null text stays null."""
    for kind in KINDS:
        text = F.col(f"`{text_col}`")
        replaced = F.transform(F.array(F.struct(*(c.alias(n) for c, n in zip(_pieces(text, kind), "mb")))),
                               lambda x: F.array_join(F.transform(x["b"], lambda piece, i: F.concat(
                                   piece, F.coalesce(F.when(
                                       F.get(_judged(x["m"], x["b"], kind), i)["score"] >= _least(kind, threshold),
                                       f"<{kind.name.upper()}>").otherwise(F.get(x["m"], i)), F.lit("")))), ""))[0]
        docs = docs.withColumn(text_col, F.when(_possible(text, kind), replaced).otherwise(text))
    return docs
