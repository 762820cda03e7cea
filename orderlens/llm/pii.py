"""Personal data in free text, found from anchors.

One Aho-Corasick pass over a text reports the few places where personal data
can be: at-signs, plus signs, digits, ``://`` and cue words such as ``iban`` or
``token``.  At each anchor a small parser expands to the exact borders of the
candidate and validates it, so ordinary prose costs one linear scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"

#: Kinds in the order in which spans are listed.  ``login`` is the user part of
#: a web address, ``account`` an IBAN, ``secret`` a quoted value after a cue.
KINDS = ("email", "ip", "card", "phone", "login", "account", "secret")

ACCOUNT_CUES = ("iban", "account", "acct", "konto", "compte", "cuenta")
SECRET_CUES = ("token", "secret", "password", "passwd", "api_key", "apikey")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
DOTTED = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_PART = re.compile(r"[^\s/?#@]+@")
IBAN = re.compile(r"\W{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
QUOTED = re.compile(r"""\s*[=:]\s*(["'])([^\s"']{8,})\1""")

Span = tuple[str, int, int]


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    automaton.add_word("@", ("at", 1))
    automaton.add_word("+", ("plus", 1))
    automaton.add_word("://", ("scheme", 3))
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for form in (cue, cue.upper(), cue.capitalize()):
                automaton.add_word(form, (kind, len(form)))
    automaton.make_automaton()
    return automaton


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_octet(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _is_iban(value: str) -> bool:
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def find_spans(text: str | None) -> list[Span]:
    """Spans (kind, start, end) by kind and start; positions count code points, the end is exclusive.

    Within a kind spans do not overlap and the leftmost candidate wins.  A
    candidate that fails its validation is dropped, and the search goes on
    behind it.  A null or empty text has no spans.
    """
    found: list[Span] = []
    if not text:
        return found
    done = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            found.append((kind, start, end))

    for last, (anchor, length) in _anchors().iter(text):
        at, after = last - length + 1, last + 1
        if anchor == "digit":
            if at >= done["ip"]:
                if m := DOTTED.match(text, at):
                    take("ip", at, m.end(), all(map(_is_octet, m.groups())))
                else:
                    done["ip"] = DIGITS.match(text, at).end()
            if at >= done["card"]:
                if m := GROUPED.match(text, at):
                    digits = _digits(m[0])
                    take("card", at, m.end(), 16 <= len(digits) <= 19 and _passes_luhn(digits))
        elif anchor == "at":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, after)):
                take("email", start, m.end(), True)
        elif anchor == "plus":
            if m := DIALLED.match(text, at):
                take("phone", at, m.end(), 8 <= len(_digits(m[0])) <= 15)
        elif anchor == "scheme":
            if m := USER_PART.match(text, after):
                take("login", after, m.end() - 1, True)
        elif anchor == "account":
            if at >= done["account"] and (m := IBAN.match(text, after)):
                take("account", m.start(1), m.end(1), _is_iban(m[1].replace(" ", "")))
        elif at >= done["secret"] and (m := QUOTED.match(text, after)):
            take("secret", m.start(2), m.end(2), True)
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


def redact(text: str | None) -> str | None:
    """``text`` with every span replaced by its kind in brackets; overlapping spans are replaced as one."""
    if not text:
        return text
    parts, at = [], 0
    for start, end, kind in sorted((s, -e, k) for k, s, e in find_spans(text)):
        end = -end
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def _per_text(fn: Callable, returns: str, text: str | Column) -> Column:
    return F.udf(fn, returnType=returns, useArrow=True)(text)


def personal_data(text: str | Column) -> Column:
    """The personal data of a text column as an array of (kind, start, end)."""
    return _per_text(find_spans, SPAN_TYPE, text)


def redacted(text: str | Column) -> Column:
    """A text column with its personal data replaced; null stays null."""
    return _per_text(redact, "string", text)


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of e-mail, IP, card and phone spans, a digest of them, and all spans as text."""
    docs = tables.read(spark, folder, "documents")
    found = docs.select("doc_id", personal_data("text").alias("found"))
    base = KINDS[:4]

    def listed(spans: Column) -> Column:
        texts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(texts, ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
