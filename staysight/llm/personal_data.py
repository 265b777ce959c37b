"""Personal data in texts: patterns propose spans, checks confirm them, context settles doubtful ones.

=========  ==========================================  ==================================
kind       pattern proposes                            check confirms
=========  ==========================================  ==================================
email      local part, @, domain with a dot            none
ip         four dotted numbers                         every number at most 255
card       digits with single blanks or hyphens        12 to 19 digits, Luhn checksum
phone      + and digits, blanks, dots, brackets        9 to 15 digits
iban       country, two digits, groups of letters      15 to 34 characters, mod-97 checksum
national   three, two and four digits with hyphens     ranges that were never issued
=========  ==========================================  ==================================

A span starts with its kind's own confidence and gains ``NEAR_BONUS`` if one of the kind's words
stands within ``NEAR`` characters of it.  Spans of ``SURE`` or more are reported: the first five
kinds always reach it, a national number only with such a word nearby.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StringType, StructField,
                               StructType)

KINDS = ("email", "ip", "card", "phone", "iban", "national")
NEAR, NEAR_BONUS, SURE = 40, 0.3, 0.5
CONFIDENCE = {"email": 0.7, "ip": 0.5, "card": 0.7, "phone": 0.6, "iban": 0.7, "national": 0.3}
# Words that speak for a kind when they stand near a span.
WORDS = {
    "email": ("mail", "contact", "kontakt", "correo"),
    "ip": ("ip", "address", "server", "host"),
    "card": ("card", "visa", "credit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "fax", "mobile"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "national": ("ssn", "social security", "tax id", "national id"),
}
NEARBY = {kind: re.compile(r"\b(?:" + "|".join(words) + r")", re.I) for kind, words in WORDS.items()}

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
# The look-behind changes no match, as a match never ends before a digit; it keeps long digit runs linear.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
NATIONAL = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                              StructField("end", IntegerType()), StructField("score", DoubleType())]))


def luhn(digits: str) -> bool:
    """Every second digit from the right counts double, by its digit sum; the total ends in 0."""
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (sum(map(int, digits[-1::-2])) + sum(doubled[int(d)] for d in digits[-2::-2])) % 10 == 0


def mod97(iban: str) -> bool:
    """With the first four characters moved to the end and A to Z as 10 to 35, the rest by 97 is 1."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of ``[A-Za-z0-9._%+-]+@`` and a domain, found from each @ in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", domain.end() if domain else at + 1)


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans of every kind: leftmost matches of a kind, without those its check refuses."""
    for start, end in emails(text):
        yield "email", start, end
    if not DIGIT.search(text):
        return
    for m in ADDRESS.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if 12 <= len(m[0]) and 12 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= len(DIGIT.findall(m[0])) <= 15:
            yield "phone", *m.span()
    for m in IBAN.finditer(text):
        if 15 <= len(code := m[0].replace(" ", "")) <= 34 and mod97(code):
            yield "iban", *m.span()
    for m in NATIONAL.finditer(text):
        yield "national", *m.span()


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by start, then in the order of ``KINDS``; offsets count characters."""
    found = []
    for kind, start, end in proposals(text):
        near = NEARBY[kind].search(text[max(0, start - NEAR):start]) or NEARBY[kind].search(text[end:end + NEAR])
        score = CONFIDENCE[kind] + (NEAR_BONUS if near else 0)
        if score >= SURE:
            found.append((kind, start, end, score))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def personal_data(docs: DataFrame) -> Column:
    """Array of (kind, start, end, score) over the whole ``text``; empty for null and empty texts.

    Spans of one kind never overlap; spans of different kinds may.
    """
    fields = ("kind", "start", "end", "score")
    target = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                 ("score", pa.float64())]))

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(fields, span)) for span in find_spans(text.as_py() or "")]
                         for text in texts], target)

    return spans(docs["text"])
