"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh them."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds that every text is searched for, in the order that breaks ties.
BASE_KINDS = ("email", "ip", "card", "phone")
# Kinds found besides: bank accounts by their checksum, identity numbers by the words around them.
KINDS = (*BASE_KINDS, "iban", "identity")

# Words near a span that make its kind more likely.
CONTEXT = {
    "email": ("mail", "contact", "write", "reach"),
    "ip": ("ip", "address", "server", "host", "login"),
    "card": ("card", "visa", "mastercard", "credit", "debit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "whatsapp"),
    "iban": ("iban", "account", "bank", "transfer"),
    "identity": ("ssn", "social security", "identity", "passport", "tax id"),
}
# Score without a context word, and what one adds; spans below the least score are left out.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "identity": 0.3}
CONTEXT_SCORE = 0.1
CONTEXT_SCORE_IDENTITY = 0.5
CONTEXT_CHARS = 40
LEAST_SCORE = 0.5

_LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    """A find from ``start`` up to and without ``end``, in code points."""

    kind: str
    start: int
    end: int
    score: float


def luhn_valid(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_valid(account: str) -> bool:
    """Whether an account number without blanks leaves 1 modulo 97, country and check digits last."""
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every address around an @, left to right. Going from @ to @ instead of trying
    every start keeps the time linear in texts without blanks."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = len(text[free:at]) - len(text[free:at].rstrip(_LOCAL_CHARS))
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Every bank account number. A match can take in capitals that follow the number, so its
    shorter endings at the end of a word are tried too, longest first."""
    m = _IBAN.search(text)
    while m:
        ends = [m.end(), *(i for i in range(m.end() - 1, m.start(), -1) if text[i] == " ")]
        end = next((end for end in ends if iban_valid(text[m.start():end].replace(" ", ""))), None)
        if end:
            yield m.start(), end
        # What follows a number, or the first word of what is none, can be the start of another.
        m = _IBAN.search(text, end or m.start() + 4)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose pattern and checksum both hold."""
    for start, end in _emails(text):
        yield "email", start, end
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        if m.end() - m.start() <= 37:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn_valid(digits):
                yield "card", m.start(), m.end()
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(m[0].count, "0123456789")) <= 15:
            yield "phone", m.start(), m.end()
    for start, end in _accounts(text):
        yield "iban", start, end
    for m in _IDENTITY.finditer(text):
        yield "identity", m.start(), m.end()


def find_personal_data(text: str | None) -> list[Span]:
    """All spans of personal data in a text, by start and then kind. Null counts as empty.

    Base kinds always reach the least score; an identity number needs a context word.
    """
    text, found = text or "", []
    for kind, start, end in _proposed(text):
        near = f"{text[max(0, start - CONTEXT_CHARS):start]} {text[end:end + CONTEXT_CHARS]}".lower()
        more = CONTEXT_SCORE_IDENTITY if kind == "identity" else CONTEXT_SCORE
        score = BASE_SCORE[kind] + more * any(word in near for word in CONTEXT[kind])
        if score >= LEAST_SCORE:
            found.append(Span(kind, start, end, round(score, 2)))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def mask(text: str | None) -> str | None:
    """The text with each find replaced by its kind in angle brackets; finds that overlap are one."""
    if not text:
        return text
    parts, done = [], 0
    for span in find_personal_data(text):
        if span.start >= done:
            parts += [text[done:span.start], f"<{span.kind}>"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            spans = find_personal_data(text)
            base = [s for s in spans if s.kind in BASE_KINDS]
            counts = [sum(s.kind == kind for s in base) for kind in BASE_KINDS]
            digest = hashlib.sha256(_listed(base).encode()).hexdigest()
            rows.append((doc_id, *counts, digest, _listed(spans), [s.score for s in spans]))
        yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans", "scores"])


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: how many addresses, cards and phone numbers it holds, and where.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the base kinds.
    ``spans`` lists all finds as ``kind:start:end``, comma-joined, by start and
    then kind; positions count code points. ``base_sha256`` is the SHA-256 of that
    list for the base kinds alone, to compare runs by. ``scores`` goes with
    ``spans``. Null and empty texts have no finds. Other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        _report, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                 "spans string, scores array<double>")


def _masked(texts: pd.Series) -> pd.Series:
    return texts.map(mask, na_action="ignore")


def mask_personal_data(text: Column) -> Column:
    """Texts with personal data replaced by its kind in angle brackets; null stays null."""
    return F.pandas_udf(_masked, "string")(text)
