"""Personal data in documents, by expanding anchors.

One Aho-Corasick automaton finds, in a single pass over a text, the short strings
around which personal data lies: at-signs, digit pairs, plus signs, URL schemes and
words that announce an account. At each anchor a small parser extends the match to
its boundaries and checks it (value ranges, check digits, number of digits).

Kinds ``email``, ``ip``, ``card`` and ``phone`` are exactly the leftmost
non-overlapping matches of the patterns below; a match that fails its check is
dropped and its text isn't tried again. Further kinds add spans and never change
those: ``mailbox`` (an address with letters outside ASCII, whole), ``login`` (user
and password in a URL), ``iban`` and ``account`` (a number after such a word).

Offsets count code points; the end is exclusive. A null or empty text has no spans.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candlekeep.llm.texts import map_texts, read_documents

KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("mailbox", "login", "iban", "account")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = "0123456789"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_WIDE_DOMAIN = re.compile(r"@[^\W_][\w-]*(?:\.[^\W_][\w-]*)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://([^\s/?#:@]+:[^\s/?#@]+)@")
_IBAN = re.compile(r"[\s:.#]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?: (?:number|no|nr))?[\s:.#]{1,4}([0-9](?:[ -]?[0-9]){5,16})(?![A-Za-z0-9])", re.IGNORECASE)
#: Words that announce an account number.
ACCOUNT_CUES = ("account", "acct", "konto", "compte", "cuenta")


@cache
def automaton() -> ahocorasick.Automaton:
    """All anchors, each with the parser it calls for and its length."""
    anchors = {"@": "email", "://": "login", "IBAN": "iban"}
    for a in _DIGITS:
        anchors[f"+{a}"] = "phone"
        for b in _DIGITS:
            anchors[f"{a}.{b}"] = "ip"
            anchors |= {f"{a}{gap}{b}": "card" for gap in ("", " ", "-")}
    for cue in ACCOUNT_CUES:
        anchors |= {form: "account" for form in (cue, cue.capitalize(), cue.upper())}
    out = ahocorasick.Automaton()
    for text, kind in anchors.items():
        out.add_word(text, (kind, len(text)))
    out.make_automaton()
    return out


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    values = [int(x) for x in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * x, 10)) for x in values[1::2])) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _iban(text: str) -> bool:
    text = text.replace(" ", "")
    return 15 <= len(text) <= 34 and int("".join(str(int(x, 36)) for x in text[4:] + text[:4])) % 97 == 1


def _start(text: str, at: int, least: int, inside) -> int:
    """The first index, from ``least`` on, of the run of ``inside`` characters that ends before ``at``."""
    while at > least and inside(text[at - 1]):
        at -= 1
    return at


def find_spans(text: str | None) -> dict[str, list[tuple[int, int]]]:
    """Spans of every kind, in order of their start."""
    spans: dict[str, list[tuple[int, int]]] = {k: [] for k in (*KINDS, *MORE_KINDS)}
    done = dict.fromkeys(spans, 0)  # where the last match of a kind ended, kept or dropped
    if not text:
        return spans
    for last, (kind, length) in automaton().iter(text):
        at = last - length + 1
        if at < done[kind]:
            continue
        if kind == "email":
            start, match = _start(text, at, done["email"], _LOCAL.__contains__), _DOMAIN.match(text, at)
            if start < at and match:
                spans["email"].append((start, match.end()))
                done["email"] = match.end()
            wide, far = _start(text, at, done["mailbox"], lambda c: c in _LOCAL or c.isalpha()), _WIDE_DOMAIN.match(text, at)
            if wide < at and far and not text[wide : far.end()].isascii():
                spans["mailbox"].append((wide, far.end()))
                done["mailbox"] = far.end()
        elif kind == "ip":
            if match := _IP.match(text, _start(text, at, done["ip"], _DIGITS.__contains__)):
                done["ip"] = match.end()
                if all(map(_small, match[0].split("."))):
                    spans["ip"].append(match.span())
        elif kind == "card":
            match = _CARD.match(text, at)
            done["card"] = match.end()
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans["card"].append(match.span())
        elif kind == "phone":
            if match := _PHONE.match(text, at):
                done["phone"] = match.end()
                if 9 <= sum(map(match[0].count, _DIGITS)) <= 15:
                    spans["phone"].append(match.span())
        elif kind == "login":
            if match := _LOGIN.match(text, at):
                done["login"] = match.end()
                spans["login"].append(match.span(1))
        elif match := (_IBAN if kind == "iban" else _ACCOUNT).match(text, last + 1):
            done[kind] = match.end()
            if kind == "account" or _iban(match[1]):
                spans[kind].append(match.span(1))
    return spans


def _joined(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{k}:{start}:{end}" for k in kinds for start, end in spans[k])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, the number of spans of each of KINDS, a digest of those spans, and
    all spans as text."""

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        found = [find_spans(t) for t in part.column("text").to_pylist()]
        return pa.record_batch(
            [
                part.column("doc_id"),
                *(pa.array([len(x[k]) for x in found], pa.int64()) for k in KINDS),
                pa.array([hashlib.sha256(_joined(x, KINDS).encode()).hexdigest() for x in found], pa.string()),
                pa.array([_joined(x, (*KINDS, *MORE_KINDS)) for x in found], pa.string()),
            ],
            names,
        )

    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    longs = ", ".join(f"n_{k} long" for k in KINDS)
    return map_texts(docs.select("doc_id", "text"), work, f"doc_id {kind}, {longs}, base_sha256 string, spans string")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_documents(spark, root))
