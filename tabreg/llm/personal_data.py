"""Personal data in texts, found from anchors.

One Aho-Corasick pass finds the only places where personal data can be: at-signs, digits,
schemes and words such as ``iban`` or ``password``. From each anchor a small parser extends
the span to both sides and validates it. Every parser reads a stretch of text once, so a
long run of digits or letters costs no more than its length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "account", "secret", "url")
CUES = {"iban": "account", "account": "account", "acct": "account", "ssn": "account", "passport": "account",
        "password": "secret", "passwd": "secret", "token": "secret", "secret": "secret", "api_key": "secret",
        "apikey": "secret"}
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_NUMERIC = re.compile(r"[0-9 ().+\-]*")
_DIGITS = re.compile("[0-9]+")
_CARD = re.compile("[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_VALUE = {"account": re.compile(r"(?:\s?(?:number|no\.?))?\s?[:=#]?\s?\"?((?:[A-Z0-9]+[ -]?)+[A-Z0-9]+)"),
          "secret": re.compile(r"\s?[:=]\s?[\"']?([^\s\"']{8,})")}
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[^\s/?#]+")


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for d in "0123456789":
        found.add_word(d, ("digit", 1))
    found.add_word("@", ("at", 1))
    found.add_word("://", ("scheme", 3))
    for cue, kind in CUES.items():
        for form in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _numbers(text: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """Addresses, cards and phones in a stretch of digits and the signs between them."""
    groups = [m.span() for m in _DIGITS.finditer(text, start, end)]
    i = 0
    while i + 3 < len(groups):
        four = groups[i:i + 4]
        broken = next((k for k in (2, 1, 0) if four[k + 1][0] != four[k][1] + 1 or text[four[k][1]] != "."), None)
        if broken is not None:
            i += broken + 1
            continue
        parts = [text[a:b].lstrip("0") or "0" for a, b in four]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            yield "ip", four[0][0], four[3][1]
        i += 4
    for m in _CARD.finditer(text, start, end):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text, start, end):
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            yield "phone", *m.span()


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(number of the kind, start, end) by kind, then start; offsets in code points."""
    spans: list[tuple[str, int, int]] = []
    email_end = number_end = 0
    for last, (kind, size) in anchors.iter(text):
        if kind == "digit":
            if last >= number_end:
                start = last - (last > 0 and text[last - 1] == "+")
                number_end = _NUMERIC.match(text, last).end()
                if number_end - start >= 7:
                    spans.extend(_numbers(text, start, number_end))
        elif kind == "at":
            start = last
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last + 1)):
                email_end = m.end()
                spans.append(("email", start, email_end))
        elif kind == "scheme":
            if m := _LOGIN.match(text, last + 1):
                start = last - 2
                while start > 0 and text[start - 1].isalpha():
                    start -= 1
                spans.append(("url", start, m.end()))
        elif (m := _VALUE[kind].match(text, last + 1)) and sum(map(str.isdigit, m[1])) >= 4:
            if last < size or not text[last - size].isalnum():
                spans.append((kind, *m.span(1)))
    return sorted((KINDS.index(k), a, b) for k, a, b in set(spans))


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def _masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    out, at = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _scan(masked: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _anchors()
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            spans = [find_spans(t, anchors) for t in texts]
            if masked:
                old = batch.column("text").to_pylist()
                text = [_masked(t, s) if s else o for t, s, o in zip(texts, spans, old)]
                n = [None if t is None else len(t) for t in text]
                new = {"text": pa.array(text, pa.string()), "n_chars": pa.array(n, pa.int64())}
                yield pa.RecordBatch.from_arrays([new.get(c, batch.column(i)) for i, c in enumerate(batch.schema.names)],
                                                 names=batch.schema.names)
                continue
            counts = [pa.array([sum(x[0] == k for x in s) for s in spans], pa.int64()) for k in range(4)]
            base = [hashlib.sha256(_joined([x for x in s if x[0] < 4]).encode()).hexdigest() for s in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(base, pa.string()), pa.array(map(_joined, spans), pa.string())],
                names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return run


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each text of ``docs`` (``doc_id``, ``text``).

    Returns per row ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_sha256`` (hash of the spans of these four kinds) and ``spans``: all spans as
    ``kind:start:end`` by kind, then start, joined by commas. Besides the four there are
    account numbers and secrets after a cue word, and addresses that hold a login.
    A null text is empty. Each row, repeated or not, gets its own result; ids may be null.
    Other columns are ignored. No rows give no rows."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan(False), "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as ``[EMAIL]``, and
    ``n_chars`` (where the table has it) counted anew. All columns and rows stay; a text
    without personal data stays as it is, a null stays null."""
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.col("n_chars").cast("long"))
    return docs.mapInArrow(_scan(True), docs.schema)
