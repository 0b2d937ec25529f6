"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the plain forms. A linear-chain conditional random field
over the shapes of words adds those that the patterns miss, such as phone
numbers without a country code.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from clickflow.llm.chain import Chain, shapes, trained

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")
WORD = re.compile(r"[^ \t\n\x0b\x0c\r]+")
EDGE = "\"'.,;:!?*$%#&|<>[]{}"
CONTEXT = 3  # words around one with a digit or @ that the model sees

Span = tuple[int, int, str, int]  # start, order of the kind, kind, end


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in every row's whole text.

    Returns ``doc_id``, ``fixed`` and ``added``: comma-joined
    ``kind:start:end`` by start, then in the order of KINDS, in code points
    with the end exclusive. ``added`` holds what the model finds beyond the
    fixed patterns. Missing and empty texts give empty strings.
    """
    chain = trained()

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [t or "" for t in frame["text"]]
            fixed = [fixed_spans(t) for t in texts]
            added = added_spans(texts, fixed, chain)
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "fixed": [joined(s) for s in fixed], "added": [joined(s) for s in added],
            })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(search, f"doc_id {id_type}, fixed string, added string")


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))


def fixed_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns that pass the check of their kind."""
    found = {"email": emails(text)} if "@" in text else {}
    if MARK.search(text):
        found["ip"] = (m.span() for m in IP.finditer(text) if is_ip(m[0]))
        found["card"] = (m.span() for m in CARD.finditer(text) if is_card(m[0]))
        found["phone"] = (m.span() for m in PHONE.finditer(text) if is_phone(m[0]))
    return [(a, KINDS.index(kind), kind, b) for kind, spans in found.items() for a, b in spans]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ in time linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_END.fullmatch(text, start - 1, start):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(done, at + 1))


def is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def digits_of(text: str) -> list[int]:
    """The digits 0 to 9 in a text; other characters that Unicode calls digits, like superscripts, don't count."""
    return [int(c) for c in text if "0" <= c <= "9"]


def is_card(text: str) -> bool:
    """14 to 19 digits whose last one is right by the Luhn rule."""
    digits = digits_of(text)
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def is_phone(text: str, fewest: int = 10) -> bool:
    return fewest <= len(digits_of(text)) <= 15


def added_spans(texts: list[str], fixed: list[list[Span]], chain: Chain) -> list[list[Span]]:
    """What the model finds in a batch of texts and no fixed span overlaps.

    The model reads every word with a digit or @ and the words around it;
    others cannot be personal data of these kinds. Finds must pass the check of
    their kind, phone numbers with 7 digits or more.
    """
    runs = [(n, run) for n, text in enumerate(texts) for run in _runs(text)]
    labels = chain.decode([shapes([texts[n][a:b] for a, b in run]) for n, run in runs])
    added: list[list[Span]] = [[] for _ in texts]
    taken = [_Taken(spans) for spans in fixed]
    for (n, run), path in zip(runs, labels):
        for kind, a, b in _merged(run, path):
            text = texts[n][a:b]
            good = {"email": DOMAIN.search(text) and "@" in text, "ip": IP.fullmatch(text) and is_ip(text),
                    "card": is_card(text), "phone": is_phone(text, 7)}[kind]
            if good and not taken[n].overlaps(a, b):
                added[n].append((a, KINDS.index(kind), kind, b))
    return added


class _Taken:
    """The places of a text's fixed spans, for looking up overlaps."""

    def __init__(self, spans: list[Span]) -> None:
        ordered = sorted((start, end) for start, _, _, end in spans)
        self.starts = [start for start, _ in ordered]
        self.ends = list(accumulate((end for _, end in ordered), max))

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Stretches of words, each near one with a digit or @, without symbols at their edges."""
    end_of_line = -1
    while mark := MARK.search(text, end_of_line + 1):
        line_start = text.rfind("\n", 0, mark.start()) + 1
        end_of_line = text.find("\n", mark.start())
        end_of_line = len(text) if end_of_line < 0 else end_of_line
        words = []
        for m in WORD.finditer(text, line_start, end_of_line):
            left = len(m[0]) - len(m[0].lstrip(EDGE))
            right = len(m[0].rstrip(EDGE))
            if left < right:
                words.append((m.start() + left, m.start() + right))
        marked = [i for i, (a, b) in enumerate(words) if MARK.search(text, a, b)]
        run: list[tuple[int, int]] = []
        end = 0
        for i in marked:
            if run and i - CONTEXT > end:
                yield run
                run = []
            run += words[max(end if run else 0, i - CONTEXT) : i + CONTEXT + 1]
            end = min(i + CONTEXT + 1, len(words))
        if run:
            yield run


def _merged(run: list[tuple[int, int]], path: list[str]) -> Iterator[tuple[str, int, int]]:
    """Spans of labelled words: ``B-`` begins one and ``I-`` goes on with it."""
    kind = start = end = None
    for (a, b), label in zip(run, path):
        if label[:2] == "I-" and kind == label[2:]:
            end = b
            continue
        if kind:
            yield kind, start, end
        kind, start, end = (label[2:], a, b) if label != "O" else (None, a, b)
    if kind:
        yield kind, start, end
