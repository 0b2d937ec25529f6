"""Benchmark decontamination: find test items inside documents, small changes included.

Text and items are compared as lower-case words joined by single spaces. An
item with room for ``k`` edits is split into ``k // 2 + 1`` segments: wherever a
document holds the item with at most ``k`` edits, at least one segment has at
most one, so that one of its halves is there unchanged. One pass over a document
finds all halves of all items. Around such a hit the other half is looked at,
then the segment joined with its neighbours, 2, 4, 8 and so on at a time: ``m``
segments may have ``2 * m - 1`` edits, as some group of each size around the hit
must keep to that. Only what passes is compared with the whole item. Edit
distances are computed with Myers' bit-parallel algorithm.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDIT_RATE = 0.1
MIN_CHARS = 40  # shorter items are searched for word by word
MIN_WORDS = 3
BLOCK_CHARS = 4_000_000  # item text that tasks hold at once

NOT_WORD = re.compile(r"[\W_]+")


def normalise(text: str | None) -> str:
    return NOT_WORD.sub(" ", (text or "").lower()).strip()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE,
    min_chars: int = MIN_CHARS, block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """One row per document and benchmark item that it holds.

    Returns ``doc_id``, ``item_id``, ``edits`` (the fewest that turn the item
    into a passage of the document) and ``passage`` (the first such passage, in
    normalised form). An item may differ by ``edit_rate`` of its length; one
    shorter than ``min_chars`` in normalised form has to be there as whole words
    without edits. Items of fewer than MIN_WORDS words and that length, empty and
    NULL ones included, say nothing as text and are not searched for. Repeated
    documents and items are each reported. The benchmark is searched in blocks
    of about ``block_chars``, so that it may have any size.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    texts = docs.select("doc_id", "text")
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, " \
             f"item_id {items.schema['item_id'].dataType.simpleString()}, edits int, passage string"
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        items_in = [(r.item_id, normalise(r.text)) for r in part]
        wanted = [(i, t) for i, t in items_in if len(t) >= min_chars]
        short = [(i, t) for i, t in items_in if len(t) < min_chars and t.count(" ") >= MIN_WORDS - 1]
        leaks = texts.mapInPandas(_searcher(wanted, short, edit_rate), schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; a document without an id is judged by its text alone."""
    leaking = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaking, docs["doc_id"].eqNullSafe(leaking["doc_id"]), "left_anti")


def _searcher(items: list[tuple], short: list[tuple], edit_rate: float):
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = [t for _, t in items]
        pieces, phrases = piece_index(wanted, edit_rate), phrase_index(short)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], map(normalise, frame["text"])):
                rows += [(doc_id, items[i][0], edits, passage) for i, edits, passage in leaks_in(text, wanted, pieces, edit_rate)]
                if len(phrases):
                    found = {i: phrase for _, (ids, phrase) in phrases.iter(f" {text} ") for i in ids}
                    rows += [(doc_id, short[i][0], 0, phrase) for i, phrase in found.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "passage"])

    return search


def segment_cuts(length: int, edit_rate: float) -> list[int]:
    """Where an item is cut into halves of segments; every second cut is between two segments."""
    count = 2 * (int(length * edit_rate) // 2 + 1)
    return [length * n // count for n in range(count + 1)]


def piece_index(items: list[str], edit_rate: float) -> ahocorasick.Automaton:
    """Automaton over the halves of all items' segments, each with its items and numbers in them."""
    places = defaultdict(list)
    for i, item in enumerate(items):
        cuts = segment_cuts(len(item), edit_rate)
        for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
            places[item[a:b]].append((i, n, b))
    pieces = ahocorasick.Automaton()
    for piece, where in places.items():
        pieces.add_word(piece, where)
    if places:
        pieces.make_automaton()
    return pieces


def phrase_index(items: list[tuple]) -> ahocorasick.Automaton:
    """Automaton over short items between spaces, each with the numbers of the items that read so."""
    places = defaultdict(list)
    for i, (_, item) in enumerate(items):
        places[item].append(i)
    phrases = ahocorasick.Automaton()
    for item, numbers in places.items():
        phrases.add_word(f" {item} ", (numbers, item))
    if places:
        phrases.make_automaton()
    return phrases


def leaks_in(text: str, items: list[str], pieces: ahocorasick.Automaton, edit_rate: float) -> Iterator[tuple]:
    """(item number, edits, passage) of each item that the normalised text holds."""
    starts, exact, cuts = defaultdict(list), set(), {}
    if len(pieces):
        for end, where in pieces.iter(text):
            for i, n, offset in where:
                if i in exact:
                    continue
                item, start = items[i], end + 1 - offset
                if i not in cuts:
                    cuts[i] = segment_cuts(len(item), edit_rate)
                if not _other_half_fits(text, item, start, cuts[i], n):
                    continue
                if start >= 0 and text.startswith(item, start):
                    exact.add(i)
                elif _groups_fit(text, item, start, cuts[i], n // 2):
                    starts[i].append(start)
    for i in sorted(exact | starts.keys()):
        item, room = items[i], int(len(items[i]) * edit_rate)
        if i in exact:
            yield i, 0, item
            continue
        best = None
        for a, b in _windows(starts[i], len(item), room):
            edits, end = closest(item, text[max(a, 0) : b])
            if edits <= room and (best is None or edits < best[0]):
                best = edits, max(a, 0) + end
        if best:
            edits, end = best
            head = text[max(0, end - len(item) - room) : end]
            _, length = closest(item[::-1], head[::-1])
            yield i, edits, text[end - length : end]


def _other_half_fits(text: str, item: str, start: int, cuts: list[int], n: int) -> bool:
    """Whether the half beside half ``n`` may be there with one edit, which leaves a half of it unchanged.

    What lies between the edit and half ``n`` keeps its place, what lies beyond may move by one.
    """
    a, b = cuts[n ^ 1], cuts[(n ^ 1) + 1]
    middle = (a + b) // 2
    near, far, at, beyond = (item[middle:b], item[a:middle], middle, a) if n % 2 else (item[a:middle], item[middle:b], a, middle)
    at, beyond = start + at, start + beyond
    return (
        text.startswith(near, max(at, 0)) or text.startswith(far, max(beyond, 0))
        or text.startswith(far, max(beyond - 1, 0)) or text.startswith(far, max(beyond + 1, 0))
    )


def _groups_fit(text: str, item: str, start: int, cuts: list[int], segment: int) -> bool:
    """Whether all groups of 2, 4, 8, ... segments around one, short of the whole item, keep to their edits."""
    count, size = len(cuts) // 2, 2
    while size < count:
        first = segment // size * size
        last = min(first + size, count)
        a, b, room = cuts[2 * first], cuts[2 * last], 2 * (last - first) - 1
        if closest(item[a:b], text[max(start + a - room, 0) : max(start + b + room, 0)])[0] > room:
            return False
        size *= 2
    return True


def _windows(starts: list[int], length: int, room: int) -> Iterator[tuple[int, int]]:
    """Stretches of text in which the item may lie, overlapping ones joined."""
    begin = end = None
    for start in sorted(starts):
        if end is not None and start - room <= end:
            end = start + length + room
            continue
        if end is not None:
            yield begin, end
        begin, end = start - room, start + length + room
    yield begin, end


def closest(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn the pattern into a passage of the text, and where the first such ends.

    Myers' algorithm keeps a whole column of the distance table in two bit
    vectors of the pattern's length, the steps up and the steps down, and
    advances it by one character with a few operations on them.
    """
    masks = defaultdict(int)
    for i, char in enumerate(pattern):
        masks[char] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, edits = full, 0, len(pattern)
    best = edits, 0
    for end, char in enumerate(text, 1):
        match = masks.get(char, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up = down | ~(diagonal | up) & full
        right_down = up & diagonal
        edits += bool(right_up & top) - bool(right_down & top)
        if edits < best[0]:
            best = edits, end
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up = right_down | ~(diagonal | right_up) & full
        down = right_up & diagonal
    return best
