"""Secret scans: known forms of credentials, and strings too random to be words.

Everything is computed by Spark SQL functions inside the scan of the documents.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"

# No pattern crosses a line end. Long texts are scanned in pieces of whole lines, so that the time grows with their length.
PIECE = r"(?s).{0,8191}(?:\n|$)|.{8192}[^\n]*+\n?"

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"

# Signs that letters are no words: two short runs of small letters between capitals, or many consonants in a row (sch and ch are one).
NO_WORDS = r"(?:[A-Z][a-z]{1,2}[A-Z]++[a-z]{1,2}[A-Z]|(?i:(?>s?ch|[b-df-hj-np-tv-xz]){6}))"

# Character classes, the narrowest first, with the entropy in bits a character
# from which a window of WINDOW characters counts as random.
CLASSES = (
    (r"^[0-9]+$", None),
    (r"^(?:[0-9a-f]+|[0-9A-F]+)$", 3.0),
    (r"^(?=.*[0-9])(?=.*[A-Za-z]).*$", 3.7),
    (rf"^(?=.*{NO_WORDS})[^0-9]+$", 3.3),
)

# Random-looking strings that are no secrets.
ALLOWED = (
    r"^(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})$",  # UUID
    r"(?i:example|sample|placeholder|x{6})",
    r"(?i:abcdefgh|01234567|12345678)",
    r"^/?(?:[a-z]+[/_-])++[a-z0-9]{1,12}$",  # path or name of plain words
)


def scan(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """The secrets in every row's whole text.

    Returns ``doc_id``, ``known`` and ``random``: arrays of (``start``,
    ``order``, ``kind``, ``end``) in code points, end exclusive, sorted by
    start and then in the order of kinds assign, access, hex. ``random`` holds
    strings of kind ``entropy`` that overlap no known secret: somewhere in them
    a window of characters has the entropy of random text of their class, and
    no pattern of ``allowed`` matches. Missing and empty texts have none.
    Repeated rows are scanned alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    pieces = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all"))
    starts = F.aggregate(
        pieces, nothing,
        lambda seen, piece: F.struct((seen.at + F.length(piece)).alias("at"), F.concat(seen.all, F.array(seen.at)).alias("all")),
        lambda seen: seen.all,
    )

    def scan_piece(piece: Column, start: Column) -> Column:
        assigned = _spans(piece, ASSIGN, 0, "assign", lambda s: F.length(F.regexp_extract(s, ASSIGN, 1)) >= 12)
        known = F.array_sort(F.concat(assigned, _spans(piece, ACCESS, 1, "access"), _spans(piece, HEX, 2, "hex")))
        candidates = _spans(piece, CANDIDATE, 3, "entropy")
        return F.struct(start.alias("start"), piece.alias("text"), known.alias("known"), candidates.alias("candidates"))

    def moved(spans: Column, by: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            (s.start + by).alias("start"), s.order.alias("order"), s.kind.alias("kind"), (s.end + by).alias("end")
        ))

    def random(piece: Column) -> Column:
        def fits(s: Column) -> Column:
            overlaps = F.exists(piece.known, lambda k: (k.start < s.end) & (s.start < k.end))
            return F.when(overlaps, False).otherwise(_random(F.substring(piece.text, s.start + 1, s.end - s.start), allowed))

        return F.filter(piece.candidates, fits)

    return docs.select("doc_id", F.zip_with(pieces, starts, scan_piece).alias("pieces")).select(
        "doc_id",
        F.flatten(F.transform("pieces", lambda p: moved(p.known, p.start))).alias("known"),
        F.flatten(F.transform("pieces", lambda p: moved(random(p), p.start))).alias("random"),
    )


def _spans(text: Column, pattern: str, order: int, kind: str, fits: Callable[[Column], Column] | None = None) -> Column:
    """Where a pattern matches, leaving out matches that do not fit.

    Splitting at the pattern gives the text between the matches, so adding up
    the lengths of both gives the place of each.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"), matches.alias("match"))
    span = "start int, order int, kind string, end int"
    nothing = F.array().cast(f"array<struct<{span.replace(' ', ':').replace(',:', ',')}>>")

    def step(found: Column, piece: Column) -> Column:
        start = found.at + F.length(piece.gap)
        end = start + F.length(piece.match)
        here = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), end.alias("end"))
        good = piece.match.isNotNull() if fits is None else piece.match.isNotNull() & fits(piece.match)
        return F.struct(end.alias("at"), F.when(good, F.concat(found.spans, F.array(here))).otherwise(found.spans).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    walked = F.aggregate(pieces, begin, step, lambda found: found.spans)
    return F.when(text.rlike(pattern), walked).otherwise(nothing)


def _random(string: Column, allowed: tuple[str, ...]) -> Column:
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        least = F.when(string.rlike(pattern), F.lit(bits).cast("double")).otherwise(least)
    quiet = F.lit(False)
    for pattern in allowed:
        quiet = quiet | string.rlike(pattern)
    return F.when(least.isNull() | quiet, False).otherwise(highest_entropy(string) >= least)


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any window of the string.

    The window moves by one character: one count goes up and one goes down, and
    only their two terms of the sum of ``n * log2(n)`` change. Strings shorter
    than the window have entropy 0.
    """
    terms = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(window + 2)])

    # One pass cuts the string into characters; taking each by its place would read it from the start every time.
    codes = F.transform(F.split(string, ""), lambda char: F.instr(F.lit(ALPHABET), char))

    def moves(codes: Column) -> Column:
        def move(code: Column, i: Column) -> Column:
            enters = F.struct(code.alias("code"), F.lit(1).alias("by"))
            leaves = F.struct(F.get(codes, i - window).alias("code"), F.lit(-1).alias("by"))
            return F.when(i >= window, F.array(leaves, enters)).otherwise(F.array(enters))

        return F.flatten(F.transform(codes, move))

    def step(seen: Column, move: Column) -> Column:
        n = F.get(seen.counts, move.code)
        total = seen.total + F.get(terms, n + move.by) - F.get(terms, n)
        size = seen.size + move.by
        return F.struct(
            F.transform(seen.counts, lambda c, i: F.when(i == move.code, c + move.by).otherwise(c)).alias("counts"),
            total.alias("total"), size.alias("size"),
            F.when(size == window, F.greatest(seen.best, log2(window) - total / window)).otherwise(seen.best).alias("best"),
        )

    begin = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("total"),
        F.lit(0).alias("size"), F.lit(0.0).alias("best"),
    )
    moved = F.flatten(F.transform(F.array(codes), moves))
    return F.aggregate(moved, begin, step, lambda seen: seen.best)
