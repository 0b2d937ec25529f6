"""Parsing of event time text.

Raw event times arrive as text in many forms. Only ISO-8601 text that starts
with a ``yyyy-MM-dd`` date is read as a time; Spark's own cast is more generous
(it turns ``2025`` into 1 January and a bare time into today's date), so the
text is first matched against an explicit pattern, rebuilt into one canonical
form and only then cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, optional T or space and HH:mm[:ss[.fraction]]
# (up to 6 fraction digits), then optional Z or +HH:mm / -HH:mm.
ISO_DATETIME = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?$"
)

# US form used by some exports: MM/dd/yyyy HH:mm, read as UTC.
US_DATETIME = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"


# White space removed around time text: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def _iso_parts(text: Column):
    """(wall-clock body 'yyyy-MM-dd[T ]HH:mm:ss[.f]', zone or '') of text that has the ISO shape.

    The parts are cut at fixed positions (the zone, when present, is the
    trailing 'Z' or 6 characters), which is much cheaper than extracting regex
    groups.
    """
    t = strip_ws(text)
    n = F.length(t)
    has_offset = (F.substring(t, -6, 1).isin("+", "-")) & (F.substring(t, -3, 1) == ":") & (n > 10)
    zone = F.when(t.endswith("Z"), F.lit("Z")).when(has_offset, F.substring(t, -6, 6)).otherwise(F.lit(""))
    body = F.substring(t, F.lit(1), n - F.length(zone))
    body_len = F.length(body)
    local = (
        F.when(body_len == 10, F.concat(body, F.lit("T00:00:00")))
        .when(body_len == 16, F.concat(body, F.lit(":00")))
        .otherwise(body)
    )
    return local, zone


def parse_iso_instant(text: Column) -> Column:
    """ISO time text -> UTC instant (``timestamp``); NULL when unreadable.

    Text without a zone is UTC; an offset is applied. Invalid dates or hours
    give NULL. The canonical text always carries its zone, so the result does
    not depend on the session time zone.

    The expression is kept short: Java does not compile methods of more than
    8,000 bytes, and Spark puts all columns of a projection into one method.
    """
    t = strip_ws(text)
    to_minute = F.rpad(F.substring(t, 1, 16), 16, "T00:00")
    rest = F.substring(t, 17, 16)  # [:ss[.fraction]][zone]
    seconds = F.when(rest.startswith(":"), F.lit("")).otherwise(F.lit(":00"))
    utc = F.when(rest.rlike("[Z+-]"), F.lit("")).otherwise(F.lit("Z"))
    return F.when(t.rlike(ISO_DATETIME), F.concat(to_minute, seconds, rest, utc).try_cast("timestamp"))


def parse_iso_wall_clock(text: Column) -> Column:
    """ISO time text -> zone-less wall clock (``timestamp_ntz``).

    Any Z or offset is dropped, not applied; NULL when the text as a whole,
    offset included, is not readable as an instant.
    """
    local, _ = _iso_parts(text)
    return F.when(parse_iso_instant(text).isNotNull(), local.try_cast("timestamp_ntz"))


def parse_us_instant(text: Column) -> Column:
    """``MM/dd/yyyy HH:mm`` text -> UTC instant; NULL for any other text."""
    t = strip_ws(text)
    canonical = F.concat(
        F.substring(t, 7, 4), F.lit("-"), F.substring(t, 1, 2), F.lit("-"), F.substring(t, 4, 2),
        F.lit("T"), F.substring(t, 12, 5), F.lit(":00Z"),
    )
    return F.when(t.rlike(US_DATETIME), canonical.try_cast("timestamp"))


def parse_export_instant(text: Column) -> Column:
    """Time text of the flat export: ISO forms first, then the US form."""
    return F.coalesce(parse_iso_instant(text), parse_us_instant(text))


def zone_form(text: Column) -> Column:
    """The zone written at the end of a time text: 'Z', '+HH:mm', '-HH:mm' or 'none'."""
    _local, zone = _iso_parts(text)
    return F.when(zone == "", F.lit("none")).otherwise(zone)


def minute_index(ts: Column) -> Column:
    """Whole minutes since the epoch, so differences count minute boundaries."""
    return F.floor(F.unix_micros(ts) / F.lit(60_000_000))


def second_index(ts: Column) -> Column:
    """Whole seconds since the epoch, so differences count second boundaries."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000))


def hour_index(ts: Column) -> Column:
    """Whole hours since the epoch, so differences count hour boundaries."""
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000))
