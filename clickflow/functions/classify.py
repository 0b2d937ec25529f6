"""Marketing channel and device classification of raw events.

Patterns are plain, case-insensitive substring tests, so a host that merely
contains a search engine's name counts as that engine (``plumbing`` contains
``bing``). The word lists are keyword arguments of the classifiers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Referrer words that mark organic search, in the order they are tested.
SEARCH_ENGINES = ("google", "bing", "yahoo", "duckduckgo")
# Referrer words that mark social networks, in the order they are tested.
SOCIAL_NETWORKS = ("facebook", "instagram", "t.co", "twitter", "linkedin", "pinterest")
# User-agent words for phones (tested first), then for tablets.
MOBILE_AGENTS = ("mobile", "iphone", "android")
TABLET_AGENTS = ("ipad", "tablet")

# A query-string piece 'utm' + any one character + 'source=' (so UTM_SOURCE=
# and utm-source= match), taken at the start of a piece.
_UTM_PIECE = r"(?i)(?:^|&)(utm[^&]source=[^&]*)"


def _contains_any(lowered: Column, words: Sequence[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | lowered.contains(w.lower())
    return cond


def utm_source_param(page_url: Column) -> Column:
    """First ``utm?source=...`` piece of the text after the first '?'; NULL if none.

    No decoding and no trimming: fragments and escapes stay as written.
    """
    query = F.substring(page_url, F.instr(page_url, "?") + 1, 1 << 30)
    piece = F.regexp_extract(query, _UTM_PIECE, 1)
    return F.when(F.instr(page_url, "?") > 0, F.nullif(piece, F.lit("")))


def utm_source_value(param: Column) -> Column:
    """The text after the first '=' of a utm_source piece, possibly empty."""
    return F.substring(param, F.instr(param, "=") + 1, 1 << 30)


def marketing_channel(
    utm_source: Column,
    referrer: Column,
    search_engines: Sequence[str] = SEARCH_ENGINES,
    social_networks: Sequence[str] = SOCIAL_NETWORKS,
) -> Column:
    """Channel of an event; the first rule that applies wins, never NULL."""
    ref = F.lower(referrer)
    return (
        F.when(utm_source.isNotNull(), F.lower(utm_source))
        .when(referrer.isNull() | (referrer == ""), F.lit("direct"))
        .when(_contains_any(ref, search_engines), F.lit("organic_search"))
        .when(_contains_any(ref, social_networks), F.lit("social"))
        .otherwise(F.lit("referral"))
    )


def device_category(
    user_agent: Column,
    mobile_words: Sequence[str] = MOBILE_AGENTS,
    tablet_words: Sequence[str] = TABLET_AGENTS,
) -> Column:
    """Device of an event from its user agent; phones are tested before tablets."""
    ua = F.lower(user_agent)
    return (
        F.when(_contains_any(ua, mobile_words), F.lit("mobile"))
        .when(_contains_any(ua, tablet_words), F.lit("tablet"))
        .otherwise(F.lit("desktop"))
    )
