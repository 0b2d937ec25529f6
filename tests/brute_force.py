"""Brute-force, row-by-row versions of the jobs, written in plain Python.

Instants are naive datetimes in UTC, as Spark returns them to a UTC process.

They follow the written rules directly (loops, sorting, linear scans) and
serve as independent answers for the Spark jobs on small tables.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

ISO = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$"
)
US = re.compile(r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$")
NUMERIC = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def _strip(s):
    return re.sub(r"^\s+|\s+$", "", s)


def parse_iso(text, wall_clock=False):
    if text is None:
        return None
    m = ISO.match(_strip(text))
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    try:
        micro = int((frac or "").ljust(6, "0")) if frac else 0
        local = datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0), micro)
    except ValueError:
        return None
    if wall_clock:
        return local
    offset = timedelta(0)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        offset = sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return local - offset


def parse_export_time(text):
    iso = parse_iso(text)
    if iso is not None or text is None:
        return iso
    m = US.match(_strip(text))
    if not m:
        return None
    mo, d, y, hh, mi = (int(g) for g in m.groups())
    try:
        return datetime(y, mo, d, hh, mi)
    except ValueError:
        return None


class _Invalid(Exception):
    pass


def _reject_constant(name):
    raise _Invalid(name)


def strict_json(text):
    """(ok, value) for exactly one strict JSON value."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_reject_constant, object_pairs_hook=dict)
    except (ValueError, _Invalid):
        return False, None


def scalar_text(obj, key):
    if not isinstance(obj, dict) or key not in obj:
        return None
    v = obj[key]
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, str):
        return v
    return repr(v) if isinstance(v, float) else str(v)


def numeric(text, trim=False):
    if text is None:
        return None
    t = _strip(text) if trim else text
    return float(t) if NUMERIC.match(t) else None


def utm(page_url):
    if page_url is None or "?" not in page_url:
        return None, None
    query = page_url.split("?", 1)[1]
    for piece in query.split("&"):
        low = piece.lower()
        if len(low) >= 11 and low.startswith("utm") and low[4:11] == "source=":
            return piece, piece.split("=", 1)[1]
    return None, None


SEARCH = ("google", "bing", "yahoo", "duckduckgo")
SOCIAL = ("facebook", "instagram", "t.co", "twitter", "linkedin", "pinterest")


def channel(utm_source, referrer):
    if utm_source is not None:
        return utm_source.lower()
    if referrer is None or referrer == "":
        return "direct"
    r = referrer.lower()
    if any(w in r for w in SEARCH):
        return "organic_search"
    if any(w in r for w in SOCIAL):
        return "social"
    return "referral"


def device(ua):
    u = (ua or "").lower()
    if any(w in u for w in ("mobile", "iphone", "android")):
        return "mobile"
    if any(w in u for w in ("ipad", "tablet")):
        return "tablet"
    return "desktop"


def enrich(row):
    ok, obj = strict_json(row["event_data"])
    obj = obj if ok and isinstance(obj, dict) else None
    param, src = utm(row["page_url"])
    rev_text = scalar_text(obj, "revenue")
    return {
        "row_id": row["row_id"],
        "client_id": row["client_id"],
        "page_url": row["page_url"],
        "event_ts": parse_iso(row["timestamp"]),
        "event_name": row["event_name"],
        "transaction_id": scalar_text(obj, "transaction_id"),
        "revenue": numeric(rev_text),
        "product_id": scalar_text(obj, "product_id"),
        "utm_source_param": param,
        "utm_source": src,
        "channel": channel(src, row["referrer"]),
        "device_category": device(row["user_agent"]),
    }


def is_purchase(name):
    n = (name or "").lower()
    return any(p in n for p in ("checkout_completed", "purchase", "order_complete"))


def transactions(enriched):
    groups = {}
    for e in enriched:
        if not is_purchase(e["event_name"]):
            continue
        groups.setdefault((e["transaction_id"], e["client_id"]), []).append(e)
    out = {}
    for key, evs in groups.items():
        times = [e["event_ts"] for e in evs if e["event_ts"] is not None]
        revs = [e["revenue"] for e in evs if e["revenue"] is not None]
        out[key] = {
            "transaction_time": min(times) if times else None,
            "revenue": sum(revs) if revs else None,
            "channel": max(e["channel"] for e in evs),
            "device": max(e["device_category"] for e in evs),
        }
    return out


def _minute(ts):
    return (ts - datetime(1970, 1, 1)) // timedelta(minutes=1)


def session_seq(enriched, gap=30):
    by_client = {}
    for e in enriched:
        by_client.setdefault(e["client_id"], []).append(e)
    out = {}
    for evs in by_client.values():
        evs.sort(key=lambda e: (e["event_ts"] is not None, e["event_ts"] or datetime.min, e["row_id"]))
        seq, prev = 0, None
        for i, e in enumerate(evs):
            ts = e["event_ts"]
            if i == 0 or ts is None or prev is None or _minute(ts) - _minute(prev) > gap:
                seq += 1
            out[e["row_id"]] = seq
            prev = ts
    return out


def attribution(enriched, tx, lookback=timedelta(days=7)):
    by_client = {}
    for e in enriched:
        if e["client_id"] is not None and e["event_ts"] is not None:
            by_client.setdefault(e["client_id"], []).append(e)
    out = {}
    for (tid, cid), t in tx.items():
        ts = t["transaction_time"]
        if cid is None or ts is None:
            out[(tid, cid)] = (None, None)
            continue
        hits = [e for e in by_client.get(cid, []) if ts - lookback <= e["event_ts"] <= ts]
        first = min(hits, key=lambda e: (e["event_ts"], e["row_id"]))
        last = max(hits, key=lambda e: (e["event_ts"], e["row_id"]))
        out[(tid, cid)] = (first["channel"], last["channel"])
    return out


def pct_half_up(part, whole):
    if not whole:
        return None
    return (Decimal(100 * part) / Decimal(whole)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
