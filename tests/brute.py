"""Plain-Python statements of the decoding rules, for checking the Spark jobs
row by row on small tables."""

from __future__ import annotations

import json
import math

MIN_MS, MAX_MS = -62135596800000, 253402300799999
_MISSING = object()


def _first_object(raw):
    """The first JSON value of the payload, or raise ValueError."""
    text = bytes(raw).decode("utf-8")
    value, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))
    if not isinstance(value, dict):
        raise ValueError("not an object")
    return value


def _to_millis(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        n = math.trunc(v)
    elif isinstance(v, str):
        s = v
        digits = s[1:] if s.startswith("-") else s
        if not digits or not all("0" <= ch <= "9" for ch in digits):
            return None
        n = int(s)
    else:
        return None
    if not (-(2**63) <= n < 2**63):
        return None
    return n


def _json_number_text(v, raw):
    if isinstance(v, bool):
        return "true" if v else "false"
    # Read again with every number as its own text.
    as_written = json.JSONDecoder(parse_int=str, parse_float=str)
    return as_written.raw_decode(bytes(raw).decode("utf-8").lstrip(" \t\r\n"))[0]["articleId"]


def classify_click(raw):
    """(reason, articleId, action, eventTime) of one click payload."""
    if raw is None:
        return ("null_payload", None, None, None)
    try:
        obj = _first_object(raw)
    except (ValueError, UnicodeDecodeError):
        return ("malformed", None, None, None)
    action = obj.get("action", _MISSING)
    if action is not _MISSING and action is not None:
        ok = (action == "CLICK" and isinstance(action, str)) or (
            type(action) is int and action == 0)
        if not ok:
            return ("bad_action", None, None, None)
    ms = _to_millis(obj.get("eventTime"))
    if ms is None or not (MIN_MS <= ms <= MAX_MS):
        return ("bad_event_time", None, None, None)
    art = obj.get("articleId")
    if art is None or isinstance(art, (dict, list)):
        return ("bad_article_id", None, None, None)
    art_text = art if isinstance(art, str) else _json_number_text(art, raw)
    act = None if action is _MISSING or action is None else "CLICK"
    return (None, art_text, act, ms)


def classify_count(raw):
    """(articleId, count, windowStart, windowEnd, reason) of one count payload."""
    if raw is None:
        return (None, None, None, None, "null_payload")
    try:
        obj = _first_object(raw)
    except (ValueError, UnicodeDecodeError):
        return (None, None, None, None, "malformed")
    art = obj.get("articleId")
    if not isinstance(art, str):
        return (None, None, None, None, "bad_article_id")

    def integer(v):
        if type(v) is int and -(2**63) <= v < 2**63:
            return v
        return None

    c = integer(obj.get("count"))
    if c is None or c < 1:
        return (None, None, None, None, "bad_count")
    s, e = integer(obj.get("windowStart")), integer(obj.get("windowEnd"))
    if s is None or e is None or e <= s:
        return (None, None, None, None, "bad_window")
    return (art, c, s, e, None)
