"""Plain-Python references used to check the Spark jobs row by row."""

from __future__ import annotations

import math
import re

SEPARATORS = re.compile("[ \t\n\x0b\f\r]")


def normalize(text):
    return "" if text is None else text.lower().strip(" ")


def tokenize(text):
    t = normalize(text).lower()
    if t == "":
        return [""]
    parts = SEPARATORS.split(t)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Standard MurmurHash3 x86 32-bit, returned as a signed 32-bit integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    rotl = lambda x, r: ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket(token: str, n: int = 15000) -> int:
    return murmur3_32(token.encode("utf-8")) % n


def idf(m: int, doc_freq: int) -> float:
    return math.log((m + 1.0) / (doc_freq + 1.0))


def weighted_f1(pairs):
    labels = {l for l, _ in pairs}
    n = len(pairs)
    total = 0.0
    for c in labels:
        support = sum(1 for l, _ in pairs if l == c)
        predicted = sum(1 for _, p in pairs if p == c)
        tp = sum(1 for l, p in pairs if l == c and p == c)
        total += support / n * (2 * tp / (support + predicted))
    return total


# Plain-Python JSON decoding, used as the reference for the Spark decoders.

import json as _json

FLAGS = ("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate")
PAYLOAD_FIELDS = ("comment_text", *FLAGS)
_INT_TEXT = re.compile(r"-?[0-9]+")
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


class _NaN:
    """Marker for a bare NaN token."""


class _Fraction(str):
    """A number written with a decimal point or an exponent, kept as its text."""


_NAN = _NaN()


def _constant(name):
    if name == "NaN":
        return _NAN
    raise ValueError(name)


def _loads(text):
    return _json.loads(text, parse_constant=_constant, parse_float=_Fraction)


def _utf8_safe(s):
    try:
        s.encode("utf-8")
        return s
    except UnicodeEncodeError:
        return s.encode("utf-8", "replace").decode("utf-8")


def _flag_value(v):
    if isinstance(v, bool) or v is None or v is _NAN:
        return None
    if isinstance(v, int):
        return v if _INT_MIN <= v <= _INT_MAX else None
    if isinstance(v, _Fraction):
        x = float(v)
        if x != x or x in (float("inf"), float("-inf")) or not x.is_integer():
            return None
        i = int(x)
        return i if _INT_MIN <= i <= _INT_MAX else None
    if isinstance(v, str) and _INT_TEXT.fullmatch(v):
        i = int(v)
        return i if _INT_MIN <= i <= _INT_MAX else None
    return None


def decode_one(value):
    """(reason, text, *flags, defects) of one message value."""
    empty = (None,) * len(FLAGS)
    if value is None:
        return ("null_value", None, *empty, None)
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return ("not_utf8", None, *empty, None)
    try:
        obj = _loads(text)
    except (ValueError, RecursionError):
        return ("not_json_object", None, *empty, None)
    if not isinstance(obj, dict):
        return ("not_json_object", None, *empty, None)
    defects = []
    raw = obj.get("comment_text")
    if "comment_text" not in obj:
        defects.append("text_absent")
    elif raw is None or raw is _NAN:
        defects.append("text_null")
    elif not isinstance(raw, str) or isinstance(raw, _Fraction):
        defects.append("text_not_string")
    comment = _utf8_safe(raw) if isinstance(raw, str) and not isinstance(raw, _Fraction) else None
    flags = []
    absent = null = as_string = fraction = False
    for f in FLAGS:
        if f not in obj:
            absent = True
            flags.append(None)
            continue
        v = obj[f]
        if v is None or v is _NAN:
            null = True
        elif isinstance(v, _Fraction):
            fraction = True
        elif isinstance(v, str):
            as_string = True
        flags.append(_flag_value(v))
    for flag, name in ((absent, "flag_absent"), (null, "flag_null"),
                       (as_string, "flag_as_string"), (fraction, "flag_with_fraction_syntax")):
        if flag:
            defects.append(name)
    if any(k not in PAYLOAD_FIELDS for k in obj):
        defects.append("extra_field")
    return (None, comment, *flags, defects)


def parse_request_body(body):
    """(is_object, text, text_ok, comments, comments_ok) of one request body."""
    if body is None:
        return (False, None, False, None, False)
    try:
        obj = _json.loads(body)
    except (ValueError, RecursionError):
        return (False, None, False, None, False)
    if not isinstance(obj, dict):
        return (False, None, False, None, False)
    text = obj.get("text")
    text_ok = isinstance(text, str)
    comments = obj.get("comments")
    comments_ok = isinstance(comments, list) and all(isinstance(c, str) for c in comments)
    return (True, _utf8_safe(text) if text_ok else None, text_ok,
            [_utf8_safe(c) for c in comments] if comments_ok else None, comments_ok)
