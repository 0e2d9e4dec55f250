"""Plain-Python model of the cleaning rules, used to check the Spark columns."""

from __future__ import annotations

import re

from activetext.functions.dictionaries import (
    EMOTICON_PAIRS,
    EMOTICON_PREFIX,
    PUNCTUATION,
    slang_map,
)

_TAG = re.compile(r"<.*?>")
_URL = re.compile(r"https?://\S+|www\.\S+")
_SLANG = slang_map()
_PUNCT = str.maketrans("", "", PUNCTUATION)


def strip_html(t):
    return None if t is None else _TAG.sub("", t)


def strip_url(t):
    return None if t is None else _URL.sub("", t)


def replace_emoticons(t):
    if t is None:
        return None
    for key, name in EMOTICON_PAIRS:
        t = t.replace(key, EMOTICON_PREFIX + name)
    return t


def expand_slang(t):
    if t is None:
        return None
    return " ".join(_SLANG.get(w.upper(), w) for w in t.split())


def strip_punctuation(t):
    return None if t is None else t.translate(_PUNCT)


def clean_text(t):
    if t is None:
        return None
    t = strip_punctuation(expand_slang(replace_emoticons(strip_url(strip_html(t)))))
    return t.lower()


def tokenize(t):
    t = ("" if t is None else t).lower()
    parts = re.split(r"[ \t\n\x0b\f\r]", t)
    if t == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, returned as a signed int."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data)
    for i in range(0, n - n % 4, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n - n % 4 :]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(term: str, width: int = 1000) -> int:
    return murmur3_x86_32(term.encode("utf-8")) % width
