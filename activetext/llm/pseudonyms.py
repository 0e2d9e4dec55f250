"""Format-preserving pseudonyms for personal data.

A found value is read as one number in the space of its format: digits for digits, letters
for letters, a calendar day for a day.  A keyed Feistel network permutes that space, so
the pseudonym has the same format, and equal values get equal pseudonyms everywhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

FOUND = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.)+[A-Za-z]{2,63})"
    r"|(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))"
    r"|(?P<date>(?<![\w-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\w-]))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))"
    r"|(?P<phone>(?<![\w+])(?:\+1[ .-]?\(?\d{3}\)?[ .-]?|\(\d{3}\) ?)\d{3}[ .-]?\d{4}(?!\w)"
    r"|(?<![\w+-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])"
    r"|(?<![\w+])\+(?!1\b)\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w))"
    r"|(?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]))"
    r"|(?P<secret>(?<!\w)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?!\w))",
    re.ASCII,
)

#: Calling codes: 1 and 7, those of two digits, and all others of three.
COUNTRY_CODE = re.compile(r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|")


def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """The image of ``value`` under a keyed permutation of range(size)."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, half // 8 + 1
    while True:
        left, right = value >> half, value & mask
        for k in range(ROUNDS):
            said = f"{kind}:{size}:{k}:".encode() + right.to_bytes(width, "big")
            digest = b"".join(
                blake2b(said, key=key, salt=part.to_bytes(4, "big")).digest() for part in range(width // 64 + 1)
            )
            left, right = right, left ^ int.from_bytes(digest, "big") & mask
        value = left << half | right
        if value < size:  # else walk on along the cycle
            return value


def permuted_string(text: str, key: bytes, kind: str, alphabets: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> str:
    """``text`` with its characters of the alphabets permuted together; all others stay."""
    sets = [next((a for a in alphabets if c in a), "") for c in text]
    value, size = 0, 1
    for c, chars in zip(text, sets, strict=True):
        if chars:
            value, size = value * len(chars) + chars.index(c), size * len(chars)
    value, out = permuted(value, size, key, kind), list(text)
    for k in reversed(range(len(text))):
        if sets[k]:
            value, digit = divmod(value, len(sets[k]))
            out[k] = sets[k][digit]
    return "".join(out)


def check_digit(digits: str) -> str:
    """The Luhn digit that completes ``digits``."""
    doubled = (int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits)))
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if check_digit(digits[:-1]) != digits[-1]:
        return None
    new = permuted_string(digits[:-1], key, "card")
    new = iter(new + check_digit(new))
    return re.sub(r"\d", lambda _: next(new), text)


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip").to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str | None:
    numbers = [int(n) for n in re.findall(r"\d+", text)]
    year_first, month_first = text[4] == "-", text[2] == "/" and numbers[0] <= 12 < numbers[1]
    if month_first:
        numbers[:2] = numbers[1::-1]
    try:
        day = date(*numbers) if year_first else date(*reversed(numbers))
    except ValueError:
        return None
    if not FIRST_DAY <= day.toordinal() <= LAST_DAY:
        return None
    new = day.toordinal() - FIRST_DAY
    while True:
        new = permuted(new, LAST_DAY - FIRST_DAY + 1, key, "date")
        shown = date.fromordinal(new + FIRST_DAY)
        # Days after the 12th stay so: written month first, others would read as another day.
        if (shown.day > 12) == (day.day > 12):
            break
    if month_first:
        return f"{shown:%m/%d}/{shown.year}"
    return f"{shown:%Y-%m-%d}" if year_first else f"{shown:%d}{text[2]}{shown:%m}{text[2]}{shown.year}"


def _ssn(text: str, key: bytes) -> str | None:
    """Numbers that can be issued: no part is all zeros, and the area is neither 666 nor from 900."""
    def valid(t: str) -> bool:
        return t[:3] not in ("000", "666") and t[0] != "9" and t[4:6] != "00" and t[7:] != "0000"

    if not valid(text):
        return None
    while not valid(text := permuted_string(text, key, "ssn")):
        pass
    return text


def _phone(text: str, key: bytes) -> str | None:
    """The country code stays; the other digits alone decide theirs, so all ways to write a number stay linked."""
    if not 8 <= len(re.sub(r"\D", "", text)) <= 15:
        return None
    code = COUNTRY_CODE.match(text)[0]
    return code + permuted_string(text[len(code) :], key, "phone")


def _email(text: str, key: bytes) -> str:
    """The top-level domain stays."""
    name, end = text.rsplit(".", 1)
    return f"{permuted_string(name, key, 'email')}.{end}"


def _secret(text: str, key: bytes) -> str | None:
    if text.isdigit() or text.isalpha():
        return None
    hexadecimal = "0123456789ABCDEF" if text.isupper() else "0123456789abcdef"
    return permuted_string(text, key, "secret", (hexadecimal,))


VALIDATED = {"email": _email, "ip": _ip, "date": _date, "ssn": _ssn, "phone": _phone, "card": _card, "secret": _secret}


def pseudonymised(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with every valid value replaced, and how many there were."""
    parts, count, copied, at = [], 0, 0, 0
    while found := FOUND.search(text, at):
        kind, start, at = found.lastgroup, found.start(), found.end()
        new = VALIDATED[kind](found[0], key)
        if new is None and kind == "card":  # other numbers may stand before or after it
            groups = [start + m.end() for m in re.finditer(r"\d+", found[0])]
            for at in reversed(groups[:-1]):
                if sum(map(str.isdigit, text[start:at])) >= 13 and (new := _card(text[start:at], key)):
                    break
        if new is not None:
            parts += text[copied:start], new
            copied, count = at, count + 1
    return "".join(parts) + text[copied:], count


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and their number in ``replaced``, which replaces a column of that name.

    Replaced are e-mail and IP addresses, calendar dates from 1900 to 2099, social security,
    phone and card numbers (with a right check digit) and hexadecimal secrets; numbers that
    fail their format's check stay.  A null text stays null with 0 replaced.  ``key`` (up to
    64 bytes) decides the pseudonyms; keep it secret.
    """
    @F.pandas_udf("text string, replaced bigint")
    def replace(texts: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if t is None else pseudonymised(t, key) for t in texts]
        return pd.DataFrame(rows, columns=["text", "replaced"])

    docs = docs.drop("replaced")
    names = docs.columns
    docs = docs.withColumn("_new", replace(F.col("text").cast("string")))
    return docs.select(*[F.col("_new.text").alias(c) if c == "text" else c for c in names], "_new.replaced")


def pseudonymised_documents(spark: SparkSession, folder: str, key: bytes = b"documents") -> DataFrame:
    """All documents with pseudonyms for personal data."""
    return pseudonymise(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), key)
