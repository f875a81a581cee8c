"""Pseudonyms for personal data that keep each value's format.

A keyed Feistel network permutes all values of a format, so a card number
becomes another valid card number and a date another date.  The same value gets
the same pseudonym in every document, and two values never share one.  A value
of one or two characters may be its own pseudonym.
"""

from __future__ import annotations

import re
from bisect import bisect, insort
from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import lru_cache
from hashlib import blake2b
from math import prod
from unicodedata import category

from pyspark.sql import DataFrame

from airshed.llm.tables import texts

DIGITS, HEX = "0123456789", "0123456789abcdef"
LETTERS, KEY_LETTERS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # to the end of 2099


def permuted(value: int, low: int, high: int, key: bytes, rounds: int = 10) -> int:
    """A keyed permutation of the numbers below ``low * high``: a Feistel network on two unequal halves."""
    a, b = divmod(value, high)
    for n in range(rounds):
        other, size = (b, low) if n % 2 == 0 else (a, high)
        data = n.to_bytes(1, "big") + other.to_bytes(-(-other.bit_length() // 8) or 1, "big")
        mixed = int.from_bytes(blake2b(data, key=key, digest_size=32).digest(), "big") % size
        if n % 2 == 0:
            a = (a + mixed) % low
        else:
            b = (b + mixed) % high
    return a * high + b


def permuted_text(text: str, key: bytes, alphabets: list[str]) -> str:
    """``text`` as a number whose digits are its characters in the given alphabets, permuted."""
    half = len(text) // 2
    value = 0
    for c, alphabet in zip(text, alphabets):
        value = value * len(alphabet) + alphabet.index(c)
    value = permuted(value, prod(map(len, alphabets[:half])), prod(map(len, alphabets[half:])), key)
    out = []
    for alphabet in reversed(alphabets):
        value, i = divmod(value, len(alphabet))
        out.append(alphabet[i])
    return "".join(reversed(out))


def check_digit(digits: str) -> str:
    """The last digit that makes a card number valid (Luhn)."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def _redigit(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c in DIGITS else c for c in text)


def card_number(text: str, key: bytes) -> str:
    """Any 13 to 19 digits with a right check digit; other numbers stay."""
    digits = "".join(c for c in text if c in DIGITS)
    if check_digit(digits[:-1]) != digits[-1]:
        return text
    body = permuted_text(digits[:-1], key, [DIGITS] * (len(digits) - 1))
    return _redigit(text, body + check_digit(body))


def phone_number(text: str, key: bytes) -> str:
    """The last ten digits; area codes and exchanges from 2 to 9 stay in that range, and those from 0 or 1 in theirs."""
    digits = "".join(c for c in text if c in DIGITS)
    kinds = [(DIGITS[:2] if c in "01" else DIGITS[2:]) if i in (0, 3) else DIGITS for i, c in enumerate(digits[-10:])]
    return _redigit(text, digits[:-10] + permuted_text(digits[-10:], key, kinds))


def ip_address(text: str, key: bytes) -> str:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return text
    return ".".join(map(str, permuted(int.from_bytes(bytes(parts), "big"), 1 << 16, 1 << 16, key).to_bytes(4, "big")))


def calendar_date(text: str, key: bytes) -> str:
    """Real dates from 1900 to 2099, year first or last; other ones stay.

    With the year last, the day comes first if that gives a real date, and else
    the month.  The new date is read in the same order.
    """
    for order in ("%Y-%m-%d",) if text[4] in "-/." else ("%d-%m-%Y", "%m-%d-%Y"):
        try:
            day = (datetime.strptime(re.sub("[/.]", "-", text), order).date() - FIRST_DAY).days
        except ValueError:
            continue
        if not 0 <= day < DAYS:
            return text
        while True:
            day = permuted(day, 271, 271, key)  # 271 squared is just over the number of days
            if day < DAYS and ((new := FIRST_DAY + timedelta(day)).day > 12 or order != "%m-%d-%Y"):
                return _redigit(text, new.strftime(order.replace("-", "")))
    return text


@lru_cache(10_000)
def same_kind(c: str) -> str:
    """Characters that may stand for ``c``: letters or digits for those of ASCII, else neighbours of its Unicode category."""
    if c in LETTERS or c in DIGITS:
        return LETTERS if c in LETTERS else DIGITS
    block = map(chr, range(ord(c) & ~127, (ord(c) & ~127) + 128))
    return "".join(x for x in block if category(x) == category(c) and (x == c or x not in "\"'"))


def letters_and_digits(text: str, key: bytes) -> str:
    """Letters and digits, or symbols if there is nothing else, each within its kind; for e-mail names and passwords.

    Capitals of ASCII stand for the same value as small letters.
    """
    at = [i for i, c in enumerate(text) if c.isalnum()] or range(len(text))
    plain = [text[i].lower() if text[i].isascii() else text[i] for i in at]
    out = list(text)
    for i, c in zip(at, permuted_text("".join(plain), key, list(map(same_kind, plain)))):
        out[i] = c.upper() if text[i].isascii() and text[i].isupper() else c
    return "".join(out)


def hex_text(text: str, key: bytes) -> str:
    """Hex digits in small or capital letters; where both occur, each character stays within its kind."""
    if text in (text.lower(), text.upper()):
        new = permuted_text(text.lower(), key, [HEX] * len(text))
        return new.upper() if text.isupper() else new
    kinds = DIGITS, HEX[10:], HEX[10:].upper()
    return permuted_text(text, key, [next(k for k in kinds if c in k) for c in text])


def access_key(text: str, key: bytes) -> str:
    return permuted_text(text, key, [KEY_LETTERS] * len(text))


#: Kind of value, its pattern (the part in the group ``v`` is permuted, or all of it), and how.
KINDS: list[tuple[str, str, Callable[[str, bytes], str]]] = [
    ("email", r"(?P<v>[A-Za-z0-9][A-Za-z0-9._%+-]*)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", letters_and_digits),
    ("access_key", r"\bAKIA(?P<v>[A-Z2-7]{16})\b", access_key),
    ("token", r"(?i:\b(?:token|secret|api_?key)\b\s*[=:]\s*[\"']?)(?P<v>[0-9a-fA-F]{16,})\b", hex_text),
    ("password", r"(?i:\bpassword\s*[=:]\s*[\"']?)(?P<v>[^\s\"']+)", letters_and_digits),
    ("phone", r"\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}\b", phone_number),
    ("date", r"(?<![\d.-])(?:(?:19|20)\d\d([-/.])\d\d\1\d\d|\d\d([-/.])\d\d\2(?:19|20)\d\d)(?![\d-])", calendar_date),
    ("ip", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)", ip_address),
    ("card", r"(?<![\d+])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?!\d)", card_number),
]


class Pseudonymizer:
    """Replaces the values of all kinds in a text."""

    def __init__(self, key: bytes):
        self.kinds = []
        for name, pattern, permute in KINDS:
            own = blake2b(name.encode(), key=key, digest_size=32).digest()
            self.kinds.append((re.compile(pattern), lru_cache(100_000)(lambda v, f=permute, k=own: f(v, k))))

    def __call__(self, text: str) -> tuple[str, int]:
        """The new text and how many values changed.  No value is replaced twice."""
        done: list[tuple[int, int, str]] = []
        for pattern, permute in self.kinds if re.search("[0-9@=:]", text) else ():
            for found in pattern.finditer(text):
                a, b = found.span("v" if "v" in pattern.groupindex else 0)
                i = bisect(done, (a,))
                free = (not i or done[i - 1][1] <= a) and (i == len(done) or b <= done[i][0])
                if free and (new := permute(text[a:b])) != text[a:b]:
                    insort(done, (a, b, new))
        out, end = [], 0
        for a, b, new in done:
            out += [text[end:a], new]
            end = b
        return "".join([*out, text[end:]]), len(done)


def pseudonymize(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``text`` and ``n_replaced`` of every row with an id.

    Replaces e-mail names, access keys, tokens, passwords, phone numbers, dates,
    IP addresses and card numbers; numbers and dates only where they are valid.
    A null text stays null.  Who holds ``key`` (up to 64 bytes) can undo it.
    """

    def run(frames):
        replace = Pseudonymizer(key)
        for frame in frames:
            found = [replace(t) if isinstance(t, str) else (None, 0) for t in frame["text"]]
            yield frame.assign(text=[t for t, _ in found], n_replaced=[n for _, n in found])

    return texts(docs, id_col, text_col).mapInPandas(run, "doc long, text string, n_replaced long")
