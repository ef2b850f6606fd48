"""Pseudonyms for personal data in texts, by keyed permutation within each format.

A valid value (an e-mail address, card, account, phone or social-security number,
IP address, date or secret token) becomes another valid value of the same format
and length. A Feistel network with a secret key permutes the values of a format,
so equal values have equal pseudonyms in all documents, different values have
different ones, and only the key's holder can turn them back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import shake_256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lakegate.llm.tables import text_blocks

ROUNDS = 10
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

# What may be personal data; the groups' names are the formats' names below.
_CANDIDATE = re.compile(
    r"""
    (?P<email> (?<![\w.+-]) [\w.+-]+ @ [A-Za-z0-9-]+ (?:\.[A-Za-z0-9-]+)* \. [A-Za-z]{2,} )
  | (?P<token> (?<= [\s"'=:] ) [0-9a-fA-F]{32,128} (?![0-9A-Za-z]) )
  | (?P<account> (?<![0-9A-Za-z]) [A-Z]{2} \d\d (?: [ ]? [A-Z0-9]{4} ){2,7} (?: [ ]? [A-Z0-9]{1,3} )? (?![0-9A-Za-z]) )
  | (?P<card> (?<![\d.]) (?: \d{13,19} | \d{4} (?: [ ] \d{4} ){3} | \d{4} (?: - \d{4} ){3}
      | \d{4} [ ] \d{6} [ ] \d{4,5} | \d{4} - \d{6} - \d{4,5} ) (?!\d) )
  | (?P<day> (?<![\d./-]) (?: \d{4}-\d\d-\d\d | \d{4}/\d\d/\d\d | \d\d\.\d\d\.\d{4} | \d\d/\d\d/\d{4} ) (?![\d/-]) (?!\.\d) )
  | (?P<security> (?<![\d-]) \d{3}-\d\d-\d{4} (?![\d-]) )
  | (?P<address> (?<![\d.]) \d{1,3} (?: \. \d{1,3} ){3} (?!\d) (?!\.\d) )
  | (?P<phone> \+1 [ .-]? \(? \d{3} \)? [ .-]? \d{3} [ .-]? \d{4} (?!\d) | \+ [2-9]\d{0,2} (?: [ -]? \(? \d{1,4} \)? ){2,5} (?!\d)
      | (?<![\d.(-]) (?: \( \d{3} \) [ ]? | \d{3} [ .-] ) \d{3} [ .-] \d{4} (?! [\d-] ) )
    """,
    re.VERBOSE | re.ASCII,
)
_HINT = re.compile(r"[0-9@]")
#: Formats whose candidates can take in words or numbers around them.
_GREEDY = {"account", "card"}

#: Countries by the length of their account numbers (IBAN), without spaces.
_ACCOUNT_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_ACCOUNT_LENGTH = {country: length for length, countries in _ACCOUNT_COUNTRIES.items() for country in countries.split()}


class Permutation:
    """Permutes the numbers below any bound; ``back`` turns pseudonyms into the values again."""

    def __init__(self, key: bytes, back: bool = False):
        self.key, self.back = key, back

    def _once(self, value: int, half: int, kind: bytes) -> int:
        mask = (1 << half) - 1
        left, right = value >> half, value & mask

        def mix(part: int, turn: int) -> int:
            text = b"%b|%b|%d|%d|%x" % (len(self.key).to_bytes(4, "big") + self.key, kind, half, turn, part)
            return int.from_bytes(shake_256(text).digest(half // 8 + 1), "big") & mask

        if self.back:
            for turn in reversed(range(ROUNDS)):
                left, right = right ^ mix(left, turn), left
        else:
            for turn in range(ROUNDS):
                left, right = right, left ^ mix(right, turn)
        return (left << half) | right

    def __call__(self, value: int, size: int, kind: str, valid: Callable[[int], bool] = lambda _: True) -> int:
        """Another number below ``size`` that is ``valid``, as ``value`` is: the walk goes on until it meets one."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        name = f"{kind}|{size}".encode()
        while True:
            value = self._once(value, half, name)
            if value < size and valid(value):
                return value


def _filled(layout: str, characters: str) -> str:
    """``layout`` with its ASCII letters and digits replaced in turn."""
    new = iter(characters)
    return "".join(next(new) if c.isascii() and c.isalnum() else c for c in layout)


def _characters(text: str, permute: Permutation, kind: str, hexadecimal: bool = False) -> str:
    """Letters become letters and digits digits, taken together as one number; case stays."""
    places = [c for c in text if c.isascii() and c.isalnum()]
    bases = [16 if hexadecimal else 10 if c.isdigit() else 26 for c in places]
    value = size = 0
    for c, base in zip(places, bases, strict=True):
        digit = int(c, 36) if base != 26 else int(c, 36) - 10
        value, size = value * base + digit, (size or 1) * base
    if not places:
        return text
    value, new = permute(value, size, kind + "".join("d" if b == 10 else "x" for b in bases)), []
    upper = any(c.isupper() for c in places)
    for c, base in zip(reversed(places), reversed(bases), strict=True):
        value, digit = divmod(value, base)
        letter = "0123456789abcdefghijklmnopqrstuvwxyz"[digit + 10 * (base == 26)]
        new.append(letter.upper() if (upper if hexadecimal else c.isupper()) else letter)
    return _filled(text, "".join(reversed(new)))


def _email(text: str, permute: Permutation) -> str:
    name, _, host = text.partition("@")
    site, _, top = host.rpartition(".")
    return f"{_characters(name, permute, 'name')}@{_characters(site, permute, 'site')}.{top}"


def _token(text: str, permute: Permutation) -> str | None:
    mixed = re.search("[0-9]", text) and re.search("[a-fA-F]", text)
    one_case = text in (text.lower(), text.upper())
    return _characters(text, permute, "token", hexadecimal=True) if mixed and one_case else None


def _account_alone(text: str) -> str:
    """An account number without words after it: as long as its country prescribes, where a word ends there."""
    words = text.split(" ")
    for k in range(1, len(words)):
        if len("".join(words[:k])) == _ACCOUNT_LENGTH.get(text[:2]):
            return " ".join(words[:k])
    return text


def _account(text: str, permute: Permutation) -> str | None:
    plain = text.replace(" ", "")

    def rest(body: str, check: str) -> int:
        return int("".join(str(int(c, 36)) for c in body + plain[:2] + check)) % 97

    if rest(plain[4:], plain[2:4]) != 1:
        return None
    body = _characters(plain[4:], permute, "account" + plain[:2])
    return _filled(text, f"{plain[:2]}{98 - rest(body, '00'):02d}{body}")


def _luhn(digits: str) -> int:
    doubled = [int(c) * (2 if k % 2 else 1) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def _card(text: str, permute: Permutation) -> str | None:
    digits = re.sub(r"\D", "", text)
    if _luhn(digits):
        return None
    body = f"{permute(int(digits[:-1]), 10 ** (len(digits) - 1), 'card'):0{len(digits) - 1}d}"
    return _filled(text, f"{body}{-_luhn(body + '0') % 10}")


def _day(text: str, permute: Permutation) -> str | None:
    """Dates are year-month-day, day.month.year or month/day/year; day/month/year where the month would exceed 12.

    Days after the 12th stay such days, so that a date keeps its layout and has one pseudonym in all of them.
    """
    first, second, third = map(int, re.split(r"\D", text))
    year_first, slashes = text[2].isdigit(), text[2] == "/"
    swapped = slashes and first > 12
    try:
        if year_first:
            value = date(first, second, third)
        else:
            value = date(third, first, second) if slashes and not swapped else date(third, second, first)
    except ValueError:
        return None
    if not _FIRST_DAY <= value.toordinal() <= _LAST_DAY:
        return None

    def alike(number: int) -> bool:
        return (date.fromordinal(number + _FIRST_DAY).day > 12) == (value.day > 12)

    number = permute(value.toordinal() - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, "day", alike)
    new = date.fromordinal(_FIRST_DAY + number)
    parts = f"{new:%Y%m%d}" if year_first else f"{new:%m%d%Y}" if slashes and not swapped else f"{new:%d%m%Y}"
    return _filled(text, parts)


def _security(text: str, permute: Permutation) -> str | None:
    def valid(number: int) -> bool:
        area, group, serial = number // 10**6, number // 10**4 % 100, number % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    number = int(text.replace("-", ""))
    return _filled(text, f"{permute(number, 10**9, 'security', valid):09d}") if valid(number) else None


def _address(text: str, permute: Permutation) -> str | None:
    """Each of the four numbers keeps its count of digits."""
    ranges = {1: (0, 10), 2: (10, 90), 3: (100, 156)}
    parts = text.split(".")
    value, size = 0, 1
    for part in parts:
        low, count = ranges[len(part)]
        if not low <= int(part) < low + count:
            return None
        value, size = value * count + int(part) - low, size * count
    value, new = permute(value, size, "address" + "".join(str(len(p)) for p in parts)), []
    for part in reversed(parts):
        low, count = ranges[len(part)]
        value, number = divmod(value, count)
        new.append(str(number + low))
    return ".".join(reversed(new))


def _phone(text: str, permute: Permutation) -> str | None:
    """The country code stays; a number with its country has at most 15 digits."""
    digits = re.sub(r"\D", "", text)
    if not 8 <= len(digits) <= 15:
        return None
    known = re.match(r"\+(1|\d{1,3})(?=\D)|\+(1|\d\d)", text)
    code = (known[1] or known[2]) if known else ""
    rest = digits[len(code) :]
    return _filled(text, f"{code}{permute(int(rest), 10 ** len(rest), 'phone'):0{len(rest)}d}")


_FORMATS = {
    "email": _email,
    "token": _token,
    "account": _account,
    "card": _card,
    "day": _day,
    "security": _security,
    "address": _address,
    "phone": _phone,
}


def pseudonymized(text: str, permute: Permutation) -> tuple[str, int]:
    """The text with a pseudonym for each personal value, and the number of these."""
    if not _HINT.search(text):
        return text, 0
    parts, replaced, done, at = [], 0, 0, 0
    while found := _CANDIDATE.search(text, at):
        kind, old = found.lastgroup, found[0]
        if kind == "account":
            old = _account_alone(old)
        new = _FORMATS[kind](old, permute)
        if new is not None:
            parts += text[done : found.start()], new
            replaced += 1
            done = at = found.start() + len(old)
        elif kind in _GREEDY:  # what follows its first word may be a value by itself
            at = found.start() + len(re.match("[0-9A-Z]+", old)[0])
        else:
            at = found.end()
    return "".join(parts) + text[done:], replaced


def with_pseudonyms(docs: DataFrame, key: bytes, counted: bool = True) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``n_replaced``, their number in each row, if ``counted``.

    A null text stays null. All other columns stay, but that the count replaces one
    named ``n_replaced``. Lengths don't change.
    """
    added = ["n_replaced"] if counted else []
    docs = docs.drop(*added)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permute = Permutation(key)
        for batch, _ in text_blocks(batches):
            texts = batch.column("text").to_pylist()
            done = [(None, 0) if text is None else pseudonymized(text, permute) for text in texts]
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, "text", pa.array([text for text, _ in done], pa.string()))
            counts = [pa.array([count for _, count in done], pa.int64())] if counted else []
            yield pa.RecordBatch.from_arrays([*batch.columns, *counts], [*batch.schema.names, *added])

    return docs.mapInArrow(replace, T.StructType([*docs.schema, *(T.StructField(c, T.LongType()) for c in added)]))
