"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Each value is validated (check digits, calendar, ranges) and then sent through a keyed
permutation of all valid values of its format.  The same value therefore becomes the
same pseudonym in every document, different values stay different, and the result has
the length, punctuation and check digits of the original.
"""

from __future__ import annotations

import datetime
import hashlib
import math
import re
import secrets
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

SECRET_SETTING = "spark.eventlab.pseudonym.secret"
_ROUNDS = 8
_LONGEST = 320
_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY

# Texts without a match hold nothing to replace; this pattern is cheap to search for.
MAYBE = r"[0-9][0-9()./ -]{5,}[0-9]|@|[0-9a-fA-F]{32}|[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11}"


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Keyed permutation of 0..size-1: a Feistel network on two unequal halves, repeated
    until the result falls inside the range."""
    if size < 2:
        return value
    right_size = math.isqrt(size - 1) + 1
    left_size = -(-size // right_size)
    while True:
        left, right = divmod(value, right_size)
        for turn in range(_ROUNDS):
            source = right if turn % 2 == 0 else left
            digest = hashlib.blake2b(f"{kind}/{size}/{turn}/{source}".encode(), key=key, digest_size=32).digest()
            draw = int.from_bytes(digest, "big")
            if turn % 2 == 0:
                left = (left + draw) % left_size
            else:
                right = (right + draw) % right_size
        value = left * right_size + right
        if value < size:
            return value


def permute_characters(text: str, key: bytes, kind: str, alphabets: tuple[str, ...]) -> str:
    """Permute a text as one mixed-radix number: each character stays in its alphabet and
    characters outside all alphabets stay as they are.  Texts beyond ``_LONGEST`` characters
    are permuted in stretches, since such numbers would take too long."""
    if len(text) > _LONGEST:
        return "".join(permute_characters(text[i:i + _LONGEST], key, f"{kind}/{i}", alphabets) for i in range(0, len(text), _LONGEST))
    sets = [next((a for a in alphabets if ch in a), "") for ch in text]
    value, size = 0, 1
    for ch, letters in zip(text, sets):
        if letters:
            value, size = value * len(letters) + letters.index(ch), size * len(letters)
    value = permute(value, size, key, kind)
    out = []
    for ch, letters in zip(reversed(text), reversed(sets)):
        if letters:
            value, at = divmod(value, len(letters))
            ch = letters[at]
        out.append(ch)
    return "".join(reversed(out))


_DIGITS = "0123456789"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_PLAIN = (_DIGITS, _LOWER, _LOWER.upper())


def luhn_digit(payload: str) -> str:
    """Check digit that makes ``payload`` plus it pass the Luhn test."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(payload)))
    return str(-total % 10)


def _refill(pattern: str, digits: str) -> str:
    rest = iter(digits)
    return "".join(next(rest) if ch.isdigit() else ch for ch in pattern)


def _card(found: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    payload = permute_characters(digits[:-1], key, "card", (_DIGITS,))
    return _refill(found, payload + luhn_digit(payload))


def _phone(found: str, key: bytes) -> str | None:
    country = re.match(r"\+\d{1,3}(?!\d)", found)
    start = country.end() if country else 0
    digits = sum(ch.isdigit() for ch in found)
    if not 7 <= digits <= 15:
        return None
    return found[:start] + permute_characters(found[start:], key, "phone" + found[:start], (_DIGITS,))


def _social(found: str, key: bytes) -> str | None:
    area, group, serial = map(int, found.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    rank = area - 1 - (area > 666)
    value = permute((rank * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, key, "social")
    rest, serial = divmod(value, 9999)
    rank, group = divmod(rest, 99)
    return f"{rank + 1 + (rank >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _address(found: str, key: bytes) -> str | None:
    parts = found.split(".")
    if any(int(p) > 255 or (len(p) > 1 and p[0] == "0") for p in parts):
        return None
    value = permute(int.from_bytes(bytes(map(int, parts)), "big"), 1 << 32, key, "address")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(found: str, key: bytes) -> str | None:
    a, b, c = re.split(r"[-/.]", found)
    year_first = len(a) == 4
    year, month, day = (a, b, c) if year_first else (c, b, a)
    month_first = not year_first and int(month) > 12
    if month_first:
        month, day = day, month
    try:
        at = datetime.date(int(year), int(month), int(day)).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= at < _DAYS:
        return None
    padded = len(month) == len(day) == 2

    def fits(new: datetime.date) -> bool:
        """A month-first date must stay recognisable as one, so its day stays above 12.  Beside a
        single digit, the other number shows whether it is padded, so both keep their size."""
        return (not month_first or new.day > 12) and (
            padded or ((new.day > 9) == (int(day) > 9) and (new.month > 9) == (int(month) > 9)))

    at = permute(at, _DAYS, key, "date")
    while not fits(new := datetime.date.fromordinal(at + _FIRST_DAY)):
        at = permute(at, _DAYS, key, "date")
    order = (new.year, new.month, new.day) if year_first else \
        (new.month, new.day, new.year) if month_first else (new.day, new.month, new.year)
    texts = iter(f"{n:0{len(old)}d}" for n, old in zip(order, (a, b, c)))
    return re.sub(r"\d+", lambda _: next(texts), found)


# Characters of an account number, by country.
_ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}


def _account(found: str, key: bytes) -> str | None:
    def remainder(country: str, check: str, rest: str) -> int:
        return int("".join(str(int(ch, 36)) for ch in rest + country + check)) % 97

    plain = found.replace(" ", "")
    country, check, rest = plain[:2], plain[2:4], plain[4:]
    if len(plain) != _ACCOUNT_LENGTHS.get(country) or remainder(country, check, rest) != 1:
        return None
    rest = permute_characters(rest, key, "account" + country, _PLAIN)
    new = iter(f"{country}{98 - remainder(country, '00', rest):02d}{rest}")
    return "".join(ch if ch == " " else next(new) for ch in found)


def _mail(found: str, key: bytes) -> str:
    name, top = found.rsplit(".", 1)
    return permute_characters(name, key, "mail", _PLAIN) + "." + top


def _secret(found: str, key: bytes) -> str | None:
    if found.isdigit() or found.isalpha():
        return None
    return permute_characters(found, key, "secret", (_DIGITS + "abcdef", _DIGITS + "ABCDEF"))


_PATTERNS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "secret": (r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])", _secret),
    "account": (r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _account),
    "card": (
        r"(?<![\d.+-])(?:\d{13,19}|\d{4}(?P<_c>[ -])\d{4}(?P=_c)\d{4}(?P=_c)\d{1,7}|\d{4}(?P<_x>[ -])\d{6}(?P=_x)\d{5})(?![\d-])", _card),
    "date": (r"(?<![\d./-])(?:\d{4}(?P<_y>[-/.])\d{1,2}(?P=_y)\d{1,2}|\d{1,2}(?P<_d>[-/.])\d{1,2}(?P=_d)\d{4})(?![\d/-]|\.\d)", _date),
    "address": (r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)", _address),
    "social": (r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", _social),
    "phone": (r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
              r"|\+\d{1,3}(?:[ -]\d{2,4}){2,4}|\+\d{8,15}"
              r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4})(?![\d])", _phone),
}


KINDS = ("mail", *_PATTERNS)
_ANY = re.compile("|".join(f"(?:{pattern})" for pattern, _ in _PATTERNS.values()))
_EACH = [(kind, re.compile(pattern), swap) for kind, (pattern, swap) in _PATTERNS.items()]
_HINT = re.compile("[0-9@]")
# A mail address is found by its at sign and read backwards from there.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
_NAME_MARKS = "._%+-"
_NAME = _DIGITS + _LOWER + _LOWER.upper() + _NAME_MARKS


def _value_at(line: str, start: int, key: bytes) -> tuple[str, int, str] | None:
    """Kind, end and pseudonym of the valid value that begins at ``start``, if there is one.

    A pattern may also take words that follow the value, so shorter stretches are tried too.
    """
    for kind, pattern, swap in _EACH:
        match = pattern.match(line, start)
        while match:
            new = swap(match.group(), key)
            if new is not None:
                return kind, match.end(), new
            match = pattern.match(line, start, max(line.rfind(" ", start, match.end()), start))
    return None


def _next_mail(line: str, at: int) -> tuple[int, int]:
    """Start and end of the first mail address from ``at`` on; both past the end if none."""
    low = at
    while domain := _DOMAIN.search(line, low):
        before = line[low:domain.start()]
        name = before[len(before.rstrip(_NAME)):].lstrip(_NAME_MARKS)
        if name:
            return domain.start() - len(name), domain.end()
        low = domain.end()
    return len(line) + 1, len(line) + 1


def _replace_in_line(line: str, key: bytes, kinds: list[str]) -> str:
    parts, done, at = [], 0, 0
    mail, other = _next_mail(line, 0), _ANY.search(line)
    while True:
        if mail[0] < at:
            mail = _next_mail(line, at)
        if other and other.start() < at:
            other = _ANY.search(line, at)
        if mail[0] <= (other.start() if other else len(line)):
            start, (kind, end, new) = mail[0], ("mail", mail[1], _mail(line[mail[0]:mail[1]], key))
        elif other is None:
            return "".join(parts) + line[done:]
        elif (value := _value_at(line, other.start(), key)) is None:
            # Another value may begin inside a stretch that is none itself.
            at = other.start() + 1
            continue
        else:
            start, (kind, end, new) = other.start(), value
        kinds.append(kind)
        parts += line[done:start], new
        done = at = end


def replace_all(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with every validated value replaced, and the kinds found, in order."""
    kinds: list[str] = []
    # No value spans lines and each holds a digit or an at sign, so other lines are passed over.
    lines = [_replace_in_line(line, key, kinds) if _HINT.search(line) else line for line in text.split("\n")]
    return "\n".join(lines), kinds


def session_secret(spark: SparkSession) -> str:
    """The secret in ``spark.eventlab.pseudonym.secret``.  A session without one gets a random
    secret, which is kept nowhere else: its pseudonyms stay linked within the session only,
    and nobody can reverse them."""
    if not spark.conf.get(SECRET_SETTING, None):
        spark.conf.set(SECRET_SETTING, secrets.token_hex(32))
    return spark.conf.get(SECRET_SETTING)


def pseudonymise(docs: DataFrame, secret: str, text: str = "text", kinds: str = "pii_kinds") -> DataFrame:
    """Replace personal values in ``text`` and add the array ``kinds`` of what was replaced.

    Whole texts are searched.  Values that fail validation stay as they are, as do null,
    empty and clean texts.  Whoever holds ``secret`` can link or reverse pseudonyms, so
    keep it out of the data.  A column already named like ``kinds`` is replaced.
    """
    docs = docs.drop(kinds)
    schema = StructType([*docs.schema.fields, StructField(kinds, ArrayType(StringType()))])
    at = docs.columns.index(text)
    key = hashlib.blake2b(secret.encode(), digest_size=32).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at)
            rows = np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, MAYBE), False).to_numpy(zero_copy_only=False))
            found: list[list[str]] = [[]] * batch.num_rows
            texts = []
            for row, value in zip(rows.tolist(), column.take(pa.array(rows)).to_pylist()):
                new, found[row] = replace_all(value, key)
                texts.append(new)
            mask = np.zeros(batch.num_rows, bool)
            mask[rows] = True
            column = pc.replace_with_mask(column, pa.array(mask), pa.array(texts, column.type))
            columns = [column if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.list_(pa.string()))], [f.name for f in schema])

    return docs.mapInArrow(run, schema)
