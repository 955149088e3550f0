"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Each value is mapped one to one, under a secret key, onto another valid value
of its format: a card number becomes a card number with a right check digit, a
date becomes a date.  Equal values get equal pseudonyms in every document, so
records stay linked.  The mapping is a Feistel network: half of the symbols is
shifted by a keyed hash of the other half, in turns.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ROUNDS = 8
FIRST_DAY, DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049  # 1900 to 2099
DIGITS, HEX, LETTERS = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"


def feistel(symbols: list[int], sizes: list[int], key: bytes, kind: str) -> list[int]:
    """Permute a sequence of numbers, each below its entry of ``sizes``, among all such sequences."""
    half = len(symbols) // 2
    parts = [list(symbols[:half]), list(symbols[half:])]
    bounds = [sizes[:half], sizes[half:]]
    for turn in range(ROUNDS):
        to, other = turn % 2, 1 - turn % 2
        mask = hashlib.blake2b(repr((kind, turn, parts[other])).encode(), key=key, digest_size=64).digest()
        shift = int.from_bytes(mask, "big")
        for i, size in enumerate(bounds[to]):
            shift, step = divmod(shift, size)
            parts[to][i] = (parts[to][i] + step) % size
    return parts[0] + parts[1]


def luhn(text: str) -> bool:
    """True if the last digit of a card number is its right check digit."""
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def iban(text: str) -> bool:
    """True if an account number's two check digits are right."""
    plain = text.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def social_security(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def _swap_symbols(text: str, key: bytes, kind: str, hexadecimal: bool = False) -> str:
    """Permute digits among digits and letters among letters; everything else stays."""
    places, symbols, sizes, sets = [], [], [], []
    for i, c in enumerate(text):
        alphabet = HEX if hexadecimal else DIGITS if c in DIGITS else LETTERS
        if c.lower() in alphabet:
            places.append(i)
            symbols.append(alphabet.index(c.lower()))
            sizes.append(len(alphabet))
            sets.append(alphabet)
    out = list(text)
    upper = text.upper() == text
    for i, alphabet, s in zip(places, sets, feistel(symbols, sizes, key, kind)):
        out[i] = alphabet[s].upper() if (upper if hexadecimal else text[i].isupper()) else alphabet[s]
    return "".join(out)


def _within(valid: Callable[[str], bool], kind: str, keep: int = 0) -> Callable[[str, bytes], str]:
    """A permutation of the valid values: permute until the result is valid.  The first ``keep`` characters stay."""

    def swap(text: str, key: bytes) -> str:
        if not valid(text):
            return text
        new = text
        while True:
            new = text[:keep] + _swap_symbols(new[keep:], key, kind)
            if valid(new):
                return new

    return swap


def _address(text: str, key: bytes) -> str:
    parts = [int(p) for p in text.split(".")]
    return text if max(parts) > 255 else ".".join(map(str, feistel(parts, [256] * 4, key, "ip")))


def _mail(text: str, key: bytes) -> str:
    name, _, host = text.rpartition("@")
    return f"{_swap_symbols(name, key, 'mail')}@{host}"


# Calling codes of two digits; of the others, 1 and 7 have one digit and all else three.
TWO_DIGIT_CODES = "20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()


def _phone(text: str, key: bytes) -> str:
    """The calling code stays.  What follows changes in one way, however the number is written."""
    code = 0
    if text[0] == "+":
        code = 2 if text[1] in "17" else 3 if text[1:3] in TWO_DIGIT_CODES else 4
    return text[:code] + _swap_symbols(text[code:], key, "phone")


def _date(text: str, key: bytes) -> str:
    """Real dates from 1900 to 2099 only; year first, or day or month first (a day over 12 tells which).

    Days over 12 stay over 12, so that a date reads the same way afterwards and has one pseudonym in all formats.
    """
    a, mark, b, _, c = re.match(r"(\d+)(\D)(\d+)(\D)(\d+)", text).groups()
    form = f"%Y{mark}%m{mark}%d" if len(a) == 4 else f"%m{mark}%d{mark}%Y" if mark == "/" and int(a) <= 12 else f"%d{mark}%m{mark}%Y"
    try:
        old = datetime.datetime.strptime(text, form)
    except ValueError:
        return text
    day = old.toordinal() - FIRST_DAY
    if not 0 <= day < DAYS:
        return text
    while True:
        high, low = feistel([day // 271, day % 271], [270, 271], key, "date")  # 270 * 271 is just over the number of days
        day = high * 271 + low
        new = datetime.date.fromordinal(FIRST_DAY + day) if day < DAYS else None
        if new and (new.day > 12) == (old.day > 12):
            return new.strftime(form)


# What is looked for, in this order; a match that is not valid stays as it is.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str]]] = {
    "mail": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _mail),
    "secret": (r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])", lambda t, key: _swap_symbols(t, key, "secret", True)),
    "account": (r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])", _within(iban, "account", keep=2)),
    "phone": (r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
              r"|(?<![\d.-])(?:\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4})(?![\d-])", _phone),
    "ip": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    "date": (r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})(?![\d/-])", _date),
    "social": (r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])", _within(social_security, "social")),
    "card": (r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)", _within(luhn, "card")),
}
PATTERN = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in KINDS.items()))
# Every value has one of these; other texts are passed on unread.
NEEDS = r"[0-9][ -]?[0-9]|@|[0-9a-fA-F]{32}|\.[0-9]"
SHORTEST_ACCOUNT = 15


def _account_end(text: str, start: int, end: int) -> int | None:
    """Where the account number that begins a match ends: capital words or numbers after it look like more groups of it."""
    while not iban(text[start:end]):
        end = text.rfind(" ", start, end)
        if end - start < SHORTEST_ACCOUNT:
            return None
    return end


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with its personal values replaced, and how many were."""
    count, parts, done, at = 0, [], 0, 0
    while m := PATTERN.search(text, at):
        start, at = m.span()
        if m.lastgroup == "account":
            end = _account_end(text, start, at)
            if end is None:  # other values may begin after its first group
                at = start + len(m[0].partition(" ")[0])
                continue
            at = end
        old = text[start:at]
        new = KINDS[m.lastgroup][1](old, key)
        count += new != old
        parts += [text[done:start], new]
        done = at
    return "".join(parts) + text[done:], count


def with_pseudonyms(docs: DataFrame, key: str, column: str = "n_replaced") -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced, and their number in ``column``.

    All other columns stay as they are.  Null texts stay null.  Keep ``key``
    secret and the same for as long as values shall stay linked.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()
    docs = docs.drop(column)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch.column(at).to_pylist(), [0] * batch.num_rows
            for i in pc.indices_nonzero(pc.match_substring_regex(batch.column(at), NEEDS).fill_null(False)).to_pylist():
                texts[i], counts[i] = pseudonymise(texts[i], secret)
            columns = batch.columns
            columns[at] = pa.array(texts, batch.column(at).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], names=[*batch.schema.names, column])

    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add(column, "long"))


def pseudonymised_documents(spark, source_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal values replaced by linked pseudonyms."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return with_pseudonyms(docs, key)
