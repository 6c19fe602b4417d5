"""Format-preserving pseudonyms for personal data and secrets in text.

A found value is read as one number in a mixed-radix system, one digit per character of a
kind (decimal digit, lower-case or upper-case letter, hexadecimal digit), and sent through a
keyed Feistel permutation of exactly that many values. The result has the same format, equal
values get equal pseudonyms in every document, and different values never meet. Check digits
are computed anew, dates stay dates and addresses stay addresses, so later steps that
validate such values still accept them.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
BLOCK = 512
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()


class Permutation:
    """Keyed permutations of 0..size-1 for any size, by a Feistel network and cycle walking."""

    def __init__(self, key: bytes):
        self.key = key

    def __call__(self, value: int, size: int, kind: str) -> int:
        if size < 2:
            return value
        half = ((size - 1).bit_length() + 1) // 2
        low = (1 << half) - 1
        n_bytes = (half + 7) // 8
        while True:
            left, right = value >> half, value & low
            for i in range(ROUNDS):
                seen = b"%d:%d:%s:%d" % (i, size, kind.encode(), right)
                drawn = hashlib.blake2b(seen, key=self.key, digest_size=min(64, max(8, n_bytes))).digest()
                if n_bytes > 64:
                    drawn = hashlib.shake_256(drawn + self.key).digest(n_bytes)
                left, right = right, left ^ int.from_bytes(drawn, "little") & low
            value = left << half | right
            if value < size:
                return value


def permute_characters(text: str, permute: Permutation, kind: str, hexadecimal: bool = False) -> str:
    """Replace ASCII digits and letters within their kind; all other characters stay.

    Long texts are permuted in blocks, each in its own way for every beginning before it, so that
    the time grows with the length only and different texts still never meet.
    """
    alphabets = [DIGITS, LOWER, UPPER]
    if hexadecimal:
        alphabets = [DIGITS + (UPPER if text.upper() == text else LOWER)[:6]]
    places = [(i, a) for i, c in enumerate(text) for a in alphabets if c in a]
    out = list(text)
    for first in range(0, len(places), BLOCK):
        block = places[first:first + BLOCK]
        value, size = 0, 1
        for i, a in block:
            value, size = value * len(a) + a.index(text[i]), size * len(a)
        new = permute(value, size, kind)
        for i, a in reversed(block):
            new, at = divmod(new, len(a))
            out[i] = a[at]
        if first + BLOCK < len(places):
            kind = hashlib.blake2b(b"%s:%x" % (kind.encode(), value)).hexdigest()
    return "".join(out)


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(found: str, permute: Permutation) -> str:
    digits = re.sub(r"\D", "", found)
    if luhn_digit(digits[:-1]) == digits[-1]:
        new = permute_characters(digits[:-1], permute, "card")
        new += luhn_digit(new)
    else:
        new = permute_characters(digits, permute, "number")
    rest = iter(new)
    return re.sub(r"\d", lambda _: next(rest), found)


def _iban(found: str, permute: Permutation) -> str | None:
    plain = found.replace(" ", "")
    as_number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if as_number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = permute_characters(plain[4:], permute, "account")
    new = iter(plain[:2] + f"{98 - as_number(body + plain[:2] + '00') % 97:02d}" + body)
    return re.sub(r"\S", lambda _: next(new), found)


def _ip(found: str, permute: Permutation) -> str | None:
    parts = [int(x) for x in found.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, "address")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _month_first(first: int, second: int, mark: str) -> bool:
    """Whether a date whose year comes last starts with the month."""
    return second > 12 or mark == "/" and first <= 12


def _date(found: str, permute: Permutation) -> str | None:
    a, mark, b, second_mark, c = re.split(r"([-/.])", found)
    if mark != second_mark:
        return None
    year_first = len(a) == 4
    year, month, day = (a, b, c) if year_first else (c, b, a)
    month_first = not year_first and _month_first(int(a), int(b), mark)
    if month_first:
        month, day = day, month
    try:
        at = datetime.date(int(year), int(month), int(day)).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= at <= LAST_DAY:
        return None
    while True:
        at = FIRST_DAY + permute(at - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date")
        new = datetime.date.fromordinal(at)
        if year_first:
            return mark.join((f"{new.year:04d}", f"{new.month:02d}", f"{new.day:02d}"))
        first, second = (new.month, new.day) if month_first else (new.day, new.month)
        # Only a date that is read in the same order keeps apart from those written in the other.
        if _month_first(first, second, mark) == month_first:
            return mark.join((f"{first:02d}", f"{second:02d}", f"{new.year:04d}"))


def _email(found: str, permute: Permutation) -> str:
    name, _, ending = found.rpartition(".")
    return f"{permute_characters(name, permute, 'email')}.{ending}"


def _secret(found: str, permute: Permutation) -> str:
    return permute_characters(found, permute, "secret", hexadecimal=bool(re.fullmatch(r"[0-9a-f]{16,}|[0-9A-F]{16,}", found)))


# What each kind looks like, in the order in which they are tried at a place. A kind's function
# returns None for a value that fails its check; the value is then left as it is.
KINDS: dict[str, tuple[str, Callable[[str, Permutation], str | None]]] = {
    "secret": (r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:sk|pk|ghp|gho|xox[abp])[-_][0-9A-Za-z_-]{16,}|AKIA[0-9A-Z]{16})(?![0-9A-Za-z])", _secret),
    "iban": (r"(?<!\w)[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?!\w)", _iban),
    "ip": (r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)", _ip),
    "date": (r"(?<![\w./-])(?:\d{4}[-/.]\d{1,2}[-/.]\d{1,2}|\d{1,2}[-/.]\d{1,2}[-/.]\d{4})(?:(?=[Tt]\d\d|Z\b)|(?![\w/-]|\.\d))", _date),
    "number": (r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w|\.\d)", _card),
    "phone": (r"(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}"
              r"|\d{3}[ .-]\d{3}[ .-]\d{4}|\d{3}-\d{2}-\d{4})(?!\w|\.\d)",
              lambda found, permute: permute_characters(found, permute, "phone")),
}
_NUMBERS = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in KINDS.items()), re.ASCII)
_DIGIT_OR_KEY = re.compile("[0-9]|AKIA|(?:[sp]k|gh[po]|xox[abp])[-_]")
_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}@(?:[0-9A-Za-z-]{1,63}\.)+[A-Za-z]{2,24}(?![\w-])")
# A quoted value ends at its closing quote, any other at white space or at a quote that is not within a word.
_ASSIGNED = re.compile(
    r"(?i)((?:password|passwd|secret|token|api[_-]?key|access[_-]?key)(?:\\?[\"'])?\s{0,3}[=:]\s{0,3})"
    r"(?:(\\?[\"'])((?:(?!\2)(?:\\.|[^\\\r\n])){8,}+)(?=\2)|([\"']?)((?:[^\s\"']|(?<=\w)[\"'](?=\w)){8,}+))")


def replace_private(text: str, permute: Permutation) -> tuple[str, int]:
    """The text with pseudonyms for all private values, and how many were replaced."""
    count = 0

    def put(found: str, new: str | None) -> str:
        nonlocal count
        count += new is not None
        return found if new is None else new

    if "=" in text or ":" in text:
        # The value is masked from the other patterns by a character that no text of UTF-8 origin holds.
        held: list[str] = []

        def hold(m: re.Match) -> str:
            value = m[3] or m[5]
            held.append(put(value, _secret(value, permute)))
            return m[1] + (m[2] or m[4] or "") + "\udfff"
        text = _ASSIGNED.sub(hold, text)
    else:
        held = []
    if "@" in text:
        text = _EMAIL.sub(lambda m: put(m[0], _email(m[0], permute)), text)
    if _DIGIT_OR_KEY.search(text):
        text = _NUMBERS.sub(lambda m: put(m[0], next(KINDS[k][1](m[k], permute) for k in KINDS if m[k])), text)
    if held:
        values = iter(held)
        text = re.sub("\udfff", lambda _: next(values), text)
    return text, count


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with private values in ``text_col`` replaced, and ``n_replaced`` counting them.

    All other columns stay as they are; a column already called ``n_replaced`` is replaced. Null
    texts stay null and count none. Every row is treated alone, so repeated rows and ties give
    equal results and an empty table an empty one. Keep ``key`` secret: who holds it can undo
    the permutation.
    """
    permute = Permutation(hashlib.sha256(key.encode()).digest())

    @F.pandas_udf("struct<text string, n long>")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([replace_private(t, permute) if isinstance(t, str) else (None, 0) for t in texts],
                            columns=["text", "n"], index=texts.index)

    both = docs.drop("n_replaced").withColumn("__replaced", replaced(F.col(text_col)))
    return both.withColumns({text_col: F.col("__replaced.text"), "n_replaced": F.col("__replaced.n")}).drop("__replaced")


KEY_SETTING = "spark.cadenza.pseudonymKey"


def session_key(spark: SparkSession) -> str:
    """The key that the session's ``spark.cadenza.pseudonymKey`` names.

    Without one, a new key is drawn that nobody keeps: pseudonyms then agree within a run, and cannot be undone.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def documents_without_private_data(spark: SparkSession, base: str) -> DataFrame:
    """Pseudonyms in every document of a corpus folder, by the session's key."""
    return pseudonymize(spark.read.parquet(f"{base}/documents.parquet"), session_key(spark))
