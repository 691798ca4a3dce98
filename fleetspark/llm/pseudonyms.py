"""Format-preserving pseudonyms for personal numbers, dates, addresses and secrets.

A found value is checked (card check digits, calendar dates, octets, account
check sums), turned into its number within its format, and permuted among all
values of the format by a keyed Feistel network.  Equal values get equal
pseudonyms in every document, however they are punctuated, and only the key
leads back.
"""

from __future__ import annotations

import datetime
import hashlib
import math
import re
import string
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY

# Numbers of digits on payment cards, the usual ones first.
CARD_LENGTHS = (16, 15, 19, 18, 17, 14, 13)
_GROUP = re.compile(r"[ -]?([0-9]+)")
_DASHED = re.compile(r"-(?![0-9])")

_HEX = "0123456789abcdef"
_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """Keyed permutation of 0 .. ``size`` - 1; ``back`` inverts it.

    Two halves are shifted in turn by a keyed hash of the other.  Results
    outside the range are permuted again until one falls inside.
    """
    left_size = math.isqrt(max(size, 1) - 1) + 1
    right_size = -(-size // left_size)
    turns = range(ROUNDS)[::-1] if back else range(ROUNDS)
    while True:
        halves = list(divmod(value, right_size))
        for turn in turns:
            side = turn % 2
            digest = hashlib.blake2b(f"{kind} {size} {turn} {halves[1 - side]}".encode(), key=key).digest()
            shift = int.from_bytes(digest, "big")
            halves[side] = (halves[side] + (-shift if back else shift)) % (right_size if side else left_size)
        value = halves[0] * right_size + halves[1]
        if value < size:
            return value


def _permute_digits(places: list[int], sizes: list[int], key: bytes, kind: str, back: bool) -> list[int]:
    """Permute a number given by its digits in mixed bases."""
    value = 0
    for digit, size in zip(places, sizes):
        value = value * size + digit
    value = permute(value, math.prod(sizes), key, kind, back)
    digits = []
    for size in reversed(sizes):
        value, digit = divmod(value, size)
        digits.append(digit)
    return digits[::-1]


def _permute_characters(text: str, key: bytes, kind: str, back: bool) -> str:
    """Permute digits among digits and letters among letters of the same case; the rest stays.

    A text of lower-case hexadecimal digits stays one.
    """
    alphabets = [_HEX if set(text) <= set(_HEX) and not text.isdigit() else next((a for a in _CLASSES if c in a), c)
                 for c in text]
    places = [a.index(c) for a, c in zip(alphabets, text)]
    layout = "".join(a[0] for a in alphabets)
    moved = _permute_digits(places, [len(a) for a in alphabets], key, f"{kind} {layout}", back)
    return "".join(a[i] for a, i in zip(alphabets, moved))


def _refill(layout: str, characters: str) -> str:
    """``layout`` with its letters and digits replaced in order."""
    following = iter(characters)
    return "".join(next(following) if c.isalnum() else c for c in layout)


def luhn_digit(digits: str) -> str:
    """Check digit that follows ``digits`` on a payment card."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card_from(text: str, start: int) -> tuple[int, int] | None:
    """Rank of its length and end of the likeliest valid card number of whole digit groups from ``start`` on."""
    digits, at, found = "", start, []
    while len(digits) < max(CARD_LENGTHS) and (group := _GROUP.match(text, at)):
        digits, at = digits + group[1], group.end()
        if len(digits) in CARD_LENGTHS and luhn_digit(digits[:-1]) == digits[-1] and not _DASHED.match(text, at):
            found.append((CARD_LENGTHS.index(len(digits)), at))
    return min(found, default=None)


def _card_end(text: str, start: int) -> int | None:
    """End of the card number that begins at ``start``, unless a likelier one begins inside it."""
    best = _card_from(text, start)
    if best is None:
        return None
    inside = [group.start(1) for group in _GROUP.finditer(text, start, best[1])][1:]
    rivals = [_card_from(text, i) for i in inside]
    return None if any(r and r[0] < best[0] for r in rivals) else best[1]


def _card(value: str, key: bytes, back: bool) -> str:
    digits = re.sub(r"\D", "", value)
    # The first digit names the kind of card and stays.
    body = digits[0] + _permute_characters(digits[1:-1], key, f"card {digits[0]}", back)
    return _refill(value, body + luhn_digit(body))


def _dialled(number: str) -> bool:
    """Whether area code and exchange begin as those in service do."""
    return number[0] not in "01" and number[3] not in "01"


def _phone(value: str, key: bytes, back: bool) -> str:
    digits = re.sub(r"\D", "", value)
    country, number = digits[:-10], digits[-10:]
    if not _dialled(number):
        # Stays among such numbers, because without country code and brackets only the others are found.
        while True:
            number = f"{permute(int(number), 10 ** 10, key, 'phone', back):010}"
            if not _dialled(number):
                return _refill(value, country + number)
    lowest = [2, 0, 0, 2, 0, 0, 0, 0, 0, 0]
    moved = _permute_digits([int(d) - low for d, low in zip(number, lowest)], [10 - low for low in lowest],
                            key, "phone", back)
    return _refill(value, country + "".join(str(d + low) for d, low in zip(moved, lowest)))


def _address(value: str, key: bytes, back: bool) -> str | None:
    octets = [int(x) for x in value.split(".")]
    if max(octets) > 255:
        return None
    return ".".join(map(str, _permute_digits(octets, [256] * 4, key, "ip", back)))


def _social(value: str, key: bytes, back: bool) -> str | None:
    area, group, serial = map(int, value.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    place = area - 1 - (area > 666)
    area, group, serial = _permute_digits([place, group - 1, serial - 1], [898, 99, 9999], key, "social", back)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _date(value: str, key: bytes, back: bool) -> str | None:
    parts = re.split(r"([-./])", value)
    order = (0, 2, 4) if len(parts[0]) == 4 else (4, 0, 2) if parts[1] == "/" else (4, 2, 0)
    try:
        day = datetime.date(*(int(parts[i]) for i in order)).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < DAYS:
        return None
    moved = datetime.date.fromordinal(FIRST_DAY + permute(day, DAYS, key, "date", back))
    for i, number in zip(order, (moved.year, moved.month, moved.day)):
        parts[i] = f"{number:04}" if i == order[0] else f"{number:02}"
    return "".join(parts)


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02}"


def _iban(value: str, key: bytes, back: bool) -> str | None:
    plain = value.replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if _iban_check(country, account) != check:
        return None
    moved = _permute_characters(account, key, f"iban {country}", back)
    return _refill(value, country + _iban_check(country, moved) + moved)


def _email(value: str, key: bytes, back: bool) -> str:
    name, domain = value.rsplit("@", 1)
    return f"{_permute_characters(name, key, f'email {domain.lower()}', back)}@{domain}"


def _key_id(value: str, key: bytes, back: bool) -> str:
    return value[:4] + _permute_characters(value[4:], key, "key id", back)


def _secret(value: str, key: bytes, back: bool) -> str:
    start = re.match(r"""(?i)[a-z_]+\s*[=:]\s*["']?""", value).end()
    return value[:start] + _permute_characters(value[start:], key, "secret", back)


# What is looked for, in order of precedence: pattern and pseudonym; a value that fails its check stays.
KINDS: dict[str, tuple[str, Callable[[str, bytes, bool], str | None]]] = {
    "secret": (r"""\b(?i:password|passwd|pwd|secret|token|api_?key)\s*[=:]\s*["']?[A-Za-z0-9_+/-]{6,}""", _secret),
    "key_id": (r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b", _key_id),
    # The part before the sign has at most 64 characters.
    "email": (r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _email),
    "iban": (r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _iban),
    "date": (r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d/-])", _date),
    "ip": (r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)", _address),
    "social": (r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", _social),
    # With country code or brackets, any area code and exchange.
    "phone": (r"(?<![\d.])(?:(?:\+?1[ .-]?)?\(\d{3}\) ?\d{3}|(?:\+1[ .-]?|1[ .-])\d{3}[ .-]\d{3}"
              r"|1?[2-9]\d\d[ .-][2-9]\d\d)[ .-]\d{4}(?!\d)", _phone),
    # Where a card number may begin; other numbers can stand before and behind it.
    "card": (r"(?<![\d.])(?<!(?<!\d)-)[0-9](?:[ -]?[0-9]){12}", _card),
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in KINDS.items()))
# A text without any of these holds none of the kinds.
_HINT = re.compile(r"[\d@=:]")


def pseudonymize(text: str, key: bytes, back: bool = False) -> tuple[str, list[str]]:
    """``text`` with its personal values replaced, and the kinds of these values in order."""
    kinds: list[str] = []
    if not _HINT.search(text):
        return text, kinds

    parts, done, at = [], 0, 0
    while match := _ANY.search(text, at):
        kind, start, end = match.lastgroup, match.start(), match.end()
        if kind == "card" and (end := _card_end(text, start)) is None:
            # The next group of digits may begin one, or another kind.
            at = _GROUP.match(text, start).end()
            continue
        at = end
        moved = KINDS[kind][1](text[start:end], key, back)
        if moved is not None:
            kinds.append(kind)
            parts += [text[done:start], moved]
            done = end
    return "".join([*parts, text[done:]]), kinds


def pseudonymize_documents(docs: DataFrame, key: bytes, back: bool = False) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and the kinds of the replaced values in ``replaced``.

    ``replaced`` takes the place of a column of that name.  A null text stays
    null and has no kinds.  ``back`` restores the texts that the same key made.
    """
    def replace(texts: pd.Series) -> pd.DataFrame:
        found = [(None, []) if t is None else pseudonymize(t, key, back) for t in texts]
        return pd.DataFrame(found, columns=["text", "replaced"])

    kept = docs.drop("replaced")
    changed = F.pandas_udf(replace, "text string, replaced array<string>")
    return kept.withColumn("_changed", changed("text")).select(
        *[F.col("_changed.text").alias("text") if c == "text" else kept[c] for c in kept.columns], "_changed.replaced")
