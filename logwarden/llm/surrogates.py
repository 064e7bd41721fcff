"""Replace personal data by surrogates of the same kind and format, the same one for the same value.

A surrogate is the value's next one in a keyed cycle through all values of its format: digits stay
digits, letters stay letters of their script, vowels stay vowels. Two values therefore never share a
surrogate and no value is its own, in any document or run with the same key, without a table of them.
Where a format has rules of its own (a check digit, octets up to 255, listed given names), the
cycle is followed to the next value on which the rules say the same.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters that may stand for each other: consonants and vowels by script, then digits.
ALPHABETS = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "àáâãäåæèéêëìíîïòóôõöøùúûü", "çñßý", "ÀÁÂÃÄÅÆÈÉÊËÌÍÎÏÒÓÔÕÖØÙÚÛÜ", "ÇÑÝ",
    "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщъь", "АЕЁИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩЪЬ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
    "ąćčďęěğłńňőřśşšťůűźżž", "ĄĆČĎĘĚĞŁŃŇŐŘŚŞŠŤŮŰŹŻŽ",
    # Chinese characters, Korean syllables, Japanese syllables, Hebrew and Arabic letters
    *["".join(map(chr, range(first, behind))) for first, behind in (
        (0x4E00, 0x9FA6), (0xAC00, 0xD7A4), (0x3041, 0x3097), (0x30A1, 0x30FB), (0x5D0, 0x5EB), (0x627, 0x63B))],
)
_ALPHABET_OF = {c: a for a in ALPHABETS for c in a}
_PLACE = {c: k for a in ALPHABETS for k, c in enumerate(a)}
_HEX = dict.fromkeys("0123456789abcdef", "0123456789abcdef")

#: Common given names by script and gender; one of a list is replaced by another of the same list.
GIVEN_NAMES = (
    ("James", "John", "Robert", "Michael", "David", "Thomas", "Daniel", "Peter", "Paul", "Martin",
     "Hans", "Klaus", "Pierre", "Jean", "Carlos", "Juan", "Miguel", "Antonio"),
    ("Mary", "Linda", "Susan", "Sarah", "Karen", "Anna", "Laura", "Julia", "Emma", "Claire",
     "Petra", "Sabine", "Marie", "Camille", "Carmen", "Lucia", "Elena", "Isabel"),
    ("Иван", "Алексей", "Сергей", "Дмитрий", "Андрей", "Николай", "Павел", "Михаил"),
    ("Анна", "Мария", "Елена", "Ольга", "Наталья", "Ирина", "Татьяна", "Светлана"),
)
_LIST_OF = {name: names for names in GIVEN_NAMES for name in names}
#: A capitalised word behind one of these, or behind a listed given name, is taken for a name.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Herrn", "Frau", "Monsieur", "Madame", "Mme",
          "Señor", "Señora", "Sr", "Sra", "господин", "госпожа", "Господин", "Госпожа")

#: International calling codes of one and two digits; all others have three.
CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48",
                 "49", "51", "52", "53", "54", "55", "56", "57", "58", "60", "61", "62", "63", "64", "65", "66", "81", "82", "84",
                 "86", "90", "91", "92", "93", "94", "95", "98")

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NAME = r"[A-ZÀ-ÖØ-ÞА-ЯЁΑ-Ω][a-zß-öø-ÿа-яёα-ω]+"
#: Each kind's pattern. Emails hold an @ and the others a digit; texts without them are passed over.
PATTERNS = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]+@\w[\w-]*(?:\.\w[\w-]*)*\.[^\W\d_]{2,}"),
    "secret": re.compile(r"(?<![^\W_])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![^\W_])|(?<!\w)AKIA[0-9A-Z]{16}(?!\w)"),
    "ip": re.compile(rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"),
    "ipv6": re.compile(r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|"
                       r"(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])"),
    "iban": re.compile(r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "ssn": re.compile(r"(?<![\w.-])\d{3}-\d\d-\d{4}(?![\w-])"),
    "phone": re.compile("|".join((
        # With a country code; the area code may be a single digit.
        r"(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?(?:\d(?:[ .-]\d{2,4}){2,4}|\d{2,4}(?:[ .-]?\d{2,4}){1,4})(?!\d)",
        # 212-555-0147
        r"(?<![\w.-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\w-])",
        # 01 42 68 53 00
        r"(?<![\w.-])0[1-9](?:[ .-]?\d{2}){4}(?![\w-]|\.\d)",
        # 030 1234567, (089) 123 456, 020 7946 0958
        r"(?<![\w.-])(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,4}(?: ?[/-] ?| ))(?=(?:[ -]?\d){5})\d{3,8}(?:[ -]\d{2,4}){0,3}(?![\w-]|\.\d)",
        # 912 345 678, 91 234 56 78, 612 34 56 78
        r"(?<![\w.-])(?<!\d )(?:[6-9]\d\d(?:(?:[ -]\d{3}){2}|(?:[ -]\d\d){3})|9\d[ -]\d{3}(?:[ -]\d\d){2})(?![\w-]|[ .]\d)",
    ))),
    "card": re.compile(r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)"),
}
_NAMED = re.compile(rf"\b(?:{'|'.join(TITLES)})\.? ({_NAME}(?:[ -]{_NAME}){{0,2}})"
                    rf"|\b((?:{'|'.join(_LIST_OF)})(?:[ -]{_NAME}){{1,2}})")


def _number(text: str, alphabets: dict[str, str]) -> tuple[int, int]:
    """The place of a text among all of its format, and how many there are."""
    value, size = 0, 1
    for c in text:
        if c in alphabets:
            letters = alphabets[c]
            place = _PLACE[c] if letters is _ALPHABET_OF[c] else letters.index(c)
            value, size = value * len(letters) + place, size * len(letters)
    return value, size


def _written(value: int, like: str, alphabets: dict[str, str]) -> str:
    out = []
    for c in reversed(like):
        if c in alphabets:
            value, k = divmod(value, len(alphabets[c]))
            c = alphabets[c][k]
        out.append(c)
    return "".join(reversed(out))


def _shuffled(value: int, size: int, key: bytes, tweak: str, back: bool) -> int:
    """A keyed shuffle of the numbers below size, or its reverse: a Feistel network, repeated until
    the result is below size again."""
    half = (max(2, (size - 1).bit_length()) + 1) // 2
    mask, width = (1 << half) - 1, -(-half // 8)

    def mix(k: int, x: int) -> int:
        data = b"%d|%b|%b" % (k, tweak.encode(), x.to_bytes(width, "big"))
        return int.from_bytes(hashlib.shake_128(key + data).digest(width), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for k in range(7, -1, -1) if back else range(8):
            left, right = (right ^ mix(k, left), left) if back else (right, left ^ mix(k, right))
        value = left << half | right
        if value < size:
            return value


def surrogate(value: str, kind: str, key: bytes, says: Callable[[str], object] = lambda _: None) -> str:
    """The next value of the same format in a keyed cycle through all of them on which says agrees."""
    alphabets = _HEX if kind == "ipv6" or kind == "secret" and value == value.lower() else _ALPHABET_OF
    form = kind + "".join(alphabets[c][0] if c in alphabets else c for c in value)
    number, size = _number(value, alphabets)
    if size < 2:
        return value
    wanted, place = says(value), _shuffled(number, size, key, form, False)
    while True:
        place = (place + 1) % size
        found = _written(_shuffled(place, size, key, form, True), value, alphabets)
        if says(found) == wanted:
            return found


def _iban_rest(account: str) -> int:
    """1 for a valid bank account number."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _luhn(card: str) -> bool:
    digits = [int(c) for c in reversed(card) if c.isdigit()]
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


def _name_word(word: str, key: bytes) -> str:
    if names := _LIST_OF.get(word):
        order = sorted(names, key=lambda n: hashlib.sha256(key + n.encode()).digest())
        return order[(order.index(word) + 1) % len(order)]
    # The last letter often tells the gender.
    return surrogate(word[:-1], "name", key, lambda w: w + word[-1] in _LIST_OF) + word[-1]


@lru_cache(20_000)
def replacement(value: str, kind: str, key: bytes) -> str:
    """The surrogate of one value; capital letters don't make another value of it."""
    if kind == "name":
        return re.sub(r"[^ -]+", lambda m: _name_word(m[0], key), value)
    if kind == "ip":
        number = int.from_bytes(bytes(map(int, value.split("."))), "big")
        place = (_shuffled(number, 1 << 32, key, kind, False) + 1) % (1 << 32)
        return ".".join(map(str, _shuffled(place, 1 << 32, key, kind, True).to_bytes(4, "big")))
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        new = iter(surrogate(digits, kind, key, _luhn))
        return re.sub(r"\d", lambda _: next(new), value)
    if kind == "iban":
        account = value.replace(" ", "")
        bare = f"{account[:2]}00{surrogate(account[4:], kind + account[:2], key)}"
        new = iter(f"{bare[:2]}{98 - _iban_rest(bare):02}{bare[4:]}")
        return re.sub("[A-Z0-9]", lambda _: next(new), value)
    if kind == "phone":
        digits = re.sub(r"\D", "", value)
        country = next((len(c) for c in CALLING_CODES if digits.startswith(c)), 3) if value[0] == "+" else 0
        new = iter(digits[:country] + surrogate(digits[country:], kind + digits[:country], key,
                                                  lambda d: (d[:1] == "0", d[:2] == "00")))  # trunk prefixes stay
        return re.sub(r"\d", lambda _: next(new), value)
    low = value.lower()
    stem, dot, ending = low.rpartition(".") if kind == "email" else (low, "", "")
    new = surrogate(stem, kind, key) + dot + ending
    if new == low:  # letters of no known alphabet
        new = hashlib.sha256(key + low.encode()).hexdigest()[:16] + (f"@example{dot}{ending}" if kind == "email" else "")
    return "".join(n.upper() if v.isupper() and len(n.upper()) == 1 else n for v, n in zip(value, new, strict=True)) \
        if len(new) == len(value) else new


def entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what is detected, in order; of two that overlap, the first or longer."""
    digits = re.search("[0-9]", text)
    found = [(m.start(), m.end(), kind) for kind, pattern in PATTERNS.items()
             if ("@" in text if kind == "email" else digits) for m in pattern.finditer(text)
             if kind != "iban" or _iban_rest(m[0].replace(" ", "")) == 1]
    names = {word for m in _NAMED.finditer(text) for word in re.split("[ -]", m[1] or m[2])}
    if names:  # later mentions may lack the title
        found += [(m.start(), m.end(), "name")
                  for m in re.finditer(rf"\b(?:{'|'.join(map(re.escape, names))})\b", text)]
    kept, at = [], 0
    for start, end, kind in sorted(found, key=lambda s: (s[0], -s[1])):
        if start >= at:
            kept.append((start, end, kind))
            at = end
    return kept


def replace_entities(text: str, key: bytes) -> tuple[str, int]:
    """The text with surrogates for all that is detected, and their number."""
    parts, at = [], 0
    found = entities(text)
    for start, end, kind in found:
        parts += [text[at:start], replacement(text[start:end], kind, key)]
        at = end
    return "".join([*parts, text[at:]]), len(found)


def pseudonymise(docs: DataFrame, key: str, text: str = "text", into: str = "replaced") -> DataFrame:
    """Adds a struct of text, with a surrogate for each entity, and n_entities.

    ``key`` is the secret that surrogates depend on. A null text stays null.
    """
    secret = hashlib.sha256(key.encode()).digest()

    def replaced(texts: pa.Array) -> pa.Array:
        found = [(None, 0) if t is None else replace_entities(t, secret) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in found], pa.string()),
                                           pa.array([n for _, n in found], pa.int64())],
                                          names=["text", "n_entities"])

    return docs.withColumn(into, F.arrow_udf(replaced, "text string, n_entities long")(docs[text]))
