"""Generate deterministic, format-preserving surrogates from keyed entity digests."""

import hashlib
import hmac
import re
import string
from collections.abc import Callable, Sequence
from itertools import count

from holdfast.llm.entities import (
    GIVEN_NAMES,
    SECRET_SEPARATORS,
    parse_date_fields,
    iban_remainder,
    luhn_checksum,
)

# Allowed characters for each placeholder in a shape.
ALPHABETS = {
    "A": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    "B": "bdfgklmnprstv",
    "C": "абвгдежзиклмнопрстуфхцчшэюя",
    "D": string.digits,
    "E": "aeiou",
    "G": "αβγδεζηθικλμνξοπρτυφχψω",
    "H": "אבגדהוזחטיכלמנסעפצקרשת",
    "J": "あいうえおかきくけこさしすせそたちつてとなにぬねの",
    "K": "가나다라마바사아자차카타파하민서준지현우",
    "L": string.ascii_lowercase,
    "N": "कखगघचछजझटठडढतथदधनपफबभमयरलवशसह",
    "P": "123456789",
    "Q": "アイウエオカキクケコサシスセソタチツテトナニヌネノ",
    "S": "!#$%&*+=?@^~",
    "T": "กขคงจฉชซญดตถทธนบปผพฟภมยรลวสห",
    "X": "0123456789abcdef",
    "Z": "王李张刘陈杨黄赵吴周明华文平志伟东海山林",
}

# Synthetic names consist of consonant-vowel syllables followed by a suffix.
CONSONANTS_AND_VOWELS = {
    "LATIN": ("bdfgklmnprstv", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδζκλμνπρτ", "αειο"),
}
NAME_SUFFIXES = {
    "given LATIN female": ("na", "lia", "ra", "nne"),
    "given LATIN male": ("rio", "nus", "bert", "mund"),
    "given LATIN any": ("n", "ley", "ry"),
    "given CYRILLIC female": ("на", "лия"),
    "given CYRILLIC male": ("слав", "мир"),
    "given CYRILLIC any": ("ша", "ня"),
    "given GREEK female": ("νία", "λίνα"),
    "given GREEK male": ("νιος", "λης"),
    "given GREEK any": ("ν",),
    "family LATIN any": ("nson", "ler", "rez", "mont", "ni", "berg"),
    "family CYRILLIC female": ("нова", "рина"),
    "family CYRILLIC male": ("нов", "рин"),
    "family CYRILLIC any": ("нко", "вич"),
    "family GREEK female": ("πούλου", "δάκη"),
    "family GREEK male": ("πουλος", "δάκης"),
    "family GREEK any": ("γλου",),
}

# After this many collisions, a format is considered exhausted and its surrogates are widened.
ATTEMPTS_IN_FORMAT = 32
ATTEMPTS_FROM_LIST = 3
BIRTH_YEARS = range(1930, 2010)

ChoiceFunction = Callable[[Sequence], object]


def digest(key: bytes, kind: str, value: str) -> bytes:
    """Return the HMAC digest that identifies an entity in every table.

    It cannot be guessed or verified without the key.
    """
    return hmac.digest(key, f"{kind}:{value}".encode(), "sha256")[:16]


def generate_surrogate(
    entity_digest: bytes, kind: str, shape: str, attempt: int
) -> str:
    """Generate the deterministic surrogate for an entity digest and attempt number."""
    hash_stream = (
        hashlib.sha256(b"%b %d %d" % (entity_digest, attempt, n)).digest()
        for n in count()
    )

    def choose(options: Sequence):
        return options[int.from_bytes(next(hash_stream), "big") % len(options)]

    if shape in NAME_SUFFIXES:
        return _generate_name(shape, attempt, choose)
    widening_level = attempt // ATTEMPTS_IN_FORMAT
    if kind == "birth_date":
        return _generate_birth_date(shape, widening_level, choose)
    if kind == "ipv4":
        return _generate_ipv4(shape, widening_level, choose)
    if kind == "ipv6" and widening_level:
        shape, widening_level = ":".join(["XXXX"] * 8), 0
    first_placeholder = next(symbol for symbol in shape if symbol in ALPHABETS)
    shape = shape.replace(
        first_placeholder, first_placeholder * (1 + widening_level), 1
    )
    value = "".join(
        choose(ALPHABETS[symbol]) if symbol in ALPHABETS else symbol for symbol in shape
    )
    if kind == "card":
        checksum_offset = choose(range(1, 10)) if shape.endswith("W") else 0
        return f"{value[:-1]}{(checksum_offset - luhn_checksum(value[:-1] + '0')) % 10}"
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:]):02d}{value[4:]}"
    return value


def match_original_format(original: str, kind: str, value: str) -> str:
    """Apply the original's case to `value`, and its punctuation if the character counts match."""
    if kind == "name":
        return value.upper() if original.isupper() else value.title()
    if kind == "birth_date":
        fields = parse_date_fields(original)
        new_fields = parse_date_fields(value)
        width = min(map(len, fields.values()))
        numbers = (
            f"{int(new_fields[name]):0{4 if name == 'year' else width}d}"
            for name in fields
        )
        return re.sub("[0-9]+", lambda _: next(numbers), original)
    is_replaceable = _is_secret_char if kind == "secret" else str.isalnum
    symbols = [symbol for symbol in reversed(value) if is_replaceable(symbol)]
    if kind != "ipv4" and len(symbols) == sum(map(is_replaceable, original)):
        replaced = [symbols.pop() if is_replaceable(old) else old for old in original]
        value = "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(original, replaced)
        )
    return value.upper() if original.isupper() else value


def is_widened(shape: str, attempt: int) -> bool:
    """Return whether this attempt uses a wider format because the original one is exhausted."""
    return attempt >= ATTEMPTS_IN_FORMAT and shape not in NAME_SUFFIXES


def _is_secret_char(symbol: str) -> bool:
    return not re.match(SECRET_SEPARATORS, symbol)


def _generate_name(shape: str, attempt: int, choose: ChoiceFunction) -> str:
    role, script, gender = shape.split()
    if role == "given" and gender != "any" and attempt < ATTEMPTS_FROM_LIST:
        return choose(GIVEN_NAMES[script, gender])
    consonants, vowels = CONSONANTS_AND_VOWELS[script]
    syllables = [choose(consonants) + choose(vowels) for _ in range(2 + attempt // 8)]
    return "".join(syllables) + choose(NAME_SUFFIXES[shape])


def _generate_birth_date(
    shape: str, widening_level: int, choose: ChoiceFunction
) -> str:
    """Generate a birth date whose day is above 12 only if the original's is.

    This preserves whether the day and month are ambiguous.
    """
    years = range(
        max(BIRTH_YEARS.start - widening_level * len(BIRTH_YEARS), 1), BIRTH_YEARS.stop
    )
    days = range(13, 29) if shape == "late" else range(1, 13)
    return f"{choose(years):04d}-{choose(range(1, 13)):02d}-{choose(days):02d}"


def _generate_ipv4(shape: str, widening_level: int, choose: ChoiceFunction) -> str:
    """Generate an IPv4 address with the original's octet widths, or any widths once widened."""
    ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    return ".".join(
        str(choose(range(1, 255) if widening_level else ranges_by_width[len(octet)]))
        for octet in shape.split(".")
    )
