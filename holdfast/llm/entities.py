"""Detect PII in text and describe each value by its shape: its format with the content masked."""

import ipaddress
import re
import unicodedata
from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

import regex

# Common given names by script and gender, used to detect the start of a name and as surrogates.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): """
        aisha alice ananya anna barbara camille carmen charlotte chiara claire claudia elizabeth
        emily emma fatima giulia ingrid isabel jane jennifer jessica julia katarzyna lakshmi laura
        linda lucía margaret maria marie mary maría monika ngozi olivia patricia priya sabine sakura
        sarah sophie susan ursula yasmin zainab zeynep
    """.split(),
    (
        "LATIN",
        "male",
    ): """
        ahmed andrew antonio arjun carlos charles daniel david françois george giovanni hassan
        hiroshi ibrahim jacques james javier jean john joseph josé joão juan jürgen klaus kwame
        louis lukas manuel mark matthew mehmet michael miguel mohamed mohammed muhammad paul peter
        pierre piotr rahul richard robert william wolfgang
    """.split(),
    (
        "CYRILLIC",
        "female",
    ): "анна екатерина елена ирина мария наталья ольга татьяна".split(),
    (
        "CYRILLIC",
        "male",
    ): "александр алексей андрей дмитрий иван михаил николай сергей".split(),
    ("GREEK", "female"): "βασιλική δήμητρα ελένη κατερίνα μαρία σοφία".split(),
    ("GREEK", "male"): "γιάννης γιώργος δημήτρης κώστας νίκος χρήστος".split(),
}
GENDERS = {name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names}

# Honorifics mapped to the gender they imply.
TITLES = {
    **dict.fromkeys("Mr Herr Monsieur Sr Señor Господин".split(), "male"),
    **dict.fromkeys("Mrs Ms Miss Frau Mme Madame Sra Señora Госпожа".split(), "female"),
    **dict.fromkeys("Dr Prof Mx".split(), "any"),
}

# Cue phrases that precede a name, and particles that can appear within one.
NAME_CUES = [
    *"my name is|name:|dear|signed by|written by|author:|attn:|patient:|regards,".split(
        "|"
    ),
    *"sincerely,|mein name ist|ich heiße|je m'appelle|me llamo|mi nombre es|меня зовут".split(
        "|"
    ),
]
PARTICLES = "al bin da de del der di van von".split()

# Generic addressees, as in "Dear Customer", that are not personal names.
NOT_NAMES = frozenset(
    "all colleagues customer friend friends madam reader sir team user".split()
)

# Chinese and Japanese have no capitalisation, so names are detected by these prefixes and suffixes.
HAN_CUES = "姓名： 姓名: 氏名： 我叫".split()
HAN_TITLES = "先生 女士 小姐 さん 様".split()

MALE_SURNAME_ENDINGS = ("ов", "ев", "ин", "ий", "ς")
FEMALE_SURNAME_ENDINGS = ("ова", "ева", "ина", "ая", "ου", "η")

# Shape placeholder for a letter of each script.
# Shapes also use D for a digit, X for a hex digit and S for a symbol in a password.
PLACEHOLDERS = {
    "ARABIC": "A",
    "CJK": "Z",
    "CYRILLIC": "C",
    "DEVANAGARI": "N",
    "GREEK": "G",
    "HANGUL": "K",
    "HEBREW": "H",
    "HIRAGANA": "J",
    "KATAKANA": "Q",
    "LATIN": "L",
    "THAI": "T",
}

# Street types follow the name in English, are suffixes in German, and otherwise precede the name.
_STREET_TYPES_ENGLISH = "street|avenue|ave|road|rd|lane|boulevard|blvd|drive"
_STREET_SUFFIXES_GERMAN = "straße|strasse|weg|platz|gasse|allee"
_STREET_TYPES_FRENCH = "rue|avenue|boulevard|impasse|chemin"
_STREET_TYPES_SPANISH = "calle|avenida|plaza|paseo"
_STREET_PARTICLES = "de[ ]la|del|des|de|du"
_STREET_NAME = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}"
_STREET_WORDS = re.compile(
    rf"((?:\b(?:{_STREET_TYPES_ENGLISH}|{_STREET_TYPES_FRENCH}|{_STREET_TYPES_SPANISH}|{_STREET_PARTICLES})|{_STREET_SUFFIXES_GERMAN})\b)"
)

SECRET_SEPARATORS = "[-_]"
_SECRET_KEYWORDS = ("passw", "secret", "token", "api_key", "api-key", "apikey")
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_YEAR = r"(?:19|20)[0-9]{2}"
_COUNTRY_CODE = r"\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})"

# Each named group captures the span to replace; country codes and key prefixes are preserved.
_STRUCTURED_PII_PATTERN = re.compile(
    rf"""
      (?<![\w.%+-]) (?P<email> [\w.%+-]+ @ (?:[\w-]{{1,63}}\.){{1,8}} [^\W\d_]{{2,24}} )
    | (?<![^\W_]) (?:
        (?i: passw(?:or)?d | secret(?:_access)?(?:_key)? | token | api[_-]?key ) ["']?
            (?: [ ]?=[ ]?["']? | :[ ]?["'] | :[ ]?(?=[^\s"']{{0,64}}[0-9]) )
            (?P<secret> [^\s"']{{6,}} )
      | (?: (?i:A[KS]IA)(?=[A-Z0-9]{{16}}\b) | (?:gh[pousr]_|sk-|xox[abp]-)(?=[\w-]{{20}}) )
            (?P<access_key> [\w-]+ )
      | (?P<iban> [A-Z]{{2}}[0-9]{{2}} (?:[ ]?[A-Z0-9]{{4}}){{2,7}} (?:[ ]?[A-Z0-9]{{1,3}})? ) \b
      | (?<![0-9]\.) (?P<ipv4> (?:{_OCTET}\.){{3}} {_OCTET} ) (?!\w|\.[0-9])
      | (?<!:) (?P<ipv6> [0-9A-Fa-f]{{1,4}} (?:::?[0-9A-Fa-f]{{1,4}}){{2,7}} ) \b
      | (?:{_COUNTRY_CODE})?
            (?P<phone> (?:\([0-9]{{3}}\)[ ]?|[0-9]{{3}}[.-]) [0-9]{{3}}[ .-][0-9]{{4}}
                | [0-9]{{3}}[ ][0-9]{{3}}[ -][0-9]{{4}} (?![ ][0-9]) ) \b
      | {_COUNTRY_CODE} (?P<phone_abroad> (?:\([0-9]{{1,4}}\)|[0-9]) (?:[ .-]?[0-9]){{5,11}} ) \b
      | (?P<national_id> [0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}} ) \b
      | (?<![0-9]\.) (?P<card> [0-9]{{14,19}} | [0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}
            | 3[47][0-9]{{2}}[ -][0-9]{{6}}[ -][0-9]{{5}} ) \b
      | (?i: born(?:[ ]on)? | birth(?:[ ]?date|day)? | dob | geboren(?:[ ]am)? | née?[ ]le
            | nacid[ao][ ]el ) :?[ ]
            (?P<birth_date> {_YEAR}-[0-9]{{2}}-[0-9]{{2}} | (?:[0-9]{{1,2}}[./]){{2}}{_YEAR} ) \b
      | (?<![0-9][.,:]) (?P<street>
            [1-9][0-9]{{0,4}} (?:[ ]{_STREET_NAME}){{1,2}} [ ](?=[A-Z])(?i:{_STREET_TYPES_ENGLISH})
          | [1-9][0-9]{{0,3}} ,?[ ](?i:{_STREET_TYPES_FRENCH}) (?:[ ](?:{_STREET_PARTICLES}))?
                (?:[ -]{_STREET_NAME}){{1,3}}
          | (?: {_STREET_NAME}(?:{_STREET_SUFFIXES_GERMAN})
              | (?=[A-Z])(?i:{_STREET_TYPES_SPANISH}) (?:[ ](?:{_STREET_PARTICLES}))? (?:[ ]{_STREET_NAME}){{1,3}} ,?
            ) [ ][1-9][0-9]{{0,2}}[a-h]? (?![ .:-][0-9]{{3}}|[.:][0-9])
        ) (?![\w.%+-]{{0,64}}@) \b
    )
    """,
    re.VERBOSE,
)
_KIND_ALIASES = {"phone_abroad": "phone", "access_key": "secret"}
_STRUCTURED_PII_PREFILTER = re.compile(r"[0-9@_-]")

_NAME = r"\p{Lu}(?:'\p{Lu})?\p{Ll}[\p{L}\p{M}]*+(?:-\p{Lu}[\p{L}\p{M}]++)?"
_INITIALS = r"(?:(?P<initial>\p{Lu})\.[ ]?)*+"
_NAME_PART = rf"{_INITIALS}(?!\L<titles>\b)(?P<part>{_NAME})"
_NEXT_NAME_PART = rf"[ ](?:\L<particles>[ ])*{_NAME_PART}"
_UPPERCASE_NAME = r"\p{Lu}[\p{Lu}\p{M}]++\b"
_PERSON = regex.compile(
    rf"""
    \b(?: (?P<title>\L<titles>) \.? (?:{_NEXT_NAME_PART})++
        | (?P<part>\L<given>) (?:{_NEXT_NAME_PART})++
        | (?i:\L<cues>) \s{{1,2}} {_NAME_PART} (?:{_NEXT_NAME_PART})*+
        | (?P<family>{_NAME}) ,[ ] (?P<part>\L<given>) \b(?![ ]\p{{L}}{{2}})
        | (?<!\p{{Lu}}{{2}}\W{{1,2}}) (?P<part>\L<shouted>) [ ]{_INITIALS} (?P<part>{_UPPERCASE_NAME})
            (?:[ ](?P<part>{_UPPERCASE_NAME})){{0,2}}+ (?!\W{{1,2}}\p{{Lu}}{{2}})
    )""",
    regex.VERBOSE,
    titles=list(TITLES),
    given=[name.title() for name in GENDERS],
    shouted=[name.upper() for name in GENDERS],
    cues=NAME_CUES,
    particles=PARTICLES,
)
_HAN_PERSON = regex.compile(
    r"(?<=\L<cues> ?)\p{Han}{2,4}(?!\p{Han})|(?<!\p{Han})\p{Han}{2,4}(?=\L<titles>)",
    cues=HAN_CUES,
    titles=HAN_TITLES,
)
_NAME_START_WORDS = frozenset(
    [*TITLES, *map(str.title, GENDERS), *map(str.upper, GENDERS)]
)
_CAPITALISED = re.compile(r"[A-ZΆ-ΩА-Я]\w+")
_ANY_NAME = regex.compile(r"\b\p{Lu}(?:'\p{Lu})?[\p{L}\p{M}]+(?:-\p{Lu}[\p{L}\p{M}]+)?")


class Mention(NamedTuple):
    """An occurrence of an entity in a text. `value` is normalised across formatting variants."""

    start: int
    end: int
    kind: str
    value: str
    shape: str


def find_mentions(text: str) -> list[Mention]:
    """Return non-overlapping mentions in text order, preferring the earliest, then the longest."""
    mentions, last_end = [], 0
    for mention in sorted(
        [*_find_structured_mentions(text), *_find_name_mentions(text)],
        key=lambda m: (m.start, -m.end),
    ):
        if mention.start >= last_end:
            mentions.append(mention)
            last_end = mention.end
    return mentions


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def parse_date_fields(date_str: str) -> dict[str, str]:
    """Split a date into year, month and day strings. Ambiguous slash dates are month-first."""
    numbers = re.findall("[0-9]+", date_str)
    if "-" in date_str:
        return dict(zip(("year", "month", "day"), numbers))
    if "." in date_str or int(numbers[0]) > 12:
        return dict(zip(("day", "month", "year"), numbers))
    return dict(zip(("month", "day", "year"), numbers))


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    lower_text = text.lower()
    if (
        _STRUCTURED_PII_PREFILTER.search(text)
        or "IA" in text
        or any(w in lower_text for w in _SECRET_KEYWORDS)
    ):
        for match in _STRUCTURED_PII_PATTERN.finditer(text):
            group = match.lastgroup
            kind = _KIND_ALIASES.get(group, group)
            value = match[group].lower()
            if kind in ("card", "iban", "national_id", "phone"):
                value = "".join(filter(str.isalnum, value))
            elif kind == "secret":
                value = re.sub(SECRET_SEPARATORS, "", value)
            elif kind == "birth_date":
                value = "{year}-{month:0>2}-{day:0>2}".format(
                    **parse_date_fields(value)
                )
            if shape := _infer_shape(kind, value):
                yield Mention(*match.span(group), kind, value, shape)


def _infer_shape(kind: str, value: str) -> str | None:
    """Return the value's shape with identifying content masked, or None for a false positive."""
    if kind == "email":
        address, _, tld = value.rpartition(".")
        return (
            f"{_mask_alphanumerics(address)}.{tld}"
            if any(map(str.isalnum, address))
            else None
        )
    if kind == "card":
        is_valid = luhn_checksum(value) == 0
        prefix_len = 2 if len(value) == 15 else 1
        shape = (
            value[:prefix_len]
            + _mask_alphanumerics(value[prefix_len:-1])
            + ("V" if is_valid else "W")
        )
        return shape if is_valid or len(value) == 16 else None
    if kind == "iban":
        return (
            value[:2] + _mask_alphanumerics(value[2:])
            if iban_remainder(value) == 1
            else None
        )
    if kind == "street":
        parts = _STREET_WORDS.split(value)
        return "".join(
            part if i % 2 else _phonetic_shape(part) for i, part in enumerate(parts)
        )
    try:
        if kind == "birth_date":
            return "late" if date.fromisoformat(value).day > 12 else "early"
        if kind == "ipv6":
            ipaddress.IPv6Address(value)
    except ValueError:
        return None
    if (
        kind == "ipv6"
        or kind == "secret"
        and re.fullmatch(r"[0-9]*[a-f][0-9a-f]*", value)
    ):
        return re.sub(r"\w", "X", value)
    return (
        re.sub(r"\W", "S", _mask_alphanumerics(value))
        if kind == "secret"
        else _mask_alphanumerics(value)
    )


def _mask_alphanumerics(value: str) -> str:
    def get_placeholder(char: str) -> str:
        return PLACEHOLDERS.get(_unicode_script(char), "L") if char.isalpha() else "D"

    return "".join(get_placeholder(char) if char.isalnum() else char for char in value)


def _phonetic_shape(value: str) -> str:
    """Return a pronounceable shape: E for a vowel, B for a consonant, P for a leading digit."""
    value = re.sub("[aeiouà-æè-ïò-öø-ü]", "E", value)
    value = re.sub("[a-zß-ÿ]", "B", value)
    return re.sub("[0-9]+", lambda match: "P".ljust(len(match[0]), "D"), value)


def _unicode_script(char: str) -> str:
    return unicodedata.name(char, "LATIN").split()[0]


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Detect names by title, cue or known given name, and yield every occurrence of their parts.

    Initials match only within a detected name. An all-caps name is not detected from its given
    name if the adjacent text is also uppercase.
    """
    if not text.isascii() and any(
        marker in text for marker in (*HAN_CUES, *HAN_TITLES)
    ):
        han_names = sorted(set(_HAN_PERSON.findall(text)), key=len, reverse=True)
        for name in re.finditer("|".join(han_names), text) if han_names else ():
            yield Mention(
                *name.span(), "name", name[0], PLACEHOLDERS["CJK"] * len(name[0])
            )
    lower_text = text.lower()
    if _NAME_START_WORDS.isdisjoint(_CAPITALISED.findall(text)):
        if not any(cue in lower_text for cue in NAME_CUES):
            return
    shapes = {}
    for person in _PERSON.finditer(text):
        parts = [
            part.lower() for part in person.captures("part") + person.captures("family")
        ]
        if (
            not NOT_NAMES.isdisjoint(parts)
            and not person["title"]
            and parts[0] not in GENDERS
        ):
            continue
        gender = GENDERS.get(parts[0]) or TITLES.get(person["title"], "any")
        for part in parts:
            shapes.setdefault(part, _name_shape(part, part == parts[-1], gender))
        for start, end in person.spans("initial"):
            yield Mention(
                start,
                end,
                "initial",
                text[start].lower(),
                _mask_alphanumerics(text[start]),
            )
    for word in _ANY_NAME.finditer(text) if shapes else ():
        if shape := shapes.get(word[0].lower()):
            yield Mention(*word.span(), "name", word[0].lower(), shape)


def _name_shape(name: str, is_last: bool, gender: str) -> str:
    script = (
        _unicode_script(name[0])
        if _unicode_script(name[0]) in ("CYRILLIC", "GREEK")
        else "LATIN"
    )
    if name in GENDERS or not is_last:
        return f"given {script} {GENDERS.get(name, gender)}"
    if script == "LATIN" or not name.endswith(
        FEMALE_SURNAME_ENDINGS + MALE_SURNAME_ENDINGS
    ):
        return f"family {script} any"
    return f"family {script} {'female' if name.endswith(FEMALE_SURNAME_ENDINGS) else 'male'}"
