"""Fuzzy matching of lexicon terms in text, with a context score for each match."""

import math
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

# Combining diacritics and invisible characters.
_ZERO_WIDTH_CHARS = r"\u00ad\u0300-\u036f\u200b-\u200d\u2060\ufeff"

# Match s.e.p.a.r.a.t.e.d letters, or alphanumerics with optional obfuscation characters.
# JVM_WORD_PATTERN is the Java regex version.
WORD_PATTERN = re.compile(
    rf"[^\W_](?:(?:[._-][^\W_]){{3,}}(?![^\W_])|[^\W_]*(?:[*@${_ZERO_WIDTH_CHARS}]+[^\W_]+)*)"
)
JVM_WORD_PATTERN = (
    r"[\p{L}\p{N}](?:(?:[._-][\p{L}\p{N}](?![\p{L}\p{N}])){3,}+"
    rf"|[\p{{L}}\p{{N}}]*+(?:[*@${_ZERO_WIDTH_CHARS}]++[\p{{L}}\p{{N}}]++)*+)"
)
FILLER_PATTERN = re.compile(rf"[-._{_ZERO_WIDTH_CHARS}]")
REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")

# A term ending in this character is a stem and matches any suffix.
SUFFIX_WILDCARD = "-"

# Leetspeak characters and Cyrillic and Greek homoglyphs that match a Latin letter at no edit cost.
LOOKALIKES = {
    **{"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"},
    **{
        "а": "a",
        "е": "e",
        "о": "o",
        "р": "p",
        "с": "c",
        "у": "y",
        "х": "x",
        "ѕ": "s",
        "і": "i",
    },
    **{"α": "a", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "υ": "u"},
}

# Context words that indicate how a term is used, in English, German, French and Spanish.
REPORTING_WORDS = frozenset("""
    said says wrote writes called calling quoted quote reported shouted word term slur insult
    sagte schrieb nannte wort begriff beleidigung dit écrit traité mot terme insulte
    dijo escribió llamó palabra término insulto
    """.split())
NEGATION_WORDS = frozenset(
    "not never isn aren nicht kein keine pas jamais nunca".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein tu toi vous tú eres usted".split()
)

OPENING_QUOTE_PATTERN = re.compile(r"""(?<!\w)["'](?=\S)|[“„‘«]|^>""", re.MULTILINE)
_QUOTE_PAIRS = {
    '"': '"',
    "'": r"'(?!\w)",
    "“": "[”“]",
    "„": "[”“]",
    "‘": r"’(?!\w)",
    "«": "»",
    ">": "$",
}
# For each opening quote, match its closing quote or fall back to the end of the line.
CLOSING_QUOTE_PATTERNS = {
    mark: re.compile(f"({closing})|$", re.MULTILINE)
    for mark, closing in _QUOTE_PAIRS.items()
}

# Size of the context window on each side of a term.
WINDOW_CHARACTERS = 160
WINDOW_WORDS = 6
MAX_CACHE_SIZE = 100_000


class Hit(NamedTuple):
    """A word matching a term. `trust` is the match confidence; `context` the abuse probability."""

    word: str
    term: str
    edits: int
    trust: float
    context: float


class _TrieNode:
    """A trie node. `reach` is the maximum edit distance allowed by any term in its subtree."""

    def __init__(self):
        self.children: dict[str, _TrieNode] = {}
        self.term = ""
        self.reach = 0


AutomatonState = frozenset[tuple[_TrieNode, int]]


class Lexicon:
    """A fuzzy term matcher with an allowlist of words that never match.

    `terms` maps each term to its match confidence at edit distance 0, 1, and so on.

    A word's Levenshtein automaton is intersected with the trie of all terms. Each state is the set
    of reachable trie nodes with their minimum edit distances. A state depends only on the prefix
    consumed so far, so transitions are cached and shared between words, and most words are
    rejected after three or four lookups.
    """

    def __init__(
        self, terms: Mapping[str, Sequence[float]], allowlist: Iterable[str] = ()
    ):
        self.terms = dict(terms)
        self.innocent = frozenset(allowlist)
        root = _TrieNode()
        for term, confidences in self.terms.items():
            path = [root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            path[-1].term = term
            for node in path:
                node.reach = max(node.reach, len(confidences) - 1)
        self._start = _expand_deletions([(root, 0)])
        self._steps: dict[tuple[AutomatonState, str], AutomatonState] = {}
        self._states: dict[AutomatonState, AutomatonState] = {}
        self._harmless: set[str] = set()

    def __reduce__(self):
        return Lexicon, (self.terms, self.innocent)

    def read(self, word: str) -> tuple[int, str] | None:
        """Match the word, retrying with runs of 3+ equal characters collapsed to two, then one."""
        result = self.match(word)
        if result or word in self.innocent or not REPEATED_CHAR_PATTERN.search(word):
            return result
        return self.match(REPEATED_CHAR_PATTERN.sub(r"\1\1", word)) or self.match(
            REPEATED_CHAR_PATTERN.sub(r"\1", word)
        )

    def match(self, word: str) -> tuple[int, str] | None:
        """Return (edits, term) for the highest-confidence match, or None if there is no match.

        Ties are broken by edit distance, then alphabetically.
        """
        state = self._start
        for char in word:
            cached = self._steps.get((state, char))
            state = self._step(state, char) if cached is None else cached
            if not state:
                return None
        if not self.innocent.isdisjoint((word, FILLER_PATTERN.sub("", word))):
            return None
        candidates = [(edits, node.term) for node, edits in state if node.term]
        allowed = sorted(
            (edits, term) for edits, term in candidates if edits < len(self.terms[term])
        )
        return max(
            allowed, key=lambda match: self.terms[match[1]][match[0]], default=None
        )

    def hits(self, text: str) -> list[Hit]:
        """Return all matches in text order."""
        text = text.lower()
        uncached = set(text.split()) - self._harmless
        words = WORD_PATTERN.findall(" ".join(uncached))
        matches = {word: match for word in words if (match := self.read(word))}
        if not matches:
            if len(self._harmless) < MAX_CACHE_SIZE:
                self._harmless |= uncached
            return []
        hits, quote_spans = [], find_quotation_spans(text)
        for word in WORD_PATTERN.finditer(text):
            if word[0] in matches:
                edits, term = matches[word[0]]
                context = context_score(text, *word.span(), quote_spans)
                hits.append(Hit(word[0], term, edits, self.terms[term][edits], context))
        return hits

    def _step(self, state: AutomatonState, char: str) -> AutomatonState:
        if FILLER_PATTERN.match(char):
            return state
        variants = (
            char,
            LOOKALIKES.get(char),
            unicodedata.normalize("NFKC", char).lower(),
        )
        inserted = [
            (node, edits + (not node.term.endswith(SUFFIX_WILDCARD)))
            for node, edits in state
        ]
        advanced = [
            (child, edits + (label not in variants))
            for node, edits in state
            for label, child in node.children.items()
        ]
        if len(self._steps) >= MAX_CACHE_SIZE:
            self._steps.clear()
            self._states.clear()
        next_state = _expand_deletions(inserted + advanced)
        next_state = self._steps[state, char] = self._states.setdefault(
            next_state, next_state
        )
        return next_state


def _expand_deletions(candidates: list[tuple[_TrieNode, int]]) -> AutomatonState:
    """Return the candidates within the edit limit, plus all nodes reachable through deletions."""
    min_edits: dict[_TrieNode, int] = {}
    while candidates:
        node, edits = candidates.pop()
        if edits < min_edits.get(node, node.reach + 1):
            min_edits[node] = edits
            for label, child in node.children.items():
                candidates.append((child, edits + (label != SUFFIX_WILDCARD)))
    return frozenset(min_edits.items())


def find_quotation_spans(text: str) -> list[tuple[int, int]]:
    """Return the (start, end) spans of `>` lines and of quotations closed on the same line.

    An unclosed quote mark is skipped for the rest of its line to keep the scan linear.
    """
    spans, unclosed_until, pos = [], {}, 0
    while opening := OPENING_QUOTE_PATTERN.search(text, pos):
        mark, pos = opening[0], opening.end()
        if pos > unclosed_until.get(mark, 0):
            closing = CLOSING_QUOTE_PATTERNS[mark].search(text, pos)
            if closing[1] is None:
                unclosed_until[mark] = closing.end()
            else:
                pos = closing.end()
                spans.append((opening.start(), pos))
    return spans


def context_score(
    text: str, start: int, end: int, quote_spans: Sequence[tuple[int, int]]
) -> float:
    """Estimate the probability that the term at `text[start:end]` is abuse rather than a mention.

    `text` must be lowercased. The baseline score is 0.92. Being inside one of `quote_spans`,
    reporting words and negation lower it; second-person words raise it if the term is unquoted.
    """
    window_start = max(start - WINDOW_CHARACTERS, 0)
    window_end = end + WINDOW_CHARACTERS
    preceding_words = WORD_PATTERN.findall(text, window_start, start)[-WINDOW_WORDS:]
    context_words = (
        preceding_words + WORD_PATTERN.findall(text, end, window_end)[:WINDOW_WORDS]
    )
    span_index = bisect_left(quote_spans, (start,))
    is_quoted = span_index > 0 and start < quote_spans[span_index - 1][1]
    log_odds = (
        2.5
        - 3.0 * is_quoted
        - 2.0 * (not REPORTING_WORDS.isdisjoint(context_words))
        - 2.0 * (not NEGATION_WORDS.isdisjoint(preceding_words[-3:]))
        + 1.5 * (not is_quoted and not SECOND_PERSON_WORDS.isdisjoint(context_words))
    )
    return 1 / (1 + math.exp(-log_odds))
