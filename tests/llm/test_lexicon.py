"""Tests for quotation handling in the lexicon. All insults and quotations are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import lexicon

QUOTATION_PATTERN = re.compile(
    r"""(?<!\w)"(?=\S)[^"\n]*"|(?<!\w)'(?=\S).*?'(?!\w)|[“„][^“”\n]*[”“]|‘.*?’(?!\w)|«.*?»|^>.*""",
    re.MULTILINE,
)
FILLER = "and so on " * 500


def get_hit_contexts(text: str) -> list[float]:
    return [hit.context for hit in lexicon.Lexicon({"idiot": [1.0]}).hits(text)]


@pytest.mark.parametrize(
    "form", ['"{}"', "'{}'", "“{}”", "„{}“", "‘{}’", "«{}»", "hi\n> {}\nbye"]
)
def test_long_and_short_quotations_are_downweighted_equally(form):
    short_contexts = get_hit_contexts(form.format("an idiot here"))
    assert (
        get_hit_contexts(form.format(f"{FILLER}idiot {FILLER}here"))
        == short_contexts
        < get_hit_contexts("idiot")
    )


def test_term_between_long_quotations_is_not_quoted():
    assert get_hit_contexts(f"„{FILLER}so“ idiot “{FILLER}so”") == get_hit_contexts(
        "idiot"
    )


@settings(max_examples=1000, deadline=None)
@given(st.text("\"'“„”‘’«»> \na", max_size=30))
def test_quotation_spans_match_backtracking_regex(text):
    assert lexicon.find_quotation_spans(text) == [
        match.span() for match in QUOTATION_PATTERN.finditer(text)
    ]


def test_many_unclosed_quotes_are_scanned_within_time_limit():
    start_time = time.process_time()
    assert get_hit_contexts("«a „a ‘a 'a " * 50_000 + "idiot") == get_hit_contexts(
        "idiot"
    )
    assert time.process_time() - start_time < 10
