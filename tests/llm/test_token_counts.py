import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.llm.token_counts import (
    LINE_PATTERN,
    ATTRIBUTION_RULES,
    SENTENCE_PATTERN,
    attribute_tokens,
    render_fields,
    sentence_token_counts,
    split_sections,
)
from holdfast.llm.tokenizer import Tokenizer, default_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    load_reference_tokenizer,
    create_edge_case_documents,
)
from tests.support import data_dir, create_df, read_rows, collect_sorted_tuples

TOKENIZER = Tokenizer()
LIBRARY = load_reference_tokenizer()
FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "'s",
    "'LL",
    "<|endoftext|>",
    "é",
    "😀",
    "42",
]
SECTIONED_DOCUMENT_SCHEMA = "doc_id long, text string, parts array<struct<name: string, start: int, length: int>>"


def assert_same_tokens(tokenizer: Tokenizer, reference_tokenizer, text: str) -> None:
    expected = reference_tokenizer.encode(text, add_special_tokens=False)
    assert tokenizer.ids(text).tolist() == expected.ids
    assert list(zip(*tokenizer.spans(text))) == expected.offsets


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map("".join))
def test_ids_and_offsets_match_reference_tokenizer(text):
    assert_same_tokens(TOKENIZER, LIBRARY, text)


def test_tokenizes_long_whitespace_run():
    assert_same_tokens(TOKENIZER, LIBRARY, " " * 1_100_000 + "end")


def test_word_bpe_tokenizer_matches_reference():
    filename = "word_bpe_49k.json"
    tokenizer = Tokenizer(str(default_tokenizer_path().with_name(filename)))
    for text in ("", "Grüße,  big WORLD!"):
        assert_same_tokens(tokenizer, load_reference_tokenizer(filename), text)


def brute_force_token_counts(text: str, sections: list[tuple], rule: str) -> Counter:
    section_by_position = {}
    for section_no, (_, start, length) in sorted(
        enumerate(sections), key=lambda s: max(s[1][1], 0)
    ):
        for position in range(start, start + length):
            section_by_position.setdefault(position, section_no)
    counts = Counter()
    for start, end in LIBRARY.encode(text, add_special_tokens=False).offsets:
        overlaps = Counter(
            section_by_position[position]
            for position in range(start, end)
            if position in section_by_position
        )
        if not overlaps:
            counts[None] += 1
        elif rule == "proportional":
            counts.update(
                {
                    section_no: size / overlaps.total()
                    for section_no, size in overlaps.items()
                }
            )
        else:
            section_by_rule = {
                "majority": max(overlaps, key=overlaps.get),
                "first": [*overlaps][0],
                "last": [*overlaps][-1],
            }
            counts[section_by_rule[rule]] += 1
    return counts


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_sections_with_overlaps_and_gaps_match_brute_force(spark, rule):
    rng, rows, expected = random.Random(1), [], {}
    for doc_id in range(150):
        text = " ".join(
            rng.choices(["information", "über", "the", "😀😀", "understanding"], k=6)
        )
        sections = [
            ("s", rng.randint(-3, 60), rng.randint(0, 9)) for _ in range(doc_id % 13)
        ]
        rows.append((doc_id, text, sections))
        expected |= {
            (doc_id, k): n
            for k, n in brute_force_token_counts(text, sections, rule).items()
        }
    counts_df = attribute_tokens(
        create_df(spark, rows, SECTIONED_DOCUMENT_SCHEMA), col("parts"), TOKENIZER, rule
    )
    actual = {
        (r.doc_id, r.section_no): r.tokens for r in counts_df.collect() if r.tokens
    }
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    ("rule", "tokens"),
    [
        ("majority", (3, 2)),
        ("first", (4, 1)),
        ("last", (3, 2)),
        ("proportional", (3.2, 1.8)),
    ],
)
def test_attributes_token_spanning_sentence_boundary(spark, rule, tokens):
    # The tokens are "Hello", " world", ".", " Good" and " night".
    docs_df = documents(spark, ["Hello world. Good night"])
    counts_df = attribute_tokens(
        docs_df, split_sections("text", SENTENCE_PATTERN, "s"), TOKENIZER, rule
    )
    assert collect_sorted_tuples(counts_df) == [
        (0, 0, "s", 0, 13, pytest.approx(tokens[0]), 1, 5),
        (0, 1, "s", 13, 23, pytest.approx(tokens[1]), 1, 5),
    ]


def test_counts_field_and_template_tokens_separately(spark):
    df = create_df(
        spark, [(1, "Why not", None)], "doc_id long, question string, answer string"
    )
    text, fields = render_fields({"question": "Q: ", "answer": "\nA:"})
    counts_df = attribute_tokens(df, fields, TOKENIZER, text=text)
    assert dict(collect_sorted_tuples(counts_df, "section", "tokens")) == {
        "question": 2,
        "answer": 0,
        None: 5,
    }


def test_handles_null_sections_and_bounds(spark):
    rows = [
        (1, "one two", None),
        (2, "one two", [None, ("a", None, 3), ("b", None, None)]),
    ]
    counts_df = attribute_tokens(
        create_df(spark, rows, SECTIONED_DOCUMENT_SCHEMA), col("parts"), TOKENIZER
    )
    assert collect_sorted_tuples(counts_df, "doc_id", "section_no", "tokens") == [
        (1, None, 2),
        (2, None, 1),
        (2, 0, 0),
        (2, 1, 1),
        (2, 2, 0),
    ]


def test_handles_edge_case_rows_empty_input_and_invalid_rule(spark):
    lines = split_sections("text", LINE_PATTERN, "line")
    expected = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        expected[doc_id] += len(LIBRARY.encode(text or ""))
    counts_df = attribute_tokens(create_edge_case_documents(spark), lines, TOKENIZER)
    assert dict(counts_df.groupBy("doc_id").sum("tokens").collect()) == dict(expected)
    assert attribute_tokens(documents(spark, []), lines, TOKENIZER).isEmpty()
    with pytest.raises(ValueError, match="rule"):
        attribute_tokens(documents(spark, []), lines, TOKENIZER, "nearest")


def test_sentence_token_counts_sum_to_document_total(spark):
    input_dir = data_dir("sf0.001")
    totals_df = (
        sentence_token_counts(spark, input_dir)
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum("tokens"), F.sum(col("char_end") - col("char_start")))
    )
    assert collect_sorted_tuples(totals_df) == [
        (row["doc_id"], *[len(LIBRARY.encode(row["text"]))] * 2, len(row["text"]))
        for row in read_rows(input_dir, "documents")
    ]
