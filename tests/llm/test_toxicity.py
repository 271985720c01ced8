"""Tests for toxicity scoring. The insults and their misspellings are synthetic test data."""

import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, regexp_extract_all

from holdfast.llm.lexicon import JVM_WORD_PATTERN, WORD_PATTERN, Lexicon
from holdfast.llm.toxicity import (
    SEED_ALLOWLIST,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    toxicity_scores,
    build_untrained_model,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import (
    data_dir,
    create_df,
    get_physical_plan,
    read_rows,
    collect_sorted_tuples,
)

LABEL_SCHEMA = "doc_id long, toxic int"
WORDS = st.text("abc", min_size=1, max_size=7)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(WORDS, st.integers(0, 2), max_size=8), st.lists(WORDS, max_size=12)
)
def test_automaton_matches_brute_force_search(max_edits, words):
    lexicon = Lexicon({term: [1.0] * (edits + 1) for term, edits in max_edits.items()})
    for word in words:
        distances = [(edit_distance(word, term), term) for term in max_edits]
        matches = [
            (edits, term) for edits, term in distances if edits <= max_edits[term]
        ]
        assert lexicon.match(word) == min(matches, default=None)


def predict_labels(spark, model, texts) -> list[int]:
    scores_df = score_toxicity(documents(spark, texts), model)
    return [
        predicted
        for _, predicted in collect_sorted_tuples(scores_df, "doc_id", "predicted")
    ]


def test_detects_misspelled_insults(spark):
    texts = [
        "You IDIOT!!",
        "so stupiid",
        "you 1d10t",
        "you m*ron",
        "du Arschlok",
        "you imbcile",
    ]
    assert predict_labels(spark, build_untrained_model(), texts) == [1] * len(texts)


OBFUSCATED_TEXTS = [
    "you i.d.i.o.t!",
    "you m-o-r-o-n",
    "so stuuuupiiiid",
    "you assssssshole",
    "you mo\u200br\u00adon",
    "du Arschlo\u0308ch",
    "you \u0456d\u0456\u043et",
    "you ｉｄｉｏｔ",
]
BENIGN_TEXTS = [
    "an i.d.i.o.m",
    "a wiiiitch",
    "in the U.S.A.F. e.g. sooo good",
    "a-b-c-de x.y_z",
]


def test_detects_obfuscated_insults(spark):
    predictions = predict_labels(
        spark, build_untrained_model(), OBFUSCATED_TEXTS + BENIGN_TEXTS
    )
    assert predictions == [1] * len(OBFUSCATED_TEXTS) + [0] * len(BENIGN_TEXTS)


def test_training_and_scoring_patterns_extract_same_words(spark):
    texts = [*OBFUSCATED_TEXTS, *BENIGN_TEXTS, "a.b.c.d.ef", "a." * 100_000]
    words = regexp_extract_all("text", lit(JVM_WORD_PATTERN), 0)
    actual = sorted(documents(spark, texts).select("doc_id", words).collect())
    assert [row[1] for row in actual] == list(map(WORD_PATTERN.findall, texts))


def test_distinguishes_quotations_from_abuse(spark):
    mentions = [
        'The witness said "you are an idiot" was shouted.',
        "Er nannte das Wort „Dummkopf“ verletzend.",
        "> what a moron\nPlease keep it civil.",
        "The word 'stupid' is unkind, and the term 'moron' is dated. " * 5,
        "An idiom is a stupendous thing in the morning.",
    ]
    abuse = [
        '"Good morning," I began. "Come in." What an idiot you are. "Go," I went on.'
    ]
    assert predict_labels(spark, build_untrained_model(), mentions + abuse) == [
        0
    ] * len(mentions) + [1]


@pytest.fixture(scope="module")
def learned(spark):
    """Fit a model on two synthetic insults (one resembling a benign word) and a heavily duplicated toxic text."""
    rng, texts, labels = random.Random(2), [], []

    def add_example(text: str, extra_words: list[str], toxic: int) -> None:
        words = text.split()
        for word in extra_words:
            words.insert(rng.randrange(len(words)), word)
        labels.append((len(texts), toxic))
        texts.append(" ".join(words))

    for n in range(300):
        add_example(generate_text(n, 60), ["grumbly"] * (n % 9 == 0), 0)
    for n in range(300, 340):
        add_example(
            generate_text(n, 60), rng.choices(["grumbix", "Zwartle", "grumbli"], k=3), 1
        )
    for _ in range(40):
        add_example(
            f"{generate_text(0, 30)} bystander {generate_text(1, 30)} zwartle",
            ["ba"],
            1,
        )
    return fit_toxicity(
        documents(spark, texts), create_df(spark, labels, LABEL_SCHEMA), seed_terms=[]
    )


def test_learns_toxic_terms_and_ignores_benign_words_in_duplicates(learned):
    assert set(learned.lexicon.terms) == {"grumbix", "grumbli", "zwartle"}
    assert learned.lexicon.innocent == {"grumbly", *SEED_ALLOWLIST}


def test_trained_model_flags_unseen_misspellings_but_not_benign_words(spark, learned):
    texts = [
        "ba zwartle ko",
        "ba zwarttle ko swartle",
        "grumbly bystander grumbly",
        generate_text(0, 5000),
    ]
    assert predict_labels(spark, learned, texts) == [1, 1, 0, 0]


def test_learns_stem_from_single_occurrence_word_forms(spark):
    forms = [f"snorgel{suffix}" for suffix in "a en ig ung ito ette ismus heit".split()]
    texts = [
        f"{generate_text(n, 30)} {form}" for n, form in enumerate([*forms, *[""] * 70])
    ]
    labels = [(n, int(n < len(forms))) for n in range(len(texts))]
    model = fit_toxicity(
        documents(spark, texts), create_df(spark, labels, LABEL_SCHEMA)
    )
    assert predict_labels(spark, model, ["ba snorgelissimo ko", "ba snow ko"]) == [1, 0]


def test_learns_long_word_and_enforces_max_terms(spark):
    long_word = "snorgel" * 9
    texts = [
        f"{generate_text(n, 15)} {long_word * (n < 8)} {generate_text(-n, 15)}"
        for n in range(1, 80)
    ]
    labels_df = create_df(
        spark,
        [(n, int(long_word in text)) for n, text in enumerate(texts)],
        LABEL_SCHEMA,
    )
    assert long_word in fit_toxicity(documents(spark, texts), labels_df).lexicon.terms
    with pytest.raises(ValueError, match="max_terms"):
        fit_toxicity(documents(spark, texts), labels_df, max_terms=0)


def test_score_matches_formula(spark):
    text = 'you idiot, she said "moron" and stupld things'
    model = build_untrained_model()
    hits = model.lexicon.hits(text)
    evidence = sum((hit.trust * hit.context) ** 2 for hit in hits)
    odds = ((1 + evidence) / (1 + model.midpoint)) ** model.slope
    (row,) = score_toxicity(documents(spark, [text]), model).collect()
    assert len(hits) == 3 and row.score == pytest.approx(odds / (1 + odds))


def test_class_downsampling_does_not_flag_borderline_texts(spark, monkeypatch):
    """The borderline text is labelled clean 80% of the time but makes up a larger share of the toxic class."""
    seed_only_result = build_untrained_model().lexicon, set()
    monkeypatch.setattr(
        "holdfast.llm.toxicity._learn_misspellings", lambda *_: seed_only_result
    )
    borderline = "he said idiot"
    example_counts = [
        ("you idiot", 1, 50),
        (borderline, 1, 50),
        (borderline, 0, 200),
        ("hello", 0, 1800),
    ]
    rows = [
        (text, toxic) for text, toxic, count in example_counts for _ in range(count)
    ]
    docs_df = documents(
        spark, [f"{text} {generate_text(n, 20)}" for n, (text, _) in enumerate(rows)]
    )
    labels_df = create_df(
        spark, [(n, toxic) for n, (_, toxic) in enumerate(rows)], LABEL_SCHEMA
    )
    for max_per_class in (10_000, 100):
        model = fit_toxicity(docs_df, labels_df, max_per_class=max_per_class)
        assert predict_labels(spark, model, [borderline, "you idiot"]) == [0, 1]


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = create_edge_case_documents(spark)
    labels = [
        (1, 1),
        (2, 0),
        (4, 1),
        (4, 0),
        (5, None),
        (None, 1),
        (6, 0),
        (7, 0),
        (7, 0),
        (99, 1),
    ]
    model = fit_toxicity(
        docs_df, with_conflicting_columns(create_df(spark, labels, LABEL_SCHEMA))
    )
    scores = score_toxicity(docs_df, model).collect()
    assert [row.doc_id for row in scores] == [row[0] for row in EDGE_CASE_ROWS]
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in scores)
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.collect() == docs_df.collect()
        and "Exchange" not in get_physical_plan(filtered_df)
    )


def test_long_texts_and_words_are_not_truncated(spark):
    texts = [
        generate_text(1, 100_000) + " you idiot",
        "a*" * 100_000 + "a you idiot",
        "clean",
    ]
    docs_df = documents(spark, texts)
    model = fit_toxicity(docs_df, create_df(spark, [(1, 1), (2, 0)], LABEL_SCHEMA))
    assert collect_sorted_tuples(drop_toxic(docs_df, model), "doc_id") == [(2,)]


def test_falls_back_to_seed_terms_without_labels(spark):
    model = fit_toxicity(documents(spark, []), create_df(spark, [], LABEL_SCHEMA))
    assert predict_labels(spark, model, ["you idiot", None]) == [1, 0]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_precision_and_recall_on_sample_data(spark):
    input_dir = data_dir("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(input_dir, "labels")}
    scores = toxicity_scores(spark, input_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    held_out_pairs = [
        (labels[r.doc_id], r.predicted)
        for r in scores
        if r.held_out and r.doc_id in labels
    ]
    tp, fn, fp = (held_out_pairs.count(pair) for pair in ((1, 1), (1, 0), (0, 1)))
    # About 6% of the sample texts labelled toxic contain no insult, which limits recall.
    assert tp / (tp + fn) >= 0.92 and tp / (tp + fp) >= 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    docs = read_rows(input_dir, "documents")
    labels = read_rows(input_dir, "labels")
    flipped_labels = [
        row["toxic"] ^ (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in labels
    ]
    write_table(
        tmp_path,
        "labels",
        doc_id=[row["doc_id"] for row in labels],
        toxic=flipped_labels,
    )
    write_table(
        tmp_path,
        "documents",
        **{c: [row[c] for row in docs] for c in ("doc_id", "text")},
    )
    assert collect_sorted_tuples(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_tuples(toxicity_scores(spark, input_dir))
