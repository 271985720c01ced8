"""Tests for the corpus pipeline. The insults and the email address are synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from holdfast.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    load_reference_tokenizer,
    create_edge_case_documents,
    generate_text,
    write_table,
)

pytestmark = pytest.mark.filterwarnings("ignore:Set spark")

STAGES = dict(corpus_pipeline.STAGES)
TEXTS = [
    generate_text(0, 1500),
    generate_text(0, 1500).upper(),
    generate_text(0, 1500) + " ba",
    f"{generate_text(3, 50)} you stupid idiot {generate_text(-3, 50)}",
    f"{generate_text(4, 99)} ann.lee@example.org",
    *[generate_text(i, 100) for i in range(5, 45)],
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a corpus with sources a and b (1,600 and 4,000 words after cleaning) to mix 5:2."""
    path = tmp_path_factory.mktemp("corpus")
    write_table(path, "labels", doc_id=[3, 5, 6, 7], toxic=[1, 0, 0, 0])
    return write_table(
        path,
        "documents",
        doc_id=range(len(TEXTS)),
        text=TEXTS,
        lang=["en"] * len(TEXTS),
        source=["a"] * 5 + ["b"] * 40,
        n_chars=list(map(len, TEXTS)),
    )


def test_packed_sequences_reflect_every_stage(spark, folder):
    ids_by_example = defaultdict(list)
    for piece in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        ids_by_example[piece.doc_id, piece.example_id] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
    copy_counts = Counter(doc_id for doc_id, _ in ids_by_example)
    assert not copy_counts.keys() & {1, 2, 3} and {copy_counts[0], copy_counts[4]} <= {
        2,
        3,
    }
    assert [count for doc_id, count in copy_counts.items() if doc_id > 4] == [1] * 16

    decode = load_reference_tokenizer().decode
    for (doc_id, _), token_ids in ids_by_example.items():
        text = decode(token_ids[:-1])
        if doc_id == 4:
            assert (
                text.startswith(generate_text(4, 99))
                and "@" in text
                and "ann.lee" not in text
            )
        else:
            assert text == TEXTS[doc_id]


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", []),
        ("near_duplicates", [2, 3, 8]),
        ("pii", []),
        ("mixing", [1, 2, 3]),
    ],
)
def test_stage_returns_document_schema_for_edge_case_rows(spark, folder, name, dropped):
    result = STAGES[name](spark, create_edge_case_documents(spark), folder)
    assert result.dtypes == documents(spark, []).select(DOCUMENT_COLUMNS).dtypes
    assert {row.doc_id for row in result.collect()} == {
        row[0] for row in EDGE_CASE_ROWS
    } - set(dropped)


def test_packing_preserves_all_edge_case_rows(spark, folder):
    pieces = (
        STAGES["packing"](spark, create_edge_case_documents(spark), folder)
        .filter("start = 0")
        .collect()
    )
    assert Counter(piece.doc_id for piece in pieces) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, folder, name):
    assert STAGES[name](spark, documents(spark, []), folder).isEmpty()
