import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.packing import (
    DOCUMENT_LIMITS,
    Limits,
    Piece,
    pack_examples,
    pack_sequences,
    packed_documents,
    explode_sequence_pieces,
)
from holdfast.llm.tokenizer import Tokenizer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    load_reference_tokenizer,
    create_edge_case_documents,
    generate_text,
)
from tests.support import data_dir, create_df, get_physical_plan, read_rows

TOKENIZER = Tokenizer()
LIBRARY = load_reference_tokenizer()
SIZES = st.integers(1, 40)


def make_examples(*sizes: tuple[int, int]) -> list[Piece]:
    """Build examples from (prompt, answer) token counts."""
    return [
        Piece(i, 0, prompt_len + answer_len, answer_len)
        for i, (prompt_len, answer_len) in enumerate(sizes)
    ]


def get_token_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 40), SIZES), max_size=25),
    st.builds(Limits, SIZES, st.integers(1, 5), SIZES, st.none() | st.integers(1, 5)),
)
def test_every_token_is_packed_once_within_all_limits(sizes, limits):
    spans = defaultdict(list)
    for sequence in pack_examples(make_examples(*sizes), limits):
        assert 0 < len(sequence) <= limits.segments
        assert sum(piece.length for piece in sequence) <= limits.tokens
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
        for example_id, start, length, loss_tokens in sequence:
            spans[example_id].append(range(start, start + length))
            assert loss_tokens == sum(
                position >= sizes[example_id][0] for position in spans[example_id][-1]
            )
    for example_id, (prompt_len, answer_len) in enumerate(sizes):
        assert sorted(p for span in spans[example_id] for p in span) == list(
            range(prompt_len + answer_len)
        )
        fits = (
            prompt_len + answer_len <= limits.tokens
            and answer_len <= limits.loss_tokens
        )
        assert len(spans[example_id]) == 1 or limits.fill_from or not fits


def test_dot_product_heuristic_balances_loss_tokens_across_sequences():
    # Longest-first packing would pair the short answers and need a sequence per long answer.
    short_answer, long_answer = (48, 2), (10, 38)
    sequences = pack_examples(
        make_examples(short_answer, short_answer, long_answer, long_answer),
        Limits(100, 4, 40),
    )
    assert [[piece.example for piece in sequence] for sequence in sequences] == [
        [2, 0],
        [3, 1],
    ]


def test_equal_length_examples_are_split_to_fill_remaining_capacity():
    assert len(list(pack_examples(make_examples(*[(0, 600)] * 100), Limits()))) == 100
    assert (
        len(list(pack_examples(make_examples(*[(0, 600)] * 100), DOCUMENT_LIMITS)))
        == 59
    )


def test_instruction_data_round_trips_with_loss_token_counts(spark):
    # Synthetic prompts and answers.
    rows = [
        (i, generate_text(-i, i % 11) or None, generate_text(i, 1 + i % 7))
        for i in range(3000)
    ]
    turns = create_df(
        spark, rows, "doc_id long, question string, text string"
    ).coalesce(1)
    sequences = pack_sequences(
        turns, TOKENIZER, Limits(128, 5, 64), "question", end_id=50256
    )
    assert "Exchange" not in get_physical_plan(sequences)

    unpacked, packed = {}, sequences.collect()
    for _, ids, pieces in packed:
        ids = np.frombuffer(ids, "<u4").tolist()
        assert (
            len(ids) <= 128
            and len(pieces) <= 5
            and sum(p.loss_tokens for p in pieces) <= 64
        )
        unpacked |= {
            p.doc_id: (ids[p.offset : p.offset + p.length], p.loss_tokens)
            for p in pieces
        }
    assert unpacked == {
        i: (
            [*get_token_ids(prompt), *get_token_ids(answer), 50256],
            len(get_token_ids(answer)) + 1,
        )
        for i, prompt, answer in rows
    }
    total_demand = np.array(
        [(len(ids), 1, loss_tokens) for ids, loss_tokens in unpacked.values()]
    ).sum(axis=0)
    assert len(packed) < 1.15 * max(total_demand / (128, 5, 64))


def test_edge_case_rows_round_trip(spark):
    pieces = explode_sequence_pieces(
        pack_sequences(create_edge_case_documents(spark), TOKENIZER, DOCUMENT_LIMITS)
    )
    unpacked = defaultdict(tuple)
    for piece in sorted(pieces.collect(), key=lambda piece: piece.start):
        unpacked[piece.example_id, piece.doc_id] += tuple(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert Counter((doc_id, ids) for (_, doc_id), ids in unpacked.items()) == Counter(
        (doc_id, (*get_token_ids(text), 0)) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert pack_sequences(documents(spark, []), TOKENIZER).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        Limits(segments=0)


def test_duplicate_documents_never_share_a_sequence(spark):
    rows = [(i, generate_text(i, 5 + i)) for i in range(60)] * 3
    docs = create_df(spark, rows, "doc_id long, text string").coalesce(1)
    sequences = pack_sequences(docs, TOKENIZER).select("pieces.doc_id").collect()
    assert (
        sum(len(set(doc_ids)) for (doc_ids,) in sequences)
        == len(rows)
        > 5 * len(sequences)
    )


def test_packing_is_independent_of_row_order_within_a_partition(spark):
    rows = [(i, generate_text(i, 40 + i % 3)) for i in range(100)]
    forward, backward = (
        pack_sequences(
            create_df(spark, input_rows, "doc_id long, text string").coalesce(1),
            TOKENIZER,
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward.collect() == backward.collect()


def test_sample_data_is_packed_without_gaps_and_with_little_padding(spark):
    folder = data_dir("sf0.01")
    ids_by_doc = {
        row["doc_id"]: [*get_token_ids(row["text"]), 0]
        for row in read_rows(folder, "documents")
    }
    pieces = packed_documents(spark, folder).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        doc_lengths[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids, "<u4")[piece.start :][: piece.length]
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.995 * 1024 * len(sequence_lengths)


@pytest.mark.parametrize("seed", range(5))
def test_packing_matches_reference_dot_product_packer(seed):
    capacity = (100, 6, 70)
    rng = np.random.default_rng(seed)
    examples = make_examples(*rng.integers(1, 30, size=(80, 2)).tolist())
    pending = {piece: (piece.length, 1, piece.loss_tokens) for piece in examples}
    resource_weights = [
        sum(demand) / limit for demand, limit in zip(zip(*pending.values()), capacity)
    ]

    def compute_dot_product(piece: Piece) -> float:
        terms = zip(resource_weights, pending[piece], remaining, capacity)
        return sum(
            weight * (demand / limit) * (available / limit)
            for weight, demand, available, limit in terms
        )

    expected = []
    while pending:
        expected.append([])
        remaining = capacity
        while candidates := [
            p for p in pending if all(d <= r for d, r in zip(pending[p], remaining))
        ]:
            expected[-1].append(best := max(candidates, key=compute_dot_product))
            remaining = [
                available - demand
                for available, demand in zip(remaining, pending.pop(best))
            ]
    assert list(pack_examples(examples, Limits(*capacity))) == expected
