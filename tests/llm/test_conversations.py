"""Tests for conversation processing. The inline chat turns are synthetic."""

from collections import Counter, defaultdict

from holdfast.llm.conversations import (
    INSTRUCTION_LIMITS,
    TEMPLATE,
    conversation_token_counts,
    extract_exchanges,
    packed_conversations,
)
from tests.llm.support import load_reference_tokenizer, with_conflicting_columns
from tests.support import data_dir, create_df, read_rows, collect_sorted_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
REFERENCE_TOKENIZER = load_reference_tokenizer()


def read_sample_exchanges(input_dir: str) -> list[tuple[int, str, str]]:
    turns = read_rows(input_dir, "conversations")
    questions = {
        (t["conv_id"], t["turn"] + 1): t["text"] for t in turns if t["role"] == "user"
    }
    answers = [turn for turn in turns if turn["role"] == "assistant"]
    return [
        (t["conv_id"], questions.get((t["conv_id"], t["turn"]), ""), t["text"])
        for t in answers
    ]


def encode_text(text: str):
    return REFERENCE_TOKENIZER.encode(text, add_special_tokens=False)


def test_pairs_each_answer_with_preceding_question(spark, any_size):
    turns = [
        (1, 0, "system", "rules"),
        *[(1, 1, "user", text) for text in ("b", "a", None)],
        *[(1, 2, "assistant", "one")] * 2,
        (1, 3, "assistant", ""),
        (1, None, "assistant", None),
        (None, 0, "user", "c"),
        (None, 1, "assistant", "two"),
        (2, 0, None, "d"),
    ]
    assert collect_sorted_tuples(
        extract_exchanges(
            with_conflicting_columns(create_df(spark, turns, TURN_SCHEMA))
        )
    ) == [
        (None, None, "two"),
        (1, None, None),
        (1, None, ""),
        *[(1, "a", "one")] * 2,
    ]
    assert extract_exchanges(create_df(spark, [], TURN_SCHEMA)).isEmpty()


def test_packs_all_tokens_and_fills_sequences_to_loss_token_limit(spark):
    input_dir = data_dir("sf0.01")
    sequences = defaultdict(list)
    totals = Counter()
    for segment in packed_conversations(spark, input_dir).collect():
        sequences[segment.sequence_id].append(segment)
        totals[segment.conv_id, "free"] += segment.length - segment.loss_tokens
        totals[segment.conv_id, "loss"] += segment.loss_tokens
    expected = Counter()
    for conv_id, question, answer in read_sample_exchanges(input_dir):
        expected[conv_id, "free"] += len(encode_text(question))
        expected[conv_id, "loss"] += len(encode_text(answer)) + 1
    assert totals == expected

    loss_token_counts = [
        sum(segment.loss_tokens for segment in segments)
        for segments in sequences.values()
    ]
    assert max(loss_token_counts) == INSTRUCTION_LIMITS.loss_tokens
    assert (
        sum(loss_token_counts)
        > 0.9 * len(loss_token_counts) * INSTRUCTION_LIMITS.loss_tokens
    )
    for segments in sequences.values():
        assert (
            len(segments) <= 16 and sum(segment.length for segment in segments) <= 2048
        )


def test_attributes_tokens_to_roles_by_text_overlap(spark):
    input_dir = data_dir("sf0.001")
    expected = Counter()
    for conv_id, question, answer in read_sample_exchanges(input_dir):
        parts = [TEMPLATE["user"], question, TEMPLATE["assistant"], answer]
        part_roles = zip(parts, (None, "user", None, "assistant"))
        char_roles = [role for part, role in part_roles for _ in part]
        for start, end in encode_text("".join(parts)).offsets:
            expected[
                conv_id, next(filter(None, char_roles[start:end]), "template")
            ] += 1
    actual = collect_sorted_tuples(conversation_token_counts(spark, input_dir))
    assert Counter({row[:2]: row[2] for row in actual}) == expected
