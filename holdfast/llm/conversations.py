"""Sequence packing and token attribution for conversations used as instruction-tuning data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_add

from holdfast.llm.corpus import read_table
from holdfast.llm.packing import Limits, pack_sequences, explode_sequence_pieces
from holdfast.llm.token_counts import attribute_tokens, render_fields
from holdfast.llm.tokenizer import Tokenizer
from holdfast.operators.joins import lookup

# Prefix added to each role's text when an exchange is rendered.
TEMPLATE = {"user": "### Instruction:\n", "assistant": "\n\n### Response:\n"}

INSTRUCTION_LIMITS = Limits(tokens=2048, segments=16, loss_tokens=1536)


def extract_exchanges(turns: DataFrame) -> DataFrame:
    """Pair each assistant turn in `turns` (conv_id, turn, role, text) with its user prompt.

    Returns (doc_id, user, assistant), where `doc_id` is the conversation id and `user` is the text
    of the immediately preceding user turn, or the lexicographically smallest if there are several.
    `user` is null if there is no such turn, or if `conv_id` or `turn` is null. Duplicate assistant
    turns are preserved and other columns are ignored. Turns are paired with a join, so there is
    no limit on conversation length.
    """
    role = col("role")
    join_keys = ["conv_id", "turn"]
    prompts = (
        turns.filter(role == "user")
        .groupBy("conv_id", try_add("turn", lit(1)).alias("turn"))
        .agg(F.min("text").alias("user"))
    )
    responses = turns.filter(role == "assistant").select(
        *join_keys, col("text").alias("assistant")
    )
    paired = lookup(responses, prompts, on=join_keys, spread_by="assistant")
    return paired.select(col("conv_id").alias("doc_id"), "user", "assistant")


def packed_conversations(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack exchanges into 2048-token sequences and return the position of each exchange.

    Only assistant tokens contribute to the loss. A sequence holds at most 1536 loss tokens and
    16 segments.
    """
    exchanges = extract_exchanges(read_table(spark, data_dir, "conversations"))
    docs = exchanges.withColumnRenamed("assistant", "text")
    sequences = pack_sequences(
        docs, Tokenizer(tokenizer_file), INSTRUCTION_LIMITS, "user"
    )
    return (
        explode_sequence_pieces(sequences)
        .drop("ids")
        .withColumnRenamed("doc_id", "conv_id")
    )


def conversation_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count each conversation's rendered tokens by role: user, assistant or template."""
    text, sections = render_fields(TEMPLATE)
    exchanges = extract_exchanges(read_table(spark, data_dir, "conversations"))
    role = coalesce("section", lit("template")).alias("role")
    return (
        attribute_tokens(exchanges, sections, Tokenizer(tokenizer_file), text=text)
        .groupBy(col("doc_id").alias("conv_id"), role)
        .agg(*[F.sum(name).alias(name) for name in ("tokens", "crossing_tokens")])
    )
