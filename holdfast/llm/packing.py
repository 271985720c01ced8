"""Pack examples into training sequences using vector bin packing.

Each sequence has three simultaneous limits: tokens, segments and loss tokens (tokens that contribute
to the loss). Sequences are filled one at a time using the dot-product heuristic: among the examples
that still fit, pick the one whose demand vector has the largest dot product with the remaining
capacity.

A pool of about two thousand examples is enough to eliminate almost all padding, so each task packs
its own partition one pool at a time, without shuffling texts or tokens.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import cycle, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm.corpus import read_table, sanitize_text
from holdfast.llm.tasks import repartition_small_input
from holdfast.llm.tokenizer import Tokenizer

POOL_EXAMPLES = 2048
POOL_TOKENS = 2_000_000
MAX_OPEN_POOLS = 4
ID_BYTES = 4

_PIECE_FIELDS = (
    "doc_id",
    "example_id",
    "start",
    "length",
    "offset",
    "doc_tokens",
    "loss_tokens",
)
_SEQUENCE_ARROW_SCHEMA = pa.schema(
    {
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)


@dataclass(frozen=True)
class Limits:
    """Capacity limits for a single sequence.

    An example that exceeds a limit on its own is always split. If `fill_from` is set, an example is
    also split to fill a gap of at least that many tokens when no complete example fits.
    """

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    fill_from: int | None = None

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens, self.fill_from or 1) < 1:
            raise ValueError("Limits must be positive")


DOCUMENT_LIMITS = Limits(fill_from=8)


class Example(NamedTuple):
    doc_id: int | None
    example_id: int
    ids: np.ndarray
    prompt_tokens: int


class Piece(NamedTuple):
    """A contiguous span of an example. Its last `loss_tokens` tokens contribute to the loss."""

    example: int
    start: int
    length: int
    loss_tokens: int

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix that fits the given limits and the remainder."""
        prompt_tokens = self.length - self.loss_tokens
        length = min(self.length, max_tokens, prompt_tokens + max_loss_tokens)
        loss_tokens = max(length - prompt_tokens, 0)
        prefix = Piece(self.example, self.start, length, loss_tokens)
        return prefix, Piece(
            self.example,
            self.start + length,
            self.length - length,
            self.loss_tokens - loss_tokens,
        )


def pack_sequences(
    docs: DataFrame,
    tokenizer: Tokenizer,
    limits: Limits = Limits(),
    prompt: Column | str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Pack `docs` into one row per sequence: `sequence_id`, unpadded token `ids` and their `pieces`.

    An example consists of the `prompt` tokens (excluded from the loss), the `text` tokens and `end_id`.
    `ids` is encoded as little-endian uint32. Every token belongs to exactly one piece.

    Null texts and prompts are treated as empty, and other columns are ignored. Rows with a null or
    duplicate `doc_id` are still packed; `example_id` distinguishes them, and up to `MAX_OPEN_POOLS`
    rows with the same id never share a sequence. Rows are sorted within each partition and ties go to
    the earlier row, so packing is deterministic across task retries.
    """
    examples = repartition_small_input(docs).select(
        col("doc_id").cast("long"),
        (lit("") if prompt is None else sanitize_text(prompt)).alias("prompt"),
        sanitize_text("text").alias("text"),
    )
    sorted_examples = examples.sortWithinPartitions(
        xxhash64("doc_id"), *examples.columns
    )
    sequences = sorted_examples.withColumn(
        "example_id", monotonically_increasing_id()
    ).mapInArrow(
        partial(_pack_partition, tokenizer, limits, end_id),
        from_arrow_schema(_SEQUENCE_ARROW_SCHEMA),
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with the piece's token `ids` and their CRC-32."""
    piece_token_ids = col("ids").substr(
        (col("offset") * ID_BYTES + 1).cast("int"),
        (col("length") * ID_BYTES).cast("int"),
    )
    pieces = sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", piece_token_ids
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "example_id",
        "ids",
    )


def pack_examples(examples: Iterable[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """Pack one pool of examples into sequences using the dot-product heuristic."""
    items = []
    for remainder in examples:
        while remainder.length:
            piece, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            if piece.length == limits.tokens:
                yield [piece]
            else:
                items.append(piece)
    if not items:
        return

    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array(
        [(item.length, 1, item.loss_tokens) for item in items], float
    ).T.copy()
    # Normalise demand and free capacity by the limits, and weight each dimension by its mean demand.
    weights = demands.mean(axis=1) / capacity**3
    pending = np.ones(len(items), bool)
    while pending.any():
        sequence, free_capacity = [], capacity.copy()
        while free_capacity[0] and free_capacity[1] and pending.any():
            fits = (
                pending
                & (demands[0] <= free_capacity[0])
                & (demands[2] <= free_capacity[2])
            )
            scores = (weights * free_capacity) @ demands
            best_idx = np.where(fits if fits.any() else pending, scores, -1).argmax()
            piece, remainder = items[best_idx].cut(
                int(free_capacity[0]), int(free_capacity[2])
            )
            if remainder.length and piece.length < (limits.fill_from or limits.tokens):
                break
            sequence.append(piece)
            free_capacity -= (piece.length, 1, piece.loss_tokens)
            items[best_idx], pending[best_idx] = remainder, remainder.length > 0
            demands[:, best_idx] = (remainder.length, 1, remainder.loss_tokens)
        yield sequence


def _pack_partition(
    tokenizer: Tokenizer, limits: Limits, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pools = [[] for _ in range(MAX_OPEN_POOLS)]
    token_counts = [0] * MAX_OPEN_POOLS
    for _, doc_examples in groupby(
        _tokenize_examples(tokenizer, end_id, batches), lambda e: e.doc_id
    ):
        for example, pool_idx in zip(doc_examples, cycle(range(MAX_OPEN_POOLS))):
            pools[pool_idx].append(example)
            token_counts[pool_idx] += len(example.ids)
            if (
                len(pools[pool_idx]) >= POOL_EXAMPLES
                or token_counts[pool_idx] >= POOL_TOKENS
            ):
                yield _pack_pool(pools[pool_idx], limits)
                pools[pool_idx], token_counts[pool_idx] = [], 0
    yield from (_pack_pool(pool, limits) for pool in pools if pool)


def _tokenize_examples(
    tokenizer: Tokenizer, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Example]:
    end_token = np.array([end_id], np.uint32)
    for batch in batches:
        for row in zip(*batch.columns):
            doc_id, prompt, text, example_id = (value.as_py() for value in row)
            prompt_ids = tokenizer.ids(prompt) if prompt else end_token[:0]
            ids = np.concatenate(
                [prompt_ids, tokenizer.ids(text), end_token], dtype="<u4"
            )
            yield Example(doc_id, example_id, ids, len(prompt_ids))


def _pack_pool(pool: list[Example], limits: Limits) -> pa.RecordBatch:
    unsplit_pieces = [
        Piece(i, 0, len(e.ids), len(e.ids) - e.prompt_tokens)
        for i, e in enumerate(pool)
    ]
    all_ids, all_pieces = [], []
    for sequence in pack_examples(unsplit_pieces, limits):
        ids, pieces, offset = [], [], 0
        for example_idx, start, length, loss_tokens in sequence:
            doc_id, example_id, token_ids, _ = pool[example_idx]
            ids.append(token_ids[start : start + length])
            pieces.append(
                (doc_id, example_id, start, length, offset, len(token_ids), loss_tokens)
            )
            offset += length
        all_ids.append(b"".join(ids))
        all_pieces.append(pieces)
    return pa.record_batch(
        {"ids": all_ids, "pieces": all_pieces}, schema=_SEQUENCE_ARROW_SCHEMA
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    sequences = pack_sequences(docs, Tokenizer(tokenizer_file), DOCUMENT_LIMITS)
    return explode_sequence_pieces(sequences).drop("ids")
