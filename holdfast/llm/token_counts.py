"""Count tokens per field or section using tokenizer offset mappings.

Tokenizing sections separately gives incorrect counts because tokens can span section boundaries.
Instead, each document is encoded once in full, token spans are interval-joined to section spans,
and an attribution rule assigns the tokens that cross a boundary.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from holdfast.llm.corpus import read_table, sanitize_text
from holdfast.llm.tasks import expand_ranges, to_list_array, repartition_small_input
from holdfast.llm.tokenizer import Tokenizer

ATTRIBUTION_RULES = ("majority", "first", "last", "proportional")
SENTENCE_PATTERN = r"(?s).+?(?:[.!?]\s+|\n\s*|\z)"
LINE_PATTERN = r"[^\n]*\n|[^\n]+"

_COUNTS_SCHEMA = "array<struct<char_start: long, char_end: long, tokens: double, crossing_tokens: long>>"
_COUNT_DTYPE = np.dtype(
    [
        ("char_start", "i8"),
        ("char_end", "i8"),
        ("tokens", "f8"),
        ("crossing_tokens", "i8"),
    ]
)


def attribute_tokens(
    docs: DataFrame,
    sections: Column,
    tokenizer: Tokenizer,
    rule: str = "majority",
    text: Column | str = "text",
) -> DataFrame:
    """Return one row per document section with the number of tokens attributed to it.

    `sections` is an array of (name, start, length) in code points; a null start defaults to the end
    of the previously listed section. Sections are clipped to the text, and overlapping characters
    belong to the section that starts first. Depending on `rule`, a token spanning several sections
    goes to the one with the `majority` of its characters (ties to the earlier), to the `first`, to
    the `last`, or to all in `proportional` shares. `crossing_tokens` counts the tokens that overlap
    the section and extend beyond it.

    Tokens outside all sections are reported on a row with a null `section_no`, so a document's
    `tokens` always sum to its `doc_tokens`. A document without sections has only that row. Null
    text is treated as empty, null and duplicate IDs pass through, and other columns are ignored.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {ATTRIBUTION_RULES}")

    @arrow_udf(_COUNTS_SCHEMA)
    def count_tokens(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        counts = []
        for doc_text, start, length in zip(texts, starts, lengths):
            doc_text = doc_text.as_py()
            section_spans = _disjoint_spans(start.values, length.values, len(doc_text))
            counts.append(
                _allocate_tokens(tokenizer.spans(doc_text), section_spans, rule)
            )
        return to_list_array(counts)

    with_sections = repartition_small_input(docs).select(
        "doc_id",
        sanitize_text(text).alias("text"),
        coalesce(sections, array()).alias("sections"),
    )
    with_counts = with_sections.select(
        "doc_id",
        col("sections.name").alias("names"),
        count_tokens("text", "sections.start", "sections.length").alias("counts"),
    )
    total = aggregate("counts.tokens", lit(0.0), lambda acc, tokens: acc + tokens)
    rows = with_counts.withColumn("doc_tokens", F.round(total).cast("long")).select(
        "doc_id",
        "names",
        "doc_tokens",
        posexplode_outer("counts").alias("place", "own"),
    )
    is_section = col("place") < size("names")
    return rows.filter(
        is_section | (col("own.tokens") > 0) | (col("place") == 0)
    ).select(
        "doc_id",
        when(is_section, col("place")).alias("section_no"),
        get("names", "place").alias("section"),
        when(is_section, col("own.char_start")).alias("char_start"),
        when(is_section, col("own.char_end")).alias("char_end"),
        col("own.tokens")
        .cast("double" if rule == "proportional" else "long")
        .alias("tokens"),
        "own.crossing_tokens",
        "doc_tokens",
    )


def split_sections(text: Column | str, pattern: str, name: str) -> Column:
    """Split `text` into one section per match of `pattern`.

    The matches must leave no gaps, as with `SENTENCE_PATTERN` or `LINE_PATTERN`.
    """
    parts = regexp_extract_all(sanitize_text(text), lit(pattern), 0)
    return transform(
        parts, lambda part: _section_struct(name, lit(None), F.length(part))
    )


def render_fields(prefixes: Mapping[str, str]) -> tuple[Column, Column]:
    """Concatenate prefixed columns, returning the text and a section for each column's value."""
    parts, sections, position = [], [], lit(0)
    for column, prefix in prefixes.items():
        value = sanitize_text(column)
        parts += [lit(prefix), value]
        sections.append(
            _section_struct(column, position + len(prefix), F.length(value))
        )
        position = position + len(prefix) + F.length(value)
    return concat(*parts), array(*sections)


def _section_struct(name: str, start: Column, length: Column) -> Column:
    return struct(
        lit(name).alias("name"),
        start.cast("int").alias("start"),
        length.alias("length"),
    )


def _disjoint_spans(
    starts: pa.Array, lengths: pa.Array, text_length: int
) -> tuple[np.ndarray, ...]:
    """Return non-overlapping section starts and ends, clipped to the text, and their sort order."""
    length = np.fmax(lengths.to_numpy(zero_copy_only=False), 0).astype(np.int64)
    contiguous_starts = np.cumsum(length) - length
    shifts = np.append(0.0, starts.to_numpy(zero_copy_only=False) - contiguous_starts)
    last_explicit_idx = np.maximum.accumulate(
        np.where(np.isnan(shifts), 0, np.arange(len(shifts)))
    )
    start = contiguous_starts + shifts[last_explicit_idx[1:]].astype(np.int64)

    start, end = start.clip(0, text_length), (start + length).clip(0, text_length)
    order = np.argsort(start, kind="stable")
    end[order] = np.maximum.accumulate(end[order])
    start[order[1:]] = np.maximum(start[order[1:]], end[order[:-1]])
    return start, end, order


def _allocate_tokens(
    token_spans: tuple[np.ndarray, ...],
    section_spans: tuple[np.ndarray, ...],
    rule: str,
):
    """Return token counts per section, with a final entry for tokens outside all sections."""
    token_start, token_end = token_spans
    start, end, order = section_spans

    # Both sides are sorted, so each token overlaps a contiguous range of sections.
    range_start = np.searchsorted(end[order], token_start, side="right")
    range_stop = np.searchsorted(start[order], token_end)
    token_idx, sorted_idx = expand_ranges(
        range_start, np.maximum(range_stop - range_start, 0)
    )
    section_idx = order[sorted_idx]
    overlap = np.minimum(token_end[token_idx], end[section_idx])
    overlap -= np.maximum(token_start[token_idx], start[section_idx])
    token_idx = token_idx[overlap > 0]
    section_idx = section_idx[overlap > 0]
    overlap = overlap[overlap > 0]

    counts = np.zeros(len(start) + 1, _COUNT_DTYPE)
    counts["char_start"][:-1], counts["char_end"][:-1] = start, end
    counts["tokens"] = np.bincount(
        section_idx, _compute_token_shares(token_idx, overlap, rule), len(counts)
    )
    counts["tokens"][-1] = len(token_start) - round(counts["tokens"].sum())
    crosses_boundary = overlap < (token_end - token_start)[token_idx]
    counts["crossing_tokens"] = np.bincount(
        section_idx[crosses_boundary], minlength=len(counts)
    )
    return counts


def _compute_token_shares(
    token_idx: np.ndarray, overlap: np.ndarray, rule: str
) -> np.ndarray:
    """Compute each (token, section) pair's share of its token. Pairs must be in text order."""
    if rule == "proportional":
        return overlap / np.bincount(token_idx, overlap)[token_idx]
    pair_idx = np.arange(len(token_idx))
    priority = {
        "majority": overlap * len(token_idx) - pair_idx,
        "first": -pair_idx,
        "last": pair_idx,
    }[rule]
    max_priority = np.full(token_idx.max(initial=0) + 1, np.iinfo(np.int64).min)
    np.maximum.at(max_priority, token_idx, priority)
    return priority == max_priority[token_idx]


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the token count of every sentence alongside its document's total."""
    docs = read_table(spark, data_dir, "documents")
    sentences = split_sections("text", SENTENCE_PATTERN, "sentence")
    return attribute_tokens(docs, sentences, Tokenizer(tokenizer_file))
