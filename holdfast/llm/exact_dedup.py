"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Each step splits the previous step's groups and discards singletons, so only the candidates left
after two steps are fully hashed. They are selected in place with a Bloom filter on their ids,
which avoids shuffling text. A false positive costs one extra hash and ends up as a singleton.

Counts use map-side aggregation, no task collects a whole group, and no Python runs on executors.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from holdfast.llm.corpus import read_table
from holdfast.llm.tasks import repartition_small_input
from holdfast.operators.bloom import FILTER_WORDS, with_match_flag
from holdfast.operators.joins import lookup
from holdfast.runtime import materialize

WHITE_SPACE = "\t\n\v\f\r "
PREFIX_BYTES = 256


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = lambda text: text,
    *,
    carry: Mapping[str, Column] | None = None,
    prefix_bytes: int = PREFIX_BYTES,
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and `carry` for each row of `docs` (doc_id, text).

    Texts are duplicates if they are byte-identical after `normalise`; null is treated as empty.
    Exactly one row per group is `kept`: the one with the most code points before normalisation,
    with ties broken by smallest id, nulls last. Identical rows are counted individually. Other
    columns are ignored unless passed through with `carry`. Empty input gives an empty result.

    The Bloom filter holds about eight candidate ids per word. Beyond that, false positives cause
    extra hashing, which is still cheaper than shuffling the texts and does not affect the result.
    """
    text = coalesce("text", lit(""))
    content = normalise(text).cast("binary")
    candidates = find_duplicate_candidates(
        repartition_small_input(docs).select("doc_id", content.alias("content")),
        prefix_bytes,
    )

    passthrough_cols = [column.alias(name) for name, column in (carry or {}).items()]
    df = repartition_small_input(docs).select(
        "doc_id", "text", struct("doc_id", *passthrough_cols).alias("own")
    )
    df = materialize(
        with_match_flag(df, candidates, ["doc_id"], "survives", filter_words).select(
            "own",
            when(col("survives"), unhex(sha2(content, 256))).alias("full_hash"),
            when(col("survives"), _dedup_sort_key(text)).alias("precedence"),
        )
    )
    hashed = df.filter(col("full_hash").isNotNull())
    duplicate_groups = (
        hashed.groupBy("full_hash")
        .agg(count("*").alias("group_size"), F.min("precedence").alias("first"))
        .filter(col("group_size") > 1)
    )
    joined = lookup(
        hashed, materialize(duplicate_groups), on="full_hash", spread_by="precedence"
    )
    is_unique = col("group_size").isNull()
    return joined.unionByName(df.filter(col("full_hash").isNull()), True).select(
        "own.doc_id",
        when(is_unique, col("own.doc_id"))
        .otherwise(col("first.doc_id"))
        .alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("precedence.row_no") == col("first.row_no"))).alias("kept"),
        *[col("own")[name].alias(name) for name in carry or ()],
    )


def find_duplicate_candidates(
    contents: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Return the doc_id of each row whose `content` length and prefix hash match another row's."""
    prefix_hash = xxhash64(substring("content", 1, prefix_bytes)).alias("prefix_hash")
    signatures = materialize(
        contents.select("doc_id", length("content").alias("length"), prefix_hash)
    )
    df = signatures
    for keys in (["length"], ["length", "prefix_hash"]):
        duplicate_keys = materialize(
            df.groupBy(keys).count().filter(col("count") > 1).select(keys)
        )
        df = lookup(
            df,
            duplicate_keys,
            on=keys,
            spread_by="doc_id",
            how="left_semi",
            sample_from=signatures,
        )
    return df.select("doc_id")


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = lambda text: text
) -> DataFrame:
    """Deduplicate `docs` using `find_exact_duplicates`, preserving all columns."""
    flagged = find_exact_duplicates(docs, normalise, carry={"row": struct("*")})
    return flagged.filter("kept").select("row.*")


def _dedup_sort_key(text: Column) -> Column:
    """Build a sort key that orders the row to keep first.

    `row_no` breaks ties between identical rows and is stable once materialized.
    """
    return struct(
        (-length(text)).alias("shortness"),
        col("doc_id").isNull().alias("is_unnamed"),
        "doc_id",
        monotonically_increasing_id().alias("row_no"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group, ignoring whitespace, and the document to keep."""
    digest = sha2(without_white_space(coalesce("text", lit(""))), 256)
    docs = read_table(spark, data_dir, "documents")
    return find_exact_duplicates(
        docs, without_white_space, carry={"text_sha256": digest}
    )
