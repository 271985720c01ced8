"""A Bloom filter stored as a small DataFrame, for pre-filtering a large one before a shuffle.

Each key sets four bits of one 64-bit word. The filter has one row per non-zero word, so its size is
bounded regardless of the key count: adding keys only raises the false positive rate.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

FILTER_WORDS = 2**20

# At this many keys per word, the false positive rate is about 1 in 30.
KEYS_PER_WORD = 8

_BIT_SHIFTS = (40, 46, 52, 58)


def with_match_flag(
    df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    num_words: int = FILTER_WORDS,
) -> DataFrame:
    """Add a flag that is true for every row whose keys occur in `build_df`, plus false positives.

    Matching is null-safe. `df` is not shuffled, and at most `num_words` rows are broadcast.
    """
    key_hash = xxhash64(*[col(key).cast(df.schema[key].dataType) for key in keys])
    word_index = pmod(key_hash, lit(num_words))
    one = lit(1).cast("bigint")
    positions = [
        shiftrightunsigned(key_hash, n).bitwiseAND(63).cast("int") for n in _BIT_SHIFTS
    ]
    mask = reduce(
        Column.bitwiseOR, [call_function("shiftleft", one, pos) for pos in positions]
    )
    bloom_df = build_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return (
        df.join(broadcast(bloom_df), word_index == col("_word"), "left")
        .withColumn(flag_col, col("_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_word", "_bits")
    )


def bloom_semi_join(
    df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    num_words: int = FILTER_WORDS,
) -> DataFrame:
    """Return the rows flagged by `with_match_flag`: a semi join with possible false positives."""
    return (
        with_match_flag(df, build_df, keys, "_likely", num_words)
        .filter("_likely")
        .drop("_likely")
    )
