"""Bitmasks that encode a set of up to 63 days in one bigint.

Masks are aggregated with `bit_or`, which deduplicates days on the map side. This avoids the
extra shuffle of a distinct count and reduces even the most active user to one value per task.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    date_from_unix_date,
    floor,
    get,
    lit,
    lpad,
    pmod,
    regexp_extract,
    sort_array,
    split,
    struct,
    transform,
    unix_date,
    when,
)

DAYS_PER_MASK = 63


def day_bit(day: Column) -> Column:
    """Return a mask with only the bit for the given day index set."""
    return call_function("shiftleft", lit(1).cast("bigint"), day)


def block_of(day: Column | str) -> Column:
    """Return the index of the 63-day block containing a date, counted from the Unix epoch."""
    return floor(unix_date(day) / DAYS_PER_MASK)


def date_to_mask(day: Column | str) -> Column:
    """Return a mask with only this date's bit set, relative to its block (see `block_of`)."""
    return day_bit(pmod(unix_date(day), DAYS_PER_MASK))


def last_date_in_mask(block: str, mask: str) -> Column:
    """Return the latest date in a block's non-empty mask."""
    epoch_days = col(block) * DAYS_PER_MASK + F.length(F.bin(mask)) - 1
    return date_from_unix_date(epoch_days.cast("int"))


def truncate_mask_after(block: str, mask: str, day: date) -> Column:
    """Clear the bits for dates after `day` in a block's mask."""
    truncated = col(mask).bitwiseAND((date_to_mask(lit(day)) - 1) * 2 + 1)
    when_earlier = when(col(block) < block_of(lit(day)), col(mask))
    return when_earlier.when(col(block) == block_of(lit(day)), truncated).otherwise(0)


def all_days(mask: Column | str) -> Column:
    """Aggregate: return the union of the masks, or an empty mask if there are none."""
    return coalesce(bit_or(mask), lit(0))


def slice_mask(mask: Column | str, start: Column | int, length: int) -> Column:
    """Extract `length` days of a mask from day `start`, reindexed from 0."""
    return call_function("shiftrightunsigned", mask, lit(start)).bitwiseAND(
        (1 << length) - 1
    )


def longest_streak(mask: Column) -> Column:
    """Return the length of the longest streak of consecutive days in a mask."""
    return _longest_run_of_ones(F.bin(mask))


def longest_streak_across_blocks(block: str, mask: str) -> Column:
    """Aggregate: return the longest streak length across indexed blocks of `DAYS_PER_MASK` days.

    Expects each block at most once per group, so a group collects about six masks per year.
    """
    return _longest_run_of_ones(_blocks_to_bit_string(block, mask))


def latest_streak_across_blocks(block: str, mask: str) -> Column:
    """Aggregate: return the length of the latest streak. See `longest_streak_across_blocks`."""
    return F.length(regexp_extract(_blocks_to_bit_string(block, mask), "1+", 0))


def _blocks_to_bit_string(block: str, mask: str) -> Column:
    """Aggregate: build a string of one bit per day, newest first, with a single 0 per block gap."""
    newest_first = sort_array(collect_list(struct(block, mask)), asc=False)

    def format_block(entry: Column, i: Column) -> Column:
        is_contiguous = get(newest_first, i - 1)[block] == entry[block] + 1
        gap = when(is_contiguous, "").otherwise("0")
        return concat(gap, lpad(F.bin(entry[mask]), DAYS_PER_MASK, "0"))

    return array_join(transform(newest_first, format_block), "")


def _longest_run_of_ones(bit_string: Column) -> Column:
    return F.length(array_max(split(bit_string, "0+")))


def first_day_in_mask(mask: Column) -> Column:
    """Return the lowest day index set in a non-empty mask."""
    return bit_count(mask.bitwiseAND(-mask) - 1)


def collect_day_masks(day: Column, length: int) -> Column:
    """Aggregate: collect day indices into an array of consecutive masks covering `length` days."""
    starts = range(0, length, DAYS_PER_MASK)
    bits = [
        when(day.between(s, s + DAYS_PER_MASK - 1), day_bit(day - s)) for s in starts
    ]
    return array(*map(all_days, bits))


def slice_mask_array(masks: str, start: Column, length: int) -> Column:
    """Like `slice_mask`, for a `collect_day_masks` array. A null array is treated as empty."""
    return _realign_mask(masks, start, 0, length)


def count_days(masks: str, start: Column, length: int) -> Column:
    """Count the days set in a `collect_day_masks` array within a window of any length."""
    chunks = enumerate(range(length, 0, -DAYS_PER_MASK))
    return sum(
        bit_count(_realign_mask(masks, start, i, remaining)) for i, remaining in chunks
    )


def _realign_mask(masks: str, start: Column, chunk: int, length: int) -> Column:
    """Return up to `length` days of the mask at index `chunk`, realigned to begin at `start`."""
    index = floor(start / DAYS_PER_MASK).cast("int")
    offset = start % DAYS_PER_MASK
    low, high = (coalesce(get(masks, index + i), lit(0)) for i in (chunk, chunk + 1))
    combined = call_function("shiftrightunsigned", low, offset).bitwiseOR(
        call_function("shiftleft", high, DAYS_PER_MASK - offset)
    )
    return combined.bitwiseAND((1 << min(length, DAYS_PER_MASK)) - 1)
