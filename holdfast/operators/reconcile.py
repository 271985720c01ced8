"""Checksum-based reconciliation of large tables that shuffles only mismatched data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    lit,
    shiftleft,
    shiftright,
    struct,
    try_sum,
    xxhash64,
)

from holdfast.functions.numbers import is_in_integers
from holdfast.operators.bloom import bloom_semi_join
from holdfast.runtime import fits_broadcast, materialize


def checksum(*columns: str) -> Column:
    """Build an order-independent aggregate of the row count and exact sum of 64-bit row hashes."""
    return struct(count("*"), F.sum(xxhash64(*columns).cast("decimal(19,0)")))


def checksums(rows: DataFrame, by: str, columns: Sequence[str]) -> dict[object, tuple]:
    """Collect the `checksum` for each value of `by`, which must be low-cardinality (e.g. month)."""
    return dict(rows.groupBy(by).agg(checksum(*columns)).collect())


def exclude_existing_keys(
    offered: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return the `offered` rows whose `key` is not in `existing`. The result is cheap to reread.

    Overlapping keys are found from the key column alone. Full rows are shuffled and materialized
    only if the overlap is too large to broadcast. Both inputs are read repeatedly, so pass scans.
    """
    existing_keys = existing.select(key)
    if not fits_broadcast(existing_keys):
        # The planner estimates a filtered scan from all its files; materializing gives its true size.
        smaller, larger = sorted(
            (existing_keys, offered.select(key)), key=lambda keys: keys.count()
        )
        existing_keys = materialize(larger.join(materialize(smaller), key, "left_semi"))
    new_rows = offered.join(existing_keys, key, "left_anti")
    return new_rows if fits_broadcast(existing_keys) else materialize(new_rows)


def find_missing_rows(
    offered: DataFrame,
    existing: DataFrame,
    key: str,
    *,
    by: Sequence[str],
    arrival: str,
    held_through: object = None,
) -> DataFrame:
    """Anti join `offered` to `existing` on a unique `key`. Cost scales with the missing rows.

    Unless the existing keys can be broadcast, rows whose `arrival` is after the `held_through`
    watermark are assumed missing and all others present. One key checksum per group of the integer
    columns `by` (e.g. per day) verifies this, so a wrong `held_through` affects only performance.

    Keys are joined only in mismatched groups that are still in `offered`. Existing rows that have
    changed group or expired from the source go through a Bloom filter and are not shuffled.
    """
    if fits_broadcast(existing.select(key)):
        return offered.join(existing.select(key), key, "left_anti")

    def to_arrival_literal(value: object) -> Column:
        return lit(str(value)).cast(offered.schema[arrival].dataType)

    def build_group_filter(groups: list[Row]) -> Column:
        return reduce(
            Column.__and__,
            [is_in_integers(name, {row[name] for row in groups}) for name in by],
        )

    is_recent = (
        lit(False)
        if held_through is None
        else col(arrival) > to_arrival_literal(held_through)
    )
    recent_rows = offered.filter(is_recent)
    older_rows = offered.filter(~is_recent.eqNullSafe(True))
    mismatched_groups = _find_mismatched_groups(older_rows, existing, key, by)
    if not mismatched_groups:
        return recent_rows

    mismatch_filter = build_group_filter(
        [group for group in mismatched_groups if group.is_offered]
    )
    unmatched_keys = (
        older_rows.filter(mismatch_filter)
        .select(key, arrival)
        .join(existing.filter(mismatch_filter), key, "left_anti")
    )
    candidate_keys = materialize(unmatched_keys.union(recent_rows.select(key, arrival)))
    matched_keys = bloom_semi_join(
        existing.filter(build_group_filter(mismatched_groups)).select(key),
        candidate_keys,
        [key],
    )
    missing_keys = materialize(candidate_keys.join(matched_keys, key, "left_anti"))
    missing_count, arrival_count, min_arrival = missing_keys.agg(
        count("*"), count(arrival), F.min(arrival)
    ).first()
    if not missing_count:
        return offered.limit(0)
    candidate_rows = offered.filter(mismatch_filter | is_recent)
    if arrival_count == missing_count:
        candidate_rows = candidate_rows.filter(
            col(arrival) >= to_arrival_literal(min_arrival)
        )
    return candidate_rows.join(missing_keys.select(key), key, "left_semi")


def _find_mismatched_groups(
    offered: DataFrame, existing: DataFrame, key: str, by: Sequence[str]
) -> list[Row]:
    """Collect the groups whose key checksums differ. `is_offered` marks those in `offered`."""

    def hash_keys_with_sign(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(*by, xxhash64(key).alias("hash"), lit(sign).alias("sign"))

    # Sum the high and low 32 bits separately, since summing longs is much faster than decimals.
    terms = [1, shiftright("hash", 32), shiftright(shiftleft("hash", 32), 32)]
    checksum_diff = array(*[try_sum(col("sign") * term) for term in terms]).alias(
        "balance"
    )
    return (
        hash_keys_with_sign(offered, 1)
        .union(hash_keys_with_sign(existing, -1))
        .groupBy(*by)
        .agg(checksum_diff, (F.max("sign") > 0).alias("is_offered"))
        .filter(exists("balance", lambda diff: ~diff.eqNullSafe(0)))
        .collect()
    )
