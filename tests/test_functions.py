import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from holdfast.functions import day_masks, tails
from holdfast.functions.dates import date_id, minutes_between
from holdfast.functions.numbers import clamp, finite_or_null
from holdfast.functions.text import row_hash, upper
from holdfast.schemas import USERS
from tests.support import create_df


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_row_hash_matches_published_format(spark):
    user = (1, date(2025, 1, 1), 30, "Female", None, "iOS", "Ad", "Travel", True, False)
    hashed_df = spark.createDataFrame([user], USERS.schema).select(
        row_hash(USERS.fields)
    )
    assert (
        hashed_df.first()[0]
        == "43f2e8cc99665fe9523a515667cdecaf5f27c9c38fb8c4ba54857714dde9e3b5"
    )


def test_upper_handles_unicode_and_preserves_whitespace(spark):
    df = create_df(spark, [("télé i ß ",), ("",), (None,)], "text string")
    assert [row[0] for row in df.select(upper("text")).collect()] == [
        "TÉLÉ I SS ",
        "",
        None,
    ]


def test_minutes_between_ignores_dst_in_session_time_zone(spark):
    rows = [(datetime(2025, 3, 9, 1, 30), datetime(2025, 3, 9, 2, 30, 0, 600))]
    df = create_df(spark, rows, "start timestamp_ntz, end timestamp_ntz")
    assert (
        df.select(minutes_between("start", "end")).first()[0]
        == 3_600_000_600 / 60_000_000
    )


def test_date_id(spark):
    assert evaluate(spark, date_id(lit(date(2024, 2, 29)))) == (20240229,)


def test_finite_or_null_and_clamp_preserve_nulls(spark):
    df = create_df(
        spark, [(v,) for v in (None, math.nan, -math.inf, -1.0, 0.5, 2.0)], "v double"
    )
    cleaned = [
        row[0] for row in df.select(clamp(finite_or_null("v"), 0.0, 1.0)).collect()
    ]
    assert cleaned == [None, None, None, 0.0, 0.5, 1.0]


def test_tail_probabilities_match_closed_forms(spark):
    x = lit(1.7)
    assert evaluate(
        spark,
        tails.chi_square_upper_tail(x, lit(2)),
        tails.t_two_sided(x, lit(1)),
        tails.f_upper_tail(x, lit(2), lit(10)),
        tails.normal_two_sided(x),
    ) == pytest.approx(
        (
            math.exp(-1.7 / 2),
            1 - 2 * math.atan(1.7) / math.pi,
            (1 + 2 * 1.7 / 10) ** -5,
            math.erfc(1.7 / math.sqrt(2)),
        )
    )


def test_t_tail_is_accurate_for_large_degrees_of_freedom(spark):
    (p_value,) = evaluate(spark, tails.t_two_sided(lit(2.0), lit(5e9)))
    assert p_value == pytest.approx(math.erfc(math.sqrt(2)), rel=1e-4)


def test_normal_tail_handles_large_negative_and_null_z_scores(spark):
    z_scores = [lit(z).cast("double") for z in (8.0, -0.3, None)]
    assert evaluate(spark, *map(tails.normal_two_sided, z_scores)) == (0.0, 1.0, None)


def test_day_masks_support_windows_at_any_offset(spark):
    days = set(random.Random(0).sample(range(200), 120))
    days_df = create_df(spark, [(day,) for day in [*days, *days, None]], "day int")
    masks_df = days_df.agg(day_masks.collect_day_masks(col("day"), 200).alias("masks"))
    window_mask = day_masks.slice_mask_array("masks", col("first"), 60)
    windows_df = masks_df.withColumn(
        "first", explode(sequence(lit(0), lit(150)))
    ).select(
        "first",
        window_mask,
        day_masks.longest_streak(window_mask),
        day_masks.first_day_in_mask(window_mask),
        day_masks.count_days("masks", col("first"), 130),
    )
    for offset, mask, longest_streak, first_day, day_count in windows_df.collect():
        assert day_count == len(days & set(range(offset, offset + 130)))
        bits = "".join("1" if offset + i in days else "0" for i in range(60))
        assert mask == int(bits[::-1], 2)
        assert longest_streak == max(map(len, bits.split("0")))
        assert first_day == bits.index("1")


def test_streak_spans_only_adjacent_blocks(spark):
    all_days = 2**63 - 1
    last_two_days = 3 << 61
    first_three_days = 7
    blocks = [(1, -1, last_two_days), (1, 0, all_days), (1, 1, first_three_days)]
    blocks += [(2, 4, last_two_days), (2, 6, first_three_days), (3, 0, 0)]
    blocks_df = create_df(spark, blocks, "user int, block int, mask bigint")
    streaks_df = blocks_df.groupBy("user").agg(
        day_masks.longest_streak_across_blocks("block", "mask")
    )
    assert dict(streaks_df.collect()) == {1: 2 + 63 + 3, 2: 3, 3: 0}
