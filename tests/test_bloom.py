from pyspark.sql.functions import col, count_if

from holdfast.operators.bloom import KEYS_PER_WORD, bloom_semi_join
from tests.support import create_df, get_physical_plan, collect_sorted_tuples


def test_filter_at_capacity_has_no_false_negatives_and_few_false_positives(spark):
    num_words = 500
    keys_df = spark.range(num_words * KEYS_PER_WORD)
    filtered_df = bloom_semi_join(spark.range(100_000), keys_df, ["id"], num_words)
    is_member = col("id") < 4000
    true_positives, false_positives = filtered_df.agg(
        count_if(is_member), count_if(~is_member)
    ).first()
    assert true_positives == 4000 and 0 < false_positives < 0.05 * 96_000


def test_join_keys_match_across_types_and_are_null_safe(spark):
    df = create_df(
        spark, [(1, "a"), (2, "a"), (None, "b"), (3, None)], "id bigint, name string"
    )
    keys_df = create_df(spark, [(1, "a"), (None, "b")], "id int, name string")
    assert collect_sorted_tuples(bloom_semi_join(df, keys_df, ["id", "name"])) == [
        (None, "b"),
        (1, "a"),
    ]
    assert bloom_semi_join(df, keys_df.limit(0), ["id"]).isEmpty()


def test_shuffles_only_build_side(spark, large):
    plan = get_physical_plan(bloom_semi_join(spark.range(100), spark.range(5), ["id"]))
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
