import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, encode, raise_error, sha2, when

from holdfast.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_exact_duplicates,
    find_duplicate_candidates,
    without_white_space,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    run_corpus_sql,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    create_df,
    get_largest_partition_share,
    get_physical_plan,
    collect_dicts,
    read_reference_sql,
    collect_sorted_tuples,
)


def brute_force_duplicate_groups(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((doc_id, len(text or "")))
    expected = Counter()
    for members in groups.values():
        members.sort(key=lambda member: (-member[1], member[0] is None, member[0] or 0))
        for rank, (doc_id, _) in enumerate(members):
            expected[doc_id, members[0][0], len(members), rank == 0] += 1
    return expected


@pytest.mark.parametrize("filter_words", [1, 2**20])
def test_groups_match_brute_force_even_with_saturated_filter(
    spark, any_size, filter_words
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abé \n\u00a0", k=rng.randint(0, 7))) for _ in range(600)
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    docs = create_df(spark, rows, DOCUMENT_SCHEMA)
    result = find_exact_duplicates(
        docs, without_white_space, prefix_bytes=2, filter_words=filter_words
    )
    assert Counter(collect_sorted_tuples(result)) == brute_force_duplicate_groups(rows)


def test_length_prefix_and_hash_stages_each_prune_unique_rows(spark):
    texts = ["alone by length", "ab-1", "cd-1", "ef-1", "ef-2", "ef-2"]
    contents = documents(spark, texts).select(
        "doc_id", encode("text", "utf-8").alias("content")
    )
    assert collect_sorted_tuples(
        find_duplicate_candidates(contents, prefix_bytes=2)
    ) == [(3,), (4,), (5,)]
    result = find_exact_duplicates(documents(spark, texts), prefix_bytes=2)
    assert [row[1] for row in collect_sorted_tuples(result)] == [0, 1, 2, 3, 4, 4]


def test_only_duplicate_candidates_are_fully_hashed(spark, monkeypatch):
    def sha2_failing_on_unique_text(content, bits):
        return when(content == b"alone", raise_error("hashed")).otherwise(
            original_sha2(content, bits)
        )

    original_sha2 = sha2
    monkeypatch.setattr(F, "sha2", sha2_failing_on_unique_text)
    result = find_exact_duplicates(documents(spark, ["alone", "twice", "twice"]))
    assert collect_sorted_tuples(result, "doc_id", "group_size") == [
        (0, 1),
        (1, 2),
        (2, 2),
    ]


def test_long_texts_differing_only_in_suffix_are_not_duplicates(spark):
    prefix = generate_text(1, 200_000)
    docs = documents(spark, [prefix + "a", prefix + "b", prefix + " a"])
    assert collect_sorted_tuples(
        find_exact_duplicates(docs, without_white_space), "doc_id", "keep_id"
    ) == [
        (0, 2),
        (1, 1),
        (2, 2),
    ]


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    docs = create_edge_case_documents(spark)
    assert Counter(
        collect_sorted_tuples(find_exact_duplicates(docs, without_white_space))
    ) == brute_force_duplicate_groups(EDGE_CASE_ROWS)
    deduped = drop_exact_duplicates(docs, without_white_space)
    assert deduped.columns == docs.columns and set(deduped.collect()) <= set(
        docs.collect()
    )
    assert [doc_id for (doc_id,) in collect_sorted_tuples(deduped, "doc_id")] == [
        None,
        -(2**63),
        3,
        4,
        5,
        6,
        7,
    ]
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_skewed_group_is_spread_across_partitions(spark, large):
    text = when(col("id") % 3 > 0, "hot").otherwise(col("id").cast("string"))
    result = find_exact_duplicates(
        spark.range(30_000).select("id", text).toDF("doc_id", "text")
    )
    assert get_largest_partition_share(result) < 0.3
    assert collect_sorted_tuples(result.where("kept AND group_size > 1")) == [
        (1, 1, 20_000, True)
    ]


def test_job_matches_reference_sql_without_python_udfs(spark, written_plans):
    folder = data_dir("sf0.01")
    result = exact_duplicate_groups(spark, folder)
    assert_same_rows(
        collect_dicts(result),
        run_corpus_sql(read_reference_sql(exact_duplicate_groups), folder),
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD", "".join([*written_plans, get_physical_plan(result)])
    )
