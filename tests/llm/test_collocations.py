import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from holdfast.llm.collocations import (
    PhraseMiner,
    get_top_collocations,
    find_frequent_phrases,
    score_collocations,
    top_collocations,
)
from holdfast.runtime import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    run_corpus_sql,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    create_df,
    collect_dicts,
    read_reference_sql,
    collect_sorted_tuples,
)

PHRASE_SCHEMA = "lang string, phrase string, words int, count long"


def count_ngrams(rows: list[tuple]) -> Counter:
    """Count every n-gram of up to five words per language, including the empty n-gram."""
    counts = Counter()
    for _, text, lang, *_ in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + 5, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def get_frequent_phrases(rows: list[tuple], min_count: int) -> list[tuple]:
    return sorted(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in count_ngrams(rows).items()
        if count >= min_count or not words
    )


def rank_collocations(
    rows: list[tuple], min_count: int, percent: int, k: int
) -> list[tuple]:
    counts, result = count_ngrams(rows), []
    for lang in {lang for lang, _ in counts}:
        frequent = {
            w: count
            for (ngram_lang, w), count in counts.items()
            if ngram_lang == lang and len(w) > 1 and count >= min_count
        }
        scored, total = [], counts[lang, ()]
        for words, count in frequent.items():
            phrase = " ".join(words)
            superphrases = [
                w
                for w in frequent
                if w != words and f" {phrase} " in f" {' '.join(w)} "
            ]
            if all(100 * frequent[longer] < percent * count for longer in superphrases):
                splits = [
                    (counts[lang, words[:i]], counts[lang, words[i:]])
                    for i in range(1, len(words))
                ]
                left, right = min(
                    splits,
                    key=lambda split: 1000 * count * total // (split[0] * split[1]),
                )
                scored.append(
                    (
                        phrase,
                        count,
                        left,
                        right,
                        total,
                        1000 * count * total // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:k], start=1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    """Documents in three languages, built from a few words and phrases. A third are duplicates."""
    rng = random.Random(2)
    vocabulary = [
        "a",
        "A",
        "É",
        "é",
        "￠",
        "😀",
        "b c",
        "new york city",
        "x y z u v w",
        ",",
        "\t",
    ]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(100)
    ]
    langs = rng.choices(["en", "", None], k=150)
    return [
        (i, text, langs[i], "", 0)
        for i, text in enumerate(texts + ["go go go on!"] * 50)
    ]


@pytest.mark.parametrize("shard_bytes", [10**6, 3000, 150])
def test_frequent_phrases_match_brute_force_at_any_local_support(
    spark, rows, shard_bytes
):
    phrases = find_frequent_phrases(
        create_df(spark, rows, DOCUMENT_SCHEMA), 8, shard_bytes=shard_bytes
    )
    assert collect_sorted_tuples(phrases) == get_frequent_phrases(rows, 8)


@pytest.mark.parametrize("percent", [100, 60])
def test_scores_and_ranks_match_brute_force(spark, rows, any_size, percent):
    phrases = materialize(
        find_frequent_phrases(create_df(spark, rows, DOCUMENT_SCHEMA), 4)
    )
    top_phrases = get_top_collocations(score_collocations(phrases, percent), 40)
    assert collect_sorted_tuples(top_phrases) == rank_collocations(rows, 4, percent, 40)


def test_shard_emits_only_locally_frequent_phrases_and_counts_all_candidates():
    miner = PhraseMiner(shards=2, min_count=6, max_words=1)
    shards = [
        pa.table({"shard": [shard], "lang": ["en"], "text": [text], "weight": [1]})
        for shard, text in enumerate([b"a a a a a b b c c c", b"a b b"])
    ]
    local_candidates = list(map(miner.mine, shards))
    assert [len(candidates) for candidates in local_candidates] == [1, 0]
    global_candidates = miner.unite(local_candidates[0])
    shard_counts = [
        miner.count(table, global_candidates.slice(i, 1)).to_pydict()
        for i, table in enumerate(shards)
    ]
    assert [dict(zip(c["phrase"], c["count"])) for c in shard_counts] == [
        {"": 10, "a": 5},
        {"": 3, "a": 1},
    ]


def test_phrases_with_hash_collisions_are_counted_separately(spark, rows, monkeypatch):
    monkeypatch.setattr("holdfast.llm.collocations.SLOTS_PER_BUCKET", 8)
    phrases = find_frequent_phrases(
        create_df(spark, rows, DOCUMENT_SCHEMA), 8, shard_bytes=500
    )
    assert collect_sorted_tuples(phrases) == get_frequent_phrases(rows, 8)


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**13 + 7
    left = 3 * 10**13 + 1
    right = 7 * 10**14 + 3
    total = 9 * 10**15 + 11
    counts = [("", 0, total), ("p", 1, left), ("q", 1, right), ("p q", 2, count)]
    scored = score_collocations(
        create_df(spark, [("en", *row) for row in counts], PHRASE_SCHEMA)
    )
    assert collect_sorted_tuples(scored, "score") == [
        (1000 * count * total // (left * right),)
    ]


def test_counts_include_all_edge_case_rows(spark):
    phrases = find_frequent_phrases(
        create_edge_case_documents(spark), 2, shard_bytes=50_000
    )
    assert collect_sorted_tuples(phrases) == get_frequent_phrases(EDGE_CASE_ROWS, 2)


@pytest.mark.parametrize("texts", [[], [None, "", " ."]])
def test_input_without_words_returns_no_phrases(spark, texts):
    phrases = materialize(find_frequent_phrases(documents(spark, texts), 1))
    assert (
        phrases.isEmpty()
        and get_top_collocations(score_collocations(phrases), 5).isEmpty()
    )


def test_both_passes_reuse_one_text_shuffle(spark, rows):
    phrases = find_frequent_phrases(
        materialize(create_df(spark, rows, DOCUMENT_SCHEMA)), 8, shard_bytes=500
    )
    phrases.collect()
    final_plan = (
        phrases._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1 and "Broadcast" not in final_plan


def test_job_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    expected = run_corpus_sql(read_reference_sql(top_collocations), input_dir)
    assert len(expected) > 20
    assert_same_rows(collect_dicts(top_collocations(spark, input_dir)), expected)
