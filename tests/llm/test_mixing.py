import math
import random
from collections import Counter, defaultdict
from functools import partial
from itertools import groupby

import pytest
from pyspark.sql.functions import col, spark_partition_id

from holdfast.llm import mixing
from holdfast.llm.mixing import apply_mix_plan, plan_mix, source_mix
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    write_table,
)
from tests.support import (
    data_dir,
    create_df,
    get_physical_plan,
    read_rows,
    collect_sorted_tuples,
)


def compute_capped_targets(sizes: dict, weights: dict, budget: float) -> dict:
    """Split the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (budget - sum(capped.values())) / (sum(uncapped.values()) or 1)
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if uncapped[name] * scale > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: weight * scale for name, weight in uncapped.items()}
        capped |= newly_capped


def assign_cyclic_weights(names) -> dict:
    sorted_names = sorted(names, key=lambda name: (name is None, name))
    return {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted_names)}


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: one dominant source and three small enough to hit their caps."""
    rng = random.Random(3)
    counts = {"A": 2, "a": 150, "b": 30, "\uffe0": 22, "\U0001f600": 20, None: 15}
    sources = [name for name, count in counts.items() for _ in range(count)]
    return [
        (i, generate_text(i, rng.randint(0, 40)), "en", name, 0)
        for i, name in enumerate(sources)
    ]


def test_targets_quotas_and_blocks_match_brute_force(spark, rows, any_size):
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(text.split())
    weights = assign_cyclic_weights(sizes)
    targets = compute_capped_targets(sizes, weights, sizes.total())
    assert sum(targets[name] == 3 * sizes[name] for name in sizes) == 3

    caps = {name: 3 * size for name, size in sizes.items()}
    cap_limited_sources = [
        name for name in weights if 16 * math.ceil(targets[name] / 16) > caps[name]
    ]
    remainders = Counter(
        {name: round(targets[name]) % 16 for name in cap_limited_sources}
    )
    block_counts, allocations = Counter(), []
    for _ in range(round((sizes.total() - remainders.total()) / 16)):
        eligible = [
            name
            for name in weights
            if 16 * (block_counts[name] + 1) + remainders[name] <= caps[name]
        ]
        selected = max(
            eligible,
            key=lambda name: (targets[name] - remainders[name])
            / (2 * block_counts[name] + 1),
        )
        block_counts[selected] += 1
        allocations.append((selected, 16))
    expected_quotas = Counter()
    expected_lengths = Counter()
    for block_index, (name, length) in enumerate(
        [*allocations, *(+remainders).items()]
    ):
        quota_key = block_index // 25, list(weights).index(name) + 1
        expected_lengths[quota_key, length] += 1
        expected_quotas[quota_key] += 1

    mix = plan_mix(
        create_df(spark, rows, DOCUMENT_SCHEMA), block_size=16, blocks_per_shard=25
    )
    assert {row[:2]: row.quota for row in mix.quotas.collect()} == expected_quotas

    block_lengths = Counter()
    position_counts = Counter()
    sampled_sizes = Counter()
    for piece in mix.pieces().collect():
        block_lengths[piece.shard, piece.source_no, piece.block] += piece.length
        position_counts.update(
            (piece.key.doc_id, piece.offset + i) for i in range(piece.length)
        )
        sampled_sizes[piece.key.doc_id] += piece.length
    assert (
        Counter((block[:2], length) for block, length in block_lengths.items())
        == expected_lengths
    )
    assert Counter(block[:2] for block in block_lengths) == expected_quotas
    assert abs(block_lengths.total() - sizes.total()) <= 16 / 2

    repeat_counts = defaultdict(set)
    for doc_id, text, _, source, _ in rows:
        repeat_counts[source].update(
            position_counts.pop((doc_id, i), 0) for i in range(len(text.split()))
        )
    assert not position_counts and all(
        max(n) <= min(min(n) + 1, 3) for n in repeat_counts.values()
    )
    assert collect_sorted_tuples(
        mix.taken(), "key.doc_id", "source_size", "target", "taken"
    ) == [
        (doc_id, sizes[source], pytest.approx(targets[source]), sampled_sizes[doc_id])
        for doc_id, _, _, source, _ in rows
    ]


def test_sources_smaller_than_a_block_reach_their_targets(spark):
    source_size_pairs = [("tiny", 300), ("small", 600), *[("hot", 5000)] * 20]
    docs = create_df(
        spark,
        [(doc_id, "", "", *row) for doc_id, row in enumerate(source_size_pairs)],
        DOCUMENT_SCHEMA,
    )
    mix = plan_mix(docs, size=col("n_chars"), block_size=1024)
    sampled_sizes = dict(mix.taken().groupBy("key.source").sum("taken").collect())
    assert sampled_sizes == {"tiny": 900, "small": 1800, "hot": 96 * 1024}
    copy_counts = Counter(row.source for row in apply_mix_plan(docs, mix).collect())
    assert copy_counts == {"tiny": 3, "small": 3, "hot": 20}


@pytest.mark.parametrize(
    ("divisor", "blocks"), [(mixing.divisor, [3, 2, 2]), (lambda n: n, [4, 2, 1])]
)
def test_divisor_method_determines_block_allocation(
    spark, tmp_path, monkeypatch, divisor, blocks
):
    """Allocate seven blocks by weights 53:24:23. D'Hondt divisors (1, 2, 3) favour the largest."""
    texts = [generate_text(0, num_words) for num_words in (30, 20, 20)]
    folder = write_table(
        tmp_path, "documents", doc_id=[0, 1, 2], text=texts, source=list("abc")
    )
    plan_weighted_mix = partial(
        plan_mix, weights=[53, 24, 23], block_size=10, blocks_per_shard=3
    )
    monkeypatch.setattr(mixing, "plan_mix", plan_weighted_mix)
    monkeypatch.setattr(mixing, "divisor", divisor)
    mix = sorted(source_mix(spark, folder).collect())
    assert [row.taken for row in mix] == [10 * count for count in blocks]
    assert {shard for row in mix for shard in row.shards} == {0, 1, 2}


def test_shards_meet_quotas_and_are_contiguous_within_partitions(spark, any_size):
    """Each document is exactly one block, and the input is sorted by source."""
    input_rows = [
        (i, generate_text(i, 10), "abc"[i // 80], "clashing") for i in range(240)
    ]
    docs = create_df(
        spark, input_rows, "doc_id long, text string, source string, shard string"
    )
    mix = plan_mix(docs, block_size=10, blocks_per_shard=16)
    mixed_rows = (
        apply_mix_plan(docs, mix, "shard")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected_quotas = {
        (shard, name): n for shard in range(15) for name, n in zip("abc", (10, 4, 2))
    }
    assert Counter((row.shard, row.source) for row in mixed_rows) == expected_quotas
    assert len(list(groupby((row.task, row.shard) for row in mixed_rows))) == 15
    assert len(list(groupby(row.source for row in mixed_rows))) > 2 * len(
        expected_quotas
    )


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark, rows):
    def collect_pieces(input_rows, num_partitions, seed):
        docs = create_df(spark, input_rows, DOCUMENT_SCHEMA).repartition(num_partitions)
        pieces = plan_mix(docs, block_size=16, blocks_per_shard=25, seed=seed).pieces()
        return collect_sorted_tuples(
            pieces, "shard", "key.doc_id", "lap", "offset", "length"
        )

    assert (
        collect_pieces(rows, 1, 0)
        == collect_pieces(rows[::-1], 5, 0)
        != collect_pieces(rows, 1, 1)
    )


def test_named_weights_and_size_column_with_budget_exceeding_all_caps(spark):
    source_size_pairs = [("a", 10), (None, 20), ("c", 900), ("a", -5)]
    rows = [
        (doc_id, "", "", *row) for doc_id, row in enumerate(source_size_pairs, start=1)
    ]
    mix = plan_mix(
        create_df(spark, rows, DOCUMENT_SCHEMA), {"a": 1, None: 9}, size=col("n_chars")
    )
    allocations = collect_sorted_tuples(mix.taken(), "key.doc_id", "target", "taken")
    assert allocations == [(1, 30, 30), (2, 60, 60), (3, 0, 0), (4, 30, 0)]


def test_edge_case_rows_are_counted_and_upsampled_intact(spark):
    docs = create_edge_case_documents(spark)
    mix = plan_mix(docs)
    allocations = mix.taken().collect()
    assert Counter(row.key.doc_id for row in allocations) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert abs(sum(row.taken - row.size for row in allocations)) <= mix.block_size / 2
    assert all(row.taken <= 3 * row.size for row in allocations)

    mixed_docs = apply_mix_plan(docs, mix)
    assert mixed_docs.columns == docs.columns and set(mixed_docs.collect()) <= set(
        docs.collect()
    )
    copy_counts = Counter(row.doc_id for row in mixed_docs.collect())
    assert (
        copy_counts[1],
        copy_counts[2],
        copy_counts[4],
        copy_counts[6],
        copy_counts[7],
    ) == (0, 0, 3, 1, 6)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_produces_empty_mix(spark, texts):
    docs = documents(spark, texts)
    mix = plan_mix(docs)
    assert collect_sorted_tuples(mix.taken(), "target", "taken") == [(0, 0)] * len(
        texts
    )
    assert apply_mix_plan(docs, mix).isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="weight"):
        plan_mix(documents(spark, ["a"]), [1, -1])


def test_sample_data_sources_are_within_half_a_percent_of_targets(spark):
    folder, sizes = data_dir("sf0.001"), Counter()
    for row in read_rows(folder, "documents"):
        sizes[row["source"]] += len(row["text"].encode().split())
    mix = source_mix(spark, folder)
    sampled_sizes = dict(mix.groupBy("source").sum("taken").collect())
    assert sampled_sizes == pytest.approx(
        compute_capped_targets(sizes, assign_cyclic_weights(sizes), sizes.total()),
        rel=0.005,
    )
    assert not any(
        keyword in get_physical_plan(mix)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
