import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from holdfast.llm import simhash, tasks
from holdfast.llm.components import find_component_roots
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
    find_connected_components,
)
from tests.support import (
    data_dir,
    create_df,
    get_physical_plan,
    read_rows,
    collect_sorted_tuples,
)


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(fingerprints: dict[int, int], max_distance: int = 4) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        p
        for p in pairs
        if ((fingerprints[p[0]] ^ fingerprints[p[1]]) % 2**64).bit_count()
        <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def flip_bits(
    rng: random.Random, value: int, num_bits: int, positions=range(64)
) -> int:
    flipped = value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))
    return (flipped + 2**63) % 2**64 - 2**63


def collect_fingerprint_links(spark, fingerprints: set[int], **options) -> list[tuple]:
    df = create_df(spark, [(value,) for value in fingerprints], "fingerprint long")
    return collect_sorted_tuples(simhash.link_fingerprints(df, **options))


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 6])
def test_links_match_brute_force_regardless_of_differing_bit_positions(
    spark, max_distance
):
    rng, fingerprints = random.Random(max_distance), {0, -1, -(2**63)}
    for _ in range(300):
        base = flip_bits(rng, rng.getrandbits(64), 0)
        fingerprints |= {
            base,
            *(flip_bits(rng, base, max_distance + extra_bits) for extra_bits in (0, 1)),
        }
    edges = collect_fingerprint_links(spark, fingerprints, max_distance=max_distance)
    assert find_connected_components(fingerprints, edges) == components(
        {v: v for v in fingerprints}, max_distance
    )


def test_tiling_a_skewed_anchor_preserves_components(spark, any_size):
    # The low 32 bits are nearly identical, so most pairs become candidates only through that half.
    rng, fingerprints = random.Random(1), set()
    for _ in range(200):
        base = flip_bits(rng, rng.getrandbits(32) << 32, 1, range(3))
        fingerprints |= {
            base,
            flip_bits(rng, flip_bits(rng, base, 1, range(3)), 3, range(32, 64)),
        }
    edges = collect_fingerprint_links(spark, fingerprints, tile_side=32)
    assert find_connected_components(fingerprints, edges) == components(
        {v: v for v in fingerprints}
    )


def test_dense_group_has_linear_edge_count(spark):
    fingerprints = {
        sum(1 << bit for bit in bits) for bits in combinations(range(63), 2)
    }
    edges = collect_fingerprint_links(spark, fingerprints)
    assert len(edges) < 10 * len(fingerprints)
    assert set(find_connected_components(fingerprints, edges).values()) == {3}


def test_finds_components_of_long_chain_and_large_star_graphs(spark, large):
    rng = random.Random(4)
    nodes = rng.sample(range(-5000, 5000), 1500)
    edges = [
        *zip(nodes[:300], nodes[1:300]),
        *[(nodes[300], node) for node in nodes[300:1000]],
    ]
    edges += [tuple(rng.sample(nodes[1000:], 2)) for _ in range(250)] * 2
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        roots = collect_sorted_tuples(
            find_component_roots(create_df(spark, edges, "node long, parent long"))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert roots == sorted(
        (n, r) for n, r in find_connected_components(nodes, edges).items() if n != r
    )


def test_groups_are_not_split_across_chunks(monkeypatch):
    monkeypatch.setattr(tasks, "CHUNK_ROWS", 4)
    keys = np.repeat([1, 2, 3, 4, 5], [1, 9, 2, 2, 3])
    batches = pa.table({"key": keys}).to_batches(max_chunksize=3)
    chunks = [chunk.tolist() for (chunk,) in tasks.iter_complete_groups(batches)]
    assert sum(chunks, []) == keys.tolist()
    assert len(chunks) > 2 and sum(len(set(chunk)) for chunk in chunks) == 5


def test_groups_match_brute_force_on_sample_data(spark):
    folder = data_dir("sf0.01")
    fingerprints = {
        row["doc_id"]: plain_simhash(row["text"])
        for row in read_rows(folder, "documents")
    }
    expected = [
        (i, f"{fingerprints[i]:016x}", root)
        for i, root in sorted(components(fingerprints).items())
    ]
    assert collect_sorted_tuples(simhash.simhash_groups(spark, folder)) == expected


def test_keeps_one_row_per_group_with_many_exact_duplicates(spark, any_size):
    original = generate_text("original", 2000)
    texts = [
        (original, f"{original} {generate_text(i, i % 7)}", generate_text(i, 50))[i % 3]
        for i in range(90)
    ]
    expected = components(dict(enumerate(map(plain_simhash, texts))))
    assert Counter(expected.values())[0] == 60
    deduped = simhash.drop_near_duplicates(documents(spark, texts))
    assert [doc_id for (doc_id,) in collect_sorted_tuples(deduped, "doc_id")] == sorted(
        set(expected.values())
    )


def test_shuffles_only_duplicated_texts_and_only_once(spark, large):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    branches = get_physical_plan(simhash.drop_near_duplicates(docs)).split("\n   +- ")
    plans_above_scan = [branch.partition("FileScan")[0] for branch in branches]
    assert [plan.count("Exchange") for plan in plans_above_scan] == [0, 1]


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    expected_groups = [1, 1, 1, 4, 5, 6, 7, 7, 7, None, 1, -(2**63)]
    result = simhash.find_near_duplicate_groups(docs).collect()
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in result
    ) == Counter(
        (row[0], plain_simhash(row[1]), group)
        for row, group in zip(EDGE_CASE_ROWS, expected_groups)
    )
    deduped = simhash.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert Counter(row.doc_id for row in deduped.collect()) == Counter(
        set(expected_groups)
    )


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
