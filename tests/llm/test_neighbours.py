import heapq
import math

import numpy as np
import pytest

from holdfast.llm import neighbours
from holdfast.llm.neighbours import (
    Codebooks,
    build_index,
    measure_recall,
    nearest_embeddings,
    search,
)
from tests.llm.support import with_conflicting_columns
from tests.support import data_dir, create_df, read_rows, collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def table(spark, vectors: np.ndarray):
    return create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)


def brute_force_neighbours(vectors: np.ndarray, every: int) -> list[tuple]:
    result = []
    for query_id in range(0, len(vectors), every):
        distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
        nearest_ids = [
            i for i in distances.argsort(kind="stable").tolist() if i != query_id
        ][:10]
        result += [
            (query_id, rank, i, distances[i])
            for rank, i in enumerate(nearest_ids, start=1)
        ]
    return result


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(q, i) for q, _, i, _ in actual} & {(q, i) for q, _, i, _ in expected}
    ) / len(expected)


def test_heap_traversal_orders_all_cells_by_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    centroids = np.array(
        [[*first, *second] for first in codebooks.first for second in codebooks.second]
    )
    for vector in rng.normal(size=(20, 5)):
        expected = np.square(centroids - vector).sum(axis=1).argsort().tolist()
        assert (
            codebooks.nearest_cells(vector, 35, np.ones(35, int), 1).tolist()
            == expected
        )
        assert codebooks.cells(vector[None]).tolist() == expected[:1]


@pytest.mark.parametrize(("count", "entries"), [(1, 1), (3, 200), (900, 1), (1, 10**6)])
def test_bounded_traversal_returns_exactly_the_nearest_cells(count, entries):
    rng = np.random.default_rng(3)
    codebooks = Codebooks(rng.normal(size=(60, 2)), rng.normal(size=(130, 3)))
    centroids = np.array(
        [[*first, *second] for first in codebooks.first for second in codebooks.second]
    )
    cell_sizes = rng.integers(3, size=len(centroids))
    for vector in rng.normal(size=(10, 5)):
        expected, total_entries = [], 0
        for cell in np.square(centroids - vector).sum(axis=1).argsort():
            if len(expected) < count or total_entries < entries:
                expected.append(cell)
                total_entries += cell_sizes[cell]
        assert (
            codebooks.nearest_cells(vector, count, cell_sizes, entries).tolist()
            == expected
        )


@pytest.mark.parametrize(("count", "most_steps"), [(50, 200), (1024**2, 8 * 1024)])
def test_heap_pops_are_bounded_for_a_million_cells(monkeypatch, count, most_steps):
    rng = np.random.default_rng(4)
    pop_calls = []
    original_heappop = heapq.heappop
    monkeypatch.setattr(
        heapq, "heappop", lambda heap: pop_calls.append(1) or original_heappop(heap)
    )
    codebooks = Codebooks(*rng.normal(size=(2, 1024, 8)))
    cells = codebooks.nearest_cells(
        rng.normal(size=16), count, np.ones(1024**2, int), 1
    )
    assert len(np.unique(cells)) == count and len(pop_calls) < most_steps


def test_recall_is_calibrated_on_full_dataset_despite_small_sample(spark):
    vectors = np.random.default_rng(5).normal(size=(12_000, 8))
    df = table(spark, vectors)
    index = build_index(df, recall=0.95, sample_size=200)
    result = collect_sorted_tuples(search(index, df.filter("vec_id % 50 = 0")))
    assert recall(result, brute_force_neighbours(vectors, 50)) == pytest.approx(
        0.95, abs=0.025
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_recall_and_exact_scores_on_sample_data(spark, scale):
    vectors = np.array(
        [row["embedding"] for row in read_rows(data_dir(scale), "embeddings")]
    )
    result = collect_sorted_tuples(nearest_embeddings(spark, data_dir(scale)))
    expected = brute_force_neighbours(vectors, 100)
    assert [row[:2] for row in result] == [row[:2] for row in expected] and recall(
        result, expected
    ) >= 0.9
    assert result == sorted(result, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in result:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-14
        )


def test_clustered_vectors_need_few_probes_when_fitted_on_a_sample(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(150, 16))[rng.integers(150, size=8000)]
    vectors += rng.normal(scale=0.15, size=vectors.shape)
    df = table(spark, vectors)
    index = build_index(df, sample_size=3000)
    assert index.cell_sizes.sum() == 8000 and index.probes < len(index.cell_sizes) / 10

    result = search(index, df.filter("vec_id % 50 = 0"))
    expected = brute_force_neighbours(vectors, 50)
    expected_df = create_df(
        spark, expected, "query_id long, rank int, vec_id long, score double"
    )
    assert (
        measure_recall(result, expected_df)
        == recall(collect_sorted_tuples(result), expected)
        >= 0.9
    )


def test_full_recall_is_exact_with_skewed_cell_and_many_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_NUMBERS_PER_TASK", 1)
    vectors = np.random.default_rng(2).integers(1, 5, size=(1800, 5)).astype(float)
    vectors[::3] = vectors[0]
    df = table(spark, vectors)
    result = search(build_index(df, recall=1), df.filter("vec_id % 4 = 0"))
    assert collect_sorted_tuples(result) == brute_force_neighbours(vectors, 4)


def test_duplicate_id_near_query_does_not_displace_other_neighbours(spark):
    duplicate_id_rows = [(1, [1.0 + offset / 100]) for offset in range(30)]
    df = create_df(
        spark,
        [*duplicate_id_rows, *[(i, [float(i)]) for i in range(2, 40)]],
        VECTOR_SCHEMA,
    )
    result = search(
        build_index(df, recall=1), create_df(spark, [(0, [1.0])], VECTOR_SCHEMA)
    )
    assert collect_sorted_tuples(result) == [(0, i, i, i - 1.0) for i in range(1, 11)]


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [3.0, 0.0]), (2, [0.0, 4.0]), (2, [0.0, 4.0]), (3, [0.0, 4.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    df = create_df(
        spark,
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, start=4)],
        VECTOR_SCHEMA,
    )
    df = with_conflicting_columns(df)
    assert collect_sorted_tuples(neighbours.nearest_neighbours(df, df)) == [
        (1, 1, 2, 5.0),
        (1, 2, 3, 5.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, 5.0),
        (3, 1, 2, 0.0),
        (3, 2, 1, 5.0),
    ]


def test_vectors_are_only_compared_within_the_same_dimension(spark):
    rows = [(1, [1.0]), (2, [3.0]), (3, [9.0]), (4, [3.0, 0.0]), (5, [0.0, 4.0])]
    df = create_df(spark, rows, VECTOR_SCHEMA)
    result = collect_sorted_tuples(
        neighbours.nearest_neighbours(df, df, k=1), "query_id", "vec_id", "score"
    )
    assert result == [(1, 2, 2.0), (2, 1, 2.0), (3, 2, 6.0), (4, 5, 5.0), (5, 4, 5.0)]
    assert neighbours.nearest_neighbours(df, df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="one length"):
        build_index(df)


@pytest.mark.parametrize("indexed", [[], [(1, [2.0])]])
def test_search_is_empty_without_candidates_or_queries(spark, indexed):
    index = build_index(create_df(spark, indexed, VECTOR_SCHEMA))
    assert search(index, create_df(spark, [(1, [2.0])], VECTOR_SCHEMA)).isEmpty()
    assert search(index, create_df(spark, [], VECTOR_SCHEMA)).isEmpty()
