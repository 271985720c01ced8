"""Approximate nearest neighbour search using an inverted multi-index.

The two halves of a vector are quantised separately, so K centroids per half give K x K cells. A
query uses a heap to traverse the cells in order of the summed distances of both halves, and every
entry in a probed cell is reranked by exact Euclidean distance.

Cells are concatenated and split into evenly sized blocks, which spreads out skewed cells and
coalesces sparse ones. A query is sent only to the blocks that contain its cells, along with a
bitmap of the cells to probe.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from holdfast.llm.corpus import read_table
from holdfast.llm.tasks import expand_ranges, to_list_array
from holdfast.operators.frames import union_all
from holdfast.operators.joins import lookup
from holdfast.runtime import materialize

NUM_NEIGHBOURS = 10
ENTRIES_PER_CELL = 8
MAX_CENTROIDS = 1024
K_MEANS_ITERATIONS = 12
NUM_CALIBRATION_QUERIES = 256
FIRST_RUN = 16
MIN_BLOCK_ENTRIES = 256
MAX_NUMBERS_PER_TASK = 2**21
ELEMENTS_PER_CHUNK = 2**15


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of a vector. A cell pairs one from each half."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances to each half's centroids, up to a per-vector constant."""
        first, second = np.hsplit(vectors, [self.first.shape[1]])
        return _partial_squared_distances(
            first, self.first
        ), _partial_squared_distances(second, self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first_dists, second_dists = self.distances(vectors)
        return first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(
            axis=1
        )

    def walk(self, vector: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all cells and their summed distances in runs, ordered by each run's nearest cell.

        The heap holds only the search frontier. Cells in a run share their first centroid, and each
        run is twice as long as that centroid's previous one, so K x K cells take about K log K steps.
        """
        first_dists, second_dists = (dists[0] for dists in self.distances(vector[None]))
        rows, columns = (
            dists.argsort(kind="stable") for dists in (first_dists, second_dists)
        )
        first_dists, second_dists = first_dists[rows], second_dists[columns]
        frontier = [(first_dists[0] + second_dists[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            end = 2 * j + FIRST_RUN
            yield rows[i] * len(second_dists) + columns[j:end], first_dists[
                i
            ] + second_dists[j:end]
            if j == 0 and i + 1 < len(first_dists):
                heapq.heappush(
                    frontier, (first_dists[i + 1] + second_dists[0], i + 1, 0)
                )
            if end < len(second_dists):
                heapq.heappush(frontier, (first_dists[i] + second_dists[end], i, end))

    def nearest_cells(
        self, vector: np.ndarray, count: int, cell_sizes: np.ndarray, min_entries: int
    ) -> np.ndarray:
        """Return the `count` nearest cells in order, plus any more needed to reach `min_entries`.

        Once enough cells and entries have been seen, the farthest required cell gives an upper
        bound on the distance. Traversal stops at the first run that starts beyond that bound.
        """
        runs = []
        cells_seen = 0
        entries_seen = 0
        upper_bound = None

        def select_cells() -> tuple[np.ndarray, np.ndarray]:
            cells, distances = map(np.concatenate, zip(*runs))
            order = distances.argsort(kind="stable")
            min_cells = (
                np.searchsorted(np.cumsum(cell_sizes[cells[order]]), min_entries) + 1
            )
            order = order[: max(count, min_cells)]
            return cells[order], distances[order]

        for cells, distances in self.walk(vector):
            if upper_bound is not None and distances[0] > upper_bound:
                break
            runs.append((cells, distances))
            if upper_bound is None:
                cells_seen += len(cells)
                entries_seen += cell_sizes[cells].sum()
                if cells_seen >= count and entries_seen >= min_entries:
                    upper_bound = select_cells()[1][-1]
        return select_cells()[0]


@dataclass(frozen=True)
class MultiIndex:
    """Materialized index `entries` (vec_id, vector, cell) and the number of cells to probe per query."""

    entries: DataFrame
    dimension: int
    codebooks: Codebooks
    cell_sizes: np.ndarray
    probes: int


def build_index(
    vectors: DataFrame,
    recall: float = 0.96,
    sample_size: int = 20_000,
    seed: int = 0,
    max_centroids: int = MAX_CENTROIDS,
) -> MultiIndex:
    """Index the valid rows of `vectors` (vec_id, embedding), which must all have the same dimension.

    Up to `max_centroids` centroids per half are fitted on at most `sample_size` rows; tasks hold a
    count for each centroid pair. Up to `NUM_CALIBRATION_QUERIES` held-out rows are searched by brute
    force over all rows to calibrate how many cells must be probed to reach `recall`. A `recall` of 1
    probes all cells and is exact.

    Rows are skipped if the id is null, or the vector is null, all zeros, or contains a null or
    non-finite value. Other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(size("vector")).count().take(2) or [(1, 0)]
    if len(dimension_counts) > 1:
        raise ValueError(
            "An index holds vectors of one length; use nearest_neighbours for more"
        )
    ((dimension, row_count),) = dimension_counts

    sample_key = pmod(xxhash64(lit(seed), "vec_id", "vector"), lit(max(row_count, 1)))
    num_samples = sample_size + NUM_CALIBRATION_QUERIES
    sampled = (
        valid_vectors.filter(sample_key < 2 * num_samples)
        .distinct()
        .orderBy(sample_key, "vec_id", "vector")
    )
    sample = _to_matrix(sampled.limit(num_samples).toArrow()["vector"], dimension)
    if not len(sample):
        sample = np.zeros((1, dimension))
    # Hold out the calibration queries: training rows would underestimate the number of probes needed.
    holdout_size = min(NUM_CALIBRATION_QUERIES, len(sample) // 2)
    calibration_queries = np.unique(sample[: holdout_size or 1], axis=0)
    sample = sample[holdout_size:][:sample_size]
    num_centroids = min(math.isqrt(row_count // ENTRIES_PER_CELL) + 1, max_centroids)
    rng = np.random.default_rng(seed)
    halves = np.hsplit(sample, [dimension // 2])
    codebooks = Codebooks(*[_fit_k_means(half, num_centroids, rng) for half in halves])

    @arrow_udf("int")
    def assign_cell(batch: pa.Array) -> pa.Array:
        chunks = np.array_split(_to_matrix(batch, dimension), len(batch) // 1024 + 1)
        return pa.array(
            np.concatenate([codebooks.cells(chunk) for chunk in chunks]), pa.int32()
        )

    entries = materialize(valid_vectors.withColumn("cell", assign_cell("vector")))
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    probes = (
        len(cell_sizes)
        if recall >= 1
        else _calibrate_probe_count(recall, codebooks, calibration_queries, entries)
    )
    return MultiIndex(entries, dimension, codebooks, cell_sizes, probes)


def search(index: MultiIndex, queries: DataFrame, k: int = NUM_NEIGHBOURS) -> DataFrame:
    """Return the `k` nearest entries found for each query: query_id, rank, vec_id and exact `score`.

    `queries` has the same columns as the indexed table, and invalid rows are skipped in the same way.
    A query never matches its own id or a vector of another dimension, and probes additional cells
    until it has enough candidates. Ties go to the smaller id. Rows that share an id are deduplicated,
    keeping the minimum distance.
    """
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    rows_per_task = max(MAX_NUMBERS_PER_TASK // index.dimension, MIN_BLOCK_ENTRIES)
    target_block_size = int(index.cell_sizes.sum()) // (4 * parallelism)
    layout = _CellLayout(
        index.cell_sizes, min(max(target_block_size, MIN_BLOCK_ENTRIES), rows_per_task)
    )

    valid_queries = _filter_valid_vectors(queries).filter(
        size("vector") == index.dimension
    )
    query_count = valid_queries.count()
    max_salts = query_count // rows_per_task + 1
    probe_cells = partial(_probe_cells, index.codebooks, layout, index.probes, k)
    requests = valid_queries.repartition(
        max(max_salts, min(parallelism, query_count // 64)), "vec_id"
    ).mapInArrow(
        probe_cells,
        "query_id long, vector array<double>, block long, first_cell long, cell_bits binary",
    )
    assign_block = arrow_udf(
        lambda cells, id_hashes: pa.array(layout.block_of(cells, id_hashes)), "long"
    )
    entries = index.entries.withColumn(
        "block", assign_block("cell", xxhash64("vec_id"))
    )

    # Salt hot blocks by `lane`, replicating a block only when it has too many queries for one task.
    num_salts = lit(1)
    if max_salts > 1:
        requests, num_salts = materialize(requests), col("lanes")
        required_salts = ceil(F.count("*") / rows_per_task).cast("int").alias("lanes")
        salts_per_block = materialize(requests.groupBy("block").agg(required_salts))
        requests = lookup(requests, salts_per_block, on="block", spread_by="query_id")
        entries = entries.join(salts_per_block, "block")
    requests = requests.withColumn("lane", pmod(F.hash("query_id"), num_salts))
    entries = entries.withColumn("lane", explode(sequence(lit(0), num_salts - 1)))
    num_partitions = min(layout.blocks * max_salts, 100 * parallelism)
    grouped = [
        df.drop("lanes")
        .repartition(num_partitions, "block", "lane")
        .groupBy("block", "lane")
        for df in (entries, requests)
    ]
    candidates = (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(
            lambda block, block_requests: _rerank(block, block_requests, k),
            "query_id long, vec_id long, score double",
        )
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        candidates.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = NUM_NEIGHBOURS, **index_options
) -> DataFrame:
    """Build and `search` a separate index for each vector dimension present in `queries`."""
    dimensions = [
        row[0]
        for row in _filter_valid_vectors(queries)
        .select(size("vector"))
        .distinct()
        .collect()
    ]
    vectors_by_dimension = [
        vectors.filter(size("embedding") == dimension)
        for dimension in dimensions or [0]
    ]
    return union_all(
        search(build_index(df, **index_options), queries, k)
        for df in vectors_by_dimension
    )


def measure_recall(results: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the fraction of `ground_truth` neighbours in `results`, or None if `ground_truth` is empty."""
    hits = results.select("query_id", "vec_id", lit(True).alias("hit"))
    joined = ground_truth.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return joined.agg(try_divide(F.count("hit"), F.count("*"))).first()[0]


class _CellLayout:
    """Maps cells to blocks by concatenating all cells and splitting them at fixed intervals."""

    def __init__(self, cell_sizes: np.ndarray, block_entries: int):
        self.sizes = cell_sizes
        self.block_entries = block_entries
        self.starts = np.cumsum(cell_sizes) - cell_sizes
        self.blocks = int(cell_sizes.sum()) // block_entries + 1

    def block_of(self, cells: pa.Array, id_hashes: pa.Array) -> np.ndarray:
        cell_ids = cells.to_numpy()
        return (
            self.starts[cell_ids] + id_hashes.to_numpy() % self.sizes[cell_ids]
        ) // self.block_entries

    def by_block(self, cells: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the blocks that contain entries of `cells`, and the sorted cells for each block."""
        cells = np.sort(cells[self.sizes[cells] > 0])
        first_block = self.starts[cells] // self.block_entries
        last_block = (self.starts[cells] + self.sizes[cells] - 1) // self.block_entries
        cell_indices, blocks = expand_ranges(first_block, last_block - first_block + 1)
        unique_blocks, offsets = np.unique(blocks, return_index=True)
        return unique_blocks, np.split(cells[cell_indices], offsets[1:])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("vector", lambda x: x != 0)
    return df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _fit_k_means(
    points: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to `count` centroids, using k-means++ seeding so duplicate vectors don't dominate."""
    centroids = [points[0]]
    min_sq_dists = np.square(points - points[0]).sum(axis=1)
    while len(centroids) < count and 0 < min_sq_dists.sum() < math.inf:
        centroids.append(
            points[rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())]
        )
        min_sq_dists = np.minimum(
            min_sq_dists, np.square(points - centroids[-1]).sum(axis=1)
        )
    centroids = np.array(centroids)
    chunks = np.array_split(points, len(points) // 1024 + 1)
    for _ in range(K_MEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _partial_squared_distances(chunk, centroids).argmin(axis=1)
                for chunk in chunks
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _calibrate_probe_count(
    recall: float, codebooks: Codebooks, pilots: np.ndarray, entries: DataFrame
) -> int:
    """Return the number of cells the calibration queries (`pilots`) must probe to reach `recall`."""
    candidates = entries.select("vector", "cell").mapInArrow(
        partial(_find_neighbour_cells, pilots),
        "pilot long, remoteness double, cell long",
    )
    # Skip rank 1, which is the calibration query itself.
    rank = row_number().over(Window.partitionBy("pilot").orderBy("remoteness", "cell"))
    neighbours = candidates.withColumn("rank", rank).filter(
        col("rank").between(2, NUM_NEIGHBOURS + 1)
    )
    all_first_dists, all_second_dists = codebooks.distances(pilots)
    probe_counts = [1]
    for query_idx, cells in (
        neighbours.groupBy("pilot").agg(collect_list("cell")).collect()
    ):
        first_dists = all_first_dists[query_idx]
        second_dists = all_second_dists[query_idx]
        rows, columns = np.divmod(cells, len(second_dists))
        cell_dists = first_dists[rows] + second_dists[columns]
        probe_counts += list(
            np.searchsorted(
                np.sort(second_dists), cell_dists[:, None] - first_dists
            ).sum(axis=1)
            + 1
        )
    return int(np.quantile(probe_counts, recall, method="higher"))


def _find_neighbour_cells(
    pilots: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the cells of the partition's `NUM_NEIGHBOURS` + 1 nearest entries per calibration query."""
    dists, cells = np.empty((len(pilots), 0)), np.empty((len(pilots), 0), np.int64)
    for chunk in (
        batch[start : start + 1024]
        for batch in batches
        for start in range(0, len(batch), 1024)
    ):
        dists = np.hstack(
            [
                dists,
                _partial_squared_distances(
                    pilots, _to_matrix(chunk["vector"], pilots.shape[1])
                ),
            ]
        )
        cells = np.hstack([cells, np.tile(chunk["cell"].to_numpy(), (len(pilots), 1))])
        if dists.shape[1] > NUM_NEIGHBOURS:
            nearest = dists.argpartition(NUM_NEIGHBOURS)[:, : NUM_NEIGHBOURS + 1]
            dists, cells = (
                np.take_along_axis(values, nearest, axis=1) for values in (dists, cells)
            )
    query_indices = np.repeat(np.arange(len(pilots)), dists.shape[1])
    yield pa.record_batch(
        {"pilot": query_indices, "remoteness": dists.ravel(), "cell": cells.ravel()}
    )


def _probe_cells(
    codebooks: Codebooks,
    layout: _CellLayout,
    probes: int,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for query_id, vector in zip(*batch.columns):
            vector = np.array(vector.as_py(), np.float64)
            cells = codebooks.nearest_cells(vector, probes, layout.sizes, 4 * k + 1)
            blocks, cells_by_block = layout.by_block(cells)
            if len(blocks):
                bitmaps = [
                    np.packbits(np.bincount(cell_ids - cell_ids[0])).tobytes()
                    for cell_ids in cells_by_block
                ]
                yield pa.record_batch(
                    {
                        "query_id": pa.repeat(query_id, len(blocks)),
                        "vector": to_list_array([vector] * len(blocks)),
                        "block": blocks,
                        "first_cell": np.array(
                            [cell_ids[0] for cell_ids in cells_by_block], np.int64
                        ),
                        "cell_bits": pa.array(bitmaps, pa.binary()),
                    }
                )


def _rerank(entries: pa.Table, requests: pa.Table, k: int) -> pa.Table:
    """Return the `k` nearest ids for each query, among the cells it probes in this block."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(entries):
        entries = entries.sort_by("cell")
        ids = entries["vec_id"].to_numpy()
        cells = entries["cell"].to_numpy()
        vectors = _to_matrix(entries["vector"], len(entries["vector"][0]))
        # Keep enough rows to guarantee k distinct ids, even if the block contains duplicate ids.
        num_candidates = k + len(ids) - len(np.unique(ids))
        request_columns = [
            requests[name].to_pylist()
            for name in ("query_id", "first_cell", "cell_bits")
        ]
        for query, query_id, first_cell, bitmap in zip(
            requests["vector"], *request_columns
        ):
            cell_mask = np.unpackbits(np.frombuffer(bitmap, np.uint8))
            start, end = np.searchsorted(
                cells, [first_cell, first_cell + len(cell_mask)]
            )
            rows = start + np.flatnonzero(cell_mask[cells[start:end] - first_cell])
            rows = rows[ids[rows] != query_id]
            scores = _exact_distances(vectors, rows, query.values.to_numpy())
            if len(rows) > num_candidates:
                within_cutoff = (
                    scores
                    <= np.partition(scores, num_candidates - 1)[num_candidates - 1]
                )
                rows = rows[within_cutoff]
                scores = scores[within_cutoff]
            order = np.lexsort((ids[rows], scores))
            top_k = order[
                np.sort(np.unique(ids[rows[order]], return_index=True)[1])[:k]
            ]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _exact_distances(
    vectors: np.ndarray, rows: np.ndarray, query: np.ndarray
) -> np.ndarray:
    """Compute exact Euclidean distances from `query` to `rows`, in chunks that fit in the CPU cache."""
    sq_dists = np.empty(len(rows))
    chunk_size = ELEMENTS_PER_CHUNK // len(query) + 1
    for start in range(0, len(rows), chunk_size):
        diffs = vectors.take(rows[start : start + chunk_size], axis=0)
        diffs -= query
        np.einsum("ij,ij->i", diffs, diffs, out=sq_dists[start : start + chunk_size])
    return np.sqrt(sq_dists)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of those whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter(col("vec_id") % 100 == 0))
