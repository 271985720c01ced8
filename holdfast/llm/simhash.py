"""SimHash near-duplicate detection, using anchor-point covering to generate candidate pairs.

The anchors are the codewords of a covering code, the Hamming code of length 31: every 31-bit value
is within 1 bit of exactly one codeword, its home anchor. A value within `t` bits of another is
within `1 + t` bits of that value's home anchor. Each fingerprint is therefore replicated to the
anchors within the covering radius plus the threshold (the probe side) and compared with the
fingerprints that have that home anchor (the build side).

A single code over all 64 bits would need over a thousand replicas. Instead, each half of the
fingerprint has its own anchors and a share of the threshold: a Hamming distance of 4 implies at
most 2 in the first half or at most 1 in the second. This needs about 90 replicas across 134 million
anchors and has no false negatives.
"""

import json
import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    lit,
    lower,
    lpad,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from holdfast.llm.components import (
    EDGE_SCHEMA,
    find_component_roots,
    compute_star_edges,
)
from holdfast.llm.corpus import read_table
from holdfast.llm.tasks import (
    expand_ranges,
    make_row_udf,
    repartition_small_input,
    iter_complete_groups,
)
from holdfast.operators.bloom import with_match_flag
from holdfast.operators.joins import lookup
from holdfast.runtime import materialize, task_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

PARITY_BITS = 5
CODE_BITS = 2**PARITY_BITS - 1
COVERING_RADIUS = 1

TILE_SIZE = 2048
PAIRS_PER_CHUNK = 1_000_000
SHINGLES_PER_CHUNK = 50_000


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    A-Z are lowercased, and every occurrence of a shingle counts. Text shorter than a shingle is
    treated as one shingle, and null or blank text hashes to 0.
    """
    utf8 = coalesce(text, lit("")).cast("binary")
    return make_row_udf(partial(_simhash, shingle_words), "long")(utf8)


def find_near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the `fingerprint` and `component_id` of every row in `docs` (doc_id, text).

    Fingerprints are linked when their Hamming distance is at most `max_distance`, and each
    connected component is identified by its smallest document ID. Null and blank texts match each
    other. Rows with null or duplicate IDs are preserved, and a component containing only null IDs
    has a null `component_id`. Other columns are ignored.
    """
    members, representatives = _build_groups(docs, max_distance, shingle_words)
    duplicate_groups = materialize(representatives.filter(col("size") > 1))
    return lookup(members, duplicate_groups, on="root", spread_by="member").select(
        "member.doc_id",
        "fingerprint",
        coalesce("leader", "member")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest ID is kept, nulls last. Ties are broken by text hash and then by row
    values, so exact duplicate rows are kept once. A Bloom filter lets documents with no near
    duplicates skip the shuffle.
    """
    members, representatives = _build_groups(docs, max_distance, shingle_words)
    representatives = materialize(representatives)
    duplicate_groups = representatives.filter(col("size") > 1).select("root")
    duplicate_members = lookup(
        members, duplicate_groups, on="root", spread_by="member", how="left_semi"
    )
    tiebreaker = to_json(
        struct(*[docs[i] for i, name in enumerate(docs.columns) if name != "text"])
    )
    # Cast the key to the type of `leader` so the aggregation and the join share one shuffle.
    key = _member_key().cast(representatives.schema["leader"].dataType)
    rows = docs.select("doc_id", key, struct("*"), tiebreaker).toDF(
        "doc_id", "leader", "row", "rest"
    )
    candidate_ids = materialize(duplicate_members.select("member.doc_id"))
    rows = with_match_flag(rows, candidate_ids, ["doc_id"], "suspect")
    deduplicated = (
        rows.filter("suspect").groupBy("leader").agg(min_by("row", "rest").alias("row"))
    )
    singletons = rows.filter(~col("suspect"))
    return singletons.select("row.*").union(
        deduplicated.join(representatives, "leader").select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (node, parent) that span the connected components of the `fingerprint` values.

    Fingerprints are deduplicated first. Skewed anchors are split into tiles of about `tile_side`
    build rows by `tile_side` probe rows, and each task emits a spanning forest, not all pairs.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("The distance must be from 0 to 7 bits")
    flip_masks = _build_flip_masks(max_distance)
    replication_factor = sum(map(len, flip_masks)) // 2 ** (PARITY_BITS + 1) + 3
    num_partitions = task_count(
        fingerprints.sparkSession, fingerprints.count() * replication_factor
    )
    distinct = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions, "fingerprint")
    )
    halves = distinct.withColumn("half", explode(_split_fingerprint(max_distance)))

    build_side = halves.select(
        "fingerprint", _home().alias("anchor"), lit(False).alias("visits")
    )
    probe_side = _replicate_to_anchors(halves, flip_masks).select(
        "fingerprint", "anchor", lit(True)
    )
    skewed_anchors = materialize(
        _find_skewed_anchors(halves, flip_masks, tile_side, num_partitions)
    )
    replicas = lookup(
        build_side.union(probe_side),
        skewed_anchors,
        on="anchor",
        spread_by="fingerprint",
    )
    tiles = (
        _replicate_to_tiles(replicas)
        .repartition(num_partitions, "tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(partial(_link_tiles, max_distance), EDGE_SCHEMA)


def _simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, SHINGLES_PER_CHUNK):
        shifted = [
            words[start + i : start + i + SHINGLES_PER_CHUNK] for i in range(width)
        ]
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view(">i8")[0])


def _member_key() -> Column:
    """Build a document key that sorts by ID (nulls last), then by text hash."""
    is_null_id = col("doc_id").isNull().alias("unnamed")
    return struct(is_null_id, "doc_id", xxhash64("text").alias("text_hash"))


def _build_groups(
    docs: DataFrame, max_distance: int, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return members with their group's `root` fingerprint, and each group's size and `leader`."""
    hashed = materialize(
        repartition_small_input(docs).select(
            _member_key().alias("member"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    roots = find_component_roots(link_fingerprints(hashed, max_distance))
    members = lookup(
        hashed,
        roots.withColumnRenamed("node", "fingerprint"),
        on="fingerprint",
        spread_by="member",
    ).withColumn("root", coalesce("root", "fingerprint"))
    representatives = members.groupBy("root").agg(
        count("*").alias("size"), F.min("member").alias("leader")
    )
    return members, representatives


def _half_distance_thresholds(max_distance: int) -> list[int]:
    """Return per-half distance thresholds such that every matching pair meets at least one."""
    first = max_distance // 2
    return [first, max_distance - 1 - first] if max_distance else [0]


def _split_fingerprint(max_distance: int) -> Column:
    """Extract 31 bits from each half of the fingerprint, prefixed with the half's index."""
    return array(
        *[
            shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(2**CODE_BITS - 1)
            + (half << CODE_BITS)
            for half in range(len(_half_distance_thresholds(max_distance)))
        ]
    )


def _syndrome() -> Column:
    """Return 0 if the half is a codeword, otherwise the 1-based position of the bit to flip."""
    parity_masks = [
        sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> parity_bit & 1)
        for parity_bit in range(PARITY_BITS)
    ]
    parities = [bit_count(col("half").bitwiseAND(mask)) % 2 for mask in parity_masks]
    return sum(parity * 2**parity_bit for parity_bit, parity in enumerate(parities))


def _home() -> Column:
    flip_mask = shiftright(
        call_function("shiftleft", lit(1).cast("long"), _syndrome()), 1
    )
    return col("half").bitwiseXOR(flip_mask)


def _build_flip_masks(max_distance: int) -> list[list[int]]:
    """Build the XOR masks that yield a codeword, indexed by half and syndrome.

    The number of bits set in a mask is at most the covering radius plus the half's threshold.
    """
    flip_masks = []
    for threshold in _half_distance_thresholds(max_distance):
        masks_by_syndrome = [[] for _ in range(2**PARITY_BITS)]
        for weight in range(COVERING_RADIUS + threshold + 1):
            for positions in combinations(range(1, CODE_BITS + 1), weight):
                masks_by_syndrome[reduce(xor, positions, 0)].append(
                    sum(1 << (p - 1) for p in positions)
                )
        flip_masks += masks_by_syndrome
    return flip_masks


def _replicate_to_anchors(halves: DataFrame, flip_masks: list[list[int]]) -> DataFrame:
    """Replicate each half to the anchors within its search radius.

    A pair only needs to be compared at the higher of its two home anchors.
    """
    mask_table = from_json(lit(json.dumps(flip_masks)), "array<array<long>>")
    mask_idx = shiftright("half", CODE_BITS).cast("int") * 2**PARITY_BITS + _syndrome()
    return (
        halves.withColumn("home", _home())
        .withColumn("flips", explode(get(mask_table, mask_idx)))
        .withColumn("anchor", col("half").bitwiseXOR(col("flips")))
        .filter(col("anchor") >= col("home"))
    )


def _find_skewed_anchors(
    halves: DataFrame, flip_masks: list[list[int]], tile_side: int, num_partitions: int
) -> DataFrame:
    """Return the anchors that need multiple tiles, with the `rows` and `columns` of each grid.

    Halves that occur once are skipped, since the number of values near an anchor is bounded.
    """
    repeated = (
        halves.groupBy("half")
        .count()
        .filter(col("count") > 1)
        .repartition(num_partitions, "half")
    )
    build_count = when(col("anchor") == col("home"), col("count"))
    return (
        _replicate_to_anchors(repeated, flip_masks)
        .groupBy("anchor")
        .agg(
            ceil(F.sum(build_count) / tile_side).alias("rows"),
            ceil(F.sum("count") / tile_side).alias("columns"),
        )
        .filter(col("columns") > 1)
    )


def _replicate_to_tiles(replicas: DataFrame) -> DataFrame:
    """Replicate build records across one row of the tile grid and probe records down one column."""
    is_probe = col("visits")
    replica_idx = col("turn")
    rows = coalesce("rows", lit(1))
    columns = coalesce("columns", lit(1))
    row = when(is_probe, replica_idx).otherwise(pmod(xxhash64("fingerprint"), rows))
    column = when(is_probe, pmod(xxhash64("fingerprint"), columns)).otherwise(
        replica_idx
    )
    replica_indices = sequence(lit(0), when(is_probe, rows).otherwise(columns) - 1)
    tile_id = shiftleft(row * columns + column, CODE_BITS + 1).bitwiseOR(col("anchor"))
    return replicas.withColumn("turn", explode(replica_indices)).select(
        tile_id.alias("tile"), "visits", "fingerprint"
    )


def _link_tiles(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's probe and build fingerprints on all 64 bits and yield spanning edges."""
    for tile_ids, is_probe, values in iter_complete_groups(batches):
        build_side = values[~is_probe]
        probe_side = values[is_probe]
        starts = np.searchsorted(tile_ids[~is_probe], tile_ids[is_probe])
        counts = (
            np.searchsorted(tile_ids[~is_probe], tile_ids[is_probe], side="right")
            - starts
        )
        chunk_bounds = (
            np.arange(1, math.ceil(counts.sum() / PAIRS_PER_CHUNK)) * PAIRS_PER_CHUNK
        )
        nodes = parents = np.empty(0, np.int64)
        for chunk in np.split(
            np.arange(len(probe_side)), np.searchsorted(np.cumsum(counts), chunk_bounds)
        ):
            probe_idx, build_idx = expand_ranges(starts[chunk], counts[chunk])
            left = probe_side[chunk][probe_idx]
            right = build_side[build_idx]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            nodes, parents = compute_star_edges(
                np.append(nodes, left[is_match]), np.append(parents, right[is_match])
            )
        yield pa.record_batch([nodes, parents], ["node", "parent"])


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
