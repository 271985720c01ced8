"""Collocation mining with the SON algorithm (Savasere, Omiecinski and Navathe, 1995).

A phrase that occurs `min_count` times across S shards occurs at least `min_count / S` times in one
of them. The first pass mines each shard exhaustively at that local support. The union of the
locally frequent phrases forms the candidate set, which a second pass counts exactly.

The candidate set grows with the corpus, so it stays distributed. Phrases are shuffled as hash
slots, in one packed row (a packet) per shard and slot bucket. Each bucket prunes the slots whose
local counts cannot reach `min_count` and sends the rest to the shards that may contain them. Hash
collisions can only add candidates, because the second pass counts by the actual words. Each task
pre-aggregates the counts of its shards, then shuffles them as one packet per bucket.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from holdfast.functions.numbers import integer_divide
from holdfast.llm.corpus import read_table, sanitize_text
from holdfast.operators.joins import lookup
from holdfast.runtime import materialize

# Phrase delimiters end a text segment; word delimiters only end a word.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = b" \t"

SHARD_BYTES = 2 * 1024 * 1024
SHARDS_PER_TASK = 8
SHARDS_PER_BUCKET = 3
SLOTS_PER_BUCKET = 2**23
RANKING_SALT_BUCKETS = 256

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PACKET_SCHEMA = "shard int, bucket int, packed binary"
_COUNT_SCHEMA = "lang string, phrase string, words int, count long"
_PACKET_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "bucket": pa.int32(), "packed": pa.binary()}
)
_COUNT_ARROW_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "phrase": pa.string(),
        "words": pa.int32(),
        "count": pa.int64(),
    }
)


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find phrases of up to `max_words` words that occur at least `min_count` times in a language.

    Returns the columns lang, phrase, words and count. Each language with at least one word also
    gets an empty phrase holding its total word count. Only A-Z are lower-cased, phrases never span
    `PHRASE_DELIMITERS`, and overlapping occurrences are counted.

    Every row of `docs` (doc_id, lang, text) is counted, even with a null or duplicate id. A null
    language becomes `und` and a null text is treated as empty. Texts are never truncated or split
    across shards. Other columns are ignored, and empty input gives empty output. The shard size
    does not affect the result.
    """
    if min_count < 1:
        raise ValueError("min_count must be at least 1")
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    miner = PhraseMiner(math.ceil(text_bytes / shard_bytes), min_count, max_words)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil(miner.shards / SHARDS_PER_TASK), min(miner.shards, parallelism)
    )
    task = col("shard") % num_tasks

    def group_by_bucket(packets: DataFrame) -> GroupedData:
        return packets.repartitionById(min(num_tasks, miner.buckets), "bucket").groupBy(
            "bucket"
        )

    # Hashing the id spreads copies of a text across shards. Duplicate rows become one weighted row.
    shards = (
        docs.select(
            pmod(xxhash64("doc_id", "text"), lit(miner.shards))
            .cast("int")
            .alias("shard"),
            coalesce(make_valid_utf8("lang"), lit("und")).alias("lang"),
            sanitize_text("text").cast("binary").alias("text"),
        )
        .withColumn("task", task)
        .repartitionById(num_tasks, "task")
        .groupBy("task", "shard", "lang", "text")
        .agg(F.count("*").alias("weight"))
    )
    local_counts = shards.groupBy("task", "shard").applyInArrow(
        lambda rows: miner.mine(rows), _PACKET_SCHEMA
    )
    candidates = group_by_bucket(local_counts).applyInArrow(
        lambda packets: miner.unite(packets), _PACKET_SCHEMA
    )
    counts = (
        shards.groupBy("task")
        .cogroup(
            candidates.withColumn("task", task)
            .repartitionById(num_tasks, "task")
            .groupBy("task")
        )
        .applyInArrow(
            lambda rows, packets: miner.count_all(rows, packets), _PACKET_SCHEMA
        )
    )
    return group_by_bucket(counts).applyInArrow(
        lambda packets: miner.total(packets), _COUNT_SCHEMA
    )


def score_collocations(phrases: DataFrame, subsumption_pct: int = 100) -> DataFrame:
    """Score the multi-word phrases in the materialized output of `find_frequent_phrases`.

    Returns the columns lang, phrase, a, l, r, n and score. `a` is the phrase count and `n` is the
    language's word count. `l` and `r` count the left and right parts of the lowest-scoring split
    (the earliest on ties), and `score` is exactly floor(1000 a n / (l r)). A phrase is dropped if
    a longer phrase containing it has at least `subsumption_pct` percent of its count.
    """
    words, a = col("words"), col("a")

    def take_words(length: Column) -> Column:
        """Return the first `length` words of the phrase, or the last ones if it is negative."""
        return call_function("substring_index", col("phrase"), lit(" "), length)

    def select_counts(text_col: str, count_col: str) -> DataFrame:
        return phrases.select(
            "lang", col("phrase").alias(text_col), col("count").alias(count_col)
        )

    def to_decimal(count_col: str) -> Column:
        return col(count_col).cast("decimal(17,0)")

    # A phrase is never more frequent than its subphrases, so one-word extensions are sufficient.
    extension_counts = (
        phrases.filter(words > 2)
        .withColumn(
            "phrase", explode(array(take_words(words - 1), take_words(1 - words)))
        )
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer"))
    )
    splits = materialize(
        phrases.filter(words > 1)
        .withColumnRenamed("count", "a")
        .join(extension_counts, ["lang", "phrase"], "left")
        .filter(col("longer").isNull() | (100 * col("longer") < subsumption_pct * a))
        .withColumn("k", explode(sequence(lit(1), words - 1)))
        .withColumns(
            {"first": take_words(col("k")), "rest": take_words(col("k") - words)}
        )
        .drop("longer", "words")
    )
    lang_totals = phrases.filter(words == 0).select("lang", col("count").alias("n"))
    joined = lookup(splits, materialize(lang_totals), on="lang", spread_by="phrase")
    for text_col, count_col in (("first", "l"), ("rest", "r")):
        joined = lookup(
            joined,
            select_counts(text_col, count_col),
            on=["lang", text_col],
            spread_by="phrase",
            sample_from=splits,
        )
    score = integer_divide(
        1000 * to_decimal("a") * to_decimal("n"), to_decimal("l") * to_decimal("r")
    ).alias("score")
    return (
        joined.groupBy("lang", "phrase", "a", "n")
        .agg(F.min(struct(score, "k", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def get_top_collocations(scored: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rows per language by score, count and phrase, with a 1-based `rank`.

    Rows are first ranked within salt buckets, so the final sort sees at most `k` rows per bucket.
    """

    def take_top_k(df: DataFrame, *keys: Column | str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(desc("score"), desc("a"), "phrase")
        return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)

    candidates = take_top_k(
        scored, "lang", pmod(F.hash("phrase"), lit(RANKING_SALT_BUCKETS))
    )
    rank = col("rank").cast("long")
    return take_top_k(candidates, "lang").select(
        "lang", rank, *scored.drop("lang").columns
    )


@dataclass(frozen=True)
class PhraseMiner:
    """Executor-side logic for the per-shard and per-bucket steps of both SON passes."""

    shards: int
    min_count: int
    max_words: int

    @property
    def local_support(self) -> int:
        return max(self.min_count // self.shards, 1)

    @property
    def buckets(self) -> int:
        return math.ceil(self.shards / SHARDS_PER_BUCKET)

    def mine(self, rows: pa.Table) -> pa.Table:
        """Return slots and counts of a shard's locally frequent phrases, one packet per bucket."""
        levels = list(
            _EncodedWords(rows).phrases(
                self.max_words, lambda _, n: n >= self.local_support
            )
        )
        slots = self._slots(np.concatenate([level.hashes for level in levels]))
        counts = np.concatenate([level.counts for level in levels]).clip(
            max=self.min_count
        )
        order = np.argsort(slots)
        buckets, slots = np.divmod(slots[order], SLOTS_PER_BUCKET)
        counts, shard = counts[order], rows["shard"][0].as_py()
        return _build_packet_table(
            (shard, b, _pack_slots(slots[span], counts[span]))
            for b, span in _iter_group_slices(buckets)
        )

    def unite(self, packets: pa.Table) -> pa.Table:
        """Return a bucket's candidate slots, one packet per shard that may contain any.

        A phrase that a shard did not report is below the local support in that shard. At a
        support of 1, each shard therefore gets only the candidates it reported. Otherwise all
        shards get all candidates, which are then fewer than the phrases of an average shard.
        """
        bucket = packets["bucket"][0].as_py()
        max_unreported = self.local_support - 1
        local_counts = [
            _unpack_slots(packed.as_buffer(), 2) for packed in packets["packed"]
        ]
        excess_counts = np.zeros(SLOTS_PER_BUCKET, np.int64)
        for slots, counts in local_counts:
            np.add.at(excess_counts, slots, counts.astype(np.int64) - max_unreported)
        is_candidate = excess_counts >= self.min_count - self.shards * max_unreported
        if max_unreported:
            slots_by_shard = dict.fromkeys(
                range(self.shards), np.flatnonzero(is_candidate)
            )
        else:
            shards = packets["shard"].to_pylist()
            slots_by_shard = {
                s: slots[is_candidate[slots]]
                for s, (slots, _) in zip(shards, local_counts)
            }
        return _build_packet_table(
            (s, bucket, _pack_slots(slots))
            for s, slots in slots_by_shard.items()
            if len(slots)
        )

    def count(self, rows: pa.Table, packets: pa.Table) -> pa.Table:
        """Return a shard's word totals and exact counts for the phrases in the candidate slots."""
        slot_chunks = [
            _unpack_slots(packed.as_buffer(), 1)[0].astype(np.int64)
            + bucket * SLOTS_PER_BUCKET
            for bucket, packed in zip(packets["bucket"].to_pylist(), packets["packed"])
        ]
        candidates = pa.chunked_array(slot_chunks, pa.int64())

        def is_candidate(hashes: np.ndarray, _: np.ndarray) -> np.ndarray:
            return pc.is_in(self._slots(hashes), candidates).to_numpy(
                zero_copy_only=False
            )

        words = _EncodedWords(rows)
        levels = [words.totals(), *words.phrases(self.max_words, is_candidate)]
        counts = pa.concat_tables(map(words.spelled, levels, range(len(levels))))
        slots = self._slots(np.concatenate([level.hashes for level in levels]))
        return counts.append_column("bucket", [slots // SLOTS_PER_BUCKET])

    def count_all(self, rows: pa.Table, packets: pa.Table) -> pa.Table:
        """Sum the results of `count` over a task's shards and return one packet per bucket."""
        if not len(rows):
            return _build_packet_table(())
        filters = [pc.field("shard") == shard for shard in rows["shard"].unique()]
        counts = pa.concat_tables(
            self.count(rows.filter(f), packets.filter(f)) for f in filters
        )
        sums = _sum_counts(counts).sort_by("bucket").combine_chunks()
        return _build_packet_table(
            (None, bucket, batch[span].serialize().to_pybytes())
            for batch in sums.select(_COUNT_ARROW_SCHEMA.names).to_batches()
            for bucket, span in _iter_group_slices(sums["bucket"].to_numpy())
        )

    def total(self, packets: pa.Table) -> pa.Table:
        """Sum a bucket's partial counts, keeping empty phrases and those that reach `min_count`."""
        batches = [
            pa.ipc.read_record_batch(p, _COUNT_ARROW_SCHEMA)
            for p in packets["packed"].to_pylist()
        ]
        sums = _sum_counts(pa.Table.from_batches(batches).combine_chunks())
        return sums.filter(
            (pc.field("count") >= self.min_count) | (pc.field("words") == 0)
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.buckets * SLOTS_PER_BUCKET)).astype(np.int64)


class _PhraseCounts(NamedTuple):
    """Distinct phrases of one length, each with a sample start position, a hash and a count."""

    places: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


class _EncodedWords:
    """A shard's words, dictionary-encoded into a single array of ids."""

    def __init__(self, rows: pa.Table):
        texts = rows["text"].to_pylist()
        data = np.frombuffer(b"\n".join([b"", *texts, b""]).lower(), np.uint8)
        in_word = ~np.isin(np.arange(256), list(PHRASE_DELIMITERS + WORD_DELIMITERS))[
            data
        ]
        segment_ends = np.flatnonzero(
            np.isin(np.arange(256), list(PHRASE_DELIMITERS))[data]
        )
        starts, ends = (np.flatnonzero(np.diff(in_word)) + 1).reshape(-1, 2).T
        buffers = map(
            pa.py_buffer, (np.append(0, np.cumsum(ends - starts)), data[in_word])
        )
        words = pa.LargeStringArray.from_buffers(len(starts), *buffers)
        self.vocabulary, self.word_hashes, self.ids = _encode_and_hash(
            words.cast(pa.string())
        )

        segments = np.searchsorted(segment_ends, starts)
        self.left_in_piece = np.searchsorted(segments, segments, "right") - np.arange(
            len(segments)
        )
        row_ids = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts)
        self.langs, self.lang_hashes, lang_ids = _encode_and_hash(
            rows["lang"].combine_chunks()
        )
        self.lang_ids = lang_ids[row_ids]
        self.weights = rows["weight"].to_numpy()[row_ids]

    def totals(self) -> _PhraseCounts:
        """Return each language's total word count, represented as the empty phrase."""
        langs, positions, inverse = np.unique(
            self.lang_ids, return_index=True, return_inverse=True
        )
        return _PhraseCounts(
            positions, self.lang_hashes[langs], np.bincount(inverse, self.weights)
        )

    def phrases(
        self, max_words: int, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> Iterator[_PhraseCounts]:
        """Yield phrases passing `predicate(hashes, counts)`, by length. Only those are extended."""
        positions = np.arange(len(self.ids))
        phrase_ids = self.lang_ids
        hashes = self.lang_hashes
        for length in range(1, max_words + 1):
            fits_in_segment = self.left_in_piece[positions] >= length
            positions = positions[fits_in_segment]
            pairs = phrase_ids[fits_in_segment] << 32 | self.ids[positions + length - 1]
            distinct, phrase_ids = _dictionary_encode(pairs)
            prefix_ids, last_word_ids = np.divmod(distinct.to_numpy(), 2**32)
            hashes = (
                hashes[prefix_ids] + self.word_hashes[last_word_ids]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
            counts = np.bincount(phrase_ids, self.weights[positions], len(distinct))
            sample_positions = np.empty(len(distinct), np.int64)
            sample_positions[phrase_ids] = positions
            mask = predicate(hashes, counts)
            yield _PhraseCounts(sample_positions[mask], hashes[mask], counts[mask])
            positions = positions[mask[phrase_ids]]
            phrase_ids = phrase_ids[mask[phrase_ids]]

    def spelled(self, phrases: _PhraseCounts, length: int) -> pa.Table:
        """Decode phrases into a table with the columns lang, phrase, words and count."""
        ids = self.ids[phrases.places[:, None] + np.arange(length)]
        offsets = pa.array(np.arange(len(ids) + 1) * length, pa.int32())
        words = pa.ListArray.from_arrays(offsets, self.vocabulary.take(ids.ravel()))
        return pa.table(
            {
                "lang": self.langs.take(self.lang_ids[phrases.places]),
                "phrase": pc.binary_join(words, " "),
                "words": np.full(len(ids), length, np.int32),
                "count": phrases.counts.astype(np.int64),
            }
        )


def _dictionary_encode(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values and each input value's index into them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def _encode_and_hash(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, their hashes and each input text's dictionary index."""
    distinct, indices = _dictionary_encode(texts)
    hashes = map(xxhash.xxh3_64_intdigest, distinct.cast(pa.binary()).to_numpy(False))
    return distinct, np.fromiter(hashes, np.uint64), indices


def _pack_slots(slots: np.ndarray, *extra_columns: np.ndarray) -> bytes:
    """Delta-encode sorted slots, then byte-shuffle all columns to improve compression."""
    values = np.array([np.diff(slots, prepend=0), *extra_columns], "<u4")
    return values.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_slots(packed: pa.Buffer, num_columns: int) -> list[np.ndarray]:
    byte_planes = np.frombuffer(packed, np.uint8).reshape(4, -1)
    deltas, *extra_columns = byte_planes.T.copy().view("<u4").reshape(num_columns, -1)
    return [np.cumsum(deltas, dtype=np.uint32), *extra_columns]


def _build_packet_table(rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(_PACKET_ARROW_SCHEMA.names, row)) for row in rows]
    return pa.Table.from_pylist(records, _PACKET_ARROW_SCHEMA)


def _iter_group_slices(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield (value, slice) for each run of equal values in a sorted, non-negative array."""
    bounds = [*np.flatnonzero(np.diff(values, prepend=-1)).tolist(), len(values)]
    return (
        (values[start], slice(start, end)) for start, end in zip(bounds, bounds[1:])
    )


def _sum_counts(counts: pa.Table) -> pa.Table:
    keys = [name for name in counts.column_names if name != "count"]
    sums = counts.group_by(keys, use_threads=False).aggregate([("count", "sum")])
    return sums.rename_columns([*keys, "count"])


def top_collocations(
    spark: SparkSession, data_dir: str, min_count: int = 100, per_language: int = 2000
) -> DataFrame:
    """Return each language's top 2- to 5-word phrases by observed-to-expected frequency ratio."""
    phrases = materialize(
        find_frequent_phrases(read_table(spark, data_dir, "documents"), min_count)
    )
    return get_top_collocations(score_collocations(phrases), per_language)
