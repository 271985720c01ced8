"""Mix sources to target weights using Sainte-Lague apportionment.

Each source's documents are concatenated in a seeded order, repeated for multiple epochs (`lap`), and
split into fixed-size blocks. The token budget determines the total number of blocks. A source's
candidate blocks get the quotients `target / 1`, `target / 3`, `target / 5` and so on, and those with
the highest quotients are selected. They are assigned to shards in descending quotient order, so every
shard has integer quotas and any prefix of the shards has the target mix. Seeded sampling then picks
the blocks that fill each quota.

If a source's target cannot be rounded up, because it is under one block or too close to its cap, the
remainder is allocated directly as a partial block. This ensures that small sources are included.

Planning shuffles only ids and sizes, no source has to fit in a single task, and no Python runs on
executors.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    explode,
    get,
    greatest,
    ifnull,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from holdfast.functions.numbers import integer_divide
from holdfast.llm.corpus import read_table, word_count
from holdfast.llm.tasks import repartition_small_input
from holdfast.operators.joins import lookup
from holdfast.operators.ordered import number_rows, running_total
from holdfast.runtime import materialize, task_count

Weights = Mapping[str | None, float] | Sequence[float]

DEFAULT_WEIGHTS = (5, 2, 1)
MAX_BLOCK_SIZE = 1024
BLOCKS_IN_SMALLEST_TARGET = 128
MAX_SMALL_BLOCKS = 2**20
CANDIDATE_BLOCKS_PER_ROW = 4096
TOKENS_PER_TASK = 2**22


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. Documents are identified by `key`: id, source and text hash."""

    documents: DataFrame
    """key, size, source_no, source_size, target, the tokens allocated to the source (`allotted`),
    and the document's `start` offset within its source."""
    quotas: DataFrame
    """shard, source_no and `quota`, the number of blocks the source contributes to the shard."""
    blocks: DataFrame
    """shard, source_no and the index of each selected `block` in its source's token stream."""
    block_size: int
    budget: float
    """The sum of all targets."""

    def pieces(self) -> DataFrame:
        """Return each block's document spans: `length` tokens from `offset`, in epoch `lap`."""
        size = col("size")
        block_size = lit(self.block_size)
        full_epochs = integer_divide(col("allotted"), col("source_size"))
        start = col("lap") * col("source_size") + col("start")
        used_tokens = least(size, col("allotted") - start)
        block_ids = sequence(
            integer_divide(start, block_size),
            integer_divide(start + used_tokens - 1, block_size),
        )
        offset = greatest(col("block") * block_size - start, lit(0))
        end = least((col("block") + 1) * block_size - start, used_tokens)
        return (
            self.documents.filter(size > 0)
            .withColumn("lap", explode(sequence(lit(0), full_epochs)))
            .filter(used_tokens > 0)
            .withColumn("block", explode(block_ids))
            .join(self.blocks, ["source_no", "block"])
            .withColumns({"offset": offset, "length": end - offset})
            .select(
                "shard", "source_no", "block", "key", "start", "lap", "offset", "length"
            )
        )

    def taken(self) -> DataFrame:
        """Return every document with its sampled token count (`taken`, including repeats) and `shards`."""
        shards = sort_array(collect_set("shard")).alias("shards")
        totals = (
            self.pieces()
            .groupBy("key", "start")
            .agg(F.sum("length").alias("taken"), shards)
        )
        joined = self.documents.join(totals, ["key", "start"], "left").fillna(
            {"taken": 0}
        )
        return joined.withColumn("shards", coalesce("shards", array()))

    def whole_copies(self) -> DataFrame:
        """Return `key` and `shards`, which lists the shard of each full copy's first token."""
        start_shard = F.min(when(col("offset") == 0, col("shard"))).alias("shard")
        epochs = (
            self.pieces()
            .groupBy("key", "lap")
            .agg(F.sum("length").alias("taken"), start_shard)
        )
        shards_by_epoch = sort_array(collect_list(struct("lap", "shard")))[
            "shard"
        ].alias("shards")
        totals = epochs.groupBy("key").agg(
            F.sum("taken").alias("taken"), shards_by_epoch
        )
        sizes = self.documents.groupBy("key").agg(F.sum("size").alias("size"))
        num_copies = F.round(try_divide("taken", "size")).cast("int")
        selected = totals.join(sizes.hint("merge"), "key").filter(num_copies > 0)
        return selected.select("key", F.slice("shards", 1, num_copies).alias("shards"))


def plan_mix(
    docs: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    *,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    block_size: int | None = None,
    blocks_per_shard: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Apportion a fraction `share` of all tokens among the sources of `docs` (doc_id, source, text).

    `weights` is either a mapping from source to weight (0 if unlisted) or a list that is cycled over
    the sources in code point order. Null is treated as its own source and sorts last. Targets are
    capped at `max_repeats` times the source size, and the excess is redistributed. Every source
    contributes the blocks allocated to it; ties between quotients go to the earlier source.

    `size` defaults to the word count; null and negative sizes count as 0, and such documents are
    never sampled. `block_size` defaults to at most 1024, or less when a target is small; the plan
    records the value used. Rows with null or duplicate ids are included. Other columns are
    ignored, and empty input produces an empty plan.
    """
    num_tokens = greatest(
        word_count("text") if size is None else size.cast("long"), lit(0)
    )
    doc_sizes = materialize(
        repartition_small_input(docs).select(
            _key().alias("key"), num_tokens.alias("size")
        )
    )
    doc_sizes = doc_sizes.withColumn("group", struct("key.source"))
    targets = materialize(
        _compute_source_targets(doc_sizes, weights, share, max_repeats)
    )

    active_sources = targets.filter(col("target") > 0)
    budget, min_target = (
        value or 0
        for value in active_sources.agg(F.sum("target"), F.min("target")).first()
    )
    block_size = block_size or _choose_block_size(budget, min_target)
    allocations = materialize(_apportion_blocks(active_sources, budget, block_size))
    quotas = allocations.groupBy(
        integer_divide(col("seat") - 1, blocks_per_shard).alias("shard"), "source_no"
    ).agg(count("*").alias("quota"), F.min("bid").alias("first_draw"))
    allocated_tokens = allocations.groupBy("source_no").agg(
        F.sum("tokens").alias("allotted")
    )
    sources = materialize(
        targets.join(allocated_tokens, "source_no", "left").fillna({"allotted": 0})
    )

    random_order = [xxhash64(lit(seed), "key"), "key", "size"]
    doc_offsets = _with_running_total(
        doc_sizes, "size", "end", random_order, within="group"
    )
    documents = lookup(
        doc_offsets, sources, on="group", spread_by="end", sample_from=doc_sizes
    ).select(
        "key",
        "size",
        "source_no",
        "source_size",
        "target",
        "allotted",
        (col("end") - col("size")).alias("start"),
    )
    blocks = _sample_blocks(allocations, quotas, seed)
    return MixPlan(
        materialize(documents), quotas.drop("first_draw"), blocks, block_size, budget
    )


def apply_mix_plan(
    docs: DataFrame, plan: MixPlan, shard_column: str | None = None
) -> DataFrame:
    """Return the rows of `docs` with all their columns, repeated and sharded according to `plan`.

    Each partition holds complete shards, each in a seeded order, so every output file has the target
    mix. Only heavily oversized partitions are split. If `shard_column` is given, each row's shard
    number is written to it, replacing any existing column of that name.

    Texts are never split: each copy goes to the shard of its first token, and the document in which
    a source's last block ends gets an extra copy if at least half of it is sampled. Duplicate rows
    share the same shards and their average number of copies.
    """
    keyed = docs.select(_key().alias("key"), struct("*").alias("row"))
    copies = keyed.join(materialize(plan.whole_copies()), "key").select(
        "row", xxhash64("key").alias("key"), posexplode("shards").alias("lap", "shard")
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(plan.budget / TOKENS_PER_TASK), parallelism)
    sharded = copies.hint("rebalance", num_partitions, "shard").sortWithinPartitions(
        "shard", xxhash64("shard", "key", "lap")
    )
    if shard_column is None:
        return sharded.select("row.*")
    row_with_shard = col("row").withField(shard_column, col("shard"))
    return sharded.select(row_with_shard.alias("row")).select("row.*")


def _key() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("text_hash"))


def _with_running_total(
    materialized_df: DataFrame,
    value: Column | str,
    name: str,
    order_by: list,
    within: str,
) -> DataFrame:
    """Add a running total per source, using all cores even when there is only one source."""
    parallelism = materialized_df.sparkSession.sparkContext.defaultParallelism
    return running_total(
        materialized_df,
        value,
        name,
        order_by=order_by,
        within=[within],
        rescan=True,
        min_slices=parallelism,
    )


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError(
            "Give at least one weight, and only finite ones that are not negative"
        )
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(value) for name, value in weights.items() if name is not None
        }
        weight_map = create_map(
            *[lit(part) for item in named_weights.items() for part in item]
        )
        mapped_weight = try_element_at(
            weight_map.cast("map<string, double>"), "group.source"
        )
        null_source_weight = when(
            col("group.source").isNull(), float(weights.get(None, 0))
        )
        return coalesce(mapped_weight, null_source_weight, lit(0.0))
    weight_idx = ((col("source_no") - 1) % len(values)).cast("int")
    return get(lit([float(value) for value in values]), weight_idx)


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's `target`: its weight times a common scale factor, limited to its `cap`."""
    source_sizes = materialize(
        doc_sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    )
    name = col("group.source")
    sources = number_rows(
        source_sizes, "source_no", order_by=[name.isNull(), name], rescan=True
    )
    sources = sources.withColumns(
        {"weight": _source_weight(weights), "cap": col("source_size") * max_repeats}
    )

    # Sources reach their caps in order of cap / weight. Capping either too few or too many
    # underestimates the scale factor, so the largest candidate is the correct one.
    scale_at_cap = col("cap") / col("weight")
    source_no = col("source_no")
    candidates = sources.filter(col("weight") > 0)
    candidates = running_total(
        candidates, "cap", "capped", order_by=[scale_at_cap, source_no]
    )
    candidates = running_total(
        candidates, "weight", "free_weight", order_by=[-scale_at_cap, -source_no]
    )
    budget = source_sizes.agg(F.sum("source_size") * share).scalar()
    candidate_scale = (budget - (col("capped") - col("cap"))) / col("free_weight")
    scale = (
        candidates.select(candidate_scale.alias("level")).agg(F.max("level")).first()[0]
        or 0.0
    )
    return sources.withColumn("target", least(col("weight") * scale, "cap"))


def _choose_block_size(budget: float, min_target: float) -> int:
    preferred_size = max(
        min_target // BLOCKS_IN_SMALLEST_TARGET, budget // MAX_SMALL_BLOCKS, 1
    )
    return int(min(preferred_size, MAX_BLOCK_SIZE))


def divisor(bid: Column) -> Column:
    """Return the Sainte-Lague divisor (1, 3, 5, ...) for a source's 1-based block number `bid`."""
    return 2 * bid - 1


def _apportion_blocks(sources: DataFrame, budget: float, block_size: int) -> DataFrame:
    """Return each allocated block's quotient rank (`seat`), source, number (`bid`) and `tokens`."""
    target = col("target")
    rounded_target = F.round(target).cast("long")
    cannot_round_up = (target < block_size) | (
        ceil(target / block_size) * block_size > col("cap")
    )
    sources = sources.withColumn(
        "short", when(cannot_round_up, rounded_target % block_size).otherwise(0)
    )
    num_sources, partial_tokens = sources.agg(count("*"), F.sum("short")).first()
    num_blocks = max(round((budget - (partial_tokens or 0)) / block_size), 0)

    # Every other source loses at most half a block to rounding, which bounds a source's allocation.
    remaining_target = target - col("short")
    upper_bound = (
        ceil(remaining_target / block_size * (1 + num_sources / max(num_blocks, 1))) + 1
    )
    max_blocks = least(
        upper_bound, integer_divide(col("cap") - col("short"), block_size)
    )
    range_end = least(col("first") + CANDIDATE_BLOCKS_PER_ROW - 1, "most")
    candidates = (
        sources.select(
            "source_no", remaining_target.alias("claim"), max_blocks.alias("most")
        )
        .filter(col("most") > 0)
        .withColumn(
            "first", explode(sequence(lit(1), "most", lit(CANDIDATE_BLOCKS_PER_ROW)))
        )
        .repartition(task_count(sources.sparkSession, num_blocks))
        .withColumn("bid", explode(sequence("first", range_end)))
        .select(
            "source_no", "bid", (col("claim") / divisor(col("bid"))).alias("quotient")
        )
    )
    order = [-col("quotient"), "source_no", "bid"]
    full_blocks = materialize(
        number_rows(materialize(candidates), "seat", order_by=order, rescan=True)
        .filter(col("seat") <= num_blocks)
        .select(
            "seat", "source_no", "bid", lit(block_size).cast("long").alias("tokens")
        )
    )

    sources_with_remainder = sources.filter(col("short") > 0)
    partial_blocks = number_rows(
        sources_with_remainder, "seat", order_by=["source_no"], rescan=True
    )
    partial_blocks = partial_blocks.join(
        full_blocks.groupBy("source_no").count(), "source_no", "left"
    )
    next_block_no = ifnull("count", lit(0)) + 1
    return full_blocks.union(
        partial_blocks.select(
            col("seat") + num_blocks, "source_no", next_block_no, "short"
        )
    )


def _sample_blocks(allocations: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Fill the quotas in a seeded order from each source's first N blocks, where N is its allocation.

    These blocks hold a random sample of documents, and no document repeats until all have been used.
    A partial block is sampled last.
    """
    blocks = allocations.select("source_no", "tokens", (col("bid") - 1).alias("block"))
    sample_order = [-col("tokens"), xxhash64(lit(seed), "source_no", "block"), "block"]
    ranked_blocks = _with_running_total(
        blocks, lit(1), "draw", sample_order, within="source_no"
    )
    quota_ranks = sequence("first_draw", col("first_draw") + col("quota") - 1)
    slots = quotas.select("shard", "source_no", explode(quota_ranks).alias("draw"))
    # Force a sort-merge join: blocks grow with the corpus, but compress so well that the planner
    # would broadcast them.
    assignments = slots.join(ranked_blocks.hint("merge"), ["source_no", "draw"])
    return assignments.select("shard", "source_no", "block").hint("merge")


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return each document's sampled word count and shards for a mix weighted 5, 2, 1, 5, ..."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), seed=seed)
    columns = [
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "key.source",
        "shards",
    ]
    return plan.taken().select(*columns, lit(plan.block_size).alias("block_size"))
