"""Document fingerprints as threshold-scaled sketches (FracMinHash).

A sketch keeps every shingle hash in the lowest `1 / scale` of the hash range. Unlike a fixed-size
sketch, it grows with the text, which supports containment queries such as finding a paragraph in
a book or a whole corpus. Sketches are mergeable: the sketch of a union is the union of the
sketches. All operations run in the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    count,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from holdfast.llm.corpus import read_table, split_words
from holdfast.llm.tasks import repartition_small_input
from holdfast.operators.joins import lookup
from holdfast.runtime import materialize

SCALE = 8
SHINGLE_WORDS = 5
MAX_HASH = 2**63 - 1


def build_sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the text's distinct word-shingle hashes up to the threshold, in ascending order.

    Case and whitespace differences are ignored. A text shorter than `shingle_words` forms a single
    shingle. The sketch is empty if the text is null or has no words, and may be empty for a short
    text; see `min_shingle_hash`.
    """
    return _sample_hashes(_shingle_hashes(text, shingle_words), scale)


def min_shingle_hash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the minimum shingle hash, or null if the text has no words.

    Use this to distinguish texts whose sketches are empty.
    """
    return array_min(_shingle_hashes(text, shingle_words))


def merge_sketches(*sketches: Column | str, scale: int = SCALE) -> Column:
    """Return the union of the sketches. A larger `scale` also downsamples the result."""
    return _sample_hashes(flatten(array_compact(array(*sketches))), scale)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles; null if both sketches are empty."""
    intersection = array_intersect(left, right)
    union = array_union(left, right)
    return try_divide(size(intersection), size(union))


def estimate_containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of `query`'s shingles in `reference`, regardless of relative size.

    Returns null if the `query` sketch is empty.
    """
    return try_divide(size(array_intersect(query, reference)), size(query))


def sketch_to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    hex_hashes = transform(hashes, lambda value: lpad(F.hex(value), 16, "0"))
    return lower(array_join(hex_hashes, ""))


def build_corpus_sketch(docs: DataFrame, scale: int = SCALE) -> DataFrame:
    """Build the merged sketch of all texts, with one row per `hash` since it grows with the corpus.

    Merge two corpus sketches with `union` followed by `distinct`.
    """
    return docs.select(explode(build_sketch("text", scale)).alias("hash")).distinct()


def estimate_corpus_containment(
    docs: DataFrame, corpus_sketch: DataFrame, scale: int = SCALE
) -> DataFrame:
    """Estimate the fraction of each document's shingles that occur in a corpus.

    `corpus_sketch` is the output of `build_corpus_sketch`. Rows with the same `doc_id`, including
    null, are treated as one document. `containment` is null when `sampled`, the number of sampled
    hashes, is 0. Other columns are ignored.
    """
    doc_hashes = docs.select(
        "doc_id", explode_outer(build_sketch("text", scale)).alias("hash")
    )
    corpus_hashes = corpus_sketch.select("hash", lit(True).alias("found"))
    joined = lookup(
        materialize(doc_hashes.distinct()), corpus_hashes, on="hash", spread_by="doc_id"
    )
    sample_size = count("hash")
    return joined.groupBy("doc_id").agg(
        sample_size.alias("sampled"),
        try_divide(count("found"), sample_size).alias("containment"),
    )


def _shingle_hashes(text: Column | str, shingle_words: int) -> Column:
    def hash_shingles(tokens: Column) -> Column:
        def hash_at(start: Column) -> Column:
            shingle = [get(tokens, start + i) for i in range(shingle_words)]
            return shiftrightunsigned(xxhash64(*shingle), 1)

        starts = sequence(lit(0), greatest(size(tokens) - shingle_words, lit(0)))
        return when(size(tokens) > 0, transform(starts, hash_at)).otherwise(array())

    return _evaluate_once(split_words(lower(text)), hash_shingles)


def _sample_hashes(hashes: Column, scale: int) -> Column:
    sampled = F.filter(hashes, lambda value: value <= MAX_HASH // scale)
    return sort_array(array_distinct(sampled))


def _evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return `function(value)`, evaluating `value` once even if it is referenced repeatedly."""
    return transform(array(value), function)[0]


def document_sketches(
    spark: SparkSession, data_dir: str, scale: int = SCALE
) -> DataFrame:
    """Return each document's sketch as a hash array for `merge_sketches` and the estimators."""
    docs = repartition_small_input(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", build_sketch("text", scale).alias("sketch"))
