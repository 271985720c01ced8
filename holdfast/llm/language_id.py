"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit defines a binary split of the languages. One
naive Bayes classifier over hashed byte n-grams predicts each bit. Loss-weighted decoding then
selects the codeword with the lowest exponential loss, weighting each bit by its training accuracy
for that language. The Hamming distance between codewords tolerates a few bit errors, and a close
runner-up flags the text as ambiguous. Inference is a single pass over the texts, with no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    create_map,
    desc,
    get,
    lit,
    pmod,
    posexplode,
    try_element_at,
    xxhash64,
)

from holdfast.llm.corpus import in_fold, read_table, sanitize_text
from holdfast.llm.tasks import make_row_udf, repartition_small_input
from holdfast.runtime import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
BYTES_AT_ONCE = 16_384
MAX_LANGUAGES = 1000
MAX_EXHAUSTIVE_LANGUAGES = 6

# Pseudo-count of zero-weight n-grams, which prevents overconfidence on very short texts.
DOUBT = 12
SHARPNESS = 5.0
AMBIGUOUS_GAP = 0.4

_ASCII_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_TO_SPACES = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, runner_up: string, ambiguous: boolean>"
)


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model of `languages` (most frequent first) with per-bit `codewords` and `loss_weights`.

    `weights` has a row for each n-gram bucket and a column for each bit.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    loss_weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct column of `lang_pred`, `score` (0 to 1), `runner_up` and `ambiguous`."""
        return make_row_udf(self._predict, _PREDICTION_SCHEMA)(sanitize_text(text))

    def margins(self, text: str) -> np.ndarray:
        """Return the margin of each bit classifier, clipped to [-1, 1]."""
        weight_sums = np.zeros(self.weights.shape[1])
        ngram_count = DOUBT
        for buckets in _iter_ngram_buckets(text):
            weight_sums += np.ones(len(buckets), np.float32) @ self.weights.take(
                buckets, axis=0
            )
            ngram_count += len(buckets)
        return np.clip(weight_sums / ngram_count, -1, 1)

    def decode(self, margins: np.ndarray) -> tuple[str, float, str | None, bool]:
        losses = (self.loss_weights * np.exp(-self.codewords * margins)).sum(axis=1)
        best_idx, *other_indices = losses.argsort(kind="stable")
        if not other_indices:
            return self.languages[best_idx], 1.0, None, False
        score = 1 / np.exp(SHARPNESS * (losses[best_idx] - losses)).sum()
        is_ambiguous = bool(losses[other_indices[0]] - losses[best_idx] < AMBIGUOUS_GAP)
        return (
            self.languages[best_idx],
            score,
            self.languages[other_indices[0]],
            is_ambiguous,
        )

    def _predict(self, text: str) -> tuple[str, float, str | None, bool]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, None, True
        return self.decode(self.margins(text))


def fit_language_model(
    docs: DataFrame, max_per_language: int = 5000, seed: int = 0
) -> LanguageModel:
    """Fit a model on `docs` (text, lang), using up to about `max_per_language` texts per language.

    Texts are sampled by hash and are not truncated. Rows with a null `lang` or no letters are
    skipped, texts are deduplicated per language, and other columns are ignored. Empty input gives a
    model that always predicts `und`. Raises `ValueError` for more than `MAX_LANGUAGES` languages.
    """
    labelled_df = docs.select("lang", sanitize_text("text").alias("text")).dropna(
        subset="lang"
    )
    sample_df = materialize(_sample_by_language(labelled_df, max_per_language, seed))
    languages = list(_count_rows_by_language(sample_df))
    codewords = make_codewords(len(languages), seed)
    if len(languages) < 2:
        return LanguageModel(
            languages, codewords, np.zeros((2**BUCKET_BITS, 0)), codewords
        )

    language_idx = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample_df = repartition_small_input(sample_df).select(
        language_idx.alias("language"), "text"
    )
    model = LanguageModel(
        languages, codewords, _fit_bit_weights(sample_df, codewords), abs(codewords)
    )
    return replace(model, loss_weights=_fit_loss_weights(model, sample_df))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred, score, runner_up and ambiguous for every row.

    Each row is classified independently from its full text. Null texts and texts with no letters
    get `und` with score 0. Ties go to the language with more training texts. Null and duplicate
    ids are passed through, and other columns are ignored.
    """
    return (
        repartition_small_input(docs)
        .select("doc_id", model.predict("text").alias("p"))
        .select("doc_id", "p.*")
    )


def make_codewords(languages: int, seed: int = 0) -> np.ndarray:
    """Build the code matrix, with one row of 1 and -1 values per language.

    Up to `MAX_EXHAUSTIVE_LANGUAGES`, use an exhaustive code of all binary splits. Otherwise,
    generate 100 random balanced codes and pick the one with the largest minimum Hamming distance.
    """
    if languages < 2:
        return np.zeros((languages, 0))
    if languages <= MAX_EXHAUSTIVE_LANGUAGES:
        return np.array(
            [(1, *rest) for rest in product((-1, 1), repeat=languages - 1)][:-1]
        ).T
    rng = np.random.default_rng(seed)
    num_bits = math.ceil(8 * math.log2(languages))
    balanced_splits = np.tile(np.resize([1.0, -1.0], languages)[:, None], num_bits)
    candidate_codes = (rng.permuted(balanced_splits, axis=0) for _ in range(100))
    pair_indices = np.triu_indices(languages, 1)
    return min(
        candidate_codes, key=lambda code: (code @ code.T)[pair_indices].max()
    ).astype(int)


def _iter_ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield batches of hash buckets for all 1- to 4-byte n-grams of the normalized text."""
    normalized = b" %b " % b" ".join(
        text.lower().encode().translate(_TO_SPACES).split()
    )
    for start in range(0, len(normalized), BYTES_AT_ONCE):
        chunk = normalized[start : start + BYTES_AT_ONCE + MAX_NGRAM_LENGTH - 1]
        ngrams = [np.frombuffer(chunk, np.uint8).astype(np.uint32)]
        for length in range(1, MAX_NGRAM_LENGTH):
            ngrams.append(ngrams[-1][:-1] << 8 | ngrams[0][length:])
        hashes = np.concatenate(
            [packed[:BYTES_AT_ONCE] for packed in ngrams]
        ) * np.uint32(0x9E3779B1)
        yield hashes >> (32 - BUCKET_BITS)


def _count_rows_by_language(df: DataFrame) -> dict[str, int]:
    counts = (
        df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    return dict(counts)


def _sample_by_language(
    labelled_df: DataFrame, max_per_language: int, seed: int
) -> DataFrame:
    """Return a deduplicated sample stratified by language.

    Sampling rates are based on distinct valid texts, so duplicates do not shrink the sample.
    """
    text_hash = xxhash64(lit(seed), "text")
    has_letter = col("text").rlike(r"\p{L}")
    hashes_df = labelled_df.filter(has_letter).select("lang", text_hash).distinct()
    map_args = [
        lit(item)
        for entry in _count_rows_by_language(hashes_df).items()
        for item in entry
    ]
    distinct_count = try_element_at(
        create_map(*map_args).cast("map<string, long>"), "lang"
    )
    return (
        labelled_df.filter(pmod(text_hash, distinct_count) < max_per_language)
        .filter(has_letter)
        .distinct()
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.columns))
    for language, language_rows in groupby(rows, key=lambda row: row[0]):
        counts = np.zeros(2**BUCKET_BITS, np.int64)
        for _, text in language_rows:
            for buckets in _iter_ngram_buckets(text.as_py()):
                np.add.at(counts, buckets, 1)
        nonzero_buckets = np.flatnonzero(counts)
        columns = [
            pa.repeat(language, len(nonzero_buckets)),
            nonzero_buckets,
            counts[nonzero_buckets],
        ]
        yield pa.record_batch(columns, ["language", "bucket", "grams"])


def _fit_bit_weights(sample_df: DataFrame, codewords: np.ndarray) -> np.ndarray:
    """Compute log-likelihood ratios per bucket and bit, scaled so a typical margin has magnitude 1."""
    counts_df = materialize(
        sample_df.sortWithinPartitions("language").mapInArrow(
            _count_ngrams, "language int, bucket long, grams long"
        )
    )
    ngram_totals = np.array(
        sorted(counts_df.groupBy("language").sum("grams").collect())
    )[:, 1]

    # Weight languages equally within each binary class, regardless of how much text each has.
    class_masks = np.hstack([codewords > 0, codewords < 0])
    mixture_weights = class_masks / class_masks.sum(axis=0) / ngram_totals[:, None]
    frequency_table = (
        counts_df.groupBy("bucket")
        .agg(
            *[
                F.sum(col("grams") * get(lit(lang_weights), "language"))
                for lang_weights in mixture_weights.T
            ]
        )
        .toDF("bucket", *map(str, range(class_masks.shape[1])))
        .toArrow()
    )
    buckets, *frequencies = (column.to_numpy() for column in frequency_table.columns)
    positive_freqs, negative_freqs = np.split(np.array(frequencies), 2)
    smoothing = 0.5 / ngram_totals.min()
    log_ratios = np.log((positive_freqs + smoothing) / (negative_freqs + smoothing))
    expected_margins = ((positive_freqs - negative_freqs) * log_ratios).sum(axis=1) / 2
    weights = np.zeros((2**BUCKET_BITS, codewords.shape[1]), np.float32)
    weights[buckets] = log_ratios.T / np.maximum(expected_margins, 1e-9)
    return weights


def _fit_loss_weights(model: LanguageModel, sample_df: DataFrame) -> np.ndarray:
    """Compute each bit's smoothed accuracy for each language, normalized to sum to 1 per language."""
    margins = make_row_udf(model.margins, "array<double>")("text")
    positive_rates_df = (
        sample_df.select("language", posexplode(margins).alias("bit", "margin"))
        .groupBy("language", "bit")
        .agg((count_if(col("margin") > 0) + 1) / (count("*") + 2))
    )
    positive_rates = np.array(sorted(positive_rates_df.collect()))[:, 2].reshape(
        model.codewords.shape
    )
    accuracy = np.where(model.codewords > 0, positive_rates, 1 - positive_rates)
    return accuracy / accuracy.sum(axis=1, keepdims=True)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with one of four folds held out from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(4, 2)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), *predictions_df.columns[1:]
    )
