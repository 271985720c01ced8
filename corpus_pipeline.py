"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last return the `documents`
schema and drop any extra columns. See each stage's operator for how it handles null or empty
texts, null or duplicate ids and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from holdfast.llm import mixing, packing, pii, simhash, toxicity
from holdfast.llm.corpus import DOCUMENT_COLUMNS, read_table
from holdfast.llm.tokenizer import Tokenizer
from holdfast.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Keep empty texts."""
    return toxicity.drop_toxic(
        docs.select(DOCUMENT_COLUMNS), toxicity.fit_corpus_model(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each SimHash group. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars`."""
    pseudonymised = pii.pseudonymise(
        docs.select(DOCUMENT_COLUMNS), pii.get_secret_key(spark)
    )
    return pseudonymised.withColumn(
        "n_chars", coalesce(length("text"), "n_chars").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times, keeping its id, to match the target source weights.

    Rows are emitted shard by shard, so each task of the packing stage reads the target mix. Texts
    without words are dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return mixing.apply_mix_plan(docs, mixing.plan_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token sequences and return the sequence pieces with their ids."""
    sequences = packing.pack_sequences(docs, Tokenizer(), packing.DOCUMENT_LIMITS)
    return packing.explode_sequence_pieces(sequences)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
