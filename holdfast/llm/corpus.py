"""Corpus table reader and text expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
)

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def split_words(text: Column | str) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(sanitize_text(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return size(split_words(text)).cast("long")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` assigns the row to `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
