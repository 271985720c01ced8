"""Test helpers and small synthetic corpora, including one of edge-case rows."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.llm.tokenizer import default_tokenizer_path
from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    anchor block cell component_id copies count end entity fingerprint found group hash hits host
    ids item key label language leader member offset path prompt rank root row rule score sections
    size spans start taken target text_hash tokens toxic vector verdict word words _salt _slice
    content full_hash group_size keep_id kept length own phrase shard survives weight x _bits _word
""".split()

SYLLABLES = "ba ko ri mu sen tal por gi nu vex".split()


def generate_text(
    seed: object, num_words: int, syllables: Iterable[str] = SYLLABLES
) -> str:
    rng, syllables = random.Random(seed), list(syllables)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, "en", "a", None),
    (2, "", "en", "a", 0),
    (3, " \t\n", None, None, 3),
    (4, "One", "en", "b", 3),
    (5, "Straße İstanbul 日本語 😀 a\u00a0b\x1cc \x00 end.", None, "b", None),
    (6, generate_text(6, 60_000), "en", "a", 1),
    (7, generate_text(7, 40), "en", "b", 1),
    (7, generate_text(7, 40), "en", "b", 1),
    (8, generate_text(7, 40), "de", None, 1),
    (None, generate_text(9, 30), "de", "a", 1),
    (None, None, None, None, None),
    (-(2**63), "12 34 --", "de", "", 8),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    rows = [
        (i, text, "en", "a", text and len(text) or 0) for i, text in enumerate(texts)
    ]
    return create_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA))


def write_table(directory: Path, name: str, **columns: pa.Array | list) -> str:
    pq.write_table(pa.table(columns), directory / f"{name}.parquet")
    return str(directory)


def run_corpus_sql(sql: str, input_dir: str) -> list[dict]:
    """Run SQL on DuckDB, with the documents in `input_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{input_dir}/documents.parquet")
        )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def load_reference_tokenizer(name: str | None = None) -> tokenizers.Tokenizer:
    path = (
        default_tokenizer_path().with_name(name) if name else default_tokenizer_path()
    )
    return tokenizers.Tokenizer.from_file(str(path))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to its connected component by propagating labels until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unconverged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
