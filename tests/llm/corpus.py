"""Helpers for building small test corpora. All texts in this module are synthetic."""

import os
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillstream.runtime import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Two words",
    "a  b   c\n\n\nd \n e\u00a0 f\u2003 g ",
    "Éclair İstanbul ΟΔΟΣ e\u0301 日本語のテキスト 😀 it's we'll",
    "before <|endoftext|>  <|startoftext|> after \x00 a\x00 \x00",
    "x" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row rank lot words hashes key score piece start length offset sequence_id label
    kept component_id spans found section rows list item shingles digest signature n""".split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema)).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to catch name collisions."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def generate_words(rng: Random, count: int) -> list[str]:
    """Generate ``count`` mostly distinct words from random syllables."""
    syllables = "ba ko mi su te lo ra ni fu ge da pe".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def make_edge_case_rows(rng: Random, long_words: int = 30_000) -> list[tuple]:
    """Return edge-case and very long texts with negative ids, a duplicate row and a null-id row."""
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(rng, long_words))]
    rows = [(-i, text) for i, text in enumerate(texts, start=1)]
    return [*rows, rows[5], (None, "no id here")]


def get_test_data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_test_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_test_data_dir(scale)}/{table_name}.parquet").to_pylist()


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
