"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema, and each result is materialized to shared storage and read back. The first stage filters
out null and empty texts, although later stages also accept them. Empty input produces empty
output, and extra columns pass through unchanged to the last stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tillstream.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    queries,
    secret_scan,
)
from tillstream.llm.staging import stage
from tillstream.llm.tokens import resolve_tokenizer_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or are mostly in languages absent from ``lang``."""
    return language.keep_known_languages(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one row per group (lowest id)."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped."""
    redacted_df = secret_scan.redact_secrets(
        docs, resolve_tokenizer_path(queries.SECRETS_VOCABULARY)
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and training sequence position."""
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    capacity = queries.SEQUENCE_TOKENS
    pieces_df = packing.split_into_pieces(
        docs, tokenizer_path, capacity, queries.PACKING_END_ID
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("token_ids")), capacity
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet`` in ``sf_dir``, and return the placed pieces."""
    df = queries.read_documents(spark, sf_dir)
    for name, transform in STAGES:
        df = stage(transform(spark, df, sf_dir), name)
    return df
