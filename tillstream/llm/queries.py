"""Run each corpus operator with production settings on a directory of ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from tillstream.llm import (
    decontamination,
    language,
    near_duplicates,
    neighbours,
    packing,
    secret_scan,
    token_store,
    toxicity,
    url_filter,
)
from tillstream.llm.tokens import resolve_tokenizer_path
from tillstream.sources.paths import run_folder

SEQUENCE_TOKENS = 1024
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 2
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 1
SECRETS_VOCABULARY = "byte_bpe_50k.tiktoken"

_SMALL_FILE_BYTES = 128 << 20

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning a single small file that would otherwise run as one task."""
    docs = read_table(spark, data_dir, "documents")
    if (
        len(docs.inputFiles()) == 1
        and docs.filter(f"_metadata.file_size > {_SMALL_FILE_BYTES}").isEmpty()
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag toxic documents with a classifier chain that predicts junk first, then toxicity."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").withColumn(
        "junk", 1 - col("quality")
    )
    scored = toxicity.score_documents(
        docs, toxicity.train_chain(docs, labels, ["junk", "toxic"])
    )
    return scored.select(
        "doc_id",
        (col("scores.toxic") >= 0.5).alias("toxic"),
        col("scores.toxic").alias("toxic_score"),
        col("scores.junk").alias("junk_score"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    docs = read_documents(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    pieces = packing.split_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, PACKING_END_ID
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each crawled page by URL; pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages")
    rules = url_filter.create_rule_table(spark, URL_RULES)
    return url_filter.apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard >= 85% on three-word shingles), keeping one per cluster."""
    docs = read_documents(spark, data_dir)
    return near_duplicates.near_duplicate_classes(docs, shingle_words=3, min_percent=85)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    docs = read_documents(spark, data_dir)
    items = read_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(docs, items)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, read it back, and return a summary row per document."""
    docs = read_documents(spark, data_dir)
    path = run_folder(spark, "token-store")
    token_store.write_token_store(
        docs, path, resolve_tokenizer_path(STORE_TOKENIZER), STORE_END_ID
    )
    stored = token_store.read_token_store(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the languages of all documents, holding a third out of training for evaluation."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    prediction = language.detect_language(
        spark, language.train_language_model(docs.filter(~is_held_out))
    )
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    )
    shares = transform(
        "found.languages", lambda x: format_string("%s:%.3f", x.lang, x.share)
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        "found.lang_pred",
        "found.score",
        array_join(shares, ",").alias("mixture"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the pattern-based matches.

    A span covers the full regex match, so an assignment's span starts at the variable name.
    """
    docs = read_documents(spark, data_dir)
    spans_df = secret_scan.find_secrets(
        docs, resolve_tokenizer_path(SECRETS_VOCABULARY), with_names=True
    )

    def filter_spans(*kinds: str):
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    kinds = secret_scan.PATTERN_KINDS
    return spans_df.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(secret_scan.format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        secret_scan.format_spans(col("spans")).alias("spans"),
    )
