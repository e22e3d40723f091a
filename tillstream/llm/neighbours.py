"""Approximate nearest neighbour search by cosine similarity, using balanced posting lists.

Each vector is assigned to its nearest centroid's posting list, and boundary vectors are replicated
to a few more. A query traverses the centroid graph and probes the lists within a distance ratio of
the nearest centroid. The required ratio depends on the data, so it is calibrated: a few sampled
vectors are searched by brute force, and the ratio is chosen to reach the target recall on them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillstream.llm.batches import Ragged
from tillstream.llm.centroids import CentroidGraph
from tillstream.llm.staging import ship_library, stage

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_MAX_MATRIX_CELLS = 1 << 21
# Matrix products may differ from the reported score by floating-point rounding.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class IndexSettings:
    """Settings for index training and layout.

    ``sample_values``  approximate total number of vector components sampled to fit the centroids
    ``max_lists``      cap on the number of posting lists, normally the square root of the row count
    ``replicas``       maximum number of posting lists per vector
    ``slack``          a vector is replicated to lists up to this much farther than its nearest
    ``probe_queries``  number of sampled vectors searched by brute force against all rows
    ``recall``         target fraction of their true neighbours that must survive pruning
    ``block_rows``     approximate number of vectors, and of queries, that a task compares at a time
    """

    sample_values: int = 1 << 22
    max_lists: int = 4096
    replicas: int = 4
    slack: float = 0.25
    probe_queries: int = 200
    recall: float = 0.98
    block_rows: int = 8192


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query, excluding its own id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``, the cosine similarity in double precision. Ties are broken by the
    smaller id, and a query with fewer than ``k`` candidates returns all of them.

    A row is dropped if its id is null, or its vector is null, empty, zero or has a null or
    non-finite component. Shorter vectors are zero-padded, and duplicate rows count once.
    Other columns are ignored, and an empty input produces an empty result.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    [[num_vectors, dim]] = vectors.agg(count("*"), F.max(F.size("embedding"))).collect()
    if not num_vectors:
        return _top_k_per_query(spark.createDataFrame([], _MATCHES_SCHEMA), k)

    sample = _sample(vectors, num_vectors, max(settings.sample_values // dim, 1))
    num_lists = min(isqrt(num_vectors), settings.max_lists, len(sample) // 8 + 1)
    graph = CentroidGraph.fit(_normalize_rows(sample["embedding"], dim), num_lists)
    ratio = _calibrate_distance_ratio(
        graph, vectors, sample[: settings.probe_queries], k, settings
    )
    broadcast_graph = spark.sparkContext.broadcast(graph)

    def select_posting_lists(rows: np.ndarray) -> list[np.ndarray]:
        list_ids = broadcast_graph.value.closure(
            rows, settings.replicas, settings.slack
        )
        return [row[row >= 0] for row in list_ids]

    postings, list_sizes = _assign_to_lists(
        vectors, select_posting_lists, graph, "posting-lists"
    )

    def select_probe_lists(rows: np.ndarray) -> list[np.ndarray]:
        return [
            broadcast_graph.value.select(row, ratio, has_enough_ids) for row in rows
        ]

    has_enough_ids = _count_distinct_ids(postings, graph) > k
    probes, probe_counts = _assign_to_lists(
        queries, select_probe_lists, graph, "probes"
    )

    # Salt large lists into shards and their queries into blocks; each pair forms one tile.
    shards, blocks = (
        _num_salts(n, settings.block_rows) for n in (list_sizes, probe_counts)
    )
    salted_postings = postings.withColumns(
        {"shard": _hash_salt(shards), "block": _explode_salts(blocks)}
    )
    salted_probes = probes.withColumns(
        {"shard": _explode_salts(shards), "block": _hash_salt(blocks)}
    )

    def search_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        return _top_matches(tile_queries, tile_vectors, k, dim).drop_columns("row")

    tile_keys = ["list", "shard", "block"]
    tiles = salted_probes.groupBy(tile_keys).cogroup(salted_postings.groupBy(tile_keys))
    return _top_k_per_query(tiles.applyInArrow(search_tile, _MATCHES_SCHEMA), k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return df.select(col("vec_id").cast("long"), "embedding").filter(is_valid)


def _sample(vectors: DataFrame, num_vectors: int, size: int) -> pa.Table:
    """Sample up to ``size`` rows with the lowest id hashes, in hash order."""
    id_hash = pmod(xxhash64("vec_id"), lit(1 << 50)) / (1 << 50)
    sample = (
        vectors.filter(id_hash < (size + 100) / num_vectors)
        .orderBy(id_hash)
        .limit(size)
        .toArrow()
    )
    return sample if len(sample) else vectors.orderBy(id_hash).limit(size).toArrow()


def _calibrate_distance_ratio(
    graph: CentroidGraph,
    vectors: DataFrame,
    probes: pa.Table,
    k: int,
    settings: IndexSettings,
) -> float:
    """Return the distance ratio at which ``probes`` reach the target recall."""
    dim = graph.centroids.shape[1]
    probes = probes.take(np.argsort(probes["vec_id"].to_numpy()))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_matrix = _normalize_rows(probes["embedding"], dim)
        ids = probes["vec_id"].to_numpy()
        candidates = []
        for batch in batches:
            rows = pa.concat_batches([*candidates, batch])
            candidates = [
                rows.take(np.unique(_top_matches(probes, rows, k, dim)["row"]))
            ]
        for rows in filter(len, candidates):
            matches = _top_matches(probes, rows, k, dim)
            neighbours = _normalize_rows(rows["embedding"], dim)[
                matches["row"].to_numpy()
            ]
            list_ids = graph.closure(neighbours, settings.replicas, settings.slack)
            ratios = graph.ratios(
                query_matrix[np.searchsorted(ids, matches["query_id"])], list_ids
            )
            yield from matches.drop_columns("row").append_column(
                "ratio", [ratios]
            ).to_batches()

    ratios_df = _top_k_per_query(
        vectors.mapInArrow(search_partition, f"{_MATCHES_SCHEMA}, ratio float"), k
    ).select("ratio")
    ratios = [ratio for [ratio] in ratios_df.collect()] or [1.0]
    return float(np.quantile(ratios, settings.recall, method="higher")) * (1 + 1e-4)


def _assign_to_lists(
    df: DataFrame,
    select_lists: Callable[[np.ndarray], list],
    graph: CentroidGraph,
    purpose: str,
) -> tuple[DataFrame, np.ndarray]:
    """Explode ``df`` to one row per selected ``list``, and return it with the per-list counts."""

    @arrow_udf("array<int>")
    def assign_lists(embeddings: pa.Array) -> pa.Array:
        list_ids = select_lists(_normalize_rows(embeddings, dim))
        return pa.array(
            [row.astype(np.int32) for row in list_ids], pa.list_(pa.int32())
        )

    dim = graph.centroids.shape[1]
    staged_df = stage(df.withColumn("lists", assign_lists("embedding")), purpose)
    entries = staged_df.select("vec_id", "embedding", explode("lists").alias("list"))
    return entries, _aggregate_per_list(entries, count("*"), graph)


def _count_distinct_ids(entries: DataFrame, graph: CentroidGraph) -> np.ndarray:
    return _aggregate_per_list(entries, count_distinct("vec_id"), graph)


def _aggregate_per_list(
    entries: DataFrame, agg_expr: Column, graph: CentroidGraph
) -> np.ndarray:
    values = np.zeros(len(graph.centroids), np.int64)
    for list_id, value in entries.groupBy("list").agg(agg_expr).collect():
        values[list_id] = value
    return values


def _num_salts(row_counts: np.ndarray, block_rows: int) -> Column:
    return get(lit((row_counts // block_rows + 1).astype(np.int32)), "list")


def _hash_salt(num_salts: Column) -> Column:
    return pmod(F.hash("vec_id"), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query, deduplicated across posting lists."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", dense_rank().over(window)).filter(
        col("rank") <= k
    )
    dedup_keys = ["query_id", "rank"]
    return ranked.dropDuplicates(dedup_keys).select(*dedup_keys, *matches.columns[1:])


def _rows_and_norms(embeddings: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and norms, scaled by powers of two so that squaring can't overflow."""
    ragged = Ragged.of_lists(embeddings)
    rows = np.zeros((len(embeddings), ragged.sizes.max(initial=dim)))
    rows[np.arange(rows.shape[1]) < ragged.sizes[:, None]] = ragged.values
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows[:, :dim], np.sqrt((rows * rows).sum(axis=1))


def _normalize_rows(embeddings: pa.Array, dim: int) -> np.ndarray:
    rows, norms = _rows_and_norms(embeddings, dim)
    return rows / norms[:, None]


def _top_matches(queries: pa.Table, vectors: pa.Table, k: int, dim: int) -> pa.Table:
    """Find each query's ``k`` nearest vectors by brute force; ``row`` indexes into ``vectors``."""
    query_ids = queries["vec_id"].to_numpy()
    ids = vectors["vec_id"].to_numpy()
    query_matrix, query_norms = _rows_and_norms(queries["embedding"], dim)
    vector_matrix, norms = _rows_and_norms(vectors["embedding"], dim)
    rows = _limit_duplicate_vectors(vector_matrix, ids, k + 1)
    unit_vectors = (vector_matrix[rows] / norms[rows, None]).T

    matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    batch_size = _MAX_MATRIX_CELLS // (len(rows) + 1) + 1
    for start in range(0, len(query_matrix) if len(rows) else 0, batch_size):
        batch = slice(start, start + batch_size)
        approx_scores = query_matrix[batch] @ unit_vectors / query_norms[batch, None]
        approx_scores[query_ids[batch, None] == ids[rows]] = -np.inf
        kth_score = np.partition(approx_scores, -min(k, len(rows)), axis=1)[
            :, -min(k, len(rows))
        ]
        query, column = np.nonzero(
            approx_scores >= np.maximum(kth_score, -2)[:, None] - _ROUNDING_TOLERANCE
        )
        query, row = query + start, rows[column]
        chunks = np.array_split(
            np.arange(len(row)), len(row) * dim // _MAX_MATRIX_CELLS + 1
        )
        dots = [
            (query_matrix[query[idx]] * vector_matrix[row[idx]]).sum(axis=1)
            for idx in chunks
        ]
        score = np.concatenate(dots) / (query_norms[query] * norms[row])
        order = np.lexsort((ids[row], -score, query))
        top = order[np.arange(len(order)) - np.searchsorted(query, query[order]) < k]
        matches.append((query[top], row[top], score[top]))
    query, row, score = map(np.concatenate, zip(*matches))
    return pa.table(
        {"query_id": query_ids[query], "vec_id": ids[row], "score": score, "row": row}
    )


def _limit_duplicate_vectors(
    vectors: np.ndarray, ids: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return row indices for the ``max_copies`` smallest distinct ids of each unique vector.

    Further duplicates can never reach the top k.
    """
    rows_by_vector: dict[bytes, dict[int, int]] = {}
    for row in np.argsort(ids, kind="stable").tolist():
        copies = rows_by_vector.setdefault(vectors[row].tobytes(), {})
        if len(copies) < max_copies:
            copies.setdefault(ids[row], row)
    return np.array(
        [row for copies in rows_by_vector.values() for row in copies.values()], int
    )
