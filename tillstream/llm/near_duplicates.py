"""Cluster near-duplicate documents using a multi-index Hamming join on MinHash signatures.

Two documents are linked if their signatures are within the scheme's maximum distance and their
full shingle sets meet the similarity threshold. Every such pair shares an index key (see
`SignatureScheme`), and documents with the same key form a bucket. A bucket may hold a third of the
corpus, so its pairs are never materialized. They are compared in tiles of bounded size, and each
tile emits only the links that merge clusters:

1. Deduplicate documents with identical words, and drop keys that occur in only one document.
2. Assign each distinct document to a home block: a tile of documents with the same anchor
   document. Linking within home blocks resolves most duplicate groups, of any size, in linear time.
3. Prune the remaining hot buckets, whose documents share boilerplate such as a licence. Documents
   with too much unique text to match another cluster are removed, also in linear time.
4. Search buckets that still span multiple clusters exhaustively for candidate pairs across
   clusters and home blocks. Verify the candidates in one tile per pair of home blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    mode,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tillstream.llm.batches import Ragged, iter_rows, split_batches
from tillstream.llm.components import connected_components
from tillstream.llm.minhash import SYMBOL_DTYPE, SignatureScheme, shingle_set, words_of
from tillstream.llm.staging import (
    broadcast_if_small,
    select_id_and_text,
    ship_library,
    stage,
)

BLOCK_DOCS = 400

# A document uses one slot in its home block, plus one for every this many shingles.
_SHINGLES_PER_SLOT = 1000
_SIGNATURE_BATCH_SIZE = 64
# With more than one block outside its largest cluster, a bucket's tile count grows superlinearly.
_HOT_BUCKET_CONDITION = "outer_blocks > 1"


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id in the connected component) and ``kept`` (whether the document has that id). There are no
    false positive links, and a pair exactly at the threshold is missed with a probability below
    one in a million. ``block_docs`` controls the tile size and does not affect the result.

    Null or blank texts have no shingles and are never linked. Texts are not truncated. Rows with
    the same id are treated as one document, linked through any of its texts. Rows with a null id
    are never linked and are kept. Other columns are ignored, and empty input gives empty output.
    """
    ship_library(docs.sparkSession)
    matcher = _Matcher(
        SignatureScheme.for_similarity(min_percent), shingle_words, min_percent
    )
    texts = select_id_and_text(docs).withColumn("text", col("text").cast("binary"))
    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    sketches = stage(texts.mapInArrow(matcher.sketch, schema), "sketches")
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    digest_groups = sketches.filter(is_linkable).groupBy(
        "digest", "n_shingles", "signature"
    )
    distinct_docs = stage(
        digest_groups.agg(F.min("doc_id").alias("doc_id")), "originals"
    )

    labels = _cluster_distinct_docs(distinct_docs, texts, matcher, block_docs)
    clusters = distinct_docs.join(labels, "doc_id", "left").select(
        "digest", _component_label().alias("class")
    )
    component_id = when(is_linkable, col("class")).otherwise(col("doc_id"))
    return sketches.join(clusters, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, leaving all columns unchanged.

    If multiple rows share that id, the row whose text sorts first is kept.
    """
    clusters = near_duplicate_classes(docs, shingle_words, min_percent).dropna(
        subset="doc_id"
    )
    id_summary = clusters.groupBy("doc_id").agg(
        every("kept").alias("kept"), count("*").alias("n")
    )
    duplicates = stage(id_summary.filter("NOT kept OR n > 1"), "duplicates")
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    )
    unique_docs = unique_docs.to(docs.schema.toNullable())
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_rows = docs.join(broadcast_if_small(repeated_ids), "doc_id", "semi")
    first_row = min_by(struct("*"), struct("text")).alias("row")
    return unique_docs.unionByName(
        repeated_rows.groupBy("doc_id").agg(first_row).select("row.*")
    )


@dataclass(frozen=True)
class _Matcher:
    """Executor-side logic for computing signatures and comparing documents within a tile."""

    scheme: SignatureScheme
    shingle_words: int
    min_percent: int

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": [],
                "digest": [],
                "signature": [],
            }
            for words in map(words_of, batch["text"].to_pylist()):
                shingles = shingle_set(words, self.shingle_words)
                columns["n_shingles"].append(len(shingles))
                columns["digest"].append(
                    blake2b(b" ".join(words), digest_size=20).digest()
                )
                columns["signature"].append(self.scheme.sign(shingles))
            yield pa.record_batch(columns)

    def hash_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per shingle of each text, with its hash and cluster label."""
        for batch in split_batches(batches, "text"):
            tokenized = map(words_of, batch["text"].to_pylist())
            shingle_sets = (
                shingle_set(words, self.shingle_words) for words in tokenized
            )
            hashes = [
                np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64)
                for shingles in shingle_sets
            ]
            labels = np.repeat(batch["label"].to_numpy(), list(map(len, hashes)))
            yield pa.record_batch(
                {"label": labels, "shingle": np.concatenate(hashes).view("i8")}
            )

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit the verified links within each tile. Input rows must be sorted by tile."""
        for _, members in groupby(iter_rows(batches, "text"), itemgetter("tile")):
            if links := self._spanning_links(list(members)):
                yield pa.record_batch(
                    list(map(list, zip(*links))), ["doc_id", "other_id"]
                )

    def close_across_homes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """For each pair of home blocks, emit the ids with a cross-cluster signature match."""
        for batch in batches:
            members = batch["members"].flatten()
            doc_ids, home_blocks, labels, is_left, is_right = (
                members.field(name).to_numpy(zero_copy_only=False)
                for name in ("doc_id", "home", "label", "is_left", "is_right")
            )
            signatures = Ragged.of_bytes(
                members.field("signature"), SYMBOL_DTYPE
            ).values
            signatures = signatures.reshape(-1, self.scheme.size)
            offsets = batch["members"].offsets.to_numpy()
            ids_by_block_pair: dict[tuple[int, int], set[int]] = {}
            for tile in Ragged(np.arange(len(doc_ids)), offsets - offsets[0]).rows():
                left_indices = tile[is_left[tile]]
                right_indices = tile[is_right[tile]]
                for start in range(0, len(left_indices), _SIGNATURE_BATCH_SIZE):
                    left_batch = left_indices[start : start + _SIGNATURE_BATCH_SIZE]
                    is_candidate = self.scheme.are_close(
                        signatures[left_batch], signatures[right_indices]
                    )
                    is_candidate &= labels[left_batch, None] != labels[right_indices]
                    is_candidate &= (
                        home_blocks[left_batch, None] != home_blocks[right_indices]
                    )
                    for row_idx in np.flatnonzero(is_candidate.any(axis=1)):
                        left_idx = left_batch[row_idx]
                        matches = right_indices[is_candidate[row_idx]]
                        for block in np.unique(home_blocks[matches]):
                            candidate_ids = ids_by_block_pair.setdefault(
                                tuple(sorted((home_blocks[left_idx], block))), set()
                            )
                            candidate_ids.update(
                                [doc_ids[left_idx]],
                                doc_ids[matches[home_blocks[matches] == block]],
                            )
            if ids_by_block_pair:
                id_lists = [
                    list(candidate_ids) for candidate_ids in ids_by_block_pair.values()
                ]
                yield pa.record_batch(
                    {"homes": list(map(list, ids_by_block_pair)), "doc_ids": id_lists}
                )

    def _spanning_links(self, members: list[dict]) -> set[tuple[int, int]]:
        """Merge clusters along verified links and return the changed (old, new) label pairs."""
        signatures = np.stack(
            [np.frombuffer(member["signature"], SYMBOL_DTYPE) for member in members]
        )
        initial_labels = [member["label"] for member in members]
        labels = np.array(initial_labels)
        base_shingles = shingle_set(words_of(members[0]["text"]), self.shingle_words)

        # Near duplicates differ little from the base document, so their diffs are cheap to compare.
        @cache
        def get_size_and_diff(row_idx: int) -> tuple[int, set[bytes]]:
            shingles = shingle_set(
                words_of(members[row_idx]["text"]), self.shingle_words
            )
            return len(shingles), shingles ^ base_shingles

        def are_similar(left_idx: int, right_idx: int) -> bool:
            (left_size, left_diff), (right_size, right_diff) = map(
                get_size_and_diff, (left_idx, right_idx)
            )
            total_size = left_size + right_size
            diff_size = len(left_diff ^ right_diff)
            return 100 * (total_size - diff_size) >= self.min_percent * (
                total_size + diff_size
            )

        for row_idx in range(1, len(members)):
            [is_candidate] = self.scheme.are_close(
                signatures[row_idx : row_idx + 1], signatures[:row_idx]
            )
            candidates = np.flatnonzero(is_candidate)
            while len(candidates := candidates[labels[candidates] != labels[row_idx]]):
                match_idx = next(
                    (idx for idx in candidates.tolist() if are_similar(row_idx, idx)),
                    None,
                )
                if match_idx is None:
                    break
                min_label, max_label = sorted(labels[[row_idx, match_idx]])
                labels[labels == max_label] = min_label
                candidates = candidates[candidates > match_idx]
        return {
            (old, new)
            for old, new in zip(initial_labels, labels.tolist())
            if old != new
        }


def _cluster_distinct_docs(
    distinct_docs: DataFrame, texts: DataFrame, matcher: _Matcher, block_docs: int
) -> DataFrame:
    """Return each distinct document's ``component_id``, omitting the smallest id per cluster."""
    postings = _filter_shared_postings(matcher.scheme.index_keys(distinct_docs))
    members = _assign_home_blocks(distinct_docs, postings, block_docs)
    signatures = distinct_docs.select("doc_id", "signature")
    anchors = members.select(col("anchor").alias("doc_id"), "home").distinct()
    assignments = members.select("doc_id", "home", "signature").union(
        anchors.join(signatures, "doc_id")
    )
    assignments = assignments.selectExpr(
        "home AS tile", "doc_id", "doc_id AS label", "signature"
    ).distinct()
    labels = connected_components(
        _verify_candidate_links(stage(assignments, "seats"), texts, matcher)
    )

    members = members.join(labels, "doc_id", "left")
    members = members.select(
        "doc_id", "home", _component_label().alias("label"), "signature", "n_shingles"
    )
    buckets = _find_unresolved_buckets(postings, members, block_docs)
    if not buckets.filter(_HOT_BUCKET_CONDITION).isEmpty():
        postings = _prune_postings(postings, buckets, members, texts, matcher)
        buckets = _find_unresolved_buckets(postings, members, block_docs)
    assignments = (
        _tiles(postings, buckets, members.drop("n_shingles"))
        .mapInArrow(
            matcher.close_across_homes, "homes array<long>, doc_ids array<long>"
        )
        .groupBy(xxhash64("homes").alias("tile"))
        .agg(array_distinct(flatten(collect_list("doc_ids"))).alias("doc_ids"))
        .select("tile", explode("doc_ids").alias("doc_id"))
    )
    assignments = stage(assignments.join(members, "doc_id"), "seats")
    if assignments.isEmpty():
        return labels
    return connected_components(
        _verify_candidate_links(assignments, texts, matcher).union(labels)
    )


def _component_label() -> Column:
    return coalesce("component_id", "doc_id")


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Drop most single-document keys and count each document's ``shared_keys``.

    Range partitioning by key and id avoids skew from hot keys. Keys at a batch boundary are kept
    because they may continue in another batch.
    """

    def drop_singleton_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = batch["key"].to_numpy()
            equals_previous = np.concatenate([[True], keys[1:] == keys[:-1], [True]])
            yield batch.filter(equals_previous[:-1] | equals_previous[1:])

    shared_postings = (
        postings.repartitionByRange("key", "doc_id")
        .sortWithinPartitions("key")
        .mapInArrow(drop_singleton_keys, "key long, doc_id long")
        .withColumn("shared_keys", count("*").over(Window.partitionBy("doc_id")))
    )
    return stage(shared_postings, "postings")


def _assign_home_blocks(
    distinct_docs: DataFrame, postings: DataFrame, block_docs: int
) -> DataFrame:
    """Assign an ``anchor`` and a ``home`` block to each distinct document that shares a key.

    A bucket's centre is its document with the most shared keys. A document's anchor is the most
    frequent centre among its buckets. Anchors that overflow one block are salted across several.
    """
    centre = max_by("doc_id", shiftleft("shared_keys", 32) + F.hash("doc_id"))
    buckets = postings.groupBy("key").agg(
        count("*").alias("size"), centre.alias("centre")
    )
    centres = stage(buckets.filter("size > 1").drop("size"), "centres")
    anchors = (
        postings.join(centres, "key")
        .groupBy("doc_id")
        .agg(mode("centre", deterministic=True).alias("anchor"))
    )
    anchored_docs = stage(
        distinct_docs.drop("digest").join(anchors, "doc_id"), "followers"
    )
    total_slots = F.sum(expr(f"1 + n_shingles div {_SHINGLES_PER_SLOT}"))
    block_counts = anchored_docs.groupBy("anchor").agg(
        ceil(total_slots / block_docs).alias("homes")
    )
    hot_anchors = stage(block_counts.filter("homes > 1"), "crowded-anchors")
    home_block = xxhash64("anchor", pmod(xxhash64("doc_id"), coalesce("homes", lit(1))))
    return anchored_docs.join(hot_anchors, "anchor", "left").withColumn(
        "home", home_block
    )


def _find_unresolved_buckets(
    postings: DataFrame, members: DataFrame, block_docs: int
) -> DataFrame:
    """Return the buckets that span multiple clusters and home blocks, with their block counts.

    ``main_blocks`` counts the blocks for a bucket's largest cluster (``main_label``), and
    ``outer_blocks`` counts those for its remaining documents.
    """
    bucket_members = postings.select("key", "doc_id").join(members, "doc_id")
    cluster_stats = bucket_members.groupBy("key", "label").agg(
        count("*").alias("n"), F.min("home").alias("low"), F.max("home").alias("high")
    )
    buckets = cluster_stats.groupBy("key").agg(
        max_by("label", "n").alias("main_label"),
        ceil(F.max("n") / block_docs).alias("main_blocks"),
        ceil((F.sum("n") - F.max("n")) / block_docs).alias("outer_blocks"),
        (F.min("low") < F.max("high")).alias("spans_homes"),
    )
    return stage(
        buckets.filter("outer_blocks > 0 AND spans_homes"), "unsettled-buckets"
    )


def _prune_postings(
    postings: DataFrame,
    buckets: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    matcher: _Matcher,
) -> DataFrame:
    """Return the postings of ``buckets``, excluding those that provably cannot produce a link.

    A hot document is one that appears in any hot bucket. Buckets of any size that contain only hot
    documents are filtered with `_find_candidate_docs`; all other buckets are left intact.
    """
    hot_postings = postings.join(buckets.filter(_HOT_BUCKET_CONDITION), "key", "semi")
    hot_docs = members.join(hot_postings, "doc_id", "semi").select(
        "doc_id", "label", "n_shingles"
    )
    hot_docs = stage(hot_docs, "crowd")
    postings = postings.select("key", "doc_id").join(buckets, "key", "semi")
    exempt_keys = stage(
        postings.join(hot_docs, "doc_id", "anti").select("key"), "keys-beyond-crowd"
    )
    candidate_postings = postings.join(
        _find_candidate_docs(hot_docs, texts, matcher), "doc_id", "semi"
    )
    exempt_postings = postings.join(exempt_keys, "key", "semi")
    return stage(
        exempt_postings.unionByName(
            candidate_postings.join(exempt_keys, "key", "anti")
        ),
        "postings",
    )


def _find_candidate_docs(
    hot_docs: DataFrame, texts: DataFrame, matcher: _Matcher
) -> DataFrame:
    """Return the ids in ``hot_docs`` that could match a hot document in another cluster.

    Similar documents share at least the threshold fraction of each one's shingles. For a match
    across clusters, those shingles must occur in more than one cluster. They are counted using
    only aggregations, so a shingle present in every document reduces to one row per task.
    """
    labelled_texts = texts.join(
        broadcast_if_small(hot_docs.select("doc_id", "label")), "doc_id"
    )
    cluster_shingles = labelled_texts.mapInArrow(
        matcher.hash_shingles, "label long, shingle long"
    ).distinct()
    shingle_counts = cluster_shingles.groupBy("shingle").agg(
        count("*").alias("n"), F.min("label").alias("label")
    )
    exclusive_deltas = shingle_counts.filter("n = 1").selectExpr("label", "-1 AS n")
    count_deltas = cluster_shingles.selectExpr("label", "1 AS n").union(
        exclusive_deltas
    )
    shared_counts = count_deltas.groupBy("label").agg(F.sum("n").alias("common"))
    meets_threshold = 100 * col("common") >= matcher.min_percent * col("n_shingles")
    return (
        hot_docs.join(shared_counts, "label").filter(meets_threshold).select("doc_id")
    )


def _tiles(postings: DataFrame, buckets: DataFrame, members: DataFrame) -> DataFrame:
    """Build tiles of ``members`` that cover every cross-cluster pair in each bucket.

    Each bucket is split into outer blocks (documents outside its largest cluster) followed by main
    blocks (the largest cluster). A tile pairs an outer block with itself or a later block, so the
    largest cluster is never compared with itself.
    """
    is_main = col("label") == col("main_label")
    salt = xxhash64("key", "doc_id")
    n_outer = col("outer_blocks")
    n_main = col("main_blocks")
    block = col("block")
    assigned_block = when(is_main, n_outer + pmod(salt, n_main)).otherwise(
        pmod(salt, n_outer)
    )
    paired_blocks = sequence(
        lit(0), when(is_main, n_outer).otherwise(n_outer + n_main) - 1
    )
    side_flags = expr("block <= partner AS is_left"), expr(
        "block >= partner AS is_right"
    )
    return (
        postings.join(buckets, "key")
        .join(members, "doc_id")
        .withColumns({"block": assigned_block, "partner": explode(paired_blocks)})
        .groupBy("key", least(block, "partner"), greatest(block, "partner"))
        .agg(collect_list(struct(*members.columns, *side_flags)).alias("members"))
        .select("members")
    )


def _verify_candidate_links(
    assignments: DataFrame, texts: DataFrame, matcher: _Matcher
) -> DataFrame:
    """Join texts to their tile assignments and return the verified cluster links in each tile."""
    candidate_texts = texts.join(
        broadcast_if_small(assignments.select("doc_id")), "doc_id", "semi"
    )
    return (
        assignments.select("tile", "doc_id", "label", "signature")
        .join(candidate_texts, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(matcher.confirm, "doc_id long, other_id long")
    )
