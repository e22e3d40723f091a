"""Tests that near-duplicate classes match a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    table,
    collect_sorted,
)
from tillstream.llm import near_duplicates
from tillstream.llm.components import connected_components
from tillstream.llm.minhash import SYMBOL_DTYPE, SignatureScheme
from tillstream.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tillstream.llm.staging import ship_library


def brute_force_duplicate_classes(rows, shingle_words, min_percent) -> list[tuple]:
    def get_shingles(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
        return {tuple(words[start : start + shingle_words]) for start in starts}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        is_similar = left and 100 * len(left & right) >= min_percent * len(left | right)
        if is_similar and None not in (left_id, right_id):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sort_rows(
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return words


def make_near_duplicate_corpus(rng: Random) -> list[tuple]:
    """Generate a corpus with several kinds of overlap.

    Includes a large cluster near the similarity threshold, a chain of successive edits, exact
    duplicates and documents that share a passage.
    """
    base = generate_words(rng, 100)
    passage = generate_words(rng, 60)
    texts = [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(90)]
    texts.append(generate_words(rng, 80))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [passage + generate_words(rng, rng.randrange(3, 40)) for _ in range(40)]
    texts += [generate_words(rng, 30)] * 20
    rng.shuffle(texts)
    rows = [*enumerate(map(" ".join, texts)), *make_edge_case_rows(rng, 8000)]
    return [*rows, (900, rows[0][1].upper()), (901, rows[-3][1] + " and a little more")]


@pytest.mark.parametrize(("width", "percent", "block_docs"), [(3, 85, 8), (5, 80, 400)])
def test_classes_match_brute_force(spark, width, percent, block_docs):
    rows = make_near_duplicate_corpus(Random(width))
    classes_df = near_duplicate_classes(
        make_documents_df(spark, rows), width, percent, block_docs
    )
    assert collect_sorted(classes_df) == brute_force_duplicate_classes(
        rows, width, percent
    )


def test_skips_pairwise_comparison_for_documents_sharing_only_a_passage(
    spark, monkeypatch
):
    rng = Random(9)
    passage = generate_words(rng, 100)
    texts = [passage + generate_words(rng, 30) for _ in range(200)]
    texts += [passage + generate_words(rng, 5) for _ in range(4)]
    rows = list(enumerate(map(" ".join, texts)))
    original_tiles = near_duplicates._tiles
    compared_ids = set()

    def tiles_spy(postings, buckets, members):
        compared_ids.update(row.doc_id for row in postings.collect())
        return original_tiles(postings, buckets, members)

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    classes_df = near_duplicate_classes(
        make_documents_df(spark, rows), 3, 85, block_docs=4
    )
    assert collect_sorted(classes_df) == brute_force_duplicate_classes(rows, 3, 85)
    assert compared_ids == {200, 201, 202, 203}


def test_candidates_must_share_enough_shingles_with_other_classes(spark):
    rng = Random(10)
    passage = generate_words(rng, 84)
    unrelated = generate_words(rng, 100)
    at_threshold = passage + generate_words(rng, 20)
    below_threshold = passage + generate_words(rng, 21)
    rows = [
        (1, 1, passage),
        (2, 2, at_threshold),
        (3, 3, below_threshold),
        (4, 4, unrelated),
        (5, 4, unrelated[1:]),
    ]
    shingle_counts = [(doc_id, label, len(words) - 4) for doc_id, label, words in rows]
    members_df = table(
        spark, "doc_id long, label long, n_shingles long", shingle_counts
    )
    encoded = [(doc_id, " ".join(words).encode()) for doc_id, _, words in rows]
    texts_df = table(spark, "doc_id long, text binary", encoded)
    matcher = near_duplicates._Matcher(SignatureScheme.for_similarity(80), 5, 80)
    ship_library(spark)
    assert collect_sorted(
        near_duplicates._find_candidate_docs(members_df, texts_df, matcher)
    ) == [(1,), (2,)]


def test_deduplication_keeps_one_row_per_class_with_inclusive_threshold(spark):
    words = generate_words(Random(3), 104)
    full_text = " ".join(words)
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[-83:])
    rows = [(5, full_text), (5, full_text), (7, at_threshold), (8, below_threshold)]
    rows += [(1, None), (2, ""), (None, full_text)]
    docs_df = make_documents_df(spark, rows)
    docs_df = docs_df.select(docs_df.columns[::-1])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df.select("doc_id")) == sort_rows(
        [(5,), (8,), (1,), (2,), (None,)]
    )


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).collect() == []


def test_signatures_within_max_distance_share_an_index_key(spark):
    scheme = SignatureScheme.for_similarity(85)
    base = np.arange(scheme.size, dtype=SYMBOL_DTYPE)
    distant_signature = base.reshape(scheme.chunks, -1).copy()
    distant_signature[:, :2] += 1000
    signatures = [base, distant_signature.ravel()]
    for position in np.flatnonzero(signatures[1] != base):
        signatures.append(
            np.where(np.arange(scheme.size) == position, base, signatures[1])
        )
    rows = [
        (doc_id, signature.tobytes()) for doc_id, signature in enumerate(signatures)
    ]
    keys = scheme.index_keys(
        table(spark, "doc_id long, signature binary", rows)
    ).collect()
    base_keys = {row.key for row in keys if row.doc_id == 0}
    close_ids = np.flatnonzero(scheme.are_close(base[None], np.array(signatures)))
    candidate_ids = {row.doc_id for row in keys if row.key in base_keys}
    assert candidate_ids == set(close_ids) == set(range(len(rows))) - {1}


def test_symbol_mismatch_rate_estimates_jaccard_distance():
    scheme = SignatureScheme.for_similarity(80)

    def hamming_distance(trial: int) -> int:
        shingles = [f"{trial} {i}".encode() for i in range(100)]
        left, right = (
            scheme.sign(set(subset)) for subset in (shingles[:90], shingles[10:])
        )
        return (
            np.frombuffer(left, SYMBOL_DTYPE) != np.frombuffer(right, SYMBOL_DTYPE)
        ).sum()

    distances = np.array([hamming_distance(trial) for trial in range(2000)])
    assert distances.mean() == pytest.approx(0.2 * scheme.size, rel=0.02)
    assert distances.var() == pytest.approx(0.16 * scheme.size, rel=0.15)
    assert distances.max() <= scheme.max_distance


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = Random(4).sample(range(10, 30), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 60)),
        (7, 7),
        (50, 99),
    ]
    labels = dict(
        connected_components(
            table(spark, "doc_id long, other_id long", edges)
        ).collect()
    )
    assert labels == dict.fromkeys(range(11, 30), 10) | dict.fromkeys(
        [*range(51, 60), 99], 50
    )
