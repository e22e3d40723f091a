"""Score documents for a sequence of categories with a classifier chain.

Each link is a linear model over a text's words, its word stems and the probabilities predicted by
earlier links. Training uses out-of-fold predictions for those probabilities, so each model weights
its predecessors by how well they perform on unseen texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, map_from_arrays, pmod, size, xxhash64

from tillstream.llm.batches import Ragged, WordMapper, split_batches
from tillstream.llm.linear import LinearModel, fit_logistic, select_features
from tillstream.llm.staging import (
    broadcast_if_small,
    select_id_and_text,
    ship_library,
    stage,
)

MAX_TRAINING_DOCS = 20_000
MAX_TRAINING_TERMS = 8_000_000

_TERM = regex.compile(r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+")
_STEM_LENGTHS = (4, 5, 6, 7)
_TERM_BITS = 21
# Frequency levels as (min count, max bytes per occurrence); a term gets a feature per level it meets.
# A single slur is decisive even in a long text, while a milder word matters only at high density.
_LEVELS = ((1, np.inf), (1, 1500), (2, 1500), (2, 500), (3, 250), (6, 500))


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model per category, in the order in which they are applied."""

    links: dict[str, LinearModel]

    def probabilities(self, features: Ragged) -> np.ndarray:
        """Predict probabilities for rows of distinct features, with one column per category."""
        chain_probs = np.zeros((len(features.sizes), 0))
        for model in self.links.values():
            chain_probs = np.column_stack(
                [chain_probs, model.probabilities(features, chain_probs)]
            )
        return chain_probs


def train_chain(
    docs_df: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str],
    num_folds: int = 3,
    max_docs: int = MAX_TRAINING_DOCS,
    max_terms: int = MAX_TRAINING_TERMS,
) -> ClassifierChain:
    """Train a classifier chain on ``labels_df``, which has ``doc_id`` and a 0/1 column per category.

    Labelled documents are sampled by a hash of their ids: up to about ``max_docs``, or fewer if
    their per-document distinct term counts sum to more than ``max_terms``. A null label excludes a
    document from that category only, and conflicting labels resolve to 1. Labels without a matching
    document are ignored. A category without positive examples is never predicted. Other columns of
    either DataFrame are ignored.
    """
    ship_library(docs_df.sparkSession)
    sample = _collect_training_sample(
        docs_df, labels_df, categories, max_docs, max_terms
    )
    terms = Ragged.of_lists(sample["terms"])
    targets = Ragged.of_lists(sample["labels"]).values.reshape(-1, len(categories)).T
    features = _build_features(_select_informative_terms(terms, targets))
    return fit_chain(
        features, dict(zip(categories, targets)), sample["fold"].to_numpy() % num_folds
    )


def fit_chain(
    features: Ragged, targets: dict[str, np.ndarray], fold_ids: np.ndarray
) -> ClassifierChain:
    """Fit the models in order, each using the out-of-fold probabilities of its predecessors."""
    models = {}
    chain_probs = np.zeros((len(fold_ids), 0))
    for category, labels in targets.items():
        models[category] = fit_logistic(features, chain_probs, labels)
        if len(models) < len(targets):
            chain_probs = np.column_stack(
                [
                    chain_probs,
                    predict_out_of_fold(features, chain_probs, labels, fold_ids),
                ]
            )
    return ClassifierChain(models)


def predict_out_of_fold(
    features: Ragged, chain_probs: np.ndarray, labels: np.ndarray, fold_ids: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds."""
    oof_probs = np.zeros(len(fold_ids))
    for held_out in (fold_ids == fold_id for fold_id in np.unique(fold_ids)):
        model = fit_logistic(features, chain_probs, np.where(held_out, np.nan, labels))
        oof_probs[held_out] = model.probabilities(
            features.keep_rows(held_out), chain_probs[held_out]
        )
    return oof_probs


def score_documents(docs_df: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return each row's ``doc_id`` and ``scores``, a map from category to probability.

    Texts are scored in full, regardless of length or word position. Null or empty text scores the
    same as text with no informative terms. Each input row produces one output row, regardless of
    its id. Other columns are ignored. Empty input produces an empty result.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_features = np.concatenate(
            [model.features for model in chain.links.values()]
        )
        term_mapper = _make_term_mapper(
            set(_extract_term_hashes(model_features).tolist())
        )
        for batch in split_batches(batches, "text"):
            scores = chain.probabilities(
                _build_features(_extract_terms_with_levels(term_mapper, batch["text"]))
            )
            score_rows = Ragged(
                scores.ravel(), np.arange(len(batch) + 1) * len(chain.links)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "scores": score_rows.as_lists()}
            )

    ship_library(docs_df.sparkSession)
    scored_df = select_id_and_text(docs_df).mapInArrow(
        score_batches, "doc_id long, scores array<double>"
    )
    return scored_df.withColumn(
        "scores", map_from_arrays(lit(list(chain.links)), "scores")
    )


def _make_term_mapper(allowed_hashes: set[int] | range) -> WordMapper:
    """Build a mapper that hashes words, stems and punctuation, keeping only ``allowed_hashes``."""

    def hash_terms(word: str) -> list[int]:
        hashes = []
        for term in _TERM.findall(word.casefold()):
            hashes.append(crc32(term.encode(), 1))
            hashes += [
                crc32(term[:length].encode())
                for length in _STEM_LENGTHS
                if length < len(term)
            ]
        return [
            term
            for raw_hash in hashes
            if (term := raw_hash % (1 << _TERM_BITS)) in allowed_hashes
        ]

    def encode_words(words: pa.Array) -> pa.Array:
        rows = list(map(hash_terms, words.to_numpy(zero_copy_only=False)))
        return Ragged.of_rows(rows, "i4").as_binary()

    return WordMapper(encode_words, "i4")


def _extract_term_hashes(values: np.ndarray) -> np.ndarray:
    return values & ((1 << _TERM_BITS) - 1)


def _extract_terms_with_levels(term_mapper: WordMapper, texts: pa.Array) -> Ragged:
    """Return each text's distinct term hashes, with a high bit set for each frequency level met."""
    terms = term_mapper.map(texts)
    row_term_keys, counts = np.unique(
        terms.row_numbers() << _TERM_BITS | terms.values, return_counts=True
    )
    row_ids = row_term_keys >> _TERM_BITS
    values = _extract_term_hashes(row_term_keys).astype(np.int32)
    spacing = pc.binary_length(texts).to_numpy()[row_ids] / counts
    for level, (min_count, max_spacing) in enumerate(_LEVELS):
        values[(counts >= min_count) & (spacing <= max_spacing)] |= 1 << (
            _TERM_BITS + level
        )
    return Ragged(values, np.searchsorted(row_ids, np.arange(len(texts) + 1)))


def _select_informative_terms(terms: Ragged, targets: np.ndarray) -> Ragged:
    """Keep the terms and levels that are informative for any category, as candidates for each model.

    A level must be more informative than all lower levels. Otherwise a word that is decisive on its
    own would share its weight with its density features and be underweighted in long texts.
    """
    level_masks = np.zeros(1 << _TERM_BITS, np.int32)
    for labels in targets:
        best_scores = np.zeros(1 << _TERM_BITS)
        for bit in (1 << (_TERM_BITS + level) for level in range(len(_LEVELS))):
            values, bounds = terms.keep_values(terms.values & bit > 0)
            selected, scores = select_features(
                Ragged(_extract_term_hashes(values), bounds), labels
            )
            level_masks[selected[scores > best_scores[selected]]] |= bit
            best_scores[selected] = np.maximum(best_scores[selected], scores)
    level_bits = terms.values & level_masks[_extract_term_hashes(terms.values)]
    return Ragged(
        level_bits | _extract_term_hashes(terms.values), terms.bounds
    ).keep_values(level_bits > 0)


def _build_features(terms: Ragged) -> Ragged:
    """Expand each term into one feature per frequency level that it meets."""
    term_index, level = np.nonzero(
        terms.values[:, None] >> (_TERM_BITS + np.arange(len(_LEVELS))) & 1
    )
    features = level << _TERM_BITS | _extract_term_hashes(terms.values[term_index])
    return Ragged(features, np.searchsorted(term_index, terms.bounds))


def _collect_training_sample(
    docs_df: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str],
    max_docs: int,
    max_terms: int,
) -> pa.Table:
    """Collect the sample's ``terms``, ``labels`` and ``fold`` hash. Duplicate texts share a fold."""
    hash_fraction = pmod(xxhash64("doc_id"), lit(1 << 40)) / (1 << 40)
    targets = [
        (F.max(col(name).cast("double")) > 0).cast("double") for name in categories
    ]
    sampled_df = labels_df.filter(hash_fraction < max_docs / max(labels_df.count(), 1))
    doc_labels_df = stage(
        sampled_df.groupBy("doc_id").agg(array(*targets).alias("labels")), "labels"
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_mapper = _make_term_mapper(range(1 << _TERM_BITS))
        for batch in split_batches(batches, "text"):
            terms = _extract_terms_with_levels(term_mapper, batch["text"]).as_lists()
            yield batch.drop_columns("text").append_column("terms", terms)

    examples_df = (
        select_id_and_text(docs_df)
        .join(broadcast_if_small(doc_labels_df), "doc_id")
        .withColumn("fold", xxhash64("text"))
        .mapInArrow(
            featurize, "doc_id long, labels array<double>, fold long, terms array<int>"
        )
    )
    examples_df = stage(examples_df, "examples")
    [[total_terms]] = examples_df.agg(F.sum(size("terms") + 1)).collect()
    is_sampled = pmod(F.hash("doc_id"), lit(1 << 30)) / (1 << 30) < max_terms / (
        total_terms or 1
    )
    sample = examples_df.filter(is_sampled).toArrow()
    return sample.sort_by([("doc_id", "ascending"), ("fold", "ascending")])
