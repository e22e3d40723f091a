"""Identify the languages of a document using a mixture model.

Each word is assumed to come from one language, with a likelihood based on its character n-grams.
Expectation-maximisation (EM) estimates each language's share of the words. Languages are then
selected greedily in descending order of share, provided each improves the log-likelihood by more
than a penalty. A component with a uniform n-gram distribution models all unknown languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, lit
from pyspark.sql.pandas.types import from_arrow_type

from tillstream.llm.batches import (
    Ragged,
    WordMapper,
    dictionary_encode_words,
    slice_bounds,
    split_batches,
)
from tillstream.llm.staging import ship_library, sanitize_text
from tillstream.runtime import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LONGEST_NGRAM = 4
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SMOOTHING_WEIGHT = 0.01
# Maximum log-likelihood penalty, in nats, that a single word can apply to a language.
_MAX_WORD_EVIDENCE = 20.0
_PENALTY_PER_WORD = 0.03
_CONVERGENCE_TOLERANCE = 1e-3

_SHARES_TYPE = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "languages": _SHARES_TYPE}
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-likelihood ratios of hashed n-grams against a uniform baseline, in nats."""

    languages: list[str]
    log_ratios: np.ndarray

    def word_likelihoods(self, words: pa.Array) -> pa.Array:
        """Return each word's likelihood per language (including unknown), scaled to a maximum of 1.

        Each character appears in n-grams of every length, so log-likelihoods are divided by the
        number of lengths. Words without letters produce no values.
        """
        word_indices, buckets = _hash_ngrams(words)
        log_likelihoods = np.zeros((len(words), len(self.languages) + 1), np.float32)
        for lang_idx, log_ratios in enumerate(self.log_ratios):
            log_likelihoods[:, lang_idx] = (
                np.bincount(word_indices, log_ratios[buckets], len(words))
                / _LONGEST_NGRAM
            )
        log_likelihoods -= log_likelihoods.max(axis=1, keepdims=True)
        has_letters = np.bincount(word_indices, minlength=len(words)) > 0
        likelihoods = np.exp(
            np.maximum(log_likelihoods[has_letters], -_MAX_WORD_EVIDENCE)
        )
        offsets = (
            np.concatenate([[0], np.cumsum(has_letters)]) * log_likelihoods.shape[1]
        )
        return Ragged(likelihoods.ravel(), offsets).as_binary()

    def verdict(
        self, likelihoods: np.ndarray
    ) -> tuple[str, float, list[tuple[str, float]]]:
        """Return a text's top known language, its score, and the selected languages' shares."""
        if not len(likelihoods):
            return UNDETERMINED, 0.0, []
        if not self.languages:
            return UNDETERMINED, 0.0, [(UNDETERMINED, 1.0)]
        likelihoods = np.ascontiguousarray(
            likelihoods.reshape(-1, len(self.languages) + 1).T
        )
        all_shares, selected = select_languages(likelihoods)
        lang_codes = [*self.languages, UNDETERMINED]
        top_idx = int(all_shares[:-1].argmax())
        shares = [(lang_codes[lang_idx], share) for lang_idx, share in selected.items()]
        return lang_codes[top_idx], min(1.0, float(all_shares[top_idx])), shares


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of each full ``text``, grouped by ``lang``.

    Rows with a null ``lang`` are ignored, null texts are treated as empty, and rows are not
    deduplicated. Empty input produces a model with no languages. To bound the model size, more
    than `MAX_LANGUAGES` languages raises an error.
    """
    ship_library(docs.sparkSession)
    labelled_docs = docs.dropna(subset="lang").select(
        "lang", sanitize_text().alias("text")
    )
    language_rows = collect_bounded(
        labelled_docs.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = sorted(lang for [lang] in language_rows)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros((len(languages), _BUCKETS))
        for batch in split_batches(batches, "text"):
            for lang in batch["lang"].unique():
                words, token_ids = dictionary_encode_words(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                word_indices, buckets = _hash_ngrams(words)
                weights = np.bincount(token_ids.values)[word_indices]
                partition_counts[languages.index(lang.as_py())] += np.bincount(
                    buckets, weights, _BUCKETS
                )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partition_counts),
                "n": partition_counts[partition_counts > 0],
            }
        )

    partial_counts = labelled_docs.mapInArrow(count_ngrams, "cell long, n double")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    ratios = (1 - _SMOOTHING_WEIGHT) * frequencies * _BUCKETS + _SMOOTHING_WEIGHT
    return LanguageModel(languages, np.log(ratios).astype(np.float32))


def detect_language(
    spark: SparkSession, model: LanguageModel, column: str = "text"
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``languages``, based only on ``column``.

    ``lang_pred`` is the known language with the largest share in the full mixture, with ties broken
    alphabetically, and ``score`` is that share. ``languages`` lists the selected languages and
    their shares, using ``und`` for the unknown language. Null texts and texts without letters
    return ``und`` with a score of 0 and no languages. Texts are not truncated.
    """
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        word_mapper = WordMapper(broadcast_model.value.word_likelihoods, "f4")
        for texts in batches:
            chunks = (
                word_mapper.map(texts[start:stop])
                for start, stop in slice_bounds(texts)
            )
            doc_likelihoods = (row for chunk in chunks for row in chunk.rows())
            yield pa.array(
                list(map(broadcast_model.value.verdict, doc_likelihoods)),
                _PREDICTION_TYPE,
            )

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for every reference.
    return identify.asNondeterministic()(sanitize_text(column))


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_share: float = 0.5
) -> DataFrame:
    """Keep rows where known languages together account for at least ``min_share`` of the words.

    Null texts and texts without letters are dropped. A model with no languages cannot classify the
    remaining rows, so it keeps them. All columns are unchanged.
    """
    shares = detect_language(docs.sparkSession, model)["languages"]
    if model.languages:
        shares = F.filter(shares, lambda entry: entry.lang != UNDETERMINED)
    known_share = aggregate(shares, lit(0.0), lambda acc, entry: acc + entry.share)
    return docs.where(known_share >= min_share)


def estimate_shares(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Run EM on a languages-by-words matrix and return the mixture shares and log-likelihood."""
    n_languages, n_words = likelihoods.shape
    shares = np.full(n_languages, 1 / n_languages, np.float32)
    while True:
        prev_shares = shares
        shares = shares * (likelihoods @ (1 / (shares @ likelihoods))) / n_words
        if np.abs(shares - prev_shares).max() < _CONVERGENCE_TOLERANCE:
            return shares, float(np.log(shares @ likelihoods).sum())


def select_languages(likelihoods: np.ndarray) -> tuple[np.ndarray, dict[int, float]]:
    """Return the shares of all languages and of the subset selected by penalised likelihood."""
    n_words = likelihoods.shape[1]
    penalty = 1 + log(n_words) + _PENALTY_PER_WORD * n_words
    all_shares, max_loglik = estimate_shares(likelihoods)
    top_idx, *other_indices = np.argsort(-all_shares, kind="stable").tolist()
    selected = {top_idx: 1.0}
    current_loglik = float(np.log(likelihoods[top_idx]).sum())
    for lang_idx in other_indices:
        if max_loglik - current_loglik <= penalty:
            break
        candidate_indices = [*selected, lang_idx]
        shares, candidate_loglik = estimate_shares(likelihoods[candidate_indices])
        if candidate_loglik - current_loglik > penalty:
            selected = dict(zip(candidate_indices, shares.tolist()))
            current_loglik = candidate_loglik
    return all_shares, selected


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of each character n-gram.

    Words are first lowercased, stripped of non-letters and padded with a space on each side.
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"\PL+", "")
    nonempty_indices = np.flatnonzero(pc.binary_length(letters).to_numpy())
    padded = pc.binary_join_element_wise(" ", letters.take(nonempty_indices), " ", "")
    text = Ragged.of_bytes(padded).values.tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    char_to_word = np.repeat(nonempty_indices, pc.utf8_length(padded).to_numpy())

    word_indices, buckets = [], []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(_LONGEST_NGRAM):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        # Skip the space unigram: it occurs in every language and only penalises the unknown one.
        is_valid = (
            char_to_word[offset:] == char_to_word[: len(hashes)]
            if offset
            else code_points != ord(" ")
        )
        word_indices.append(char_to_word[offset:][is_valid])
        buckets.append(hashes[is_valid] >> (32 - _BUCKET_BITS))
    return np.concatenate(word_indices), np.concatenate(buckets).astype(np.intp)
