"""Word shingling, b-bit MinHash signatures and signature index keys."""

from dataclasses import dataclass
from functools import cached_property
from itertools import count
from math import exp, lgamma, log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    overlay,
    sequence,
    substring,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

SYMBOL_DTYPE = np.dtype("<u2")
MAX_FALSE_NEGATIVE_RATE = 1e-6

_MAX_CHUNK_WIDTH = 8
_SHINGLE_BATCH_SIZE = 2048


def words_of(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def shingle_set(words: list[bytes], width: int) -> set[bytes]:
    """Return the distinct ``width``-word shingles.

    Input shorter than ``width`` produces a single shingle, and empty input produces none.
    """
    width = min(width, len(words))
    return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))


@dataclass(frozen=True)
class SignatureScheme:
    """Signature layout of ``chunks * chunk_width`` symbols, each 16 bits of one MinHash value.

    Signatures are compared by Hamming distance over their symbols. If two are within
    `max_distance`, the pigeonhole principle guarantees a chunk with at most one mismatch. They
    therefore share the index key that masks that symbol in that chunk.
    """

    chunks: int
    chunk_width: int

    @classmethod
    def for_similarity(cls, min_percent: int) -> "SignatureScheme":
        """Return the scheme with the fewest chunks that meets `MAX_FALSE_NEGATIVE_RATE`.

        The rate is evaluated for sets with a similarity of ``min_percent``.
        """
        if not 50 <= min_percent <= 100:
            raise ValueError("the similarity must be from 50 to 100 percent")
        mismatch_percent = max(100 - min_percent, 1)
        width = min(_MAX_CHUNK_WIDTH, 100 // mismatch_percent)
        schemes = (cls(n_chunks, width) for n_chunks in count(1))
        return next(
            scheme
            for scheme in schemes
            if scheme.miss_chance(mismatch_percent / 100) <= MAX_FALSE_NEGATIVE_RATE
        )

    @property
    def size(self) -> int:
        return self.chunks * self.chunk_width

    @property
    def max_distance(self) -> int:
        return 2 * self.chunks - 1

    def miss_chance(self, mismatch_prob: float) -> float:
        """Return the binomial tail probability of exceeding `max_distance`.

        Each symbol is assumed to differ independently with probability ``mismatch_prob``.
        """
        n = self.size
        return sum(
            exp(
                lgamma(n + 1)
                - lgamma(k + 1)
                - lgamma(n - k + 1)
                + k * log(mismatch_prob)
            )
            * (1 - mismatch_prob) ** (n - k)
            for k in range(self.max_distance + 1, n + 1)
        )

    def sign(self, shingles: set[bytes]) -> bytes:
        hashes = np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64, len(shingles))
        odd_hashes = hashes.astype(np.uint32) | 1
        min_hashes = np.full(self.size, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
            permuted = (
                self._multipliers[:, None]
                * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        # Drop the lowest bit: all products are odd, so it carries no information.
        return (min_hashes >> 1).astype(SYMBOL_DTYPE).tobytes()

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the left/right signature pairs within `max_distance`."""
        return (left[:, None] != right[None]).sum(
            axis=2, dtype=np.int16
        ) <= self.max_distance

    def index_keys(self, signatures: DataFrame) -> DataFrame:
        """Generate an index ``key`` per ``doc_id``, ``signature`` chunk and masked position."""
        slot = col("slot")
        symbol_bytes = SYMBOL_DTYPE.itemsize
        width = self.chunk_width
        chunk = substring(
            "signature",
            (slot - slot % width) * symbol_bytes + 1,
            lit(width * symbol_bytes),
        )
        masked_chunk = overlay(
            chunk, lit(bytes(symbol_bytes)), slot % width * symbol_bytes + 1
        )
        exploded = signatures.withColumn(
            "slot", explode(sequence(lit(0), lit(self.size - 1)))
        )
        return exploded.select(xxhash64(slot, masked_chunk).alias("key"), "doc_id")

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Odd multipliers, each defining a permutation of the 32-bit integers."""
        multipliers = [
            xxh3_64_intdigest(b"minhash", seed) | 1 for seed in range(self.size)
        ]
        return np.array(multipliers, np.uint64).astype(np.uint32)
