"""Helpers for the Arrow batches that a task receives."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_MEMORY_BYTES = 24 << 20

# The bytes that begin an ASCII letter or digit, or a character that can't be white space: in
# UTF-8, all white space beyond ASCII begins with C2, E1, E2 or E3.
_IS_WORD_START_BYTE = np.array(
    [
        bytes([byte]).isalnum() or 0xC3 <= byte <= 0xE0 or byte >= 0xE4
        for byte in range(256)
    ]
)


class Ragged(NamedTuple):
    """Rows of unequal length, end to end: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: np.dtype | str = "u1") -> "Ragged":
        """The contents of a text or binary column without nulls, read as numbers."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        sizes = pc.list_value_length(column).to_numpy()
        values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
        return cls(values, np.concatenate([[0], np.cumsum(sizes)]))

    @classmethod
    def of_rows(cls, rows: list[list[int]], dtype: np.dtype | str) -> "Ragged":
        bounds = np.cumsum([0, *map(len, rows)])
        return cls(np.fromiter(chain.from_iterable(rows), dtype, bounds[-1]), bounds)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row_numbers(self) -> np.ndarray:
        """The row to which each value belongs."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def keep_rows(self, wanted: np.ndarray) -> "Ragged":
        bounds = np.concatenate([[0], np.cumsum(self.sizes[wanted])])
        return Ragged(self.values[np.repeat(wanted, self.sizes)], bounds)

    def keep_values(self, wanted: np.ndarray) -> "Ragged":
        before = np.zeros(len(wanted) + 1, np.int32)
        np.cumsum(wanted, out=before[1:])
        return Ragged(self.values[wanted], before[self.bounds])

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    def as_binary(self) -> pa.Array:
        offsets = pa.py_buffer(self.bounds.astype(np.int64) * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(self.values)]
        rows = pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)
        return rows.cast(pa.binary())

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def slice_bounds(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows with about `SLICE_BYTES` each, which bound a task's working memory."""
    ends = np.cumsum(pc.binary_length(column).to_numpy())
    starts = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=-1))
    for bounds in pairwise([*starts.tolist(), len(column)]):
        yield bounds
        # Workers outlive their tasks, and Arrow would keep every page that it has ever used.
        pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """The same rows, cut at the `slice_bounds` of a text or binary column."""
    for batch in batches:
        for start, stop in slice_bounds(batch[column]):
            yield batch[start:stop]


def iter_rows(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[dict]:
    """The rows as dictionaries, converted one of the `small_batches` at a time."""
    for batch in split_batches(batches, column):
        yield from batch.to_pylist()


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """The distinct words of ``texts``, and every text as positions among them.

    A text is cut before each space or line feed that a letter or digit follows. So a word keeps
    its leading blank and its punctuation, and the words of a text add up to exactly that text.
    """
    data, bounds = Ragged.of_bytes(texts)
    blanks = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[blanks[_IS_WORD_START_BYTE[data[blanks + 1]]]] = True
    # What follows a text's last byte belongs to the next text.
    is_cut[bounds[1:] - 1] = False
    is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut)
    words = Ragged(data, cuts).as_binary().dictionary_encode()
    positions = Ragged(words.indices.to_numpy(), np.searchsorted(cuts, bounds))
    return words.dictionary.cast(pa.string()), positions


class WordMapper:
    """Replaces each word of a text by some numbers, and remembers those of the latest words.

    ``convert`` takes an array of words and gives each word's numbers, packed as bytes.
    """

    def __init__(self, convert: Callable[[pa.Array], pa.Array], dtype: np.dtype | str):
        self._convert, self._dtype = convert, dtype
        self._memory = _make_cache_batch(
            pa.array([], pa.string()), pa.array([], pa.binary())
        )

    def map(self, texts: pa.Array) -> Ragged:
        """The numbers of every text's words, in order."""
        words, positions = dictionary_encode_words(texts)
        found = pc.index_in(self._memory["word"], words)
        place = np.full(len(words), -1)
        place[found.drop_null().to_numpy()] = np.flatnonzero(found.is_valid())
        new = np.flatnonzero(place < 0)
        place[new] = len(self._memory) + np.arange(len(new))
        known = [self._memory["numbers"], self._convert(words.take(new))]
        numbers = pa.concat_arrays(known).take(place)
        self._remember(
            _make_cache_batch(words, numbers), self._memory.filter(found.is_null())
        )
        values, bounds = Ragged.of_bytes(numbers.take(positions.values), self._dtype)
        return Ragged(values, bounds[positions.bounds])

    def _remember(self, latest: pa.RecordBatch, older: pa.RecordBatch) -> None:
        memory = pa.concat_batches([latest, older])
        sizes = sum(pc.binary_length(column).to_numpy() for column in memory.columns)
        self._memory = memory[: int(np.searchsorted(np.cumsum(sizes), _MEMORY_BYTES))]


def _make_cache_batch(words: pa.Array, numbers: pa.Array) -> pa.RecordBatch:
    return pa.record_batch({"word": words, "numbers": numbers})
