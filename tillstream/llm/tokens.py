"""Encode whole documents as token ids using a ``tokenizers`` tokenizer file."""

import os
from collections.abc import Sequence
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillstream.llm.batches import Ragged, WordMapper

TOKEN_ID_DTYPE = np.dtype("<u4")

# Cannot occur inside a word, because a space before a letter always starts a new word.
_SEPARATOR = "\x00 a\x00"
_WORDS_PER_CALL = 256
_PROBE_TEXT = (
    "It's a  test,\n\nof the 12 \n ways\tto cut: déjà vu  \nend. New York in the \n"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str, special_tokens: Sequence[str] = ()) -> Tokenizer:
    """Load a tokenizer, disable truncation and padding, and add ``special_tokens``."""
    # Spark runs one task per core, so the library shouldn't start its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens(list(special_tokens))
    return tokenizer


class DocumentEncoder:
    """A much faster way to get the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Tokenizers that pre-tokenize on whitespace encode a word the same way in any context, so each
    distinct word is encoded once and cached. If this changes the encoding of a probe text, the
    encoder falls back to tokenizing whole texts.
    """

    def __init__(self, path: str, special_tokens: Sequence[str] = ()):
        self._tokenizer = load_tokenizer(path, special_tokens)
        probe_text = _PROBE_TEXT + " or ".join(special_tokens)
        expected_ids = self._encode_texts([probe_text]).values
        self._tokenizer.add_special_tokens([_SEPARATOR])
        self._words: WordMapper | None = WordMapper(self._encode_words, TOKEN_ID_DTYPE)
        if not np.array_equal(
            self._words.map(pa.array([probe_text])).values, expected_ids
        ):
            self._tokenizer = load_tokenizer(path, special_tokens)
            self._words = None

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return the token ids of each text with ``end_id`` appended."""
        ids, bounds = self._ids_of(texts)
        return Ragged(
            np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
        )

    def encode_with_offsets(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return each text's token ids and each token's byte offset in the concatenated texts.

        A final offset marks the end of the last token. Tokenization must be lossless, as it is
        with a byte-level tokenizer.
        """
        ids = self._ids_of(texts)
        offsets = np.concatenate([[0], np.cumsum(self._token_bytes[ids.values])])
        if not np.array_equal(offsets[ids.bounds], Ragged.of_bytes(texts).bounds):
            raise ValueError(
                "offsets need a byte-level tokenizer that leaves the text as it is"
            )
        return ids, offsets

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths

    def _ids_of(self, texts: pa.Array) -> Ragged:
        return (
            self._words.map(texts)
            if self._words
            else self._encode_texts(texts.to_pylist())
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in chunks, with a special separator token after each word."""
        word_array = words.to_numpy(zero_copy_only=False)
        chunks = (
            word_array[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = self._encode_texts(
            [_SEPARATOR.join(chunk) + _SEPARATOR for chunk in chunks]
        ).values
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        word_ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return Ragged(ids[~is_separator], np.concatenate([[0], word_ends])).as_binary()

    def _encode_texts(self, texts: list[str]) -> Ragged:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return Ragged.of_rows([encode([text])[0].ids for text in texts], TOKEN_ID_DTYPE)


@cache
def document_encoder(path: str) -> DocumentEncoder:
    """Return the cached encoder for a tokenizer file, shared by all tasks on a worker."""
    return DocumentEncoder(path)
