"""Tests that word-by-word encoding produces the same token IDs as the reference tokenizer."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import EDGE_CASE_TEXTS, read_test_rows
from tillstream.llm import batches
from tillstream.llm.tokens import (
    DocumentEncoder,
    document_encoder,
    resolve_tokenizer_path,
)

FRAGMENTS = [
    *" \n\t\r'.<aZ9é\u0301\u00a0\u2003\u3000\x85\x00Σ語😀",
    "'s",
    "<|endoftext|>",
    " the",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def pair(request):
    path = resolve_tokenizer_path(request.param)
    return document_encoder(path), Tokenizer.from_file(path)


def assert_same_ids(encoder, tokenizer, texts):
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    ids = encoder.encode(pa.array(["skipped", *texts])[1:], end_id=7)
    assert [row.tolist() for row in ids.rows()] == expected


@settings(deadline=None, max_examples=150, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5
    )
)
def test_encoder_matches_tokenizer_on_mixed_whitespace_and_unicode(pair, texts):
    assert_same_ids(*pair, texts)


def test_trailing_whitespace_encoding_is_independent_of_next_text(pair):
    assert_same_ids(
        *pair, ["", "\n\n", "a", "end\n\n", "", "next  ", "é", " ", "b\n\n"]
    )


def test_encoder_matches_tokenizer_across_cache_hits_and_evictions(pair, monkeypatch):
    monkeypatch.setattr(batches, "_MEMORY_BYTES", 20_000)
    texts = [row["text"] for row in read_test_rows("documents")[:40]] + EDGE_CASE_TEXTS[
        1:
    ]
    for batch in (texts[:30], texts[10:], texts):
        assert_same_ids(*pair, batch)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend(">")
    tokenizer.save(path := str(tmp_path / "prefixing.json"))
    assert_same_ids(DocumentEncoder(path), tokenizer, EDGE_CASE_TEXTS[1:])


def test_slice_bounds_cover_each_row_once(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = pa.array(["abc", "", "d" * 25, "efgh", "ijklmnop"])
    assert list(batches.slice_bounds(texts)) == [(0, 2), (2, 3), (3, 4), (4, 5)]
    assert list(batches.slice_bounds(texts[:0])) == []
