"""Tests for lossless token ID round trips, near-entropy compression and corruption detection."""

import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents_df,
    get_test_data_dir,
    read_test_rows,
    make_edge_case_rows,
    generate_words,
    collect_sorted,
)
from tillstream.llm import rans
from tillstream.llm.queries import stored_token_ids
from tillstream.llm.token_store import read_token_store, write_token_store
from tillstream.llm.tokens import resolve_tokenizer_path

TOKENIZER = resolve_tokenizer_path("word_bpe_49k.json")


def make_skewed_block(size: int):
    ids = (np.random.default_rng(size).zipf(1.3, size) % 70_000).astype("<u4")
    frequencies = rans.FrequencyTable.from_counts(np.bincount(ids))
    return ids, frequencies, rans.encode_block(ids, frequencies)


def expected_documents(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    return [
        (doc_id, start, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for (doc_id, _), start, doc_tokens in zip(
            rows, accumulate(map(len, ids), initial=0), ids
        )
    ]


@pytest.mark.parametrize("size", [1, 2, 511, 512, 513, 70_001, 524_288, 524_289])
def test_block_round_trips(size):
    ids, frequencies, block = make_skewed_block(size)
    assert np.array_equal(rans.decode_block(block, frequencies), ids)


def test_single_symbol_block_has_empty_payload():
    ids = np.full(5000, 3, "<u4")
    frequencies = rans.FrequencyTable.from_counts(np.bincount(ids))
    block = rans.encode_block(ids, frequencies)
    assert block.words == b""
    assert np.array_equal(rans.decode_block(block, frequencies), ids)


def test_segments_decode_independently_and_block_size_is_near_entropy():
    ids, frequencies, block = make_skewed_block(1_200_000)
    last_segment = rans.decode_segment(block.checkpoints[-1], block.words, frequencies)
    assert len(block.checkpoints) == 3
    assert np.array_equal(last_segment, ids[-len(last_segment) :])
    entropy_bytes = -np.log2(np.bincount(ids)[ids] / len(ids)).sum() / 8
    assert len(block.words) < 1.02 * entropy_bytes


def test_detects_corrupt_blocks():
    _, frequencies, block = make_skewed_block(9000)
    bit_flipped = block.words[:99] + bytes([block.words[99] ^ 4]) + block.words[100:]
    for words in (bit_flipped, block.words[:-40]):
        with pytest.raises(rans.CorruptBlockError):
            rans.decode_block(block._replace(words=words), frequencies)


def test_edge_case_documents_round_trip_in_order_across_shards(
    spark, settings_of, tmp_path
):
    settings_of({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = Random(2)
    rows = [
        (i * 7, " ".join(generate_words(rng, rng.randrange(60)))) for i in range(120)
    ]
    rows += make_edge_case_rows(rng, long_words=5000)
    rng.shuffle(rows)
    write_token_store(
        make_documents_df(spark, rows),
        str(tmp_path),
        TOKENIZER,
        end_id=1,
        block_tokens=700,
    )
    stored_rows = read_token_store(spark, str(tmp_path)).collect()
    assert sorted(
        map(tuple, stored_rows), key=lambda row: row[1]
    ) == expected_documents(rows)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 3


def test_empty_input_produces_empty_store(spark, tmp_path):
    write_token_store(make_documents_df(spark, []), str(tmp_path), TOKENIZER, end_id=1)
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_stored_token_ids_query_matches_reference(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_test_rows("documents", "sf0.001")
    ]
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_documents(rows)
    ]
    assert (
        sorted(collect_sorted(stored_token_ids(spark, get_test_data_dir("sf0.001"))))
        == expected
    )
