"""Tests that packing assigns each token to exactly one of a near-minimal number of sequences."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents_df,
    get_test_data_dir,
    read_test_rows,
    sort_rows,
    make_edge_case_rows,
    generate_words,
    table,
)
from tillstream.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tillstream.llm.packing_plan import plan_sequences, round_uses, solve_relaxation
from tillstream.llm.queries import packed_pieces
from tillstream.llm.tokens import resolve_tokenizer_path

TOKENIZER = resolve_tokenizer_path("byte_bpe_50k.json")


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_sequences(packed_rows, capacity) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@pytest.mark.parametrize("seed", range(8))
def test_plan_matches_length_histogram(seed):
    rng = Random(seed)
    capacity = [1, 2, 7, 64][seed % 4]
    lengths = rng.sample(range(1, capacity + 1), rng.randint(1, capacity))
    histogram = {length: rng.choice([1, 3, 1000, 10**11]) for length in lengths}
    planned_counts = Counter()
    for configuration, uses in plan_sequences(histogram, capacity).items():
        assert sum(length * copies for length, copies in configuration) <= capacity
        planned_counts.update(
            {length: copies * uses for length, copies in configuration}
        )
    assert planned_counts == histogram


def test_linear_program_uses_fewer_sequences_than_best_fit():
    # 51 + 26 + 23 and 27 + 27 + 23 + 23 fill a sequence exactly.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert sum(round_uses({}, histogram, 100).values()) == 11_000
    assert sum(solve_relaxation(histogram, 100).values()) == pytest.approx(
        9000, rel=0.01
    )
    assert sum(plan_sequences(histogram, 100).values()) <= 9030


def test_splits_packs_and_assembles_edge_case_documents(spark):
    rng = Random(1)
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randrange(40))))
        for doc_id in range(150)
    ]
    rows += make_edge_case_rows(rng, long_words=5000)
    pieces_df = split_into_pieces(
        make_documents_df(spark, rows), TOKENIZER, 64, end_id=2
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'mine' AS rank", "'stale' AS offset"), 64
    )
    packed_rows = packed_df.collect()
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(
        expected_pieces(rows, 64)
    )
    assert {row["rank"] for row in packed_rows} == {"mine"}
    sequences = validate_sequences(packed_rows, 64)
    assert {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    } == {
        seq_id: b"".join(row.token_ids for row in pieces)
        for seq_id, pieces in sequences.items()
    }


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_pieces(
            split_into_pieces(make_documents_df(spark, []), TOKENIZER, 64, 2), 64
        ).count()
        == 0
    )


def test_rejects_pieces_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(table(spark, "doc_id long, piece int, length long", [(1, 0, 9)]), 8)


def test_corpus_packs_within_one_percent_of_lower_bound(spark):
    actual = packed_pieces(spark, get_test_data_dir()).collect()
    rows = ((row["doc_id"], row["text"]) for row in read_test_rows("documents"))
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_pieces(rows, 1024)
    ]
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    assert (
        len(validate_sequences(actual, 1024))
        <= 1.01 * sum(row.length for row in actual) / 1024
    )
