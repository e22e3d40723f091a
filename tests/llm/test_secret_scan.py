"""Tests for secret patterns and the token heuristic that separates random keys from identifiers.

All credentials, keys and digests in this file are fake test data.
"""

import hashlib
import re
import string
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents_df,
    get_test_data_dir,
    read_test_rows,
    sort_rows,
    make_edge_case_rows,
    collect_sorted,
)
from tillstream.llm.queries import secret_spans
from tillstream.llm.secret_scan import (
    MAX_CHARS_PER_TOKEN,
    find_secrets,
    redact_secrets,
    scan_texts,
)
from tillstream.llm.tokens import resolve_tokenizer_path

VOCABULARY = resolve_tokenizer_path("byte_bpe_50k.tiktoken")
RANDOM_KEY = "q7Zk2Vx9Jw4Rt8Yb1Nc6Hm3Pd5Lg0Fs"
FRAGMENTS = [
    *"=: '",
    "Token",
    "api_KEY",
    "ſecret",
    "passwd",
    "AKIA",
    "B7" * 5,
    "af09" * 3,
    "é😀",
]


def scan_spans(text: str) -> list[tuple]:
    return scan_texts(pa.array([text]), VOCABULARY, MAX_CHARS_PER_TOKEN).get(0, [])


def reference_scan(text: str, whole_matches: bool = False) -> list[tuple]:
    name_pattern = "(?i)(password|passwd|secret|token|api_?key)"
    rules = [
        ("assign", name_pattern + """["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference(text):
    assert [span for span in scan_spans(text) if span[0] != "random"] == reference_scan(
        text
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_spans_with_names_cover_full_match(text):
    spans = scan_texts(
        pa.array([text]), VOCABULARY, MAX_CHARS_PER_TOKEN, with_names=True
    ).get(0, [])
    expected = reference_scan(text, whole_matches=True)
    assert [span for span in spans if span[0] != "random"] == expected


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_letters + string.digits + "+/", string.ascii_uppercase + "234567"],
)
def test_detects_at_least_95_percent_of_random_keys(alphabet):
    rng = Random(9)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 60))) for _ in range(300)]
    assert (
        sum(scan_spans(f"é {key}.") == [("random", 2, 2 + len(key))] for key in keys)
        >= 285
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "123e4567-e89b-12d3-a456-426614174000",
        "9F86D081884C7D659A2FEAA0C55AD015A3BF4F1B",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "AbstractSingletonProxyFactoryBean",
        "parseXMLHttpRequestV2Headers",
        "MAX_RETRY_COUNT_PER_HOST_2",
        "/usr/lib/x86_64-linux-gnu/libstdc++",
        "Donaudampfschifffahrtsgesellschaft",
        "2024-01-05-12-30-59-000123",
        "-" * 80,
    ],
)
def test_digests_and_identifiers_are_not_flagged(harmless):
    assert scan_spans(f"see {harmless} here") == []


def test_scans_and_redacts_edge_case_documents_without_truncation(spark):
    rows = make_edge_case_rows(Random(10))
    long_text, secret = rows[-3][1], "0a1b2c3d" * 4
    docs_df = make_documents_df(
        spark, [*rows, (1, f'😀 token = "{secret}" {long_text} {RANDOM_KEY}')]
    )
    start = 45 + len(long_text) + 1
    expected_spans = [
        ("assign", 11, 43),
        ("hex", 11, 43),
        ("random", start, start + len(RANDOM_KEY)),
    ]
    actual = (
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in find_secrets(docs_df, VOCABULARY).collect()
    )
    assert sort_rows(actual) == sort_rows(
        [*((doc_id, []) for doc_id, _ in rows), (1, expected_spans)]
    )
    redacted_rows = [*rows, (1, f'😀 token = "<SECRET>" {long_text} <SECRET>')]
    assert collect_sorted(redact_secrets(docs_df, VOCABULARY)) == collect_sorted(
        make_documents_df(spark, redacted_rows)
    )
    assert find_secrets(make_documents_df(spark, []), VOCABULARY).collect() == []


def test_secret_spans_query_matches_reference(spark):
    def build_expected_row(row: dict) -> tuple:
        spans = reference_scan(row["text"], whole_matches=True)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    expected = map(build_expected_row, read_test_rows("documents"))
    assert collect_sorted(secret_spans(spark, get_test_data_dir())) == sort_rows(
        expected
    )


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    cases = [
        (f'😀 token = "{"0a1b2c3d" * 4}"', (1, 0, 1), "assign:2:43,hex:11:43"),
        (f"API_KEY:AKIA{'B7' * 8}", (1, 1, 0), "assign:0:28,access:8:28"),
        ("password=short secret=enough", (1, 0, 0), "assign:15:28"),
        (None, (0, 0, 0), ""),
    ]
    docs = pa.table({"doc_id": range(len(cases)), "text": [text for text, *_ in cases]})
    pq.write_table(docs, tmp_path / "documents.parquet")
    assert collect_sorted(secret_spans(spark, str(tmp_path))) == [
        (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized)
        for doc_id, (_, counts, serialized) in enumerate(cases)
    ]
