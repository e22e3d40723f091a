"""Detect and redact credentials using regex patterns and a characters-per-token heuristic.

A vocabulary trained on natural language has long tokens for words and subwords, but none for
random strings. A string that needs nearly one token per character is therefore likely a key.
"""

import base64
import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, arrow_udf, coalesce, concat_ws, transform

from tillstream.llm.staging import select_id_and_text, ship_library, sanitize_text

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
MAX_CHARS_PER_TOKEN = 1.75

# Regex for each kind. The secret is the last capture group, or the full match if there is none.
_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{20,}={0,2}",
}
_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in _PATTERNS.items()
}
_MIN_ASSIGNED_CHARS = 6

# High-entropy strings that aren't secrets: UUIDs, integrity hashes, and MD5 to SHA-512 digests.
_DIGEST = re.compile(
    r"(?<![0-9a-z])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|(?:md5|sha1|sha256|sha384|sha512)-[0-9a-z+/]+=*"
    r"|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})(?![0-9a-z])",
    re.IGNORECASE,
)
_SEPARATORS = re.compile(r"[+/_=-]+")
# An identifier or path segment: a number, or a single-case or camel-case word plus optional digits.
_IDENTIFIER_PART = re.compile(r"(?:[A-Z]+|[a-z]*+(?:[A-Z]{1,4}+[a-z]{2,}+)*+)[0-9]*")

# Pre-tokenization regex that byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is slow on very long strings, so encode them in chunks of this length.
_CHUNK_CHARS = 1024

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

type Span = tuple[str, int, int]


def find_secrets(
    docs: DataFrame,
    vocabulary_path: str,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    with_names: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (``kind``, ``start`` and ``end``).

    ``assign``  a value of 6 or more characters assigned to a password, secret, token or API key
    ``access``  an access key id: AKIA followed by 16 or more upper-case letters or digits
    ``hex``     24 or more lower-case hexadecimal digits
    ``random``  20 or more characters that aren't a digest, an identifier or covered by other spans,
                and have at most ``max_chars_per_token`` under the tiktoken vocabulary

    ``with_names`` extends ``assign`` spans to the whole assignment, including the variable name.

    Offsets are in code points, end exclusive. Spans are sorted by start, then by kind as listed
    above. Null or empty text has no spans, and long texts are never truncated. Each input row
    produces one output row, regardless of its id. Other columns are ignored, and an empty input
    produces an empty result.
    """

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = scan_texts(
            texts, vocabulary_path, max_chars_per_token, with_names
        )
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
        )

    ship_library(docs.sparkSession)
    return select_id_and_text(docs).select("doc_id", find_spans("text").alias("spans"))


def redact_secrets(
    docs: DataFrame,
    vocabulary_path: str,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    placeholder: str = "<SECRET>",
) -> DataFrame:
    """Redact the spans `find_secrets` detects in ``text``; overlapping spans share one placeholder.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted: list[str | None] = [None] * len(texts)
        for row, spans in scan_texts(
            texts, vocabulary_path, max_chars_per_token
        ).items():
            redacted[row] = placeholder.join(
                _split_around_spans(texts[row].as_py(), spans)
            )
        return pa.array(redacted, pa.string())

    ship_library(docs.sparkSession)
    return docs.withColumn("text", coalesce(redact(sanitize_text()), "text"))


def format_spans(spans: Column) -> Column:
    """Format spans as a string, such as ``assign:9:49,hex:9:49``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def scan_texts(
    texts: pa.Array,
    vocabulary_path: str,
    max_chars_per_token: float,
    with_names: bool = False,
) -> dict[int, list[Span]]:
    """Return sorted secret spans keyed by index in ``texts``, omitting texts without secrets."""
    spans_by_row: dict[int, list[Span]] = {}
    for kind, pattern in _COMPILED_PATTERNS.items():
        # Prefilter with Arrow's regex engine, which rules out most texts far faster than Python's.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.pattern)
        ).to_pylist():
            text = texts[row].as_py()
            matches = pattern.finditer(text)
            if kind == "assign":
                matches = (
                    match for match in matches if len(match[2]) >= _MIN_ASSIGNED_CHARS
                )
            spans = [
                match.span(0 if with_names else pattern.groups) for match in matches
            ]
            if kind == "random":
                spans = [
                    (start, end)
                    for start, end in _uncovered_runs(
                        spans, spans_by_row.get(row, []), len(text)
                    )
                    if is_random(text[start:end], vocabulary_path, max_chars_per_token)
                ]
            if spans:
                spans_by_row.setdefault(row, []).extend((kind, *span) for span in spans)
    return {
        row: sorted(spans, key=lambda span: span[1])
        for row, spans in spans_by_row.items()
    }


def is_random(candidate: str, vocabulary_path: str, max_chars_per_token: float) -> bool:
    """Check if ``candidate``, minus digests, is a non-identifier with few characters per token."""
    stripped = _DIGEST.sub("", candidate)
    if all(map(_IDENTIFIER_PART.fullmatch, _SEPARATORS.split(stripped))):
        return False
    encode = _load_encoding(vocabulary_path).encode_ordinary
    chunks = (
        stripped[i : i + _CHUNK_CHARS] for i in range(0, len(stripped), _CHUNK_CHARS)
    )
    return len(stripped) <= max_chars_per_token * sum(
        len(encode(chunk)) for chunk in chunks
    )


@cache
def _load_encoding(path: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "scan", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _uncovered_runs(
    candidates: list[tuple[int, int]], spans: list[Span], text_length: int
) -> list[tuple]:
    covered = bytearray(text_length)
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    return [
        (start, end) for start, end in candidates if covered.find(0, start, end) >= 0
    ]


def _split_around_spans(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the substrings of ``text`` before, between and after the sorted ``spans``."""
    yield text[: spans[0][1]]
    max_end = spans[0][2]
    for _, start, end in spans:
        if start > max_end:
            yield text[max_end:start]
        max_end = max(max_end, end)
    yield text[max_end:]
