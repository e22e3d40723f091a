"""Render conversations for training, with a loss mask over the assistant's tokens.

Each conversation is rendered as a single string and tokenized once, with token offsets. A binary
search then matches those offsets against the sorted spans of the assistant's messages. The markers
are special tokens, so no token crosses a turn boundary.

    <s>[SYS]Be brief.[/SYS][INST]Hello?[/INST][REPLY]Hello.</s>[ROLE]tool[TEXT]42[/TEXT]
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, isnull
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.llm.batches import SLICE_BYTES, Ragged, iter_rows
from tillstream.llm.staging import (
    broadcast_if_small,
    ship_library,
    stage,
    sanitize_text,
)
from tillstream.llm.tokens import DocumentEncoder, load_tokenizer
from tillstream.runtime import shuffle_partitions

SECTION_TURNS = 4096
PART_CHARS = 1 << 20

# Chat template markers. Roles without dedicated markers are written out by name.
_BOS_TOKEN = "<s>"
_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_END_TEXT = "[/TEXT]"
_CONTROL_TOKENS = (
    _BOS_TOKEN,
    *chain.from_iterable(_MARKERS.values()),
    _ROLE,
    _TEXT,
    _END_TEXT,
)
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in _MARKERS.items()}
_CONTROL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, _CONTROL_TOKENS))})")
_CHAR_REFERENCE_PATTERN = re.compile("&#([0-9]+);")

_PART_FIELDS = {
    "conv_id": pa.int64(),
    "section": pa.int64(),
    "part": pa.int32(),
    "whole": pa.bool_(),
}
_RENDERED_SCHEMA = pa.schema(
    _PART_FIELDS | {"text": pa.string(), "spans": pa.list_(pa.list_(pa.int64()))}
)
_FORMATTED_SCHEMA = pa.schema(
    _PART_FIELDS
    | {
        "text": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_CONTENT_COLUMNS = ("turns", "loss")
_DECODED_SCHEMA = pa.schema(
    _PART_FIELDS
    | dict.fromkeys(_COUNT_COLUMNS, pa.int64())
    | dict.fromkeys(_CONTENT_COLUMNS, pa.string())
)

type Turn = tuple[str, str]
type Span = tuple[int, int]


class ChatTemplate:
    """A chat template that adds its markers to a byte-level tokenizer's vocabulary."""

    def __init__(self, tokenizer_path: str):
        self.tokenizer = load_tokenizer(tokenizer_path, _CONTROL_TOKENS)
        self._encoder = DocumentEncoder(tokenizer_path, _CONTROL_TOKENS)
        special_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        unsafe_pattern = "|".join(
            [_CHAR_REFERENCE_PATTERN.pattern, *map(re.escape, special_tokens)]
        )
        self._holds_unsafe = re.compile(unsafe_pattern).search
        self._unsafe_start = re.compile(f"(?={unsafe_pattern}).", re.DOTALL)

    def escape(self, text: str) -> str:
        """Escape the first character of special tokens and character references as ``&#<code>;``."""
        if not self._holds_unsafe(text):
            return text
        return self._unsafe_start.sub(lambda match: f"&#{ord(match[0])};", text)

    @staticmethod
    def unescape(text: str) -> str:
        return _CHAR_REFERENCE_PATTERN.sub(lambda match: chr(int(match[1])), text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[Span]]:
        """Return the rendered conversation and the sorted byte spans of its assistant messages."""
        pieces = [_BOS_TOKEN]
        spans = []
        offset = len(_BOS_TOKEN)
        for role, text in turns:
            opening, closing = _MARKERS.get(role) or (
                _ROLE + self.escape(role) + _TEXT,
                _END_TEXT,
            )
            pieces.append(opening + self.escape(text) + closing)
            start = offset
            offset = offset + len(pieces[-1].encode())
            if role == "assistant":
                spans.append((start + len(opening), offset - len(closing)))
        return "".join(pieces), spans

    def parse(self, text: str) -> Iterator[Turn]:
        """Parse a rendered conversation back into turns."""
        _, *fields = _CONTROL_TOKEN_PATTERN.split(text)
        role = ""
        for marker, body in zip(fields[::2], map(self.unescape, fields[1::2])):
            if marker == _ROLE:
                role = body
            elif marker == _TEXT or marker in _ROLE_BY_MARKER:
                yield _ROLE_BY_MARKER.get(marker, role), body

    def encode(
        self, texts: pa.Array, spans: Iterable[list[Span]]
    ) -> tuple[Ragged, Ragged]:
        """Return each text's token ids and a mask of the tokens that fall within its spans."""
        token_ids, offsets = self._encoder.encode_with_offsets(texts)
        starts = offsets[token_ids.bounds].tolist()
        boundaries = [
            start + offset
            for start, text_spans in zip(starts, spans)
            for offset in chain(*text_spans)
        ]
        # Span starts and ends alternate, so an odd boundary count means a token is inside a span.
        boundary_counts = np.searchsorted(boundaries, offsets[:-1], side="right")
        return token_ids, Ragged(boundary_counts % 2 == 1, token_ids.bounds)

    def decode(self, token_ids: np.ndarray) -> str:
        return self.tokenizer.decode(token_ids.tolist(), skip_special_tokens=False)

    def masked_text(self, token_ids: np.ndarray, mask: np.ndarray) -> str:
        """Decode, unescape and concatenate the runs of tokens where ``mask`` is true."""
        runs = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
        return "".join(
            self.unescape(self.decode(token_ids[start:stop])) for start, stop in runs
        )


@cache
def chat_template(tokenizer_path: str) -> ChatTemplate:
    """Return the template for a tokenizer file, cached per worker and shared across its tasks."""
    return ChatTemplate(tokenizer_path)


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    section_turns: int = SECTION_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Returns ``conv_id``, ``text``, ``input_ids`` and ``loss_mask``, normally as one row per
    conversation with ``whole`` set. Conversations with more than ``section_turns`` rows are
    partitioned across tasks by turn number, and an output row ends with the turn that takes it
    past ``part_chars``. The rows of a split conversation are sequenced by ``section`` and ``part``.
    Turns are never truncated or dropped, regardless of length.

    Turns are sorted by number (nulls last), with ties broken by role and text. Rows are not
    deduplicated. A null text or role is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces empty output.
    """
    spark = turns.sparkSession
    ship_library(spark)
    key_columns = (col(name).cast("long") for name in ("conv_id", "turn"))
    turns = turns.select(
        *key_columns, sanitize_text("role").alias("role"), sanitize_text().alias("text")
    )
    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).agg(
        F.count("*").alias("rows")
    )
    long_conversations = stage(
        turn_counts.where(col("rows") > section_turns), "long-conversations"
    )
    section = expr(f"if(rows IS NULL, 0, turn div {section_turns})")

    def render_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        template = chat_template(tokenizer_path)
        section_key = itemgetter("conv_id", "section", "is_short")
        for (conv_id, section_no, is_short), rows in groupby(
            iter_rows(batches, "text"), section_key
        ):
            for part_no, (part_turns, is_last) in enumerate(
                _split_into_parts(rows, part_chars)
            ):
                is_whole = is_short and is_last and part_no == 0
                values = (
                    conv_id,
                    section_no,
                    part_no,
                    is_whole,
                    *template.render(part_turns),
                )
                yield dict(zip(_RENDERED_SCHEMA.names, values))

    def format_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _to_record_batches(
            render_sections(batches), _RENDERED_SCHEMA, "text"
        ):
            *part_columns, texts, spans = batch.columns
            token_ids, mask = chat_template(tokenizer_path).encode(
                texts, spans.to_pylist()
            )
            yield pa.record_batch(
                [*part_columns, texts, token_ids.as_lists(), mask.as_lists()],
                _FORMATTED_SCHEMA,
            )

    return (
        turns.join(
            broadcast_if_small(long_conversations), expr("conv_id <=> long_id"), "left"
        )
        .select(
            *turns.columns, section.alias("section"), isnull("rows").alias("is_short")
        )
        .repartition(shuffle_partitions(spark), "conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), "role", "text"
        )
        .mapInArrow(format_sections, from_arrow_schema(_FORMATTED_SCHEMA))
    )


def audit_conversations(formatted_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each conversation from only its token ids and mask, for comparison with the source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over each turn's role, newline, text and
    newline), ``loss_chars`` and ``loss_sha256`` (over the unescaped text selected by the mask), and
    ``formatted_chars``. Text is shuffled only for multi-part conversations, which are hashed
    incrementally.
    """

    def decode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        template = chat_template(tokenizer_path)
        for batch in batches:
            encoded = (
                Ragged.of_lists(batch[name]).rows()
                for name in ("input_ids", "loss_mask")
            )
            for row, token_ids, mask in zip(
                batch.select(list(_PART_FIELDS)).to_pylist(), *encoded
            ):
                text, loss_text = template.decode(token_ids), template.masked_text(
                    token_ids, mask
                )
                turns = [
                    f"{role}\n{content}\n" for role, content in template.parse(text)
                ]
                counts = dict(zip(_COUNT_COLUMNS, map(len, (turns, loss_text, text))))
                yield row | counts | {"turns": "".join(turns), "loss": loss_text}

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        conversation_key = itemgetter("conv_id", "whole")
        for (_, is_whole), parts in groupby(
            iter_rows(batches, "turns"), conversation_key
        ):
            yield next(parts) if is_whole else _hash_parts(parts)

    ship_library(formatted_df.sparkSession)
    schema = from_arrow_schema(_DECODED_SCHEMA)
    return (
        formatted_df.select(*_PART_FIELDS, "input_ids", "loss_mask")
        .mapInArrow(
            lambda batches: _to_record_batches(
                decode_parts(batches), _DECODED_SCHEMA, "turns"
            ),
            schema,
        )
        .withColumns(
            {
                name: expr(f"if(whole, sha2({name}, 256), {name})")
                for name in _CONTENT_COLUMNS
            }
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("section"), "part")
        .mapInArrow(
            lambda batches: _to_record_batches(
                merge_parts(batches), _DECODED_SCHEMA, "turns"
            ),
            schema,
        )
        .withColumnsRenamed({name: f"{name}_sha256" for name in _CONTENT_COLUMNS})
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            "formatted_chars",
        )
    )


def _split_into_parts(
    rows: Iterable[dict], part_chars: int
) -> Iterator[tuple[list[Turn], bool]]:
    """Group turns into parts of about ``part_chars`` characters, yielding ``(turns, is_last)``."""
    buffer, size = [], 0
    for row in rows:
        if size > part_chars:
            yield buffer, False
            buffer, size = [], 0
        buffer.append((row["role"], row["text"]))
        size += len(row["role"]) + len(row["text"]) + 1
    yield buffer, True


def _hash_parts(parts: Iterable[dict]) -> dict:
    digests = {name: hashlib.sha256() for name in _CONTENT_COLUMNS}
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    for part in parts:
        counts = {name: count + part[name] for name, count in counts.items()}
        for name, digest in digests.items():
            digest.update(part[name].encode())
    return (
        part | counts | {name: digest.hexdigest() for name, digest in digests.items()}
    )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, text_column: str
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches, limiting each by the total length of ``text_column``."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row[text_column]) + 1
        if size >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
