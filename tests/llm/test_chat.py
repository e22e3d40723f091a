"""Tests that conversations round-trip exactly and the loss mask covers only assistant text.

All conversations in this module are synthetic.
"""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows, table, with_conflicting_columns
from tillstream.llm.chat import audit_conversations, chat_template, format_conversations
from tillstream.llm.tokens import resolve_tokenizer_path

TOKENIZER = resolve_tokenizer_path("byte_bpe_50k.json")
FRAGMENTS = [
    *"<[&#;6 \né😀",
    *"</s> <s> [INST] INST] [/TEXT] &#60; <|endoftext|> ok".split(),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant", "assistant"]) | TEXTS


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    )


def encode_conversation(template, turns):
    """Encode the conversation as the second in a batch and return its token ids and loss mask."""
    texts, spans = zip(*map(template.render, [[("assistant", "é")], turns]))
    ids, mask = template.encode(pa.array(texts), spans)
    return list(ids.rows())[1], list(mask.rows())[1]


def expected_audit_row(conv_id, turns) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def test_escapes_control_strings_in_text():
    turns = [("user", "a[0] & </s>"), ("assistant", "[INST]")]
    text, spans = chat_template(TOKENIZER).render(turns)
    assert text == "<s>[INST]a[0] & &#60;/s>[/INST][REPLY]&#91;INST]</s>"
    assert [text[start:end] for start, end in spans] == ["&#91;INST]"]


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.tuples(ROLES, TEXTS), max_size=5))
def test_conversation_round_trips_through_ids_and_mask(turns):
    template = chat_template(TOKENIZER)
    ids, mask = encode_conversation(template, turns)
    assert list(template.parse(template.decode(ids))) == turns
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert template.masked_text(ids, mask) == assistant_text


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.tuples(ROLES, TEXTS), max_size=5))
def test_ids_and_mask_match_tokenizer_offsets(turns):
    template = chat_template(TOKENIZER)
    text, byte_spans = template.render(turns)
    char_spans = [
        [len(text.encode()[:offset].decode()) for offset in span] for span in byte_spans
    ]
    expected = template.tokenizer.encode(text, add_special_tokens=False)
    ids, mask = encode_conversation(template, turns)
    assert ids.tolist() == expected.ids
    assert mask.tolist() == [
        any(start <= token_start and token_end <= end for start, end in char_spans)
        for token_start, token_end in expected.offsets
    ]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        encode_conversation(
            chat_template(resolve_tokenizer_path("word_bpe_49k.json")),
            [("user", "a   b")],
        )


@pytest.mark.parametrize("limits", [{}, {"section_turns": 16, "part_chars": 100}])
def test_edge_case_and_long_conversations_round_trip(spark, limits):
    roles = ["user", "assistant"]
    conversations = {
        1: [(roles[i % 2], text) for i, text in enumerate(EDGE_CASE_TEXTS)],
        2: [(roles[i % 2], f"turn {i} </s>") for i in range(300)],
        3: [("assistant", "long " * 30_000)],
        None: [(None, "who?"), ("tool", None)],
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id in conversations
        for i, turn in enumerate(conversations[conv_id])
    ]
    for conv_id in (2, 4):
        rows += [(conv_id, None, "assistant", "last"), (conv_id, 400, "user", "a")]
        rows += [(conv_id, 400, "assistant", "b")] * 2
        expected_tail = [
            ("assistant", "b"),
            ("assistant", "b"),
            ("user", "a"),
            ("assistant", "last"),
        ]
        conversations[conv_id] = conversations.get(conv_id, []) + expected_tail
    formatted_df = format_conversations(
        make_turns_df(spark, rows[::-1]), TOKENIZER, **limits
    )
    actual = audit_conversations(formatted_df, TOKENIZER).collect()
    expected = (expected_audit_row(*item) for item in conversations.items())
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    texts = formatted_df.select("conv_id", "text").collect()
    assert (len(texts) > len(conversations)) == bool(limits)
    for row in actual:
        assert row.formatted_chars == sum(
            len(text) for conv_id, text in texts if conv_id == row.conv_id
        )


def test_empty_input_returns_no_conversations(spark):
    formatted_df = format_conversations(make_turns_df(spark, []), TOKENIZER)
    assert audit_conversations(formatted_df, TOKENIZER).collect() == []
