"""Tests for message parsing and routing with the quote-aware and legacy parsers."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from tests.support import make_df
from tillstream.operators.conform import conform
from tillstream.operators.parsing import (
    decode_envelopes,
    parse_legacy_messages,
    parse_messages,
)
from tillstream.operators.routing import drop_null_descriptions, route, with_destination
from tillstream.schemas import ENVELOPE_SCHEMA, PENDING_LINES_SCHEMA, SALE_COLUMNS

# Synthetic messages, most of them deliberately malformed.
MESSAGES = [
    b"0,700001,10001,TIN MUG,6,2011-03-01 09:00:00,2.5,12001.0,United Kingdom\n",
    b"1,700002,10002,OAK TRAY,2,2011-03-01 09:05:00,8.5,12002.0,France\n",
    b'2,700003,10003,"HOOK, BRASS",4,2011-03-01 09:10:00,1.25,12003.0,United Kingdom\n',
    b"3,700004,10004,,1,2011-03-01 09:15:00,0.0,,United Kingdom\n",
    b'4,C700005,10005A,"7"" FRAME",-2,2011-03-01 09:20:00,4.0,12004.0,United Kingdom\n',
    b"5,700006,10006\n",
    b"6,700007,10007,JUTE BAG,3,2011-03-01 09:25:00,1.5,12005.0\n",
    b"7,700008,10008,WAX SEAL,many,2011-03-01 09:30:00,3.0,12006.0,United Kingdom\n",
    b"8,,10009,CAF\xc9 \xe2\x82,1,2011-03-01 09:35:00,1.0,," + b"x" * 1001 + b"\n",
    None,
]


def messages(spark):
    rows = (
        {"topic": "t", "src_partition": 7, "src_offset": offset, "msg_value": value}
        for offset, value in enumerate(MESSAGES)
    )
    return make_df(spark, ENVELOPE_SCHEMA, rows)


def test_each_message_has_one_destination(spark):
    lines = (
        with_destination(parse_messages(messages(spark)))
        .orderBy("src_offset")
        .collect()
    )
    assert [line.destination for line in lines] == [
        *("home", "other", "home", "dropped", "home"),
        *("dropped", "rejects", "home", "rejects", "dropped"),
    ]
    expected_first = [
        "700001",
        "10001",
        "TIN MUG",
        6,
        datetime(2011, 3, 1, 9),
        Decimal("2.50"),
        "12001",
    ]
    assert [lines[0][name] for name in SALE_COLUMNS] == expected_first
    assert lines[2].description == "HOOK, BRASS"
    assert (lines[4].invoice_no, lines[4].description) == ("C700005", '7" FRAME')
    assert (lines[6].reason, lines[8].reason) == (
        "null_country",
        "null_invoice_no,long_country",
    )
    assert (lines[7].quantity, lines[7].unit_price) == (None, Decimal("3.00"))


def test_legacy_split_misroutes_quoted_commas_and_loses_identifiers(spark):
    parsed_df = drop_null_descriptions(parse_legacy_messages(messages(spark)))
    routed_df = parsed_df.withColumn("to", route(missing="lost"))
    lines = {row.src_offset: row for row in routed_df.collect()}
    assert sorted(lines) == [0, 1, 2, 3, 4, 6, 7, 8]
    assert (lines[2].to, lines[2].country, lines[2].quantity) == (
        "other",
        "12003.0",
        None,
    )
    assert (lines[3].to, lines[3].description) == ("home", "")
    assert (lines[4].invoice_no, lines[4].stock_code, lines[4].customer_id) == (
        None,
        None,
        12004,
    )
    assert lines[6].to == "lost"


def test_invalid_bytes_become_replacement_characters(spark):
    malformed_df = messages(spark).filter("src_offset = 8")
    expected = "CAF\N{REPLACEMENT CHARACTER} \N{REPLACEMENT CHARACTER}"
    assert parse_messages(malformed_df).first().description == expected
    assert parse_legacy_messages(malformed_df).first().description == expected
    decoded = decode_envelopes(malformed_df).first()
    assert decoded.topic_partition == "t:7"
    assert decoded.payload == MESSAGES[8].decode(errors="replace")


def test_half_cents_round_half_up_despite_float_representation(spark):
    integer_parts = 0, 1, -8, 1024, 99999998
    price_strings = [
        f"{integer_part}.{cents:02d}5"
        for integer_part in integer_parts
        for cents in range(100)
    ]
    rows = (
        {"src_offset": offset, "unit_price": float(price)}
        for offset, price in enumerate(price_strings)
    )
    conformed = (
        conform(make_df(spark, PENDING_LINES_SCHEMA, rows))
        .orderBy("src_offset")
        .collect()
    )
    expected = [
        Decimal(price).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for price in price_strings
    ]
    assert [line.unit_price for line in conformed] == expected
