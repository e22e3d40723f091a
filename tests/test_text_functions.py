"""Test CSV field functions and casts against plain Python reference results."""

import math
import struct
from datetime import datetime
from decimal import Decimal
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    transform,
)

from tillstream.functions import casts
from tillstream.functions.csv_fields import (
    field_at,
    join_fields,
    quote_if_needed,
    split_record,
)
from tillstream.runtime import create_local_df
from tillstream.schemas import DOUBLE, TEXT, build_schema


def evaluate(spark, function, values, data_type=TEXT) -> list:
    df = create_local_df(spark, zip(values), build_schema(value=data_type))
    indexed_df = df.withColumn("place", monotonically_increasing_id()).repartition(2)
    results = (
        indexed_df.select("place", function(col("value"))).toArrow().sort_by("place")
    )
    return results.column(1).to_pylist()


def reference_split_record(record: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in record:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif (
            character == '"'
            and state == "plain"
            or character != '"'
            and state == "closed"
        ):
            return None
        elif character == '"':
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        else:
            fields[-1] += character
            state = "plain" if state == "start" else state
    return None if state == "quoted" else fields


def all_fields(record):
    fields = split_record(record)
    return transform(
        fields, lambda _, index: coalesce(field_at(fields, index), lit(""))
    )


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def test_split_record_matches_reference_for_all_short_records(spark):
    records = generate_all_strings('a,"', 8) + generate_all_strings('é\\ ,"\r', 4)
    assert evaluate(spark, all_fields, records) == [
        reference_split_record(record) for record in records
    ]


def test_split_record_handles_large_fields_and_field_counts(spark):
    text = 'x",' * 200_000
    quoted = '"' + text.replace('"', '""') + '"'
    records = [f"1,{quoted},2", '"a",' * 100_000 + "b"]
    assert evaluate(spark, lambda r: field_at(split_record(r), 1), records) == [
        text,
        "a",
    ]


def test_quote_and_split_round_trip(spark):
    texts = generate_all_strings('a,"\r\n \\', 4)

    def round_trip(text):
        return all_fields(
            join_fields(quote_if_needed(text), lit(None), quote_if_needed(text))
        )

    assert evaluate(spark, round_trip, texts) == [[text, "", text] for text in texts]


CAST_CASES = {
    casts.to_int: {
        " +12 ": 12,
        "-2.9": -2,
        "17850.0": 17850,
        "2147483647.9": 2**31 - 1,
        **dict.fromkeys(
            ["2147483648", "5.", ".5", "1e3", "C7001", "\t4", "4\r", "", "٣", None]
        ),
    },
    casts.to_price: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 60: Decimal("1.00"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(["99999999.995", "9" * 60, "NaN", "inf", "1e2"]),
    },
    casts.to_float: {"2.5": 2.5, **dict.fromkeys(["9" * 60, "Infinity", "2.5f"])},
    casts.to_local_time: {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2023-03-26 01:30:00": datetime(2023, 3, 26, 1, 30),
        **dict.fromkeys(["2023-02-29 10:00:00", "2023-01-05", "2023-01-05 24:00:00"]),
        **dict.fromkeys(
            ["2023-01-05T10:00:00", " 2023-01-05 10:00:00", "0000-01-01 00:00:00"]
        ),
    },
    casts.to_row_index: {
        "007": 7,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(["9" * 19, "-1", " 1"]),
    },
    casts.to_customer_id: {
        "12.0": "12",
        "12.0.0": "12.0",
        "12.00": "12.00",
        "guest": "guest",
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("cast", CAST_CASES, ids=lambda cast: cast.__name__)
def test_casts_return_null_for_invalid_input(spark, settings_of, cast, ansi):
    settings_of({"spark.sql.ansi.enabled": ansi})
    cases = CAST_CASES[cast]
    assert evaluate(spark, cast, list(cases)) == list(cases.values())


def test_number_text_uses_shortest_form_without_exponent(spark):
    cases = {
        2.5: "2.5",
        -0.0: "-0.0",
        48000017.0: "48000017.0",
        -12345678.9: "-12345678.9",
        0.1 + 0.2: "0.30000000000000004",
        -1e-7: "-0.0000001",
        2e23: "2" + "0" * 23 + ".0",
        5e-324: "0." + "0" * 323 + "5",
        math.inf: "inf",
        -math.inf: "-inf",
        math.nan: None,
        None: None,
    }
    assert evaluate(spark, casts.number_text, list(cases), DOUBLE) == list(
        cases.values()
    )


def test_number_text_matches_python_formatting_for_random_doubles(spark):
    rng = Random(3)
    numbers = [
        x for x in struct.unpack("3000d", rng.randbytes(24_000)) if math.isfinite(x)
    ]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randrange(-6, 24) for _ in range(6000)]
    numbers += [round(rng.uniform(0, 1000), 3) for _ in range(3000)]
    formatted = (format(Decimal(repr(number)), "f") for number in numbers)
    expected = [text if "." in text else text + ".0" for text in formatted]
    assert evaluate(spark, casts.number_text, numbers, DOUBLE) == expected
