"""Small versions of the shop tables with dense edge-case coverage.

All data is synthetic, including the deliberately malformed messages and files.
"""

import math
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillstream.schemas import CSV_HEADER
from tillstream.sources.shop_data import TABLE_SCHEMAS

Tables = dict[str, list[dict]]

HOME_COUNTRY = "United Kingdom"
SEND_TIME = datetime(2024, 7, 1, 9, tzinfo=UTC)

EDGE_CASE_IDS = [
    None,
    "",
    " 7001",
    "C7001",
    "c7001",
    "x" * 30,
    "x" * 31,
    "\U0001f600" * 30,
    'a"b',
    "a,b",
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "null",
        " MUG ",
        "HOOK, BRASS",
        '7" FRAME',
        '"',
        '""',
        "L\\XL",
        'END\\"',
    ),
    *("TWO\nLINES", "\n", "CR\rINSIDE", "CRLF\r\nINSIDE", "CRÈME", "～", "\U0001f600"),
    *("y" * 1000, "y" * 1001, "\U0001f600" * 1000, '",' * 3000),
]
EDGE_CASE_COUNTRIES = [
    None,
    "",
    "united kingdom",
    "United Kingdom ",
    "Korea, Republic of",
    "z" * 1001,
]
EDGE_CASE_QUANTITIES = [None, 0, -1, -400, 80_000, 2**31 - 1, -(2**31)]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2023, 3, 26, 1, 30),
    datetime(2023, 10, 29, 1, 30),
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(1200, 6, 1),
]
EDGE_CASE_DOUBLES = [
    *(
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        1.005,
        -2.675,
        0.004,
        0.005,
        0.1 + 0.2,
    ),
    *(1e-7, 99999999.994, 99999999.995, -1e8, 7.3e12),
]
EDGE_CASE_PRICES = [None, Decimal("0.00"), Decimal("-11062.06"), Decimal("99999999.99")]
EDGE_CASE_NUMBER_STRINGS = [
    *(
        "",
        " 12 ",
        "+3",
        "-0.9",
        "2.5",
        "1.005",
        "-1.005",
        "5.",
        ".5",
        "1e3",
        "NaN",
        "inf",
        "0x10",
    ),
    *(
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "99999999.994",
        "99999999.995",
        "\t4",
        "4\r",
    ),
    *(
        "٣",
        "1_000",
        "- 1",
        "0" * 45 + "7",
        "9" * 45,
        "1.004" + "9" * 45,
        "12.0.0",
        ".0",
    ),
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    *(
        "",
        "2023-02-29 10:00:00",
        "2024-02-29 10:00:00",
        "2023-03-26 01:30:00",
        "2023-1-5 1:2:3",
    ),
    *(
        "2023-01-05",
        "2023-01-05T10:00:00",
        "2023-01-05 24:00:00",
        "2023-01-05 23:59:60",
    ),
    *(
        " 2023-01-05 10:00:00",
        "2023-01-05 10:00:00.5",
        "0000-01-01 00:00:00",
        "14/03/2023 10:05",
    ),
]
EDGE_CASE_CSV_LINES = [
    "",
    ",",
    ",,,,,,,,",
    '"',
    '"",""',
    "1,2",
    '1,"2"3,4,5',
    '1,2,3,a"b,5',
    CSV_HEADER,
]


class _RowGenerator:
    """Generates random rows with occasional edge-case values in every column."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def pick(self, default, edge_cases: list, probability: float = 0.12):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def key(self, num_offsets: int) -> tuple[int, int]:
        partition, base_offset = self.random.choice(
            [(0, 0), (0, 2**40), (1, 2**31 - 70), (2, 65_500)]
        )
        return partition, base_offset + self.random.randrange(num_offsets)

    def sale(self) -> dict:
        randrange = self.random.randrange
        month = self.random.choice([1, 2, 3, 6, 7])
        return {
            "invoice_no": self.pick(str(7000 + randrange(40)), EDGE_CASE_IDS, 0.06),
            "stock_code": self.pick(str(100 + randrange(25)), EDGE_CASE_IDS, 0.06),
            "description": self.pick(f"ITEM {randrange(4)}", EDGE_CASE_TEXTS, 0.25),
            "quantity": self.pick(randrange(1, 25), EDGE_CASE_QUANTITIES[:5]),
            "invoice_date": self.pick(
                datetime(2023, month, randrange(1, 4), 10), EDGE_CASE_TIMESTAMPS
            ),
            "unit_price": self.pick(
                Decimal(randrange(10, 2500)) / 100, EDGE_CASE_PRICES[:3], 0.06
            ),
            "customer_id": self.pick(str(500 + randrange(30)), EDGE_CASE_IDS),
            "country": self.pick(
                self.random.choice([HOME_COUNTRY, HOME_COUNTRY, "France"]),
                EDGE_CASE_COUNTRIES,
            ),
        }

    def record(self, index: int) -> str:
        sale = self.sale()
        sale["quantity"] = self.pick(sale["quantity"], EDGE_CASE_NUMBER_STRINGS)
        sale["unit_price"] = self.pick(sale["unit_price"], EDGE_CASE_NUMBER_STRINGS)
        sale["invoice_date"] = self.pick(
            sale["invoice_date"], EDGE_CASE_TIMESTAMP_STRINGS
        )
        sale["customer_id"] = self.pick(
            f"{sale['customer_id']}.0", EDGE_CASE_NUMBER_STRINGS
        )
        values = [
            self.pick(index, ["", "-1", " 4", "9" * 18, "9" * 19, 3], 0.05),
            *sale.values(),
        ]
        texts = ["" if value is None else str(value) for value in values]
        quote_all = self.random.random() < 0.05
        fields = [
            (
                '"' + text.replace('"', '""') + '"'
                if quote_all or set(text) & set(',"\r\n')
                else text
            )
            for text in texts
        ]
        fields = self.pick(
            fields, [fields[:3], fields[:4], fields[:8], [*fields, "x", ""]], 0.05
        )
        return self.pick(",".join(fields), EDGE_CASE_CSV_LINES, 0.04) + self.pick(
            "\n", ["", "\r\n"], 0.05
        )

    def stored(self, count: int) -> list[dict]:
        sales_by_key = {}
        while len(sales_by_key) < count:
            sale = self.pick(self.sale(), list(sales_by_key.values()) or [self.sale()])
            sale = sale | {
                "quantity": self.pick(sale["quantity"], EDGE_CASE_QUANTITIES, 0.01),
                "unit_price": self.pick(sale["unit_price"], EDGE_CASE_PRICES, 0.01),
            }
            ids = sale["invoice_no"], sale["stock_code"], sale["customer_id"] or ""
            texts = sale["description"] or "", sale["country"] or ""
            if (
                None not in ids
                and max(map(len, ids)) <= 30
                and max(map(len, texts)) <= 1000
            ):
                sales_by_key[self.pick(self.key(200), [(7, 3), (7, 900)], 0.02)] = sale
        return [
            sale
            | _message_key_fields(key)
            | {
                "batch_no": self.random.choice([0, 1, 5, 6]),
                "prediction": self.pick(
                    self.random.choice([0, 0, 0, 0, 2, 3]), [None, 9], 0.03
                ),
            }
            for key, sale in sales_by_key.items()
        ]

    def messages(self) -> list[dict]:
        payloads, envelopes = [None], {}
        for index in range(900):
            payloads.append(self.pick(self.record(index).encode(), payloads, 0.1))
            delay_seconds = self.random.choice([0, 14.999999, 15, 31, 75, 89.5, 90])
            envelopes[self.pick(self.key(330), [(9, index)], 0.03)] = make_envelope(
                payloads[-1], delay_seconds
            )
        messages = [
            envelope | _message_key_fields(key) for key, envelope in envelopes.items()
        ]
        foreign_payload = b"0,1,2,TRAY,2,2023-01-01 10:00:00,8.5,7.0,France\n"
        messages.append(
            make_envelope(foreign_payload, 60) | _message_key_fields((9, 1000))
        )
        return messages + self.random.choices(messages, k=60) + messages[:1] * 300

    def pending(self) -> list[dict]:
        rows = []
        for _ in range(900):
            sale = self.sale()
            price = None if sale["unit_price"] is None else float(sale["unit_price"])
            sale |= {
                "unit_price": self.pick(price, EDGE_CASE_DOUBLES),
                "description": sale["description"] or "",
                "batch_no": self.random.choice(
                    [2, 5, 10, 11] + [7] * (sale["country"] != HOME_COUNTRY)
                ),
            }
            rows.append(sale | _message_key_fields(self.key(330)))
        return rows + self.random.choices(rows, k=80)

    def workbook(self) -> list[dict]:
        positions = [
            *self.random.sample(range(2000), 500),
            -(2**63),
            -5,
            2**40,
            2**63 - 1,
        ]
        return [
            self.sale()
            | {
                "sheet_pos": position,
                "quantity": self.pick(
                    self.random.randrange(1, 25), EDGE_CASE_QUANTITIES
                ),
                "unit_price": self.pick(
                    self.random.randrange(2500) / 100, EDGE_CASE_DOUBLES, 0.2
                ),
                "customer_id": self.pick(
                    48000017.0, [*EDGE_CASE_DOUBLES, 1e21, 2e23, 1e35, 1234.5], 0.3
                ),
            }
            for position in positions
        ]

    def file_lines(self) -> list[dict]:
        header = CSV_HEADER + "\n"
        body = [self.record(index) for index in range(200)]
        files = {
            3: enumerate([header, *body]),
            4: zip(
                range(0, 10**6, 1000), [f"\N{BYTE ORDER MARK}{CSV_HEADER}\r\n", *body]
            ),
            5: enumerate([header, body[1], body[0], *body[2:]]),
            6: enumerate([header.lower(), *body[:50]]),
            7: enumerate(body[:50], start=1),
            8: enumerate([header]),
            9: enumerate([CSV_HEADER]),
            10: enumerate([header, "a\n", "a\n", "\n"]),
            11: enumerate([header, "b\n", "b\n", "\n"]),
            12: enumerate([header, "a\r\n", "a", "\r\n"]),
            13: enumerate(line + "\n" for line in "".join([header, *body]).split("\n")),
        }
        return [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for file_id, lines in files.items()
            for line_no, text in lines
        ]


def make_envelope(payload: bytes | None, delay_seconds: float = 0) -> dict:
    broker_ts = SEND_TIME + timedelta(seconds=delay_seconds)
    return {
        "topic": "invoice-lines",
        "msg_value": payload,
        "broker_ts": broker_ts,
        "ts_type": 0,
    }


def _message_key_fields(key: tuple[int, int]) -> dict:
    return dict(zip(("src_partition", "src_offset"), key))


def _make_model_rows(**models: dict[int, tuple[float, float, float]]) -> list[dict]:
    return [
        dict(zip(TABLE_SCHEMAS["saved_models"].names, (name, cluster_id, *values)))
        for name, centers in models.items()
        for cluster_id, values in centers.items()
    ]


def dirty(seed: int = 7) -> Tables:
    """Build tables with edge-case values in every column.

    Includes duplicate rows and keys, a hot key, and a batch with no home-country lines.
    """
    generator = _RowGenerator(seed)
    return {
        "workbook_rows": generator.workbook(),
        **dict.fromkeys(
            ["csv_file_lines", "multiline_file_lines"], generator.file_lines()
        ),
        "topic_messages": generator.messages(),
        "pending_lines": generator.pending(),
        "home_lines": generator.stored(420),
        "other_lines": generator.stored(150),
        "saved_models": _make_model_rows(
            current={0: (2.5, 3.1, 17.0), 2: (-15.6, 2.5, 52.0), 5: (20.4, 11.7, 6.0)},
            tied={0: (2.0, 3.0, 1.0), 1: (4.0, 3.0, 1.0), 2: (4.0, 3.0, 1.0)},
            starved={
                0: (3.5, 3.3, 600.0),
                1: (-9e15, -9e15, 1e-9),
                2: (-8e15, -9e15, 1e-9),
            },
            single={0: (1.0, 1.0, 0.0)},
        ),
    }


def uniform() -> Tables:
    """Build tables with one repeated sale, a final batch storing no rows, and no current model."""
    sale = {
        "invoice_no": "1",
        "stock_code": "2",
        "description": "MUG",
        "quantity": 3,
        "invoice_date": datetime(2023, 1, 1, 10),
        "customer_id": "5",
        "country": HOME_COUNTRY,
    }
    record = f"0,1,2,MUG,3,2023-01-01 10:00:00,0.1,5.0,{HOME_COUNTRY}\n"
    lines = [
        sale | _message_key_fields((0, offset)) | {"batch_no": 1, "prediction": 4}
        for offset in range(7)
    ]
    messages = [
        make_envelope(record.encode()) | _message_key_fields((0, offset))
        for offset in range(5, 9)
    ]
    return {
        "workbook_rows": [
            sale | {"sheet_pos": 9, "unit_price": 0.1, "customer_id": 5.0}
        ],
        "csv_file_lines": [{"file_id": 1, "line_no": 0, "line_text": record}],
        "topic_messages": [
            *messages,
            make_envelope(None, 20) | _message_key_fields((1, 0)),
        ],
        "pending_lines": [line | {"unit_price": 0.1} for line in lines],
        "home_lines": [line | {"unit_price": Decimal("0.10")} for line in lines],
        "saved_models": _make_model_rows(
            spare={0: (0.0, 0.0, 1.0), 1: (9.0, 9.0, 1.0)}
        ),
    }


DATA_SETS = {"dirty": dirty, "uniform": uniform, "empty": dict}


def write_tables(tables: Tables, output_dir: Path, files: int = 3) -> str:
    """Append Parquet files to each table's directory. Tables not in ``tables`` get empty files."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            arrow_table = pa.Table.from_pylist(
                tables.get(name, [])[part::files], to_arrow_schema(schema)
            )
            pq.write_table(
                arrow_table,
                table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
            )
    return str(output_dir)
