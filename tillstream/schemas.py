"""Column names, types and limits for invoice lines at each pipeline stage."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

HOME_COUNTRY = "United Kingdom"
TOPIC_NAME = "invoice-lines"
BATCH_SECONDS = 15

KEY = ["src_partition", "src_offset"]
FEATURES = ("quantity", "unit_price")

# The header of a sales file. Its first, unnamed column is the row index.
CSV_HEADER = (
    ",InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

# Serving table constraints: required columns, text lengths in code points and the price type.
REQUIRED_COLUMNS = ["invoice_no", "stock_code"]
MAX_LENGTHS = {
    "invoice_no": 30,
    "stock_code": 30,
    "customer_id": 30,
    "description": 1000,
    "country": 1000,
}
PRICE = DecimalType(10, 2)

MONEY = DecimalType(38, 2)
TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Merge ``bases`` and ``columns`` into one schema; a repeated name takes its last type."""
    types = {field.name: field.dataType for base in bases for field in base} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SALE_SCHEMA = build_schema(
    invoice_no=TEXT,
    stock_code=TEXT,
    description=TEXT,
    quantity=INT,
    invoice_date=TimestampNTZType(),
    unit_price=PRICE,
    customer_id=TEXT,
)
LINE_SCHEMA = build_schema(SALE_SCHEMA, country=TEXT)
SALE_COLUMNS = SALE_SCHEMA.fieldNames()
LINE_COLUMNS = LINE_SCHEMA.fieldNames()

MESSAGE_KEY_SCHEMA = build_schema(src_partition=LONG, src_offset=LONG)
BATCHED_KEY_SCHEMA = build_schema(MESSAGE_KEY_SCHEMA, batch_no=LONG)

WORKBOOK_ROWS_SCHEMA = build_schema(
    build_schema(sheet_pos=LONG), LINE_SCHEMA, unit_price=DOUBLE, customer_id=DOUBLE
)
FILE_LINES_SCHEMA = build_schema(file_id=LONG, line_no=LONG, line_text=TEXT)
ENVELOPE_SCHEMA = build_schema(
    MESSAGE_KEY_SCHEMA,
    topic=TEXT,
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    broker_ts=TimestampType(),
    ts_type=INT,
)
PENDING_LINES_SCHEMA = build_schema(BATCHED_KEY_SCHEMA, LINE_SCHEMA, unit_price=DOUBLE)
HOME_LINES_SCHEMA = build_schema(BATCHED_KEY_SCHEMA, SALE_SCHEMA, prediction=INT)
OTHER_LINES_SCHEMA = build_schema(BATCHED_KEY_SCHEMA, LINE_SCHEMA)
REJECTED_LINES_SCHEMA = build_schema(BATCHED_KEY_SCHEMA, LINE_SCHEMA, reason=TEXT)
# The legacy dialect reads identifiers as integers and the price as a 32-bit float.
DIALECTS = ("quoted", "legacy")
LEGACY_TYPES = build_schema(
    invoice_no=INT, stock_code=INT, unit_price=FloatType(), customer_id=INT
)
SAVED_MODELS_SCHEMA = build_schema(
    model_name=TEXT,
    cluster_no=INT,
    center_quantity=DOUBLE,
    center_price=DOUBLE,
    weight=DOUBLE,
)


def schema_for_dialect(schema: StructType, dialect: str) -> StructType:
    """Return the invoice line ``schema`` with the types used by ``dialect``, one of `DIALECTS`."""
    if dialect not in DIALECTS:
        raise ValueError(f"dialect must be one of {DIALECTS}, not {dialect!r}")
    return build_schema(schema, LEGACY_TYPES) if dialect == "legacy" else schema
