"""Column expressions for CSV records: comma-delimited, doubled quotes, no backslash escapes.

``from_csv`` tolerates unescaped quotes and doesn't expose the field count. These helpers reject
records with invalid quoting, so a malformed line is never parsed as a sale.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    get,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_CONTENT_AFTER_COMMA_PATTERN = rf',"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^",]*+)'


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(value.cast("string"))


def remove_line_feeds(text: Column) -> Column:
    """Remove all line feeds so they don't affect comparisons on a message's last field."""
    return replace(text, lit("\n"), lit(""))


def replace_line_ending(text: Column, replacement: str = "") -> Column:
    """Replace a trailing LF or CRLF, if present, with ``replacement``."""
    return regexp_replace(text, r"\r?\n\z", replacement)


def split_record(record: Column) -> Column:
    """Split a record into fields and strip their outer quotes; null if the quoting is malformed.

    Most records contain no quotes and use a plain split. Read the fields with `field_at`.
    """
    parsed_fields = regexp_extract_all(
        concat(lit(","), record), lit(_CONTENT_AFTER_COMMA_PATTERN), 1
    )
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), parsed_fields
    )


def field_at(fields: Column, index: int) -> Column:
    """Return a field from `split_record` with its quotes unescaped; null if missing or empty."""
    text = nullif(get(fields, index), lit(""))
    return replace(text, lit('""'), lit('"'))


def quote_if_needed(text: Column) -> Column:
    """Quote text that contains a comma, a quote or a line break."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)


def join_fields(*fields: Column) -> Column:
    """Join already-quoted string fields into a CSV record. Nulls become empty fields."""
    return array_join(array(*fields), ",", "")
