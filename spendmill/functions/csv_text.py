"""Parse CSV text stored in a column.

Spark's CSV reader applies one header to all files and silently pads or truncates ragged records. Landed files each
have their own header and are rejected if a record has too many fields, so they are parsed with these expressions.

Fields are comma-delimited, and LF, CRLF or CR ends a record. A field that starts with a double quote may contain
commas, line breaks and doubled quotes; any other quote is a literal character. The patterns never backtrack, so
matching takes linear time and constant stack space for input of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:(?>[^"]+)|"")*+'
_UNQUOTED_CONTENT = r"(?>[^,\r\n]*)"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_CONTENT}'
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = r"(?:\A\uFEFF)?+"
_BLANK_LINES = r"(?:[ \t]*+[\r\n])*+(?![ \t]*+\z)"

# Regex quantifiers count repetitions, not characters, so `pieces` consumes unquoted text in steps of this length.
_STEP = 32


def records(text: Column) -> Column:
    """Extract all records, including the header, skipping the BOM and blank lines. Unclosed quotes extend to EOF."""
    return F.regexp_extract_all(
        text, F.lit(rf"\G{_BYTE_ORDER_MARK}{_BLANK_LINES}({_RECORD})"), 1
    )


def pieces(text: Column, chunk_size: int) -> Column:
    """Split text at record boundaries into chunks of up to about `chunk_size` characters, tracking only quoting.

    The first chunk contains the first record. Each later chunk starts with the previous record's line terminator.
    """
    quote_pattern = rf'(?:(?<![^,\r\n])|(?<=\A\uFEFF))"{_QUOTED_CONTENT}"?+|"'
    body_pattern = rf'(?:(?>[^"]{{1,{_STEP}}})|{quote_pattern}){{1,{max(1, chunk_size // _STEP)}}}+'
    record_tail_pattern = rf'(?:(?>[^"\r\n]+)|{quote_pattern})*+'
    prefix_pattern = rf"(?:\A{_BYTE_ORDER_MARK}{_BLANK_LINES})?"
    chunks = F.regexp_extract_all(
        text, F.lit(rf"\G{prefix_pattern}{body_pattern}{record_tail_pattern}"), 0
    )
    return F.when(F.octet_length(text) > chunk_size, chunks).otherwise(F.array(text))


def extract_first_record(text: Column) -> Column:
    """Return the first record, or an empty string if there is none."""
    return F.regexp_extract(text, rf"\A{_BYTE_ORDER_MARK}{_BLANK_LINES}({_RECORD})", 1)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether the text ends inside a quoted field. The text must start at a record boundary."""
    return text.contains('"') & text.rlike(
        rf'\A(?:{_CLOSED_FIELD}[,\r\n])*+"{_QUOTED_CONTENT}\z'
    )


def fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    pattern = rf'\A"({_QUOTED_CONTENT})"'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_replace(field, pattern, ""))
    ).otherwise(field)
