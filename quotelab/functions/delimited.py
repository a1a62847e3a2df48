"""Parsing of delimited text into records and cells when the separator varies between files.

Spark's CSV reader takes one dialect per scan and binds columns by position, so an archive would need a
scan for every distinct header. These expressions let a single query plan read any mix of dialects.

A double quote opens a quoted cell only at the start of a cell and only if it is closed. Any other quote is
treated as a literal, so a name such as ``DISK 5"`` does not consume the records that follow it.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    when,
)

from quotelab.functions.cases import case_when
from quotelab.functions.text import LATIN1, UTF8

# Supported separators in priority order.
SEPARATORS = (";", ",", "\t")

# Cell values that are read as null.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_CELL_START = rf"(?<![^{''.join(SEPARATORS)}\r\n])"
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED_CELL = rf'{_CELL_START}"{_QUOTED_CONTENT}"'
_INNER_QUOTE = rf'(?!{_CELL_START})"'
_RECORD = rf'(?<![^\r\n])(?! *+(?:[\r\n]|\z))(?:[^"\r\n]++|{_QUOTED_CELL}|")++'


def detect_encoding(is_valid_utf8: Column) -> Column:
    """Return UTF-8 if the file is valid UTF-8, otherwise Latin-1, which can decode any byte."""
    return when(is_valid_utf8, UTF8).otherwise(LATIN1)


def strip_byte_order_mark(content: Column) -> Column:
    """Remove the leading UTF-8 byte-order mark (BOM) from binary content, if present."""
    bom_length = len(BYTE_ORDER_MARK)
    has_bom = substring(content, 1, bom_length) == lit(BYTE_ORDER_MARK)
    return when(has_bom, substr(content, lit(bom_length + 1))).otherwise(content)


def decode(content: Column, encoding: Column) -> Column:
    """Decode bytes using the encoding returned by :func:`detect_encoding`."""
    return when(encoding == UTF8, content.cast("string")).otherwise(
        F.decode(content, LATIN1)
    )


def first_record(text: Column) -> Column:
    """Return the first non-blank record, or an empty string if there is none."""
    return regexp_extract(text, _RECORD, 0)


def split_records(text: Column) -> Column:
    """Split text into non-blank records on LF, CRLF or CR outside quotes."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_complete_record(text: Column) -> Column:
    """Return the record at the very start of the text, or an empty string if it is unterminated."""
    return regexp_extract(
        text, rf'\A(?:[^"\r\n]++|{_QUOTED_CELL}|{_INNER_QUOTE})++(?=[\r\n])', 0
    )


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text that starts at a record boundary ends inside a quoted cell."""
    return text.rlike(rf'\A(?:[^"]++|{_QUOTED_CELL}|{_INNER_QUOTE})*+"')


def has_closing_quote(text: Column) -> Column:
    """Check whether text that starts inside a quoted cell contains that cell's closing quote."""
    return text.rlike(rf'\A{_QUOTED_CONTENT}"')


def detect_separator(header: Column) -> Column:
    """Return the highest-priority separator that appears outside quotes in the header, or null."""
    unquoted = regexp_replace(header, _QUOTED_CELL, "")
    return case_when(
        (unquoted.contains(separator), separator) for separator in SEPARATORS
    )


def split_cells(record: Column, separator: Column) -> Column:
    """Split a record into untrimmed cells and remove their enclosing quotes."""

    # One branch per separator keeps each regex constant, so it is compiled once instead of per row.
    def branch_on_separator(split_fn: Callable[[str], Column]) -> Column:
        return case_when((separator == sep, split_fn(sep)) for sep in SEPARATORS)

    def split_quoted_record(sep: str) -> Column:
        cell_pattern = rf'((?:"{_QUOTED_CONTENT}")?+[^{sep}]*+){sep}'
        return regexp_extract_all(concat(record, separator), lit(cell_pattern), 1)

    unquoted = transform(branch_on_separator(split_quoted_record), _unquote)
    return when(record.contains('"'), unquoted).otherwise(
        branch_on_separator(lambda sep: split(record, sep))
    )


def cell_value(cell: Column) -> Column:
    """Return the text of a data cell, or null if it is one of ``NULL_MARKERS``."""
    return when(~cell.isin(*NULL_MARKERS), cell)


def _unquote(cell: Column) -> Column:
    """Remove the enclosing quotes and unescape doubled quotes. Text after the closing quote is preserved."""
    quoted_pattern = rf'(?s)\A"({_QUOTED_CONTENT})"(.*)'
    content, suffix = (regexp_extract(cell, quoted_pattern, group) for group in (1, 2))
    unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
    return when(cell.startswith('"') & cell.rlike(quoted_pattern), unquoted).otherwise(
        cell
    )
