"""Whitespace handling, decoding and line splitting."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    decode,
    encode,
    greatest,
    is_valid_utf8,
    least,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    when,
)

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"

# Characters with the Unicode White_Space property, followed by the regex classes for that set and its complement.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"

# Matches well-formed UTF-8 sequences of two to four bytes (RFC 3629).
_MULTIBYTE = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
)


def trim(text: Column) -> Column:
    """Strip Unicode whitespace from both ends. Spark's ``trim`` leaves tabs and no-break spaces."""
    # Fast path: trimming by a character set is slow, and most strings start and end with visible ASCII.
    ends = (text, substring(text, -1, 1))
    is_trimmed = (least(*ends) >= "!") & (greatest(*ends) <= "~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def any_of_pattern(literals: Iterable[str]) -> str:
    """Build a regex that matches any of the given literal strings."""
    return f"(?:{'|'.join(map(re.escape, literals))})"


def full_match_pattern(pattern: str, padded: bool = True) -> str:
    """Anchor a regex to match the entire string, allowing surrounding whitespace if ``padded``."""
    padding = f"{SPACE}*+" if padded else ""
    return rf"\A{padding}(?:{pattern}){padding}\z"


def is_utf8(content: Column) -> Column:
    """Check whether the bytes are valid UTF-8."""
    return is_valid_utf8(content.cast("string"))


def decode_dropping_invalid(content: Column) -> Column:
    """Decode UTF-8, dropping invalid bytes.

    The fast path converts invalid bytes to replacement characters (U+FFFD) and removes them. A file that already
    contains U+FFFD, which must be preserved, is filtered byte by byte instead.
    """
    text = content.cast("string")
    replacement_char = lit("\N{REPLACEMENT CHARACTER}")
    filtered = regexp_replace(
        decode(content, LATIN1), rf"({_MULTIBYTE})|[\x80-\xFF]", "$1"
    )
    return (
        when(is_valid_utf8(text), text)
        .when(text.contains(replacement_char), encode(filtered, LATIN1).cast("string"))
        .otherwise(replace(make_valid_utf8(text), replacement_char))
    )


def decode_report(content: Column, file_is_utf8: Column, encoding: str) -> Column:
    """Decode all or part of a text report. ``encoding`` applies only if the file as a whole is not valid UTF-8."""
    if encoding == UTF8:
        return decode_dropping_invalid(content)
    return when(file_is_utf8, content.cast("string")).otherwise(
        decode(content, encoding)
    )


def split_trimmed_lines(text: Column) -> Column:
    """Split text on LF, CRLF or CR into trimmed, non-blank lines."""
    return regexp_extract_all(text, lit(rf"{NON_SPACE}(?:[^\r\n]*{NON_SPACE})?"), 0)
