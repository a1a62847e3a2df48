"""File metadata derived from paths relative to the archive root."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from quotelab.functions.dates import CENTURY_PIVOT, expand_year
from quotelab.functions.text import null_if_empty

TXT, CSV = "txt", "csv"
LEGACY = "legacy"
REVISED = "revised"
DELIMITED = "delimited"

# Inclusive range of years in which text reports used the revised layout.
REVISED_YEARS = (2018, 2021)


def has_suffix(path: Column, extensions: Sequence[str]) -> Column:
    """Check whether the path has one of the file extensions (case-sensitive)."""
    return path.rlike(rf"\.(?:{'|'.join(extensions)})\z")


def is_quotation_file(path: Column, extensions: Sequence[str] = (TXT, CSV)) -> Column:
    """Check whether the path has one of the extensions and no hidden segment (leading dot or underscore)."""
    return has_suffix(path, extensions) & ~path.rlike(r"(?:\A|/)[._]")


def file_name(path: Column) -> Column:
    """Return the last segment of the path."""
    return substring_index(path, "/", -1)


def extract_path_year(path: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """Return the latest ``20xx`` year in the path, else the first two-digit year in the file name, else null."""
    four_digit_year = array_max(regexp_extract_all(path, lit(r"20\d\d"), 0))
    two_digit_year = null_if_empty(
        regexp_extract(file_name(path), r"(?<!\d)\d\d(?!\d)", 0)
    )
    return coalesce(
        four_digit_year.cast("int"), expand_year(two_digit_year.cast("int"), pivot)
    )


def detect_file_format(path: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """Return ``delimited`` for CSV files, and ``revised`` or ``legacy`` for text reports based on the path's year."""
    return (
        when(has_suffix(path, [CSV]), DELIMITED)
        .when(extract_path_year(path, pivot).between(*REVISED_YEARS), REVISED)
        .otherwise(LEGACY)
    )


def to_relative_path(uri: Column, root_path: str) -> Column:
    """Decode a percent-encoded file URI into a path relative to ``root_path``, which must be absolute."""
    encoded_path = regexp_replace(uri, r"\A[^:/]+:(?://[^/]*)?", "")
    decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(decoded_path, lit(len(root_path.rstrip("/")) + 2))
