"""Parsing of trading session dates in the formats used by quote files.

Each format is rewritten to an ISO string and then cast, which validates the date. Spark's datetime patterns are not
used for parsing: they map every two-digit year to 20xx and depend on the Spark session's time parser policy.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_replace,
    unix_seconds,
    when,
)

from quotelab.functions.text import full_match_pattern

# Supported formats in priority order. D and M match one or two digits.
DATE_FORMATS = (
    "D/M/YYYY",
    "D/M/YY",
    "YYYY-M-D",
    "D-M-YYYY",
    "D-M-YY",
    "M/D/YYYY",
    "M/D/YY",
    "YYYY/M/D",
    "YYYYMMDD",
    "YYYY-MM-DD hh:mm:ss",
)

# Two-digit years up to and including this value map to 20xx. Later ones map to 19xx.
CENTURY_PIVOT = 25

# Maps each format placeholder to its date field and regex.
_PLACEHOLDERS = {
    "YYYY": ("year", r"(?!0000)\d{4}"),
    "YY": ("year", r"\d\d"),
    "MM": ("month", "0[1-9]|1[0-2]"),
    "M": ("month", "0?[1-9]|1[0-2]"),
    "DD": ("day", r"\d\d"),
    "D": ("day", r"\d\d?"),
    " hh:mm:ss": ("time", r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"),
}


def parse_date(
    text: Column, formats: Sequence[str] = DATE_FORMATS, pivot: int = CENTURY_PIVOT
) -> Column:
    """Parse a date in one of ``formats``, ignoring surrounding whitespace. Return null if it is invalid."""
    return _to_iso_string(text, formats, pivot, padded=True).try_cast("date")


def parse_date_time(text: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """Parse like :func:`parse_date`, but keep the time of day if present. The result has no time zone."""
    return _to_iso_string(text, DATE_FORMATS, pivot, padded=True).try_cast(
        "timestamp_ntz"
    )


def parse_strict_date(text: Column) -> Column:
    """Parse ``D/M/YYYY`` with no surrounding whitespace, the only valid format in the consolidated CSV."""
    return _to_iso_string(text, ["D/M/YYYY"], CENTURY_PIVOT, padded=False).try_cast(
        "date"
    )


def expand_year(year: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """Add the century to a two-digit year."""
    return year + when(year <= pivot, 2000).otherwise(1900)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def _to_iso_string(
    text: Column, formats: Sequence[str], pivot: int, padded: bool
) -> Column:
    """Rewrite a date string to ISO format using the first format that matches.

    If the subsequent cast fails, no later format could have succeeded: the regex validates the month, and a day
    that is out of range for its month is too large to be a month itself.
    """
    group_fields: list[str] = []

    def to_capture_group(placeholder: re.Match) -> str:
        field, pattern = _PLACEHOLDERS[placeholder.group()]
        group_fields.append(field)
        return f"({pattern})"

    def build_group_refs(target_field: str) -> str:
        return "".join(
            f"${index}"
            for index, field in enumerate(group_fields, 1)
            if field == target_field
        )

    combined_pattern = re.sub(
        "|".join(_PLACEHOLDERS), to_capture_group, "|".join(formats)
    )
    # Capture groups of non-matching formats are empty, so one replacement template covers every format.
    template = f"{build_group_refs('year')}-{build_group_refs('month')}-{build_group_refs('day')}{build_group_refs('time')}"
    iso = regexp_replace(
        text, rf"{full_match_pattern(combined_pattern, padded)}|\A(?s:.*)", template
    )
    if all("YYYY" in fmt for fmt in formats):
        return iso
    tens, units = divmod(pivot, 10)
    with_20xx_years = regexp_replace(
        iso, rf"\A(?=(?:[\d&&[^{tens}-9]]\d|{tens}[0-{units}])-)", "20"
    )
    return regexp_replace(with_20xx_years, r"\A(?=\d\d-)", "19")
