"""Best-effort parsing of free-form dates such as ``1er août 2022``, ``Oct 13, 2022`` or ``28.10.22``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    translate,
    try_element_at,
    when,
)

from quotelab.functions.dates import expand_year
from quotelab.functions.text import SPACE

# French and English month names with their usual abbreviations, January to December, without accents.
MONTH_NAMES = (
    ("janvier", "janv", "january", "jan"),
    ("fevrier", "fevr", "fev", "february", "feb"),
    ("mars", "march", "mar"),
    ("avril", "avr", "april", "apr"),
    ("mai", "may"),
    ("juin", "june", "jun"),
    ("juillet", "juil", "july", "jul"),
    ("aout", "august", "aug"),
    ("septembre", "september", "sept", "sep"),
    ("octobre", "october", "oct"),
    ("novembre", "november", "nov"),
    ("decembre", "december", "dec"),
)

# Stop words ignored when parsing a date: weekdays, articles and ordinal suffixes.
FILLER_WORDS = (
    *"lundi mardi mercredi jeudi vendredi samedi dimanche lun mer jeu ven sam dim".split(),
    *"monday tuesday wednesday thursday friday saturday sunday".split(),
    *"mon tue tues wed weds thu thur thurs fri sat sun".split(),
    *"le du the of er st nd rd th".split(),
)

_TIME_OF_DAY = (
    rf"(?:(?<=\d)t|(?<!\d))\d\d?[:h]\d\d(?::\d\d(?:[.,]\d++)?)?{SPACE}*+(?:[ap]m)?"
    rf"{SPACE}*+(?:z|utc|gmt)?(?:[+-]\d\d(?::?\d\d)?)?"
)

# Token indices of (year, month, day) for each field order, in priority order.
_FIELD_ORDERS = {
    "day_first": (2, 1, 0),
    "month_first": (2, 0, 1),
    "year_first": (0, 1, 2),
}


def tokenize_date(text: Column) -> Column:
    """Split a date into lowercase number and word tokens, removing accents, the time of day and stop words."""
    normalized = regexp_replace(translate(lower(text), "éû", "eu"), _TIME_OF_DAY, " ")
    tokens = regexp_extract_all(normalized, lit(r"\d++|[\p{L}\p{N}&&\D]++"), 0)
    return F.filter(tokens, lambda token: ~token.isin(*FILLER_WORDS))


def strip_tuesday_abbreviation(tokens: Column) -> Column:
    """Drop a leading ``mar`` if a full date follows, since it then means mardi (Tuesday) rather than March."""
    return when(
        (size(tokens) == 4) & (get(tokens, 0) == "mar"), F.slice(tokens, 2, 3)
    ).otherwise(tokens)


def infer_date(tokens: Column) -> Column:
    """Return a struct of the parsed ``date`` and the field order used (``reading``), or null.

    The tokens must be exactly a day, a month and a year. Missing fields are never filled with defaults.
    """
    month_lookup = {
        name: str(number)
        for number, names in enumerate(MONTH_NAMES, 1)
        for name in names
    }
    month_map = map_from_arrays(
        lit(list(month_lookup)), lit(list(month_lookup.values()))
    )

    def parse_with_order(field_order: str) -> Column:
        year, month, day = (get(tokens, index) for index in _FIELD_ORDERS[field_order])
        year = _to_four_digit_year(year, may_be_short=field_order != "year_first")
        month = coalesce(try_element_at(month_map, month), month)
        date = concat(year, lit("-"), month, lit("-"), day).try_cast("date")
        return struct(date.alias("date"), lit(field_order).alias("reading"))

    candidates = F.filter(
        array(*map(parse_with_order, _FIELD_ORDERS)),
        lambda candidate: candidate["date"].isNotNull(),
    )
    return when(size(tokens) == 3, get(candidates, 0))


def _to_four_digit_year(year: Column, may_be_short: bool) -> Column:
    expanded = expand_year(year.try_cast("int")).cast("string")
    return when(year.rlike(r"^(?!0000)\d{4}$"), year).when(
        year.rlike(r"^\d\d$") & may_be_short, expanded
    )
