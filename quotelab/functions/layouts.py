"""Line parsing for the legacy and revised text report layouts.

A data line is ``date group code name... open close low high shares trades turnover [flags]``, delimited by
whitespace. The name may span several tokens and ends at the first token that looks like a measure.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, upper

from quotelab.functions.numbers import REPORT_DECIMAL
from quotelab.functions.paths import LEGACY, REVISED
from quotelab.functions.text import NON_SPACE, SPACE, any_of_pattern
from quotelab.schema import MEASURE_COLUMNS

REPORT_DATE_FORMATS = ("D/M/YYYY", "D/M/YY", "M/D/YYYY", "M/D/YY")

# Headers, separator lines and markup. A legacy line is noise if it contains one of these (case-insensitive).
LEGACY_NOISE_MARKERS = ("SEANCE", "GROUPE", "<HR>", "------")

# A revised line is noise if it starts with one of these, or if it contains the column header or markup.
REVISED_NOISE_PREFIXES = ("SEANCE", "Erreur", "------")

# Fields of a parsed line. The name comes last because it is the only field that can contain whitespace.
FIELDS = ("seance", "groupe", "code", *MEASURE_COLUMNS, "first_flag", "valeur")
_SOURCE_FIELD_ORDER = (
    "seance",
    "groupe",
    "code",
    "valeur",
    *MEASURE_COLUMNS,
    "first_flag",
)

_TOKEN = f"{NON_SPACE}+"
_GAP = f"{SPACE}+"
_TOKEN_END = f"(?!{NON_SPACE})"
_PLAIN_NUMBER = rf"\d+(?:[.,]\d+)?{_TOKEN_END}"

# Matches any token in a measure position, but only captures it if it is a valid measure.
_MEASURE = f"(?>({REPORT_DECIMAL}{_TOKEN_END})|{_TOKEN})"


@dataclass(frozen=True)
class Layout:
    """Parsing rules for a layout: a noise-line predicate and regexes for the date's year and the first measure."""

    is_noise: Callable[[Column], Column]
    year: str
    first_measure: str

    def split(self, line: Column, numbered_names: bool = False) -> Column:
        """Parse a line into an array of ``FIELDS`` with one regex match. Missing or invalid measures are empty.

        All fields are empty if the line has no leading date, and all but the date if it lacks seven measures. With
        ``numbered_names``, the line must have more than seven consecutive numbers: the last seven are the measures
        and the preceding ones are treated as the end of the name.
        """
        name_pattern = f"(?:(?!{self.first_measure}){_TOKEN}{_GAP})*+"
        if numbered_names:
            name_pattern += f"(?:{_PLAIN_NUMBER}{_GAP}(?={_GAP.join([_PLAIN_NUMBER] * len(MEASURE_COLUMNS))}))++"
        measures_pattern = _GAP.join([_MEASURE] * len(MEASURE_COLUMNS))
        body_pattern = f"{SPACE}*({_TOKEN}){_GAP}({_TOKEN}){_GAP}({name_pattern}){measures_pattern}(?:{_GAP}({_TOKEN}))?"
        line_pattern = (
            rf"\A{SPACE}*(?:(\d\d?/\d\d?/(?>{self.year}))(?:{body_pattern})?)?(?s:.*)"
        )
        template = "\n".join(
            f"${_SOURCE_FIELD_ORDER.index(field) + 1}" for field in FIELDS
        )
        return F.split(regexp_replace(line, line_pattern, template), "\n", len(FIELDS))


def _is_legacy_noise(line: Column) -> Column:
    """Check for a noise marker anywhere in the line. This also matches companies with GROUPE in their name."""
    upper_line = upper(line)
    return reduce(or_, (upper_line.contains(marker) for marker in LEGACY_NOISE_MARKERS))


def _is_revised_noise(line: Column) -> Column:
    dashes_pattern = rf"[- ]++{SPACE}*+\z"
    has_noise_prefix = line.rlike(
        rf"\A{SPACE}*+(?:{any_of_pattern(REVISED_NOISE_PREFIXES)}|{dashes_pattern})"
    )
    return (
        has_noise_prefix
        | line.contains("GROUPE CODE")
        | (line.contains("<") & line.rlike("(?i)<HR>"))
    )


LAYOUTS = {
    LEGACY: Layout(_is_legacy_noise, year=r"\d{4}|\d{2}", first_measure=_PLAIN_NUMBER),
    REVISED: Layout(
        _is_revised_noise,
        year=r"\d{2,4}",
        first_measure=rf"(?:\d+[.,]\d+|\d{{1,6}}){_TOKEN_END}",
    ),
}
