"""Parsing options that cannot be inferred from the source files."""

from dataclasses import dataclass

from quotelab.functions.dates import CENTURY_PIVOT
from quotelab.functions.text import LATIN1, UTF8

ENCODINGS = (UTF8, LATIN1)


@dataclass(frozen=True)
class IngestConfig:
    """Settings shared by all ingestion jobs.

    ``encoding`` is the fallback for text reports that are not valid UTF-8: UTF-8 drops the invalid bytes, while
    ISO-8859-1 decodes them as accented characters. ``pivot`` is the last two-digit year interpreted as 20xx, in both
    dates and paths. With ``decimal_comma``, ``7,9`` in a CSV file is parsed as 7.9 instead of null.
    """

    encoding: str = UTF8
    pivot: int = CENTURY_PIVOT
    decimal_comma: bool = False

    def __post_init__(self) -> None:
        if self.encoding not in ENCODINGS:
            raise ValueError(
                f"Unknown encoding {self.encoding!r}; choose from {', '.join(ENCODINGS)}"
            )
        if self.pivot not in range(100):
            raise ValueError(f"The pivot is a two-digit year, not {self.pivot}")
