"""Parse the lines of text reports into quotes, and report the lines that are rejected."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, regexp_replace, rtrim, when

from quotelab.functions.cases import case_when
from quotelab.functions.dates import CENTURY_PIVOT, parse_date
from quotelab.functions.layouts import FIELDS, LAYOUTS, REPORT_DATE_FORMATS, Layout
from quotelab.functions.numbers import finite_or_null, to_double
from quotelab.functions.paths import LEGACY, REVISED, detect_file_format
from quotelab.functions.text import NON_SPACE, SPACE
from quotelab.operators.measures import with_measures
from quotelab.operators.row_order import explode_chunks
from quotelab.scaling.workspace import add_pushdown_barrier
from quotelab.schema import PRICE_COLUMNS, QUOTE_COLUMNS
from quotelab.sources.file_sets import FileSet


def scan_lines(files: FileSet) -> DataFrame:
    """Read the trimmed, non-empty lines of all text reports, numbered from 1 within each file."""
    return _explode_lines(files.report_pieces())


def report_quotes(files: FileSet) -> DataFrame:
    """Parse all text reports into quotes with their source ``path``. The layout is detected from the path alone."""
    return ingest_lines(_read_lines_with_layout(files), files.conventions.pivot).drop(
        "line_no"
    )


def with_layout(lines: DataFrame, layout: str) -> DataFrame:
    """Add a constant ``layout`` column, either ``legacy`` or ``revised``."""
    if layout not in LAYOUTS:
        raise ValueError(f"Unknown layout {layout!r}; choose from {', '.join(LAYOUTS)}")
    return lines.withColumn("layout", lit(layout))


def ingest_lines(lines: DataFrame, pivot: int = CENTURY_PIVOT) -> DataFrame:
    """Return one typed quote for every line that is valid for its ``layout``."""
    valid_lines = _parse_lines(lines, pivot).filter(_rejection_reason().isNull())
    return _extract_fields(valid_lines).select("path", "line_no", *QUOTE_COLUMNS)


def find_rejected_lines(lines: DataFrame, pivot: int = CENTURY_PIVOT) -> DataFrame:
    """Return the non-blank lines that fail validation, each with the first ``reason`` that applies."""
    parsed = _parse_lines(lines.filter(col("line").rlike(NON_SPACE)), pivot)
    validated = parsed.select(
        "layout", "path", "line_no", "line", _rejection_reason().alias("reason")
    )
    return validated.filter(col("reason").isNotNull())


def find_rejected_report_lines(files: FileSet) -> DataFrame:
    """Apply :func:`find_rejected_lines` to all text reports."""
    return find_rejected_lines(_read_lines_with_layout(files), files.conventions.pivot)


def repair_shifted_measures(lines: DataFrame, pivot: int = CENTURY_PIVOT) -> DataFrame:
    """Reparse the legacy lines whose security name ends in a number, such as ``FONDS 21``.

    The default parser treats that number as the open and shifts every measure by one column. The close it
    produces is returned as ``shifted_cloture``.
    """
    reparsed = lines.withColumn(
        "repaired", LAYOUTS[LEGACY].split(col("line"), numbered_names=True)
    )
    # Few lines are repairable, so filter first and run the default parser only on those.
    repairable = add_pushdown_barrier(reparsed, "repaired").filter(
        _get_field("code", "repaired") != ""
    )
    repaired = (
        _parse_lines(with_layout(repairable, LEGACY), pivot)
        .filter(_rejection_reason().isNull())
        .withColumns(
            {
                "shifted_cloture": finite_or_null(to_double(_get_field("cloture"))),
                "fields": col("repaired"),
            }
        )
    )
    return _extract_fields(repaired).select(
        "path", "line_no", *QUOTE_COLUMNS, "shifted_cloture"
    )


def _read_lines_with_layout(files: FileSet) -> DataFrame:
    layout = detect_file_format(col("path"), files.conventions.pivot)
    return _explode_lines(files.report_pieces().withColumn("layout", layout))


def _explode_lines(chunks: DataFrame) -> DataFrame:
    return explode_chunks(chunks, "lines", "line_no", "line", first_no=1)


def _parse_lines(lines: DataFrame, pivot: int) -> DataFrame:
    tokenized = lines.withColumn(
        "fields", _case_by_layout(lambda layout: layout.split(col("line")))
    )
    parsed = tokenized.withColumn(
        "seance", parse_date(_get_field("seance"), REPORT_DATE_FORMATS, pivot)
    )
    return add_pushdown_barrier(parsed, "fields", "seance")


def _extract_fields(lines: DataFrame) -> DataFrame:
    security_name = rtrim(regexp_replace(_get_field("valeur"), f"{SPACE}+", " "))
    extracted = lines.withColumns(
        {
            "groupe": _get_field("groupe"),
            "code": _get_field("code"),
            "valeur": security_name,
        }
    )
    return with_measures(extracted, lambda measure: to_double(_get_field(measure)))


def _rejection_reason() -> Column:
    """Return the reason a line is rejected, or null if it is valid."""
    is_revised = col("layout") == REVISED
    # A legacy line requires ten tokens after its date, so its name can be empty only if it has a flag.
    requires_name = is_revised | (_get_field("first_flag") == "")
    has_price = case_when(
        (~to_double(_get_field(price)).isin(0.0, math.inf, -math.inf), lit(True))
        for price in PRICE_COLUMNS
    )
    return (
        when(_case_by_layout(lambda layout: layout.is_noise(col("line"))), "noise")
        .when(_get_field("seance") == "", "no_date")
        .when(col("seance").isNull(), "bad_date")
        .when(
            (_get_field("code") == "") | (requires_name & (_get_field("valeur") == "")),
            "bad_fields",
        )
        .when(is_revised & has_price.isNull(), "unpriced")
    )


def _case_by_layout(build_expr: Callable[[Layout], Column]) -> Column:
    return case_when(
        (col("layout") == name, build_expr(layout)) for name, layout in LAYOUTS.items()
    )


def _get_field(name: str, fields_col: str = "fields") -> Column:
    return get(fields_col, FIELDS.index(name))
