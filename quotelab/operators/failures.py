"""Diagnose files that produced no quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    isnull,
    lit,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import LongType, StringType

from quotelab.functions.headers import header_target
from quotelab.functions.paths import DELIMITED
from quotelab.operators.archive import extract_quotes, classify_files
from quotelab.operators.delimited_files import split_records
from quotelab.operators.text_reports import scan_lines
from quotelab.scaling.workspace import GrowingTable, new_work_dir
from quotelab.schema import build_schema
from quotelab.sources.file_sets import FileSet

# Matches the leading date that marks a text report line as a candidate quote.
DATA_LINE_PATTERN = r"\A\d\d?/\d\d?/\d\d"

READ_ERROR_MESSAGE = "The file could not be read to its end"
TRANSIENT_READ_ERROR_MESSAGE = (
    "The file could not be read at first, but gives quotes now"
)

_FAILURE_SCHEMA = build_schema(
    path=StringType(),
    file_format=StringType(),
    reason=StringType(),
    n_lost=LongType(),
    detail=StringType(),
)


def diagnose_failures(files: FileSet, quotes: DataFrame) -> DataFrame:
    """Return one row per file that contributed no rows to ``quotes``. Only those files are re-read.

    The ``reason`` is ``unreadable`` (with a ``detail``) or ``empty`` for any file; ``no_dialect``, ``no_records``,
    ``no_date_column`` or ``no_readable_date`` for a delimited file; and ``no_data_lines`` or
    ``all_lines_rejected`` for a text report. ``n_lost`` counts the records, or the lines that start with a date.
    """
    spark = quotes.sparkSession
    failures = GrowingTable(spark, new_work_dir(spark, "failures"), _FAILURE_SCHEMA)
    for failed_files in files.without(quotes.select("path").distinct()):
        failures.append(_diagnose_files(failed_files))
    return failures.read()


def _diagnose_files(files: FileSet) -> DataFrame:
    has_date_column = array_contains(transform("headers", header_target), "seance")
    records = split_records(files, with_header=True, has_date_column=has_date_column)
    flags = (
        records.select("path", (col("row_no") > 0).alias("is_data"), "has_date_column")
        .unionByName(
            scan_lines(files).select(
                "path", col("line").rlike(DATA_LINE_PATTERN).alias("is_data")
            ),
            True,
        )
        .unionByName(
            extract_quotes(files).select("path", lit(True).alias("gives_quotes")), True
        )
        .unionByName(files.readable(), True)
    )
    file_stats = flags.groupBy("path").agg(
        F.sum(col("is_data").cast("long")).alias("n_data"),
        *(
            bool_or(flag).alias(flag)
            for flag in ("has_date_column", "gives_quotes", "is_empty")
        ),
    )
    n_data = col("n_data")
    detail = when(col("gives_quotes"), TRANSIENT_READ_ERROR_MESSAGE).when(
        isnull("is_empty"), READ_ERROR_MESSAGE
    )
    delimited_reason = (
        when(n_data.isNull(), "no_dialect")
        .when(n_data == 0, "no_records")
        .when(col("has_date_column"), "no_readable_date")
        .otherwise("no_date_column")
    )
    reason = (
        when(detail.isNotNull(), "unreadable")
        .when(col("is_empty"), "empty")
        .when(col("file_format") == DELIMITED, delimited_reason)
        .when(n_data > 0, "all_lines_rejected")
        .otherwise("no_data_lines")
    )
    return (
        classify_files(files.listing(), files.conventions)
        .join(file_stats, "path", "left")
        .withColumns(
            {
                "reason": reason,
                "n_lost": when(detail.isNull(), zeroifnull(n_data)),
                "detail": detail,
            }
        )
    )
