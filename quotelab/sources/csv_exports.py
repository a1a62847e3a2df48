"""Readers and writers for the CSV datasets exchanged between jobs and with external tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    octet_length,
    replace,
    spark_partition_id,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quotelab.functions.numbers import cast_measure, finite_or_null
from quotelab.schema import AMOUNT_COLUMNS, COUNT_COLUMNS, QUOTE_COLUMNS, SORT_COLUMNS
from quotelab.sources.editions import VersionedOutput
from quotelab.sources.filesystem import escape_glob

CONSOLIDATED_CSV = "quotes_csv"
ISO_DATE_FORMAT = "yyyy-MM-dd"
DAY_FIRST_DATE_FORMAT = "dd/MM/yyyy"

# Escape quotes by doubling them instead of using Spark's backslashes, and disable trimming, so any text round-trips.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, path: str, date_format: str = ISO_DATE_FORMAT) -> None:
    """Write UTF-8 part files with uppercase headers to a new directory.

    Nulls and empty strings become empty fields. Sort order is preserved across part files read in name order.
    """
    headers = [name.upper() for name in df.columns]
    df.toDF(*headers).write.options(
        **_CSV_OPTIONS, dateFormat=date_format, emptyValue=""
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset written by :func:`write_csv` with ISO dates, using the given schema."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True)
        .schema(schema)
        .csv(escape_glob(path))
    )


def sort_quotes(quotes: DataFrame) -> DataFrame:
    """Sort by trading session, then security name, with nulls last.

    Ties are broken by the remaining columns and then by source partition ID. Otherwise, all versions of a
    quote, or all duplicates of a row, would have to be sorted and written by a single task.
    """
    return quotes.orderBy(*map(asc_nulls_last, SORT_COLUMNS), spark_partition_id())


def write_consolidated_csv(quotes: DataFrame, version_dir: str) -> None:
    """Write the consolidated CSV under ``version_dir``: the eleven quote columns, sorted, with ``DD/MM/YYYY`` dates."""
    df = quotes.select(*QUOTE_COLUMNS).withColumns(
        {name: finite_or_null(col(name)) for name in AMOUNT_COLUMNS}
    )
    write_csv(
        sort_quotes(df), f"{version_dir}/{CONSOLIDATED_CSV}", DAY_FIRST_DATE_FORMAT
    )


def export_quotes(quotes: DataFrame, output_path: str) -> None:
    """Publish the quotes as a consolidated CSV in a new version of the output at ``output_path``."""
    with VersionedOutput(quotes.sparkSession, output_path).draft() as version_dir:
        write_consolidated_csv(quotes, version_dir)


def read_consolidated_csv(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> DataFrame:
    """Read a consolidated CSV, lowercasing column names and leaving ``seance`` as a string.

    ``path`` is a CSV file, a directory of files with the same header, or the output of a consolidation or export job.
    Columns are matched by header, so they may be missing or reordered. Quoted line breaks require multiline mode,
    which makes files unsplittable. Unless ``multiline`` is given, job outputs use that mode, as they have many files
    anyway, and other inputs are first checked for quoted line breaks with a splittable scan.
    """
    if version_dir := VersionedOutput(spark, path).current():
        path = f"{version_dir}/{CONSOLIDATED_CSV}"
    if multiline is None:
        multiline = bool(version_dir) or _has_unbalanced_quotes(spark, path)
    options = {**_CSV_OPTIONS, "multiLine": multiline}
    headers = spark.read.options(**options).csv(escape_glob(path)).columns
    if headers and headers[-1].endswith("\r"):
        del options["lineSep"]
    columns = [header.strip().lower() for header in headers]
    fields = [
        StructField(name, DoubleType() if name in AMOUNT_COLUMNS else StringType())
        for name in columns
    ]
    df = spark.read.options(**options).schema(StructType(fields)).csv(escape_glob(path))
    return df.withColumns(
        {name: _parse_exact_count(name) for name in COUNT_COLUMNS if name in columns}
    )


def _has_unbalanced_quotes(spark: SparkSession, path: str) -> bool:
    n_quote_chars = octet_length("value") - octet_length(replace("value", lit('"')))
    return (
        not spark.read.text(escape_glob(path)).filter(n_quote_chars % 2 == 1).isEmpty()
    )


def _parse_exact_count(name: str) -> Column:
    """Parse a count with full 64-bit precision, casting via double only for other tools' formats, such as 12.0."""
    return coalesce(
        col(name).try_cast("long"), cast_measure(name, col(name).try_cast("double"))
    )
