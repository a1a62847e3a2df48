"""Queries for each ingestion step, from raw files, report lines and untyped records to typed quotes."""

from pyspark.sql import DataFrame, SparkSession

from quotelab.functions.paths import LEGACY, REVISED
from quotelab.operators import (
    archive,
    delimited_files,
    failures,
    loose_files,
    measures,
    session_dates,
    text_reports,
)
from quotelab.plans import consolidation
from quotelab.queries import inputs
from quotelab.scaling.workspace import new_work_dir
from quotelab.schema import MEASURE_COLUMNS
from quotelab.sources.tables import publish_table, read_table

_DATE_COLUMNS = ("path", "row_no", "seance_orig", "seance")


def route_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quote files with their format and the year parsed from their path."""
    files = inputs.load_archive(spark, data_dir)
    files.require_files()
    return archive.classify_files(files.listing())


def scan_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text reports as trimmed, non-empty lines, tolerating mixed line endings and invalid bytes."""
    return text_reports.scan_lines(inputs.load_archive(spark, data_dir))


def ingest_legacy_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse 2008-2017 report lines into typed quotes."""
    return text_reports.ingest_lines(_lines(spark, data_dir, LEGACY))


def ingest_revised_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse 2018-2021 report lines into typed quotes, dropping those without a name or a price."""
    return text_reports.ingest_lines(_lines(spark, data_dir, REVISED))


def quarantine_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected report lines with their rejection reason to avoid silent data loss."""
    lines = _lines(spark, data_dir, LEGACY).unionByName(
        _lines(spark, data_dir, REVISED)
    )
    return publish_table(
        text_reports.find_rejected_lines(lines), new_work_dir(spark, "quarantine")
    )


def repair_shifted_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover legacy quotes whose measures were shifted because the name ends in a number."""
    return text_reports.repair_shifted_measures(
        read_table(spark, data_dir, "legacy_lines")
    )


def sniff_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding, delimiter and column count of each CSV file."""
    return delimited_files.sniff_dialects(inputs.load_archive(spark, data_dir))


def read_delimited_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV files with mixed encodings, delimiters and column counts into numbered, untyped records."""
    return delimited_files.read_records(inputs.load_archive(spark, data_dir))


def map_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the French and English headers of each CSV file and map them to the quote columns."""
    return delimited_files.map_headers(inputs.load_archive(spark, data_dir))


def ingest_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV files into typed quotes and report the records dropped for an invalid date."""
    return consolidation.ingest_delimited(
        inputs.load_archive(spark, data_dir), new_work_dir(spark, "delimited")
    ).rows


def delimited_date_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped for an invalid date in each affected CSV file."""
    return delimited_files.date_losses(
        delimited_files.parse_typed_records(inputs.load_archive(spark, data_dir))
    )


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file with its format label, extracted row count, failure and cumulative row count."""
    files = inputs.load_archive(spark, data_dir)
    return archive.build_ingest_manifest(files, archive.extract_quotes(files))


def explain_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose why each failed file yielded no quotes: a read error, an empty file or no usable content."""
    files = inputs.load_archive(spark, data_dir)
    return failures.diagnose_failures(files, archive.extract_quotes(files))


def file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate quotes from other files: copies, overlapping reports and re-exports."""
    return archive.compute_file_overlap(
        archive.extract_quotes(inputs.load_archive(spark, data_dir))
    )


def detect_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date and name columns of each loose file, and flag files that cannot be merged."""
    return loose_files.detect_key_columns(
        inputs.load_loose_archive(spark, data_dir)
    ).drop("headers")


def loose_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift across the loose files: the columns present, their fill rates and the years covered."""
    return loose_files.compute_column_coverage(
        inputs.load_loose_archive(spark, data_dir)
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize mixed-format dates, applying a century pivot and rejecting invalid calendar dates."""
    return session_dates.normalize_dates(
        read_table(spark, data_dir, "export_rows")
    ).select(*_DATE_COLUMNS)


def guess_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer dates in non-standard formats, e.g. with month names or dots, and report how each was parsed."""
    return session_dates.infer_dates(read_table(spark, data_dir, "export_rows")).select(
        *_DATE_COLUMNS, "reading"
    )


def repair_month_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect files with month-first dates and correct the session dates parsed with day and month swapped."""
    return session_dates.repair_month_first_dates(
        read_table(spark, data_dir, "export_rows")
    )


def fill_session_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each file's dates, then forward-fill and backward-fill unparseable ones in row order."""
    filled = session_dates.fill_dates(read_table(spark, data_dir, "export_rows"))
    return filled.select(*_DATE_COLUMNS, "annee", "origin")


def coerce_text_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast measures using the text report rules: commas are decimal separators and bare zeros become null."""
    rows = read_table(spark, data_dir, "export_rows").select(
        "path", "row_no", *MEASURE_COLUMNS
    )
    return measures.coerce_text_numbers(rows)


def coerce_csv_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast measures using the delimited file rules: invalid prices become null and invalid counts become zero."""
    rows = read_table(spark, data_dir, "export_rows").select(
        "path", "row_no", *MEASURE_COLUMNS
    )
    return measures.coerce_csv_numbers(rows)


def decimal_comma_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the measures lost to a decimal comma in each file, separately from missing or malformed values."""
    return measures.count_decimal_comma_losses(
        read_table(spark, data_dir, "export_rows")
    )


def _lines(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    return text_reports.with_layout(
        read_table(spark, data_dir, f"{layout}_lines"), layout
    )
