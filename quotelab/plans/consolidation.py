"""Consolidate an archive of raw files into a single cleaned quotes table."""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from quotelab.operators import archive, cleaning, quality
from quotelab.operators.delimited_files import date_losses, parse_typed_records
from quotelab.operators.failures import diagnose_failures
from quotelab.operators.rankings import top_by_row_count
from quotelab.plans.reports import JobResult, ReportBuilders, write_reports
from quotelab.scaling.joins import attach_scalars
from quotelab.scaling.workspace import scratch_table, stage_to_parquet
from quotelab.schema import CLOSE_COLUMNS
from quotelab.sources.csv_exports import write_consolidated_csv
from quotelab.sources.editions import VersionedOutput
from quotelab.sources.file_sets import FileSet
from quotelab.sources.tables import write_parquet


def consolidate(
    files: FileSet, output: str, validate: bool = True, profile: bool = False
) -> JobResult:
    """Extract quotes from all files, clean them if ``validate`` is set, and replace any previous output.

    Writes ``quotes_csv`` sorted by session and name, the cleaned ``quotes`` as Parquet, and the ``manifest``,
    ``date_losses`` and ``cleaning_audit`` reports. ``profile`` adds ``failed_files``, a summary and the data quality
    reports. Uncleaned quotes are returned with their source ``path``. Each file is parsed once. Files that yield no
    quotes are reported and skipped; the job fails if no file yields any.
    """
    parsed = archive.extract_records(files)
    spark = parsed.sparkSession
    with ExitStack() as stack:
        # Cleaning writes a new table, so the staged records are temporary. Without cleaning, they back the result.
        if validate:
            records = (
                stack.enter_context(scratch_table(spark, "records", parsed.schema))
                .append(parsed)
                .read()
            )
        else:
            records = stage_to_parquet(parsed, "records")
        extracted = cleaning.drop_undated(records)
        if extracted.isEmpty():
            files.require_files()
            raise ValueError("No quote could be extracted from any file")

        version_dir = stack.enter_context(VersionedOutput(spark, output).draft())
        quotes = (
            write_parquet(cleaning.clean_quotes(extracted), f"{version_dir}/quotes")
            if validate
            else extracted
        )
        builders = {
            "manifest": lambda: archive.build_ingest_manifest(files, extracted),
            "date_losses": lambda: date_losses(records),
            "cleaning_audit": lambda: cleaning.audit_cleaning_from_counts(
                extracted, quotes, validate
            ),
        }
        if profile:
            builders["failed_files"] = lambda: diagnose_failures(files, extracted)
        reports = write_reports(
            spark,
            version_dir,
            builders,
            export=lambda: write_consolidated_csv(quotes, version_dir),
        )
        if profile:
            reports |= write_reports(
                spark, version_dir, _quality_reports(quotes, reports["manifest"])
            )
    return JobResult(version_dir, quotes, reports)


def ingest_delimited(files: FileSet, output: str) -> JobResult:
    """Ingest only the CSV files: write their typed ``records`` and return the dated ones with their source position.

    The ``date_losses`` report counts the records dropped for an invalid date.
    """
    parsed = parse_typed_records(files)
    with VersionedOutput(parsed.sparkSession, output).draft() as version_dir:
        records = write_parquet(parsed, f"{version_dir}/records")
        reports = write_reports(
            parsed.sparkSession,
            version_dir,
            {"date_losses": lambda: date_losses(records)},
        )
    return JobResult(version_dir, cleaning.drop_undated(records), reports)


def _quality_reports(quotes: DataFrame, manifest: DataFrame) -> ReportBuilders:
    metrics = quotes.agg(
        *quality.overview_aggregates(), *quality.close_quality_aggregates()
    ).withColumnRenamed("n_rows", "final_rows")
    return {
        "summary": lambda: attach_scalars(
            archive.summarize_ingestion(manifest), metrics
        ),
        "year_distribution": lambda: quality.year_distribution(quotes),
        "missing_values": lambda: quality.profile_nulls(quotes.select(*CLOSE_COLUMNS)),
        "top_names": lambda: top_by_row_count(quotes, "valeur"),
        "preview": lambda: quality.preview_rows(quotes),
    }
