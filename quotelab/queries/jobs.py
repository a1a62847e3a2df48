"""Queries that run a batch job end to end, write its output and reports, and return its main table."""

from pyspark.sql import DataFrame, SparkSession

from quotelab.functions.text import LATIN1
from quotelab.operators import statistics
from quotelab.operators.cleaning import nullify_non_finite
from quotelab.operators.closes import yearly_closes
from quotelab.plans.analysis import analyse_overall, analyse_years
from quotelab.plans.consolidation import consolidate
from quotelab.plans.history import QuoteHistory
from quotelab.plans.incremental import IncrementalConsolidation
from quotelab.plans.loose_merge import merge_loose
from quotelab.plans.restatement import restate
from quotelab.queries import inputs
from quotelab.scaling.workspace import new_work_dir
from quotelab.sources.conventions import IngestConfig
from quotelab.sources.csv_exports import export_quotes, read_consolidated_csv
from quotelab.sources.file_sets import PackedFiles
from quotelab.sources.tables import read_by_year, read_table, write_by_year

FIRST_RUN_CUTOFF = "2020-01-01T00:00:00Z"
RESTATED_CONVENTIONS = IngestConfig(encoding=LATIN1, pivot=49, decimal_comma=True)


def consolidate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate text reports and delimited files into a single cleaned quotes table."""
    return consolidate(
        inputs.load_archive(spark, data_dir), new_work_dir(spark, "consolidation")
    ).rows


def stack_archive_unvalidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate without validation, keeping every extracted quote and its source path."""
    output = new_work_dir(spark, "consolidation")
    return consolidate(
        inputs.load_archive(spark, data_dir), output, validate=False
    ).rows


def consolidation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the archive, write its quality reports and return the processing summary."""
    result = consolidate(
        inputs.load_archive(spark, data_dir),
        new_work_dir(spark, "consolidation"),
        profile=True,
    )
    return result.reports["summary"]


def archive_to_yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the raw files to CSV, then compute yearly close statistics from that CSV."""
    output = new_work_dir(spark, "consolidation")
    consolidate(inputs.load_archive(spark, data_dir), output)
    stats = statistics.compute_yearly_close_stats(
        yearly_closes(read_consolidated_csv(spark, output))
    )
    return stats.select("annee", "n_rows", "n_codes", stats.colRegex("`.*_close`"))


def consolidate_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the consolidated table in two incremental runs: files modified before 2020, then the rest."""
    files = read_table(spark, data_dir, "archive_files")
    table = IncrementalConsolidation(spark, new_work_dir(spark, "incremental"))
    table.take_in(PackedFiles(files.filter(files["modified_at"] < FIRST_RUN_CUTOFF)))
    table.take_in(PackedFiles(files))
    return table.quotes()


def restate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess with Latin-1, two-digit years up to 2049 and decimal commas, and count each quote before and after."""
    return restate(
        inputs.load_archive(spark, data_dir).read_by(RESTATED_CONVENTIONS),
        new_work_dir(spark, "restatement"),
    ).rows


def yearly_close_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yearly reports and return the exported dated, zero-filled closes."""
    return analyse_years(
        read_table(spark, data_dir, "combined_rows"), new_work_dir(spark, "analysis")
    ).rows


def overall_close_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the overall reports and return the exported zero-filled closes."""
    return analyse_overall(
        read_table(spark, data_dir, "combined_rows"), new_work_dir(spark, "analysis")
    ).rows


def merge_loose_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge files with schema drift, preserving all columns and filling missing dates within each file."""
    return merge_loose(
        inputs.load_loose_archive(spark, data_dir), new_work_dir(spark, "merge")
    ).rows


def upsert_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history table, upsert the deliveries and return the result with each row's outcome."""
    history = QuoteHistory(spark, new_work_dir(spark, "history"))
    history.load(inputs.quotes(spark, data_dir))
    history.upsert(read_table(spark, data_dir, "quote_feed"))
    return history.read()


def store_quotes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quotes partitioned by year and read them back."""
    path = new_work_dir(spark, "years")
    write_by_year(nullify_non_finite(inputs.quotes(spark, data_dir)), path)
    return read_by_year(spark, path)


def export_sorted_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quotes as the consolidated CSV, sorted by session and name, and read it back."""
    path = new_work_dir(spark, "export")
    export_quotes(inputs.quotes(spark, data_dir), path)
    return read_consolidated_csv(spark, path)
