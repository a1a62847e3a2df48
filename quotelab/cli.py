"""Command-line interface with one subcommand per job."""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from quotelab import schema
from quotelab.operators.archive import extract_quotes
from quotelab.operators.cleaning import nullify_non_finite
from quotelab.operators.failures import diagnose_failures
from quotelab.operators.text_reports import find_rejected_report_lines
from quotelab.plans.analysis import analyse_overall, analyse_years
from quotelab.plans.consolidation import consolidate
from quotelab.plans.history import QuoteHistory
from quotelab.plans.incremental import IncrementalConsolidation
from quotelab.plans.loose_merge import merge_loose
from quotelab.plans.reports import JobResult, Reports
from quotelab.plans.restatement import restate
from quotelab.queries.catalog import get_all_queries
from quotelab.session import build_session
from quotelab.sources.conventions import ENCODINGS, IngestConfig
from quotelab.sources.csv_exports import read_consolidated_csv
from quotelab.sources.file_sets import FolderFiles
from quotelab.sources.revisable import PERIOD_DIVISORS
from quotelab.sources.tables import (
    publish_table,
    read_by_year,
    read_parquet,
    stream_parquet,
    write_by_year,
)
from quotelab.streaming import figures, quotes
from quotelab.streaming.archive import ingest_folder
from quotelab.streaming.runner import StreamTarget

FEED_JOBS = {
    "clean-quotes": quotes.append_clean_quotes,
    "newest-quotes": quotes.upsert_quotes,
    "latest-closes": quotes.track_latest_closes,
    "yearly-stats": figures.track_yearly_close_stats,
    "monthly-means": figures.track_corrected_monthly_means,
    "top-codes": figures.track_top_codes,
    "quality": figures.track_feed_quality,
}

Command = Callable[[SparkSession, argparse.Namespace], Reports]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show the first rows of its results, and return the exit status."""
    options = _build_parser().parse_args(argv)
    spark = build_session(options.master)
    try:
        results = options.run(spark, options)
    except (FileNotFoundError, ValueError, AnalysisException) as error:
        print(f"quotelab: {error}", file=sys.stderr)
        return 1
    for name, df in results.items():
        print(name)
        df.show(options.show, truncate=60)
    return 0


def _summarize_result(result: JobResult) -> Reports:
    print(f"Written to {result.folder}")
    return {
        name: report.orderBy(*report.columns) for name, report in result.reports.items()
    }


def _build_conventions(options: argparse.Namespace) -> IngestConfig:
    return IngestConfig(options.encoding, options.pivot, options.decimal_comma)


def _files(spark: SparkSession, options: argparse.Namespace) -> FolderFiles:
    return FolderFiles(spark, options.input, _build_conventions(options))


def _consolidate(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Consolidate a directory tree of text reports and CSV files into one sorted table and report on data quality."""
    return _summarize_result(
        consolidate(
            _files(spark, options), options.output, options.validate, profile=True
        )
    )


def _restate(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Consolidate a directory tree with the given settings and log how the result differs from the default settings."""
    return _summarize_result(restate(_files(spark, options), options.output))


def _diagnose_failed_files(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Write a table of the input files that yield no quotes, with the failure reason for each."""
    files = _files(spark, options)
    failures_df = publish_table(
        diagnose_failures(files, extract_quotes(files)), options.output
    )
    return {"failed files": failures_df.orderBy("path")}


def _consolidate_incremental(
    spark: SparkSession, options: argparse.Namespace
) -> Reports:
    """Incrementally ingest the files in a directory tree that previous runs have not processed."""
    consolidation = IncrementalConsolidation(spark, options.output)
    print(
        f"{consolidation.take_in(_files(spark, options), options.retry_failed)} new files"
    )
    return {
        "ledger": consolidation.ledger().orderBy("run", "path", ascending=[False, True])
    }


def _quarantine(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Write a table of the text report lines that yield no quote, with the rejection reason for each."""
    rejected_df = publish_table(
        find_rejected_report_lines(_files(spark, options)), options.output
    )
    return {
        "rejected lines": rejected_df.groupBy("layout", "reason")
        .count()
        .orderBy("layout", "reason")
    }


def _write_partitioned_by_year(
    spark: SparkSession, options: argparse.Namespace
) -> Reports:
    """Write a Parquet table of quotes partitioned by year."""
    write_by_year(
        nullify_non_finite(read_parquet(spark, options.input, schema.QUOTE_SCHEMA)),
        options.output,
    )
    return {
        "years": read_by_year(spark, options.output)
        .groupBy("annee")
        .count()
        .orderBy("annee")
    }


def _analyse_years(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Analyse the closing prices in a consolidated CSV by year."""
    df = read_consolidated_csv(spark, options.input, options.line_breaks)
    return _summarize_result(analyse_years(df, options.output))


def _analyse_overall(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Analyse the closing prices in a consolidated CSV across all years."""
    df = read_consolidated_csv(spark, options.input, options.line_breaks)
    return _summarize_result(analyse_overall(df, options.output))


def _merge_all_columns(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Merge a directory tree of delimited files, keeping every column."""
    return _summarize_result(merge_loose(_files(spark, options), options.output))


def _upsert(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Upsert a Parquet table of deliveries into the quote history."""
    history = QuoteHistory(spark, options.output, options.period)
    if options.start_from:
        history.load(read_parquet(spark, options.start_from, schema.QUOTE_SCHEMA))
    history.upsert(read_parquet(spark, options.input, schema.DELIVERY_SCHEMA))
    return {"history": history.read()}


def _stream_files(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Ingest quotes from files as they arrive in a directory tree."""
    target = StreamTarget(options.output, options.interval)
    job = ingest_folder(
        spark,
        options.input,
        target,
        options.files_per_batch,
        _build_conventions(options),
    )
    return {"quotes": job.finish()}


def _stream_feed(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Update a table from Parquet delivery files as they arrive in a directory."""
    deliveries_df = stream_parquet(
        spark, options.input, schema.DELIVERY_SCHEMA, options.files_per_batch
    )
    target = StreamTarget(options.output, options.interval)
    if options.alerts_against:
        history_df = read_parquet(spark, options.alerts_against, schema.QUOTE_SCHEMA)
        return {
            "alerts": quotes.raise_outlier_alerts(
                deliveries_df, history_df, target
            ).finish()
        }
    return {options.keep: FEED_JOBS[options.keep](deliveries_df, target).finish()}


def _run_query(spark: SparkSession, options: argparse.Namespace) -> Reports:
    """Run a predefined query on a data directory."""
    result_df = get_all_queries()[options.name](spark, options.data_dir)
    return {
        options.name: (
            publish_table(result_df, options.output) if options.output else result_df
        )
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotelab", description="Consolidate and profile stock quotations."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to show of each result",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, paths: Sequence[str] = ("input", "output")
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler, **asdict(IngestConfig()))
        for path in paths:
            command_parser.add_argument(path)
        return command_parser

    def add_ingest_command(
        name: str, handler: Command, reads_measures: bool = True
    ) -> argparse.ArgumentParser:
        command_parser = add_command(name, handler)
        command_parser.add_argument(
            "--pivot",
            type=int,
            help="the last two-digit year that means 20xx; %(default)s by default",
        )
        if reads_measures:
            command_parser.add_argument(
                "--encoding",
                choices=ENCODINGS,
                help="of text reports that are not valid UTF-8",
            )
            command_parser.add_argument(
                "--decimal-comma",
                action="store_true",
                help="read 7,9 in CSV files as 7.9",
            )
        return command_parser

    boolean_flag = {"action": argparse.BooleanOptionalAction}
    subparser = add_ingest_command("consolidate", _consolidate)
    subparser.add_argument(
        "--validate",
        **boolean_flag,
        default=True,
        help="drop incomplete and repeated quotes, and trim",
    )
    subparser = add_ingest_command("consolidate-new", _consolidate_incremental)
    subparser.add_argument(
        "--retry-failed",
        action="store_true",
        help="also read again the files that gave no quote",
    )
    add_ingest_command("restate", _restate)
    add_ingest_command("explain-failures", _diagnose_failed_files)
    add_ingest_command("quarantine", _quarantine)
    add_command("store-by-year", _write_partitioned_by_year)
    for subparser in (
        add_command("analyse-years", _analyse_years),
        add_command("analyse-overall", _analyse_overall),
    ):
        subparser.add_argument(
            "--line-breaks",
            **boolean_flag,
            help="whether cells hold line breaks; saves searching for them",
        )
    add_ingest_command("merge-loose", _merge_all_columns, reads_measures=False)

    subparser = add_command("upsert", _upsert)
    subparser.add_argument(
        "--start-from",
        metavar="QUOTES",
        help="first replace the history by this Parquet table",
    )
    subparser.add_argument(
        "--period",
        choices=PERIOD_DIVISORS,
        default="year",
        help="the unit in which the history is rewritten",
    )

    files_parser = add_ingest_command("watch-files", _stream_files)
    feed_parser = add_command("watch-feed", _stream_feed)
    for subparser in (files_parser, feed_parser):
        subparser.add_argument(
            "--interval", help="keep running, with a batch every '1 minute' or so"
        )
        subparser.add_argument("--files-per-batch", type=int, metavar="FILES")
    output_group = feed_parser.add_mutually_exclusive_group(required=True)
    output_group.add_argument(
        "--keep", choices=FEED_JOBS, help="the table to keep current"
    )
    output_group.add_argument(
        "--alerts-against",
        metavar="QUOTES",
        help="raise outlier alerts against this Parquet table",
    )

    subparser = add_command("query", _run_query, paths=())
    subparser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="one of %(choices)s"
    )
    subparser.add_argument("data_dir")
    subparser.add_argument("--output", help="store the result there as Parquet")
    return parser
