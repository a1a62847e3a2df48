"""Yearly and overall closing-price analyses of a consolidated table.

Both read their input once, compute the price frequencies once, and derive every distribution report from them.
The year is a grouping key, so there is one job per report rather than one per report and year.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from quotelab.operators import distributions, outliers, rankings, statistics
from quotelab.operators.closes import (
    fill_all,
    fill_close,
    overall_closes,
    select_closes,
    with_session_dates,
    with_year,
    yearly_closes,
)
from quotelab.operators.frequencies import Frequencies, count_values
from quotelab.operators.quality import build_null_fill_report, list_distinct_years
from quotelab.plans.reports import JobResult, ReportBuilders, write_reports
from quotelab.scaling.workspace import scratch_table
from quotelab.sources.csv_exports import read_csv, write_csv
from quotelab.sources.editions import VersionedOutput

TOP_CODES_LIMIT = 20


def analyse_years(rows: DataFrame, output: str) -> JobResult:
    """Export the dated, zero-filled closes and write the yearly comparison reports."""
    return _run_analysis(rows, output, fill_all, yearly_closes, _yearly_reports)


def analyse_overall(rows: DataFrame, output: str) -> JobResult:
    """Export the zero-filled closes, including undated ones, and write the overall reports."""
    return _run_analysis(rows, output, fill_close, overall_closes, _overall_reports)


def _run_analysis(
    rows: DataFrame,
    output: str,
    fill_nulls: Callable[[DataFrame], DataFrame],
    prepare_closes: Callable[[DataFrame], DataFrame],
    get_report_builders: Callable[[DataFrame], ReportBuilders],
) -> JobResult:
    """Stage the closes, then publish the CSV export and the reports.

    Missing values are counted just before and after ``fill_nulls``. Unparseable session dates are counted separately.
    """
    spark = rows.sparkSession
    parsed = with_session_dates(
        select_closes(rows).withColumn("written", col("seance"))
    )
    with scratch_table(spark, "closes", parsed.schema) as scratch, VersionedOutput(
        spark, output
    ).draft() as output_dir:
        staged = scratch.append(parsed).read()
        closes = prepare_closes(staged)
        unfilled = select_closes(staged.withColumn("seance", col("written")))
        csv_path = f"{output_dir}/closes_csv"
        builders = get_report_builders(closes) | {
            "shape": lambda: staged.agg(
                count("*").alias("n_rows"), lit(len(rows.columns)).alias("n_columns")
            ),
            "missing_values": lambda: build_null_fill_report(
                unfilled, fill_nulls(unfilled)
            ),
            "unreadable_dates": lambda: staged.agg(
                (count("written") - count("seance")).alias("n_rows")
            ),
        }
        reports = write_reports(
            spark, output_dir, builders, export=lambda: write_csv(closes, csv_path)
        )
    return JobResult(output_dir, read_csv(spark, csv_path, closes.schema), reports)


def _yearly_reports(closes: DataFrame) -> ReportBuilders:
    price_freqs = count_values(closes, "cloture", ["annee"]).summarised()
    return _distribution_reports(closes, price_freqs) | {
        "description": lambda: statistics.describe_columns(
            closes, "cloture", "annee", "seance"
        ),
        "yearly_stats": lambda: statistics.compute_yearly_close_stats(
            closes, price_freqs
        ),
        "top_codes": lambda: rankings.top_codes_per_year(
            rankings.compute_mean_closes(closes, "annee", "code")
        ),
        "monthly_means": lambda: statistics.compute_monthly_mean_trend(closes),
        "yearly_means": lambda: statistics.compute_yearly_mean_trend(closes),
        "frequent_codes": lambda: rankings.top_by_row_count(
            closes, "code", TOP_CODES_LIMIT
        ),
        "years": lambda: list_distinct_years(closes),
    }


def _overall_reports(closes: DataFrame) -> ReportBuilders:
    price_freqs = count_values(closes, "cloture").summarised()
    return _distribution_reports(closes, price_freqs) | {
        "description": lambda: statistics.describe(price_freqs),
        "top_codes": lambda: rankings.top_by_mean_close(closes, "code"),
        "top_names": lambda: rankings.top_by_mean_close(closes, "valeur"),
        "yearly_means": lambda: statistics.compute_yearly_mean_trend(with_year(closes)),
    }


def _distribution_reports(
    closes: DataFrame, price_freqs: Frequencies
) -> ReportBuilders:
    return {
        "density": lambda: distributions.compute_density_curve(price_freqs),
        "histogram": lambda: distributions.compute_histogram(price_freqs),
        "box": lambda: outliers.compute_box_stats(price_freqs),
        "outliers": lambda: outliers.filter_outside_fences(
            closes, "cloture", outliers.compute_fences(price_freqs), price_freqs.by
        ),
    }
