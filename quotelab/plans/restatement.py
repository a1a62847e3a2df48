"""Reprocess an archive with a different ingest config and report the resulting changes."""

from pyspark.sql.functions import col, count_if, lit

from quotelab.operators.archive import extract_quotes
from quotelab.operators.cleaning import clean_quotes
from quotelab.plans.reports import JobResult, write_reports
from quotelab.schema import QUOTE_COLUMNS
from quotelab.sources.conventions import IngestConfig
from quotelab.sources.csv_exports import write_consolidated_csv
from quotelab.sources.editions import VersionedOutput
from quotelab.sources.file_sets import FileSet
from quotelab.sources.tables import write_parquet


def restate(
    files: FileSet, output: str, baseline_config: IngestConfig = IngestConfig()
) -> JobResult:
    """Consolidate the files with their own ingest config and diff the result against ``baseline_config``.

    Writes ``quotes`` and ``quotes_csv`` like a regular consolidation. Returns each distinct quote from either result
    with its row counts ``n_before`` and ``n_after``. The ``changes`` report lists the quotes whose counts differ.
    """
    files.require_files()
    before, restated = (
        clean_quotes(extract_quotes(file_set))
        for file_set in (files.read_by(baseline_config), files)
    )
    spark = restated.sparkSession
    with VersionedOutput(spark, output).draft() as version_dir:
        after = write_parquet(restated, f"{version_dir}/quotes")
        combined = before.withColumn("is_after", lit(False)).union(
            after.withColumn("is_after", lit(True))
        )
        count_exprs = (
            count_if(~col("is_after")).alias("n_before"),
            count_if("is_after").alias("n_after"),
        )
        comparison = write_parquet(
            combined.groupBy(*QUOTE_COLUMNS).agg(*count_exprs),
            f"{version_dir}/comparison",
        )
        builders = {
            "changes": lambda: comparison.filter(col("n_before") != col("n_after"))
        }
        reports = write_reports(
            spark,
            version_dir,
            builders,
            export=lambda: write_consolidated_csv(after, version_dir),
        )
    return JobResult(version_dir, comparison, reports)
