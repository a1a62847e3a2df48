"""Merge delimited files with schema drift into a single table, preserving all columns."""

from pyspark.sql.functions import col, collect_set, count, sort_array

from quotelab.operators import loose_files
from quotelab.plans.reports import JobResult, write_reports
from quotelab.scaling.workspace import scratch_table, stage_to_parquet
from quotelab.sources.csv_exports import write_csv
from quotelab.sources.editions import VersionedOutput
from quotelab.sources.file_sets import FileSet


def merge_loose(files: FileSet, output: str) -> JobResult:
    """Write ``merged_csv`` sorted by date, with missing dates filled within each file and one column per header.

    The ``files`` report shows which files were skipped and why; ``summary`` contains the row count and years.
    Each file is read and parsed once.
    """
    records = loose_files.parse_files(files)
    spark = records.sparkSession
    with scratch_table(spark, "parsed", records.schema) as scratch:
        parsed = scratch.append(records).read()
        file_headers = stage_to_parquet(
            loose_files.detect_key_columns(files, parsed), "headers"
        )
        if file_headers.filter(col("status") == loose_files.STATUS_OK).isEmpty():
            raise ValueError("No file has both a date and a name column")
        merged = stage_to_parquet(
            loose_files.merge_records(parsed, files.conventions.pivot), "records"
        )

    wide_df = loose_files.to_wide_table(
        merged, loose_files.list_extra_columns(file_headers)
    )
    summary = merged.agg(
        count("*").alias("n_rows"), sort_array(collect_set("annee")).alias("years")
    )
    with VersionedOutput(spark, output).draft() as version_dir:
        builders = {
            "files": lambda: file_headers.drop("headers"),
            "summary": lambda: summary,
        }
        reports = write_reports(
            spark,
            version_dir,
            builders,
            export=lambda: write_csv(wide_df, f"{version_dir}/merged_csv"),
        )
    return JobResult(version_dir, loose_files.to_narrow_table(merged), reports)
