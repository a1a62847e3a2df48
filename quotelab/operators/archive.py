"""Archive-level ingestion: detect file formats, extract quotes from all files and report per-file statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import LongType, StringType

from quotelab.functions.paths import (
    CSV,
    DELIMITED,
    REVISED,
    TXT,
    detect_file_format,
    file_name,
    has_suffix,
    extract_path_year,
)
from quotelab.operators.cleaning import drop_undated
from quotelab.operators.delimited_files import parse_typed_records
from quotelab.operators.text_reports import report_quotes
from quotelab.scaling.cumulative import with_cumulative_sums
from quotelab.scaling.workspace import materialize
from quotelab.schema import QUOTE_COLUMNS
from quotelab.sources.conventions import IngestConfig
from quotelab.sources.file_sets import FileSet

NO_DATA_MESSAGE = "No data extracted"

OUTCOME_TYPES = {
    "path": StringType(),
    "file_name": StringType(),
    "file_type": StringType(),
    "n_rows": LongType(),
    "failure": StringType(),
}


def classify_files(
    listing: DataFrame, config: IngestConfig = IngestConfig()
) -> DataFrame:
    """Return each ``path`` with its file name, year and detected file format."""
    path = col("path")
    return listing.select(
        "path",
        file_name(path).alias("file_name"),
        extract_path_year(path, config.pivot).alias("path_year"),
        detect_file_format(path, config.pivot).alias("file_format"),
    )


def extract_records(files: FileSet) -> DataFrame:
    """Extract the quotes from all files with their ``path``, including CSV records without a parseable date."""
    return report_quotes(files).unionByName(parse_typed_records(files).drop("row_no"))


def extract_quotes(files: FileSet) -> DataFrame:
    """Return the uncleaned union of the dated quotes from all files, with their ``path``."""
    return drop_undated(extract_records(files))


def get_file_outcomes(
    listing: DataFrame, quotes: DataFrame, config: IngestConfig
) -> DataFrame:
    """Return each listed file's format label and quote count, with a ``failure`` message if it has no quotes."""
    year = coalesce(col("path_year").cast("string"), lit("Unknown"))
    label = (
        when(col("file_format") == DELIMITED, "CSV")
        .when(
            col("file_format") == REVISED,
            format_string("TXT_2018_2021 (Year: %s)", year),
        )
        .otherwise(format_string("TXT_OLD (Year: %s)", year))
    )
    return (
        classify_files(listing, config)
        .join(quotes.groupBy("path").count(), "path", "left")
        .select(
            "path",
            "file_name",
            label.alias("file_type"),
            zeroifnull("count").alias("n_rows"),
            when(col("count").isNull(), NO_DATA_MESSAGE).alias("failure"),
        )
    )


def build_ingest_manifest(files: FileSet, quotes: DataFrame) -> DataFrame:
    """Return the outcome of every file, with a running total of quotes ordered by path."""
    outcomes = materialize(
        get_file_outcomes(files.listing(), quotes, files.conventions)
    )
    return with_cumulative_sums(outcomes, [], ["path"], rows=col("n_rows")).drop(
        "total_rows"
    )


def summarize_ingestion(outcomes: DataFrame) -> DataFrame:
    """Return one row with file counts by extension and by status, and the total number of extracted quotes."""
    return outcomes.agg(
        *(
            count_if(has_suffix(col("path"), [suffix])).alias(f"{suffix}_files")
            for suffix in (TXT, CSV)
        ),
        count_if(col("failure").isNull()).alias("processed_files"),
        count("failure").alias("failed_files"),
        zeroifnull(F.sum("n_rows")).alias("extracted_rows"),
    )


def compute_file_overlap(quotes: DataFrame) -> DataFrame:
    """Count each file's distinct quotes, those shared with other files, and those not found in an earlier path.

    Files are never compared pairwise. Each quote is attributed to the first path that contains it, and the shared
    count is a file's total minus its exclusive quotes. This avoids a skewed join on heavily duplicated quotes.
    """
    distinct_quotes = quotes.select("path", *QUOTE_COLUMNS).distinct()
    first_seen_counts = (
        distinct_quotes.groupBy(*QUOTE_COLUMNS)
        .agg(F.min("path").alias("path"), count("*").alias("n_files"))
        .groupBy("path")
        .agg(
            count("*").alias("n_first"), count_if(col("n_files") == 1).alias("n_alone")
        )
    )
    return (
        distinct_quotes.groupBy("path")
        .agg(count("*").alias("n_quotes"))
        .join(first_seen_counts, "path", "left")
        .select(
            "path",
            "n_quotes",
            (col("n_quotes") - zeroifnull("n_alone")).alias("n_shared"),
            zeroifnull("n_first").alias("n_first"),
            col("n_first").isNull().alias("redundant"),
        )
    )
