"""Input loaders shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from quotelab.operators.closes import overall_closes, yearly_closes
from quotelab.sources.file_sets import PackedFiles
from quotelab.sources.tables import read_table


def load_archive(spark: SparkSession, data_dir: str) -> PackedFiles:
    """Load the raw input files for consolidation."""
    return PackedFiles(read_table(spark, data_dir, "archive_files"))


def load_loose_archive(spark: SparkSession, data_dir: str) -> PackedFiles:
    """Load the raw input files for the loose merge, which tolerates schema drift."""
    return PackedFiles(read_table(spark, data_dir, "loose_files"))


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracted, uncleaned quotes."""
    return read_table(spark, data_dir, "daily_quotes")


def load_all_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the closes of all quotes, filling missing closes with zero."""
    return overall_closes(quotes(spark, data_dir))


def load_dated_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the closes of dated quotes with their year, filling missing values with zero."""
    return yearly_closes(quotes(spark, data_dir))
