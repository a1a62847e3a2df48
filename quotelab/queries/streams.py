"""Queries that run a streaming job until all available input is processed, then return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from quotelab.queries import inputs
from quotelab.scaling.workspace import new_work_dir
from quotelab.sources.tables import stream_table
from quotelab.streaming import archive, figures, quotes
from quotelab.streaming.runner import StreamTarget


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files of all three formats as they arrive, writing each file's quotes exactly once."""
    file_stream = stream_table(spark, data_dir, "archive_files")
    return archive.ingest_packed_files(file_stream, _create_target(spark)).finish()


def stream_clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate streaming deliveries, with no time limit on duplicate detection."""
    return quotes.append_clean_quotes(
        _stream_deliveries(spark, data_dir), _create_target(spark)
    ).finish()


def stream_upsert_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest quote for each (session, code) key as corrections arrive."""
    return quotes.upsert_quotes(
        _stream_deliveries(spark, data_dir), _create_target(spark)
    ).finish()


def stream_latest_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each security's latest close and previous session's close."""
    return quotes.track_latest_closes(
        _stream_deliveries(spark, data_dir), _create_target(spark)
    ).finish()


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an incoming close is outside its security's historical IQR fences."""
    history = inputs.quotes(spark, data_dir)
    return quotes.raise_outlier_alerts(
        _stream_deliveries(spark, data_dir), history, _create_target(spark)
    ).finish()


def stream_yearly_close_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each year's close statistics as quotes arrive."""
    return figures.track_yearly_close_stats(
        _stream_deliveries(spark, data_dir), _create_target(spark)
    ).finish()


def stream_corrected_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly mean close as quotes arrive, retracting values superseded by corrections."""
    return figures.track_corrected_monthly_means(
        _stream_deliveries(spark, data_dir), _create_target(spark)
    ).finish()


def stream_top_codes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each year's top ten codes by mean close as quotes arrive."""
    return figures.track_top_codes(
        _stream_deliveries(spark, data_dir), _create_target(spark)
    ).finish()


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor feed quality per arrival date: late, undated and incomplete deliveries, and zero or missing closes."""
    return figures.track_feed_quality(
        _stream_deliveries(spark, data_dir), _create_target(spark)
    ).finish()


def _stream_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "quote_feed")


def _create_target(spark: SparkSession) -> StreamTarget:
    return StreamTarget(new_work_dir(spark, "stream"))
