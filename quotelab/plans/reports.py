"""Job result type and concurrent report writing."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from quotelab.sources.tables import write_parquet

MAX_CONCURRENT_WRITES = 6

Reports = dict[str, DataFrame]
ReportBuilders = dict[str, Callable[[], DataFrame]]


@dataclass(frozen=True)
class JobResult:
    """Result of a completed job: its versioned output ``folder``, main table and reports, all read from storage."""

    folder: str
    rows: DataFrame
    reports: Reports


def write_reports(
    spark: SparkSession,
    folder: str,
    builders: ReportBuilders,
    export: Callable[[], None] = lambda: None,
) -> Reports:
    """Write each report as Parquet to ``<folder>/reports/<name>``, while ``export`` writes the job's main output.

    The final stages of a report are too small to saturate a cluster, so reports are submitted concurrently.
    """

    def write_report(name: str) -> DataFrame:
        return write_parquet(builders[name](), f"{folder}/reports/{name}")

    with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
        export_future = pool.submit(inheritable_thread_target(spark)(export))
        report_futures = {
            name: pool.submit(inheritable_thread_target(spark)(write_report), name)
            for name in builders
        }
    export_future.result()
    return {name: future.result() for name, future in report_futures.items()}
