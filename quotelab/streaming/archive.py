"""Streaming ingestion of quote files."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, LongType, StringType

from quotelab.operators.archive import OUTCOME_TYPES, extract_quotes, get_file_outcomes
from quotelab.scaling.workspace import materialize, scratch_table
from quotelab.schema import QUOTE_TYPES, build_schema
from quotelab.sources.arrivals import list_empty_files, get_batch_paths, stream_arrivals
from quotelab.sources.conventions import IngestConfig
from quotelab.sources.file_sets import FileSet, PackedFiles, iter_file_batches
from quotelab.sources.revisable import RevisableTable, partition_by_value
from quotelab.streaming.runner import StreamJob, StreamTarget

QUOTES_TABLE = "extracted_quotes"


def ingest_folder(
    spark: SparkSession,
    root: str,
    target: StreamTarget,
    files_per_batch: int | None = None,
    config: IngestConfig = IngestConfig(),
) -> StreamJob:
    """Ingest raw quotes from files arriving in a directory tree, and record each file's outcome.

    The stream contains only file paths, so very large files can still be read in splits. It emits no rows for empty
    files, so each batch also lists the tree and records any empty files that have no outcome yet.
    """

    def open_files(batch_df: DataFrame) -> Iterable[FileSet]:
        return iter_file_batches(root, get_batch_paths(batch_df, root), config)

    stream_df = stream_arrivals(spark, root, files_per_batch)
    return _start_ingest_stream(
        stream_df, target, open_files, config, lambda: list_empty_files(spark, root)
    )


def ingest_packed_files(
    stream_df: DataFrame, target: StreamTarget, config: IngestConfig = IngestConfig()
) -> StreamJob:
    """Ingest raw quotes from a stream of ``path`` and ``content`` rows, and record each file's outcome."""
    files_df = stream_df.select("path", "content")
    return _start_ingest_stream(
        files_df, target, lambda batch_df: [PackedFiles(batch_df, config)], config
    )


def read_ingested_files(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Return the files ingested so far, including those that produced no quotes."""
    return _batch_partitioned_table(spark, target, "files", OUTCOME_TYPES).read()


def _start_ingest_stream(
    stream_df: DataFrame,
    target: StreamTarget,
    open_files: Callable[[DataFrame], Iterable[FileSet]],
    config: IngestConfig,
    list_empty: Callable[[], DataFrame] | None = None,
) -> StreamJob:
    """Each batch owns one part of both tables, so repeating a batch replaces its rows instead of adding them."""
    spark = stream_df.sparkSession
    quotes_table = _batch_partitioned_table(
        spark, target, QUOTES_TABLE, {"path": StringType(), **QUOTE_TYPES}
    )
    outcomes_table = _batch_partitioned_table(spark, target, "files", OUTCOME_TYPES)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_columns = {"batch": lit(batch_id).cast("long")}
        with scratch_table(
            spark, "arrivals", build_schema(path=StringType())
        ) as listing:
            with quotes_table.new_part(batch_id) as partition:
                for file_set in open_files(batch_df):
                    listing.append(file_set.listing())
                    partition.append(
                        extract_quotes(file_set).withColumns(batch_columns)
                    )
            if list_empty and (empty_files := materialize(list_empty())).n_rows:
                ingested_df = (
                    outcomes_table.read()
                    .filter(col("batch") != batch_id)
                    .select("path")
                )
                listing.append(
                    empty_files.table.join(
                        ingested_df.union(listing.read()), "path", "left_anti"
                    )
                )
            outcomes_table.replace_part(
                batch_id,
                get_file_outcomes(listing.read(), partition.read(), config).withColumns(
                    batch_columns
                ),
            )

    return target.revise(
        stream_df, QUOTES_TABLE, ingest_batch, lambda: quotes_table.read().drop("batch")
    )


def _batch_partitioned_table(
    spark: SparkSession,
    target: StreamTarget,
    name: str,
    column_types: dict[str, DataType],
) -> RevisableTable:
    return RevisableTable(
        spark,
        target.table(name),
        build_schema(**column_types, batch=LongType()),
        partition_by_value("batch"),
    )
