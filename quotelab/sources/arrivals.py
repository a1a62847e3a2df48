"""Streaming discovery of new files in a directory tree."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelab.functions.paths import is_quotation_file, to_relative_path
from quotelab.sources.file_sets import RECURSIVE_READ_OPTIONS
from quotelab.sources.filesystem import (
    Folder,
    list_indexed_files,
    escape_glob,
    raw_reader,
)
from quotelab.sources.tables import file_stream_options


def stream_arrivals(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a stream that emits the ``uri`` of each new file in a single micro-batch, without opening any file."""
    Folder.existing(spark, root)
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(
            **RECURSIVE_READ_OPTIONS,
            **file_stream_options(spark, files_per_batch),
            ignoreMissingFiles="true"
        )
        .load(escape_glob(root))
        .select(col("_metadata.file_path").alias("uri"))
    )


def get_batch_paths(batch_df: DataFrame, root: str) -> DataFrame:
    """Return the ``path`` of each quotation file in a :func:`stream_arrivals` micro-batch. Empty files have no row."""
    return _to_quotation_paths(batch_df, root)


def list_empty_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``path`` of each quotation file under ``root`` that is listed but yields no row. No file is opened."""
    scan = (
        raw_reader(spark).options(**RECURSIVE_READ_OPTIONS).load([root], "binaryFile")
    )
    non_empty_paths = _to_quotation_paths(scan.select("_metadata.file_path"), root)
    return _to_quotation_paths(list_indexed_files(scan), root).join(
        non_empty_paths, "path", "left_anti"
    )


def _to_quotation_paths(uris: DataFrame, root: str) -> DataFrame:
    path = to_relative_path(
        col("uri"), Folder(uris.sparkSession, root).absolute_path()
    ).alias("path")
    return uris.toDF("uri").select(path).filter(is_quotation_file(col("path")))
