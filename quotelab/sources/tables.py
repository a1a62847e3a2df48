"""Parquet readers and writers for input tables, job outputs and the year-partitioned quote store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructType

from quotelab import schema
from quotelab.sources.editions import VersionedOutput
from quotelab.sources.filesystem import Folder, escape_glob

BATCH_BYTES_PER_CORE = 256 * 2**20

# Schemas of the tables in a data directory. Each table is a Parquet file or directory named <name>.parquet.
TABLE_SCHEMAS = {
    "daily_quotes": schema.QUOTE_SCHEMA,
    "combined_rows": schema.CONSOLIDATED_ROW_SCHEMA,
    "quote_feed": schema.DELIVERY_SCHEMA,
    "archive_files": schema.PACKED_FILE_SCHEMA,
    "loose_files": schema.PACKED_FILE_SCHEMA,
    "legacy_lines": schema.REPORT_LINE_SCHEMA,
    "revised_lines": schema.REPORT_LINE_SCHEMA,
    "export_rows": schema.UNTYPED_ROW_SCHEMA,
}


def read_parquet(spark: SparkSession, path: str, table_schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(table_schema).parquet(escape_glob(path))


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory and read it back."""
    df.write.parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def publish_table(df: DataFrame, output_path: str) -> DataFrame:
    """Publish ``df`` as the new version of the output at ``output_path`` and read it back."""
    with VersionedOutput(df.sparkSession, output_path).draft() as version_dir:
        return write_parquet(df, version_dir)


def file_stream_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, int | str]:
    """Return file source options that process a backlog in micro-batches small enough for the cluster."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    options: dict[str, int | str] = {"maxFileAge": "36500d"}
    if files_per_batch:
        return options | {"maxFilesPerTrigger": files_per_batch}
    return options | {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


def stream_parquet(
    spark: SparkSession,
    path: str,
    table_schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a stream."""
    source_glob = escape_glob(path)
    if not Folder(spark, path).exists():
        parent, _, name = path.rpartition("/")
        if not Folder(spark, parent or ".").has(name):
            raise FileNotFoundError(f"{path} does not exist")
        # The streaming file source requires a directory or a glob, so use a glob that matches only this file.
        source_glob = f"{escape_glob(parent or '.')}/{{{escape_glob(name)}}}"
    return (
        spark.readStream.schema(table_schema)
        .options(**file_stream_options(spark, files_per_batch))
        .parquet(source_glob)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS`` from a data directory."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS`` from a data directory as a stream."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def write_by_year(quotes_df: DataFrame, path: str) -> None:
    """Overwrite the quote store at ``path``, with one partition per year and one for null dates.

    Rebalancing writes a small year to a single file and spreads a large year across as many tasks as it needs.
    """
    output_df = quotes_df.select(*schema.QUOTE_COLUMNS, F.year("seance").alias("annee"))
    with VersionedOutput(quotes_df.sparkSession, path).draft() as version_dir:
        output_df.hint("rebalance", "annee").write.parquet(
            version_dir, partitionBy="annee"
        )


def read_by_year(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """Read the whole quote store, or a single year using partition pruning."""
    version_dir = VersionedOutput(spark, path).current()
    if not version_dir:
        raise FileNotFoundError(f"There is no store at {path}")
    quotes_df = read_parquet(
        spark,
        version_dir,
        schema.build_schema(**schema.QUOTE_TYPES, annee=IntegerType()),
    )
    return quotes_df if year is None else quotes_df.filter(col("annee") == year)
