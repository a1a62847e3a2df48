"""Checkpointing and staging of intermediate results in storage that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    inline,
    lit,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from quotelab.sources.filesystem import Folder, escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quotelab-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class MaterializedTable:
    """A checkpointed DataFrame, with its size and any extra metrics (``figures``) observed while writing it."""

    table: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict[str, Any]


def materialize(rows: DataFrame, **extra_metrics: Column) -> MaterializedTable:
    """Checkpoint a DataFrame with a flat schema, truncating its lineage and collecting metrics in a single pass."""
    get_checkpoint_dir(rows.sparkSession)
    byte_lengths = [
        zeroifnull(octet_length(name))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(byte_lengths, lit(8 * len(rows.columns)).cast("long"))
    metric_exprs = {
        "n_rows": count("*"),
        "n_bytes": zeroifnull(F.sum(row_bytes)),
        **extra_metrics,
    }
    observation = Observation()
    df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    ).checkpoint()
    metrics = dict(observation.get)
    return MaterializedTable(df, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics)


class GrowingTable:
    """A new append-only Parquet table that a single job writes in any number of batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self.is_written = False

    def append(self, rows: DataFrame) -> "GrowingTable":
        """Append ``rows``, selecting only the columns in the table's schema."""
        rows.select(*self._schema.names).write.parquet(self._path, mode="append")
        self.is_written = True
        return self

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        paths = [escape_glob(self._path)] if self.is_written else []
        return self._spark.read.schema(self._schema).parquet(*paths)


def stage_to_parquet(
    rows: DataFrame, purpose: str, rows_per_file: int | None = None
) -> DataFrame:
    """Stage a wide DataFrame as Parquet under the checkpoint directory, so later steps benefit from column pruning.

    Parquet is written and read in batches of rows. For multi-megabyte rows, set ``rows_per_file`` to limit memory use.
    """
    path = new_work_dir(rows.sparkSession, purpose)
    writer = (
        rows.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else rows.write
    )
    writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def scratch_table(
    spark: SparkSession, purpose: str, schema: StructType
) -> Iterator[GrowingTable]:
    """Yield a temporary table under the checkpoint directory. It is deleted on exit and must not be read afterward."""
    with Folder(spark, get_checkpoint_dir(spark)).temporary_child(purpose) as path:
        yield GrowingTable(spark, path, schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def add_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not re-evaluate these expensive columns.

    Spark pushes a filter below a projection by inlining the projected expressions into it. It does not push
    one below a generator, so the columns are passed through a generator that emits exactly one row.
    """
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*other_columns, inline(array(struct(*columns)))).select(
        *rows.columns
    )
