"""Stage intermediate tables of large jobs as compressed Parquet on shared storage and clean up their shuffle files."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from quotelab.scaling.workspace import MaterializedTable, get_checkpoint_dir
from quotelab.sources.filesystem import Folder
from quotelab.sources.tables import read_parquet

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all tables staged within the block, except those staged with ``lasting=True``."""
    with Folder(spark, get_checkpoint_dir(spark)).temporary_child("scratch") as folder:
        token = _scratch_folder.set(folder)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def stage_table(
    rows: DataFrame, name_prefix: str, lasting: bool = False, **extra_metrics: Column
) -> MaterializedTable:
    """Write a DataFrame to shared storage and return the stored table with its size and any extra metrics.

    The table survives executor loss, so upstream shuffle files are released immediately. A job therefore only needs
    enough local disk for its largest step rather than for all steps combined.
    """
    spark = rows.sparkSession
    scratch_dir = None if lasting else _scratch_folder.get()
    path = (
        f"{scratch_dir or get_checkpoint_dir(spark)}/{name_prefix}-{uuid.uuid4().hex}"
    )
    row_bytes = sum(
        _estimate_size_bytes(col(field.name), field.dataType) for field in rows.schema
    )
    metric_exprs = {
        "n_rows": count("*"),
        "n_bytes": zeroifnull(F.sum(row_bytes)),
        **extra_metrics,
    }
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        # These tables mostly contain hashes, which do not benefit from dictionary encoding.
        observed.write.option("parquet.enable.dictionary", False).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    metrics = dict(observation.get)
    table = read_parquet(spark, path, rows.schema)
    return MaterializedTable(
        table, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    slot_bytes = lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return slot_bytes + slot_bytes * zeroifnull(array_size(value))
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
            ),
            slot_bytes,
        )
    if isinstance(data_type, StringType | BinaryType):
        return slot_bytes + zeroifnull(octet_length(value))
    return slot_bytes
