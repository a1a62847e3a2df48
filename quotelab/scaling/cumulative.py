"""Cumulative sums over ordered groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from quotelab.scaling.workspace import MaterializedTable, materialize

# Maximum number of rows in a group that is processed by a single task.
GROUP_ROWS_PER_TASK = 500_000

# Target number of rows per range partition when a table has larger groups.
ROWS_PER_RANGE = 2_000_000


def groups_fit_in_task(rows: MaterializedTable, group_by: Sequence[str]) -> bool:
    """Return whether every group is small enough for a single task."""
    if rows.n_rows <= GROUP_ROWS_PER_TASK:
        return True
    return (
        bool(group_by)
        and rows.table.groupBy(*group_by)
        .count()
        .filter(col("count") > GROUP_ROWS_PER_TASK)
        .isEmpty()
    )


def with_cumulative_sums(
    rows: MaterializedTable,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    /,
    **measures: Column,
) -> DataFrame:
    """Add ``running_<name>`` (inclusive cumulative sum) and ``total_<name>`` (group total) for each measure.

    If every group fits in one task, a plain window is used. Otherwise the table is range-partitioned by the sort
    order, each partition is summed independently, and the group's subtotals from other partitions are added. The
    partitioned table is checkpointed because range boundaries are sampled and would change on recomputation.
    """
    if groups_fit_in_task(rows, group_by):
        if group_by:
            return _with_window_sums(rows.table, group_by, order_by, measures)
        # Coalesce a small, ungrouped table into one partition to avoid a shuffle.
        coalesced_df = rows.table.coalesce(1).withColumn("range", spark_partition_id())
        return _with_window_sums(coalesced_df, ["range"], order_by, measures).drop(
            "range"
        )
    n_ranges = max(
        rows.table.sparkSession.sparkContext.defaultParallelism,
        rows.n_rows // ROWS_PER_RANGE + 1,
    )
    partitioned_df = rows.table.repartitionByRange(n_ranges, *group_by, *order_by)
    checkpointed_df = materialize(
        partitioned_df.withColumn("range", spark_partition_id())
    ).table
    window_keys = [*group_by, "range"]
    adjusted_sums = {}
    for name in measures:
        adjusted_sums[f"running_{name}"] = col(f"running_{name}") + zeroifnull(
            f"before.{name}"
        )
        adjusted_sums[f"total_{name}"] = coalesce(f"overall.{name}", f"total_{name}")
    # Only groups that span a partition boundary need adjusting, so there are at most two offsets per partition.
    offsets = broadcast(_compute_range_offsets(checkpointed_df, group_by, measures))
    return (
        _with_window_sums(
            checkpointed_df.repartitionById(n_ranges, "range"),
            window_keys,
            order_by,
            measures,
        )
        .withColumn("key", struct(*window_keys))
        .join(offsets, "key", "left")
        .withColumns(adjusted_sums)
        .drop("key", "range", "before", "overall")
    )


def with_row_number(
    rows: MaterializedTable,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add a ``row_number`` column called ``name``, supporting groups of any size."""
    return (
        with_cumulative_sums(rows, group_by, order_by, ones=lit(1))
        .withColumnRenamed("running_ones", name)
        .drop("total_ones")
    )


def _with_window_sums(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: dict[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    frames = {
        "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return rows.withColumns(
        {
            f"{prefix}_{name}": F.sum(measure).over(frame)
            for name, measure in measures.items()
            for prefix, frame in frames.items()
        }
    )


def _compute_range_offsets(
    partitioned_df: DataFrame, group_by: Sequence[str], measures: dict[str, Column]
) -> DataFrame:
    """Return the preceding sums (``before``) and group totals (``overall``) for each range of a multi-range group."""
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        partitioned_df.groupBy(*group_by, "range")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            struct(*group_by, "range").alias("key"),
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in measures)
            ).alias("before"),
            struct(
                *(F.sum(name).over(group_window).alias(name) for name in measures)
            ).alias("overall"),
            count("*").over(group_window).alias("n_ranges"),
        )
        .filter(col("n_ranges") > 1)
        .drop("n_ranges")
    )
