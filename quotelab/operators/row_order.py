"""Operations that depend on row order within a file, without processing a whole file in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    isnotnull,
    last,
    max_by,
    min_by,
    posexplode_outer,
    when,
)

ROWS_PER_BUCKET = 4_096


def row_bucket_id(position_col: str) -> Column:
    """Return a row's bucket ID, where each bucket covers ``ROWS_PER_BUCKET`` consecutive positions."""
    return expr(f"{position_col} div {ROWS_PER_BUCKET}")


def explode_chunks(
    chunks: DataFrame, array_col: str, position_col: str, item_col: str, first_no: int
) -> DataFrame:
    """Explode each chunk's ``array_col`` into ``item_col``, with the position in the file in ``position_col``.

    Positions start at ``first_no``. Rows of long chunks are repartitioned by bucket across all cores so that they
    are parsed in parallel. All other rows stay in their input partitions.
    """
    # A plain explode would make Spark infer a filter on the array, and so compute the array a second time.
    exploded = chunks.select(
        "*", posexplode_outer(array_col).alias("index", item_col)
    ).filter(isnotnull("index"))
    passthrough_cols = [
        name
        for name in chunks.columns
        if name not in (array_col, "n_before", "is_long")
    ]
    output_cols = (
        *passthrough_cols,
        (col("n_before") + col("index") + first_no).alias(position_col),
        item_col,
    )
    short_df, long_df = (
        exploded.filter(cond).select(*output_cols)
        for cond in (~col("is_long"), col("is_long"))
    )
    return short_df.union(
        long_df.repartition(
            chunks.sparkSession.sparkContext.defaultParallelism,
            "path",
            row_bucket_id(position_col),
        )
    )


def with_fill_values(df: DataFrame, column: str) -> DataFrame:
    """Add the ``latest`` non-null value of a column up to each row, and its ``first`` non-null value in the file.

    ``path`` and ``row_no`` identify a row. Each bucket is forward-filled independently; values carried over from
    earlier buckets come from a summary with one row per bucket. The input is read twice, so stage it first if it
    is expensive to compute.
    """
    bucketed = df.withColumn("run", row_bucket_id("row_no"))
    non_null_row_no = when(col(column).isNotNull(), col("row_no"))
    file_window = Window.partitionBy("path").orderBy("run")
    preceding_buckets = file_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_summary = (
        bucketed.groupBy("path", "run")
        .agg(
            min_by(column, non_null_row_no).alias("opening"),
            max_by(column, non_null_row_no).alias("closing"),
        )
        .select(
            "path",
            "run",
            last("closing", ignorenulls=True)
            .over(preceding_buckets)
            .alias("inherited"),
            first("opening", ignorenulls=True).over(all_buckets).alias("first"),
        )
    )
    fill_window = (
        Window.partitionBy("path", "run")
        .orderBy("row_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The window leaves the rows partitioned and sorted by bucket, so a sort-merge join shuffles only the summary.
    return (
        bucketed.withColumn("latest", last(column, ignorenulls=True).over(fill_window))
        .join(bucket_summary.hint("merge"), ["path", "run"])
        .select(*df.columns, coalesce("latest", "inherited").alias("latest"), "first")
    )
