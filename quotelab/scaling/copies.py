"""Skew-tolerant deduplication for batch and streaming DataFrames."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate(df: DataFrame, key_cols: list[str] | None = None) -> DataFrame:
    """Drop duplicate rows. If ``key_cols`` determine the whole row, pass them to keep only keys in streaming state.

    In batch queries, Spark deduplicates within each task before the shuffle. In streaming queries it does not, and
    would send all duplicates to the one task that holds their state, so each Arrow batch is deduplicated first.
    """

    def dedupe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return (
        df.mapInArrow(dedupe_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates(key_cols)
