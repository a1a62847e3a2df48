"""Helpers for applying NumPy and Arrow functions to a text column in size-limited slices to bound task memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20
# Fixed overhead added to each row's text size, so that slices of empty strings are also bounded.
ROW_OVERHEAD_BYTES = 16


def sanitize_text(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(col_name), lit(""))).alias(col_name)


def slice_bounds(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` row ranges whose sizes sum to at most ``max_size``. An oversized row gets its own range."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        offset = cumulative_sizes[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(cumulative_sizes, offset + max_size, side="right")),
        )
        yield start, stop
        start = stop


def _text_slice_bounds(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    return slice_bounds(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES,
        max_bytes,
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with at most roughly ``max_bytes`` of ``text`` each."""
    for batch in batches:
        for start, stop in _text_slice_bounds(batch["text"], max_bytes):
            yield batch.slice(start, stop - start)


def with_text_columns(
    df: DataFrame,
    text_col: Column,
    ddl: str,
    func: Callable[[pa.Array], Sequence[Any]],
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``func`` to each slice of texts. Does not shuffle.

    Only the text column is sent to the Python worker; the other columns stay in the JVM.
    """
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in _text_slice_bounds(texts, max_bytes):
                results = func(texts.slice(start, stop - start))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it in a downstream filter.
    return with_struct_fields(
        df,
        arrow_udf(process_batches, schema).asNondeterministic()(text_col),
        schema.names,
    )


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate a struct expression once and add the given fields as top-level columns."""
    tmp_col = unique_column_name(df, "packed")
    return (
        df.withColumn(tmp_col, struct)
        .withColumns({name: col(tmp_col)[name] for name in field_names})
        .drop(tmp_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
