"""Parse and cast the seven measure columns. Text reports and delimited files use different number formats."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, posexplode

from quotelab.functions.delimited import cell_value
from quotelab.functions.numbers import (
    cast_measure,
    finite_or_null,
    parse_decimal,
    parse_report_decimal,
)
from quotelab.schema import MEASURE_COLUMNS


def with_measures(df: DataFrame, parse: Callable[[str], Column]) -> DataFrame:
    """Replace each measure column with ``parse(name)``, cast to that column's type."""
    # The cast references its input several times, so parse in a separate projection to evaluate it only once.
    parsed = df.withColumns({name: parse(name) for name in MEASURE_COLUMNS})
    return parsed.withColumns(
        {name: cast_measure(name, col(name)) for name in MEASURE_COLUMNS}
    )


def coerce_text_numbers(df: DataFrame) -> DataFrame:
    """Parse measures in the text report format: decimal commas are accepted and bare zeros mean missing."""
    return with_measures(df, lambda name: parse_report_decimal(col(name)))


def coerce_csv_numbers(df: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """Parse measures in the delimited file format: zeros are preserved and decimal commas are opt-in."""
    return with_measures(df, lambda name: parse_decimal(col(name), decimal_comma))


def count_decimal_comma_losses(df: DataFrame) -> DataFrame:
    """Count each file's measure cells that are parseable, lost to a decimal comma, missing or invalid."""
    cell = col("cell")
    is_number = finite_or_null(col("number")).isNotNull()
    has_comma = cell.contains(",")
    is_missing = cell_value(cell).isNull()
    return (
        df.select(
            "path", posexplode(array(*MEASURE_COLUMNS)).alias("column_no", "cell")
        )
        .withColumn("number", parse_decimal(cell, decimal_comma=True))
        .groupBy("path")
        .agg(
            count_if(col("column_no") == 0).alias("n_rows"),
            count_if(is_number & ~has_comma).alias("n_readable"),
            count_if(is_number & has_comma).alias("n_comma"),
            count_if(is_missing).alias("n_missing"),
            count_if(~is_number & ~is_missing).alias("n_junk"),
        )
    )
