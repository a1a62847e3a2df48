"""Suggest column mappings for headers that the keyword rules miss, such as ``Clôture`` or ``Ticker``.

Every cell is classified into one of a fixed set of types (``trait``). Recognized headers provide the type
distribution of each quote column, and an unknown header is matched to the column with the most similar one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_max,
    array_min,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    get,
    least,
    length,
    lit,
    posexplode_outer,
    size,
    split,
    sqrt,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from quotelab.functions.dates import parse_date
from quotelab.functions.headers import header_target
from quotelab.functions.numbers import parse_decimal
from quotelab.operators.delimited_files import (
    cell_values,
    header_mapping,
    split_records,
)
from quotelab.scaling.workspace import add_pushdown_barrier, materialize
from quotelab.schema import QUOTE_COLUMNS
from quotelab.sources.file_sets import FileSet

# Minimum similarity, on a scale from 0 to 1, required to suggest a column.
MIN_SIMILARITY = 0.7

# Decimals in a record that are within this relative distance of each other are treated as prices of one session.
SAME_SESSION_SPREAD = 0.2

# Cutoffs for numeric cell types: the smallest amount classed as large, and the cap on an integer's digit count.
LARGE_AMOUNT = 1_000
MAX_NUMBER_LENGTH = 12


def count_cell_types(files: FileSet) -> DataFrame:
    """Count the non-empty cells of all CSV files by ``header``, ``trait`` and the file's ``open_targets``.

    ``target`` is the quote column that a header maps to, or null if the header is unknown. If several headers
    map to the same target, only the leftmost is included.
    """
    index = col("index")
    open_targets = array_join(
        array_except(lit(list(QUOTE_COLUMNS)), "targets"), " "
    ).alias("open_targets")
    counts = (
        split_records(files, headers=col("headers"))
        .withColumn("decimals", transform("cells", _parse_fractional_number))
        .groupBy(
            "headers",
            transform(cell_values(size("headers")), _classify_cell).alias("traits"),
        )
        .agg(count("*").alias("n_cells"))
        .select(
            "headers", "n_cells", posexplode_outer("traits").alias("index", "trait")
        )
        .filter(col("trait").isNotNull())
        .groupBy("headers", index, "trait")
        .agg(F.sum("n_cells").alias("n_cells"))
    )
    return (
        add_pushdown_barrier(
            counts.withColumn("targets", transform("headers", header_target)), "targets"
        )
        .select(*header_mapping(index), open_targets, "trait", "n_cells")
        .filter(col("is_used") | col("target").isNull())
        .drop("is_used")
    )


def suggest_column_mappings(cell_type_counts: DataFrame) -> DataFrame:
    """Return the ``suggested_target``, if any, and its ``similarity`` for each unknown header with non-empty cells.

    Candidates are limited to columns missing from at least one file that has the header. Similarity is the
    Bhattacharyya coefficient of the two cell type distributions.
    """
    counts = materialize(cell_type_counts).table
    unmapped = counts.filter(col("target").isNull())
    # Small enough to broadcast: at most eleven columns times the fixed set of cell types.
    target_shares = broadcast(
        _cell_type_shares(counts.filter(col("target").isNotNull()), "target")
    )
    candidates = unmapped.select(
        "header", explode(split("open_targets", " ")).alias("target")
    )
    best_matches = (
        _cell_type_shares(unmapped, "header")
        .join(target_shares, "trait")
        .groupBy("header", "target")
        .agg(
            F.round(F.sum(sqrt(col("header_share") * col("target_share"))), 6).alias(
                "similarity"
            )
        )
        .join(candidates, ["header", "target"], "left_semi")
        .groupBy("header")
        .agg(F.max(struct("similarity", "target")).alias("best"))
    )
    similarity = zeroifnull("best.similarity")
    suggestion = when(similarity >= MIN_SIMILARITY, col("best.target"))
    return (
        unmapped.groupBy("header")
        .agg(F.sum("n_cells").alias("n_cells"))
        .join(best_matches, "header", "left")
        .select(
            "header",
            "n_cells",
            suggestion.alias("suggested_target"),
            similarity.alias("similarity"),
        )
    )


def _cell_type_shares(counts: DataFrame, group_col: str) -> DataFrame:
    share = col("n_cells") / F.sum("n_cells").over(Window.partitionBy(group_col))
    totals = counts.groupBy(group_col, "trait").agg(F.sum("n_cells").alias("n_cells"))
    return totals.select(group_col, "trait", share.alias(f"{group_col}_share"))


def _parse_fractional_number(cell: Column) -> Column:
    return when(
        cell.contains(".") | cell.contains(","), parse_decimal(cell, decimal_comma=True)
    )


def _classify_cell(padded: Column, index: Column) -> Column:
    """Return the cell's type. Prices are classified by their rank among the record's similar ``decimals``."""
    cell = trim(padded)
    number = get("decimals", index)
    nearby = F.filter(
        "decimals",
        lambda other: F.abs(other - number) <= SAME_SESSION_SPREAD * F.abs(number),
    )
    is_lowest = number == array_min(nearby)
    is_highest = number == array_max(nearby)
    decimal_type = (
        when(
            size(nearby) == 1,
            when(F.abs(number) < LARGE_AMOUNT, "small amount").otherwise(
                "large amount"
            ),
        )
        .when(is_lowest, when(is_highest, "level price").otherwise("lowest price"))
        .otherwise(when(is_highest, "highest price").otherwise("middle price"))
    )
    n_digits = least(length(cell), lit(MAX_NUMBER_LENGTH))
    integer_type = concat_ws(
        " ", n_digits, lit("digits"), when(cell.startswith("0"), "from zero")
    )
    return (
        when(number.isNotNull(), decimal_type)
        .when(cell.rlike(r"\A(?!(?:19|20)\d{6}\z)\d++\z"), integer_type)
        .when(cell.rlike(r"\A[A-Za-z]{1,3}\d++\z"), "letters and digits")
        .when(
            cell.rlike(r"\p{L}{2}"),
            when(cell.rlike(r"\p{Ll}{2}"), "prose").otherwise("capitals"),
        )
        .when(parse_date(cell).isNotNull(), "date")
        .when(cell != "", "other")
    )
