"""Parse delimited files of any dialect into headers, records and quotes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    sequence,
    size,
    transform,
)

from quotelab.functions.dates import parse_date
from quotelab.functions.delimited import cell_value, detect_separator, split_cells
from quotelab.functions.headers import header_target, normalize_header
from quotelab.functions.paths import CSV, has_suffix
from quotelab.operators.measures import coerce_csv_numbers
from quotelab.operators.row_order import explode_chunks
from quotelab.scaling.workspace import add_pushdown_barrier
from quotelab.schema import IDENTIFIER_COLUMNS, QUOTE_COLUMNS
from quotelab.sources.file_sets import FileSet


def read_file_headers(files: FileSet, extensions: Sequence[str] = (CSV,)) -> DataFrame:
    """Return the ``encoding``, ``separator`` and unquoted ``headers`` of every multi-column file."""
    first_chunks = files.delimited_pieces(extensions).filter(col("n_before") == 0)
    return _with_dialect(first_chunks).select(
        "path", "encoding", "separator", "headers"
    )


def sniff_dialects(files: FileSet) -> DataFrame:
    """Detect the encoding, separator and column count of every CSV file; all are null if no dialect is found."""
    dialects = read_file_headers(files).select(
        "path", "encoding", "separator", size("headers").alias("n_columns")
    )
    return (
        files.listing()
        .filter(has_suffix(col("path"), [CSV]))
        .join(dialects, "path", "left")
    )


def split_records(
    files: FileSet,
    extensions: Sequence[str] = (CSV,),
    with_header: bool = False,
    **per_file_exprs: Column
) -> DataFrame:
    """Split data records into ``path``, ``row_no`` and a ``cells`` array; ``with_header`` also includes row 0.

    ``per_file_exprs`` maps column names to expressions over the file's ``headers`` or over earlier entries. They
    are evaluated once per file chunk rather than per record, and added to every record of the chunk.
    """
    chunks = _with_dialect(files.delimited_pieces(extensions))
    for name, expression in per_file_exprs.items():
        chunks = chunks.withColumn(name, expression)
    chunks = chunks.select("path", "separator", *per_file_exprs, "n_before", "records")
    records = explode_chunks(chunks, "records", "row_no", "record", first_no=0)
    cells = split_cells(col("record"), col("separator"))
    selected = records if with_header else records.filter(col("row_no") > 0)
    return selected.select("path", "row_no", *per_file_exprs, cells.alias("cells"))


def cell_values(width: Column) -> Column:
    """Return the values of a record's ``cells``, truncated or null-padded to ``width`` elements."""
    padding = array_repeat(lit(None).cast("string"), width)
    return F.slice(concat(transform("cells", cell_value), padding), 1, width)


def read_records(files: FileSet) -> DataFrame:
    """Read the data records of all CSV files, with one untyped value per header."""
    records = split_records(files, width=size("headers"))
    return records.select("path", "row_no", cell_values(col("width")).alias("cells"))


def header_mapping(index: Column) -> list[Column]:
    """Return the normalized ``header``, ``target`` and ``is_used`` at an index of ``headers`` and ``targets``.

    If several headers map to the same target, the leftmost is used.
    """
    target = get("targets", index)
    return [
        normalize_header(get("headers", index)).alias("header"),
        target.alias("target"),
        array_position("targets", target).eqNullSafe(index + 1).alias("is_used"),
    ]


def map_headers(files: FileSet) -> DataFrame:
    """Return one row per header of each CSV file, with the quote column it maps to."""
    return (
        read_file_headers(files)
        .withColumn("targets", transform("headers", header_target))
        .withColumn("column_no", explode(sequence(lit(1), size("headers"))))
        .select("path", "column_no", *header_mapping(col("column_no") - 1))
    )


def parse_typed_records(files: FileSet) -> DataFrame:
    """Parse all CSV records into the eleven quote columns. Records with an unparseable date are kept with a null date.

    Unmapped columns are dropped. A column missing from a file is null, or 0 if it is a count.
    """
    indexes = array(
        *(array_position("targets", name) - 1 for name in QUOTE_COLUMNS)
    ).cast("array<int>")
    records = split_records(
        files, targets=transform("headers", header_target), indexes=indexes
    )
    cells = (
        get("cells", get("indexes", i)).alias(name)
        for i, name in enumerate(QUOTE_COLUMNS)
    )
    identifiers = {name: cell_value(col(name)) for name in IDENTIFIER_COLUMNS}
    session_date = parse_date(col("seance"), pivot=files.conventions.pivot)
    parsed = records.select("path", "row_no", *cells).withColumns(
        identifiers | {"seance": session_date}
    )
    return coerce_csv_numbers(
        add_pushdown_barrier(parsed, "seance"), files.conventions.decimal_comma
    )


def date_losses(typed_records: DataFrame) -> DataFrame:
    """Count the records with an unparseable date per file, omitting files that have none."""
    return (
        typed_records.filter(col("seance").isNull())
        .groupBy("path")
        .agg(count("*").alias("n_undated"))
    )


def _with_dialect(chunks: DataFrame) -> DataFrame:
    """Add the detected ``separator`` and unquoted ``headers``, dropping chunks whose header has no separator."""
    sniffed = chunks.withColumn("separator", detect_separator(col("header")))
    with_headers = sniffed.withColumn(
        "headers", split_cells(col("header"), col("separator"))
    )
    return add_pushdown_barrier(with_headers, "separator", "headers").filter(
        col("separator").isNotNull()
    )
