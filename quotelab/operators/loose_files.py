"""Loose merge: combine delimited files with arbitrary schemas, keeping every column and typing only the date.

Records are stored sparsely, with only their non-null cells, so their size does not depend on the number of headers
in the archive. Only the final projection, for the CSV output, has one column per header.
"""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    arrays_zip,
    asc_nulls_last,
    col,
    concat_ws,
    explode,
    forall,
    get,
    inline,
    map_entries,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    transform_keys,
    when,
)

from quotelab.functions.delimited import cell_value
from quotelab.functions.headers import (
    LOOSE_DATE_KEYWORDS,
    LOOSE_NAME_KEYWORDS,
    find_header_index,
    upper_header,
)
from quotelab.functions.paths import CSV, TXT
from quotelab.operators.delimited_files import read_file_headers, split_records
from quotelab.operators.session_dates import fill_dates
from quotelab.scaling.workspace import stage_to_parquet
from quotelab.sources.file_sets import FileSet

FILE_EXTENSIONS = (CSV, TXT)
STATUS_OK = "ok"


class ExtraColumn(NamedTuple):
    """A column other than date and name, identified by its ``header`` and that header's ``occurrence`` in a file."""

    header: str
    occurrence: int


def detect_key_columns(files: FileSet, parsed: DataFrame | None = None) -> DataFrame:
    """Return each file's ``headers``, its detected date and name headers, and whether it can be merged.

    Pass ``parsed`` to avoid re-reading files that have already been parsed.
    """
    headers = (
        read_file_headers(files, FILE_EXTENSIONS)
        if parsed is None
        else parsed.filter(col("row_no") == 0)
    )
    with_keys = headers.select("path", _upper_headers().alias("headers")).withColumn(
        "keys", _key_indexes()
    )
    status = (
        when(col("headers").isNull(), "unreadable")
        .when(_is_usable(), STATUS_OK)
        .otherwise("missing_columns")
    )
    date_header, name_header = _get_key_entries("headers")
    return (
        files.listing()
        .join(with_keys, "path", "left")
        .withColumns(
            {"date_header": date_header, "name_header": name_header, "status": status}
        )
        .select("path", "date_header", "name_header", "status", "headers")
    )


def parse_files(files: FileSet) -> DataFrame:
    """Parse the headers and records needed for the merge in a single pass over the files.

    Row 0 of every delimited file holds its ``headers``. The data rows of usable files hold ``seance`` and ``valeur``
    as strings, and the remaining non-null cells in ``filled``, a map keyed by :class:`ExtraColumn`.
    """
    entries = arrays_zip("numbered", transform("cells", cell_value).alias("cell"))
    non_null = F.filter(
        entries, lambda entry: entry["numbered"].isNotNull() & entry["cell"].isNotNull()
    )
    headers = when(col("row_no") == 0, col("headers"))
    return _read_keyed_records(files, numbered=_headers_with_occurrence()).select(
        "path",
        "row_no",
        headers.alias("headers"),
        "seance",
        "valeur",
        map_from_entries(non_null).alias("filled"),
    )


def list_extra_columns(detected: DataFrame) -> list[ExtraColumn]:
    """Return the sorted columns of the usable files other than date and name, for the header of the wide table."""
    extra_columns = (
        detected.filter(col("status") == STATUS_OK)
        .select("headers")
        .distinct()
        .withColumn("keys", _key_indexes())
        .select(inline(array_compact(_headers_with_occurrence())))
        .distinct()
    )
    return sorted(ExtraColumn(*row) for row in extra_columns.collect())


def merge_records(parsed: DataFrame, pivot: int) -> DataFrame:
    """Return all records of the usable files, with dates parsed and missing dates filled."""
    return fill_dates(parsed.filter(col("row_no") > 0).drop("headers"), pivot).drop(
        "origin"
    )


def to_wide_table(merged: DataFrame, columns: Sequence[ExtraColumn]) -> DataFrame:
    """Expand the merged records to one column per header, sorted by date with nulls last.

    A header that is duplicated within a file or collides with a reserved name gets a numeric suffix: ``VALEUR_2``.
    """
    used_names = {"SEANCE", "VALEUR", "SEANCE_ORIG", "ANNEE"}
    extra_cols = []
    cell_map = col("filled")
    for column in columns:
        base_name = column.header or "UNNAMED"
        candidates = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        name = next(
            candidate for candidate in candidates if candidate not in used_names
        )
        used_names.add(name)
        extra_cols.append(cell_map[f"{column.occurrence} {column.header}"].alias(name))
    string_keyed = transform_keys(
        cell_map, lambda key, _: concat_ws(" ", key["occurrence"], key["header"])
    )
    ordered = merged.withColumn("filled", string_keyed).orderBy(
        asc_nulls_last("seance"), "path", "row_no"
    )
    return ordered.select("seance", "valeur", *extra_cols, "seance_orig", "annee")


def to_narrow_table(merged: DataFrame) -> DataFrame:
    """Project the merged records to a fixed schema; ``others`` lists the extra non-null cells as ``HEADER=cell``."""
    entries = transform(
        map_entries("filled"),
        lambda cell: concat_ws("=", cell["key"]["header"], cell["value"]),
    )
    others = sort_array(entries).alias("others")
    return merged.select(
        "path", "row_no", "seance", "seance_orig", "valeur", "annee", others
    )


def compute_column_coverage(files: FileSet) -> DataFrame:
    """Return, per header of the usable files, its file, record and non-null counts and the years it is populated.

    Records are pre-aggregated by their null pattern, so only the distinct patterns are exploded by header.
    """
    header = explode(array_distinct("headers")).alias("header")
    pattern = transform("cells", lambda cell: cell_value(cell).isNotNull()).alias(
        "pattern"
    )
    records = (
        _read_keyed_records(files)
        .filter(_is_usable())
        .select("path", "row_no", "seance", "headers", pattern)
    )
    records = stage_to_parquet(records, "patterns")
    file_counts = (
        records.filter(col("row_no") == 0)
        .select(header)
        .groupBy("header")
        .agg(F.count("*").alias("n_files"))
    )
    has_value = get("pattern", array_position("headers", col("header")).cast("int") - 1)
    coverage = (
        fill_dates(records.filter(col("row_no") > 0), files.conventions.pivot)
        .groupBy("headers", "pattern", "annee")
        .count()
        .select("*", header)
        .groupBy("header")
        .agg(
            F.sum("count").alias("n_records"),
            F.sum(when(has_value, col("count"))).alias("n_filled"),
            F.min(when(has_value, col("annee"))).alias("first_year"),
            F.max(when(has_value, col("annee"))).alias("last_year"),
        )
    )
    return file_counts.join(coverage, "header", "left").fillna(
        0, ["n_records", "n_filled"]
    )


def _read_keyed_records(files: FileSet, **per_file_exprs: Column) -> DataFrame:
    """Read the header rows of all files and the records of the usable ones, adding ``seance`` and ``valeur``."""
    exprs = {"headers": _upper_headers(), "keys": _key_indexes(), **per_file_exprs}
    records = split_records(files, FILE_EXTENSIONS, with_header=True, **exprs)
    date, name = map(cell_value, _get_key_entries("cells"))
    return records.filter((col("row_no") == 0) | _is_usable()).withColumns(
        {"seance": date, "valeur": name}
    )


def _upper_headers() -> Column:
    return transform("headers", upper_header)


def _key_indexes() -> Column:
    """Build a file's ``keys`` array: the indexes of its date and name columns, each null if absent."""
    return array(
        *(
            find_header_index(col("headers"), words)
            for words in (LOOSE_DATE_KEYWORDS, LOOSE_NAME_KEYWORDS)
        )
    )


def _is_usable() -> Column:
    return forall("keys", lambda index: index.isNotNull())


def _get_key_entries(array_col: str) -> tuple[Column, Column]:
    return get(array_col, get("keys", 0)), get(array_col, get("keys", 1))


def _header_struct(header: Column, occurrence: Column) -> Column:
    return struct(header.alias("header"), occurrence.alias("occurrence"))


def _headers_with_occurrence() -> Column:
    """Pair each header with its occurrence number to make it unique within its file; key columns map to null."""

    def is_extra_column(_: Column, index: Column) -> Column:
        return ~array_contains("keys", index)

    def add_occurrence(header: Column, index: Column) -> Column:
        seen_headers = F.filter(F.slice("headers", 1, index + 1), is_extra_column)
        occurrence = size(F.filter(seen_headers, lambda other: other == header))
        return when(is_extra_column(header, index), _header_struct(header, occurrence))

    return transform("headers", add_occurrence)
