"""Chunked reading of files that are too large for one task.

Spark reads these files in splits, one row per line. Lines are grouped into blocks of bounded length. File-level
metadata (encoding, header, quote state, line offsets, whether the whole file was readable) is computed from one small
summary row per block. The resulting chunks contain exactly the same data as a whole-file read.
"""

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    expr,
    first,
    inline,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

from quotelab.functions import delimited
from quotelab.functions.paths import TXT, has_suffix, to_relative_path
from quotelab.functions.text import LATIN1, decode_report, is_utf8, split_trimmed_lines
from quotelab.scaling.joins import broadcast_if_small
from quotelab.scaling.workspace import materialize
from quotelab.sources.filesystem import NO_CHECKSUM_OPTIONS, Folder, raw_reader

BLOCK_LINES = 16_384
# Number of leading bytes sampled from each file before the scan, and number of files sampled concurrently.
HEAD_BYTES = 16 * 2**10
MAX_CONCURRENT_HEAD_READS = 16

_BLOCK_KEY = ["path", "block"]
_LINE_SCHEMA = "path string, split long, mark string, text string, position long"


class LargeFiles:
    """Large files under a root directory, given as a listing of ``path`` and ``size``. Each file is read once."""

    def __init__(self, root: str, listing_df: DataFrame) -> None:
        text = col("text")
        block_id = struct("split", expr(f"position div {BLOCK_LINES}").alias("run"))
        blocks_df = (
            _read_lines(
                listing_df.sparkSession,
                root,
                [file.path for file in listing_df.select("path").collect()],
            )
            .groupBy("path", "mark", block_id.alias("block"))
            .agg(
                _concat_in_order("position").alias("text"),
                bool_or(text.contains('"') & delimited.ends_inside_quotes(text)).alias(
                    "leaves_quote_open"
                ),
            )
        )
        materialized = materialize(
            blocks_df, any_open_quote=bool_or("leaves_quote_open")
        )
        self._any_open_quote = materialized.figures["any_open_quote"]
        # A read error truncates a split, so it shows up as missing bytes. The whole file is then excluded.
        self._complete = materialize(
            materialized.table.groupBy("path", "mark")
            .agg(
                F.sum(length(text)).alias("n_read"), F.min("block").alias("first_block")
            )
            .join(listing_df, "path")
            .filter(col("n_read") + length("mark") >= col("size"))
            .select("path", "first_block")
        )
        self._blocks = materialized.table.join(
            broadcast_if_small(self._complete), "path"
        )

    def readable(self) -> DataFrame:
        """Return the ``path`` of each file that was read completely."""
        return self._complete.table.select("path")

    def report_pieces(self, encoding: str) -> DataFrame:
        """Return the chunks of the text reports. Unlike delimited files, reports keep their byte-order mark."""
        bom = when(col("block") == col("first_block"), col("mark")).otherwise("")
        blocks_df = self._blocks.filter(has_suffix(col("path"), [TXT]))
        blocks_df = blocks_df.select(
            *_BLOCK_KEY, encode(concat(bom, "text"), LATIN1).alias("content")
        )

        def decode_lines(file_is_utf8: Column) -> Column:
            return split_trimmed_lines(
                decode_report(col("content"), file_is_utf8, encoding)
            )

        # Which lines are blank depends on the encoding, which depends on all blocks, so count lines for both encodings.
        summary_df = blocks_df.select(
            *_BLOCK_KEY,
            is_utf8(col("content")).alias("is_utf8"),
            size(decode_lines(lit(True))).alias("n_if_utf8"),
            size(decode_lines(lit(False))).alias("n_otherwise"),
        ).withColumn("is_utf8", bool_and("is_utf8").over(_file_window()))
        n_lines = when(col("is_utf8"), col("n_if_utf8")).otherwise(col("n_otherwise"))
        metadata_df = summary_df.select(*_BLOCK_KEY, "is_utf8", _sum_preceding(n_lines))
        joined_df = blocks_df.join(
            broadcast_if_small(materialize(metadata_df)), _BLOCK_KEY
        )
        return joined_df.select(
            "path",
            "n_before",
            lit(False).alias("is_long"),
            decode_lines(col("is_utf8")).alias("lines"),
        )

    def delimited_pieces(self, suffixes: Sequence[str]) -> DataFrame:
        """Return the chunks of the delimited files, each with its file's encoding and header."""
        text, encoding = col("text"), col("encoding")
        blocks_df = self._blocks.filter(has_suffix(col("path"), suffixes)).select(
            *_BLOCK_KEY, text
        )
        blocks_df = (
            _align_blocks_to_records(blocks_df) if self._any_open_quote else blocks_df
        )
        summary_df = blocks_df.select(
            *_BLOCK_KEY,
            is_utf8(_to_bytes("text")).alias("is_utf8"),
            delimited.first_record(text).alias("header"),
            size(delimited.split_records(text)).alias("n_records"),
        ).filter(col("header") != "")
        metadata_df = summary_df.select(
            *_BLOCK_KEY,
            delimited.detect_encoding(bool_and("is_utf8").over(_file_window())).alias(
                "encoding"
            ),
            first("header").over(_ordered_file_window()).alias("header"),
            _sum_preceding(col("n_records")),
        )
        return blocks_df.join(
            broadcast_if_small(materialize(metadata_df)), _BLOCK_KEY
        ).select(
            "path",
            "encoding",
            delimited.decode(_to_bytes("header"), encoding).alias("header"),
            "n_before",
            lit(False).alias("is_long"),
            delimited.split_records(
                delimited.decode(_to_bytes("text"), encoding)
            ).alias("records"),
        )


def _read_lines(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Read each line and its terminator as Latin-1 ``text``: one character per byte, as the encoding is not yet known.

    Each file is split on a single separator, LF or CR. The other is preserved because it may be part of a quoted field.
    The file's leading bytes determine the separator and whether there is a byte-order ``mark``, which Spark's reader
    drops. A task reads its split in file order, so the generated row IDs order the split's lines, even after a retry.
    """
    folder = Folder(spark, root)

    def detect_read_options(path: str) -> tuple[str, str, bool] | None:
        skip_checksum = folder.is_local() and ":" in path.rpartition("/")[2]
        if not (head := folder.read_opening(path, HEAD_BYTES)):
            return None
        line_sep = "\r" if head.count(b"\r") > head.count(b"\n") + 1 else "\n"
        bom = (
            delimited.BYTE_ORDER_MARK
            if head.startswith(delimited.BYTE_ORDER_MARK)
            else b""
        )
        return line_sep, bom.decode(LATIN1), skip_checksum

    paths_by_options = defaultdict(list)
    with ThreadPoolExecutor(MAX_CONCURRENT_HEAD_READS) as pool:
        for path, read_options in zip(
            paths, pool.map(detect_read_options, paths), strict=True
        ):
            if read_options:
                paths_by_options[read_options].append(f"{root}/{path}")
    scans = (
        raw_reader(spark)
        .options(**(NO_CHECKSUM_OPTIONS if skip_checksum else {}))
        .text(source_paths, lineSep=line_sep)
        .select(
            to_relative_path(col("_metadata.file_path"), folder.absolute_path()),
            "_metadata.file_block_start",
            lit(bom),
            concat(decode(col("value").cast("binary"), LATIN1), lit(line_sep)),
            monotonically_increasing_id(),
        )
        for (line_sep, bom, skip_checksum), source_paths in paths_by_options.items()
    )
    return reduce(
        DataFrame.union, scans, spark.createDataFrame([], _LINE_SCHEMA).limit(0)
    )


def _align_blocks_to_records(blocks_df: DataFrame) -> DataFrame:
    """When a block starts inside a quoted field, move the rest of that record to the block where the record began."""
    continuations = materialize(_find_blocks_starting_in_quotes(blocks_df))
    if not continuations.n_rows:
        return blocks_df
    text = col("text")
    n_moved = zeroifnull("n_moved")
    head = struct(col("began_in").alias("block"), left(text, n_moved).alias("text"))
    tail = struct("block", substr(text, n_moved + 1).alias("text"))
    return materialize(
        blocks_df.join(broadcast_if_small(continuations), _BLOCK_KEY, "left")
        .select("path", col("block").alias("position"), inline(array(head, tail)))
        .filter(text != "")
        .groupBy(*_BLOCK_KEY)
        .agg(_concat_in_order("position").alias("text"))
    ).table


def _find_blocks_starting_in_quotes(blocks_df: DataFrame) -> DataFrame:
    """Return the blocks that continue a record, with the block it ``began_in`` and the length of the continuation.

    Each block is parsed twice, assuming it starts outside and then inside quotes. If both parses end in the same
    quote state, that state is independent of earlier blocks. Otherwise the block preserves or toggles the incoming state.
    A quote character is treated as unmatched only if nothing later in the file closes it.
    """
    text = col("text")
    quote_prefixed_text = concat(lit('"'), text)
    quote_states_df = blocks_df.select(
        *_BLOCK_KEY,
        delimited.ends_inside_quotes(text).cast("int").alias("from_outside"),
        delimited.ends_inside_quotes(quote_prefixed_text)
        .cast("int")
        .alias("from_inside"),
        delimited.has_closing_quote(text).alias("closes"),
        (length(delimited.first_complete_record(quote_prefixed_text)) - 1).alias(
            "record_end"
        ),
        length(text).alias("length"),
    )
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    n_toggles = count_if(from_outside > from_inside)
    known_state = when(from_outside == from_inside, from_outside + col("flips"))
    last_known_state = zeroifnull(
        last(known_state, ignorenulls=True).over(_preceding_blocks_window())
    )
    will_close = count_if("closes").over(_file_window()) > count_if("closes").over(
        _preceding_blocks_window()
    )
    has_record_end = col("record_end") > 0
    begins_record = ~col("starts_inside") | has_record_end
    return (
        quote_states_df.withColumn("flips", n_toggles.over(_preceding_blocks_window()))
        .withColumn(
            "starts_inside", ((last_known_state + col("flips")) % 2 == 1) & will_close
        )
        .withColumn(
            "began_in",
            F.max(when(begins_record, col("block"))).over(_preceding_blocks_window()),
        )
        .filter("starts_inside")
        .select(
            *_BLOCK_KEY,
            "began_in",
            when(has_record_end, col("record_end"))
            .otherwise(col("length"))
            .alias("n_moved"),
        )
    )


def _concat_in_order(order_column: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_column, "text")))["text"], ""
    )


def _to_bytes(column: str) -> Column:
    return encode(column, LATIN1)


def _sum_preceding(count: Column) -> Column:
    return zeroifnull(F.sum(count).over(_preceding_blocks_window())).alias("n_before")


def _file_window() -> WindowSpec:
    return Window.partitionBy("path")


def _ordered_file_window() -> WindowSpec:
    return _file_window().orderBy("block")


def _preceding_blocks_window() -> WindowSpec:
    return _ordered_file_window().rowsBetween(Window.unboundedPreceding, -1)
