"""Exact deduplication by two-pass Bloom filtering, in built-in functions only.

The first pass builds a filter of the hashes that may occur more than once. In the second pass only the rows that hit
it are shuffled and compared; all others are known to be unique and pass straight through.

Texts are equal if they are identical after deleting spaces, tabs and line breaks (U+0020, U+0009 to U+000D). Null,
empty and blank texts are therefore all equal. Of equal texts the one with the most code points stays, then the one
with the smallest ``doc_id``, null last. Of rows that tie even there, exactly one stays.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    char_length,
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    replace,
    sha2,
    shiftleft,
    shiftright,
    struct,
    try_sum,
    when,
    xxhash64,
    zeroifnull,
)

from quotelab.llm.staging import stage_table
from quotelab.scaling.joins import skew_safe_join
from quotelab.scaling.workspace import add_pushdown_barrier

IGNORED_CHARACTERS = " \t\n\v\f\r"

# A hash picks one block of the filter, and one of 15 four-bit counters in each of the block's four lanes.
LANES = 4
COUNTERS_PER_LANE = 15
COUNTER_MAX = 15
COUNTER_LOW_BIT_MASK = int("1" * COUNTERS_PER_LANE, 16)
ROWS_PER_BLOCK = 2
# The filter is broadcast with 16 bytes per block in use: 32 MB at most, for up to about ten million repeated texts.
MAX_FILTER_BLOCKS = 2**21


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """A blocked Bloom filter of repeated hashes: it may hold a unique one, but lacks no repeated one."""

    blocks: DataFrame
    n_blocks: int

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows whose ``text_sha256`` is surely unique, and those where it may repeat. Neither is shuffled."""
        block = _block_index("text_sha256", self.n_blocks)
        wanted = sum(
            shiftleft(_counter_increment("text_sha256", lane), lane)
            for lane in range(LANES)
        )
        hit = (block == col("block")) & (col("bits").bitwiseAND(wanted) == wanted)
        blocks = broadcast(self.blocks)
        return rows.join(blocks, hit, "left_anti"), rows.join(blocks, hit, "left_semi")


def build_duplicate_filter(
    rows: DataFrame, n_rows: int, max_blocks: int = MAX_FILTER_BLOCKS
) -> DuplicateBloomFilter:
    """Count every ``text_sha256`` in a counting Bloom filter, and keep the counters that reach two.

    The counters are summed in every task before the shuffle, so a text with a billion copies is one row per task.
    The result is folded to ``max_blocks`` blocks. With more repeated texts than those hold well, more unique rows
    are shuffled; the result of deduplication never changes.
    """
    n_counted = 2 ** (n_rows // ROWS_PER_BLOCK).bit_length()
    n_blocks = min(n_counted, 2 ** (max_blocks.bit_length() - 1))
    counted = rows.groupBy(_block_index("text_sha256", n_counted).alias("block")).agg(
        count("*").alias("n_rows"),
        *(
            try_sum(_counter_increment("text_sha256", n)).alias(f"lane{n}")
            for n in range(LANES)
        ),
    )
    # A counter may have overflowed in a block with many rows, so such a block lets everything through.
    lanes = [
        when(col("n_rows") > COUNTER_MAX, COUNTER_LOW_BIT_MASK).otherwise(
            _at_least_two_mask(col(f"lane{lane}"))
        )
        for lane in range(LANES)
    ]
    blocks = (
        counted.filter(reduce(operator.and_, (lane != 0 for lane in lanes)))
        .groupBy(col("block").bitwiseAND(n_blocks - 1).alias("block"))
        .agg(
            bit_or(sum(shiftleft(lane, n) for n, lane in enumerate(lanes))).alias(
                "bits"
            )
        )
    )
    return DuplicateBloomFilter(stage_table(blocks, "repeat-filter").table, n_blocks)


def group_exact_duplicates(
    documents: DataFrame, max_filter_blocks: int = MAX_FILTER_BLOCKS
) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The texts are read once, and never shuffled. No other column is returned.
    """
    ranked = documents.select(
        _dedup_sort_key(monotonically_increasing_id()).alias("rank"), _text_sha256()
    )
    hashes = stage_table(ranked, "text-hashes")
    unique, suspects = build_duplicate_filter(
        hashes.table, hashes.n_rows, max_filter_blocks
    ).split(hashes.table)
    groups = suspects.groupBy("text_sha256").agg(
        F.min("rank").alias("best"), count("*").alias("n_rows")
    )
    alone = unique.withColumns({"best": col("rank"), "n_rows": lit(1).cast("long")})
    return alone.unionByName(skew_safe_join(suspects, groups, ["text_sha256"])).select(
        "rank.doc_id",
        col("best.doc_id").alias("keep_id"),
        col("n_rows").alias("group_size"),
        (col("rank") == col("best")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, max_filter_blocks: int = MAX_FILTER_BLOCKS
) -> DataFrame:
    """The rows that stay, with all their columns. A task sends on at most one row of each repeated text."""
    hashed = documents.select(
        struct("*").alias("row"),
        _dedup_sort_key(xxhash64("text")).alias("rank"),
        _text_sha256(),
    )
    repeats = build_duplicate_filter(hashed, documents.count(), max_filter_blocks)
    unique, suspects = repeats.split(add_pushdown_barrier(hashed, "text_sha256"))
    winners = suspects.groupBy("text_sha256").agg(min_by("row", "rank").alias("row"))
    return unique.select("row.*").union(winners.select("row.*"))


def _text_sha256() -> Column:
    # Plain replacements work on the UTF-8 bytes, and together take half the time of one regular expression.
    bare = reduce(
        lambda text, space: replace(text, lit(space)),
        IGNORED_CHARACTERS,
        coalesce("text", lit("")),
    )
    return sha2(bare, 256).alias("text_sha256")


def _dedup_sort_key(tie_breaker: Column) -> Column:
    """Sorts the row that stays first."""
    return struct(
        (-zeroifnull(char_length("text"))).alias("shortness"),
        isnull("doc_id").alias("nameless"),
        col("doc_id").alias("doc_id"),
        tie_breaker.alias("tie_breaker"),
    )


def _block_index(digest: str, n_blocks: int) -> Column:
    return xxhash64(digest).bitwiseAND(n_blocks - 1)


def _counter_increment(digest: str, lane: int) -> Column:
    """A one in the counter that the hash picks in this lane."""
    position = pmod(xxhash64(digest, lit(lane)), COUNTERS_PER_LANE).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), 4 * position)


def _at_least_two_mask(counters: Column) -> Column:
    """The lowest bit of every counter in which a higher bit is set."""
    return reduce(
        Column.bitwiseOR, (shiftright(counters, n) for n in (1, 2, 3))
    ).bitwiseAND(COUNTER_LOW_BIT_MASK)
