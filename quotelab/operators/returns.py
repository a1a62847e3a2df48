"""Daily log returns, and the risk metrics and pairwise correlations derived from them."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lag,
    least,
    log,
    regr_slope,
    rint,
    row_number,
    size,
    stddev_samp,
    struct,
    when,
    year,
)

from quotelab.functions.numbers import TOLERANCE
from quotelab.operators.closes import aggregate_daily_closes
from quotelab.operators.series import build_trading_calendar
from quotelab.scaling.cumulative import with_row_number
from quotelab.scaling.workspace import materialize, stage_to_parquet

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Returns with a lower standard deviation are treated as constant, so regression and correlation are undefined.
MIN_STDDEV = 1e-6
MIN_COMMON_DAYS = 20
TOP_PEERS = 5
TIE_DECIMALS = 9
# Maximum securities per block. Blocks are compared pairwise, as matrices with one row per common day.
BLOCK_CODES = 512
# Cohort width in trading days. Securities whose first returns fall in the same cohort go in adjacent blocks.
COHORT_DAYS = 500
# Maximum tasks used to compare one block with all blocks. Each task emits one top-k list per security.
NUM_STRIPES = 16

_BLOCK_SCHEMA = "block long, first_day int, last_day int, codes array<string>, days array<int>, present binary, centred binary"


def compute_daily_returns(quotes: DataFrame) -> DataFrame:
    """Return daily closes with the ``log_return`` since the previous trading day, or null if that day has no close."""
    code_window = Window.partitionBy("code").orderBy("day_no")
    is_consecutive = lag("day_no").over(code_window) == col("day_no") - 1
    log_return = when(
        is_consecutive, log("cloture") - log(lag("cloture").over(code_window))
    )
    closes = aggregate_daily_closes(quotes).join(
        broadcast(build_trading_calendar(quotes)), "seance"
    )
    return closes.select(
        "code", "seance", "day_no", "cloture", log_return.alias("log_return")
    )


def yearly_security_risk(quotes: DataFrame) -> DataFrame:
    """Compute volatility, beta and maximum drawdown for each security and year that has returns.

    The market return is the mean over all securities. It has one row per trading day, so it is safe to broadcast.
    """
    running_max = F.max("cloture").over(
        Window.partitionBy("code", "annee").orderBy("day_no")
    )
    returns = compute_daily_returns(quotes).withColumn("annee", year("seance"))
    drawdown = (1 - col("cloture") / running_max).alias("drawdown")
    staged_returns = stage_to_parquet(
        returns.select("code", "annee", "day_no", "log_return", drawdown), "returns"
    )
    market_returns = staged_returns.groupBy("day_no").agg(
        avg("log_return").alias("market")
    )
    market_has_variance = (
        stddev_samp(when(col("log_return").isNotNull(), col("market"))) >= MIN_STDDEV
    )
    return (
        staged_returns.join(broadcast(market_returns), "day_no")
        .groupBy("code", "annee")
        .agg(
            count("log_return").alias("n_returns"),
            _snap_to_zero(stddev_samp("log_return")).alias("volatility"),
            _snap_to_zero(
                when(market_has_variance, regr_slope("log_return", "market"))
            ).alias("beta"),
            _snap_to_zero(F.max("drawdown")).alias("max_drawdown"),
        )
        .filter(col("n_returns") > 0)
    )


def correlated_securities(quotes: DataFrame, top_k: int = TOP_PEERS) -> DataFrame:
    """Return each security's ``top_k`` peers, ranked by the correlation of their returns on common trading days.

    This is an exact, blockwise all-pairs search. The blocks are staged once and tasks read both sides of the
    Cartesian product from storage, so no series is shuffled once per peer. Pairs exist only as matrix cells within
    a task: each task emits its local ``top_k`` per security, and those candidates are then ranked globally.
    """
    blocks = _build_return_blocks(quotes)
    own_blocks = blocks.select(struct("*").alias("own"))
    peer_blocks = blocks.select(struct("*").alias("other")).coalesce(NUM_STRIPES)
    overlap_days = (
        least("own.last_day", "other.last_day")
        - greatest("own.first_day", "other.first_day")
        + 1
    )
    # Each task buffers its right-side partition in memory and streams the left, so only the left may be coalesced.
    tiles = peer_blocks.join(
        own_blocks.hint("shuffle_replicate_nl"), overlap_days >= MIN_COMMON_DAYS
    )
    candidate_schema = (
        "code string, peer_code string, n_common long, correlation double"
    )
    rank_window = Window.partitionBy("code").orderBy(
        rint(col("correlation") * 10**TIE_DECIMALS).desc(), "peer_code"
    )
    return (
        tiles.mapInArrow(
            lambda batches: _top_peers_in_partition(batches, top_k), candidate_schema
        )
        .select(
            "code",
            row_number().over(rank_window).alias("place"),
            "peer_code",
            "n_common",
            "correlation",
        )
        .filter(col("place") <= top_k)
    )


def _build_return_blocks(quotes: DataFrame) -> DataFrame:
    """Group the securities that have enough returns into blocks, staged as one row per block.

    A block holds securities quoted over a similar period, which keeps unneeded days out of each block comparison.
    """
    returns = compute_daily_returns(quotes).filter(col("log_return").isNotNull())
    series = returns.groupBy("code").agg(
        F.min("day_no").alias("first_day"),
        F.max("day_no").alias("last_day"),
        collect_list(struct("day_no", "log_return")).alias("returns"),
    )
    series = stage_to_parquet(
        series.filter(size("returns") >= MIN_COMMON_DAYS), "return-series"
    )
    periods = materialize(
        series.select(
            "code", floor(col("first_day") / COHORT_DAYS).alias("cohort"), "last_day"
        )
    )
    numbered = with_row_number(periods, [], ["cohort", "last_day", "code"], "number")
    block_ids = numbered.select(
        "code", floor((col("number") - 1) / BLOCK_CODES).alias("block")
    )
    blocks = (
        series.select("code", "returns")
        .join(block_ids, "code")
        .groupBy("block")
        .applyInArrow(_pack_block, _BLOCK_SCHEMA)
    )
    return stage_to_parquet(blocks, "return-blocks", rows_per_file=1)


def _pack_block(series: pa.Table) -> pa.Table:
    """Serialise a block as one row: a day-by-code presence bitmap, and the returns centred on each code's mean."""
    series = series.sort_by("code")
    codes = series["code"].combine_chunks()
    return_lists = series["returns"].combine_chunks()
    col_idx = return_lists.value_parent_indices().to_numpy()
    flat_returns = return_lists.flatten()
    days, row_idx = np.unique(
        flat_returns.field("day_no").to_numpy(), return_inverse=True
    )
    values = flat_returns.field("log_return").to_numpy()
    present = np.zeros((len(days), len(codes)), bool)
    centred = np.zeros((len(days), len(codes)))
    present[row_idx, col_idx] = True
    centred[row_idx, col_idx] = (
        values - (np.bincount(col_idx, values) / np.bincount(col_idx))[col_idx]
    )
    binary_type = (
        pa.large_binary() if pa.types.is_large_string(codes.type) else pa.binary()
    )
    return pa.table(
        {
            "block": series["block"][:1],
            "first_day": days[:1],
            "last_day": days[-1:],
            "codes": pa.ListArray.from_arrays([0, len(codes)], codes),
            "days": pa.ListArray.from_arrays([0, len(days)], days),
            "present": pa.array([np.packbits(present, axis=1).tobytes()], binary_type),
            "centred": pa.array([centred[present].tobytes()], binary_type),
        }
    )


def _align_on_common_days(
    block: pa.StructScalar, other_block: pa.StructScalar
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's centred returns and 0/1 presence mask, restricted to the days it shares with ``other_block``."""
    days = block["days"].values.to_numpy()
    is_common_day = np.isin(days, other_block["days"].values.to_numpy())
    bitmap = np.frombuffer(block["present"].as_buffer(), np.uint8).reshape(
        len(days), -1
    )
    present = np.unpackbits(bitmap, axis=1, count=len(block["codes"])).view(bool)
    value_mask = np.repeat(is_common_day, present.sum(axis=1))
    present = present[is_common_day]
    centred = np.zeros(present.shape)
    centred[present] = np.frombuffer(block["centred"].as_buffer())[value_mask]
    return centred, present.astype(float)


def _top_peers_in_tile(
    own_block: pa.StructScalar, peer_block: pa.StructScalar, top_k: int
) -> pa.Table:
    """Return the ``top_k`` most correlated peers in ``peer_block`` for each security in ``own_block``."""
    (x, mask_x), (y, mask_y) = _align_on_common_days(
        own_block, peer_block
    ), _align_on_common_days(peer_block, own_block)
    x, mask_x = x.T, mask_x.T
    n_common = mask_x @ mask_y
    sum_x = x @ mask_y
    sum_y = mask_x @ y
    with np.errstate(all="ignore"):
        ss_x = x**2 @ mask_y - sum_x**2 / n_common
        ss_y = mask_x @ y**2 - sum_y**2 / n_common
        correlations = np.clip(
            (x @ y - sum_x * sum_y / n_common) / np.sqrt(ss_x * ss_y), -1, 1
        )
    both_have_variance = np.minimum(ss_x, ss_y) >= MIN_STDDEV**2 * (n_common - 1)
    correlations[np.abs(correlations) <= TOLERANCE] = 0
    is_valid_pair = both_have_variance & (n_common >= MIN_COMMON_DAYS)
    if own_block["block"] == peer_block["block"]:
        np.fill_diagonal(is_valid_pair, False)

    # Codes are sorted within a block, so argmax breaks ties in favour of the smallest code.
    remaining_scores = np.where(
        is_valid_pair, correlations.round(TIE_DECIMALS), -np.inf
    )
    for _ in range(min(top_k, remaining_scores.shape[1])):
        remaining_scores[
            np.arange(len(remaining_scores)), remaining_scores.argmax(axis=1)
        ] = -np.inf
    row_idx, col_idx = np.nonzero(is_valid_pair & (remaining_scores == -np.inf))
    return pa.table(
        {
            "code": own_block["codes"].values.take(row_idx),
            "peer_code": peer_block["codes"].values.take(col_idx),
            "n_common": n_common[row_idx, col_idx].astype(np.int64),
            "correlation": correlations[row_idx, col_idx],
            "row": row_idx,
            "score": correlations[row_idx, col_idx].round(TIE_DECIMALS),
        }
    )


def _top_peers_in_partition(
    batches: Iterator[pa.RecordBatch], top_k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each security's ``top_k`` peers across all block pairs in one partition."""
    top_by_block = {}
    sort_keys = [
        ("row", "ascending"),
        ("score", "descending"),
        ("peer_code", "ascending"),
    ]
    for batch in batches:
        for own_block, peer_block in zip(batch["own"], batch["other"]):
            block_id = own_block["block"].as_py()
            candidates = _top_peers_in_tile(own_block, peer_block, top_k)
            if block_id in top_by_block:
                candidates = pa.concat_tables(
                    [top_by_block[block_id], candidates]
                ).sort_by(sort_keys)
                row_idx = candidates["row"].to_numpy()
                candidates = candidates.filter(
                    np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx) < top_k
                )
            top_by_block[block_id] = candidates
    for candidates in top_by_block.values():
        yield from candidates.drop_columns(["row", "score"]).to_batches()


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)
