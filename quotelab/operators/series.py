"""Per-security price time series and per-session market activity.

Windows here run over one row per security and session, so their size is bounded by the trading calendar.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    month,
    posexplode,
    row_number,
    sequence,
    sort_array,
    year,
    zeroifnull,
)

from quotelab.functions.numbers import sum_counts, total
from quotelab.operators.cleaning import clean_quotes, drop_undated
from quotelab.operators.closes import aggregate_daily_closes, filter_identified_quotes

ROLLING_WINDOW_SESSIONS = 20


def build_trading_calendar(quotes: DataFrame) -> DataFrame:
    """Return the distinct sessions, numbered in order as ``day_no``. At up to 366 rows a year, it is safe to broadcast."""
    sessions = drop_undated(quotes).select("seance").distinct()
    sorted_sessions = sessions.agg(sort_array(collect_list("seance")).alias("sessions"))
    return sorted_sessions.select(posexplode("sessions").alias("day_no", "seance"))


def find_session_gaps(quotes: DataFrame) -> DataFrame:
    """Return the gaps of one or more trading days between consecutive quotes of each security."""
    quoted_sessions = (
        drop_undated(filter_identified_quotes(quotes))
        .select("code", "seance")
        .distinct()
    )
    n_missed = col("day_no") - lag("day_no").over(_security_window()) - 1
    return (
        quoted_sessions.join(broadcast(build_trading_calendar(quotes)), "seance")
        .select(
            "code",
            lag("seance").over(_security_window()).alias("last_before"),
            col("seance").alias("first_after"),
            n_missed.cast("long").alias("n_missed"),
        )
        .filter(col("n_missed") > 0)
    )


def forward_fill_closes(quotes: DataFrame) -> DataFrame:
    """Forward-fill closes over every trading day from a security's first price to its last, adding ``days_stale``."""
    calendar = broadcast(build_trading_calendar(quotes))
    days_to_fill = zeroifnull(
        lead("day_no").over(_security_window()) - col("day_no") - 1
    )
    return (
        aggregate_daily_closes(quotes)
        .join(calendar, "seance")
        .select(
            "code",
            "cloture",
            col("seance").alias("priced_on"),
            "day_no",
            days_to_fill.alias("days_held"),
        )
        .withColumn("days_stale", explode(sequence(lit(0), "days_held")))
        .withColumn("day_no", col("day_no") + col("days_stale"))
        .join(calendar, "day_no")
        .select(
            "code", "seance", "cloture", "priced_on", col("days_stale").cast("long")
        )
    )


def compute_rolling_close_trend(
    quotes: DataFrame, window_size: int = ROLLING_WINDOW_SESSIONS
) -> DataFrame:
    """Return daily closes with their ratio to the previous close and a moving average over ``window_size`` closes."""
    rolling_window = _security_window().rowsBetween(1 - window_size, Window.currentRow)
    return aggregate_daily_closes(quotes).select(
        "code",
        "seance",
        "cloture",
        (col("cloture") / lag("cloture").over(_security_window())).alias("close_ratio"),
        avg("cloture").over(rolling_window).alias("moving_mean"),
        least(row_number().over(_security_window()), lit(window_size)).alias(
            "n_in_mean"
        ),
    )


def monthly_security_bars(quotes: DataFrame) -> DataFrame:
    """Compute the first, last, min, max and mean daily close and the total volume per security and month."""
    return (
        aggregate_daily_closes(quotes)
        .groupBy("code", year("seance").alias("annee"), month("seance").alias("mois"))
        .agg(
            count("*").alias("n_sessions"),
            min_by("cloture", "seance").alias("first_close"),
            max_by("cloture", "seance").alias("last_close"),
            F.min("cloture").alias("min_close"),
            F.max("cloture").alias("max_close"),
            avg("cloture").alias("mean_close"),
            total("volume").alias("total_volume"),
        )
    )


def daily_market_summary(quotes: DataFrame) -> DataFrame:
    """Clean the quotes and aggregate trading activity per session and quotation group."""
    count_cols = {"total_volume": "quantite_negociee", "total_trades": "nb_transaction"}
    per_code = (
        clean_quotes(drop_undated(quotes))
        .fillna("", ["groupe"])
        .groupBy("seance", "groupe", "code")
        .agg(
            count("*").alias("n_rows"),
            bool_or(col("quantite_negociee") > 0).alias("traded"),
            *(
                sum_counts(source_col).alias(name)
                for name, source_col in count_cols.items()
            ),
            F.sum("capitaux").alias("turnover"),
        )
    )
    return per_code.groupBy("seance", "groupe").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_codes"),
        count_if("traded").alias("n_traded"),
        *(total(name).alias(name) for name in count_cols),
        zeroifnull(F.sum("turnover")).alias("total_turnover"),
    )


def _security_window() -> WindowSpec:
    return Window.partitionBy("code").orderBy("seance")
