"""Deduplicate delivered quotes and corrections, then upsert them into or reconcile them with the stored history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from quotelab.functions.dates import to_utc_date
from quotelab.operators.cleaning import has_key, is_complete, nullify_non_finite
from quotelab.operators.quality import close_quality_aggregates
from quotelab.scaling.joins import skew_safe_join
from quotelab.scaling.workspace import materialize
from quotelab.schema import MEASURE_COLUMNS, QUOTE_KEY

# Versions are ordered by arrival time. Ties go to the higher delivery id.
VERSION_COLUMNS = ("received_at", "delivery_id")

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def filter_keyed_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the rows that have a session and a code, replacing non-finite amounts with null."""
    return nullify_non_finite(quotes).filter(has_key())


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per session and code. Each task deduplicates its own rows before the shuffle."""
    latest_first = Window.partitionBy(*QUOTE_KEY).orderBy(*map(desc, VERSION_COLUMNS))
    return (
        deliveries.withColumn("age", row_number().over(latest_first))
        .filter(col("age") == 1)
        .drop("age")
    )


def get_latest_sessions(closes: DataFrame) -> DataFrame:
    """Return the latest delivery for each of a code's two most recent sessions."""
    recency = row_number().over(Window.partitionBy("code").orderBy(desc("seance")))
    return (
        get_latest_versions(closes)
        .withColumn("recency", recency)
        .filter(col("recency") <= 2)
        .drop("recency")
    )


def build_close_snapshot(latest_sessions: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`get_latest_sessions` to one row per code, with its last and previous close."""
    has_previous = count("*") == 2
    return latest_sessions.groupBy("code").agg(
        F.max("seance").alias("seance"),
        max_by("cloture", "seance").alias("cloture"),
        when(has_previous, F.min("seance")).alias("previous_seance"),
        when(has_previous, min_by("cloture", "seance")).alias("previous_close"),
    )


def apply_deliveries(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert the latest delivery per session and code, replacing all stored rows with that key.

    Each stored row has an ``outcome``: ``kept`` for original rows, ``updated`` for delivered rows that replaced
    original ones, and ``inserted`` for other delivered rows. Delivered rows retain their version columns, so the
    upsert is idempotent and an out-of-order delivery never overwrites a newer one.
    """
    outcome = col("outcome")
    key_cols = list(QUOTE_KEY)
    prior_deliveries = history.filter(outcome != KEPT).drop("outcome")
    stored_keys = (
        history.filter(has_key())
        .groupBy(*key_cols)
        .agg(
            count("*").alias("n_rows"),
            bool_or(outcome != INSERTED).alias("had_original"),
        )
    )
    latest = materialize(
        get_latest_versions(prior_deliveries.unionByName(deliveries)).join(
            stored_keys, key_cols, "left"
        )
    )
    updated_keys = latest.table.filter("had_original").select(*key_cols, "n_rows")
    originals = history.filter(outcome == KEPT)
    unchanged = skew_safe_join(
        originals.filter(has_key()),
        updated_keys,
        key_cols,
        anti=True,
        max_bytes=latest.n_bytes,
    )
    upserts = latest.table.withColumn(
        "outcome", when(col("had_original"), UPDATED).otherwise(INSERTED)
    )
    return (
        originals.filter(~has_key())
        .unionByName(unchanged)
        .unionByName(upserts.select(*history.columns))
    )


def reconcile_feed(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count, per delivered session, the codes that match the history, differ from it, are new or were not delivered.

    Uses a union and aggregation instead of a join to avoid skew: a code with many stored versions is partially
    aggregated in every task, whereas a join would shuffle all of its rows to one task.
    """
    delivered = filter_keyed_quotes(deliveries)
    # Safe to broadcast: there is at most one row per session date.
    sessions = broadcast(delivered.select("seance").distinct())
    stored = filter_keyed_quotes(history).join(sessions, "seance", "left_semi")
    is_new = col("is_new")
    unioned = stored.select(
        *QUOTE_KEY, *MEASURE_COLUMNS, lit(False).alias("is_new")
    ).unionByName(
        get_latest_versions(delivered).select(
            *QUOTE_KEY, *MEASURE_COLUMNS, lit(True).alias("is_new")
        )
    )
    in_feed = col("sent")
    in_history = col("held")
    is_match = col("same")
    return (
        unioned.groupBy(*QUOTE_KEY, *MEASURE_COLUMNS)
        .agg(bool_or(is_new).alias("sent"), bool_or(~is_new).alias("held"))
        .groupBy(*QUOTE_KEY)
        .agg(
            bool_or(in_feed).alias("sent"),
            bool_or(in_history).alias("held"),
            bool_or(in_feed & in_history).alias("same"),
        )
        .groupBy("seance")
        .agg(
            count_if(is_match).alias("n_same"),
            count_if(in_feed & in_history & ~is_match).alias("n_different"),
            count_if(~in_history).alias("n_new"),
            count_if(~in_feed).alias("n_undelivered"),
        )
    )


def feed_quality(deliveries: DataFrame) -> DataFrame:
    """Count late, undated and incomplete deliveries, and zero or missing closes, per UTC arrival date."""
    arrivals = deliveries.withColumn("received_on", to_utc_date(col("received_at")))
    return arrivals.groupBy("received_on").agg(
        count("*").alias("n_deliveries"),
        count_if(col("seance") < col("received_on")).alias("n_late"),
        count_if(col("seance").isNull()).alias("n_undated"),
        count_if(~is_complete()).alias("n_incomplete"),
        *close_quality_aggregates(),
    )
