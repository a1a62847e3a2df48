"""Streaming jobs that maintain quote tables from deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotelab.operators.cleaning import clean_quotes
from quotelab.operators.closes import filter_priced_quotes
from quotelab.operators.deliveries import (
    VERSION_COLUMNS,
    build_close_snapshot,
    filter_keyed_quotes,
    get_latest_sessions,
    get_latest_versions,
)
from quotelab.operators.frequencies import count_values
from quotelab.operators.outliers import filter_outside_fences, compute_fences
from quotelab.scaling.copies import deduplicate
from quotelab.schema import QUOTE_COLUMNS, QUOTE_KEY
from quotelab.sources.editions import VersionedOutput
from quotelab.sources.filesystem import escape_glob
from quotelab.sources.revisable import (
    RevisableTable,
    partition_by_hash,
    partition_by_period,
)
from quotelab.sources.tables import publish_table
from quotelab.streaming.runner import StreamJob, StreamTarget

SNAPSHOT_BUCKETS = 8


def append_clean_quotes(deliveries: DataFrame, target: StreamTarget) -> StreamJob:
    """Validate and append incoming quotes. The state store tracks every quote, so even late duplicates are dropped."""
    return target.append(clean_quotes(deliveries), "clean_quotes")


def keep_newest(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Merge two sets of quotes, keeping the latest version of each. The merge is order-independent and idempotent."""
    return get_latest_versions(stored.unionByName(delivered))


def upsert_quotes(
    deliveries: DataFrame, target: StreamTarget, period: str = "month"
) -> StreamJob:
    """Upsert the latest version for each session and code. Each batch rewrites only the affected partitions."""
    versions_df = filter_keyed_quotes(deliveries).select(
        *QUOTE_COLUMNS, "delivery_id", "received_at"
    )
    table = RevisableTable.like(
        versions_df,
        target.table("newest_quotes"),
        partition_by_period("seance", period),
    )
    return target.revise(
        versions_df,
        "newest_quotes",
        lambda batch_df, _: table.merge(batch_df, keep_newest),
        table.read,
    )


def track_latest_closes(
    deliveries: DataFrame, target: StreamTarget, buckets: int = SNAPSHOT_BUCKETS
) -> StreamJob:
    """Maintain a snapshot of each security's latest and previous close.

    Only two rows per security are stored, since an evicted session can never be one of the latest two again.
    """
    closes_df = filter_priced_quotes(filter_keyed_quotes(deliveries)).select(
        *QUOTE_KEY, "cloture", *VERSION_COLUMNS
    )
    table = RevisableTable.like(
        closes_df, target.table("latest_closes"), partition_by_hash("code", buckets)
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(
            batch_df,
            lambda stored, delivered: get_latest_sessions(
                stored.unionByName(delivered)
            ),
        )

    return target.revise(
        closes_df,
        "latest_closes",
        merge_batch,
        lambda: build_close_snapshot(table.read()),
    )


def raise_outlier_alerts(
    deliveries: DataFrame, history: DataFrame, target: StreamTarget
) -> StreamJob:
    """Append one alert per delivery whose close is outside the IQR fences of its security's history.

    The fences are persisted on the first run, so restarts use the same thresholds. Deduplication state holds
    only the IDs of deliveries that triggered an alert.
    """
    spark = deliveries.sparkSession
    path = target.table("fences")
    fences_output = VersionedOutput(spark, path)
    if not fences_output.current():
        price_counts_df = count_values(
            filter_priced_quotes(history).filter(col("code").isNotNull()),
            "cloture",
            ["code"],
        )
        publish_table(compute_fences(price_counts_df), path)
    fences_df = spark.read.parquet(escape_glob(fences_output.current()))
    alerts_df = filter_outside_fences(
        filter_priced_quotes(deliveries), "cloture", fences_df, ["code"]
    )
    alerts_df = alerts_df.select("delivery_id", "seance", "code", "cloture", "side")
    return target.append(deduplicate(alerts_df, ["delivery_id"]), "alerts")
