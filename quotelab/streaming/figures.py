"""Streaming aggregations over quote deliveries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import zeroifnull

from quotelab.operators.closes import with_year, yearly_closes
from quotelab.operators.deliveries import (
    VERSION_COLUMNS,
    feed_quality,
    filter_keyed_quotes,
)
from quotelab.operators.rankings import compute_mean_closes, top_codes_per_year
from quotelab.operators.statistics import monthly_means, compute_yearly_moments
from quotelab.scaling.copies import deduplicate
from quotelab.schema import CLOSE_COLUMNS, QUOTE_KEY
from quotelab.sources.revisable import (
    RevisableTable,
    Split,
    partition_by_value,
    partition_by_period,
    unpartitioned,
)
from quotelab.streaming.quotes import keep_newest
from quotelab.streaming.runner import StreamJob, StreamTarget


def track_yearly_close_stats(deliveries: DataFrame, target: StreamTarget) -> StreamJob:
    """Maintain the yearly count, mean, standard deviation, min and max of the close over deduplicated deliveries."""
    stats_df = compute_yearly_moments(
        yearly_closes(_deduplicate_deliveries(deliveries))
    )
    return _store_aggregates(stats_df, target, "yearly_stats", "annee", unpartitioned())


def track_feed_quality(deliveries: DataFrame, target: StreamTarget) -> StreamJob:
    """Maintain data quality metrics per arrival date over deduplicated deliveries."""
    metrics_df = feed_quality(_deduplicate_deliveries(deliveries))
    return _store_aggregates(
        metrics_df,
        target,
        "feed_quality",
        "received_on",
        partition_by_period("received_on", "year"),
    )


def track_top_codes(deliveries: DataFrame, target: StreamTarget) -> StreamJob:
    """Maintain each year's top ten codes by mean close. All means are stored, since a code can drop out of the top ten."""
    updates_df = compute_mean_closes(
        yearly_closes(_deduplicate_deliveries(deliveries)), "annee", "code"
    )
    means_table = RevisableTable.like(
        updates_df, target.table("code_means"), partition_by_value("annee")
    )
    ranking_table = RevisableTable.like(
        top_codes_per_year(means_table.read([])),
        target.table("top_codes"),
        partition_by_value("annee"),
    )

    def update_ranking(batch_df: DataFrame, _: int) -> None:
        if years := means_table.merge(batch_df, _upsert_by_key("annee", "code")):
            ranking_table.replace(top_codes_per_year(means_table.read(years)))

    return target.revise(updates_df, "top_codes", update_ranking, ranking_table.read)


def track_corrected_monthly_means(
    deliveries: DataFrame, target: StreamTarget
) -> StreamJob:
    """Maintain each month's mean close over the latest version of every quote.

    Affected months are recomputed from their stored closes. Subtracting superseded values from a running sum
    would be cheaper, but an erroneous, very large close would leave a permanent floating-point error in the sum.
    """
    versions_df = filter_keyed_quotes(deliveries).select(
        *QUOTE_KEY, zeroifnull("cloture").alias("cloture"), *VERSION_COLUMNS
    )
    closes_table = RevisableTable.like(
        versions_df,
        target.table("newest_closes"),
        partition_by_period("seance", "month"),
    )

    def compute_means(months: list[int]) -> DataFrame:
        return monthly_means(with_year(closes_table.read(months))).withColumnRenamed(
            "n_rows", "n_quotes"
        )

    means_table = RevisableTable.like(
        compute_means([]), target.table("monthly_means"), unpartitioned()
    )

    def update_means(batch_df: DataFrame, _: int) -> None:
        if months := closes_table.merge(batch_df, keep_newest):
            means_table.replace(
                _upsert_by_key("annee", "mois")(
                    means_table.read(), compute_means(months)
                )
            )

    return target.revise(versions_df, "monthly_means", update_means, means_table.read)


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    return deduplicate(
        deliveries.select(*VERSION_COLUMNS, *CLOSE_COLUMNS), ["delivery_id"]
    )


def _upsert_by_key(*key_columns: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    return lambda existing_df, updates_df: existing_df.join(
        updates_df, list(key_columns), "left_anti"
    ).unionByName(updates_df)


def _store_aggregates(
    aggregates_df: DataFrame,
    target: StreamTarget,
    name: str,
    key_column: str,
    partition_spec: Split,
) -> StreamJob:
    """Upsert a streaming aggregate into a table. Each batch contains the new totals for its keys, not increments."""
    table = RevisableTable.like(aggregates_df, target.table(name), partition_spec)
    return target.revise(
        aggregates_df,
        name,
        lambda batch_df, _: table.merge(batch_df, _upsert_by_key(key_column)),
        table.read,
    )
