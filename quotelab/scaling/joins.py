"""Many-to-one joins that tolerate heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, struct

from quotelab.scaling.workspace import MaterializedTable, materialize

BROADCAST_BYTES = 32 * 2**20
HOT_KEYS = 2_000


def broadcast_if_small(rows: MaterializedTable) -> DataFrame:
    """Return the DataFrame, with a broadcast hint if its measured size is at most ``BROADCAST_BYTES``."""
    return broadcast(rows.table) if rows.n_bytes <= BROADCAST_BYTES else rows.table


def attach_scalars(rows: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of the single-row ``scalars_df`` to every row, using a scalar subquery."""
    subquery = scalars_df.select(struct(*scalars_df.columns)).scalar()
    return rows.withColumn("figures", subquery).select(*rows.columns, "figures.*")


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    anti: bool = False,
    max_bytes: int | None = None,
) -> DataFrame:
    """Perform an inner or anti join without shuffling a hot key to a single task. ``rows`` may be a stream.

    ``lookup`` must have one row per key, with the key's frequency in ``n_rows``. It is materialized to measure
    its size, unless ``max_bytes``, a known upper bound, is within the broadcast threshold. A small lookup is
    broadcast in full. For a large one, only the ``HOT_KEYS`` most frequent keys are broadcast, so their rows are
    never shuffled; each remaining key then accounts for less than ``1 / HOT_KEYS`` of the rows.
    """
    if not on:
        return attach_scalars(rows, lookup)
    join_keys = list(on)
    join_type = "left_anti" if anti else "inner"
    if max_bytes is None or max_bytes > BROADCAST_BYTES:
        materialized = materialize(lookup)
        lookup = materialized.table
        max_bytes = materialized.n_bytes
    if max_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), join_keys, join_type)
    hot_lookup = broadcast(
        materialize(lookup.orderBy(desc("n_rows")).limit(HOT_KEYS)).table
    )
    cold_joined = rows.join(hot_lookup, join_keys, "left_anti").join(
        lookup, join_keys, join_type
    )
    return (
        cold_joined
        if anti
        else rows.join(hot_lookup, join_keys).unionByName(cold_joined)
    )
