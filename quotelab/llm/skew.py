"""Skew-resistant joins for cases where one shingle, word, line or document accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quotelab.scaling.workspace import MaterializedTable

# Broadcast size limits. Avoiding a shuffle of whole documents justifies more memory than avoiding a shuffle of keys.
BROADCAST_BYTES = 16 * 2**20
UNSALTED_BYTES = 2**19
HOT_KEYS = 10_000
ROWS_PER_SALT = 256
MAX_SALTS = 2**16
TILE_ROWS = 512


def join_size_aware(
    rows: DataFrame, lookup: MaterializedTable, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a non-skewed key, broadcasting the lookup table if its measured size is within ``BROADCAST_BYTES``."""
    return rows.join(
        broadcast(lookup.table) if lookup.n_bytes <= BROADCAST_BYTES else lookup.table,
        key,
        how,
    )


def join_salted(
    rows: DataFrame,
    lookup: MaterializedTable,
    key: str,
    frequencies: DataFrame | None = None,
    spread_by: Sequence[Column] = (),
) -> DataFrame:
    """Inner join to a lookup table, salting hot keys to distribute their rows across tasks.

    The lookup should have few rows per key, but they can be arbitrarily wide. Key frequencies are read from ``n_rows``
    in ``frequencies``, which defaults to the lookup itself. For a large lookup, only the ``HOT_KEYS`` most frequent
    keys are broadcast, without their payloads; any other key accounts for less than ``1 / HOT_KEYS`` of the rows.
    The salt is a hash of ``spread_by``, which defaults to all columns of ``rows``.
    """
    if lookup.n_bytes <= UNSALTED_BYTES:
        return rows.join(broadcast(lookup.table), key)
    hot_keys = broadcast(
        (lookup.table if frequencies is None else frequencies)
        .filter(col("n_rows") > ROWS_PER_SALT)
        .select(
            key,
            least(ceil(col("n_rows") / ROWS_PER_SALT), lit(MAX_SALTS)).alias("n_salts"),
        )
        .orderBy(desc("n_salts"), key)
        .limit(HOT_KEYS)
    )
    n_salts = coalesce("n_salts", lit(1))
    salted = (
        rows.join(hot_keys, key, "left")
        .withColumn("salt", _deterministic_salt(rows, n_salts, spread_by))
        .drop("n_salts")
    )
    replicated = (
        lookup.table.join(hot_keys, key, "left")
        .withColumn("salt", _explode_salts(n_salts))
        .drop("n_salts")
    )
    return salted.join(replicated, [key, "salt"]).drop("salt")


def join_tiled(
    probes: DataFrame, indexed: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Join ``probes`` (aliased ``x``) to ``indexed`` (aliased ``y``) on ``key`` and ``condition``.

    Every row must carry its key's probe count in ``n_probes`` and indexed row count in ``n_rows``. Each key's cross
    product is split into tiles of about ``TILE_ROWS`` by ``TILE_ROWS`` rows, which are distributed across tasks.
    """
    n_probe_salts, n_index_salts = (
        ceil(col(count) / TILE_ROWS) for count in ("n_probes", "n_rows")
    )
    left = probes.withColumn(
        "down", _deterministic_salt(probes, n_probe_salts)
    ).withColumn("across", _explode_salts(n_index_salts))
    right = indexed.withColumn(
        "across", _deterministic_salt(indexed, n_index_salts)
    ).withColumn("down", _explode_salts(n_probe_salts))
    same_tile = [
        col(f"x.{name}") == col(f"y.{name}") for name in (key, "down", "across")
    ]
    return left.alias("x").join(right.alias("y"), [*same_tile, condition])


def _deterministic_salt(
    rows: DataFrame, count: Column, hash_columns: Sequence[Column] = ()
) -> Column:
    """Return a salt in ``[0, count)`` that depends only on the row's values, so it is stable across task retries."""
    return pmod(xxhash64(*(hash_columns or rows.columns)), count)


def _explode_salts(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))
