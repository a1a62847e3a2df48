"""Compute 64-bit word shingle hashes and count the shingles that are exclusive to each document."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotelab.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    mix64,
    lengths_to_offsets,
    run_start_mask,
)
from quotelab.llm.batches import SLICE_BYTES, slice_text_batches

# Hash buckets per input partition for counting shingles. Using several keeps each bucket smaller than a partition.
BUCKETS_PER_PARTITION = 4
PACKED_SCHEMA = "bucket long, owners binary, values binary"


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles concatenated into one array, and the shingle count per text.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than ``width`` words
    yields a single shingle of all its words, and a text with no words yields none.
    """
    words = Words.split(pc.ascii_lower(texts))
    hashes = words.hashes()
    text_indices = words.owners()
    n_remaining = words.offsets[1:][text_indices] - np.arange(len(hashes))
    shingles = hashes.copy()
    for shift in range(1, width):
        shingles *= GOLDEN_RATIO_64
        shingles[:-shift] += hashes[shift:] * (n_remaining[:-shift] > shift)
    is_start = (n_remaining >= width) | run_start_mask(text_indices)
    shingles = mix64(shingles[is_start])
    text_indices = text_indices[is_start]
    for start, stop in itertools.pairwise(
        lengths_to_offsets(np.bincount(text_indices)).tolist()
    ):
        shingles[start:stop].sort()
    is_first = run_start_mask(text_indices, shingles)
    return shingles[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def count_exclusive_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return ``n_private`` per ``owner``: a lower bound on the shingles of its ``text`` that occur in no other row.

    Shingles are shuffled in packed arrays, each identified by a bucket number and 32 more hash bits. Partial counts
    are then shuffled by owner in the same format. The rare hash collisions can only lower a count.

    Owners missing from the result, such as those with multiple rows, have no shingles known to be exclusive.
    """
    n_buckets = BUCKETS_PER_PARTITION * max(texts.rdd.getNumPartitions(), 1)

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 4 * SLICE_BYTES):
            shingles, counts = compute_shingle_sets(batch["text"], width)
            # Two occurrences are enough to show that a shingle is shared, so emit at most two per slice.
            order = np.argsort(shingles)
            sorted_shingles = shingles[order]
            keep_mask = np.ones(len(shingles), bool)
            keep_mask[order[2:][sorted_shingles[2:] == sorted_shingles[:-2]]] = False
            shingles = shingles[keep_mask]
            owners = np.repeat(batch["owner"].to_numpy(), counts)[keep_mask]
            yield _pack_buckets(shingles, owners, shingles, n_buckets)

    def count_exclusive(bucket: pa.Table) -> pa.Table:
        owners, shingles = _unpack_bucket(bucket)
        # Packing each shingle with its index and sorting directly is several times faster than argsort.
        entries = np.sort(
            shingles.astype(np.uint64) << np.uint64(32)
            | np.arange(len(shingles), dtype=np.uint64)
        )
        is_first = run_start_mask(entries >> np.uint64(32))
        exclusive_indices = entries[is_first & np.append(is_first[1:], True)].astype(
            np.uint32
        )
        owners, counts = np.unique(owners[exclusive_indices], return_counts=True)
        return pa.table(
            _pack_buckets(mix64(owners.view(np.uint64)), owners, counts, n_buckets)
        )

    def sum_by_owner(bucket: pa.Table) -> pa.Table:
        counts = pa.table(list(_unpack_bucket(bucket)), ["owner", "n"])
        totals = counts.group_by("owner", use_threads=False).aggregate([("n", "sum")])
        return pa.table(
            {"owner": totals["owner"], "n_private": totals["n_sum"].cast(pa.int64())}
        )

    partial_counts = (
        texts.mapInArrow(bucket_shingles, PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_exclusive, PACKED_SCHEMA)
    )
    exclusive_counts = partial_counts.groupBy("bucket").applyInArrow(
        sum_by_owner, "owner long, n_private long"
    )
    return exclusive_counts.join(
        texts.groupBy("owner").count().filter("count > 1"), "owner", "left_anti"
    )


def _pack_buckets(
    hashes: np.ndarray, owners: np.ndarray, values: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack the owners and the low 32 bits of the values into one row per non-empty hash bucket."""
    buckets = ((hashes >> np.uint64(32)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(run_start_mask(buckets[order]))

    def to_binary_array(array: np.ndarray) -> pa.Array:
        offsets = (np.append(starts, len(array)) * array.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(array)]
        )

    packed = [
        to_binary_array(array[order]) for array in (owners, values.astype(np.uint32))
    ]
    return pa.record_batch(
        [buckets[order[starts]].astype(np.int64), *packed],
        ["bucket", "owners", "values"],
    )


def _unpack_bucket(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    owners, values = (
        b"".join(bucket[name].to_numpy()) for name in ("owners", "values")
    )
    return np.frombuffer(owners, np.int64), np.frombuffer(values, np.uint32)
