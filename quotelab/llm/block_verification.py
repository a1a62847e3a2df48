"""Block-wise Jaccard verification, which avoids materializing one row per pair when candidates are dense."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    count,
    explode,
    pmod,
    xxhash64,
)

from quotelab.llm.set_similarity import Jaccard
from quotelab.llm.skew import join_salted
from quotelab.llm.staging import stage_table
from quotelab.scaling.workspace import MaterializedTable

# Each task compares about CELL_SETS x CELL_SETS sets, using MEMBERS_PER_PRODUCT common members per matrix product.
CELL_SETS = 256
MEMBERS_PER_PRODUCT = 4096


def find_best_matches_in_blocks(
    block_pairs: DataFrame, sets: MaterializedTable, jaccard: Jaccard
) -> MaterializedTable:
    """Match each set in a ``guest`` block to the most similar set in the ``host`` block, if it meets the threshold.

    ``block_pairs`` contains distinct (``guest``, ``host``) pairs, with the approximate number of sets in the guest
    block in ``n_guests``. ``sets`` contains the block id (``cell``) and ``members`` of each ``set_id``. The output
    has the same format as :meth:`Jaccard.verify`.
    """
    numerator = jaccard.numerator
    denominator = jaccard.denominator

    def find_best_matches(group: pa.Table) -> pa.Table:
        is_host = group["cell"].to_numpy() == group["host"].to_numpy()
        guest_sets = group.filter(~is_host)
        host_sets = group.filter(is_host).sort_by("set_id")
        intersections, unions = _intersection_and_union_sizes(guest_sets, host_sets)
        best_idx = np.arange(len(guest_sets)), np.argmax(intersections / unions, axis=1)
        matches = [
            guest_sets["set_id"],
            host_sets["set_id"].take(best_idx[1]),
            intersections[best_idx],
            unions[best_idx],
        ]
        matches = pa.table(matches, ["set_id", "other_id", "n_shared", "n_either"])
        return matches.filter(
            intersections[best_idx] * denominator >= unions[best_idx] * numerator
        )

    schema = "set_id long, other_id long, n_shared long, n_either long"
    joined_df = _join_sets_to_blocks(block_pairs, sets).select(
        "host", "sitting", "cell", "set_id", "members"
    )
    return stage_table(
        joined_df.groupBy("host", "sitting").applyInArrow(find_best_matches, schema),
        "similar-pairs",
        lasting=True,
    )


def count_matches_in_blocks(
    block_pairs: DataFrame, sets: MaterializedTable, jaccard: Jaccard
) -> DataFrame:
    """Return ``n_similar``, the sum of ``n_rows`` over all other similar sets, for each ``set_id`` that has a match.

    Inputs are as in :func:`find_best_matches_in_blocks`. Each unordered pair of blocks must appear at most once, and
    a block may be paired with itself.
    """
    numerator = jaccard.numerator
    denominator = jaccard.denominator

    def count_matches(group: pa.Table) -> pa.Table:
        is_host = group["cell"].to_numpy() == group["host"].to_numpy()
        is_self_pair = group["at_home"].to_numpy()
        guest_sets = group.filter(~is_host | is_self_pair)
        host_sets = group.filter(is_host)
        intersections, unions = _intersection_and_union_sizes(guest_sets, host_sets)
        guest_ids = guest_sets["set_id"].to_numpy()
        host_ids = host_sets["set_id"].to_numpy()
        is_match = (intersections * denominator >= unions * numerator) & (
            guest_ids[:, None] != host_ids
        )
        # Pairs within one block already appear in both directions, so avoid counting them twice.
        cross_block_weights = (
            guest_sets["n_rows"].to_numpy() * ~guest_sets["at_home"].to_numpy()
        )
        counts = np.concatenate(
            [is_match @ host_sets["n_rows"].to_numpy(), cross_block_weights @ is_match]
        )
        return pa.table(
            [np.concatenate([guest_ids, host_ids]), counts], ["set_id", "n"]
        ).filter(counts > 0)

    joined_df = _join_sets_to_blocks(block_pairs, sets).select(
        "host", "sitting", "cell", "at_home", "set_id", "members", "n_rows"
    )
    counts_df = joined_df.groupBy("host", "sitting").applyInArrow(
        count_matches, "set_id long, n long"
    )
    return counts_df.groupBy("set_id").agg(F.sum("n").alias("n_similar"))


def _join_sets_to_blocks(block_pairs: DataFrame, sets: MaterializedTable) -> DataFrame:
    """Join sets to each (``host``, ``sitting``) group. ``at_home`` flags a host block paired with itself in that group."""
    # Salt hosts that have many guests into task-sized groups to limit skew. The salt column is `sitting`.
    host_counts = stage_table(
        block_pairs.groupBy("host").agg(F.sum("n_guests").alias("n_rows")), "hosts"
    )
    salt = pmod(xxhash64("guest"), ceil(col("n_rows") / CELL_SETS)).alias("sitting")
    block_id = explode(array("guest", "host")).alias("cell")
    assignments = join_salted(block_pairs, host_counts, "host").select(
        "guest", "host", salt, block_id
    )
    assignments = assignments.groupBy("host", "sitting", "cell").agg(
        bool_or(col("guest") == col("host")).alias("at_home")
    )
    key_counts = (
        block_pairs.select(block_id).groupBy("cell").agg(count("*").alias("n_rows"))
    )
    return join_salted(assignments, sets, "cell", key_counts)


def _intersection_and_union_sizes(
    left_sets: pa.Table, right_sets: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of the intersection and union sizes for every pair of left and right sets."""
    left = left_sets["members"].combine_chunks()
    right = right_sets["members"].combine_chunks()
    intersections = _intersection_sizes(left, right)
    return (
        intersections,
        left.value_lengths().to_numpy()[:, None]
        + right.value_lengths().to_numpy()
        - intersections,
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrices of the left and right sets."""
    common_members = np.intersect1d(
        left.flatten().to_numpy(), right.flatten().to_numpy()
    )

    def build_incidence_matrix(sets: pa.ListArray, members: np.ndarray) -> np.ndarray:
        values = sets.flatten().to_numpy()
        rows = sets.value_parent_indices().to_numpy()
        in_range_idx = np.flatnonzero((values >= members[0]) & (values <= members[-1]))
        columns = np.searchsorted(members, values[in_range_idx])
        is_common = members[columns] == values[in_range_idx]
        matrix = np.zeros((len(sets), len(members)), np.float32)
        matrix[rows[in_range_idx[is_common]], columns[is_common]] = 1
        return matrix

    intersections = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_members), MEMBERS_PER_PRODUCT):
        members = common_members[start : start + MEMBERS_PER_PRODUCT]
        intersections += (
            build_incidence_matrix(left, members)
            @ build_incidence_matrix(right, members).T
        ).astype(np.int64)
    return intersections
