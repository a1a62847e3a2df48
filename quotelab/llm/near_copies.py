"""Exact Jaccard similarity self-join of documents on word shingles, using prefix filtering on token combinations.

All shingle sets are sorted in one global order, rarest shingle first. Each shingle starts one *signature*: the shingle
alone if it is rare, or combined with the next one or two if it is in a high-frequency band. A shingle present in only
one of two sets invalidates at most k signatures of k shingles, so each such signature counts as 1/k of a mismatch. The
prefix is extended until its weight exceeds the mismatches the threshold allows, so similar sets always share a prefix
signature. Candidate pairs go through length and positional filters and are then verified on their full sets.

Three optimisations keep the cost near linear without changing the connected components:

- A document whose prefix contains only shingles unique to it needs no signatures.
- Identical sets are deduplicated before the join.
- Each set is first verified against the most central sets that share its signatures, which connects a cluster of
  near-duplicates as a star graph. After that, only cross-component candidates matter. They are generated and verified
  in blocks (the ``cell`` column) of a few hundred sets, so no stage materialises a row per pair of a large cluster.

:func:`find_near_duplicates` therefore returns exact components, but only enough edges to span them.
:func:`count_near_duplicates` counts every edge, so it also compares the blocks within each component.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    lead,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, LongType

from quotelab.llm.arrays import lengths_to_offsets
from quotelab.llm.batches import slice_text_batches, unique_column_name, sanitize_text
from quotelab.llm.block_verification import (
    CELL_SETS,
    count_matches_in_blocks,
    find_best_matches_in_blocks,
)
from quotelab.llm.set_similarity import Jaccard, document_key
from quotelab.llm.shingles import count_exclusive_shingles, compute_shingle_sets
from quotelab.llm.skew import join_tiled, join_size_aware, join_salted
from quotelab.llm.staging import scratch_space, stage_table
from quotelab.scaling.components import find_connected_components
from quotelab.scaling.workspace import MaterializedTable

# Shingles that occur in at least 2**5 sets are indexed in pairs, and those in at least 2**10 sets in triples.
CLASS_BANDS = (5, 10)
# Mismatches are scaled by 6 so that weights of 1/2 and 1/3 are integers.
MISMATCH = 6
POSTING_COLUMNS = ("set_id", "size", "largest_partner")


@dataclass(frozen=True)
class NearDuplicates:
    """The result of a similarity join. Rows with the same ``doc_id`` and text are treated as the same document."""

    _profiles: DataFrame
    _links: DataFrame
    _leaders: MaterializedTable

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) for each input row.

        A document with no words is a singleton. ``component_id`` is null only if the component has no non-null id.
        """
        singletons = self._profiles.filter(isnull("fingerprint")).withColumn(
            "leader", col("document")
        )
        columns = (
            col("document.id").alias("doc_id"),
            "n_shingles",
            col("leader.id").alias("component_id"),
        )
        return singletons.select(*columns).union(self._led().select(*columns))

    def links(self) -> DataFrame:
        """Return verified edges spanning each component: ``doc_id``, ``other_doc_id``, ``n_shared`` and ``n_either``.

        Documents with identical sets are represented by the first of them. Many similar pairs within a component are
        omitted; :func:`count_near_duplicates` counts them all.
        """
        doc_ids = self._leaders.table.select(
            "set_id", col("document.id").alias("doc_id")
        )
        other_doc_ids = stage_table(
            doc_ids.toDF("other_id", "other_doc_id"), "set-names"
        )
        key_counts = self._links.groupBy("other_id").agg(count("*").alias("n_rows"))
        doc_edges = join_salted(
            self._links.join(doc_ids, "set_id"), other_doc_ids, "other_id", key_counts
        )
        return doc_edges.select("doc_id", "other_doc_id", "n_shared", "n_either")

    def keep_first(self, documents: DataFrame) -> DataFrame:
        """Deduplicate the join's input documents, keeping the first of each component with all its columns."""
        join_key = unique_column_name(documents, "document")
        duplicates = (
            self._led()
            .filter(col("document") != col("leader"))
            .select(col("document").alias(join_key))
        )
        keyed = documents.withColumn(join_key, document_key())
        return join_size_aware(
            keyed, stage_table(duplicates, "later-copies"), join_key, "left_anti"
        ).drop(join_key)

    def _led(self) -> DataFrame:
        representatives = replace(
            self._leaders, table=self._leaders.table.drop("set_id", "document")
        )
        return join_salted(
            self._profiles.filter(col("fingerprint").isNotNull()),
            representatives,
            "fingerprint",
        )


def find_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> NearDuplicates:
    """Cluster documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Reads only ``doc_id`` and the full ``text``; null text is treated as empty. Shingles are compared by 64-bit hash.
    """
    with scratch_space(documents.sparkSession):
        return _run_similarity_join(documents, Jaccard.at_least(threshold), width)


def count_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``n_links`` (the exact number of other similar rows) for each input row.

    Similarity is defined as in :func:`find_near_duplicates`. Exact duplicates and repeated rows each count, and a text
    with no words matches nothing. Compute cost is quadratic in the number of distinct sets in a cluster, but no stage
    materialises a row per pair.
    """
    jaccard = Jaccard.at_least(threshold)
    with scratch_space(documents.sparkSession):
        profiles = stage_table(
            _profile_documents(documents, jaccard, width), "shingle-sets"
        ).table
        sets = _deduplicate_sets(profiles)
        postings = stage_table(
            _build_prefix_index(sets.table, jaccard), "prefix-signatures"
        ).table
        star_edges = jaccard.verify(_pairs_with_centres(postings), sets)
        blocks = _assign_blocks(
            sets.table, _find_connected_components(star_edges.table, star_edges.n_rows)
        )
        cross_pairs = _cross_component_block_pairs(
            join_size_aware(postings, blocks, "set_id")
        )
        block_pairs = stage_table(
            cross_pairs.union(_within_component_block_pairs(blocks.table)), "cell-pairs"
        ).table
        match_counts = count_matches_in_blocks(
            block_pairs,
            replace(sets, table=join_size_aware(sets.table, blocks, "set_id")),
            jaccard,
        )

        n_links = (col("n_rows") - 1 + zeroifnull("n_similar")).alias("n_links")
        degrees = stage_table(
            sets.table.join(match_counts, "set_id", "left").select(
                "fingerprint", "n_rows", n_links
            ),
            "degrees",
        )
        singletons = profiles.filter(isnull("fingerprint")).withColumn(
            "n_links", lit(0)
        )
        with_degrees = join_salted(
            profiles.drop("members").filter(col("fingerprint").isNotNull()),
            degrees,
            "fingerprint",
        )
        columns = (col("document.id").alias("doc_id"), "n_shingles", "n_links")
        return stage_table(
            singletons.select(*columns).union(with_degrees.select(*columns)),
            "link-counts",
            lasting=True,
        ).table


def _deduplicate_sets(profiles: DataFrame) -> MaterializedTable:
    return stage_table(
        profiles.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("document").alias("document"),
            any_value("members").alias("members"),
            count("*").alias("n_rows"),
        )
        .withColumn("set_id", monotonically_increasing_id()),
        "distinct-sets",
    )


def _run_similarity_join(
    documents: DataFrame, jaccard: Jaccard, width: int
) -> NearDuplicates:
    profiles = stage_table(
        _profile_documents(documents, jaccard, width), "shingle-sets", lasting=True
    ).table
    sets = _deduplicate_sets(profiles)
    postings = stage_table(
        _build_prefix_index(sets.table, jaccard), "prefix-signatures"
    ).table

    star_edges = jaccard.verify(_pairs_with_centres(postings), sets, lasting=True)
    edges = star_edges.table
    components = _find_connected_components(star_edges.table, star_edges.n_rows)
    blocks = _assign_blocks(sets.table, components)
    block_pairs = stage_table(
        _cross_component_block_pairs(join_size_aware(postings, blocks, "set_id")),
        "cell-pairs",
    )
    if block_pairs.n_rows:
        cross_edges = find_best_matches_in_blocks(
            block_pairs.table,
            replace(sets, table=join_size_aware(sets.table, blocks, "set_id")),
            jaccard,
        )
        if cross_edges.n_rows:
            edges = edges.union(cross_edges.table)
            merged_edges = components.table.union(
                cross_edges.table.select("set_id", "other_id")
            ).toDF("set_id", "other_id")
            components = _find_connected_components(
                merged_edges, star_edges.n_rows + cross_edges.n_rows
            )

    clustered_sets = _with_component(sets.table.drop("members"), components)
    representatives = clustered_sets.groupBy("component").agg(
        F.min("document").alias("leader"), count("*").alias("n_rows")
    )
    joined = join_salted(
        clustered_sets.withColumnRenamed("n_rows", "n_copies"),
        stage_table(representatives, "leaders"),
        "component",
    )
    set_representatives = joined.select(
        "fingerprint", "set_id", "document", "leader", col("n_copies").alias("n_rows")
    )
    return NearDuplicates(
        profiles.drop("members"),
        edges,
        stage_table(set_representatives, "set-leaders", lasting=True),
    )


def _profile_documents(documents: DataFrame, jaccard: Jaccard, width: int) -> DataFrame:
    """Compute each document's shingle set and its size. ``members`` and ``fingerprint`` are null if it cannot match."""
    numerator = jaccard.numerator
    denominator = jaccard.denominator

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles, sizes = compute_shingle_sets(batch["text"], width)
            n_shared = sizes - batch["n_private"].fill_null(0).to_numpy()
            is_candidate = (sizes > 0) & (n_shared * denominator >= sizes * numerator)
            candidate_shingles = shingles[np.repeat(is_candidate, sizes)].view(np.int64)
            members = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes * is_candidate),
                candidate_shingles,
                mask=pa.array(~is_candidate),
            )
            yield pa.record_batch(
                [batch["document"], sizes, members],
                ["document", "n_shingles", "members"],
            )

    owner_key = coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("owner")
    texts = documents.select(
        owner_key, document_key().alias("document"), sanitize_text()
    )
    exclusive_counts = stage_table(
        count_exclusive_shingles(texts.select("owner", "text"), width),
        "private-shingles",
    )
    schema = (
        texts.select("document")
        .schema.add("n_shingles", LongType())
        .add("members", ArrayType(LongType()))
    )
    fingerprint = struct(
        xxhash64("members").alias("high"), xxhash64(lit(1), "members").alias("low")
    )
    profiles = join_size_aware(texts, exclusive_counts, "owner", "left").mapInArrow(
        profile_partition, schema
    )
    return profiles.withColumn(
        "fingerprint", when(col("members").isNotNull(), fingerprint)
    )


def _build_prefix_index(sets: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Build an inverted index with one posting per prefix signature.

    ``largest_partner`` is the maximum size of a similar set that shares no earlier signature.
    """
    exploded = sets.select(
        "set_id", size("members").alias("size"), explode("members").alias("shingle")
    )
    shared_shingles = stage_table(
        exploded.groupBy("shingle")
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1"),
        "shared-shingles",
    )
    # The total weight of a set's signatures must exceed the mismatch budget, which limits the signature length k.
    slack = jaccard.denominator - jaccard.numerator
    bands = [
        band for k, band in enumerate(CLASS_BANDS, 2) if k * slack < jaccard.denominator
    ]
    k = sum(((col("band") >= band).cast("int") for band in bands), lit(1))
    weight = (MISMATCH / k).cast("int")

    # Order by hash within a band, so that a signature combines shingles from different passages.
    ordered_window = Window.partitionBy("set_id").orderBy("band", "shingle")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    next_shingles = [
        when(k > offset, lead("shingle", offset).over(ordered_window))
        for offset in range(1, len(bands) + 1)
    ]
    n_exclusive = col("size") - count("*").over(full_window)
    banded = join_salted(exploded, shared_shingles, "shingle").withColumn(
        "band", floor(log2("n_rows"))
    )
    signatures = banded.select(
        xxhash64("shingle", *next_shingles).alias("signature"),
        "set_id",
        "size",
        (n_exclusive + count_if(k == 1).over(preceding_window)).alias("n_singles"),
        (
            MISMATCH * n_exclusive + zeroifnull(F.sum(weight).over(preceding_window))
        ).alias("spent"),
        weight.alias("worth"),
        # For sets of similar size, this increases with the sum of a set's cosine similarities to all other sets.
        (F.sum("n_rows").over(full_window) / sqrt("size"))
        .cast("float")
        .alias("centrality"),
    )

    def max_match_size(prefix_weight: Column, insertion_cost: Column) -> Column:
        """Solve ``prefix_weight <= MISMATCH * missing + insertion_cost * inserted`` for set size at the threshold."""
        denominator = jaccard.denominator
        numerator = jaccard.numerator
        budget = col("size").cast("long") * (
            MISMATCH * denominator - insertion_cost * numerator
        ) - prefix_weight * (denominator + numerator)
        return floor(budget / (MISMATCH * numerator - insertion_cost * denominator))

    # Earlier single shingles must be missing from the other set. Combinations can also be split by its extra shingles.
    singles_bound = max_match_size(MISMATCH * col("n_singles"), lit(0))
    overall_bound = max_match_size(col("spent"), MISMATCH - col("worth"))
    prefixes = signatures.filter(
        col("spent") <= jaccard.most_missing(MISMATCH * col("size"))
    )
    postings = prefixes.withColumn(
        "largest_partner", least(singles_bound, overall_bound)
    )
    return postings.select("signature", *POSTING_COLUMNS, "centrality")


def _is_candidate_pair() -> Column:
    """Return the length and positional filter for postings ``x`` and ``y``, assuming no earlier shared signature."""
    return (col("x.size") <= col("y.largest_partner")) & (
        col("y.size") <= col("x.largest_partner")
    )


def _pairs_with_centres(postings: DataFrame) -> DataFrame:
    """Pair each set with up to two of its signatures' centres: the most central one and the most frequent one."""
    centre = F.max(struct("centrality", *POSTING_COLUMNS)).alias("y")
    centres = postings.groupBy("signature").agg(centre, count("*").alias("n_rows"))
    centres = stage_table(centres.filter("n_rows > 1"), "centres")
    candidates = (
        join_salted(
            postings.select("signature", struct(*POSTING_COLUMNS).alias("x")),
            centres,
            "signature",
        )
        .filter((col("x.set_id") != col("y.set_id")) & _is_candidate_pair())
        .groupBy(col("x.set_id").alias("set_id"), col("y.set_id").alias("other_id"))
        .agg(F.max("y.centrality").alias("centrality"), count("*").alias("n_votes"))
    )
    best_centre_exprs = [
        F.max(struct(metric, "other_id"))["other_id"]
        for metric in ("centrality", "n_votes")
    ]
    best_centres = candidates.groupBy("set_id").agg(
        array_distinct(array(*best_centre_exprs)).alias("others")
    )
    return best_centres.select("set_id", explode("others").alias("other_id"))


def _assign_blocks(sets: DataFrame, components: MaterializedTable) -> MaterializedTable:
    """Assign each ``set_id`` a block id (``cell``) and a component key that sorts by component size (``group``)."""
    clustered_sets = _with_component(sets.select("set_id"), components)
    component_sizes = stage_table(
        clustered_sets.groupBy("component").agg(count("*").alias("n_rows")),
        "component-sizes",
    )
    block_id = xxhash64(
        "component", pmod(xxhash64("set_id"), ceil(col("n_rows") / CELL_SETS))
    ).alias("cell")
    component_key = struct(col("n_rows").alias("n_sets"), "component").alias("group")
    return stage_table(
        join_salted(clustered_sets, component_sizes, "component").select(
            "set_id", block_id, component_key
        ),
        "cells",
    )


def _cross_component_block_pairs(postings: DataFrame) -> DataFrame:
    """Return cross-component block pairs that contain a candidate pair, with the smaller component's as ``guest``.

    For each signature, the largest component is excluded from the probe side, so it is never joined with itself.
    """
    block_postings = postings.groupBy("signature", "group", "cell").agg(
        F.min("size").alias("size"), F.max("largest_partner").alias("largest_partner")
    )
    largest_component = F.max(struct("group", "count"))
    signatures = (
        block_postings.groupBy("signature", "group").count().groupBy("signature")
    )
    signatures = signatures.agg(
        F.sum("count").alias("n_rows"),
        (F.sum("count") - largest_component["count"]).alias("n_probes"),
        largest_component.alias("largest"),
    )
    cross_postings = join_salted(
        block_postings,
        stage_table(signatures.filter("n_probes > 0"), "contested-signatures"),
        "signature",
    )
    cross_postings = stage_table(cross_postings, "contested-postings").table
    probes = cross_postings.filter(col("group") != col("largest.group"))
    pairs = join_tiled(
        probes,
        cross_postings,
        "signature",
        _is_candidate_pair() & (col("x.group") < col("y.group")),
    )
    probe_block_size = least("x.group.n_sets", lit(CELL_SETS)).alias("n_guests")
    return pairs.select(
        col("x.cell").alias("guest"), col("y.cell").alias("host"), probe_block_size
    ).distinct()


def _within_component_block_pairs(blocks: DataFrame) -> DataFrame:
    """Pair each block (as ``guest``) with itself and with every later block in the same component."""
    n_blocks = ceil(col("n_sets") / CELL_SETS)
    distinct_blocks = (
        blocks.select("cell", "group.*")
        .distinct()
        .withColumns({"n_probes": n_blocks, "n_rows": n_blocks})
    )
    pairs = join_tiled(
        distinct_blocks, distinct_blocks, "component", col("x.cell") <= col("y.cell")
    )
    probe_block_size = least("x.n_sets", lit(CELL_SETS)).alias("n_guests")
    return pairs.select(
        col("x.cell").alias("guest"), col("y.cell").alias("host"), probe_block_size
    )


def _find_connected_components(pairs: DataFrame, n_edges: int) -> MaterializedTable:
    """Map each ``set_id`` to its ``component``, omitting each component's smallest id. Has at most ``n_edges`` rows."""
    edges = pairs.select(
        greatest("set_id", "other_id").alias("node"),
        least("set_id", "other_id").alias("peer"),
    )
    return MaterializedTable(
        find_connected_components(edges).toDF("set_id", "component"),
        n_edges,
        16 * n_edges,
        {},
    )


def _with_component(rows: DataFrame, components: MaterializedTable) -> DataFrame:
    return join_size_aware(rows, components, "set_id", "left").withColumn(
        "component", coalesce("component", "set_id")
    )
