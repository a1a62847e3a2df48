"""Line deduplication with an exact set-similarity join, using only built-in Spark functions.

Texts are split into lines on line feeds. Each line is represented by its set of lowercased words, split on ASCII
whitespace. A line is removed if it is similar to any earlier line in the corpus, even one that is itself removed.
Lines are ordered by ``doc_id`` (nulls last), then by line number. Lines with no words are always kept.

Prefix filtering sorts words by ascending corpus frequency, so similar lines share a word within a short prefix.
Candidates must pass length, positional and bitmap filters before their Jaccard similarity is verified on the actual
words (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008; Sandes et al., "Bitmap Filter",
2017).

A single match is enough to remove a line, which keeps large duplicate clusters cheap: identical lines are collapsed
before the join, and each set is first verified against one likely earlier match. Only the sets that are still
unmatched are compared with all their candidates.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    every,
    explode,
    flatten,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from quotelab.llm.batches import unique_column_name
from quotelab.llm.set_similarity import Jaccard, document_key
from quotelab.llm.skew import join_tiled, join_size_aware, join_salted
from quotelab.llm.staging import scratch_space, stage_table
from quotelab.scaling.workspace import MaterializedTable, add_pushdown_barrier

# Number of hash slots for counting words; every task holds one value per slot. Collisions only overestimate word
# frequencies, and the result does not depend on the word ordering.
RARITY_SLOTS = 2**20
# A token packs one of 32 frequency classes above 26 bits of the word hash, so tokens sort rarest first. Token
# collisions only produce extra candidates.
CLASS_SHIFT, TOP_CLASS = 26, 31
# A word is frequent if it reaches both this count and this share of all words. To avoid skew, its postings are never
# sent to a single task.
FREQUENT_COUNT, FREQUENT_SHARE = 256, 1 / 20_000
POSTING_COLUMNS = ("set_id", "size", "largest_partner", "low_bits", "high_bits")


def remove_similar_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove near-duplicate lines from ``text``, and add ``n_lines`` and ``removed_lines`` (zero-based line numbers).

    All rows and other columns are preserved; existing columns with the two new names are overwritten. A null text
    stays null and has zero lines. Rows with the same ``doc_id`` and text count as one document and get the same result.
    """
    key_col = unique_column_name(documents, "document")
    lines_col = unique_column_name(documents, "lines")
    with scratch_space(documents.sparkSession):
        duplicates = _find_duplicate_lines(
            documents, Jaccard.at_least(threshold)
        ).groupBy(col("document").alias(key_col))
        line_numbers = sort_array(collect_set("line_no")).alias("removed_lines")
        removed = stage_table(
            duplicates.agg(line_numbers), "removed-lines", lasting=True
        )
    keyed = documents.drop("removed_lines").withColumn(key_col, document_key())
    joined = join_size_aware(keyed, removed, key_col, "left").withColumn(
        lines_col, split("text", "\n")
    )
    retained_indices = array_except(
        sequence(lit(0), array_size(lines_col) - 1), "removed_lines"
    )
    deduplicated_text = array_join(
        transform(retained_indices, lambda line_no: get(lines_col, line_no)), "\n"
    )
    output_columns = {
        "text": when(isnull("removed_lines"), col("text")).otherwise(deduplicated_text),
        "n_lines": zeroifnull(array_size(lines_col)),
        "removed_lines": coalesce("removed_lines", array().cast("array<int>")),
    }
    return joined.withColumns(output_columns).drop(key_col, lines_col)


def _find_duplicate_lines(documents: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return the ``document`` and ``line_no`` of every line that matches an earlier line."""
    texts = documents.select(document_key().alias("document"), "text")
    counts = _count_words(texts)
    n_words = counts.figures["n_words"]
    lines = stage_table(
        _profile_lines(
            texts, _build_frequency_class_table(counts.table, n_words), jaccard
        ),
        "line-prefixes",
    ).table
    # A numeric leading key lets Spark sort the lines without comparing their prefix arrays.
    sets = lines.groupBy("fingerprint.digest.high", "fingerprint", "prefix")
    sets = sets.agg(F.min("place").alias("first"), F.count("*").alias("n_rows")).drop(
        "high"
    )
    sets = stage_table(
        sets.withColumn("set_id", monotonically_increasing_id()), "line-sets"
    ).table
    candidate_postings = stage_table(
        _filter_candidate_postings(sets, n_words, jaccard), "promising-postings"
    )
    candidate_sets = stage_table(
        join_size_aware(sets.drop("prefix"), candidate_postings, "set_id"),
        "suspect-sets",
    ).table

    entries = inline(arrays_zip("token", "largest_partner"))
    postings = candidate_sets.select(
        "first", col("n_rows").alias("n_copies"), "set_id", "fingerprint.*", entries
    )
    word_sets = _load_word_sets(texts, candidate_sets)
    initial_matches = jaccard.verify(
        _best_candidate_pairs(postings, jaccard), word_sets
    )
    remaining_matches = jaccard.verify(
        _remaining_candidate_pairs(postings, initial_matches, jaccard), word_sets
    )

    # Keep the first occurrence of an unmatched set, and drop every occurrence of a matched set.
    matched_sets = candidate_sets.join(
        initial_matches.table.union(remaining_matches.table), "set_id", "left_semi"
    ).select("fingerprint", "n_rows")
    affected_sets = (
        matched_sets.unionByName(
            sets.filter("n_rows > 1").select("fingerprint", "n_rows", "first"),
            allowMissingColumns=True,
        )
        .groupBy(col("fingerprint.digest").alias("digest"), "n_rows")
        .agg(when(every(isnotnull("first")), F.min("first")).alias("staying"))
    )
    affected_lines = join_salted(
        lines.select("fingerprint.digest", "place"),
        stage_table(affected_sets, "affected-sets"),
        "digest",
    )
    return affected_lines.filter(~col("place").eqNullSafe(col("staying"))).select(
        "place.*"
    )


def _normalize_line(line: Column) -> Column:
    """Lowercase and trim the line and collapse its whitespace, so it can be split without a regex."""
    has_irregular_whitespace = reduce(
        operator.or_, (line.contains(space) for space in ("  ", *"\t\v\f\r"))
    )
    return lower(
        trim(
            when(has_irregular_whitespace, regexp_replace(line, r"\s+", " ")).otherwise(
                line
            )
        )
    )


def _words(plain: Column) -> Column:
    return array_distinct(split(plain, " "))


def _slot_index(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(RARITY_SLOTS - 1)


def _frequency_class_bits(count: Column, n_words: int) -> Column:
    """Return the log-scale frequency class of a count, shifted to its bit position in a token."""
    return shiftleft(
        floor(TOP_CLASS * log(count) / math.log(n_words + FREQUENT_COUNT)).cast("int"),
        CLASS_SHIFT,
    )


def _count_words(texts: DataFrame) -> MaterializedTable:
    words = texts.select(
        explode(split(lower(replace("text", lit("\n"), lit(" "))), " ")).alias("word")
    )
    counts = words.groupBy(_slot_index(F.hash("word")).alias("slot")).count()
    return stage_table(counts, "word-counts", n_words=zeroifnull(F.sum("count")))


def _build_frequency_class_table(counts: DataFrame, n_words: int) -> Column:
    """Return a scalar subquery with the class bits of every slot. The array is built in pages and held once per task."""
    slots = (
        counts.sparkSession.range(RARITY_SLOTS)
        .toDF("slot")
        .join(counts.hint("shuffle_hash"), "slot", "left")
    )
    entries = sort_array(
        collect_list(
            shiftleft("slot", 31)
            + zeroifnull(_frequency_class_bits(col("count"), n_words))
        )
    )
    class_bits = transform(entries, lambda entry: (entry % 2**31).cast("int"))
    pages = slots.groupBy(shiftright("slot", 14).alias("page")).agg(
        class_bits.alias("bits")
    )
    sorted_pages = sort_array(collect_list(struct("page", "bits")))
    return pages.agg(flatten(sorted_pages["bits"])).scalar()


def _profile_lines(
    texts: DataFrame, class_table: Column, jaccard: Jaccard
) -> DataFrame:
    """Return the ``place``, ``prefix`` and ``fingerprint`` of each non-blank line. Tokens are sorted without a shuffle.

    The fingerprint holds a 128-bit digest of the line, its set size, and a 128-bit bitmap with one bit flip per word.
    """

    def to_token(word_hash: Column) -> Column:
        class_bits = coalesce(get("classes", _slot_index(word_hash)), lit(0))
        return class_bits.bitwiseOR(shiftrightunsigned(word_hash, 32 - CLASS_SHIFT))

    def flip_bit(bitmap: Column, token: Column) -> Column:
        return bitmap.bitwiseXOR(call_function("shiftleft", lit(1).cast("long"), token))

    def flip_bit_if_high(bitmap: Column, token: Column) -> Column:
        return call_function(
            "if", token.bitwiseAND(64) == 0, bitmap, flip_bit(bitmap, token)
        )

    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = add_pushdown_barrier(
        lines.withColumn("line", _normalize_line(col("line"))), "line"
    ).filter(col("line") != "")
    # The class table is referenced only once, so Spark inlines the lookup instead of copying the array into each row.
    tokenized = lines.withColumn("classes", class_table).select(
        struct("document", "line_no").alias("place"),
        struct(
            xxhash64("line").alias("high"), xxhash64(lit(1), "line").alias("low")
        ).alias("digest"),
        sort_array(
            transform(
                transform(_words(col("line")), lambda word: F.hash(word)), to_token
            )
        ).alias("tokens"),
    )
    all_bits, high_bits = (
        aggregate("tokens", lit(0).cast("long"), merge)
        for merge in (flip_bit, flip_bit_if_high)
    )
    size = F.size("tokens")
    low_bits = all_bits.bitwiseXOR(col("high_bits")).alias("low_bits")
    return tokenized.withColumn("high_bits", high_bits).select(
        "place",
        struct("digest", size.alias("size"), low_bits, "high_bits").alias(
            "fingerprint"
        ),
        F.slice("tokens", 1, (jaccard.most_missing(size) + 1).cast("int")).alias(
            "prefix"
        ),
    )


def _bitmap_distance() -> Column:
    """Return the Hamming distance of the ``x`` and ``y`` bitmaps, a lower bound on the sets' symmetric difference."""
    return sum(
        bit_count(col(f"x.{half}").bitwiseXOR(col(f"y.{half}")))
        for half in ("low_bits", "high_bits")
    )


def _is_candidate_pair(jaccard: Jaccard) -> Column:
    """Return whether postings ``x`` and ``y`` pass the length, positional and bitmap filters.

    Assumes that the postings belong to the first word the two sets have in common.
    """
    x_size, y_size = col("x.size"), col("y.size")
    sizes_compatible = (x_size <= col("y.largest_partner")) & (
        y_size <= col("x.largest_partner")
    )
    return sizes_compatible & jaccard.is_met(
        shiftright(x_size + y_size - _bitmap_distance(), 1), x_size, y_size
    )


def _filter_candidate_postings(
    sets: DataFrame, n_words: int, jaccard: Jaccard
) -> DataFrame:
    """Collect each set's prefix tokens that are frequent or pass the filters against another set, as arrays.

    Only the words from a token's position onward can still overlap, which determines ``largest_partner``. This bound
    acts as the length filter at the first position and as the positional filter at later ones.
    """
    postings = sets.select(
        "set_id", "fingerprint.*", posexplode("prefix").alias("position", "token")
    )
    max_match_size = jaccard.largest_partner(col("size") - col("position"), col("size"))
    # Spark infers no null filters for non-nullable columns, so both sides of the self-join can reuse one shuffle.
    postings = (
        postings.withColumn("largest_partner", max_match_size)
        .select("token", *POSTING_COLUMNS)
        .fillna(0)
    )
    is_frequent = col("token") >= _frequency_class_bits(
        lit(max(FREQUENT_COUNT, FREQUENT_SHARE * n_words)), n_words
    )
    rare = postings.filter(~is_frequent)
    shares_token = (col("x.token") == col("y.token")) & (
        col("x.set_id") != col("y.set_id")
    )
    rare_candidates = rare.alias("x").join(
        rare.alias("y").hint("merge"),
        _is_candidate_pair(jaccard) & shares_token,
        "left_semi",
    )
    by_set = rare_candidates.union(postings.filter(is_frequent)).groupBy("set_id")
    entries = by_set.agg(
        collect_list(struct("token", "largest_partner")).alias("entries")
    )
    return entries.select("set_id", "entries.token", "entries.largest_partner")


def _load_word_sets(texts: DataFrame, sets: DataFrame) -> MaterializedTable:
    """Load the ``members`` of each set by rereading the line where it first occurs."""
    by_document = sets.groupBy(col("first.document").alias("document"))
    line_refs = collect_list(struct("first.line_no", "set_id"))
    lookup = stage_table(by_document.agg(line_refs.alias("wanted")), "wanted-lines")
    joined = join_size_aware(texts, lookup, "document").select(
        "wanted", split("text", "\n").alias("lines")
    )

    def extract_line(line: Column) -> Column:
        return struct(
            line["set_id"].alias("set_id"), get("lines", line["line_no"]).alias("line")
        )

    lines = (
        add_pushdown_barrier(joined, "lines")
        .select(inline(transform("wanted", extract_line)))
        .distinct()
    )
    return stage_table(
        lines.select("set_id", _words(_normalize_line(col("line"))).alias("members")),
        "line-words",
    )


def _best_candidate_pairs(postings: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Pair each set with at most one earlier candidate, chosen by bitmap distance.

    Only the earliest set and the most duplicated set for each of its tokens are considered.
    """
    posting = struct("first", *POSTING_COLUMNS)
    most_duplicated = F.min(
        struct(
            -col("n_copies"), col("size") / col("largest_partner"), posting.alias("y")
        )
    )["y"]
    representatives = postings.groupBy("token").agg(
        F.min(posting).alias("earliest"),
        most_duplicated.alias("most_copied"),
        F.count("*").alias("n_rows"),
    )
    closest_id = F.min(struct(_bitmap_distance(), col("y.set_id")))["set_id"]
    return (
        join_salted(
            postings.select("token", posting.alias("x")),
            stage_table(representatives, "leading-postings"),
            "token",
        )
        .select("x", explode(array("earliest", "most_copied")).alias("y"))
        .filter((col("y.first") < col("x.first")) & _is_candidate_pair(jaccard))
        .groupBy(col("x.set_id").alias("set_id"))
        .agg(closest_id.alias("other_id"))
    )


def _remaining_candidate_pairs(
    postings: DataFrame, matches: MaterializedTable, jaccard: Jaccard
) -> DataFrame:
    """Pair each unmatched set with every earlier set that passes the filters."""
    flagged = join_size_aware(postings, matches, "set_id", "left")
    flagged = flagged.select(
        "token", "first", *POSTING_COLUMNS, isnull("other_id").alias("is_open")
    )
    token_counts = flagged.groupBy("token").agg(
        F.count("*").alias("n_rows"), count_if("is_open").alias("n_probes")
    )
    token_counts = stage_table(
        token_counts.filter("n_rows > 1 AND n_probes > 0"), "open-words"
    )
    indexed = stage_table(
        join_salted(flagged, token_counts, "token"), "open-postings"
    ).table
    is_earlier = col("y.first") < col("x.first")
    pairs = join_tiled(
        indexed.filter("is_open"),
        indexed,
        "token",
        _is_candidate_pair(jaccard) & is_earlier,
    )
    return pairs.select("x.set_id", col("y.set_id").alias("other_id")).distinct()
