"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from collections import Counter
from fractions import Fraction

from pyspark.sql.functions import col, lit

from quotelab.llm import similar_lines
from quotelab.llm.set_similarity import Jaccard, document_key
from quotelab.llm.similar_lines import remove_similar_lines
from quotelab.scaling.workspace import stage_to_parquet
from tests.helpers import settings
from tests.llm.corpus import (
    ZipfTextGenerator,
    split_on_ascii_whitespace,
    get_executed_plan,
    table,
)


def brute_force_line_dedup(rows, threshold):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(lines):
            words = frozenset(split_on_ascii_whitespace(line.lower()))
            if words and any(
                len(words & other) >= threshold * len(words | other) for other in seen
            ):
                removed.append(line_no)
            seen.add(words)
        deduplicated_text = text and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = (doc_id, deduplicated_text, len(lines), tuple(removed))
    return Counter(results[row] for row in rows)


def make_edge_case_rows():
    generator = ZipfTextGenerator(5, n_words=600)
    long_line = " ".join(f"w{n}" for n in range(20_000))
    texts = [
        None,
        "",
        "\n\n",
        " \n\t",
        "a b c d",
        "a b c d e\nD  C\tb a\r\na b c",
        "a b c d\n",
        "É\né\n\né",
    ]
    texts += [long_line, long_line[900:]]
    lines = [
        generator.text(generator.random.choice([1, 3, 6, 12, 40, 300]))
        for _ in range(250)
    ]
    lines += [
        generator.edited(line, generator.random.randint(0, 1 + len(line) // 30))
        for line in lines
    ]
    frequent_line = generator.text(20)
    lines += [
        generator.edited(frequent_line, generator.random.randint(0, 4))
        for _ in range(250)
    ]
    generator.random.shuffle(lines)
    texts += ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    return [
        *enumerate(texts),
        (12, texts[12]),
        (13, "a second text under one id"),
        (None, f"a b c d\n{lines[0]}\nnew"),
    ]


def collect_row_counts(df):
    return Counter(
        (row.doc_id, row.text, row.n_lines, tuple(row.removed_lines))
        for row in df.collect()
    )


def test_removes_later_near_duplicates_and_preserves_other_columns(spark):
    rows = make_edge_case_rows()
    conflicting_columns = {
        name: lit("own")
        for name in ("document", "lines", "line", "removed_lines", "n_lines")
    }
    deduplicated_df = remove_similar_lines(
        table(spark, rows).withColumns(conflicting_columns)
    )
    assert collect_row_counts(deduplicated_df) == brute_force_line_dedup(
        rows, Fraction(4, 5)
    )
    assert deduplicated_df.select("document", "lines", "line").distinct().collect() == [
        ("own",) * 3
    ]
    assert "Python" not in get_executed_plan(deduplicated_df)


def test_matches_brute_force_with_salted_joins_and_hash_collisions(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(similar_lines, "RARITY_SLOTS", 256)
    rows = make_edge_case_rows()
    assert collect_row_counts(
        remove_similar_lines(table(spark, rows), 0.6)
    ) == brute_force_line_dedup(rows, Fraction(3, 5))


def test_frequency_class_table_is_not_copied_into_rows(spark):
    texts = table(spark, [(1, "a b")]).select(document_key().alias("document"), "text")
    counts = spark.range(1).select(col("id").alias("slot"), lit(1).alias("count"))
    lines = similar_lines._profile_lines(
        texts,
        similar_lines._build_frequency_class_table(counts, 1),
        Jaccard.at_least(0.8),
    )
    assert " AS classes" not in get_executed_plan(lines)


def test_postings_self_join_reuses_exchange(spark):
    schema = "set_id long, fingerprint struct<size: int, low_bits: long, high_bits: long>, prefix array<int>"
    sets = stage_to_parquet(table(spark, [(0, (1, 1, 1), [1])], schema), "sets")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert "ReusedExchange" in get_executed_plan(
            similar_lines._filter_candidate_postings(sets, 1, Jaccard.at_least(0.8))
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(table(spark, [])).count() == 0
