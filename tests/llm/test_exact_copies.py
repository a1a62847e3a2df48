"""Test exact deduplication against a plain-Python reference implementation."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, lit, sha2, when

from quotelab.llm.exact_copies import (
    build_duplicate_filter,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from tests.llm.corpus import (
    ZipfTextGenerator,
    split_on_ascii_whitespace,
    get_executed_plan,
    table,
)

LONG = "word " * 200_000
ROWS = [
    *enumerate(
        [
            None,
            "",
            " \t\n",
            "a b",
            "ab",
            "a\vb\f",
            "A b",
            "a b",
            "😀 é",
            "😀é",
            LONG,
            LONG + "x",
            LONG + " ",
        ]
    ),
    *[(20, "twice")] * 2,
    (20, "same id, other text"),
    (None, "a b "),
    (None, "only without id"),
    *((doc_id, "hot text") for doc_id in range(100, 400)),
    *((1000 + n, word) for n, word in enumerate(ZipfTextGenerator(1).words(600))),
]


def groups():
    rows_by_text = {}
    for doc_id, text in sorted(
        ROWS, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        rows_by_text.setdefault("".join(split_on_ascii_whitespace(text)), []).append(
            (doc_id, text)
        )
    return rows_by_text


@pytest.mark.parametrize("max_filter_blocks", [1, 2**20])
def test_duplicate_groups_match_reference_for_any_filter_size(spark, max_filter_blocks):
    expected = Counter(
        (
            doc_id,
            rows[0][0],
            len(rows),
            n == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, rows in groups().items()
        for n, (doc_id, _) in enumerate(rows)
    )
    assert (
        Counter(
            map(
                tuple,
                group_exact_duplicates(table(spark, ROWS), max_filter_blocks).collect(),
            )
        )
        == expected
    )


def test_deduplication_keeps_one_full_row_per_text_without_python_udfs(spark):
    conflicting_columns = {
        name: lit(name) for name in ("row", "rank", "text_sha256", "block", "bits")
    }
    documents_df = table(spark, ROWS).withColumns(conflicting_columns)
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*rows[0], *conflicting_columns) for rows in groups().values()
    )
    assert "Python" not in get_executed_plan(deduplicated_df)


def test_duplicate_filter_has_no_false_negatives_and_few_false_positives(spark):
    # Every hundredth value has 2 to 21 copies, enough to overflow the filter's counters.
    n_copies = (
        when(col("id") % 100 == 0, 2 + col("id") / 100 % 20).otherwise(1).cast("int")
    )
    df = spark.range(20_000).select(
        "id", explode(array_repeat(sha2(F.hex("id"), 256), n_copies))
    )
    df = df.toDF("id", "text_sha256")
    unique_df, candidates_df = build_duplicate_filter(df, df.count()).split(df)
    assert unique_df.filter("id % 100 = 0").count() == 0
    assert candidates_df.filter("id % 100 != 0").count() < 200
    assert "hashpartitioning" not in get_executed_plan(unique_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        group_exact_duplicates(table(spark, [])).count()
        == drop_exact_duplicates(table(spark, [])).count()
        == 0
    )
