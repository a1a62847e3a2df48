"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from quotelab.llm import block_verification, near_copies
from quotelab.llm.near_copies import count_near_duplicates, find_near_duplicates
from quotelab.llm.queries import near_duplicate_components, read_text_table
from tests.llm.corpus import (
    ZipfTextGenerator,
    split_on_ascii_whitespace,
    make_documents_df,
    table,
)


def shingles(text, width=5):
    words = split_on_ascii_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(rows, threshold=Fraction(3, 4), width=5):
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            left
            and components[i] is not components[j]
            and min(len(left), len(right)) >= threshold * max(len(left), len(right))
        ):
            n_shared = len(left & right)
            if n_shared >= threshold * (len(left) + len(right) - n_shared):
                components[i] |= components[j]
                for member in components[j]:
                    components[member] = components[i]
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return Counter(
        zip(
            (row[0] for row in rows), map(len, shingle_sets), component_ids, strict=True
        )
    )


def make_edge_case_rows():
    generator = ZipfTextGenerator(2)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE ",
        "Été",
        "été",
        "a b c d",
        "a\tb c  d",
        "a b c d e",
        "x " * 50,
        "x " * 9,
    ]
    # Threshold boundary: the first two texts have a Jaccard similarity of exactly 3/4; the third is below it with both.
    numbered_words = [f"w{n}" for n in range(104)]
    texts += [
        " ".join(numbered_words),
        " ".join(numbered_words[:79]),
        " ".join(numbered_words[26:]),
    ]
    long_text = generator.text(20_000)
    texts += [
        long_text,
        generator.edited(long_text, 200),
        long_text[: len(long_text) // 2] + " " + generator.text(10_000),
    ]
    for length in (12, 30, 60, 150):
        original = revision = generator.text(length)
        texts += [
            generator.edited(original, generator.random.randint(0, 1 + length // 20))
            for _ in range(40)
        ]
        texts += [
            revision := generator.edited(revision, 1 + length // 50) for _ in range(12)
        ]
    passages = [generator.text(30) for _ in range(5)]
    for _ in range(80):
        texts.append(
            " ".join(
                [
                    *generator.random.sample(passages, 3),
                    generator.text(generator.random.randint(0, 14)),
                ]
            )
        )
    return [
        *enumerate(texts),
        (20, texts[20]),
        (21, texts[200]),
        (None, texts[30]),
        (None, "alone without id"),
    ]


def test_components_match_brute_force_and_first_document_is_kept(spark):
    rows = make_edge_case_rows()
    documents = table(spark, rows).withColumns(
        {name: lit(0) for name in ("document", "owner", "component_id")}
    )
    near_duplicates = find_near_duplicates(documents)
    expected = brute_force_near_duplicates(rows)
    assert Counter(map(tuple, near_duplicates.components().collect())) == expected

    deduplicated_df = near_duplicates.keep_first(documents)
    assert deduplicated_df.columns == documents.columns
    assert {row.doc_id for row in deduplicated_df.select("doc_id").collect()} == {
        component for _, _, component in expected
    }

    texts = {doc_id: text for doc_id, text in rows if doc_id not in (None, 21)}
    links = [
        link
        for link in near_duplicates.links().collect()
        if {link.doc_id, link.other_doc_id} <= texts.keys()
    ]
    assert links
    for link in links:
        left = shingles(texts[link.doc_id])
        right = shingles(texts[link.other_doc_id])
        assert (link.n_shared, link.n_either) == (len(left & right), len(left | right))


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(11, 20)])
def test_frequent_shingle_combinations_have_no_false_negatives(
    spark, nothing_is_small, monkeypatch, threshold
):
    monkeypatch.setattr(near_copies, "CLASS_BANDS", (2, 4))
    for module in (near_copies, block_verification):
        monkeypatch.setattr(module, "CELL_SETS", 3)
    monkeypatch.setattr(block_verification, "MEMBERS_PER_PRODUCT", 7)
    generator = ZipfTextGenerator(3, n_words=120)
    originals = [generator.text(generator.random.randint(2, 40)) for _ in range(200)]
    rows = list(
        enumerate(
            originals
            + [
                generator.edited(text, generator.random.randint(1, 9))
                for text in originals
            ]
        )
    )
    components_df = find_near_duplicates(
        table(spark, rows), float(threshold), width=1
    ).components()
    assert Counter(map(tuple, components_df.collect())) == brute_force_near_duplicates(
        rows, threshold, width=1
    )


def test_large_component_has_linear_link_count(spark):
    generator = ZipfTextGenerator(4)
    original = generator.text(120)
    near_duplicates = find_near_duplicates(
        make_documents_df(spark, [generator.edited(original, 1) for _ in range(1500)])
    )
    assert near_duplicates.components().select("component_id").distinct().collect() == [
        (0,)
    ]
    assert near_duplicates.links().count() <= 2 * 1500


def test_link_counts_match_brute_force(spark, monkeypatch):
    for module in (near_copies, block_verification):
        monkeypatch.setattr(module, "CELL_SETS", 8)
    rows = make_edge_case_rows()
    shingle_sets = [shingles(text) for _, text in rows]
    n_links = Counter()
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and 7 * len(left & right) >= 3 * (len(left) + len(right)):
            n_links.update((i, j))
    expected = Counter(
        (doc_id, len(shingle_sets[i]), n_links[i]) for i, (doc_id, _) in enumerate(rows)
    )
    assert (
        Counter(map(tuple, count_near_duplicates(table(spark, rows)).collect()))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).components().count() == 0


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = (
        read_text_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(
        map(tuple, near_duplicate_components(spark, sample_dir).collect())
    ) == brute_force_near_duplicates(rows)
