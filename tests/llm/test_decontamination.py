"""Test benchmark leak detection on injected leaks, and retrieval recall against a brute-force search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from quotelab.llm.arrays import SortedHashIndex, Words
from quotelab.llm.decontamination import max_span_overlap, find_leaks
from quotelab.llm.latent_index import Passages, build_latent_index
from quotelab.llm.queries import benchmark_leaks, read_text_table
from tests.llm.corpus import (
    ZipfTextGenerator,
    collect_by_doc_id,
    make_documents_df,
    get_executed_plan,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def collect_leaked_items(leaks_df):
    return {
        (row.doc_id, leak.item_id)
        for row in leaks_df.select("doc_id", "leaks").collect()
        for leak in row.leaks
    }


def test_overlap_matches_longest_common_subsequence():
    rng = random.Random(17)
    for _ in range(200):
        passage, words = (
            [rng.randrange(5) for _ in range(n)] for n in (12, rng.randint(0, 18))
        )
        lengths = np.zeros((len(passage) + 1, len(words) + 1), int)
        for i, j in np.ndindex(len(passage), len(words)):
            lengths[i + 1, j + 1] = max(
                lengths[i, j] + (passage[i] == words[j]),
                lengths[i, j + 1],
                lengths[i + 1, j],
            )
        assert max_span_overlap(passage, words) == lengths[-1, -1] / len(passage)
    assert max_span_overlap([1, 2, 3, 4], [1, *[0] * 20, 2, *[0] * 20, 3, 4]) == 0.5


def test_distributed_svd_matches_dense_svd(spark):
    generator = ZipfTextGenerator(18, n_words=200)
    texts = pa.array([generator.text(100) for _ in range(60)])
    hashes = np.unique(Words.folded(pa.array(generator.vocabulary[:32])).hashes())
    vocabulary = SortedHashIndex(hashes)
    queries = np.split(np.arange(32), 4)
    index = build_latent_index(
        make_documents_df(spark, texts.to_pylist()), vocabulary, queries, rank=16
    )

    passages = Passages.of(texts, vocabulary)
    corpus_tfidf = np.zeros((passages.passage_offsets[-1], 32))
    query_tfidf = np.kron(np.eye(4), np.ones(8)) * index.tf_idf.idf
    for rows, columns, weights in index.tf_idf.blocks(passages):
        corpus_tfidf[rows, columns] = weights
    matrix = np.vstack(
        [
            corpus_tfidf * 16**0.5 / np.linalg.norm(corpus_tfidf),
            query_tfidf / np.linalg.norm(query_tfidf, axis=1, keepdims=True),
        ]
    )
    _, singular_values, singular_vectors = np.linalg.svd(matrix)
    assert index.singular_values == pytest.approx(singular_values[:16], rel=1e-3)
    assert abs(singular_vectors[0] @ index.basis[:, 0]) == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("block_chars", [2**20, 120_000])
def test_paraphrase_recall_on_large_benchmark(spark, block_chars):
    generator = ZipfTextGenerator(19, n_words=20_000)
    items = [generator.text(generator.random.randint(12, 48)) for _ in range(1000)]
    paraphrases = [
        generator.edited(item, n % 4 * len(item.split()) // 10)
        for n, item in enumerate(items[::4])
    ]
    texts = [
        f"{generator.text(n % 90)} {text.title()}, {generator.text(n % 50)}"
        for n, text in enumerate(paraphrases)
    ]
    texts += [generator.text(300) for _ in range(150)]
    # Prefilter on unordered word overlap, which is an upper bound on the in-order overlap.
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(
            re.findall(r"\w+", text.lower()) for text in texts
        )
        for word_set in [set(words)]
        for item_id, item in enumerate(map(str.split, items))
        if sum(map(word_set.__contains__, item)) >= 0.7 * len(item)
        and max_span_overlap(item, words) >= 0.7
    }
    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        table(spark, list(enumerate(items)), ITEMS_SCHEMA),
        block_chars=block_chars,
    )
    actual = collect_leaked_items(leaks_df)
    assert len(expected) > 230
    assert len(actual & expected) >= 0.98 * len(expected)
    assert actual <= {(n, 4 * n) for n in range(len(paraphrases))}


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    generator = ZipfTextGenerator(20)
    question = "which painter of the northern school covered the chapel ceiling with golden herons during the long siege"
    paraphrase = "name the painter from the northern guild who covered that chapel roof with golden herons in a siege"
    texts = [
        f"{paraphrase}? It was Odo Brandt.",
        f"{paraphrase}? Nobody knows.",
        "Odo Brandt liked herons.",
        question.upper(),
    ]
    documents_df = make_documents_df(
        spark, [f"{generator.text(60)} {text} {generator.text(60)}" for text in texts]
    )
    benchmark_df = table(
        spark, [(7, question, "Odo Brandt")], f"{ITEMS_SCHEMA}, solution string"
    )
    actual = collect_by_doc_id(
        find_leaks(documents_df, benchmark_df, answer="solution")
    )
    assert [[leak.has_answer for leak in actual[n].leaks] for n in range(4)] == [
        [True],
        [],
        [],
        [False],
    ]


def test_detects_partial_leaks_at_any_offset(spark):
    generator = ZipfTextGenerator(22)
    items = [[f"w{length}x{n}" for n in range(length)] for length in (59, 96)]
    leaked_spans = [
        (item_id, item[start : start + 20])
        for item_id, item in enumerate(items)
        for start in range(len(item) - 19)
    ]
    # Take the middle of an item and replace every sixth word, so that it has no long contiguous match.
    leaked_spans.append(
        (1, [word if n % 6 else "other" for n, word in enumerate(items[1][24:72])])
    )
    too_short_spans = [items[1][start : start + 19] for start in range(70)]
    excerpts = [words for _, words in leaked_spans] + too_short_spans
    texts = [
        f"{generator.text(n % 50)} {' '.join(words)} {generator.text(n % 7)}"
        for n, words in enumerate(excerpts)
    ]
    benchmark_df = table(
        spark,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
        ITEMS_SCHEMA,
    )
    actual = collect_leaked_items(
        find_leaks(make_documents_df(spark, texts), benchmark_df)
    )
    assert actual == {(n, item_id) for n, (item_id, _) in enumerate(leaked_spans)}


def test_handles_edge_case_documents_and_items(spark):
    generator = ZipfTextGenerator(21)
    item = generator.text(20)
    null_id_item = generator.text(20)
    long_item = generator.text(500)
    items = [
        (1, item),
        (1, item),
        (None, null_id_item),
        (2, long_item),
        (3, None),
        (4, ""),
        (5, "ba ce"),
    ]
    rows = [
        (0, None),
        (1, ""),
        (2, "ba ce"),
        *[(3, f"{item} {item}")] * 2,
        (None, null_id_item),
    ]
    rows += [
        (4, f"{generator.text(200_000)} {item}"),
        (5, " ".join(long_item.split()[200:300])),
    ]
    documents_df = table(spark, rows).withColumns(
        {"leaks": lit("old"), "more_leaks": lit("own")}
    )
    leaks_df = find_leaks(documents_df, table(spark, items, ITEMS_SCHEMA))
    assert collect_leaked_items(leaks_df) == {(3, 1), (None, None), (4, 1), (5, 2)}
    assert leaks_df.filter("more_leaks = 'own' AND size(leaks) <= 1").count() == len(
        rows
    )
    assert "Exchange" not in get_executed_plan(leaks_df)


def test_handles_empty_tables(spark):
    assert (
        find_leaks(
            make_documents_df(spark, ["some words"]), table(spark, [], ITEMS_SCHEMA)
        )
        .first()
        .leaks
        == []
    )
    assert (
        find_leaks(
            table(spark, []),
            table(spark, [(1, "an item of six short words")], ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_sample_leaks_include_all_exact_matches_and_share_a_5gram(spark, sample_dir):
    documents, items = (
        read_text_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    exact_matches = {
        (row.doc_id, item.item_id)
        for row in documents
        for item in items
        if item.text in row.text
    }
    actual = {
        (row.doc_id, item_id)
        for row in benchmark_leaks(spark, sample_dir).collect()
        for item_id in row.item_ids
    }
    assert exact_matches and exact_matches <= actual
    item_words = {row[0]: re.findall(r"\w+", row.text.lower()) for row in items}
    doc_texts = {
        row.doc_id: " ".join(re.findall(r"\w+", row.text.lower())) for row in documents
    }
    for doc_id, item_id in actual:
        assert any(
            " ".join(item_words[item_id][i : i + 5]) in doc_texts[doc_id]
            for i in range(len(item_words[item_id]) - 4)
        )
