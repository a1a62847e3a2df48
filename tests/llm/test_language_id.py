"""Test Kneser-Ney models against the textbook definition, and language identification on held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, create_map, lit

from quotelab.llm.language_id import (
    KneserNey,
    fit_language_models,
    identify_languages,
    extract_ngrams,
)
from quotelab.llm.letters import build_symbol_table
from quotelab.llm.queries import document_languages, read_text_table
from tests.llm.corpus import (
    ZipfTextGenerator,
    collect_by_doc_id,
    make_documents_df,
    table,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def reference_ngrams(text):
    padded = f"   {text} "
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def reference_probability(counts, ngram):
    if not ngram:
        return 2**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(n) + 1 for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    discounted_count = max(counts[ngram] - discount, 0)
    return (
        (discounted_count + discount * len(context_counts) * lower_order_prob)
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def test_probabilities_match_reference_and_sum_to_one():
    generator = ZipfTextGenerator(10)
    symbols = build_symbol_table()
    texts = [generator.text(30) for _ in range(10)]
    model = KneserNey(
        *np.unique(extract_ngrams(pa.array(texts), symbols)[0], return_counts=True)
    )
    counts = Counter(ngram for text in texts for ngram in reference_ngrams(text))
    unseen_text = generator.text(8) + " zéro"
    ngrams, _ = extract_ngrams(
        pa.array([f"¿{unseen_text.upper().replace(' ', ', 1 ')}?"]), symbols
    )
    expected = [
        reference_probability(counts, ngram) for ngram in reference_ngrams(unseen_text)
    ]
    assert model.probabilities(KneserNey.keys(ngrams)) == pytest.approx(
        expected, rel=1e-5
    )
    for ngram in ngrams[[0, 5, -2]]:
        all_continuations = ngram >> np.uint64(16) << np.uint64(16) | np.arange(
            2**16, dtype=np.uint64
        )
        assert model.probabilities(
            KneserNey.keys(all_continuations)
        ).sum() == pytest.approx(1, rel=1e-5)


@pytest.mark.parametrize("max_ngrams", [1_000_000, 1500])
def test_identifies_known_languages_and_rejects_unknown_ones(spark, max_ngrams):
    generators = {
        "plain": ZipfTextGenerator(11),
        "nordic": ZipfTextGenerator(12, "sk jø år en ny tt bl æk ör".split()),
    }
    training_rows = [
        (n, generators[lang].text(5 + n % 80), lang)
        for n in range(800)
        for lang in generators
    ]
    training_rows += [(None, None, "plain"), (1, "unlabelled", None), (2, "", "silent")]
    models = fit_language_models(
        table(spark, training_rows, LABELLED_SCHEMA), max_ngrams=max_ngrams
    )

    expected_langs = [lang for lang in generators for _ in range(100)]
    unknown_lang_texts = [
        ZipfTextGenerator(n, "wy zx qo ew ip".split(), 50).text(30) for n in range(10)
    ] + ["это другой язык"]
    texts_without_letters = [None, "", " 12 ?! 😀"]
    texts = (
        [generators[lang].text(30) for lang in expected_langs]
        + [generators["nordic"].text(200_000)]
        + unknown_lang_texts
        + texts_without_letters
    )
    predictions = collect_by_doc_id(
        identify_languages(
            make_documents_df(spark, texts).withColumn("score", lit("old")), models
        )
    )
    rows = [predictions[n] for n in range(len(texts))]
    assert [row.lang_pred for row in rows[:201]] == [*expected_langs, "nordic"]
    assert sum(row.rejected for row in rows[:201]) <= 10
    assert all(row.rejected and row.lang_pred in generators for row in rows[201:-3])
    for row in rows[-3:]:
        assert (row.lang_pred, row.score, row.rejected, row.cross_entropy) == (
            "und",
            0,
            True,
            None,
        )
    assert all(0 <= row.score <= 1 for row in rows)


def test_language_exceeding_max_ngrams_is_not_confused_with_similar_small_language(
    spark,
):
    # Both languages are synthetic. Their code points are high enough to set the sign bit of a packed n-gram.
    letters = [chr(0x8000 + n) for n in range(60)]
    large_lang = ZipfTextGenerator(13, letters)
    small_lang = ZipfTextGenerator(14, letters, n_words=100)
    training_data = [(n, large_lang.text(60), "large") for n in range(300)] + [
        (n, small_lang.text(12), "small") for n in range(30)
    ]
    training_data = table(spark, training_data, LABELLED_SCHEMA)
    texts = [
        " ".join(large_lang.random.sample(large_lang.vocabulary, 20)) for _ in range(50)
    ]
    texts += [small_lang.text(20) for _ in range(20)] + [
        texts[0],
        "other letters",
        None,
        "",
        "12",
    ]
    documents_df = make_documents_df(spark, texts).withColumns(
        {"verdict": create_map(lit(1), lit(2)), "score": lit("old")}
    )
    join_results, in_memory_results = (
        collect_by_doc_id(
            identify_languages(
                documents_df, fit_language_models(training_data, max_ngrams=n)
            )
        )
        for n in (4000, 1_000_000)
    )
    assert [join_results[n].lang_pred for n in range(70)] == ["large"] * 50 + [
        "small"
    ] * 20
    assert join_results.keys() == in_memory_results.keys()
    for doc_id, row in in_memory_results.items():
        approx_metrics = {
            name: row[name] and pytest.approx(row[name], rel=1e-5)
            for name in ("score", "cross_entropy")
        }
        assert join_results[doc_id].asDict() == row.asDict() | approx_metrics


def test_ties_are_broken_alphabetically(spark):
    models = fit_language_models(
        table(spark, [(1, "same words", "b"), (2, "same words", "a")], LABELLED_SCHEMA)
    )
    predictions_df = identify_languages(table(spark, [(1, "same")] * 2), models)
    assert predictions_df.select("lang_pred", "score").collect() == [("a", 0.5)] * 2


def test_predicts_undetermined_without_training_data(spark):
    models = fit_language_models(table(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(make_documents_df(spark, ["words"]), models)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(table(spark, []), models).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).join(
        read_text_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg((col("lang_pred") == col("lang")).cast("int")))
        .first()[0]
        > 0.97
    )
