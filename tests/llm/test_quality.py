"""Test ordinal regression parameter recovery and quality grading of held-out texts."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from quotelab.llm.ordinal import SparseRows, fit_ordinal, sample_labelled_documents
from quotelab.llm.quality import fit_quality_model, grade_quality
from quotelab.llm.queries import is_held_out, quality_grades, read_text_table
from tests.llm.corpus import (
    ZipfTextGenerator,
    collect_by_doc_id,
    make_documents_df,
    table,
)

RATINGS_SCHEMA = "doc_id long, quality int"


def test_recovers_weights_and_ordered_thresholds():
    rng = np.random.default_rng(13)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -0.5, 0]
    thresholds = [-1, 0.2, 2]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    model = fit_ordinal(
        SparseRows.of(features), np.array([1, 2, 5, 9])[levels], penalty=0.01
    )
    assert model.grades.tolist() == [1, 2, 5, 9]
    assert [*model.weights, *model.thresholds] == pytest.approx(
        [*weights, *thresholds], abs=0.06
    )


def test_predicts_four_grades_for_held_out_texts(spark):
    generator = ZipfTextGenerator(14)

    def make_noisy_text(grade, n_words=120):
        """Generate corrupted text: the lower the grade, the more words are uppercased and suffixed with "!!"."""
        words = generator.words(n_words)
        return " ".join(
            f"{word.upper()}!!" if generator.random.random() < (3 - grade) / 4 else word
            for word in words
        )

    texts = [make_noisy_text(n % 4) for n in range(600)] + [
        make_noisy_text(3, 200_000),
        None,
        "",
        " \n",
    ]
    documents = make_documents_df(spark, texts).withColumn("keep", lit("old"))
    ratings = [(n, n % 4) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 2),
        (10**6, 7),
    ]
    model = fit_quality_model(documents, table(spark, ratings, RATINGS_SCHEMA))
    predictions = collect_by_doc_id(grade_quality(documents, model, min_grade=2))
    assert model.grades.tolist() == [0, 1, 2, 3]
    assert (
        np.mean(
            [round(predictions[n].expected_grade) == n % 4 for n in range(400, 600)]
        )
        > 0.9
    )
    assert (
        np.mean([predictions[n].keep == (n % 4 >= 2) for n in range(400, 600)]) > 0.95
    )
    assert predictions[600].keep
    for blank_row in map(predictions.get, (601, 602, 603)):
        assert (
            blank_row.expected_grade,
            blank_row.tail_probability,
            blank_row.keep,
        ) == (0, 0, False)
    assert grade_quality(table(spark, []), model).collect() == []


def test_sample_size_is_bounded_with_duplicate_ids(spark):
    documents = table(spark, [(n % 20, f"text {n}") for n in range(200)])
    assert (
        sample_labelled_documents(
            documents,
            table(spark, [(n, 1) for n in range(50)] * 2, RATINGS_SCHEMA),
            "quality",
            7,
        ).count()
        == 7
    )


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, None, True)), ([(0, 1)], (1, 1, True))]
)
def test_keeps_all_documents_with_fewer_than_two_grades(spark, ratings, expected):
    documents = table(spark, [(0, "some words")] * 2)
    graded_df = grade_quality(
        documents, fit_quality_model(documents, table(spark, ratings, RATINGS_SCHEMA))
    )
    assert (
        graded_df.select("expected_grade", "tail_probability", "keep").collect()
        == [expected] * 2
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    graded_df = quality_grades(spark, sample_dir).join(
        read_text_table(spark, sample_dir, "labels"), "doc_id"
    )
    is_correct = col("keep") == (col("quality") == 1)
    assert (
        graded_df.filter(is_held_out()).agg(avg(is_correct.cast("int"))).first()[0]
        > 0.97
    )
