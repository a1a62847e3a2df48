"""Document quality grading using ordinal regression on hashed text features.

Each word produces four features: the word itself, its suffix, its shape, and the distance to its previous occurrence
in the text. Feature values are the square root of their relative frequency, which normalises for text length. All
grades share one weight vector, and ordered thresholds convert its score into a probability for each grade.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, xxhash64

from quotelab.llm.arrays import Words, mix64, run_start_mask
from quotelab.llm.batches import sanitize_text, with_text_columns
from quotelab.llm.ordinal import (
    OrdinalModel,
    SparseRows,
    fit_ordinal,
    sample_labelled_documents,
)

FEATURE_BITS = 18
MAX_EXAMPLES = 5_000
MAX_ENTRIES = 4_000_000
MAX_SHAPE_LENGTH = 12


def _build_byte_classes() -> np.ndarray:
    """Map each byte to a class: 0 for symbols, 1 lowercase, 2 uppercase, 3 digits, 4 punctuation and 5 non-ASCII."""
    classes = np.full(256, 5, np.uint64)
    classes[:128] = 0
    for class_id, chars in enumerate(
        (string.ascii_lowercase, string.ascii_uppercase, string.digits, ".,;:?'\"()-"),
        1,
    ):
        classes[list(chars.encode())] = class_id
    return classes


BYTE_CLASSES = _build_byte_classes()


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Return the hashed features of full texts as a sparse matrix with entries sorted by row."""
    words = Words.split(texts)
    hashes = words.hashes()
    text_ids = words.owners().view(np.uint64)
    ends = words.starts + words.lengths
    first_byte = words.data[words.starts]
    last_byte = words.data[ends - 1]
    penultimate_byte = words.data[ends - 2]
    suffixes = penultimate_byte.astype(np.uint64) * 256 + last_byte
    shapes = np.minimum(words.lengths, MAX_SHAPE_LENGTH).view(np.uint64)
    for byte in (first_byte, penultimate_byte, last_byte):
        shapes = shapes * 8 + BYTE_CLASSES[byte]

    feature_groups = (
        hashes,
        suffixes,
        shapes,
        _repeat_distances(mix64(hashes + text_ids)),
    )
    buckets = [
        mix64(values + np.uint64(i << 32)) >> np.uint64(64 - FEATURE_BITS)
        for i, values in enumerate(feature_groups)
    ]
    keys = np.sort(
        np.concatenate(
            [text_ids << np.uint64(FEATURE_BITS) | bucket for bucket in buckets]
        )
    ).view(np.int64)
    starts = np.flatnonzero(run_start_mask(keys))
    rows = keys[starts] >> FEATURE_BITS
    columns = keys[starts] & (2**FEATURE_BITS - 1)
    values = np.sqrt(np.diff(starts, append=len(keys)) / words.counts[rows]).astype(
        np.float32
    )
    return SparseRows(rows, columns, values, (len(texts), 2**FEATURE_BITS))


def _repeat_distances(hashes: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each hash's previous occurrence, or 0 for a first occurrence."""
    n_bits = np.uint64(len(hashes).bit_length())
    keys = np.sort(hashes << n_bits | np.arange(len(hashes), dtype=np.uint64))
    positions = keys & np.uint64(2 ** int(n_bits) - 1)
    repeats = np.flatnonzero(~run_start_mask(keys >> n_bits))
    bit_lengths = np.zeros(len(hashes), np.uint64)
    bit_lengths[positions[repeats]] = np.frexp(
        positions[repeats] - positions[repeats - 1]
    )[1]
    return bit_lengths


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    rating_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
    penalty: float = 0.1,
) -> OrdinalModel:
    """Fit a model to ``ratings``, which has a ``doc_id`` and a numeric ``rating_col`` with any number of grades.

    The training sample is capped at ``max_examples`` rated documents and ``max_entries`` non-zero feature values in
    total. These two limits bound the data collected to the driver.
    """

    def featurize(texts: pa.Array) -> list[pa.Array]:
        features = extract_text_features(texts)
        offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
        arrays = (features.columns.astype(np.int32), features.values)
        return [pa.ListArray.from_arrays(offsets, array) for array in arrays]

    sample = sample_labelled_documents(documents, ratings, rating_col, max_examples)
    examples = with_text_columns(
        sample, col("text"), "columns array<int>, values array<float>", featurize
    ).drop("text")
    cumulative_entries = F.sum(size("columns")).over(
        Window.orderBy(xxhash64("doc_id"), "label")
    )
    table = (
        examples.withColumn("n_entries", cumulative_entries)
        .filter(col("n_entries") <= max_entries)
        .toArrow()
    )
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    features = SparseRows(
        columns.value_parent_indices().to_numpy(),
        columns.flatten().to_numpy().astype(np.int64),
        values.flatten().to_numpy(),
        (len(table), 2**FEATURE_BITS),
    )
    return fit_ordinal(features, table["label"].to_numpy(), penalty)


def grade_quality(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (P(grade >= ``min_grade``)) and ``keep`` columns without a shuffle.

    ``keep`` is true if the tail probability is at least ``min_probability``. Null, empty or blank text gets the lowest
    grade with probability 1. A model fitted on no ratings returns null for both scores and keeps every document.
    Existing columns with these three names are overwritten.
    """

    def grade_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        features = extract_text_features(texts)
        tail_probs = model.tails(features)
        tail_probs[np.bincount(features.rows, minlength=len(texts)) == 0, 1:] = 0
        min_grade_probs = np.column_stack([tail_probs, np.zeros(len(texts))])[
            :, np.searchsorted(model.grades, min_grade)
        ]
        return (
            tail_probs @ np.diff(model.grades, prepend=0),
            min_grade_probs,
            min_grade_probs >= min_probability,
        )

    if not len(model.grades):
        null_score = lit(None).cast("double")
        return documents.withColumns(
            {
                "expected_grade": null_score,
                "tail_probability": null_score,
                "keep": lit(True),
            }
        )
    output_schema = "expected_grade double, tail_probability double, keep boolean"
    return with_text_columns(documents, sanitize_text(), output_schema, grade_batch)
