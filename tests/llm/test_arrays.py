"""Test the NumPy kernels against plain-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelab.llm.arrays import SortedHashIndex, Words, mix64
from quotelab.llm.batches import slice_bounds
from quotelab.llm.shingles import compute_shingle_sets
from tests.llm.corpus import split_on_ascii_whitespace

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
texts = st.lists(st.text("abAé\0 \t\n", max_size=40), max_size=6)


@hypothesis_settings
@given(texts)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = Words.split(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in split_on_ascii_whitespace(text)]
    assert actual.counts.tolist() == [
        len(split_on_ascii_whitespace(text)) for text in texts
    ]
    assert (
        len(set(zip(words, actual.hashes(), strict=True)))
        == len(set(words))
        == len(set(actual.hashes()))
    )


def test_long_word_hashes_depend_on_byte_content_and_order():
    words = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "x" * 5000,
        "x" * 4999 + "y",
        "x" * 5001,
    ]
    assert len(set(Words.split(pa.array(words)).hashes())) == len(words)


def test_folded_words_ignore_case_and_punctuation():
    actual = Words.folded(pa.array(["“Ça—VA,” 中文 x2", "ça va 中 文 X2"]))
    first, second = np.split(actual.hashes(), actual.offsets[1:2])
    assert first.tolist() == second.tolist()


@hypothesis_settings
@given(texts)
def test_shingle_set_sizes_match_python_sets(texts):
    word_lists = [split_on_ascii_whitespace(text.replace("A", "a")) for text in texts]
    expected = [
        len({tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))})
        for words in word_lists
    ]
    assert compute_shingle_sets(pa.array(texts, pa.string()), 3)[1].tolist() == expected


@hypothesis_settings
@given(st.sets(st.integers(0, 300)))
def test_sorted_hash_index_finds_only_indexed_hashes(indexed_ids):
    all_hashes = mix64(np.arange(301, dtype=np.uint64))
    hashes = np.sort(all_hashes[sorted(indexed_ids)])
    positions = {value: i for i, value in enumerate(hashes)}
    assert SortedHashIndex(hashes).find(all_hashes).tolist() == [
        positions.get(value, len(indexed_ids)) for value in all_hashes
    ]


def test_slice_bounds_cover_all_rows_and_isolate_oversized_row():
    assert list(slice_bounds(np.array([3, 3, 3, 50, 1, 1]), 6)) == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
    ]
