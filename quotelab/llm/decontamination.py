"""Detection of verbatim and paraphrased benchmark contamination in documents.

Benchmark items are split into passages of at most 48 words with 50% overlap. Latent semantic retrieval generates
candidate locations for each passage. A candidate is a leak if the word-level longest common subsequence (LCS) covers
most of the passage, or if it covers half and the item's answer follows. An exact match of a long n-gram from anywhere
in the item is also a leak; these are found by hash lookup instead of retrieval. Case and punctuation are ignored.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, concat, lit

from quotelab.llm.arrays import (
    SortedHashIndex,
    RollingHash,
    Words,
    lengths_to_offsets,
    concat_ranges,
)
from quotelab.llm.batches import unique_column_name, sanitize_text, with_text_columns
from quotelab.llm.latent_index import (
    PASSAGE_WORDS,
    SVD_RANK,
    LatentIndex,
    Passages,
    build_latent_index,
)
from quotelab.scaling.workspace import stage_to_parquet

LEAKS_SCHEMA = "array<struct<item_id: long, overlap: double, cosine: double, has_answer: boolean, near_word: long>>"
# Shorter items produce too many false positives.
MIN_ITEM_WORDS = 5
# An item without an answer is treated as a completion task, with this many trailing words as its answer.
CLOSING_WORDS = 5
# Number of words past the expected end of an item to search for its answer.
ANSWER_WINDOW = 100
BLOCK_CHARS = 2**20


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for candidate retrieval in the latent space and for the LCS overlap that confirms a leak.

    An exact match of ``min_quoted_words`` consecutive words from an item is a leak regardless of overlap.
    """

    min_cosine: float = 0.35
    min_share: float = 0.25
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_quoted_words: int = 20


@dataclass(frozen=True)
class _PassageQuery:
    """A passage of a benchmark item. ``n_words_left`` counts the words from its start to the end of the item.

    ``quoted`` holds the words of the n-grams that start in this passage, before the start of the next one.
    """

    item_id: int | None
    words: np.ndarray
    n_words_left: int
    answer: np.ndarray
    quoted: np.ndarray


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    answer: str | None = None,
    rank: int = SVD_RANK,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a ``leaks`` column with the best match for each benchmark item in the full ``text``. Documents are not shuffled.

    ``benchmark`` must have an integer ``item_id``, a ``text`` and, if given, the column named by ``answer``. It is
    collected and indexed in blocks of ``block_chars`` characters, each requiring three passes over the documents.

    Null or empty documents have no leaks. Null items and items shorter than five words are ignored, duplicate items
    count once, and items without an id are reported with a null id. An existing ``leaks`` column is overwritten.
    Matches found by exact n-gram lookup rather than retrieval have a null ``cosine``.
    """
    result_df = documents.withColumn("leaks", array().cast(LEAKS_SCHEMA))
    tmp_col = unique_column_name(result_df, "more_leaks")
    for block_idx, items in enumerate(_blocks(benchmark, answer, block_chars)):
        vocabulary, queries = _split_items_into_queries(
            items, criteria.min_quoted_words
        )
        if queries:
            index = build_latent_index(
                documents, vocabulary, [query.words for query in queries], rank
            )
            detector = _LeakDetector(
                vocabulary,
                queries,
                index,
                _NgramIndex(queries, criteria.min_quoted_words),
                criteria,
            )
            # Materialize intermediate results so that each task holds only one index at a time.
            result_df = with_text_columns(
                stage_to_parquet(result_df, "leaks") if block_idx else result_df,
                sanitize_text(),
                f"{tmp_col} {LEAKS_SCHEMA}",
                detector,
            )
            result_df = result_df.withColumn("leaks", concat("leaks", tmp_col)).drop(
                tmp_col
            )
    return result_df


def _blocks(
    benchmark: DataFrame, answer: str | None, block_chars: int
) -> Iterator[list[Row]]:
    answer_col = (sanitize_text(answer) if answer else lit("")).alias("answer")
    items_df = benchmark.select(
        col("item_id").cast("long").alias("item_id"), sanitize_text(), answer_col
    ).distinct()
    block, n_chars = [], 0
    for item in items_df.orderBy(*items_df.columns).toLocalIterator():
        item_chars = len(item.text) + len(item.answer) + 1
        if block and n_chars + item_chars > block_chars:
            yield block
            block, n_chars = [], 0
        block.append(item)
        n_chars += item_chars
    yield block


def _split_items_into_queries(
    items: Sequence[Row], min_quoted_words: int
) -> tuple[SortedHashIndex, list[_PassageQuery]]:
    words = Words.folded(
        pa.array(
            [text for item in items for text in (item.text, item.answer)], pa.string()
        )
    )
    hashes, word_ids = np.unique(words.hashes(), return_inverse=True)
    sequences = np.split(word_ids, words.offsets[1:])[:-1]
    queries = []
    for item, text, answer in zip(items, sequences[::2], sequences[1::2], strict=True):
        if len(text) >= MIN_ITEM_WORDS:
            offsets = lengths_to_offsets(
                [
                    len(chunk)
                    for chunk in np.array_split(text, -(-len(text) // PASSAGE_WORDS))
                ]
            )
            half_offsets = np.sort(
                np.concatenate([offsets, (offsets[:-1] + offsets[1:]) // 2])
            ).tolist()
            expected_answer = answer if len(answer) else text[-CLOSING_WORDS:]
            for start, middle, end in zip(
                half_offsets, half_offsets[1:], half_offsets[2:], strict=False
            ):
                ngram_words = text[
                    start : end if end == len(text) else middle + min_quoted_words - 1
                ]
                queries.append(
                    _PassageQuery(
                        item.item_id,
                        text[start:end],
                        len(text) - start,
                        expected_answer,
                        ngram_words,
                    )
                )
    return SortedHashIndex(hashes), queries


class _NgramIndex:
    """Inverted index from each n-gram of ``n_words`` words in the benchmark items to the queries it belongs to."""

    def __init__(self, queries: Sequence[_PassageQuery], n_words: int) -> None:
        lengths = np.array([len(query.quoted) for query in queries])
        ngram_counts = np.maximum(lengths - n_words + 1, 0)
        starts = concat_ranges(lengths_to_offsets(lengths)[:-1], ngram_counts)
        hashes = RollingHash(np.concatenate([query.quoted for query in queries])).of(
            starts, starts + n_words
        )
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        self._n_words = n_words
        self._hashes = SortedHashIndex(unique_hashes)
        self._offsets = lengths_to_offsets(counts)
        self._counts = np.append(counts, 0)
        self._queries = np.repeat(np.arange(len(queries)), ngram_counts)[
            np.argsort(hashes, kind="stable")
        ]

    def search(self, passages: Passages) -> Iterator[tuple[int, int, int]]:
        """Return ``(text index, word offset, query index)`` for the first n-gram match of each query in each text."""
        ngram_counts = np.maximum(np.diff(passages.word_offsets) - self._n_words + 1, 0)
        starts = concat_ranges(passages.word_offsets[:-1], ngram_counts)
        hash_idx = self._hashes.find(
            RollingHash(passages.words).of(starts, starts + self._n_words)
        )
        query_idx = self._queries[
            concat_ranges(self._offsets[hash_idx], self._counts[hash_idx])
        ]
        starts = np.repeat(starts, self._counts[hash_idx])
        text_idx = np.searchsorted(passages.word_offsets, starts, side="right") - 1
        first_match_idx = np.unique(text_idx << 32 | query_idx, return_index=True)[1]
        matches = (text_idx, starts - passages.word_offsets[text_idx], query_idx)
        return zip(
            *(values[first_match_idx].tolist() for values in matches), strict=True
        )


@dataclass(frozen=True)
class _LeakDetector:
    """Retrieves and verifies leak candidates for a slice of texts."""

    vocabulary: SortedHashIndex
    queries: list[_PassageQuery]
    index: LatentIndex
    quotes: _NgramIndex
    rule: LeakCriteria

    def __call__(self, texts: pa.Array) -> tuple[list[list[dict[str, Any]]]]:
        passages = Passages.of(texts, self.vocabulary)
        best_leaks: list[dict[int | None, dict[str, Any]]] = [{} for _ in texts]
        candidates = self.index.search(
            passages, self.rule.min_cosine, self.rule.min_share
        )
        candidates = sorted(
            candidates,
            key=lambda candidate: (candidate[2], -candidate[3], candidate[1]),
        )
        candidates += [
            (*ngram_match, None) for ngram_match in self.quotes.search(passages)
        ]
        for text_idx, start, query_idx, cosine in candidates:
            words = passages.words[
                passages.word_offsets[text_idx] : passages.word_offsets[text_idx + 1]
            ]
            leak = self._verify(
                self.queries[query_idx], words, start, is_quoted=cosine is None
            )
            if (
                leak
                and leak["overlap"]
                > best_leaks[text_idx].get(leak["item_id"], {"overlap": 0})["overlap"]
            ):
                best_leaks[text_idx][leak["item_id"]] = leak | {
                    "cosine": cosine,
                    "near_word": start,
                }
        return ([list(leaks.values()) for leaks in best_leaks],)

    def _verify(
        self, query: _PassageQuery, words: np.ndarray, start: int, is_quoted: bool
    ) -> dict[str, Any] | None:
        n = len(query.words)
        context_start = max(0, start - n)
        context_words = words[context_start : start + PASSAGE_WORDS + n].tolist()
        threshold = 0.0 if is_quoted else self.rule.min_overlap_with_answer
        overlap = max_span_overlap(query.words.tolist(), context_words, threshold)
        if overlap < threshold:
            return None
        search_end = (
            start
            + PASSAGE_WORDS
            + query.n_words_left
            + ANSWER_WINDOW
            + len(query.answer)
        )
        has_answer = _contains_sequence(words[context_start:search_end], query.answer)
        if overlap < self.rule.min_overlap and not has_answer and not is_quoted:
            return None
        return {"item_id": query.item_id, "overlap": overlap, "has_answer": has_answer}


def max_span_overlap(
    passage: Sequence[int], words: Sequence[int], threshold: float = 0.0
) -> float:
    """Return the largest fraction of ``passage`` covered by its LCS with a single span of ``words``.

    Returns 0 early if the result is guaranteed to be below ``threshold``. Spans are limited to 1.75 times the passage
    length so that common words far apart from each other do not inflate the score.
    """
    n, word_masks = len(passage), {}
    for position, word in enumerate(passage):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    match_masks = [word_masks.get(word, 0) for word in words]
    if _lcs_length(match_masks, n) < threshold * n:
        return 0.0
    step = max(1, n // 4)
    spans = (
        match_masks[start : start + n + n // 2 + step]
        for start in range(0, len(words), step)
    )
    return max((_lcs_length(span, n) for span in spans), default=0) / n


def _lcs_length(match_masks: Sequence[int], n: int) -> int:
    """Compute the LCS length from bitmasks of each word's positions in a passage (bit-parallel; Hyyrö, 2004)."""
    row = full_mask = (1 << n) - 1
    for mask in filter(None, match_masks):
        row = ((row + (row & mask)) | (row & ~mask)) & full_mask
    return n - row.bit_count()


def _contains_sequence(words: np.ndarray, target: np.ndarray) -> bool:
    return any(
        np.array_equal(words[i : i + len(target)], target)
        for i in np.flatnonzero(words == target[0])
    )
