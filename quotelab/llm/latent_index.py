"""Latent semantic indexing (LSI) to search all passages of a corpus for a set of query passages.

Documents are split into 48-word passages with 50% overlap. TF-IDF vectors are restricted to the query words,
excluding stop words, since no other word can make a passage similar to a query. A randomised SVD of the corpus
passages and the queries together defines the latent space, where passages are scored by cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelab.llm.arrays import (
    SortedHashIndex,
    Words,
    lengths_to_offsets,
    run_start_mask,
)
from quotelab.llm.batches import slice_text_batches, sanitize_text

STRIDE = 24
PASSAGE_WORDS = 2 * STRIDE
SVD_RANK = 128
OVERSAMPLING = 16
# A stop word is over STOP_WORD_RATIO times as frequent as its query's median word, and not among the MIN_TERMS rarest.
STOP_WORD_RATIO, MIN_TERMS = 8, 8
# Terms beyond this limit share columns, which caps the basis and each task's partial sketch at 20 MB.
MAX_COLUMNS = 2**15
QUERIES_PER_PRODUCT = 512
PASSAGES_PER_PRODUCT = 4096
ENTRIES_PER_PRODUCT = 1024


@dataclass(frozen=True)
class Passages:
    """The passages of a batch of texts. ``words`` holds vocabulary ids; unknown words get the vocabulary size as id."""

    words: np.ndarray
    word_offsets: np.ndarray
    passage_offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array, vocabulary: SortedHashIndex) -> "Passages":
        """Split full texts into passages, starting a new one every ``STRIDE`` words."""
        words = Words.folded(texts)
        return Passages(
            vocabulary.find(words.hashes()),
            words.offsets,
            lengths_to_offsets(-(-words.counts // STRIDE)),
        )

    def count(
        self, word_to_column: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term counts as (passage, column, count) arrays sorted by passage, skipping words mapped to -1."""
        positions = np.flatnonzero(word_to_column[self.words] >= 0)
        text_ids = np.repeat(
            np.arange(len(self.word_offsets) - 1),
            np.diff(np.searchsorted(positions, self.word_offsets)),
        )
        stride_idx = (positions - self.word_offsets[text_ids]) // STRIDE
        keys = (self.passage_offsets[text_ids] + stride_idx) << 32 | word_to_column[
            self.words[positions]
        ]
        keys, counts = np.unique(
            np.concatenate([keys, keys[stride_idx > 0] - 2**32]), return_counts=True
        )
        return keys >> 32, keys & (2**32 - 1), counts

    def locate(self, passage_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's text index and its starting word offset within that text."""
        text_ids = np.searchsorted(self.passage_offsets, passage_ids, side="right") - 1
        return text_ids, (passage_ids - self.passage_offsets[text_ids]) * STRIDE


@dataclass(frozen=True)
class TfIdf:
    """A mapping from vocabulary words to columns (-1 if excluded), and each column's IDF computed over passages."""

    column_of_word: np.ndarray
    idf: np.ndarray

    def weigh(self, columns: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute TF-IDF weights with sublinear (logarithmic) term frequency."""
        return ((1 + np.log(counts)) * self.idf[columns]).astype(np.float32)

    def blocks(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Iterate over (passage, column, weight) arrays in blocks of ``PASSAGES_PER_PRODUCT`` passages."""
        rows, columns, counts = passages.count(self.column_of_word)
        block_starts = np.flatnonzero(run_start_mask(rows // PASSAGES_PER_PRODUCT))
        chunks = (
            np.split(values, block_starts)[1:]
            for values in (rows, columns, self.weigh(columns, counts))
        )
        return zip(*chunks, strict=True)


@dataclass(frozen=True)
class LatentIndex:
    """An LSI index: the right singular vectors (``basis``) and the queries projected onto them."""

    tf_idf: TfIdf
    basis: np.ndarray
    singular_values: np.ndarray
    queries: np.ndarray

    def search(
        self, passages: Passages, min_cosine: float, min_norm_ratio: float
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, word offset, query index, cosine) for each match with at least ``min_cosine``.

        A passage whose only term is a single query word can also have a high cosine, so its projection onto the query
        must also be at least ``min_norm_ratio`` times the query's norm.
        """
        query_norms = np.maximum(np.linalg.norm(self.queries, axis=1), np.float32(1e-9))
        unit_queries = self.queries / query_norms[:, None]
        for rows, columns, weights in self.tf_idf.blocks(passages):
            passage_ids, embeddings = _sparse_dense_matmul(
                rows, columns, weights, self.basis
            )
            passage_norms = np.linalg.norm(embeddings, axis=1)
            for start in range(0, len(unit_queries), QUERIES_PER_PRODUCT):
                block = slice(start, start + QUERIES_PER_PRODUCT)
                projections = embeddings @ unit_queries[block].T
                passage_idx, query_idx = np.nonzero(
                    projections >= min_norm_ratio * query_norms[block]
                )
                cosines = (
                    projections[passage_idx, query_idx] / passage_norms[passage_idx]
                )
                is_match = cosines >= min_cosine
                matches = (
                    *passages.locate(passage_ids[passage_idx[is_match]]),
                    start + query_idx[is_match],
                    cosines[is_match],
                )
                yield from zip(*(values.tolist() for values in matches), strict=True)


def build_latent_index(
    documents: DataFrame,
    vocabulary: SortedHashIndex,
    queries: list[np.ndarray],
    rank: int = SVD_RANK,
) -> LatentIndex:
    """Index queries, given as arrays of vocabulary ids, in two passes over the documents: one for IDF, one for the SVD.

    Given the TF-IDF matrix A and a random matrix R, each task computes a partial sum of the sketch ``A.T @ A @ R``.
    The singular vectors are recovered from the sketch with the Nystrom method (Halko et al., "Finding Structure with
    Randomness", 2011). The corpus is scaled to the weight of ``rank`` queries, and power iteration is omitted: a space
    fitted only to the dominant topics would not represent queries outside those topics.
    """
    texts = documents.select(sanitize_text())
    tf_idf = _select_terms(_compute_idf(texts, vocabulary), queries)
    n_columns = len(tf_idf.idf)
    random_matrix = np.random.default_rng(0).standard_normal(
        (n_columns, min(rank + OVERSAMPLING, n_columns))
    )
    random_matrix = np.linalg.qr(random_matrix)[0].astype(np.float32)

    columns = tf_idf.column_of_word[np.concatenate(queries)]
    rows = np.repeat(np.arange(len(queries)), [len(query) for query in queries])
    keys, counts = np.unique(
        (rows * n_columns + columns)[columns >= 0], return_counts=True
    )
    rows, columns = np.divmod(keys, n_columns)
    weights = tf_idf.weigh(columns, counts)

    sketch, squared_norm = _sketch_corpus(texts, vocabulary, tf_idf, random_matrix)
    sketch *= rank / max(squared_norm, 1.0)
    _add_to_sketch(
        sketch,
        random_matrix,
        rows,
        columns,
        weights / np.sqrt(np.bincount(rows, weights**2))[rows],
    )
    shift = 1e-5 * np.linalg.norm(sketch)
    sketch += shift * random_matrix
    core = random_matrix.T @ sketch
    factor = np.linalg.solve(np.linalg.cholesky((core + core.T) / 2), sketch.T).T
    basis, sqrt_eigenvalues, _ = np.linalg.svd(factor, full_matrices=False)

    basis = np.ascontiguousarray(basis[:, :rank], np.float32)
    singular_values = np.sqrt(np.maximum(sqrt_eigenvalues[:rank] ** 2 - shift, 0))
    return LatentIndex(
        tf_idf,
        basis,
        singular_values,
        _sparse_dense_matmul(rows, columns, weights, basis)[1],
    )


def _compute_idf(texts: DataFrame, vocabulary: SortedHashIndex) -> np.ndarray:
    n_words = len(vocabulary)

    def count_passage_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The last element holds the total number of passages.
        counts = np.zeros(n_words + 1, np.int64)
        word_to_column = np.append(np.arange(n_words), -1)
        for batch in slice_text_batches(batches):
            passages = Passages.of(batch["text"], vocabulary)
            counts[:-1] += np.bincount(
                passages.count(word_to_column)[1], minlength=n_words
            )
            counts[-1] += passages.passage_offsets[-1]
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["word", "n"]
        )

    frequencies = (
        texts.mapInArrow(count_passage_frequencies, "word long, n long")
        .groupBy("word")
        .sum("n")
        .toArrow()
    )
    counts = np.bincount(
        *(column.to_numpy() for column in frequencies.columns), n_words + 1
    )
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def _select_terms(idf: np.ndarray, queries: list[np.ndarray]) -> TfIdf:
    is_term = np.zeros(len(idf), bool)
    for word_ids in map(np.unique, queries):
        min_idf = min(
            np.median(idf[word_ids]) - np.log(STOP_WORD_RATIO),
            np.sort(idf[word_ids])[-MIN_TERMS:][0],
        )
        is_term[word_ids[idf[word_ids] >= min_idf]] = True
    columns = np.arange(is_term.sum()) % MAX_COLUMNS
    word_to_column = np.full(len(idf) + 1, -1)
    word_to_column[np.flatnonzero(is_term)] = columns
    column_idf = np.full(columns.max() + 1, np.inf)
    np.minimum.at(column_idf, columns, idf[is_term])
    return TfIdf(word_to_column, column_idf)


def _sketch_corpus(
    texts: DataFrame,
    vocabulary: SortedHashIndex,
    tf_idf: TfIdf,
    random_matrix: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return the sketch ``A.T @ A @ R`` over all corpus passages, and the squared Frobenius norm of A."""
    value_cols = ["squares", *(f"y{i}" for i in range(random_matrix.shape[1]))]

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(random_matrix.shape)
        squared_norms = np.zeros(len(random_matrix))
        for batch in slice_text_batches(batches):
            for rows, columns, weights in tf_idf.blocks(
                Passages.of(batch["text"], vocabulary)
            ):
                _add_to_sketch(sketch, random_matrix, rows, columns, weights)
                squared_norms += np.bincount(columns, weights**2, len(squared_norms))
        nonzero = np.flatnonzero(squared_norms)
        yield pa.record_batch(
            [
                nonzero,
                *np.column_stack([squared_norms, sketch])[nonzero].T.astype(np.float32),
            ],
            ["term", *value_cols],
        )

    partial_sums = texts.mapInArrow(
        sketch_partition,
        ", ".join(["term long", *(f"{name} float" for name in value_cols)]),
    )
    terms, *sums = (
        column.to_numpy()
        for column in partial_sums.groupBy("term").sum(*value_cols).toArrow().columns
    )
    sketch = np.zeros(random_matrix.shape)
    sketch[terms] = np.column_stack(sums[1:])
    return sketch, float(sums[0].sum())


def _add_to_sketch(
    sketch: np.ndarray,
    random_matrix: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
) -> None:
    _, projected = _sparse_dense_matmul(rows, columns, weights, random_matrix)
    order = np.argsort(columns.astype(np.uint16), kind="stable")
    row_ranks = np.cumsum(run_start_mask(rows)) - 1
    terms, sums = _sparse_dense_matmul(
        columns[order], row_ranks[order], weights[order], projected
    )
    sketch[terms] += sums


def _sparse_dense_matmul(
    rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, dense: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Multiply a row-sorted COO matrix by a dense matrix, returning the non-empty row indices and their products.

    Rows are bucketed by length, padded within each bucket, and multiplied in batches that fit in the CPU cache.
    """
    starts = np.flatnonzero(run_start_mask(rows))
    lengths = np.diff(starts, append=len(rows))
    products = np.empty((len(starts), dense.shape[1]), np.float32)
    buckets = np.floor(2 * np.log2(lengths))
    for bucket_rows in (
        np.flatnonzero(buckets == bucket) for bucket in np.unique(buckets)
    ):
        offsets = np.arange(lengths[bucket_rows].max())
        is_valid = offsets < lengths[bucket_rows, None]
        indices = starts[bucket_rows, None] + offsets * is_valid
        padded_weights = (weights[indices] * is_valid)[:, None]
        padded_columns = columns[indices]
        batch_size = max(1, ENTRIES_PER_PRODUCT // len(offsets))
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(bucket_rows), batch_size)
        ):
            products[bucket_rows[batch]] = (
                padded_weights[batch] @ dense.take(padded_columns[batch], axis=0)
            )[:, 0]
    return rows[starts], products
