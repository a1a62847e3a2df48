"""Estimate corpus word frequencies with a count-min sketch, and detect frequent words split into chunks."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotelab.llm.arrays import GOLDEN_RATIO_64, RollingHash, lengths_to_offsets
from quotelab.llm.batches import slice_text_batches, sanitize_text
from quotelab.llm.letters import BOUNDARY, to_code_points

SLOT_BITS, N_PROBES = 22, 4
# Tasks emit their partial counts in blocks of this many slots.
BLOCK_SLOTS = 2**12
# A word is rare up to this count or this share of all words, whichever is larger.
RARE_COUNT, RARE_SHARE = 20, 1e-5
# Chunks form one word if their concatenation is at least this many times as frequent as the rarest chunk.
WHOLE_WORD_LIFT = 8
# Length of the longest English dictionary word. Anything longer is treated as a phrase.
MAX_WORD_LENGTH = 45


@dataclass(frozen=True)
class LetterRuns:
    """The words in a batch of texts, stored as the start and end code point offsets of each run of letters."""

    points: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    n_letters_before: np.ndarray
    letters: np.ndarray

    @staticmethod
    def of(texts: pa.Array, symbols: np.ndarray) -> "LetterRuns":
        """Tokenize complete, lower-cased texts into runs of letters."""
        code_points, offsets = to_code_points(texts)
        is_letter = symbols[code_points] != BOUNDARY
        starts, ends = (
            np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T
        )
        return LetterRuns(
            code_points,
            offsets,
            starts,
            ends,
            lengths_to_offsets(ends - starts),
            code_points[is_letter],
        )

    def without(self, positions: np.ndarray) -> "LetterRuns":
        """Return a copy without the letters at the ascending ``positions``, keeping the original word spans."""
        word_ids = np.searchsorted(self.starts, positions, side="right") - 1
        letters = np.delete(
            self.letters,
            self.n_letters_before[word_ids] + positions - self.starts[word_ids],
        )
        n_before = self.n_letters_before - lengths_to_offsets(
            np.bincount(word_ids, minlength=len(self.starts))
        )
        return replace(self, n_letters_before=n_before, letters=letters)

    @cached_property
    def _spans(self) -> RollingHash:
        return RollingHash(self.letters)

    def hashes(self, start: np.ndarray | None = None, n_words: int = 1) -> np.ndarray:
        """Hash every word, or the concatenation of ``n_words`` words from each word index in ``start``."""
        start = np.arange(len(self.starts)) if start is None else start
        return self._spans.of(
            self.n_letters_before[start], self.n_letters_before[start + n_words]
        )

    def spelling(self, start: int, n_words: int = 1) -> str:
        """Return the concatenated text of ``n_words`` words from word index ``start``."""
        letters = self.letters[
            self.n_letters_before[start] : self.n_letters_before[start + n_words]
        ]
        return letters.tobytes().decode("utf-32-le")


@dataclass(frozen=True)
class WordCountSketch:
    """A count-min sketch of word counts, with the threshold for rare words. Collisions can only inflate a count."""

    slots: np.ndarray
    rare_count: float

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return np.minimum.reduce(
            [self.slots[slot_indices] for slot_indices in _probe_slots(hashes)]
        )

    def chunked_words(
        self, words: LetterRuns, counts: np.ndarray, joinable: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the first chunk index and chunk count of each split word with a rare chunk, most chunks first.

        ``counts`` holds the frequency of each word, and ``joinable`` marks the words that may be joined to the next.
        """
        matches = []
        rare_ends = np.where(
            counts <= self.rare_count, words.n_letters_before[1:], np.inf
        )
        distance_to_rare_end = (
            np.minimum.accumulate(rare_ends[::-1])[::-1] - words.n_letters_before[:-1]
        )
        starts = np.flatnonzero(distance_to_rare_end <= MAX_WORD_LENGTH)
        min_counts, n_chunks = np.maximum(counts[starts], 1), 1
        while len(starts):
            can_extend = joinable[starts + n_chunks - 1]
            starts, n_chunks = starts[can_extend], n_chunks + 1
            min_counts = np.minimum(
                min_counts[can_extend], np.maximum(counts[starts + n_chunks - 1], 1)
            )
            within_limit = (
                words.n_letters_before[starts + n_chunks]
                - words.n_letters_before[starts]
                <= MAX_WORD_LENGTH
            )
            starts = starts[within_limit]
            min_counts = min_counts[within_limit]
            candidates = np.flatnonzero(min_counts <= self.rare_count)
            hashes = words.hashes(starts[candidates], n_chunks)
            # Prefilter on the first probe, which rules out most candidates.
            passes_prefilter = (
                self.slots[next(_probe_slots(hashes))]
                >= WHOLE_WORD_LIFT * min_counts[candidates]
            )
            candidates = candidates[passes_prefilter]
            joined_counts = self[hashes[passes_prefilter]]
            is_word = joined_counts >= WHOLE_WORD_LIFT * min_counts[candidates]
            hits = zip(
                joined_counts[is_word].tolist(),
                starts[candidates[is_word]].tolist(),
                strict=True,
            )
            matches += [(n_chunks, *hit) for hit in hits]
        return (
            (start, n_chunks) for n_chunks, _, start in sorted(matches, reverse=True)
        )


def count_words(documents: DataFrame, symbols: np.ndarray) -> WordCountSketch:
    """Build a count-min sketch of the lower-cased words in the full ``text`` of every document."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**SLOT_BITS, np.int64)
        for batch in slice_text_batches(batches):
            hash_counts = pc.value_counts(
                LetterRuns.of(pc.utf8_lower(batch["text"]), symbols).hashes()
            )
            for slot_indices in _probe_slots(hash_counts.field("values").to_numpy()):
                np.add.at(counts, slot_indices, hash_counts.field("counts").to_numpy())
        blocks = counts.reshape(-1, BLOCK_SLOTS)
        nonempty_blocks = np.flatnonzero(blocks.any(axis=1))
        compressed = [
            pa.compress(blocks[block], "zstd", asbytes=True)
            for block in nonempty_blocks
        ]
        yield pa.record_batch(
            [nonempty_blocks, pa.array(compressed, pa.binary())], ["block", "counts"]
        )

    def merge_counts(partials: pa.Table) -> pa.Table:
        decompressed = (
            pa.decompress(payload.as_py(), 8 * BLOCK_SLOTS, "zstd")
            for payload in partials["counts"]
        )
        counts = sum(np.frombuffer(buffer, np.int64) for buffer in decompressed)
        return pa.table(
            {
                "block": partials["block"][:1],
                "counts": [counts.astype(np.float32).tobytes()],
            }
        )

    schema = "block long, counts binary"
    partial_counts = documents.select(sanitize_text()).mapInArrow(
        count_partition, schema
    )
    slots = np.zeros(2**SLOT_BITS, np.float32)
    for block, counts in (
        partial_counts.groupBy("block").applyInArrow(merge_counts, schema).collect()
    ):
        slots.reshape(-1, BLOCK_SLOTS)[block] = np.frombuffer(counts, np.float32)
    return WordCountSketch(
        slots, max(RARE_COUNT, RARE_SHARE * slots.sum(dtype=float) / N_PROBES)
    )


def _probe_slots(hashes: np.ndarray) -> Iterator[np.ndarray]:
    for _ in range(N_PROBES):
        yield (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        hashes = hashes * GOLDEN_RATIO_64
