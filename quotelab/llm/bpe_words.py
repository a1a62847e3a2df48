"""Byte-pair encoding of individual words using dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if every token encodes to itself and no merge would cross
the boundary between adjacent tokens. The encoding of a prefix therefore ends with the unique token that matches a
suffix of it and is compatible with the preceding token. An Aho-Corasick automaton over the vocabulary enumerates the
matches, the last token of each prefix is stored, and the token ids are recovered by backtracking. Runtime is linear in
the word length.
"""

import functools
import math

import numpy as np
import pyarrow as pa

from quotelab.llm.arrays import (
    SortedHashIndex,
    mix64,
    lengths_to_offsets,
    to_utf8_buffer,
)

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
NON_PRINTABLE_BYTES = dict(
    enumerate((byte for byte in range(256) if byte not in PRINTABLE_BYTES), 0x100)
)
# Offset added to a word's last byte to make it a distinct symbol when the vocabulary has an end-of-word suffix.
WORD_END = 256
# Words up to this length are vectorized, one byte position per step. Longer words are too rare to benefit.
MAX_VECTORIZED_BYTES = 128
NO_MERGE_RANK = 2**31 - 1


class MergeTable:
    """Tokens reachable by BPE merges, with their ``symbols`` and the ``(rank, left, right)`` merge in ``origins``."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[list[str]],
        end_of_word_suffix: str,
    ) -> None:
        self.marks_word_ends = bool(end_of_word_suffix)
        alphabet = {
            token: ord(token.translate(NON_PRINTABLE_BYTES))
            for token in vocabulary
            if len(token) == 1
        }
        if end_of_word_suffix:
            alphabet |= {
                token + end_of_word_suffix: byte + WORD_END
                for token, byte in alphabet.items()
            }
        self.symbols = {
            vocabulary[token]: chr(symbol)
            for token, symbol in alphabet.items()
            if token in vocabulary
        }
        if len(self.symbols) != 256 + WORD_END * self.marks_word_ends:
            raise ValueError("The vocabulary must have a token for every byte")
        self.ranks: dict[tuple[int, int], int] = {}
        self.origins = {token_id: (-1, token_id, token_id) for token_id in self.symbols}
        for rank, (first, second) in enumerate(merges):
            left = vocabulary[first]
            right = vocabulary[second]
            merged = vocabulary[first + second]
            # Skip unreachable merges, whose text would be tokenized differently by earlier merges.
            if (
                left in self.symbols
                and right in self.symbols
                and self.compatible(left, right)
            ):
                self.symbols[merged] = self.symbols[left] + self.symbols[right]
                self.ranks[left, right] = rank
                self.origins[merged] = (rank, left, right)

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes back to the same pair.

        Undoes the merges adjacent to the token boundary in reverse rank order. No pair spanning the boundary may take
        priority over the merge that was just undone. Ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self.ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self.origins[left]
            right_rank, right_head, _ = self.origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_tail
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_head
            else:
                return True
        return False


class _PairLookup:
    """Vectorized lookup table mapping integer pairs to integers."""

    def __init__(self, mapping: dict[tuple[int, int], int], default: int) -> None:
        hashes = self._hash(*np.array(list(mapping), np.int64).reshape(-1, 2).T)
        order = np.argsort(hashes)
        self._hashes = SortedHashIndex(hashes[order])
        self._values = np.append(
            np.array(list(mapping.values()), np.int32)[order], np.int32(default)
        )

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._values[self._hashes.find(self._hash(first, second))]

    @staticmethod
    def _hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return mix64((first.astype(np.int64) << 32 | second).view(np.uint64))


class PrefixEncoder:
    """Array-backed Aho-Corasick automaton and merge table. Each state is a token prefix; state 0 is the empty prefix."""

    def __init__(self, merges: MergeTable) -> None:
        self._merges = merges
        self._tokens = {
            symbols: token_id for token_id, symbols in merges.symbols.items()
        }
        prefixes = dict.fromkeys(
            symbols[:n] for symbols in self._tokens for n in range(len(symbols) + 1)
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._next_states = _PairLookup(
            {(states[p[:-1]], ord(p[-1])): state for p, state in states.items() if p},
            -1,
        )
        self._fallbacks = np.array(
            [_find_longest_suffix(prefix[1:], states) for prefix in states], np.int32
        )
        self._longest = np.array(
            [_find_longest_suffix(prefix, self._tokens) for prefix in states], np.int32
        )

        token_table = np.zeros((max(merges.symbols) + 1, 5), np.int32)
        token_table[list(merges.symbols)] = [
            (
                len(symbols),
                _find_longest_suffix(symbols[1:], self._tokens),
                *merges.origins[token_id],
            )
            for token_id, symbols in merges.symbols.items()
        ]
        self._lengths, self._shorter, self._made_at, self._heads, self._tails = (
            token_table.T.copy()
        )
        self._ranks = _PairLookup(merges.ranks, NO_MERGE_RANK)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        data, offsets = to_utf8_buffer(words)
        symbols = data.astype(np.int32)
        lengths = np.diff(offsets)
        symbols[offsets[1:] - 1] += WORD_END * self._merges.marks_word_ends
        last_tokens = np.empty(len(symbols), np.int32)
        is_short = lengths <= MAX_VECTORIZED_BYTES
        self._advance_together(
            symbols, offsets[:-1][is_short], lengths[is_short], last_tokens
        )
        for start, stop in zip(
            offsets[:-1][~is_short], offsets[1:][~is_short], strict=True
        ):
            last_tokens[start:stop] = self._advance_alone(
                "".join(map(chr, symbols[start:stop].tolist()))
            )

        is_token_end = np.zeros(len(symbols), bool)
        starts, ends = offsets[:-1], offsets[1:] - 1
        while len(ends):
            is_token_end[ends] = True
            ends = ends - self._lengths[last_tokens[ends]]
            starts, ends = starts[ends >= starts], ends[ends >= starts]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_token_end)[offsets], last_tokens[is_token_end]
        )

    def _advance_together(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        last_tokens: np.ndarray,
    ) -> None:
        """Fill ``last_tokens`` in place with the last token of every prefix, vectorized across words."""
        states = np.zeros(len(starts), np.int32)
        for position in range(lengths.max(initial=0)):
            is_active = lengths > position
            starts = starts[is_active]
            lengths = lengths[is_active]
            idx = starts + position
            states = self._step(states[is_active], symbols[idx])
            matches = self._longest[states]
            while len(idx):
                last_tokens[idx] = matches
                has_previous = self._lengths[matches] <= position
                idx = idx[has_previous]
                matches = matches[has_previous]
                is_incompatible = ~self._compatible(
                    last_tokens[idx - self._lengths[matches]], matches
                )
                idx = idx[is_incompatible]
                matches = self._shorter[matches[is_incompatible]]

    def _advance_alone(self, word: str) -> list[int]:
        """Return the last token of every prefix of a single word."""
        is_compatible = functools.lru_cache(2**16)(self._merges.compatible)
        last_tokens = []
        max_token_length = int(self._lengths.max())
        for end in range(1, len(word) + 1):
            match = _find_longest_suffix(
                word[max(0, end - max_token_length) : end], self._tokens
            )
            while (start := end - self._lengths.item(match)) and not is_compatible(
                last_tokens[start - 1], match
            ):
                match = self._shorter.item(match)
            last_tokens.append(match)
        return last_tokens

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = self._next_states.get(states, symbols)
        failed_idx = np.flatnonzero(next_states < 0)
        if len(failed_idx):
            next_states[failed_idx] = self._step(
                self._fallbacks[states[failed_idx]], symbols[failed_idx]
            )
        return next_states

    def _compatible(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Vectorized ``MergeTable.compatible`` that evaluates each distinct pair once."""
        pairs = pa.array(lefts.astype(np.int64) << 32 | rights).dictionary_encode()
        lefts, rights = np.divmod(pairs.dictionary.to_numpy(), 2**32)
        is_compatible = np.ones(len(lefts), bool)
        idx = np.arange(len(lefts))
        rank_limits = np.full(len(lefts), NO_MERGE_RANK)
        while len(idx):
            is_compatible[idx] = self._ranks.get(lefts, rights) >= rank_limits
            left_ranks = self._made_at[lefts]
            right_ranks = self._made_at[rights]
            undo_left = left_ranks > right_ranks
            rank_limits = np.where(undo_left, left_ranks, right_ranks + 1)
            lefts = np.where(undo_left, self._tails[lefts], lefts)
            rights = np.where(undo_left, rights, self._heads[rights])
            active = np.flatnonzero(
                is_compatible[idx] & (undo_left | (right_ranks >= 0))
            )
            idx = idx[active]
            rank_limits = rank_limits[active]
            lefts = lefts[active]
            rights = rights[active]
        return is_compatible[pairs.indices.to_numpy()]


def _find_longest_suffix(symbols: str, ids_by_symbols: dict[str, int]) -> int:
    for start in range(len(symbols) + 1):
        if (suffix_id := ids_by_symbols.get(symbols[start:])) is not None:
            return suffix_id
    return -1
