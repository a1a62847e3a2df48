"""NumPy kernels shared by the text operators: Arrow buffer tokenization, hashing, and sorted hash lookups."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# The n-th mask keeps the first n bytes of a little-endian 64-bit load.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
EIGHT_SPACES = np.uint64(0x2020202020202020)

ASCII_SPACES = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to uint64 values. It is bijective, so distinct values never collide."""
    mixed = values + GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(30)
    mixed *= MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of run starts: the first position and each position where any key changes."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets of the texts in that buffer."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def append_space(texts: pa.Array) -> pa.Array:
    """Append a space to each text so that tokens cannot span adjacent texts."""
    return pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. The words of text ``i`` have indices in ``[offsets[i], offsets[i + 1])``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def split(texts: pa.Array, separators: bytes = ASCII_SPACES) -> "Words":
        """Split texts into words on the given ASCII separators, which must include the space character."""
        raw_bytes, text_offsets = to_utf8_buffer(append_space(texts))
        space_delimited = raw_bytes.tobytes().translate(
            bytes.maketrans(separators, b" " * len(separators))
        )
        # The padding lets the last word be read with a 64-bit load.
        data = np.frombuffer(b" " + space_delimited + b" " * 8, np.uint8)
        is_word_byte = data != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        return Words(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets + 1),
        )

    @staticmethod
    def folded(texts: pa.Array) -> "Words":
        """Split texts into lowercase alphanumeric words, treating each Han character as a separate word."""
        space_delimited = pc.replace_substring_regex(
            texts, r"(\p{Han})|[^\x00-\x7F\pL\pM\pN]", r" \1 "
        )
        return Words.split(pc.utf8_lower(space_delimited), ASCII_NON_ALPHANUMERIC)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word packed into a little-endian uint64."""
        return self._load(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        hashes = mix64(self.heads())
        long_words = np.flatnonzero(self.lengths > 8)
        if len(long_words):
            n_chunks = (self.lengths[long_words] - 1) // 8
            chunk_offsets = 8 * concat_ranges(
                np.ones(len(long_words), np.int64), n_chunks
            )
            word_indices = np.repeat(long_words, n_chunks)
            chunks = self._load(
                self.starts[word_indices] + chunk_offsets,
                self.lengths[word_indices] - chunk_offsets,
            )
            hashes[long_words] += np.add.reduceat(
                mix64(mix64(chunks) + chunk_offsets.view(np.uint64)),
                lengths_to_offsets(n_chunks)[:-1],
            )
        return hashes

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        # XOR maps the space to zero. Words contain no spaces, so no word byte can be confused with zero padding.
        return (windows[starts] ^ EIGHT_SPACES) & BYTE_MASKS[np.minimum(lengths, 8)]


class RollingHash:
    """Polynomial rolling hash with O(1) span queries. Equal spans have equal hashes regardless of position."""

    def __init__(self, values: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(values) + 1, GOLDEN_RATIO_64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            (values.astype(np.uint64) + np.uint64(1)) * self._powers[:-1],
            out=self._sums[1:],
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the 64-bit hash of each span ``[start, end)``."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers(starts)
        )

    def _inverse_powers(self, exponents: np.ndarray) -> np.ndarray:
        return self._powers[::-1][exponents] * np.uint64(
            pow(int(self._powers[-1]), -1, 2**64)
        )


class SortedHashIndex:
    """Index over sorted, distinct, uniformly distributed 64-bit hashes, bucketed by their leading bits."""

    def __init__(self, hashes: np.ndarray) -> None:
        n_bits = len(hashes).bit_length() + 1
        self._shift = np.uint64(64 - n_bits)
        self._directory = np.searchsorted(
            hashes >> self._shift, np.arange(2**n_bits, dtype=np.uint64)
        ).astype(np.int32)
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))

    def __len__(self) -> int:
        return len(self._hashes) - 1

    def find(self, query_hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash. Missing hashes map to ``len(self)``, the default slot in value arrays."""
        positions = self._directory[
            (query_hashes >> self._shift).view(np.int64)
        ].astype(np.int64)
        pending = np.flatnonzero(self._hashes[positions] < query_hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < query_hashes[pending]]
        positions[self._hashes[positions] != query_hashes] = len(self)
        return positions
