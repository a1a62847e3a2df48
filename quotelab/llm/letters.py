"""Text encoding for character language models: lowercase letters, and collapse each non-letter run to one boundary."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotelab.llm.arrays import append_space, lengths_to_offsets, to_utf8_buffer

BOUNDARY = 0
BMP_SIZE = 2**16
# Letters outside the Basic Multilingual Plane are hashed into the Unicode surrogate range, so they can collide.
FIRST_SURROGATE, N_SURROGATES = 0xD800, 0x800


def build_symbol_table() -> np.ndarray:
    """Map each code point to a 16-bit symbol: its lowercase form for a letter or combining mark, else ``BOUNDARY``."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    table = np.where(
        np.strings.isalpha(code_points.view("U1")),
        FIRST_SURROGATE + code_points % N_SURROGATES,
        BOUNDARY,
    )
    table[:BMP_SIZE] = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else BOUNDARY
        for char in map(chr, range(BMP_SIZE))
    ]
    return table.astype(np.uint16)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, with a space appended to each text, and the text offsets."""
    padded = append_space(texts)
    code_points = np.frombuffer(
        to_utf8_buffer(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets(pc.utf8_length(padded).to_numpy())


def encode_letters(
    texts: pa.Array, symbol_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of the texts and the text offsets. Every word ends with a ``BOUNDARY``."""
    code_points, offsets = to_code_points(texts)
    symbols = symbol_table[code_points]
    keep_mask = symbols != BOUNDARY
    keep_mask[1:] |= symbols[:-1] != BOUNDARY
    keep_indices = np.flatnonzero(keep_mask)
    return symbols[keep_indices], np.searchsorted(keep_indices, offsets)
