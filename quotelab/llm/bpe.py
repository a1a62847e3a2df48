"""Byte-pair encoding (BPE) and decoding of full texts, matching the output of the ``tokenizers`` library.

Texts are pre-tokenized into words according to the tokenizer file, and each distinct word in a slice is encoded once
by :mod:`quotelab.llm.bpe_words`. The library's own BPE model is never run.
"""

import functools
import itertools
import json
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer

from quotelab.llm.arrays import lengths_to_offsets, to_utf8_buffer
from quotelab.llm.batches import (
    SLICE_BYTES,
    slice_bounds,
    sanitize_text,
    with_text_columns,
)
from quotelab.llm.bpe_words import NON_PRINTABLE_BYTES, MergeTable, PrefixEncoder

# Built-in word pattern of the ByteLevel pre-tokenizer, applied when `use_regex` is set.
BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches anything except whitespace, Latin, Cyrillic, common punctuation, kana and Han, which are stable across
# Unicode versions.
VERSION_DEPENDENT_CHARS = r"[^\t-\r -~\x{A0}-\x{24F}\x{400}-\x{481}\x{2010}-\x{2027}\x{3001}-\x{3096}\x{30A1}-\x{30FF}\x{4E00}-\x{9FA5}]"
# Larger slices benefit more from word deduplication. Only the pieces are converted to Python objects, in small batches.
ENCODE_BATCH_BYTES = 4 * SLICE_BYTES
PIECES_PER_BATCH = 2048


class WordPreTokenizer:
    """Normalizes text and splits it into words.

    The Python implementation is ten times faster than ``tokenizers``, but the two use different Unicode versions.
    Pieces with version-dependent characters therefore fall back to the library's normalizer and pre-tokenizer.
    """

    def __init__(self, config: dict[str, Any]) -> None:
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_steps(config["normalizer"], "normalizers")
        ]
        self._words = regex.compile(
            _get_word_pattern(_get_steps(config["pre_tokenizer"], "pretokenizers"))
        )
        fallback_config = config | {
            "added_tokens": [],
            "model": config["model"] | {"vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(fallback_config))

    def split(self, pieces: pa.Array) -> pa.ListArray:
        """Normalize each piece of text and return its words."""
        normalized = pieces.to_numpy(False).tolist()
        for normalize in self._normalizers:
            normalized = map(normalize, normalized)
        words = list(map(self._words.findall, normalized))
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        for i in pc.indices_nonzero(
            pc.match_substring_regex(pieces, VERSION_DEPENDENT_CHARS)
        ).to_pylist():
            text = (
                normalizer.normalize_str(pieces[i].as_py())
                if normalizer
                else pieces[i].as_py()
            )
            words[i] = [
                text[start:stop]
                for _, (start, stop) in pre_tokenizer.pre_tokenize_str(text)
            ]
        return pa.array(words, pa.list_(pa.string()))


def _get_steps(
    component: dict[str, Any] | None, steps_key: str
) -> list[dict[str, Any]]:
    return component.get(steps_key, [component]) if component else []


def _build_normalizer(step: dict[str, Any]) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return functools.partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return functools.partial(regex.compile(r"\s{2,}|[^\S ]").sub, " ")
    raise ValueError(f"This normaliser is not supported: {step}")


def _get_word_pattern(steps: list[dict[str, Any]]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"This pre-tokeniser is not supported: {steps}")


@dataclass(frozen=True)
class BpeTokenizer:
    """Byte-level BPE tokenizer with an optional end-of-word suffix. Memory use scales with the tokenizer file size."""

    splitter: WordPreTokenizer
    encoder: PrefixEncoder
    added_tokens: dict[str, int]
    spellings: pa.Array
    joiner: bytes

    @staticmethod
    def from_file(path: str) -> "BpeTokenizer":
        """Load a ``tokenizers`` file. Truncation, padding and post-processing are not applied.

        The pre-tokenizer must split wherever a space follows a visible ASCII character, as the standard ones do.
        """
        config = json.loads(Path(path).read_text("utf-8"))
        _validate_tokenizer_config(config)
        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes: list[bytes | None] = [None] * (
            max((model["vocab"] | added_tokens).values()) + 1
        )
        for token, token_id in (model["vocab"] | added_tokens).items():
            is_byte_level = config["decoder"] and token not in added_tokens
            id_to_bytes[token_id] = (
                token.translate(NON_PRINTABLE_BYTES).encode("latin-1")
                if is_byte_level
                else token.encode()
            )
        return BpeTokenizer(
            WordPreTokenizer(config),
            PrefixEncoder(
                MergeTable(
                    model["vocab"], merges, model.get("end_of_word_suffix") or ""
                )
            ),
            added_tokens,
            pa.array(id_to_bytes, pa.binary()),
            b"" if config["decoder"] else b" ",
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Pieces are deduplicated before splitting, and words before encoding."""
        data, text_offsets = to_utf8_buffer(texts)
        piece_offsets = self._cut(data, text_offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
        )
        pieces = pieces.dictionary_encode()
        batch_starts = range(0, len(pieces.dictionary) + 1, PIECES_PER_BATCH)
        piece_words = pa.concat_arrays(
            [
                self.splitter.split(pieces.dictionary.slice(i, PIECES_PER_BATCH))
                for i in batch_starts
            ]
        )
        words = piece_words.values.dictionary_encode()
        token_ids = _concat_lists(
            self.encoder.encode(words.dictionary).take(words.indices),
            piece_words.offsets,
        )

        added_idx = pc.index_in(
            pieces.dictionary, pa.array(self.added_tokens, pa.large_string())
        )
        added_ids = pa.array(
            [[token_id] for token_id in self.added_tokens.values()], token_ids.type
        )
        token_ids = (
            pc.coalesce(added_ids.take(added_idx), token_ids)
            if added_idx.null_count < len(added_idx)
            else token_ids
        )
        return _concat_lists(
            token_ids.take(pieces.indices), np.searchsorted(piece_offsets, text_offsets)
        )

    def _cut(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return piece offsets, splitting at text boundaries, before word-ending spaces and around added tokens."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        is_boundary[text_offsets] = True
        raw = data.tobytes()
        found_tokens = [
            token.encode() for token in self.added_tokens if token.encode() in raw
        ]
        if found_tokens:
            pattern = regex.compile(
                b"|".join(
                    map(regex.escape, sorted(found_tokens, key=len, reverse=True))
                )
            )
            for start, stop in itertools.pairwise(text_offsets.tolist()):
                is_boundary[
                    [
                        offset
                        for match in pattern.finditer(raw, start, stop)
                        for offset in match.span()
                    ]
                ] = True
        return np.flatnonzero(is_boundary)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray | pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _validate_tokenizer_config(config: dict[str, Any]) -> None:
    model = config["model"]
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    requirements = {
        "a BPE model": model["type"] == "BPE",
        "plain merging": not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "a byte-level decoder or none": not config["decoder"]
        or config["decoder"]["type"] == "ByteLevel",
        "added tokens without spaces that match literally": not any(
            " " in token["content"] or any(map(token.get, unsupported_flags))
            for token in config["added_tokens"]
        ),
    }
    if missing := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The tokenizer file must have {' and '.join(missing)}")


def encode(documents: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column, empty for null or empty text. Does not shuffle.

    Special tokens are not inserted, but any that appear literally in the text are mapped to their ids. Duplicate rows
    get identical ids, and an existing ``token_ids`` column is overwritten.
    """
    return with_text_columns(
        documents,
        sanitize_text(),
        "token_ids array<int>",
        lambda texts: [tokenizer.encode(texts)],
        ENCODE_BATCH_BYTES,
    )


def decode(documents: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` column. Does not shuffle.

    With a byte-level decoder, the original bytes are restored and invalid UTF-8 is replaced with U+FFFD. Without a
    decoder, the vocabulary's token strings are joined with spaces. Null and unknown ids are skipped, and a null list
    decodes to an empty string.
    """
    id_to_bytes = tokenizer.spellings
    separator = tokenizer.joiner

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts = pc.list_value_length(batch).fill_null(0).to_numpy()
            for start, stop in slice_bounds(counts + 1, SLICE_BYTES // 4):
                ids = batch.slice(start, stop - start).flatten()
                in_range = pc.and_(
                    pc.greater_equal(ids, 0), pc.less(ids, len(id_to_bytes))
                )
                tokens = id_to_bytes.take(pc.if_else(in_range, ids, None))
                offsets = lengths_to_offsets(tokens.is_valid().to_numpy(False))[
                    lengths_to_offsets(counts[start:stop])
                ]
                yield pc.binary_join(
                    pa.ListArray.from_arrays(offsets, tokens.drop_null()), separator
                )

    decoded_bytes = arrow_udf(decode_batches, "binary")("token_ids")
    return documents.withColumn(
        "decoded", make_valid_utf8(decoded_bytes.cast("string"))
    )
