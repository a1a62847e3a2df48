"""Normalize leetspeak, letter spacing and character repetition with noisy-channel decoding.

An obfuscated word such as ``1d10t``, ``i.d.i.o.t`` or ``idiiiot`` is represented as a lattice: each run of one
character has several candidates, each with the channel cost of the obfuscation it implies. Viterbi search finds the
path that minimizes the channel cost plus the cost under a character 4-gram model trained on the corpus.

Double letters and separators also occur in normal text, so those cases are resolved with corpus word counts. Fragments
such as ``id iot`` are merged if one of them is rare and the merged word is far more frequent. A rare word with a double
letter, such as ``iddiot``, is decoded like any other obfuscated word. All other text is only lowercased.
"""

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from quotelab.llm.batches import slice_text_batches, sanitize_text
from quotelab.llm.letters import (
    BOUNDARY,
    to_code_points,
    encode_letters,
    build_symbol_table,
)
from quotelab.llm.staging import stage_table
from quotelab.llm.word_counts import LetterRuns, WordCountSketch, count_words

# Candidate letters for each leetspeak character.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "+": "t",
    "|": "il",
    "€": "e",
}
# Separators allowed between the letters of a spaced-out word, and zero-width characters.
SPACERS, MAX_SPACERS = " .,-_*/", 3
INVISIBLE_CHARS = (
    "\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}\N{WORD JOINER}"
    "\N{ZERO WIDTH NO-BREAK SPACE}"
)

# Channel costs, as negative log probabilities in nats.
SUBSTITUTION_COST = 1.5
REPETITION_COST = 2.0
SPACING_COST = 0.5
# A real word break between spaced-out letters, or a literal digit or symbol inside a word, is even less likely.
WORD_BREAK_COST = 4.0
LITERAL_COST = 8.0

# The word boundary and a-z each have their own symbol. All other letters share the remaining symbols.
N_SYMBOLS = 64
# The model stores every 4-gram, at most 64 MB with this alphabet. Contexts are estimated in batches of this size.
CONTEXTS_PER_STEP = 2**12
# Interpolation weight of the next lower order, so that out-of-vocabulary words keep a nonzero probability.
BACKOFF_WEIGHT = 0.15
CACHE_ENTRIES, CACHED_CHARS = 100_000, 64


def _build_obfuscation_pattern() -> re.Pattern:
    letter = r"[^\W\d_]"
    special = f"[{re.escape(''.join(LEET_SUBSTITUTIONS))}{INVISIBLE_CHARS}]"
    word_char = f"(?:{letter}|{special})"
    single_char = r"(?:[^\W_]|[@$])"
    spaced = rf"{single_char}(?:[{re.escape(SPACERS)}]{{1,{MAX_SPACERS}}}{single_char}(?![^\W_])){{2,}}"
    # Trailing exclamation marks, or three or more trailing special characters, do not count as obfuscation.
    substituted = f"{special}++{letter}|{letter}++(?:{special}++{letter}|(?!!){special}(?!{special}{{2}}))"
    repeated = f"{letter}*?({letter})\\1\\1"
    return re.compile(
        f"(?<!{word_char})(?:{spaced}|(?={substituted}|{repeated})(?:!*+(?!!){word_char})+)"
    )


OBFUSCATION_PATTERN = _build_obfuscation_pattern()


@dataclass(frozen=True)
class Deobfuscator:
    """Decoder with a bounded-size character model. ``rows`` maps each three-symbol context to its ``costs`` row."""

    symbols: np.ndarray
    rows: np.ndarray
    costs: np.ndarray
    word_counts: WordCountSketch
    _decoded: dict[str, str] = field(default_factory=dict)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the full texts in lowercase, with each obfuscated word replaced by its most likely decoding."""
        split = pc.split_pattern(pc.utf8_lower(texts.cast(pa.string())), "\n")
        is_candidate = self._may_hold_disguise(split.values)
        candidates = split.values.filter(is_candidate).to_pylist()
        restored = [
            OBFUSCATION_PATTERN.sub(lambda match: self._restore_span(match[0]), line)
            for line in candidates
        ]
        lines = pc.replace_with_mask(
            split.values, is_candidate, pa.array(restored, pa.string())
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(split.offsets, self._restore_rare_words(lines)),
            "\n",
        )

    def _restore_rare_words(self, lines: pa.Array) -> pa.Array:
        """Merge fragments and collapse double letters. Changed lines are reprocessed, since a word may need both."""
        is_pending = np.ones(len(lines), bool)
        while is_pending.any():
            words = LetterRuns.of(lines.filter(is_pending), self.symbols)
            code_points, keep_mask = words.points.copy(), np.ones(
                len(words.points), bool
            )
            for start, end, replacement in self._rare_readings(words):
                code_points[start : start + len(replacement)] = [*map(ord, replacement)]
                keep_mask[start + len(replacement) : end] = False
            is_changed = ~np.logical_and.reduceat(keep_mask, words.offsets[:-1])
            spans = map(
                slice, words.offsets[:-1][is_changed], words.offsets[1:][is_changed] - 1
            )
            changed = [
                code_points[span][keep_mask[span]].tobytes().decode("utf-32-le")
                for span in spans
            ]
            is_pending[np.flatnonzero(is_pending)] = is_changed
            lines = pc.replace_with_mask(
                lines, is_pending, pa.array(changed, pa.string())
            )
        return lines

    def _rare_readings(self, words: LetterRuns) -> Iterator[tuple[int, int, str]]:
        """Yield ``(start, end, replacement)`` for non-overlapping spans. Each replacement is shorter than its span."""
        counts = self.word_counts[words.hashes()]
        repeat_idx = np.flatnonzero(words.points[1:] == words.points[:-1])
        repeat_idx = repeat_idx[self.symbols[words.points[repeat_idx]] != BOUNDARY]
        collapsed = words.without(repeat_idx)
        adjoins_next = _adjacent_to_next_mask(words)
        is_unmerged = np.ones(len(counts), bool)
        n_repeats = np.diff(words.n_letters_before - collapsed.n_letters_before)
        # Try merging fragments as written, then with repeats collapsed around rare fragments that have a double letter.
        for fragments, fragment_counts in (
            (words, counts),
            (collapsed, np.where(n_repeats > 0, counts, np.inf)),
        ):
            for first, n_fragments in self.word_counts.chunked_words(
                fragments, fragment_counts, adjoins_next
            ):
                if is_unmerged[first : first + n_fragments].all():
                    is_unmerged[first : first + n_fragments] = False
                    yield words.starts[first], words.ends[
                        first + n_fragments - 1
                    ], fragments.spelling(first, n_fragments)

        doubled = np.flatnonzero(
            (n_repeats > 0) & is_unmerged & (counts <= self.word_counts.rare_count)
        )
        # A correctly spelled rare word has no shorter form that is more frequent in the corpus. A word with one repeat
        # has only one shorter form, so it can be filtered out before decoding.
        doubled = doubled[
            (n_repeats[doubled] > 1)
            | (self.word_counts[collapsed.hashes(doubled)] > counts[doubled])
        ]
        decoded = [self._restore_span(words.spelling(word_idx)) for word_idx in doubled]
        decoded_counts = self.word_counts[
            LetterRuns.of(pa.array(decoded, pa.string()), self.symbols).hashes()
        ]
        for i in np.flatnonzero(decoded_counts > counts[doubled]):
            yield words.starts[doubled[i]], words.ends[doubled[i]], decoded[i]

    def _may_hold_disguise(self, lines: pa.Array) -> np.ndarray:
        """Flag lines with a special character next to a letter, a triple letter or three nearby isolated characters."""
        code_points, offsets = to_code_points(lines)
        is_letter = self.symbols[code_points] != BOUNDARY
        is_special = np.isin(
            code_points,
            [*map(ord, (*LEET_SUBSTITUTIONS, *INVISIBLE_CHARS))],
            kind="table",
        )
        substituted = np.flatnonzero(
            is_special[1:] & is_letter[:-1] | is_special[:-1] & is_letter[1:]
        )
        repeated = np.flatnonzero(
            (code_points[2:] == code_points[1:-1])
            & (code_points[2:] == code_points[:-2])
            & is_letter[2:]
        )
        isolated = np.flatnonzero(
            (is_letter | is_special) & ~np.roll(is_letter, 1) & ~np.roll(is_letter, -1)
        )
        spaced = isolated[:-2][isolated[2:] - isolated[:-2] <= 2 * (MAX_SPACERS + 1)]
        is_candidate = np.zeros(len(lines), bool)
        is_candidate[
            np.searchsorted(
                offsets, np.concatenate([substituted, repeated, spaced]), side="right"
            )
            - 1
        ] = True
        return is_candidate

    def _restore_span(self, span: str) -> str:
        if len(span) > CACHED_CHARS:
            return self.decode(span)
        if span not in self._decoded:
            if len(self._decoded) >= CACHE_ENTRIES:
                self._decoded.clear()
            self._decoded[span] = self.decode(span)
        return self._decoded[span]

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a span between word boundaries. A span without letters is unchanged."""
        if not any(map(str.isalpha, span)):
            return span
        # Map each state (the last three symbols of a word) to the cost and backpointer of its best path.
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for candidates in (*build_lattice(span), [(" ", 0.0)]):
            next_paths: dict[int, tuple[float, tuple | None]] = {}
            for (state, (cost, backpointer)), (
                candidate,
                channel_cost,
            ) in itertools.product(paths.items(), candidates):
                next_state, model_cost = self.advance(state, candidate)
                total = cost + channel_cost + model_cost
                if next_state not in next_paths or total < next_paths[next_state][0]:
                    next_paths[next_state] = (total, (candidate, backpointer))
            paths = next_paths
        backpointer = min(paths.values(), key=lambda path: path[0])[1]
        reversed_path = []
        while backpointer:
            candidate, backpointer = backpointer
            reversed_path.append(candidate)
        return "".join(reversed_path[:0:-1])

    def advance(self, state: int, chars: str) -> tuple[int, float]:
        """Return the state after consuming ``chars``, and their model cost. Repeated boundaries add no cost."""
        cost = 0.0
        for char in chars:
            symbol = self.symbols.item(ord(char))
            previous = state % N_SYMBOLS
            if symbol != BOUNDARY or previous != BOUNDARY:
                cost += self.costs.item(self.rows.item(state), symbol)
                state = (
                    0
                    if symbol == BOUNDARY
                    else (state * N_SYMBOLS + symbol) % N_SYMBOLS**3
                )
        return state, cost


def _adjacent_to_next_mask(words: LetterRuns) -> np.ndarray:
    """Flag words separated from the next word on the same line only by up to ``MAX_SPACERS`` separators."""
    is_spacer = np.isin(words.points, [*map(ord, SPACERS)], kind="table")
    is_spacer[words.offsets[1:] - 1] = False
    gaps = np.append(words.starts, len(words.points))[1:] - words.ends
    spacer_masks = [
        is_spacer[words.ends + np.minimum(i, gaps - 1)] for i in range(MAX_SPACERS)
    ]
    return np.logical_and.reduce([gaps <= MAX_SPACERS, *spacer_masks])


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the ``(candidate, channel_cost)`` pairs for each run of identical characters."""
    for char, run in itertools.groupby(span):
        n = len(list(run))
        if char in INVISIBLE_CHARS:
            yield [("", 0.0)]
        elif char in SPACERS:
            yield [("", SPACING_COST * n), (char * n, WORD_BREAK_COST / n)]
        elif char in LEET_SUBSTITUTIONS:
            substitutions = [
                (letter * length, cost + SUBSTITUTION_COST)
                for letter in LEET_SUBSTITUTIONS[char]
                for length, cost in _run_length_candidates(n)
            ]
            yield [*substitutions, (char * n, LITERAL_COST)]
        else:
            yield [(char * length, cost) for length, cost in _run_length_candidates(n)]


def _run_length_candidates(n: int) -> list[tuple[int, float]]:
    return [
        (length, 0.0 if length == n else REPETITION_COST)
        for length in range(1, min(n, 3) + 1)
    ]


def fit_deobfuscator(documents: DataFrame) -> Deobfuscator:
    """Fit on word counts and within-word character 4-gram counts from the full ``text``. No labels are used."""
    letters = build_symbol_table()
    letter_ids = np.where(
        letters < 128, letters - ord("a") + 1, 27 + letters % (N_SYMBOLS - 27)
    )
    symbols = np.where(letters == BOUNDARY, BOUNDARY, letter_ids).astype(np.uint8)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_SYMBOLS**4, np.int64)
        for batch in slice_text_batches(batches):
            encoded = encode_letters(batch["text"], symbols)[0]
            ngrams = encoded.astype(np.int32)
            in_word = np.ones(len(encoded), bool)
            for lag in (1, 2, 3):
                in_word[lag:] &= encoded[:-lag] != BOUNDARY
                ngrams[lag:] += (
                    encoded[:-lag] * in_word[lag:] * np.int32(N_SYMBOLS**lag)
                )
            batch_counts = pc.value_counts(ngrams)
            counts[batch_counts.field("values").to_numpy()] += batch_counts.field(
                "counts"
            ).to_numpy()
        observed = np.flatnonzero(counts)
        yield pa.record_batch(
            [*np.divmod(observed, N_SYMBOLS), counts[observed]],
            ["context", "symbol", "n"],
        )

    partial_counts = documents.select(sanitize_text()).mapInArrow(
        count_partition, "context long, symbol long, n long"
    )
    counts = stage_table(
        partial_counts.groupBy("context", "symbol").agg(F.sum("n").alias("n")),
        "character-ngrams",
    ).table
    trigrams = counts.groupBy(col("context") % N_SYMBOLS**2, "symbol").sum("n")
    symbol_count = struct(
        col("symbol").cast("byte").alias("symbol"), col("n").cast("float").alias("n")
    )
    four_grams = counts.groupBy("context").agg(
        collect_list(symbol_count).alias("followers")
    )
    return Deobfuscator(
        symbols,
        *_estimate_char_model(trigrams.toArrow(), four_grams.toArrow()),
        count_words(documents, symbols),
    )


def _estimate_char_model(
    trigrams: pa.Table, four_grams: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate ``rows`` and ``costs`` from counts by context and symbol. ``four_grams`` has one row per context."""

    def interpolate(counts: np.ndarray, lower_order: np.ndarray) -> np.ndarray:
        return (1 - BACKOFF_WEIGHT) * (counts + lower_order) / (
            counts.sum(axis=-1, keepdims=True) + 1
        ) + BACKOFF_WEIGHT * lower_order

    context, symbol, n = (column.to_numpy() for column in trigrams.columns)
    counts = np.bincount(context * N_SYMBOLS + symbol, n, N_SYMBOLS**3).reshape(
        (N_SYMBOLS,) * 3
    )
    trigram_probs = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
    for order_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        trigram_probs = interpolate(order_counts, trigram_probs)
    trigram_probs = trigram_probs.reshape(-1, N_SYMBOLS)

    rows = np.arange(N_SYMBOLS**3, dtype=np.uint32) % N_SYMBOLS**2
    costs = np.empty((len(trigram_probs) + len(four_grams), N_SYMBOLS), np.float32)
    costs[: len(trigram_probs)] = -np.log(trigram_probs)
    rows[four_grams["context"].to_numpy()] = np.arange(len(trigram_probs), len(costs))
    for batch in four_grams.to_batches(CONTEXTS_PER_STEP):
        contexts, symbol_counts = batch["context"].to_numpy(), batch["followers"]
        symbol, n = (column.to_numpy() for column in symbol_counts.flatten().flatten())
        counts = np.zeros((len(contexts), N_SYMBOLS))
        counts[
            np.repeat(
                np.arange(len(contexts)), symbol_counts.value_lengths().to_numpy()
            ),
            symbol,
        ] = n
        costs[rows[contexts]] = -np.log(
            interpolate(counts, trigram_probs[contexts % N_SYMBOLS**2])
        )
    return rows, costs
