"""Allow or block URLs by glob rules, all evaluated at once in a bit-parallel Shift-And automaton.

The host of a URL is what follows its first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z lower-cased.
The path follows up to ``?``, ``#`` or the end. A null URL, or one without ``://``, has an empty host and path.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, regexp_extract, translate

from quotelab.llm.arrays import to_utf8_buffer
from quotelab.llm.batches import sanitize_text, with_text_columns

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
VERDICTS = ("allow", "block")
# Maximum number of 64-bit words of automaton state per batch of URLs.
STATE_WORDS = 2**16

_BYTES = np.arange(256)
ANY_BYTE, NO_BYTE = _BYTES >= 0, _BYTES < 0
NON_SLASH_MASK = _BYTES != ord("/")
UTF8_CONTINUATION_MASK = _BYTES >> 6 == 0b10


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches a host and all its subdomains when the URL's path starts with the rule's path.

    In both parts ``*`` matches any sequence of characters and ``?`` any single character. If several rules match,
    the one with the highest priority wins, then the longest, then the first.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(f"A verdict is one of {VERDICTS}, not {self.verdict!r}")
        if "/" in self.host or self.path[:1] not in ("", "/"):
            raise ValueError(f"The path of {self.name!r} must begin at its first slash")

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.org/fr/``."""
        return self.host + self.path


class WildcardAutomaton:
    """A Shift-And automaton that packs the states of all rules into 64-bit words, one bit per state.

    The input is canonical URLs: a dot, the host, a slash and the path. The dot lets a host match like its subdomains,
    and the slash terminates the host even if the path is empty. The masks take 64 bytes per character of the rules.
    """

    def __init__(self, rules: Sequence[UrlRule]) -> None:
        self.rules = sorted(rules, key=lambda rule: (-rule.priority, -len(rule.name)))
        compiled_rules = [_compile_rule_states(rule) for rule in self.rules]
        ends = np.cumsum(
            [len(rule_states) for rule_states in compiled_rules], dtype=np.int64
        )
        n_words = int(ends.max(initial=0)) // 64 + 1
        self._enter, self._stay = np.zeros((2, 256, n_words), np.uint64)
        self._initial, self._accepting = np.zeros((2, n_words), np.uint64)
        self._last_states = ends - 1
        for rule_states, end in zip(compiled_rules, ends.tolist(), strict=True):
            start = end - len(rule_states)
            self._initial[start // 64] |= np.uint64(1 << start % 64)
            self._accepting[(end - 1) // 64] |= np.uint64(1 << (end - 1) % 64)
            for state, (enter_mask, loop_mask) in enumerate(rule_states, start):
                self._enter[enter_mask, state // 64] |= np.uint64(1 << state % 64)
                self._stay[loop_mask, state // 64] |= np.uint64(1 << state % 64)

    def winners(self, urls: pa.Array) -> np.ndarray:
        """Return the index in ``rules`` of each canonical URL's best match, or ``len(rules)`` if none matches."""
        data, offsets = to_utf8_buffer(urls)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        batch_size = max(1, STATE_WORDS // len(self._initial))
        rule_indices = np.empty(len(urls), np.int64)
        for batch_start in range(0, len(urls), batch_size):
            rows = longest_first[batch_start : batch_start + batch_size]
            rule_indices[rows] = self._first_accepted(
                self._run(data, offsets[rows], lengths[rows])
            )
        return rule_indices

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Advance all URLs one byte at a time and return their final states. URLs must be sorted longest first."""
        states = np.tile(self._initial, (len(starts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active = states[:n_active]
            byte = data[starts[:n_active] + position]
            shifted = active << np.uint64(1)
            shifted[:, 1:] |= active[:, :-1] >> np.uint64(63)
            states[:n_active] = (shifted & self._enter[byte]) | (
                active & self._stay[byte]
            )
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        """Return the rule index of the lowest accepting bit, which wins because rules are sorted by precedence."""
        accepted = states & self._accepting
        word_index = np.argmax(accepted != 0, axis=1)
        bits = accepted[np.arange(len(states)), word_index]
        state = 64 * word_index + np.bitwise_count(~bits & (bits - np.uint64(1)))
        return np.where(
            bits != 0, np.searchsorted(self._last_states, state), len(self.rules)
        )


def _compile_rule_states(rule: UrlRule) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the entry and self-loop byte masks of each state. A ``*`` is a self-loop on the preceding state.

    The first state has an empty entry mask, so the shift cannot carry a bit from one rule into the next.
    """
    states = [(NO_BYTE, NO_BYTE)]
    for glob, wildcard in (
        (f"*.{rule.host}/".encode().lower(), NON_SLASH_MASK),
        (f"{rule.path}*".encode(), ANY_BYTE),
    ):
        for byte in glob:
            if byte == ord("*"):
                states[-1] = (states[-1][0], states[-1][1] | wildcard)
            elif byte == ord("?"):
                states.append(
                    (wildcard & ~UTF8_CONTINUATION_MASK, UTF8_CONTINUATION_MASK)
                )
            else:
                states.append((_BYTES == byte, NO_BYTE))
    return states


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule`` and its ``verdict``, with no shuffle.

    If no rule matches, ``rule`` is null and the verdict is ``default``. URLs are never truncated, duplicate
    rows get the same verdict, and existing columns with these four names are overwritten.
    """
    if default not in VERDICTS:
        raise ValueError(f"A verdict is one of {VERDICTS}, not {default!r}")
    automaton = WildcardAutomaton(rules)
    rule_names = pa.array([*(rule.name for rule in automaton.rules), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in automaton.rules), default])

    def match_urls(urls: pa.Array) -> tuple[pa.Array, pa.Array]:
        rule_indices = automaton.winners(urls)
        return rule_names.take(rule_indices), verdicts.take(rule_indices)

    host = translate(
        regexp_extract(sanitize_text("url"), URL_PARTS_PATTERN, 1),
        UPPER_CASE,
        UPPER_CASE.lower(),
    )
    parsed = pages.withColumns(
        {
            "host": host,
            "path": regexp_extract(sanitize_text("url"), URL_PARTS_PATTERN, 2),
        }
    )
    canonical_url = concat(lit("."), "host", lit("/"), "path")
    return with_text_columns(
        parsed, canonical_url, "rule string, verdict string", match_urls
    )
