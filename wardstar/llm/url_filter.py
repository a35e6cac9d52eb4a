"""URL filtering with allow and block glob rules, all matched in a single pass over each URL.

Rules are compiled into one Shift-And automaton (Baeza-Yates and Gonnet, 1992) with one bit per
pattern position. Each URL byte costs a few operations per 64 positions, and no shuffle is needed.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.arrays import to_byte_buffer
from wardstar.llm.documents import ascii_lower
from wardstar.llm.tasks import map_texts
from wardstar.operators.columns import require_columns

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# URLs are matched in vectorized batches whose automaton states total this many 64-bit words.
_STATE_WORDS = 2**18

_BYTES = np.arange(256)
_NOTHING = _BYTES < 0
_ANYTHING = _BYTES >= 0
_IN_HOST = _BYTES != ord("/")
_CONTINUATION = (_BYTES & 0xC0) == 0x80


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``.

    In both patterns, ``*`` matches any sequence of characters and ``?`` matches exactly one.
    """

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host (from the first ``://`` to ``/``) and the path after it.

    Both end at ``?`` or ``#``, and both are empty for a null URL or one without ``://``.
    """
    text = F.coalesce(url.cast("string"), F.lit(""))
    host, path = (F.regexp_extract(text, _HOST_AND_PATH, group) for group in (1, 2))
    return ascii_lower(host), path


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow"
) -> DataFrame:
    """Match each page's ``url`` and add ``host``, ``path``, ``rule`` and ``verdict`` columns.

    The matching rule with the longest name takes precedence; ties prefer block over allow, then
    the earlier rule. If none matches, ``rule`` is null and the verdict is ``default``. Rows are
    evaluated independently, and existing columns with these four names are overwritten.
    """
    require_columns(pages, ["url"], "the URL filter")
    if unknown := {default, *(rule.verdict for rule in rules)}.difference(VERDICTS):
        raise ValueError(f"a verdict is one of {VERDICTS}, not {sorted(unknown)}")
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    )
    # Safe to broadcast: the automaton takes 64 bytes per rule character, regardless of data size.
    automaton = pages.sparkSession.sparkContext.broadcast(
        RuleAutomaton(ranked_rules, default)
    )

    host, path = parse_host_and_path(F.col("url"))
    canonical_url = F.concat(F.lit("."), host, F.lit("/"), path)
    result = map_texts(
        canonical_url,
        lambda urls: automaton.value.judge(urls),
        "rule string, verdict string",
    )
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": result["rule"],
            "verdict": result["verdict"],
        }
    )


class RuleAutomaton:
    """Matches ranked rules against canonical URLs of the form ``.<host>/<path>``.

    The ``step`` masks define transitions from the preceding state bit, and the ``stay`` masks
    define self-loops. No byte transitions into a rule's first bit, which keeps rules independent.
    """

    def __init__(self, ranked_rules: Sequence[UrlRule], default: str):
        rule_states = [_compile_rule_states(rule) for rule in ranked_rules]
        positions = [position for states in rule_states for position in states]
        positions += [(_NOTHING, _NOTHING)] * (64 - len(positions) % 64)
        lengths = np.array([len(states) for states in rule_states], np.int64)
        bits = np.arange(len(positions))
        self.last_bits = np.cumsum(lengths) - 1
        self.initial = _pack_bits(np.isin(bits, self.last_bits + 1 - lengths))
        self.accepting = _pack_bits(np.isin(bits, self.last_bits))
        self.step, self.stay = (
            _pack_bits(np.column_stack(masks)) for masks in zip(*positions)
        )
        self.names = pa.array(
            [*(rule.name for rule in ranked_rules), None], pa.string()
        )
        self.verdicts = pa.array([*(rule.verdict for rule in ranked_rules), default])

    def judge(self, urls: pa.Array) -> dict[str, pa.Array]:
        batch_size = max(1, _STATE_WORDS // len(self.initial))
        batches = (
            urls[start : start + batch_size]
            for start in range(0, len(urls), batch_size)
        )
        rule_indices = np.concatenate(
            [self._first_rule(self._accepted(batch)) for batch in batches]
        )
        return {
            "rule": self.names.take(rule_indices),
            "verdict": self.verdicts.take(rule_indices),
        }

    def _accepted(self, urls: pa.Array) -> np.ndarray:
        """Return the accepting bits each URL reaches, stopping once it has no active states."""
        data, offsets = to_byte_buffer(urls)
        accepted = np.zeros((len(urls), len(self.initial)), np.uint64)
        rows, cursor = np.arange(len(urls)), offsets[:-1]
        state = np.tile(self.initial, (len(urls), 1))
        while len(rows):
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state = (shifted & self.step[data[cursor]]) | (
                state & self.stay[data[cursor]]
            )
            accepted[rows] |= state & self.accepting
            state &= ~self.accepting
            is_active = (cursor + 1 < offsets[rows + 1]) & state.any(axis=1)
            rows = rows[is_active]
            cursor = cursor[is_active] + 1
            state = state[is_active]
        return accepted

    def _first_rule(self, accepted: np.ndarray) -> np.ndarray:
        """Return the rule index for each row's lowest set bit, or the rule count if none is set."""
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(accepted)), word_index]
        lowest_bit = 64 * word_index + np.bitwise_count(~bits & (bits - np.uint64(1)))
        return np.where(
            bits != 0, np.searchsorted(self.last_bits, lowest_bit), len(self.last_bits)
        )


def _compile_rule_states(rule: UrlRule) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compile a rule into states, each a pair of byte masks: (incoming transition, self-loop)."""
    states = [(_NOTHING, _IN_HOST)]
    host = f".{rule.host}/".encode().lower()
    for glob, wildcard_mask in ((host, _IN_HOST), (rule.path.encode(), _ANYTHING)):
        for byte in glob:
            if byte == ord("*"):
                states[-1] = (states[-1][0], wildcard_mask)
            elif byte == ord("?"):
                states.append((wildcard_mask & ~_CONTINUATION, _CONTINUATION))
            else:
                states.append((_BYTES == byte, _NOTHING))
    return states


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=-1, bitorder="little").view("<u8")
