"""Multi-pattern glob matching using the Shift-And algorithm (Baeza-Yates and Gonnet, 1992).

`?` matches one character and `*` matches any number, both excluding `/`. `**` matches anything,
and a backslash escapes the next character. A pattern must match the whole text.

Each pattern has one bit for its start state and one for each byte it consumes. The bits of all
patterns are packed into 64-bit words, so one shift and two masks per byte advance every pattern
without backtracking.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from wattledger.llm.arrays import text_bytes

_TOKEN = re.compile(r"\\.|\*{2,}|.", re.DOTALL)
_BYTES = np.arange(256)
_NO_BYTE = _BYTES < 0
_CONTINUATION = (_BYTES & 0xC0) == 0x80
_NOT_SLASH = _BYTES != ord("/")


def escape(text: str) -> str:
    """Escape glob metacharacters so the pattern matches `text` literally."""
    return re.sub(r"[\\*?]", r"\\\g<0>", text)


class GlobSet:
    """Glob patterns compiled to per-byte bitmasks of state transitions and self-loops."""

    def __init__(self, patterns: Sequence[str]):
        transitions = []
        loops = []
        start_states = []
        final_states = []
        for pattern in patterns:
            start_states.append(len(transitions))
            for transition_mask, loop_mask in _compile_states(pattern):
                transitions.append(transition_mask)
                loops.append(loop_mask)
            final_states.append(len(transitions) - 1)
        self._enters, self._keeps = (
            _pack_bits(np.reshape(x, (-1, 256)).T) for x in (transitions, loops)
        )
        self._start = _pack_bits(
            np.isin(np.arange(len(transitions)), start_states)[None]
        )
        self._finals = np.array(final_states, np.uint64)

    def matches(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean match matrix of non-null texts (rows) by patterns (columns)."""
        data, offsets = text_bytes(texts)
        lengths = np.diff(offsets)
        order = np.argsort(lengths)
        starts, lengths = offsets[order], lengths[order]

        states = np.repeat(self._start, len(order), 0)
        for position in range(lengths.max(initial=0)):
            first_active = np.searchsorted(lengths, position, "right")
            active = states[first_active:]
            current_bytes = data[starts[first_active:] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active &= self._keeps[current_bytes]
            active |= shifted & self._enters[current_bytes]

        matched = np.empty((len(order), len(self._finals)), bool)
        matched[order] = states[:, self._finals >> 6] >> (self._finals & 63) & 1
        return matched


def _compile_states(pattern: str) -> list[list[np.ndarray]]:
    """Compile a pattern to states, each with an incoming transition and a self-loop byte mask."""
    states = [[_NO_BYTE, _NO_BYTE]]
    for token in _TOKEN.findall(pattern):
        if token == "?":
            states.append([_NOT_SLASH & ~_CONTINUATION, _CONTINUATION])
        elif token.startswith("*"):
            states[-1][1] = states[-1][1] | (_NOT_SLASH if token == "*" else ~_NO_BYTE)
        else:
            states += [[_BYTES == byte, _NO_BYTE] for byte in token[-1].encode()]
    return states


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into 64-bit words, least significant bit first."""
    padded = np.pad(bits.astype(bool), [(0, 0), (0, 64 - bits.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )
