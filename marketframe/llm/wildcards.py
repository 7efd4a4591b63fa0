"""Match many glob patterns at once with a bit-parallel Shift-And automaton."""

import re
from collections.abc import Sequence

import numpy as np

_ALL_BYTES = np.arange(256)
_NON_SLASH_BYTES = _ALL_BYTES[_ALL_BYTES != ord("/")]
_CONTINUATION_BYTES = np.arange(0x80, 0xC0)
_LEADING_BYTES = np.setdiff1d(_NON_SLASH_BYTES, _CONTINUATION_BYTES)
_STAR_BYTE_CLASSES = {b"*": _NON_SLASH_BYTES, b"**": _ALL_BYTES}
_STATE_WORDS_PER_BATCH = 2**17


class WildcardAutomaton:
    """Matches entire strings against a list of glob patterns.

    `?` matches one character and `*` matches zero or more, excluding `/`. `**` also matches `/`.

    A pattern has one state bit for its start and one for each byte it must consume. The bits of all
    patterns are packed into 64-bit words. Each input byte advances an active bit by one position if
    it is the byte expected there. A bit followed by a star also stays active (a self-loop).
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        tokenized = [
            re.findall(rb"\*\*?|.", pattern.encode(), re.DOTALL) for pattern in patterns
        ]
        self.last_bits = (
            np.cumsum(
                [
                    1 + sum(t not in _STAR_BYTE_CLASSES for t in tokens)
                    for tokens in tokenized
                ],
                dtype=int,
            )
            - 1
        )
        n_words = self.last_bits.max(initial=0) // 64 + 1
        self.enters, self.stays = np.zeros((2, 256, n_words), np.uint64)
        self.initial, self.accepting = np.zeros((2, n_words), np.uint64)

        def set_bit(masks: np.ndarray, bit: int, rows=...) -> None:
            masks[rows, bit // 64] |= np.uint64(1 << bit % 64)

        bit = 0
        for tokens in tokenized:
            set_bit(self.initial, bit)
            for token in tokens:
                if token in _STAR_BYTE_CLASSES:
                    set_bit(self.stays, bit, _STAR_BYTE_CLASSES[token])
                    continue
                bit += 1
                set_bit(self.enters, bit, _LEADING_BYTES if token == b"?" else token[0])
                if token == b"?":
                    set_bit(self.stays, bit, _CONTINUATION_BYTES)
            set_bit(self.accepting, bit)
            bit += 1
        # A pattern that has reached a trailing `**` matches regardless of the remaining input.
        self.undecided = ~(self.accepting & np.bitwise_and.reduce(self.stays))

    def first_matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the first matching pattern for each string packed in `data`, or -1 if none matches."""
        pattern_indices = np.full(len(offsets) - 1, -1)
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self.initial))
        for start in range(0, len(pattern_indices), batch_size):
            accepted = (
                self._final_states(data, offsets[start : start + batch_size + 1])
                & self.accepting
            )
            matched = accepted.any(axis=1).nonzero()[0]
            word_index = (accepted[matched] != 0).argmax(axis=1)
            bits = accepted[matched, word_index]
            lowest_bit = 64 * word_index + np.bitwise_count(~bits & bits - 1)
            pattern_indices[start + matched] = np.searchsorted(
                self.last_bits, lowest_bit
            )
        return pattern_indices

    def _final_states(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Scan all strings in lockstep, stopping each at its end or once no byte can change its result."""
        final_states = np.tile(self.initial, (len(offsets) - 1, 1))
        rows = np.arange(len(final_states))
        positions = offsets[:-1]
        states = final_states.copy()
        while len(rows):
            active = (positions < offsets[rows + 1]) & (states & self.undecided).any(
                axis=1
            )
            if not active.all():
                final_states[rows[~active]] = states[~active]
                rows = rows[active]
                positions = positions[active]
                states = states[active]
            shifted = states << 1
            shifted[:, 1:] |= states[:, :-1] >> 63
            states = (
                shifted & self.enters[data[positions]]
                | states & self.stays[data[positions]]
            )
            positions = positions + 1
        return final_states
