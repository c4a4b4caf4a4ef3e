"""Longest-match text normalization using a SentencePiece model's character map.

The ``tokenizers`` library can read these maps, but it applies one rule per grapheme. That drops
extra combining marks from decomposed letters and leaves Hangul jamo and voiced kana uncomposed.
"""

import re
from collections.abc import Sequence

import numpy as np


class CharacterMap:
    """Precompiled normalization rules: a byte-level double-array trie followed by replacements.

    Strings in ``protected`` are left unchanged. If several match at the same position, the first
    one listed takes precedence.
    """

    def __init__(self, compiled: bytes, protected: Sequence[str] = ()) -> None:
        n_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", n_bytes // 4, offset=4).astype(np.int64)
        # Decode each unit's bit fields according to the public darts-clone format.
        self._labels = (units & 0x800000FF).tolist()
        self._ends_rule = (units & 0x100 > 0).tolist()
        self._offsets = ((units >> 10) << ((units & 0x200) >> 6)).tolist()
        self._values = (units & 0x7FFFFFFF).tolist()
        self._replacements = compiled[4 + n_bytes :]

        # Most ASCII characters start a rule only before a combining mark, so skip them otherwise.
        ascii_starts = re.escape(bytes(filter(self._may_match_in_ascii, range(128))))
        start_pattern = rb"[%s\xC0-\xFF]|[\0-\x7F](?=[\xC0-\xFF])" % ascii_starts
        protected_pattern = b"|".join(re.escape(text.encode()) for text in protected)
        self._possible_start = re.compile(
            b"(?P<kept>%s)|%s" % (protected_pattern, start_pattern)
            if protected_pattern
            else start_pattern
        )

    def __call__(self, text: str) -> str:
        """Normalize ``text`` by applying the rules from left to right."""
        data = text.encode()
        parts = []
        last_end = 0
        pos = 0
        while match := self._possible_start.search(data, pos):
            if match.lastgroup == "kept":
                pos = match.end()
                continue
            pos, replacement = self._longest_rule(data, match.start())
            if replacement is not None:
                parts += [data[last_end : match.start()], replacement]
                last_end = pos
        return b"".join([*parts, data[last_end:]]).decode()

    def _longest_rule(self, data: bytes, start: int) -> tuple[int, bytes | None]:
        node = self._offsets[0]
        end = start + 1
        value = None
        for pos in range(start, len(data)):
            unit = node ^ data[pos]
            if self._labels[unit] != data[pos]:
                break
            node = unit ^ self._offsets[unit]
            if self._ends_rule[unit]:
                end, value = pos + 1, self._values[node]
        if value is None:
            return end, None
        return end, self._replacements[value : self._replacements.index(0, value)]

    def _may_match_in_ascii(self, byte: int) -> bool:
        unit = self._offsets[0] ^ byte
        if self._labels[unit] != byte:
            return False
        node = unit ^ self._offsets[unit]
        return self._ends_rule[unit] or any(
            self._labels[node ^ n] == n for n in range(128)
        )
