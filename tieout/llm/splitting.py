"""Splitting texts into the pieces that are encoded one by one, exactly where the tiktoken library splits them.

A pattern's classes, such as the letters, depend on the engine's version of Unicode, and the `regex` package is ahead
of tiktoken. So characters that only it knows are matched as the unassigned code points that they are to tiktoken.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import cache

import regex
import tiktoken

# Unicode promises never to assign this code point.
_UNASSIGNED = "\uffff"


class RegexSplitter:
    """Gives the matches of a `pattern` without groups. Tasks do not run tiktoken."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._too_new = too_new_characters()
        # A class is a quick table lookup only within the basic plane, so all that lies beyond is one range.
        basic = "".join(
            sorted(character for character in self._too_new if character < _UNASSIGNED)
        )
        self._suspects = re.compile(f"[{basic}\U00010000-\U0010ffff]")

    def __call__(self, text: str) -> list[str]:
        if self._as_matched(text) == text:
            return self._pattern.findall(text, concurrent=False)
        return list(self.one_by_one(text))

    def one_by_one(self, text: str) -> Iterator[str]:
        """The same pieces without holding them all, which takes some twenty times the memory of their text."""
        for piece in self._pattern.finditer(self._as_matched(text), concurrent=False):
            yield text[piece.start() : piece.end()]

    def _as_matched(self, text: str) -> str:
        return text if text.isascii() else self._suspects.sub(self._masked, text)

    def _masked(self, suspect: re.Match) -> str:
        return _UNASSIGNED if suspect[0] in self._too_new else suspect[0]


@cache
def too_new_characters() -> frozenset[str]:
    """The characters that `regex` knows and tiktoken does not. It encodes only what its pattern matches."""
    known = regex.sub(
        r"[\p{Cn}\p{Cs}\p{Co}]+", "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=single_bytes, special_tokens={}
    )
    return frozenset(bytes(probe.encode_ordinary(known)).decode())
