"""Cheap splitting of a text into pieces that a byte-level BPE never joins.

The vocabulary's split pattern starts a new pre-token at every space that is
followed by a non-space, so a text can be cut there and each distinct piece
tokenized once per worker. Natural text repeats its words, which makes a
dictionary lookup the common case.
"""

from __future__ import annotations

import re
from collections.abc import Callable

#: How the byte-level vocabularies split text before merging.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: The vocabulary's only special token; its string in a text counts as that token.
SPECIAL = "<|endoftext|>"
#: A space before white space or the end does not start a piece.
_LOOSE_SPACE = re.compile(r" (?:\s|$)")


class PieceCache(dict):
    """Maps a piece to ``compute(piece)``; emptied when it holds ``limit``
    pieces, so a worker's memory stays bounded whatever the corpus holds."""

    def __init__(self, compute: Callable[[str], object], limit: int = 1_000_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, piece: str):
        value = self.compute(piece)
        if len(piece) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = value
        return value


def pieces(text: str) -> list[str] | None:
    """The text cut before every space, each piece without that space (the
    first piece never had one); None where cutting there could change tokens."""
    if _LOOSE_SPACE.search(text) or SPECIAL in text:
        return None
    return text.split(" ")
