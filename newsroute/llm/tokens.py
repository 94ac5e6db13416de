"""Token ids and counts of whole texts, with the words that repeat encoded once.

Encoding is a text's dearest step, yet most of its words have been seen before.
Each cache below holds what a tokenizer makes of pieces that it always encodes
apart from their neighbours, and starts anew when it has grown to ``CACHED``
pieces, so its memory is bounded.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np

CACHED = 400_000
#: How byte-level BPE vocabularies of this family split a text before merging.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class _Inseparable(Exception):
    """A piece that must be encoded together with what surrounds it."""


class ByteBpe(dict):
    """Ids of texts under a byte-level BPE rank file, as little-endian 32-bit bytes.

    The split pattern always begins a new piece at a space that is followed by
    something other than white space, so texts are cut there.  The end-of-text
    string inside a text becomes its special id, the one after the last rank.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        special = {END_OF_TEXT: max(ranks.values()) + 1}
        self._encoding = tiktoken.Encoding("ranks", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def _encode(self, text: str) -> bytes:
        return np.array(self._encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise _Inseparable
        if len(self) >= CACHED:
            self.clear()
        ids = self[piece] = self._encode(" " + piece)
        return ids

    def ids(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return self._encode(first) + b"".join(map(self.__getitem__, rest))
        except _Inseparable:
            return self._encode(text)


@lru_cache(maxsize=1)
def byte_bpe(ranks_file: str) -> ByteBpe:
    """The encoder of this process for a rank file."""
    return ByteBpe(ranks_file)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
