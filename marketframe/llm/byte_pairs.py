"""Byte-pair encoding by given ranks, with a memory of recent pieces.

A piece is a run of white space (if any) and the run of other characters after
it. The split pattern always breaks where white space follows another
character, so pieces can be encoded apart from each other.
"""

from __future__ import annotations

import base64
import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
PIECES = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
_BEFORE_SPACE = re.compile(f"[{WHITE}] ")


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks from a ``.tiktoken`` file: base64 of the token, then its rank, on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def read_vocabulary(data: bytes) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks and special tokens of a byte-level ``tokenizer.json``, whose vocabulary writes bytes as printable characters."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    content = json.loads(data)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    return {bytes(byte_of[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}, special


class Encoder:
    """Encodes whole texts; a bounded memory of pieces spares most of the work."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None, pattern: str = PATTERN, remember: int = 400_000):
        self.special = special or {}
        self._encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._known: dict[str, bytes] = {}
        self._remember = remember

    def _piece(self, piece: str) -> bytes:
        ids = np.array(self._encoding.encode_ordinary(piece), "<u4").tobytes()
        if len(piece) <= 40:
            if len(self._known) >= self._remember:
                self._known.clear()
            self._known[piece] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        if _BEFORE_SPACE.search(text):
            pieces = PIECES.findall(text)
        else:
            first, *rest = text.split(" ")
            pieces = [first, *[" " + x for x in rest]]
        known = self._known.get
        found = list(map(known, pieces))
        if None in found:
            found = [self._piece(p) if f is None else f for p, f in zip(pieces, found, strict=True)]
        return b"".join(found)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; special tokens written in it count as such if the encoder has any."""
        if self._split is None or not any(s in text for s in self.special):
            return np.frombuffer(self._plain(text), "<u4")
        parts = [np.array([self.special[p]], "<u4").tobytes() if p in self.special else self._plain(p) for p in self._split.split(text)]
        return np.frombuffer(b"".join(parts), "<u4")


@lru_cache(maxsize=2)
def rank_encoder(data: bytes) -> Encoder:
    """An encoder for the content of a rank file, shared by the tasks of one Python process."""
    return Encoder(read_ranks(data))


@lru_cache(maxsize=2)
def vocabulary_encoder(data: bytes) -> Encoder:
    """An encoder for the content of a ``tokenizer.json``, shared by the tasks of one Python process."""
    return Encoder(*read_vocabulary(data))
