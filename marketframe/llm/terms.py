"""Terms of many texts at once: maximal runs of chosen characters, as Arrow strings.

Characters outside ASCII always belong to terms. Runs are found on bytes, so no
Python object is made per term; equal terms are found by Arrow's exact dictionary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from marketframe.llm import textarrays as ta

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = _BYTES.copy()
_LOWER[65:91] += 32


def _gaps(*inside: tuple[str, str]) -> np.ndarray:
    """Which bytes end a term, if terms hold these ranges of ASCII characters and all others outside ASCII."""
    gap = _BYTES < 128
    for first, last in inside:
        gap[ord(first):ord(last) + 1] = False
    return gap


LETTERS = _gaps(("A", "Z"), ("a", "z"))
LETTERS_AND_DIGITS = _gaps(("0", "9"), ("A", "Z"), ("a", "z"))
_PLAIN = ~LETTERS_AND_DIGITS & (_BYTES < 128)


def terms(texts: pa.Array, gap: np.ndarray, lower: bool = True, mark: np.ndarray | None = None) -> tuple[np.ndarray, pa.Array]:
    """The text each term is in, and the terms in order; with ``lower``, A to Z are lower-cased. Null is empty.

    With ``mark``, terms are also cut where one of these bytes follows a letter or digit of ASCII.
    """
    data, offsets = ta.buffers(texts)
    start, end = ta.runs(data, offsets, gap)
    if mark is not None:
        edge = np.zeros((2, len(data) + 1), bool)
        edge[:, 1:-1] = mark[data[1:]] & _PLAIN[data[:-1]]
        edge[0, start] = edge[1, end] = True
        start, end = np.flatnonzero(edge[0]), np.flatnonzero(edge[1])
    doc = np.searchsorted(offsets, start, "right") - 1
    kept = data[~gap[data]]
    bounds = np.concatenate(([0], np.cumsum(end - start))).astype(np.int32)
    found = pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer((_LOWER[kept] if lower else kept).tobytes())])
    return doc, found
