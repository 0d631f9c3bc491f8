"""Counts of greedy word pieces, found in one pass over each word without building the pieces.

The vocabulary becomes a trie whose nodes carry a failure link and the number of
pieces that following the link completes. A word's count is the sum of those
numbers along its walk, so the work is linear in its length.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm import textarrays as ta
from marketframe.llm.byte_pairs import read_vocabulary
from marketframe.llm.staging import narrow

PREFIX = "##"
#: Runs of letters and digits are words; every other character that is not white space is one by itself.
WORDS = re.compile(r"[^\W_]+|[^\s]")


def pieces_of(tokens: Iterable[bytes]) -> list[str]:
    """A word-piece vocabulary from byte-level tokens.

    A token after a space starts a word; any other continues one. Tokens that
    are not whole characters or hold white space are left out, and every
    character in use can both start and continue a word.
    """
    found: set[str] = set()
    for token in tokens:
        try:
            text = token.decode()
        except UnicodeDecodeError:
            continue
        starts, text = text[:1] == " ", text.removeprefix(" ")
        if text and not re.search(r"\s", text):
            found.add(text if starts else PREFIX + text)
    letters = {c for p in found for c in p.removeprefix(PREFIX)}
    return sorted(found | letters | {PREFIX + c for c in letters})


class PieceCounter:
    """Greedy longest-match piece counts by a trie with failure links."""

    def __init__(self, vocabulary: Iterable[str], remember: int = 500_000):
        self.next: list[dict[str, int]] = [{}, {}]
        ends = [False, False]
        for piece in vocabulary:
            inner = piece.startswith(PREFIX) and len(piece) > len(PREFIX)
            node = int(inner)
            for c in piece[len(PREFIX):] if inner else piece:
                to = self.next[node].get(c)
                if to is None:
                    to = self.next[node][c] = len(self.next)
                    self.next.append({})
                    ends.append(False)
                node = to
            ends[node] = True
        self.link, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0, 1])
        while queue:
            node = queue.popleft()
            for c, to in self.next[node].items():
                if ends[to]:
                    self.link[to], self.popped[to] = 1, 1
                else:
                    z, count = self.link[node], self.popped[node]
                    while z >= 0 and c not in self.next[z]:
                        count += self.popped[z]
                        z = self.link[z]
                    if z >= 0:
                        self.link[to], self.popped[to] = self.next[z][c], count
                queue.append(to)
        self._known: dict[str, tuple[int, int]] = {}
        self._remember = remember

    def word(self, word: str) -> int:
        """Number of pieces of a word; 0 if the vocabulary cannot cover it."""
        node = count = 0
        for c in word:
            while (to := self.next[node].get(c)) is None:
                if self.link[node] < 0:
                    return 0
                count += self.popped[node]
                node = self.link[node]
            node = to
        while node > 1:
            if self.link[node] < 0:
                return 0
            count += self.popped[node]
            node = self.link[node]
        return count

    def _run(self, run: str) -> tuple[int, int]:
        counts = [self.word(w) for w in WORDS.findall(run)]
        found = sum(counts) + counts.count(0), counts.count(0)
        if len(run) <= 40:
            if len(self._known) >= self._remember:
                self._known.clear()
            self._known[run] = found
        return found

    def text(self, text: str) -> tuple[int, int]:
        """Pieces in a text, an unknown word counting as one, and how many words were unknown."""
        known, total, unknown = self._known, 0, 0
        for run in text.split():
            pieces, missed = known.get(run) or self._run(run)
            total += pieces
            unknown += missed
        return total, unknown


@lru_cache(maxsize=2)
def vocabulary_counter(data: bytes) -> PieceCounter:
    """A counter for the tokens of a ``tokenizer.json``, shared by the tasks of one Python process."""
    return PieceCounter(pieces_of(read_vocabulary(data)[0]))


def piece_counts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id, n_pieces, n_unknown`` of every whole text.

    Null, empty and blank texts count 0. Repeated rows are counted each; other
    columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = vocabulary_counter(vocabulary)
        for batch in batches:
            for part in ta.slices(batch, "text"):
                found = np.array([counter.text(t or "") for t in part.column("text").to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found[:, 0]), pa.array(found[:, 1])], ["doc_id", "n_pieces", "n_unknown"])

    docs = narrow(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
    return docs.mapInArrow(count, "doc_id long, n_pieces long, n_unknown long")
