"""Token ids of all documents in compressed files that can be searched as they are.

Documents are sorted by id and written in shards, each a wavelet matrix with the
documents' lengths beside it. A shard gives back its ids, counts a token or names the
places where it occurs.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from marketframe.llm import textarrays as ta
from marketframe.llm.staging import narrow
from marketframe.llm.terms import terms
from marketframe.llm.wavelet import WaveletMatrix

SHARDS = "part long, place long, size long, doc_ids array<long>, lengths array<long>, zeros array<long>, planes array<binary>"
REMEMBER = 500_000
PUNCTUATION = np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases them and breaks them at white space and before punctuation.

    Words it has met are looked up. New words of the letters a to z go straight to the
    tokenizer's model if all steps before it leave them as they are, since these steps
    take most of the time. Texts that mention a special token keep their case, since
    these tokens count only as they are written.
    """

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_str(content.decode())
        self.bits = max(1, int(self._tokenizer.get_vocab_size() - 1).bit_length())
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}
        self._model = self._tokenizer.model
        before, cut = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        whole = (before is None or before.normalize_str(ascii_lowercase) == ascii_lowercase) and (cut is None or cut.pre_tokenize_str(ascii_lowercase) == [(ascii_lowercase, (0, 26))])
        self._direct = whole and not any(s.isalpha() for s in self._special)

    def _encode(self, word: str) -> list[int]:
        if self._direct and word.isascii() and word.isalpha() and word.islower():
            return [t.id for t in self._model.tokenize(word)]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _ids(self, words: list[str]) -> list[bytes]:
        found = list(map(self._known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if len(self._known) + len(missing) > REMEMBER:
            self._known.clear()
        for i in missing:
            found[i] = array("I", self._encode(words[i])).tobytes()
            if len(words[i]) <= 40:
                self._known[words[i]] = found[i]
        return found

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by ``end_id``, and how many each text has."""
        special = any(pc.any(pc.match_substring(texts, s, ignore_case=True)).as_py() for s in self._special)
        doc, words = terms(texts, ta.SPACE, not special, PUNCTUATION)
        coded = words.dictionary_encode()
        found = pa.array(self._ids(coded.dictionary.to_pylist()), pa.large_binary()).take(coded.indices)
        bounds = np.frombuffer(found.buffers()[1], np.int64)[found.offset:][:len(found) + 1]
        sizes = np.diff(bounds) // 4
        lengths = np.bincount(doc, sizes, len(texts)).astype(np.int64) + 1
        out = np.full(lengths.sum(), end_id, np.uint32)
        own = np.ones(len(out), bool)
        own[np.cumsum(lengths) - 1] = False
        if len(found):
            out[own] = np.frombuffer(found.buffers()[2], np.uint32, sizes.sum(), bounds[0])
        return out, lengths


@lru_cache(maxsize=2)
def word_encoder(content: bytes) -> WordEncoder:
    """An encoder for the content of a ``tokenizer.json``, shared by the tasks of one Python process."""
    return WordEncoder(content)


def shards(docs: DataFrame, tokenizer: bytes, end_id: int = 1, text_bytes: int = 1 << 23) -> DataFrame:
    """All documents' ids in ascending order of ``doc_id``, one row per shard; write them as Parquet to keep them.

    ``part`` and ``place`` order the shards: ranges of ids, and the tokens before the
    shard in its range. A shard holds the documents of about ``text_bytes`` of text, or
    one longer document. Null and empty texts are the end id alone, and repeated rows
    are kept each. See :class:`WordEncoder` for the tokenizers this is made for.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place = word_encoder(tokenizer), 0
        for batch in batches:
            for part in ta.slices(batch, "text", text_bytes):
                ids, lengths = encoder.encode(part.column("text"), end_id)
                matrix = WaveletMatrix.build(ids, encoder.bits)
                yield pa.RecordBatch.from_pylist([{
                    "part": TaskContext.get().partitionId(), "place": place, "size": len(ids), "doc_ids": part.column("doc_id").to_numpy(zero_copy_only=False), "lengths": lengths,
                    "zeros": matrix.zeros, "planes": [p.tobytes() for p in matrix.planes]}], _ARROW)
                place += len(ids)

    ordered = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, SHARDS)


_ARROW = pa.schema([("part", pa.int64()), ("place", pa.int64()), ("size", pa.int64()), *[(c, pa.list_(pa.int64())) for c in ("doc_ids", "lengths", "zeros")], ("planes", pa.list_(pa.binary()))])


def _started(stored: DataFrame) -> DataFrame:
    """Shards with ``start``, the tokens of all shards before them.

    One small row for each written range is summed in order and sent to all tasks, so
    that the shards themselves never move.
    """
    ranges = stored.groupBy("part").agg(F.sum("size").alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return stored.join(F.broadcast(ranges.select("part", before.alias("before"))), "part").withColumn("start", F.col("before") + F.col("place"))


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, WaveletMatrix]]:
    """First token, document ids, document lengths and matrix of every stored shard."""
    for batch in batches:
        for i in range(batch.num_rows):
            value = lambda name: batch.column(name)[i]
            planes = [np.frombuffer(p.as_buffer(), np.uint8) for p in value("planes")]
            doc_ids, lengths = (value(name).values.to_numpy(zero_copy_only=False) for name in ("doc_ids", "lengths"))
            yield value("start").as_py(), value("doc_ids").values, lengths, WaveletMatrix.of(value("size").as_py(), planes, value("zeros").as_py())


def documents(stored: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from stored shards.

    ``start`` counts the tokens of all documents before it, and the checksum is over
    its ids as little-endian 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, doc_ids, lengths, matrix in _each(batches):
            data = memoryview(matrix.all().astype("<u4").tobytes())
            ends = np.cumsum(lengths)
            sums = [crc32(data[4 * a:4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _started(stored).select("start", "size", "doc_ids", "lengths", "zeros", "planes").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def occurrences(stored: DataFrame, token: int) -> DataFrame:
    """``doc_id, position``: every place of a token in its document, found without unpacking the shards."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, doc_ids, lengths, matrix in _each(batches):
            at = matrix.find(token)
            ends = np.cumsum(lengths)
            doc = np.searchsorted(ends, at, "right")
            yield pa.RecordBatch.from_arrays([doc_ids.take(pa.array(doc)), pa.array(at - (ends - lengths)[doc])], ["doc_id", "position"])

    columns = narrow(stored, "size", "doc_ids", "lengths", "zeros", "planes").withColumn("start", F.lit(0).cast("long"))
    return columns.mapInArrow(find, "doc_id long, position long")


def token_counts(stored: DataFrame, tokens: list[int]) -> DataFrame:
    """``token, n``: how often each of some tokens occurs, counted on the bit-planes alone."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, matrix in _each(batches):
            yield pa.RecordBatch.from_pydict({"token": tokens, "n": [matrix.count(t) for t in tokens]})

    columns = narrow(stored, "size", "doc_ids", "lengths", "zeros", "planes").withColumn("start", F.lit(0).cast("long"))
    return columns.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
