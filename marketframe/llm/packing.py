"""Packing of documents into training sequences, neighbours in content next to each other.

Documents are ordered along a Hilbert curve through a small projection of their
hashed vectors, so that documents alike lie close together. The curve is cut into
ranges, one per task, and each range's token stream is cut into sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm import textarrays as ta
from marketframe.llm.byte_pairs import vocabulary_encoder
from marketframe.llm.staging import narrow

BUCKETS, DIMENSIONS, BITS = 512, 4, 12


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of integer points along the Hilbert curve that fills their cube of side ``2 ** bits``."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where((x[-1] & q) > 0, q - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def content_points(texts: pa.Array) -> np.ndarray:
    """Each text's vector of hashed byte triples, projected to a few dimensions and put on a grid."""
    data, offsets = ta.buffers(texts)
    n = len(texts)
    weights = np.random.default_rng(11).standard_normal((BUCKETS, DIMENSIONS))
    counts = np.zeros((n, BUCKETS))
    if len(data) > 2:
        low = (ta.LOWER[data] - np.uint64(1)).astype(np.uint32)
        code = ((low[:-2] | (low[1:-1] << 8) | (low[2:] << 16)) * np.uint32(2654435761)) >> np.uint32(23)
        code = np.concatenate((code, np.zeros(2, np.uint32))).astype(np.int64)
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            counts[i] = np.bincount(code[a:max(a, b - 2)], minlength=BUCKETS)
    share = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    projected = (share - BUCKETS ** -0.5 * 0.6) @ weights
    return np.clip((np.tanh(projected) + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def curve_key(text: str | Column) -> Column:
    """The text's place along the curve; null counts as empty."""
    @F.arrow_udf("long")
    def key(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        keys = [hilbert_keys(content_points(part.column("text"))) for part in ta.slices(batch, "text")]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *keys]))

    return key(text)


class Packer:
    """Cuts a stream of documents' ids into sequences, carrying on from batch to batch."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence, self.filled = size, first_sequence, 0

    def pack(self, doc_ids: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
        lengths = np.array([len(x) for x in ids], np.int64)
        stops = np.cumsum(lengths)
        total = int(stops[-1])
        cuts = np.union1d(np.concatenate(([0], stops)), np.arange(self.size - self.filled, total, self.size))
        start, length = cuts[:-1], np.diff(cuts)
        doc = np.searchsorted(stops, start, "right")
        place = start + self.filled
        stream = np.concatenate(ids).astype("<u4")
        bounds = pa.py_buffer((cuts * 4).astype(np.int32).tobytes())
        out = pa.RecordBatch.from_arrays(
            [doc_ids.take(pa.array(doc)), pa.array(start - (stops - lengths)[doc]), pa.array(length), pa.array(lengths[doc]), pa.array(self.sequence + place // self.size), pa.array(place % self.size),
             pa.Array.from_buffers(pa.binary(), len(start), [None, bounds, pa.py_buffer(stream.tobytes())])],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        self.sequence += (self.filled + total) // self.size
        self.filled = (self.filled + total) % self.size
        return out


def pack(docs: DataFrame, vocabulary: bytes, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of ``size`` tokens; one row per piece of a document.

    A document is its text's ids by the content of a ``tokenizer.json``, then
    ``end_id``; null and empty texts are the end id alone. ``start`` counts the
    document's ids before the piece, ``offset`` those before it in its sequence,
    and ``ids`` holds the piece as little-endian 32-bit integers. Only the last
    sequence of each range of the curve can be short, so padding stays below one
    sequence a task. Repeated rows are packed each. Other columns are ignored.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary_encoder(vocabulary)
        packer = Packer(size, TaskContext.get().partitionId() << 36)
        end = np.array([end_id], "<u4")
        for batch in batches:
            for part in ta.slices(batch, "text", 1 << 22):
                yield packer.pack(part.column("doc_id"), [np.concatenate((encoder.encode(t or ""), end)) for t in part.column("text").to_pylist()])

    ordered = (narrow(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("place", curve_key("text"))
               .repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id"))
    return ordered.select("doc_id", "text").mapInArrow(fill, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
