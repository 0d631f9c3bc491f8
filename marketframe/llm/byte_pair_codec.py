"""Byte-level encoding of a corpus to token ids, and decoding back to bytes.

Long texts are cut into overlapping chunks that tasks pre-tokenise and encode in
parallel. Neighbouring chunks are joined where both see the same pre-token
boundary; from there on both would split alike. Where an overlap holds no common
boundary (one very long run), the text in between is split again from the last
boundary known to be right, so the ids never depend on how a text was cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from marketframe.llm import textarrays as ta
from marketframe.llm.byte_pairs import PATTERN, Encoder, rank_encoder, read_ranks
from marketframe.llm.staging import narrow

_TOKEN = regex.compile(PATTERN)


def _id_lists(found: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*found, np.zeros(0, "<u4")]).astype(np.int32))


def _encode_part(encoder: Encoder, texts: pa.Array) -> pa.Array:
    return _id_lists([encoder.encode(t or "") for t in texts.to_pylist()])


def _boundaries(text: str, start: int, stop: int, begin: int, end: int) -> tuple[int, int]:
    """First boundaries at or after ``begin`` and ``end`` when the window ``start`` to ``stop`` is split; -1 if the window shows none.

    A token that reaches the end of the window may go on, so its end is no boundary.
    """
    first = 0 if begin == 0 else -1
    for m in _TOKEN.finditer(text):
        at = start + m.start()
        if first < 0 and at >= begin:
            first = at
        if at >= end:
            return first, at
    return first, -1


def _encode_chunks(ranks: bytes, chunk: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks)
        for batch in batches:
            begins, ends, ids = [], [], []
            for no, last, start, text in zip(*[batch.column(c).to_pylist() for c in ("no", "last", "start", "text")], strict=True):
                stop = start + len(text)
                begin, end = _boundaries(text, start, stop, no * chunk, stop if no == last else (no + 1) * chunk)
                end = stop if no == last else end
                begins.append(begin)
                ends.append(end)
                ids.append(encoder.encode(text[begin - start:end - start]) if 0 <= begin <= end else np.zeros(0, "<u4"))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("doc_id", "row", "no", "last", "start", "text")], pa.array(begins, pa.int64()), pa.array(ends, pa.int64()), _id_lists(ids)], ["doc_id", "row", "no", "last", "start", "text", "begin", "end", "ids"])

    return encode


class Stitcher:
    """Joins the encoded chunks of one text, given in order."""

    def __init__(self, encoder: Encoder):
        self.encoder, self.at, self.open, self.parts = encoder, 0, "", []

    def add(self, start: int, text: str, begin: int, end: int, ids: np.ndarray) -> None:
        """``at`` is the last boundary known to be right; ``open`` the text from there on that no chunk has covered."""
        if self.open:
            self.open += text[self.at + len(self.open) - start:]
            if end >= 0 and any(self.at + m.start() == begin for m in _TOKEN.finditer(self.open)):
                self.parts.append(self.encoder.encode(self.open[:begin - self.at]))
                self.at, self.open = begin, ""
        if not self.open and begin == self.at and end >= 0:
            self.parts.append(ids)
            self.at = end
        elif not self.open:
            self.open = text[self.at - start:]

    def ids(self) -> np.ndarray:
        return np.concatenate([*self.parts, self.encoder.encode(self.open)])


def _stitch(ranks: bytes):
    def stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks)
        text = None
        for batch in batches:
            for r in range(batch.num_rows):
                doc_id, no, last, start, begin, end = (batch.column(c)[r].as_py() for c in ("doc_id", "no", "last", "start", "begin", "end"))
                text = Stitcher(encoder) if no == 0 else text
                text.add(start, batch.column("text")[r].as_py(), begin, end, batch.column("ids")[r].values.to_numpy().astype("<u4"))
                if no == last:
                    yield pa.RecordBatch.from_arrays([pa.array([doc_id], pa.int64()), _id_lists([text.ids()])], ["doc_id", "ids"])

    return stitch


def encode(docs: DataFrame, ranks: bytes, chunk: int = 1 << 16, overlap: int = 1 << 10) -> DataFrame:
    """``doc_id, ids``: every whole text as token ids, by the content of a rank file.

    Texts over ``chunk`` characters are encoded in overlapping chunks. Null and
    empty texts have no ids; repeated rows come back as often; other columns are
    ignored.
    """
    docs = narrow(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks)
        for batch in batches:
            for part in ta.slices(batch, "text", 1 << 22):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _encode_part(encoder, part.column("text"))], ["doc_id", "ids"])

    size = F.length(F.coalesce("text", F.lit("")))
    short = docs.where(size <= chunk).mapInArrow(whole, "doc_id long, ids array<int>")
    chunks = (docs.where(size > chunk).withColumn("row", F.monotonically_increasing_id())
              .withColumn("last", F.expr(f"(length(text) - 1) div {chunk}"))
              .select("*", F.explode(F.expr("sequence(0L, last)")).alias("no"))
              .withColumn("start", F.expr(f"greatest(no * {chunk} - {overlap}, 0L)"))
              .withColumn("text", F.expr(f"substring(text, cast(start + 1 as int), cast((no + 1) * {chunk} + {overlap} - start as int))")))
    columns = "doc_id long, row long, no long, last long, start long, text string"
    encoded = (chunks.select("doc_id", "row", "no", "last", "start", "text").repartition("row", "no")
               .mapInArrow(_encode_chunks(ranks, chunk), columns + ", begin long, end long, ids array<int>"))
    long = encoded.repartition("row").sortWithinPartitions("row", "no").mapInArrow(_stitch(ranks), "doc_id long, ids array<int>")
    return short.union(long)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Append ``data``: the concatenated bytes of the tokens in ``ids``."""
    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sorted((rank, token) for token, rank in read_ranks(ranks).items())
        sizes = np.zeros(tokens[-1][0] + 1, np.int64)
        sizes[[r for r, _ in tokens]] = [len(t) for _, t in tokens]
        flat, starts = np.frombuffer(b"".join(t for _, t in tokens), np.uint8), np.cumsum(sizes) - sizes
        for batch in batches:
            lists = batch.column("ids")
            ids = lists.flatten().to_numpy()
            bounds = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))))
            data = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                n = sizes[ids[a:b]]
                ends = np.cumsum(n)
                data.append(flat[np.repeat(starts[ids[a:b]] - ends + n, n) + np.arange(n.sum())].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*batch.schema.names, "data"])

    return encoded.mapInArrow(back, StructType([*encoded.schema.fields, StructField("data", BinaryType())]))
