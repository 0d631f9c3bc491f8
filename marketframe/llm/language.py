"""Language identification with string kernels.

Two texts are as similar as the byte n-grams of one to four letters that both
contain (presence, not frequency). Landmark passages turn that kernel into a
finite feature map by the Nyström method, and kernel ridge regression fits one
score per language against the rest. Because the kernel is a product of presence
vectors, the fitted model folds into one matrix, and whole batches are scored by
one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm import textarrays as ta
from marketframe.llm.staging import narrow

PIECE = 1024
SLOT_BITS = 18
MOST_FEATURES = 6000
UNKNOWN = "und"
#: Bytes of text scored at once; working memory is about 50 times as much.
AT_ONCE = 1 << 18

#: Bytes as the kernel sees them: A to Z in lower case, everything but letters a space.
_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _slots(data: np.ndarray, size: int) -> np.ndarray:
    """Table slot of the n-gram of ``size`` bytes that starts at each byte."""
    code = np.zeros(max(len(data) - size + 1, 0), np.uint32)
    for i in range(size):
        code |= data[i:len(code) + i] << np.uint32(8 * i)
    return ((code + np.uint32(size * 0x3C6EF35F)) * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)


def presence(texts: pa.Array, columns: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of the texts as rows of n-gram presence; the text of each piece and its bytes.

    ``columns`` maps a slot to its feature, or to -1.
    """
    raw, offsets = ta.buffers(texts)
    sizes = np.diff(offsets)
    per_doc = -(-sizes // PIECE)
    doc = np.repeat(np.arange(len(sizes)), per_doc)
    no = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
    starts = offsets[:-1][doc] + no * PIECE
    length = np.minimum(offsets[1:][doc] - starts, PIECE)
    data, piece = _LETTERS[raw], np.repeat(np.arange(len(doc)), length)
    found = np.zeros((len(doc), width), bool)
    for size in range(1, 5):
        feature = columns[_slots(data, size)]
        at = np.flatnonzero(feature >= 0)
        at = at[piece[at] == piece[at + size - 1]]
        found[piece[at], feature[at]] = True
    return found, doc, length


@dataclass
class LanguageModel:
    """Languages, the feature of each n-gram slot, and the folded weights."""

    languages: list[str]
    columns: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """One row per text: about 1 for its language and -1 for the others, averaged over its pieces by length."""
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [self._scores(part.column("text")) for part in ta.slices(batch, "text", AT_ONCE)]
        return np.concatenate([np.zeros((0, len(self.languages))), *parts])

    def _scores(self, texts: pa.Array) -> np.ndarray:
        found, doc, length = presence(texts, self.columns, len(self.weights))
        norm = np.sqrt(np.maximum(found.sum(axis=1), 1))
        each = (found.astype(np.float32) @ self.weights) / norm[:, None]
        total = np.stack([np.bincount(doc, each[:, i] * length, len(texts)) for i in range(len(self.languages))], axis=1)
        return total / np.maximum(np.bincount(doc, length, len(texts)), 1)[:, None]


def _units(passages: list[str], label: np.ndarray, columns: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of the passages as n-gram vectors of length one, a few at a time; the passage and the label of each."""
    batch = pa.RecordBatch.from_arrays([pa.array(passages), pa.array(label)], ["text", "label"])
    for part in ta.slices(batch, "text", AT_ONCE):
        found, doc, _ = presence(part.column("text"), columns, width)
        unit = found.astype(np.float32)
        unit /= np.sqrt(np.maximum(unit.sum(axis=1, keepdims=True), 1))
        yield unit, doc, part.column("label").to_numpy()[doc]


def fit(passages: list[str], labels: list[str], landmarks_each: int = 48, ridge: float = 0.1) -> LanguageModel:
    """Fit on labelled passages; the first ``landmarks_each`` of every language are the landmarks."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.full(1 << SLOT_BITS, -1), np.zeros((1, 0), np.float32))
    label = np.array([languages.index(x) for x in labels])
    marks = np.concatenate([np.flatnonzero(label == i)[:landmarks_each] for i in range(len(languages))])
    uses = np.zeros(1 << SLOT_BITS, np.int64)
    for i in marks:
        data = _LETTERS[np.frombuffer(passages[i].encode()[:PIECE], np.uint8)]
        uses[np.unique(np.concatenate([_slots(data, size) for size in range(1, 5)]))] += 1
    features = np.sort(np.argsort(-uses, kind="stable")[:min(MOST_FEATURES, np.count_nonzero(uses))])
    columns = np.full(1 << SLOT_BITS, -1)
    columns[features] = np.arange(len(features))

    firsts = [unit[np.unique(doc, return_index=True)[1]] for unit, doc, _ in _units([passages[i] for i in marks], label[marks], columns, len(features))]
    basis = np.concatenate(firsts)
    values, vectors = np.linalg.eigh(basis @ basis.T)
    solid = values > 1e-6 * values[-1]
    mapped = basis.T @ (vectors[:, solid] / np.sqrt(values[solid]))
    pieces = [-(-len(p.encode()) // PIECE) for p in passages]
    balance = 1 / np.bincount(label, pieces)
    gram, right = np.zeros((mapped.shape[1],) * 2), np.zeros((mapped.shape[1], len(languages)))
    for unit, _, target in _units(passages, label, columns, len(features)):
        points = unit @ mapped
        weighted = points * balance[target][:, None]
        gram += points.T @ weighted
        right += weighted.T @ np.where(target[:, None] == np.arange(len(languages)), 1.0, -1.0)
    solved = np.linalg.solve(gram + ridge * np.trace(gram) / len(gram) / 100 * np.eye(len(gram)), right)
    return LanguageModel(languages, columns, (mapped @ solved).astype(np.float32))


def learn(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """Fit from ``doc_id, text, lang`` rows.

    The model is fitted on a bounded sample: about ``per_language`` documents of
    each language, chosen by a hash of ``doc_id``, and of each one passage of 1000
    characters from a place chosen likewise. Rows without text or language, or
    whose text has no letter, are not used.
    """
    known = narrow(labelled, "doc_id", "text", "lang").where(r"lang is not null and text rlike '\\p{L}'")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return fit([], [])
    draw = F.expr("pmod(xxhash64(doc_id), 1000003) / 1000003D")
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, 1.2 * per_language / n)])
    passage = F.expr("substring(text, 1 + cast(pmod(xxhash64(doc_id, 1), greatest(length(text) - 999, 1)) as int), 1000)")
    rows = known.where(draw < share[F.col("lang")]).select("lang", passage.alias("text"), F.xxhash64("doc_id").alias("h")).orderBy("h", "text").limit(2 * per_language * len(sizes)).collect()
    return fit([r.text for r in rows], [r.lang for r in rows])


def has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Append ``lang_pred`` and ``score`` (0 to 1) from each whole text alone.

    Null texts and texts without a letter get ``und`` and 0, as does every text if
    the model knows no language. Columns of ``docs`` with these two names are replaced.
    """
    names = model.languages

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        scores = model.scores(texts) if names else np.zeros((len(texts), 1))
        best = scores.argmax(axis=1)
        top = np.clip((scores.max(axis=1) + 1) / 2, 0, 1) if len(scores) else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(np.array([*(names or [UNKNOWN])], object)[best], pa.string()), pa.array(top)], ["lang_pred", "score"])

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    spoken = has_letter() if names else F.lit(False)
    found = docs.select(*[docs[c] for c in kept], predict("text").alias("_found"), spoken.alias("_spoken"))
    return found.select(*[found[c] for c in kept], F.when(found["_spoken"], found["_found.lang_pred"]).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(found["_spoken"], found["_found.score"]).otherwise(0.0).alias("score"))


def in_known_language(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents written in a language that the corpus' own ``lang`` labels teach; others go.

    A document goes if it has no letter or if no language scores ``least``. If no
    row has a label, every text with a letter stays.
    """
    model = learn(docs)
    if not model.languages:
        return docs.where(has_letter())
    return identify(docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select(*[F.col(f"`{c}`") for c in docs.columns])
