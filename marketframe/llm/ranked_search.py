"""Ranked search of all documents by words, exact, over blocks of documents alike.

Documents are indexed where they are read, some thousands at a time. Each term's
posting list is cut into blocks of similar documents, and a block keeps the largest
impact of every term among its documents. What a query could score in a block is
bounded by these largest impacts, so a block is skipped only when the bound stays
below the query's worst answer so far. Each task returns its best documents for every
query; merging them needs few rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketframe.llm import textarrays as ta
from marketframe.llm.staging import narrow
from marketframe.llm.terms import LETTERS_AND_DIGITS, terms

BLOCK, CELLS, QUERIES = 64, 1 << 23, 2048
DOCUMENTS, TERMS = -1, -2


def term_frequencies(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; then text, term and times of every vocabulary term found."""
    doc, found = terms(texts, LETTERS_AND_DIGITS)
    coded = found.dictionary_encode()
    known = pc.index_in(coded.dictionary, vocabulary).fill_null(-1).to_numpy()
    term = known[coded.indices.to_numpy()] if len(found) else np.zeros(0, np.int64)
    width = max(1, len(vocabulary))
    cells, times = np.unique(doc[term >= 0] * width + term[term >= 0], return_counts=True)
    return np.bincount(doc, minlength=len(texts)), cells // width, cells % width, times


def corpus_counts(docs: DataFrame, vocabulary: pa.Array) -> dict[int, int]:
    """How many documents hold each vocabulary term, how many hold any term, and all their terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for part in ta.slices(batch, "text"):
                sizes, _, term, _ = term_frequencies(part.column("text"), vocabulary)
                holding += np.bincount(term, minlength=len(vocabulary))
                documents, total = documents + int((sizes > 0).sum()), total + int(sizes.sum())
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": [DOCUMENTS, TERMS, *seen.tolist()], "n": [documents, total, *holding[seen].tolist()]})

    counted = narrow(docs, "text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term: r.n for r in counted.collect()}


class Segment:
    """An index of some documents: ``impacts`` has a row for each and a column for each term."""

    def __init__(self, doc_ids: np.ndarray, impacts: np.ndarray):
        self.doc_ids, self.impacts, self.peaks = doc_ids, impacts, impacts.max(axis=0)
        points = impacts.astype(np.float32) @ np.random.default_rng(7).standard_normal((impacts.shape[1], 16), np.float32)
        self._points = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
        self._lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents that hold a term, block by block; each block's size; its largest impact of every term."""
        if term not in self._lists:
            docs = np.flatnonzero(self.impacts[:, term])
            centres = self._points[docs[::BLOCK]]
            nearest = np.argmax(self._points[docs] @ centres.T, axis=1)
            order = np.argsort(nearest, kind="stable")
            docs, nearest = docs[order], nearest[order]
            starts = np.flatnonzero(np.diff(nearest, prepend=-1))
            self._lists[term] = docs, np.diff(starts, append=len(docs)), np.maximum.reduceat(self.impacts[docs], starts, axis=0)
        return self._lists[term]

    def search(self, query: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and ids, highest first, then smaller ids) with the documents of this segment."""
        scores, ids = best
        worst = lambda: scores[k - 1] if len(scores) == k else 1
        most = self.peaks[query] * weights
        left, seen = int(most.sum()), np.zeros(len(self.doc_ids), bool)
        for i in np.argsort(-most, kind="stable"):
            # Documents not met yet hold none of the terms done, so the others' peaks bound their scores.
            if left < worst() or not most[i]:
                break
            docs, sizes, summary = self.blocks(int(query[i]))
            docs = docs[np.repeat(summary[:, query] @ weights >= worst(), sizes)]
            docs = docs[~seen[docs]]
            seen[docs] = True
            found = self.impacts[np.ix_(docs, query)] @ weights
            good = found >= worst()
            scores, ids = np.concatenate((scores, found[good])), np.concatenate((ids, self.doc_ids[docs[good]]))
            order = np.lexsort((ids, -scores))[:k]
            scores, ids, left = scores[order], ids[order], left - int(most[i])
        return scores, ids


def _search_block(docs: DataFrame, queries: list, k: int) -> DataFrame:
    at, found = terms(pa.array([q.text for q in queries], pa.string()), LETTERS_AND_DIGITS)
    coded = found.dictionary_encode()
    vocabulary, term = coded.dictionary, coded.indices.to_numpy()
    counts = corpus_counts(docs, vocabulary)
    documents, total = counts.get(DOCUMENTS, 0), max(1, counts.get(TERMS, 0))
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
    asked = []
    for i in range(len(queries)):
        own, times = np.unique(term[at == i], return_counts=True)
        asked.append((own, weight[own] * times))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        for batch in batches:
            for part in ta.slices(batch, "text"):
                sizes, doc, known, times = term_frequencies(part.column("text"), vocabulary)
                ids = part.column("doc_id").to_numpy()
                length = 100 - 75 + 75 * sizes * documents // total
                impact = 1_000_000_000 * times // (1000 * times + 8 * length[doc])
                step = max(BLOCK, CELLS // max(1, len(vocabulary)))
                for begin in range(0, len(ids), step):
                    a, b = np.searchsorted(doc, [begin, begin + step])
                    impacts = np.zeros((min(step, len(ids) - begin), len(vocabulary)), np.int32)
                    impacts[doc[a:b] - begin, known[a:b]] = impact[a:b]
                    segment = Segment(ids[begin:begin + step], impacts)
                    best = [segment.search(*query, own, k) for query, own in zip(asked, best, strict=True)]
        sizes = [len(scores) for scores, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(np.concatenate([ids for _, ids in best])), pa.array(np.concatenate([scores for scores, _ in best]))], ["query", "doc_id", "score"])

    order = [F.desc("score"), F.col("doc_id")]
    found = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(search, "query long, doc_id long, score long")
    found = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(32)))
    for groups in (["query", "part"], ["query"]):  # first within parts, so that no task merges the answers of all others
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, q.item_id) for i, q in enumerate(queries)], "query long, item_id long")
    return found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each item's text.

    Terms are runs of letters, digits and characters outside ASCII, with A to Z
    lower-cased. A term weighs more the fewer documents hold it, and its impact in a
    document levels off with repetition and falls with the document's length; all of
    it is whole-number arithmetic. Only scores above 0 count; ties go to the smaller
    ``doc_id``. Null and empty texts find nothing and are never found. Rows that repeat
    an ``item_id`` count once, with their smallest text; repeated documents are found
    each. Items are asked in blocks of a fixed number, so any number of them fits.
    """
    items = items.groupBy("item_id").agg(F.min("text").alias("text")).where("text is not null")
    blocks = items.count() // QUERIES + 1
    answers = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        queries = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        if queries:
            answers = answers.union(_search_block(docs, queries, k))
    return answers
