"""The best documents and their scores equal scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np

from marketframe.llm import ranked_search as rs


def found_terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def brute(docs, items, k=10):
    counts = [(i, Counter(found_terms(t))) for i, t in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            length = 100 - 75 + 75 * c.total() * n // total if total else 1
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in found_terms(text)), i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return out


def made_up_texts():
    """Texts made up for the test, with copies, ties, passages of the items, and odd ones."""
    rng = random.Random(4)
    words = ["The", "of", "ß", "é1", "中文", *[f"w{i}" for i in range(300)]]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    items = [(i * 7, text(20)) for i in range(30)] + [(500, None), (501, ""), (502, "nowhere"), (503, "The the THE of"), (504, "w1 w1 w2")]
    docs = [text(rng.choice([0, 2, 30, 200])) for _ in range(700)] + [text(20) + " " + t for _, t in items[:9] for _ in range(3)]
    docs += [docs[5]] * 40 + [None, "", "...", "The " * 100_000 + "w7"]
    rng.shuffle(docs)
    return [(i * 3 - 50, t) for i, t in enumerate(docs)], items


def test_same_as_scoring_all(spark):
    docs, items = made_up_texts()
    frame = spark.createDataFrame([(i, t, 1, 0) for i, t in docs], "doc_id long, text string, query long, score long").repartition(5)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    assert sorted(map(tuple, rs.search(frame, asked).collect())) == sorted(brute(docs, items))


def test_blocks_are_skipped_without_loss():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 900_000, (12, 40)) * (rng.random((12, 40)) < 0.3)
    impacts = (centres[rng.integers(0, 12, 3000)] * rng.uniform(0.8, 1, (3000, 40))).astype(np.int32)
    segment = rs.Segment(np.arange(3000), impacts)
    query, weights = np.array([3, 8, 20, 31]), np.array([900, 700, 5, 60])
    scores, ids = segment.search(query, weights, (np.zeros(0, np.int64), np.zeros(0, np.int64)), 10)
    every = impacts[:, query] @ weights
    best = np.lexsort((np.arange(3000), -every))[:10]
    assert ids.tolist() == best.tolist() and scores.tolist() == every[best].tolist()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rs.search(none, items).count() == 0
    assert rs.search(none.union(spark.createDataFrame([(1, "a")], none.schema)), items.limit(0)).count() == 0
