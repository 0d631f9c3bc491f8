"""The shingle join links exactly the pairs that a comparison of all sets links."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from marketframe.llm import shingle_join
from marketframe.llm import textarrays as ta
from marketframe.llm.shingle_join import near_duplicate_classes, one_per_class
from marketframe.llm.staging import perhaps_in


def brute(rows, words, percent):
    sets = {}
    for i, t in rows:
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_up_rows():
    """Texts made up for the test: copies, chains of small edits, a shared passage, short and empty texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    passage = [word() for _ in range(40)]
    rows = [None, "", " \n\t", "one", "One", "one two", "ONE two", "one two three"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([30, 80, 200]))]
        for _ in range(8):
            rows.append(" ".join(base))
            base = list(base)
            for _ in range(rng.choice([0, 1, 2])):
                base[rng.randrange(len(base))] = word()
    rows += [" ".join([*[word() for _ in range(15)], *passage, *[word() for _ in range(rng.randrange(3))]]) for _ in range(15)]
    rng.shuffle(rows)
    return [(i * 3 - 20, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_same_components_as_brute_force(spark, words, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n long, token string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(docs, words, percent).collect()}
    assert found == brute(rows, words, percent)


def test_empty_table_and_stage(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert near_duplicate_classes(docs).count() == 0
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(4, text, "en"), (2, text, None), (9, text + " more", "en"), (7, None, None), (8, None, None)], docs.schema)
    assert sorted(r.doc_id for r in one_per_class(docs).collect()) == [2, 7, 8]


def test_rows_delivered_twice_stay_once(spark):
    rows = [(1, "one two three four five six seven", 1), (1, "one two three four five six seven", 1), (2, None, 2), (3, "", 3), (4, "one two three four five six seven", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    assert sorted(r.doc_id for r in one_per_class(docs).collect()) == [1, 2, 3]


def test_little_memory_for_many_texts():
    rng = np.random.default_rng(4)
    texts = [" ".join(map(str, rng.integers(0, 10**6, 300))) for _ in range(4000)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    tracemalloc.start()
    for part in ta.slices(batch, "text", shingle_join.TEXT_BYTES):
        shingle_join._ordered_sets(part, 3, np.zeros(0, np.int64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20


def test_rows_that_may_be_wanted_stay_where_they_are(spark):
    df = spark.range(0, 100_000, 1, 4).selectExpr("id doc_id", "cast(id as string) text")
    found = perhaps_in(df, "doc_id", spark.range(0, 100_000, 100).toDF("wanted"))
    assert found.columns == df.columns
    assert found.where("doc_id % 100 = 0").count() == 1000
    assert found.count() < 1100
    assert found.rdd.getNumPartitions() == 4
