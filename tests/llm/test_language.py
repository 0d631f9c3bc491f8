"""Held-out accuracy on texts made up from distinct letter statistics, and defined results for odd rows."""

import os
import random
import tracemalloc

import pyarrow as pa

from marketframe.llm import language


def made_up_rows():
    rng = random.Random(6)
    parts = {"aa": ["ka", "to", "mi", "ren"], "bb": ["sch", "ung", "ei", "der"], "cc": ["éa", "oux", "ai", "que"]}
    text = lambda k: " ".join("".join(rng.choices(parts[k], k=rng.randrange(1, 4))) for _ in range(rng.choice([3, 50, 900])))
    return [(i, text(k), k) for i, k in enumerate(rng.choices(list(parts), weights=[8, 1, 1], k=600))]


def test_predicts_held_out_texts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, k, "x") for i, t, k in rows], "doc_id long, text string, lang string, score string")
    found = language.identify(docs.where("doc_id % 4 = 2"), language.learn(docs.where("doc_id % 4 <> 2"), 60)).collect()
    assert len(found) == 150
    assert sum(r.lang == r.lang_pred for r in found) >= 147
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string"
    odd = spark.createDataFrame([(1, None, "aa"), (2, "", None), (3, "12 !", "bb"), (4, "kato", None)], schema)
    assert {r.lang_pred for r in language.identify(odd, language.learn(odd)).collect()} == {"und"}
    assert [r.doc_id for r in language.in_known_language(odd).collect()] == [4]
    both = odd.union(spark.createDataFrame(made_up_rows()[5:], schema))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(odd, language.learn(both)).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0) and found[4][0] == "aa"
    assert language.identify(odd.limit(0), language.learn(both)).count() == 0


def test_documents_table(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    found = language.identify(docs.where("doc_id % 4 = 2"), language.learn(docs.where("doc_id % 4 <> 2"))).where("length(text) > 50").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert language.in_known_language(docs).count() >= 0.98 * docs.count()


def test_scoring_takes_little_memory():
    passages = ["the quick brown fox jumps over the lazy dog", "der schnelle braune Fuchs springt weit"]
    model = language.fit(passages, ["en", "de"])
    texts = pa.array([passages[i % 2] * 50 for i in range(2000)])
    tracemalloc.start()
    scores = model.scores(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (scores.argmax(axis=1) == [1, 0] * 1000).all() and peak < 40e6


def test_fitting_takes_little_memory():
    rng = random.Random(7)
    passages = ["".join(rng.choices("abcdefghij klmnopqrst"[i % 2 * 10:][:11], k=1000)) for i in range(2000)]
    tracemalloc.start()
    model = language.fit(passages, ["aa", "bb"] * 1000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(model.weights) > 5000 and peak < 60e6
    assert (model.scores(pa.array(passages[-100:])).argmax(axis=1) == [0, 1] * 50).all()
