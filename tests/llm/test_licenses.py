"""Planted notices are found at their exact places, with their share of words."""

import random

from marketframe.llm.licenses import NOTICES, license_spans


def test_planted_notices(spark):
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdé", k=5))
    rows, expected = [(0, None), (1, ""), (2, "license"), (3, "the mit license of the")], {}
    for i, (name, text) in enumerate(NOTICES.items(), 10):
        words = text.split(" ")
        if len(words) > 12:
            words[5], words[9:10] = "changed", ["put", "in", words[9]]
        lead = " ".join(word() for _ in range(rng.randrange(50))) + "\n"
        rows.append((i, lead + " ".join(words).upper() + ". " + word() + " " + text))
        begin = len(lead)
        again = len(rows[-1][1]) - len(text)
        expected[i, name] = [(begin, begin + len(" ".join(words))), (again, len(rows[-1][1]))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, license string")
    found = {}
    for r in license_spans(docs).orderBy("start").collect():
        assert 0.8 <= r.coverage <= 1
        found.setdefault((r.doc_id, r.license), []).append((r.start, r.end))
    assert expected.items() <= found.items()
    assert {i for i, _ in found} == {i for i, _ in expected}
    assert license_spans(docs.limit(0)).count() == 0


def test_closest_notice_is_marked(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        "GPL-2.0-or-later": gnu.format("program", "", "2"), "GPL-3.0-or-later": gnu.format("program", "", "3"), "LGPL-2.1-or-later": gnu.format("library", "Lesser ", "2.1"),
        "AGPL-3.0-or-later": gnu.format("program", "Affero ", "3"), "rights-reserved": "(c) Someone. All rights reserved.", "MPL-2.0": NOTICES["MPL-2.0"], "ISC": NOTICES["ISC"],
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    assert [r.license for r in license_spans(docs).where("best").orderBy("doc_id").collect()] == list(texts)


def test_short_notice_with_a_word_missing(spark):
    docs = spark.createDataFrame([(1, "Released under MIT License"), (2, "Released under the MIT License under the MIT License")], "doc_id long, text string")
    found = license_spans(docs).where("license = 'MIT'").orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.coverage, r.start, r.end) for r in found] == [(1, 0.8, 0, 26), (2, 1.0, 0, 30), (2, 0.8, 31, 52)]
