"""Counts equal those of plain Python, and the voted verdict separates good from bad texts."""

import random
import re
from collections import Counter

from marketframe.llm.quality import quality


def plain(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    often, marked = Counter(grams), set()
    for i, g in enumerate(grams):
        if often[g] > 1:
            marked.update(range(i, i + 5))
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(marked)


def test_counts_and_verdict(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdeéü", k=rng.randrange(2, 9)))
    good = ["\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(rng.randrange(6, 20))) for _ in range(80)]
    junk = [" ".join("#$%|"[rng.randrange(4)] * 4 + str(rng.randrange(10**9)) for _ in range(60)) for _ in range(15)]
    odd = [None, "", "\n \n", "a b c d e a b c d e", "x\ny\nx\n\n\nx \nz", "日本 & 日本"]
    rows = list(enumerate(good + junk + odd))
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_words int")
    found = {r.doc_id: r for r in quality(docs).collect()}
    assert len(found) == len(rows)
    for i, t in rows:
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(t), t
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (i < len(good))


def test_empty_table(spark):
    assert quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
