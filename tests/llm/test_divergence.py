"""Prices, pairs and marking terms equal a plain count over every text."""

import random
import re
from collections import Counter, defaultdict

from marketframe.llm.divergence import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, at long"


def brute(rows, least, most):
    groups, holding = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(found)
        holding[lang or ""].update(set(found))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in holding[lang].items() if n >= least]
        own = {s: c for (g, s), c in groups.items() if g == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        price = {s: shares(c) for s, c in own.items()}
        whole = shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum(abs(price[s][t] - price[o][t]) for t in kept), o.encode(), o) for o in own if o != s]
            marks = [(whole[t] - price[s][t], t.encode(), t) for t in kept if own[s][t] and price[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:most])):
                out += [(lang, s, part, item, -value, i) for i, (value, _, item) in enumerate(found, 1)]
    return out


def made_up_rows():
    """Texts made up for the test: 20 sources in one language, few in others, nulls, signs and repeated rows."""
    rng = random.Random(2)
    words = [a + b for a in ("Ka", "éo", "mi", "ñu", "ZZ", "q") for b in ("", "la", "x̂", "中", "ro")]
    rows = []
    for i in range(400):
        lang, source = rng.choice([("en", f"s{rng.randrange(20)}"), ("en", "s1"), ("fr", rng.choice("abc")), (None, None), ("de", "only")])
        text = rng.choice(" .\n7_").join(rng.choices(words, range(1, 31), k=rng.choice([0, 3, 40])))
        rows.append((i, text, lang, source, "x", 1))
    return [*rows, rows[0], (900, None, "en", "silent", None, None), (901, "one", "xx", "a", None, None), (902, None, "xx", None, None, None), (903, "la " * 200_000, "fr", "a", None, None)]


def test_same_as_plain_count(spark):
    rows = made_up_rows()
    for least, most in ((30, 50), (3, 7)):
        found = [tuple(r) for r in divergence(spark.createDataFrame(rows, SCHEMA), least, most).collect()]
        assert len(found) > 400 and sorted(found) == sorted(brute(rows, least, most))


def test_empty_table(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).count() == 0
