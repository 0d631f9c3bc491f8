"""Personal values are found as plain Python finds them, and terms that give one away are taken out."""

import random
import re

from marketframe.llm import disclosure


def luhn(digits):
    total = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits))))
    return total % 10 == 0


def plain(text):
    spans = []
    digits = lambda m: re.sub("[^0-9]", "", m)
    for kind, pattern, test in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ):
        spans += [(kind, m.start(), m.end()) for m in re.finditer(pattern, text or "") if test(m.group())]
    return spans


def made_up_texts():
    """All addresses and numbers are made up for the test."""
    rng = random.Random(1)
    bits = ["a.b@x.org", "@", "a@b", "a@b.c_d@e.f", "10.0.0.256", "010.1.2.3.4", "1.2.3.4", "4111 1111-1111 1111", "4111111111111111", "0000000000000000000", "4111111111111112",
            "+1 (555) 010-9999", "+12 3", "+1 2345 67890 1234567", " ", "\n", "é", "🙂", "Zoe", "-", ".", "7", "x"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(1, 14))) for _ in range(300)]
    return [*texts, None, "", "1 " * 30000, "a" * 50000 + "@b" + ".c" * 20000, "1.1.1.1." * 500]


def test_base_spans_match_plain_python(spark):
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], "doc_id long, text string, kind string, start int")
    found = {r.doc_id: [tuple(s) for s in r.base] for r in disclosure.find_personal_data(docs, least_docs=1000).collect()}
    assert len(found) == len(rows)
    for i, t in rows:
        assert found[i] == plain(t), repr(t)[:200]


def test_revealing_terms_are_replaced(spark):
    """Names and addresses are made up for the test."""
    rows = [(i, f"ask Quillon or The office: q@example.org, page {i}. Quillon", 0) for i in range(7)]
    rows += [(10 + i, f"The weather {i} of Zanzibar", 0) for i in range(20)] + [(50, "Quillon wrote this. The end", 0), (51, None, None), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    clean = {r.doc_id: r for r in disclosure.sanitise(docs).collect()}
    assert clean[0].text == "ask  or The office: [email], page 0. " and clean[0].n_chars == len(clean[0].text)
    assert clean[50].text == " wrote this. The end" and clean[51].text is None and clean[10].text == rows[7][1]
    assert disclosure.sanitise(docs).count() == len(rows)
    assert disclosure.sanitise(docs.limit(0)).count() == 0


def test_terms_near_rare_values_are_replaced(spark):
    """Names and addresses are made up for the test."""
    rows = [(1, "Write to Quillon: q@example.org"), (2, "Call Marbeck, +1 555 010 9999"), (3, "Call Marbeck again: +1 555 010 9999"), (4, "Write or Call"), (5, "Write. Call"), (6, "Write and Call")]
    clean = dict(disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert clean == dict(rows) | {1: "Write to [term]: [email]", 2: "Call , [phone]", 3: "Call  again: [phone]"}


def test_copies_are_no_more_evidence(spark):
    """The names and addresses are made up for this test."""
    texts = ["Write to Zebulon at zeb@mail.example soon", "Zebulon went home"]
    def actions(rows):
        docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
        return {tuple(r) for r in disclosure.revealing_terms(docs, disclosure.base_matches(docs), 1, 2.0, 0.25).collect()}
    assert actions(texts) == actions([texts[0]] * 9 + texts[1:]) != set()


def test_clashing_names(spark):
    docs = spark.createDataFrame([(1, "ip 10.1.2.3 here", 5, 6, 7)], "doc_id long, text string, key int, mark int, spans int")
    assert tuple(disclosure.sanitise(docs).first()) == (1, "ip [ip] here", 5, 6, 7)
