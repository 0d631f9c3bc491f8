"""Array words and shingles equal those found with plain Python."""

import re

import numpy as np
import pyarrow as pa

from marketframe.llm import textarrays as ta

TEXTS = ["the cat sat on the cat sat on", None, "", " \n ", "one", "One two", "a b c d", "é\tß\x0bx\ry", "end", "cat sat\non the", "x" * 300]


def test_words_and_shingles(monkeypatch):
    for block in (1 << 21, 8):
        monkeypatch.setattr(ta, "BLOCK", block)
        data, offsets = ta.buffers(pa.array(["skipped", *TEXTS])[1:])
        w = ta.words(data, offsets, lower=True)
        plain = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
        found = [bytes(data[s:e]).decode() for s, e in zip(w.start, w.end, strict=True)]
        assert found == [x for p in plain for x in p]
        assert list(w.per_doc) == [len(p) for p in plain]
        by_hash = {}
        for x, h in zip(found, w.hash, strict=True):
            assert by_hash.setdefault(x.lower(), h) == h
        assert len(set(by_hash.values())) == len(by_hash)
        doc, h = ta.shingles(w, 3)
        sets = [{tuple(y.lower() for y in p[i:i + 3]) for i in range(max(1, len(p) - 2))} if p else set() for p in plain]
        assert list(np.bincount(doc, minlength=len(TEXTS))) == [len(s) for s in sets]
        assert len(set(h.tolist())) == len(set().union(*sets))


def test_slices_cover_all_rows():
    batch = pa.RecordBatch.from_pydict({"text": TEXTS})
    parts = list(ta.slices(batch, "text", 10))
    assert sum(p.num_rows for p in parts) == len(TEXTS) and len(parts) > 3
