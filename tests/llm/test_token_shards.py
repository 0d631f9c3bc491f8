"""Token files give back the tokenizer's own ids, count them and find them."""

import os
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketframe.llm import token_shards as ts
from marketframe.llm.queries import tokenizer_file
from marketframe.llm.staging import staged
from marketframe.llm.wavelet import WaveletMatrix

# Made up for the test: special tokens in texts, marks that join, case, punctuation and odd spaces.
ODD = [None, "", " \n", "a b <|endoftext|>x", "<|ENDOFTEXT|> The End.", "é́ é ́ ΑΣ ΑΣ. 　x y\x1cz", "it's 'S don't 1234", "a.b a!? (Don.,.) X.S...", "the end. " * 50_000]


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 4000])
def test_wavelet_matrix_equals_its_sequence(size):
    rng = np.random.default_rng(size)
    ids = np.minimum(rng.zipf(1.4, size), 49_407).astype(np.uint32)
    matrix = WaveletMatrix.build(ids, 16)
    assert (matrix.all() == ids).all()
    at = rng.integers(0, size, 60 if size else 0)
    assert (matrix.access(at) == ids[at]).all()
    for token in (0, 1, 2, 9, 49_407, 70_000):
        assert matrix.find(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token) == (ids == token).sum()
        assert matrix.count(token, size // 3, size // 2) == (ids[size // 3:size // 2] == token).sum()


def test_files_hold_the_tokenizers_ids(spark, data_dir):
    texts = [r.text for r in spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("text").collect()] + ODD
    rows = [((i * 37) % 1009, t, 5) for i, t in enumerate(texts)]
    content = tokenizer_file("word_bpe_49k.json")
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long").repartition(7)
    stored = staged(ts.shards(docs, content, text_bytes=1 << 16), "shards")
    assert stored.count() > 5
    tokenizer = Tokenizer.from_str(content.decode())
    want, ids_of, start = [], {}, 0
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = ids_of[doc_id] = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((doc_id, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, ts.documents(stored).collect())) == want

    tokens = [1, int(ids_of[rows[3][0]][0]), 49_407, 49_406]
    assert {r.token: r.n for r in ts.token_counts(stored, tokens).collect()} == {t: sum(int((x == t).sum()) for x in ids_of.values()) for t in tokens}
    places = sorted((d, int(i)) for d, x in ids_of.items() for i in np.flatnonzero(x == tokens[1]))
    assert sorted(map(tuple, ts.occurrences(stored, tokens[1]).collect())) == places


def test_plain_words_go_straight_to_the_model():
    content = tokenizer_file("word_bpe_49k.json")
    rng = np.random.default_rng(4)
    texts = [" ".join("".join(map(chr, rng.integers(97, 123, n))) for n in rng.integers(1, 30, 200)) for _ in range(20)]
    tokenizer, encoder = Tokenizer.from_str(content.decode()), ts.WordEncoder(content)
    encoder._tokenizer = None
    ids, lengths = encoder.encode(pa.array(texts), 1)
    want = [[*tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert ids.tolist() == sum(want, []) and lengths.tolist() == list(map(len, want))


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ts.documents(staged(ts.shards(none, tokenizer_file("word_bpe_49k.json")), "shards")).count() == 0
