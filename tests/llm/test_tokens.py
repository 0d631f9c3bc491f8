"""Encoding, packing and piece counts against the public libraries and exact round trips."""

import os
import random

import numpy as np
from tokenizers import Tokenizer, models

from marketframe.llm import byte_pair_codec, byte_pairs, packing, word_pieces

FOLDER = os.environ["TOKENIZER_DIR"]


def read(name):
    with open(f"{FOLDER}/{name}", "rb") as f:
        return f.read()


def made_up_rows():
    """Texts made up for the test, with runs far longer than an overlap."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdeé日ü19'!", k=rng.randrange(1, 9)))
    texts = [" ".join(word() for _ in range(rng.choice([3, 40, 600]))) for _ in range(30)]
    texts += [None, "", " ", "a" * 900, " " * 900 + "x", "ab " * 200 + "c" * 500 + " d\n\n  e" * 90, "x<|endoftext|>y", "-" * 333 + "\n" * 400 + "z"]
    return list(enumerate(texts * 2))


def test_codec_is_exact_for_any_chunks(spark):
    ranks, rows = read("byte_bpe_multi_50k.tiktoken"), made_up_rows()
    plain = byte_pairs.Encoder(byte_pairs.read_ranks(ranks))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id int, text string, ids int")
    for chunk, overlap in ((1 << 16, 1 << 10), (100, 20)):
        found = {r.doc_id: r for r in byte_pair_codec.decode(byte_pair_codec.encode(docs, ranks, chunk, overlap), ranks).collect()}
        assert len(found) == len(rows)
        for i, t in rows:
            assert found[i].ids == plain.encode(t or "").tolist(), repr(t)
            assert bytes(found[i].data) == (t or "").encode()


def test_packing_holds_every_id_once(spark):
    rows = made_up_rows()
    theirs = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, start string")
    pieces = packing.pack(docs, read("byte_bpe_50k.json"), size=64).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, t in rows:
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert p.start == at
            at += p.length
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in sorted(by_doc[i], key=lambda p: p.start)), "<u4").tolist()
        assert ids == [*theirs.encode(t or "", add_special_tokens=False).ids, 0]
        assert at == by_doc[i][0].doc_tokens
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 64
    assert sum(p.length for p in pieces) > 64 * (len(by_sequence) - 8)


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_piece_counts_match_library(spark):
    vocabulary = ["a", "abc", "abcd", "##b", "##bc", "##z", "##bcdx", "x", "xyz"]
    pieces = word_pieces.pieces_of(byte_pairs.read_vocabulary(read("byte_bpe_50k.json"))[0])
    rng = random.Random(4)
    for own in (vocabulary, pieces):
        counter = word_pieces.PieceCounter(own)
        theirs = models.WordPiece({p: i for i, p in enumerate([*own, "[UNK]"])}, unk_token="[UNK]", max_input_chars_per_word=10**6)
        words = ["".join(rng.choices("abcdxyz" if own is vocabulary else "aeioustrnmlé19日", k=rng.randrange(1, 14))) for _ in range(3000)]
        for w in words:
            tokens = [t.value for t in theirs.tokenize(w)]
            assert counter.word(w) == (0 if tokens == ["[UNK]"] else len(tokens)), w
    docs = spark.createDataFrame([(1, "the cat, sat", 3), (2, None, 3), (3, " ", 3)], "doc_id long, text string, n_pieces int")
    assert [tuple(r) for r in word_pieces.piece_counts(docs, read("byte_bpe_50k.json")).orderBy("doc_id").collect()] == [(1, 4, 0), (2, 0, 0), (3, 0, 0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pair_codec.encode(docs, read("byte_bpe_multi_50k.tiktoken")).count() == 0
    assert packing.pack(docs, read("byte_bpe_50k.json")).count() == 0
    assert word_pieces.piece_counts(docs, read("byte_bpe_50k.json")).count() == 0
