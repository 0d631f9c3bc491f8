"""The encoder gives the ids of the public libraries."""

import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from marketframe.llm import byte_pairs as bp

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["", " ", "a", "a  b", "a \n b\n\nc  ", "don't I'LL 123 45x", "x<|endoftext|> y <|endoftext|>", "é ß\u00a0 z\u3000\u3000k", "!\x1c!\x1c a", "日本語 テキスト", "🙂🙂 x", "a" * 700, "\t\tif x:\r\n\r\n  y", " lead"]


def texts():
    rng = random.Random(3)
    return ODD + ["".join(rng.choices("ab'sé1 \n\t.,\u2003日🙂", k=60)) for _ in range(300)]


def test_matches_tokenizers():
    path = f"{FOLDER}/byte_bpe_50k.json"
    with open(path, "rb") as f:
        encoder = bp.Encoder(*bp.read_vocabulary(f.read()), remember=50)
    theirs = Tokenizer.from_file(path)
    for t in texts() * 2:
        assert encoder.encode(t).tolist() == theirs.encode(t, add_special_tokens=False).ids, repr(t)


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_matches_tiktoken(name):
    with open(f"{FOLDER}/{name}.tiktoken", "rb") as f:
        ranks = bp.read_ranks(f.read())
    encoder, theirs = bp.Encoder(ranks), tiktoken.Encoding("x", pat_str=bp.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for t in texts() * 2:
        assert encoder.encode(t).tolist() == theirs.encode_ordinary(t), repr(t)
