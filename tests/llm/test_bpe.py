"""BPE encoding against an independent tokeniser, and decoding against the text itself."""

import os
import random

import numpy as np
import pytest
import tiktoken

from plateview.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# Odd characters: separators that are or aren't white space, marks, other scripts' digits, contractions.
ODD = [9, 10, 32, 0x1C, 0x85, 0xA0, 39, 97, 98, 115, 116, 0x301, 0x660, 0x200B, 0x2028, 0x4E00, 0xFEFF, 0x1F600]


@pytest.fixture(scope="module")
def expected():
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.load_ranks(PATH), special_tokens={})


def made_up_texts(n):
    rng = random.Random(5)
    tokens = list(bpe.load_ranks(PATH))
    for i in range(n):
        if i % 3 == 0:
            yield b"".join(rng.choices(tokens, k=rng.randint(1, 5))).decode("utf-8", "replace")
        elif i % 3 == 1:
            yield "".join(rng.choices("aabbcdei nt'", k=rng.randint(1, 40)))
        else:
            yield "".join(map(chr, rng.choices(ODD, k=rng.randint(1, 12))))


def test_encoding_equals_the_library(expected):
    encoder = bpe.encoder(PATH)
    for text in [*made_up_texts(6000), "", " ", "a  b", "a \n b ", "<|endoftext|>", "a" * 5000, " " * 3000]:
        assert encoder.encode(text).tolist() == expected.encode_ordinary(text), repr(text)


def test_forgetting_changes_nothing(expected, monkeypatch):
    for limit in ("MAX_STATES", "MAX_PAIRS", "MAX_STRETCHES"):
        monkeypatch.setattr(bpe, limit, 5)
    encoder = bpe.Encoder(bpe.load_ranks(PATH))
    for text in made_up_texts(300):
        assert encoder.encode(text).tolist() == expected.encode_ordinary(text)


def test_known_pieces_are_not_encoded_again(monkeypatch):
    encoder, text = bpe.Encoder(bpe.load_ranks(PATH)), "if here:\n    go(there)  or stay, "
    first = encoder.encode(text).tolist()
    monkeypatch.setattr(encoder, "transducer", None)
    assert encoder.encode(text).tolist() == first


def test_characters_split_between_chunks():
    ids = bpe.encoder(PATH).encode("né 漢字 😀!")
    assert "".join(bpe.decode_stream(np.array_split(ids, len(ids)), PATH)) == "né 漢字 😀!"
    assert "".join(bpe.decode_stream([np.array([162], np.int32)], PATH)) == "�"


def test_frames_round_trip(spark):
    rows = [(1, "Der Weg, the way."), (2, None), (3, ""), (3, ""), (4, "long " * 50_000)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id long, text string, ids string")
    out = bpe.decode(bpe.encode(docs, PATH), PATH).collect()
    assert sorted((r.doc_id, r.decoded) for r in out) == sorted((i, t or "") for i, t in rows)
    assert next(r for r in out if r.doc_id == 2).ids == []


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, PATH), PATH).count() == 0
