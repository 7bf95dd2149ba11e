"""SentencePiece encoding compared with the sentencepiece library."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from tidelake.llm.pieces import encode_documents, piece_model

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD_TEXTS = [
    None, "", " ", "  a  b ", "a\x00b", "▁x ▁", "\n\n\t\r\n", "é ü 漢字 \U0001f600", "<s> <0x0A> </s> <unk>", "². ².. ½",
    " " * 70_001, "x" * 70_001, "ab" * 9_000, " " * 33 + "a", "word " * 3_000, "tion" * 2_000 + "!",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def random_texts(seed, count):
    rng, pieces = random.Random(seed), list(piece_model(PATH).ids)
    for k in range(count):
        yield [
            lambda: "".join(rng.choice(" ab▁\n1e") for _ in range(rng.randrange(40))),
            lambda: "".join(rng.choice(pieces) for _ in range(rng.randrange(12))).replace("▁", " "),
            lambda: "".join(chr(rng.randrange(0x3000)) for _ in range(rng.randrange(20))),
            lambda: "".join(rng.choice("theinr sao") for _ in range(rng.randrange(60))),
        ][k % 4]()


def test_ids_and_texts_equal_those_of_the_library(library):
    model = piece_model(PATH)
    for text in [*(t or "" for t in ODD_TEXTS), *random_texts(5, 4000)]:
        want = library.encode(text)
        assert model.encode(text).tolist() == want
        assert model.decode(np.array(want, np.int32)) == library.decode(want)


def test_any_ids_are_decoded_as_by_the_library(library):
    model, rng = piece_model(PATH), random.Random(6)
    for _ in range(4000):  # many single bytes, most of which form no character
        ids = [rng.choice([rng.randrange(32000), rng.randrange(300)]) for _ in range(rng.randrange(9))]
        assert model.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_every_row_is_encoded(spark, library):
    rows = [(i, t, "clash") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "clash"), (3, ODD_TEXTS[3], "clash")]
    got = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string")).collect()
    want = [(i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t, _ in rows]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
