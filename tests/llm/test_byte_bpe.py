"""Byte-level encoding against the tokenizer library that the rank files are made for."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken

from conftest import data_root
from orderpulse.llm import byte_bpe as B
from orderpulse.llm.tables import corpus_table, tokenizer_file

FILES = ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]

# Made-up texts with blanks, control signs, contractions, several scripts, signs outside the BMP and long pieces.
TEXTS = [
    None, "", " ", "  \n\n x", "a\x1cb \x1d\x1e c\x85d  e", "It's we'll they'RE 'sx ''ll", "tab\tand\x0bline\x0c \r\n",
    "Größe élève naïve œuvre", "日本語のテキスト と 한국어", "🙂🙃 👩‍👩‍👧 ok", "x²½٣४", "<|endoftext|>", "0123456789" * 30,
    "a" * 3000, "ab" * 2500 + "ba" * 700, " " * 5000 + "end", "the" * 1500, "=" * 2100, "́á",
]


def reference(name):
    with open(tokenizer_file(name), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=B.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("name", FILES)
def test_equals_the_library(name):
    rng = random.Random(1)
    letters = "aeiounrstlhd " + "AZ09'.,é\n"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 400))) for _ in range(500)]
    texts += ["".join(rng.choices("etaoins", k=2500)) for _ in range(5)]
    encoder, library = B.ByteEncoder(tokenizer_file(name)), reference(name)
    ids, ends = encoder.encode(texts)
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [library.encode_ordinary(t or "") for t in texts]
    assert encoder.decode(ids, ends).to_pylist() == [(t or "").encode() for t in texts]


def test_merging_long_pieces_equals_merging_rows():
    encoder = B.ByteEncoder(tokenizer_file(FILES[0]))
    rng = random.Random(2)
    for _ in range(50):
        data = "".join(rng.choices("aeinrst", k=300)).encode()
        symbols = encoder.of_byte[list(data)]
        assert encoder.pairs.merge_long(symbols.copy()).tolist() == [s for s in encoder.pairs.merge(symbols[None])[0] if s >= 0]


def test_digests_of_documents(spark):
    docs = corpus_table(spark, f"{data_root()}/odd", "documents")
    library = reference(FILES[0])
    got = sorted(map(tuple, B.token_digests(B.encode_texts(docs)).collect()), key=repr)
    expected = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = library.encode_ordinary(text or "")
        digests = (hashlib.sha256(x).hexdigest() for x in (",".join(map(str, ids)).encode(), library.decode_bytes(ids)))
        expected.append((doc_id, len(ids), *digests))
    assert got == sorted(expected, key=repr)


def test_clashing_names_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([("k", "the", 1), ("k", "the", 2), (None, None, 3)], "doc_id string, text string, ids int")
    assert sorted(len(r.ids) for r in B.encode_texts(docs).collect()) == [0, 1, 1]
    assert B.encode_texts(docs.limit(0)).count() == 0
