"""Packed sequences rebuild every document's ids and use few sequences."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import packing

SCHEMA = "doc_id long, text string, length string, content string"


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def check(rows, docs, folder):
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    expected = []
    for doc_id, text, *_ in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        cut = len(ids) % 2048 or 2048
        bounds = [0, *range(cut, len(ids) + 1, 2048)]
        expected += [(doc_id, i, a, b - a, crc32(np.array(ids[a:b], "<u4").tobytes()))
                     for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted((tuple(r)[:5] for r in rows), key=key) == sorted(expected, key=key)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    return len(sequences), sum(r.length for r in rows)


def test_round_trip_over_several_rounds(spark, folder, monkeypatch):
    # Invented texts of very uneven length, with repeated rows, nulls and runs of spaces.
    monkeypatch.setattr(packing, "ROUND_ITEMS", 150)
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choices(["tide", "water's", "12", "Überlauf", "\n\n", "x,"], k=rng.choice([3, 90, 700, 3000]))),
             None, "x") for i in range(400)]
    docs += [(7, docs[7][1], None, None), (None, "no id", None, None), (500, None, None, None), (501, "", None, None),
             (502, "a  b   c \n d <|endoftext|> ", None, None), (503, "w" * 30000, None, None),
             (504, "a" + " \u00a0" * 3 + " b", None, None), (505, "a\u00a0 \u00a0 b\u2003 c \n \n d\t e", None, None),
             (506, "<|endoftext|><|endoftext|> a <|endoftext|>b", None, None)]
    rows = packing.pack_documents(spark.createDataFrame(docs, SCHEMA), f"{folder}/byte_bpe_50k.tiktoken").collect()
    sequences, tokens = check(rows, docs, folder)
    assert sequences <= 1.02 * tokens / 2048 + 1


def test_empty_table(spark, folder):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), f"{folder}/byte_bpe_50k.tiktoken").count() == 0
