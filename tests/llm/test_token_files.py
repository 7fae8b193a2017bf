"""Token files against the tokenizer itself, over texts made up here."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from issuelab.llm import token_files

SIGNS = [*"aAbBéÉİıǅß’stre.,;:!?)(\"-_ \n\t 　́̇ 09½²ΣςσЖ中🙂<|>\x00\x1c\x85​", "<|endoftext|>", "<|ENDOFTEXT|>", "'s", "'RE", "Å", "Å"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_encoded_once_equal_whole_texts(tokenizer):
    draw = random.Random(5)
    texts = ["".join(draw.choices(SIGNS, k=draw.randrange(40))) for _ in range(5000)] + [None, ""]
    got = token_files.WordEncoder(tokenizer, np.dtype("<u2")).encode(pa.array(texts))
    assert [np.frombuffer(g, "<u2").tolist() for g in got] == [_ids(tokenizer, t) for t in texts]


def test_packed_numbers_come_back():
    draw = np.random.default_rng(1)
    sizes = np.array([0, 1, 2, 3, 4, 5, 0, 9, 1000, 0])
    bits = draw.integers(0, 32, sizes.sum(), dtype=np.uint64)
    numbers = (draw.integers(0, 2 ** 32, sizes.sum(), dtype=np.uint64) >> bits).astype("<u4")
    controls, data = token_files.pack(numbers, sizes)
    assert (token_files.unpack(controls, data, sizes) == numbers).all()
    assert [len(c) for c in controls.to_pylist()] == [-(-s // 4) for s in sizes]
    assert sum(len(d) for d in data.to_pylist()) == sum(max(1, -(-int(x).bit_length() // 8)) for x in numbers)


def test_files_hold_every_document_in_order(spark, tmp_path, tokenizer):
    draw = random.Random(2)
    texts = {i: " ".join("".join(draw.choices("abcde", k=4)) for _ in range(draw.randrange(60))) for i in draw.sample(range(10_000), 700)}
    texts |= {3: None, 4: "", 5: "word " * 50_000}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(4, "", "clash"), (5, "again", "clash"), (None, "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start string").repartition(6)
    folder = str(tmp_path / "tokens")
    token_files.write_tokens(docs, folder)
    got = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r["start"])
    assert sum(r["n_tokens"] for r in got[:-1]) == got[-1]["start"] and got[0]["start"] == 0
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    want = sorted((-1 if i is None else i, zlib.crc32(np.array([*_ids(tokenizer, t), 2], "<u4").tobytes())) for i, t, _ in rows)
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], zlib.crc32(r["ids"])) for r in got) == want
    numbers = spark.read.parquet(f"{folder}/vocabulary").orderBy("number").toPandas()
    assert numbers["id"].iloc[0] == _ids(tokenizer, "word")[0]  # by far the most frequent one


def test_no_documents(spark, tmp_path):
    token_files.write_tokens(spark.createDataFrame([], "doc_id bigint, text string"), str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0
