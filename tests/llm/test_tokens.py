"""Token files and counts against the tokenizers' own output."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hourlens.llm.token_counts import TokenCounter, document_token_counts, n_tokens
from hourlens.llm.token_files import (TokenEncoder, TokenFile, document_tokens, pack, read_tokens,
                                      unpack, write_tokens)
from hourlens.session import work_dir


def tokenizer_file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/{name}"


def odd_texts() -> list[str]:
    pick = random.Random(1)
    signs = ["a", "B", "é", "É", "é", "́", "ß", "İ", "Σ", "'s", "'", ",", ".", "!", "9", "漢",
             "🙂", " ", "  ", "\n", "\t", "\v", "\f", "\r", "\x1c", "\x85", " ", " ", "$", "_",
             "<|endoftext|>", "<|ENDOFTEXT|>", "</s>", "the", "▁", "\x00", "​", "ﬁ"]
    return ["", " ", "word", *("".join(pick.choices(signs, k=pick.randrange(1, 40))) for _ in range(3000))]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_library(name):
    with open(tokenizer_file(name), encoding="utf-8") as file:
        definition = file.read()
    encoder, plain = TokenEncoder(definition), Tokenizer.from_str(definition)
    assert encoder.by_word == (name == "word_bpe_49k.json")
    texts = odd_texts()
    for text, ids in zip(texts, encoder.encode(texts, 2), strict=True):
        assert ids.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2], repr(text)


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 5000).astype(np.uint32)
    data = pack(ids, bits)
    assert len(data) == -(-5000 * bits // 8)
    assert (unpack(data, bits, 5000) == ids).all()


def test_corpus_files_equal_the_library(spark, tables_dir):
    plain = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = {r["doc_id"]: r["text"] for r in
             spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    rows = sorted(document_tokens(spark, tables_dir).collect())
    assert [r["doc_id"] for r in rows] == sorted(texts)
    start = 0
    for row in rows:
        ids = [*plain.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_files_of_odd_documents(spark, odd_documents, no_documents):
    path = tokenizer_file("word_bpe_49k.json")
    manifest = write_tokens(odd_documents, work_dir(spark, "tokens-test"), path)
    rows = read_tokens(manifest).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, None, 1, 1, 1, 2, 3, 4, 5, 6]
    last = np.frombuffer(rows[-1]["tokens"], "<u4")
    file = TokenFile(manifest.orderBy("start").collect()[-1]["file"])
    end = int(file.starts[-1])
    assert (file.tokens(end - 5000, end - 1000) == last[-5000:-1000]).all()
    assert read_tokens(write_tokens(no_documents, work_dir(spark, "tokens-test"), path)).count() == 0


def test_spliced_counts_equal_whole_encodings():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        definition = file.read()
    plain = SentencePieceProcessor(model_proto=definition)
    short = TokenCounter(definition, chunk=50, overlap=4)
    assert short.splices
    texts = odd_texts()
    texts += [" ".join(texts[i:i + 40]) for i in range(0, 3000, 40)]
    texts += ["nospaceatall" * 50, "a b " * 400, " " * 500, "x" * 60 + " y" + " " * 60 + "z 漢字🙂" * 30]
    assert short(texts) == [len(plain.encode(t)) for t in texts]


def test_counts_of_the_corpus(spark, tables_dir, odd_documents, no_documents):
    path = tokenizer_file("piece_bpe_32k.model")
    plain = SentencePieceProcessor(model_file=path)
    texts = {r["doc_id"]: r["text"] or "" for r in
             spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    rows = document_token_counts(spark, tables_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n = len(plain.encode(texts[row["doc_id"]]))
        assert tuple(row)[1:] == (len(texts[row["doc_id"]].encode()), n, n > 4096)
    assert odd_documents.select(n_tokens(odd_documents["text"], path)).count() == odd_documents.count()
    assert no_documents.select(n_tokens(no_documents["text"], path)).count() == 0
