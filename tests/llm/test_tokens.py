"""Packing and byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import bpe, packing
from marketlake.llm.queries import tokenizer_definition
from marketlake.sources.tables import read_table

# Made-up texts with what tokenizers treat specially.
ODD_TEXTS = [
    None, "", " ", "\n\n  \t x", "Hello, world's  END  ", "a<|endoftext|>b <|startoftext|> <|endoftext|>", "x" * 5000, "ab" * 300 + " cd",
    "ΟΔΥΣΣΕΥΣ ΣΑΣ", "İstanbul ǅ ẞ", "é é Å", "日本語 テキスト 한국어", "🙂🙂👩‍👩‍👧 ok", "1234 ½ ٣٤ ²", "  x​y\x85z\x1c\x1fq", "#$%&*()!!!", "\x00\x01 ﻿",
    "it's we'LL they've I'M 'tis", "\r\n\r\n" * 50,
]


def library(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_bpe_ids_and_decoded_text(spark, small):
    definition, tokenizer = tokenizer_definition("word_bpe_49k.json"), library("word_bpe_49k.json")
    texts = ODD_TEXTS + [r.text for r in read_table(spark, small, "documents").limit(150).collect()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = docs.select("doc_id", bpe.encode(F.col("text"), definition).alias("ids"))
    for row in encoded.select("*", bpe.decode(F.col("ids"), definition).alias("decoded")).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, repr(texts[row.doc_id])[:80]
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    both = docs.select("doc_id", bpe.round_trip(F.col("text"), definition).alias("both")).select("doc_id", "both.*")
    assert both.exceptAll(encoded.select("*", bpe.decode(F.col("ids"), definition).alias("decoded"))).count() == 0


def test_long_words_merge_like_short_ones():
    encoder = bpe.load_encoder(tokenizer_definition("word_bpe_49k.json"))
    for word in ("internationalisation", "aaaaaaaabbbbbbbb", "ththththththe", "x"):
        parts = [encoder.inner[b] for b in word.encode()[:-1]] + [encoder.last[ord(word[-1])]]
        assert encoder._merge_short(list(parts)) == encoder._merge_long(list(parts))


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packed_pieces(spark, small, capacity):
    tokenizer = library("byte_bpe_50k.json")
    texts = ODD_TEXTS + [r.text for r in read_table(spark, small, "documents").limit(300).collect()]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, piece long").repartition(5)
    definition = tokenizer_definition("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, definition, capacity=capacity, group_pieces=40).collect()
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    assert len(pieces) == len(texts)
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for number, row in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (row.piece, row.start) == (number, at), repr(text)[:80]
            assert row.ids_crc32 == zlib.crc32(ids[at : at + row.length].tobytes())
            assert number == 0 or row.length == capacity
            at += row.length
        assert at == len(ids)
        assert len(pieces[i]) == -(-len(ids) // capacity)
    for members in sequences.values():
        at = 0
        for row in sorted(members, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= capacity
    fewest = sum(r.length for r in rows) / capacity
    assert len(sequences) < 1.03 * fewest + 5


def test_every_character_has_the_library_ids():
    encoder, tokenizer = bpe.load_encoder(tokenizer_definition("word_bpe_49k.json")), library("word_bpe_49k.json")
    for form in ("a{}b", "A {}\u0301 1{}"):
        texts = [form.replace("{}", chr(code)) for code in range(0x80, 0x32000) if not 0xD800 <= code < 0xE000]
        wanted = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        assert [t for t, e in zip(texts, wanted) if np.frombuffer(encoder.encode(t), "<u4").tolist() != e.ids] == []


@pytest.mark.parametrize(
    "text",
    ["a" + " " * 2_000_000 + "x", "\n" * 2_000_000, "it's" + "\t" * 1_200_000 + "\u3000<|endoftext|>b" + " " * 600_000 + "\n. end", "\r\n" * 400_000 + " 1"],
    ids=["blanks", "line breaks", "tabs before a special token", "before a number"],
)
def test_endless_white_space(text):
    ids = library("byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert packing.load_encoding(tokenizer_definition("byte_bpe_50k.json")).encode(text).tolist() == ids


def test_exact_document_ids_and_whole_sequences(spark, monkeypatch):
    tokenizer = library("byte_bpe_50k.json")
    texts = {2**60 + 1: "one two " * 30, 2**60 + 3: None, None: "three", 5: "a" + " " * 1_100_000 + "b", 6: "four"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(2)
    monkeypatch.setattr(packing, "HELD_IDS", 50)
    rows = packing.pack_documents(docs, tokenizer_definition("byte_bpe_50k.json"), capacity=64, group_pieces=2, with_ids=True).collect()
    assert {r.doc_id for r in rows} == set(texts)
    sequences = {}
    for row in sorted(rows, key=lambda r: r.offset):
        assert row.offset == len(sequences.get(row.sequence_id, b"")) // 4 and zlib.crc32(row.ids) == row.ids_crc32
        sequences[row.sequence_id] = sequences.get(row.sequence_id, b"") + row.ids
    for doc_id, text in texts.items():
        whole = b"".join(
            sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]
            for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        )
        assert np.frombuffer(whole, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_encoding_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(bpe.round_trip(F.col("text"), tokenizer_definition("word_bpe_49k.json"))).count() == 0


def test_packing_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, tokenizer_definition("byte_bpe_50k.json")).count() == 0


def test_best_fit_takes_the_fullest_bin_with_room():
    bins, offsets = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]
