"""BPE coding and token counts against the tokenizers library."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from spokewise.llm.bpe_codec import decode_documents, encode_documents
from spokewise.llm.byte_bpe import load
from spokewise.llm.token_counts import token_counts

from .documents import empty_documents, odd_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def test_ids_and_decoded_texts_equal_the_library(spark, library):
    docs = odd_documents(spark)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = decode_documents(encode_documents(docs, VOCABULARY), VOCABULARY).collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False) == texts[row["doc_id"]]


def test_counts_equal_the_library(spark, library):
    docs = odd_documents(spark)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in token_counts(docs, VOCABULARY, limit=10).collect():
        text = texts[row["doc_id"]]
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 10)


def test_fragments_join_to_the_piece_and_merge_alone():
    bpe = load(open(VOCABULARY).read())
    for piece in ["hello", "qxzvkj", "überßqx", "日本語"]:
        fragments = bpe.fragments(piece.encode())
        assert b"".join(fragments) == piece.encode()
        assert bpe.merge(piece.encode()) == [i for f in fragments for i in bpe.merge(f)] == bpe.encode_piece(piece)


def test_no_rows(spark):
    assert encode_documents(empty_documents(spark), VOCABULARY).count() == 0
    assert token_counts(empty_documents(spark), VOCABULARY).count() == 0
