"""BPE encoding and decoding of whole texts by forced-boundary splitting.

Byte pairs that no vocabulary token contains can never merge. Each pre-token is
cut there, the fragments are encoded independently, and their ids are joined.
The ids equal those of the ``tokenizers`` library without added special tokens.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.byte_bpe import ByteBpe, load
from spokewise.llm.rows import bound_batches, text_or_empty


def encode_text(bpe: ByteBpe, text: str) -> bytes:
    """The text's token ids as 32-bit integers, one after the other."""
    found = []
    for k, section in enumerate(bpe.sections(text)):
        if k % 2:
            found.append(array("i", [bpe.added[section]]).tobytes())
        elif section:
            found += map(bpe.packed_ids.__getitem__, bpe.pieces(section))
    return b"".join(found)


def decode_ids(bpe: ByteBpe, ids: Sequence[int]) -> str:
    return b"".join(map(bpe.token_bytes.__getitem__, ids)).decode(errors="replace")


def _encoded(bpe: ByteBpe, texts: pa.Array) -> pa.ListArray:
    packed = [encode_text(bpe, text.as_py()) for text in texts]
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _decoded(bpe: ByteBpe, ids: pa.ListArray) -> pa.Array:
    flat, ends = ids.values.to_numpy().tolist(), ids.offsets.to_pylist()  # a null list has no values
    return pa.array((decode_ids(bpe, flat[a:b]) for a, b in zip(ends, ends[1:])), pa.string())


def _vocabulary(df: DataFrame, vocabulary_file: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_text())  # a file of fixed size


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every row; null and empty texts have none, repeated rows stay repeated."""
    bound_batches(docs)
    spec = _vocabulary(docs, vocabulary_file)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(load(spec.value), texts)

    return docs.select("doc_id", encode(text_or_empty(docs["text"])).alias("ids"))


def decode_documents(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """The rows of :func:`encode_documents` with the ``decoded`` text beside the ids; null ids give the empty text.

    Bytes that are not valid UTF-8 become replacement characters.
    """
    bound_batches(encoded)
    spec = _vocabulary(encoded, vocabulary_file)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _decoded(load(spec.value), ids)

    return encoded.select("doc_id", "ids", decode("ids").alias("decoded"))


def round_trip(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the text ``decoded`` from them for every row, each text encoded once."""
    bound_batches(docs)
    spec = _vocabulary(docs, vocabulary_file)

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        bpe = load(spec.value)
        ids = _encoded(bpe, texts)
        return pa.StructArray.from_arrays([ids, _decoded(bpe, ids)], ["ids", "decoded"])

    return docs.select("doc_id", both(text_or_empty(docs["text"])).alias("coded")).select("doc_id", "coded.*")


def joined_ids(ids: str) -> Column:
    """Decimal ids of the array column ``ids`` joined by commas."""
    return F.array_join(F.col(ids).cast("array<string>"), ",")
