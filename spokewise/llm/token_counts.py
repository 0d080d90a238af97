"""Token counts by the whole-token shortcut.

Which vocabulary strings encode on their own as one token is proven once, when
the vocabulary is loaded. Pre-tokens among them count as one; only the others
run through the merge rules.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.byte_bpe import ByteBpe, Memo, load
from spokewise.llm.rows import bound_batches, text_or_empty


def piece_counts(bpe: ByteBpe) -> Memo:
    """Tokens by pre-token; whole tokens are answered without merging."""
    if not hasattr(bpe, "counts"):
        bpe.counts = Memo(lambda piece: 1 if piece in bpe.whole else len(bpe.encode_fragment(piece.encode())))
    return bpe.counts


def count_tokens(bpe: ByteBpe, text: str) -> int:
    counts = piece_counts(bpe).__getitem__
    return sum(1 if k % 2 else sum(map(counts, bpe.pieces(section))) for k, section in enumerate(bpe.sections(text)) if section)


def token_counts(docs: DataFrame, vocabulary_file: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and whether they exceed ``limit``.

    Null and empty texts count zero; repeated rows stay repeated.
    """
    bound_batches(docs)
    spec = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_text())  # a file of fixed size

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        bpe = load(spec.value)
        return pa.array((count_tokens(bpe, t.as_py()) for t in texts), pa.int64())

    text = text_or_empty()
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
