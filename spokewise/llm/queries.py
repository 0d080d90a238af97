"""Each operator applied to the whole tables of a folder, with its digest columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import bpe_codec, collocations as phrases, license_scan as licenses, line_rules, mixing, personal_data, repeated_passages as passages, shingle_copies, simhash, sketches, source_divergence as divergence, token_counts, toxicity
from spokewise.llm.rows import read_documents, text_or_empty

BYTE_BPE = "byte_bpe_50k.json"


def vocabulary_path(name: str = BYTE_BPE) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token number and digests of the ids and of the decoded text for every document."""
    coded = bpe_codec.round_trip(read_documents(spark, folder), vocabulary_path())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe_codec.joined_ids("ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    found = simhash.near_copies(read_documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether they exceed 512 tokens."""
    return token_counts.token_counts(read_documents(spark, folder), vocabulary_path())


MIX_WEIGHTS = (5, 2, 1)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, and its source's target."""
    rows = mixing.allot(read_documents(spark, folder), weigh=mixing.cycled_weights(MIX_WEIGHTS))
    taken = (F.col("size") * F.size("in_shards")).alias("taken")
    return rows.select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", taken)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = line_rules.judge_documents(read_documents(spark, folder))
    return judged.select("doc_id", *line_rules.COUNTS, "base_failed", "kept")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Number of identifiers by kind and all personal-data spans of every document."""
    found = personal_data.find_personal_data(read_documents(spark, folder))
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.KINDS))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the fifth of the documents that is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out)
    scored = toxicity.score_toxicity(read_documents(spark, folder), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat an earlier passage of 20 words, and a digest of the others."""
    found = passages.remove_repeats(read_documents(spark, folder), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Sketches of every document and of an edited copy that ends with the beginning of the next document."""
    docs = read_documents(spark, folder).select("doc_id", text_or_empty().alias("text"))
    rows = sketches.with_next(docs, "doc_id", ["text"])
    n_chars = F.char_length("text")
    changed = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - changed), F.substring("next_text", F.lit(1), changed))
    both = rows.select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "text", "next_text")
    sketched = both.select("doc_id", "n_chars", "edited", *[sketches.sketch(F.col(text)).alias(name) for text, name in (("text", "sketch"), ("edited", "edited_sketch"), ("next_text", "next_sketch"))])
    return sketched.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        sketches.as_string(F.col("sketch")).alias("fingerprint"),
        sketches.as_string(F.col("edited_sketch")).alias("edited_fingerprint"),
        sketches.containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        sketches.containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = licenses.scan_licenses(read_documents(spark, folder))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source differs from the others of its language, and by which terms."""
    return divergence.source_divergence(read_documents(spark, folder), min_documents=10, top_terms=10)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_documents(spark, folder), min_count=30, top=2000)


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles and near-copy group of every document, at a similarity of 85 percent."""
    return shingle_copies.near_copies(read_documents(spark, folder), percent=85)
