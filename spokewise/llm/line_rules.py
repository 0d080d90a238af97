"""Quality rules from counts within each text and from lines that many documents of a host share.

Lines are normalised and hashed, and for each line the distinct documents of the
same host (``source``) are counted. Lines above the limit are boilerplate and are
removed. Documents that fail the basic rules, or of which too little is left,
are rejected.

Near copies of a document count as one document, so that a good text is not
rejected for having been copied. They are told by the groups of :mod:`simhash`.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.rows import bound_batches, cut_lineage, packed, text_or_empty, with_text
from spokewise.llm.simhash import group_near_copies, simhash
from spokewise.llm.word_windows import covered, window_hashes, word_hashes

SYMBOLS = re.compile(r"[#*$%&|<>]")
WHITE_SPACE = " \t\n\v\f\r"
REPEAT_WINDOW = 8
SAME_DIGIT = bytes.maketrans(b"123456789", b"000000000")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def line_hash(line: bytes) -> int:
    """Hash of a lower-case line with white space evened out; zero for a line without words."""
    words = line.split()
    return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(words))).view(np.int64)) if words else 0


def normalised_lines(text: str) -> list[bytes]:
    """Lines in lower case with every digit as 0, in the order of the text's own lines."""
    return text.lower().encode().translate(SAME_DIGIT).split(b"\n")


def count_text(text: str) -> tuple[int, ...]:
    """The five counts of :data:`COUNTS`."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    windows = window_hashes(word_hashes(words), REPEAT_WINDOW)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    repeated = int(covered(np.flatnonzero(np.isin(windows, twice)), REPEAT_WINDOW, len(words)).sum()) if len(twice) else 0
    word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    return len(words), word_chars, len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated


MEASURES = f"struct<{', '.join(f'{c}: long' for c in COUNTS)}, lines: array<long>, line_words: array<int>, line_times: array<int>, fp: long>"


def measure(texts: pa.Array) -> pa.Array:
    """The counts of each text, its distinct lines' hashes, word numbers and times, and its fingerprint."""
    counts, hashes, sizes, times, fingerprints = [], [], [], [], []
    for value in texts:
        text = value.as_py()
        counts.append(count_text(text))
        lines = [line for line in normalised_lines(text) if line.strip()]
        own, own_sizes = [line_hash(line) for line in lines], [len(line.split()) for line in lines]
        fingerprints.append(simhash(text))
        words, seen = dict(zip(own, own_sizes)), Counter(own)
        hashes.append(list(words))
        sizes.append(list(words.values()))
        times.append([seen[line] for line in words])
    columns = [pa.array((row[k] for row in counts), pa.int64()) for k in range(len(COUNTS))]
    columns += [pa.array(hashes, pa.list_(pa.int64())), *(pa.array(n, pa.list_(pa.int32())) for n in (sizes, times))]
    return pa.StructArray.from_arrays([*columns, pa.array(fingerprints, pa.int64())], [*COUNTS, "lines", "line_words", "line_times", "fp"])


def judge_documents(
    docs: DataFrame,
    min_documents: int = 10,
    max_share: float = 0.01,
    long_line: int = 8,
    min_left: float = 0.3,
    min_words: int = 20,
    max_repeated: float = 0.3,
) -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    A line is common if more than ``min_documents`` documents of its host have it,
    near copies of one document counted once. Lines of fewer than ``long_line``
    words also recur by chance, so more than ``max_share`` of the host's documents
    must have them.

    A document is kept if it passes the basic rules (at least ``min_words`` words,
    at most ``max_repeated`` of them in repeated windows) and at least ``min_left``
    of its words stand in other lines. Null texts are empty and fail; a null source
    is a host of its own. The columns are doc_id, host, text_key, the counts,
    base_failed, common_lines and kept.
    """
    bound_batches(docs)
    text = text_or_empty(docs["text"])
    measured = cut_lineage(
        docs.select("doc_id", F.xxhash64(docs["source"]).alias("host"), F.md5(text).alias("text_key"), F.arrow_udf(measure, MEASURES)(text).alias("m")).select(
            "doc_id", "host", "text_key", "m.*"
        )
    )
    groups = group_near_copies(measured.select("doc_id", "fp")).select("fp", "root")
    texts = cut_lineage(measured.dropDuplicates(["host", "text_key"]).join(groups, "fp").select("host", "text_key", "root", F.arrays_zip("lines", "line_words", "line_times").alias("lines")))
    lines = texts.select("host", "text_key", "root", F.inline("lines")).withColumnsRenamed({"lines": "line", "line_words": "words", "line_times": "times"})
    hosts = texts.groupBy("host").agg(F.count_distinct("root").alias("documents"))
    common = (
        lines.groupBy("host", "line")
        .agg(F.count_distinct("root").alias("having"), F.first("words").alias("words"))
        .filter(F.col("having") > min_documents)
        .join(hosts, "host")
        .filter((F.col("words") >= long_line) | (F.col("having") > max_share * F.col("documents")))
        .select("host", "line")
    )
    removed = lines.join(common, ["host", "line"]).groupBy("host", "text_key").agg(F.sum(F.col("words") * F.col("times")).alias("removed"), F.collect_set("line").alias("common_lines"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return (
        measured.join(removed, ["host", "text_key"], "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= min_left * F.col("n_words")))
        .select("doc_id", "host", "text_key", *COUNTS, "base_failed", "common_lines", "kept")
    )


def without_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without the lines whose hashes are in ``removed``."""
    out = []
    for value, hashes in zip(texts, removed):
        text, drop = value.as_py(), set(hashes.as_py() or ())
        if drop:
            text = "\n".join(own for own, line in zip(text.split("\n"), normalised_lines(text)) if line_hash(line) not in drop)
        out.append(text)
    return pa.array(out, pa.string())


def keep_good_documents(docs: DataFrame, **limits: float) -> DataFrame:
    """The kept rows of ``docs``, all columns, their common lines removed from ``text``."""
    bound_batches(docs)
    verdicts = judge_documents(docs, **limits).filter("kept").select("host", "text_key", "common_lines").dropDuplicates(["host", "text_key"])
    rows = packed(docs, host=F.xxhash64(docs["source"]), text_key=F.md5(text_or_empty(docs["text"])))
    kept = rows.join(verdicts, ["host", "text_key"])
    has_common = F.size(F.coalesce("common_lines", F.array())) > 0
    cleaned = F.when(has_common, F.arrow_udf(without_lines, "string")(F.col("row.text"), F.col("common_lines"))).otherwise(F.col("row.text"))
    return with_text(kept, docs, cleaned)
