"""Removal of passages that repeat across and within documents, by level-wise doubling.

Only windows that repeat at one length can repeat at twice that length. So short
windows are compared first, and just the ones found again are extended to double
the length, up to the length that counts. To compare few short windows, each full
window is stood for by the least of its short windows' hashes, which equal windows
share.

Documents are dealt into shards. A shard sends each hash once, packed into one
block for every range of hash values; blocks of a range meet in one task, which
tells each shard which of its hashes others have too.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.rows import text_or_empty
from spokewise.llm.word_windows import covered, doubled, window_hashes, word_hashes

SHARD_CHARS = 8_000_000
RANGE_CHARS = 64_000_000  # their short windows' hashes take some 20 MB
LEAST_LENGTH = 5

BLOCKS = "shard long, level int, part int, hashes binary, ids binary"
FOUND = "shard long, level int, part int, elsewhere binary"


def lengths(window: int) -> list[int]:
    """Window lengths from the shortest to ``window``, each twice the one before."""
    found = [window]
    while found[0] % 2 == 0 and found[0] // 2 >= LEAST_LENGTH:
        found.insert(0, found[0] // 2)
    return found


def first_least(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the place of its least one, the first if several are."""
    places, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        span += step
    return places


class Shard:
    """The documents of one shard in order, as one run of words."""

    def __init__(self, table: pa.Table, window: int):
        columns = (table[c].to_pylist() for c in ("doc_id", "place", "text"))
        self.rows = sorted((i is not None, place, text) for i, place, text in zip(*columns))
        self.words = [row[2].encode().split() for row in self.rows]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.window = window
        self.hashes = word_hashes([w for words in self.words for w in words])
        left = np.repeat(self.sizes.cumsum(), self.sizes) - np.arange(len(self.hashes))  # words up to the document's end
        self.alive = left[: max(len(self.hashes) - window + 1, 0)] >= window
        # Rows without an id come before all others.
        self.ids = np.repeat(np.array([i if has else np.iinfo(np.int64).min for has, i, _ in self.rows], np.int64), self.sizes)

    def levels(self):
        """Hashes of all windows, length by length."""
        hashes, before = None, 0
        for length in lengths(self.window):
            hashes = window_hashes(self.hashes, length) if hashes is None else doubled(hashes, before)
            before = length
            yield length, hashes

    def candidates(self, length: int, hashes: np.ndarray):
        """Distinct hashes that stand for the windows still alive, with their first place, number and whose window is whose."""
        starts = np.flatnonzero(self.alive)
        places = first_least(hashes, self.window - length + 1)[starts]
        distinct = np.unique(places)
        values, first, of_place, n = np.unique(hashes[distinct], return_index=True, return_inverse=True, return_counts=True)
        return starts, values, distinct[first], n, of_place[np.searchsorted(distinct, places)]


def _found_elsewhere(found: pa.Table, level: int) -> np.ndarray:
    """One flag for each distinct hash that the shard has sent at a level."""
    rows = sorted((r["part"], r["elsewhere"]) for r in found.to_pylist() if r["level"] == level)
    flags = [np.frombuffer(flags, bool) for _, flags in rows]
    return np.concatenate(flags) if flags else np.zeros(0, bool)


def _follow(shard: Shard, found: pa.Table, upto: int) -> tuple[int, np.ndarray] | None:
    """Narrows ``shard.alive`` by what was found at the levels before ``upto``, and returns that level."""
    for level, (length, hashes) in enumerate(shard.levels()):
        if level == upto:
            return length, hashes
        starts, _, _, n, which = shard.candidates(length, hashes)
        shard.alive[starts] = (_found_elsewhere(found, level) | (n > 1))[which]
    return None


def _blocks(key: int, table: pa.Table, found: pa.Table, level: int, window: int, parts: int) -> pa.Table:
    shard = Shard(table, window)
    length, hashes = _follow(shard, found, level)
    _, values, first, _, _ = shard.candidates(length, hashes)
    ids = shard.ids[first]
    ends = np.searchsorted(values, np.array([(k << 64) // parts for k in range(1, parts)], np.uint64))
    rows = [(key, level, k, v.tobytes(), i.tobytes()) for k, (v, i) in enumerate(zip(np.split(values, ends), np.split(ids, ends))) if len(v)]
    kinds = pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()
    return pa.table([pa.array([r[c] for r in rows], kind) for c, kind in enumerate(kinds)], ["shard", "level", "part", "hashes", "ids"])


def _compare(table: pa.Table, last: bool) -> pa.Table:
    """For each shard's hashes of one range: whether another shard has them, at the last level in an earlier document."""
    blocks = sorted(table.to_pylist(), key=lambda r: r["shard"])
    sizes = [len(r["hashes"]) // 8 for r in blocks]
    values = np.concatenate([np.frombuffer(r["hashes"], np.uint64) for r in blocks])
    ids = np.concatenate([np.frombuffer(r["ids"], np.int64) for r in blocks])
    order = np.lexsort((ids, values))  # stable, so equal ids stay in shard order
    same = values[order][1:] == values[order][:-1]
    after = np.concatenate([[False], same])
    flags = np.empty(len(values), bool)
    flags[order] = after if last else after | np.concatenate([same, [False]])
    parts = [f.tobytes() for f in np.split(flags, np.cumsum(sizes)[:-1])]
    return table.select([]).from_arrays(
        [pa.array([r["shard"] for r in blocks], pa.int64()), pa.array([r["level"] for r in blocks], pa.int32()), pa.array([r["part"] for r in blocks], pa.int32()), pa.array(parts, pa.binary())],
        ["shard", "level", "part", "elsewhere"],
    )


def _kept(table: pa.Table, found: pa.Table, window: int) -> pa.Table:
    """Every document without the words that lie in a window seen earlier."""
    shard = Shard(table, window)
    level = len(lengths(window)) - 1
    length, hashes = _follow(shard, found, level)
    starts, _, first, _, which = shard.candidates(length, hashes)
    again = _found_elsewhere(found, level)[which] | (starts != first[which])
    gone = np.split(covered(starts[again], window, len(shard.hashes)), shard.sizes.cumsum()[:-1])
    kept = [b" ".join(compress(words, ~g)).decode() for words, g in zip(shard.words, gone)]
    ids = [i if has else None for has, i, _ in shard.rows]
    return pa.table(
        [pa.array(ids, pa.int64()), pa.array(shard.sizes), pa.array([int(g.sum()) for g in gone], pa.int64()), pa.array(kept, pa.string())],
        ["doc_id", "n_words", "n_removed", "kept"],
    )


def _sender(level: int, window: int, parts: int):
    return lambda key, table, found: _blocks(key[0].as_py(), table, found, level, window, parts)


def _comparer(last: bool):
    return lambda table: _compare(table, last)


def dealt(docs: DataFrame) -> tuple[DataFrame, int]:
    """``shard``, ``doc_id``, ``place`` (in the order of the documents) and ``text`` of every row, and the number of hash ranges."""
    chars = docs.agg(F.sum(F.char_length("text"))).first()[0] or 0
    shards, ranges = chars // SHARD_CHARS + 1, chars // RANGE_CHARS + 1
    text, doc_id = text_or_empty(docs["text"]), docs["doc_id"].cast("long")
    # Rows without an id are dealt by ranges of their place, so shards follow each other in its order.
    place = F.when(doc_id.isNotNull(), doc_id).otherwise(F.shiftrightunsigned(F.xxhash64(text), 1))
    by_range = F.least(F.floor(place * F.lit(shards / 2**63)), F.lit(shards - 1))
    shard = F.when(doc_id.isNotNull(), F.pmod(F.xxhash64(doc_id), F.lit(shards))).otherwise(by_range)
    return docs.select(shard.alias("shard"), doc_id.alias("doc_id"), place.alias("place"), text.alias("text")), ranges


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words of every row.

    A word goes if it lies in a window of ``window`` words that also starts
    earlier: in a smaller doc_id, or before in the same document. Kept words are
    joined by one space. Null texts have no words. Rows without doc_id come
    first, in the order of their texts' hashes; rows with equal ids are ordered
    by text.
    """
    shared, ranges = dealt(docs)
    found = docs.sparkSession.createDataFrame([], FOUND)
    by_shard = lambda found: shared.groupBy("shard").cogroup(found.groupBy("shard"))
    steps = lengths(window)
    for level in range(len(steps)):
        blocks = by_shard(found).applyInArrow(_sender(level, window, ranges), BLOCKS)
        found = found.union(blocks.groupBy("part").applyInArrow(_comparer(level == len(steps) - 1), FOUND))

    def finish(table, found):
        return _kept(table, found, window)

    return by_shard(found).applyInArrow(finish, "doc_id long, n_words long, n_removed long, kept string")
