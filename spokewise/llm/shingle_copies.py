"""Near copies by shared word shingles: fast similarity sketches, banding, and exact verification.

A sketch has a fixed number of coordinates. In each round every shingle is hashed
to one of them, and a coordinate still free takes the least hash that it gets.
After as many rounds, each further round fills one free coordinate from all
shingles, so that none stays empty. Two sketches agree in a coordinate with a
chance equal to the similarity of their shingle sets, about as closely around it
as with one hash function for each coordinate, but in far less time.

Texts whose sketches agree in all coordinates of a band are candidates. They are
brought together, and each candidate is compared on the full sets of shingles. At a
similarity of 0.85 about two links in a billion share no band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.rows import bound_batches, cut_lineage, sent_if_small, stored, text_or_empty
from spokewise.llm.word_windows import STEP, window_hashes, word_hashes
from spokewise.operators.components import connected_components

COORDINATES = 256  # a hash's first byte tells the coordinate
BANDS, BAND_WIDTH = 42, 6
FREE = np.uint64(2**64 - 1)

# Candidates up to this number (20 MB) are sent to every task, so that only their shingles are shuffled.
SENT_CANDIDATES = 500_000

# Shingles that a task compares at once. Families of candidates with more are dealt out in pairs of blocks.
BLOCK_SHINGLES = 1_000_000


def shingle_set(text: str, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; fewer words are one shingle, no words none. A-Z count as lower case."""
    hashes = word_hashes(text.encode().lower().split())
    if len(hashes) >= words:
        return np.unique(window_hashes(hashes, words))
    return window_hashes(hashes, len(hashes)) + np.uint64(len(hashes)) if len(hashes) else hashes


def _mixed(values: np.ndarray, turn: int) -> np.ndarray:
    """Another random-looking hash of each value for every ``turn``."""
    values = (values ^ np.uint64((turn + 1) * STEP % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(29))


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A row of :data:`COORDINATES` hashes for each set; sets without elements keep all of them free."""
    found = np.full((len(sets), COORDINATES), FREE)
    flat, values, owner = found.reshape(-1), np.concatenate([*sets, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * COORDINATES):
        if not len(values):
            break
        mixed = _mixed(values, turn)
        own = (mixed >> np.uint64(56)).astype(np.int64) if turn < COORDINATES else turn - COORDINATES
        at = owner * COORDINATES + own
        free = flat[at] == FREE
        np.minimum.at(flat, at[free], mixed[free])
        unfinished = (found == FREE).any(axis=1)[owner]
        values, owner = values[unfinished], owner[unfinished]
    return found


def band_keys(sketched: np.ndarray) -> np.ndarray:
    """One key for each band of each sketch."""
    bands = sketched[:, : BANDS * BAND_WIDTH].reshape(-1, BANDS, BAND_WIDTH)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(sketched), 1))
    for k in range(BAND_WIDTH):
        keys = _mixed(keys * np.uint64(STEP) + bands[:, :, k], k)
    return keys


MEASURES = "struct<set_key:long,n_shingles:long,bands:array<long>,shingles:array<long>>"


def _lists(rows: list[np.ndarray] | np.ndarray) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate([*rows, np.zeros(0, np.uint64)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def _measurer(words: int):
    @F.arrow_udf(MEASURES)
    def measure(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(t.as_py(), words) for t in texts]
        keys = pa.array((int(np.uint64(xxhash.xxh3_64_intdigest(s.tobytes())).view(np.int64)) if len(s) else None for s in sets), pa.int64())
        return pa.StructArray.from_arrays([keys, pa.array(map(len, sets), pa.int64()), _lists(band_keys(sketches(sets))), _lists(sets)], ["set_key", "n_shingles", "bands", "shingles"])

    return measure


def spanning_links(bands: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets that share a band and are similar enough; never one more than it takes to join them.

    A set that has been reached leaves its bands, so that many copies of one text
    are compared with the first one only.
    """
    _, numbered = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    sets = np.split(numbered, np.cumsum(sizes)[:-1])
    order = np.argsort(bands, axis=None, kind="stable")
    ordered = bands.reshape(-1)[order]
    runs = np.split(order // bands.shape[1], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1)
    members = {int(key): run for key, run in zip(ordered[np.cumsum([0, *map(len, runs[:-1])])], runs) if len(run) > 1}
    of = [[key for key in row if key in members] for row in bands.tolist()]
    reached, marked = np.zeros(len(sets), bool), np.zeros(int(numbered.max()) + 1, bool)
    for start in range(len(sets)):
        todo = [] if reached[start] else [start]
        reached[start] = True
        while todo:
            at = todo.pop()
            for key in of[at]:
                members[key] = members[key][~reached[members[key]]]
            near = np.unique(np.concatenate([np.zeros(0, np.int64), *(members[key] for key in of[at])]))
            near = near[100 * np.minimum(sizes[near], sizes[at]) >= percent * np.maximum(sizes[near], sizes[at])]
            if len(near):
                marked[sets[at]] = True
                shared = np.add.reduceat(marked[np.concatenate([sets[k] for k in near])].astype(np.int64), np.cumsum([0, *sizes[near[:-1]]]))
                marked[sets[at]] = False
                linked = near[100 * shared >= percent * (sizes[near] + sizes[at] - shared)]
                reached[linked] = True
                todo += linked.tolist()
                yield from ((at, int(k)) for k in linked)


def _linker(percent: int):
    def link(rows: pa.Table) -> pa.Table:
        keys = rows["set_key"].to_numpy()
        arrays = [rows[c].combine_chunks() for c in ("bands", "shingles")]
        bands, sets = (np.split(a.values.to_numpy()[a.offsets[0].as_py() : a.offsets[-1].as_py()], a.offsets.to_numpy()[1:-1] - a.offsets[0].as_py()) for a in arrays)
        found = np.array([*spanning_links(np.stack(bands), sets, percent)], np.int64).reshape(-1, 2)
        return pa.table([pa.array(keys[found[:, 0]]), pa.array(keys[found[:, 1]])], ["a", "b"])

    return link


def _families(sets: DataFrame) -> DataFrame:
    """``set_key`` and ``root`` of all sets that share bands with others, directly or over further ones."""
    keys = sets.select("set_key", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("set_key").alias("least"), F.max("set_key").alias("most")).where("least < most")
    roots = connected_components(keys.join(shared, "band").select(F.col("set_key").alias("a"), F.col("least").alias("b")))
    return roots.select(F.col("node").alias("set_key"), "root")


def _links(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the sets of ``rows`` that are similar enough, directly or over others."""
    first = cut_lineage(rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("row").alias("row"), F.first("n_shingles").alias("n_shingles")))
    one_each = rows.join(first.select("set_key", "row"), ["set_key", "row"])
    families = cut_lineage(_families(one_each).join(first, "set_key"))
    sizes = families.groupBy("root").agg(F.sum("n_shingles").alias("size"))
    tasks = (sizes.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES + 1
    # Small families share a task, a large one is dealt into blocks that are compared in pairs.
    blocks = F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int")
    home = F.when(blocks > 1, F.col("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(tasks)))
    own = F.pmod(F.xxhash64("set_key"), blocks).cast("int")
    placed = families.join(sizes, "root").select("set_key", "row", home.alias("home"), own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    sent = rows.select("set_key", "row", "bands", "shingles").join(sent_if_small(placed, SENT_CANDIDATES), ["set_key", "row"])
    cells = sent.groupBy("home", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    return cells.applyInArrow(_linker(percent), "a long, b long")


def near_copies(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two texts are linked if the shingles that both have are at least ``percent``
    percent of all that either has. ``component_id`` is the smallest doc_id
    reachable over links; ``kept`` is true where it is the row's own. Null texts and
    texts without words have no shingles and no links. Rows without doc_id link
    others but name no group; in a group of only such rows ``component_id`` is null
    and all are kept.
    """
    bound_batches(docs)
    measured = docs.select("doc_id", _measurer(words)(text_or_empty(docs["text"])).alias("m")).select("doc_id", "m.*", F.monotonically_increasing_id().alias("row"))
    rows = stored(measured)
    roots = connected_components(_links(rows, percent))
    ids = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    rooted = cut_lineage(ids.join(roots, ids["set_key"] == roots["node"], "left").select("set_key", "first_id", F.coalesce("root", "set_key").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rows.select("doc_id", "n_shingles", "set_key").join(rooted.join(smallest, "root").select("set_key", "component_id"), "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
