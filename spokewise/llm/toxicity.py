"""Toxicity scores by weak supervision.

Many voters each look for some words or word patterns: general insults, and
patterns found more often in documents labelled toxic. A generative label model
learns from all documents, without labels, how accurate each voter is and which
voters agree more than their accuracy explains. Its posterior for each vote
pattern then labels a sample on which a linear classifier over all patterns is
trained.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.rows import bound_batches, cut_lineage, text_or_empty

# General insults by kind: called names, qualities denied, people called waste.
LEXICONS = (
    ("idiot", "moron", "loser", "clown", "fool", "imbecile"),
    ("stupid", "dumb", "worthless", "pathetic", "disgusting", "useless"),
    ("scum", "trash", "garbage", "vermin", "filth"),
)
WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)  # a word's first letters, marked by a star, are a pattern too
LEARNED_VOTERS = 6


def patterns(text: str) -> set[str]:
    """Distinct lower-case words and word beginnings of a text."""
    words = set(WORD.findall(text.lower()))
    return words | {f"{w[:n]}*" for n in PREFIXES for w in words if len(w) > n}


def _having(texts: DataFrame) -> DataFrame:
    """``pattern`` and the number ``n`` of texts that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for value in batch.column(0):
                seen.update(patterns(value.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["pattern", "n"])

    return texts.select("text").mapInArrow(count, "pattern string, n long").groupBy("pattern").agg(F.sum("n").alias("n"))


def learned_patterns(labelled: DataFrame, least: int = 4, precision: float = 0.8) -> list[str]:
    """All patterns that stand in at least ``least`` texts labelled toxic and seldom in others.

    The labelled texts are a bounded sample, and so are their patterns.
    """
    toxic = _having(labelled.filter("toxic = 1")).filter(F.col("n") >= least)
    clean = _having(labelled.filter("toxic = 0")).withColumnRenamed("n", "clean")
    precise = F.col("n") >= precision * (F.col("n") + F.coalesce("clean", F.lit(0)))
    return sorted(r["pattern"] for r in toxic.join(clean, "pattern", "left").filter(precise).select("pattern").collect())


def _chosen(share: float, *columns: str, seed: int) -> Column:
    """True for about ``share`` of the rows, the same ones in every run; shares far below one in a billion work too."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(2**62)) < int(min(share, 1.0) * 2**62)


def voters(learned: list[str]) -> list[frozenset[str]]:
    """The lexicons, and the learned patterns dealt out by hash to words' and beginnings' voters."""
    dealt: list[set[str]] = [set() for _ in range(LEARNED_VOTERS)]
    known = set().union(*LEXICONS)
    for pattern in learned:
        if pattern not in known:
            half = LEARNED_VOTERS // 2
            dealt[xxhash.xxh64_intdigest(pattern) % half + half * pattern.endswith("*")].add(pattern)
    return [frozenset(v) for v in (*LEXICONS, *dealt) if v]


@dataclass
class LabelModel:
    """Votes given a hidden label: independent between groups of voters, with a joint table inside each group."""

    n_voters: int
    prior: float = 0.1
    groups: list[list[int]] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)  # for each group: label x vote combination

    def _cells(self, votes: np.ndarray) -> list[np.ndarray]:
        return [votes[:, g] @ (1 << np.arange(len(g))) for g in self.groups]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The chance of the toxic label for each row of 0/1 votes."""
        log = np.log([[1 - self.prior], [self.prior]]) + sum(np.log(t[:, c]) for t, c in zip(self.tables, self._cells(votes)))
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -700, 700)))

    def _maximise(self, votes: np.ndarray, n: np.ndarray, toxic: np.ndarray) -> None:
        weights = np.stack([n * (1 - toxic), n * toxic])
        self.prior = float(np.clip(weights[1].sum() / weights.sum(), 1e-4, 0.5))
        self.tables = []
        for group, cells in zip(self.groups, self._cells(votes)):
            table = np.stack([np.bincount(cells, w, 1 << len(group)) for w in weights]) + 0.1
            self.tables.append(table / table.sum(axis=1, keepdims=True))

    def _settle(self, votes: np.ndarray, n: np.ndarray, toxic: np.ndarray, rounds: int = 100) -> np.ndarray:
        for _ in range(rounds):
            self._maximise(votes, n, toxic)
            toxic, before = self.posterior(votes), toxic
            if np.abs(toxic - before).max() < 1e-6:
                break
        return toxic

    def correlations(self, votes: np.ndarray, n: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """How far voters agree beyond what the label explains, for each two of them."""
        left = np.zeros((self.n_voters, self.n_voters))
        for weight in (n * toxic, n * (1 - toxic)):
            centred = votes - np.average(votes, axis=0, weights=weight + 1e-12)
            left += (centred * weight[:, None]).T @ centred
        spread = np.sqrt(np.diag(left)) + 1e-9
        return left / np.outer(spread, spread)

    def fit(self, votes: np.ndarray, n: np.ndarray, correlated: float = 0.3, largest: int = 3) -> np.ndarray:
        """Learns from vote patterns and their numbers; gives each pattern's posterior.

        A first guess goes by the number of votes. Voters whose correlation it
        leaves above ``correlated`` get a joint table, ``largest`` of them at
        most, so that they do not count as independent witnesses.
        """
        self.groups = [[k] for k in range(self.n_voters)]
        toxic = np.array([0.01, 0.5, 0.95])[np.minimum(votes.sum(axis=1), 2)]
        left = self.correlations(votes, n, toxic)
        for a, b in sorted(combinations(range(self.n_voters), 2), key=lambda p: -left[p]):
            of_a, of_b = (next(g for g in self.groups if k in g) for k in (a, b))
            if left[a, b] > correlated and of_a is not of_b and len(of_a) + len(of_b) <= largest:
                of_a += of_b
                self.groups.remove(of_b)
        return self._settle(votes, n, toxic)


def score_toxicity(docs: DataFrame, labelled: DataFrame, seed: int = 5, max_labelled: int = 20_000, max_trained: int = 50_000) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every row of ``docs``.

    ``labelled`` has columns doc_id and toxic (0 or 1; others are ignored) and
    only serves to find patterns, on about ``max_labelled`` rows chosen by hash.
    The classifier is trained on about ``max_trained`` documents labelled by the
    label model. Of several labels for one doc_id the toxic one counts. Null and empty texts have no patterns and get the lowest score.
    Without labelled rows the general insults alone vote.
    """
    bound_batches(docs)
    text = text_or_empty(docs["text"]).alias("text")
    labels = labelled.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = labels.filter(_chosen(max_labelled / max(labels.count(), 1), "doc_id", seed=seed))
    texts = cut_lineage(docs.select("doc_id", text).join(F.broadcast(sample), "doc_id"))  # about max_labelled rows
    named = voters(learned_patterns(texts))
    vocabulary = sorted(set().union(*named))
    known = frozenset(vocabulary)

    def look(values: pa.Array) -> pa.Array:
        hits = [sorted(patterns(v.as_py()) & known) for v in values]
        votes = [sum(1 << k for k, voter in enumerate(named) if not voter.isdisjoint(h)) if h else 0 for h in hits]
        return pa.StructArray.from_arrays([pa.array(hits, pa.list_(pa.string())), pa.array(votes, pa.int32())], ["hits", "votes"])

    seen = cut_lineage(docs.select("doc_id", F.arrow_udf(look, "struct<hits:array<string>,votes:int>")(text).alias("s")).select("doc_id", "s.*"))
    counts = seen.groupBy("votes").count().collect()  # at most one row for each combination of the few voters
    if not counts:
        return seen.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    votes = np.array([[r["votes"] >> k & 1 for k in range(len(named))] for r in counts], np.int64)
    n = np.array([r["count"] for r in counts], float)
    posterior = LabelModel(len(named)).fit(votes, n)
    toxic = F.create_map(*[F.lit(x) for r, p in zip(counts, posterior) for x in (r["votes"], float(p))])[F.col("votes")]

    vectors = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="hits", outputCol="features", minTF=1, binary=True)
    chosen = seen.filter(_chosen(max_trained / n.sum(), "doc_id", "hits", seed=seed)).withColumn("toxic", toxic)
    grouped = chosen.groupBy("hits").agg(F.count("*").alias("n"), F.first("toxic").alias("toxic"))
    either = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), (F.col("toxic") * F.col("n")).alias("weight")), F.struct(F.lit(0.0).alias("label"), ((1 - F.col("toxic")) * F.col("n")).alias("weight"))))
    training = cut_lineage(grouped.select("hits", either.alias("e")).select("hits", "e.*").filter("weight > 0"))
    classifier = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=40, standardization=False).fit(vectors.transform(training))
    score = vector_to_array("probability")[1]
    scored = classifier.transform(vectors.transform(seen.select("doc_id", "hits"))).select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
