"""Personal data: identifiers found by pattern, and the words that give them away.

Identifiers (e-mail and IP addresses, card and phone numbers) are found by
pattern in every text. Over the whole corpus it is then counted which words stand
next to them, and words that disclose too much are generalised to a placeholder
as the identifiers are. There are two ways to disclose:

* A name gives away one person's identifier. What counts is how much doubt the
  word leaves about which identifier is meant: none if every document that has the
  word has it next to the same one.
* A label such as "callback" gives away that an identifier of some kind stands
  here. Its disclosure is its pointwise mutual information with that kind, divided
  by the information that meeting such an identifier carries: 1 means that the word
  never occurs without one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm import rows
from spokewise.llm.rows import bound_batches, cut_lineage, packed, sent_if_small, text_or_empty, with_text

KINDS = ("email", "ip", "card", "phone")
TERM = len(KINDS)  # the kind after them: a disclosing word

EMAIL_NAME = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
WORD = re.compile(r"[^\W\d_]{2,}")

Span = tuple[int, int, int]  # kind, start, end


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _fits_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or "0") <= 255


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """As the pattern name@domain finds them from left to right, in time linear in the text."""
    least = 0
    at = text.find("@")
    while at >= 0:
        name = text[least:at]
        start = least + len(name.rstrip(EMAIL_NAME))
        domain = EMAIL_DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        least = domain.end() if domain else at + 1
        at = text.find("@", least)


def identifiers(text: str) -> list[Span]:
    """Spans of the identifiers by kind, then start; each kind is searched on its own."""
    spans = [(0, *span) for span in _emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(map(_fits_byte, m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


def words_beside(text: str, span: Span, words: int) -> list[str]:
    """The nearest ``words`` words on each side of a span, in lower case."""
    reach = 24 * words
    _, start, end = span
    before = [m[0] for m in WORD.finditer(text, max(0, start - reach), start)][-words:]
    after = [m[0] for m in WORD.finditer(text, end, end + reach)][:words]
    return [w.lower() for w in before + after]


def _beside_identifiers(docs: DataFrame, words: int) -> DataFrame:
    """``kind``, ``term`` and ``identifier``: how often (``places``), in how many documents and different ``texts`` they meet."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(0):
                text = value.as_py()
                met = Counter((span[0], term, xxhash.xxh64_intdigest(text[span[1] : span[2]]) >> 1) for span in identifiers(text) for term in words_beside(text, span, words))
                if met:
                    digest = xxhash.xxh64_intdigest(text) >> 1
                    found += [(*key, digest, n) for key, n in met.items()]
            kinds = pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in found], kind) for k, kind in enumerate(kinds)], ["kind", "term", "identifier", "text", "n"])

    found = docs.select(text_or_empty(docs["text"]).alias("text")).mapInArrow(pairs, "kind int, term string, identifier long, text long, n long")
    by_text = found.groupBy("kind", "term", "identifier", "text").agg(F.count("*").alias("documents"), F.sum("n").alias("places"))
    return by_text.groupBy("kind", "term", "identifier").agg(F.count("*").alias("texts"), F.sum("documents").alias("documents"), F.sum("places").alias("places"))


def _uses(docs: DataFrame, terms: DataFrame, most: int = 100_000) -> DataFrame:
    """``term``, its number ``n`` and the number of documents that ``have`` it, at least for all ``terms``; the empty term counts all words.

    A task holds about ``most`` different words at once.
    """
    few = terms.count() <= rows.BROADCAST_ROWS
    sent = docs.sparkSession.sparkContext.broadcast(frozenset(r["term"] for r in terms.select("term").collect())) if few else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        having: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            columns = [list(seen), list(seen.values()), [having[term] for term in seen]]
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["term", "n", "have"])

        for batch in batches:
            for value in batch.column(0):
                found = WORD.findall(value.as_py().lower())
                seen[""] += len(found)
                if sent:
                    found = [w for w in found if w in sent.value]
                seen.update(found)
                having.update(set(found))
                if len(seen) >= most:
                    yield counted()
                    seen.clear()
                    having.clear()
        yield counted()

    partial = docs.select(text_or_empty(docs["text"]).alias("text")).mapInArrow(count, "term string, n long, have long")
    return partial.groupBy("term").agg(F.sum("n").alias("n"), F.sum("have").alias("have"))


def disclosing_terms(docs: DataFrame, words: int = 3, min_identifiers: int = 20, threshold: float = 0.9, min_texts: int = 5, max_doubt: float = 1 / 3) -> DataFrame:
    """Words (``term``) that disclose an identifier close by, with its ``kind``; of several kinds the one they meet most often.

    A word gives away one identifier if it stands next to it in at least
    ``min_texts`` different texts and leaves at most ``max_doubt`` bits of doubt that
    a document with the word means this one. It gives away a kind if it stands next
    to at least ``min_identifiers`` different identifiers and its disclosure reaches
    ``threshold``. Every word is looked at, however large the corpus is.
    """
    bound_batches(docs)
    met = cut_lineage(_beside_identifiers(docs, words))
    by_kind = met.groupBy("kind", "term").agg(F.count("*").alias("beside"), F.sum("places").alias("places"))
    labels = cut_lineage(by_kind.where(F.col("beside") >= min_identifiers))
    names = cut_lineage(met.where(F.col("texts") >= min_texts))
    uses = cut_lineage(_uses(docs, cut_lineage(labels.select("term").union(names.select("term")).distinct())))
    places = {r["kind"]: r["places"] for r in met.groupBy("kind").agg(F.sum("places").alias("places")).collect()}  # a row for each kind
    n_words = uses.where("term = ''").select("n").first()
    of_kind = lambda values: F.array(*map(F.lit, values))[F.col("kind")]
    chance = of_kind([places.get(k, 0) / max(n_words[0] if n_words else 0, 1) for k in range(len(KINDS))])  # that a word stands beside this kind
    given = F.least(F.lit(1.0), F.col("places") / F.col("n"))
    of_a_kind = labels.join(uses, "term").filter((chance < 1) & (F.log(given / chance) >= -threshold * F.log(chance)))
    of_one = names.join(uses, "term").filter(-F.log2(F.col("documents") / F.col("have")) <= max_doubt)
    both = of_a_kind.select("term", "kind", "places").union(of_one.select("term", "kind", "places"))
    return both.groupBy("term").agg(F.max(F.struct("places", "kind"))["kind"].alias("kind")).select("term", of_kind(KINDS).alias("kind"))


def all_spans(text: str, terms: dict[str, str]) -> list[Span]:
    """Identifiers by kind and start, then the disclosing words by start."""
    spans = identifiers(text)
    if terms:
        spans += [(TERM, *m.span()) for m in WORD.finditer(text) if m[0].lower() in terms]
    return spans


def _with_terms(docs: DataFrame, **settings: float) -> DataFrame:
    """Each row of ``docs`` as ``row``, with the disclosing words that its text has as ``terms`` (term, kind); null if none."""
    terms = sent_if_small(disclosing_terms(docs, **settings))

    @F.arrow_udf("array<string>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array((list({w.lower() for w in set(WORD.findall(t.as_py()))}) for t in texts), pa.list_(pa.string()))

    text = text_or_empty(docs["text"])
    found = (
        docs.select(F.md5(text).alias("text_key"), F.explode(distinct_words(text)).alias("term"))
        .join(terms, "term")
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("term", "kind")).alias("terms"))
    )
    return packed(docs, text_key=F.md5(text)).join(sent_if_small(found), "text_key", "left")


def _kinds(terms: pa.Scalar) -> dict[str, str]:
    return {t["term"]: t["kind"] for t in terms.as_py() or ()}


SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_personal_data(docs: DataFrame, **settings: float) -> DataFrame:
    """``doc_id`` and the ``spans`` (kind, start, end in code points, end exclusive) of every row.

    Null and empty texts have no spans.
    """

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array, terms: pa.Array) -> pa.Array:
        names = (*KINDS, "term")
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        found = (all_spans(text.as_py(), _kinds(own)) for text, own in zip(texts, terms))
        return pa.array(([{"kind": names[k], "start": a, "end": b} for k, a, b in spans] for spans in found), kind)

    return _with_terms(docs, **settings).select(F.col("row.doc_id").alias("doc_id"), find(text_or_empty("row.text"), F.col("terms")).alias("spans"))


def generalised(text: str, terms: dict[str, str]) -> str:
    """The text with a placeholder for each span; spans that overlap share the first one's."""
    out, done = [], 0
    for kind, start, end in sorted(all_spans(text, terms), key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind]}]" if kind < TERM else f"[{terms[text[start:end].lower()]} context]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def remove_personal_data(docs: DataFrame, **settings: float) -> DataFrame:
    """All rows of ``docs`` with personal data in ``text`` replaced by placeholders; null texts stay null."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array, terms: pa.Array) -> pa.Array:
        return pa.array((None if (text := t.as_py()) is None else generalised(text, _kinds(own)) for t, own in zip(texts, terms)), pa.string())

    return with_text(_with_terms(docs, **settings), docs, replace(F.col("row.text"), F.col("terms")))
