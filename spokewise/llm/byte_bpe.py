"""Byte-level byte-pair encoding read from a ``tokenizers`` JSON file.

The file's merge rules are applied here to one pre-token at a time. Two facts
about the vocabulary are worked out when it is loaded:

* ``joined``: byte pairs that stand side by side inside some token. No merge can
  ever cross any other pair, so those pairs mark certain cuts.
* ``whole``: vocabulary strings that encode on their own as exactly one token.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable

import tiktoken
from tokenizers import Tokenizer

# Characters up to Cyrillic have the same class (letter, number, space) in every
# Unicode version in use, as have common dashes, quotes and the euro sign. Texts
# with others are split by the tokenizer library, whose tables decide.
SETTLED = range(0x558)
UNSETTLED = re.compile("[^\x00-\u0557\u2010-\u2027\u20ac]")


def _pre_token_pattern() -> re.Pattern:
    """The split before merging: contractions, then runs of letters, numbers, others and spaces."""
    of = lambda kind: "".join(re.escape(chr(c)) for c in SETTLED if unicodedata.category(chr(c))[0] == kind)
    letter, number, space = of("L"), of("N"), r"\t-\r \x85\xa0"
    return re.compile(
        rf"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


PRE_TOKEN = _pre_token_pattern()

# Distinct pre-tokens remembered by a Python worker before it starts afresh.
MEMO_SIZE = 100_000


def _byte_of_char() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Memo(dict):
    """Results of ``f`` by argument, emptied when it holds ``size`` entries."""

    def __init__(self, f: Callable, size: int = MEMO_SIZE):
        self.f, self.size = f, size

    def __missing__(self, key):
        if len(self) >= self.size:
            self.clear()
        self[key] = value = self.f(key)
        return value


class ByteBpe:
    def __init__(self, spec: str):
        data = json.loads(spec)
        byte_of = _byte_of_char()
        as_bytes = lambda token: bytes(byte_of[c] for c in token)
        model = data["model"]
        added = {a["content"]: a["id"] for a in data["added_tokens"]}
        ids = {as_bytes(t): i for t, i in model["vocab"].items() if t not in added}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = [(as_bytes(a), as_bytes(b)) for a, b in merges]
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        self.joined = {pair for t in ids for pair in zip(t, t[1:])}
        self.token_bytes = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in added.items()}
        self.vocabulary = ids
        self.added = added
        self._added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        # Ids follow the order of the merge rules, so a merger by rank gives the same tokens.
        by_rank = all(ids[a + b] == 256 + rank for rank, (a, b) in enumerate(self.merges))
        self._merger = tiktoken.Encoding("fragments", pat_str=r"[\s\S]+", mergeable_ranks=ids, special_tokens={}) if by_rank else None
        self._spec = spec
        self.packed_ids = Memo(lambda piece: array("i", self.encode_piece(piece)).tobytes())

    @functools.cached_property
    def merged(self) -> dict[tuple[int, int], tuple[int, int]]:
        """The rank and merged token by pair of tokens."""
        ids = self.vocabulary
        return {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(self.merges)}

    @functools.cached_property
    def _library(self):
        """The library's own split into pre-tokens."""
        return Tokenizer.from_str(self._spec).pre_tokenizer

    def merge(self, fragment: bytes) -> list[int]:
        """Token ids of a fragment: the best-ranked pair merges first, leftmost first."""
        ids = [self.byte_ids[b] for b in fragment]
        none = (len(self.merged), -1)
        while len(ids) > 1:
            ranked = [self.merged.get(pair, none) for pair in zip(ids, ids[1:])]
            best = min(ranked)
            if best is none:
                break
            out, k = [], 0
            while k < len(ids):
                if k < len(ranked) and ranked[k] == best:
                    out.append(best[1])
                    k += 2
                else:
                    out.append(ids[k])
                    k += 1
            ids = out
        return ids

    def fragments(self, piece: bytes) -> list[bytes]:
        """``piece`` cut between all byte pairs that no token contains."""
        cuts = [k for k, pair in enumerate(zip(piece, piece[1:]), 1) if pair not in self.joined]
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])] if cuts else [piece]

    def encode_fragment(self, fragment: bytes) -> list[int]:
        """Ids of a fragment; the compiled merger takes all that are whole characters."""
        if self._merger:
            try:
                return self._merger.encode_ordinary(fragment.decode())
            except UnicodeDecodeError:
                pass
        return self.merge(fragment)

    def encode_piece(self, piece: str) -> list[int]:
        return [i for fragment in self.fragments(piece.encode()) for i in self.encode_fragment(fragment)]

    def sections(self, text: str) -> Iterable[str]:
        """The text between added tokens, and those tokens themselves at odd places."""
        return self._added_pattern.split(text) if self._added_pattern else [text]

    def pieces(self, section: str) -> list[str]:
        """Pre-tokens of text without added tokens."""
        if UNSETTLED.search(section):
            return [section[a:b] for _, (a, b) in self._library.pre_tokenize_str(section)]
        return PRE_TOKEN.findall(section)

    @functools.cached_property
    def whole(self) -> frozenset[str]:
        """Vocabulary strings that are one pre-token and encode as one token."""
        found = []
        for token, token_id in self.vocabulary.items():
            try:
                string = token.decode()
            except UnicodeDecodeError:
                continue
            if self.pieces(string) == [string] and self.merge(token) == [token_id]:
                found.append(string)
        return frozenset(found)


@functools.lru_cache(maxsize=2)
def load(spec: str) -> ByteBpe:
    """The vocabulary, kept by each Python process with what it remembers."""
    return ByteBpe(spec)
