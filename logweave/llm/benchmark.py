"""Find benchmark items inside documents, exact or slightly changed.

Both sides are compared as lower-case words and shingles of five of them. For
each item size that occurs, windows of as many words slide over a document and
get a SimHash fingerprint. A multi-index over the items' fingerprints cuts the 64
bits into one block more than the allowed number of differing bits, so every item
within that radius shares a block with the window. Candidates within the radius
are verified by the exact weighted similarity of their shingles (a shingle weighs
as often as it occurs). A text is only searched for the items that share enough
shingles with it to reach the similarity, in windows that hold enough of those.

The benchmark is taken in blocks of bounded size, one after the other, each searched
in all documents, so it may grow.

Defined cases: null and empty texts hold no item; items under five words are too
short to tell from ordinary text and never match. Repeated items and documents
give repeated results. An empty benchmark or table finds nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.arrays import struct_lists
from logweave.session import stored

WORD = re.compile(r"\w+")
SHINGLE = 5
MIN_SIMILARITY = 0.8
# Texts of similarity 0.8 differ in about 10 of 64 bits, hardly ever in more than 20.
RADIUS = 20
# Bounds of one block of the benchmark (characters) and of the windows hashed at once.
BLOCK_CHARS = 20_000_000
WINDOWS_AT_ONCE = 4096

MATCH_FIELDS = {"item_id": pa.int64(), "first_word": pa.int32(), "n_words": pa.int32(),
                "similarity": pa.float64()}
MATCH_TYPE = "array<struct<item_id:bigint,first_word:int,n_words:int,similarity:double>>"

# Odd factors that tell a word's place in a shingle.
PLACES = np.array([xxhash.xxh64_intdigest(b"place %d" % i) | 1 for i in range(SHINGLE)], np.uint64)
BLOCK_EDGES = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]


def _word_id(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")) | 1


def _shingles(ids: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the shingles that start at the positions ``at`` (all by default)."""
    at = np.arange(max(0, len(ids) - SHINGLE + 1)) if at is None else at
    mixed = sum((ids[at + k] * PLACES[k] for k in range(SHINGLE)), np.uint64(0))
    return (mixed ^ (mixed >> np.uint64(31))) * PLACES[0]


def _simhashes(shingles: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all windows of ``size`` shingles."""
    bits = np.unpackbits(shingles.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.vstack([np.zeros(64, np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    votes = 2 * (ones[size:] - ones[:-size]) > size
    return np.packbits(votes, axis=1).view(">u8").astype(np.uint64).ravel()


def _blocks(prints: np.ndarray) -> np.ndarray:
    """The bits of each block, one column for each of the blocks."""
    return np.stack([(prints >> np.uint64(a)) & np.uint64((1 << (b - a)) - 1)
                     for a, b in zip(BLOCK_EDGES, BLOCK_EDGES[1:])], axis=1).astype(int)


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared weight of two bags by the weight of their union."""
    shared = sum((a & b).values())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


class ItemIndex:
    """The items of one block of the benchmark, by their shingles and fingerprints."""

    def __init__(self, items: list[tuple[int, str]]):
        self.places: dict[str, int] = {}
        self.item_ids, self.bags, prints = [], [], []
        for item_id, text in items:
            words = WORD.findall((text or "").lower())
            if len(words) >= SHINGLE:
                for word in words:
                    self.places.setdefault(word, len(self.places) + 1)
                shingles = _shingles(np.array([_word_id(w) for w in words], np.uint64))
                self.item_ids.append(item_id)
                self.bags.append(Counter(shingles.tolist()))
                prints.append(_simhashes(shingles, len(shingles))[0])
        self.prints = np.array(prints, np.uint64)
        self.blocks = _blocks(self.prints)
        self.sizes = np.array([bag.total() for bag in self.bags], np.int64)
        # Similarity s of two bags of one size needs 2 s / (1 + s) of it shared.
        self.least = np.ceil(2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY) * self.sizes - 1e-9)
        # Hashes of the item words by place; place 0 stands for all other words.
        self.word_ids = np.array([0, *map(_word_id, self.places)], np.uint64)
        # All shingles in order, and for each the items that have it, with its weight there.
        shingles = np.fromiter((s for bag in self.bags for s in bag), np.uint64)
        order = np.argsort(shingles, kind="stable")
        self.known, starts = np.unique(shingles[order], return_index=True)
        self.starts = np.append(starts, len(shingles))
        self.having = np.repeat(np.arange(len(self.bags)), [len(b) for b in self.bags])[order]
        self.weights = np.fromiter((n for bag in self.bags for n in bag.values()), np.int64)[order]

    def _shared(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, item) pairs of the shingles ``entries``, for items that have enough of them."""
        entries = np.unique(entries)
        counts = self.starts[entries + 1] - self.starts[entries]
        at = np.arange(counts.sum()) + np.repeat(self.starts[entries] - np.cumsum(counts) + counts,
                                                 counts)
        items, numbers = np.unique(self.having[at], return_inverse=True)
        enough = np.bincount(numbers, self.weights[at]) >= self.least[items]
        kept = enough[numbers]
        return np.repeat(entries, counts)[kept], self.having[at][kept]

    def matches(self, text: str | None) -> list[tuple[int, int, int, float]]:
        """The best window of every item that the text holds."""
        words = WORD.findall((text or "").lower())
        if len(words) < SHINGLE or not self.item_ids:
            return []
        places = np.fromiter(map(self.places.get, words, repeat(0)), np.int64, len(words))
        seen = places > 0
        n = len(words) - SHINGLE + 1
        at = np.flatnonzero(np.logical_and.reduce([seen[k:k + n] for k in range(SHINGLE)]))
        shingles = _shingles(self.word_ids[places], at)
        entry = np.searchsorted(self.known, shingles)
        entry[entry == len(self.known)] = 0
        hits = self.known[entry] == shingles
        at, entry = at[hits], entry[hits]
        if not len(at):
            return []
        shared, having = self._shared(entry)
        best: dict[int, tuple[float, int, int]] = {}
        for size in np.unique(self.sizes[having]).tolist():
            if size > n:
                continue
            of_size = self.sizes[having] == size
            items = np.unique(having[of_size])
            marks = np.zeros(n + 1, np.int32)
            marks[at[np.isin(entry, shared[of_size])] + 1] = 1
            marks = np.cumsum(marks)
            starts = np.flatnonzero(marks[size:] - marks[:-size] >= self.least[items[0]])
            while len(starts):
                end = np.searchsorted(starts, starts[0] + WINDOWS_AT_ONCE)
                for item, start, similarity in self._verified(words, starts[:end], size, items):
                    if (similarity, -start) > (best.get(item, (0, 0, 0))[0], -best.get(
                            item, (0, 0, 0))[1]):
                        best[item] = (similarity, start, size + SHINGLE - 1)
                starts = starts[end:]
        return [(item, start, length, s)
                for item, (s, start, length) in best.items()]

    def _verified(self, words: list[str], starts: np.ndarray, size: int,
                  items: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(item, start, similarity) of windows that pass index, radius and exact check."""
        first, last = int(starts[0]), int(starts[-1]) + size + SHINGLE - 1
        shingles = _shingles(np.array([_word_id(w) for w in words[first:last]], np.uint64))
        windows = _simhashes(shingles, size)[starts - first]
        # shares[b, v] tells which items have the value v in block b.
        shares = self.blocks[items].T[:, None] == np.arange(16)[:, None]
        candidates = np.zeros((len(windows), len(items)), bool)
        for b, values in enumerate(_blocks(windows).T):
            candidates |= shares[b, values]
        w, i = np.nonzero(candidates)
        near = np.bitwise_count(windows[w] ^ self.prints[items[i]]) <= RADIUS
        for w, i in zip(w[near], items[i[near]]):
            start = int(starts[w])
            bag = Counter(shingles[start - first:start - first + size].tolist())
            if (s := weighted_similarity(bag, self.bags[i])) >= MIN_SIMILARITY:
                yield self.item_ids[i], start, s


def _search(index: Broadcast):
    @F.arrow_udf(MATCH_TYPE)
    def matches(text: pa.Array) -> pa.Array:
        return struct_lists(map(index.value.matches, text.to_pylist()), MATCH_FIELDS)

    # Declared so that a filter on the matches doesn't search the texts again.
    return matches.asNondeterministic()


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``benchmark_matches``: item_id, first_word, n_words and similarity of each
    benchmark item (item_id, text) that a text holds."""
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / BLOCK_CHARS)
    docs = docs.withColumn("benchmark_matches", F.array().cast(MATCH_TYPE))
    index = None
    for block in range(blocks):
        if index:
            # The searched texts are stored first, so that tasks hold one index at a time.
            docs = stored(docs, "searched")
            index.unpersist()
        of_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        rows = benchmark.filter(of_block).select("item_id", "text").collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows]))
        docs = docs.withColumn("benchmark_matches",
                               F.concat("benchmark_matches", _search(index)("text")))
    return docs
