"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Every distinct fingerprint is dealt to groups: its 64 bits are cut into six
blocks, and each choice of three blocks is a key, so two fingerprints that differ
in at most three bits meet under at least one key. Inside a group a pivot table
holds each fingerprint's Hamming distances to reference fingerprints. Distances
to any reference differ by at most the distance of the pair, so pairs whose
largest coordinate difference is over the limit are discarded, and the survivors
are verified bit by bit. A group returns links that connect its fingerprints like
all its pairs would, one for each fingerprint at most, so a large group of near
copies never turns into all its pairs.

Defined cases: a null text, or one without words, has fingerprint zero and links
like any other. A text with fewer words than a shingle is one shingle. Repeated
rows share their fingerprint, a null doc_id keeps its row. Other columns are
ignored; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.components import connected_components
from logweave.session import stored, temporary_tables

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SEED = 42
# Shingles whose bits are counted at once.
SHINGLES_AT_ONCE = 1 << 16

MAX_DISTANCE = 3
# (first bit, bits) of the six blocks; keys hold any three of them.
BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]
KEYS = list(combinations(BLOCKS, 3))
# Reference fingerprints of the pivot tables: any fixed, well spread values do.
PIVOTS = np.array([xxhash.xxh64_intdigest(b"pivot %d" % i) for i in range(16)], np.uint64)
# Groups up to this size are compared row against shifted row, larger ones through an index.
SMALL_GROUP = 8


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included."""
    # Bytes are split at the ASCII white space, x20 and x09 to x0D, and nowhere else.
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:len(words) - size] + 1]).tolist()
    spans = list(zip(starts, ends[size - 1:].tolist()))
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for i in range(0, len(spans), SHINGLES_AT_ONCE):
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in spans[i:i + SHINGLES_AT_ONCE]])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (a signed long that holds the 64 bits) of every document."""
    @F.arrow_udf("long")
    def simhash(text: pa.Array) -> pa.Array:
        values = np.array([fingerprint(t, shingle) for t in text.to_pylist()], np.uint64)
        return pa.array(values.view(np.int64))

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def _near(table: np.ndarray, prints: np.ndarray, i: np.ndarray | int, j: np.ndarray) -> np.ndarray:
    """Which pairs (i, j) lie within the limit: first by the pivot table, then by their bits."""
    near = np.abs(table[i] - table[j]).max(axis=1) <= MAX_DISTANCE
    near[near] = np.bitwise_count((prints[i] ^ prints[j])[near]) <= MAX_DISTANCE
    return near


def _index(prints: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """For each part of the bits: the number of every fingerprint's value, and the positions of
    each value.

    The bits that differ inside the group are dealt to one part more than a near pair has
    differing bits, so such a pair has equal values in some part.
    """
    differ = int(np.bitwise_or.reduce(prints ^ prints[0]))
    bits = [1 << b for b in range(64) if differ >> b & 1]
    for part in range(MAX_DISTANCE + 1):
        values = prints & np.uint64(sum(bits[part::MAX_DISTANCE + 1]))
        numbers = np.unique(values, return_inverse=True)[1]
        ends = np.cumsum(np.bincount(numbers))
        yield numbers, np.split(np.argsort(numbers, kind="stable"), ends[:-1])


def _large_group_links(table: np.ndarray, prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Members of one group, each with the ones that it is the first to reach."""
    parts = list(_index(prints))
    waiting = np.ones(len(prints), bool)
    for first in range(len(prints)):
        reached = [first] if waiting[first] else []
        waiting[first] = False
        while reached:
            member = reached.pop()
            for numbers, places in parts:
                # Members leave the index when they are reached, so a dense group is done soon.
                found = places[numbers[member]]
                found = places[numbers[member]] = found[waiting[found]]
                if len(found) and len(hits := found[_near(table, prints, member, found)]):
                    waiting[hits] = False
                    reached.extend(hits.tolist())
                    yield member, hits


def group_links(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked rows that connect each group of equal ``keys`` (sorted)."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], int)
    sizes = np.diff(np.r_[starts, len(keys)])
    left, right = [], []
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for shift in range(1, SMALL_GROUP):
        i = np.flatnonzero(small[shift:] & (keys[shift:] == keys[:-shift]))
        i = i[_near(table, prints, i, i + shift)]
        left.append(i)
        right.append(i + shift)
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        group = slice(start, start + size)
        for member, hits in _large_group_links(table[group], prints[group]):
            left.append(np.full(len(hits), start + member))
            right.append(start + hits)
    return np.concatenate(left), np.concatenate(right)


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside every group of rows sorted by key; a group may span batches."""
    held: list[np.ndarray] = []

    def links() -> Iterator[pa.RecordBatch]:
        rows = np.concatenate(held, axis=1)
        if rows.size:
            a, b = group_links(rows[0], rows[1].view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(rows[2][a]), pa.array(rows[2][b])],
                                             ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(c).to_numpy() for c in ("key", "fingerprint", "node")])
        last = 0
        if not held or held[-1][0, -1] != rows[0, -1]:
            # All groups but that of the last row are complete.
            last = np.searchsorted(rows[0], rows[0, -1])
            held.append(rows[:, :last])
            yield from links()
            held = []
        held.append(rows[:, last:])
    if held:
        yield from links()


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id that links reach."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))

    def key(number: int, blocks: tuple) -> Column:
        value = F.lit(number).cast("long")
        for first, bits in blocks:
            part = F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << bits) - 1))
            value = F.shiftleft(value, bits).bitwiseOR(part)
        return value

    keyed = nodes.filter("node IS NOT NULL").select(
        "fingerprint", "node", F.explode(F.array(*[key(n, b) for n, b in enumerate(KEYS)]))
        .alias("key"))
    links = (keyed.repartition("key").sortWithinPartitions("key")
             .mapInArrow(_link_groups, "a long, b long"))
    with temporary_tables(docs.sparkSession) as keep:
        components = connected_components(stored(links, "fingerprint-links"))
        # Stored before the join, so that the documents of a very common fingerprint can be split in it.
        classes = keep(nodes.join(components, "node", "left").select(
            "fingerprint", F.coalesce("component", "node").alias("component_id")), "classes")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with one document, the smallest doc_id, of each group of near duplicates.

    Rows that repeat that doc_id are the same document and stay; so do rows without doc_id.
    """
    later = near_duplicates(docs, shingle).filter("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti")
