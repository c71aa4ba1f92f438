"""Near-duplicate documents by SimHash, found with Golay-code keys.

A 64-bit fingerprint is cut into segments of 23, 23 and 18 bits.  The binary
Golay code splits all 23-bit words among 4,096 codewords.  A segment's keys are
the indices of the codewords within four bits of it: one or six of them.  Two
segments that differ in at most two bits have a word halfway between them,
and the codeword nearest to that word is a key of both.  If two fingerprints
differ in at most four bits, at most one of their three segments differs in
more than two, so they share the keys of some two segments.  Fingerprints
with such a pair of keys in common meet in a join and are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import cut_lineage

MAX_BITS = 4  # what the segment keys guarantee
SEGMENTS = ((41, 23), (18, 23), (0, 18))  # lowest bit and width
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEED = 42


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words divided by the code's generator; 0 for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def _offsets() -> np.ndarray:
    """By syndrome: what to flip in a word's upper 12 bits for each codeword within four bits."""
    errors = np.array([sum(1 << b for b in bits) for n in range(5)
                       for bits in combinations(range(23), n)], dtype=np.int64)
    table = np.full((2048, 6), -1, dtype=np.int64)
    filled = np.zeros(2048, dtype=np.int64)
    for error, s in zip(errors, syndrome(errors)):
        table[s, filled[s]] = error >> 11
        filled[s] += 1
    return table


OFFSETS = _offsets()


def segment_keys(words: np.ndarray) -> np.ndarray:
    """Up to six codeword indices for each 23-bit word; -1 where there are fewer."""
    flips = OFFSETS[syndrome(words)]
    return np.where(flips < 0, -1, (words >> 11)[:, None] ^ flips)


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of 64-bit fingerprints, and for each key the fingerprint's position."""
    own = [segment_keys((prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64))
           for low, width in SEGMENTS]
    keys, rows = [], []
    for pair, (a, b) in enumerate(combinations(own, 2)):
        for i, j in product(range(6), repeat=2):
            here = np.flatnonzero((a[:, i] >= 0) & (b[:, j] >= 0))
            keys.append(pair << 24 | a[here, i] << 12 | b[here, j])
            rows.append(here)
    return np.concatenate(keys), np.concatenate(rows)


BYTE_PLACES = np.arange(0, 2048, 256)
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64)


def text_fingerprint(data: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    words = data.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    width = min(shingle, len(words))
    hashes = b"".join([xxhash.xxh64_digest(line[a:b - 1], SEED)
                       for a, b in zip(starts, ends[width - 1:])])
    # Occurrences of each byte value at each of the eight places, then of each bit.
    at = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + BYTE_PLACES
    seen = np.bincount(at.ravel(), minlength=2048).reshape(8, 256)
    bits = seen @ BYTE_BITS
    return int.from_bytes(np.packbits(2 * bits > len(at)).tobytes(), "big")


def fingerprint(text, shingle: int = 4):
    """Column of 64-bit fingerprints (as long) of a text column."""
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        made = [text_fingerprint(x.as_py() or b"", shingle)
                for x in texts.cast(pa.large_binary())]
        return pa.array(np.array(made, dtype=np.uint64).view(np.int64))

    return prints(text)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def group_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected among fingerprints with one key: a forest, not all pairs."""
    left = np.arange(len(prints))
    a, b = [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = distance(prints[left], prints[at]) <= max_bits
            found, left = left[near], left[~near]
            a.append(np.full(len(found), at))
            b.append(found)
            queue.extend(found.tolist())
    return (np.concatenate(a), np.concatenate(b)) if a else (left, left)


def sorted_links(keys: np.ndarray, prints: np.ndarray, max_bits: int, small: int = 16
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal keys: small runs pair by pair, long ones as forests."""
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    sizes = np.diff(edges)
    size_of = np.repeat(sizes, sizes)
    last = np.repeat(edges[1:], sizes)
    a, b = [], []
    at = np.flatnonzero((size_of > 1) & (size_of <= small))
    for step in range(1, small):
        at = at[at + step < last[at]]
        near = at[distance(prints[at], prints[at + step]) <= max_bits]
        a.append(near)
        b.append(near + step)
    for start, size in zip(edges[:-1][sizes > small], sizes[sizes > small]):
        x, y = group_links(prints[start:start + size], max_bits)
        a.append(x + start)
        b.append(y + start)
    return np.concatenate(a), np.concatenate(b)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a > b) between ids of distinct fingerprints that connect all within ``max_bits`` bits.

    ``prints`` has one row per distinct fingerprint with columns ``print`` and
    ``id``.  Every pair within the distance is compared; pairs that earlier
    links already connect need not be returned.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the segment keys find differences of up to {MAX_BITS} bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("print", "id"))
            keys, rows = golay_keys(values.view(np.uint64))
            for i in range(0, len(keys), 100_000):
                part = rows[i:i + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[i:i + 100_000].astype(np.int32)), pa.array(values[part]),
                     pa.array(ids[part])], ["key", "print", "id"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.array([], dtype=t) for t in (np.int32, np.int64, np.int64)]
        for batch in batches:
            new = [np.r_[r, c.to_numpy(zero_copy_only=False)] for r, c in zip(rest, batch.columns)]
            whole = int(np.searchsorted(new[0], new[0][-1])) if len(new[0]) else 0
            rest = [x[whole:] for x in new]  # the last key may go on in the next batch
            yield links(*(x[:whole] for x in new))
        yield links(*rest)

    def links(keys: np.ndarray, values: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        a, b = sorted_links(keys, values.view(np.uint64), max_bits) if len(keys) else (keys, keys)
        a, b = ids[a.astype(np.int64)], ids[b.astype(np.int64)]
        pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)], 1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    keys = prints.select("print", "id").mapInArrow(keyed, "key int, print long, id long")
    return (keys.repartition("key").sortWithinPartitions("key")
            .mapInArrow(linked, "a long, b long").distinct())


def components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id reaches (columns ``id``, ``component``).

    Links are turned again and again towards the smallest neighbour, first
    from the larger side and then from the smaller, until every id hangs on
    its component's smallest.  The number of turns grows with the logarithm of
    a chain's length, and no component is gathered in one place.
    """
    links = cut_lineage(links)
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        least = least.select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = links.distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        near = links.join(least, "a")
        links = cut_lineage(near.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now


def near_duplicates(docs: DataFrame, text: str = "text", doc: str = "doc_id", shingle: int = 4,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every document: ``doc``, ``fingerprint``, ``component_id``.

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest document id that links reach.  Texts that
    are NULL or have no words share fingerprint 0 and link like any other.
    Repeated rows share a component.  A row without an id keeps its
    fingerprint, joins the component of its equals and links nothing.
    """
    own = cut_lineage(docs.select(F.col(doc), fingerprint(F.col(text), shingle).alias("print")))
    prints = cut_lineage(own.groupBy("print").agg(F.min(doc).cast("long").alias("id")))
    found = components(fingerprint_links(prints.where("id IS NOT NULL"), max_bits))
    ends = prints.join(found, "id", "left").select(
        "print", F.coalesce("component", "id").alias("component_id"))
    return own.join(ends, "print").select(
        doc, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, text: str = "text", doc: str = "doc_id", shingle: int = 4,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates: of each component the smallest id stays.

    Rows that share an id are one document and stay or go together.  Rows
    without an id stay, as nothing can name them.
    """
    groups = near_duplicates(docs, text, doc, shingle, max_bits)
    extra = groups.where(F.col(doc) != F.col("component_id")).select(doc).distinct()
    return docs.join(extra, doc, "left_anti")
