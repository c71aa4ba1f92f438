"""Removal of word passages that occur earlier in the corpus.

Every window of a fixed number of words gets a Rabin-Karp hash.  Equal windows are
gathered from all documents in one group, where every window but the
first with its hash is marked.  Marked windows of a document merge into the
longest possible intervals, and their words are cut.

The group of a window follows from the least hash among its short runs of words.
Neighbouring windows mostly share it, so they travel as one stretch with a single place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = np.uint64(0x9E3779B97F4A7C15)
NO_ID = np.iinfo(np.int64).min
BUCKET_WINDOWS = 1 << 20
RUN = 5             # words of the short runs that decide a window's group


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hash, modulo 2^64, of every run of ``width`` word hashes."""
    n = max(len(words) - width + 1, 0)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total = total * BASE + words[i:i + n]
    return total ^ total >> np.uint64(31)


def least_runs(words: np.ndarray, width: int) -> np.ndarray:
    """The least hash among the runs of ``RUN`` words in every window of ``width`` words."""
    if len(words) < width:
        return np.zeros(0, dtype=np.uint64)
    least, run = window_hashes(words, min(RUN, width)), 1
    wanted = width - min(RUN, width) + 1
    while run < wanted:                     # the minimum over twice as many runs, or as many as are wanted
        step = min(run, wanted - run)
        least, run = np.minimum(least[:len(least) - step], least[step:]), run + step
    return least


def stretches(docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first start and length of each stretch of consecutive windows."""
    new = np.r_[True, (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1)][:len(docs)]
    at = np.flatnonzero(new)
    return docs[at], starts[at], np.diff(np.r_[at, len(docs)])


def windows_of(docs: bytes, starts: bytes, lengths: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of every window of packed stretches."""
    lengths = from_planes(lengths).astype(np.int64)
    before = np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = np.arange(lengths.sum()) - before
    return np.repeat(np.frombuffer(docs, np.int64), lengths), (np.repeat(from_planes(starts), lengths) + inside).astype(np.uint32)


def planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers byte by byte: first all lowest bytes, and so on, which compresses well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def repeats(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first window of each hash, and of those that come after it."""
    order = np.lexsort((starts, docs, hashes))
    h, d, s = hashes[order], docs[order], starts[order]
    same = h[1:] == h[:-1]
    later = np.r_[False, same & ((d[1:] != d[:-1]) | (s[1:] != s[:-1]))][:len(h)]
    return order[np.r_[True, ~same][:len(h)]], order[later]


def windows_by_hash(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """Window hashes with their places as stretches, packed by group.

    Where a window occurs several times in one stretch of documents, only the
    first goes on to meet the other stretches.  The rest are known to repeat
    and travel apart (``known``), so a passage that stands in every document
    does not pile up in one group.
    """
    shift = np.uint64(64 - (buckets - 1).bit_length()) if buckets > 1 else None

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                ids, texts = batch.slice(at, 1000).columns
                hashes, docs, starts, groups = [], [], [], []
                for i, data in zip(ids.to_pylist(), texts.cast(pa.large_binary())):
                    words = (data.as_py() or b"").split()
                    numbers = np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=np.uint64)
                    own = window_hashes(numbers, width)
                    hashes.append(own)
                    groups.append(least_runs(numbers, width) * BASE)
                    docs.append(np.full(len(own), NO_ID if i is None else i, dtype=np.int64))
                    starts.append(np.arange(len(own)))
                hashes, docs, starts, groups = map(np.concatenate, (hashes, docs, starts, groups))
                first, later = repeats(hashes, docs, starts)
                bucket = np.zeros(len(first), dtype=np.int64)
                if shift is not None:
                    bucket = (groups[first] >> shift).astype(np.int64)
                first = first[np.lexsort((starts[first], docs[first], bucket))]
                bucket.sort()
                edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True][:len(bucket) + 1])
                rows = [(int(bucket[a]), False, first[a:b]) for a, b in zip(edges[:-1], edges[1:])]
                # known repeats meet nobody, so they are spread over all groups by their own hashes
                later = later[np.lexsort((starts[later], docs[later]))]
                rows += [(int(hashes[part[0]] >> shift) if shift is not None else 0, True, part)
                         for part in np.array_split(later, 8) if len(part)]
                places = [stretches(docs[r[2]], starts[r[2]]) for r in rows]
                yield pa.RecordBatch.from_arrays([
                    pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.bool_()),
                    pa.array([b"" if r[1] else hashes[r[2]].tobytes() for r in rows], pa.binary()),
                    pa.array([p[0].tobytes() for p in places], pa.binary()),
                    pa.array([planes(p[1]) for p in places], pa.binary()),
                    pa.array([planes(p[2]) for p in places], pa.binary())],
                    ["bucket", "known", "hashes", "docs", "starts", "lengths"])

    return docs.mapInArrow(packed, "bucket long, known boolean, hashes binary, docs binary, starts binary, lengths binary")


def later_windows(table: pa.Table) -> pa.Table:
    """Starts of the repeated windows of one group, listed by document."""
    known = table.column("known").to_numpy()
    packed = [table.column(c).to_pylist() for c in ("docs", "starts", "lengths")]
    docs, starts = zip(*[windows_of(*p) for p in zip(*packed)])
    join = lambda parts, yes, t: np.concatenate(
        [np.array([], dtype=t), *(p for p, k in zip(parts, known) if k == yes)])
    hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64)
    d, s = join(docs, False, np.int64), join(starts, False, np.uint32)
    later = repeats(hashes, d, s)[1]
    d, s = np.r_[d[later], join(docs, True, np.int64)], np.r_[s[later], join(starts, True, np.uint32)]
    order = np.argsort(d, kind="stable")
    d, s = d[order], s[order]
    edges = np.flatnonzero(np.r_[True, d[1:] != d[:-1], True]) if len(d) else np.array([0])
    ids = d[edges[:-1]]
    return pa.table([pa.array(ids, mask=ids == NO_ID),
                     pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(s, pa.int32()))],
                    ["_doc", "starts"])


def cut_windows(width: int):
    """UDF over a text and the starts of its repeated windows: kept text, counts and intervals."""
    @F.arrow_udf("struct<kept:string, n_words:long, n_removed:long, removed:array<struct<start:int, stop:int>>>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for data, marks in zip(texts.cast(pa.large_binary()), starts):
            words, gone = (data.as_py() or b"").split(), []
            if marks.is_valid:
                edges = np.zeros(len(words) + width + 1, dtype=np.int64)
                at = np.unique(marks.values.to_numpy())
                at = at[at <= len(words) - width]
                edges[at] += 1
                edges[at + width] -= 1
                inside = np.diff(np.r_[0, np.cumsum(edges) > 0, 0])
                gone = list(zip(np.flatnonzero(inside > 0).tolist(), np.flatnonzero(inside < 0).tolist()))
            n = len(words)
            for a, b in reversed(gone):
                del words[a:b]
            rows.append({"kept": b" ".join(words).decode(), "n_words": n, "n_removed": n - len(words),
                         "removed": [{"start": a, "stop": b} for a, b in gone]})
        return pa.array(rows, cut_type)

    interval = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    cut_type = pa.struct([("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                          ("removed", pa.list_(interval))])
    return cut


def remove_repeated_passages(docs: DataFrame, text: str = "text", doc: str = "doc_id",
                             width: int = 20) -> DataFrame:
    """Cut every word in a window of ``width`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or nearer the start of the
    same one.  Returns every document with its columns and ``kept`` (the words
    left, joined by spaces), ``n_words``, ``n_removed`` and ``removed``, the
    intervals of cut words.  Windows are compared by 64-bit hashes.  NULL and
    short texts have no windows.  Exact repeats of a row count as one document;
    other rows that share an id share the places of their cuts.  Rows without
    an id come before all others.
    """
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    buckets = 1 << max(0, chars // (5 * BUCKET_WINDOWS)).bit_length()
    packed = windows_by_hash(docs.select(F.col(doc).cast("long").alias("doc"), text), width, buckets)
    marked = (packed.groupBy("bucket").applyInArrow(later_windows, "_doc long, starts array<int>")
              .groupBy("_doc").agg(F.flatten(F.collect_list("starts")).alias("_starts")))
    docs = docs.drop("kept", "n_words", "n_removed", "removed", "_doc", "_starts", "_cut")
    joined = docs.join(marked, docs[doc].eqNullSafe(marked["_doc"]), "left")
    return (joined.withColumn("_cut", cut_windows(width)(F.col(text), F.col("_starts")))
            .select(*docs.columns, "_cut.*"))
