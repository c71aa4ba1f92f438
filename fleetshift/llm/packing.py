"""Packing documents into sequences of fixed length with minimum slack.

Pieces of one length are alike, so the plan is made from the number of pieces
of each length: at most as many numbers as a sequence has tokens, whatever the
size of the corpus.  For each sequence, dynamic programming over a bit set of
reachable sums finds the fullest combination that holds the longest piece left,
and takes it out as often as the counts allow.  The pieces themselves are then
numbered within their length and looked up in the plan.
"""

from __future__ import annotations

import ctypes
import gc
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import cut_lineage
from .common import running_total

PIECES = "doc_id long, piece int, start long, length long, token_ids binary"


def fullest(counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """Lengths, each with its number of uses, whose sum comes closest to ``room`` from below."""
    sums, mask, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        most, uses = min(counts[length], room // length), 1
        while most and not sums >> room & 1:
            uses = min(uses, most)
            steps.append((sums, length, uses))
            sums |= sums << length * uses & mask
            most, uses = most - uses, uses * 2
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, {}
    for before, length, uses in reversed(steps):
        if not before >> total & 1:  # not reachable without this step
            chosen[length] = chosen.get(length, 0) + uses
            total -= length * uses
    return sorted(chosen.items(), reverse=True)


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first number, sequences, first sequence, offset) that place all pieces.

    Pieces ``first number`` and up of a length fill one place of as many
    consecutive sequences.  Each combination uses up a length or nearly so,
    so there are about as many combinations as lengths.
    """
    left, used, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        rest = {k: n - (k == longest) for k, n in left.items() if n > (k == longest)}
        chosen = dict(fullest(rest, capacity - longest))
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in chosen.items()), 0
        for length, uses in sorted(chosen.items(), reverse=True):
            for _ in range(uses):
                rows.append((length, used[length], times, sequence, offset))
                used[length] += times
                offset += length
            left[length] -= uses * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 4096, length: str = "length",
         key: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it, gapless from 0.

    Lengths must be from 1 to ``capacity``.  Repeated rows are placed apart.
    Other columns stay; ``sequence_id`` and ``offset`` are replaced.
    """
    pieces = cut_lineage(pieces.drop("sequence_id", "offset"))
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    plan = packing_plan(counts, capacity)
    width = np.int64(1) << 48  # a length and a number within it make one sorted key
    starts = plan[:, 0] * width + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        WordEncoder.forget()  # this worker may have encoded the pieces, and memory is short where they are sorted
        at = np.searchsorted(starts, length.to_numpy() * width + number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": plan[at, 3] + number.to_numpy() - plan[at, 1],
                             "offset": plan[at, 4]})

    numbered = running_total(pieces, length, F.xxhash64(*key), F.lit(1), "_number")
    return (numbered.withColumn("_place", place(F.col(length).cast("long"), F.col("_number").cast("long")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def token_pieces(docs: DataFrame, tokenizer: str | None = None, text: str = "text",
                 doc: str = "doc_id", capacity: int = 4096, end_id: int = 1,
                 remembered: int = 500_000) -> DataFrame:
    """Token ids of every document, with ``end_id`` after them, cut where longer than ``capacity``.

    ``tokenizer`` is the file of a byte-level tokenizer that ignores case and treats words and
    their punctuation apart, so that a text's ids are those of its parts; it defaults
    to the 49k-word BPE file in TOKENIZER_DIR.  A worker remembers the ids of up to ``remembered`` words.
    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``
    (little-endian unsigned 32-bit).  NULL and empty texts give the end alone.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder.shared(path, remembered)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                ids, texts = batch.slice(at, 500).columns
                ids, texts = ids.to_pylist(), texts.cast(pa.large_binary()).to_pylist()
                for i, data in zip(ids, encode.texts(texts)):
                    data += end
                    for piece, start in enumerate(range(0, len(data), 4 * capacity)):
                        part = data[start:start + 4 * capacity]
                        rows.append((i, piece, start // 4, len(part) // 4, part))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                    ["doc_id", "piece", "start", "length", "token_ids"])
        release_memory()

    return docs.select(F.col(doc).cast("long"), text).mapInArrow(cut, PIECES)


PUNCTUATION = ".,;:!?#*$%&|<>()"
SEPARATOR = "\x01"


def latin(word: str) -> bool:
    """Whether a word is made of Latin letters alone; in lower case they are one character each."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0100")


def word_parts(word: str) -> tuple[str, str]:
    """A word without its closing punctuation, Latin ones in lower case, and the punctuation.

    Words that don't end in a letter or digit before it, and those that may
    hold a special token such as <|endoftext|>, stay whole.
    """
    stem = word.rstrip(PUNCTUATION)
    if latin(stem):
        return stem.lower(), word[len(stem):]
    return (word, "") if "<|" in word or not stem[-1:].isalnum() else (stem, word[len(stem):])


def release_memory() -> None:
    """Return freed memory to the system; a worker process lives on after its task and would keep it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim is not None:
        trim(0)


class WordEncoder:
    """Encodes texts word by word and remembers the ids of the words it has met."""

    _made: dict[str, WordEncoder] = {}

    def __init__(self, path: str, remembered: int):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer, self.remembered = Tokenizer.from_file(path), remembered
        self.model = self.tokenizer.model
        self.bytes_shown = ByteLevel(add_prefix_space=False, use_regex=False)  # bytes as the model's characters
        self.space = self.bytes_shown.pre_tokenize_str(" ")[0][0]
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    @classmethod
    def shared(cls, path: str, remembered: int) -> WordEncoder:
        """One encoder for all tasks that a worker process runs."""
        if path not in cls._made:
            cls._made[path] = cls(path, remembered)
        return cls._made[path]

    @classmethod
    def forget(cls) -> None:
        """Free the encoders of this worker process; the next task that needs one makes it anew."""
        if cls._made:
            cls._made.clear()
            release_memory()

    def encoded(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each part with its ids.

        Words of Latin letters alone, most of the new ones, can't be split further, so they go
        straight to the tokenizer's model.  For the others a call for many short strings costs more
        than their tokens, so they are encoded as one text and cut at a control character, which
        has an id of its own.  Parts that hold this character are encoded alone.
        """
        def ids(text: str) -> np.ndarray:
            made = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
            return np.array(made[0].ids, dtype="<u4")

        words = list(filter(latin, parts))
        if words:
            shown = self.bytes_shown.pre_tokenize_str(" ".join(words))[0][0].split(self.space)
            found, ends = [], [0]
            for tokens in map(self.model.tokenize, shown):
                found += [t.id for t in tokens]
                ends.append(4 * len(found))
            data = np.array(found, dtype="<u4").tobytes()
            yield from ((p, data[a:b]) for p, a, b in zip(words, ends, ends[1:]))
            parts = [p for p in parts if not latin(p)]
        plain = [p for p in parts if SEPARATOR not in p]
        joined, mark = ids(f" {SEPARATOR} ".join(plain)), ids(SEPARATOR)
        if len(mark) == 1:
            ends = [*np.flatnonzero(joined == mark[0]).tolist(), len(joined)]
            starts, data = [0, *(e + 1 for e in ends)], joined.tobytes()
            yield from ((p, data[4 * a:4 * b]) for p, a, b in zip(plain, starts, ends))
        else:
            plain = []
        yield from ((p, ids(p).tobytes()) for p in set(parts).difference(plain))

    def texts(self, texts: list[bytes | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit numbers."""
        split = [(t or b"").split() for t in texts]
        if len(self.known) > self.remembered:
            self.known.clear()
        if len(self.parts) > self.remembered:
            self.parts.clear()
        new = list(set().union(*split).difference(self.known))
        # Closing punctuation is a token of its own, so the word before it is looked up without it.
        pairs = list(map(word_parts, b" ".join(new).decode().split(" "))) if new else []
        parts = list({p for pair in pairs for p in pair}.difference(self.parts))
        for at in range(0, len(parts), 1000):
            self.parts.update(self.encoded(parts[at:at + 1000]))
        self.known.update((word, self.parts[a] + self.parts[b]) for word, (a, b) in zip(new, pairs))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]
