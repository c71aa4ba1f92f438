from __future__ import annotations

import os
import random
import subprocess
import sys
from collections import defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from fleetshift.llm.packing import WordEncoder, fullest, pack, packing_plan, token_pieces

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_fullest_combination_is_the_best_of_all():
    rng = random.Random(3)
    for _ in range(200):
        items = [rng.randint(1, 12) for _ in range(rng.randint(0, 8))]
        room = rng.randint(0, 30)
        best = max(s for n in range(len(items) + 1) for c in combinations(items, n)
                   if (s := sum(c)) <= room)
        counts = {x: items.count(x) for x in items}
        chosen = fullest(counts, room)
        assert sum(k * n for k, n in chosen) == best
        assert all(n <= counts[k] for k, n in chosen)


def test_plan_places_every_piece_once_and_wastes_little():
    rng = random.Random(4)
    counts = defaultdict(int)
    for _ in range(20_000):
        counts[min(512, int(rng.paretovariate(1) * 10))] += 1
    plan = packing_plan(dict(counts), 512)
    placed, rows = defaultdict(int), []
    for length, first, times, sequence, offset in plan.tolist():
        assert first == placed[length]
        placed[length] += times
        rows += [{"sequence_id": s, "offset": offset, "length": length}
                 for s in range(sequence, sequence + times)]
    assert placed == counts
    assert len(check_packed(rows, 512)) <= 1.001 * sum(k * n for k, n in counts.items()) / 512 + 1


def check_packed(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return sequences


def test_documents_come_back_from_their_sequences(odd_docs):
    rows = pack(token_pieces(odd_docs, WORDS, capacity=256), 256).collect()
    check_packed(rows, 256)
    found = defaultdict(dict)
    for r in rows:
        found[r["doc_id"]][r["piece"]] = r
    tokenizer = Tokenizer.from_file(WORDS)
    for doc in odd_docs.collect():
        pieces = [found[doc["doc_id"]][i] for i in range(len(found[doc["doc_id"]]))]
        ids = np.frombuffer(b"".join(p["token_ids"] for p in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [1]
        assert [p["start"] for p in pieces] == list(range(0, len(ids), 256))


def test_repeated_rows_and_no_rows(repeated_docs, no_docs):
    rows = pack(token_pieces(repeated_docs, WORDS)).collect()
    assert len(rows) >= repeated_docs.count()
    check_packed(rows, 4096)
    assert pack(token_pieces(no_docs, WORDS)).collect() == []


def test_words_that_hold_the_separator_keep_their_ids():
    """Made-up texts with the control character that parts words in a joined text."""
    texts = ["a\x01b plain \x01 x\x01, end.", "\x01", "", "plain words, only"]
    encoder = WordEncoder(WORDS, remembered=3)
    for _ in range(2):  # the second time after the remembered words were cleared
        for text, data in zip(texts, encoder.texts([t.encode() for t in texts])):
            assert np.frombuffer(data, "<u4").tolist() == encoder.tokenizer.encode(
                text, add_special_tokens=False).ids


def test_a_forgotten_encoder_leaves_no_memory_behind():
    """In a process of its own, as a worker has; the words are made up for the test."""
    code = """
import os
from fleetshift.llm.packing import WordEncoder

def used():
    return int(open("/proc/self/statm").read().split()[1])

encoder = WordEncoder.shared(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json", 10**6)
encoder.texts([b"some words"])
before = used()
for at in range(0, 300_000, 1000):
    encoder.texts([" ".join(f"w{i * 7919:x}" for i in range(at, at + 1000)).encode()])
most = used()
del encoder
WordEncoder.forget()
print((used() - before) / (most - before))
"""
    found = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True,
                           env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert float(found.stdout) < 0  # less than with the encoder's tokenizer alone, which is freed too
