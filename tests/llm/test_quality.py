from __future__ import annotations

import re

import pytest

from fleetshift.llm.quality import assess

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_a_plain_count(odd_docs):
    docs = odd_docs.where("doc_id < 250")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = assess(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert found == measures(texts[r["doc_id"]])
        assert r["base_failed"] == (found[0] < 10 or 100 * found[4] > 20 * found[0])


def test_hosts_are_judged_by_shrunk_rates(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(f"good{i % 20}", good if i // 20 % 10 else "short") for i in range(2000)]
    rows += [("bad", good if i % 10 == 0 else "short") for i in range(200)]
    rows += [("tiny", "short"), ("tiny", good), (None, good)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    found = {(r["source"], r["base_failed"]): r for r in assess(docs).collect()}
    assert not found["bad", False]["kept"] and found["bad", False]["host_rate"] == pytest.approx(0.9, abs=0.05)
    assert found["good1", False]["kept"] and found["tiny", False]["kept"] and found[None, False]["kept"]
    assert found["tiny", False]["host_rate"] < 0.45  # one failure in two says little
    assert not any(r["kept"] for (_, failed), r in found.items() if failed)


def test_odd_rows(repeated_docs, no_docs):
    assert assess(repeated_docs).count() == repeated_docs.count()
    assert assess(no_docs).collect() == []
